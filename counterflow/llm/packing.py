"""Best-fit-decreasing packing of pieces into training sequences (Ding et al., ICML 2024).

Spark hash-partitions the pieces into groups of bounded size and sorts each by descending length. A task then streams
through its groups and assigns each piece to the best-fitting open sequence. Each group is a representative sample of
lengths, so packing groups independently costs about one extra sequence per group. Python sees only the lengths:
token ids and all other columns stay in Spark-managed memory, which can spill to disk.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    count,
    desc,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    substring,
    xxhash64,
    zeroifnull,
)

from counterflow.workspace import staged

PIECES_PER_GROUP = 50_000

_SEQUENCE_BITS = 32
_ID_BYTES = 4


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    pieces_per_group: int = PIECES_PER_GROUP,
    n_groups: int | None = None,
) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with a `length`, so that no sequence exceeds `capacity`.

    Pieces are contiguous from offset 0. Duplicate rows are packed separately, and pieces of equal length are packed
    in input order. A null length counts as 0, and a length above `capacity` raises an error. Existing `sequence_id`
    and `offset` columns are replaced. An empty table yields no rows. Passing `n_groups` avoids materializing the
    pieces to count them.
    """
    numbered = pieces.drop("sequence_id", "offset").select(
        struct("*").alias("row"),
        greatest(col("length").cast("bigint"), lit(0)).alias("size"),
        monotonically_increasing_id().alias("row_no"),
    )
    if n_groups is None:
        numbered = staged(numbered)
        n_pieces, max_size = numbered.agg(count("*"), zeroifnull(F.max("size"))).first()
        _validate_piece_size(max_size, capacity)
        n_groups = max(1, -(-n_pieces // pieces_per_group))

    def assign_sequences(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        current_group = bins = None
        for groups, sizes in batches:
            assignments = np.empty((2, len(sizes)), np.int64)
            for i, (group, size) in enumerate(
                zip(groups.to_pylist(), sizes.to_pylist(), strict=True)
            ):
                if group != current_group:
                    current_group = group
                    bins = OpenBins(capacity, first_id=group << _SEQUENCE_BITS)
                assignments[:, i] = bins.add(size)
            yield pa.StructArray.from_arrays(
                list(assignments), ["sequence_id", "offset"]
            )

    # Assignments depend on preceding rows, so Spark must neither drop the sort nor push filters below the UDF.
    packing_udf = arrow_udf(
        assign_sequences, "sequence_id bigint, offset bigint"
    ).asNondeterministic()
    grouped = numbered.withColumn("group", pmod(xxhash64("row_no"), lit(n_groups)))
    partitioned = grouped.repartitionById(n_groups, col("group").cast("int"))
    packed = partitioned.sortWithinPartitions(
        "group", desc("size"), "row_no"
    ).withColumn("place", packing_udf("group", "size"))
    return packed.select("row.*", "place.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence, with its `length`, concatenated `ids` and `pieces` metadata."""
    piece_metadata = struct("doc_id", "piece", "start", "length", "offset").alias(
        "place"
    )
    pieces = sort_array(collect_list(struct("offset", piece_metadata, "ids"))).alias(
        "pieces"
    )
    return (
        packed.repartition("sequence_id")
        .groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), pieces)
        .select(
            "sequence_id",
            "length",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.place").alias("pieces"),
        )
    )


def split_sequences(sequences: DataFrame) -> DataFrame:
    """Split sequences back into packed pieces. This is the inverse of `assemble_sequences`."""
    byte_offset, n_bytes = (
        (col(name) * _ID_BYTES).cast("int") for name in ("offset", "length")
    )
    ids = substring("ids", byte_offset + 1, n_bytes).alias("ids")
    pieces = sequences.select("sequence_id", "ids", inline("pieces"))
    return pieces.select(
        "doc_id", "piece", "start", "length", ids, "sequence_id", "offset"
    )


def _validate_piece_size(size: int, capacity: int) -> None:
    if size > capacity:
        raise ValueError(
            f"A piece of length {size} does not fit a sequence of {capacity}."
        )


class OpenBins:
    """Open bins indexed by free space.

    A segment tree has one leaf per amount of free space, and each node stores the maximum free space of any bin in
    its subtree. Finding the best-fit bin and moving it to another leaf both take O(log capacity) time.
    """

    def __init__(self, capacity: int, first_id: int = 0):
        self._capacity = capacity
        self._next_id = first_id
        self._n_leaves = 1 << capacity.bit_length()
        self._most_room = [-1] * (2 * self._n_leaves)
        self._bins_by_room: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, size: int) -> tuple[int, int]:
        """Add an item to the best-fit bin, opening a new one if none fits. Return the bin id and the item's offset."""
        if self._most_room[1] >= size:
            free_space = self._tightest_room(size)
            bin_id = self._bins_by_room[free_space].pop()
            self._refresh(free_space)
        else:
            _validate_piece_size(size, self._capacity)
            free_space, bin_id = self._capacity, self._next_id
            self._next_id += 1
        self._bins_by_room[free_space - size].append(bin_id)
        self._refresh(free_space - size)
        return bin_id, self._capacity - free_space

    def _tightest_room(self, size: int) -> int:
        node = 1
        while node < self._n_leaves:
            node = 2 * node if self._most_room[2 * node] >= size else 2 * node + 1
        return node - self._n_leaves

    def _refresh(self, free_space: int) -> None:
        node = self._n_leaves + free_space
        max_free_space = free_space if self._bins_by_room[free_space] else -1
        while node and self._most_room[node] != max_free_space:
            self._most_room[node] = max_free_space
            max_free_space = max(max_free_space, self._most_room[node ^ 1])
            node //= 2
