"""Exact substring deduplication across documents using suffix arrays (Lee et al., ACL 2022).

Spark shuffles the texts once into bounded-size chunks, then routes candidate fragments to shards so that all
occurrences of a substring are co-located. Each shard builds the suffix and longest common prefix (LCP) arrays of its
distinct fragments by external induced sorting. Adjacent suffixes with a long enough LCP mark a duplicate substring.
All occurrences outside the earliest document are sent back to their chunks as spans to remove.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from counterflow.functions.numbers import integer_divide
from counterflow.llm import arrays
from counterflow.llm.columns import text_or_empty
from counterflow.llm.fragments import (
    HOT_ANCHOR_THRESHOLD,
    Chunk,
    merge_spans,
    find_shared_fragments,
)
from counterflow.llm.induced_sort import MAX_STRING_LENGTH, sort_suffixes
from counterflow.llm.spilling import MemoryBudget, SpillableArray
from counterflow.llm.tallying import FANOUT, TagCountExchange

CHUNK_BYTES = 2**23
DEFAULT_MEMORY_BUDGET = MemoryBudget()

RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, removed array<struct<start bigint, end bigint>>, kept binary"

# Duplicate texts are co-located in one chunk only within a group of this many adjacent input partitions.
_PARTITIONS_PER_CHUNK = 256
_MAX_CHUNKS_PER_TASK = 64
_MAX_RANK = 2**63 - 1


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int,
    chunk_bytes: int = CHUNK_BYTES,
    hot_anchor_threshold: int = HOT_ANCHOR_THRESHOLD,
    budget: MemoryBudget = DEFAULT_MEMORY_BUDGET,
    fanout: int = FANOUT,
) -> DataFrame:
    """Remove every substring of at least `min_bytes` UTF-8 bytes that also occurs in a document with a smaller ID.

    For each row, returns `doc_id`, `n_bytes`, the maximal `removed` byte spans and the `kept` bytes, which may contain
    partial characters. Repeats within a single document are kept. Null text is treated as empty, null IDs sort last,
    and rows with the same ID are not deduplicated against each other. Empty input returns no rows.

    The last four arguments tune execution and do not affect the result. A task holds about `chunk_bytes` of text,
    unless a single text is larger. There is one shard per shuffle partition; shards over `budget` are sorted on disk.
    """
    if not 8 <= min_bytes <= MAX_STRING_LENGTH // 2:
        raise ValueError(f"min_bytes must lie between 8 and {MAX_STRING_LENGTH // 2}.")
    n_bytes = docs.agg(zeroifnull(F.sum(octet_length("text")))).first()[0]
    n_chunks = max(
        docs.sparkSession.sparkContext.defaultParallelism, -(-n_bytes // chunk_bytes)
    )
    n_partitions = _get_num_partitions(docs.sparkSession, n_chunks)
    chunks = _assign_chunks(docs, n_chunks, min_bytes).repartitionById(
        n_partitions, "chunk"
    )
    spans = (
        find_shared_fragments(
            chunks,
            TagCountExchange(n_chunks, n_partitions, fanout),
            min_bytes,
            hot_anchor_threshold,
        )
        .repartition(n_partitions, "route")
        .sortWithinPartitions("route", "fragment", "rank")
        .mapInArrow(
            lambda batches: _find_duplicate_spans(batches, min_bytes, budget),
            "chunk int, start int, length int",
        )
    )
    return (
        chunks.groupBy("chunk")
        .cogroup(spans.repartitionById(n_partitions, "chunk").groupBy("chunk"))
        .applyInArrow(
            lambda rows, chunk_spans: _remove_spans(
                Chunk(rows), chunk_spans, min_bytes
            ),
            RESULT_SCHEMA,
        )
    )


def _get_num_partitions(spark: SparkSession, n_chunks: int) -> int:
    """Return the session's shuffle partition count, clamped so that no task is empty or has too many chunks."""
    configured = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return min(n_chunks, max(configured, -(-n_chunks // _MAX_CHUNKS_PER_TASK)))


def _assign_chunks(docs: DataFrame, n_chunks: int, min_bytes: int) -> DataFrame:
    """Assign rows to chunks by text hash.

    Later duplicates within a task would be removed entirely, so their content is set to null before the shuffle.
    """

    def nullify_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            run_starts = _run_start_indices(batch["content"])
            ranks = batch["rank"].to_numpy()
            is_duplicate = (ranks > ranks[run_starts]) & (
                batch["n_bytes"].to_numpy() >= min_bytes
            )
            content = pc.if_else(
                is_duplicate, pa.scalar(None, batch["content"].type), batch["content"]
            )
            columns = {name: batch[name] for name in batch.column_names}
            yield pa.record_batch(
                columns
                | {"content": content, "copy_no": np.arange(len(batch)) - run_starts}
            )

    doc_id = col("doc_id").cast("bigint")
    content = text_or_empty().cast("binary")
    hashed_docs = docs.select(
        doc_id,
        coalesce(doc_id, lit(_MAX_RANK)).alias("rank"),
        length(content).cast("bigint").alias("n_bytes"),
        xxhash64(content).alias("hash"),
        content.alias("content"),
    )
    schema = "doc_id bigint, rank bigint, n_bytes bigint, hash bigint, content binary, copy_no bigint"
    salted_hash = xxhash64(
        "hash", "copy_no", integer_divide(spark_partition_id(), _PARTITIONS_PER_CHUNK)
    )
    return (
        hashed_docs.sortWithinPartitions("hash", "rank")
        .mapInArrow(nullify_duplicates, schema)
        .select(
            pmod(salted_hash, lit(n_chunks)).cast("int").alias("chunk"),
            "doc_id",
            "rank",
            "n_bytes",
            "content",
        )
    )


def _run_start_indices(values: pa.Array) -> np.ndarray:
    """Return, for each value, the start index of its run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = pc.not_equal(values[1:], values[:-1]).to_numpy(
        zero_copy_only=False
    )
    return np.maximum.accumulate(np.arange(len(values)) * is_run_start)


def _find_duplicate_spans(
    batches: Iterator[pa.RecordBatch], min_bytes: int, budget: MemoryBudget
) -> Iterator[pa.RecordBatch]:
    """Yield the spans to remove from fragments sorted by route, content and rank.

    Only the earliest of identical fragments is added to the shard, and only if another document shares its route.
    """
    shard = _Shard(budget)
    for batch in batches:
        yield batch.filter(batch["fragment"].is_null()).select(_Shard.PLACE)
        batch = batch.filter(batch["fragment"].is_valid())
        ranks = batch["rank"].to_numpy()
        is_duplicate = ranks > ranks[_run_start_indices(batch["fragment"])]
        yield batch.select(_Shard.PLACE).filter(is_duplicate)
        if len(batch):
            earliest = batch.filter(~is_duplicate)
            shard.add(earliest.filter(_has_candidate_matches(earliest)))
    yield from shard.repeats(min_bytes)


def _has_candidate_matches(fragments: pa.RecordBatch) -> np.ndarray:
    ranks = fragments["rank"].to_numpy()
    is_run_start = arrays.run_start_mask(fragments["route"].to_numpy())
    run_starts = np.flatnonzero(is_run_start)
    has_multiple_docs = np.minimum.reduceat(ranks, run_starts) < np.maximum.reduceat(
        ranks, run_starts
    )
    # Always keep the first and last routes, since they may continue in an adjacent batch.
    has_multiple_docs[[0, -1]] = True
    return has_multiple_docs[np.cumsum(is_run_start) - 1]


class _Shard:
    """Concatenated fragments and their source locations. Byte values are offset by 1, and 0 terminates a fragment."""

    PLACE = ("chunk", "start", "length")

    def __init__(self, budget: MemoryBudget):
        self._budget = budget
        self._text = SpillableArray(np.uint16, budget)
        self._offsets = SpillableArray(np.int64, budget)
        self._origins = {
            name: SpillableArray(np.int64, budget)
            for name in ("rank", "chunk", "start")
        }

    def add(self, fragments: pa.RecordBatch) -> None:
        data, bounds = arrays.flatten_bytes(fragments["fragment"])
        self._offsets.append(
            len(self._text.values) + bounds[:-1] + np.arange(len(fragments))
        )
        self._text.append(np.insert(data + np.uint16(1), bounds[1:], 0))
        for name, buffer in self._origins.items():
            buffer.append(fragments[name].to_numpy())

    def repeats(self, min_bytes: int) -> Iterator[pa.RecordBatch]:
        """Yield chunk-relative spans of all `min_bytes`-byte substrings that also occur at a lower rank."""
        is_duplicate = self._repeat_starts(min_bytes)
        for block in self._budget.blocks(len(is_duplicate)):
            run_starts, run_ends = (
                np.flatnonzero(
                    np.diff(is_duplicate[block], prepend=False, append=False)
                )
                .reshape(-1, 2)
                .T
            )
            fragment_ids = self._fragment_at(block.start + run_starts)
            starts = (
                self._origins["start"].values[fragment_ids]
                + block.start
                + run_starts
                - self._offsets.values[fragment_ids]
            )
            columns = (
                self._origins["chunk"].values[fragment_ids],
                starts,
                run_ends - run_starts + min_bytes - 1,
            )
            yield pa.record_batch(
                [column.astype(np.int32) for column in columns], self.PLACE
            )

    def _repeat_starts(self, min_bytes: int) -> np.ndarray:
        suffixes, lcp = sort_suffixes(self._text.values, self._budget)

        def iter_occurrences() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
            """Yield the start offsets, ranks and IDs of substrings that occur more than once."""
            n_substrings = 0
            for block in self._budget.blocks(len(suffixes)):
                matches_prev = lcp[block] >= min_bytes
                matches_next = np.append(
                    lcp[block.start + 1 : block.stop + 1] >= min_bytes, False
                )[: len(matches_prev)]
                is_repeated = matches_prev | matches_next
                starts = suffixes[block][is_repeated]
                substring_ids = n_substrings + np.cumsum(~matches_prev[is_repeated])
                n_substrings = substring_ids.max(initial=n_substrings)
                yield starts, self._origins["rank"].values[
                    self._fragment_at(starts)
                ], substring_ids

        min_ranks = self._budget.zeros(len(suffixes) // 2 + 1, np.int64)
        min_ranks.fill(_MAX_RANK)
        for _, ranks, substring_ids in iter_occurrences():
            np.minimum.at(min_ranks, substring_ids, ranks)
        is_duplicate = self._budget.zeros(len(self._text.values), bool)
        for starts, ranks, substring_ids in iter_occurrences():
            is_duplicate[starts[ranks > min_ranks[substring_ids]]] = True
        return is_duplicate

    def _fragment_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._offsets.values, positions, "right") - 1


def _remove_spans(chunk: Chunk, spans: pa.Table, min_bytes: int) -> pa.Table:
    """Remove `spans` from each distinct text. Exact duplicates of an earlier row have their entire text removed."""
    starts = spans["start"].to_numpy().astype(np.int64)
    starts, ends = merge_spans(
        starts, starts + spans["length"].to_numpy(), chunk.bounds
    )
    span_bounds = np.searchsorted(starts, chunk.bounds)
    segment_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(chunk.data)
    )
    kept_bytes = chunk.data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    kept_bytes = arrays.to_binary_array(
        kept_bytes, chunk.bounds - arrays.lengths_to_bounds(ends - starts)[span_bounds]
    )
    text_starts = chunk.bounds[chunk.text_at(starts)]
    removed_spans = _build_span_lists(
        starts - text_starts, ends - text_starts, span_bounds
    )

    text_ids = chunk.text_of_row
    n_bytes = chunk.rows["n_bytes"].to_numpy()
    is_duplicate = (chunk.rows["rank"].to_numpy() > chunk.ranks[text_ids]) & (
        n_bytes >= min_bytes
    )
    is_duplicate |= chunk.rows["content"].is_null().to_numpy()
    full_text_spans = _build_span_lists(
        np.zeros_like(n_bytes), n_bytes, np.arange(len(n_bytes) + 1)
    )
    return pa.table(
        {
            "doc_id": chunk.rows["doc_id"],
            "n_bytes": n_bytes,
            "removed": pc.if_else(
                is_duplicate, full_text_spans, removed_spans.take(text_ids)
            ),
            "kept": pc.if_else(is_duplicate, b"", kept_bytes.take(text_ids)),
        }
    )


def _build_span_lists(
    starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray
) -> pa.Array:
    return pa.ListArray.from_arrays(
        bounds, pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    )
