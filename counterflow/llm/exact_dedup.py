"""Sort-based exact deduplication of texts.

Rows are range-partitioned on their normalised bytes, and Spark's external sort makes equal texts adjacent. Adjacent
texts are compared in full, so hash collisions cannot cause false matches. The id is part of the sort key, so the row
to keep comes first and a large duplicate group is spread across partitions. The runs at the boundaries of each
partition are then merged, again by comparing the full text.
"""

from collections.abc import Callable, Iterator
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    desc_nulls_last,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    spark_partition_id,
    struct,
    substring,
    trim,
    xxhash64,
)
from pyspark.sql.types import StructType

from counterflow.llm.columns import text_or_empty
from counterflow.llm.memory import with_memory_release
from counterflow.workspace import staged

# Every task receives all range bounds, so each holds only a prefix of this many bytes, plus a hash to break ties.
SPLITTER_BYTES = 64

KeepStrategy = Literal["smallest", "largest"]
Normaliser = Callable[[Column], Column]

_ID_ORDERS = {"smallest": asc_nulls_last, "largest": desc_nulls_last}
_RUN_SCHEMA = (
    "run bigint, keep_id bigint, kept boolean, end_content binary, end_size bigint"
)


def unchanged(text: Column) -> Column:
    return text


def fold_case_and_space(text: Column) -> Column:
    """Lowercase the text, collapse consecutive whitespace to a single space and trim it."""
    return trim(regexp_replace(lower(text), r"(?U)\s+", " "))


def find_exact_duplicates(
    docs: DataFrame, keep: KeepStrategy = "smallest", normalise: Normaliser = unchanged
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and the `text_sha256` of the normalised text for each row.

    Null text is treated as empty. Exactly one row per group is `kept`, even if that row is duplicated. A null id is
    kept only if its group has no non-null id. Empty input returns no rows. Spark's sort spills to disk, so a task
    only needs memory for one batch of texts, or for a few of the longest.
    """
    payload = struct("row.doc_id", sha2("content", 256).alias("text_sha256"))
    runs = staged(
        _sort_and_label_runs(docs.select("doc_id", "text"), keep, normalise, payload)
    )
    return _merge_boundary_runs(runs).select(
        "payload.doc_id",
        coalesce("whole.keep_id", "keep_id").alias("keep_id"),
        coalesce("whole.size", count("*").over(Window.partitionBy("run"))).alias(
            "group_size"
        ),
        "kept",
        "payload.text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, keep: KeepStrategy = "smallest", normalise: Normaliser = unchanged
) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as `kept`, with all columns. Rows are shuffled once."""
    runs = _sort_and_label_runs(docs, keep, normalise, col("row"))
    return (
        _merge_boundary_runs(staged(runs.filter("kept")))
        .filter("kept")
        .select("payload.*")
    )


def _sort_and_label_runs(
    docs: DataFrame, keep: KeepStrategy, normalise: Normaliser, payload: Column
) -> DataFrame:
    content = coalesce(normalise(text_or_empty("row.text")), lit("")).cast("binary")
    id_order = _ID_ORDERS[keep]("row.doc_id")
    partition_keys = {
        "head": substring(content, 1, SPLITTER_BYTES),
        "hash": xxhash64(content),
        "origin": spark_partition_id(),
    }
    sorted_docs = (
        docs.select(struct("*").alias("row"))
        .withColumns(partition_keys)
        .repartitionByRange("head", "hash", id_order, "origin")
        .sortWithinPartitions("head", "hash", content, id_order)
        .withColumns({"content": content, "place": monotonically_increasing_id()})
        .select(
            "place",
            "hash",
            "content",
            col("row.doc_id").cast("bigint").alias("id"),
            payload.alias("payload"),
        )
    )
    schema = (
        StructType.fromDDL(_RUN_SCHEMA).add(sorted_docs.schema["payload"]).toNullable()
    )
    return sorted_docs.mapInArrow(with_memory_release(_label_duplicate_runs), schema)


def _label_duplicate_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Label each row of a sorted partition with the first row of its run of equal texts.

    Runs that may cross a partition boundary are emitted again at the end, with `end_content` and `end_size` set.
    """
    run_head = first_hash = None
    run_starts, boundary_batches = [], []
    for batch in batches:
        rows = batch if run_head is None else pa.concat_batches([run_head, batch])
        content = rows["content"]
        n_carried = len(rows) - len(batch)
        is_run_start = np.append(
            True, pc.not_equal(content[1:], content[:-1]).to_numpy(zero_copy_only=False)
        )
        head_indices = np.maximum.accumulate(np.arange(len(rows)) * is_run_start)[
            n_carried:
        ]
        run_head = rows.take(head_indices[-1:])
        is_run_start = is_run_start[n_carried:]
        yield _build_run_batch(
            rows["place"].take(head_indices),
            rows["id"].take(head_indices),
            is_run_start,
            batch["payload"],
        )

        hashes = batch["hash"].to_numpy()
        positions = batch["place"].to_numpy()
        first_hash = hashes[0] if first_hash is None else first_hash
        run_starts.append(positions[is_run_start])
        boundary_batches.append(
            batch.filter(is_run_start & np.isin(hashes, [first_hash, hashes[-1]]))
        )
    if boundary_batches:
        boundary = pa.concat_batches(boundary_batches)
        boundary = boundary.filter(
            np.isin(boundary["hash"].to_numpy(), [first_hash, hashes[-1]])
        )
        run_bounds = np.concatenate([*run_starts, positions[-1:] + 1])
        starts = boundary["place"].to_numpy()
        sizes = run_bounds[np.searchsorted(run_bounds, starts, "right")] - starts
        yield _build_run_batch(
            boundary["place"],
            boundary["id"],
            sizes > 0,
            boundary["payload"],
            end_content=boundary["content"],
            end_size=sizes,
        )


def _build_run_batch(
    run: pa.Array,
    keep_id: pa.Array,
    is_kept: np.ndarray,
    payload: pa.Array,
    **boundary_cols: pa.Array
) -> pa.RecordBatch:
    null_cols = {
        "end_content": pa.nulls(len(run), pa.binary()),
        "end_size": pa.nulls(len(run), pa.int64()),
    }
    return pa.record_batch(
        {
            "run": run,
            "keep_id": keep_id,
            "kept": is_kept,
            **(boundary_cols or null_cols),
            "payload": payload,
        }
    )


def _merge_boundary_runs(runs: DataFrame) -> DataFrame:
    """Merge boundary runs with equal text, adding the merged group as `whole` and leaving one of its rows `kept`."""
    content_window = Window.partitionBy("end_content")
    merged_run = struct(
        F.min("run").over(content_window).alias("run"),
        min_by("keep_id", "run").over(content_window).alias("keep_id"),
        F.sum("end_size").over(content_window).alias("size"),
    )
    # Small enough to broadcast: each partition has two boundaries, with four numbers for each.
    boundary_runs = broadcast(
        runs.filter(col("end_size").isNotNull()).select(
            "run", merged_run.alias("whole")
        )
    )
    members = runs.filter(col("end_size").isNull()).join(boundary_runs, "run", "left")
    return members.withColumn(
        "kept", col("kept") & (coalesce("whole.run", "run") == col("run"))
    )
