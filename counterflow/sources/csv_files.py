"""Read many CSV files at once, each with its own header.

Spark's CSV source applies one schema to all files by position, so it silently swaps reordered columns, and
it cannot report the line number of an invalid value. This module reads files as numbered lines, splits each
line once into an array, and maps fields to columns using each file's header.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    col,
    concat,
    explode,
    get,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    struct,
    transform,
    when,
)

from counterflow.functions.text import null_if_missing
from counterflow.operators.joins import Lookup, lookup_join
from counterflow.operators.sizing import num_partitions_by_size
from counterflow.workspace import staged

_LINES_PER_CHUNK = 1000
_LINE_END_PATTERN = r"\r?\n|\r\z"
_HEADER_PREFIX_PATTERN = r"\A\uFEFF?+(?:\r?\n)*+"
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'


@dataclass(frozen=True)
class CsvFiles:
    """A set of CSV files, identified by the column `key`.

    `headers` holds each file's first non-empty line as `header`, or null if there is none. `records` holds the
    remaining non-empty lines as `line`, with their `line_no` in the file. Any additional columns in `headers` are
    per-file settings, which `bind_columns` propagates to the file's records.
    """

    key: str
    headers: DataFrame
    records: DataFrame

    def keyed_by(self, key: str, key_mapping: DataFrame) -> "CsvFiles":
        """Re-key the files by the column `key` of `key_mapping`, joining on the current key and dropping unmatched files."""
        lookup = Lookup(key_mapping.select(self.key, key))
        headers, records = (
            lookup.join(df, [self.key]).drop(self.key)
            for df in (self.headers, self.records)
        )
        return CsvFiles(key, headers, records)


def from_bodies(bodies: DataFrame, key: str) -> CsvFiles:
    """Build `CsvFiles` from whole files in the `body` column. Lines are repartitioned in chunks to parallelize large files."""
    chunks = regexp_extract_all(
        "body", lit(rf"(?:[^\n]*+\n?+){{1,{_LINES_PER_CHUNK}}}+"), 0
    )
    line_no = col("chunk_no").cast("bigint") * _LINES_PER_CHUNK + col("offset") + 1
    records = (
        bodies.withColumn("header_no", _count_leading_blank_lines("body") + 1)
        .select(key, "header_no", posexplode(chunks).alias("chunk_no", "chunk"))
        .repartition(num_partitions_by_size(bodies), key, "chunk_no")
        .select(
            key,
            "header_no",
            "chunk_no",
            posexplode(_split_lines("chunk")).alias("offset", "line"),
        )
        .filter((line_no > col("header_no")) & (col("line") != ""))
        .select(key, line_no.alias("line_no"), "line")
    )
    return CsvFiles(
        key, bodies.select(key, _first_nonempty_line("body").alias("header")), records
    )


def from_path(spark: SparkSession, path: str | list[str]) -> CsvFiles:
    """Read the files matching the paths or globs, keyed by `file_path`. Spark skips zero-byte files."""
    return from_blocks(materialize_blocks(line_blocks(spark, path)), "file_path")


def line_blocks(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read one block per line, with its `file_path`, using Spark's text reader. Large files are read in splits."""
    split_start = col("_metadata.file_block_start")
    read_no = monotonically_increasing_id()
    return spark.read.text(path, lineSep="\n").select(
        "_metadata.file_path",
        split_start.alias("split"),
        lit(None).cast("bigint").alias("block_no"),
        read_no.alias("read_no"),
        lit(1).alias("n_lines"),
        col("value").alias("content"),
    )


def materialize_blocks(blocks: DataFrame) -> DataFrame:
    """Materialize blocks on read, so downstream steps see the same bytes even if a file is overwritten."""
    first_nonempty_no = when(
        _first_nonempty_line("content").isNotNull(),
        col("read_no") + _count_leading_blank_lines("content"),
    )
    return staged(blocks.withColumn("first_text", first_nonempty_no))


def from_blocks(blocks: DataFrame, key: str) -> CsvFiles:
    """Build `CsvFiles` from the output of `materialize_blocks`.

    A block's `content` holds `n_lines` complete lines, numbered from `read_no`. These numbers are consecutive
    only within one `split` of a file, so each split is offset by the line count of the preceding splits.
    """
    split_keys = [key, "split"]
    file_window = Window.partitionBy(key)
    lines_before = F.sum("n_lines").over(file_window.orderBy("split")) - col("n_lines")
    split_offsets = staged(
        blocks.groupBy(*split_keys)
        .agg(
            F.sum("n_lines").alias("n_lines"),
            *(F.min(name).alias(name) for name in ("read_no", "first_text")),
        )
        .withColumn("shift", lines_before + 1 - col("read_no"))
        .select(
            *split_keys,
            "shift",
            F.min(col("first_text") + col("shift"))
            .over(file_window)
            .alias("header_no"),
        )
    )
    blocks_with_offsets = lookup_join(blocks, split_offsets, split_keys)
    header_no = col("header_no")
    header_blocks = blocks_with_offsets.filter(
        col("first_text") + col("shift") == header_no
    )
    blank_files = split_offsets.filter(header_no.isNull()).select(key).distinct()
    headers = header_blocks.select(key, _first_nonempty_line("content").alias("header"))
    line_no = col("read_no") + col("shift") + col("offset")
    records = (
        blocks_with_offsets.select(
            "*", posexplode(_split_lines("content")).alias("offset", "line")
        )
        .filter((line_no > header_no) & (col("line") != ""))
        .select(key, line_no.alias("line_no"), "line")
    )
    return CsvFiles(
        key, headers.unionByName(blank_files, allowMissingColumns=True), records
    )


def bind_columns(
    files: CsvFiles, names: Sequence[str], required: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Resolve the columns `names` in each file by exact header match, using the first occurrence of a duplicate name.

    Returns one row per file with `has_header` and `missing_columns` (the missing `required` names, or
    null), and every record with `missing_columns` and one string column per name. Missing-value tokens, missing
    columns and missing trailing fields become null.
    """
    setting_cols = [
        name for name in files.headers.columns if name not in (files.key, "header")
    ]
    missing_cols = array_join(array_except(lit(list(required)), "titles"), ",")
    field_indices = (
        (array_position("titles", name) - 1).cast("int").alias(name) for name in names
    )
    layouts = staged(
        files.headers.withColumn("titles", _split_fields(col("header"))).select(
            files.key,
            col("header").isNotNull().alias("has_header"),
            nullif(missing_cols, lit("")).alias("missing_columns"),
            struct(*field_indices).alias("places"),
            *setting_cols,
        )
    )
    # Wrapping a value in a generator makes Spark evaluate it once, however many downstream expressions use it.
    lines = lookup_join(files.records, layouts, [files.key])
    fields_df = lines.withColumn("fields", explode(array(_split_fields(col("line")))))
    selected_fields = (
        null_if_missing(get("fields", col("places")[name])).alias(name)
        for name in names
    )
    columns = inline(array(struct(*selected_fields)))
    return layouts.drop("places"), fields_df.select(
        files.key, "line_no", "line", "missing_columns", *setting_cols, columns
    )


def _split_lines(text: str) -> Column:
    """Split into lines without terminators, leaving trailing empty strings. A single-character delimiter avoids a regex."""
    return split(replace(concat(text, lit("\n")), lit("\r\n"), lit("\n")), "\n")


def _first_nonempty_line(text: str) -> Column:
    """Return the first non-empty line, or null if there is none."""
    return nullif(
        regexp_extract(
            text, rf"{_HEADER_PREFIX_PATTERN}([^\n]*?)(?:{_LINE_END_PATTERN}|\z)", 1
        ),
        lit(""),
    )


def _count_leading_blank_lines(text: str) -> Column:
    return regexp_count(regexp_extract(text, _HEADER_PREFIX_PATTERN, 0), lit("\n"))


def _split_fields(line: Column) -> Column:
    """Split on commas outside quotes and unquote the fields. A field counts as quoted only if fully enclosed in quotes.

    Unquoting the array rather than each column keeps the generated code small enough for the JVM to compile.
    """
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN))
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unquoted).otherwise(field)
