"""Parse and validate count files, and compare their revisions."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    coalesce,
    col,
    count,
    explode,
    lit,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from counterflow.functions.clock import parse_timestamp
from counterflow.functions.counts import (
    COUNT_COLUMNS,
    READING_COLUMNS,
    READING_SCHEMA,
    bike_total,
)
from counterflow.functions.notations import date_format_mask, parse_preferred_timestamp
from counterflow.operators.joins import lookup_join
from counterflow.operators.ordering import latest_per_key, with_preceding_aggregates
from counterflow.sinks.notices import warn_about
from counterflow.sources.csv_files import CsvFiles, bind_columns
from counterflow.sources.manifest import TIME_FORMAT, get_distinct_time_formats
from counterflow.sources.tables import SOURCE_COLUMN_MAPPING
from counterflow.workspace import staged

VALID = "valid"

# Optional per-file setting: infer the timestamp format by trying every supported format.
INFERRING = "inferring"

# Optional columns. Missing or unparseable values become null and never invalidate a record.
COORDINATE_NAMES = {"OST": "ost", "NORD": "nord"}
RECORD_SCHEMA = f"{READING_SCHEMA}, ost int, nord int"

_STATION_ID_PATTERN = r"\A-?\d{1,18}\z"
_COUNT_PATTERN = r"\A-?\d+(\.\d+)?\z"


def bind_count_columns(files: CsvFiles) -> tuple[DataFrame, DataFrame]:
    """Return each file's layout and its records as strings, using the library's column names."""
    layouts, raw_df = bind_columns(
        files,
        [*SOURCE_COLUMN_MAPPING, *COORDINATE_NAMES],
        required=list(SOURCE_COLUMN_MAPPING),
    )
    return layouts, raw_df.withColumnsRenamed(SOURCE_COLUMN_MAPPING | COORDINATE_NAMES)


def parse_records(files: CsvFiles) -> tuple[DataFrame, DataFrame]:
    """Return each file's layout and its typed records. Invalid records also have a `reason` and `raw_line`.

    For files with `inferring` set, `notations` is a bitmask of the formats that match a record's timestamp, and
    `ts` is parsed with the first match.
    """
    layouts, raw_df = bind_count_columns(files)
    typed_cols = {
        field.name: col(field.name).try_cast(field.dataType)
        for field in StructType.fromDDL(RECORD_SCHEMA)
    }
    parsed_ts = _parse_declared_time(get_distinct_time_formats(layouts))
    if INFERRING in raw_df.columns:
        raw_df = raw_df.withColumn(
            "notations", when(col(INFERRING), date_format_mask(col("ts")))
        )
        parsed_ts = when(
            col(INFERRING), parse_preferred_timestamp(col("ts"), col("notations"))
        ).otherwise(parsed_ts)
        typed_cols["notations"] = col("notations")
    columns = (
        value.alias(name) for name, value in (typed_cols | {"ts": col("time")}).items()
    )
    reason = _first_validation_error(col("time").isNotNull()).alias("reason")
    records = raw_df.withColumn("time", parsed_ts).select(
        files.key, "line_no", "line", reason, *columns
    )
    return layouts, records.withColumn(
        "raw_line", when(col("reason").isNotNull(), col("line"))
    ).drop("line")


def validate(files: CsvFiles) -> DataFrame:
    """Return a `verdict` per file, with its missing columns or its total and invalid record counts."""
    return _compute_verdicts(files.key, *parse_records(files))


def check_files(
    files: CsvFiles, ids: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Eagerly parse every record once, and return a verdict per file and the valid records of all files.

    If a DataFrame of distinct `ids` is given, records of other counters are dropped right after validation.
    Invalid ones still count against their file, and all of them contribute to timestamp format inference.
    """
    layouts, records = parse_records(files)
    is_valid = is_selected = col("reason").isNull()
    if ids is not None:
        flagged_df = lookup_join(
            records,
            ids.select("station_id", lit(True).alias("wanted")),
            ["station_id"],
            "left",
        )
        affects_verdict = (
            (~is_valid | col("notations").isNotNull())
            if "notations" in records.columns
            else ~is_valid
        )
        records = flagged_df.filter(col("wanted") | affects_verdict).select(
            *records.columns, "wanted"
        )
        is_selected = is_valid & col("wanted")
    records = staged(records.drop("raw_line"))
    verdicts = _compute_verdicts(files.key, layouts, records).drop("n_records")
    return verdicts, records.filter(is_selected).drop("reason", "wanted")


def read_count_files(files: CsvFiles, folder: str | None = None) -> DataFrame:
    """Return the readings of all valid files. A file with any error is rejected entirely and reported in `folder`."""
    verdicts, readings = check_files(files)
    rejected_files = staged(verdicts.filter(col("verdict") != VALID))
    warn_about(rejected_files, "Rejected count file", folder)
    accepted_readings = lookup_join(
        readings, rejected_files.select(files.key), [files.key], "left_anti"
    )
    return accepted_readings.select(files.key, "line_no", *READING_COLUMNS)


def diff_revisions(files: CsvFiles, response_urls: DataFrame) -> DataFrame:
    """Return the readings added, changed or removed between consecutive valid versions of each URL.

    `files` are keyed by `response_id`, and `response_urls` maps each one to its `url`. Values are compared after
    casting, so differences in formatting, quoting and column order are ignored.
    """
    verdicts, readings = check_files(files)
    versions = response_urls.select("response_id", "url").join(
        verdicts.filter(col("verdict") == VALID), "response_id"
    )
    pair_cols = ["response_id", "previous_response_id"]
    version_pairs = (
        with_preceding_aggregates(
            versions,
            ["response_id"],
            ["url"],
            maxima={"previous_response_id": col("response_id")},
        )
        .select(*pair_cols)
        .dropna()
    )
    # A version takes part in up to two comparisons: as the new side of one and the old side of the next.
    exploded_pairs = version_pairs.select(
        *pair_cols, explode(array(*pair_cols)).alias("version")
    )
    timestamped_df = readings.filter(col("ts").isNotNull()).withColumnRenamed(
        "response_id", "version"
    )
    key_cols = [*pair_cols, "station_id", "ts"]
    latest_readings = latest_per_key(
        lookup_join(timestamped_df, exploded_pairs, ["version"]),
        [*key_cols, "version"],
        "line_no",
        COUNT_COLUMNS,
    )

    def get_version_counts(version_col: str) -> Column:
        return F.max(
            when(
                col("version") == col(version_col),
                struct(*COUNT_COLUMNS, bike_total().alias("total")),
            )
        )

    old, new = col("old"), col("new")
    change_kind = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return (
        latest_readings.groupBy(*key_cols)
        .agg(
            get_version_counts("previous_response_id").alias("old"),
            get_version_counts("response_id").alias("new"),
        )
        .filter(~old.eqNullSafe(new))
        .select(
            *key_cols,
            change_kind.alias("change_kind"),
            old.total.alias("old_total"),
            new.total.alias("new_total"),
        )
    )


def _parse_declared_time(patterns: list[str]) -> Column:
    """Parse `ts` with its declared format, or the default format if none is declared.

    Each pattern gets its own branch because Spark builds a formatter once for a literal but per row for a column.
    """
    raw_ts = col("ts")
    declared_format = col(TIME_FORMAT)
    if not patterns:
        return parse_timestamp(raw_ts)
    branches = (
        when(declared_format == pattern, parse_timestamp(raw_ts, lit(pattern)))
        for pattern in patterns
    )
    return coalesce(when(declared_format.isNull(), parse_timestamp(raw_ts)), *branches)


def _compute_verdicts(key: str, layouts: DataFrame, records: DataFrame) -> DataFrame:
    inference_cols = [name for name in records.columns if name == "notations"]
    file_stats = records.groupBy(key).agg(
        count("*").alias("n_records"),
        count("reason").alias("n_bad"),
        F.min(when(col("reason").isNotNull(), col("line_no"))).alias("first_bad_line"),
        *(bit_and(name).alias(name) for name in inference_cols),
    )
    has_valid_header = col("has_header") & col("missing_columns").isNull()
    verdict = (
        when(~col("has_header"), "empty")
        .when(~has_valid_header, "missing_column")
        .when(col("n_bad") > 0, "bad_records")
        .otherwise(VALID)
    )
    return layouts.join(file_stats, key, "left").select(
        key,
        verdict.alias("verdict"),
        "missing_columns",
        *(
            when(has_valid_header, zeroifnull(name)).alias(name)
            for name in ("n_records", "n_bad")
        ),
        when(has_valid_header, col("first_bad_line")).alias("first_bad_line"),
        *inference_cols,
    )


def _first_validation_error(is_valid_ts: Column) -> Column:
    """Return a raw record's first validation error, or null. The ID is required; timestamp and counts may be null."""
    return (
        when(col("missing_columns").isNotNull(), "missing_column")
        .when(
            col("station_id").isNull() | ~col("station_id").rlike(_STATION_ID_PATTERN),
            "bad_id",
        )
        .when(col("ts").isNotNull() & ~is_valid_ts, "bad_time")
        .when(
            reduce(or_, (~col(name).rlike(_COUNT_PATTERN) for name in COUNT_COLUMNS)),
            "bad_count",
        )
    )
