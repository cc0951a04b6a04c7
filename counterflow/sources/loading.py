"""Load the count files listed in a manifest. Notices are written to `folder`, the calling job's output folder."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_and,
    coalesce,
    col,
    get,
    lit,
    min_by,
    nullif,
    size,
    struct,
    when,
    zeroifnull,
)

from counterflow.functions.notations import (
    is_valid_datetime_pattern,
    date_formats_from_mask,
    timestamp_for_format,
)
from counterflow.operators.joins import lookup_join
from counterflow.operators.ordering import with_row_number
from counterflow.sinks.notices import warn_about
from counterflow.sources.count_files import INFERRING, VALID, check_files
from counterflow.sources.csv_files import CsvFiles
from counterflow.sources.fetching import Fetched, fetch
from counterflow.sources.manifest import (
    INFER,
    TIME_FORMAT,
    get_active_sources,
    get_distinct_time_formats,
    with_time_format,
)
from counterflow.sources.recordings import is_http_success
from counterflow.workspace import staged

_LINES_PER_FILE = 2**34
_ERROR_DETAIL_COLUMNS = (
    "http_status",
    "file_path",
    "missing_columns",
    "first_bad_line",
)


@dataclass(frozen=True)
class ValidatedSources:
    """The result of `read_sources`.

    `sources` has one row per source, with its `verdict` and latest `response_id`. If the timestamp format was
    inferred, `date_format` holds it and `ambiguous` indicates whether other formats also match. `files` has one row
    per file of each valid source.
    """

    sources: DataFrame
    files: DataFrame
    records: DataFrame
    key: str

    def readings(self, files: DataFrame | None = None) -> DataFrame:
        """Return the readings of the given `files` (all by default), with `line_no` and the file-level columns."""
        readings = lookup_join(
            self.records, self.files if files is None else files, [self.key]
        )
        if "notations" in readings.columns:
            readings = readings.withColumn(
                "ts", timestamp_for_format(col("notation"), col("ts"), col("notations"))
            )
        return readings.drop("notations", "notation", "parsing")


def read_sources(
    sources: DataFrame,
    fetched: Fetched,
    ids: DataFrame | None = None,
    folder: str | None = None,
) -> ValidatedSources:
    """Parse the `fetched` content, and report each source that failed to fetch or has an invalid count file.

    A URL shared by several sources is parsed once per distinct `time_format`. An invalid pattern rejects only the
    source that declares it. A source that requests inference uses the first format matching every timestamp in all
    its files. It is reported as ambiguous if several formats match, and rejected if none does.
    """
    formats = get_distinct_time_formats(sources)
    invalid_formats = [
        fmt
        for fmt in formats
        if fmt != INFER and not is_valid_datetime_pattern(sources.sparkSession, fmt)
    ]
    has_invalid_format = col(TIME_FORMAT).isin(invalid_formats).eqNullSafe(True)
    source_responses = lookup_join(
        with_time_format(sources), fetched.answers, ["url"], "left"
    )
    files = fetched.files()
    if formats:
        parsing_key = struct(
            "response_id",
            array_position(lit(formats), col(TIME_FORMAT)).alias("format_no"),
        )
        source_responses = staged(source_responses.withColumn("parsing", parsing_key))
        files = _expand_by_format(
            files,
            source_responses.filter(~has_invalid_format),
            inferring=INFER in formats,
        )
    verdicts, records = check_files(files, ids)
    verdict = (
        when(has_invalid_format, "bad_time_format")
        .when(col("http_status").isNull(), "no_response")
        .when(~is_http_success(), "http_error")
        .otherwise(coalesce("verdict", lit("empty")))
    )
    source_struct = struct(*sources.columns)
    file_verdicts = staged(
        source_responses.join(verdicts, files.key, "left").withColumns(
            {"verdict": verdict, "source": source_struct}
        )
    )

    summary = _validate_sources(file_verdicts)
    notice_cols = ("source.source_name", "source.url")
    warn_about(
        summary.filter(col("verdict") != VALID).select(
            *notice_cols, "verdict", "fault.*"
        ),
        "Skipped source",
        folder,
    )
    if INFER in formats:
        warn_about(
            summary.filter("ambiguous").select(*notice_cols, "date_format", "fitting"),
            "Ambiguous times",
            folder,
        )
    inferred_format = col("date_format").alias("notation")
    valid_files = file_verdicts.join(
        summary.filter(col("verdict") == VALID).select("source", inferred_format),
        "source",
    )
    return ValidatedSources(
        summary.select(
            "source.*", "response_id", "verdict", "date_format", "ambiguous"
        ),
        valid_files.select(
            *dict.fromkeys([*sources.columns, "response_id", files.key, "notation"])
        ),
        records,
        files.key,
    )


def load_counts(
    sources: DataFrame,
    ids: DataFrame | None = None,
    recorded: DataFrame | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Load readings for the counters in `ids` (all by default), with `response_id`, `line_no` and the source columns.

    Readings are not deduplicated, and a URL listed under two source names is loaded under both.
    """
    return read_sources(sources, fetch(sources, recorded), ids, folder).readings()


def with_load_order(readings: DataFrame) -> DataFrame:
    """Add `row_no`, a struct sort key of source, file and line. Requires `load_order` from `get_active_sources`."""
    return readings.withColumn("row_no", struct("load_order", "response_id", "line_no"))


def load_with_row_numbers(
    manifest: DataFrame, recorded: DataFrame | None = None, folder: str | None = None
) -> DataFrame:
    """Load both tiers with an integer `row_no` that increases in source and line order but is not consecutive."""
    sources = get_active_sources(manifest)
    validated = read_sources(sources, fetch(sources, recorded), folder=folder)
    files = with_row_number(validated.files, "file_no", ["load_order", "response_id"])
    return validated.readings(files).withColumn(
        "row_no", (col("file_no") - 1) * _LINES_PER_FILE + col("line_no")
    )


def _expand_by_format(
    files: CsvFiles, source_responses: DataFrame, inferring: bool
) -> CsvFiles:
    """Return one copy of each file per requested time format, keyed by `parsing` and with that format's settings."""
    file_formats = staged(
        source_responses.select("response_id", "parsing", TIME_FORMAT).distinct()
    )
    pattern = nullif(TIME_FORMAT, lit(INFER)).alias(TIME_FORMAT)
    inference_cols = (
        [col(TIME_FORMAT).eqNullSafe(INFER).alias(INFERRING)] if inferring else []
    )
    files = files.keyed_by("parsing", file_formats)
    return replace(
        files,
        headers=files.headers.join(
            file_formats.select("parsing", pattern, *inference_cols), "parsing"
        ),
    )


def _validate_sources(file_verdicts: DataFrame) -> DataFrame:
    """Derive a verdict per `source` from its first invalid file and the timestamp formats that match all its files."""
    error_details = struct(
        *(name for name in _ERROR_DETAIL_COLUMNS if name in file_verdicts.columns)
    )
    invalid_response_id = when(col("verdict") != VALID, zeroifnull("response_id"))
    format_mask = (
        bit_and("notations")
        if "notations" in file_verdicts.columns
        else lit(None).cast("int")
    )
    summary = file_verdicts.groupBy("source").agg(
        F.max("response_id").alias("response_id"),
        min_by("verdict", invalid_response_id).alias("verdict"),
        min_by(error_details, invalid_response_id).alias("fault"),
        format_mask.alias("notations"),
    )
    verdict = coalesce(
        "verdict", when(col("notations") == 0, "mixed_time_formats").otherwise(VALID)
    )
    matching_formats = date_formats_from_mask(when(verdict == VALID, col("notations")))
    return summary.withColumns(
        {
            "verdict": verdict,
            "fitting": matching_formats,
            "date_format": get(matching_formats, 0),
            "ambiguous": size(matching_formats) > 1,
        }
    )
