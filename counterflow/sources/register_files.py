"""Read CSV exports of the counter register."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from counterflow.functions.numbers import parse_real_number, parse_whole_number
from counterflow.sinks.notices import warn_about
from counterflow.sources.csv_files import CsvFiles, bind_columns
from counterflow.sources.tables import REGISTER_TYPES, clean_register

# Required source columns, mapped to their names after cleaning.
LOOKUP_COLUMNS = {
    "id1": "station_id",
    "bezeichnung": "site_name",
    "richtung_out": "direction_out",
}


def read_raw_register_records(
    files: CsvFiles, notices_dir: str | None = None
) -> DataFrame:
    """Read register records as strings. Files missing a lookup column are skipped and reported in `notices_dir`."""
    layouts, raw_records = bind_columns(
        files, list(REGISTER_TYPES), required=list(LOOKUP_COLUMNS)
    )
    missing_columns = when(col("has_header"), col("missing_columns")).otherwise(
        ",".join(LOOKUP_COLUMNS)
    )
    rejected_files = layouts.select(
        files.key, missing_columns.alias("missing_columns")
    ).dropna()
    warn_about(rejected_files, "Rejected register file", notices_dir)
    return raw_records.filter(col("missing_columns").isNull()).select(
        files.key, "line_no", *REGISTER_TYPES
    )


def read_register_files(files: CsvFiles, notices_dir: str | None = None) -> DataFrame:
    """Parse and clean the records of all valid files. Values that fail type conversion become null."""
    typed_columns = (
        _parse_number(col(name), data_type).alias(name)
        for name, data_type in REGISTER_TYPES.items()
    )
    return clean_register(
        read_raw_register_records(files, notices_dir).select(
            files.key, "line_no", *typed_columns
        )
    )


def _parse_number(text: Column, data_type: str) -> Column:
    if data_type == "string":
        return text
    return (
        parse_real_number(text)
        if data_type == "double"
        else parse_whole_number(text, data_type)
    )
