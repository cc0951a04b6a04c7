"""Schemas and readers for the input tables in a data directory, each stored as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from counterflow.functions.counts import COUNT_COLUMNS, nan_to_null
from counterflow.functions.text import normalize_direction, strip_name
from counterflow.sources.csv_files import CsvFiles, from_bodies
from counterflow.sources.recordings import is_http_success

# Maps the source column names of a reading to the names used in this library.
SOURCE_COLUMN_MAPPING = {
    "FK_STANDORT": "station_id",
    "DATUM": "ts",
    "VELO_IN": "bike_in",
    "VELO_OUT": "bike_out",
    "FUSS_IN": "foot_in",
    "FUSS_OUT": "foot_out",
}

# The columns of the counter register and their types.
REGISTER_TYPES = {
    "objectid": "bigint",
    "id1": "bigint",
    "fk_zaehler": "string",
    "abkuerzung": "string",
    "bezeichnung": "string",
    "von": "bigint",
    "bis": "bigint",
    "richtung_in": "string",
    "richtung_out": "string",
    "korrekturfaktor": "double",
    "status": "string",
    "has_geschwindigkeit": "int",
    "velo": "int",
    "fuss": "int",
    "geometry": "string",
}

_MEASUREMENT_SCHEMA = "fk_standort bigint, datum timestamp_ntz, velo_in float, velo_out float, fuss_in float, fuss_out float"

SCHEMAS = {
    "counter_readings": f"row_no bigint, file_name string, {_MEASUREMENT_SCHEMA}, ost int, nord int",
    "live_readings": f"message_id bigint, received_at timestamp_ntz, {_MEASUREMENT_SCHEMA}",
    "counter_register": ", ".join(
        f"{name} {data_type}" for name, data_type in REGISTER_TYPES.items()
    ),
    "station_requests": "request_no bigint, report_prefix string, site_name string, direction_out string",
    "source_manifest": "entry_no bigint, tier string, source_name string, url string",
    "feed_responses": "response_id bigint, served_at timestamp_ntz, url string, http_status int, body string",
    "register_exports": "export_id bigint, file_name string, body string",
    "counter_districts": "fk_standort bigint, district_id bigint",
    "district_weather": (
        "observation_id bigint, district_id bigint, weather_date date, rain_mm double, temperature_c double"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, without transformations."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived readings. `row_no` is the load order and `file_name` is the yearly source file."""
    return project_counts(
        read_table(spark, data_dir, "counter_readings"),
        keep=("row_no", "file_name", "ost", "nord"),
    )


def live_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the live feed messages. `message_id` increases in arrival order; redeliveries produce duplicate rows."""
    return project_counts(
        read_table(spark, data_dir, "live_readings"), keep=("message_id", "received_at")
    )


def register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the counter register, one row per deployment, with cleaned lookup columns."""
    return clean_register(read_table(spark, data_dir, "counter_register"))


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the requested site names and outbound directions, exactly as users entered them."""
    return read_table(spark, data_dir, "station_requests")


def read_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the configured CSV sources and their tiers."""
    return read_table(spark, data_dir, "source_manifest")


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the recorded HTTP responses for each URL. A higher `response_id` is more recent."""
    return read_table(spark, data_dir, "feed_responses")


def districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the mapping from `station_id` to `district_id`."""
    return read_table(spark, data_dir, "counter_districts").withColumnRenamed(
        "fk_standort", "station_id"
    )


def weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read daily rainfall and temperature per district. A higher `observation_id` supersedes a lower one."""
    return read_table(spark, data_dir, "district_weather")


def read_downloaded_files(spark: SparkSession, data_dir: str) -> CsvFiles:
    """Read the body of each successful response as a count file, keyed by `response_id`."""
    return from_bodies(
        read_responses(spark, data_dir).filter(is_http_success()), "response_id"
    )


def read_register_exports(spark: SparkSession, data_dir: str) -> CsvFiles:
    """Read the raw CSV exports of the register, keyed by `export_id`. A higher id is more recent."""
    return from_bodies(read_table(spark, data_dir, "register_exports"), "export_id")


def project_counts(raw_readings: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Select the `keep` columns and the six renamed measurement columns. Missing counts are null, never NaN."""
    measurement_columns = (
        (nan_to_null(source) if target in COUNT_COLUMNS else col(source)).alias(target)
        for source, target in SOURCE_COLUMN_MAPPING.items()
    )
    return raw_readings.select(*keep, *measurement_columns)


def clean_register(entries: DataFrame) -> DataFrame:
    """Add the cleaned lookup columns `station_id`, `site_name` and `direction_out`."""
    return entries.withColumns(
        {
            "station_id": col("id1"),
            "site_name": strip_name("bezeichnung"),
            "direction_out": normalize_direction("richtung_out"),
        }
    )
