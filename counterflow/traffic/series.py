"""Per-station time series of bike totals, with no merging, resampling or gap filling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    col,
    collect_list,
    count,
    element_at,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
)

from counterflow.functions.clock import seconds_between
from counterflow.functions.counts import READING_COLUMNS, bike_total
from counterflow.functions.numbers import integer_divide
from counterflow.operators.joins import lookup_join
from counterflow.operators.ordering import with_row_number
from counterflow.traffic.totals import filter_timestamped_readings

DOCUMENT_SCHEMA = "station_id bigint, reading_date date, points array<struct<ts: timestamp_ntz, total: double>>"


def with_total(readings: DataFrame) -> DataFrame:
    """Add a bike `total` column, which is 0 for readings with no bike counts."""
    return readings.withColumn("total", bike_total())


def number_series_points(readings: DataFrame) -> DataFrame:
    """Number each station's points by timestamp, then total, with null timestamps last."""
    points = with_total(readings).select("station_id", "ts", "total", "row_no")
    order_by = [asc_nulls_last("ts"), "total", "row_no"]
    return with_row_number(points, "point_no", order_by, ["station_id"]).select(
        "station_id", "point_no", "ts", "total"
    )


def paginate_series(readings: DataFrame, page_size: int = 1000) -> DataFrame:
    """Collect each station's timestamped readings into sorted `points` arrays, paginated to bound row size."""
    page_no = integer_divide(col("point_no") - 1, page_size) + 1
    return (
        number_series_points(filter_timestamped_readings(readings))
        .groupBy("station_id", page_no.alias("page_no"))
        .agg(_collect_sorted_points())
    )


def build_daily_documents(readings: DataFrame) -> DataFrame:
    """Build one sorted `points` array per station and day, the unit that a web chart loads."""
    return (
        with_total(filter_timestamped_readings(readings))
        .groupBy("station_id", "reading_date")
        .agg(_collect_sorted_points())
    )


def summarize_points(documents: DataFrame) -> DataFrame:
    """Replace each `points` array with its size, first and last points, and sum of totals."""
    first = element_at("points", 1)
    last = element_at("points", -1)
    return documents.select(
        *(name for name in documents.columns if name != "points"),
        size("points").cast("bigint").alias("n_points"),
        first.ts.alias("first_ts"),
        first.total.alias("first_total"),
        last.ts.alias("last_ts"),
        last.total.alias("last_total"),
        aggregate("points", lit(0.0), lambda acc, point: acc + point.total).alias(
            "sum_total"
        ),
    )


def compute_pixel_envelope(series: DataFrame, width: int = 2100) -> DataFrame:
    """Downsample each (`ts`, `total`) series to its first, last, minimum and maximum values per pixel column.

    The resulting line chart looks the same as that of the full series (M4, Jugel et al., VLDB 2014).
    """
    points = filter_timestamped_readings(series)
    time_spans = points.groupBy("station_id").agg(
        F.min("ts").alias("origin"),
        (seconds_between(F.min("ts"), F.max("ts")) + 1).alias("span"),
    )
    pixel = integer_divide(
        seconds_between(col("origin"), col("ts")) * width, col("span")
    ).cast("int")
    return (
        lookup_join(points, time_spans, ["station_id"])
        .groupBy("station_id", pixel.alias("pixel"))
        .agg(
            count("*").alias("n_points"),
            F.min("total").alias("min_total"),
            F.max("total").alias("max_total"),
            F.min(
                struct(col("ts").alias("first_ts"), col("total").alias("first_total"))
            ).alias("first"),
            F.max(
                struct(col("ts").alias("last_ts"), col("total").alias("last_total"))
            ).alias("last"),
        )
        .select(
            "station_id",
            "pixel",
            "n_points",
            "min_total",
            "max_total",
            "first.*",
            "last.*",
        )
    )


def get_first_appearances(readings: DataFrame) -> DataFrame:
    """Return the minimum `row_no` per station as `first_row_no`."""
    return readings.groupBy("station_id").agg(F.min("row_no").alias("first_row_no"))


def get_distinct_stations(readings: DataFrame) -> DataFrame:
    """Return the distinct stations with their `position` in order of first appearance."""
    return with_row_number(
        get_first_appearances(readings), "position", ["first_row_no"]
    ).select("position", "station_id")


def shape(readings: DataFrame) -> DataFrame:
    """Return a single row with the row count and the number of reading columns."""
    return readings.agg(
        count("*").alias("n_rows"), lit(len(READING_COLUMNS)).alias("n_columns")
    )


def preview_readings(readings: DataFrame, n_rows: int = 5) -> DataFrame:
    """Return the first `n_rows` readings in load order. Each task emits only its local top N."""
    head = readings.select("row_no", *READING_COLUMNS).orderBy("row_no").limit(n_rows)
    collected = head.agg(sort_array(collect_list(struct("*"))).alias("head"))
    return collected.select(posexplode("head").alias("offset", "reading")).select(
        (col("offset") + 1).alias("position"),
        *(f"reading.{name}" for name in READING_COLUMNS),
    )


def _collect_sorted_points():
    return sort_array(collect_list(struct("ts", "total"))).alias("points")
