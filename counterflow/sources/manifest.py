"""The manifest of count sources. `static` sources cover completed years; `dynamic` sources are still being updated."""

from collections.abc import Mapping
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, when

from counterflow.operators.ordering import with_row_number
from counterflow.sources.tables import SCHEMAS
from counterflow.storage import StoragePath

STATIC = "static"
DYNAMIC = "dynamic"
# In increasing order of precedence: if a source name is in both tiers, the later tier overrides the earlier.
TIERS = (STATIC, DYNAMIC)

# Optional column: the Spark datetime pattern of a source's timestamps, `INFER`, or null for the ISO default.
TIME_FORMAT = "time_format"
INFER = "infer"

Source = str | Mapping[str, str]


def create_manifest_from_config(
    spark: SparkSession,
    data_sources: Mapping[str, Mapping[str, Source] | None],
    default_format: str | None = None,
) -> DataFrame:
    """Build a manifest DataFrame from `{tier: {name: source}}`. A missing tier is treated as empty.

    A source is a URL, a path, or a mapping with a `url` and an optional `time_format`. Paths without a scheme are
    resolved against Spark's default filesystem. Sources that declare no format use `default_format`.
    """
    rows = []
    for tier in TIERS:
        for name, source in (data_sources.get(tier) or {}).items():
            url, time_format = (
                (source, None)
                if isinstance(source, str)
                else (source["url"], source.get(TIME_FORMAT))
            )
            url = url if urlparse(url).scheme else StoragePath(spark, url).uri()
            rows.append(
                (len(rows) + 1, tier, str(name), url, time_format or default_format)
            )
    return spark.createDataFrame(
        rows, f"{SCHEMAS['source_manifest']}, {TIME_FORMAT} string"
    )


def has_time_format_column(df: DataFrame) -> bool:
    return TIME_FORMAT in df.columns


def with_time_format(sources: DataFrame) -> DataFrame:
    """Add a null `time_format` column if it is missing."""
    return (
        sources
        if has_time_format_column(sources)
        else sources.withColumn(TIME_FORMAT, lit(None).cast("string"))
    )


def get_distinct_time_formats(sources: DataFrame) -> list[str]:
    """Collect the distinct time formats to the driver. Cardinality is low regardless of the number of sources."""
    if not has_time_format_column(sources):
        return []
    return sorted(
        fmt for (fmt,) in sources.select(TIME_FORMAT).dropna().distinct().collect()
    )


def get_active_sources(manifest: DataFrame) -> DataFrame:
    """Return one row per `source_name` with the `url` to read. A dynamic entry overrides a static one."""

    def get_tier_value(tier: str, column: str) -> Column:
        return F.max(when(col("tier") == tier, col(column)))

    static_url = get_tier_value(STATIC, "url")
    dynamic_url = get_tier_value(DYNAMIC, "url")
    entry_no = coalesce(
        get_tier_value(STATIC, "entry_no"), get_tier_value(DYNAMIC, "entry_no")
    )
    time_format = max_by(TIME_FORMAT, col("tier") == DYNAMIC).alias(TIME_FORMAT)
    return (
        manifest.filter(col("tier").isin(*TIERS))
        .groupBy("source_name")
        .agg(
            when(dynamic_url.isNotNull(), DYNAMIC).otherwise(STATIC).alias("tier"),
            coalesce(dynamic_url, static_url).alias("url"),
            when(dynamic_url.isNotNull(), static_url).alias("replaced_url"),
            struct(
                static_url.isNull().alias("dynamic_only"), entry_no.alias("entry_no")
            ).alias("load_order"),
            *([time_format] if has_time_format_column(manifest) else []),
        )
    )


def get_ordered_sources(manifest: DataFrame) -> DataFrame:
    """Return the active sources with a zero-based `source_ordinal` that follows load order."""
    numbered_sources = with_row_number(
        get_active_sources(manifest), "place", ["load_order"]
    )
    return numbered_sources.select(
        "source_name",
        (col("place") - 1).alias("source_ordinal"),
        "tier",
        "url",
        "replaced_url",
    )
