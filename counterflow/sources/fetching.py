"""Fetch source content for parsing from the network, storage or recorded responses."""

from abc import ABC, abstractmethod
from dataclasses import dataclass, replace

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    concat,
    count,
    isnull,
    lit,
    lower,
    regexp_extract,
    sha2,
    substring_index,
    when,
)

from counterflow.functions.checksums import checksum
from counterflow.operators.joins import lookup_join
from counterflow.operators.ordering import with_row_number
from counterflow.sources import csv_files, downloads, stored_files
from counterflow.sources.csv_files import CsvFiles
from counterflow.sources.downloads import (
    HTTP_OK,
    KNOWN_STAMP,
    HTTP_NOT_MODIFIED,
    WEB_SCHEMES,
    landed_file_name,
)
from counterflow.sources.recordings import is_http_success
from counterflow.storage import StoragePath
from counterflow.workspace import new_scratch_path, staged


@dataclass(frozen=True)
class Fetched(ABC):
    """A fetch result. `answers` holds `url`, `response_id` and `http_status`; `content` holds each `response_id`'s payload."""

    answers: DataFrame
    content: DataFrame

    def only(self, sources: DataFrame) -> "Fetched":
        """Filter to the responses for the URLs in `sources`. All other content is excluded from further processing."""
        responses = staged(
            lookup_join(self.answers, sources.select("url"), ["url"], "left_semi")
        )
        content = lookup_join(
            self.content, responses.select("response_id"), ["response_id"], "left_semi"
        )
        return replace(self, answers=responses, content=content)

    @abstractmethod
    def files(self) -> CsvFiles:
        """Return the successful responses as CSV files, keyed by `response_id`."""

    @abstractmethod
    def digests(self) -> DataFrame:
        """Return the latest `response_id` and a `digest` of the raw bytes for each fully fetched `url`.

        An optional `stamp` lets a later fetch detect unchanged content. URLs detected as unchanged have a null digest.
        """


class _FetchedBodies(Fetched):
    def files(self) -> CsvFiles:
        return csv_files.from_bodies(self.content, "response_id")

    def digests(self) -> DataFrame:
        null_stamp = lit(None).cast("string").alias("stamp")
        return self.content.select(
            "url", "response_id", sha2("body", 256).alias("digest"), null_stamp
        )


class _FetchedBlocks(Fetched):
    def files(self) -> CsvFiles:
        return csv_files.from_blocks(self.content, "response_id")

    def digests(self) -> DataFrame:
        """Compute digests as checksums over numbered blocks, since SHA-256 would force each file through a single task."""
        file_checksums = self.content.groupBy("response_id").agg(
            checksum("block_no", "content").alias("of_file")
        )
        was_read = bool_and(col("http_status") != HTTP_NOT_MODIFIED)
        url_digests = (
            self.answers.join(file_checksums, "response_id", "left")
            .groupBy("url")
            .agg(
                F.max("response_id").alias("response_id"),
                when(
                    was_read, checksum(substring_index("file_path", "/", -1), "of_file")
                ).alias("digest"),
                F.max("url_stamp").alias("stamp"),
                bool_and(is_http_success().eqNullSafe(True)).alias("is_complete"),
            )
        )
        return url_digests.filter("is_complete").drop("is_complete")


def fetch(sources: DataFrame, recorded: DataFrame | None = None) -> Fetched:
    """Fetch each distinct `url` once. Storage paths are read in place and produce one response per file.

    Content is materialized on read, so validation and loading see the same bytes. A URL whose stamp still matches
    the `known_stamp` of all its sources is reported as `HTTP_NOT_MODIFIED`, and its content is not transferred.
    """
    urls = sources.select("url")
    if recorded is not None:
        responses = lookup_join(recorded, urls, ["url"], "left_semi")
        return _FetchedBodies(
            responses.select("url", "response_id", "http_status"),
            responses.filter(is_http_success()),
        )

    url_paths = staged(_resolve_url_paths(_distinct_urls(sources)))
    file_listing = staged(stored_files.list_files(url_paths))
    spark_files, globs = _list_files_with_spark(file_listing.filter("needs_spark"))
    files = file_listing.filter(~col("needs_spark")).unionByName(
        spark_files, allowMissingColumns=True
    )
    url_files = staged(
        _with_url_stamp(url_paths, file_listing).join(files, "path", "left")
    )
    responses = staged(with_row_number(url_files, "response_id", ["url", "file_path"]))

    needs_direct_read = ~col("needs_spark") & ~col("http_status").eqNullSafe(
        HTTP_NOT_MODIFIED
    )
    direct_read_files = responses.filter(needs_direct_read).withColumnRenamed(
        "response_id", "file_id"
    )
    blocks = stored_files.read_blocks(direct_read_files).withColumnRenamed(
        "file_id", "response_id"
    )
    blocks = blocks.withColumn("content", col("content").cast("string"))
    if globs:
        lines = csv_files.line_blocks(urls.sparkSession, globs)
        key_mapping = responses.filter(col("needs_spark").isNull()).select(
            "file_path", "response_id"
        )
        blocks = blocks.unionByName(
            lookup_join(lines, key_mapping, ["file_path"]).drop("file_path")
        )
    blocks = csv_files.materialize_blocks(blocks)

    failed_reads = (
        blocks.filter(col("n_lines").isNull())
        .select("response_id", lit(True).alias("is_broken"))
        .distinct()
    )
    status = when(
        isnull("is_broken"),
        coalesce("http_status", when(col("file_path").isNotNull(), HTTP_OK)),
    )
    responses = responses.join(failed_reads, "response_id", "left").withColumn(
        "http_status", status
    )
    return _FetchedBlocks(
        responses.select("url", "response_id", "http_status", "file_path", "url_stamp"),
        blocks,
    )


def _distinct_urls(sources: DataFrame) -> DataFrame:
    """Deduplicate by `url`, keeping `known_stamp` only if all of the URL's sources have the same non-null value."""
    min_stamp = F.min(KNOWN_STAMP)
    common_stamp = when(
        (count(KNOWN_STAMP) == count("*")) & (min_stamp == F.max(KNOWN_STAMP)),
        min_stamp,
    )
    return (
        downloads.with_known_stamp(sources)
        .groupBy("url")
        .agg(common_stamp.alias(KNOWN_STAMP))
    )


def _with_url_stamp(url_paths: DataFrame, file_listing: DataFrame) -> DataFrame:
    """Add `url_stamp`: the ETag for web URLs, or a fingerprint of the file listing for storage paths.

    A storage path whose fingerprint matches `known_stamp` is marked `HTTP_NOT_MODIFIED`.
    """
    is_storage_path = isnull("http_status")
    fingerprint = col("stamp")
    status = coalesce(
        "http_status", when(fingerprint == col(KNOWN_STAMP), HTTP_NOT_MODIFIED)
    )
    return url_paths.join(
        stored_files.compute_path_fingerprints(file_listing), "path", "left"
    ).select(
        "url",
        "path",
        status.alias("http_status"),
        when(is_storage_path, fingerprint).otherwise(col("tag")).alias("url_stamp"),
    )


def _resolve_url_paths(urls: DataFrame) -> DataFrame:
    """Resolve each `url` to a storage `path`. Web URLs are downloaded first, which sets `http_status` and `tag`."""
    spark, url = urls.sparkSession, col("url")
    is_web_url = lower(regexp_extract(url, r"\A\w+:", 0)).isin(*WEB_SCHEMES)
    null_http_cols = lit(None).cast("int").alias("http_status"), lit(None).cast(
        "string"
    ).alias("tag")
    storage_urls = urls.filter(~is_web_url).select(
        url, KNOWN_STAMP, _qualify_path(spark, url).alias("path"), *null_http_cols
    )
    if urls.filter(is_web_url).isEmpty():
        return storage_urls
    folder = StoragePath(spark, new_scratch_path(spark)).uri()
    web_sources = urls.filter(is_web_url).withColumn("source_name", sha2(url, 256))
    downloads_df = downloads.download_changed(web_sources, folder)
    landing_path = when(
        col("n_bytes").isNotNull(), concat(lit(f"{folder}/"), landed_file_name())
    )
    web_urls = downloads_df.withColumns({"path": landing_path, "tag": col("stamp")})
    return web_urls.select(*storage_urls.columns).union(storage_urls)


def _qualify_path(spark: SparkSession, path: Column) -> Column:
    """Resolve a path without a scheme against Spark's default filesystem rather than an executor's local disk."""
    root_uri, working_dir_uri = (
        StoragePath(spark, base_path).uri().rstrip("/") for base_path in ("/", ".")
    )
    prefix = (
        when(path.rlike(r"\A[\w+.-]+:"), "")
        .when(path.startswith("/"), root_uri)
        .otherwise(f"{working_dir_uri}/")
    )
    return concat(prefix, path)


def _list_files_with_spark(paths: DataFrame) -> tuple[DataFrame, list[str]]:
    """List the files under paths that only Spark can open, with a glob for each. Only these are listed on the driver.

    A path that Spark cannot open either yields no files, so its source is reported without failing the others.
    """
    spark, rows, globs = paths.sparkSession, [], {}
    for (path,) in paths.select("path").collect():
        try:
            visible_files = StoragePath(spark, path).visible_files()
        except (Py4JJavaError, IllegalArgumentException):
            continue
        rows += ({"path": path, "file_path": file_path} for file_path in visible_files)
        globs |= visible_files
    files = pa.Table.from_pylist(
        rows, pa.schema({"path": "string", "file_path": "string"})
    )
    return spark.createDataFrame(files), list(globs.values())
