"""Download sources to a landing folder in parallel on the executors, from the network, storage or recorded responses."""

import re
import time
from collections.abc import Callable, Iterator
from contextlib import suppress
from http.client import HTTPException, HTTPResponse
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.request import Request, urlopen

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from counterflow.functions.text import file_name
from counterflow.operators.joins import lookup_join
from counterflow.operators.sizing import num_partitions_by_size
from counterflow.sinks.files import (
    IncompleteContentError,
    open_storage,
    make_transfer_udf,
    get_size_and_digest,
    execute_transfers,
    write_atomically,
)
from counterflow.sources.recordings import is_http_success
from counterflow.storage import StoragePath
from counterflow.workspace import checkpoint_to_shared_storage

CHUNK_BYTES = 2**20
TIMEOUT_SECONDS = 120

# Limits both the number of download attempts and the consecutive requests without progress within an attempt.
MAX_ATTEMPTS = 3
PAUSE_SECONDS = 2

# Any other URL is treated as a storage path that Spark can read.
WEB_SCHEMES = ("http:", "https:", "ftp:")
HTTP_OK = 200
HTTP_NOT_MODIFIED = 304
_HTTP_PARTIAL_CONTENT = 206

# Column holding the ETag or storage fingerprint of the source version that the caller already has.
KNOWN_STAMP = "known_stamp"

# Any callable compatible with `urlopen`.
Opener = Callable[..., HTTPResponse]


class DownloadResult(NamedTuple):
    """The result of a download. `http_status` is None without a complete response; `entity_tag` is set only for strong ETags."""

    http_status: int | None = None
    n_bytes: int | None = None
    entity_tag: str | None = None


def download(
    sources: DataFrame,
    folder: str,
    recorded: DataFrame | None = None,
    opener: Opener | None = None,
) -> DataFrame:
    """Download each source's `url` unchanged to `<source_name>.csv` in `folder`, overwriting any existing copy.

    A failed download writes nothing and does not affect other sources. Runs eagerly and returns
    `sources` with `http_status` (null without a response), `response_id` (for recorded responses) and
    `n_bytes` (null unless a file was written). Pass `opener` to replace `urlopen`, for example to authenticate.
    """
    if recorded is None:
        downloads_df = download_changed(
            with_known_stamp(sources.drop(KNOWN_STAMP)), folder, opener
        )
        return downloads_df.select(
            *sources.columns,
            "http_status",
            lit(None).cast("bigint").alias("response_id"),
            "n_bytes",
        )
    folder = StoragePath(sources.sparkSession, folder).uri()

    def write_body(body: bytes | None, name: str) -> tuple[int | None]:
        return (None if body is None else write_atomically([body], folder, name),)

    content = when(is_http_success(), col("body").cast("binary"))
    responses = lookup_join(recorded, sources.select("url", "source_name"), ["url"])
    downloads_df = responses.withColumn(
        "done",
        make_transfer_udf(write_body, n_bytes="bigint")(content, landed_file_name()),
    )
    results = execute_transfers(
        downloads_df.select("source_name", "http_status", "response_id", "done.n_bytes")
    )
    return sources.join(results, "source_name", "left")


def download_changed(
    sources: DataFrame, folder: str, opener: Opener | None = None
) -> DataFrame:
    """Like `download`, but skip sources whose ETag still matches `known_stamp` and report them as `HTTP_NOT_MODIFIED`.

    Returns `sources` with `http_status`, `n_bytes` and the current ETag as `stamp`.
    """
    folder = StoragePath(sources.sparkSession, folder).uri()
    result_schema = {"http_status": "int", "n_bytes": "bigint", "stamp": "string"}
    download_udf = make_transfer_udf(
        lambda url, name, etag: land_url(url, folder, name, opener, etag),
        **result_schema,
    )
    repartitioned_df = sources.repartition(
        num_partitions_by_size(sources), "source_name"
    )
    downloads_df = repartitioned_df.withColumn(
        "done", download_udf("url", landed_file_name(), coalesce(KNOWN_STAMP, lit("")))
    )
    return checkpoint_to_shared_storage(downloads_df.select(*sources.columns, "done.*"))


def with_known_stamp(sources: DataFrame) -> DataFrame:
    """Add a null `known_stamp` column if it is missing."""
    return (
        sources
        if KNOWN_STAMP in sources.columns
        else sources.withColumn(KNOWN_STAMP, lit(None).cast("string"))
    )


def describe_landed(sources: DataFrame, folder: str) -> DataFrame:
    """Add the `n_bytes` and `sha256` of each source's current file in `folder`, or nulls if it does not exist."""
    folder = StoragePath(sources.sparkSession, folder).uri()
    describe_udf = make_transfer_udf(
        lambda name: get_size_and_digest(folder, name),
        n_bytes="bigint",
        sha256="string",
    )
    repartitioned_df = sources.repartition(
        num_partitions_by_size(sources), "source_name"
    )
    return checkpoint_to_shared_storage(
        repartitioned_df.withColumn("file", describe_udf(landed_file_name())).select(
            *sources.columns, "file.*"
        )
    )


def land_url(
    url: str,
    folder: str,
    name: str,
    opener: Opener | None = None,
    known_etag: str | None = None,
) -> DownloadResult:
    """Download `url` into `folder`, unless the server reports that its ETag still matches `known_etag`.

    An interrupted download resumes from its last byte offset. It restarts if the server cannot confirm
    that the remaining bytes belong to the same version of the file, so versions are never mixed.
    """
    if not _is_web_url(url):
        return _land_from_storage(url, folder, name)
    opener = opener or urlopen
    for _ in range(MAX_ATTEMPTS):
        try:
            request = (
                Request(url, headers={"If-None-Match": known_etag})
                if known_etag
                else url
            )
            response = opener(request, timeout=TIMEOUT_SECONDS)
        except HTTPError as error:
            return DownloadResult(
                error.code,
                entity_tag=known_etag if error.code == HTTP_NOT_MODIFIED else None,
            )
        except (OSError, HTTPException, ValueError):
            break
        with suppress(IncompleteContentError):
            n_bytes = write_atomically(
                _stream_with_resume(url, response, opener), folder, name
            )
            return DownloadResult(
                response.status or HTTP_OK,
                n_bytes,
                (
                    _get_strong_validator(response)
                    if response.headers.get("ETag")
                    else None
                ),
            )
    return DownloadResult()


def landed_file_name() -> Column:
    """Return the landing file name for each `source_name`."""
    return file_name("source_name", ".csv")


def _is_web_url(url: str) -> bool:
    return url.lower().startswith(WEB_SCHEMES)


def _land_from_storage(url: str, folder: str, name: str) -> DownloadResult:
    try:
        filesystem, path = open_storage(url)
        stream = filesystem.open_input_stream(path, compression=None)
    except (OSError, ValueError):
        return DownloadResult()
    with stream:
        return DownloadResult(
            HTTP_OK,
            write_atomically(iter(lambda: stream.read(CHUNK_BYTES), b""), folder, name),
        )


def _stream_with_resume(
    url: str, response: HTTPResponse, opener: Opener
) -> Iterator[bytes]:
    """Yield the body of `response` in chunks, resuming with range requests if the connection drops."""
    version = _get_strong_validator(response)
    content_length = response.headers.get("Content-Length", "")
    expected_size = int(content_length) if content_length.isdigit() else None
    n_bytes = n_stalled_requests = 0
    while True:
        n_stalled_requests += 1
        with suppress(OSError, HTTPException):
            if response is None:
                response, expected_size = _resume_download(
                    url, version, n_bytes, opener
                )
            with response:
                while chunk := response.read(CHUNK_BYTES):
                    n_bytes, n_stalled_requests = n_bytes + len(chunk), 0
                    yield chunk
            if expected_size in (None, n_bytes):
                return
        if version is None or n_stalled_requests == MAX_ATTEMPTS:
            raise IncompleteContentError
        time.sleep(PAUSE_SECONDS * n_stalled_requests)
        response = None


def _resume_download(
    url: str, version: str, start: int, opener: Opener
) -> tuple[HTTPResponse, int]:
    """Send a range request from byte offset `start`, and return the response and the total file size."""
    response = opener(
        Request(url, headers={"Range": f"bytes={start}-", "If-Range": version}),
        timeout=TIMEOUT_SECONDS,
    )
    range_match = re.fullmatch(
        rf"bytes {start}-\d+/(\d+)", response.headers.get("Content-Range", "")
    )
    if (
        response.status == _HTTP_PARTIAL_CONTENT
        and range_match
        and _get_strong_validator(response) in (version, None)
    ):
        return response, int(range_match[1])
    response.close()
    raise IncompleteContentError


def _get_strong_validator(response: HTTPResponse) -> str | None:
    """Return the ETag, falling back to Last-Modified. A weak ETag does not guarantee identical bytes, so it gives None."""
    etag = response.headers.get("ETag", "")
    return (
        None if etag.startswith("W/") else etag or response.headers.get("Last-Modified")
    )
