"""Tests for resuming interrupted downloads, using a fake HTTP server in place of `urlopen`."""

import io
from urllib.error import URLError

import pytest

from counterflow.sources import downloads

FIRST = bytes(range(100))
SECOND = bytes(range(100, 0, -1))


class FakeResponse(io.BytesIO):
    def __init__(self, status, headers, body, resets):
        super().__init__(body)
        self.status = status
        self.headers = headers
        self.resets = resets

    def read(self, n_bytes):
        if not (chunk := super().read(min(n_bytes, 7))) and self.resets:
            raise ConnectionResetError
        return chunk


class FakeServer:
    """Serve one `(content, bytes sent before disconnect)` per request; `None` simulates a connection failure."""

    def __init__(
        self,
        responses,
        validator="ETag",
        serves_ranges=True,
        checks_version=True,
        resets=False,
    ):
        self.turns = iter(responses)
        self.validator = validator
        self.resets = resets
        self.serves_ranges = serves_ranges
        self.checks_version = checks_version
        self.starts = []

    def __call__(self, request, timeout):
        request_headers = {} if isinstance(request, str) else request.headers
        offset = int(request_headers.get("Range", "bytes=0-")[6:-1])
        self.starts.append(offset)
        if (response := next(self.turns, None)) is None:
            raise URLError("unreachable")
        (content, bytes_sent), version = response, f'"{response[0][0]}"'
        headers = {"weak": {"ETag": f"W/{version}"}, None: {}}.get(
            self.validator, {self.validator: version}
        )
        is_partial = (
            request_headers
            and self.serves_ranges
            and (request_headers["If-range"] == version or not self.checks_version)
        )
        if is_partial:
            headers["Content-Range"], content = (
                f"bytes {offset}-{len(content) - 1}/{len(content)}",
                content[offset:],
            )
        headers["Content-Length"] = str(len(content))
        return FakeResponse(
            206 if is_partial else 200,
            headers,
            content[:bytes_sent],
            self.resets and bytes_sent < len(content),
        )


@pytest.fixture
def land(monkeypatch, tmp_path):
    """Provide a helper that downloads over an existing file and returns (status, request offsets, file contents)."""

    def run_download(responses, **server_options):
        (tmp_path / "year.csv").write_bytes(b"old")
        server = FakeServer(responses, **server_options)
        monkeypatch.setattr(downloads, "urlopen", server)
        monkeypatch.setattr(downloads, "PAUSE_SECONDS", 0)
        status = downloads.land_url(
            "https://counts.invalid/year.csv", str(tmp_path), "year.csv"
        ).http_status
        return status, server.starts, [path.read_bytes() for path in tmp_path.iterdir()]

    return run_download


@pytest.mark.parametrize(
    "traits", [{}, {"validator": "Last-Modified"}, {"resets": True}], ids=str
)
def test_download_resumes_from_last_offset_while_making_progress(land, traits):
    responses = [
        (FIRST, 30),
        None,
        (FIRST, 0),
        (FIRST, 25),
        (FIRST, 1),
        (FIRST, 4),
        (FIRST, 99),
    ]
    assert land(responses, **traits) == (200, [0, 30, 30, 30, 55, 56, 60], [FIRST])


@pytest.mark.parametrize(
    "traits", [{}, {"checks_version": False}, {"serves_ranges": False}], ids=str
)
def test_download_restarts_when_remote_version_changes(land, traits):
    assert land([(FIRST, 30), (SECOND, 100), (SECOND, 100)], **traits) == (
        200,
        [0, 30, 0],
        [SECOND],
    )


@pytest.mark.parametrize("validator", [None, "weak"])
def test_download_restarts_without_strong_validator(land, validator):
    assert land([(FIRST, 30), (FIRST, 100)], validator=validator) == (
        200,
        [0, 0],
        [FIRST],
    )


def test_existing_file_is_kept_when_server_stays_unreachable(land):
    assert land([(FIRST, 30)]) == (None, [0, 30, 30, 30, 0], [b"old"])
