"""Fetch archives from the publishers' sites, or replay recorded responses.

Both sources share the same retry loop, and one failing URL does not stop the others. Response bodies
are streamed to the shared folder, so later steps pass paths around and no archive has to fit in memory.
"""

import time
import urllib.error
import urllib.request
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from email.message import Message
from http.client import HTTPException, HTTPResponse
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    nvl,
    row_number,
    sort_array,
    struct,
    when,
)

from ledgerlake.operators.staging import (
    checkpoint_rows,
    prevent_broadcast,
    prefilter_by_hash,
)
from ledgerlake.sources.storage import create_scratch_folder
from ledgerlake.sources.tasks import TaskFolder, flat_map, iter_chunks

OK = "ok"
HTTP_ERROR = "http_error"
RETRIES_EXHAUSTED = "retries_exhausted"

_OUTCOME_SCHEMA = "attempts int, http_status int, outcome string"
_BODY_SCHEMA = "zip_path string, size_bytes long"


class FetchResponse(NamedTuple):
    """The response to a single request. ``status`` is None if the connection failed."""

    status: int | None
    body: object = None
    timed_out: bool = False
    retry_after: float | None = None


@dataclass(frozen=True)
class RetryPolicy:
    """Timeout, retry and backoff settings for HTTP requests."""

    timeout_seconds: float = 120
    retries: int = 5
    backoff_factor: float = 2.0
    retry_statuses: tuple[int, ...] = (429, 500, 502, 503, 504)
    longest_wait_seconds: float = 120

    def run(
        self, send_request: Callable[[], FetchResponse], wait: Callable[[float], None]
    ) -> tuple:
        """Send a request, retrying transient failures up to the limit. Return (attempts, last status, outcome, body)."""
        for attempt in range(1, self.retries + 2):
            response = send_request()
            if not (
                response.status is None
                or response.status in self.retry_statuses
                or response.timed_out
            ):
                succeeded = response.status < 400
                return (
                    attempt,
                    response.status,
                    OK if succeeded else HTTP_ERROR,
                    response.body if succeeded else None,
                )
            if attempt <= self.retries:
                wait(self._pause_after(attempt, response))
        return attempt, response.status, RETRIES_EXHAUSTED, None

    def _pause_after(self, attempt: int, response: FetchResponse) -> float:
        """Return the capped retry delay: ``Retry-After`` if set, else exponential backoff (0 for the first retry)."""
        backoff = self.backoff_factor * 2 ** (attempt - 1) if attempt > 1 else 0
        return min(response.retry_after or backoff, self.longest_wait_seconds)


class FetchResult(NamedTuple):
    """Materialized fetch results, which can be read repeatedly without fetching again.

    ``endings`` has one row per ``url``, with ``attempts``, ``http_status`` and ``outcome``. Rows with a
    response body also have ``archive_id``, ``size_bytes``, and a ``zip_path`` relative to the ``bodies`` folder.
    """

    endings: DataFrame
    bodies: TaskFolder

    def report(self) -> DataFrame:
        """Return the fetch outcome for each URL."""
        return self.endings.select(
            "url", "attempts", "http_status", "outcome", "archive_id", "size_bytes"
        )


class IncompleteTransferError(Exception):
    """Raised when the connection ends before the full response body is received."""


class ArchiveSource(Protocol):
    """Interface for fetching archives by URL."""

    def fetch(self, urls_df: DataFrame) -> FetchResult:
        """Fetch each distinct ``url`` once."""


def http_get(url: str, timeout_seconds: float) -> FetchResponse:
    """Send a single GET request and stream the response body in chunks.

    URLs come from input data, so any scheme other than HTTP or HTTPS is rejected with status 400.
    """
    if not url.lower().startswith(("http://", "https://")):
        return FetchResponse(400)
    try:
        response = urllib.request.urlopen(url, timeout=timeout_seconds)
        return FetchResponse(response.status, _iter_body_chunks(response))
    except urllib.error.HTTPError as error:
        return FetchResponse(error.code, retry_after=_parse_retry_after(error.headers))
    except (OSError, HTTPException):
        return FetchResponse(None)
    except ValueError:
        return FetchResponse(400)


def _iter_body_chunks(response: HTTPResponse) -> Iterator[bytes]:
    with response:
        try:
            yield from iter_chunks(response)
        except (OSError, HTTPException) as error:
            raise IncompleteTransferError(str(error)) from error
        if response.length:
            raise IncompleteTransferError(f"{response.length} bytes are missing")


def _store_body(
    folder: TaskFolder, body: bytes | Iterable[bytes] | None
) -> tuple[str | None, int | None]:
    """Write a response body to a uniquely named file and return its relative path and size."""
    if body is None:
        return None, None
    path = f"{uuid.uuid4().hex}.zip"
    return path, folder.write(path, [body] if isinstance(body, bytes) else body)


def _parse_retry_after(headers: Message) -> float | None:
    seconds = headers.get("Retry-After", "").strip()
    return float(seconds) if seconds.isdecimal() else None


@dataclass(frozen=True)
class HttpSource:
    """Fetches archives over HTTP, with at most ``connections`` concurrent tasks to avoid overloading the sites."""

    policy: RetryPolicy = RetryPolicy()
    connections: int = 16
    get: Callable[[str, float], FetchResponse] = http_get
    wait: Callable[[float], None] = time.sleep

    def fetch(self, urls_df: DataFrame) -> FetchResult:
        folder = TaskFolder(create_scratch_folder(urls_df.sparkSession))

        def download_once(url: str) -> FetchResponse:
            response = self.get(url, self.policy.timeout_seconds)
            try:
                return response._replace(body=_store_body(folder, response.body))
            except IncompleteTransferError:
                return FetchResponse(None)

        def download_with_retries(url: str) -> Iterator[tuple]:
            *outcome_fields, body = self.policy.run(
                lambda: download_once(url), self.wait
            )
            yield url, *outcome_fields, *(body or (None, None))

        partitioned_urls_df = (
            urls_df.select("url").distinct().repartition(self.connections, "url")
        )
        outcomes_df = flat_map(
            partitioned_urls_df,
            download_with_retries,
            ["url"],
            f"url string, {_OUTCOME_SCHEMA}, {_BODY_SCHEMA}",
        )
        archive_id = when(col("outcome") == OK, monotonically_increasing_id())
        return FetchResult(
            checkpoint_rows(outcomes_df.withColumn("archive_id", archive_id)), folder
        )


@dataclass(frozen=True)
class RecordedSource:
    """Replays recorded responses instead of using the network, to simulate a download or debug a past one.

    Each URL returns its ``replies`` in ``reply_id`` order and then 404, with no delay between retries.
    A response references its body in ``archives`` by ``archive_id``.
    """

    replies: DataFrame
    archives: DataFrame
    policy: RetryPolicy = RetryPolicy()

    def fetch(self, urls_df: DataFrame) -> FetchResult:
        folder = TaskFolder(create_scratch_folder(urls_df.sparkSession))
        outcomes_df = checkpoint_rows(self._endings(urls_df.select("url").distinct()))
        archives_df = prefilter_by_hash(
            self.archives, outcomes_df, col("archive_id")
        ).select("archive_id", "zip_bytes")
        stored_df = flat_map(
            archives_df,
            lambda body: [_store_body(folder, body)],
            ["zip_bytes"],
            _BODY_SCHEMA,
        )
        return FetchResult(
            checkpoint_rows(
                outcomes_df.join(prevent_broadcast(stored_df), "archive_id", "left")
            ),
            folder,
        )

    def _endings(self, urls_df: DataFrame) -> DataFrame:
        policy = self.policy

        def replay(recording: list[dict] | None) -> Iterator[tuple]:
            responses = (
                FetchResponse(row["http_status"], row["archive_id"], row["timed_out"])
                for row in recording or ()
            )
            yield policy.run(
                lambda: next(responses, FetchResponse(404)), wait=lambda seconds: None
            )

        timed_out = nvl(col("elapsed_ms") > policy.timeout_seconds * 1000, lit(False))
        response_struct = struct(
            "reply_id", "http_status", "archive_id", timed_out.alias("timed_out")
        )
        recordings_df = (
            self.replies.withColumn(
                "attempt",
                row_number().over(Window.partitionBy("url").orderBy("reply_id")),
            )
            .filter(col("attempt") <= policy.retries + 1)
            .groupBy("url")
            .agg(sort_array(collect_list(response_struct)).alias("recording"))
        )
        return flat_map(
            urls_df.join(recordings_df, "url", "left"),
            replay,
            ["recording"],
            f"{_OUTCOME_SCHEMA}, archive_id long",
        )
