"""Tests for downloading and landing archives. All sites and responses are mocked, so no network access is needed."""

import io
import urllib.error
import urllib.request
from email.message import Message
from hashlib import sha256
from unittest.mock import MagicMock

import pytest

from ledgerlake.plans.acquisition import download_report, quarter_download
from ledgerlake.sources.download import (
    build_manifest,
    download_quarters,
    build_quarter_requests,
)
from ledgerlake.sources.fetch import (
    IncompleteTransferError,
    HttpSource,
    RecordedSource,
    FetchResponse,
    RetryPolicy,
    http_get,
)
from ledgerlake.sources.landing import get_receipts_table
from tests import brute_force
from tests.builders import (
    REPLIES_SCHEMA,
    REQUESTS_SCHEMA,
    make_df,
    zip_bytes,
    make_zip_with_bad_checksum,
)
from tests.comparison import rows_of, collect_column

SITE = "https://site.example"
MIRROR = "https://mirror.example"


def read_files_recursively(root_dir):
    return {
        str(path.relative_to(root_dir)): path.read_bytes()
        for path in root_dir.rglob("*")
        if path.is_file()
    }


def make_recorded_source(spark, bodies_by_url):
    responses_df = make_df(
        spark,
        REPLIES_SCHEMA,
        [(i, url, 200, 1, i) for i, url in enumerate(bodies_by_url)],
    )
    return RecordedSource(
        responses_df,
        make_df(
            spark,
            "archive_id long, zip_bytes binary",
            enumerate(bodies_by_url.values()),
        ),
    )


def test_quarter_is_validated_before_year(spark):
    periods = [(2024, 1), (2024, 5), (2009, 4), (2005, 0), (None, 1)]
    requests_df = make_df(
        spark,
        REQUESTS_SCHEMA,
        [(request_id, 1, *period, SITE) for request_id, period in enumerate(periods)],
    )
    assert rows_of(build_manifest(requests_df), "request_id", "url", "error") == [
        (0, f"{SITE}/2024/1T2024.zip", None),
        (1, None, "quarter"),
        (2, None, "year"),
        (3, None, "quarter"),
        (4, None, "year"),
    ]


@pytest.mark.parametrize(
    "replies, ending, waits",
    [
        (
            [FetchResponse(503), FetchResponse(None), FetchResponse(200, b"zip")],
            (3, 200, "ok", b"zip"),
            [0, 4],
        ),
        ([FetchResponse(404, b"page")], (1, 404, "http_error", None), []),
        (
            [FetchResponse(503)] * 9,
            (6, 503, "retries_exhausted", None),
            [0, 4, 8, 16, 32],
        ),
        (
            [FetchResponse(200, b"late", timed_out=True), FetchResponse(200, b"zip")],
            (2, 200, "ok", b"zip"),
            [0],
        ),
        (
            [
                FetchResponse(429, retry_after=7),
                FetchResponse(429, retry_after=999),
                FetchResponse(200),
            ],
            (3, 200, "ok", None),
            [7, 120],
        ),
    ],
)
def test_retry_outcomes_and_backoff_delays(replies, ending, waits):
    actual_waits = []
    assert RetryPolicy().run(iter(replies).__next__, actual_waits.append) == ending
    assert actual_waits == waits


class FakeResponse(io.BytesIO):
    """Fake HTTP 200 response whose body is ``length`` bytes shorter than its declared Content-Length."""

    status = 200

    def __init__(self, body, length=0):
        super().__init__(body)
        self.length = length


def test_http_get_converts_errors_to_responses(monkeypatch):
    headers = Message()
    headers["Retry-After"] = "3"
    rate_limit_error = urllib.error.HTTPError(SITE, 429, "slow down", headers, None)
    side_effects = [
        FakeResponse(b"zip"),
        FakeResponse(b"z", 2),
        rate_limit_error,
        TimeoutError(),
    ]
    monkeypatch.setattr(urllib.request, "urlopen", MagicMock(side_effect=side_effects))
    complete, truncated, *failures = (http_get(SITE, 1) for _ in side_effects)
    assert (complete.status, list(complete.body)) == (200, [b"zip"])
    assert failures == [FetchResponse(429, retry_after=3), FetchResponse(None)]
    with pytest.raises(IncompleteTransferError):
        list(truncated.body)


def test_incomplete_transfer_is_retried_and_extraction_uses_more_tasks_than_connections(
    spark, tmp_path
):
    body = zip_bytes(("a.csv", b"lines"))
    attempted_urls = set()

    def stream_flaky_body(url):
        yield body[:10]
        if url not in attempted_urls:
            attempted_urls.add(url)
            raise IncompleteTransferError
        yield body[10:]

    source = HttpSource(
        connections=1,
        get=lambda url, timeout: FetchResponse(200, stream_flaky_body(url)),
    )
    download = download_quarters(
        build_quarter_requests(spark, (2015, 1), (2024, 4), SITE), source, str(tmp_path)
    )
    assert rows_of(download.requests, "attempts", "failure") == [(2, None)] * 40
    assert list(read_files_recursively(tmp_path).values()) == [b"lines"] * 40
    assert (
        download.files.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    )


def test_http_get_rejects_file_urls(tmp_path):
    (tmp_path / "private.zip").write_bytes(b"private")
    assert http_get((tmp_path / "private.zip").as_uri(), 1) == FetchResponse(400)


def test_failed_url_does_not_block_other_downloads(spark, tmp_path):
    body = zip_bytes(("data/1T2024.csv", b"lines"), ("read me.pdf", b"%PDF"))
    source = HttpSource(
        connections=2,
        get=lambda url, timeout: (
            FetchResponse(200, body) if "1T2024" in url else FetchResponse(404)
        ),
    )
    download = download_quarters(
        build_quarter_requests(spark, (2024, 1), (2024, 2), SITE, 7),
        source,
        str(tmp_path),
    )
    assert read_files_recursively(tmp_path) == {"7/1T2024/1T2024.csv": b"lines"}
    assert collect_column(download.requests, "failure") == [
        f"{SITE}/2024/2T2024.zip: http_error (404) on attempt 1",
        None,
    ]


def test_handles_name_collisions_path_traversal_failures_and_reruns(spark, tmp_path):
    source = make_recorded_source(
        spark,
        {
            f"{SITE}/2024/1T2024.zip": zip_bytes(
                ("x/a.csv", b"1"), ("y/a.csv", b"2"), ("../../b.csv", b"3")
            ),
            f"{MIRROR}/2024/1T2024.zip": zip_bytes(("b.csv", b"4")),
            f"{SITE}/2024/2T2024.zip": zip_bytes(("note.txt", b"")),
            f"{SITE}/2024/3T2024.zip": make_zip_with_bad_checksum(("sound.csv", b"5")),
            f"{SITE}/2024/4T2024.zip": None,
        },
    )
    request_params = [
        (1, SITE),
        (1, MIRROR),
        (2, SITE),
        (3, SITE),
        (5, SITE),
        (4, SITE),
    ]
    requests_df = make_df(
        spark,
        REQUESTS_SCHEMA,
        2
        * [
            (request_id, 7, 2024, *params)
            for request_id, params in enumerate(request_params)
        ],
    )
    quarter_dir = tmp_path / "7" / "1T2024"
    quarter_dir.mkdir(parents=True)
    (quarter_dir / "a.csv").write_bytes(b"from an earlier run")
    (quarter_dir / "other.csv").write_bytes(b"stays")

    download = download_quarters(requests_df, source, str(tmp_path))

    assert read_files_recursively(tmp_path) == {
        "7/1T2024/a.csv": b"2",
        "7/1T2024/b.csv": b"4",
        "7/1T2024/other.csv": b"stays",
    }
    assert rows_of(download.files, "file_path", "archive_id") == [
        ("7/1T2024/a.csv", 0),
        ("7/1T2024/b.csv", 1),
    ]
    failures = dict(rows_of(download.requests, "request_id", "failure"))
    assert "unreadable ZIP" in failures.pop(3)
    assert failures == {
        0: None,
        1: None,
        2: f"{SITE}/2024/2T2024.zip: no CSV file in the archive",
        4: "invalid quarter",
        5: f"{SITE}/2024/4T2024.zip: archive is missing",
    }


def test_paths_spark_cannot_read_get_an_alias_and_a_receipt(spark, tmp_path):
    paths = [f"0/1T2024/{name}" for name in ("C:a.csv", "_b.csv", "é" * 200 + ".csv")]
    alias_paths = [
        f"0/1T2024/stand-in.{sha256(path.encode()).hexdigest()}.csv" for path in paths
    ]
    source = make_recorded_source(
        spark, {f"{SITE}/2024/1T2024.zip": zip_bytes(*((path, b"1") for path in paths))}
    )
    download = download_quarters(
        build_quarter_requests(spark, (2024, 1), (2024, 1), SITE), source, str(tmp_path)
    )
    assert read_files_recursively(tmp_path / "0") == {
        path[2:]: b"1" for path in paths[:2] + alias_paths
    }
    for files_df in (download.files, get_receipts_table(spark, str(tmp_path)).read()):
        assert rows_of(files_df, "file_path", "stored_path") == list(
            zip(paths, alias_paths)
        )


def test_recorded_downloads_match_python_reference(spark, medium_tables, tmp_path):
    inputs = (
        brute_force.load(medium_tables, name)
        for name in ("period_requests", "http_replies", "quarter_archives")
    )
    expected = brute_force.expected_landed_files(*inputs)
    assert rows_of(quarter_download(spark, medium_tables, str(tmp_path))) == sorted(
        (path, archive_id, len(content), sha256(content).hexdigest())
        for path, (archive_id, content) in expected.items()
    )
    assert read_files_recursively(tmp_path) == {
        path: content for path, (_, content) in expected.items()
    }


def test_report_lists_every_request_once(spark, small_tables):
    request_ids = {
        row["request_id"] for row in brute_force.load(small_tables, "period_requests")
    }
    assert collect_column(download_report(spark, small_tables), "request_id") == sorted(
        request_ids
    )
