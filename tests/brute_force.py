"""Pure Python reference implementations of jobs that can't be expressed in SQL. For small inputs only."""

import csv
import io
import re
import zipfile
from collections import defaultdict
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq


def load(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def amount(text: str | None) -> Decimal | None:
    normalized = (text or "").replace(",", ".").strip(" \t\r\n")
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", normalized, re.ASCII):
        return None
    value = Decimal(normalized)
    return (
        value.quantize(Decimal("0.01"), ROUND_HALF_UP)
        if value.copy_abs() < 10**16 - Decimal("0.005")
        else None
    )


def parse_date(text: str | None) -> date | None:
    try:
        return (
            date.fromisoformat(text)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", text or "", re.ASCII)
            else None
        )
    except ValueError:
        return None


def csv_members(content: bytes | None) -> list[tuple[int, str, bytes]] | None:
    """Return the index, name and bytes of each CSV member, or None if the archive is unreadable."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        entries = [
            (i, entry)
            for i, entry in enumerate(archive.infolist())
            if entry.filename[-4:].lower() == ".csv"
        ]
        return [(i, entry.filename, archive.read(entry)) for i, entry in entries]
    except zipfile.BadZipFile:
        return None


def parse_csv_records(content: bytes) -> list[dict]:
    text = content.removeprefix(b"\xef\xbb\xbf").decode("latin-1")
    header, *rows = [
        row for row in csv.reader(io.StringIO(text), delimiter=";") if row
    ] or [[]]
    columns = [name.strip().lower() for name in header]
    return [
        {name: value or None for name, value in reversed(list(zip(columns, row)))}
        for row in rows
    ]


def expected_landed_files(
    requests: list[dict], replies: list[dict], archives: list[dict]
) -> dict[str, tuple[int, bytes]]:
    """Map each path written by a download to its archive ID and file content."""
    zip_bytes_by_id = {row["archive_id"]: row["zip_bytes"] for row in archives}
    landed_files = {}
    for request in sorted(requests, key=lambda row: row["request_id"]):
        year = request["period_year"]
        quarter = request["period_quarter"]
        if quarter not in (1, 2, 3, 4) or (year or 0) < 2010:
            continue
        url = f"{request['base_url']}/{year}/{quarter}T{year}.zip"
        attempts = sorted(
            (row for row in replies if row["url"] == url),
            key=lambda row: row["reply_id"],
        )[:6]
        within_timeout = (
            row for row in attempts if (row["elapsed_ms"] or 0) <= 120_000
        )
        final_reply = next(
            (
                row
                for row in within_timeout
                if row["http_status"] not in (None, 429, 500, 502, 503, 504)
            ),
            None,
        )
        if final_reply and final_reply["http_status"] < 400:
            for _, name, content in (
                csv_members(zip_bytes_by_id.get(final_reply["archive_id"])) or []
            ):
                landed_files[
                    f"{request['source_id']}/{quarter}T{year}/{name.split('/')[-1]}"
                ] = (final_reply["archive_id"], content)
    return landed_files


def load_archives(archives: list[dict]) -> tuple[list[tuple], list[int]]:
    """Return revenue and expense totals per statement, and the IDs of rejected archives."""
    updates = {}
    for archive in sorted(
        archives, key=lambda row: (row["published_at"], row["archive_id"])
    ):
        members_by_basename = {
            name.split("/")[-1]: (i, content)
            for i, name, content in csv_members(archive["zip_bytes"]) or []
        }
        updates[archive["archive_id"]] = [
            content for _, content in sorted(members_by_basename.values())
        ]
    return load_updates(updates)


def load_folders(
    landed_files: dict[str, tuple[int, bytes]],
) -> tuple[list[tuple], list[str]]:
    """Return revenue and expense totals per statement, and the rejected quarter folders."""
    updates = defaultdict(list)
    for path in sorted(
        landed_files, key=lambda path: (path.split("/")[1].split("T")[::-1], path)
    ):
        updates[path.rpartition("/")[0]].append(landed_files[path][1])
    return load_updates(updates)


def load_updates(updates: dict[object, list[bytes]]) -> tuple[list[tuple], list]:
    """Apply updates (each a list of files) in order and return statement totals and rejected update IDs."""
    first_amounts, rejected_ids = {}, []
    for update_id, files in updates.items():
        records = [record for content in files for record in parse_csv_records(content)]
        periods = [parse_date(record.get("data")) or date.min for record in records]
        if not files or not all(2010 <= period.year <= 2025 for period in periods):
            rejected_ids.append(update_id)
            continue
        for record, period in zip(records, periods):
            key = record.get("reg_ans"), period, record.get("cd_conta_contabil")
            first_amounts.setdefault(key, amount(record.get("vl_saldo_final")))

    totals = defaultdict(lambda: {"3": 0, "4": 0})
    for (entity, period, account), value in first_amounts.items():
        if (
            re.fullmatch("[0-9]+", entity or "")
            and (account or "")[:1] in ("3", "4")
            and value is not None
        ):
            totals[entity, period][account[0]] += value
    return sorted(
        (*statement_key, sums["3"], sums["4"]) for statement_key, sums in totals.items()
    ), sorted(rejected_ids)


def components(edges: list[tuple]) -> dict:
    """Map each node in the edge list to the smallest node in its connected component."""
    roots = {node: node for edge in edges for node in edge}
    while any(roots[src] != roots[dst] for src, dst in edges):
        for src, dst in edges:
            roots[src] = roots[dst] = min(roots[src], roots[dst])
    return roots
