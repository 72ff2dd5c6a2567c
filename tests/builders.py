"""Builders for small test inputs. All entities, amounts, sites and corrupt files are synthetic."""

import io
import json
import zipfile
from collections.abc import Iterable
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Q1, Q2 = date(2024, 3, 31), date(2024, 6, 30)
MAY, JUNE, JULY, AUGUST = (datetime(2024, month, 1) for month in (5, 6, 7, 8))

CSV_HEADER = "DATA;REG_ANS;CD_CONTA_CONTABIL;DESCRICAO;VL_SALDO_FINAL"

RAW_SCHEMA = (
    "row_id long, reg_ans string, data string, cd_conta_contabil string, descricao string, "
    "vl_saldo_inicial string, vl_saldo_final string, source_file string, ingested_at timestamp_ntz"
)
BALANCES_SCHEMA = (
    "entity_id string, period_date date, account_code string, account_name string, "
    "closing_balance decimal(18,2), source_file string, ingested_at timestamp_ntz"
)
FILES_SCHEMA = (
    "file_id long, file_path string, arrived_at timestamp_ntz, file_bytes binary"
)
ARCHIVES_SCHEMA = "archive_id long, source_id long, period_year int, period_quarter int, published_at timestamp_ntz, zip_bytes binary"
REQUESTS_SCHEMA = "request_id long, source_id long, period_year int, period_quarter int, base_url string"
REPLIES_SCHEMA = (
    "reply_id long, url string, http_status int, elapsed_ms int, archive_id long"
)
EVENTS_SCHEMA = "event_id long, event_time timestamp_ntz, source_id long, update_id long, table_name string, details string"


def make_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )
    return spark.createDataFrame(table, schema)


def make_raw_row(
    row_id,
    entity="1",
    account="31",
    amount="1,00",
    at=MAY,
    day=str(Q1),
    name=None,
    opening=None,
    file="a.csv",
) -> tuple:
    return row_id, entity, day, account, name, opening, amount, file, at


def make_balance_row(
    account="31", amount="1", entity="1", day=Q1, at=MAY, name=None, file="a.csv"
) -> tuple:
    return entity, day, account, name, Decimal(amount), file, at


def make_quality_event(
    event_id, at, passed, failed, action="drop", table="silver_demonstracoes_contabeis"
) -> tuple:
    expectations = [
        {"name": "a_rule", "action": action, "passed": passed, "failed": failed}
    ]
    return (
        event_id,
        at,
        1,
        event_id,
        table,
        json.dumps({"flow_progress": {"data_quality": {"expectations": expectations}}}),
    )


def csv_bytes(*lines: str, header: str = CSV_HEADER) -> bytes:
    return "".join(f"{line}\n" for line in (header, *lines)).encode("latin-1")


def zip_bytes(*members: tuple[str, bytes], method: int = zipfile.ZIP_DEFLATED) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", method) as archive:
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def make_zip_with_bad_checksum(
    *valid_members: tuple[str, bytes], name: str = "damaged.csv"
) -> bytes:
    archive = zip_bytes(
        *valid_members, (name, b"as it was sent"), method=zipfile.ZIP_STORED
    )
    return archive.replace(b"as it was sent", b"as it arrived!")
