"""DuckDB reference queries for the file landing, audit and ingestion jobs."""

from ledgerlake.plans.shared_sql import (
    parse_date_sql,
    first_per_key_sql,
    parse_amount_sql,
)

_RAW_COLUMNS = (
    "reg_ans",
    "data",
    "cd_conta_contabil",
    "descricao",
    "vl_saldo_inicial",
    "vl_saldo_final",
)

FIRST_DELIVERIES = first_per_key_sql(
    "landing_files", "arrived_at, file_id", "file_path"
)


def _split_files_sql(files: str) -> str:
    """Build SQL that parses files into ``header`` and ``records``, decoding as Latin-1 (one code point per byte)."""
    latin1 = """array_to_string(list_transform(
        regexp_extract_all(regexp_replace(hex(file_bytes), '^EFBBBF', ''), '..'),
        lambda byte: chr(('0x' || byte)::INT)), '')"""
    lines = rf"list_filter(regexp_split_to_array(coalesce({latin1}, ''), '\r?\n|\r$'), lambda l: ltrim(l, ' ') <> '')"
    fields = """list_transform(
        regexp_extract_all(line || ';', '("(?:[^"]|"")*"|[^;]*);', 1),
        lambda f: if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f))"""
    return f"""(
        SELECT * EXCLUDE (lines), lines[2:] AS records,
            list_transform(coalesce(lines[1], []), lambda name: lower(trim(name, ' '))) AS header
        FROM (SELECT *, list_transform({lines}, lambda line: {fields}) AS lines FROM {files}))"""


def _records_sql(files: str) -> str:
    return f"""(
        SELECT file_id, file_path AS source_file, arrived_at, header,
            unnest(records) AS fields, generate_subscripts(records, 1) AS line_no
        FROM {_split_files_sql(files)})"""


def _field_sql(*names: str) -> str:
    return (
        "coalesce("
        + ", ".join(f"nullif(fields[list_position(header, '{n}')], '')" for n in names)
        + ")"
    )


def raw_lines_sql(files: str) -> str:
    """Build SQL that returns the data lines of ``files`` as raw rows with lineage columns."""
    return f"""(
        SELECT source_file, line_no, file_id, arrived_at, arrived_at AS ingested_at,
            {", ".join(f"{_field_sql(name)} AS {name}" for name in _RAW_COLUMNS)}
        FROM {_records_sql(files)})"""


BRONZE_ROWS = raw_lines_sql(FIRST_DELIVERIES)

LANDING_WRITE = rf"""
    SELECT file_id, file_path, octet_length(file_bytes) AS size_bytes,
        if(regexp_full_match(file_path, '([^/._][^/]*/)*[^/._][^/]*\.(?i:csv)')
                AND NOT regexp_matches(file_path, '[:\x00-\x1F]|\.(?i:csv)/')
                AND list_max([strlen(part) FOR part IN split(file_path, '/')]) <= 255,
            file_path,
            regexp_extract(file_path, '^([A-Za-z0-9][\w-]{{0,63}}/){{0,8}}')
                || 'stand-in.' || sha256(file_path) || '.csv'
        ) AS stored_path
    FROM {FIRST_DELIVERIES}
"""

CSV_SCAN = f"SELECT source_file, line_no, {', '.join(_RAW_COLUMNS)} FROM {BRONZE_ROWS}"

BRONZE_INGEST = f"SELECT source_file, {', '.join(_RAW_COLUMNS)} FROM {BRONZE_ROWS}"

LINEAGE_COLUMNS = f"""
    SELECT source_file, line_no, file_id, arrived_at, reg_ans, data, cd_conta_contabil FROM {BRONZE_ROWS}
"""

INGEST_CLOCK = f"""
    SELECT DISTINCT source_file, TIMESTAMP '2025-12-31' AS ingested_at,
        (DATE '2025-12-31' - arrived_at::DATE)::INT AS waited_days
    FROM {BRONZE_ROWS}
"""

INCREMENTAL_INGEST = f"""
    SELECT if(arrived_at < '2024-07-01', TIMESTAMP '2024-07-01', TIMESTAMP '2025-12-31') AS ingested_at,
        count(DISTINCT source_file) AS file_count, count(*) AS row_count
    FROM {BRONZE_ROWS} GROUP BY 1
"""

SCHEMA_EVOLUTION = f"""
    WITH files AS {_split_files_sql(FIRST_DELIVERIES)},
    named AS (SELECT *, unnest(list_distinct(header)) AS column_name FROM files)
    SELECT column_name, min(arrived_at) AS first_seen_at,
        first(file_path ORDER BY arrived_at, file_id) AS first_file, count(*) AS file_count,
        sum(len(list_filter(records, lambda r: r[list_position(header, column_name)] <> '')))::BIGINT AS filled_rows,
        (SELECT sum(len(records)) FROM files)::BIGINT - filled_rows AS null_rows
    FROM named WHERE column_name <> '' GROUP BY column_name
"""

_DATE_CANDIDATES = ", ".join(
    [
        parse_date_sql("d"),
        parse_date_sql("d", r"\d\d/\d\d/\d{4}", "%d/%m/%Y"),
        parse_date_sql("d", r"\d{8}", "%Y%m%d"),
    ]
)

LAYOUT_NORMALIZE = f"""
    SELECT file_id, line_no, {_field_sql("reg_ans", "cd_operadora")} AS entity_id,
        coalesce({_DATE_CANDIDATES}) AS period_date, {_field_sql("cd_conta_contabil", "cd_conta")} AS account_code,
        {_field_sql("descricao", "ds_conta")} AS account_name,
        {parse_amount_sql("if(contains(v, ','), replace(v, '.', ''), v)")} AS closing_balance
    FROM (
        SELECT *, {_field_sql("data", "dt_competencia")} AS d, {_field_sql("vl_saldo_final", "vl_saldo")} AS v
        FROM {_records_sql("landing_files")})
"""

LANDING_FILE_AUDIT = f"""
    SELECT file_id, octet_length(file_bytes) AS size_bytes,
        CASE WHEN regexp_full_match(hex(file_bytes), '([0-7].)*') THEN 'ascii'
             WHEN try(decode(file_bytes)) IS NOT NULL THEN 'utf8' ELSE 'latin1' END AS charset,
        len(records) AS data_lines,
        len(list_filter(records, lambda r: len(r) < len(header))) AS short_lines,
        len(list_filter(records, lambda r: len(r) > len(header))) AS long_lines,
        coalesce(array_to_string(list_filter(
            ['cd_conta_contabil', 'data', 'descricao', 'reg_ans', 'vl_saldo_final'],
            lambda name: NOT list_contains(header, name)), ','), '') AS missing_columns
    FROM {_split_files_sql("landing_files")}
"""

REDELIVERED_FILES = f"""
    WITH originals AS {FIRST_DELIVERIES}
    SELECT f.file_id, file_path, if(f.file_bytes = o.file_bytes, 'same_rewrite', 'changed_rewrite') AS kind,
        o.file_id AS original_file_id
    FROM landing_files f JOIN originals o USING (file_path) WHERE f.file_id <> o.file_id
    UNION ALL
    SELECT file_id, file_path, 'copy',
        first_value(file_id) OVER (PARTITION BY file_bytes ORDER BY arrived_at, file_id) AS original
    FROM originals WHERE octet_length(file_bytes) > 0 QUALIFY file_id <> original
"""
