"""Valid edge-case rows, keyed by table. All data is synthetic, including the corrupted text."""

from datetime import date, datetime

from tests.builders import (
    AUGUST,
    JULY,
    JUNE,
    MAY,
    make_balance_row,
    csv_bytes,
    make_quality_event,
    make_raw_row,
)

_FIRST_ID = 9_000_000
_SILVER_TABLE = "silver_demonstracoes_contabeis"
_BASE_URL = "https://awkward.example"

# This local time does not exist in Sao Paulo because of a daylight saving transition.
_DST_GAP_TIMESTAMP = datetime(2018, 11, 4, 0, 30)

_AMOUNTS = [
    *(
        None,
        "",
        " ",
        "n/d",
        "1.234,56",
        "(5,00)",
        "5,00-",
        "R$ 5,00",
        "NaN",
        "1_000",
        "1d",
        "١٢",
    ),
    *(
        "-0,005",
        "1.234",
        "1,5E+03",
        "\t7,5 ",
        ",5",
        "5,",
        "+1",
        "9999999999999999,99",
        "10000000000000000",
    ),
]
_DATES = [
    None,
    "",
    "2024-2-3",
    " 2024-03-31",
    "2023-02-29",
    "31/03/2024",
    "2009-12-31",
    "2026-01-01",
    "9999-12-31",
]

_RAW_ROWS = [
    *(
        dict(entity="900001", account=f"1{i}", amount=amount)
        for i, amount in enumerate(_AMOUNTS)
    ),
    *(
        dict(entity=entity)
        for entity in (
            None,
            None,
            "",
            " 900001",
            "90000-1",
            "9²",
            "900001\n",
            "0900001",
        )
    ),
    *(
        dict(entity="900002", account=account)
        for account in (None, None, "", " 31", "3.1", "4")
    ),
    *(dict(entity="900003", day=day, at=JUNE) for day in [*_DATES, "2024-03-31"]),
    *(
        dict(entity="900003", day=day, at=JULY, file="1T2024/b.csv")
        for day in ("2010-01-01", "2025-12-31")
    ),
    dict(entity="900003", amount="2", at=JULY),
    dict(entity="900004", amount="7,5", at=AUGUST, file="c.csv"),
    dict(entity="900004", amount="8", at=JULY, file="d.csv"),
    dict(entity="900004", amount="9", at=JULY, file="e.csv"),
    dict(entity="900004", amount=None, name="\U0001f4b0 " * 500),
    dict(entity="900004", amount="7,50", name="   ", opening="1"),
]

_BALANCES = [
    *(
        make_balance_row(code, "10", "900001", date(2018, 3, 31), _DST_GAP_TIMESTAMP)
        for code in ("", " 3", "3", "3.1", "3111", "é1")
    ),
    make_balance_row(
        "31",
        "-100",
        "900002",
        date(2018, 1, 1),
        datetime(2018, 1, 1),
        name="  Receita   LÍQUIDA ",
    ),
    make_balance_row(
        "41", "50", "900002", date(2018, 1, 1), datetime(2019, 1, 1), name=""
    ),
    make_balance_row("41", "0", "900002", date(2018, 3, 31), datetime(2019, 1, 1)),
    make_balance_row("31", "0.01", "900003", date(2019, 3, 31)),
    make_balance_row("41", "9999999999999999.99", "900003", date(2019, 3, 31)),
    make_balance_row("1", "5", "900004", date(2016, 3, 31)),
]

_FILES = [
    ("900/1T2024/empty.csv", MAY, b""),
    ("900/1T2024/also empty.csv", MAY, b""),
    ("900/1T2024/blank.csv", MAY, b"\r\n\n"),
    ("900/1T2024/header only.CSV", MAY, b"DATA;Observa\xe7\xe3o;a.b"),
    (
        "900/1T2024/twice.csv",
        MAY,
        csv_bytes(
            "2024-03-31;900001;31;Receita;1,00", "2024-03-31;900001;31;x;2,00;more"
        ),
    ),
    ("900/1T2024/twice.csv", MAY, csv_bytes("2024-03-31;900001;32;Receita;3,00")),
    (
        "900/1T2024/late header.csv",
        JUNE,
        b'\xef\xbb\xbf\r\n data ;;DATA;reg_ans\r\n2024-03-31;x;y;"9;1"\r\n\r\n"";;',
    ),
]

_EVENT_DETAILS = [
    None,
    "",
    "plain text",
    "null",
    "[1, 2]",
    '{"flow_progress": {"data_quality": {"expectations": [{"name": "a", "pas',
    '{"flow_progress": {"data_quality": {"dropped_records": 1}}} and more',
    '{"flow_progress": {"data_quality": null}}',
    '{"flow_progress": {"data_quality": {}}}',
    '{"flow_progress": {"data_quality": {"expectations": null}}}',
    '{"flow_progress": {"data_quality": {"expectations": [ ]}}}',
    '{"flow_progress": {"data_quality": {"expectations": [{"passed": 0, "name": "a ç", "failed": 0}, {}]}}}',
    '{"x": 1, "x": 2, "flow_progress": {"data_quality": {"expectations": [{"name": "a", "passed": 1, "failed": 2}]}}}',
    '{"update_progress": {"state": "FAILED"}}',
    '{"update_progress": {"state": "CANCELED"}}',
    '{"update_progress": {"state": "FAILED", "error": "disk full"}}',
]


def _add_row_ids(rows: list[tuple]) -> list[tuple]:
    return [(row_id, *row) for row_id, row in enumerate(rows, _FIRST_ID)]


EDGE_CASE_ROWS = {
    "ledger_raw": [
        make_raw_row(row_id, **row) for row_id, row in enumerate(_RAW_ROWS, _FIRST_ID)
    ],
    "ledger_balances": _BALANCES,
    "landing_files": _add_row_ids(_FILES),
    "quarter_archives": _add_row_ids(
        [(900, 2020, 1, MAY, None), (900, 2020, 2, MAY, b"")]
    ),
    "period_requests": 2
    * _add_row_ids(
        [
            (900, *period, _BASE_URL)
            for period in [(None, None), (None, 1), (2005, 5), (2999, 1), (2020, 1)]
        ]
    ),
    "http_replies": _add_row_ids(
        [
            *7 * [(f"{_BASE_URL}/2999/1T2999.zip", None, None, None)],
            (f"{_BASE_URL}/2020/1T2020.zip", 200, 120_001, 1),
            (f"{_BASE_URL}/2020/1T2020.zip", 200, 120_000, _FIRST_ID),
        ]
    ),
    "run_events": [
        *2
        * _add_row_ids(
            [
                (_DST_GAP_TIMESTAMP, 900, 1, _SILVER_TABLE, details)
                for details in _EVENT_DETAILS
            ]
        ),
        *2 * [make_quality_event(-1, _DST_GAP_TIMESTAMP, passed=1, failed=1)],
    ],
    "account_chart": [("3.", "é"), ("é", "3."), (" ", "not in the chart")],
    "quality_rules": [],
}
