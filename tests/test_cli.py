from functools import partial
from pathlib import Path

import pytest

from ledgerlake import cli
from ledgerlake.lakehouse import Lakehouse
from ledgerlake.sources.fetch import HttpSource, FetchResponse
from tests.builders import csv_bytes, zip_bytes
from tests.comparison import collect_column


def test_download_to_gold_with_failed_update_and_rebuild(
    spark, warehouse, tmp_path, monkeypatch, capsys
):
    # The site is mocked and its archive is synthetic, so no network access is needed.
    body = zip_bytes(("1T2024.csv", csv_bytes("2024-03-31;1;31;Receita;100,00")))
    monkeypatch.setattr(
        cli,
        "HttpSource",
        partial(HttpSource, get=lambda url, timeout: FetchResponse(200, body)),
    )
    location_args = [
        "--landing",
        str(tmp_path),
        "--warehouse",
        warehouse.root,
        "--database",
        warehouse.database,
    ]

    def read_gold():
        return spark.table(f"{warehouse.database}.gold_indicadores_operadora")

    assert (
        cli.main(
            [
                "download",
                "2024Q1",
                "--landing",
                str(tmp_path),
                "--base-url",
                "https://site.example",
            ]
        )
        == 0
    )
    assert cli.main(["update", *location_args]) == 0
    assert collect_column(read_gold(), "revenue") == [100]
    gold_files = read_gold().inputFiles()

    legacy_csv = csv_bytes(
        "31/03/2012;1;31;1.000,00",
        header="DT_COMPETENCIA;CD_OPERADORA;CD_CONTA;VL_SALDO",
    )
    (tmp_path / "1T2012.csv").write_bytes(legacy_csv)
    assert cli.main(["update", *location_args]) == cli.DATA_REFUSED
    assert "rows break competencia_plausivel" in capsys.readouterr().out
    assert read_gold().inputFiles() == gold_files

    assert cli.main(["rebuild", *location_args, "--layout", "all-years"]) == 0
    assert collect_column(read_gold(), "revenue") == [100, 1000]
    assert cli.main(["show", "quality", *location_args]) == 0
    assert (
        capsys.readouterr().out.count(
            '"name":"valor_numerico","action":"drop","passed":1,"failed":0'
        )
        == 3
    )


def test_settings_persist_across_commands(warehouse, tmp_path):
    location_args = ["--warehouse", warehouse.root, "--database", warehouse.database]
    assert (
        cli.main(
            [
                "configure",
                *location_args,
                "--landing",
                str(tmp_path),
                "--as-of",
                "2024-03-31",
            ]
        )
        == 0
    )
    assert cli.main(["rebuild", *location_args, "--bad-periods", "drop"]) == 0
    (tmp_path / "a.csv").write_bytes(
        csv_bytes("2024-03-31;1;31;Receita;1,00", "2024-06-30;1;31;Receita;2,00")
    )
    assert cli.main(["update", *location_args]) == 0
    assert collect_column(Lakehouse(warehouse).gold.read(), "revenue") == [1]


def test_run_command_writes_job_output(spark, small_tables, tmp_path):
    output_path = str(tmp_path / "result")
    assert (
        cli.main(
            ["run", "top_entities", "--data", small_tables, "--output", output_path]
        )
        == 0
    )
    assert 1 in collect_column(spark.read.parquet(output_path), "revenue_rank")


def test_jobs_command_lists_every_job_with_description(capsys):
    cli.main(["jobs"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(cli.jobs())
    assert all(line.endswith(".") for line in lines)


def test_every_job_is_documented():
    guide = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert [name for name in cli.jobs() if f"| `{name}` |" not in guide] == []


def test_malformed_quarter_exits_with_usage_error(capsys):
    with pytest.raises(SystemExit):
        cli.main(["download", "2024Q5", "--landing", "unused"])
    assert "not a quarter" in capsys.readouterr().err
