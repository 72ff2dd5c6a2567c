"""The command line: download quarters, configure, update or rebuild the layers, and run any ready-made job."""

import argparse
import inspect
import json
import logging
import re
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.lakehouse import Lakehouse, load_settings
from ledgerlake.ledger import ALL_YEARS_LAYOUT, CURRENT_LAYOUT
from ledgerlake.operators.quality import DROP, FAIL, SCREEN
from ledgerlake.plans import (
    acquisition,
    analytics,
    files,
    loads,
    monitoring,
    quality,
    revisions,
    steps,
)
from ledgerlake.session import build_session
from ledgerlake.sources.download import (
    DEFAULT_BASE_URL,
    download_quarters,
    build_quarter_requests,
)
from ledgerlake.sources.fetch import HttpSource
from ledgerlake.sources.tables import Warehouse

Job = Callable[[SparkSession, str], DataFrame]

SUCCESS, DATA_REFUSED = 0, 3
LAYOUTS = {"current": CURRENT_LAYOUT, "all-years": ALL_YEARS_LAYOUT}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code, which is 3 if it completed but a request or update failed."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    return options.command(options)


def jobs() -> dict[str, Job]:
    """Return the built-in jobs by name: the public functions of the modules in :mod:`ledgerlake.plans`."""
    return {
        name: function
        for module in (
            acquisition,
            files,
            loads,
            quality,
            revisions,
            monitoring,
            analytics,
            steps,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _download(options: argparse.Namespace) -> int:
    first = options.first
    last = options.last or options.first
    requests = build_quarter_requests(
        build_session(options.master), first, last, options.base_url, options.source_id
    )
    download = download_quarters(
        requests, HttpSource(connections=options.connections), options.landing
    )
    _show(download.files, options)
    return _report_failures(download.requests.filter("failure IS NOT NULL"), options)


def _configure(options: argparse.Namespace) -> int:
    lakehouse = _open_lakehouse(options)
    lakehouse.save_settings()
    print(json.dumps(lakehouse.settings.to_record(), indent=2))
    return SUCCESS


def _update(options: argparse.Namespace) -> int:
    return _report_outcomes(_open_lakehouse(options).update(), options)


def _rebuild(options: argparse.Namespace) -> int:
    return _report_outcomes(_open_lakehouse(options).rebuild(), options)


def _reload(options: argparse.Namespace) -> int:
    lakehouse = _open_lakehouse(options)
    _show(
        lakehouse.reload(lakehouse.warehouse.spark.read.parquet(options.deliveries)),
        options,
    )
    return SUCCESS


def _show_table(options: argparse.Namespace) -> int:
    _show(_VIEWS[options.view](_open_lakehouse(options)), options)
    return SUCCESS


def _run(options: argparse.Namespace) -> int:
    spark = build_session(options.master)
    job = jobs()[options.job]
    warehouse = options.warehouse and Warehouse(
        spark, options.warehouse, options.database
    )
    settings = {
        "as_of": options.as_of,
        "warehouse": warehouse,
        "landing_root": options.landing,
    }
    job_params = inspect.signature(job).parameters
    result = job(
        spark,
        options.data,
        **{name: value for name, value in settings.items() if name in job_params},
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        _show(result, options)
    return SUCCESS


def _list_jobs(options: argparse.Namespace) -> int:
    for name, job in jobs().items():
        print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")
    return SUCCESS


_VIEWS: dict[str, Callable[[Lakehouse], DataFrame]] = {
    "gold": lambda lakehouse: lakehouse.gold.read(),
    "silver": lambda lakehouse: lakehouse.silver.table.read(),
    "quarantine": lambda lakehouse: lakehouse.silver.quarantine.read(),
    "columns": lambda lakehouse: lakehouse.bronze.column_history(),
    "updates": lambda lakehouse: lakehouse.silver.outcomes(),
    "quality": lambda lakehouse: lakehouse.quality_history(),
    "runs": lambda lakehouse: lakehouse.runs(),
    "history": lambda lakehouse: lakehouse.log.history(),
    "replacements": lambda lakehouse: lakehouse.bronze.replacements.report(),
}


def _open_lakehouse(options: argparse.Namespace) -> Lakehouse:
    warehouse = Warehouse(
        build_session(options.master), options.warehouse, options.database
    )
    return Lakehouse(
        warehouse,
        rules=load_settings(warehouse).rules_with_period(
            options.as_of, options.bad_periods
        ),
        layout=LAYOUTS.get(options.layout),
        landing_root=options.landing,
        rule_table=options.rule_table,
        source_id=options.source_id,
        incremental_gold=options.incremental_gold,
    )


def _report_outcomes(outcomes: DataFrame, options: argparse.Namespace) -> int:
    _show(outcomes.filter("outcome = 'published'").drop("error"), options)
    return _report_failures(outcomes.filter("outcome = 'failed'"), options)


def _report_failures(failures: DataFrame, options: argparse.Namespace) -> int:
    if failures.isEmpty():
        return SUCCESS
    _show(failures, options)
    return DATA_REFUSED


def _show(rows: DataFrame, options: argparse.Namespace) -> None:
    rows.show(options.rows, truncate=False)


def _quarter(text: str) -> tuple[int, int]:
    if not (match := re.fullmatch(r"([0-9]{4})Q([1-4])", text)):
        raise argparse.ArgumentTypeError(f"not a quarter such as 2024Q1: {text}")
    return int(match[1]), int(match[2])


def _build_parser() -> argparse.ArgumentParser:
    session = argparse.ArgumentParser(add_help=False)
    session.add_argument(
        "--master", help="the Spark master; by default spark-submit decides"
    )
    session.add_argument(
        "--rows", type=int, default=20, help="how many result rows to print"
    )

    tables = argparse.ArgumentParser(add_help=False, parents=[session])
    tables.add_argument(
        "--landing",
        help="the folder of CSV files; by default 'landing' in the warehouse",
    )
    tables.add_argument(
        "--database", default="ledger", help="where the catalog lists the tables"
    )
    tables.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="the latest plausible period; by default today",
    )

    layers = argparse.ArgumentParser(add_help=False, parents=[tables])
    layers.add_argument(
        "--warehouse", required=True, help="the folder of the tables and their progress"
    )
    settings = layers.add_argument_group(
        "settings", "They are stored in the warehouse, and hold until changed."
    )
    settings.add_argument(
        "--bad-periods",
        choices=(FAIL, DROP, SCREEN),
        help="the date rule's action; by default fail",
    )
    settings.add_argument(
        "--layout",
        choices=LAYOUTS,
        help="the headers and formats to accept; by default current",
    )
    settings.add_argument(
        "--rule-table",
        help="a Parquet table of further rules: rule_name, rule_action, rule_sql",
    )
    settings.add_argument(
        "--source-id", type=int, help="marks this warehouse's events in the log"
    )
    settings.add_argument(
        "--incremental-gold",
        action=argparse.BooleanOptionalAction,
        help="recompute only the statements that changed",
    )

    parser = argparse.ArgumentParser(prog="ledgerlake", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        name: str, handler: Callable, help_text: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, help=help_text, description=help_text, parents=list(parents)
        )
        subparser.set_defaults(command=handler)
        return subparser

    download = add(
        "download",
        _download,
        "fetch quarterly archives and land their CSV files",
        session,
    )
    download.add_argument(
        "first", type=_quarter, help="the first quarter, such as 2024Q1"
    )
    download.add_argument(
        "last", type=_quarter, nargs="?", help="the last quarter; by default the first"
    )
    download.add_argument("--landing", required=True, help="the folder to write to")
    download.add_argument(
        "--base-url", default=DEFAULT_BASE_URL, help="the publisher's site"
    )
    download.add_argument(
        "--source-id", type=int, default=0, help="names the publisher's landing folder"
    )
    download.add_argument(
        "--connections", type=int, default=4, help="how many downloads may run at once"
    )

    add("configure", _configure, "store and print the settings of a warehouse", layers)
    add("update", _update, "take new files through bronze, silver and gold", layers)
    add("rebuild", _rebuild, "make silver and gold again from bronze", layers)
    reload = add(
        "reload",
        _reload,
        "take in files that were delivered again, and correct silver and gold",
        layers,
    )
    reload.add_argument(
        "deliveries",
        help="a Parquet table of file_id, file_path, arrived_at and file_bytes",
    )
    add(
        "show", _show_table, "print a table or report of a warehouse", layers
    ).add_argument("view", choices=_VIEWS)

    add("jobs", _list_jobs, "list the ready-made jobs")
    run = add("run", _run, "run a ready-made job on a folder of Parquet tables", tables)
    run.add_argument("job", choices=jobs(), metavar="JOB")
    run.add_argument("--data", required=True, help="the folder of input tables")
    run.add_argument(
        "--warehouse",
        help="where the job keeps its tables and progress; by default a new folder",
    )
    run.add_argument(
        "--output",
        help="a new folder for the result, as Parquet; by default it is printed",
    )
    return parser
