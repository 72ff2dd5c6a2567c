"""Orchestration of the bronze, silver and gold layers, which are updated in that order."""

import uuid
from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from ledgerlake.ledger import BRONZE, GOLD, SILVER, Layout
from ledgerlake.operators.event_log import (
    get_write_events,
    quality_history,
    summarize_runs,
)
from ledgerlake.operators.merge import (
    diff_gold,
    refresh_gold,
    refresh_gold_incrementally,
)
from ledgerlake.operators.quality import Rule
from ledgerlake.operators.user_rules import validate_rules
from ledgerlake.run_log import Run, RunLog
from ledgerlake.session import create_non_ansi_session
from ledgerlake.settings import Settings
from ledgerlake.sources.storage import Journal, qualify_path
from ledgerlake.sources.tables import Table, Warehouse
from ledgerlake.streaming.bronze import Bronze, LandingBronze
from ledgerlake.streaming.runner import run_available_now
from ledgerlake.streaming.silver import SilverLoad


class Build(NamedTuple):
    """A version of the silver and gold tables, and the number of file replacements it includes."""

    build_no: int = 0
    subfolder: str = "build_0"
    replacements: int = 0


def load_settings(warehouse: Warehouse) -> Settings:
    """Load a warehouse's current settings, or the defaults if none have been saved."""
    state = _state_journal(warehouse).latest()
    return Settings.from_record(state["settings"]) if state else Settings()


class Lakehouse:
    """Orchestrates the layers of one warehouse. Only one process may update a warehouse at a time.

    Only ``warehouse`` is required: its :class:`Settings` are persisted with the tables, and ``bronze``
    defaults to reading the configured landing directory. Settings passed as ``rules``, ``layout`` or other
    keyword arguments replace the persisted ones on the next update or completed rebuild.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        bronze: Bronze | None = None,
        rules: Sequence[Rule] | None = None,
        layout: Layout | None = None,
        **overrides: object,
    ):
        rules = None if rules is None else tuple(rules)
        settings = load_settings(warehouse).changed(
            rules=rules, layout=layout, **overrides
        )
        self.warehouse = warehouse
        self.bronze = bronze or LandingBronze(warehouse, settings.landing_root)
        self.settings = settings.changed(
            landing_root=(
                self.bronze.landing_root
                if isinstance(self.bronze, LandingBronze)
                else None
            ),
            rule_table=settings.rule_table
            and qualify_path(warehouse.spark, settings.rule_table),
        )
        self.log = RunLog(warehouse, settings.source_id)
        self._use(Build(**_state_journal(warehouse).latest().get("build", {})))

    def save_settings(self) -> None:
        """Persist the settings for future runs if they have changed. Updates already loaded are unaffected."""
        if self.settings != load_settings(self.warehouse):
            self._commit(self.build)

    def update(self) -> DataFrame:
        """Process all available new data through every layer, then stop.

        Returns the outcome of each update loaded by this run. A failed update stays in bronze and
        changes neither silver nor gold.
        """
        self.save_settings()
        with self.log.run("update") as run:
            self.bronze.ingest(run.bronze_batch)
            return self._catch_up(run)

    def rebuild(self) -> DataFrame:
        """Rebuild silver and gold from bronze using the current settings, and return all outcomes.

        The new tables are written to a new directory, with no checkpoint or deduplication state. They
        replace the catalog entries only when complete, so readers see the old tables until then, even
        if the rebuild crashes. Previous builds remain in storage, and the log retains their events.
        """
        with self.log.run("rebuild") as run:
            return self._rebuild(run)

    def reload(self, files: DataFrame) -> DataFrame:
        """Replace previously ingested files with the latest delivery of each path in ``files``.

        Bronze is append-only. Superseded rows release their keys to any other file, and a failed
        update may now pass, so silver and gold are rebuilt if a replacement is accepted.
        Returns the gold rows that changed. ``bronze.replacements.report()`` lists the rejected files.
        """
        previous_gold = self.gold
        with self.log.run("reload") as run:
            append = partial(self.bronze.append, listener=run.bronze_batch)
            self.bronze.replacements.take(
                files, self._rules()[0], self.settings.layout, append
            )
            if self._replacements != self.build.replacements:
                self._rebuild(run)
        changes = diff_gold(previous_gold.read(), self.gold.read())
        return changes.limit(0) if self.gold is previous_gold else changes

    def reset(self, table_name: str) -> None:
        """Fully refresh a table and its downstream tables. Bronze has no upstream layer and cannot be reset."""
        if table_name == BRONZE.name:
            self.bronze.table.require_unprotected()
        elif table_name == SILVER.name:
            self.rebuild()
        elif table_name == GOLD.name:
            refresh_gold(self.gold, self.silver.table.read())
        else:
            raise ValueError(f"no such table: {table_name}")

    def quality_history(self) -> DataFrame:
        """Return the quality rule counts for every update loaded or replayed by any run, newest first."""
        return quality_history(self.log.table.read())

    def runs(self) -> DataFrame:
        """Summarize each run's duration, final state, and rows written and dropped. ``update_id`` is the run number."""
        return summarize_runs(self.log.table.read())

    def register(self) -> None:
        """Register the current tables in the catalog. Sessions without a persistent catalog need this to use SQL."""
        silver = self.silver
        for table in (
            self.bronze.table,
            silver.table,
            silver.quarantine,
            silver.events,
            self.gold,
            self.log.table,
        ):
            table.register()

    @property
    def _replacements(self) -> int:
        return (
            self.bronze.replacements.accepted
            if isinstance(self.bronze, LandingBronze)
            else 0
        )

    def _use(self, build: Build) -> None:
        build_warehouse = replace(self.warehouse, subfolder=build.subfolder)
        self.build, self.silver, self.gold = (
            build,
            self._silver_in(build_warehouse),
            build_warehouse.table(GOLD),
        )

    def _silver_in(self, build_warehouse: Warehouse) -> SilverLoad:
        return SilverLoad(
            build_warehouse,
            self.settings.rules,
            self.settings.layout,
            self.settings.source_id,
        )

    def _commit(self, build: Build) -> None:
        _state_journal(self.warehouse).append(
            {"settings": self.settings.to_record(), "build": build._asdict()}
        )

    def _rules(self) -> tuple[list[Rule], dict[str, str]]:
        """Return the configured rules plus the rule table's valid rules, and the error for each invalid one."""
        if not self.settings.rule_table:
            return list(self.settings.rules), {}
        spark = self.warehouse.spark
        rule_table = spark.read.parquet(self.settings.rule_table)
        user_rules, errors = validate_rules(
            create_non_ansi_session(spark).createDataFrame([], SILVER.columns),
            rule_table,
        )
        return [*self.settings.rules, *user_rules], errors

    def _catch_up(self, run: Run) -> DataFrame:
        # First recover any reload that crashed after bronze had accepted its files.
        if self._replacements != self.build.replacements:
            return self._rebuild(run)
        return self._refine(self.silver, self.gold, run)

    def _rebuild(self, run: Run) -> DataFrame:
        if isinstance(self.bronze, LandingBronze) and self.bronze.in_a_run:
            self.bronze.ingest(run.bronze_batch)
        build_no = self.build.build_no + 1
        build = Build(
            build_no, f"build_{build_no}_{uuid.uuid4().hex}", self._replacements
        )
        staging_warehouse = replace(
            self.warehouse, database=None, subfolder=build.subfolder
        )
        outcomes = self._refine(
            self._silver_in(staging_warehouse), staging_warehouse.table(GOLD), run
        )
        self._commit(build)
        self._use(build)
        self.register()
        return outcomes

    def _refine(self, silver: SilverLoad, gold: Table, run: Run) -> DataFrame:
        def refresh_if_stale(events: DataFrame, batch_id: int) -> None:
            write_events = get_write_events(events)
            if write_events.isEmpty():
                return
            if self.settings.incremental_gold and batch_id > 0:
                new_rows = silver.rows_of(write_events)
                refresh_gold_incrementally(
                    gold, silver.table.read_near(new_rows), new_rows
                )
            else:
                refresh_gold(gold, silver.table.read())

        silver.rules, errors = self._rules()
        if errors:
            run.note("rules", {"unusable_rules": errors})
        outcomes = silver.run(
            self.bronze, listener=partial(run.silver_batch, gold.warehouse.subfolder)
        )
        # Gold consumes silver's event log with its own checkpoint, so it catches up after a crash between
        # the two layers and isn't recomputed when nothing was published.
        if run_available_now(
            silver.events.stream(with_folders=True), gold.progress(), refresh_if_stale
        ):
            run.gold_size(gold.read().count())
        return outcomes


def _state_journal(warehouse: Warehouse) -> Journal:
    """Return the state journal. Settings and the current build share a record, so rebuilds switch both atomically."""
    return Journal(warehouse.spark, warehouse.folder("settings"))
