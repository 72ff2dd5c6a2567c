"""Handling of files redelivered under the same path, which incremental ingestion doesn't detect.

Bronze keeps the lines of every version. A registry tracks the current version of each path. Downstream
layers see only that version, at the position in arrival order of the path's first delivery.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    format_string,
    lit,
    sha2,
    struct,
    when,
)

from ledgerlake.functions.times import epoch_micros
from ledgerlake.ledger import Layout, with_typed_fields
from ledgerlake.operators.dedup import last_per_key
from ledgerlake.operators.quality import Rule, evaluate_updates
from ledgerlake.operators.staging import checkpoint_rows, prepare_lookup
from ledgerlake.sources.delimited import ParsedFiles, parse_files, extract_columns
from ledgerlake.sources.landing import DELIVERY_ORDER, get_receipts_table
from ledgerlake.sources.storage import Journal
from ledgerlake.sources.tables import TableSpec, Warehouse

ACCEPTED = "accepted"
REFUSED = "refused"
UNCHANGED = "unchanged"

REPLACEMENT_REGISTRY = TableSpec(
    "bronze_replacements",
    layer="bronze",
    comment="Every replacement of a file that was looked at, with its outcome and any reason for refusing it.",
    columns="file_path string, arrived_at timestamp_ntz, file_id bigint, outcome string, reason string",
    batched=True,
    protected=True,
)


class ReplacementRegistry:
    """Tracks file replacements in one landing folder. A reload takes effect only once it is recorded as finished."""

    def __init__(self, warehouse: Warehouse, landing_root: str):
        self._register = warehouse.table(REPLACEMENT_REGISTRY)
        self._receipts = get_receipts_table(warehouse.spark, landing_root)
        self._reloads = Journal(warehouse.spark, warehouse.folder("bronze_reloads"))

    @property
    def accepted(self) -> int:
        """The number of replacements accepted so far."""
        return self._reloads.latest().get(ACCEPTED, 0)

    def report(self) -> DataFrame:
        """Return every evaluated replacement: ``accepted``, ``unchanged``, or ``refused`` with its ``reason``."""
        return self._register.scan_before(len(self._reloads)).select(
            *self._register.columns
        )

    def current_lines(self, lines: DataFrame) -> DataFrame:
        """Filter bronze lines, batch or streaming, to the current version of each file."""
        if not self.accepted:
            return lines.filter(col("_version").isNull())
        latest = _get_latest_deliveries(
            self.report().filter(col("outcome") == ACCEPTED)
        )
        versions = prepare_lookup(
            latest.selectExpr(
                "file_path AS _source_file", "file_id AS _version_in_force"
            )
        )
        return lines.join(versions, "_source_file", "left").filter(
            "_version <=> _version_in_force"
        )

    def take(
        self,
        files: DataFrame,
        rules: list[Rule],
        layout: Layout,
        append: Callable[[ParsedFiles, int], None],
    ) -> None:
        """Validate each path's latest delivery, if it is new, and ``append`` the lines of the files that changed.

        A replacement is refused if any of its lines violates a fail rule. Reload batch ids count
        down from -1 to avoid colliding with those of the stream.
        """
        originals = self._receipts.read().dropna().drop("stored_path")
        history = self.report()
        last_seen = _get_latest_deliveries(
            originals.union(history.select(*originals.columns))
        )
        current = _get_latest_deliveries(
            originals.union(
                history.filter(col("outcome") == ACCEPTED).select(*originals.columns)
            )
        )
        candidates = checkpoint_rows(
            _get_latest_deliveries(files)
            .join(
                last_seen.select("file_path", struct(*DELIVERY_ORDER).alias("known")),
                "file_path",
            )
            .filter(struct(*DELIVERY_ORDER) > col("known"))
            .join(current.selectExpr("file_path", "file_id AS old_id"), "file_path")
            .join(
                originals.selectExpr(
                    "file_path", "arrived_at AS _arrived_at", "file_id AS _file_id"
                ),
                "file_path",
            )
        )
        if candidates.isEmpty():
            return
        changed_files = parse_files(
            _with_original_lineage(_filter_changed_files(candidates, files))
        )
        lines = extract_columns(changed_files, layout.columns)
        typed_rows = with_typed_fields(lines, layout).withColumnsRenamed(
            {
                "_source_file": "source_file",
                "_arrived_at": "ingested_at",
                "_version": "file_id",
            }
        )
        results = changed_files.parts.selectExpr(
            "_version AS file_id", "true AS differs"
        ).join(
            evaluate_updates(typed_rows, rules, ["file_id"]).filter("violations > 0"),
            "file_id",
            "left",
        )
        has_violations = col("violations").isNotNull()
        reason = format_string(
            "%d of %d lines break %s", "violations", "row_count", "failed_rules"
        )
        outcome_columns = {
            "outcome": when(has_violations, REFUSED)
            .when(col("differs"), ACCEPTED)
            .otherwise(UNCHANGED),
            "reason": when(has_violations, reason),
        }
        reload_id = len(self._reloads)
        append(changed_files, -1 - reload_id)
        self._register.write_batch(
            candidates.join(results, "file_id", "left").withColumns(outcome_columns),
            reload_id,
        )
        accepted_count = (
            self._register.read_batch(reload_id)
            .filter(col("outcome") == ACCEPTED)
            .count()
        )
        self._reloads.append({ACCEPTED: self.accepted + accepted_count})


def _get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    return last_per_key(
        deliveries.select("file_path", *DELIVERY_ORDER), ["file_path"], DELIVERY_ORDER
    )


def _filter_changed_files(candidates: DataFrame, files: DataFrame) -> DataFrame:
    """Return the candidates, with their bytes, that differ from the current version or can't be compared with it."""
    file_ids = prepare_lookup(
        candidates.select(explode(array("file_id", "old_id")).alias("file_id"))
    )
    digests = checkpoint_rows(
        files.join(file_ids, "file_id").select(
            "file_id", sha2("file_bytes", 256).alias("digest")
        )
    )
    digest_pairs = candidates.join(digests, "file_id").join(
        digests.toDF("old_id", "old_digest"), "old_id", "left"
    )
    changed = digest_pairs.filter("digest IS DISTINCT FROM old_digest").select(
        "file_id", "_arrived_at", "_file_id"
    )
    return files.join(prepare_lookup(changed), "file_id")


def _with_original_lineage(files: DataFrame) -> DataFrame:
    return files.select(
        "file_bytes",
        "_arrived_at",
        "_file_id",
        col("file_path").alias("_source_file"),
        col("file_id").alias("_version"),
        epoch_micros(col("_arrived_at")).alias("_update_id"),
        lit(None).cast("long").alias("_update_order"),
    )
