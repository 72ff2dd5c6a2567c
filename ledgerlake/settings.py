"""Lakehouse configuration, defined once and persisted alongside its tables."""

from dataclasses import asdict, dataclass, replace
from datetime import date

from ledgerlake.ledger import CURRENT_LAYOUT, Layout, ledger_rules, period_rule
from ledgerlake.operators.quality import Rule


@dataclass(frozen=True)
class Settings:
    """Landing location, file layout and data quality rules for a lakehouse.

    ``rule_table`` is the path to a Parquet table of additional rules (``rule_name``, ``rule_action``,
    ``rule_sql``), reloaded on every run. ``source_id`` identifies this lakehouse's events in the log. Gold is
    fully refreshed after every update; with ``incremental_gold``, only statements with new rows are recomputed.
    """

    landing_root: str | None = None
    layout: Layout = CURRENT_LAYOUT
    rules: tuple[Rule, ...] = tuple(ledger_rules())
    rule_table: str | None = None
    source_id: int = 0
    incremental_gold: bool = False

    @classmethod
    def from_record(cls, record: dict) -> "Settings":
        """Deserialize settings from the output of :meth:`to_record`."""
        layout = record["layout"]
        headers = {field: tuple(names) for field, names in layout["headers"].items()}
        parsed = {
            "layout": Layout(
                headers, tuple(layout["date_formats"]), layout["thousands_separator"]
            ),
            "rules": tuple(Rule(**rule) for rule in record["rules"]),
        }
        return cls(**record | parsed)

    def to_record(self) -> dict:
        """Return the settings as a JSON-serializable dict."""
        return asdict(self)

    def changed(self, **overrides: object) -> "Settings":
        """Return a copy with ``overrides`` applied, ignoring None values."""
        return replace(
            self,
            **{name: value for name, value in overrides.items() if value is not None}
        )

    def rules_with_period(
        self, as_of: date | None, action: str | None
    ) -> tuple[Rule, ...]:
        """Return the rules, overriding the period rule's cutoff date and action where provided."""

        def apply_overrides(rule: Rule) -> Rule:
            return Rule(
                rule.name,
                period_rule(as_of).condition if as_of else rule.condition,
                action or rule.action,
            )

        return tuple(
            apply_overrides(rule) if rule.name == period_rule().name else rule
            for rule in self.rules
        )
