"""Determine which updates fail when fail rules are evaluated after deduplication.

A row that violates a fail rule is ignored if an earlier row has the same key. However, a failed update
commits no keys, so invalid rows in later updates may no longer be duplicates, and failures can cascade.
"""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from ledgerlake.ledger import KEY
from ledgerlake.operators.dedup import first_per_key
from ledgerlake.operators.quality import Rule, passes_all_rules, evaluate_updates
from ledgerlake.operators.staging import (
    checkpoint_rows,
    prepare_lookup,
    apply_join_hint,
    prefilter_by_hash,
    written,
)
from ledgerlake.sources.storage import create_scratch_folder


def is_key_only_rule(rule: Rule, columns: Sequence[str]) -> bool:
    """Check conservatively whether a rule uses only key columns, so deduplication cannot mask a violation."""
    return not re.search(
        "|".join([r"\*", *(name for name in columns if name not in KEY)]),
        rule.condition,
        re.I,
    )


def find_sequential_failures(
    df: DataFrame,
    lookup_existing: Callable[[DataFrame], DataFrame],
    rules: Sequence[Rule],
    order_by: Sequence[str],
) -> DataFrame:
    """Return the ``update_id`` and ``failed_rules`` of updates that would fail if applied sequentially.

    ``order_by`` defines the processing order. ``lookup_existing`` returns the stored rows that may share
    a key with its input. Only keys with an invalid row need checking, and each iteration adds all the
    failures confirmed so far.
    """
    candidates = prefilter_by_hash(
        df, df.filter(~passes_all_rules(rules)), *map(col, KEY)
    )
    key = struct(*KEY).alias("key")
    sort_key = struct(*order_by).alias("place")
    deduped = checkpoint_rows(
        first_per_key(candidates, [*KEY, "update_id"], order_by).select(
            "*", key, sort_key
        )
    )
    deduped = checkpoint_rows(
        deduped.join(lookup_existing(deduped).select(key), "key", "left_anti")
    )
    invalid_rows = deduped.filter(~passes_all_rules(rules))
    valid_rows = deduped.filter(passes_all_rules(rules))

    scratch_dir = create_scratch_folder(df.sparkSession)
    accepted_rows = valid_rows
    previous_count = 0
    while True:
        earliest_accepted = prepare_lookup(
            accepted_rows.groupBy("key").agg(F.min("place").alias("shield"))
        )
        violations = invalid_rows.join(earliest_accepted, "key", "left").filter(
            "shield IS NULL OR place < shield"
        )
        failed = written(
            evaluate_updates(violations, rules, ["update_id"]).select(
                "update_id", "failed_rules"
            ),
            scratch_dir,
        )
        if (count := failed.count()) == previous_count:
            return failed
        accepted_rows = valid_rows.join(
            apply_join_hint(failed), "update_id", "left_anti"
        )
        previous_count = count
