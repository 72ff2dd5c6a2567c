"""Tests for account hierarchy and graph operators, compared with brute-force results on random input."""

import random
from collections import defaultdict

import pytest

from ledgerlake.operators.graph import connected_components, transitive_closure
from ledgerlake.operators.hierarchy import mark_leaves, roll_up, find_unbalanced_parents
from tests import brute_force
from tests.builders import BALANCES_SCHEMA, make_balance_row, make_df
from tests.comparison import rows_of, collect_column


@pytest.fixture(scope="module")
def amounts():
    rng = random.Random(1)
    return {
        "".join(rng.choices("12.é", k=rng.randrange(6))): rng.randrange(-3, 4)
        for _ in range(120)
    }


@pytest.fixture(scope="module")
def statement(spark, amounts):
    return make_df(
        spark,
        BALANCES_SCHEMA,
        [make_balance_row(code, amount) for code, amount in amounts.items()],
    )


def leaves(codes):
    return sorted(
        code
        for code in codes
        if not any(other != code and other.startswith(code) for other in codes)
    )


def find_longest_prefix(code, candidates):
    return max(
        (prefix for prefix in candidates if code.startswith(prefix)),
        key=len,
        default=None,
    )


def test_marks_leaf_accounts(statement, amounts):
    assert collect_column(
        mark_leaves(statement).filter("is_leaf"), "account_code"
    ) == leaves(amounts)


def test_account_with_missing_parent_is_assigned_to_nearest_ancestor(
    statement, amounts
):
    children = defaultdict(list)
    for code, amount in amounts.items():
        children[find_longest_prefix(code, amounts.keys() - {code})].append(amount)
    parents = (
        (code, sum(child_amounts), len(child_amounts))
        for code, child_amounts in children.items()
        if code
    )
    expected = sorted(
        (code, total, count) for code, total, count in parents if total != amounts[code]
    )
    assert (
        rows_of(
            find_unbalanced_parents(statement),
            "account_code",
            "children_total",
            "child_count",
        )
        == expected
    )


def test_roll_up_counts_each_leaf_once_per_ancestor(spark, statement, amounts):
    parents = {
        "1": None,
        "11": "1",
        "112": "2",
        "2": "21",
        "21": "212",
        "212": "2",
        "é": "unknown",
        "é1": "é1",
    }
    leaf_amounts = defaultdict(list)
    for leaf in leaves(amounts):
        account, visited = find_longest_prefix(leaf, parents), set()
        while account in parents.keys() - visited:
            leaf_amounts[account].append(amounts[leaf])
            visited.add(account)
            account = parents[account]
    totals_df = roll_up(
        statement,
        make_df(spark, "account_code string, parent_code string", parents.items()),
    )
    expected = sorted(
        (account, sum(values), len(values)) for account, values in leaf_amounts.items()
    )
    assert rows_of(totals_df, "account_code", "total_balance", "leaf_rows") == expected


def test_transitive_closure_handles_deep_chains(spark):
    edges_df = make_df(
        spark,
        "origin int, target int",
        [(0, None), *((node + 1, node) for node in range(149))],
    )
    assert rows_of(transitive_closure(edges_df)) == [
        (origin, target) for origin in range(150) for target in range(origin + 1)
    ]


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    chain = rng.sample(range(100), 100)
    star_edges = [(300, node) for node in range(200, 400)]
    random_edges = [
        (rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(100)
    ]
    edges = [*zip(chain, chain[1:]), *star_edges, *random_edges]
    expected = sorted(
        (node, root)
        for node, root in brute_force.components(edges).items()
        if node != root
    )
    assert (
        rows_of(connected_components(make_df(spark, "one int, other int", edges)))
        == expected
    )


def test_very_long_chain_does_not_stall_query_planning(spark):
    components_df = connected_components(
        spark.range(100_000).selectExpr("id", "id + 1 AS next")
    )
    assert rows_of(components_df.groupBy("root").count()) == [(0, 100_000)]
