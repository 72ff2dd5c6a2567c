"""Tests for chat formatting and role repair. All chat turns are synthetic."""

import itertools
import random
import re

from pyspark.sql.functions import lit

from ledgerlake.llm import jobs
from ledgerlake.llm.chat_format import ChatTemplate, format_chats
from ledgerlake.llm.role_repair import START, TurnRules
from ledgerlake.plans.inputs import read
from tests.comparison import rows_of

TURN_RULES = TurnRules()
COMPACT_TEMPLATE = ChatTemplate(opening="[{role}:", ending="]", joiner="+")
ROLES = ("system", "user", "assistant", "tool")


def turns(spark, rows):
    return spark.createDataFrame(
        list(rows), "conv_id long, turn long, role string, text string"
    )


def has_valid_transitions(roles) -> bool:
    return all(
        role in TURN_RULES.follows[prev_role]
        for prev_role, role in itertools.pairwise(roles)
    )


def is_valid_role_sequence(roles) -> bool:
    return has_valid_transitions([START, *roles]) and roles[-1] in TURN_RULES.final


def brute_force_min_cost(original_roles: tuple[str, ...]) -> int:
    def min_insertions(prev_role: str, role: str) -> int:
        candidates = (
            inserted
            for n in range(4)
            for inserted in itertools.product(ROLES, repeat=n)
        )
        return next(
            len(inserted)
            for inserted in candidates
            if has_valid_transitions([prev_role, *inserted, role])
        )

    def repair_cost(roles: tuple[str, ...]) -> int:
        merged_roles = [role for role, _ in itertools.groupby(roles)]
        terminated_roles = merged_roles + ["assistant"] * (
            merged_roles[-1] != "assistant"
        )
        n_inserted = (
            sum(map(min_insertions, [START, *terminated_roles], terminated_roles))
            + len(terminated_roles)
            - len(merged_roles)
        )
        n_relabelled = sum(
            role != original for role, original in zip(roles, original_roles)
        )
        n_merged = len(roles) - len(merged_roles)
        return (
            TURN_RULES.merge_cost * n_merged
            + TURN_RULES.insert_cost * n_inserted
            + TURN_RULES.relabel_cost * n_relabelled
        )

    labellings = itertools.product(ROLES, repeat=len(original_roles))
    return min(
        repair_cost(roles)
        for roles in labellings
        if "system" not in itertools.dropwhile("system".__eq__, roles)
    )


def test_renders_merged_relabelled_and_inserted_turns(spark):
    roles = ["System", " human", "user", "assistant", "system", "assistant", "user"]
    chat = turns(spark, ((1, n, role, "é𐍈cdefg"[n]) for n, role in enumerate(roles)))
    [row] = format_chats(chat, template=COMPACT_TEMPLATE).collect()
    assert (
        row.text
        == "[system:é][user:𐍈+c][assistant:d][user:e][assistant:f][user:g][assistant:]"
    )
    assert (
        row.n_turns,
        row.n_merged,
        row.n_relabelled,
        row.n_inserted,
        row.repair_cost,
    ) == (7, 1, 1, 1, 6)
    assert [row.text[start:end] for start, end in row.trained_spans] == [
        "d]",
        "f]",
        "]",
    ]
    assert row.messages[1] == ("user", "𐍈+c")


def test_repairs_are_valid_and_have_minimum_cost(spark):
    chats = [
        roles
        for n in (1, 2, 3, 4)
        for roles in itertools.product(ROLES[:3] + ("stranger",), repeat=n)
    ]
    rows = [
        (conv_id, n, role, "x")
        for conv_id, roles in enumerate(chats)
        for n, role in enumerate(roles)
    ]
    for row in format_chats(turns(spark, rows)).collect():
        assert is_valid_role_sequence([message.role for message in row.messages])
        assert row.repair_cost == brute_force_min_cost(chats[row.conv_id])


def test_splitting_long_conversations_preserves_repair_cost(spark):
    rng = random.Random(0)
    chats = turns(
        spark, ((min(n % 4, 2), 7 * n, rng.choice(ROLES), str(n)) for n in range(400))
    )
    unsplit_chats, parts = (
        format_chats(chats, template=COMPACT_TEMPLATE, part_turns=size)
        .sort("part")
        .collect()
        for size in (400, 7)
    )
    for chat in unsplit_chats:
        chat_parts = [part for part in parts if part.conv_id == chat.conv_id]
        text = "".join(part.text for part in chat_parts)
        assert (
            max(part.n_turns for part in chat_parts) == 7
            and sum(part.repair_cost for part in chat_parts) == chat.repair_cost
        )
        assert re.fullmatch(r"(\[\w+:[\d+]*\])+", text) and is_valid_role_sequence(
            re.findall("[a-z]+", text)
        )
        assert re.findall(r"\d+", text) == re.findall(r"\d+", chat.text)


def test_handles_edge_case_rows(spark):
    long_text = "z" * 300_000
    rows = [
        *2 * [(1, 0, "user", "b")],
        (1, 0, "user", "a"),
        (1, None, None, None),
        (None, 0, "user", "c"),
    ]
    edge_case_turns = turns(spark, [*rows, (2, 0, "assistant", long_text)]).withColumns(
        {"part": lit("x"), "count": lit(None)}
    )
    assert rows_of(
        format_chats(edge_case_turns, template=COMPACT_TEMPLATE), "conv_id", "text"
    ) == [
        (1, "[user:a+b][assistant:]"),
        (2, f"[user:][assistant:{long_text}]"),
    ]
    assert format_chats(turns(spark, [])).collect() == []


def test_job_renders_every_turn(spark, small_tables):
    chats = {
        row.conv_id: row for row in jobs.formatted_chats(spark, small_tables).collect()
    }
    assert all(
        is_valid_role_sequence([message.role for message in chat.messages])
        for chat in chats.values()
    )
    assert all(
        turn.text in chats[turn.conv_id].text
        for turn in read(spark, small_tables, "conversations").collect()
    )
