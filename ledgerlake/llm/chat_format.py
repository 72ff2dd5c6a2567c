"""Render conversations for training after applying a minimum-cost repair to their roles.

A conversation too long for one row is split into parts. Each part is summarized by a matrix of minimum
costs between every pair of automaton states. These matrices alone determine the states at the part
boundaries, so each part is then repaired independently, at the same total cost as repairing the whole.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    floor,
    lit,
    posexplode,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerlake.llm.arrays import apply_per_row
from ledgerlake.llm.role_repair import START, Automaton, TurnRules
from ledgerlake.operators.ordering import with_exclusive_running_total
from ledgerlake.operators.staging import (
    checkpoint_rows,
    prevent_broadcast,
    apply_join_hint,
)

_RENDERED_SCHEMA = (
    "conv_id long, part long, n_turns long, n_merged long, n_relabelled long, n_inserted long, repair_cost long,"
    " messages array<struct<role: string, content: string>>, text string,"
    " trained_spans array<struct<start: long, end: long>>"
)
_COST_MATRIX_TYPE = "array<array<double>>"
_PARTS_PER_SLICE = 256


@dataclass(frozen=True)
class ChatTemplate:
    """The message prefix and suffix, the separator for merged turns, and the role to train on."""

    opening: str = "<|im_start|>{role}\n"
    ending: str = "<|im_end|>\n"
    joiner: str = "\n\n"
    trained_role: str = "assistant"


def format_chats(
    turns_df: DataFrame,
    rules: TurnRules | None = None,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = 4096,
) -> DataFrame:
    """Repair and render turns (``conv_id``, ``turn``, ``role``, ``text``) into one row per conversation ``part``.

    Each row has the repaired ``messages``, their rendered ``text``, the character ranges to train on as
    ``trained_spans``, a count per edit type, and ``repair_cost``. A conversation of up to ``part_turns``
    turns has only part 0. For a longer one, concatenating the part texts gives the full rendering, and a
    message merged across a boundary is listed in both parts. No text is dropped or truncated.

    Turns are deduplicated and ordered by ``turn`` (nulls last), then by role and text. Roles are trimmed and
    lowercased, and null or unknown roles are relabelled. Null text is treated as empty. Rows with a null
    ``conv_id`` are dropped, other columns are ignored, and empty input produces empty output.
    """
    if part_turns < 2:
        raise ValueError("part_turns must be at least 2")
    automaton = Automaton(rules or TurnRules())
    turn = struct(
        col("turn").isNull().alias("unnumbered"),
        col("turn").alias("number"),
        *(
            coalesce(col(name).cast("string"), lit("")).alias(name)
            for name in ("role", "text")
        ),
    )
    turns_df = turns_df.select(col("conv_id").cast("long"), turn.alias("turn")).dropna(
        subset="conv_id"
    )
    long_convs_df = checkpoint_rows(
        turns_df.groupBy("conv_id").count().where(col("count") > part_turns)
    )
    long_ids_df = apply_join_hint(long_convs_df.select("conv_id"))
    short_df = turns_df.join(long_ids_df, "conv_id", "left_anti")
    parts_df = _mark_as_whole_conversations(
        _group_turns_by_part(short_df.withColumn("part", lit(0).cast("long")))
    )
    if max_turns := long_convs_df.agg(F.max("count")).first()[0]:
        distinct_df = turns_df.join(long_ids_df, "conv_id", "left_semi").distinct()
        numbered_df = with_exclusive_running_total(
            distinct_df, "position", lit(1), ["turn"], ["conv_id"]
        )
        split_df = checkpoint_rows(
            _group_turns_by_part(
                numbered_df.withColumn("part", floor(col("position") / part_turns))
            )
        )
        costs = apply_per_row(
            automaton.transfer_costs, _COST_MATRIX_TYPE, col("turns.role")
        ).alias("costs")
        states_df = _resolve_boundary_states(
            split_df.select("conv_id", "part", costs),
            automaton,
            math.ceil(max_turns / part_turns),
            part_turns,
        )
        parts_df = parts_df.unionByName(
            split_df.join(prevent_broadcast(states_df), ["conv_id", "part"])
        )
    schema = StructType.fromDDL(_RENDERED_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _PARTS_PER_SLICE):
                parts = batch.slice(start, _PARTS_PER_SLICE).to_pylist()
                yield pa.RecordBatch.from_pylist(
                    [_render_part(part, automaton, template) for part in parts],
                    arrow_schema,
                )

    return parts_df.mapInArrow(render_batches, schema)


def _group_turns_by_part(turns_df: DataFrame) -> DataFrame:
    return turns_df.groupBy("conv_id", "part").agg(
        sort_array(collect_set("turn")).alias("turns")
    )


def _mark_as_whole_conversations(parts_df: DataFrame) -> DataFrame:
    """Mark each part as a whole conversation, with entry state ``START`` and an unconstrained exit state."""
    return parts_df.withColumns(
        {"entry": lit(START), "exit": lit(None).cast("string"), "last": lit(True)}
    )


def _resolve_boundary_states(
    costs_df: DataFrame, automaton: Automaton, max_parts: int, fan_in: int
) -> DataFrame:
    """Return each part's ``entry`` and ``exit`` states in the globally optimal repair, and its ``last`` flag.

    At most ``fan_in`` cost matrices are collected per row. Longer chains are combined and resolved recursively.
    """
    grouped = costs_df.groupBy("conv_id", floor(col("part") / fan_in).alias("group"))
    chains_df = grouped.agg(
        sort_array(collect_list(struct("part", "costs")))["costs"].alias("chain")
    )
    chains_df = checkpoint_rows(chains_df.withColumnRenamed("group", "part"))
    if max_parts <= fan_in:
        chains_df = _mark_as_whole_conversations(chains_df)
    else:
        combined_df = chains_df.withColumn(
            "costs",
            apply_per_row(automaton.joined_costs, _COST_MATRIX_TYPE, col("chain")),
        )
        states = _resolve_boundary_states(
            combined_df, automaton, math.ceil(max_parts / fan_in), fan_in
        )
        chains_df = chains_df.join(prevent_broadcast(states), ["conv_id", "part"])
    states = apply_per_row(
        automaton.boundary_states,
        "array<string>",
        *map(col, ("chain", "entry", "exit")),
    )
    resolved_df = chains_df.withColumn("states", states).select(
        "*", posexplode("chain").alias("place", "costs")
    )
    return resolved_df.selectExpr(
        "conv_id",
        f"part * {fan_in} + place AS part",
        "states[place] AS entry",
        "states[place + 1] AS exit",
        "last AND place = size(states) - 2 AS last",
    )


def _render_part(part: dict, automaton: Automaton, template: ChatTemplate) -> dict:
    repairs = automaton.repairs([turn["role"] for turn in part["turns"]], part["entry"])
    exit_state = part["exit"] or automaton.best_ending(
        {state: cost for state, (cost, _) in repairs.items()}
    )
    cost, edits = repairs[exit_state]
    closing_roles = automaton.closing(exit_state) if part["last"] else ()

    transcript = _TranscriptBuilder(template, part["entry"])
    for turn, edit in zip(part["turns"], edits):
        for role in edit.inserted:
            transcript.begin(role, "")
        if edit.merged:
            transcript.extend(turn["text"])
        else:
            transcript.begin(edit.role, turn["text"])
    for role in closing_roles:
        transcript.begin(role, "")
    if part["last"]:
        transcript.end()
    return {
        "conv_id": part["conv_id"],
        "part": part["part"],
        "n_turns": len(edits),
        "n_merged": sum(edit.merged for edit in edits),
        "n_relabelled": sum(edit.relabelled for edit in edits),
        "n_inserted": sum(len(edit.inserted) for edit in edits) + len(closing_roles),
        "repair_cost": cost + automaton.rules.insert_cost * len(closing_roles),
        "messages": [
            (role, template.joiner.join(contents))
            for role, contents in transcript.messages
        ],
        "text": "".join(transcript.pieces),
        "trained_spans": transcript.trained_spans,
    }


class _TranscriptBuilder:
    """Build rendered text incrementally. A message stays open until the next one begins, even across parts."""

    def __init__(self, template: ChatTemplate, open_role: str):
        self._template = template
        self._role = open_role
        self._length = 0
        self.messages = []
        self.pieces = []
        self.trained_spans = []

    def begin(self, role: str, content: str) -> None:
        self.end()
        self._write(self._template.opening.format(role=role))
        self._role = role
        self.messages.append((role, [content]))
        self._write(content)

    def extend(self, content: str) -> None:
        if not self.messages:
            self.messages.append((self._role, []))
        self.messages[-1][1].append(content)
        self._write(self._template.joiner + content)

    def end(self) -> None:
        if self._role != START:
            self._write(self._template.ending)
        self._role = START

    def _write(self, text: str) -> None:
        start, self._length = self._length, self._length + len(text)
        self.pieces.append(text)
        if text and self._role == self._template.trained_role:
            if self.trained_spans and self.trained_spans[-1][1] == start:
                start, _ = self.trained_spans.pop()
            self.trained_spans.append((start, self._length))
