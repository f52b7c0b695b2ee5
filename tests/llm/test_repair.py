"""Test conversation repair against an exhaustive search of edit sequences on synthetic data."""

import hashlib
import heapq
import random
import re
from collections import Counter, defaultdict
from itertools import pairwise, product

import pyarrow as pa
import pytest

from candlemill.llm.repair import (
    repair_conversations,
    build_repair_report,
    count_turn_gaps,
)
from tests.helpers import settings, collect_sorted
from tests.llm.helpers import table

TURNS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)
ROLES = ["system", "user", "assistant", "tool"]


def detect_faults(rows):
    for n, (_, text) in enumerate(rows):
        stripped = text.strip(" \t\n\x0b\x0c\r")
        if not stripped:
            yield "blank"
        elif rows[n] in rows[:n]:
            yield "duplicate"
        else:
            yield None if stripped[-1] in ".!?" else "truncated"


def find_min_cost_repair(rows, faults):
    """Search edit sequences in (cost, audit) order and return the first complete, valid repair."""
    heap, visited = [(0, "", 0, ())], set()
    while True:
        cost, audit, position, repaired_turns = heapq.heappop(heap)
        role_initials = "".join(role[:1] or "?" for role, _ in repaired_turns)
        state = position, re.sub("(ua)+", "ua", role_initials)
        if state in visited or not re.fullmatch("s?(ua)*u?", role_initials):
            continue
        visited.add(state)
        if position == len(rows) and re.fullmatch("(s?(ua)+)?", role_initials):
            return cost, audit, repaired_turns
        edits = [(2, "I", 0, [(role, "")]) for role in ROLES[1:3]]
        if position < len(rows):
            edits.append((3, "D", 1, []))
            if faults[position] in (None, "truncated"):
                penalty, text = bool(faults[position]), rows[position][1]
                edits.append((penalty, "K", 1, [rows[position]]))
                edits += [(2 + penalty, "R", 1, [(role, text)]) for role in ROLES[1:3]]
        for edit_cost, edit, consumed, emitted in edits:
            heapq.heappush(
                heap,
                (
                    cost + edit_cost,
                    audit + edit,
                    position + consumed,
                    (*repaired_turns, *emitted),
                ),
            )


def reference_reports(turns):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in turns:
        conversations[conv_id].append((turn is not None, turn, role or "", text or ""))
    for conv_id, unsorted_turns in conversations.items():
        rows = [row[2:] for row in sorted(unsorted_turns)]
        faults = list(detect_faults(rows))
        invalid_transitions = sum(
            a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)
        )
        cost, audit, repaired_turns = find_min_cost_repair(rows, faults)
        digest = hashlib.sha256(
            "\n".join(map(":".join, repaired_turns)).encode()
        ).hexdigest()
        fault_counts = map(faults.count, ("blank", "duplicate", "truncated"))
        yield conv_id, *fault_counts, invalid_transitions, cost, audit, digest


def assert_repair_matches_reference(spark, turns, **options):
    repaired_df = repair_conversations(table(spark, TURNS_SCHEMA, turns), **options)
    assert Counter(map(tuple, build_repair_report(repaired_df).collect())) == Counter(
        reference_reports(turns)
    )
    return repaired_df


def random_turns(seed, turn_counts):
    rng = random.Random(seed)
    endings = [".", "? \n", "!", "", ","]

    def make_text():
        return (
            " " if rng.random() < 0.1 else f"é{rng.randint(0, 60)}{rng.choice(endings)}"
        )

    return [
        (conv_id, rng.randint(0, 2 * size), rng.choice(ROLES), make_text())
        for conv_id, size in turn_counts.items()
        for _ in range(size)
    ]


def test_repairs_all_short_conversations_across_small_batches(spark):
    turn_templates = [*product(ROLES, ["{}.", "{}"]), ("user", "")]
    conversations = (
        conversation
        for size in range(1, 5)
        for conversation in product(turn_templates, repeat=size)
    )
    turns = [
        (conv_id, turn, role, text.format(turn))
        for conv_id, conversation in enumerate(conversations)
        for turn, (role, text) in enumerate(conversation)
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 97}):
        assert (
            assert_repair_matches_reference(spark, turns).where("is_spilled").isEmpty()
        )


@pytest.mark.parametrize("part_chars", [0, 700])
def test_spilling_does_not_change_edits(spark, part_chars):
    turns = random_turns(part_chars, {None: 300, **{n: 1 + n % 12 for n in range(60)}})
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 4}):
        repaired_df = assert_repair_matches_reference(
            spark, turns, part_chars=part_chars
        )
    assert repaired_df.where("conv_id IS NULL").count() >= 50


def test_skewed_conversation_is_streamed_across_tasks(spark, strained):
    turns = random_turns(1, {2**62 + 1: 400, None: 200, **dict.fromkeys(range(50), 8)})
    part_counts_df = (
        assert_repair_matches_reference(spark, turns)
        .groupBy("conv_id")
        .count()
        .where("count > 5")
    )
    assert collect_sorted(part_counts_df, "conv_id") == [(None,), (2**62 + 1,)]


def test_edge_case_rows(spark):
    long_text = "word " * 300_000 + "."
    turns = [
        *[(1, 0, "user", "Hello?")] * 2,
        (1, 4, "user", "Anyone"),
        (1, None, "system", "Be brief."),
        (2, None, None, None),
        (3, 1, "user", "B."),
        (3, 1, None, "A."),
        (4, -(2**63), "agent", long_text),
        (4, 2**63 - 1, "user", "Thanks."),
    ]
    repaired_rows = (
        assert_repair_matches_reference(spark, turns)
        .orderBy("conv_id", "part")
        .collect()
    )
    assert [(row.audit, list(map(tuple, row.turns))) for row in repaired_rows] == [
        (
            "KKDR",
            [("system", "Be brief."), ("user", "Hello?"), ("assistant", "Anyone")],
        ),
        ("D", []),
        ("RR", [("user", "A."), ("assistant", "B.")]),
        ("IK", [("user", ""), ("agent", long_text)]),
        ("KI", [("user", "Thanks."), ("assistant", "")]),
    ]
    assert collect_sorted(count_turn_gaps(table(spark, TURNS_SCHEMA, turns))) == [
        (1, 3),
        (2, 0),
        (3, 0),
        (4, None),
    ]


def test_empty_input(spark):
    assert_repair_matches_reference(spark, [])
