"""Test conversation repair against a brute-force search over edit scripts. All chat turns are synthetic."""

import hashlib
import heapq
import itertools
import random
import re
from collections import defaultdict

import pytest

from tests.llm.corpora import create_documents_df
from tests.support import assert_rows_equal, collect_sorted_rows
from tickerloom.llm import conversations
from tickerloom.llm.conversations import repair_conversations
from tickerloom.llm.queries import repair_summary
from tickerloom.llm.repair_automaton import EditCosts, SuffixGraph

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = {"s": "system", "u": "user", "a": "assistant", "o": "tool", "x": "user"}


def brute_force_repair(turns, costs=EditCosts()):
    """Return (cost, audit, repaired turns) for (role, text, fault) turns, trying scripts in (cost, audit) order."""
    queue, visited = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, position, role_codes, result = heapq.heappop(queue)
        if (
            not re.fullmatch("s?(ua)*u?", role_codes)
            or (position, role_codes) in visited
        ):
            continue
        visited.add((position, role_codes))
        if position == len(turns) and re.fullmatch("(s?(ua)+)?", role_codes):
            return cost, audit, result
        edits = [(costs.insert, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        if position < len(turns):
            original_role, text, fault = turns[position]
            edits.append((costs.delete, "D", 1, []))
            if fault in (None, "truncated"):
                penalty = costs.truncated * (fault == "truncated")
                edits.append((penalty, "K", 1, [(original_role, text)]))
                edits += [
                    (costs.rerole + penalty, "R", 1, [(role, text)])
                    for role in ("user", "assistant")
                ]
        for edit_cost, edit_code, consumed, added in edits:
            next_role_codes = role_codes + "".join(role[:1] or "?" for role, _ in added)
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    audit + edit_code,
                    position + consumed,
                    next_role_codes,
                    (*result, *added),
                ),
            )


def reference_summary(rows):
    """Compute the expected ``repair_summary`` rows in plain Python, one conversation at a time."""
    rows_by_conv, summary = defaultdict(list), []
    for conv_id, turn, role, text in rows:
        rows_by_conv[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    for conv_id, conv_rows in rows_by_conv.items():
        messages, turns = [turn[2:] for turn in sorted(conv_rows)], []
        for index, (role, text) in enumerate(messages):
            stripped = text.strip(" \t\n\v\f\r")
            fault = (
                "blank"
                if not stripped
                else "duplicate" if (role, text) in messages[:index] else None
            )
            turns.append(
                (role, text, fault or (None if stripped[-1] in ".!?" else "truncated"))
            )
        turn_numbers = {turn for has_number, turn, _, _ in conv_rows if has_number}
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        fault_counts = [
            sum(turn[2] == name for turn in turns)
            for name in ("blank", "duplicate", "truncated")
        ]
        illegal_transitions = sum(
            prev[0][:1] + curr[0][:1] not in ("su", "ua", "au")
            for prev, curr in itertools.pairwise(messages)
        )
        cost, audit, result = brute_force_repair(turns)
        digest = hashlib.sha256("\n".join(map(":".join, result)).encode()).hexdigest()
        summary.append(
            (conv_id, gaps, *fault_counts, illegal_transitions, cost, audit, digest)
        )
    return summary


@pytest.mark.parametrize(
    "costs",
    [
        EditCosts(),
        EditCosts(rerole=5, delete=1, insert=1, truncated=2),
        EditCosts(0, 0, 1, 0),
    ],
)
def test_short_signatures_get_min_cost_repair_with_lexicographic_tie_break(costs):
    graph = SuffixGraph(costs)
    for signature in (
        "".join(codes)
        for size in range(5)
        for codes in itertools.product("suaoSUAx", repeat=size)
    ):
        faults = [
            "blank" if code == "x" else "truncated" if code.isupper() else None
            for code in signature
        ]
        turns = [
            (ROLES[code.lower()], "", fault) for code, fault in zip(signature, faults)
        ]
        assert (
            graph.repair(signature) == brute_force_repair(turns, costs)[:2]
        ), signature


def test_suffix_graph_has_one_node_per_distinct_suffix():
    rng = random.Random(1)
    graph = SuffixGraph(EditCosts())
    signatures = ["".join(rng.choices("uaxU", k=rng.randrange(9))) for _ in range(500)]
    for signature in sorted(signatures, key=lambda sig: sig[::-1]):
        graph.repair(signature)
    assert graph.nodes == len(
        {sig[start:] for sig in signatures for start in range(len(sig) + 1)}
    )


def test_rejects_zero_insert_cost():
    with pytest.raises(ValueError, match="inserting"):
        EditCosts(insert=0)


def test_repair_matches_hand_computed_example(spark):
    messages = [
        ("system", "Be brief"),
        ("user", "Hi?"),
        ("user", "Hi?"),
        ("tool", "Hello."),
        ("user", "And then?"),
    ]
    rows = [(7, turn, *message) for turn, message in zip((0, 1, 2, 5, 6), messages)]
    repairs = repair_conversations(create_documents_df(spark, rows, TURNS_SCHEMA))
    assert_rows_equal(repairs.report, [(7, 2, 0, 1, 1, 3, 8, "KKDRKI")])
    expected_turns = [
        (*messages[0], "K"),
        (*messages[1], "K"),
        ("assistant", "Hello.", "R"),
        (*messages[4], "K"),
        ("assistant", "", "I"),
    ]
    assert_rows_equal(
        repairs.turns,
        [(7, turn, *message) for turn, message in enumerate(expected_turns)],
    )


def test_edge_case_conversations_match_reference(spark, many_partitions, monkeypatch):
    monkeypatch.setattr(conversations, "STRETCH_BITS", 2)
    rng = random.Random(2)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "User", "agent", "", None]
    texts = [
        None,
        "",
        " \t\v\n",
        "\xa0",
        "Yes.",
        "Yes. \r\n",
        "Why?",
        "No!",
        "so",
        "é😀",
        "a:b.",
        "long " * 9_000,
    ]
    rows = [
        (
            conv_id,
            rng.choice([None, *range(-2, 9)]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for conv_id in [None, *range(150)]
        for _ in range(rng.randint(1, 9))
    ]
    rows += rows[:40]
    conflicting_columns = [
        f"'own' AS {name}"
        for name in ("_row", "_slice", "signature", "audit", "cost", "fault", "edit")
    ]
    assert_rows_equal(
        repair_summary(
            create_documents_df(spark, rows, TURNS_SCHEMA).selectExpr(
                "*", *conflicting_columns
            )
        ),
        reference_summary(rows),
    )


def test_handles_skew_from_one_large_conversation(spark, many_partitions):
    role_expr = "IF(id % 2 = 0, 'user', 'assistant')"
    text_expr = "IF(id % 1000 = 1, '', concat('Line ', id, '.'))"
    turns_df = spark.range(60_000).selectExpr(
        "1 AS conv_id", "id AS turn", f"{role_expr} AS role", f"{text_expr} AS text"
    )
    repairs = repair_conversations(turns_df)
    assert_rows_equal(
        repairs.report, [(1, 0, 60, 0, 0, 0, 300, ("KDI" + "K" * 998) * 60)]
    )
    assert (
        repairs.turns.count() == 60_000
        and turns_df.subtract(repairs.turns.drop("edit")).isEmpty()
    )


def test_handles_empty_input_and_extreme_turn_numbers(spark):
    assert repair_summary(create_documents_df(spark, [], TURNS_SCHEMA)).isEmpty()
    extremes_df = create_documents_df(
        spark,
        [(1, -(2**63), "user", "A."), (1, 2**63 - 1, "assistant", "B.")],
        TURNS_SCHEMA,
    )
    assert collect_sorted_rows(repair_summary(extremes_df), "gaps", "audit") == [
        (None, "KK")
    ]
