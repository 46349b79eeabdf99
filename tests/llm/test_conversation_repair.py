"""All conversations in these tests are synthetic and deliberately malformed."""

import hashlib
import re
from collections import defaultdict
from functools import cache
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from hopledger.llm.conversation_repair import (
    ALTERNATING_GRAMMAR,
    EditCosts,
    RoleGrammar,
    repair_conversations,
    build_repair_report,
    apply_repairs,
)
from hopledger.llm.path_ranking import rank_nodes
from tests.llm.corpus import make_df, with_colliding_columns
from tests.support.datasets import to_multiset, collect_sorted, collect_rows

TURN_SCHEMA = "conv_id long, turn long, role string, text string"

# The assistant may call tools before answering. The same edit code can then lead to several states, so only node ranks break the tie.
TOOL_GRAMMAR = RoleGrammar(
    moves=(
        (0, "user", 1),
        (1, "assistant", 2),
        (2, "tool", 3),
        (3, "tool", 4),
        (4, "assistant", 2),
        (2, "user", 1),
    ),
    accepting=(2,),
    assignable=("tool", "user", "assistant"),
)


def find_faults(turns):
    faults = []
    for i, (role, text) in enumerate(turns):
        stripped = (text or "").strip(" \t\n\v\f\r")
        is_duplicate = (role, text) in turns[:i]
        faults.append(
            "blank"
            if not stripped
            else (
                "duplicate"
                if is_duplicate
                else "truncated" * (stripped[-1] not in ".!?")
            )
        )
    return faults


def enumerate_repairs(turns, faults, budget):
    """Yield (cost, audit string, repaired turns) for every edit sequence within the cost budget."""
    options = [(5, "I", [(role, "")], 0) for role in ("user", "assistant")]
    if not turns:
        yield 0, "", []
    else:
        options.append((2, "D", [], 1))
        if faults[0] in ("", "truncated"):
            penalty = 5 * bool(faults[0])
            options += [(penalty, "K", turns[:1], 1)]
            options += [
                (1 + penalty, "R", [(role, turns[0][1])], 1)
                for role in ("user", "assistant")
            ]
    for edit_cost, edit, emitted, n_consumed in (
        option for option in options if option[0] <= budget
    ):
        for cost, audit, suffix in enumerate_repairs(
            turns[n_consumed:], faults[n_consumed:], budget - edit_cost
        ):
            yield edit_cost + cost, edit + audit, emitted + suffix


def by_trying_everything(turns, faults):
    """Find the optimal repair by brute force, using the cost of deleting every turn as an upper bound."""
    repairs = enumerate_repairs(turns, faults, 2 * len(turns))
    return min(
        repair
        for repair in repairs
        if re.fullmatch(
            "(s?(ua)+)?", "".join((role or "-")[0] for role, _ in repair[2])
        )
    )


def by_whole_strings(turns, faults, grammar=ALTERNATING_GRAMMAR, costs=EditCosts()):
    """Find the optimal repair by memoized recursion, breaking ties by comparing full audit strings."""

    @cache
    def find_best_repair(position, state, n_inserts):
        options = (
            [(0, "", ())]
            if position == len(turns) and state in grammar.accepting
            else []
        )
        steps = [(costs.delete, "D", (), state)] if position < len(turns) else []
        for _, role, next_state in (
            transition for transition in grammar.moves if transition[0] == state
        ):
            if role in grammar.assignable and n_inserts < grammar.states:
                steps.append((costs.insert, "I", ((role, ""),), next_state))
            if position < len(turns) and faults[position] in ("", "truncated"):
                penalty = costs.truncated * bool(faults[position])
                steps += [(penalty, "K", (turns[position],), next_state)] * (
                    (turns[position][0] or "")[:1] == role[0]
                )
                steps += [
                    (
                        penalty + costs.rerole,
                        "R",
                        ((role, turns[position][1]),),
                        next_state,
                    )
                ] * (role in grammar.assignable)
        for edit_cost, edit, emitted, next_state in steps:
            if suffix := (
                find_best_repair(position, next_state, n_inserts + 1)
                if edit == "I"
                else find_best_repair(position + 1, next_state, 0)
            ):
                options.append(
                    (edit_cost + suffix[0], edit + suffix[1], emitted + suffix[2])
                )
        return min(options, default=None)

    for position in reversed(range(len(turns))):
        for state in range(grammar.states):
            find_best_repair(position, state, 0)
    return find_best_repair(0, 0, 0)


def expected_reports(records, repair_fn=by_whole_strings):
    conversations, reports = defaultdict(list), []
    for conv_id, *row in records:
        conversations[conv_id].append(row)
    for conv_id, rows in conversations.items():
        rows.sort(key=lambda row: [(value is not None, value) for value in row])
        turns, turn_numbers = [tuple(row[1:]) for row in rows], {
            row[0] for row in rows
        } - {None}
        faults, role_initials = find_faults(turns), [
            (role or "")[:1] for role, _ in turns
        ]
        cost, audit, repaired_turns = repair_fn(turns, faults)
        n_gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        n_illegal = sum(
            a + b not in ("su", "ua", "au")
            for a, b in zip(role_initials, role_initials[1:])
        )
        digest = hashlib.sha256(
            "\n".join(map(":".join, repaired_turns)).encode()
        ).hexdigest()
        fault_counts = map(faults.count, ("blank", "duplicate", "truncated"))
        reports.append((conv_id, n_gaps, *fault_counts, n_illegal, cost, audit, digest))
    return reports


def generate_malformed_conversations(
    rng,
    lengths,
    roles=("user", "assistant", "user", "assistant", "system", "admin", "", None),
):
    def random_text(turn):
        return rng.choice(
            [
                *[
                    f"Line {turn}{ending}"
                    for ending in (".", "!", "? \n", ".", ".", " é")
                ],
                "Yes.",
                " \t",
                None,
            ]
        )

    return [
        (
            conv_id,
            rng.choice([2 * turn] * 8 + [2 * turn + 2, None]),
            rng.choice(roles),
            random_text(turn),
        )
        for conv_id, length in enumerate(lengths)
        for turn in range(length)
    ]


@given(
    st.lists(
        st.tuples(st.integers(0, 11), st.integers(1, 3), st.integers(0, 1)), max_size=30
    )
)
def test_ranks_nodes_by_lexicographically_smallest_path(edges):
    min_paths = [()] * 15
    for node in reversed(range(15)):
        min_paths[node] = min(
            (
                (label, *min_paths[node + offset])
                for source, offset, label in edges
                if source == node
            ),
            default=(),
        )
    sources, offsets, labels = np.array(edges, int).reshape(-1, 3).T
    ranks = rank_nodes(15, sources, sources + offsets, labels)
    assert all(
        (ranks[a] < ranks[b]) == (min_paths[a] < min_paths[b])
        for a in range(15)
        for b in range(15)
    )


def test_short_conversation_repairs_match_brute_force(spark):
    records = generate_malformed_conversations(Random(1), [1, 2, 3, 4, 5] * 30)
    report_df = build_repair_report(
        repair_conversations(make_df(spark, records, TURN_SCHEMA))
    )
    assert to_multiset(collect_rows(report_df)) == to_multiset(
        expected_reports(records, by_trying_everything)
    )


@pytest.mark.parametrize("segment_turns", [5, 256])
def test_repairs_conversations_across_segments_and_batches(small_blocks, segment_turns):
    session = small_blocks.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    session.conf.set("spark.hopledger.blockRows", "100")
    records = generate_malformed_conversations(
        Random(2), [*range(1, 27), *range(1, 27), 130]
    )
    edits_df = repair_conversations(
        make_df(session, records, TURN_SCHEMA), segment_turns=segment_turns
    )
    assert to_multiset(collect_rows(build_repair_report(edits_df))) == to_multiset(
        expected_reports(records)
    )


@pytest.mark.parametrize("segment_turns", [6, 256])
def test_ranks_break_ties_when_edit_code_leads_to_multiple_states(spark, segment_turns):
    costs = EditCosts(rerole=1, delete=2, insert=1, truncated=0)
    records = generate_malformed_conversations(
        Random(3),
        list(range(1, 36)) * 3,
        roles=("user", "assistant", "tool", "other", "other"),
    )
    edits_df = repair_conversations(
        make_df(spark, records, TURN_SCHEMA), TOOL_GRAMMAR, costs, segment_turns
    )
    expected = expected_reports(
        records,
        lambda turns, faults: by_whole_strings(turns, faults, TOOL_GRAMMAR, costs),
    )
    assert collect_sorted(
        build_repair_report(edits_df), "conv_id", "cost", "audit"
    ) == [(row[0], *row[6:8]) for row in expected]


def test_repaired_turns_alternate_roles(spark):
    input_turns = [
        ("system", "Be brief."),
        ("user", "Hi!"),
        ("user", "Hi!"),
        ("user", "Hello."),
        ("user", "And th"),
    ]
    edits_df = repair_conversations(
        make_df(
            spark,
            [(1, 3 * i, *turn) for i, turn in enumerate(input_turns)],
            TURN_SCHEMA,
        )
    )
    expected = [
        (0, "system", "Be brief."),
        (1, "user", "Hi!"),
        (2, "assistant", "Hello."),
    ]
    assert collect_sorted(apply_repairs(edits_df), "turn", "role", "text") == expected
    assert collect_rows(
        build_repair_report(edits_df),
        "gaps",
        "duplicate",
        "truncated",
        "illegal",
        "cost",
        "audit",
    ) == [(8, 1, 1, 3, 5, "KKDRD")]


def test_handles_edge_case_rows_and_colliding_columns(spark):
    long_text = "word " * 500_000 + "end."
    records = [
        (None, None, None, None),
        (None, 1, None, "A."),
        (None, 1, None, "B."),
        *[(2, 5, "user", long_text)] * 2,
    ]
    records += [
        (2, 9, "assistant", "😀!"),
        (3, None, "user", ""),
        (4, None, "system", "Alone."),
    ]
    turns_df = with_colliding_columns(
        make_df(spark, records, TURN_SCHEMA),
        "conv",
        "position",
        "fault",
        "count",
        "step",
    )
    assert to_multiset(
        collect_rows(build_repair_report(repair_conversations(turns_df)))
    ) == to_multiset(expected_reports(records))
    assert build_repair_report(repair_conversations(turns_df.limit(0))).isEmpty()


def test_rejects_grammar_that_insertions_cannot_satisfy():
    with pytest.raises(ValueError, match="assignable"):
        RoleGrammar(((0, "system", 1),), accepting=(1,), assignable=("user",))
