"""Repair malformed conversations with a minimum-cost sequence of edits.

A conversation's turns and a grammar's states form a trellis whose transitions are Delete, Insert, Keep and Rerole.
`path_ranking` finds the minimum-cost path, breaking ties lexicographically by edit code (D, I, K, R). A task never
holds more than one segment of a conversation. Each segment of a long conversation is reduced to a single transition
per pair of states, the same search over those transitions gives each segment's entry and exit state, and the segments
are then repaired in parallel.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from math import ceil
from operator import add, itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    greatest,
    left,
    lit,
    right,
    rtrim,
    sha2,
    struct,
    to_json,
    try_subtract,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hopledger.llm.columns import coalesce_empty
from hopledger.llm.path_ranking import INFINITE_COST, Trellis
from hopledger.operators.joins import skew_safe_join
from hopledger.operators.ordering import Ordering
from hopledger.operators.running import (
    running_last,
    with_running_aggregates,
    running_sum,
)
from hopledger.session import register_pickle_by_value
from hopledger.sources.scratch import stage

register_pickle_by_value(__name__)

SEGMENT_TURNS = 256
TURN_ORDER = ("turn", "role", "text")
WHITE_SPACE = " \t\n\v\f\r"
SENTENCE_ENDS = (".", "!", "?")
FAULT_TYPES = ("blank", "duplicate", "truncated")
REPORT_BATCH_SIZE = 4096

# Sentinel exit state for a whole conversation, which may end in any accepting state.
ACCEPTING_STATE = -1

EDITS_SCHEMA = (
    "conv_id long, step long, edit string, role string, text string, cost long, "
    "turn long, given_role string, fault string, missing_before long, is_out_of_turn boolean"
)
REPORT_SCHEMA = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
    "audit string, repaired_sha256 string"
)
CONVERSATION_KEY_SCHEMA = "conv struct<conv_id:long>"


@dataclass(frozen=True)
class RoleGrammar:
    """A finite automaton over roles with start state 0. Turns are matched to roles by the role's first letter.

    Only `assignable` roles can be assigned to an existing turn or inserted.
    """

    moves: tuple[tuple[int, str, int], ...]
    accepting: tuple[int, ...]
    assignable: tuple[str, ...]

    def __post_init__(self) -> None:
        reachable = {0}
        for _ in self.moves:
            reachable |= {
                dst
                for src, role, dst in self.moves
                if src in reachable and role in self.assignable
            }
        if reachable.isdisjoint(self.accepting):
            raise ValueError(
                "the assignable roles must be able to form an accepted dialogue"
            )

    @property
    def states(self) -> int:
        """The number of states."""
        return 1 + max(max(src, dst) for src, _, dst in self.moves)

    @property
    def neighbours(self) -> list[str]:
        """The valid pairs of consecutive roles, each as a string of their two initials."""
        return [
            role[0] + next_role[0]
            for _, role, dst in self.moves
            for src, next_role, _ in self.moves
            if dst == src
        ]

    @property
    def edits(self) -> list[tuple[str, int, str | None, int]]:
        """All edit transitions, as (edit code, source state, resulting role, destination state)."""
        deletions = [("D", state, None, state) for state in range(self.states)]
        assignments = [
            (edit, *move)
            for edit in "IR"
            for move in self.moves
            if move[1] in self.assignable
        ]
        return deletions + assignments + [("K", *move) for move in self.moves]


# Accepts an empty conversation, or an optional system turn followed by user/assistant pairs.
ALTERNATING_GRAMMAR = RoleGrammar(
    moves=(
        (0, "system", 1),
        (0, "user", 2),
        (1, "user", 2),
        (2, "assistant", 3),
        (3, "user", 2),
    ),
    accepting=(0, 3),
    assignable=("user", "assistant"),
)


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit. Keeping a turn is free; a truncated turn that is not deleted adds a `truncated` penalty."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.truncated) < 0 or self.insert < 1:
            raise ValueError(
                "no cost can be negative, and an insertion must cost something"
            )


def repair_conversations(
    turns: DataFrame,
    grammar: RoleGrammar = ALTERNATING_GRAMMAR,
    costs: EditCosts = EditCosts(),
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Find the minimum-cost edits that make `turns` (`conv_id`, `turn`, `role`, `text`) conform to the grammar.

    A turn's `fault` is the first that applies: 'blank', 'duplicate' (same role and text as an earlier turn) or
    'truncated' (no sentence-ending punctuation at the end). Blank and duplicate turns are always deleted. Ties between
    equal-cost repairs are broken lexicographically by edit code.

    Returns one row per edit: `conv_id`, a `step` that increases within the conversation, the one-letter `edit` code,
    the resulting `role` and `text`, and the `cost`. Insertions have empty text. All other edits also include the
    original `turn`, `given_role`, `fault`, the count of turn numbers `missing_before` it, and `is_out_of_turn`.

    Rows are ordered by turn, role and text, nulls first, so a repeated row is a duplicate. Null text is blank, a null
    role matches no transition, and rows with a null id form one conversation. Texts and conversations of any length
    are processed in full, and `segment_turns` affects neither costs nor edit codes. Extra columns are ignored. Empty
    input gives an empty result.
    """
    if segment_turns < 2:
        raise ValueError("a segment needs at least two turns")
    # Wrap the id in a struct to make the join key null-safe.
    conv_key = struct(col("conv_id").cast("long").alias("conv_id")).alias("conv")
    keyed_turns = turns.select(
        conv_key, col("turn").cast("long").alias("turn"), "role", "text"
    )
    search = _Search(grammar, costs, segment_turns)
    long_convs = stage(
        keyed_turns.groupBy("conv").count().where(col("count") > segment_turns)
    )

    short_convs = skew_safe_join(
        keyed_turns, long_convs, "conv", "left_anti"
    ).repartition("conv")
    short_convs = _with_turn_positions(
        short_convs, Ordering.uncut(short_convs, ["conv"], TURN_ORDER)
    )
    short_convs = short_convs.withColumn(
        "first", F.min("position").over(Window.partitionBy("conv", "role", "text"))
    )
    edits = search.edits(
        _as_single_segment(
            _detect_faults(short_convs, grammar).withColumn("closes", lit(True))
        )
    )
    (max_turns,) = long_convs.agg(F.max("count")).first()
    return (
        edits.union(
            search.edits(
                _segment_long_conversations(keyed_turns, long_convs, max_turns, search)
            )
        )
        if max_turns
        else edits
    )


def apply_repairs(edits: DataFrame) -> DataFrame:
    """Apply the edits from `repair_conversations`, returning `conv_id`, a 0-based `turn`, `role` and `text`."""
    retained = stage(
        edits.where("edit != 'D'").select("conv_id", "step", "role", "text")
    )
    numbered = with_running_aggregates(
        retained, Ordering.of(retained, ["conv_id"], ["step"]), turn=running_sum(lit(1))
    )
    return numbered.select("conv_id", (col("turn") - 1).alias("turn"), "role", "text")


def build_repair_report(edits: DataFrame) -> DataFrame:
    """Summarize the output of `repair_conversations` as one row per conversation.

    Reports counts of missing turn numbers (`gaps`), each fault type and `illegal` role transitions, plus the total
    `cost`, the concatenated edit codes (`audit`) and the SHA-256 of the repaired `role:text` lines. The digest cannot
    be computed in parallel, so a conversation's edits stream through one task, which buffers only the edit codes.
    """
    metric_exprs = [
        "missing_before",
        *(f"fault = '{fault}'" for fault in FAULT_TYPES),
        "is_out_of_turn",
        "cost",
    ]
    metrics = array(*[F.expr(f"coalesce(BIGINT({expr}), 0)") for expr in metric_exprs])
    line = when(col("edit") != "D", concat_ws(":", "role", "text").cast("binary"))
    report_input = edits.select(
        "conv_id", "step", "edit", line.alias("line"), metrics.alias("numbers")
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(REPORT_SCHEMA))

    def summarize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        reports = (
            (conv_id, *_summarize_edits(conv_rows))
            for conv_id, conv_rows in groupby(rows, itemgetter(0))
        )
        while chunk := list(islice(reports, REPORT_BATCH_SIZE)):
            yield pa.record_batch(list(map(list, zip(*chunk))), schema=arrow_schema)

    return (
        report_input.repartition("conv_id")
        .sortWithinPartitions("conv_id", "step")
        .mapInArrow(summarize_partition, REPORT_SCHEMA)
    )


def _summarize_edits(edits: Iterable[tuple]) -> tuple:
    totals = [0] * (len(FAULT_TYPES) + 3)
    audit = bytearray()
    digest = hashlib.sha256()
    separator = b""
    for _, _, edit, line, metrics in edits:
        totals = list(map(add, totals, metrics))
        audit.append(ord(edit))
        if line is not None:
            digest.update(separator + line)
            separator = b"\n"
    return *totals, audit.decode(), digest.hexdigest()


def _with_turn_positions(turns: DataFrame, ordering: Ordering) -> DataFrame:
    """Add each turn's 0-based `position`, its role `initial`, and the previous turn's initial and turn number."""
    numbered = with_running_aggregates(
        turns.withColumn("initial", left(coalesce_empty("role"), lit(1))),
        ordering,
        position=running_sum(lit(1)),
        initial_before=running_last("initial", include_current=False),
        turn_before=running_last("turn", include_current=False),
    )
    return numbered.withColumn("position", col("position") - 1)


def _detect_faults(numbered: DataFrame, grammar: RoleGrammar) -> DataFrame:
    """Flag faults, gaps and out-of-turn roles. Requires the `first` position at which each role and text occurs."""
    last_char = right(rtrim(coalesce_empty("text"), lit(WHITE_SPACE)), lit(1))
    fault_conditions = (
        last_char == "",
        col("first") < col("position"),
        ~last_char.isin(*SENTENCE_ENDS),
    )
    return numbered.withColumns(
        {
            "fault": coalesce(*map(when, fault_conditions, FAULT_TYPES)),
            "missing_before": greatest(try_subtract("turn", "turn_before") - 1, lit(0)),
            "is_out_of_turn": coalesce(
                ~concat("initial_before", "initial").isin(grammar.neighbours),
                lit(False),
            ),
        }
    ).drop("first", "initial_before", "turn_before")


def _as_single_segment(steps: DataFrame) -> DataFrame:
    return steps.withColumns(
        {"entry": lit(0).cast("long"), "exit": lit(ACCEPTING_STATE).cast("long")}
    )


def _segment_long_conversations(
    turns: DataFrame, long_convs: DataFrame, max_turns: int, search: "_Search"
) -> DataFrame:
    """Return the turns of `long_convs`, partitioned by segment, with their faults and segment entry and exit states."""
    turns = stage(skew_safe_join(turns, long_convs, "conv", "inner"))
    text_prefixes = turns.withColumn("text", left("text", lit(32)))
    digest = sha2(to_json(array("role", "text")), 256)
    numbered = stage(
        _with_turn_positions(
            turns, Ordering.of(text_prefixes, ["conv"], TURN_ORDER)
        ).withColumn("digest", digest)
    )
    occurrences = numbered.groupBy("conv", "digest").agg(
        F.min("position").alias("first"), count("*").alias("copies")
    )
    joined = skew_safe_join(
        numbered, occurrences.where("copies > 1"), ["conv", "digest"]
    )
    is_last_turn = col("position") == col("count") - 1
    steps = stage(
        _detect_faults(joined, search.grammar)
        .withColumn("closes", is_last_turn)
        .drop("digest", "copies", "count")
    )
    return _with_boundary_states(
        search, steps, max_turns, search.trellis_of_turns, "initial", "fault"
    )


def _with_boundary_states(
    search: "_Search",
    steps: DataFrame,
    max_steps: int,
    build_trellis: Callable[[pa.RecordBatch], Trellis],
    *trellis_cols: str,
) -> DataFrame:
    """Partition steps by segment and add each segment's `entry` and `exit` state on the optimal path."""
    if max_steps <= search.segment_turns:
        return _as_single_segment(steps).repartition("conv")

    def summarize_segments(
        batch: pa.RecordBatch, first_rows: np.ndarray, last_rows: np.ndarray
    ) -> dict:
        costs, labels = build_trellis(batch).crossings()
        keys = {
            "conv": batch["conv"].take(first_rows),
            "position": batch["segment"].take(first_rows),
        }
        return keys | {
            "closes": batch["closes"].take(last_rows),
            "costs": list(costs),
            "letters": list(labels),
        }

    def resolve_boundaries(
        batch: pa.RecordBatch, first_rows: np.ndarray, _: np.ndarray
    ) -> dict:
        segment_indices, _, layers, transitions = search.path(
            search.trellis_of_crossings(batch), batch.take(first_rows)
        )
        path_rows, (entries, exits) = batch.take(layers - segment_indices), np.divmod(
            transitions, search.grammar.states
        )
        return {
            "conv": path_rows["conv"],
            "segment": path_rows["position"],
            "entry": entries,
            "exit": exits,
        }

    segmented = steps.withColumn(
        "segment", F.expr(f"position DIV {search.segment_turns}")
    )
    projected = segmented.select(
        "conv", "segment", "position", "closes", *trellis_cols
    ).repartition("conv", "segment")
    schema = f"{CONVERSATION_KEY_SCHEMA}, position long, closes boolean, costs array<long>, letters array<long>"
    summaries = stage(search.by_segment(projected, summarize_segments, schema))
    max_segments = ceil(max_steps / search.segment_turns)
    summaries = _with_boundary_states(
        search, summaries, max_segments, search.trellis_of_crossings, "costs", "letters"
    )
    boundaries = stage(
        search.by_segment(
            summaries,
            resolve_boundaries,
            f"{CONVERSATION_KEY_SCHEMA}, segment long, entry long, exit long",
        )
    )
    return segmented.repartition("conv", "segment").join(
        boundaries, ["conv", "segment"], "left"
    )


@dataclass(frozen=True)
class _Search:
    """Shortest-path search over DataFrames of steps with `conv`, `position` and an end-of-conversation flag `closes`."""

    grammar: RoleGrammar
    costs: EditCosts
    segment_turns: int

    def edits(self, turns: DataFrame) -> DataFrame:
        """Compute the edits for turns that are partitioned by segment and have faults and entry and exit states."""
        edit_codes, _, roles, _ = zip(*self.grammar.edits)

        def repair_batch(
            batch: pa.RecordBatch, first_rows: np.ndarray, _: np.ndarray
        ) -> dict:
            trellis = self.trellis_of_turns(batch)
            segments = batch.take(first_rows)
            segment_indices, steps, layers, transitions = self.path(trellis, segments)
            is_insertion = ~trellis.advances[transitions]
            source_turns = batch.take(
                pa.array(layers - segment_indices, mask=is_insertion)
            )
            return {
                "conv_id": segments["conv"].field("conv_id").take(segment_indices),
                "step": segments["position"].to_numpy()[segment_indices]
                * self.grammar.states
                + steps,
                "edit": pa.array(edit_codes).take(transitions),
                "role": pc.if_else(
                    np.array(edit_codes)[transitions] == "K",
                    source_turns["role"],
                    pa.array(roles).take(transitions),
                ),
                "text": pc.if_else(is_insertion, "", source_turns["text"]),
                "cost": trellis.costs[layers, transitions],
                "turn": source_turns["turn"],
                "given_role": source_turns["role"],
                **{
                    name: source_turns[name]
                    for name in ("fault", "missing_before", "is_out_of_turn")
                },
            }

        return self.by_segment(turns, repair_batch, EDITS_SCHEMA)

    def trellis_of_turns(self, batch: pa.RecordBatch) -> Trellis:
        """Build a layer per turn, plus a final layer per segment that allows insertions only at the conversation's end."""
        edit_codes, origins, roles, destinations = zip(*self.grammar.edits)
        edit_codes, last_rows = np.array(edit_codes), self._ends(batch)[1]
        cost_by_edit = {
            "D": self.costs.delete,
            "I": self.costs.insert,
            "K": 0,
            "R": self.costs.rerole,
        }
        base_costs = np.array([cost_by_edit[edit] for edit in edit_codes])
        keeps_text = np.isin(edit_codes, ["K", "R"])

        fault, role_initial = (
            np.array(batch[name].fill_null("").to_pylist())[:, None]
            for name in ("fault", "initial")
        )
        keeps_invalid_text = keeps_text & np.isin(fault, ["blank", "duplicate"])
        is_role_mismatch = (edit_codes == "K") & (
            role_initial != [(role or "")[:1] for role in roles]
        )
        costs = base_costs + self.costs.truncated * (
            keeps_text & (fault == "truncated")
        )
        costs = np.where(keeps_invalid_text | is_role_mismatch, INFINITE_COST, costs)

        is_last_segment = batch["closes"].to_numpy(zero_copy_only=False)[
            last_rows, None
        ]
        costs = np.insert(
            costs,
            last_rows + 1,
            np.where(is_last_segment & (edit_codes == "I"), base_costs, INFINITE_COST),
            axis=0,
        )
        labels = np.broadcast_to(list(map(ord, edit_codes)), costs.shape)
        transitions = np.array(origins), np.array(destinations), edit_codes != "I"
        return Trellis(
            self.grammar.states,
            np.diff(last_rows, prepend=-1) + 1,
            *transitions,
            costs,
            labels,
        )

    def trellis_of_crossings(self, batch: pa.RecordBatch) -> Trellis:
        num_states = self.grammar.states
        last_rows = self._ends(batch)[1]
        costs, labels = (
            np.insert(
                batch[name].flatten().to_numpy().reshape(len(batch), -1),
                last_rows + 1,
                INFINITE_COST,
                axis=0,
            )
            for name in ("costs", "letters")
        )
        transitions = *np.divmod(np.arange(num_states**2), num_states), np.ones(
            num_states**2, bool
        )
        return Trellis(
            num_states, np.diff(last_rows, prepend=-1) + 1, *transitions, costs, labels
        )

    def path(
        self, trellis: Trellis, segments: pa.RecordBatch
    ) -> tuple[np.ndarray, ...]:
        states = np.arange(self.grammar.states)
        exit_states = segments["exit"].to_numpy()[:, None]
        exit_mask = np.where(
            exit_states == ACCEPTING_STATE,
            np.isin(states, self.grammar.accepting),
            exit_states == states,
        )
        return trellis.least_paths(segments["entry"].to_numpy(), exit_mask)

    def _ends(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last row index of each segment."""
        first_rows = np.flatnonzero(
            batch["position"].to_numpy() % self.segment_turns == 0
        )
        return first_rows, np.append(first_rows[1:], len(batch)) - 1

    def by_segment(
        self, steps: DataFrame, func: Callable[..., dict], schema: str
    ) -> DataFrame:
        """Apply `func` to batches of complete segments and their row bounds. Segments must not span partitions."""

        def process_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            pending: list[pa.RecordBatch] = []
            for batch in batches:
                batch = pa.concat_batches([*pending, batch])
                complete = batch.slice(0, self._ends(batch)[0][-1])
                pending = [batch.slice(len(complete))]
                if len(complete):
                    yield pa.record_batch(func(complete, *self._ends(complete)))
            yield from (
                pa.record_batch(func(remainder, *self._ends(remainder)))
                for remainder in pending
            )

        return steps.sortWithinPartitions("conv.conv_id", "position").mapInArrow(
            process_partition, schema
        )
