"""Mix sources to target weights by balanced sampling (Deville and Tillé, "The cube method", 2004).

To upsample a source to 1.3 times its word count, each document is included once, and again with probability 0.3. The
flight phase moves those probabilities to 0 or 1 along directions that preserve both the expected word count and the
expected document count. It runs on cells of bounded size, then recursively on the unresolved documents, until at most
two remain per source. The landing phase rounds these. No such direction can resolve a document that is far larger than
the rest, so oversized documents are sampled first, balancing on word count only. A source then misses its target by at
most half a regular document.
"""

from collections.abc import Mapping, Sequence
from itertools import product
from math import ceil, floor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    create_map,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from hopledger.functions.money import coalesce_zero
from hopledger.llm.columns import (
    WORD_PATTERN,
    document_key,
    coalesce_empty,
    temp_column_name,
)
from hopledger.operators.joins import skew_safe_join
from hopledger.operators.running import number_rows
from hopledger.session import register_pickle_by_value
from hopledger.sources.scratch import stage, stage_result

register_pickle_by_value(__name__)

CELL_DOCUMENTS = 2048
# Probabilities this close to 0 or 1 are treated as resolved.
TOLERANCE = 1e-9

# A document is oversized if it exceeds both this share of its source's words and twice the mean document size.
# The share threshold bounds the number of oversized documents per source.
OVERSIZED_SHARE = 0.01
SIZE_DESC_SORT_KEYS = [("size", "descending"), ("draw", "ascending")]

Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_repeats: int = 2,
    seed: int = 0,
    cell_documents: int = CELL_DOCUMENTS,
) -> DataFrame:
    """Compute how many `copies` of each document to sample so that each `source` contributes its share of the words.

    `weights` is either a mapping from source to weight (unlisted sources get 0) or a sequence that is cycled over the
    sources in code point order, nulls last. The total target is `budget` times the corpus word count. Each source's
    target is capped at `max_repeats` times its size, and the excess is redistributed to the other sources by weight.

    Returns the key `doc`, `doc_id`, `source`, `size` in words, `source_size`, `target`, `copies` and `taken` words.
    The result is deterministic for the same rows and seed, regardless of partitioning. A null source is its own group.
    A text that is null or has no words has size 0 and is never sampled. Rows with the same id and text are deduplicated
    and assigned to the source that sorts first. Texts are never truncated, however long; the other documents in the
    source compensate as far as possible. Empty input produces empty output.
    """
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not values
        or min(values) < 0
        or budget < 0
        or max_repeats < 1
        or cell_documents < 8
    ):
        raise ValueError(
            "need weights and a budget of 0 or more, one repeat or more, and cells of 8 or more"
        )

    def build_plan() -> DataFrame:
        # Wrap the source in a struct so that nulls match in joins and sort last.
        stratum = struct(
            isnull("source").alias("is_null"), col("source").alias("source")
        )
        size = regexp_count(coalesce_empty("text"), lit(WORD_PATTERN)).cast("long")
        doc_sizes = docs.select(
            document_key().alias("doc"), size.alias("size"), stratum.alias("stratum")
        )
        deduped = stage(
            doc_sizes.groupBy("doc", "size").agg(F.min("stratum").alias("stratum"))
        )
        sources = deduped.groupBy("stratum").agg(
            F.sum("size").alias("source_size"), F.count("*").alias("documents")
        )
        sources = stage(_with_weights(stage(sources), weights))
        targets = _with_targets(sources, budget, max_repeats)

        with_draws = skew_safe_join(deduped, targets, "stratum").withColumn(
            "draw", xxhash64(lit(seed), "doc")
        )
        units = _with_expected_copies(with_draws)
        max_documents = sources.agg(F.max("documents")).first()[0] or 0
        copies = F.round("copies").cast("long")
        return _round_expected_copies(units, max_documents, cell_documents).select(
            *("doc", "doc.doc_id", "stratum.source", "size", "source_size", "target"),
            copies.alias("copies"),
            (copies * col("size")).alias("taken"),
        )

    return stage_result(docs.sparkSession, build_plan)


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_repeats: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Apply the plan from `plan_mix`, returning one row per document copy with all input columns.

    Copies are numbered from 1 in `copy_no`, which overwrites any existing column of that name.
    """
    key_col = temp_column_name()
    copies_col = temp_column_name()
    plan = (
        plan_mix(docs, weights, budget, max_repeats, seed)
        .filter("copies > 0")
        .select("doc", "copies")
    )
    # Deduplicate on the join key, cast to its exact type, so the deduplication and join share one shuffle of the texts.
    keyed = docs.withColumn(key_col, document_key().cast(plan.schema["doc"].dataType))
    sampled = keyed.dropDuplicates([key_col]).join(
        plan.toDF(key_col, copies_col), key_col
    )
    return sampled.withColumn("copy_no", explode(sequence(lit(1), copies_col))).drop(
        key_col, copies_col
    )


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, draws: np.ndarray
) -> np.ndarray:
    """Resolve all but two probabilities to 0 or 1, preserving their sum, size-weighted sum and individual expectations.

    Any three unresolved units have a direction in the null space of both sums. Each step moves forward or backward
    along it until a unit is resolved. `draws`, uniform in [0, 1), choose the sign so that the expected step is zero.
    """
    probs, sizes, active = probs.tolist(), sizes.tolist(), []
    for unit, draw in enumerate(draws.tolist()):
        active = [i for i in (*active, unit) if TOLERANCE < probs[i] < 1 - TOLERANCE]
        if len(active) < 3:
            continue
        a, b, c = (sizes[i] for i in active)
        direction = (1, -1, 0) if a == b == c else (b - c, c - a, a - b)
        slopes = [(i, slope) for i, slope in zip(active, direction) if slope]
        forward = min(((slope > 0) - probs[i]) / slope for i, slope in slopes)
        backward = min((probs[i] - (slope < 0)) / slope for i, slope in slopes)
        step = forward if draw * (forward + backward) < backward else -backward
        for i, slope in slopes:
            probs[i] += step * slope
    return np.array(probs)


def sample_oversized_documents(
    sizes: list[int], draws: list[float], words: int, target: float
) -> list[int]:
    """Return copy counts for a source's oversized documents, which must be sorted by descending size.

    `words` is the source's total word count and `target` is the word count to sample from it. Each document is sampled
    at the rate still needed to reach the target, unless the remaining documents can compensate for only one outcome.
    Every count is the floor or ceiling of the source's rate, so compensating never drops a guaranteed copy.
    """
    min_copies = floor(target / words)
    max_copies = ceil(target / words)
    copies = []
    for size, draw in zip(sizes, draws):
        sampled = min(max(int(target / words + draw), min_copies), max_copies)
        words -= size
        residuals = {
            count: target - count * size for count in (sampled, min_copies, max_copies)
        }
        count = min(
            residuals,
            key=lambda n: max(
                min_copies * words - residuals[n], residuals[n] - max_copies * words, 0
            ),
        )
        target = residuals[count]
        copies.append(count)
    return copies


def run_landing_phase(probs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Round the unresolved probabilities, minimizing the word count error first and the document count error second."""
    rounded = np.round(probs)
    unresolved = np.flatnonzero(np.abs(probs - rounded) > 2 * TOLERANCE)

    def rounding_error(candidate: tuple[int, ...]) -> tuple[float, float]:
        delta = candidate - probs[unresolved]
        return abs(delta @ sizes[unresolved]), abs(delta.sum())

    rounded[unresolved] = min(
        product((0, 1), repeat=len(unresolved)), key=rounding_error
    )
    return rounded


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        map_args = [
            lit(arg)
            for name, weight in weights.items()
            if name is not None
            for arg in (name, float(weight))
        ]
        named_weight = try_element_at(
            create_map(*map_args).cast("map<string,double>"), "stratum.source"
        )
        null_weight = when(col("stratum.is_null"), float(weights.get(None, 0)))
        weight = coalesce(null_weight, named_weight, lit(0.0))
        return sources.withColumn("weight", weight)
    ranked = number_rows(
        sources.select("*", "stratum.*"), ["is_null", "source"], "rank"
    )
    weight = lit([float(w) for w in weights])[(col("rank") - 1) % len(weights)]
    return ranked.select(*sources.columns, weight.alias("weight"))


def _with_targets(sources: DataFrame, budget: float, max_repeats: int) -> DataFrame:
    """Add `target` by water-filling: raise the words per unit of weight until uncapped sources absorb the excess."""
    cap = col("source_size") * float(max_repeats)
    words_per_weight = 0.0
    prev_num_capped = -1
    while True:
        is_capped = cap <= words_per_weight * col("weight")
        total_words, num_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight").cast("decimal(38,18)"))),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target", least(cap, words_per_weight * col("weight"))
            ).drop("weight")
        words_per_weight = (budget * total_words - capped_words) / float(
            uncapped_weight
        )
        prev_num_capped = num_capped


def _with_expected_copies(units: DataFrame) -> DataFrame:
    """Add `copies`: an integer count for oversized documents, and for the rest a common rate that meets the target."""
    size = col("size")
    source_size = col("source_size")
    is_oversized = (size > OVERSIZED_SHARE * source_size) & (
        size > 2 * source_size / col("documents")
    )

    def sample_group(group: pa.Table) -> pa.Table:
        group = group.sort_by(SIZE_DESC_SORT_KEYS)
        source_stats = (group[name][0].as_py() for name in ("source_size", "target"))
        copies = sample_oversized_documents(
            group["size"].to_pylist(), _uniform_draws(group).tolist(), *source_stats
        )
        return group.append_column("copies", pa.array(copies, pa.float64()))

    schema = units.withColumn("copies", lit(None).cast("double")).schema
    oversized = stage(
        units.filter(is_oversized).groupBy("stratum").applyInArrow(sample_group, schema)
    )
    totals = oversized.groupBy("stratum").agg(
        F.sum(size).alias("held"), F.sum(size * col("copies")).alias("given")
    )
    rate = (col("target") - coalesce_zero("given")) / (
        source_size - coalesce_zero("held")
    )
    min_copies, max_copies = (
        round_fn(col("target") / source_size) for round_fn in (F.floor, F.ceil)
    )
    expected = when(size > 0, least(greatest(rate, min_copies), max_copies)).otherwise(
        0.0
    )
    regular = skew_safe_join(units.filter(~is_oversized), totals, "stratum")
    return regular.select(*units.columns, expected.alias("copies")).union(oversized)


def _uniform_draws(units: pa.Table) -> np.ndarray:
    return (units["draw"].to_numpy().view(np.uint64) >> 11) / 2**53


def _round_expected_copies(
    units: DataFrame, max_documents: int, cell_documents: int
) -> DataFrame:
    """Round the expected `copies` to integers. `documents` is an upper bound on each source's row count in `units`."""

    def sample_cell(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by(SIZE_DESC_SORT_KEYS)
        (probs, base_copies), sizes = (
            np.modf(cell["copies"].to_numpy()),
            cell["size"].to_numpy(),
        )
        probs = run_flight_phase(probs, sizes, _uniform_draws(cell))
        if cell["documents"][0].as_py() <= cell_documents:
            probs = run_landing_phase(probs, sizes)
        return cell.set_column(
            cell.column_names.index("copies"), "copies", [base_copies + probs]
        )

    num_cells = F.ceil(col("documents") / cell_documents)
    bucketed = units.withColumn("cell", pmod("draw", num_cells))
    sampled = (
        bucketed.groupBy("stratum", "cell")
        .applyInArrow(sample_cell, bucketed.schema)
        .drop("cell")
    )
    if max_documents <= cell_documents:
        return sampled
    sampled = stage(sampled)
    is_unresolved = F.abs(col("copies") - F.round("copies")) > 2 * TOLERANCE
    unresolved = sampled.filter(is_unresolved).withColumns(
        {"documents": 2 * num_cells, "draw": xxhash64("draw")}
    )
    return sampled.filter(~is_unresolved).union(
        _round_expected_copies(
            unresolved, 2 * ceil(max_documents / cell_documents), cell_documents
        )
    )
