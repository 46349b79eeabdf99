from random import Random

import numpy as np
import pytest

from hopledger.llm.mixing import (
    sample_oversized_documents,
    run_flight_phase,
    run_landing_phase,
    mix_sources,
    plan_mix,
)
from hopledger.sources.scratch import stage
from tests.llm.corpus import make_df, with_colliding_columns
from tests.support.datasets import to_multiset, collect_sorted, collect_rows

CORPUS_SCHEMA = "doc_id long, text string, source string"


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(1)
    probabilities = rng.random(30)
    sizes = np.array([7] * 10 + list(range(1, 400, 20)))
    samples = np.array(
        [run_flight_phase(probabilities, sizes, rng.random(30)) for _ in range(2000)]
    )
    assert np.allclose(samples.sum(axis=1), probabilities.sum()) and np.allclose(
        samples @ sizes, probabilities @ sizes
    )
    assert (np.abs(samples - samples.round()) > 1e-6).sum(axis=1).max() == 2
    assert np.abs(samples.mean(axis=0) - probabilities).max() < 0.04


def test_landing_phase_minimizes_word_total_error():
    assert run_landing_phase(
        np.array([1, 0.4, 0, 0.45]), np.array([5, 100, 5, 90])
    ).tolist() == [1, 0, 0, 1]


def test_oversized_document_sampling_keeps_target_reachable():
    assert [
        sample_oversized_documents([100], [draw], 1000, 1500) for draw in (0.2, 0.8)
    ] == [[1], [2]]
    assert [
        sample_oversized_documents([800], [draw], 1000, 1100) for draw in (0.2, 0.99)
    ] == [[1], [1]]


def test_sources_meet_targets_regardless_of_partitioning(spark):
    rng = Random(2)
    sources = ["B"] * 30 + ["a"] * 900 + ["é"] * 400 + [None] * 700
    docs_df = make_df(
        spark,
        [
            (doc_id, "w " * rng.randint(1, 99), source)
            for doc_id, source in enumerate(sources)
        ],
        CORPUS_SCHEMA,
    )
    plan_df, repartitioned_plan_df = (
        plan_mix(df, (5, 2, 1), 1.5, cell_documents=32)
        for df in (docs_df, docs_df.repartition(5))
    )
    assert collect_sorted(plan_df, "doc_id", "copies") == collect_sorted(
        repartitioned_plan_df, "doc_id", "copies"
    )

    totals_df = plan_df.groupBy("source", "source_size", "target").sum(
        "taken", "copies"
    )
    stats_by_source = {source: stats for source, *stats in collect_rows(totals_df)}
    targets = {source: target for source, (_, target, _, _) in stats_by_source.items()}
    assert sum(targets.values()) == pytest.approx(
        1.5 * sum(size for size, *_ in stats_by_source.values())
    )
    assert [targets[capped_source] for capped_source in ("B", None)] == [
        2 * stats_by_source[capped_source][0] for capped_source in ("B", None)
    ]
    assert targets["a"] == pytest.approx(2 * targets["é"])
    for source, (size, target, sampled_words, copies) in stats_by_source.items():
        assert (
            abs(sampled_words - target) <= 50
            and abs(copies - sources.count(source) * target / size) < 2
        )
    assert plan_df.filter("abs(copies - target / source_size) >= 1").isEmpty()


def reference_targets(sizes, weights, budget):
    """Allocate the word budget by weight, capping each source at twice its size and redistributing the excess."""
    capped = {}
    while True:
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_words = budget * sum(sizes.values()) - sum(capped.values())
        allocations = {
            source: remaining_words * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        if not (
            newly_capped := {
                source: 2 * sizes[source]
                for source in uncapped_weights
                if allocations[source] > 2 * sizes[source]
            }
        ):
            return capped | allocations
        capped |= newly_capped


def test_sources_with_oversized_documents_are_within_one_percent_of_reference_targets(
    spark,
):
    rng = Random(3)
    sources = [f"source{i:02}" for i in range(18)]
    sizes = {
        name: [20_000, *(rng.randint(20, 400) for _ in range(199))]
        for name in sources[:12]
    }
    sizes |= {
        name: [min(int(30 * rng.paretovariate(1.1)), 5000) for _ in range(200)]
        for name in sources[12:]
    }
    doc_specs = [
        (size, name) for name, doc_sizes in sizes.items() for size in doc_sizes
    ]
    docs_df = make_df(
        spark,
        [(doc_id, "w " * size, name) for doc_id, (size, name) in enumerate(doc_specs)],
        CORPUS_SCHEMA,
    )
    targets = reference_targets(
        {name: sum(doc_sizes) for name, doc_sizes in sizes.items()},
        dict(zip(sources, (5, 2, 1) * 6)),
        1.5,
    )
    plan_df = plan_mix(docs_df, (5, 2, 1), 1.5)
    for source, target, sampled_words in collect_rows(
        plan_df.groupBy("source", "target").sum("taken")
    ):
        assert target == pytest.approx(
            targets[source]
        ) and sampled_words == pytest.approx(target, rel=0.01)
    assert set(collect_rows(plan_df, "copies")) == {(0,), (1,), (2,)}


def test_handles_edge_case_rows_named_weights_and_colliding_columns(spark):
    long_text = "w " * 200_000
    rows = [
        (1, None, "a"),
        (2, " ", "empty"),
        (None, "x", "a"),
        (3, "y", None),
        (3, "y", None),
        (4, long_text, "a"),
    ]
    docs_df = with_colliding_columns(
        make_df(spark, [*rows, (5, "z", "unlisted")], CORPUS_SCHEMA),
        "size",
        "copies",
        "doc",
        "copy_no",
    )
    mixed_df = mix_sources(docs_df, {"a": 1, "empty": 1, None: 1}, budget=2)
    expected = [
        (doc_id, "mine", copy_no) for doc_id in (None, 3, 4) for copy_no in (1, 2)
    ]
    assert to_multiset(
        collect_rows(mixed_df, "doc_id", "copies", "copy_no")
    ) == to_multiset(expected)


def test_handles_empty_input(spark):
    assert plan_mix(make_df(spark, [], CORPUS_SCHEMA), [1]).isEmpty()


def test_mix_shuffles_texts_once_when_broadcast_is_disabled(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs_df = session.range(20).selectExpr(
        "id AS doc_id", "repeat('word ', id + 1) AS text", "'web' AS source"
    )
    physical_plan = (
        mix_sources(stage(docs_df), [1])._jdf.queryExecution().executedPlan().toString()
    )
    # One shuffle for the texts and one for the copy counts.
    assert physical_plan.count("Exchange hashpartitioning") == 2
