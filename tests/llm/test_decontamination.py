from collections import Counter
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from hopledger.llm.cgk import find_best_match
from hopledger.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_leaks,
    flag_contamination,
)
from tests.llm.corpus import (
    make_documents,
    edit_distance,
    apply_random_edits,
    make_df,
    random_words,
    with_colliding_columns,
)
from tests.support.datasets import to_multiset, collect_sorted, collect_rows

BENCHMARK_SCHEMA = "item_id long, text string"
BENCHMARK_ITEM = "Which of these rivers flows north: the Nile, the Rhône or the Volga?"

# This broadcast threshold is below the index size of every benchmark it is used with, which forces a shuffle join.
SHUFFLE_JOIN_TOLERANCE = MatchConfig(broadcast_bytes=1 << 14)
parametrize_join_strategies = pytest.mark.parametrize(
    "tolerance", [MatchConfig(), SHUFFLE_JOIN_TOLERANCE], ids=["broadcast", "joined"]
)


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=70),
    st.lists(st.integers(0, 3), max_size=90),
)
def test_best_match_returns_minimum_substring_edit_distance(pattern, text):
    edits, end = find_best_match(pattern, text)
    assert (
        edits
        == edit_distance(pattern, text, anywhere=True)
        == edit_distance(pattern, text[:end], anywhere=True)
    )


def test_edited_items_meet_target_recall_without_false_positives(spark):
    rng, config = Random(9), MatchConfig()
    items = [random_words(rng, length) for length in range(8, 65)]
    texts = []
    expected = {}
    for doc_id in range(1200):
        item_id = doc_id % len(items)
        max_edits = config.edits(len(items[item_id]))
        edited_item = apply_random_edits(
            rng,
            items[item_id],
            rng.choice([0, max_edits, max_edits, max_edits, max_edits + 3]),
            random_words(rng, 9),
        )
        texts.append(
            random_words(rng, rng.choice([0, 20]))
            + edited_item
            + random_words(rng, rng.choice([0, 20]))
        )
        if (
            edits := edit_distance(items[item_id], texts[-1], anywhere=True)
        ) <= max_edits:
            expected[doc_id, item_id] = edits

    benchmark_df = make_df(spark, enumerate(map(" ".join, items)), BENCHMARK_SCHEMA)
    docs_df = make_documents(spark, map(" ".join, texts))
    leaks_df = find_leaks(docs_df, benchmark_df, config)
    shuffle_join_leaks_df = find_leaks(
        docs_df, benchmark_df, MatchConfig(broadcast_bytes=1 << 16)
    )
    assert Counter(shuffle_join_leaks_df.collect()) == Counter(leaks_df.collect())
    actual = {
        (doc_id, item_id): edits
        for doc_id, item_id, edits in collect_rows(
            leaks_df, "doc.doc_id", "item_id", "edits"
        )
    }
    assert actual.items() <= expected.items()
    assert {pair for pair, edits in expected.items() if not edits} <= actual.keys()
    max_edit_pairs = {
        pair
        for pair, edits in expected.items()
        if edits == config.edits(len(items[pair[1]]))
    }
    assert len(max_edit_pairs) > 300 and len(
        max_edit_pairs & actual.keys()
    ) >= config.recall * len(max_edit_pairs)


@pytest.mark.parametrize(
    "items, tolerance, reads",
    [
        (30_000, MatchConfig(), 1),
        (30_000, SHUFFLE_JOIN_TOLERANCE, 2),
        (300, SHUFFLE_JOIN_TOLERANCE, 2),
    ],
)
def test_corpus_scan_count_does_not_grow_with_benchmark_size(
    spark, items, tolerance, reads
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs_df = make_documents(
        spark, [f"So what follows {item_id}?" for item_id in (7, 29, 99_999)]
    )
    benchmark_df = spark.range(items).selectExpr(
        "id AS item_id", "'What follows ' || id AS text"
    )
    leaks_df = find_leaks(
        docs_df.mapInArrow(count_rows, docs_df.schema), benchmark_df, tolerance
    )
    assert collect_sorted(leaks_df, "doc.doc_id", "item_id") == [(0, 7), (1, 29)]
    assert rows_read.value == 3 * reads


@parametrize_join_strategies
def test_handles_edge_case_rows_in_corpus_and_benchmark(spark, tolerance):
    long_text = " ".join(map(str, range(100_000)))
    long_item = [f"part{i}" for i in range(300)]
    items = [
        (1, BENCHMARK_ITEM),
        (1, BENCHMARK_ITEM),
        (2, BENCHMARK_ITEM),
        (3, None),
        (4, ""),
        (5, "the Nile"),
        (None, " ".join(long_item)),
    ]
    halves = BENCHMARK_ITEM.split(":")
    records = [
        (1, None),
        (2, ""),
        (3, halves[0]),
        (4, halves[1]),
        *[(5, f"“{BENCHMARK_ITEM.upper().replace(',', '\n')}”")] * 2,
    ]
    docs_df = make_df(
        spark,
        [
            *records,
            (None, f"{long_text} {BENCHMARK_ITEM}"),
            (6, " ".join(long_item[20:290])),
        ],
    )
    flagged_df = flag_contamination(
        with_colliding_columns(docs_df, "doc", "item_ids"),
        make_df(spark, items, BENCHMARK_SCHEMA),
        tolerance,
    )
    clean_rows = [(doc_id, False, 0, []) for doc_id in (1, 2, 3)]
    contaminated_rows = [
        (4, True, 1, [5]),
        *[(doc_id, True, 3, [1, 2, 5]) for doc_id in (5, 5, None)],
        (6, True, 1, [None]),
    ]
    assert to_multiset(
        collect_rows(flagged_df, "doc_id", "contaminated", "n_items", "item_ids")
    ) == to_multiset(clean_rows + contaminated_rows)


def test_detects_item_with_lines_removed(spark):
    item = f"{BENCHMARK_ITEM}\nA line that was removed from the document, as it occurs elsewhere too.\nThe Nile."
    docs_df = make_documents(spark, [f"Quiz: {BENCHMARK_ITEM}\nThe Nile.", "The Nile."])
    leaks_df = find_leaks(docs_df, make_df(spark, [(1, item)], BENCHMARK_SCHEMA))
    assert collect_rows(leaks_df, "doc.doc_id", "line_no", "edits", "end_word") == [
        (0, 1, 0, 14)
    ]


def test_short_items_use_same_edit_threshold_and_are_flagged_as_short(spark):
    # Synthetic quiz items, and documents that contain exact or edited copies of them.
    items = [
        "Which river flows north through old Khartoum?",
        "Dampfschifffahrt",
        "what is 17 x 23 + 5?",
        "Нил, да?",
    ]
    texts = [
        f"Quiz: {items[0].upper()}",
        items[0].replace("north", "south"),
        f"Die {items[1]}.",
        *items[2:],
    ]
    docs_df = make_documents(spark, [*texts, items[2].replace("23", "24")])
    leaks_df = find_leaks(
        docs_df, make_df(spark, enumerate(items), BENCHMARK_SCHEMA)
    ).filter("is_short AND extent = 'item'")
    assert collect_sorted(leaks_df, "doc.doc_id", "item_id", "edits") == [
        (0, 0, 0),
        (1, 0, 1),
        (2, 1, 0),
        (3, 2, 0),
        (4, 3, 0),
    ]


@parametrize_join_strategies
def test_long_items_use_same_edit_threshold_and_partial_matches_are_flagged(
    spark, tolerance
):
    items = {size: [f"w{size}x{i}" for i in range(size)] for size in (64, 66, 300)}
    cases = [
        (64, 50),
        (64, 55),
        (66, 33),
        (66, 56),
        (66, 57),
        (300, 120),
        (300, 254),
        (300, 255),
    ]
    docs_df = make_documents(
        spark, [" ".join(items[size][:prefix_length]) for size, prefix_length in cases]
    )
    flagged_df = flag_contamination(
        docs_df,
        make_df(spark, zip(items, map(" ".join, items.values())), BENCHMARK_SCHEMA),
        tolerance,
    )
    is_contaminated = [
        size - prefix_length <= size * 15 // 100 for size, prefix_length in cases
    ]
    expected = [
        (doc_id, is_contaminated[doc_id], size > 64 and not is_contaminated[doc_id])
        for doc_id, (size, _) in enumerate(cases)
    ]
    assert (
        collect_sorted(flagged_df, "doc_id", "contaminated", "n_partial_items")
        == expected
    )


def test_detects_items_mid_sentence_in_scripts_without_spaces(spark):
    # Synthetic quiz items in Chinese, Japanese and Thai; the fourth document has one character replaced.
    items = [
        "下列哪一条河流向北流，尼罗河还是伏尔加河？",
        "ナイル川はどちらの方角へ流れていますか",
        "แม่น้ำไนล์ไหลไปทางทิศใด",
    ]
    texts = [
        f"请问{items[0]}",
        f"さて{items[1]}と聞いた",
        f"ถามว่า{items[2]}ครับ",
        "下列哪一条河流向南流尼罗河还是伏尔加河",
        "尼罗河很长",
    ]
    leaks_df = find_leaks(
        make_documents(spark, texts), make_df(spark, enumerate(items), BENCHMARK_SCHEMA)
    )
    assert collect_sorted(leaks_df, "doc.doc_id", "item_id", "edits") == [
        (0, 0, 0),
        (1, 1, 0),
        (2, 2, 0),
        (3, 0, 1),
    ]


def test_drops_contaminated_documents_and_handles_empty_inputs(spark):
    docs_df = with_colliding_columns(
        make_documents(spark, ["clean", BENCHMARK_ITEM]), "doc"
    )
    benchmark_df = make_df(spark, [(1, BENCHMARK_ITEM)], BENCHMARK_SCHEMA)
    assert collect_rows(drop_contaminated(docs_df, benchmark_df)) == [
        (0, "clean", "mine")
    ]
    assert collect_sorted(
        drop_contaminated(docs_df, benchmark_df.limit(0)), "doc_id"
    ) == [(0,), (1,)]
    assert find_leaks(docs_df.limit(0), benchmark_df).isEmpty()
    assert find_leaks(
        docs_df.limit(0), benchmark_df, MatchConfig(broadcast_bytes=0)
    ).isEmpty()
