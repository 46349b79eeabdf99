import time
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    expr,
    levenshtein,
    lit,
    raise_error,
)

from hopledger.llm import line_dedup, line_join, line_segments, line_templates
from hopledger.llm.edit_distance import is_within, is_within_piecewise_distance
from hopledger.llm.line_dedup import (
    find_duplicate_lines,
    filter_duplicate_lines,
    remove_duplicate_lines,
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

LETTERS = "abé😀 "


def test_banded_edit_distance_is_exact_at_threshold_for_any_band_width(spark):
    rng, pairs = Random(3), []
    for length, edits in [(5, 7), (70, 7), (130, 40)] * 400 + [(700, 500)] * 40:
        original = rng.choices(LETTERS[: rng.randint(2, 5)], k=rng.randrange(length))
        edited = apply_random_edits(
            rng, original, rng.randrange(edits), LETTERS + "xyz"
        )[rng.choice([0, 0, edits // 3]) :]
        pairs.append(rng.sample(["".join(original), "".join(edited)], 2))
    a, b = col("a"), col("b")
    cases_df = make_df(spark, pairs, "a string, b string").withColumn(
        "slack", explode(lit([-1, 0, 70]))
    )
    result_df = cases_df.select(
        "slack", is_within(a, b, levenshtein(a, b) + col("slack")).alias("is_within")
    )
    assert set(collect_rows(result_df)) == {(-1, False), (0, True), (70, True)}


def test_long_pair_with_scattered_edits_is_compared_within_time_limit(spark):
    rng = Random(4)
    original = " ".join(random_words(rng, 9000))
    pair_df = make_df(
        spark,
        [(original, "".join(apply_random_edits(rng, original, 21, "xyz")))],
        "a string, b string",
    )
    start = time.perf_counter()
    assert collect_rows(
        pair_df,
        is_within(col("a"), col("b"), lit(len(original) // 20)).alias("is_within"),
    ) == [(True,)]
    assert len(original) > 80_000 and time.perf_counter() - start < 20


def test_line_deduplication_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(line_join, "SLICE_LINES", 3)
    rng, seen, expected = Random(4), [], []
    base_lines = [
        rng.choices("abcdefé", k=length)
        for length in (8, 19, 20, 21, 29, 30, 39, 40, 48, 59, 60)
    ]
    texts = [
        [
            "".join(
                apply_random_edits(rng, rng.choice(base_lines), rng.randrange(5), "xy")
            )
            for _ in range(4)
        ]
        for _ in range(50)
    ]
    for doc_id, lines in enumerate(texts):
        match_types = []
        for line in lines:
            candidates = [
                (other, max(len(line), len(other)) // 20)
                for other in seen
                if abs(len(line) - len(other)) <= 3
            ]
            is_near = any(
                edit_distance(line, other) <= max_edits
                for other, max_edits in candidates
            )
            match_types.append("exact" if line in seen else "near" if is_near else None)
            seen.append(line)
        deduped_text = "\n".join(
            line for line, match_type in zip(lines, match_types) if not match_type
        )
        expected.append(
            (
                doc_id,
                deduped_text,
                match_types.count("exact"),
                match_types.count("near"),
            )
        )

    deduped_df = remove_duplicate_lines(make_documents(spark, map("\n".join, texts)))
    assert (
        collect_sorted(deduped_df, "doc_id", "text", "n_exact_lines", "n_near_lines")
        == expected
    )
    assert sum(n_near for *_, n_near in expected) > 20


def generate_templated_lines(rng, count):
    """Generate synthetic lines from a template with two fields, the first of variable width."""
    fields = [
        (rng.randrange(10 ** rng.randint(5, 8)), rng.randrange(10**6))
        for _ in range(count)
    ]
    return [
        "Your order {} has left our 😀 warehouse in parcel {:06}, thank you.".format(
            *values
        )
        for values in fields
    ]


def test_long_templated_lines_are_bucketed_by_their_variable_fields(spark, monkeypatch):
    rng = Random(6)
    pair_counts = []
    original_scan = line_join._scanned

    def scan_spy(probe_df, index_df, *args):
        pair_counts.append(
            probe_df.join(index_df.selectExpr("list", "id AS other"), "list")
            .filter("other < id")
            .count()
        )
        return original_scan(probe_df, index_df, *args)

    monkeypatch.setattr(line_join, "_scanned", scan_spy)
    # Synthetic log lines that differ in three fields.
    template = "Request {} by the user {} was accepted at the gateway and passed on to the worker {} without any delay."
    lines = [
        template.format(*(rng.randbytes(6).hex() for _ in range(3)))
        for _ in range(4000)
    ]
    assert collect_rows(
        find_duplicate_lines(make_documents(spark, [*lines, lines[7] + "!"])),
        "doc.doc_id",
    ) == [(4000,)]
    assert 0 < pair_counts[0] < len(lines) ** 2 / 400


def brute_force_duplicate_ids(docs_df, percent):
    """Return the IDs of duplicate single-line documents by comparing each with every earlier document."""
    max_edits = (
        f"greatest(length(earlier.text), length(later.text)) * {percent} DIV 100"
    )
    is_near = expr(
        f"earlier.doc_id < later.doc_id AND levenshtein(earlier.text, later.text) <= {max_edits}"
    )
    length_filter = expr(
        f"abs(length(earlier.text) - length(later.text)) <= {max_edits}"
    )
    return collect_rows(
        docs_df.alias("later").join(
            docs_df.alias("earlier"), length_filter & is_near, "left_semi"
        ),
        "doc_id",
    )


@pytest.mark.parametrize("percent", [3, 5])
def test_duplicates_in_skewed_posting_lists_match_brute_force(
    spark, monkeypatch, percent
):
    monkeypatch.setattr(line_join, "SLICE_LINES", 3)
    monkeypatch.setattr(line_templates, "PAIRS_PER_CHAR", 0)
    rng = Random(7)
    originals = generate_templated_lines(rng, 150)
    lines = [
        "".join(apply_random_edits(rng, rng.choice(originals), rng.randrange(4), "07x"))
        for _ in range(400)
    ]
    docs_df = make_documents(spark, lines)
    expected = brute_force_duplicate_ids(docs_df, percent)
    assert (
        to_multiset(
            collect_rows(find_duplicate_lines(docs_df, percent=percent), "doc.doc_id")
        )
        == to_multiset(expected)
        and len(expected) > 100
    )


def test_zero_threshold_finds_only_exact_duplicates(spark):
    line = "a line that is long enough to be compared loosely"
    assert collect_rows(
        find_duplicate_lines(
            make_documents(spark, [line, line + "!", line]), percent=0
        ),
        "doc.doc_id",
    ) == [(2,)]


def test_paragraphs_with_a_few_words_replaced_are_removed(spark):
    # Synthetic paragraphs, and copies with every 40th word replaced, starting with the first.
    rng = Random(8)
    originals = [random_words(rng, count) for count in (30, 81, 1201)]
    copies = [
        [word if i % 40 else "replaced" for i, word in enumerate(paragraph)]
        for paragraph in originals
    ]
    rewritten = originals[1][:60] + random_words(rng, 21)
    docs_df = make_documents(
        spark,
        [
            "\n".join(map(" ".join, lines))
            for lines in (originals, [*copies, rewritten])
        ],
    )
    assert collect_rows(
        remove_duplicate_lines(docs_df).filter("doc_id = 1"), "text", "n_near_lines"
    ) == [(" ".join(rewritten), 3)]


@pytest.mark.parametrize("percent", [5, 10])
def test_percent_threshold_is_exact_with_many_few_or_no_spaces(
    spark, monkeypatch, percent
):
    for name, value in {"PASS_BYTES": 1, "MOST_PASSES": 2}.items():
        monkeypatch.setattr(line_dedup, name, value)
    monkeypatch.setattr(line_segments, "PLACED_CHARS", 400)
    # Synthetic lines, each with a copy whose evenly spaced edits put it just within or just beyond the threshold.
    rng, lines = Random(9), []
    for length in [*range(18, 130), *range(130, 700, 7)] * 3:
        pattern = rng.choices(
            "abcdé😀語\r" * 2 + " " * rng.randrange(5),
            k=rng.choice([7, length, length, length]),
        )
        original = (pattern * length)[:length]
        edited = list(original)
        n_edits = length * percent // 100 + rng.randrange(2)
        edit_ops = rng.sample([(1, 1), (0, 1), (1, 0)], rng.randint(1, 3))
        for i in reversed(range(n_edits)):
            pos, (n_deleted, n_inserted) = i * length // n_edits + rng.randrange(
                8
            ), rng.choice(edit_ops)
            edited[pos : pos + n_deleted] = rng.choice("x ") * n_inserted
        lines += ["".join(original), "".join(edited)]
    docs_df = make_documents(spark, rng.sample(lines, len(lines))).repartition(5)
    expected = brute_force_duplicate_ids(docs_df, percent)
    assert to_multiset(
        collect_rows(find_duplicate_lines(docs_df, percent=percent), "doc.doc_id")
    ) == to_multiset(expected)
    assert 200 < len(expected) < 450


def test_handles_edge_case_rows_and_colliding_columns(spark):
    long_line = "ab" * 100_000
    many_lines = "\n".join(map(str, range(30_000)))
    rows = [
        (None, "top"),
        (1, None),
        (2, ""),
        *[(3, "\n \nown\n \ntop")] * 2,
        (4, "top\n"),
        (5, long_line),
    ]
    docs_df = with_colliding_columns(
        make_df(spark, [*rows, (6, f"{many_lines}\n{many_lines}\nx{long_line}y")]),
        "doc",
        "line",
        "line_nos",
    )
    deduped_df = filter_duplicate_lines(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert to_multiset(collect_rows(deduped_df, "doc_id", "text")) == to_multiset(
        [*rows[:3], *[(3, "\n \nown\n ")] * 2, (5, long_line), (6, many_lines)]
    )


def test_handles_empty_input(spark):
    assert remove_duplicate_lines(make_documents(spark, [])).isEmpty()


def test_duplicate_rows_do_not_inflate_line_counts(spark):
    line = "a line that is long enough to be compared loosely"
    docs_df = make_df(spark, [(1, f"top\n{line}"), *[(2, f"top\nown\n{line}!")] * 3])
    counts = collect_rows(
        remove_duplicate_lines(docs_df).filter("doc_id = 2"),
        "text",
        "n_lines",
        "n_exact_lines",
        "n_near_lines",
    )
    assert counts == [("own", 3, 1, 1)] * 3


def test_first_join_shuffles_narrow_rows(spark, monkeypatch):
    plans, original_stage = [], line_join.stage

    def stage_spy(df, **options):
        plans.append(df._jdf.queryExecution().optimizedPlan())
        return original_stage(df, **options)

    def find_semi_join_inputs(plan):
        children = [plan.children().apply(i) for i in range(plan.children().size())]
        is_semi_join = (
            plan.nodeName() == "Join" and plan.joinType().sql() == "LEFT SEMI"
        )
        return [children] * is_semi_join + [
            sides for child in children for sides in find_semi_join_inputs(child)
        ]

    monkeypatch.setattr(line_join, "stage", stage_spy)
    rng = Random(10)
    lines = [" ".join(rng.randbytes(2).hex() for _ in range(40)) for _ in range(20)]
    docs_df = make_documents(spark, [*lines, lines[3] + "!"])
    lines_df = docs_df.selectExpr(
        "doc_id AS id", "text AS line", "length(text) AS length", "20L AS length_class"
    )
    assert collect_sorted(line_join.suspects(lines_df, 5), "id") == [(3,), (20,)]
    (sides,) = find_semi_join_inputs(plans[-1])
    assert [side.output().size() for side in sides] == [5, 5]


def test_paragraphs_sharing_only_a_passage_are_pruned_before_edit_distance(
    spark, monkeypatch
):
    def fail_if_evaluated(a, *_):
        return raise_error(concat(lit("a distance was computed for "), a)).cast(
            "boolean"
        )

    monkeypatch.setattr(line_join, "may_be_within", fail_if_evaluated)
    # Synthetic paragraphs use a small alphabet so that they all have the same character bigrams.
    rng = Random(11)
    shared_prefix, *suffixes = (
        [f"{rng.getrandbits(18):06o}" for _ in range(count)]
        for count in [40] + [60] * 12
    )
    docs_df = make_documents(
        spark, [" ".join(shared_prefix + suffix) for suffix in suffixes]
    )
    original_scan = line_join._scanned

    def scan_all_pairs(probe_df, index_df, lines_df, is_near):
        single_list_df = lines_df.select(lit(0).alias("list"), "id")
        return original_scan(single_list_df, single_list_df, lines_df, is_near)

    monkeypatch.setattr(line_join, "_scanned", scan_all_pairs)
    assert line_join.find_near_duplicate_lines(
        docs_df.selectExpr("doc_id AS place", "text AS line"), 5
    ).isEmpty()


def test_single_edit_gives_word_set_distance_of_at_most_three(spark):
    rng = Random(12)
    originals = [" ".join(random_words(rng, 12)) for _ in range(300)]
    copies = ["".join(apply_random_edits(rng, line, 1, "x ")) for line in originals]
    probe_df, index_df = (
        make_documents(spark, lines)
        .withColumnRenamed("text", "line")
        .select("doc_id", line_segments.word_hashes())
        for lines in (originals, copies)
    )
    pairs_df = probe_df.alias("asking").join(index_df.alias("listed"), "doc_id")
    assert collect_rows(pairs_df.agg(F.max(line_segments.word_set_distance()))) == [
        (3,)
    ]


def test_short_words_produce_no_index_entries(spark):
    # A synthetic line in which every third word is long.
    rng = Random(13)
    line = " ".join(f"{rng.randbytes(4).hex()} of the" for _ in range(30))
    line_df = make_documents(spark, [line]).selectExpr(
        "doc_id id", "text line", "length(text) length", "23L length_class"
    )
    segmented_df = line_segments.with_segments(line_df, 5)
    expected_offsets = [(offset,) for offset in range(0, len(line), 16)]
    assert (
        collect_sorted(line_segments.extract_substrings(segmented_df), "at")
        == collect_sorted(line_segments.segments(segmented_df, 5), "at")
        == expected_offsets
    )


def test_copy_with_a_few_changed_words_skips_full_edit_distance(spark, monkeypatch):
    monkeypatch.setattr(
        line_join, "is_within", lambda a, *_: raise_error(a).cast("boolean")
    )
    # A synthetic paragraph, and a copy with one word replaced, one deleted and one inserted.
    words = random_words(Random(14), 150)
    edited = ["replaced", *words[1:70], *words[71:], "added"]
    lines_df = make_documents(spark, [" ".join(words), " ".join(edited)]).selectExpr(
        "doc_id AS place", "text AS line"
    )
    assert collect_rows(line_join.find_near_duplicate_lines(lines_df, 5)) == [(1,)]


def test_piecewise_distance_and_char_counts_give_upper_and_lower_bounds(spark):
    # Synthetic lines with many, few or no spaces, and randomly edited copies.
    rng = Random(15)
    alphabets = ["a ", LETTERS, "abé😀" * 12 + " ", "ab"] * 400
    originals = [
        "".join(rng.choices(alphabet, k=rng.randrange(rng.choice([4, 70, 200]))))
        for alphabet in alphabets
    ]
    copies = [
        "".join(apply_random_edits(rng, line, rng.randrange(9), LETTERS + "x"))
        for line in originals
    ]
    probe_df, index_df = (
        make_documents(spark, lines).selectExpr(
            "doc_id", "text AS line", "length(text) AS length"
        )
        for lines in (originals, copies)
    )
    char_counts = line_segments.char_counts()
    pairs_df = (
        probe_df.select("*", char_counts)
        .alias("asking")
        .join(index_df.select("*", char_counts).alias("listed"), "doc_id")
    )
    a, b = col("asking.line"), col("listed.line")
    distance = levenshtein(a, b)
    assert pairs_df.filter(is_within_piecewise_distance(a, b, distance - 1)).isEmpty()
    assert (
        pairs_df.filter(is_within_piecewise_distance(a, b, distance)).count()
        > len(originals) / 2
    )
    assert collect_rows(
        pairs_df.agg(F.max(line_segments.char_count_distance() - 2 * distance))
    ) == [(0,)]
