"""The notices in these tests are synthetic and worded differently from the model's training data."""

import re
from itertools import pairwise, product
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from hopledger.llm.jobs import read_table
from hopledger.llm.license_model import bounded_sample, train_license_model
from hopledger.llm.license_notices import (
    LICENSE_FAMILIES,
    UNKNOWN_FAMILY,
    build_labelled_notices,
    build_templates,
)
from hopledger.llm.licenses import (
    MAX_EXTRA_WORDS,
    scan_licenses,
    build_training_examples,
)
from tests.llm.corpus import (
    make_documents,
    apply_random_edits,
    make_df,
    with_colliding_columns,
)
from tests.support.datasets import to_multiset, collect_sorted, collect_rows

HELD_OUT_TEMPLATES = (
    "Our maps are offered to everyone under the {}.",
    "(c) Jane Roe, shared\nunder {}, with thanks.",
)
MIT = "Released under the MIT License."
RESERVED = "All rights reserved."


@pytest.fixture(scope="module")
def model(spark, tiny_data):
    return train_license_model(
        build_training_examples(read_table(spark, tiny_data, "documents"))
    )


def test_classifies_held_out_notices_by_family(spark, model):
    names = [
        (label, name)
        for label, family in LICENSE_FAMILIES.items()
        for name in family.names
    ]
    notices = [
        (label, template.format(name))
        for label, name in names
        for template in HELD_OUT_TEMPLATES
    ]
    rows = collect_rows(
        scan_licenses(make_df(spark, notices, "label string, text string"), model),
        "label",
        "license",
    )
    assert sum(label == predicted for label, predicted in rows) >= 0.95 * len(notices)


def test_unrecognized_licenses_and_incidental_mentions_are_unknown(spark, model):
    texts = [
        "This font is licensed under the Frobnicator Community License.",
        "She compared the Apache License with others in her thesis.",
        "He left MIT without a driving license.",
        "The rights to all seats were reserved.",
    ]
    assert set(
        collect_rows(scan_licenses(make_documents(spark, texts), model), "license")
    ) == {(UNKNOWN_FAMILY,)}


def test_ignores_negated_licenses_and_detects_dual_licensing(spark, model):
    expected = {
        "This code is not licensed under the MIT License.": [],
        "It is no longer under the Apache License, Version 2.0 but released under the MIT License.": [
            "MIT"
        ],
        "Licensed under the MIT License or under the Apache License, Version 2.0.": [
            "Apache",
            "MIT",
        ],
        "Licensed under the Apache License, Version 2.0, or the MIT License.": [
            "Apache",
            "MIT",
        ],
        "She compared the Apache License and the MIT License in her thesis.": [],
    }
    assert (
        dict(
            collect_rows(
                scan_licenses(make_documents(spark, expected), model),
                "text",
                "licenses",
            )
        )
        == expected
    )


def test_template_match_requires_word_proximity_and_order(spark, model):
    expected = {
        "Released under the terms and conditions of the MIT License.": ["MIT"],
        "The MIT License was released under the desk.": [],
        "Released under the bridge, the prisoners walked home and then argued about the MIT License.": [],
    }
    rows = collect_rows(
        scan_licenses(make_documents(spark, expected), model),
        "text",
        "licenses",
        col("notices.family"),
    )
    assert to_multiset(rows) == to_multiset(
        (text, licenses, ["MIT"]) for text, licenses in expected.items()
    )


def test_detects_all_notices_in_unseen_corpus_without_false_positives(
    spark, small_data, model
):
    markers = {
        "MIT": "MIT License",
        "Apache": "Apache License",
        "GPL": "GNU General",
        "CC-BY-NC": "CC BY-NC",
    }
    scanned_df = scan_licenses(read_table(spark, small_data, "documents"), model)
    for text, licenses in collect_rows(scanned_df, "text", "licenses"):
        assert set(licenses) == {
            family
            for family, marker in (markers | {"proprietary": RESERVED}).items()
            if marker in text
        }


def test_probabilities_are_calibrated_on_unseen_text(spark, small_data, model):
    examples_df = build_training_examples(
        read_table(spark, small_data, "documents"), paragraphs=1000
    )
    predictions = collect_rows(
        examples_df, "label", model.predict(col("text")).alias("guess")
    )
    n_correct = sum(label == prediction["family"] for label, prediction in predictions)
    assert n_correct >= 0.95 * len(predictions)
    assert sum(
        prediction["probability"] for _, prediction in predictions
    ) == pytest.approx(n_correct, rel=0.03)


def lcs_length(template, window):
    lengths = np.zeros((len(template) + 1, len(window) + 1), int)
    for (row, template_gram), (column, window_gram) in product(
        enumerate(template), enumerate(window)
    ):
        skip_length = max(lengths[row, column + 1], lengths[row + 1, column])
        lengths[row + 1, column + 1] = (
            lengths[row, column] + 1 if template_gram == window_gram else skip_length
        )
    return lengths[-1, -1]


def reference_classify_notice(text, model):
    """Compute a paragraph's license family, probability and template coverage by checking every weight and template."""

    def extract_ngrams(raw_text):
        unigrams = re.findall(r"[^\W_]+", raw_text.lower().replace("licenc", "licens"))
        return unigrams, list(map(" ".join, pairwise(unigrams)))

    unigrams, bigrams = extract_ngrams(text)
    weights = [
        row
        for bucket in model.weights.values()
        for ngram, row in bucket.items()
        if ngram in unigrams or ngram in bigrams
    ]
    scores = np.sum([model.intercepts, *weights], axis=0) / model.temperature
    family = model.labels[scores.argmax()]
    probability = 1 / np.exp(scores - scores.max()).sum()
    if family == UNKNOWN_FAMILY or probability < model.threshold:
        return []
    coverage = max(
        lcs_length(
            template_bigrams,
            bigrams[start : start + len(template_bigrams) + MAX_EXTRA_WORDS],
        )
        / len(template_bigrams)
        for _, template_bigrams in map(extract_ngrams, build_templates()[family])
        for start in range(len(bigrams) + 1)
        if template_bigrams
    )
    return [
        (
            0,
            family,
            pytest.approx(probability, abs=1e-4),
            pytest.approx(coverage),
            coverage >= 0.8,
        )
    ]


def test_perturbed_notices_match_reference_implementation(spark, model):
    rng = Random(4)
    clause_words = {"and", "or", "not", "no", "never"}
    notices = [
        [word for word in text.split() if word.lower() not in clause_words]
        for _, text in build_labelled_notices()
    ]
    perturbed = (
        apply_random_edits(rng, notice, rng.randrange(5), ["very", "code"])
        for notice in rng.choices(notices, k=200)
    )
    rows = collect_rows(
        scan_licenses(make_documents(spark, map(" ".join, perturbed)), model),
        "text",
        "notices",
    )
    for text, detected_notices in rows:
        assert [
            tuple(notice.values()) for notice in detected_notices
        ] == reference_classify_notice(text, model)
    assert {
        notice["confirmed"]
        for _, detected_notices in rows
        for notice in detected_notices
    } == {True, False}


def test_handles_edge_case_rows_and_colliding_columns(spark, model):
    long_text = "Some words. " * 30_000 + "\nMore.\n" * 5000 + MIT
    records = [
        (1, None),
        (None, ""),
        *[(2, f"{MIT}\n{RESERVED}\n{MIT}")] * 2,
        (3, long_text),
    ]
    scanned_df = scan_licenses(
        with_colliding_columns(make_df(spark, records), "license", "family"), model
    )
    expected = [(1, []), (None, []), *[(2, ["MIT", "proprietary"])] * 2, (3, ["MIT"])]
    assert to_multiset(
        collect_rows(scanned_df, "doc_id", "licenses", "family")
    ) == to_multiset((*row, "mine") for row in expected)
    assert scan_licenses(make_documents(spark, []), model).isEmpty()


def test_trains_model_on_empty_corpus(spark):
    model = train_license_model(build_training_examples(make_documents(spark, [])))
    assert collect_rows(
        scan_licenses(make_documents(spark, [MIT]), model), "license"
    ) == [("MIT",)]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    sample_a, sample_b = (
        collect_sorted(
            bounded_sample(spark.range(5000, numPartitions=n).toDF("id"), 50), "id"
        )
        for n in (1, 7)
    )
    assert sample_a == sample_b and len(sample_a) == 50
