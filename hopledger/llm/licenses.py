"""Detect licence notices in documents: classify each paragraph by licence family, then confirm it against a template."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    flatten,
    from_json,
    get,
    lit,
    pmod,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    transform_values,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from hopledger.llm.columns import (
    WORD_PATTERN,
    let,
    ngrams,
    coalesce_empty,
    with_struct_fields,
)
from hopledger.llm.license_model import LicenseModel, bounded_sample, tokenize
from hopledger.llm.license_notices import (
    UNKNOWN_FAMILY,
    build_labelled_notices,
    build_templates,
)
from hopledger.sources.scratch import stage

# A paragraph ends at a blank line or at a line break after a sentence; other line breaks are treated as soft wraps.
PARAGRAPH_BREAK_PATTERN = r"\n(?:\s*\n|(?<=[.!?]\n|[.!?]\r\n))"
LICENSE_KEYWORD_PATTERN = r"(?i)licen[cs]|copyright|rights reserved|public domain|redistribut|permission|proprietary|\bCC[ 0-]"

# A negation applies to the end of its clause and grants no licence. Multi-licence notices are split on "or" / "and".
NEGATION_PATTERN = r"n(?:'t|(?<!\wn)(?:ot|ever|o longer))"
NEGATED_LICENSE_PATTERN = rf"(?i){NEGATION_PATTERN}\s+(?:\w+\s+){{0,2}}?(?:under|governed|covered)\b(?:(?!\sbut\b)[^.;]|\.\d)*+"
MULTI_LICENSE_SEPARATOR_PATTERN = (
    r"(?i)\s(?:or|and)(?<=(?:licen[cs]e|\d),?\s(?:or|and))\s+(?:under\s+|(?=the\s))"
)

NOTICES_SCHEMA = "array<struct<paragraph_no:int,family:string,probability:double,template_share:double,confirmed:boolean>>"

# Words a notice may add to its template, as in "under the terms and conditions of the MIT License".
MAX_EXTRA_WORDS = 6

MIN_TEMPLATE_SHARE = 0.8
BACKGROUND_DOCUMENTS = 500
BACKGROUND_PARAGRAPHS = 2000


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    family_templates: Mapping[str, Sequence[str]] | None = None,
    min_template_share: float = MIN_TEMPLATE_SHARE,
) -> DataFrame:
    """Classify every paragraph of every row, using only built-in functions and no shuffle.

    Adds `notices`, with an entry for each paragraph not classified as unknown: its zero-based `paragraph_no`, `family`,
    `probability`, `template_share` (the highest fraction of a template's bigrams found close together and in order),
    and `confirmed` (whether that fraction reaches `min_template_share`). Also adds `licenses`, the sorted confirmed
    families, and `license`, the most probable of them or unknown.

    Negated clauses are ignored, and each licence in a multi-licence notice is classified separately.

    Null and empty texts have no notices. Probability ties go to the later notice. Each row is scanned in full and
    independently, so ids and duplicate rows have no effect. The added columns overwrite existing columns of the same
    name. Empty input produces empty output.
    """
    template_bigrams = _build_template_bigram_map(
        docs, build_templates() if family_templates is None else family_templates
    )

    def classify_clause(clause: Column, paragraph_no: Column) -> Column:
        def verify_prediction(prediction: Column) -> Column:
            def max_template_share(bigrams: Column) -> Column:
                templates = try_element_at(template_bigrams, prediction["family"])
                shares = transform(
                    templates, lambda template: _template_coverage(template, bigrams)
                )
                return coalesce(array_max(shares), lit(0.0))

            def build_notice(share: Column) -> Column:
                return struct(
                    paragraph_no.alias("paragraph_no"),
                    prediction["family"].alias("family"),
                    F.round(prediction["probability"], 4).alias("probability"),
                    share.alias("template_share"),
                    (share >= min_template_share).alias("confirmed"),
                )

            return when(
                prediction["family"] != UNKNOWN_FAMILY,
                let(let(_word_bigrams(clause), max_template_share), build_notice),
            )

        return let(model.predict(clause), verify_prediction)

    def scan_paragraph(paragraph: Column, paragraph_no: Column) -> Column:
        def append_notice(acc: Column, clause: Column) -> Column:
            full_clause = when(
                size(acc) > 0, concat(lit("Licensed under "), clause)
            ).otherwise(clause)
            should_classify = (size(acc) == 0) | get(acc, 0)["confirmed"]
            return array_append(
                acc,
                when(
                    should_classify,
                    let(full_clause, lambda text: classify_clause(text, paragraph_no)),
                ),
            )

        return aggregate(
            split(
                regexp_replace(paragraph, NEGATED_LICENSE_PATTERN, ""),
                MULTI_LICENSE_SEPARATOR_PATTERN,
            ),
            array().cast(NOTICES_SCHEMA),
            append_notice,
        )

    def summarize_notices(notices: Column) -> Column:
        confirmed = F.filter(notices, lambda notice: notice["confirmed"])
        sort_fields = ("probability", "paragraph_no", "family")
        sort_keys = transform(
            confirmed,
            lambda notice: struct(*[notice[name].alias(name) for name in sort_fields]),
        )
        return struct(
            coalesce(array_max(sort_keys)["family"], lit(UNKNOWN_FAMILY)).alias(
                "license"
            ),
            sort_array(array_distinct(confirmed["family"])).alias("licenses"),
            notices.alias("notices"),
        )

    return with_struct_fields(
        docs,
        let(
            array_compact(flatten(transform(_split_paragraphs(), scan_paragraph))),
            summarize_notices,
        ),
    )


def build_training_examples(
    docs: DataFrame,
    documents: int = BACKGROUND_DOCUMENTS,
    paragraphs: int = BACKGROUND_PARAGRAPHS,
) -> DataFrame:
    """Build training data for an unlabelled corpus from the standard notices, alone and appended to background text.

    The background text, which also supplies the negative examples, is at most `paragraphs` paragraphs without licence
    keywords, sampled from at most `documents` documents.
    """
    notices = build_labelled_notices()
    notice_array = from_json(lit(json.dumps(notices)), "array<array<string>>")
    background = bounded_sample(docs.select("text"), documents).select(
        explode(_split_paragraphs()).alias("text")
    )
    background = background.filter(
        col("text").rlike(WORD_PATTERN) & ~col("text").rlike(LICENSE_KEYWORD_PATTERN)
    )
    background = stage(background.orderBy(xxhash64("text")).limit(paragraphs))

    sampled_notice = notice_array[pmod(F.hash("text"), lit(len(notices)))]
    embedded_notices = background.select(
        sampled_notice[0], concat_ws(" ", "text", sampled_notice[1])
    )
    standalone_notices = (
        docs.sparkSession.range(1, numPartitions=1)
        .select(explode(notice_array))
        .selectExpr("col[0]", "col[1]")
    )
    return (
        background.select(lit(UNKNOWN_FAMILY).alias("label"), "text")
        .union(embedded_notices)
        .union(standalone_notices)
    )


def _split_paragraphs() -> Column:
    return split(coalesce_empty("text"), PARAGRAPH_BREAK_PATTERN)


def _word_bigrams(text: Column) -> Column:
    return ngrams(tokenize(text), 2)


def _template_coverage(template: Column, bigrams: Column) -> Column:
    """Return the highest fraction of the template matched in order in a window of its length plus `MAX_EXTRA_WORDS`."""

    def match_length_at(bigram: Column, index: Column) -> Column:
        window = F.slice(bigrams, index + 1, size(template) + MAX_EXTRA_WORDS)
        return when(array_contains(template, bigram), _lcs_length(template, window))

    return try_divide(array_max(transform(bigrams, match_length_at)), size(template))


def _lcs_length(template: Column, window: Column) -> Column:
    """Return the longest common subsequence length, via the longest increasing subsequence of template positions."""

    def find_positions_descending(bigram: Column) -> Column:
        return F.filter(
            sequence(size(template) - 1, lit(0)),
            lambda position: template[position] == bigram,
        )

    # For each length, `tails` holds the smallest position at which an increasing subsequence of that length can end.
    def update_tails(tails: Column, position: Column) -> Column:
        suffix = F.slice(F.filter(tails, lambda tail: tail >= position), 2, size(tails))
        return concat(
            F.filter(tails, lambda tail: tail < position), array(position), suffix
        )

    shared_bigrams = F.filter(window, lambda bigram: array_contains(template, bigram))
    return size(
        aggregate(
            flatten(transform(shared_bigrams, find_positions_descending)),
            array().cast("array<int>"),
            update_tails,
        )
    )


def _build_template_bigram_map(
    docs: DataFrame, family_templates: Mapping[str, Sequence[str]]
) -> Column:
    """Build a literal map from each family to its templates' bigrams, tokenized the same way as paragraphs."""
    template_map = from_json(
        lit(json.dumps(dict(family_templates))), "map<string,array<string>>"
    )
    bigram_map = transform_values(
        template_map, lambda _, templates: transform(templates, _word_bigrams)
    )
    (bigram_json,) = (
        docs.sparkSession.range(1, numPartitions=1).select(to_json(bigram_map)).first()
    )
    return from_json(lit(bigram_json), "map<string,array<array<string>>>")
