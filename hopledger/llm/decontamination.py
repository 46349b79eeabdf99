"""Detect exact and near-duplicate benchmark items in documents, using CGK embedding and bit-sampling LSH.

Texts are compared as sequences of lowercased words without punctuation; in scripts without spaces, each character
is a word. For each item length, sliding windows of that length over the documents are embedded and looked up in the
items' LSH keys, and each collision is verified by exact edit distance. A long item is looked up by its passages, at
least one of which must be within the tolerance if the full item is, and is then verified in full.
A window is skipped only if it cannot match: too many of its words occur in no item of that length, or it has too few
distinct words. Documents are embedded once, without a shuffle, regardless of benchmark size (see `passage_search`).
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_prepend,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    isnotnull,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from hopledger.llm.columns import (
    document_key,
    split_lines,
    temp_column_name,
    join_document_results,
)
from hopledger.llm.passage_index import (
    DOCUMENT_KEY_TYPE,
    SCAN_BATCH_BYTES,
    MatchConfig,
    normalize_words,
)
from hopledger.llm.passage_search import find_matches
from hopledger.llm.words import split_batches_by_size
from hopledger.sources.scratch import stage_result

SEARCH_PATTERNS_SCHEMA = "item_id long, line_no long, symbols array<long>"


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per full or partial occurrence of a benchmark item (`item_id`, `text`) in a document.

    A match's `extent` is the full 'item', one distinctive 'line' of it (cleaning may have removed the others), or a
    single 'passage' of a long item. Also returns the document key `doc`, `item_id`, `line_no` (1-based; 0 for the full
    item), a nullable `passage_no`, the number of `words` matched, an `is_short` flag, the number of `edits`, and
    `end_word`, the document word offset at which the match ends. Among adjacent matches, the earliest best one is kept.

    Null texts and texts without words never match, on either side. Ids may be null or duplicated, and duplicate rows
    are reported once. Texts of any length are searched in full. If either input is empty, the result is empty.
    """
    keyed_docs = docs.select(
        document_key().cast(DOCUMENT_KEY_TYPE).alias("doc"), "text"
    )

    def build_matches() -> DataFrame:
        matches = find_matches(
            keyed_docs, _build_search_patterns(benchmark, config).distinct(), config
        ).distinct()
        extent = (
            when(isnotnull("passage_no"), "passage")
            .when(col("line_no") > 0, "line")
            .otherwise("item")
        )
        return matches.withColumns(
            {"extent": extent, "is_short": col("words") < config.distinctive_words}
        )

    return stage_result(docs.sparkSession, build_matches)


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add a `contaminated` flag that is true if `find_leaks` finds a full item, or a line of one, in the document.

    Also adds `n_items` (the number of such items), their sorted `item_ids` (a null id counts as one item and sorts
    first), `n_short_items` (how many of them are short) and `n_partial_items` (items with only passage matches).
    These five columns overwrite any existing columns with the same names.
    """
    is_leak = col("extent") != "passage"
    by_item = find_leaks(docs, benchmark, config).groupBy("doc", "item_id")
    item_flags = by_item.agg(
        bool_or(is_leak).alias("leaks"), bool_and("is_short").alias("is_short")
    )
    doc_stats = item_flags.groupBy("doc").agg(
        count_if("leaks").alias("n_items"),
        count_if(col("leaks") & col("is_short")).alias("n_short_items"),
        count_if(~col("leaks")).alias("n_partial_items"),
        sort_array(collect_list(when(col("leaks"), struct("item_id"))))[
            "item_id"
        ].alias("item_ids"),
    )

    def build_contamination_struct(stats: Column) -> Column:
        return struct(
            coalesce(stats["n_items"] > 0, lit(False)).alias("contaminated"),
            *[
                coalesce(stats[name], lit(0)).alias(name)
                for name in doc_stats.columns[1:-1]
            ],
            coalesce(stats["item_ids"], array()).alias("item_ids"),
        )

    return join_document_results(docs, doc_stats, build_contamination_struct)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that `flag_contamination` would flag as contaminated, leaving the rest unchanged."""
    key_col = temp_column_name()
    contaminated_keys = (
        find_leaks(docs, benchmark, config)
        .filter("extent != 'passage'")
        .select(col("doc").alias(key_col))
    )
    return docs.join(contaminated_keys, document_key() == col(key_col), "left_anti")


def _build_search_patterns(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Build patterns for each item with at least one word and its distinctive lines; other lines are often boilerplate."""

    def hash_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, SCAN_BATCH_BYTES):
            words = normalize_words(batch["text"])
            word_hashes = pa.ListArray.from_arrays(
                words.first.astype(np.int32), words.hashes().view(np.int64)
            )
            is_eligible = (batch["line_no"].to_numpy() == 0) | (
                words.counts >= config.distinctive_words
            )
            yield batch.drop_columns("text").append_column(
                "symbols", word_hashes
            ).filter(is_eligible & (words.counts > 0))

    lines = when(col("text").contains("\n"), split_lines("text")).otherwise(array())
    exploded = benchmark.select(
        "item_id", posexplode(array_prepend(lines, col("text")))
    )
    pattern_texts = exploded.selectExpr(
        "BIGINT(item_id) AS item_id", "BIGINT(pos) AS line_no", "col AS text"
    )
    return pattern_texts.mapInArrow(hash_words, SEARCH_PATTERNS_SCHEMA)
