"""Build each document's set of word shingles in ascending frequency order, as a set similarity join requires."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hopledger.llm.tally import (
    COUNT_REQUEST_SCHEMA,
    Layout,
    aggregate_count_requests,
    unpack_totals,
)
from hopledger.llm.words import Words, to_list_array, expand_group_indices
from hopledger.session import register_pickle_by_value

register_pickle_by_value(__name__)

SHINGLE_SETS_SCHEMA = "doc_id long, size long, shared array<long>, centrality double"


def build_shingle_sets(
    docs: DataFrame, shingle_words: int, threshold_percent: int, block_bytes: int
) -> DataFrame:
    """Return one row per document, with shingles represented as 64-bit hashes and counted across the whole corpus.

    - `size`: the number of distinct shingles.
    - `shared`: the shingles that occur more than once, sorted by count and hash. Empty if they make up less than
      `threshold_percent` of the set, because the document then cannot reach that similarity with any other.
    - `centrality`: the mean log count of the shingles, which is highest for the original among near-duplicates.
    """
    layout = Layout.of(docs, block_bytes)
    grouped_blocks = docs.select(
        layout.block(), docs["doc_id"].cast("long").alias("doc_id"), "text"
    ).groupBy("block")

    def build_count_requests(block: pa.Table) -> pa.Table:
        return layout.cell_messages(block, _hash_shingles(block, shingle_words)[1])

    def build_block_sets(block: pa.Table, totals: pa.Table) -> pa.Table:
        row_indices, shingles = _hash_shingles(block, shingle_words)
        order = np.argsort(shingles, kind="stable")
        row_indices = row_indices[order]
        shingles = shingles[order]
        counts = unpack_totals(totals)[
            np.cumsum(_flag_value_changes(layout.cells(shingles))) - 1
        ]
        distinct_mask = _flag_value_changes(shingles) | _flag_value_changes(row_indices)
        return _build_sets_table(
            block["doc_id"],
            row_indices[distinct_mask],
            shingles[distinct_mask],
            counts[distinct_mask],
            threshold_percent,
        )

    totals_df = aggregate_count_requests(
        grouped_blocks.applyInArrow(build_count_requests, COUNT_REQUEST_SCHEMA),
        _sum_counts_by_key,
    )
    return grouped_blocks.cogroup(totals_df.groupBy("block")).applyInArrow(
        build_block_sets, SHINGLE_SETS_SCHEMA
    )


def _hash_shingles(
    block: pa.Table, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every shingle in a block, including duplicates."""
    words = Words.of(pc.ascii_lower(block["text"]))
    lengths = np.clip(words.counts, 1, shingle_words)
    row_indices, positions = expand_group_indices(words.counts - lengths + 1)
    return row_indices, words.run_hashes(
        words.first[row_indices] + positions, lengths[row_indices]
    )


def _flag_value_changes(values: np.ndarray) -> np.ndarray:
    is_changed = np.ones(len(values), bool)
    is_changed[1:] = values[1:] != values[:-1]
    return is_changed


def _sum_counts_by_key(packed_keys: bytes, counts: np.ndarray) -> np.ndarray:
    group_ids = (
        pa.array(np.frombuffer(packed_keys, np.uint32))
        .dictionary_encode()
        .indices.to_numpy()
    )
    return np.bincount(group_ids, counts)[group_ids]


def _build_sets_table(
    doc_ids: pa.ChunkedArray,
    row_indices: np.ndarray,
    shingles: np.ndarray,
    counts: np.ndarray,
    threshold_percent: int,
) -> pa.Table:
    """Group shingles into one row per document. They must be distinct per document and sorted by hash."""
    sizes = np.bincount(row_indices, minlength=len(doc_ids))
    is_candidate = (
        100 * np.bincount(row_indices[counts > 1], minlength=len(doc_ids))
        >= threshold_percent * sizes
    )
    shared_indices = np.flatnonzero((counts > 1) & is_candidate[row_indices])
    shared_indices = shared_indices[
        np.lexsort([counts[shared_indices], row_indices[shared_indices]])
    ]
    row_indices = row_indices[shared_indices]
    shingles = shingles[shared_indices]
    counts = counts[shared_indices].astype(float)
    return pa.table(
        {
            "doc_id": doc_ids,
            "size": sizes,
            "shared": to_list_array(shingles.view(np.int64), row_indices, len(doc_ids)),
            "centrality": np.bincount(row_indices, np.log(counts), len(doc_ids))
            / np.maximum(sizes, 1),
        }
    )
