"""Substring deduplication with a count-min sketch as a prefilter (Cormode and Muthukrishnan, 2005).

1. Each block of documents builds a sketch of its windows. Sketches are merged per shard, so the merged sketch
   scales with the corpus and is never materialized in one place. It can overestimate counts but never underestimates.
2. Only candidate duplicate windows are counted exactly, grouped by a 128-bit fingerprint of their words.
3. Each block removes the confirmed duplicate windows from its texts.

All three passes reuse a single shuffle of the texts.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct
from pyspark.sql.types import StructType

from hopledger.llm.tally import (
    BLOCK_BYTES,
    COUNT_REQUEST_SCHEMA,
    Layout,
    aggregate_count_requests,
    build_count_requests,
    unpack_totals,
)
from hopledger.llm.words import (
    HASH_SEEDS,
    Words,
    to_list_array,
    mix64,
    expand_group_indices,
)
from hopledger.session import register_pickle_by_value

register_pickle_by_value(__name__)

WINDOW_WORDS = 35
SKETCH_DEPTH = 3
COUNTERS_PER_KEY = 4

RESULT_SCHEMA = "text string, n_words long, n_removed long, removed_spans array<struct<start:long,end:long>>"


def remove_repeated_passages(
    docs: DataFrame, window_words: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every word covered by a window whose word sequence also occurs elsewhere, even in the same text.

    Duplicates are detected on the original input, and all occurrences are removed. Every row is returned with the
    deduplicated `text`, `n_words` before removal, `n_removed`, and `removed_spans` as half-open ranges of zero-based
    word indices. Whitespace following a span is removed with it; all other whitespace is preserved.

    Texts that are null, empty or shorter than a window are returned unchanged. IDs may be null or duplicated, and
    duplicate rows count as repetitions. Texts are processed whole regardless of length. Empty input gives empty output.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    layout = Layout.of(docs, block_bytes)
    result_schema = StructType.fromDDL(RESULT_SCHEMA)

    # Each pass recomputes its block's window hashes, which is cheaper than storing them.
    def build_sketch(block: pa.Table) -> pa.Table:
        words = Words.of(block["text"])
        return layout.cell_messages(
            block,
            words.run_hashes(_get_window_starts(words, window_words), window_words),
        )

    def build_candidate_requests(block: pa.Table, estimates: pa.Table) -> pa.Table:
        fingerprints, inverse = _unique_fingerprints(
            _find_candidate_windows(
                Words.of(block["text"]), window_words, layout, estimates
            )[1]
        )
        return build_count_requests(
            block, layout.shards(fingerprints[:, 0]), fingerprints, np.bincount(inverse)
        )

    def deduplicate_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        words = Words.of(block["text"])
        is_exact = responses["exact"]
        starts, fingerprints = _find_candidate_windows(
            words, window_words, layout, responses.filter(pc.invert(is_exact))
        )
        counts = unpack_totals(responses.filter(is_exact))[
            _unique_fingerprints(fingerprints)[1]
        ]
        return _remove_windows(block, words, starts[counts > 1], window_words)

    blocked_docs = docs.drop(*result_schema.names[1:]).select(
        layout.block(), "text", struct("*").dropFields("text").alias("row")
    )
    blocks = blocked_docs.groupBy("block")
    estimates = aggregate_count_requests(
        blocks.applyInArrow(build_sketch, COUNT_REQUEST_SCHEMA), count_min
    )
    candidate_requests = blocks.cogroup(estimates.groupBy("block")).applyInArrow(
        build_candidate_requests, COUNT_REQUEST_SCHEMA
    )
    exact_counts = aggregate_count_requests(candidate_requests, _count_fingerprints)
    responses = estimates.withColumn("exact", lit(False)).union(
        exact_counts.withColumn("exact", lit(True))
    )
    deduplicated = blocks.cogroup(responses.groupBy("block")).applyInArrow(
        deduplicate_block, StructType([*result_schema, blocked_docs.schema["row"]])
    )
    return deduplicated.select("row.*", *result_schema.names)


def count_min(packed_keys: bytes, counts: np.ndarray) -> np.ndarray:
    """Merge sparse sketches of 32-bit keys and return each key's count-min estimate, capped at two."""
    keys = np.frombuffer(packed_keys, np.uint32).astype(np.uint64)
    capped_counts = np.minimum(counts, 2).astype(np.uint32)
    width_bits = (COUNTERS_PER_KEY * len(keys)).bit_length()
    estimates = np.full(len(keys), 2, np.uint32)
    for multiplier in mix64(np.arange(1, SKETCH_DEPTH + 1, dtype=np.uint64)) | 1:
        buckets = (keys * multiplier >> (64 - width_bits)).view(np.int64)
        counters = np.zeros(1 << width_bits, np.uint32)
        np.add.at(counters, buckets, capped_counts)
        estimates = np.minimum(estimates, counters[buckets])
    return estimates


def _count_fingerprints(packed: bytes, counts: np.ndarray) -> np.ndarray:
    _, inverse = _unique_fingerprints(np.frombuffer(packed, np.uint64).reshape(-1, 2))
    return np.minimum(np.bincount(inverse, counts), 2)[inverse]


def _unique_fingerprints(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct fingerprints and the inverse indices that map each input row to them."""
    order = np.lexsort(fingerprints.T[::-1])
    sorted_fingerprints = fingerprints[order]
    is_first = np.ones(len(order), bool)
    is_first[1:] = (sorted_fingerprints[1:] != sorted_fingerprints[:-1]).any(axis=1)
    inverse = np.empty_like(order)
    inverse[order] = np.cumsum(is_first) - 1
    return sorted_fingerprints[is_first], inverse


def _get_window_starts(words: Words, window_words: int) -> np.ndarray:
    text_indices, positions = expand_group_indices(
        np.maximum(words.counts - window_words + 1, 0)
    )
    return words.first[text_indices] + positions


def _find_candidate_windows(
    words: Words, window_words: int, layout: Layout, estimates: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and fingerprints of windows that the sketch flags as possible duplicates."""
    starts = _get_window_starts(words, window_words)
    hashes = words.run_hashes(starts, window_words)
    is_candidate = (
        unpack_totals(estimates)[
            np.unique(layout.cells(hashes), return_inverse=True)[1]
        ]
        > 1
    )
    second_hashes = words.run_hashes(starts[is_candidate], window_words, HASH_SEEDS[1])
    return starts[is_candidate], np.column_stack([hashes[is_candidate], second_hashes])


def _remove_windows(
    block: pa.Table, words: Words, starts: np.ndarray, window_words: int
) -> pa.Table:
    """Merge windows into spans and remove them from the texts. `starts` must be sorted in ascending order."""
    text_indices = np.searchsorted(words.first, starts, side="right") - 1
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = (np.diff(starts) > window_words) | (np.diff(text_indices) > 0)
    text_indices = text_indices[is_span_start]
    span_starts = starts[is_span_start]
    span_ends = starts[np.roll(is_span_start, -1)] + window_words

    # Byte ranges alternate between retained and removed; the separator spaces between texts are removed too.
    text_ends = words.offsets[1:] - 1
    byte_starts = words.starts[span_starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[span_ends], text_ends[text_indices]
    )
    boundaries = np.sort(
        np.concatenate([[0], byte_starts, byte_ends, text_ends, text_ends + 1])
    ).tolist()
    retained_bytes = b"".join(
        words.data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
    sizes = (
        np.diff(words.offsets)
        - 1
        - np.bincount(text_indices, byte_ends - byte_starts, len(block))
    )
    offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
    deduplicated_texts = pa.StringArray.from_buffers(
        len(block), pa.py_buffer(offsets), pa.py_buffer(retained_bytes)
    )

    spans = pa.StructArray.from_arrays(
        [
            span_starts - words.first[text_indices],
            span_ends - words.first[text_indices],
        ],
        ["start", "end"],
    )
    return pa.table(
        {
            "text": pc.if_else(block["text"].is_valid(), deduplicated_texts, None),
            "n_words": words.counts,
            "n_removed": np.bincount(
                text_indices, span_ends - span_starts, len(block)
            ).astype(np.int64),
            "removed_spans": to_list_array(spans, text_indices, len(block)),
            "row": block["row"],
        }
    )
