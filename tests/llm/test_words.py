import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from hopledger.llm.substring_dedup import count_min
from hopledger.llm.words import Words, split_batches_by_size
from tests.llm.corpus import words

TEXTS = st.lists(st.none() | st.text("ab\0é😀 \t\n\v\x1c ", max_size=40), max_size=6)


@given(TEXTS)
@settings(deadline=None)
def test_tokenization_matches_regex_and_only_equal_words_share_a_hash(texts):
    tokens = Words.of(pa.array(texts, pa.string()))
    expected = [word for text in texts for word in words(text)]
    assert tokens.counts.tolist() == [len(words(text)) for text in texts]
    assert [
        tokens.data[start:end].decode()
        for start, end in zip(tokens.starts, tokens.ends)
    ] == expected
    assert (
        len(set(zip(expected, tokens.hashes())))
        == len(set(expected))
        == len(set(tokens.hashes()))
    )


def test_ngram_hash_is_position_independent_but_order_sensitive():
    tokens = Words.of(pa.array(["x a b c", "a\t b\nc b a"]))
    first_hash, second_hash, reversed_hash = tokens.run_hashes(np.array([1, 4, 6]), 3)
    assert first_hash == second_hash != reversed_hash


def test_batches_are_split_at_row_boundaries():
    batch = pa.record_batch({"text": ["x" * 6, None, "x" * 6, "x" * 50, ""]})
    assert [len(chunk) for chunk in split_batches_by_size([batch], 10)] == [2, 1, 2]


def test_count_min_sketch_never_underestimates_and_rarely_flags_unique_keys():
    keys = np.random.default_rng(1).integers(2**32, size=50_000, dtype=np.uint32)
    input_keys = np.concatenate([keys, keys[:1000]])
    counts = np.ones(51_000, np.uint16)
    counts[1000:2000] = 60_000
    estimates = count_min(input_keys.tobytes(), counts)
    assert (estimates[:2000] == 2).all() and estimates.min() == 1
    assert (estimates[2000:50_000] == 2).mean() < 0.02
