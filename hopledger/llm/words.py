"""Vectorized tokenization and word hashing for a batch of texts within a task, without a Python object per word."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hopledger.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Lookup tables marking which UTF-8 bytes belong to a word.
NON_WHITESPACE_MASK = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
ALPHANUMERIC_MASK = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))

# Odd 64-bit numbers; each seeds an independent hash function.
HASH_SEEDS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4D)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within its group, given the sizes of consecutive groups."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        group_indices,
        np.arange(len(group_indices)) - (np.cumsum(counts) - counts)[group_indices],
    )


def to_list_array(
    values: np.ndarray | pa.Array, group_indices: np.ndarray, num_groups: int
) -> pa.ListArray:
    """Build an Arrow list array with one list per group. `values` must be sorted by group."""
    return pa.ListArray.from_arrays(
        np.searchsorted(group_indices, np.arange(num_groups + 1)).astype(np.int32),
        values,
    )


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], text_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that each has at most roughly `text_bytes` in its `text` column."""
    for batch in batches:
        slice_ids = (
            np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy())
            // text_bytes
        )
        _, starts, lengths = np.unique(slice_ids, return_index=True, return_counts=True)
        yield from map(batch.slice, starts, lengths)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, with words indexed consecutively across all texts.

    Text `t` starts at `offsets[t]` in `data`, is followed by one space, and contains the words from `first[t]` up to
    but excluding `first[t + 1]`. Word `w` is `data[starts[w]:ends[w]]`.
    """

    data: bytes
    offsets: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array | pa.ChunkedArray, word_mask: bytes = NON_WHITESPACE_MASK
    ) -> "Words":
        """Tokenize texts into words. Null texts have no words."""
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        # Pad with trailing spaces so the last word can be read eight bytes at a time.
        data = b" ".join([*encoded, b" " * 8])
        offsets = np.cumsum([0, *(len(text) + 1 for text in encoded)])
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(data.translate(word_mask), bool), prepend=False)
        )
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(data, offsets, np.searchsorted(starts, offsets), starts, ends)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first)

    def hashes(self, seed: int = HASH_SEEDS[0]) -> np.ndarray:
        """Return a 64-bit hash of each word, computed as the sum of the hashes of its eight-byte chunks."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def hash_chunks(chunk_starts: np.ndarray, word_ends: np.ndarray) -> np.ndarray:
            remaining_bytes = (word_ends - chunk_starts).view(np.uint64)
            return mix64(
                (uint64_view[chunk_starts] << (64 - 8 * np.minimum(remaining_bytes, 8)))
                + remaining_bytes * np.uint64(seed)
            )

        hashes = hash_chunks(self.starts, self.ends)
        long_words = np.flatnonzero(self.ends - self.starts > 8)
        word_indices, chunk_indices = expand_group_indices(
            (self.ends[long_words] - self.starts[long_words] - 1) // 8
        )
        word_indices = long_words[word_indices]
        np.add.at(
            hashes,
            word_indices,
            hash_chunks(
                self.starts[word_indices] + 8 * (chunk_indices + 1),
                self.ends[word_indices],
            ),
        )
        return hashes

    def run_hashes(
        self, starts: np.ndarray, lengths: np.ndarray | int, seed: int = HASH_SEEDS[0]
    ) -> np.ndarray:
        """Return a 64-bit polynomial rolling hash of each given word span, at a cost independent of span length."""

        def compute_powers(base: int) -> np.ndarray:
            return np.cumprod(np.full(len(self.starts), base, np.uint64))

        prefix_sums = np.zeros(len(self.starts) + 1, np.uint64)
        np.cumsum(self.hashes(seed) * compute_powers(seed), out=prefix_sums[1:])
        return mix64(
            (prefix_sums[starts + lengths] - prefix_sums[starts])
            * compute_powers(pow(seed, -1, 2**64))[starts]
        )
