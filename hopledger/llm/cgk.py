"""Locality-sensitive hashing for edit distance between sequences of 64-bit symbols.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) performs a random walk over a sequence. Each step emits
the current symbol and advances by a random bit determined by the step and the symbol. Two walks misaligned by an edit
quickly resynchronize, so a small edit distance maps to a small Hamming distance. Bit sampling on the embeddings then
identifies candidate similar sequences (Zhang and Zhang, "EmbedJoin", 2017).
"""

from dataclasses import dataclass

import numpy as np

from hopledger.session import register_pickle_by_value

register_pickle_by_value(__name__)

# A walk takes two steps per symbol on average. Past the end of the sequence it stays on the padding symbol, 0.
STEPS_PER_SYMBOL = 2
SAMPLED_STEPS = 4
BITS_PER_STEP = 14
REPETITION_STEP = 8
RECALL_TRIALS = 400


@dataclass(frozen=True)
class Walks:
    """Independent repetitions of CGK embedding and bit sampling. Both arrays have shape (steps, repetitions)."""

    coins: np.ndarray
    sampled_bits: np.ndarray

    @classmethod
    def drawn(cls, length: int, repetitions: int, rng: np.random.Generator) -> "Walks":
        """Generate random walks for sequences of the given length."""
        num_steps = max(STEPS_PER_SYMBOL * length, SAMPLED_STEPS)
        masks = np.zeros((num_steps, repetitions), np.uint64)
        for i in range(SAMPLED_STEPS):
            masks[i] = ((1 << BITS_PER_STEP) - 1) << (i * BITS_PER_STEP)
        return cls(_random_symbols(rng, masks.shape) | 1, rng.permuted(masks, axis=0))

    def keys(self, sequences: np.ndarray) -> np.ndarray:
        """Compute one LSH key per sequence and repetition. Keys from different repetitions are independent."""
        num_sequences, length = sequences.shape
        padded = np.pad(sequences, ((0, 0), (0, 1))).ravel()
        keys = np.tile(self.coins[0], (num_sequences, 1))
        positions = np.zeros(keys.shape, np.int64) + np.arange(num_sequences)[
            :, None
        ] * (length + 1)
        for multipliers, masks in zip(self.coins, self.sampled_bits):
            symbols = padded[positions]
            keys ^= symbols & masks
            positions += (symbols * multipliers >> 63).view(np.int64)
        return keys


def estimate_repetitions(
    length: int, num_edits: int, recall: float, rng: np.random.Generator
) -> int:
    """Estimate by simulation the repetitions needed to reach `recall` on sequences with `num_edits` random edits."""
    originals = _random_symbols(rng, (RECALL_TRIALS, length))
    edited = np.array(
        [
            _apply_random_edits(sequence, num_edits, rng)
            for sequence in originals.tolist()
        ],
        np.uint64,
    )
    matched = np.zeros(RECALL_TRIALS, bool)
    repetitions = 0
    while matched.mean() < recall:
        walks = Walks.drawn(length, REPETITION_STEP, rng)
        unmatched_idx = np.flatnonzero(~matched)
        matched[unmatched_idx] = (
            walks.keys(originals[unmatched_idx]) == walks.keys(edited[unmatched_idx])
        ).any(axis=1)
        repetitions += REPETITION_STEP
    return repetitions


def find_best_match(pattern: list[int], text: list[int]) -> tuple[int, int]:
    """Return the exact edit distance and end offset of the first best-matching substring of `text` (Myers, 1999)."""
    symbol_masks: dict[int, int] = {}
    for i, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << i
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    v_pos = full_mask
    v_neg = 0
    distance = len(pattern)
    best = distance, 0
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = ((match_mask & v_pos) + v_pos ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = diag_zero & v_pos
        distance += (h_pos >> last_bit & 1) - (h_neg >> last_bit & 1)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = diag_zero & h_pos << 1 & full_mask
        best = min(best, (distance, end))
    return best


def _random_symbols(rng: np.random.Generator, shape: tuple[int, ...]) -> np.ndarray:
    return rng.integers(1, 2**64, shape, np.uint64)


def _apply_random_edits(
    sequence: list[int], num_edits: int, rng: np.random.Generator
) -> list[int]:
    """Apply random substitutions, insertions and deletions, then pad or truncate to the original length."""
    length = len(sequence)
    new_symbols = _random_symbols(rng, (2 * num_edits,)).tolist()
    for relative_pos, edit_type in zip(
        rng.random(num_edits), rng.integers(3, size=num_edits)
    ):
        pos = int(relative_pos * len(sequence))
        num_removed, num_added = ((1, 1), (0, 1), (1, 0))[edit_type]
        sequence[pos : pos + num_removed] = [new_symbols.pop()] * num_added
    return (sequence + new_symbols)[:length]
