"""Executor-side steps of the benchmark search: window embedding, key lookup and candidate verification."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hopledger.llm.cgk import Walks, find_best_match, estimate_repetitions
from hopledger.llm.words import ALPHANUMERIC_MASK, Words, expand_group_indices
from hopledger.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Longer items are split into evenly sized passages, so each passage size maps to one bit of a 64-bit mask.
MAX_PASSAGE_WORDS = 64
SCAN_BATCH_BYTES = 4 << 20
WINDOW_BATCH_SIZE = 2048
TYPOGRAPHIC_PUNCTUATION_PATTERN = "[\u00a0«»\u2000-\u206f]"
FULL_WIDTH_PUNCTUATION_PATTERN = "[\u3000-\u3004\u3008-\u3020\u30fb\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]"
UNSPACED_SCRIPT_PATTERN = r"[\p{Han}\p{Hiragana}\p{Katakana}ー\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]\p{M}*"

DOCUMENT_KEY_TYPE = "struct<doc_id:long,text_hash:long>"
MATCH_ARROW_TYPE = pa.struct(
    dict.fromkeys(
        ("item_id", "line_no", "passage_no", "words", "edits", "end_word"), pa.int64()
    )
)
MATCHES_SCHEMA = ", ".join(
    [f"doc {DOCUMENT_KEY_TYPE}", *(f"{name} long" for name in MATCH_ARROW_TYPE.names)]
)


@dataclass(frozen=True)
class MatchConfig:
    """Settings for fuzzy matching of benchmark items against documents.

    An item of any length has leaked if a document span is within `edit_percent` word edits per 100 of the item's words,
    rounded down. Exact copies are always found, and nothing above the threshold is reported. Hashing is repeated enough
    times to achieve `recall` on copies with the maximum allowed edits. Matches shorter than `distinctive_words` may be
    coincidental and are flagged as short. `broadcast_bytes` limits the size of the index broadcast to each executor;
    it affects the execution plan but not the results.
    """

    edit_percent: int = 15
    recall: float = 0.95
    distinctive_words: int = 8
    broadcast_bytes: int = 64 << 20
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 <= self.edit_percent <= 30 and 0 < self.recall < 1):
            raise ValueError(
                "edit_percent must be from 0 to 30, and recall between 0 and 1"
            )

    def edits(self, num_words: int) -> int:
        """Return the maximum edit distance allowed for a passage of `num_words` words."""
        return num_words * self.edit_percent // 100

    def repetitions(self, max_edits: int) -> int:
        """Return the hash repetitions needed for the shortest passage allowing `max_edits`, where edits are densest."""
        if not max_edits:
            return 1
        min_words = ceil(100 * max_edits / self.edit_percent)
        return estimate_repetitions(
            min_words, max_edits, self.recall, np.random.default_rng(self.seed)
        )


@dataclass(frozen=True)
class PassageSize:
    """Parameters shared by all benchmark passages of length `words`. `keys` is their total number of hash keys."""

    words: int
    edits: int
    fewest_different_words: int
    keys: int
    walks: Walks

    @classmethod
    def all_of(
        cls, size_stats: list[tuple[int, int, int]], config: MatchConfig
    ) -> list["PassageSize"]:
        """Build one instance per (word count, minimum distinct words, passage count) tuple in `size_stats`."""
        repetitions = {
            edits: config.repetitions(edits)
            for edits in {config.edits(words) for words, *_ in size_stats}
        }
        sizes = []
        for words, min_distinct, num_passages in sorted(size_stats):
            edits = config.edits(words)
            walks = Walks.drawn(
                words, repetitions[edits], np.random.default_rng([config.seed, words])
            )
            sizes.append(
                cls(
                    words, edits, min_distinct, num_passages * repetitions[edits], walks
                )
            )
        return sizes

    @property
    def bit(self) -> np.uint64:
        """The bit that represents this size in a bitmask of passage sizes."""
        return np.uint64(1 << (self.words - 1))

    def among(self, passages: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices of the passages of this size, and their symbols as a matrix."""
        rows = np.flatnonzero(
            pc.list_value_length(passages).to_numpy() == self.words
        ).astype(np.int32)
        return rows, passages.take(rows).flatten().to_numpy().view(np.uint64).reshape(
            -1, self.words
        )


@dataclass(frozen=True)
class WindowEmbedder:
    """Embeds candidate windows. `sizes_with_word` maps a word's hash slot to a bitmask of the sizes containing it."""

    sizes: list[PassageSize]
    sizes_with_word: np.ndarray

    def keys(
        self, words: Words, symbols: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield window batches as (size, text indices, offsets in text, keys). Windows are padded past a text's end."""
        symbols = np.pad(symbols, (0, MAX_PASSAGE_WORDS))
        masks = self.sizes_with_word[
            (symbols & (len(self.sizes_with_word) - 1)).view(np.int64)
        ]
        # Prefix sum of out-of-vocabulary words. uint8 overflow is safe because differences over one window are small.
        oov_cumsum = np.append(np.uint8(0), np.cumsum(masks == 0, dtype=np.uint8))
        for size in self.sizes:
            oov_counts = (
                oov_cumsum[size.words :][: len(words.starts)]
                - oov_cumsum[: len(words.starts)]
            )
            for starts in in_lots(np.flatnonzero(oov_counts <= size.edits)):
                text_ids = np.searchsorted(words.first, starts, side="right") - 1
                positions = starts[:, None] + np.arange(size.words)
                in_bounds = positions < words.first[text_ids + 1, None]
                in_vocab = in_bounds & (masks[positions] & size.bit > 0)
                candidates = np.flatnonzero(
                    in_vocab.sum(axis=1) >= size.words - size.edits
                )
                has_enough_distinct = (
                    _count_distinct_words(symbols[positions[candidates]])
                    >= size.fewest_different_words - size.edits
                )
                if len(candidates := candidates[has_enough_distinct]):
                    keys = size.walks.keys(
                        symbols[positions[candidates]] * in_bounds[candidates]
                    )
                    yield size.words, text_ids[candidates], (
                        starts - words.first[text_ids]
                    )[candidates], keys


@dataclass(frozen=True)
class PassageIndex:
    """In-memory benchmark index. `tables` maps each passage size to its sorted keys and each key's passage index."""

    wanted: pa.Table
    passages: pa.Table
    tolerance: MatchConfig
    windows: WindowEmbedder
    tables: dict[int, tuple[np.ndarray, np.ndarray]]

    @staticmethod
    def bytes_for(sizes: list[PassageSize], num_passages: int, num_words: int) -> int:
        """Estimate the index size, excluding word slots: key entries, two copies of each word, and passage metadata."""
        return (
            12 * sum(size.keys for size in sizes) + 16 * num_words + 48 * num_passages
        )

    @classmethod
    def of(
        cls,
        items: pa.Table,
        passages: pa.Table,
        sizes: list[PassageSize],
        config: MatchConfig,
    ) -> "PassageIndex":
        """Index the `passages` (`owner`, `number`, `part`) of `items` (`owner`, `item_id`, `line_no`, `symbols`)."""
        parts = passages["part"].combine_chunks()
        sizes_with_word = np.zeros(
            choose_slot_count(16 * len(pc.unique(parts.flatten())), config), np.uint64
        )
        tables = {}
        for size in sizes:
            rows, symbols = size.among(parts)
            sizes_with_word[symbols & (len(sizes_with_word) - 1)] |= size.bit
            keys = size.walks.keys(symbols)
            order = np.argsort(keys, axis=None)
            tables[size.words] = keys.ravel()[order], rows[order // keys.shape[1]]
        item_rows = pc.index_in(passages["owner"], items["owner"].combine_chunks())
        passage_table = pa.table(
            {"owner": item_rows, "number": passages["number"], "part": parts}
        )
        return cls(
            items.drop_columns("owner"),
            passage_table,
            config,
            WindowEmbedder(sizes, sizes_with_word),
            tables,
        )

    def search(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return the verified matches for a batch with `doc` and `text` columns."""
        words = normalize_words(batch["text"])
        symbols = words.hashes()
        collisions = defaultdict(set)
        for size, text_ids, starts, keys in self.windows.keys(words, symbols):
            sorted_keys, key_passages = self.tables[size]
            low, high = (
                np.searchsorted(sorted_keys, keys.ravel(), side)
                for side in ("left", "right")
            )
            probes, offsets = expand_group_indices(high - low)
            windows = probes // keys.shape[1]
            passage_ids = key_passages[low[probes] + offsets]
            for text_id, passage_id, start in zip(
                text_ids[windows].tolist(),
                passage_ids.tolist(),
                starts[windows].tolist(),
            ):
                collisions[text_id, passage_id].add(start)

        rows, matches = [], []
        for (text_id, passage_id), starts in collisions.items():
            item_row, number, part = (
                column[passage_id].as_py() for column in self.passages.columns
            )
            collision = self.wanted.slice(item_row, 1).to_pylist()[0] | {
                "number": number,
                "part": part,
                "starts": starts,
            }
            matches += verified(
                collision,
                symbols[words.first[text_id] : words.first[text_id + 1]],
                self.tolerance,
            )
            rows += [text_id] * (len(matches) - len(rows))
        return build_match_batch(batch["doc"], rows, matches)


def normalize_words(texts: pa.Array) -> Words:
    """Tokenize into lowercase words without punctuation. In scripts without spaces, each character is a word."""
    boundary_pattern = f"{TYPOGRAPHIC_PUNCTUATION_PATTERN}|{FULL_WIDTH_PUNCTUATION_PATTERN}|({UNSPACED_SCRIPT_PATTERN})"
    return Words.of(
        pc.utf8_lower(pc.replace_substring_regex(texts, boundary_pattern, r" \1 ")),
        ALPHANUMERIC_MASK,
    )


def verified(
    collision: dict, doc_symbols: np.ndarray, config: MatchConfig
) -> Iterator[tuple]:
    """Yield matches within the edit limit near each cluster of `starts`, trying the full item, then the passage."""
    item = collision["symbols"]
    passage = collision["part"]
    starts = np.array(sorted(collision["starts"]))
    for cluster in np.split(starts, np.flatnonzero(np.diff(starts) > len(passage)) + 1):
        for passage_no, pattern in [(None, item), (collision["number"], passage)][
            : 1 + (passage != item)
        ]:
            begin = max(int(cluster[0]) - 2 * len(pattern) + len(passage), 0)
            edits, length = find_best_match(
                pattern,
                doc_symbols[begin : cluster[-1] + 2 * len(pattern)]
                .view(np.int64)
                .tolist(),
            )
            if edits <= config.edits(len(pattern)):
                yield collision["item_id"], collision["line_no"], passage_no, len(
                    pattern
                ), edits, begin + length
                break


def build_match_batch(
    docs: pa.Array, rows: list[int], matches: list[tuple]
) -> pa.RecordBatch:
    """Build a `MATCHES_SCHEMA` batch from the output of `verified`. `rows` holds each match's index into `docs`."""
    match_columns = pa.array(matches, MATCH_ARROW_TYPE).flatten()
    return pa.record_batch(
        [docs.take(pa.array(rows, pa.int64())), *match_columns],
        ["doc", *MATCH_ARROW_TYPE.names],
    )


def choose_slot_count(requested: int, config: MatchConfig) -> int:
    """Return a power-of-two count of 64-bit slots above `requested`, capped to fit in half the broadcast limit."""
    return 1 << min(requested.bit_length(), (config.broadcast_bytes // 32).bit_length())


def in_lots(rows: np.ndarray) -> list[np.ndarray]:
    """Split `rows` into batches of at most `WINDOW_BATCH_SIZE` for embedding."""
    return np.split(rows, range(WINDOW_BATCH_SIZE, len(rows), WINDOW_BATCH_SIZE))


def _count_distinct_words(windows: np.ndarray) -> np.ndarray:
    return 1 + np.count_nonzero(np.diff(np.sort(windows)), axis=1)
