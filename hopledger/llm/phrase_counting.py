"""Find the frequent phrases in a corpus with dynamic itemset counting (Brin, Motwani, Ullman and Tsur, 1997).

The corpus is split into a few shards, which are scanned round-robin. Each scan counts phrases of all lengths at once.
A phrase becomes active as soon as both of its subphrases reach the count threshold, even mid-cycle, and becomes
inactive once it has been counted in every shard.

Candidates are never materialized. The only broadcast is a bounded-size hash table that records when each phrase reached
the threshold. A cell collision only activates a longer phrase early; it is still counted for exactly one cycle. So even
if the table saturates, each occurrence is counted once and the counts are unaffected.
Counters are pre-aggregated per text block, packed into binary columns, and partitioned by their 64-bit hash.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, fields, replace
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bitmap_construct_agg,
    coalesce,
    col,
    explode,
    expr,
    lit,
    xxhash64,
)

from hopledger.llm.tally import Layout, pack
from hopledger.llm.words import HASH_SEEDS, Words, to_list_array, mix64
from hopledger.session import register_pickle_by_value
from hopledger.sources.scratch import RollingTable, stage, stage_result

register_pickle_by_value(__name__)

UNKNOWN_LANGUAGE = "und"

# Phrases never span these bytes. Like spaces and tabs, they also separate words.
PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"
DELIMITER_LOOKUP = bytes(byte in PHRASE_DELIMITERS for byte in range(256))
WORD_BYTE_LOOKUP = bytes(byte not in PHRASE_DELIMITERS + b" \t" for byte in range(256))

NEVER_ACTIVE = 255
TEXT_BYTES_PER_CELL = 64
BITMAP_CELLS = 1 << 15
COUNTERS_PER_ROW = 2048

PACKED_COUNTERS_SCHEMA = "partition long, keys binary, counts binary, lengths binary, starts binary, blocks binary"
FREQUENT_COUNTERS_SCHEMA = "block long, key long, words long, count long"


@dataclass(frozen=True)
class ScanConfig:
    """Scan settings, which affect performance but not results. `most_cells` caps the broadcast size in bytes."""

    shards: int = 3
    block_bytes: int = 4 << 20
    most_cells: int = 1 << 26


def find_frequent_phrases(
    docs: DataFrame, max_words: int, min_count: int, config: ScanConfig = ScanConfig()
) -> DataFrame:
    """Return, per `lang`, every `phrase` of up to `max_words` `words` whose `count` is at least `min_count`.

    ASCII letters are lowercased, and phrases never span punctuation or line breaks.
    Overlapping occurrences are all counted. The count of the empty phrase is the total number of words.

    A null language is treated as 'und' and null text as empty. Duplicate rows are counted each time, and text is never
    truncated. Other columns are ignored. Empty input produces empty output.
    """
    if (
        min(max_words, min_count, config.shards, config.most_cells) < 1
        or (max_words + 1) * config.shards >= NEVER_ACTIVE
    ):
        raise ValueError(
            f"all settings must be positive, and the scans must number fewer than {NEVER_ACTIVE}"
        )

    def build_result() -> DataFrame:
        layout = Layout.of(docs, config.block_bytes)
        layout = replace(
            layout, blocks=config.shards * ceil(layout.blocks / config.shards)
        )
        lang = coalesce("lang", lit(UNKNOWN_LANGUAGE))
        sharded_df = docs.select(
            layout.block(), lang.alias("lang"), xxhash64(lang).alias("seed"), "text"
        )
        sharded_df = sharded_df.withColumn(
            "shard", col("block") % config.shards
        ).repartition("block")
        corpus_df = stage(
            sharded_df.sortWithinPartitions("shard", "block"), partition_by=["shard"]
        )

        num_cells = min(
            ceil(layout.blocks * config.block_bytes / TEXT_BYTES_PER_CELL),
            config.most_cells,
        )
        cycle = _ScanCycle(
            max_words,
            min_count,
            config.shards,
            partitions=ceil(layout.blocks / 2),
            cells=num_cells,
        )
        return cycle.spelt(_count_phrases(corpus_df, cycle), corpus_df)

    return stage_result(docs.sparkSession, build_result)


@dataclass(frozen=True)
class _Counters:
    """Parallel arrays of each phrase's hash, count, length in words, activation scan, and a block that contains it.

    Block IDs are 1-based here; 0 means no block.
    """

    keys: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray
    starts: np.ndarray
    blocks: np.ndarray

    TYPES = (np.uint64, np.int64, np.uint8, np.uint8, np.uint32)

    @classmethod
    def unpacked(cls, rows: pa.Table | pa.RecordBatch) -> "_Counters":
        buffers = (b"".join(rows[field.name].to_pylist()) for field in fields(cls))
        return cls(*map(np.frombuffer, buffers, cls.TYPES))

    def packed(self, partitions: np.ndarray, sizes: np.ndarray) -> dict:
        """Pack the counters into binary columns, where row i holds `sizes[i]` counters for `partitions[i]`."""
        columns = [
            pack(values.astype(dtype), sizes)
            for values, dtype in zip(vars(self).values(), self.TYPES)
        ]
        return {
            "partition": partitions.astype(np.int64),
            **dict(zip(vars(self), columns)),
        }

    def take(self, selection: np.ndarray) -> "_Counters":
        return _Counters(*(values[selection] for values in vars(self).values()))

    def summed(self) -> "_Counters":
        """Aggregate to one counter per phrase, sorted by key."""
        order = np.argsort(self.keys)
        keys = self.keys[order]
        offsets = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
        # Salt the block choice with the phrase's key, so that phrase text lookups are spread evenly across blocks.
        blocks = self.blocks[order]
        salt = keys.astype(np.uint32) | np.uint32(1 << 31)
        lookup_blocks = (
            np.maximum.reduceat(np.where(blocks > 0, blocks ^ salt, 0), offsets)
            ^ salt[offsets]
        )
        counts = np.add.reduceat(self.counts[order], offsets)
        return _Counters(
            keys[offsets],
            counts,
            self.lengths[order[offsets]],
            self.starts[order[offsets]],
            lookup_blocks,
        )


@dataclass(frozen=True)
class _ScanCycle:
    """Round-robin scans over a corpus that is partitioned by `shard` and sorted by `block`."""

    max_words: int
    min_count: int
    shards: int
    partitions: int
    cells: int

    def scanned(
        self, shard_df: DataFrame, scan: int, frequent_since_bc: Broadcast
    ) -> DataFrame:
        """Return packed counts of a shard's active phrases, given the scan from which each cell meets the threshold."""

        def count_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                _, offsets, sizes = np.unique(
                    batch["block"].to_numpy(), return_index=True, return_counts=True
                )
                for block in map(batch.slice, offsets, sizes):
                    counters = self._active_in(block, scan, frequent_since_bc.value)
                    partitions = (counters.keys >> 32) * np.uint64(
                        self.partitions
                    ) >> 32
                    yield pa.record_batch(
                        counters.packed(*np.unique(partitions, return_counts=True))
                    )

        return shard_df.select("block", "seed", "text").mapInArrow(
            count_batches, PACKED_COUNTERS_SCHEMA
        )

    def _active_in(
        self, block: pa.RecordBatch, scan: int, frequent_since: np.ndarray
    ) -> _Counters:
        """Count the phrases in a block that are active during the given scan."""
        phrases, occurrences = _Phrases.of(block), []
        positions, keys, start_scans = (
            np.arange(len(phrases.words)),
            phrases.seeds,
            np.zeros(len(phrases.words), np.uint8),
        )
        for length in range(self.max_words + 1):
            if length > 1:
                ready_scans = np.maximum.reduce(
                    [
                        start_scans,
                        *(frequent_since[cells] for cells in self._cells(keys)),
                    ]
                )
                start_scans = np.maximum(ready_scans[:-1], ready_scans[1:])
                extensible = np.flatnonzero(
                    phrases.extend(positions, length) & (start_scans <= scan)
                )
                positions, keys, start_scans = (
                    positions[extensible],
                    keys[extensible],
                    start_scans[extensible],
                )
            keys = phrases.keys(keys, positions, length)
            active = np.flatnonzero(start_scans > scan - self.shards)
            occurrences.append(
                (
                    keys[active],
                    np.full(len(active), length, np.uint8),
                    start_scans[active],
                )
            )
        keys, lengths, start_scans = map(np.concatenate, zip(*occurrences))
        counts, block_ids = (
            np.broadcast_to(value, len(keys))
            for value in (1, np.uint32(block["block"][0].as_py() + 1))
        )
        return _Counters(keys, counts, lengths, start_scans, block_ids).summed()

    def _cells(self, keys: np.ndarray) -> list[np.ndarray]:
        return [
            (half * np.uint64(self.cells) >> 32).view(np.int64)
            for half in (keys >> 32, keys & 0xFFFFFFFF)
        ]

    def merged(self, packed_df: DataFrame, scan: int) -> DataFrame:
        """Sum the counters, prune infrequent ones whose cycle is complete, and list the `cells` of frequent active ones."""

        def merge_partition(rows: pa.Table) -> pa.Table:
            counters = _Counters.unpacked(rows).summed()
            counters = counters.take(
                (counters.counts >= self.min_count)
                | (counters.starts > scan + 1 - self.shards)
            )
            is_frequent = counters.counts >= self.min_count
            # Only frequent phrases are looked up in their block, so zero the other block IDs; zeros compress well.
            counters = replace(counters, blocks=counters.blocks * is_frequent)
            is_extensible = (
                is_frequent
                & (counters.lengths > 0)
                & (counters.lengths < self.max_words)
            )
            marked_indices = np.flatnonzero(
                is_extensible & (counters.starts > scan - self.shards)
            )
            sizes = np.bincount(np.arange(len(counters.keys)) // COUNTERS_PER_ROW)
            cells = np.column_stack(self._cells(counters.keys[marked_indices]))
            cell_lists = to_list_array(
                cells.ravel(),
                np.repeat(marked_indices // COUNTERS_PER_ROW, cells.shape[1]),
                len(sizes),
            )
            partition_ids = np.full(len(sizes), rows["partition"][0].as_py())
            return pa.table(
                counters.packed(partition_ids, sizes) | {"cells": cell_lists}
            )

        return packed_df.groupBy("partition").applyInArrow(
            merge_partition, f"{PACKED_COUNTERS_SCHEMA}, cells array<long>"
        )

    def spelt(self, packed_df: DataFrame, corpus_df: DataFrame) -> DataFrame:
        """Resolve each counter's language and phrase text with a single lookup in the block it references."""

        def unpack_counters(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for counters in map(_Counters.unpacked, batches):
                columns = {
                    "block": counters.blocks - 1,
                    "key": counters.keys,
                    "words": counters.lengths,
                    "count": counters.counts,
                }
                yield pa.record_batch(
                    {name: values.astype(np.int64) for name, values in columns.items()}
                )

        def resolve_phrases(block: pa.Table, counters: pa.Table) -> pa.Table:
            phrases = _Phrases.of(block if len(counters) else block.slice(0, 0))
            positions = phrases.find(
                counters["key"].to_numpy().view(np.uint64), self.max_words
            )
            phrase_texts = pa.array(
                map(
                    phrases.spelling, positions.tolist(), counters["words"].to_pylist()
                ),
                pa.binary(),
            )
            lang = block["lang"].take(
                np.searchsorted(phrases.text.first, positions, side="right") - 1
            )
            return pa.table(
                {
                    "lang": lang,
                    "phrase": phrase_texts,
                    "words": counters["words"],
                    "count": counters["count"],
                }
            )

        cogrouped = (
            corpus_df.drop("shard")
            .groupBy("block")
            .cogroup(
                packed_df.mapInArrow(unpack_counters, FREQUENT_COUNTERS_SCHEMA).groupBy(
                    "block"
                )
            )
        )
        phrases_df = cogrouped.applyInArrow(
            resolve_phrases, "lang string, phrase binary, words long, count long"
        )
        return phrases_df.withColumn("phrase", col("phrase").cast("string"))


def _count_phrases(corpus_df: DataFrame, cycle: _ScanCycle) -> DataFrame:
    """Scan until the last phrase to become active has been counted in every shard, and return the frequent counters."""
    spark = corpus_df.sparkSession
    table = RollingTable()
    frequent_since = np.full(cycle.cells, NEVER_ACTIVE, np.uint8)
    counters_df = None
    scan = 0
    last_start = 0
    while scan < last_start + cycle.shards:
        frequent_since_bc = spark.sparkContext.broadcast(frequent_since)
        try:
            shard_counts_df = cycle.scanned(
                corpus_df.filter(col("shard") == scan % cycle.shards),
                scan,
                frequent_since_bc,
            )
            counters_df = table.replace(
                cycle.merged(
                    (
                        shard_counts_df.union(counters_df.drop("cells"))
                        if scan
                        else shard_counts_df
                    ),
                    scan,
                )
            )
        finally:
            frequent_since_bc.destroy()
        scan += 1
        cells = _collect_cells(counters_df)
        if len(cells := cells[frequent_since[cells] == NEVER_ACTIVE]):
            frequent_since[cells] = last_start = scan
    return counters_df


def _collect_cells(counters_df: DataFrame) -> np.ndarray:
    """Collect the distinct `cells` to the driver, using bitmaps to transfer at most one bit per hash table cell."""
    grouped_cells = counters_df.select(explode("cells").alias("cell")).groupBy(
        expr(f"cell DIV {BITMAP_CELLS}")
    )
    bitmaps = grouped_cells.agg(
        bitmap_construct_agg(col("cell") % BITMAP_CELLS)
    ).collect()
    bucket_bits = (
        (bucket, np.unpackbits(np.frombuffer(bitmap, np.uint8), bitorder="little"))
        for bucket, bitmap in bitmaps
    )
    return np.concatenate(
        [
            np.zeros(0, int),
            *(
                bucket * BITMAP_CELLS + np.flatnonzero(bits)
                for bucket, bits in bucket_bits
            ),
        ]
    )


@dataclass(frozen=True)
class _Phrases:
    """A tokenized block: each word's hash, its language's hash, and whether it `continues` a delimited segment."""

    text: Words
    words: np.ndarray
    seeds: np.ndarray
    continues: np.ndarray

    @classmethod
    def of(cls, block: pa.Table | pa.RecordBatch) -> "_Phrases":
        tokens = Words.of(pc.ascii_lower(block["text"]), WORD_BYTE_LOOKUP)
        delimiter_offsets = np.flatnonzero(
            np.frombuffer(tokens.data.translate(DELIMITER_LOOKUP), bool)
        )
        continues = np.ones(len(tokens.starts) + 1, bool)
        continues[tokens.first] = continues[
            np.searchsorted(tokens.starts, delimiter_offsets)
        ] = False
        return cls(
            tokens,
            tokens.hashes(),
            np.repeat(block["seed"].to_numpy().view(np.uint64), tokens.counts),
            continues,
        )

    def extend(self, positions: np.ndarray, length: int) -> np.ndarray:
        """Return a mask of the phrases at `positions` that combine with the next one into a phrase of `length` words."""
        return (np.diff(positions) == 1) & self.continues[positions[:-1] + length - 1]

    def keys(
        self, prefix_keys: np.ndarray, positions: np.ndarray, length: int
    ) -> np.ndarray:
        """Compute phrase hashes incrementally from the hashes of their prefixes, which omit the last word."""
        return (
            mix64(
                prefix_keys * np.uint64(HASH_SEEDS[0])
                + self.words[positions + length - 1]
            )
            if length
            else prefix_keys
        )

    def find(self, target_keys: np.ndarray, max_words: int) -> np.ndarray:
        """For each hash in `target_keys`, return a word position at which its phrase starts."""
        match_positions = np.zeros(len(target_keys), int)
        value_set = pa.array(target_keys)
        positions = np.arange(len(self.words))
        keys = self.seeds
        for length in range(max_words + 1):
            if length > 1:
                extensible = np.flatnonzero(self.extend(positions, length))
                positions = positions[extensible]
                keys = keys[extensible]
            keys = self.keys(keys, positions, length)
            target_indices = pc.index_in(keys, value_set).fill_null(-1).to_numpy()
            match_positions[target_indices[target_indices >= 0]] = positions[
                target_indices >= 0
            ]
        return match_positions

    def spelling(self, position: int, length: int) -> bytes:
        """Return the phrase's words joined by spaces."""
        word_slices = map(
            slice,
            self.text.starts[position : position + length],
            self.text.ends[position : position + length],
        )
        return b" ".join(self.text.data[word_slice] for word_slice in word_slices)
