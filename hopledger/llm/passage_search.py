"""Match corpus windows against the passages of a benchmark of any size, embedding the corpus only once.

An index that fits within the broadcast limit is broadcast, which avoids a shuffle. A larger index is built on the
executors as a table and joined on its keys. In that case only two bounded-size bit tables are broadcast, to prefilter
windows and keys that cannot match. As they saturate, more data is shuffled, but no match is lost. Texts with a key
collision are read again for verification. Both plans use the same keys, so they return the same rows.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_distinct,
    bit_or,
    call_function,
    ceil,
    col,
    collect_set,
    explode,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    transform,
)

from hopledger.llm.passage_index import (
    DOCUMENT_KEY_TYPE,
    MATCHES_SCHEMA,
    MAX_PASSAGE_WORDS,
    SCAN_BATCH_BYTES,
    PassageIndex,
    PassageSize,
    MatchConfig,
    WindowEmbedder,
    in_lots,
    build_match_batch,
    normalize_words,
    choose_slot_count,
    verified,
)
from hopledger.llm.words import split_batches_by_size
from hopledger.operators.joins import skew_safe_join, union_by_name
from hopledger.session import register_pickle_by_value, get_shuffle_partitions
from hopledger.sources.scratch import stage

register_pickle_by_value(__name__)

# Each key sets this many bits in one slot of the Bloom filter. The multiplier is 2^64 divided by the golden ratio.
BITS_PER_KEY = 5
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_matches(texts: DataFrame, items: DataFrame, config: MatchConfig) -> DataFrame:
    """Find `items` (`item_id`, `line_no`, `symbols`) in `texts` (`doc`, `text`), returning `MATCHES_SCHEMA` rows."""
    items = stage(items.withColumn("owner", monotonically_increasing_id()))
    passages = _split_passages(items)
    by_size = passages.groupBy(F.size("part"))
    size_stats = by_size.agg(
        F.min(F.size(array_distinct("part"))), F.count("*")
    ).collect()
    sizes = PassageSize.all_of(size_stats, config)
    totals = sum(count for *_, count in size_stats), sum(
        words * count for words, _, count in size_stats
    )
    if 2 * PassageIndex.bytes_for(sizes, *totals) > config.broadcast_bytes:
        collisions = stage(_find_key_collisions(texts, passages, sizes, config))
        candidates = skew_safe_join(
            skew_safe_join(collisions, passages, ["owner", "number"], "inner"),
            items,
            "owner",
            "inner",
        )
        return _verify_candidates(
            texts.join(collisions, "doc", "left_semi"), candidates, config
        )
    index = PassageIndex.of(items.toArrow(), passages.toArrow(), sizes, config)
    return _scanned(texts, lambda batch: [index.search(batch)], MATCHES_SCHEMA)


def _split_passages(items: DataFrame) -> DataFrame:
    """Split items into evenly sized passages (`part`), each with its item's `owner` and its position `number`."""
    with_counts = items.withColumn("parts", ceil(F.size("symbols") / MAX_PASSAGE_WORDS))

    def slice_passage(index: Column) -> Column:
        start, end = (
            call_function("div", i * F.size("symbols"), col("parts"))
            for i in (index, index + 1)
        )
        return F.slice("symbols", (start + 1).cast("int"), (end - start).cast("int"))

    passages = transform(sequence(lit(0), col("parts") - 1), slice_passage)
    return with_counts.select("owner", posexplode(passages).alias("number", "part"))


def _scanned(
    texts: DataFrame,
    search_fn: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Broadcast `search_fn` with its closure, apply it to `texts` and materialize the result."""
    # Its classes are pickled by value, so it also loads on executors that don't have this package installed.
    broadcast_fn = texts.sparkSession.sparkContext.broadcast(
        cloudpickle.dumps(search_fn)
    )

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search_batch = cloudpickle.loads(broadcast_fn.value)
        for batch in split_batches_by_size(batches, SCAN_BATCH_BYTES):
            yield from search_batch(batch)

    try:
        return stage(texts.mapInArrow(scan_partition, schema))
    finally:
        broadcast_fn.destroy()


def _find_key_collisions(
    texts: DataFrame, passages: DataFrame, sizes: list[PassageSize], config: MatchConfig
) -> DataFrame:
    """Return one row per `doc` and passage that share a key, with the `starts` of the colliding windows."""
    passage_keys = stage(_build_passage_keys(passages, sizes))
    bloom_filter = _build_bit_table(
        passage_keys, choose_slot_count(sum(size.keys for size in sizes), config)
    )
    size_bit = expr("shiftleft(1L, size(part) - 1) AS bits")
    vocabulary = passages.select(size_bit, explode("part").alias("slot"))
    (vocab_size,) = vocabulary.agg(approx_count_distinct("slot")).first()
    embedder = WindowEmbedder(
        sizes, _build_bit_table(vocabulary, choose_slot_count(16 * vocab_size, config))
    )

    def probe_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words = normalize_words(batch["text"])
        for size, rows, starts, keys in embedder.keys(words, words.hashes()):
            slots, bits = _bloom_filter_bits(keys)
            hits = np.nonzero(
                bloom_filter[slots & (len(bloom_filter) - 1)] & bits == bits
            )
            columns = {
                "doc": batch["doc"].take(rows[hits[0]]),
                "start": starts[hits[0]],
            }
            yield pa.record_batch(
                columns
                | {
                    "size": np.full(len(hits[0]), size),
                    "key": keys[hits].view(np.int64),
                }
            )

    window_keys = _scanned(
        texts, probe_batch, f"doc {DOCUMENT_KEY_TYPE}, start long, size long, key long"
    )
    joined = skew_safe_join(
        window_keys, passage_keys.drop("slot", "bits"), ["size", "key"], "inner"
    )
    return joined.groupBy("doc", "owner", "number").agg(
        collect_set("start").alias("starts")
    )


def _build_passage_keys(passages: DataFrame, sizes: list[PassageSize]) -> DataFrame:
    """Return one row per passage and hash repetition, with the `key` and its Bloom filter `slot` and `bits`."""
    column_names = "owner", "number", "size", "key", "slot", "bits"

    def embed_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners = batch["owner"].to_numpy()
            numbers = batch["number"].to_numpy()
            for size in sizes:
                for rows, symbols in zip(*map(in_lots, size.among(batch["part"]))):
                    keys = size.walks.keys(symbols)
                    rows = np.repeat(rows, keys.shape[1])
                    keys = keys.ravel()
                    columns = (
                        owners[rows],
                        numbers[rows],
                        np.full(len(rows), size.words),
                        keys,
                        *_bloom_filter_bits(keys),
                    )
                    yield pa.record_batch(
                        [column.astype(np.int64) for column in columns], column_names
                    )

    repartitioned = passages.repartition(
        get_shuffle_partitions(passages.sparkSession), "owner", "number"
    )
    return repartitioned.mapInArrow(
        embed_partition, ", ".join(f"{name} long" for name in column_names)
    )


def _bloom_filter_bits(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    slot_hashes = (keys ^ keys >> 32) * HASH_MULTIPLIER
    bit_hashes = (slot_hashes ^ slot_hashes >> 32) * HASH_MULTIPLIER
    bits = np.zeros_like(keys)
    for i in range(1, BITS_PER_KEY + 1):
        bits |= np.uint64(1) << (bit_hashes >> (64 - 6 * i) & 63)
    return (slot_hashes >> 32).view(np.int64), bits


def _build_bit_table(df: DataFrame, num_slots: int) -> np.ndarray:
    """Aggregate `bits` by `slot` with bitwise OR. At most one row per slot is collected to the driver."""
    slot = col("slot").bitwiseAND(num_slots - 1).alias("slot")
    slot_bits = df.groupBy(slot).agg(bit_or("bits").alias("bits")).toArrow()
    table = np.zeros(num_slots, np.int64)
    table[slot_bits["slot"].to_numpy()] = slot_bits["bits"].to_numpy()
    return table.view(np.uint64)


def _verify_candidates(
    texts: DataFrame, candidates: DataFrame, config: MatchConfig
) -> DataFrame:
    """Verify candidate matches by edit distance.

    Each text is sorted ahead of its candidates, so it is shuffled only once and a task holds one text at a time.
    """

    def verify_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols = None
        for batch in batches:
            rows, matches = [], []
            for row, is_text in enumerate(batch["text"].is_valid().to_pylist()):
                if is_text:
                    symbols = normalize_words(batch["text"].slice(row, 1)).hashes()
                else:
                    matches += verified(
                        batch.slice(row, 1).to_pylist()[0], symbols, config
                    )
                    rows += [row] * (len(matches) - len(rows))
            yield build_match_batch(batch["doc"], rows, matches)

    combined = union_by_name([texts, candidates]).repartition(
        get_shuffle_partitions(texts.sparkSession), "doc"
    )
    return combined.sortWithinPartitions("doc", isnull("text")).mapInArrow(
        verify_partition, MATCHES_SCHEMA
    )
