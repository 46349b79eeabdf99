"""Corpus-wide counting of hashed keys, shuffling only a few bytes per key.

Documents are partitioned into blocks and the hash space into shards; the number of each grows with the corpus.
Each block sends each shard one packed request with its distinct keys and their counts, so even a hot key
arrives only once per block. The shard responds to each request with corpus-wide counts in the same order.
Positions are not shuffled, and nothing is broadcast or collected. Requests depend only on which rows a block
contains, so task retries are deterministic.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from hopledger.session import register_pickle_by_value

register_pickle_by_value(__name__)

BLOCK_BYTES = 2 << 20
BLOCKS_PER_SHARD = 4

# More shards mean fewer keys per request, so beyond MANY_BLOCKS the block size also grows, by up to MOST_GROWTH times.
MANY_BLOCKS, MOST_GROWTH = 5000, 16

COUNT_REQUEST_SCHEMA = "block long, shard long, keys binary, counts binary"
COUNT_RESPONSE_SCHEMA = "block long, shard long, counts binary"

# Counts saturate at the maximum value of this type.
COUNT_DTYPE = np.uint16


@dataclass(frozen=True)
class Layout:
    """Partitioning of a corpus: the number of blocks, and the number of leading hash bits that select a shard."""

    blocks: int
    shard_bits: int

    @classmethod
    def of(cls, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> "Layout":
        """Compute a layout with about `block_bytes` of text per block, or more for a very large corpus."""
        base_num_blocks = (
            docs.agg(F.sum(octet_length("text"))).first()[0] or 1
        ) / block_bytes
        num_blocks = ceil(
            base_num_blocks
            / min(max(sqrt(base_num_blocks / MANY_BLOCKS), 1), MOST_GROWTH)
        )
        return cls(num_blocks, (ceil(num_blocks / BLOCKS_PER_SHARD) - 1).bit_length())

    def block(self) -> Column:
        """Return each document's block. The hash includes the ID, so duplicate texts are spread across blocks."""
        return pmod(xxhash64("doc_id", "text"), lit(self.blocks)).alias("block")

    def cells(self, hashes: np.ndarray) -> np.ndarray:
        """Truncate hashes to their shard bits plus the next 32 bits."""
        return hashes >> (32 - self.shard_bits)

    def shards(self, hashes: np.ndarray) -> np.ndarray:
        """Return the shard of each hash."""
        return self.cells(hashes) >> 32

    def cell_messages(self, block: pa.Table, hashes: np.ndarray) -> pa.Table:
        """Build count requests for a block's cells. Hashes that collide are counted together, never dropped."""
        cells, counts = np.unique(self.cells(hashes), return_counts=True)
        return build_count_requests(block, cells >> 32, cells.astype(np.uint32), counts)


def build_count_requests(
    block: pa.Table, shards: np.ndarray, keys: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Pack a block's distinct keys, sorted by shard, into one row per shard."""
    target_shards, sizes = np.unique(shards, return_counts=True)
    return pa.table(
        {
            "block": np.full(len(target_shards), block["block"][0].as_py()),
            "shard": target_shards.astype(np.int64),
            "keys": pack(keys, sizes),
            "counts": _pack_counts(counts, sizes),
        }
    )


def aggregate_count_requests(
    requests: DataFrame, count_fn: Callable[[bytes, np.ndarray], np.ndarray]
) -> DataFrame:
    """Return one response per request. `count_fn` maps a shard's keys and per-block counts to each key's total."""

    def aggregate_shard(shard: pa.Table) -> pa.Table:
        counts = [
            np.frombuffer(packed, COUNT_DTYPE) for packed in shard["counts"].to_pylist()
        ]
        totals = count_fn(b"".join(shard["keys"].to_pylist()), np.concatenate(counts))
        packed = _pack_counts(
            totals, np.array([len(block_counts) for block_counts in counts])
        )
        return pa.table(
            {"block": shard["block"], "shard": shard["shard"], "counts": packed}
        )

    return requests.groupBy("shard").applyInArrow(
        aggregate_shard, COUNT_RESPONSE_SCHEMA
    )


def unpack_totals(responses: pa.Table) -> np.ndarray:
    """Unpack the counts from a block's responses, in the same order as the keys in its requests."""
    return np.frombuffer(
        b"".join(responses.sort_by("shard")["counts"].to_pylist()), COUNT_DTYPE
    )


def _pack_counts(counts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pack(
        np.minimum(counts, np.iinfo(COUNT_DTYPE).max).astype(COUNT_DTYPE), sizes
    )


def pack(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Pack consecutive slices of `values`, with the given `sizes`, into an Arrow binary array."""
    offsets = (np.append(0, np.cumsum(sizes)) * values[:1].nbytes).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(sizes),
        [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())],
    )
