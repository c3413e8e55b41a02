"""Sets of hashes as bit tables of a fixed size, small enough for every task.

A hash that was never put in may seem to be there. Users must only save work by such a table, never
decide by it.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: 2 ** BITS bits are 16 MB, whatever the size of the data.
BITS = 27
BLOCK_BITS = 15
#: Hashes are counted by this many more bits than the table holds.
EXTRA_BITS = 3
#: Hashes that a task gathers before it sends them on.
HELD = 1 << 20


def bit_table(hashes: DataFrame, column: str) -> np.ndarray:
    """The table of a bigint column, put together from blocks that the executors fill."""
    place = F.shiftrightunsigned(column, 64 - BITS)
    blocks = hashes.select(place.alias("at")).groupBy(F.shiftright("at", BLOCK_BITS).alias("block")).agg(
        F.bitmap_construct_agg(F.col("at") % (1 << BLOCK_BITS)).alias("bits"))
    return _joined(blocks)


def counted_table(rows: DataFrame, hashes_of: Callable[[pd.DataFrame], Iterable[np.ndarray]], least: int, most: int | None = None) -> np.ndarray:
    """The table of all hashes that ``hashes_of`` gives more than ``least`` times over all batches of ``rows``.

    With ``most``, the limit rises where more than that many hashes would be in the table. Hashes
    travel in packed blocks of four bytes each, and a block is counted in an array of a fixed size.
    """
    low_bits = BLOCK_BITS + EXTRA_BITS
    blocks = 1 << BITS - BLOCK_BITS

    def packed(hashes: list[np.ndarray]) -> pd.DataFrame:
        short = np.sort(np.concatenate(hashes))
        bounds = np.searchsorted(short >> low_bits, np.arange(blocks + 1))
        used = np.flatnonzero(np.diff(bounds))
        lows = short & np.uint32((1 << low_bits) - 1)
        return pd.DataFrame({"block": used, "lows": [lows[bounds[k] : bounds[k + 1]].tobytes() for k in used]})

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            for hashes in hashes_of(batch):
                held.append((hashes >> np.uint64(64 - BITS - EXTRA_BITS)).astype(np.uint32))
                size += len(hashes)
                if size >= HELD:
                    yield packed(held)
                    held, size = [], 0
        if size:
            yield packed(held)

    def bits(counts: np.ndarray) -> bytes:
        limit, room = least, (most or 0) // blocks
        if most and np.count_nonzero(counts > least) > room:
            limit = np.partition(counts, -room - 1)[-room - 1]
        return np.packbits((counts > limit).reshape(-1, 1 << EXTRA_BITS).any(axis=1), bitorder="little").tobytes()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, counts = None, np.zeros(1 << low_bits, np.int64)
        for batch in batches:
            for block, lows in zip(batch["block"].tolist(), batch["lows"]):
                if block != current:
                    if current is not None:
                        yield pd.DataFrame({"block": [current], "bits": [bits(counts)]})
                    current, counts = block, np.zeros(1 << low_bits, np.int64)
                np.add.at(counts, np.frombuffer(lows, np.uint32), 1)
        if current is not None:
            yield pd.DataFrame({"block": [current], "bits": [bits(counts)]})

    width = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sent = rows.mapInPandas(pack, "block int, lows binary").repartition(width, "block").sortWithinPartitions("block")
    return _joined(sent.mapInPandas(count, "block int, bits binary"))


def _joined(blocks: DataFrame) -> np.ndarray:
    table = np.zeros((1 << BITS - BLOCK_BITS, 1 << BLOCK_BITS - 3), np.uint8)
    for block, bits in blocks.toPandas().itertuples(index=False):
        table[block] = np.frombuffer(bits, np.uint8)
    return table.reshape(-1)


class SentTable:
    """A table that is compressed on its way to the tasks, as most of its bits are often zero."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    def __getstate__(self) -> bytes:
        return zlib.compress(self.bits.tobytes(), 1)

    def __setstate__(self, packed: bytes) -> None:
        self.bits = np.frombuffer(zlib.decompress(packed), np.uint8)


def sent_table(spark: SparkSession, bits: np.ndarray) -> Broadcast:
    """The table as a broadcast, whose value holds it as ``bits``."""
    return spark.sparkContext.broadcast(SentTable(bits))


def seems_in(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each 64-bit hash is in the table, or seems to be."""
    at = (hashes.astype(np.uint64, copy=False) >> np.uint64(64 - BITS)).astype(np.int64)
    return (table[at >> 3] >> (at & 7) & 1).astype(bool)
