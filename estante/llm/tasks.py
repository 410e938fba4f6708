"""Small helpers shared by the operators that run Python inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estante.sources.storage import checkpointed, ship_package


#: Long texts that a function turns into Python objects at a time.
TEXT_ROWS = 1000


def map_batches(df: DataFrame, fn: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str, rows: int = 1 << 20) -> DataFrame:
    """Apply ``fn`` to every Arrow batch of ``df``; Spark keeps the partitioning and streams the batches.

    ``fn`` gets at most ``rows`` rows at a time: fewer of them keep the Python objects small that it makes of long texts.
    """
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                yield fn(batch.slice(start, rows))

    return df.mapInArrow(run, schema)


def join_small(rows: DataFrame, few: DataFrame, on: str, how: str, limit: int = 500_000) -> DataFrame:
    """Join ``rows`` with a table of short rows, which is broadcast if it has at most ``limit`` of them and shuffled otherwise."""
    few = checkpointed(few)
    return rows.join(F.broadcast(few) if few.count() <= limit else few, on, how)


def texts(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The texts of a batch as strings, nulls as empty ones."""
    return [t or "" for t in batch.column(column).to_pylist()]


class Memo(dict):
    """Results of ``fn`` by argument. ``trim`` empties it once it is large, so memory stays bounded."""

    def __init__(self, fn: Callable, limit: int = 500_000):
        super().__init__()
        self.fn, self.limit = fn, limit

    def __missing__(self, key):
        value = self[key] = self.fn(key)
        return value

    def trim(self) -> None:
        if len(self) > self.limit:
            self.clear()


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word, A-Z lower-cased, words parted by space, tab and line ends."""
    words = text.encode().lower().split()  # on bytes, both steps touch ASCII only
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


#: Odd multipliers that make a shingle's hash depend on the order of its words.
_ORDER = np.random.default_rng(7).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def window_hashes(tokens: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` tokens; of all tokens if they are fewer; none without tokens."""
    size = min(size, len(tokens))
    if not size:
        return tokens[:0]
    count = len(tokens) - size + 1
    total = np.full(count, size, np.uint64)
    for k in range(size):
        total += tokens[k:k + count] * _ORDER[k]
    return mixed(total)


def finite(vector: str) -> F.Column:
    """True for a vector without null, infinite or NaN entries; null for a null one."""
    return F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def matrix(batch: pa.RecordBatch, column: str = "embedding") -> np.ndarray:
    """The vectors of a batch, all of one length and without nulls, as rows of doubles."""
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(batch.num_rows, -1)
