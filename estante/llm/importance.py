"""Draws documents that read like a target text collection, by hashed word features."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estante.llm.tasks import map_batches
from estante.operators.paging import number_rows
from estante.sources.storage import checkpointed, ship_package

#: Feature buckets. The driver and every task hold one number for each.
BUCKETS = 10_000
#: The search for the cutoff reads the scores in at most PARTS partitions, and takes the last FEW of them to the driver.
PARTS, FEW = 2000, 1000
#: Letters A-Z become small; all other bytes below 128 that are no digit or small letter part words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
KEY = ["score", "doc_id", "row"]


def feature_buckets(text: str | None) -> np.ndarray:
    """The bucket of each word and of each two neighbouring words of a text, repeats included."""
    words = (text or "").encode().translate(WORD_BYTES).split()
    single = list(map(crc32, words))
    pairs = map(crc32, words[1:], map(crc32, repeat(b" "), single))  # a checksum can be continued from that of "word "
    return np.fromiter((*single, *pairs), np.int64, max(0, 2 * len(words) - 1)) % BUCKETS


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket; a task sends on one number a bucket, however much it reads."""
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                total += np.bincount(feature_buckets(text.as_py()), minlength=BUCKETS)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": filled, "n": total[filled]})

    total = np.zeros(BUCKETS, np.int64)
    for bucket, n in docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        total[bucket] = n
    return total


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each bucket, a thousand times the log of how much likelier the target is to fill it, rounded down."""
    s_all, t_all = int(source.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all))) for s, t in zip(source.tolist(), target.tolist())])


def before(low: tuple, inclusive: bool = False) -> F.Column:
    """True for rows that come before ``low`` in the order: higher scores first, then smaller doc_ids, then rows."""
    score, doc, row = low
    tail = F.col("row") <= row if inclusive else F.col("row") < row
    return (F.col("score") > score) | ((F.col("score") == score) & ((F.col("doc_id") < doc) | ((F.col("doc_id") == doc) & tail)))


def cutoff(scores: DataFrame, wanted: int) -> tuple | None:
    """The key (score, doc_id, row) of the ``wanted``-th row in order, by weighted medians of medians.

    Each partition names the median of its remaining rows on both sides of the last pivot, and their number.
    The next pivot is the median of those medians, each weighted by its number, so at least a quarter of the rows goes each time.
    The rest is written anew once an eighth is left, so all passes together read little more than the first.
    """
    if not wanted:
        return None

    def summary(pivot: tuple | None):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            parts = [np.stack([-b.column(0).to_numpy(), b.column(1).to_numpy(), b.column(2).to_numpy()]) for b in batches if b.num_rows]
            keys = np.concatenate(parts, axis=1) if parts else np.zeros((3, 0), np.int64)
            keys = keys[:, np.lexsort(keys[::-1])]
            at = 0
            if pivot:  # rows up to the pivot stand first
                s, d, r = keys
                at = int(((s < -pivot[0]) | ((s == -pivot[0]) & ((d < pivot[1]) | ((d == pivot[1]) & (r <= pivot[2]))))).sum())
            out = [(upper, half.shape[1], *half[:, (half.shape[1] - 1) // 2].tolist())
                   for upper, half in ((False, keys[:, :at]), (True, keys[:, at:])) if half.shape[1]]
            if out:
                yield pa.RecordBatch.from_pydict(dict(zip(["later", "n", "minus_score", "doc_id", "row"], map(list, zip(*out)))))
        return run

    left = scores.coalesce(PARTS)
    pivot, size = None, None
    while True:
        medians = left.mapInArrow(summary(pivot), "later boolean, n long, minus_score long, doc_id long, row long").collect()
        first = sum(m.n for m in medians if not m.later)
        later = wanted > first
        if pivot:
            left = left.where(~before(pivot, True) if later else before(pivot, True))
        wanted -= first if later else 0
        medians = sorted((m.minus_score, m.doc_id, m.row, m.n) for m in medians if m.later == later)
        remaining = sum(m[3] for m in medians)
        if remaining <= FEW:
            minus_score, *place = sorted((-r.score, r.doc_id, r.row) for r in left.collect())[wanted - 1]
            return -minus_score, *place
        if size is None or remaining * 8 <= size:
            left, size = (left if size is None else checkpointed(left)), remaining
        passed = np.cumsum([m[3] for m in medians])
        minus_score, doc, row, _ = medians[int(np.searchsorted(passed, remaining / 2))]
        pivot = (-minus_score, doc, row)


def draw_like(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7) -> DataFrame:
    """doc_id, n_features, weight, score and rank of every row of ``docs``; rank is null where it isn't drawn.

    A document's weight is the mean gain of its features: how much likelier the
    texts of ``target`` hold them than those of ``docs``. A Gumbel number drawn from ``seed`` and doc_id is added; the
    highest scores then are a sample without replacement in proportion to the weights. Drawn are ``percent`` of the
    documents with ``min_words`` words or more, rounded down.

    Reads doc_id and text only. Null, empty and wordless texts have no features and weight 0. Rows with a null doc_id have no score and
    are never drawn; repeated rows are drawn one by one. Equal scores go to the smaller doc_id. Empty tables give an empty one.
    """
    gain = gains(bucket_counts(docs), bucket_counts(target))

    def weigh(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts, weights = [], []
        for text in batch.column("text"):
            found = feature_buckets(text.as_py())
            counts.append(len(found))
            weights.append(int(gain[found].sum()) // len(found) if len(found) else 0)
        return pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "n_features": pa.array(counts, pa.int64()), "weight": pa.array(weights, pa.int64())})

    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("double")
    luck = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296.0)))
    scored = checkpointed(map_batches(docs.select(F.col("doc_id").cast("long"), "text"), weigh, "doc_id long, n_features long, weight long")
                          .withColumn("score", F.col("weight") + luck).withColumn("row", F.monotonically_increasing_id()))
    long_enough = (F.col("n_features") >= 2 * min_words - 1) & F.col("score").isNotNull()
    eligible = scored.where(long_enough)
    last = cutoff(eligible.select(*KEY), percent * eligible.count() // 100)
    drawn = F.coalesce(long_enough & before(last, True), F.lit(False)) if last else F.lit(False)
    columns = ["doc_id", "n_features", "weight", "score"]
    ranked = number_rows(scored.where(drawn), [F.desc("score"), F.asc("doc_id"), F.asc("row")], "rank")
    return (ranked.select(*columns, F.col("rank").cast("long"))
            .unionByName(scored.where(~drawn).select(*columns, F.lit(None).cast("long").alias("rank"))))


def draw_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quarter of the documents, drawn so that they resemble the benchmark's texts."""
    return draw_like(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
