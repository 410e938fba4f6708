"""Nearest neighbours by cosine: vectors that fall close to the query on many random lines are verified."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estante.sources.storage import ship_package

#: Lines that vectors are projected to, and on how many of them a candidate must fall into the query's window.
LINES, COLLISIONS = 48, 26
#: Vectors and queries that meet in one task.
BLOCK, QUERY_BLOCK = 8192, 4096


class ProjectionIndex:
    """Sorted projections of unit vectors; one array for each line."""

    def __init__(self, vectors: np.ndarray):
        self.lines = np.random.default_rng(11).standard_normal((vectors.shape[1], LINES))
        projected = (vectors @ self.lines).T
        self.order = np.argsort(projected, axis=1, kind="stable")
        self.sorted = np.take_along_axis(projected, self.order, axis=1)
        self.size = len(vectors)

    def widening(self, query: np.ndarray) -> Iterator[tuple[float, np.ndarray]]:
        """Growing radii, each with the vectors that now lie in the query's window on COLLISIONS lines or more.

        A window reaches ``radius`` to both sides. On one line a vector at that distance falls into it with
        probability 0.68, one at twice that with 0.38. A wider window adds only what is new to the counts. At last all are returned.
        """
        counts = np.zeros(self.size, np.int64)
        at = query @ self.lines
        begin = end = [int(np.searchsorted(line, p)) for line, p in zip(self.sorted, at)]
        radius = 0.35
        while radius < 2:
            lower = [int(np.searchsorted(line, p - radius)) for line, p in zip(self.sorted, at)]
            upper = [int(np.searchsorted(line, p + radius)) for line, p in zip(self.sorted, at)]
            new = [part for order, a, b, c, d in zip(self.order, lower, begin, end, upper) for part in (order[a:b], order[c:d])]
            counts += np.bincount(np.concatenate(new), minlength=self.size)
            begin, end = lower, upper
            yield radius, np.flatnonzero(counts >= COLLISIONS)
            radius *= 1.35
        yield radius, np.arange(self.size)


def nearest_in_block(block: pd.DataFrame, k: int) -> pd.DataFrame:
    """query_id, vec_id and score of the ``k`` nearest vectors found for each query of a block.

    The windows widen until the k-th verified neighbour lies within the radius they stand for.
    """
    queries, rest = block[block.is_query], block[~block.is_query]
    out: list[tuple] = []
    if len(queries) and len(rest):
        ids, vectors = rest.vec_id.to_numpy(), np.stack(rest.embedding.to_numpy()).astype(np.float64)
        norms = np.sqrt((vectors ** 2).sum(axis=1))
        units = vectors / norms[:, None]
        index = ProjectionIndex(units)
        for query_id, raw in zip(queries.vec_id, queries.embedding):
            vector = np.asarray(raw, np.float64)
            norm = np.sqrt((vector ** 2).sum())
            for radius, found in index.widening(vector / norm):
                found = found[ids[found] != query_id]
                if len(found) < k and radius < 2:
                    continue
                near = units[found] @ (vector / norm)
                last = np.partition(near, -k)[-k] if len(near) > k else -1.0
                if radius >= 2 or np.sqrt(max(0, 2 - 2 * last)) <= radius:
                    break
            found = found[near >= last - 1e-9]  # equal vectors must get equal scores, so the best are summed alike
            scores = (vectors[found] * vector).sum(axis=1) / (norms[found] * norm)
            best = np.lexsort((ids[found], -scores))[:k]
            out += zip([query_id] * len(best), ids[found[best]].tolist(), scores[best].tolist())
    return pd.DataFrame(out, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """query_id, rank (from 1), vec_id and score (cosine) of the ``k`` nearest vectors found for each query.

    Blocks of queries meet blocks of vectors; each pair of blocks gives k rows a
    query, of which the best stay. Every vector is indexed in its block.

    Both tables need vec_id and embedding; other columns are not read. Vectors that are null, zero, or hold a null or
    non-finite component take no part; a query meets vectors of its own length only and never its
    own vec_id; equal scores go to the smaller vec_id. Repeated rows of a vec_id count once. Empty tables give an empty one.
    """
    def usable(table: DataFrame) -> DataFrame:
        finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (table.select(F.col("vec_id").cast("long"), "embedding").where("vec_id IS NOT NULL").where(finite)
                .where(F.exists("embedding", lambda x: x != 0)).dropDuplicates(["vec_id"]).withColumn("length", F.size("embedding")))

    vectors, queries = usable(vectors), usable(queries)
    blocks, query_blocks = -(-vectors.count() // BLOCK) or 1, -(-queries.count() // QUERY_BLOCK) or 1
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    cells = (vectors.select("length", dealt(blocks).alias("block"), every(query_blocks).alias("query_block"), "vec_id", "embedding", F.lit(False).alias("is_query"))
             .union(queries.select("length", every(blocks), dealt(query_blocks), "vec_id", "embedding", F.lit(True))))
    ship_package(vectors.sparkSession)
    found = cells.groupBy("length", "block", "query_block").applyInPandas(lambda cell: nearest_in_block(cell, k), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding among all the others."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))
