"""Near-duplicate vectors: balanced binary codes find candidates, the vectors themselves decide."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil, log, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estante.llm.tasks import finite, map_batches, matrix, mixed
from estante.operators.components import connected_components
from estante.sources.storage import checkpointed, dealt, ship_package

#: Vectors that the rotations are learnt from, drawn by a hash of their vec_id.
SAMPLE = 10_000
#: The chance that a pair exactly at the bound shares no table, and the most tables; codes get shorter where more would be needed.
MISSED, TABLES = 1e-6, 200
#: Vectors of a group that meet as many others in one task.
BLOCK = 1000


def units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors ** 2).sum(axis=1, keepdims=True))


class Codes:
    """Binary codes of unit vectors whose bits are cut into tables, learnt from a sample by iterative quantisation.

    Each rotation starts at random and is turned in steps so that the centred vectors lie close to the
    corners of a cube. Then few entries are near zero, where a small change flips a bit. One rotation gives a bit for each
    dimension; more are learnt until all tables have their bits.
    """

    def __init__(self, sample: np.ndarray, bits: int, similarity: float):
        draw = np.random.default_rng(5)
        noise = units(draw.standard_normal((100, sample.shape[1])))  # so that a few vectors aren't centred on themselves
        sample = np.concatenate([units(sample), noise])
        self.mean = sample.mean(axis=0)
        self.rotations = self.learn(sample, draw)
        # Partners made at the bound tell how often a bit of each vector flips there, and so how many tables are needed.
        some = np.repeat(sample[::-(-len(sample) // 1000)], 10, axis=0)
        aside = draw.standard_normal(some.shape)
        aside -= (aside * some).sum(axis=1, keepdims=True) * some
        partners = similarity * some + (1 - similarity ** 2) ** 0.5 * aside / np.sqrt((aside ** 2).sum(axis=1, keepdims=True) + 1e-30)
        kept = 1 - (self.signs(some) != self.signs(partners)).reshape(-1, 10 * sample.shape[1]).mean(axis=1)
        for self.bits in range(bits, 0, -1):
            apart = 1 - kept ** self.bits  # in one table
            self.tables = next((n for n in range(1, TABLES) if (apart ** n).mean() <= MISSED), TABLES)
            if self.tables < TABLES:
                break
        while self.rotations.shape[1] < self.tables * bits:
            self.rotations = np.hstack([self.rotations, self.learn(sample, draw)])

    def learn(self, sample: np.ndarray, draw: np.random.Generator) -> np.ndarray:
        centred = sample - self.mean
        rotation = np.linalg.qr(draw.standard_normal((sample.shape[1],) * 2))[0]
        for _ in range(20):
            left, _, right = np.linalg.svd(centred.T @ np.sign(centred @ rotation))
            rotation = left @ right
        return rotation

    def signs(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.mean) @ self.rotations > 0

    def keys(self, vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """A 64-bit key for each vector and table; vectors of a label that agree in a table's bits get the same."""
        bits = self.signs(units(vectors))[:, :self.tables * self.bits].reshape(len(vectors), self.tables, self.bits)
        codes = bits @ (np.uint64(1) << np.arange(self.bits, dtype=np.uint64))
        return mixed(mixed(codes * np.uint64(self.tables) + np.arange(self.tables, dtype=np.uint64)) ^ labels.astype(np.uint64)[:, None]).view(np.int64)


def within_groups(members: DataFrame, vectors: DataFrame, compare: Callable, schema: str) -> DataFrame:
    """Apply ``compare`` to all vectors of each group (group, vec_id, n) that meet, block by block.

    A group of up to BLOCK members is one cell. A larger one is dealt to blocks, and each pair
    of blocks makes a cell, so a task holds two blocks at most. ``compare`` gets vec_ids, unit
    vectors, copies, and which vectors belong to the cell's first and second block.
    """
    blocks = F.ceil(F.col("n") / BLOCK)
    cells = (members.withColumn("block", F.pmod(F.xxhash64("vec_id"), blocks))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
             .withColumn("cell", F.xxhash64("group", F.least("block", "other"), F.greatest("block", "other")))
             .select("cell", "vec_id", (F.col("block") <= F.col("other")).alias("first"), (F.col("block") >= F.col("other")).alias("second")))
    ship_package(vectors.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[pa.RecordBatch] = []
        for batch in batches:
            cell = batch.column("cell").to_numpy()
            ends = [0, *(np.flatnonzero(cell[1:] != cell[:-1]) + 1).tolist(), len(cell)]
            for begin, end in zip(ends, ends[1:]):
                if parts and parts[-1].column("cell")[0].as_py() != cell[begin]:
                    yield from finish(parts)
                    parts = []
                parts.append(batch.slice(begin, end - begin))
        yield from finish(parts)

    def finish(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if sum(p.num_rows for p in parts) > 1:
            column = lambda name: np.concatenate([p.column(name).to_numpy(zero_copy_only=False) for p in parts])
            yield compare(column("vec_id"), units(np.concatenate([matrix(p) for p in parts])), column("copies"), column("first"), column("second"))

    return dealt(cells.join(vectors, "vec_id"), "cell").sortWithinPartitions("cell").mapInArrow(run, schema)


def tree_links(vectors: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) that connect all vectors of a kind which ``similarity`` connects; repeated, but never all pairs."""
    def tree(ids, unit, copies, first, second) -> pa.RecordBatch:
        near, top = unit @ unit.T >= similarity, np.arange(len(ids))
        while not np.array_equal(top, lower := np.where(near, top, len(ids)).min(axis=1)):
            top = lower
        linked = top != np.arange(len(ids))
        return pa.RecordBatch.from_pydict({"a": ids[top[linked]], "b": ids[linked]})

    links = vectors.sparkSession.createDataFrame([], "a long, b long")
    for length, n in vectors.groupBy(F.size("embedding")).count().collect():
        if n > 1:
            alike = vectors.where(F.size("embedding") == length)
            sample = alike.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("embedding").toArrow().combine_chunks().to_batches()[0]
            codes = Codes(matrix(sample), min(60, ceil(log2(n)) + 2), similarity)
            keyed = checkpointed(map_batches(
                alike.select("vec_id", "kind", "embedding"), lambda batch: pa.RecordBatch.from_pydict({
                    "vec_id": batch.column("vec_id"), "keys": list(codes.keys(matrix(batch), batch.column("kind").to_numpy()))}),
                "vec_id long, keys array<long>"))
            entries = keyed.select("vec_id", F.explode("keys").alias("group"))
            shared = entries.groupBy("group").agg(F.count("*").alias("n")).where("n > 1")
            links = links.union(within_groups(entries.join(shared, "group"), alike, tree, "a long, b long"))
    return links


def near_duplicate_vectors(vectors: DataFrame, similarity: float = 0.98) -> DataFrame:
    """vec_id, n_links, component_id (smallest vec_id reachable over links) and kept of every vector.

    Vectors of one label are linked if their cosine is ``similarity`` or more. The steps:

    1. Equal vectors of a label fall together; the smallest vec_id stands for them.
    2. Their codes are cut into tables. Vectors that agree in a table are compared, and those linked give groups.
    3. All links lie within groups, so the groups' vectors are compared once more to count them.

    In steps 2 and 3 only tree links and counts leave a task, never all pairs. Codes get longer with the number of vectors, so
    that a table seldom brings unlike ones together.

    Reads vec_id, label and embedding. Vectors that are null, zero or hold a null or non-finite entry, and those without a label,
    link with nothing, nor do vectors of different lengths. Repeated rows count once; a vec_id with several vectors or labels has a row for
    each. Rows with a null vec_id are returned as they are, with a null component, and kept. An empty table gives an empty one.
    """
    usable = finite("embedding") & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    rows = vectors.select(F.col("vec_id").cast("long"), "label", "embedding").withColumn(
        "same", F.when(usable, F.array(*(F.xxhash64(F.lit(k), "label", F.size("embedding"), "embedding") for k in (1, 2)))))
    classes = checkpointed(rows.where("same IS NOT NULL").groupBy("same").agg(
        F.min("vec_id").alias("first"), F.count_distinct("vec_id").alias("copies"), F.first("embedding").alias("embedding"),
        F.xxhash64(F.first("label"), F.size(F.first("embedding"))).alias("kind")))
    members = classes.select(F.col("first").alias("vec_id"), "copies", "embedding", "kind")
    links = checkpointed(tree_links(members, similarity))
    groups = connected_components(links)

    def count(ids, unit, copies, first, second) -> pa.RecordBatch:
        near = unit[first] @ unit[second].T >= similarity
        near &= ids[first][:, None] != ids[second]
        counted = [(ids[first], near @ copies[second])] + ([] if first.all() and second.all() else [(ids[second], copies[first] @ near)])
        return pa.RecordBatch.from_pydict({"vec_id": np.concatenate([c[0] for c in counted]), "n": np.concatenate([c[1] for c in counted])})

    sizes = groups.groupBy("component").count().withColumnRenamed("count", "n")
    grouped = groups.join(sizes, "component").select(F.col("component").alias("group"), F.col("node").alias("vec_id"), "n")
    counts = within_groups(grouped, members, count, "vec_id long, n long").groupBy("vec_id").agg(F.sum("n").alias("links"))
    known = (classes.select("same", "copies", F.col("first").alias("vec_id")).join(counts, "vec_id", "left")
             .join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
             .select("same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")))
    named = rows.where("vec_id IS NOT NULL").select("vec_id", "same").distinct().union(rows.where("vec_id IS NULL").select("vec_id", "same"))
    return (named.join(known, "same", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def group_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate embeddings of each label; one of each group is kept."""
    return near_duplicate_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
