"""Near-duplicate documents: MinHash candidates, confirmed on whole shingle sets, joined into groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estante.llm.tasks import TEXT_ROWS, map_batches, mixed, texts, window_hashes, word_hashes
from estante.operators.components import connected_components
from estante.sources.storage import checkpointed, ship_package

#: Bands of a signature and hashed bins in each. Two sets of similarity 0.8 share no band with probability 8e-6.
BANDS, ROWS = 50, 7
#: About as many members of a star are compared with as many others in one task.
BLOCK = 1000


def signature(shingles: np.ndarray, bins: int) -> np.ndarray:
    """One-permutation MinHash: the least hash in each bin; an empty bin takes the value of a bin drawn by hashing.

    The draws depend on the bin and the attempt alone, so two sets fill an empty
    bin from the same place whenever they can (optimal densification).
    """
    values = np.full(bins, np.iinfo(np.uint64).max, np.uint64)
    hashes = mixed(shingles)
    place = (hashes >> np.uint64(32)) % np.uint64(bins)
    np.minimum.at(values, place.astype(np.int64), hashes)
    filled = np.zeros(bins, bool)
    filled[place.astype(np.int64)] = True
    source, empty, attempt = np.arange(bins), np.flatnonzero(~filled), 0
    while len(empty):
        attempt += 1
        draw = (mixed(empty.astype(np.uint64) + np.uint64(attempt * 1_000_003)) % np.uint64(bins)).astype(np.int64)
        found = filled[draw]
        source[empty[found]] = draw[found]
        empty = empty[~found]
    return values[source]


def band_keys(shingles: np.ndarray, bands: int, rows: int) -> list[int]:
    """One 64-bit key for each band; sets that agree in a band get the same key."""
    if not len(shingles):
        return []
    block = signature(shingles, bands * rows).reshape(bands, rows)
    keys = np.arange(bands, dtype=np.uint64)
    for k in range(rows):
        keys = mixed(keys * np.uint64(31) + block[:, k])
    return keys.view(np.int64).tolist()


def shingle_set(text: str, size: int) -> np.ndarray:
    """The sorted distinct shingles of ``size`` words of a text, hashed to 64 bits."""
    return np.unique(window_hashes(word_hashes(text), size))


def confirm(pairs: DataFrame, docs: DataFrame, size: int, similarity: float) -> DataFrame:
    """The pairs (a, b) whose whole shingle sets reach ``similarity`` (intersection over union).

    The text of b travels to a's, one pair a row, and equal a follow each other,
    so a task keeps one shingle set of a and a hot document spreads over joins.
    """
    percent = round(similarity * 100)
    with_b = pairs.join(docs.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    with_both = with_b.join(docs.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    ship_package(docs.sparkSession)

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, shingles = None, None
        for batch in (whole.slice(start, TEXT_ROWS) for whole in batches for start in range(0, whole.num_rows, TEXT_ROWS)):
            keep = []
            for a, text_a, text_b in zip(batch.column("a").to_pylist(), texts(batch, "text_a"), texts(batch, "text_b")):
                if a != known:
                    known, shingles = a, shingle_set(text_a, size)
                other = shingle_set(text_b, size)
                common = len(np.intersect1d(shingles, other, assume_unique=True))
                keep.append(100 * common >= percent * (len(shingles) + len(other) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return with_both.select("a", "b", "text_a", "text_b").mapInArrow(check, "a long, b long")


def across_groups(members: DataFrame, docs: DataFrame, size: int, similarity: float) -> DataFrame:
    """Links (a, b) between different groups among the members of each star.

    ``members`` has a star's centre a, its member b with b's component, and the
    star's main component and number of blocks. Members are dealt to blocks; each
    cell of a star holds one block of members outside the main group and one of all.
    """
    percent = round(similarity * 100)
    block = F.pmod(F.xxhash64("b"), F.col("blocks"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    common = ["a", "b", "component"]
    cells = (members.select(*common, every.alias("row"), block.alias("column"), F.lit(False).alias("outside"))
             .union(members.where("component <> main").select(*common, block.alias("row"), every.alias("column"), F.lit(True))))
    ship_package(docs.sparkSession)

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        outside, rest = cell[cell.outside], cell[~cell.outside].reset_index(drop=True)
        found = []
        if len(outside) and len(rest):
            sets = [shingle_set(t or "", size) for t in rest.text]
            lengths = np.array([len(s) for s in sets])
            shingles, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), lengths)
            order = np.argsort(shingles, kind="stable")
            shingles, owners = shingles[order], owners[order]
            for doc, component, text in zip(outside.b, outside.component, outside.text):
                own = shingle_set(text or "", size)
                begin, end = np.searchsorted(shingles, own, "left"), np.searchsorted(shingles, own, "right")
                hits = np.concatenate([owners[b:e] for b, e in zip(begin, end)]) if len(own) else owners[:0]
                both = np.bincount(hits, minlength=len(sets))
                linked = (100 * both >= percent * (len(own) + lengths - both)) & (rest.component != component).to_numpy()
                found += [(min(doc, b), max(doc, b)) for b in rest.b[linked]]
        return pd.DataFrame(found, columns=["a", "b"]).astype("int64")

    rows = cells.join(docs.select(F.col("doc_id").alias("b"), "text"), "b")
    return rows.groupBy("a", "row", "column").applyInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, size: int = 5, similarity: float = 0.8) -> DataFrame:
    """doc_id, n_shingles, component_id (smallest doc_id reachable over links) and kept of every row of ``docs``.

    Documents are linked if their sets of ``size``-word shingles have a Jaccard
    similarity of ``similarity`` or more. The steps, none of which meets all
    pairs of a group:

    1. Texts with equal words fall together; the smallest doc_id stands for them.
    2. Each bucket of a band links its members to its smallest one: a star, not all pairs.
    3. Confirmed stars give groups. Where the members of one centre's star still belong to several groups,
       those outside its largest group are compared with the other groups, block by block, and only links
       leave a task. So no link between groups is lost.

    Reads doc_id and text only. Null, empty and blank texts have no shingles and
    stay alone; repeated doc_ids count as one document with each of their texts; rows with
    a null doc_id are returned alone, with a null component, and kept. An empty table gives an empty one.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")

    def describe(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts, wholes, keys = [], [], []
        for text in texts(batch):
            words = word_hashes(text)
            shingles = np.unique(window_hashes(words, size))
            counts.append(len(shingles))
            wholes.append(xxhash.xxh3_128_digest(words.tobytes()) if len(words) else None)
            keys.append(band_keys(shingles, BANDS, ROWS))
        return pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"), "n_shingles": pa.array(counts, pa.int64()),
            "whole": pa.array(wholes, pa.binary()), "keys": pa.array(keys, pa.list_(pa.int64()))})

    described = checkpointed(map_batches(docs, describe, "doc_id long, n_shingles long, whole binary, keys array<long>", TEXT_ROWS))
    alike = described.where("whole IS NOT NULL AND doc_id IS NOT NULL")
    copies = alike.groupBy("whole").agg(F.min("doc_id").alias("first"))
    first = alike.join(copies.select(F.col("first").alias("doc_id"), "whole"), ["doc_id", "whole"], "left_semi")
    entries = first.dropDuplicates(["doc_id", "whole"]).select("doc_id", "n_shingles", F.explode("keys").alias("key"))
    shared = entries.groupBy("key").agg(F.min(F.struct("doc_id", "n_shingles")).alias("centre"), F.count("*").alias("n")).where("n > 1")
    stars = checkpointed(entries.join(shared.select("key", "centre"), "key").where("doc_id <> centre.doc_id")
                         .select(F.col("centre.doc_id").alias("a"), F.col("doc_id").alias("b"),
                                 F.col("centre.n_shingles").alias("n_a"), F.col("n_shingles").alias("n_b")).distinct())
    fits = 100 * F.least("n_a", "n_b") >= round(similarity * 100) * F.greatest("n_a", "n_b")
    links = checkpointed(confirm(stars.where(fits).select("a", "b"), docs, size, similarity))

    groups = connected_components(links).withColumnRenamed("node", "b")
    placed = stars.join(groups, "b", "left").select("a", "b", F.coalesce("component", "b").alias("component"))
    sizes = placed.groupBy("a", "component").count()
    mixed_stars = (sizes.groupBy("a").agg(F.max_by("component", F.struct("count", "component")).alias("main"),
                                          F.sum("count").alias("n"), F.count("*").alias("groups"))
                   .where("groups > 1").select("a", "main", F.ceil(F.col("n") / BLOCK).alias("blocks")))
    more = across_groups(placed.join(mixed_stars, "a"), docs, size, similarity)

    same = alike.join(copies, "whole").where("doc_id <> first").select(F.col("first").alias("a"), F.col("doc_id").alias("b"))
    component = connected_components(links.union(more).union(same)).select(F.col("node").alias("doc_id"), "component")
    return (described.join(component, "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def group_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles; one of each group is kept."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), size=4)
