"""The language of documents from their text, what they declare, and what their host usually holds."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estante.llm.tasks import TEXT_ROWS, join_small, map_batches, texts
from estante.sources.storage import checkpointed

GRAMS = 1 << 16  # places that byte trigrams are hashed to
TEMPER = 1 / 3  # a byte counts in three trigrams, so their evidence is shared out

LETTERS = np.array([b >= 128 or b == 32 or 97 <= b <= 122 for b in range(256)])


def trigrams(text: str) -> np.ndarray:
    """The hashed byte trigrams of a whole text, A-Z lower-cased; digits and punctuation are passed over."""
    data = np.frombuffer(text.encode().lower(), np.uint8)
    data = data[LETTERS[data]].astype(np.int32)
    return ((data[:-2] * 31 + data[1:-1]) * 31 + data[2:]) % GRAMS if len(data) > 2 else data[:0]


def train(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and the log probability of each trigram in each, from whole texts labelled by ``lang``."""
    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        sums: dict[str, np.ndarray] = {}
        for lang, text in zip(batch.column("lang").to_pylist(), texts(batch)):
            sums[lang] = sums.get(lang, 0) + np.bincount(trigrams(text), minlength=GRAMS)
        found = {lang: np.flatnonzero(total) for lang, total in sums.items()}
        return pa.RecordBatch.from_pydict({
            "lang": pa.array([lang for lang, at in found.items() for _ in at], pa.string()),
            "gram": pa.array([int(g) for at in found.values() for g in at], pa.int64()),
            "n": pa.array([int(n) for lang, at in found.items() for n in sums[lang][at]], pa.int64())})

    counts = map_batches(labelled.select("lang", "text"), count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rows = counts.toArrow()  # languages times GRAMS at most
    languages, at = np.unique(np.array(rows["lang"].to_pylist(), object), return_inverse=True)
    languages = languages.tolist()
    table = np.full((GRAMS, len(languages)), 0.5)
    table[rows["gram"].to_numpy(), at] += rows["n"].to_numpy()
    return languages, np.log(table / table.sum(axis=0)) if languages else table


def identify(docs: DataFrame, declared: str = "lang", host: str = "source", sample: int = 4000, weight: float = 20.0) -> DataFrame:
    """doc_id, language, probability and accepted of every row of ``docs``.

    Four kinds of evidence are added as logarithms: the text's trigrams, the
    declared language (as reliable as it proves over all rows), and the host's
    languages, smoothed by those of its address suffix, smoothed by those of all
    rows (``weight`` rows' worth each). The text model knows every declared language and is fitted on
    about ``sample`` rows of each, or all if there are fewer; all counts cover all rows.

    A document is rejected if its text has no letters or looks less like any
    known language than random bytes do. Reads doc_id, text and the two named columns. Null or empty
    texts are rejected with a null language, as is everything if no row declares one; null declarations
    and hosts give no evidence of their own; repeated rows are judged each; an empty table gives an empty one.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.col(declared).alias("lang"), F.coalesce(F.col(host), F.lit("")).alias("host"))
    labelled = docs.where(F.col("lang").isNotNull() & F.rlike("text", F.lit(r"\p{L}"))).select(
        "lang", "text", (F.xxhash64("doc_id", "text") / 2.0**64 + 0.5).alias("draw"))
    # The lowest draw always counts, so no language is left without a row.
    shares = labelled.groupBy("lang").agg(F.greatest(sample / F.count("*"), F.min("draw")).alias("share"))
    languages, table = train(labelled.join(F.broadcast(shares), "lang").where("draw <= share"))
    if not languages:
        return docs.select("doc_id", F.lit(None).cast("string").alias("language"), F.lit(0.0).alias("probability"), F.lit(False).alias("accepted"))
    model = docs.sparkSession.sparkContext.broadcast(table.astype(np.float32))

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores, known = [], []
        for text in texts(batch):
            grams = trigrams(text)
            total = model.value[grams].sum(axis=0, dtype=np.float64)
            scores.append((total * TEMPER).tolist())
            known.append(any(map(str.isalpha, text)) and bool(total.max() >= -math.log(GRAMS) * len(grams)))
        return pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "lang", "host")), pa.array(scores, pa.list_(pa.float64())), pa.array(known, pa.bool_())],
                                          ["doc_id", "lang", "host", "scores", "known"])

    names = F.array(*map(F.lit, languages))
    scored = checkpointed(map_batches(docs, score, "doc_id long, lang string, host string, scores array<double>, known boolean", TEXT_ROWS)
                          .withColumn("guess", F.when(F.col("known"), F.array_max(F.arrays_zip(F.col("scores").alias("s"), names.alias("l")))["l"]))
                          .withColumn("suffix", F.regexp_extract("host", r"\.([A-Za-z]+)$", 1)))

    def counts(key: str, name: str) -> DataFrame:
        """The languages that texts of each ``key`` look like, as a map; summed by pairs first, so no key is hot."""
        return (scored.where(F.col(key).isNotNull() & F.col("guess").isNotNull()).groupBy(key, "guess").count()
                .groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("guess", "count"))).alias(name)))

    everywhere = {r.guess: r["count"] for r in scored.where("guess IS NOT NULL").groupBy("guess").count().collect()}
    rows = sum(everywhere.values())

    def of(name: str, language: str) -> Column:
        return F.coalesce(F.col(name)[language], F.lit(0))

    def smoothed(name: str, language: str, base: Column) -> Column:
        total = F.aggregate(F.map_values(F.coalesce(name, F.create_map().cast("map<string,bigint>"))), F.lit(0).cast("long"), lambda a, b: a + b)
        return (of(name, language) + weight * base) / (total + weight)

    def evidence(k: int, language: str) -> Column:
        prior = F.lit((everywhere.get(language, 0) + 1) / (rows + len(languages)))
        prior = smoothed("by_host", language, smoothed("by_suffix", language, prior))
        honest = F.when(F.col("lang").isNull(), 0.0).otherwise(
            F.log((of("by_lang", language) + 0.5) / (everywhere.get(language, 0) + 0.5 * (len(languages) + 1))))
        return F.struct((F.col("scores")[k] + honest + F.log(prior)).alias("score"), F.lit(language).alias("language"))

    joined = (scored.join(counts("host", "by_host"), "host", "left").join(counts("suffix", "by_suffix"), "suffix", "left")
              .join(counts("lang", "by_lang"), "lang", "left"))
    judged = joined.select("doc_id", "known", F.array(*(evidence(k, x) for k, x in enumerate(languages))).alias("all")).withColumn("best", F.array_max("all"))
    against = F.aggregate("all", F.lit(0.0), lambda total, x: total + F.exp(x["score"] - F.col("best.score")))
    return judged.select("doc_id", F.when(F.col("known"), F.col("best.language")).alias("language"),
                         F.when(F.col("known"), 1 / against).otherwise(0.0).alias("probability"), F.col("known").alias("accepted"))


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """``docs`` without rejected documents; ``lang`` becomes the language found. doc_id must name a row."""
    judged = identify(docs)
    changes = docs.select("doc_id", "lang").join(judged, "doc_id").where(~F.col("accepted") | ~F.col("lang").eqNullSafe(F.col("language")))
    return (join_small(docs, changes.select("doc_id", "language", "accepted"), "doc_id", "left")
            .where(F.coalesce("accepted", F.lit(True))).withColumn("lang", F.coalesce("language", "lang")).select(*docs.columns))


def identify_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of all documents; each source counts as a host."""
    return identify(spark.read.parquet(f"{sf_dir}/documents.parquet"))
