"""From raw documents to token ids: the stages that prepare a training corpus, in order."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estante.llm.byte_bpe import encode_texts
from estante.llm.decontaminate import find_leaks
from estante.llm.language import keep_known_languages
from estante.llm.near_duplicates import near_duplicates
from estante.llm.secret_scan import redact_live_secrets
from estante.llm.tasks import join_small
from estante.sources.storage import materialize, new_output_dir


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no known language and correct the declared one."""
    return keep_known_languages(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies (five-word shingles, similarity 0.8)."""
    copies = near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return join_small(docs, copies, "doc_id", "left_anti").select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark question."""
    leaks = find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select("doc_id").distinct()
    return join_small(docs, leaks, "doc_id", "left_anti").select(*docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Blot out live-looking credentials; the documents stay."""
    return redact_live_secrets(docs)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document (packed little-endian 32-bit), with a digest of the bytes they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return encode_texts(docs, ranks).select("doc_id", "n_tokens", "ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("language", known_languages),
    ("near_duplicates", one_of_each_group),
    ("benchmarks", without_benchmarks),
    ("secrets", without_secrets),
    ("tokens", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each writes its table to the shared folder, where the next one reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), new_output_dir(spark, f"corpus-{name}"))
    return docs
