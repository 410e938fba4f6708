"""Token counts of documents under a SentencePiece BPE vocabulary, without producing token ids."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estante.llm.merging import PLACES, merge_pairs
from estante.llm.tasks import Memo, map_batches, texts

SPACE = "▁"  # stands for a space inside pieces


class PieceCounter:
    """Counts tokens: initial symbols minus merges, found word by word.

    The vocabulary's normaliser must only put a space in front and write spaces
    as U+2581. Characters that no piece holds count one token per UTF-8 byte.
    """

    def __init__(self, ranks: dict[str, int]):
        self.ranks = ranks
        # Merges never cross from a word into the next space unless some piece does so.
        crossing = any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in ranks)
        self.units = re.compile("(?s).+" if crossing else " *[^ ]+| +").findall
        self.memo = Memo(self.count_unit)

    def count_unit(self, unit: str) -> int:
        symbols = list(unit.replace(" ", SPACE))
        count = len(symbols) - merge_pairs(symbols, self.ranks.get)
        return count + sum(len(s.encode()) - 1 for s in symbols if s and s not in self.ranks)

    def count(self, text: str) -> int:
        if not text:
            return 0
        self.memo.trim()
        return sum(map(self.memo.__getitem__, self.units(" " + text.replace(SPACE, " "))))


def piece_ranks(model_file: bytes) -> dict[str, int]:
    """The merge rank (times PLACES) of every ordinary piece of a SentencePiece BPE model; the best score ranks lowest."""
    model = sentencepiece.SentencePieceProcessor(model_proto=model_file)
    scores = {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
    places = {score: k * PLACES for k, score in enumerate(sorted(set(scores.values()), reverse=True))}
    return {piece: places[score] for piece, score in scores.items()}


@lru_cache(maxsize=1)
def piece_counter(model_file: bytes) -> PieceCounter:
    """One counter for each Python worker, so that its memo serves all tasks that the worker runs."""
    return PieceCounter(piece_ranks(model_file))


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (more than ``limit`` tokens) of every row of ``docs``.

    Reads doc_id and text only. A null or empty text has 0 bytes and 0 tokens; a
    null doc_id stays null; repeated rows stay repeated; an empty table gives an
    empty one. The vocabulary (bounded by its file) is broadcast.
    """
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        counter, rows = piece_counter(model.value), texts(batch)
        return pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"),
            "n_bytes": pa.array([len(t.encode()) for t in rows], pa.int64()),
            "n_tokens": pa.array([counter.count(t) for t in rows], pa.int64()),
        })

    counted = map_batches(docs.select(F.col("doc_id").cast("long"), "text"), count,
                          "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def count_document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of all documents, to size a training run and find texts beyond the context length."""
    return count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
