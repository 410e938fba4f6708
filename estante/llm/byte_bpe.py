"""Byte-level BPE: whole texts to token ids and back, with long texts cut into overlapping chunks."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estante.llm.merging import PLACES, merge_pairs
from estante.llm.tasks import TEXT_ROWS, Memo, map_batches, texts
from estante.sources.storage import ship_package

#: How the public rank files split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A cut text can change a match that ends this close to the cut.
LOOKAHEAD = 4
#: What names a long text while its chunks are apart.
ROW = ("row", "doc_id", "copies")


class ByteCodec:
    """Encodes pre-tokens to packed little-endian 32-bit ids, and packed ids to bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.split = regex.compile(SPLIT).findall
        self.places = {b: i * PLACES for b, i in ranks.items()}
        self.bytes_of = {i: b for b, i in ranks.items()}
        self.memo = Memo(self.encode_piece)

    def encode_piece(self, piece: str) -> bytes:
        raw = piece.encode()
        if raw in self.ranks:
            symbols = [raw]
        else:
            symbols = [raw[i:i + 1] for i in range(len(raw))]
            merge_pairs(symbols, self.places.get)
        return np.array([self.ranks[s] for s in symbols if s], "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        self.memo.trim()
        return b"".join(map(self.memo.__getitem__, self.split(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def read_ranks(rank_file: bytes) -> dict[bytes, int]:
    """The merge ranks of a .tiktoken file: a base64 token and its rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}


def encode_texts(docs: DataFrame, ranks_path: str, chunk: int = 1 << 16, overlap: int = 1 << 10) -> DataFrame:
    """doc_id, n_tokens, ids (packed little-endian 32-bit) and decoded (bytes) of every row of ``docs``.

    A text of up to ``chunk`` characters is encoded where it lies. A longer one
    is cut into chunks that overlap; each is pre-tokenised by itself, neighbours
    are stitched at the first pre-token boundary they share inside the overlap
    (from there on both split alike), and the pieces are encoded in parallel. If
    an overlap holds no shared boundary (one run of letters or blanks fills it),
    that text is encoded whole.

    Reads doc_id and text only. A null or empty text gives no ids and no bytes;
    null and repeated doc_ids are kept row by row; an empty table gives an empty one.
    """
    with open(ranks_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    # Each task makes its own codec. Workers outlive their tasks, and would keep a shared one through all later stages.
    held = Memo(lambda _: ByteCodec(read_ranks(ranks.value)))

    def codec() -> ByteCodec:
        return held["codec"]

    def result(doc_ids: pa.Array, ids: list[bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({
            "doc_id": doc_ids, "n_tokens": pa.array([len(x) // 4 for x in ids], pa.int64()),
            "ids": pa.array(ids, pa.binary()), "decoded": pa.array([codec().decode(x) for x in ids], pa.binary())})

    def encoded(batch: pa.RecordBatch) -> pa.RecordBatch:
        return result(batch.column("doc_id"), [codec().encode(t) for t in texts(batch)])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(texts(batch)):
                starts = range(0, max(1, len(text) - overlap), chunk)  # the last chunk takes the rest
                ends = [*(s + chunk + overlap for s in starts[:-1]), len(text)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch.column(c)[i].as_py()] * len(starts), batch.column(c).type) for c in ROW]
                    + [pa.array(starts, pa.int64()), pa.array([text[s:e] for s, e in zip(starts, ends)], pa.string())],
                    [*ROW, "start", "text"])

    def boundaries(batch: pa.RecordBatch) -> pa.RecordBatch:
        head, tail = [], []
        for start, text in zip(batch.column("start").to_pylist(), texts(batch)):
            ends = np.cumsum([len(piece) for piece in codec().split(text)])
            ends = ends[ends <= len(text) - LOOKAHEAD]
            head.append((ends[ends <= overlap] + start).tolist())
            tail.append((ends[ends > chunk] + start).tolist())
        kind = pa.list_(pa.int64())
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(head, kind), pa.array(tail, kind)],
                                          [*batch.schema.names, "head", "tail"])

    def pieces(batch: pa.RecordBatch) -> pa.RecordBatch:
        out = []
        for text, start, begin, end, whole in zip(texts(batch), *(batch.column(c).to_pylist() for c in ("start", "begin", "end", "whole"))):
            if whole:
                out.append(text[:None if end is None else end - start].encode())
            else:
                out.append(codec().encode(text[begin - start:None if end is None else end - start]))
        return pa.RecordBatch.from_arrays([*(batch.column(c) for c in (*ROW, "start", "whole")), pa.array(out, pa.binary())],
                                          [*ROW, "start", "whole", "piece"])

    def joined(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = map(b"".join, batch.column("pieces").to_pylist())
        return result(batch.column("doc_id"), [codec().encode(x.decode()) if whole else x
                                               for x, whole in zip(found, batch.column("whole").to_pylist())])

    out = "doc_id long, n_tokens long, ids binary, decoded binary"
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    is_long = F.coalesce(F.length("text") > chunk, F.lit(False))

    ship_package(docs.sparkSession)
    # Equal rows give equal results: a long row is named by its content, encoded once and repeated at the end.
    long = (docs.where(is_long).groupBy(F.sha2(F.concat_ws(":", F.col("doc_id").cast("string"), "text"), 256).alias("row"))
            .agg(F.first("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.first("text").alias("text")))
    row = "row string, doc_id long, copies long, start long"
    chunks = long.mapInArrow(cut, f"{row}, text string").repartition("row", "start")
    split = map_batches(chunks, boundaries, f"{row}, text string, head array<long>, tail array<long>")
    order = Window.partitionBy("row").orderBy("start")
    shared = F.try_element_at(F.array_intersect("head", F.lag("tail").over(order)), F.lit(1))
    following = F.lead("start").over(order)
    stitched = (split.withColumn("begin", F.when(F.col("start") == 0, F.lit(0).cast("long")).otherwise(shared))
                .withColumn("whole", F.max(F.col("begin").isNull()).over(Window.partitionBy("row")))
                .withColumn("end", F.when(F.col("whole"), following).otherwise(F.lead("begin").over(order)))
                .drop("head", "tail"))
    parts = map_batches(stitched, pieces, f"{row}, whole boolean, piece binary")
    # A text and its ids are one cell each, so gathering the pieces of a text is bounded by a cell.
    gathered = parts.groupBy(*ROW, "whole").agg(F.sort_array(F.collect_list(F.struct("start", "piece")))["piece"].alias("pieces"))
    repeated = gathered.select("doc_id", "whole", "pieces", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    return map_batches(docs.where(~is_long), encoded, out, TEXT_ROWS).unionByName(map_batches(repeated, joined, out))


def encoding_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """doc_id, n_tokens, and the SHA-256 of the packed ids and of the bytes decoded from them."""
    return encode_texts(docs, ranks_path).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def encode_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document, decode it again, and return digests that prove both directions."""
    return encoding_digests(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                            os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
