"""Token counts and ids equal the public libraries' on whole texts, odd ones included."""

import gc
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tiktoken

from estante.llm.byte_bpe import SPLIT, encode_texts, read_ranks
from estante.llm.token_counts import count_tokens

FOLDER = os.environ["TOKENIZER_DIR"]
MODEL, RANKS = (os.path.join(FOLDER, f) for f in ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def odd_texts():
    draw = random.Random(3)
    noise = ["".join(draw.choice("ab  '\nre1é!…▁") for _ in range(draw.randint(1, 2000))) for _ in range(20)]
    return [None, "", "   ", " " * 900, "a" * 2500, "日本語 ▁ x▁▁y", "<s> hi </s>", "😀 é́ \x00", "'r e 're don't" * 40, "1234567 " * 300, *noise]


@pytest.fixture(scope="module")
def docs(spark, odd_texts):
    rows = [(i, t, 1) for i, t in enumerate(odd_texts)] + [(None, "x y", 2), (8, odd_texts[8], 3)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")


def test_counts_equal_the_library(docs, odd_texts):
    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    rows = count_tokens(docs, MODEL, limit=1000).collect()
    assert len(rows) == len(odd_texts) + 2
    for r in rows:
        text = "x y" if r.doc_id is None else odd_texts[r.doc_id] or ""
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(model.encode(text)))
        assert r.over_limit == (r.n_tokens > 1000)


@pytest.mark.parametrize("cut", [{}, {"chunk": 300, "overlap": 40}])
def test_ids_equal_the_library_and_decode_to_the_text(docs, odd_texts, cut):
    with open(RANKS, "rb") as file:
        library = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=read_ranks(file.read()), special_tokens={})
    rows = encode_texts(docs, RANKS, **cut).collect()
    assert len(rows) == len(odd_texts) + 2
    for r in rows:
        text = "x y" if r.doc_id is None else odd_texts[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(r.decoded).decode() == text


def test_empty_tables(docs):
    assert count_tokens(docs.limit(0), MODEL).count() == 0
    assert encode_texts(docs.limit(0), RANKS).count() == 0


def test_workers_keep_no_codec_after_their_task(spark):
    def held(batches):
        for batch in batches:
            kept = sum(type(x).__name__ == "ByteCodec" for x in gc.get_objects())
            yield pa.RecordBatch.from_pydict({"kept": pa.array([kept] * batch.num_rows, pa.int64())})

    docs = spark.range(0, 64, 1, 8).selectExpr("id AS doc_id", "concat('one text and another ', id) AS text")
    assert encode_texts(docs, RANKS).where("n_tokens > 0").count() == 64
    assert {r.kept for r in spark.range(0, 64, 1, 16).mapInArrow(held, "kept long").collect()} == {0}
