"""Near-duplicate vectors, whitening and the drawing of documents, against plain versions."""

import hashlib
import math
import random
import re
import zlib

import numpy as np

from estante.llm import embedding_duplicates, importance
from estante.llm.embedding_duplicates import near_duplicate_vectors
from estante.llm.importance import draw_like
from estante.llm.whitening import leading_components, whiten


def test_vector_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "BLOCK", 40)  # so that groups take several blocks
    draw = np.random.default_rng(4)
    centres = draw.standard_normal((40, 32))
    rows = []
    for k in range(900):  # a third stays near one centre, others near or between the rest
        centre = centres[0] if k % 3 == 0 else centres[k % 40]
        vector = centre + draw.standard_normal(32) * draw.choice([0.05, 0.13, 0.14, 0.6])
        rows.append((k, vector.tolist(), int(k % 40 == 1) if k % 7 else None))
    rows += [(1000 + k, rows[3][1], 0) for k in range(50)] + [(1100, [2 * x for x in rows[3][1]], 0)]
    odd = [(2000, None, 0), (2001, [0.0] * 32, 0), (2002, [math.nan] * 32, 0), (2003, [None] * 32, 0), (2004, [1.0, 1.0], 0), (2005, [1.0, 1.01], 0), (2006, [], 0)]
    table = spark.createDataFrame([(i, v, lab, i) for i, v, lab in rows + odd], "vec_id long, embedding array<double>, label int, n_links long")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicate_vectors(table).collect()}

    ids, labels = np.array([r[0] for r in rows]), np.array([-1 - r[0] if r[2] is None else r[2] for r in rows])
    unit = np.array([r[1] for r in rows])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    near = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    top = ids.copy()
    while not np.array_equal(top, lower := np.where(near, top, 10**9).min(axis=1)):
        top = lower
    expected = {int(i): (int(n) - 1, int(t), bool(i == t)) for i, n, t in zip(ids, near.sum(axis=1), top)}
    expected |= {i: (0, i, True) for i in (2000, 2001, 2002, 2003, 2006)} | {2004: (1, 2004, True), 2005: (1, 2004, False)}
    assert found == expected
    assert near_duplicate_vectors(table.limit(0)).count() == 0


def test_vectors_without_an_id_are_returned_alone(spark):
    table = spark.createDataFrame([(None, [1.0, 2.0], 1), (3, [1.0, 2.0], 1), (3, [1.0, 2.0], 1)], "vec_id long, embedding array<double>, label int")
    assert sorted(map(str, near_duplicate_vectors(table).collect())) == [
        "Row(vec_id=3, n_links=0, component_id=3, kept=True)", "Row(vec_id=None, n_links=0, component_id=None, kept=True)"]


def test_components_of_a_matrix_with_equal_and_zero_eigenvalues():
    draw = np.random.default_rng(1)
    q = np.linalg.qr(draw.standard_normal((30, 30)))[0]
    spectrum = np.array([9.0] * 4 + [5, 5 - 1e-9, 3, 1] + [0.5] * 12 + [1e-3] * 5 + [0] * 5)
    matrix = (q * spectrum) @ q.T
    values, vectors = leading_components((matrix + matrix.T) / 2, 30)
    assert len(values) == 25 and np.allclose(values, spectrum[:25], atol=1e-12)
    assert np.abs(vectors.T @ vectors - np.eye(25)).max() < 1e-10
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12


def test_whitened_vectors_are_uncorrelated(spark):
    draw = np.random.default_rng(8)
    vectors = (draw.standard_normal((700, 12)) * np.arange(1, 13)) @ draw.standard_normal((12, 12))
    odd = [(900, None), (901, [math.inf] * 12), (902, [None] * 12), (903, [])]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    rows = whiten(table, components=5).toPandas()
    assert len(rows) == 700 * 5 and set(rows.n) == {700} and rows.identity_error.max() < 1e-6
    white = rows.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.abs(white.T @ white / 700 - np.eye(5)).max() < 1e-6 and np.abs(white.mean(axis=0)).max() < 1e-9
    x = np.floor(64 * vectors).astype(int) + 1_000_000
    values = np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1]
    assert np.allclose(rows.groupby("component").explained.first(), values[:5] / values.sum(), rtol=1e-9)
    deviation = ((700 * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert rows.groupby("vec_id").deviation.agg(["min", "max"]).to_numpy().tolist() == [[d, d] for d in deviation]
    assert whiten(table.limit(0)).count() == 0 and whiten(table.where("vec_id = 3")).count() == 0


def expected_draw(docs, target, percent, min_words):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return [zlib.crc32(f.encode()) % 10000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]], len(words)

    def counts(texts):
        return np.bincount([b for t in texts for b in features(t)[0]], minlength=10000).tolist()

    source, wanted = counts([t for _, t in docs]), counts(target)
    s_all, t_all = sum(source) + 10000, sum(wanted) + 10000
    gain = [math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all))) for s, t in zip(source, wanted)]
    out, long_enough = {}, []
    for i, text in docs:
        found, words = features(text)
        weight = math.floor(sum(gain[b] for b in found) / len(found)) if found else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[i] = [len(found), weight, score, None]
        if words >= min_words:
            long_enough.append((-score, i))
    for rank, (_, i) in enumerate(sorted(long_enough)[:percent * len(long_enough) // 100], 1):
        out[i][3] = rank
    return out


def test_draw_equals_a_plain_one(spark, monkeypatch):
    monkeypatch.setattr(importance, "FEW", 3)  # so that the cutoff takes many rounds
    draw = random.Random(6)
    words = ["the", "The", "año", "x1", "日本", "sun-dried", "a_b", "Ærø", "END."] + [f"w{k}" for k in range(50)]
    docs = [(k, " ".join(draw.choices(words, k=draw.choice([0, 1, 19, 20, 21, 60])))) for k in range(800)] + [(900, None), (901, " \n-- "), (902, "w1 " * 30000)]
    target = [" ".join(draw.choices(words[:20], k=30)) for _ in range(40)] + [None]
    table = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, rank int").repartition(9)
    found = {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in draw_like(table, spark.createDataFrame([(t,) for t in target], "text string")).collect()}
    assert found == expected_draw(docs, target, 25, 20)


def test_draw_of_repeated_rows_and_empty_tables(spark):
    text = "one two three " * 10
    docs = spark.createDataFrame([(1, text)] * 6 + [(2, text), (None, text)] + [(3, "short")], "doc_id long, text string")
    found = draw_like(docs, docs.limit(0), percent=50).collect()
    assert len(found) == 9 and sorted(r["rank"] for r in found if r["rank"]) == [1, 2, 3]
    assert [r.score for r in found if r.doc_id is None] == [None]
    assert draw_like(docs.limit(0), docs).count() == 0
