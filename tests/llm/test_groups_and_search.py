"""Near duplicates and neighbours against brute force over all pairs."""

import random

import numpy as np

from estante.llm.near_duplicates import near_duplicates
from estante.llm.neighbours import nearest_neighbours


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def components(rows, size):
    sets, parent = {i: shingles(t, size) for i, t in rows}, {i: i for i, _ in rows}

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
                low, high = sorted((top(a), top(b)))
                parent[high] = low
    return {i: (len(sets[i]), top(i)) for i in sets}


def test_groups_equal_brute_force_even_in_a_large_group_of_uneven_copies(spark):
    draw = random.Random(5)
    word = lambda: draw.choice("the of and to in on at by for with from that this it as".split()) + str(draw.randint(0, 30))
    first = [word() for _ in range(120)]
    rows = [(0, None), (1, ""), (2, " \n"), (3, "a b"), (4, "A  b"), (5, "a b c")]
    for i in range(10, 260):  # copies with up to 12 words changed, so many pairs lie around the bound
        copy = list(first)
        for at in draw.sample(range(120), draw.randint(0, 12)):
            copy[at] = f"new{draw.randint(0, 20)}"
        rows.append((i, " ".join(copy)))
    rows += [(i, " ".join(word() for _ in range(draw.randint(1, 60)))) for i in range(300, 360)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, component_id int")
    for size in (4, 5):
        found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, size).collect()}
        assert found == components(rows, size)


def test_empty_tables_and_null_ids(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f")], "doc_id long, text string")
    assert near_duplicates(docs.limit(0)).count() == 0
    rows = near_duplicates(docs).collect()
    assert sorted(str(r.component_id) for r in rows) == ["1", "1", "None"] and all(r.kept for r in rows)


def test_neighbours_are_those_of_an_exact_search(spark):
    draw = np.random.default_rng(2)
    vectors = draw.standard_normal((1500, 24))
    vectors[100:180] = vectors[7]  # equal vectors tie
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(5000, None, ""), (5050, [0.0] * 24, ""), (5100, [float("nan")] * 24, ""), (5150, [None] * 24, ""), (5200, [1.0, 2.0], "")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score string")
    found = {}
    for r in nearest_neighbours(table, table.where("vec_id % 50 = 0")).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    hits = 0
    for q in range(0, 1500, 50):
        scores = units @ units[q]
        scores[q] = -2
        best = np.lexsort((np.arange(1500), -scores.round(12)))[:5].tolist()
        assert sorted(found[q]) == [1, 2, 3, 4, 5]
        assert all(abs(scores[i] - s) < 1e-9 for i, s in found[q].values())
        hits += len({i for i, _ in found[q].values()} & set(best))
    assert hits >= 0.9 * 150 and [found[100][k][0] for k in (1, 2, 3, 4, 5)] == [7, 101, 102, 103, 104]
    assert len(found) == 30
    assert nearest_neighbours(table.limit(0), table.limit(0)).count() == 0
