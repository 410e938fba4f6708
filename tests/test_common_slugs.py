"""Slugs of one very common base, cut into short stretches, against a plain count of free suffixes."""

import random
from itertools import count

from pyspark.sql import functions as F

from estante.operators import running


def free(base, taken):
    return (slug for k in count() if (slug := f"{base}-{k}" if k else base) not in taken)


def test_running_values_equal_a_window(spark, monkeypatch):
    monkeypatch.setattr(running, "STRETCH", 10)
    draw = random.Random(1)
    rows = [(draw.choice("xy"), draw.randrange(-50, 50), draw.randrange(-9, 9)) for _ in range(400)]
    table = spark.createDataFrame(rows, "g string, at long, v long")
    for fold, plain in ((F.sum, sum), (F.max, max)):
        found = running.running(table, "g", "at", "v", fold).collect()
        assert sorted(map(tuple, found)) == sorted((g, at, plain(v for h, t, v in rows if h == g and t <= at)) for g, at, _ in rows)
