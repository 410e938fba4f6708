"""Changes that depend on earlier changes of the same feed, against plain sequential models."""

import datetime as dt
import json
import random

from pyspark.sql import functions as F
from estante.plans import changes, duplicates
from estante.sources.catalog import read_catalog
from tests.small_catalog import AUTHORS, BOOKS, PUBLISHERS, write_catalog

BASE = dt.datetime(2024, 2, 1)


def cat_with(spark, rows, **extra):
    feed = [(seq, BASE, entity, action, target, None, json.dumps(payload)) for seq, entity, action, target, payload in rows]
    return read_catalog(spark, write_catalog(spark, {"change_feed": feed, **extra}))


def test_names_given_up_earlier_are_free(spark):
    cat = cat_with(spark, [
        (1, "author", "rename", 3, {"name": "Ana", "last_name": "Ruiz"}),
        (2, "author", "rename", 5, {"name": "Ana", "last_name": "Muñoz"}),
        (3, "author", "rename", 3, {"name": "Ana", "last_name": "Muñoz"}),
        (4, "author", "rename", 3, {"name": "x", "last_name": ""}),
        (5, "publisher", "rename", 1, {"name": "Faro"}),
        (6, "publisher", "rename", 3, {"name": "Ediciones Ñandú"}),
    ])
    outcomes, tables = changes.rename_authors(cat)
    assert {r.seq: (r.outcome, r.slug) for r in outcomes.collect()} == {
        1: ("applied", "ruiz-ana"), 2: ("applied", "munoz-ana"), 3: ("duplicate", "ruiz-ana"), 4: ("invalid", "ruiz-ana")}
    assert {r.id: r.slug for r in tables["authors"].where("id IN (3, 5)").collect()} == {3: "ruiz-ana", 5: "munoz-ana"}
    outcomes, tables = changes.rename_publishers(cat)
    assert {r.seq: (r.outcome, r.slug) for r in outcomes.collect()} == {5: ("applied", "faro"), 6: ("applied", "ediciones-nandu")}


def test_a_patched_book_gets_its_slug_back(spark):
    cat = cat_with(spark, [(k, "book", "patch", 5, {"short_title": t}) for k, t in enumerate(["Faro", "Mundo", "Faro"], 1)])
    got = {r.seq: (r.outcome, r.version, r.slug) for r in changes.patch_books(cat)[0].collect()}
    assert got == {1: ("applied", 2, "munoz-ana-faro"), 2: ("applied", 3, "munoz-ana-mundo"), 3: ("applied", 4, "munoz-ana-faro")}


def test_merge_duplicates(spark):
    authors = [*AUTHORS, (6, BASE, "Gabriel", "Garcia Marquez", 1, None), (7, BASE, None, "Homero", 1, None)]
    publishers = [*PUBLISHERS, (4, BASE, "Fondo & Cía.", 1, "fondo-cia--1")]
    books = [*BOOKS, (6, BASE, "t", "t", 2000, ["a"], 1, 6, 4, "s", "f", None, None, None, None, 6, True),
             (7, BASE, "t", "t", 2000, ["a"], 1, 99, 4, "s", "f", None, None, None, None, None, True)]
    merged, tables = duplicates.merge_duplicates(cat_with(spark, [], authors=authors, publishers=publishers, books=books))
    assert sorted(map(tuple, merged.collect())) == [("author", 6, 1, 1), ("publisher", 4, 3, 2)]
    assert {(r.id, r.auth_id, r.auth2_id, r.pub_id) for r in tables["books"].where("id > 5").collect()} == {(6, 1, 1, 3), (7, 99, None, 3)}
    assert tables["books"].count() == 7
    assert {r.id for r in tables["authors"].collect()} == {1, 2, 3, 4, 5, 7}
    assert {r.id for r in tables["publishers"].collect()} == {1, 2, 3}


def test_inserted_books_get_slugs_that_no_book_has(spark, sf001, tmp_path):
    changes.insert_books_job(spark, sf001, out=str(tmp_path / "out"))
    books = spark.read.parquet(str(tmp_path / "out" / "books"))
    stored = spark.read.parquet(f"{sf001}/books.parquet").agg(F.max("id")).first()[0]
    new = books.where((F.col("id") > stored) & F.col("slug").isNotNull()).select("slug")
    assert new.count() > 0
    assert books.join(new.distinct(), "slug", "left_semi").groupBy("slug").count().where("count > 1").count() == 0
