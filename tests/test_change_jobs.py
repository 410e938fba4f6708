"""Insert, rename, account and token jobs on made-up change feeds over the small catalogue."""

import datetime as dt
import hashlib
import json


from estante.plans import changes
from estante.sources.catalog import read_catalog
from tests.small_catalog import write_catalog

BASE = dt.datetime(2024, 2, 1)


def feed(rows):
    return [(seq, BASE + dt.timedelta(minutes=seq), e, a, t, v, None if p is None else json.dumps(p))
            for seq, e, a, t, v, p in rows]


def cat_with(spark, rows, **extra):
    return read_catalog(spark, write_catalog(spark, {"change_feed": feed(rows), **extra}))


def outcomes(df, *cols):
    return {r.seq: tuple(r[c] for c in cols) for r in df.collect()}


def test_insert_books(spark):
    book = {"title": "Cien años", "short_title": "La guerra", "tags": ["novela"], "year": 1967,
            "author_id": 1, "publisher_id": 1}
    rows = [
        (1, "book", "insert", None, None, dict(book, short_title="Nueva")),
        (2, "book", "insert", None, None, dict(book, short_title="Nueva")),
        (3, "book", "insert", None, None, dict(book, author_id=99)),
        (4, "book", "insert", None, None, dict(book, year=2031)),
        (5, "book", "insert", None, None, dict(book, tags=["a", "a"])),
        (6, "book", "insert", None, None, dict(book, short_title="La guerra!")),
        (8, "book", "insert", None, None, dict(book, short_title="La-guerra")),
        (7, "book", "insert", None, None, dict(book, author2_id=42)),
    ]
    got = outcomes(changes.insert_books(cat_with(spark, rows))[0], "outcome", "id", "slug", "filename")
    assert got[1] == ("applied", 6, "garcia-marquez-gabriel-nueva", "Garcia_Marquez_Gabriel-Nueva")
    assert got[2][0] == "duplicate"
    assert got[3][0] == "missing_parent" and got[7][0] == "missing_parent"
    assert got[4][0] == "invalid" and got[5][0] == "invalid"
    # The stem of "La guerra!" is book 1's stored file name.
    assert got[6][0] == "duplicate"
    # "La-guerra" has a new stem but the base slug of books 1 and 2, whose slugs are taken.
    assert got[8] == ("applied", 7, "garcia-marquez-gabriel-la-guerra-2", "Garcia_Marquez_Gabriel-Laguerra")


def test_insert_and_rename_publishers(spark):
    rows = [
        (1, "publisher", "insert", None, None, {"name": "Ediciones Nandú"}),
        (2, "publisher", "insert", None, None, {"name": "Ediciones Ñandú"}),
        (3, "publisher", "insert", None, None, {"name": ""}),
        (4, "publisher", "insert", None, None, {"name": "Ediciones Nandú"}),
    ]
    got = outcomes(changes.insert_publishers(cat_with(spark, rows))[0], "outcome", "id", "slug")
    assert got == {1: ("applied", 4, "ediciones-nandu-2"), 2: ("duplicate", None, None),
                   3: ("invalid", None, None), 4: ("duplicate", None, None)}
    rows = [
        (1, "publisher", "rename", 3, None, {"name": "Fondo y Cía"}),
        (2, "publisher", "rename", 3, None, {"name": "Fondo y Cia"}),
        (3, "publisher", "rename", 2, None, {"name": "Ediciones Ñandú"}),
        (4, "publisher", "rename", 9, None, {"name": "X"}),
    ]
    got = outcomes(changes.rename_publishers(cat_with(spark, rows))[0], "outcome", "slug")
    assert got == {1: ("applied", "fondo-y-cia"), 2: ("applied", "fondo-y-cia"),
                   3: ("duplicate", "ediciones-nandu-1"), 4: ("not_found", None)}


def test_insert_and_rename_authors(spark):
    rows = [
        (1, "author", "insert", None, None, {"name": "Gabriel", "last_name": "García Márquez"}),
        (2, "author", "insert", None, None, {"last_name": "Anónimo"}),
        (3, "author", "insert", None, None, {"name": "", "last_name": "Anonimo"}),
        (4, "author", "insert", None, None, {"name": "x", "last_name": ""}),
    ]
    got = outcomes(changes.insert_authors(cat_with(spark, rows))[0], "outcome", "id", "slug")
    assert got == {1: ("duplicate", None, None), 2: ("applied", 6, "anonimo-"), 3: ("duplicate", None, None),
                   4: ("invalid", None, None)}
    rows = [
        (1, "author", "rename", 5, None, {"name": "Inés", "last_name": "Zapata Ruiz"}),
        (2, "author", "rename", 2, None, {"name": "Ana", "last_name": "Muñoz"}),
        (3, "author", "rename", 77, None, {"name": "a", "last_name": "b"}),
    ]
    got = outcomes(changes.rename_authors(cat_with(spark, rows))[0], "outcome", "slug")
    assert got == {1: ("applied", "zapata-ruiz-ines"), 2: ("duplicate", "homero-"), 3: ("not_found", None)}


# A made-up account, addresses and password hash for the test.
USER = (1, BASE, "Ana", "Ana@Example.org", b"hash", True, 1)
# Made-up 26-character token plaintexts for the test.
T1, T2 = "Q" * 26, "R" * 26


def _h(t):
    return hashlib.sha256(t.encode()).digest()
