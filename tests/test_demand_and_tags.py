"""What readers search for, and tags brought to one spelling, against plain versions. Requests and books are made up."""

import datetime as dt
import random
import unicodedata
from collections import Counter, defaultdict

from estante.plans import duplicates, replay, search
from estante.sources import schemas
from estante.sources.catalog import read_catalog
from tests.small_catalog import write_catalog

START = dt.datetime(2024, 1, 1, 12)


def book(key, title, tags, author=1):
    return (key, START, title, "t", 2000, tags, 1, author, 1, None, None, None, None, None, None, None, True)


def test_search_demand_equals_one_search_per_title(spark):
    draw = random.Random(4)
    words = ["guerra", "guerras", "historia", "Historias", "niño", "mundo", "la", "de"]
    books = [book(k, " ".join(draw.choices(words, k=3)), ["a"], draw.choice([1, 1, 1, 99])) for k in range(1, 80)]
    titles = ["la", "dragones", "guerra", "guerras"] + [" ".join(draw.choices(words, k=k)) for k in (2, 2, 3, 3)]
    asked = [(draw.choice(titles), f"c{draw.randrange(9)}") for _ in range(150)]
    requests = [(i, START, START, "GET", "/v1/books?title=" + title.replace(" ", "+"), client, None, "1.2.3.4:5", None, None, 500, 10)
                for i, (title, client) in enumerate(asked)]
    requests += [requests[0], (900, START, START, "GET", "/v1/books?title=mundo&page=0", "c1", None, "1.2.3.4:5", None, None, 422, 10)]
    cat = read_catalog(spark, write_catalog(spark, {"books": books, "requests": requests}))
    found = {r.query: (r.requests, r.clients, r.books) for r in replay.search_demand(cat).collect()}

    sent, clients = Counter(), defaultdict(set)
    lexemes = {title: tuple(search.query_lexemes(spark, title)) for title, _ in set(asked)}
    for title, client in asked:
        sent[lexemes[title]] += 1
        clients[lexemes[title]].add(client)
    stored = [set(r.lexemes) for r in search.title_lexemes(cat.books.where("auth_id = 1")).collect()]
    assert found == {" ".join(q): (n, len(clients[q]), sum(set(q) <= t for t in stored) if q else 0) for q, n in sent.items()}
    assert "" in found and sum(n for n, _, _ in found.values()) == len(asked)


def plain_key(tag):
    shown = "".join(c for c in tag if unicodedata.category(c) != "Cf")
    return "".join(c for c in unicodedata.normalize("NFKD", shown) if not unicodedata.combining(c)).lower().strip()


def test_tags_get_the_spelling_that_most_books_carry(spark):
    draw = random.Random(5)
    pool = ["historia", "Historia ", "HISTORIA", "histo​ria", "poesía", "poesía", "Poesia", " arte", "arte", "", " ", None]
    tags = [draw.choices(pool, k=draw.randint(0, 5)) for _ in range(60)] + [None]
    books = spark.createDataFrame([book(k, "t", t) for k, t in enumerate(tags)], schemas.TABLES["books"])
    replaced, new = duplicates.unify_tags(books)

    carried = Counter(t for row in tags for t in set(row or ()) if t is not None)
    kept = {}
    for tag in sorted(carried, key=lambda t: (-carried[t], t)):
        kept.setdefault(plain_key(tag), tag)
    assert set(map(tuple, replaced.collect())) == {(t, kept[plain_key(t)], n) for t, n in carried.items() if kept[plain_key(t)] != t}

    def rewritten(row):
        out = []
        for tag in row:
            tag = None if tag is None else kept[plain_key(tag)]
            if tag is None or tag not in out:
                out.append(tag)
        return out

    assert {r.id: r.tags for r in new.collect()} == {k: None if t is None else rewritten(t) for k, t in enumerate(tags)}
    assert duplicates.unify_tags(new)[0].isEmpty()
