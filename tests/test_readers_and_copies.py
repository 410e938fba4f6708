"""Related books, clients by period and duplicate books against plain versions. All requests and books are made up."""

import datetime as dt
import random
from collections import Counter, defaultdict
from estante.plans import duplicates, traffic
from estante.sources.catalog import read_catalog
from tests.small_catalog import write_catalog

START = dt.datetime(2024, 1, 1, 12)


def book(key, author, short, isbn=None, slug=None):
    return (key, START, "T", short, 2000, ["a"], 1, author, 1, slug, None, isbn, None, None, None, None, True)


def request(key, path, ts, client):
    return (key, ts, ts, "GET", path, client, None, "1.2.3.4:5", None, None, 200, 10)


def test_related_books_equal_brute_force_with_a_crawler(spark):
    draw = random.Random(2)
    uses = [("crawler", 0, b) for b in range(1, 451)]  # one client reads nearly everything in a day
    uses += [(f"c{draw.randrange(40)}", draw.randrange(3), draw.choice([1, 2, draw.randint(1, 500)])) for _ in range(1500)]
    root = write_catalog(spark, {
        "books": [book(k, 1, "t", slug=f"b{k}") for k in range(1, 501)],
        "requests": [request(i, f"/v1/books/b{b}", START + dt.timedelta(days=day), client) for i, (client, day, b) in enumerate(uses)]})
    baskets, together = defaultdict(set), defaultdict(Counter)
    for client, day, b in uses:
        baskets[client, day].add(b)
    for books in baskets.values():
        for b in books:
            together[b].update(books - {b})
    expected = {(b, rank, other, n) for b, others in together.items() for rank, (other, n) in enumerate(sorted(others.items(), key=lambda o: (-o[1], o[0]))[:10], 1)}
    assert set(map(tuple, traffic.related_books_query(spark, root).collect())) == expected


def test_clients_of_any_period(spark):
    draw = random.Random(3)
    seen = [(f"c{draw.randrange(3000) + 300 * day}", day) for day in (0, 1, 2, 5) for _ in range(3000)]
    root = write_catalog(spark, {"requests": [request(i, "/v1/tags", START + dt.timedelta(days=day), client) for i, (client, day) in enumerate(seen)]})
    found = {(r.first_day.day - 1, r.last_day.day - 1): r.clients for r in traffic.clients_by_period_job(spark, root).collect()}
    assert set(found) == {(a, b) for a in (0, 1, 2, 5) for b in (0, 1, 2, 5) if a <= b}
    for (first, last), clients in found.items():
        exact = len({client for client, day in seen if first <= day <= last})
        assert abs(clients - exact) <= 0.05 * exact


def test_duplicate_books(spark):
    books = [book(1, 1, "La  Guerra"), book(2, 1, " la guerra "), book(3, 2, "la guerra"), book(4, 9, "x", "0-306-40615-2"), book(5, 2, "LA GUERRA", "978 0 306 40615 7"),
             book(6, 3, "", "0-306-40615-3"), book(7, 3, " ", "abc"), book(8, 3, "y", "080442957X"), book(9, 4, "z", "0-8044-2957-x"), book(10, 5, "alone", "979-0-306-40615-7")]
    found = duplicates.duplicate_books(read_catalog(spark, write_catalog(spark, {"books": books})).books)
    assert sorted(map(tuple, found.collect())) == [(1, 1, 2), (2, 1, 2), (3, 3, 3), (4, 3, 3), (5, 3, 3), (8, 8, 2), (9, 8, 2)]
