"""Jobs whose rules the shared tables seldom touch, on small made-up rows."""

import datetime as dt
import json
import os
import tempfile

from estante.plans import changes, identity, quality, traffic
from estante.sources import schemas
from estante.sources.catalog import read_catalog
from estante.streaming import jobs

from .small_catalog import write_catalog

AT = dt.datetime(2024, 2, 1, 9, 0, 0)
TOKEN = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"  # made up for the test


def change(seq, entity, action, target=None, **payload):
    return (seq, AT, entity, action, target, None, json.dumps(payload) if payload else None)


def request(rid, path, ts=AT, logged=None, client="10.0.0.1", status=200):
    return (rid, ts, logged or ts, "GET", path, client, None, "1.2.3.4:5", None, None, status, 10)


def test_a_missing_author_blocks_nothing(spark):
    root = write_catalog(spark, {"change_feed": [change(1, "author", "delete", 99), change(2, "author", "delete", 1), change(3, "author", "delete", 5)]})
    orphaned = read_catalog(spark, root)
    orphaned.books = orphaned.books.selectExpr("* EXCEPT (auth2_id)", "99L AS auth2_id").select(orphaned.books.columns)
    outcomes, _ = changes.delete_authors(orphaned)
    assert {r.seq: (r.outcome, r.blocking_books) for r in outcomes.collect()} == {1: ("not_found", 0), 2: ("referenced", 2), 3: ("applied", 0)}


def test_json_records_and_row_counts(spark):
    root = write_catalog(spark, {"users": [(1, AT.replace(microsecond=120000), "u", "U@x.org", b"secret", False, 3)]})
    rows = {(r.entity, r.record_key): json.loads(r.json) for r in identity.export_records_json_job(spark, root).collect()}
    assert rows["user", "1"] == {"id": 1, "created_at": "2024-02-01T09:00:00.12Z", "name": "u", "email": "U@x.org", "activated": False}
    assert rows["author", "5"]["books"] == 0 and rows["author", "3"] == {"id": 3, "name": "Ana", "last_name": "Muñoz", "slug": "munoz-ana", "books": 2}  # second author of one of them too
    assert rows["tag", "ensayo"] == {"name": "ensayo", "books": 3} and rows["publisher", "3"]["books"] == 0
    assert {r.table_name: r.rows for r in quality.load_catalog(spark, root).collect()}["books"] == 5


def test_demand_counts_views_downloads_and_clients(spark):
    stem = "Homero-Iliada"
    log = [request(1, "/v1/books/homero--iliada"), request(1, "/v1/books/homero--iliada"), request(2, "/v1/books/homero%2D-iliada?x=1", client="b"),
           request(3, f"/v1/pdfs?file=../x/{stem}.pdf", client="b"), request(4, f"/v1/torrs?file={stem}.pdf.torrent", client="c"),
           request(5, f"/v1/pdfs?file={stem}.epub"), request(6, "/v1/books/homero--iliada", status=404), request(7, "/v1/books/homero--iliada/x")]
    found = {r.book_id: tuple(r)[1:] for r in traffic.book_demand_query(spark, write_catalog(spark, {"requests": log})).collect()}
    assert found == {1: (0, 0, 0), 2: (0, 0, 0), 3: (2, 2, 3), 4: (0, 0, 0), 5: (0, 0, 0)}


def test_streams_keep_requests_whatever_the_order_of_files_and_runs(spark):
    """Later requests arrive first, one is sent again days later, and each file arrives after a finished run."""
    second = lambda n: AT + dt.timedelta(seconds=n)
    files = [[request(i, "/v1/tags", second(200_000 + i / 20)) for i in range(1, 30)],
             [request(i, "/v1/tags", second(i / 20)) for i in range(40, 80)] + [request(1, "/v1/tags", second(200_000.05))],
             [request(90, "/v1/tags", second(200_000), logged=second(200_900))]]
    root, work = write_catalog(spark), [tempfile.mkdtemp(prefix="estante-test-") for _ in range(3)]
    live = os.path.join(root, "requests.parquet")
    for rows in files:
        spark.createDataFrame(rows, schemas.REQUESTS).coalesce(1).write.mode("append").parquet(live)
        limited = jobs.rate_limit_stream(spark, root, work[0])
        decided = jobs.authorize_stream(spark, root, work[1])
        clean = jobs.dedupe_requests_stream(spark, root, work[2])
    assert sorted(map(tuple, limited.collect())) == sorted(map(tuple, traffic.rate_limit_requests_query(spark, root).collect()))
    assert sorted(map(tuple, decided.collect())) == sorted(map(tuple, traffic.authorize_requests_query(spark, root).collect()))
    assert clean.count() == 70
