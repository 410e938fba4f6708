"""Queries without reference SQL against plain-Python versions over the sf0.01 tables."""

import math
import os
import random
import re
import tempfile
import unicodedata

from pyspark.sql import functions as F

from estante.functions import text
from estante.functions.text import PRE_FOLD
from estante.plans import catalog, identity, replay, search, traffic
from estante.sources.catalog import read_catalog
from estante.streaming import jobs


def py_fold(s):
    if s is None:
        return None
    out = []
    for ch in s:
        d = unicodedata.normalize("NFKD", PRE_FOLD.get(ch, ch))
        out.append("".join(c for c in d if unicodedata.category(c)[0] != "M"))
    return "".join(out)


def py_slug(s):
    return None if s is None else re.sub(r"[^a-zA-Z0-9]+", "-", py_fold(s)).lower()


def test_fold_and_author_slugs(spark, sf001):
    books = spark.read.parquet(os.path.join(sf001, "books.parquet")).select("id", "title", "short_title").collect()
    got = {r.id: (r.title_folded, r.short_title_folded) for r in identity.fold_accents_query(spark, sf001).collect()}
    assert got == {b.id: (py_fold(b.title), py_fold(b.short_title)) for b in books}
    authors = spark.read.parquet(os.path.join(sf001, "authors.parquet")).collect()
    slugs = {r.id: r.slug for r in identity.derive_author_slugs_query(spark, sf001).collect()}
    assert slugs == {a.id: (None if a.name is None or a.last_name is None else py_slug(a.last_name + "-" + a.name))
                     for a in authors}


def test_fold_of_every_kind_of_character(spark):
    texts = ["각가힣 한국어 x", "e\ufe0f\u0301", "\u0915\u093f", "ﬁ½Ⅷ", None, "", *(chr(c) * 2 for c in range(0xAC00, 0xD7A4, 97))]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string").select("i", text.fold("t").alias("f")).collect()
    assert {r.i: r.f for r in rows} == {i: py_fold(t) for i, t in enumerate(texts)}


def test_asset_scan_and_reconcile(spark, sf001):
    root = "file:/srv/biblioteca/uploads/"
    allowed = {"covers": {".jpg", ".jpeg", ".png", ".gif", ".webp"}, "pdfs": {".pdf"}, "epubs": {".epub"},
               "torrents": {".torrent"}, "torrentadded": {".torrent"}}
    expected = {}
    for f in spark.read.parquet(os.path.join(sf001, "asset_files.parquet")).collect():
        if not f.path.startswith(root):
            continue
        segs = []
        for s in f.path[len(root):].split("/"):
            if s == ".":
                continue
            if s == ".." and segs and segs[-1] != "..":
                segs.pop()
            else:
                segs.append(s)
        if len(segs) != 2 or segs[1] == "" or segs[0] not in allowed:
            continue
        ext = segs[1][segs[1].rfind("."):].lower() if "." in segs[1] else ""
        if ext in allowed[segs[0]]:
            expected[f.path] = (segs[0], segs[1], f.length)
    got = {r.path: (r.kind, r.name, r.length) for r in identity.scan_assets_query(spark, sf001).collect()}
    assert got == expected


def test_approximate_daily_clients_within_five_percent(spark, sf001):
    approx = {r.day: (r.clients, r.requests) for r in traffic.approx_distinct_clients_daily_query(spark, sf001).collect()}
    reqs = traffic.clean_requests(read_catalog(spark, sf001)).select(
        "request_id", F.to_date("ts").alias("day"), traffic.web.client_ip().alias("client"))
    exact = {r.day: (r.c, r.n) for r in reqs.groupBy("day").agg(
        F.countDistinct("client").alias("c"), F.count(F.lit(1)).alias("n")).collect()}
    assert set(approx) == set(exact)
    for day, (c, n) in exact.items():
        assert abs(approx[day][0] - c) <= 0.05 * c and approx[day][1] == n


def test_replayed_totals_equal_the_search(spark, sf001):
    cat = read_catalog(spark, sf001)
    totals = {r.request_id: r.total_records for r in replay.replay_totals(cat).collect()}
    parsed = traffic.parse_list_requests(cat).where("valid").collect()
    for p in random.Random(11).sample(parsed, 6):
        page = search.search_books(cat, title=p.title, tags=tuple(p.tags), authslug=p.authslug, pubslug=p.pubslug,
                                   page=1, page_size=1).collect()
        assert totals[p.request_id] == (page[0].total_records if page else 0)


def test_stream_rate_limit_equals_batch_over_kept_rows(spark, sf001):
    from estante.operators import traffic as ops

    work = tempfile.mkdtemp(prefix="estante-limit-")
    streamed = jobs.rate_limit_stream(spark, sf001, work)
    kept = traffic.clean_requests(read_catalog(spark, sf001)).join(streamed.select("request_id"), "request_id",
                                                                   "left_semi")
    batch = ops.token_bucket(kept.select("request_id", "ts", traffic.web.client_ip().alias("client")), "client",
                             ["ts", "request_id"], "request_id").select("request_id", "client", "allowed")
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    # Rows left out are exactly those more than 10 minutes behind the greatest earlier-logged ts.
    rows = sorted((r.l, r.t, r.request_id) for r in traffic.clean_requests(read_catalog(spark, sf001)).select(
        F.unix_micros("logged_at").alias("l"), F.unix_micros("ts").alias("t"), "request_id").collect())
    late, best, i = set(), None, 0
    while i < len(rows):
        j = i
        while j < len(rows) and rows[j][0] == rows[i][0]:
            j += 1
        for _, t, rid in rows[i:j]:
            if best is not None and t < best - 600_000_000:
                late.add(rid)
        for _, t, _ in rows[i:j]:
            best = t if best is None else max(best, t)
        i = j
    all_ids = {r[2] for r in rows}
    assert all_ids - {r.request_id for r in streamed.select("request_id").collect()} == late


def test_listing_pages_tile_the_result(spark, sf001):
    cat = read_catalog(spark, sf001)
    seen = []
    total = None
    for page in range(1, 4):
        rows = catalog.list_books(cat, sort="title", page=page, page_size=100).collect()
        total = rows[0].total_records
        seen += sorted((r.position, r.id) for r in rows)
    numbered = {r.id: r.position for r in catalog.paginate_all(cat, sort="title", page_size=100).collect()}
    assert [numbered[i] for _, i in seen] == [p for p, _ in seen] == list(range(1, 301))
    assert math.ceil(total / 100) == max(r.last_page for r in catalog.paginate_all(cat, page_size=100).collect())


def test_export_omits_zero_values(spark, sf001):
    import json

    details = {r.id: r.asDict() for r in catalog.denormalize_books(read_catalog(spark, sf001)).collect()}
    for r in identity.export_catalog_json_job(spark, sf001).collect()[:500]:
        record, row = json.loads(r.json), details[r.id]
        assert "created_at" not in record and record["id"] == row["id"] and record["version"] == row["version"]
        for key in identity.EXPORT_KEYS:
            v = row[key]
            if key.startswith("author2_"):
                assert (key in record) == (v is not None)
            elif key not in ("id", "version"):
                assert (key in record) == (v not in (None, 0, False, "", []) and v != [])


def test_document_metadata_strips_only_control_characters(spark, sf001):
    got = identity.document_metadata_query(spark, sf001).collect()
    control = re.compile("[\x00-\x1f\x7f]")
    assert got and all(not control.search(r.title + r.author + r.publisher + r.comment) for r in got)
    assert all(r.comment.startswith(r.title + " by ") for r in got)


def test_stream_rate_limit_in_many_runs_equals_one_run(spark, sf001, tmp_path):
    log = spark.read.parquet(f"{sf001}/requests.parquet")
    log = log.where("logged_at BETWEEN '2024-01-09' AND '2024-01-11'")
    times = [r[0] for r in log.select("logged_at").orderBy("logged_at").collect()]
    root, work = str(tmp_path / "live"), str(tmp_path / "work")
    for part in range(4):  # cuts fall into bursts of the busy client
        first, last = times[len(times) * part // 4], times[min(len(times) - 1, len(times) * (part + 1) // 4)]
        log.where((F.col("logged_at") >= first) & (F.col("logged_at") < last)).coalesce(1).write.mode("append").parquet(f"{root}/requests.parquet")
        limited = jobs.rate_limit_stream(spark, root, work, rps=0.01)
    once = jobs.rate_limit_stream(spark, root, str(tmp_path / "once"), rps=0.01)
    assert sorted(map(tuple, limited.collect())) == sorted(map(tuple, once.collect()))
    assert 0 < limited.where("NOT allowed").count() < limited.count()
    state = spark.read.parquet(f"{work}/state")
    assert state.where("batch = 3 AND kind = 'bucket'").count() > 0 and state.where("batch = 3").count() < len(times) / 4
