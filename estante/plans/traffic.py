"""Request-log jobs: the clean log, client addresses, counters, top clients,
rate limiting and admission decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estante.functions import web
from estante.operators import access, traffic
from estante.operators.together import most_together
from estante.sources.assets import resolve_segments
from estante.sources.catalog import read_catalog
from estante.sources.storage import materialize, new_output_dir

RATE_PER_SECOND = 8
BURST = 16
IDLE_US = 180_000_000  # limiter state is forgotten after three idle minutes


def utc_day(ts: str = "ts") -> F.Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int"))


def clean_requests(cat) -> DataFrame:
    return traffic.dedupe(cat.requests)


def dedupe_requests_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the clean request log, one row per request, partitioned by UTC day of ``ts``."""
    out = out or new_output_dir(spark, "requests_clean")
    clean = clean_requests(read_catalog(spark, root)).withColumn("day", utc_day())
    written = materialize(clean.hint("rebalance", "day"), out, partition_by=["day"])
    return written.drop("day")


def resolve_client_ips_query(spark: SparkSession, root: str) -> DataFrame:
    return clean_requests(read_catalog(spark, root)).select("request_id", web.client_ip().alias("client"))


def request_metrics_query(spark: SparkSession, root: str) -> DataFrame:
    return traffic.request_counters(clean_requests(read_catalog(spark, root)))


def route_metrics_query(spark: SparkSession, root: str) -> DataFrame:
    reqs = clean_requests(read_catalog(spark, root))
    return reqs.groupBy(web.route().alias("route"), "status").agg(
        F.count(F.lit(1)).alias("requests"), F.coalesce(F.sum("duration_us"), F.lit(0)).cast("long").alias("duration_us"))


def top_clients(cat, k: int = 10) -> DataFrame:
    """The k clients with most requests; ties by client in code point order."""
    reqs = clean_requests(cat)
    per_client = reqs.groupBy(web.client_ip().alias("client")).agg(F.count(F.lit(1)).alias("requests"))
    total = reqs.select(F.count(F.lit(1))).scalar()
    top = per_client.orderBy(F.col("requests").desc(), F.col("client").asc()).limit(k)
    # At most k rows reach this window.
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("requests").desc(), F.col("client").asc())).cast("int"))
    return ranked.select("rank", "client", "requests", (F.col("requests") / total).alias("share"))


def top_clients_query(spark: SparkSession, root: str) -> DataFrame:
    return top_clients(read_catalog(spark, root))


def approx_distinct_clients_daily_query(spark: SparkSession, root: str) -> DataFrame:
    """Distinct clients per UTC day by HyperLogLog++ (1% standard error), without exact distinct counting."""
    reqs = clean_requests(read_catalog(spark, root)).select("ts", web.client_ip().alias("client"))
    return reqs.groupBy(utc_day().alias("day")).agg(
        F.approx_count_distinct("client", rsd=0.01).cast("double").alias("clients"),
        F.count(F.lit(1)).alias("requests"))


def rate_limit(cat, rps: float = RATE_PER_SECOND, burst: int = BURST, idle_us: int | None = None) -> DataFrame:
    reqs = clean_requests(cat).select("request_id", "ts", web.client_ip().alias("client"))
    return traffic.token_bucket(reqs, "client", ["ts", "request_id"], "request_id", rps, burst, idle_us)


def rate_limit_requests_query(spark: SparkSession, root: str) -> DataFrame:
    return rate_limit(read_catalog(spark, root)).select("request_id", "client", "allowed")


def rate_limit_with_eviction_query(spark: SparkSession, root: str) -> DataFrame:
    return rate_limit(read_catalog(spark, root), idle_us=IDLE_US).select("request_id", "client", "allowed", "fresh")


def authorize_requests(cat) -> DataFrame:
    return access.authorize(clean_requests(cat), cat.tokens, cat.users, cat.users_permissions, cat.permissions)


def authorize_requests_query(spark: SparkSession, root: str) -> DataFrame:
    return authorize_requests(read_catalog(spark, root))


def resolve_bearer_tokens_query(spark: SparkSession, root: str) -> DataFrame:
    cat = read_catalog(spark, root)
    reqs = traffic.dedupe(cat.requests.where(web.bearer_pair("authorization")))
    r = access.resolve_bearer(reqs, cat.tokens, cat.users)
    return r.select("request_id", F.col("_user").alias("user_id"), F.coalesce("_expired", F.lit(False)).alias("expired"))


def admission_decisions_query(spark: SparkSession, root: str) -> DataFrame:
    """The rate limiter first (429 when denied), then authentication and authorization."""
    cat = read_catalog(spark, root)
    limited = rate_limit(cat).select("request_id", "client", "allowed")
    decided = authorize_requests(cat)
    j = limited.join(decided, "request_id")
    return j.select(
        "request_id", "client",
        F.when(F.col("allowed"), F.col("user_id")).alias("user_id"),
        F.when(F.col("allowed"), F.col("decision")).otherwise(F.lit("rate_limited")).alias("outcome"),
        F.when(F.col("allowed"), F.col("http_status")).otherwise(F.lit(429)).cast("int").alias("http_status"),
    )


def book_uses(cat) -> DataFrame:
    """id of a book, client and UTC day, with the client's page views and file downloads of it that day; several rows may add up.

    Requests are summed by what they name and by client before they meet the books, so a hot page is a few rows.
    """
    got = traffic.dedupe(cat.requests.where((F.col("method") == "GET") & (F.col("status") == 200)))
    segment = F.regexp_extract(web.path_only("path"), r"^/v1/books/([^/]+)\z", 1)
    slug = F.try_url_decode(F.replace(segment, F.lit("+"), F.lit("%2B")))
    file = F.try_element_at(resolve_segments(web.query_arg(web.query_pairs(web.query_string("path")), "file")), F.lit(-1))
    stem = F.lit(None).cast("string")
    for route, ending in (("/v1/pdfs", ".pdf"), ("/v1/epubs", ".epub"), ("/v1/torrs", ".pdf.torrent")):
        stem = F.when((web.path_only("path") == route) & file.endswith(ending),
                      F.substr(file, F.lit(1), F.length(file) - len(ending))).otherwise(stem)
    named = (got.select(web.client_ip().alias("client"), utc_day().alias("day"), F.when(segment != "", slug).alias("slug"), stem.alias("filename"))
             .groupBy("client", "day", "slug", "filename").agg(F.count(F.lit(1)).alias("n")))
    views = cat.books.select("id", "slug").join(named.where("slug IS NOT NULL").drop("filename"), "slug").select(
        "id", "client", "day", F.col("n").alias("views"), F.lit(0).cast("long").alias("downloads"))
    downloads = cat.books.select("id", "filename").join(named.where("filename IS NOT NULL").drop("slug"), "filename").select(
        "id", "client", "day", F.lit(0).cast("long").alias("views"), F.col("n").alias("downloads"))
    return views.unionByName(downloads)


def book_demand(cat) -> DataFrame:
    """(book_id, views, downloads, clients) of every book: page views, file downloads, and distinct clients of both."""
    used = (book_uses(cat).groupBy("id", "client").agg(F.sum("views").alias("views"), F.sum("downloads").alias("downloads"))
            .groupBy("id").agg(F.sum("views").alias("views"), F.sum("downloads").alias("downloads"), F.count("client").alias("clients")))
    return cat.books.select("id").join(used, "id", "left").select(
        F.col("id").alias("book_id"), *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("views", "downloads", "clients")))


def book_demand_query(spark: SparkSession, root: str) -> DataFrame:
    return book_demand(read_catalog(spark, root))


def related_books(cat, best: int = 10) -> DataFrame:
    """(book_id, rank, related_id, together): for each book, those that the same clients used on the same days, most often first."""
    used = book_uses(cat).where("client IS NOT NULL AND day IS NOT NULL")
    baskets = used.groupBy("client", "day").agg(F.collect_set("id").alias("members"))
    return most_together(baskets.select("members"), best).select(F.col("id").alias("book_id"), "rank", F.col("other").alias("related_id"), "together")


def related_books_query(spark: SparkSession, root: str) -> DataFrame:
    return related_books(read_catalog(spark, root))


def clients_by_period_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """(first_day, last_day, clients): distinct clients of every period of days, estimated from one small sketch a day.

    The sketches are written as a table; a period merges those of its days, so the log is read once. Their standard error is 0.8 %.
    """
    out = out or new_output_dir(spark, "clients_by_period")
    daily = read_catalog(spark, root).requests.groupBy(utc_day().alias("day")).agg(F.hll_sketch_agg(web.client_ip(), 14).alias("clients"))
    daily = materialize(daily, f"{out}/daily_clients")
    days = daily.agg(F.sort_array(F.collect_list("day"))).scalar()  # one date a day of the log
    periods = daily.withColumn("first_day", F.explode(days)).where("first_day <= day")
    so_far = Window.partitionBy("first_day").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = F.hll_sketch_estimate(F.hll_union_agg("clients").over(so_far)).cast("double")
    return periods.select("first_day", F.col("day").alias("last_day"), merged.alias("clients"))


LIST_SORTS = ("id", "title", "year", "tags", "created_at")
MAX_PAGE = 10_000_000
MAX_PAGE_SIZE = 100


def _int_arg(raw: F.Column, default: int) -> tuple[F.Column, F.Column]:
    """(value, not_integer flag): an optional sign and decimal digits fitting 64 bits, else the default."""
    ok = raw.rlike(r"^[+-]?[0-9]+\z") & raw.try_cast("bigint").isNotNull()
    value = F.when(raw.isNull(), F.lit(default).cast("long")).when(ok, raw.try_cast("bigint")).otherwise(
        F.lit(default).cast("long"))
    return value, raw.isNotNull() & ~ok


def parse_list_requests(cat) -> DataFrame:
    """Typed search arguments of every logged book listing, with the service's argument errors."""
    reqs = traffic.dedupe(cat.requests.where((F.col("method") == "GET") & (web.path_only("path") == "/v1/books")))
    pairs = web.query_pairs(web.query_string("path"))
    r = reqs.select("request_id", pairs.alias("_q"))
    def arg(key: str) -> F.Column:
        return web.query_arg(F.col("_q"), key)

    page, page_bad = _int_arg(arg("page"), 1)
    size, size_bad = _int_arg(arg("page_size"), 20)
    sort = F.coalesce(arg("sort"), F.lit("-created_at"))
    allowed_sorts = list(LIST_SORTS) + [f"-{s}" for s in LIST_SORTS] + ["random"]
    errors = F.map_filter(F.create_map(
        F.lit("page"), F.when(page_bad, "not_integer").when((page < 1) | (page > MAX_PAGE), "out_of_range"),
        F.lit("page_size"), F.when(size_bad, "not_integer").when((size < 1) | (size > MAX_PAGE_SIZE), "out_of_range"),
        F.lit("sort"), F.when(~sort.isin(*allowed_sorts), "not_allowed"),
    ), lambda k, v: v.isNotNull())
    tags = arg("tags")
    out = r.select(
        "request_id",
        F.coalesce(arg("title"), F.lit("")).alias("title"),
        F.coalesce(arg("authslug"), F.lit("")).alias("authslug"),
        F.coalesce(arg("pubslug"), F.lit("")).alias("pubslug"),
        F.when(tags.isNull(), F.array().cast("array<string>")).otherwise(F.split(tags, ",", -1)).alias("tags"),
        sort.alias("sort"), page.alias("page"), size.alias("page_size"), errors.alias("errors"),
    )
    return out.withColumn("valid", F.size("errors") == 0)


def parse_list_requests_query(spark: SparkSession, root: str) -> DataFrame:
    return parse_list_requests(read_catalog(spark, root))


# Reference SQL (DuckDB) for the request counters.

REQUEST_METRICS_SQL = """
WITH r AS (SELECT request_id, any_value(status) AS status, any_value(duration_us) AS duration_us
           FROM requests GROUP BY request_id)
SELECT 'requests_received' AS metric, CAST(NULL AS INTEGER) AS status, CAST(count(*) AS BIGINT) AS value FROM r
UNION ALL SELECT 'responses_sent', NULL, CAST(count(status) AS BIGINT) FROM r
UNION ALL SELECT 'processing_time_us', NULL, CAST(coalesce(sum(duration_us), 0) AS BIGINT) FROM r
UNION ALL SELECT 'responses_by_status', status, CAST(count(*) AS BIGINT) FROM r WHERE status IS NOT NULL
          GROUP BY status
"""

RESOLVE_CLIENT_IPS_SQL = """
WITH r AS (SELECT request_id, any_value(real_ip) AS real_ip, any_value(forwarded_for) AS forwarded_for,
                  any_value(remote_addr) AS remote_addr FROM requests GROUP BY request_id)
SELECT request_id,
       CASE WHEN real_ip IS NOT NULL AND real_ip <> '' THEN real_ip
            WHEN forwarded_for IS NOT NULL AND forwarded_for <> ''
              THEN regexp_replace(split_part(forwarded_for, ',', 1), '^\\s+|\\s+$', '', 'g')
            WHEN regexp_full_match(remote_addr, '\\[[^\\[\\]]*\\]:[^:\\[\\]]*')
              THEN regexp_extract(remote_addr, '^\\[([^\\[\\]]*)\\]', 1)
            WHEN regexp_full_match(remote_addr, '[^:\\[\\]]*:[^:\\[\\]]*')
              THEN regexp_extract(remote_addr, '^([^:\\[\\]]*):', 1)
            ELSE remote_addr END AS client
FROM r
"""

TOP_CLIENTS_SQL = f"""
WITH c AS ({RESOLVE_CLIENT_IPS_SQL}),
n AS (SELECT client, count(*) AS requests FROM c GROUP BY client)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, client) AS INTEGER) AS rank, client,
       CAST(requests AS BIGINT) AS requests, requests / (SELECT count(*) FROM c) AS share
FROM n ORDER BY requests DESC, client LIMIT 10
"""

DEDUPE_REQUESTS_SQL = """
SELECT DISTINCT * FROM requests
"""
