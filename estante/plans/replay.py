"""Replay of the logged book listings against the catalogue.

Each valid logged listing is a filter combination: tags, author slug,
publisher slug and a title query. Its total is the number of listed books
meeting every condition. Instead of running one query per request, every
combination and every book are reduced to sets of *conditions*
(``tag:x``, ``auth:slug``, ``pub:slug``, ``lex:stem``). Each combination is
joined only to the books holding its rarest condition, and those candidates
are checked for the remaining conditions, so the work is bounded by the
candidates of the most selective condition, never by all (request, book)
pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estante.functions import web
from estante.operators.paging import number_rows
from estante.plans.catalog import filtered_books
from estante.plans.search import lexemes_column, spanish_stem, title_lexemes
from estante.plans.traffic import clean_requests, parse_list_requests
from estante.sources.catalog import read_catalog
from estante.sources.storage import checkpointed, ship_package


def _stems(words: DataFrame) -> DataFrame:
    """(word, lexeme) for the distinct words of ``words``."""
    return words.select("word").distinct().withColumn("lexeme", spanish_stem("word"))


def book_conditions(cat) -> DataFrame:
    """(book_id, cond): every condition a listed book satisfies."""
    books = filtered_books(cat).select("id", "title", "tags", "auth_id", "auth2_id", "pub_id")
    a = cat.authors.select(F.col("id").alias("_aid"), F.col("slug").alias("_aslug"))
    p = cat.publishers.select(F.col("id").alias("_pid"), F.col("slug").alias("_pslug"))
    tags = books.select(F.col("id").alias("book_id"), F.explode(
        F.transform(F.array_distinct("tags"), lambda t: F.concat(F.lit("tag:"), t))).alias("cond"))
    roles = books.select(F.col("id").alias("book_id"),
                         F.explode(F.array_distinct(F.array_compact(F.array("auth_id", "auth2_id")))).alias("_aid"))
    auth = roles.join(a, "_aid").select("book_id", F.concat(F.lit("auth:"), F.col("_aslug")).alias("cond"))
    pub = books.join(p, books["pub_id"] == p["_pid"]).select(
        F.col("id").alias("book_id"), F.concat(F.lit("pub:"), F.col("_pslug")).alias("cond"))
    words = books.select(F.col("id").alias("book_id"), F.explode(lexemes_column(F.col("title"))).alias("word"))
    lex = words.join(_stems(words), "word").select("book_id", F.concat(F.lit("lex:"), F.col("lexeme")).alias("cond"))
    return tags.unionByName(auth).unionByName(pub).unionByName(lex).where(F.col("cond").isNotNull()).distinct()


def combo_conditions(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(combos with combo id and a no-match flag, (combo, cond) rows) of the distinct filter combinations."""
    combos = requests.select("title", "authslug", "pubslug",
                             F.array_sort(F.array_distinct("tags")).alias("tags")).distinct()
    # Exact consecutive ids for the distinct combinations (no hash collisions).
    combos = number_rows(combos, [F.col("title"), F.col("authslug"), F.col("pubslug"), F.col("tags")], "combo")
    tags = combos.select("combo", F.explode(F.transform("tags", lambda t: F.concat(F.lit("tag:"), t))).alias("cond"))
    auth = combos.where(F.col("authslug") != "").select("combo", F.concat(F.lit("auth:"), "authslug").alias("cond"))
    pub = combos.where(F.col("pubslug") != "").select("combo", F.concat(F.lit("pub:"), "pubslug").alias("cond"))
    words = combos.where(F.col("title") != "").select("combo", F.explode(lexemes_column(F.col("title"))).alias("word"))
    lex = words.join(_stems(words), "word").select("combo", F.concat(F.lit("lex:"), F.col("lexeme")).alias("cond"))
    conds = tags.unionByName(auth).unionByName(pub).unionByName(lex).distinct()
    # A title query without lexemes matches nothing.
    has_lex = lex.select("combo").distinct().withColumn("_has_lex", F.lit(True))
    combos = combos.join(has_lex, "combo", "left").withColumn(
        "_no_match", (F.col("title") != "") & F.col("_has_lex").isNull()).drop("_has_lex")
    return combos, conds


def replay_totals(cat) -> DataFrame:
    """(request_id, page, page_size, total_records, last_page, page_has_rows) per valid logged listing."""
    ship_package(cat.spark)
    # Filtered after the checkpoint: a filter moves below the columns it reads, and would parse each query string again for each of them.
    reqs = checkpointed(parse_list_requests(cat)).where("valid")
    combos, conds = combo_conditions(reqs)
    combos, conds = checkpointed(combos), checkpointed(conds)
    held = checkpointed(book_conditions(cat))
    freq = held.groupBy("cond").agg(F.count("book_id").alias("_n"))
    ranked = conds.join(freq, "cond", "left").withColumn("_n", F.coalesce("_n", F.lit(0)))
    need = ranked.groupBy("combo").agg(
        F.count(F.lit(1)).alias("_k"), F.min("_n").alias("_min_n"),
        F.min_by("cond", F.struct("_n", "cond")).alias("_drive"))
    # One condition alone is met by as many books as hold it. Candidates of the others: books holding the rarest condition.
    alone = need.where("_k = 1").select("combo", F.col("_min_n").alias("_total"))
    cands = need.where("_k > 1 AND _min_n > 0").join(held.withColumnRenamed("cond", "_drive"), "_drive")
    hits = (cands.select("combo", "book_id", "_k")
            .join(conds, "combo").join(held, ["book_id", "cond"], "left_semi")
            .groupBy("combo", "book_id", "_k").agg(F.count(F.lit(1)).alias("_got"))
            .where(F.col("_got") == F.col("_k")).groupBy("combo").agg(F.count(F.lit(1)).alias("_total")).unionByName(alone))
    listed = filtered_books(cat).select(F.count(F.lit(1))).scalar()
    per_combo = (combos.join(need.select("combo", F.lit(True).alias("_conds")), "combo", "left")
                 .join(hits, "combo", "left")
                 .select("combo", F.when(F.col("_no_match"), F.lit(0))
                         .when(F.col("_conds").isNull(), listed)
                         .otherwise(F.coalesce("_total", F.lit(0))).alias("_total")))
    keyed = reqs.withColumn("tags", F.array_sort(F.array_distinct("tags"))).join(
        combos.select("title", "authslug", "pubslug", "tags", "combo"), ["title", "authslug", "pubslug", "tags"])
    out = keyed.join(per_combo, "combo", "left")
    total = F.col("_total").cast("long")
    return out.select(
        "request_id", "page", "page_size", total.alias("total_records"),
        F.ceil(total / F.col("page_size")).cast("long").alias("last_page"),
        (F.col("page") <= F.ceil(total / F.col("page_size"))).alias("page_has_rows"))


def replay_list_requests_query(spark: SparkSession, root: str) -> DataFrame:
    return replay_totals(read_catalog(spark, root))


def books_with_all(searches: DataFrame, books: DataFrame) -> DataFrame:
    """query and books: how many ``books`` (id, lexemes) hold every lexeme of each of the ``searches`` (query, lexemes).

    A search for one lexeme reads its count. Any other one meets only the books that hold its rarest lexeme.
    """
    held = books.select(F.explode("lexemes").alias("lexeme"), F.col("lexemes").alias("_title"))
    counts = checkpointed(held.groupBy("lexeme").agg(F.count("*").alias("n")))
    asked = searches.select("query", "lexemes", F.explode("lexemes").alias("lexeme")).join(counts, "lexeme", "left")
    rarest = checkpointed(asked.groupBy("query", "lexemes").agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "lexeme")).alias("least"))
                          .select("query", "lexemes", "least.*").where("n > 0"))
    several = (rarest.where(F.size("lexemes") > 1).join(held, "lexeme").where(F.size(F.array_except("lexemes", "_title")) == 0)
               .groupBy("query").agg(F.count("*").alias("books")))
    return rarest.where(F.size("lexemes") == 1).select("query", F.col("n").alias("books")).unionByName(several)


def search_demand(cat) -> DataFrame:
    """(query, requests, clients, books): what readers search titles for, how often, and how many books answer.

    Titles with the same lexemes are one query, named by them; searches without any lexeme (stop words only) are the query ''.
    """
    searches = parse_list_requests(cat).where("valid AND title <> ''").select("request_id", "title")
    clients = clean_requests(cat).select("request_id", web.client_ip().alias("client"))
    asked = checkpointed(searches.join(clients, "request_id").groupBy("title", "client").agg(F.count("*").alias("n")))
    lexemes = checkpointed(title_lexemes(asked.select(F.col("title").alias("id"), "title").distinct()).withColumnRenamed("id", "title"))
    named = asked.join(lexemes, "title", "left").withColumn("query", F.coalesce(F.array_join("lexemes", " "), F.lit("")))
    # Counted by client first, so a query that most readers send is no hot group.
    demand = (named.groupBy("query", "client").agg(F.sum("n").alias("n"))
              .groupBy("query").agg(F.sum("n").alias("requests"), F.count("*").alias("clients")))
    found = books_with_all(lexemes.select(F.array_join("lexemes", " ").alias("query"), "lexemes").distinct(), title_lexemes(filtered_books(cat)))
    return demand.join(found, "query", "left").select("query", "requests", "clients", F.coalesce("books", F.lit(0)).cast("long").alias("books"))


def search_demand_query(spark: SparkSession, root: str) -> DataFrame:
    return search_demand(read_catalog(spark, root))
