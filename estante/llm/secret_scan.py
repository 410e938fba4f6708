"""Secrets in texts, told apart by how many repositories and owners hold the same value."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estante.llm.tasks import join_small
from estante.sources.storage import checkpointed

#: Kind: the pattern, the group that holds the value, and the value's least length.
#: ``access`` and ``hex`` runs are maximal, so their least length is part of the pattern.
KINDS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
#: Further forms. They are told from copied examples by their owners alone.
WIDER = {
    "key": (r"(?s)-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----.{1,20000}?-----END [A-Z ]{0,20}PRIVATE KEY-----", 0, 1),
    "jwt": (r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", 0, 1),
    "provider": (r"\b(?:gh[opsru]_|github_pat_|glpat-|xox[a-z]-|[sr]k_live_|npm_|AIza)[A-Za-z0-9_-]{16,}", 0, 1),
    "login": (r"[A-Za-z]://[^\s/:@]{0,200}:([^\s/@]{1,200})@", 1, 1),
    "mixed": (r"(?<![A-Za-z0-9+/_.-])(?=[A-Za-z+/]*[0-9])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])[A-Za-z0-9+/]{24,128}+(?![A-Za-z0-9+/_-])", 0, 1),
}
#: Runs that may repeat a value found elsewhere, without anything that introduces it.
RUN = r"[A-Za-z0-9+/_.-]{11,}[A-Za-z0-9+/_-]"
SPANS = "array<struct<kind:string,start:int,end:int,value:string>>"


def matches_of(text: Column, pattern: str, group: int) -> Column:
    """The matches of a pattern in order: whole, value, and gap (the length of the stretch before it)."""
    pattern = F.lit(pattern)
    found = F.arrays_zip(F.regexp_extract_all(text, pattern, F.lit(0)).alias("whole"),
                         F.regexp_extract_all(text, pattern, F.lit(group)).alias("value"),
                         F.transform(F.split(text, pattern, -1), F.length).alias("gap"))
    return F.filter(found, lambda m: m["whole"].isNotNull())  # the last stretch has no match


def placed(matches: Column, kind: str, wanted: Callable[[Column], Column]) -> Column:
    """The matches whose value is ``wanted``: kind, start and end (code points, end exclusive) and value.

    A match starts after all earlier matches and the stretches between them, so positions need no Python.
    """
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def add(done: Column, match: Column) -> Column:
        begin = done["at"] + match["gap"]
        end = begin + F.length(match["whole"])
        span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), match["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(wanted(match["value"]), F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    return F.aggregate(matches, start, add, lambda done: done["spans"])


def spans_of(text: Column, kind: str) -> Column:
    """The matches of one kind in order, as ``placed`` gives them."""
    pattern, group, least = (KINDS | WIDER)[kind]
    return F.when(F.rlike(text, F.lit(pattern)), placed(matches_of(text, pattern, group), kind, lambda value: F.length(value) >= least)).otherwise(F.array().cast(SPANS))


def outside(spans: Column, others: Column) -> Column:
    """The spans that don't lie within one of the others."""
    return F.filter(spans, lambda s: ~F.exists(others, lambda o: (o["start"] <= s["start"]) & (s["end"] <= o["end"])))


def bare(value: Column) -> Column:
    """A value without the full stops and padding that may follow it."""
    return F.regexp_replace(value, r"(?<![.=])[.=]+$", "")


def ordered(spans: Column, *columns: str) -> Column:
    """Spans by start, then by kind as listed, repeats last; ``columns`` are what they hold besides their place."""
    rank = lambda s: F.array_position(F.array(*map(F.lit, [*KINDS, *WIDER, "repeat"])), s["kind"])
    ranked = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), rank(s).alias("rank"), *(s[c].alias(c) for c in ("end", "kind", *columns)))))
    return F.transform(ranked, lambda s: F.struct(*(s[c].alias(c) for c in ("kind", "start", "end", *columns))))


def find_secrets(docs: DataFrame, repository: str = "doc_id", owner: str = "source", shared_by: int = 3) -> DataFrame:
    """doc_id, secrets and repeats (kind, start, end, value, repositories, owners, live) of every row of ``docs``.

    A value found with ``shared_by`` or more owners is a copied example; one that
    fewer owners hold looks live. ``secrets`` match the patterns of ``KINDS`` and ``WIDER``; ``repeats`` are
    live values of any row that stand in a text with nothing to introduce them. Both count, over all rows. Counts are gathered by
    value and owner first, so a value that is everywhere is summed where it lies.

    Reads doc_id, text and the two named columns. A null or empty text has no
    secrets; null repositories and owners count as none; rows with a null or repeated
    doc_id are returned each with its own secrets; an empty table gives an empty one.
    """
    scanned = docs.select(F.col("doc_id").cast("long"), F.col(repository).cast("string").alias("repository"),
                          F.col(owner).cast("string").alias("owner"), F.coalesce("text", F.lit("")).alias("text"))
    # The row number is written with the spans, so it names the same row in every later step.
    found = scanned.select(F.monotonically_increasing_id().alias("row"), "doc_id", "repository", "owner", matches_of(F.col("text"), RUN, 0).alias("runs"),
                           F.concat(*(spans_of(F.col("text"), kind) for kind in KINDS)).alias("base"),
                           F.concat(*(spans_of(F.col("text"), kind) for kind in WIDER)).alias("wider"))
    within_other = lambda s: F.exists("wider", lambda o: (o["start"] <= s["start"]) & (s["end"] <= o["end"]) & (o["end"] - o["start"] > s["end"] - s["start"]))
    found = checkpointed(found.withColumn("wider", F.filter(outside(F.col("wider"), F.col("base")), lambda s: ~within_other(s)))
                         .withColumn("spans", F.concat("base", "wider")).drop("base", "wider"))

    holder = ["row", "repository", "owner"]
    values = found.select(*holder, F.explode(F.array_distinct(F.transform("spans.value", bare))).alias("value"))
    runs = found.select(*holder, F.explode(F.array_distinct("runs.value")).alias("value"))
    repeats = checkpointed(join_small(runs, values.select("value").where("length(value) >= 12").distinct(), "value", "left_semi").select(*holder, "value"))
    each = values.union(repeats).distinct()
    owners = (each.groupBy("value", "owner", "repository").agg(F.lit(1).alias("one"))
              .groupBy("value", "owner").agg(F.count("repository").alias("repositories"))
              .groupBy("value").agg(F.sum("repositories").alias("repositories"), F.count("owner").alias("owners")))
    known = each.select("row", "value").join(owners, "value").groupBy("row").agg(
        F.map_from_entries(F.collect_list(F.struct("value", F.struct("repositories", "owners")))).alias("known"))

    def describe(span: Column) -> Column:
        spread = F.col("known")[bare(span["value"])]
        return F.struct(*(span[c].alias(c) for c in ("kind", "start", "end", "value")), spread["repositories"].alias("repositories"),
                        spread["owners"].alias("owners"), (spread["owners"] < shared_by).alias("live"))

    # A repeat is a span only while it looks live: a word that many use is no secret.
    live = lambda value: F.coalesce(F.col("known")[value]["owners"] < shared_by, F.lit(False))
    repeated = F.when(F.col("known").isNotNull(), outside(placed(F.col("runs"), "repeat", live), F.col("spans"))).otherwise(F.array().cast(SPANS))
    return (found.join(known, "row", "left").select("doc_id", "known", ordered(F.col("spans"), "value").alias("spans"), repeated.alias("repeats"))
            .select("doc_id", F.transform("spans", describe).alias("secrets"), F.transform("repeats", describe).alias("repeats")))


def redact_live_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every live-looking value replaced by ``mark`` in its text, wherever the text repeats it.

    Copied examples stay. doc_id must name a row; the other columns are kept, n_chars is counted anew.
    """
    live = (find_secrets(docs).select("doc_id", F.array_distinct(F.filter(F.concat("secrets", "repeats"), lambda s: s["live"])["value"]).alias("live"))
            .where(F.size("live") > 0)
            .withColumn("live", F.array_sort("live", lambda a, b: F.length(b) - F.length(a))))  # longer values may contain shorter ones
    text = F.aggregate(F.coalesce("live", F.array().cast("array<string>")), F.col("text"), lambda t, value: F.replace(t, value, F.lit(mark)))
    return join_small(docs, live, "doc_id", "left").withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def scan_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in all documents: counts by kind, positions, and how many values look live or copied.

    Each document counts as a repository of its source, its owner. The digest covers the kinds of ``KINDS`` alone.
    """
    secrets = find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet")).select("doc_id", ordered(F.concat("secrets", "repeats"), "live").alias("secrets"))
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("secrets", lambda s: s["kind"].isin(*KINDS))
    count = lambda test: F.size(F.filter("secrets", test)).cast("long")
    of_kind = lambda kind: count(lambda s: s["kind"] == kind).alias(f"n_{kind}")
    return secrets.select(
        "doc_id", *(of_kind(kind) for kind in KINDS),
        F.sha2(places(base), 256).alias("base_sha256"), places(F.col("secrets")).alias("spans"),
        count(lambda s: s["live"]).alias("n_live"), count(lambda s: ~s["live"]).alias("n_copied"))
