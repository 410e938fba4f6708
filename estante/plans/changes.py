"""Catalogue change jobs: inserts, versioned patches, renames and guarded deletes.

Each job reads the change feed and the current tables, writes the new tables
to a fresh folder, and returns one outcome per change (``applied``,
``invalid``, ``not_found``, ``edit_conflict``, ``duplicate``,
``missing_parent`` or ``referenced``). Changes are identified by ``seq``,
which stands for arrival order.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estante.functions import text as X
from estante.operators import quality, relations
from estante.operators.changes import assign_ids, exists_in, first_per, max_id, to_second, utc_year
from estante.operators.ordered import claim_in_order
from estante.operators.slugs import assign_unique_slugs, move_slugs
from estante.plans.identity import asset_paths
from estante.sources.catalog import read_catalog
from estante.sources.change_feed import ingest, typed_changes
from estante.sources.storage import checkpointed, dealt, materialize, new_output_dir, ship_package, write_table


def judged_feed(cat) -> DataFrame:
    """The distinct, judged change feed of a catalogue, computed once per job and checkpointed."""
    if "_judged" not in cat.__dict__:
        cat.__dict__["_judged"] = checkpointed(ingest(cat.change_feed))
    return cat.__dict__["_judged"]


def changes_of(cat, entity: str, action: str) -> DataFrame:
    """The judged changes of one kind; only that kind is judged, unless the whole feed has been already."""
    if "_judged" in cat.__dict__:
        return typed_changes(cat.__dict__["_judged"], entity, action)
    kinds = cat.__dict__.setdefault("_judged_kinds", {})
    if (entity, action) not in kinds:
        kinds[entity, action] = checkpointed(ingest(cat.change_feed.where((F.col("entity") == entity) & (F.col("action") == action))))
    return typed_changes(kinds[entity, action], entity, action)


def _finish(spark: SparkSession, out: str, outcomes: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Write the outcomes first (cutting lineage), then the new tables, and return the outcomes."""
    written = materialize(outcomes, f"{out}/outcomes")
    for name, df in tables.items():
        write_table(df, f"{out}/{name}")
    return written


# ---------------------------------------------------------------- deletes

def delete_books(cat) -> tuple[DataFrame, dict]:
    ch = changes_of(cat, "book", "delete").select("seq", F.col("target_id").alias("id"))
    ch = exists_in(ch, "id", cat.books, "id", "_exists")
    ch = first_per(ch.where("_exists"), ["id"]).unionByName(
        ch.where(~F.col("_exists")).withColumn("_first", F.lit(False)))
    files = cat.books.select(F.col("id").alias("_bid"), "filename")
    ch = ch.join(files, ch["id"] == files["_bid"], "left")
    applied = F.col("_exists") & F.col("_first")
    outcomes = ch.select(
        "seq", "id", F.when(applied, "applied").otherwise("not_found").alias("outcome"),
        F.when(applied & F.col("filename").isNotNull(), asset_paths(F.col("filename")))
        .otherwise(F.array().cast("array<string>")).alias("purge_paths"))
    outcomes = checkpointed(outcomes)
    removed = outcomes.where(F.col("outcome") == "applied").select("id")
    return outcomes, {"books": cat.books.join(removed, "id", "left_anti")}


def delete_books_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or new_output_dir(spark, "delete_books")
    outcomes, tables = delete_books(read_catalog(spark, root))
    return _finish(spark, out, outcomes, tables)


def _guarded_delete(ch: DataFrame, parents: DataFrame, blocking: DataFrame) -> DataFrame:
    """Outcomes of deletes that only apply to existing parents without blocking books."""
    ch = exists_in(ch, "id", parents, "id", "_exists")
    ch = ch.join(blocking, "id", "left").withColumn("_blocking", F.coalesce("_blocking", F.lit(0)))
    free = ch.where(F.col("_exists") & (F.col("_blocking") == 0))
    ch = first_per(free, ["id"]).unionByName(
        ch.where(~(F.col("_exists") & (F.col("_blocking") == 0))).withColumn("_first", F.lit(False)))
    outcome = (F.when(~F.col("_exists"), "not_found").when(F.col("_blocking") > 0, "referenced")
               .when(F.col("_first"), "applied").otherwise("not_found"))
    return ch.select("seq", "id", outcome.alias("outcome"),
                     F.when(F.col("_exists") & (F.col("_blocking") > 0), F.col("_blocking")).otherwise(F.lit(0)).cast("long")
                     .alias("blocking_books"))


def delete_authors(cat) -> tuple[DataFrame, dict]:
    ch = changes_of(cat, "author", "delete").select("seq", F.col("target_id").alias("id"))
    blocking = relations.author_roles(cat.books).groupBy(F.col("author_id").alias("id")).agg(
        F.count(F.lit(1)).alias("_blocking"))
    outcomes = checkpointed(_guarded_delete(ch, cat.authors, blocking))
    removed = outcomes.where(F.col("outcome") == "applied").select("id")
    return outcomes, {"authors": cat.authors.join(removed, "id", "left_anti")}


def delete_authors_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or new_output_dir(spark, "delete_authors")
    outcomes, tables = delete_authors(read_catalog(spark, root))
    return _finish(spark, out, outcomes, tables)


def delete_publishers(cat) -> tuple[DataFrame, dict]:
    ch = changes_of(cat, "publisher", "delete").select("seq", F.col("target_id").alias("id"))
    blocking = cat.books.groupBy(F.col("pub_id").alias("id")).agg(F.count(F.lit(1)).alias("_blocking"))
    outcomes = checkpointed(_guarded_delete(ch, cat.publishers, blocking))
    removed = outcomes.where(F.col("outcome") == "applied").select("id")
    return outcomes, {"publishers": cat.publishers.join(removed, "id", "left_anti")}


def delete_publishers_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or new_output_dir(spark, "delete_publishers")
    outcomes, tables = delete_publishers(read_catalog(spark, root))
    return _finish(spark, out, outcomes, tables)


# ---------------------------------------------------------------- authors

def author_rules(last_name: F.Column) -> F.Column:
    """True when the last name fails presence or the 200-byte limit (blanks count as present)."""
    return quality.text_rules(last_name, 200).isNotNull()


def author_claims(slug: str) -> F.Column:
    """What only one author may hold: the slug, and the pair of names."""
    pair = F.concat(F.lit("pair:"), F.length("name").cast("string"), F.lit(":"), "name", "last_name")
    return F.array_compact(F.array(F.concat(F.lit("slug:"), slug), pair))


def insert_authors(cat) -> tuple[DataFrame, dict]:
    ch = changes_of(cat, "author", "insert").select(
        "seq", "received_at", "accepted", F.coalesce("name", F.lit("")).alias("name"),
        F.coalesce("last_name", F.lit("")).alias("last_name"))
    ch = ch.withColumn("slug", X.author_slug("last_name", "name"))
    invalid = ~F.col("accepted") | author_rules(F.col("last_name"))
    ch = ch.withColumn("_invalid", invalid)
    stored_pairs = cat.authors.select(F.col("name").alias("_sn"), F.col("last_name").alias("_sl"),
                                      F.lit(True).alias("_pair_taken")).distinct()
    stored_slugs = cat.authors.select(F.col("slug").alias("_ss"), F.lit(True).alias("_slug_taken")).distinct()
    ch = (ch.join(stored_pairs, (ch["name"] == stored_pairs["_sn"]) & (ch["last_name"] == stored_pairs["_sl"]), "left")
          .join(stored_slugs, F.col("slug") == stored_slugs["_ss"], "left"))
    taken = F.coalesce("_pair_taken", F.lit(False)) | F.coalesce("_slug_taken", F.lit(False))
    ch = ch.withColumn("_candidate", ~F.col("_invalid") & ~taken)
    # The derived slug is a function of the name pair, so one slug per candidate group.
    cands = first_per(ch.where("_candidate"), ["slug"])
    rest = ch.where(~F.col("_candidate")).withColumn("_first", F.lit(False))
    ch = cands.unionByName(rest, allowMissingColumns=True)
    outcome = F.when(F.col("_invalid"), "invalid").when(F.col("_first"), "applied").otherwise("duplicate")
    ch = ch.withColumn("outcome", outcome)
    ch = checkpointed(ch)
    applied = checkpointed(assign_ids(ch.where(F.col("outcome") == "applied"), max_id(cat.authors)))
    outcomes = (ch.where(F.col("outcome") != "applied").withColumn("id", F.lit(None).cast("long"))
                .withColumn("slug", F.lit(None).cast("string"))
                .unionByName(applied, allowMissingColumns=True)
                .select("seq", "outcome", "id", "slug"))
    new_rows = applied.select("id", to_second(F.col("received_at")).alias("created_at"), "name", "last_name",
                              F.lit(1).alias("version"), "slug")
    return outcomes, {"authors": cat.authors.unionByName(new_rows)}


def insert_authors_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or new_output_dir(spark, "insert_authors")
    outcomes, tables = insert_authors(read_catalog(spark, root))
    return _finish(spark, out, outcomes, tables)


def rename_authors(cat) -> tuple[DataFrame, dict]:
    """Renames one after another in seq order; the last applied rename of an author wins.

    A new name pair or slug conflicts with another author who holds it at that
    moment; one given up by an earlier rename is free.
    """
    ch = changes_of(cat, "author", "rename").select(
        "seq", F.col("target_id").alias("id"), "accepted",
        F.coalesce("name", F.lit("")).alias("name"), F.coalesce("last_name", F.lit("")).alias("last_name"))
    ch = ch.withColumn("new_slug", X.author_slug("last_name", "name"))
    valid = F.col("accepted") & ~author_rules(F.col("last_name"))
    judged = claim_in_order(ch.select("seq", "id", F.when(valid, author_claims("new_slug")).alias("claims"), F.lit(None).alias("version")),
                            cat.authors.select("id", author_claims("slug").alias("claims"), "version"))
    ch = ch.join(judged.select("seq", F.col("outcome").alias("_state")), "seq").withColumn("_exists", F.col("_state") != "not_found")
    stored = cat.authors.select(F.col("id").alias("_aid"), F.col("slug").alias("_stored_slug"))
    w = Window.partitionBy("id").orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ch = ch.join(stored, ch["id"] == stored["_aid"], "left").withColumn(
        "slug", F.coalesce(F.last(F.when(F.col("_state") == "applied", F.col("new_slug")), ignorenulls=True).over(w),
                           F.col("_stored_slug")))
    ch = checkpointed(ch)
    outcomes = ch.select("seq", "id", F.col("_state").alias("outcome"),
                         F.when(F.col("_exists"), F.col("slug")).alias("slug"))
    last = (ch.where(F.col("_state") == "applied").groupBy("id")
            .agg(F.max_by(F.struct("name", "last_name", "new_slug"), "seq").alias("_new")))
    authors = cat.authors.join(last, "id", "left").select(
        "id", "created_at",
        F.when(F.col("_new").isNotNull(), F.col("_new.name")).otherwise(F.col("name")).alias("name"),
        F.when(F.col("_new").isNotNull(), F.col("_new.last_name")).otherwise(F.col("last_name")).alias("last_name"),
        "version",
        F.when(F.col("_new").isNotNull(), F.col("_new.new_slug")).otherwise(F.col("slug")).alias("slug"))
    return outcomes, {"authors": authors}


def rename_authors_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or new_output_dir(spark, "rename_authors")
    outcomes, tables = rename_authors(read_catalog(spark, root))
    return _finish(spark, out, outcomes, tables)


# ---------------------------------------------------------------- publishers

def insert_publishers(cat) -> tuple[DataFrame, dict]:
    ch = changes_of(cat, "publisher", "insert").select("seq", "received_at", "accepted", "name")
    ch = ch.withColumn("_invalid", ~F.col("accepted") | quality.text_rules(F.col("name"), 200).isNotNull())
    ch = exists_in(ch, "name", cat.publishers, "name", "_name_taken")
    ch = checkpointed(ch.withColumn("_candidate", ~F.col("_invalid") & ~F.col("_name_taken")))
    cands = first_per(ch.where("_candidate"), ["name"])
    ch = cands.unionByName(ch.where(~F.col("_candidate")).withColumn("_first", F.lit(False)))
    ch = ch.withColumn("outcome", F.when(F.col("_invalid"), "invalid").when(F.col("_first"), "applied")
                       .otherwise("duplicate"))
    applied = ch.where(F.col("outcome") == "applied").withColumn("base", X.slugify("name"))
    applied = assign_unique_slugs(applied, "base", "seq", taken=cat.publishers.select("slug"))
    applied = checkpointed(assign_ids(applied, max_id(cat.publishers)))
    outcomes = (ch.where(F.col("outcome") != "applied")
                .select("seq", "outcome", F.lit(None).cast("long").alias("id"), F.lit(None).cast("string").alias("slug"))
                .unionByName(applied.select("seq", "outcome", "id", "slug")))
    new_rows = applied.select("id", to_second(F.col("received_at")).alias("created_at"), "name",
                              F.lit(1).alias("version"), "slug")
    return outcomes, {"publishers": cat.publishers.unionByName(new_rows)}


def insert_publishers_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or new_output_dir(spark, "insert_publishers")
    outcomes, tables = insert_publishers(read_catalog(spark, root))
    return _finish(spark, out, outcomes, tables)


def rename_publishers(cat) -> tuple[DataFrame, dict]:
    """Renames one after another in seq order; a name given up by an earlier rename is free.

    The slug changes only when the new name's base differs from the base of the name it
    replaces; it then takes the first free suffix, ignoring the publisher's own old slug."""
    ch = changes_of(cat, "publisher", "rename").select("seq", F.col("target_id").alias("id"), "accepted", "name")
    valid = F.col("accepted") & quality.text_rules(F.col("name"), 200).isNull()
    claims = F.array_compact(F.array("name"))
    judged = claim_in_order(ch.select("seq", "id", F.when(valid, claims).alias("claims"), F.lit(None).alias("version")),
                            cat.publishers.select("id", claims.alias("claims"), "version"))
    ch = checkpointed(ch.join(judged.select("seq", F.col("outcome").alias("_state")), "seq")
                      .withColumn("_exists", F.col("_state") != "not_found"))
    stored = cat.publishers.select(F.col("id").alias("_pid"), F.col("name").alias("_old_name"),
                                   F.col("slug").alias("_stored_slug"))
    ch = ch.join(stored, ch["id"] == stored["_pid"], "left")
    applied = ch.where(F.col("_state") == "applied")
    wa = Window.partitionBy("id").orderBy("seq")
    applied = applied.withColumn("_prev_name", F.coalesce(F.lag("name").over(wa), F.col("_old_name")))
    changed = applied.where(X.slugify("name") != X.slugify("_prev_name")).withColumn("base", X.slugify("name"))
    slugged = move_slugs(changed.select("seq", "id", "base"), cat.publishers.select("id", "slug"))
    ch = ch.join(slugged.select("seq", F.col("slug").alias("_new_slug")), "seq", "left")
    w = Window.partitionBy("id").orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ch = ch.withColumn("slug", F.coalesce(F.last("_new_slug", ignorenulls=True).over(w), F.col("_stored_slug")))
    ch = checkpointed(ch)
    outcomes = ch.select("seq", "id", F.col("_state").alias("outcome"), F.when(F.col("_exists"), F.col("slug")).alias("slug"))
    last = ch.where(F.col("_state") == "applied").groupBy("id").agg(
        F.max_by(F.struct("name", "slug"), "seq").alias("_new"))
    pubs = cat.publishers.join(last, "id", "left").select(
        "id", "created_at", F.coalesce(F.col("_new.name"), F.col("name")).alias("name"), "version",
        F.when(F.col("_new").isNotNull(), F.col("_new.slug")).otherwise(F.col("slug")).alias("slug"))
    return outcomes, {"publishers": pubs}


def rename_publishers_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or new_output_dir(spark, "rename_publishers")
    outcomes, tables = rename_publishers(read_catalog(spark, root))
    return _finish(spark, out, outcomes, tables)


# ---------------------------------------------------------------- books

BOOK_FIELDS = ("title", "short_title", "tags", "year", "author_id", "author2_id", "publisher_id", "isbn",
               "description", "pages", "dir_dwl", "external_link")


def _author_parts(authors: DataFrame, prefix: str) -> DataFrame:
    return authors.select(F.col("id").alias(f"{prefix}_id"), F.col("name").alias(f"{prefix}_name"),
                          F.col("last_name").alias(f"{prefix}_last"))


def insert_books(cat) -> tuple[DataFrame, dict]:
    ch = changes_of(cat, "book", "insert")
    ch = ch.select(
        "seq", "received_at", "accepted",
        F.coalesce("title", F.lit("")).alias("title"), F.coalesce("short_title", F.lit("")).alias("short_title"),
        F.coalesce("tags", F.array().cast("array<string>")).alias("tags"), F.coalesce("year", F.lit(0)).alias("year"),
        F.coalesce("author_id", F.lit(0)).cast("long").alias("author_id"), "author2_id",
        F.coalesce("publisher_id", F.lit(0)).cast("long").alias("publisher_id"),
        "isbn", "description", "pages", "dir_dwl", "external_link")
    ch = ch.join(_author_parts(cat.authors, "_a"), F.col("author_id") == F.col("_a_id"), "left")
    ch = exists_in(ch, "author2_id", cat.authors, "id", "_a2_ok")
    ch = exists_in(ch, "publisher_id", cat.publishers, "id", "_p_ok")
    missing = F.col("_a_id").isNull() | ~F.col("_p_ok") | (F.col("author2_id").isNotNull() & ~F.col("_a2_ok"))
    rules = quality.book_errors(F.col("title"), F.col("year"), F.col("tags"), F.col("author_id"),
                                F.col("publisher_id"), utc_year(F.col("received_at")))
    ch = ch.withColumn("_errors", rules)
    ch = ch.withColumn("_state", F.when(~F.col("accepted"), "invalid").when(missing, "missing_parent")
                       .when(F.size("_errors") > 0, "invalid"))
    ch = ch.withColumn("filename", X.file_stem(F.col("_a_last"), F.col("_a_name"), F.col("short_title")))
    ch = exists_in(ch, "filename", cat.books.where(F.col("filename").isNotNull()), "filename", "_file_taken")
    ch = checkpointed(ch.withColumn("_state", F.when(F.col("_state").isNull() & F.col("_file_taken"), "duplicate")
                                    .otherwise(F.col("_state"))))
    cands = first_per(ch.where(F.col("_state").isNull()), ["filename"])
    ch = cands.unionByName(ch.where(F.col("_state").isNotNull()).withColumn("_first", F.lit(False)))
    ch = checkpointed(ch.withColumn("outcome", F.coalesce("_state", F.when(F.col("_first"), "applied")
                                                          .otherwise("duplicate"))))
    applied = ch.where(F.col("outcome") == "applied").withColumn(
        "base", X.book_base_slug(F.col("_a_last"), F.col("_a_name"), F.col("short_title")))
    applied = assign_unique_slugs(applied, "base", "seq", taken=cat.books.select("slug"))
    applied = checkpointed(assign_ids(applied, max_id(cat.books)))
    outcomes = (ch.where(F.col("outcome") != "applied")
                .select("seq", "outcome", F.lit(None).cast("long").alias("id"),
                        F.lit(None).cast("string").alias("slug"), F.lit(None).cast("string").alias("filename"))
                .unionByName(applied.select("seq", "outcome", "id", "slug", "filename")))
    new_rows = applied.select(
        "id", to_second(F.col("received_at")).alias("created_at"), "title", "short_title", "year", "tags",
        F.lit(1).alias("version"), F.col("author_id").alias("auth_id"), F.col("publisher_id").alias("pub_id"),
        "slug", "filename", "isbn", "description", "pages", "external_link", F.col("author2_id").alias("auth2_id"),
        F.coalesce("dir_dwl", F.lit(True)).alias("dir_dwl"))
    return outcomes, {"books": cat.books.unionByName(new_rows)}


def insert_books_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or new_output_dir(spark, "insert_books")
    outcomes, tables = insert_books(read_catalog(spark, root))
    return _finish(spark, out, outcomes, tables)


PATCH_STATE = ("title", "short_title", "tags", "year", "auth_id", "auth2_id", "pub_id", "isbn", "description",
               "pages", "dir_dwl", "external_link")
_PATCH_MAP = {"title": "title", "short_title": "short_title", "tags": "tags", "year": "year",
              "auth_id": "author_id", "auth2_id": "author2_id", "pub_id": "publisher_id", "isbn": "isbn",
              "description": "description", "pages": "pages", "dir_dwl": "dir_dwl", "external_link": "external_link"}


def _first_book_error(title, year, tags, auth_id, pub_id, current_year) -> bool:
    t = title or ""
    if t == "" or len(t.encode("utf-8")) > 500:
        return True
    y = 0 if year is None else int(year)
    if y == 0 or y < 1000 or y > current_year:
        return True
    tg = [] if tags is None else list(tags)
    if len(tg) == 0 or len(tg) > 3 or len(set(tg)) < len(tg):
        return True
    if (auth_id or 0) < 1 or (pub_id or 0) < 1:
        return True
    return False


def _replay_patches(batches):
    """Apply each book's patches in seq order to its current state.

    Rows arrive sorted by (id, seq) within one partition; only the current
    book's state is held, so memory stays bounded however many patches a
    book receives. Outcomes, in order: the fixed ones (rejected payload,
    unknown book), edit_conflict, missing_parent, invalid merged row, applied.
    """
    cur_id, state = None, None
    for pdf in batches:
        out = {k: [] for k in ("seq", "id", "outcome", "version", "auth_before", "st_before", "auth_after",
                               "st_after")}
        for row in pdf.itertuples(index=False):
            if row.id != cur_id:
                cur_id = row.id
                state = {k: getattr(row, f"b_{k}") for k in PATCH_STATE}
                state["version"] = row.b_version
            before_auth, before_st = state["auth_id"], state["short_title"]
            if isinstance(row.static_state, str):
                outcome = row.static_state
            elif not pd.isna(row.expected_version) and int(row.expected_version) != int(state["version"]):
                outcome = "edit_conflict"
            elif row.missing_parent:
                outcome = "missing_parent"
            else:
                merged = dict(state)
                for k, src in _PATCH_MAP.items():
                    v = getattr(row, f"p_{src}")
                    if v is None or (not isinstance(v, (list, np.ndarray)) and pd.isna(v)):
                        continue
                    merged[k] = list(v) if isinstance(v, np.ndarray) else v
                if _first_book_error(merged["title"], merged["year"], merged["tags"], merged["auth_id"],
                                     merged["pub_id"], int(row.current_year)):
                    outcome = "invalid"
                else:
                    outcome = "applied"
                    merged["version"] = int(state["version"]) + 1
                    state = merged
            known = outcome != "not_found" and not pd.isna(state["version"])
            out["seq"].append(row.seq)
            out["id"].append(row.id)
            out["outcome"].append(outcome)
            out["version"].append(int(state["version"]) if known else None)
            out["auth_before"].append(before_auth if known else None)
            out["st_before"].append(before_st if known else None)
            out["auth_after"].append(state["auth_id"] if known else None)
            out["st_after"].append(state["short_title"] if known else None)
        yield pd.DataFrame(out)


def patch_books(cat) -> tuple[DataFrame, dict]:
    """Versioned partial updates, applied one after another per book in seq order.

    The slug is recomputed only for applied patches that change the book's
    base (first author or short title), taking the first suffix that is free at
    that moment and ignoring the book's own old slug.
    """
    ship_package(cat.spark)
    ch = changes_of(cat, "book", "patch").withColumnRenamed("target_id", "id")
    books = cat.books
    b = books.select("id", *[F.col(c).alias(f"b_{c}") for c in PATCH_STATE], F.col("version").alias("b_version"))
    ch = ch.join(b, "id", "left")
    ch = exists_in(ch, "author_id", cat.authors, "id", "_a_ok")
    ch = exists_in(ch, "author2_id", cat.authors, "id", "_a2_ok")
    ch = exists_in(ch, "publisher_id", cat.publishers, "id", "_p_ok")
    missing = ((F.col("author_id").isNotNull() & ~F.col("_a_ok")) | (F.col("author2_id").isNotNull() & ~F.col("_a2_ok"))
               | (F.col("publisher_id").isNotNull() & ~F.col("_p_ok")))
    static = F.when(~F.col("accepted"), "invalid").when(F.col("b_version").isNull(), "not_found")
    rows = ch.select(
        "seq", "id", static.alias("static_state"), missing.alias("missing_parent"), "expected_version",
        utc_year(F.col("received_at")).alias("current_year"), "b_version", *[f"b_{c}" for c in PATCH_STATE],
        *[F.col(f).alias(f"p_{f}") for f in BOOK_FIELDS])
    schema = T.StructType([
        T.StructField("seq", T.LongType()), T.StructField("id", T.LongType()), T.StructField("outcome", T.StringType()),
        T.StructField("version", T.IntegerType()), T.StructField("auth_before", T.LongType()),
        T.StructField("st_before", T.StringType()), T.StructField("auth_after", T.LongType()),
        T.StructField("st_after", T.StringType()),
    ])
    replayed = checkpointed(
        dealt(rows, "id").sortWithinPartitions("id", "seq").mapInPandas(_replay_patches, schema))
    a_before = _author_parts(cat.authors, "_ab")
    a_after = _author_parts(cat.authors, "_aa")
    r = (replayed.join(a_before, replayed["auth_before"] == a_before["_ab_id"], "left")
         .join(a_after, F.col("auth_after") == a_after["_aa_id"], "left"))
    r = r.withColumn("_base_before", X.book_base_slug(F.col("_ab_last"), F.col("_ab_name"), F.col("st_before")))
    r = r.withColumn("base", X.book_base_slug(F.col("_aa_last"), F.col("_aa_name"), F.col("st_after")))
    stored = books.select(F.col("id").alias("_bid"), F.col("slug").alias("_stored_slug"))
    r = r.join(stored, r["id"] == stored["_bid"], "left")
    changed = r.where((F.col("outcome") == "applied") & ~F.col("base").eqNullSafe(F.col("_base_before")))
    slugged = move_slugs(changed.select("seq", "id", "base"), books.select("id", "slug"))
    r = r.join(slugged.select("seq", F.col("slug").alias("_new_slug")), "seq", "left")
    w = Window.partitionBy("id").orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    r = r.withColumn("slug", F.coalesce(F.last("_new_slug", ignorenulls=True).over(w), F.col("_stored_slug")))
    outcomes = checkpointed(r.select("seq", "id", "outcome", "version",
                                     F.when(F.col("outcome") != "not_found", F.col("slug")).alias("slug")))
    applied_rows = rows.join(outcomes.where(F.col("outcome") == "applied").select(
        "seq", F.col("slug").alias("_slug"), F.col("version").alias("_version")), "seq")
    return outcomes, {"books": _merge_patches(books, applied_rows)}


def _merge_patches(books: DataFrame, applied: DataFrame) -> DataFrame:
    """Books with every applied patch overlaid in seq order (later non-null fields win)."""
    fields = []
    for c in PATCH_STATE:
        src = _PATCH_MAP[c]
        fields.append(F.max_by(F.col(f"p_{src}"), F.when(F.col(f"p_{src}").isNotNull(), F.col("seq"))).alias(f"_n_{c}"))
    last = applied.groupBy("id").agg(*fields, F.max_by("_slug", "seq").alias("_n_slug"),
                                     F.max("_version").alias("_n_version"))
    j = books.join(last, "id", "left")
    cols = []
    for c in books.columns:
        if c in PATCH_STATE:
            cols.append(F.coalesce(F.col(f"_n_{c}"), F.col(c)).alias(c))
        elif c == "slug":
            cols.append(F.when(F.col("_n_version").isNotNull(), F.col("_n_slug")).otherwise(F.col("slug")).alias("slug"))
        elif c == "version":
            cols.append(F.coalesce(F.col("_n_version"), F.col("version")).alias("version"))
        else:
            cols.append(F.col(c))
    return j.select(*cols)


def patch_books_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or new_output_dir(spark, "patch_books")
    outcomes, tables = patch_books(read_catalog(spark, root))
    return _finish(spark, out, outcomes, tables)


# ---------------------------------------------------------------- ingest

def ingest_change_feed_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Judge every distinct change; write the accepted rows typed, partitioned by entity and
    action, and the rejects (seq, reason, raw payload) aside. Returns one decision per seq."""
    from estante.sources.change_feed import typed_all

    out = out or new_output_dir(spark, "ingest")
    judged = materialize(ingest(read_catalog(spark, root).change_feed), f"{out}/judged")
    write_table(judged.where(~F.col("accepted")).select("seq", "entity", "action", "reason", "payload"),
                f"{out}/rejects")
    write_table(typed_all(judged), f"{out}/accepted", partition_by=["entity", "action"])
    return judged.select("seq", "entity", "action", "accepted", "reason")


# Reference SQL (DuckDB) for the deletes, stated with window functions over the distinct changes.

DELETE_BOOKS_SQL = """
WITH ch AS (SELECT DISTINCT seq, target_id FROM change_feed WHERE entity = 'book' AND action = 'delete'),
r AS (SELECT ch.seq, ch.target_id AS id, b.id IS NOT NULL AS found, b.filename,
             row_number() OVER (PARTITION BY ch.target_id, b.id IS NOT NULL ORDER BY ch.seq) AS k
      FROM ch LEFT JOIN books b ON b.id = ch.target_id)
SELECT seq, id, CASE WHEN found AND k = 1 THEN 'applied' ELSE 'not_found' END AS outcome,
       CASE WHEN found AND k = 1 AND filename IS NOT NULL
            THEN ['pdfs/' || filename || '.pdf', 'covers/' || filename || '.jpg',
                  'torrents/' || filename || '.pdf.torrent', 'torrentadded/' || filename || '.pdf.torrent',
                  'epubs/' || filename || '.epub']
            ELSE CAST([] AS VARCHAR[]) END AS purge_paths
FROM r
"""

DELETE_PUBLISHERS_SQL = """
WITH ch AS (SELECT DISTINCT seq, target_id FROM change_feed WHERE entity = 'publisher' AND action = 'delete'),
r AS (SELECT ch.seq, ch.target_id AS id, p.id IS NOT NULL AS found,
             (SELECT count(*) FROM books b WHERE b.pub_id = ch.target_id) AS blocking
      FROM ch LEFT JOIN publishers p ON p.id = ch.target_id),
k AS (SELECT *, row_number() OVER (PARTITION BY id, found AND blocking = 0 ORDER BY seq) AS k FROM r)
SELECT seq, id,
       CASE WHEN NOT found THEN 'not_found' WHEN blocking > 0 THEN 'referenced'
            WHEN k = 1 THEN 'applied' ELSE 'not_found' END AS outcome,
       CAST(CASE WHEN found AND blocking > 0 THEN blocking ELSE 0 END AS BIGINT) AS blocking_books
FROM k
"""

DELETE_AUTHORS_SQL = """
WITH ch AS (SELECT DISTINCT seq, target_id FROM change_feed WHERE entity = 'author' AND action = 'delete'),
r AS (SELECT ch.seq, ch.target_id AS id, a.id IS NOT NULL AS found,
             (SELECT count(*) FROM books b WHERE b.auth_id = ch.target_id OR b.auth2_id = ch.target_id) AS blocking
      FROM ch LEFT JOIN authors a ON a.id = ch.target_id),
k AS (SELECT *, row_number() OVER (PARTITION BY id, found AND blocking = 0 ORDER BY seq) AS k FROM r)
SELECT seq, id,
       CASE WHEN NOT found THEN 'not_found' WHEN blocking > 0 THEN 'referenced'
            WHEN k = 1 THEN 'applied' ELSE 'not_found' END AS outcome,
       CAST(CASE WHEN found AND blocking > 0 THEN blocking ELSE 0 END AS BIGINT) AS blocking_books
FROM k
"""
