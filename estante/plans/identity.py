"""Identifiers derived from the catalogue: folded titles, slugs, file stems,
embedded document metadata, and the JSON export of the book records."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estante.functions import text as X
from estante.operators import relations
from estante.operators.slugs import assign_unique_slugs
from estante.plans.catalog import denormalize_books, tag_counts
from estante.sources.catalog import read_catalog
from estante.sources.storage import materialize, new_output_dir, write_table


def fold_accents(cat) -> DataFrame:
    return cat.books.select("id", X.fold("title").alias("title_folded"),
                            X.fold("short_title").alias("short_title_folded"))


def fold_accents_query(spark: SparkSession, root: str) -> DataFrame:
    return fold_accents(read_catalog(spark, root))


def derive_author_slugs(cat) -> DataFrame:
    """Each author's slug from last name and name, flagging clashes and stale stored slugs."""
    a = cat.authors.select("id", F.col("slug").alias("stored"),
                           X.author_slug("last_name", "name").alias("slug"))
    holders = a.where(F.col("slug").isNotNull()).groupBy("slug").agg(F.count(F.lit(1)).alias("_n"))
    return a.join(holders, "slug", "left").select(
        "id", "slug",
        F.coalesce(F.col("_n") > 1, F.lit(False)).alias("clash"),
        (F.col("stored").isNotNull() & ~F.col("stored").eqNullSafe(F.col("slug"))).alias("stale"),
    )


def derive_author_slugs_query(spark: SparkSession, root: str) -> DataFrame:
    return derive_author_slugs(read_catalog(spark, root))


def book_stems(cat) -> DataFrame:
    """(id, stem, filename) with the stem from the first author; null without one."""
    b = cat.books.select("id", "auth_id", "short_title", "filename")
    a = cat.authors.select(F.col("id").alias("_aid"), "name", "last_name")
    j = b.join(a, b["auth_id"] == a["_aid"], "left")
    stem = F.when(F.col("_aid").isNull(), F.lit(None).cast("string")).otherwise(
        X.file_stem(F.col("last_name"), F.col("name"), F.col("short_title")))
    return j.select("id", stem.alias("stem"), "filename")


def derive_file_stems(cat) -> DataFrame:
    s = book_stems(cat)
    matches = (F.col("filename") == F.col("stem")) | (
        F.col("filename") == F.concat(F.col("stem"), F.lit("_"), F.col("id").cast("string")))
    return s.select("id", "stem", F.coalesce(matches, F.lit(False)).alias("matches_stored"))


def derive_file_stems_query(spark: SparkSession, root: str) -> DataFrame:
    return derive_file_stems(read_catalog(spark, root))


def document_metadata(cat) -> DataFrame:
    """Title, author, publisher and comment to embed in each book's PDF, without control characters."""
    b = cat.books.select("id", "short_title", "auth_id", "pub_id")
    a = cat.authors.select(F.col("id").alias("_aid"), "name", "last_name")
    p = cat.publishers.select(F.col("id").alias("_pid"), F.col("name").alias("_pub"))
    j = b.join(a, b["auth_id"] == a["_aid"]).join(p, F.col("pub_id") == p["_pid"])
    full = F.concat(F.coalesce("name", F.lit("")), F.lit(" "), F.col("last_name"))
    return j.select(
        "id", X.strip_control("short_title").alias("title"), X.strip_control(full).alias("author"),
        X.strip_control("_pub").alias("publisher"),
        X.strip_control(F.concat(F.col("short_title"), F.lit(" by "), full)).alias("comment"),
    )


def document_metadata_query(spark: SparkSession, root: str) -> DataFrame:
    return document_metadata(read_catalog(spark, root))


def book_base_slugs(books: DataFrame, authors: DataFrame) -> DataFrame:
    """(id, base): the unsuffixed slug of each book from its first author and short title."""
    a = authors.select(F.col("id").alias("_aid"), F.col("name").alias("_an"), F.col("last_name").alias("_al"))
    j = books.select("id", "auth_id", "short_title").join(a, F.col("auth_id") == a["_aid"], "left")
    return j.select("id", X.book_base_slug(F.col("_al"), F.col("_an"), F.col("short_title")).alias("base"))


def backfill_slugs(cat) -> tuple[DataFrame, DataFrame]:
    """Fresh unique slugs for books and publishers, stored slugs ignored, lowest id keeps the bare base."""
    books = assign_unique_slugs(book_base_slugs(cat.books, cat.authors), "base", "id")
    pubs = assign_unique_slugs(cat.publishers.select("id", X.slugify("name").alias("base")), "base", "id")
    return books.select("id", "slug"), pubs.select("id", "slug")


def backfill_slugs_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write books and publishers with recomputed slugs; return (entity, id, slug)."""
    out = out or new_output_dir(spark, "backfill_slugs")
    cat = read_catalog(spark, root)
    book_slugs, pub_slugs = backfill_slugs(cat)
    slugs = materialize(
        book_slugs.select(F.lit("book").alias("entity"), "id", "slug")
        .unionByName(pub_slugs.select(F.lit("publisher").alias("entity"), "id", "slug")),
        f"{out}/slugs")
    new_books = cat.books.drop("slug").join(
        slugs.where(F.col("entity") == "book").select("id", "slug"), "id", "left").select(*cat.books.columns)
    new_pubs = cat.publishers.drop("slug").join(
        slugs.where(F.col("entity") == "publisher").select("id", "slug"), "id", "left").select(
        *cat.publishers.columns)
    write_table(new_books, f"{out}/books")
    write_table(new_pubs, f"{out}/publishers")
    return slugs


ASSET_KINDS = (
    # (kind, folder, suffix, required)
    ("pdfs", "pdfs", ".pdf", True),
    ("covers", "covers", ".jpg", True),
    ("torrents", "torrents", ".pdf.torrent", True),
    ("torrentadded", "torrentadded", ".pdf.torrent", False),
    ("epubs", "epubs", ".epub", False),
)


def asset_paths(stem: F.Column) -> F.Column:
    """The five expected upload paths of a file stem, in purge order."""
    return F.array(*[F.concat(F.lit(f"{folder}/"), stem, F.lit(suffix)) for _, folder, suffix, _ in ASSET_KINDS])


def asset_manifest(books: DataFrame) -> DataFrame:
    """The files every book with a file name is expected to have."""
    entries = F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.concat(F.lit(f"{folder}/"), F.col("filename"), F.lit(suffix)).alias("path"),
                 F.lit(req).alias("required"))
        for kind, folder, suffix, req in ASSET_KINDS
    ])
    return (books.where(F.col("filename").isNotNull())
            .select(F.col("id").alias("book_id"), F.inline(entries)))


def asset_manifest_query(spark: SparkSession, root: str) -> DataFrame:
    return asset_manifest(read_catalog(spark, root).books)


EXPORT_KEYS = (
    "id", "year", "title", "short_title", "tags", "author_id", "author_name", "author_last_name", "author_slug",
    "author2_id", "author2_name", "author2_last_name", "author2_slug", "publisher_id", "publisher_name",
    "publisher_slug", "dir_dwl", "slug", "version", "filename", "isbn", "description", "pages", "external_link",
)


def _omit_zero(name: str, dtype: str) -> F.Column:
    c = F.col(name)
    if dtype.startswith("array"):
        zero = F.size(c) == 0
    elif dtype == "string":
        zero = c == ""
    elif dtype == "boolean":
        zero = ~c
    else:
        zero = c == 0
    return F.when(zero, F.lit(None)).otherwise(c).alias(name)


def export_json(details: DataFrame) -> DataFrame:
    """(id, json): each book as the service's JSON record.

    ``to_json`` leaves out null fields, so zero values are turned into nulls
    first; id and version always stay, second-author fields only drop when null.
    """
    types = dict(details.dtypes)
    fields = []
    for k in EXPORT_KEYS:
        if k in ("id", "version") or k.startswith("author2_"):
            fields.append(F.col(k))
        else:
            fields.append(_omit_zero(k, types[k]))
    return details.select("id", F.to_json(F.struct(*fields)).alias("json"))


def export_catalog_json_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the JSON lines as text files and return (id, json)."""
    out = out or new_output_dir(spark, "catalog_json")
    records = materialize(export_json(denormalize_books(read_catalog(spark, root))), f"{out}/records")
    records.select("json").write.text(f"{out}/lines")
    return records


def json_records(cat) -> dict[str, DataFrame]:
    """(record_key, json) of authors, publishers, tags and accounts; every key is written, nulls as null."""
    utc = F.to_utc_timestamp("created_at", F.current_timezone())
    created = F.concat(F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss"), F.regexp_replace(
        F.date_format(utc, ".SSSSSS"), r"\.?0*\z", ""), F.lit("Z"))
    entities = {
        "author": relations.author_book_counts(cat.books, cat.authors).select("author_id", "book_count").join(
            cat.authors, F.col("author_id") == F.col("id")).select("id", "name", "last_name", "slug", F.col("book_count").alias("books")),
        "publisher": relations.publisher_book_counts(cat.books, cat.publishers).select("publisher_id", "book_count").join(
            cat.publishers, F.col("publisher_id") == F.col("id")).select("id", "name", "slug", F.col("book_count").alias("books")),
        "tag": tag_counts(cat.books).where("name IS NOT NULL").select("name", F.col("book_count").alias("books")),
        "user": cat.users.select("id", created.alias("created_at"), "name", "email", "activated"),
    }
    return {entity: rows.select(F.col(rows.columns[0]).cast("string").alias("record_key"), F.to_json(
        F.struct(*rows.columns), {"ignoreNullFields": "false"}).alias("json")) for entity, rows in entities.items()}


def export_records_json_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write authors, publishers, tags and accounts as JSON lines, apart per entity, and return (entity, record_key, json)."""
    out = out or new_output_dir(spark, "records_json")
    written = []
    for entity, rows in json_records(read_catalog(spark, root)).items():
        rows = materialize(rows, f"{out}/records/{entity}")
        rows.select("json").write.text(f"{out}/lines/{entity}")
        written.append(rows.select(F.lit(entity).alias("entity"), "record_key", "json"))
    return reduce(DataFrame.unionByName, written)


def scan_assets_query(spark: SparkSession, root: str) -> DataFrame:
    from estante.sources.assets import scan_assets

    return scan_assets(read_catalog(spark, root).asset_files)


def reconcile_assets_query(spark: SparkSession, root: str) -> DataFrame:
    from estante.sources.assets import reconcile_assets, scan_assets

    cat = read_catalog(spark, root)
    return reconcile_assets(asset_manifest(cat.books), scan_assets(cat.asset_files))


# Reference SQL (DuckDB) for the expected upload files.

ASSET_MANIFEST_SQL = """
SELECT id AS book_id, kind, path, required FROM (
  SELECT id, 'pdfs' AS kind, 'pdfs/' || filename || '.pdf' AS path, true AS required FROM books
  UNION ALL SELECT id, 'covers', 'covers/' || filename || '.jpg', true FROM books
  UNION ALL SELECT id, 'torrents', 'torrents/' || filename || '.pdf.torrent', true FROM books
  UNION ALL SELECT id, 'torrentadded', 'torrentadded/' || filename || '.pdf.torrent', false FROM books
  UNION ALL SELECT id, 'epubs', 'epubs/' || filename || '.epub', false FROM books
) WHERE path IS NOT NULL
"""
