"""Merging of authors, publishers and tags that are the same, and books catalogued more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estante.functions import text as X
from estante.operators.components import connected_components
from estante.operators.relations import author_roles
from estante.plans.changes import _finish
from estante.sources.catalog import read_catalog
from estante.sources.storage import checkpointed, new_output_dir


def _removed(table: DataFrame, key: Column) -> DataFrame:
    """id and kept_id of the rows that share ``key`` with a row of a lower id."""
    keyed = table.select("id", key.alias("key")).where("key IS NOT NULL")
    kept = keyed.groupBy("key").agg(F.min("id").alias("kept_id"), F.count("*").alias("n")).where("n > 1")
    return checkpointed(keyed.join(kept, "key").where("id <> kept_id").select("id", "kept_id").distinct())


def merge_duplicates(cat) -> tuple[DataFrame, dict]:
    """Keep the lowest id of each group of equal authors (by derived slug) and publishers (by exact name).

    Books of a removed row point to the kept one afterwards. Returns one row per removed
    author or publisher with the number of books that named it.
    """
    authors = _removed(cat.authors, X.author_slug("last_name", "name"))
    publishers = _removed(cat.publishers, F.col("name"))

    def report(entity: str, removed: DataFrame, named: DataFrame) -> DataFrame:
        counts = named.join(removed, "id", "left_semi").groupBy("id").agg(F.count("*").alias("books"))
        return removed.join(counts, "id", "left").select(
            F.lit(entity).alias("entity"), "id", "kept_id", F.coalesce("books", F.lit(0)).cast("long").alias("books"))

    merged = report("author", authors, author_roles(cat.books).select(F.col("author_id").alias("id"))).unionByName(
        report("publisher", publishers, cat.books.select(F.col("pub_id").alias("id"))))
    books = cat.books
    for column, removed in (("auth_id", authors), ("auth2_id", authors), ("pub_id", publishers)):
        books = (books.join(removed.select(F.col("id").alias(column), "kept_id"), column, "left")
                 .withColumn(column, F.coalesce("kept_id", column)).drop("kept_id"))
    return merged, {"authors": cat.authors.join(authors, "id", "left_anti"),
                    "publishers": cat.publishers.join(publishers, "id", "left_anti"),
                    "books": books.select(*cat.books.columns)}


def merge_duplicates_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the merged authors, publishers and books, and report every row removed."""
    out = out or new_output_dir(spark, "merge_duplicates")
    merged, tables = merge_duplicates(read_catalog(spark, root))
    return _finish(spark, out, merged, tables)


def unify_tags(books: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Give tags that differ only in case, accents, invisible characters or outer blanks one spelling.

    The spelling that most books carry stays (on a tie the lowest by code point). Returns (tag, kept_tag, books) for each
    other spelling, with the books that carried it, and the new books. There a tag stands once, at its first
    place; null elements stay.
    """
    key = F.regexp_replace(F.lower(X.fold(F.regexp_replace("tag", r"\p{Cf}", ""))), r"(?U)^\s+|\s+\z", "")
    carried = books.select("id", F.explode(F.array_distinct("tags")).alias("tag")).where("tag IS NOT NULL")
    spellings = checkpointed(carried.groupBy("tag").agg(F.count("*").alias("books")).withColumn("key", key))
    kept = spellings.groupBy("key").agg(F.min(F.struct(-F.col("books"), "tag"))["tag"].alias("kept_tag"))
    replaced = checkpointed(spellings.join(kept, "key").where("tag <> kept_tag").select("tag", "kept_tag", "books"))

    spelt = carried.join(replaced, "tag").groupBy("id").agg(F.map_from_entries(F.collect_set(F.struct("tag", "kept_tag"))).alias("_spelt"))
    tags = F.coalesce(F.transform("tags", lambda t: F.when(t.isNotNull(), F.coalesce(F.col("_spelt")[t], t))), "tags")
    new = books.join(spelt, "id", "left").withColumn("tags", tags)
    once = F.filter("tags", lambda t, i: t.isNull() | (F.array_position("tags", t) == i + 1))
    return replaced, new.withColumn("tags", once).select(*books.columns)


def unify_tags_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the books with unified tags, and report every spelling replaced."""
    replaced, books = unify_tags(read_catalog(spark, root).books)
    return _finish(spark, out or new_output_dir(spark, "unify_tags"), replaced, {"books": books})


def isbn_key(isbn: str) -> F.Column:
    """The twelve digits that name an edition, alike for ISBN-10 and ISBN-13; null unless the check digit is right."""
    plain = F.upper(F.regexp_replace(isbn, r"(?U)[-\s]", ""))
    digits = F.transform(F.split(plain, ""), lambda d: F.when(d == "X", 10).otherwise(d.try_cast("int")))

    def weighted(weights: list[int]) -> F.Column:
        parts = F.zip_with(F.slice(digits, 1, len(weights)), F.array(*map(F.lit, weights)), lambda d, w: d * w)
        return F.aggregate(parts, F.lit(0), lambda total, part: total + part)

    return (F.when(plain.rlike(r"^[0-9]{9}[0-9X]\z") & (weighted(list(range(10, 0, -1))) % 11 == 0), F.concat(F.lit("978"), F.substring(plain, 1, 9)))
            .when(plain.rlike(r"^[0-9]{13}\z") & (weighted([1, 3] * 6 + [1]) % 10 == 0), F.substring(plain, 1, 12)))


def duplicate_books(books: DataFrame) -> DataFrame:
    """(id, first_id, copies) of books catalogued more than once: same first author and short title, or same ISBN, also through others.

    Each shared key links its books to the lowest id, so a title with many copies gives as many links, not all pairs.
    """
    title = F.trim(F.regexp_replace(F.lower(X.fold("short_title")), r"(?U)\s+", " "))
    keys = F.array_compact(F.array(F.when(title != "", F.concat_ws(":", F.lit("title"), F.col("auth_id"), title)), F.concat(F.lit("isbn:"), isbn_key("isbn"))))
    keyed = checkpointed(books.select("id", F.explode(keys).alias("key")))
    shared = keyed.groupBy("key").agg(F.min("id").alias("a"), F.count("*").alias("n")).where("n > 1")
    groups = connected_components(keyed.join(shared, "key").select("a", F.col("id").alias("b")))
    sizes = groups.groupBy("component").agg(F.count("*").alias("copies"))
    return groups.join(sizes, "component").select(F.col("node").alias("id"), F.col("component").alias("first_id"), "copies")


def duplicate_books_query(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_books(read_catalog(spark, root).books)
