"""Joins between books and their parents, and the author-to-book relation.

The catalogue is a star around ``books``. Existence checks are semi-joins on
keys only; display columns are joined late, onto the rows that survive.
The "author in either role" join is an explode of the two author columns
followed by an equi-join, never an OR condition (which would plan as a nested
loop).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_existing_parents(books: DataFrame, authors: DataFrame, publishers: DataFrame) -> DataFrame:
    """Books whose first author and publisher rows exist (the inner joins of the listings)."""
    a = authors.select(F.col("id").alias("_aid"))
    p = publishers.select(F.col("id").alias("_pid"))
    return (books.join(a, books["auth_id"] == a["_aid"], "left_semi")
            .join(p, books["pub_id"] == p["_pid"], "left_semi"))


def author_roles(books: DataFrame) -> DataFrame:
    """(book_id, author_id, first, second): one row per book and distinct author id in either role."""
    return (
        books.select(F.col("id").alias("book_id"), "auth_id", "auth2_id")
        .withColumn("author_id", F.explode(F.array_distinct(F.array_compact(F.array("auth_id", "auth2_id")))))
        .select(
            "book_id", "author_id",
            F.coalesce(F.col("auth_id") == F.col("author_id"), F.lit(False)).alias("first"),
            F.coalesce(F.col("auth2_id") == F.col("author_id"), F.lit(False)).alias("second"),
        )
    )


def author_book_counts(books: DataFrame, authors: DataFrame) -> DataFrame:
    """(author_id, book_count, first_count) for every author, zeros included.

    Counted with partial aggregation before the join, so a hot author only
    ever sends one partial count per task across the shuffle.
    """
    counts = author_roles(books).groupBy("author_id").agg(
        F.count(F.lit(1)).alias("book_count"),
        F.count(F.when(F.col("first"), 1)).alias("first_count"),
    )
    return (
        authors.select(F.col("id").alias("author_id"))
        .join(counts, "author_id", "left")
        .select("author_id",
                F.coalesce("book_count", F.lit(0)).alias("book_count"),
                F.coalesce("first_count", F.lit(0)).alias("first_count"))
    )


def publisher_book_counts(books: DataFrame, publishers: DataFrame) -> DataFrame:
    counts = books.groupBy(F.col("pub_id").alias("publisher_id")).agg(F.count(F.lit(1)).alias("book_count"))
    return (
        publishers.select(F.col("id").alias("publisher_id"))
        .join(counts, "publisher_id", "left")
        .select("publisher_id", F.coalesce("book_count", F.lit(0)).alias("book_count"))
    )


def author_columns(authors: DataFrame, prefix: str) -> DataFrame:
    return authors.select(
        F.col("id").alias(f"{prefix}_id"), F.col("name").alias(f"{prefix}_name"),
        F.col("last_name").alias(f"{prefix}_last_name"), F.col("slug").alias(f"{prefix}_slug"),
    )


def publisher_columns(publishers: DataFrame) -> DataFrame:
    return publishers.select(
        F.col("id").alias("publisher_id"), F.col("name").alias("publisher_name"),
        F.col("slug").alias("publisher_slug"),
    )


def enrich_books(books: DataFrame, authors: DataFrame, publishers: DataFrame,
                 small: bool = False) -> DataFrame:
    """Books with first author and publisher (inner) and second author (left).

    With ``small=True`` the books side has a proven small size (a page), so it
    is broadcast and the parent tables are only filtered, never shuffled.
    """
    a1, a2, p = author_columns(authors, "author"), author_columns(authors, "author2"), publisher_columns(publishers)
    if small:
        b = F.broadcast(books)
        out = b.join(a1, b["auth_id"] == a1["author_id"], "inner")
        out = F.broadcast(out).join(p, out["pub_id"] == p["publisher_id"], "inner")
        wanted = F.broadcast(books.select(F.col("auth2_id").alias("_want")).where("_want IS NOT NULL").distinct())
        a2 = a2.join(wanted, a2["author2_id"] == wanted["_want"], "left_semi")
        return out.join(F.broadcast(a2), out["auth2_id"] == a2["author2_id"], "left")
    out = books.join(a1, books["auth_id"] == a1["author_id"], "inner")
    out = out.join(p, out["pub_id"] == p["publisher_id"], "inner")
    return out.join(a2, out["auth2_id"] == a2["author2_id"], "left")
