"""Full catalogue search: accent-insensitive, Spanish-stemmed title match.

A title matches when every lexeme of the query occurs among its lexemes, in
any order. Lexemes: accent-folded, lowercased words without Spanish stop words,
stemmed. Stop words are removed after folding, so an accented stop word such
as "más" survives as "mas" and is stemmed like any other word.

The stemmer runs in Python, but only over the distinct words of the titles
(the vocabulary), never per row. Only the title words whose stem is a query
lexeme are joined back to the books, so the join carries few rows.
"""

from __future__ import annotations

import functools

import pandas as pd
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estante.functions.stemmer import stem
from estante.functions.text import words
from estante.operators import paging, relations
from estante.operators.paging import SortSpec
from estante.plans.catalog import BOOK_SORTS, LIST_COLUMNS, filtered_books, localize_page
from estante.sources.catalog import read_catalog
from estante.sources.storage import ship_package


@functools.cache
def spanish_stop_words() -> tuple[str, ...]:
    return tuple(StopWordsRemover.loadDefaultStopWords("spanish"))


@F.pandas_udf(T.StringType())
def spanish_stem(words_: pd.Series) -> pd.Series:
    return words_.map(lambda w: None if w is None else stem(w))


def lexemes_column(col) -> F.Column:
    """Distinct non-stop-word folded words of a text (before stemming)."""
    stop = F.array(*[F.lit(w) for w in spanish_stop_words()])
    return F.array_except(words(col), stop)


def query_lexemes(spark: SparkSession, query: str) -> list[str]:
    """Lexemes of a search string, tokenized by the same expression as the titles."""
    tokens = spark.range(1).select(lexemes_column(F.lit(query)).alias("t")).first()["t"]
    return sorted({stem(t) for t in tokens})


def title_matches(books: DataFrame, lexemes: list[str], text_col: str = "title") -> DataFrame:
    """Ids of ``books`` whose text holds every lexeme."""
    ship_package(books.sparkSession)
    tokens = books.select("id", F.explode(lexemes_column(F.col(text_col))).alias("word"))
    vocabulary = tokens.select("word").distinct()
    hits = (vocabulary.withColumn("lexeme", spanish_stem("word"))
            .where(F.col("lexeme").isin(lexemes)))
    return (tokens.join(hits, "word")
            .groupBy("id").agg(F.countDistinct("lexeme").alias("_found"))
            .where(F.col("_found") == len(lexemes)).select("id"))


def title_lexemes(books: DataFrame, text_col: str = "title") -> DataFrame:
    """(id, lexemes) for every book: the stored lexeme column a search index keeps."""
    ship_package(books.sparkSession)
    tokens = books.select("id", F.explode(lexemes_column(F.col(text_col))).alias("word"))
    stems = tokens.select("word").distinct().withColumn("lexeme", spanish_stem("word"))
    return tokens.join(stems, "word").groupBy("id").agg(F.array_sort(F.collect_set("lexeme")).alias("lexemes"))


def search_books(cat, title: str = "", tags=(), authslug: str = "", pubslug: str = "",
                 sort: str = "-created_at", page: int = 1,
                 page_size: int = paging.DEFAULT_PAGE_SIZE) -> DataFrame:
    """The book listing with a Spanish full-text title query on top of its filters."""
    spec = SortSpec.parse(sort, BOOK_SORTS)
    paging.check_page(page, page_size)
    books = filtered_books(cat, tags, authslug, pubslug).select(
        "id", "title", "short_title", "year", "tags", "created_at", "slug", "filename", "version", "dir_dwl",
        "auth_id", "auth2_id", "pub_id")
    if title:
        lexemes = query_lexemes(cat.spark, title)
        if not lexemes:
            books = books.limit(0)
        else:
            books = books.join(title_matches(books.select("id", "title"), lexemes), "id", "left_semi")
    rows = localize_page(paging.take_page(books, paging.ordering(spec, "title", "id"), page, page_size), page_size)
    return relations.enrich_books(rows, cat.authors, cat.publishers, small=True).select(*LIST_COLUMNS)


def search_books_query(spark: SparkSession, root: str) -> DataFrame:
    """Essays about the history of wars: stems make 'historias' match 'historia'."""
    return search_books(read_catalog(spark, root), title="historias de la guerra", tags=("ensayo",))


def book_lexemes_query(spark: SparkSession, root: str) -> DataFrame:
    """The search index: each book's sorted title lexemes, for repeated searches by array containment."""
    return title_lexemes(read_catalog(spark, root).books)
