"""Catalogue listings and lookups: books, authors, publishers and tags.

Every listing follows one plan: filter on keys and cheap predicates, check
parent existence with semi-joins, take the page as a top-k beside a scalar
total, and only then join display columns onto the (at most 100) page rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estante.functions.text import words
from estante.operators import paging, relations
from estante.operators.paging import SortSpec
from estante.sources.catalog import read_catalog
from estante.sources.storage import materialize, new_output_dir

BOOK_SORTS = ("id", "title", "year", "tags", "created_at")
AUTHOR_SORTS = ("id", "name", "last_name", "book_count")
PUBLISHER_SORTS = ("id", "name", "book_count")
PARENT_BOOK_SORTS = ("id", "title", "tags")

LIST_COLUMNS = [
    "position", "id", "title", "short_title", "year", "tags", "created_at", "slug", "filename", "version",
    "dir_dwl", "author_id", "author_name", "author_last_name", "author_slug", "author2_id", "author2_name",
    "author2_last_name", "author2_slug", "publisher_id", "publisher_name", "publisher_slug", "total_records",
]


def localize_page(df: DataFrame, bound: int) -> DataFrame:
    """Bring a result of proven small size (a page) into a local relation.

    The page is computed once; the later joins then broadcast it instead of
    recomputing the top-k for every use.
    """
    rows = df.take(bound + 1)
    if len(rows) > bound:
        raise AssertionError("page larger than its page size")
    return df.sparkSession.createDataFrame(rows, df.schema)


def has_all_tags(tags_col: str, wanted) -> F.Column:
    """Array containment: every wanted tag occurs, exactly, ignoring order and repeats."""
    cond = F.lit(True)
    for t in sorted(set(wanted)):
        cond = cond & F.array_contains(F.col(tags_col), F.lit(t))
    return cond


def filtered_books(cat, tags=(), authslug: str = "", pubslug: str = "") -> DataFrame:
    """Books that the book listing shows, before ordering: parents exist, filters pass."""
    books = cat.books
    if tags:
        books = books.where(has_all_tags("tags", tags))
    publishers = cat.publishers.where(F.col("slug") == pubslug) if pubslug else cat.publishers
    books = relations.with_existing_parents(books, cat.authors, publishers)
    if authslug:
        hit = cat.authors.where(F.col("slug") == authslug).select("id")
        m1 = hit.select(F.col("id").alias("_m1"))
        m2 = hit.select(F.col("id").alias("_m2"))
        books = (books.join(m1, books["auth_id"] == m1["_m1"], "left")
                 .join(m2, F.col("auth2_id") == m2["_m2"], "left")
                 .where(F.col("_m1").isNotNull() | F.col("_m2").isNotNull())
                 .drop("_m1", "_m2"))
    return books


def list_books(cat, tags=(), authslug: str = "", pubslug: str = "", sort: str = "-created_at",
               page: int = 1, page_size: int = paging.DEFAULT_PAGE_SIZE) -> DataFrame:
    """One page of the book listing with its filters and the total of the whole result."""
    spec = SortSpec.parse(sort, BOOK_SORTS)
    books = filtered_books(cat, tags, authslug, pubslug).select(
        "id", "title", "short_title", "year", "tags", "created_at", "slug", "filename", "version", "dir_dwl",
        "auth_id", "auth2_id", "pub_id")
    rows = localize_page(paging.take_page(books, paging.ordering(spec, "title", "id"), page, page_size), page_size)
    return relations.enrich_books(rows, cat.authors, cat.publishers, small=True).select(*LIST_COLUMNS)


def list_books_query(spark: SparkSession, root: str) -> DataFrame:
    """The first page of the whole listing, newest first."""
    return list_books(read_catalog(spark, root))


def list_books_tagged_query(spark: SparkSession, root: str) -> DataFrame:
    """The newest 20 essays: the listing filtered on one tag."""
    return list_books(read_catalog(spark, root), tags=("ensayo",))


def paginate_all(cat, sort: str = "-created_at", page_size: int = paging.DEFAULT_PAGE_SIZE) -> DataFrame:
    """Every listed book with its position, page and the last page, in listing order."""
    spec = SortSpec.parse(sort, BOOK_SORTS)
    paging.check_page(1, page_size)
    books = filtered_books(cat).select("id", "title", "year", "tags", "created_at")
    numbered = paging.number_rows(books, paging.ordering(spec, "title", "id"))
    n = paging.total(books)
    return numbered.select(
        "id", "position",
        F.ceil(F.col("position") / F.lit(page_size)).cast("long").alias("page"),
        F.ceil(n / F.lit(page_size)).cast("long").alias("last_page"),
    )


def paginate_all_query(spark: SparkSession, root: str) -> DataFrame:
    return paginate_all(read_catalog(spark, root))


def random_books_page(cat, seed: int = 42, tags=(), authslug: str = "", pubslug: str = "",
                      page: int = 1, page_size: int = paging.DEFAULT_PAGE_SIZE) -> DataFrame:
    """A page of the listing in a random order fixed by ``seed`` and the book ids alone.

    The order key is a hash of (seed, id), so it does not depend on how the
    data is partitioned, and pages of one seed tile the result.
    """
    books = filtered_books(cat, tags, authslug, pubslug).select(
        "id", "title", "year", "tags", F.col("auth_id").alias("author_id"), F.col("pub_id").alias("publisher_id"),
        F.xxhash64(F.lit(seed).cast("long"), F.col("id")).alias("_shuffle"))
    rows = paging.take_page(books, [F.col("_shuffle").asc(), F.col("id").asc()], page, page_size)
    return rows.select("position", "id", "title", "year", "tags", "author_id", "publisher_id", "total_records")


def random_books_page_query(spark: SparkSession, root: str) -> DataFrame:
    return random_books_page(read_catalog(spark, root))


def author_book_counts_query(spark: SparkSession, root: str) -> DataFrame:
    cat = read_catalog(spark, root)
    return relations.author_book_counts(cat.books, cat.authors)


def publisher_book_counts_query(spark: SparkSession, root: str) -> DataFrame:
    cat = read_catalog(spark, root)
    return relations.publisher_book_counts(cat.books, cat.publishers)


def author_book_pairs(cat) -> DataFrame:
    """The author-to-book relation over both roles; authors without books keep one empty row."""
    roles = relations.author_roles(cat.books).select(
        "author_id", "book_id",
        F.when(F.col("first") & F.col("second"), "both").when(F.col("first"), "first")
        .otherwise("second").alias("role"))
    return cat.authors.select(F.col("id").alias("author_id")).join(roles, "author_id", "left")


def author_book_pairs_query(spark: SparkSession, root: str) -> DataFrame:
    return author_book_pairs(read_catalog(spark, root))


def unreferenced_parents(cat) -> DataFrame:
    """Authors and publishers with the number of books that block their deletion."""
    a = relations.author_book_counts(cat.books, cat.authors).select(
        F.lit("author").alias("entity"), F.col("author_id").alias("id"), F.col("book_count").alias("referencing_books"))
    p = relations.publisher_book_counts(cat.books, cat.publishers).select(
        F.lit("publisher").alias("entity"), F.col("publisher_id").alias("id"),
        F.col("book_count").alias("referencing_books"))
    return a.unionByName(p).withColumn("deletable", F.col("referencing_books") == 0)


def unreferenced_parents_query(spark: SparkSession, root: str) -> DataFrame:
    return unreferenced_parents(read_catalog(spark, root))


def tag_counts(books: DataFrame) -> DataFrame:
    """(name, book_count): books per distinct tag; a tag repeated in one book counts once.

    A null element forms its own group, counted as 0 like ``count(tag)``.
    """
    return (books.select(F.explode(F.array_distinct("tags")).alias("name"))
            .groupBy("name").agg(F.count("name").alias("book_count")))


def list_tags(cat) -> DataFrame:
    """The tag vocabulary with book counts, ordered by tag (code point order, null last)."""
    counts = tag_counts(cat.books)
    return paging.number_rows(counts, [F.col("name").asc_nulls_last()]).select("position", "name", "book_count")


def list_tags_query(spark: SparkSession, root: str) -> DataFrame:
    return list_tags(read_catalog(spark, root))


def distinct_tags_query(spark: SparkSession, root: str) -> DataFrame:
    books = read_catalog(spark, root).books
    return books.select(F.explode("tags").alias("tag")).distinct()


def book_summaries(cat) -> DataFrame:
    """The summary record of every book with existing first author and publisher."""
    b = cat.books.select("id", "created_at", "title", "short_title", "year", "tags", "version", "slug",
                         "filename", "auth_id", "pub_id")
    a = cat.authors.select(F.col("id").alias("author_id"), F.col("name").alias("author_name"),
                           F.col("last_name").alias("author_last_name"))
    p = cat.publishers.select(F.col("id").alias("publisher_id"), F.col("name").alias("publisher_name"))
    return (b.join(a, b["auth_id"] == a["author_id"]).join(p, F.col("pub_id") == p["publisher_id"])
            .drop("auth_id", "pub_id"))


def book_summaries_query(spark: SparkSession, root: str) -> DataFrame:
    return book_summaries(read_catalog(spark, root))


DETAIL_COLUMNS = [
    "id", "created_at", "title", "short_title", "year", "tags", "version", "slug", "filename", "isbn",
    "description", "pages", "external_link", "dir_dwl", "author_id", "author_name", "author_last_name",
    "author_slug", "author2_id", "author2_name", "author2_last_name", "author2_slug", "publisher_id",
    "publisher_name", "publisher_slug",
]


def denormalize_books(cat) -> DataFrame:
    """The full detail view: each book with first author, optional second author and publisher."""
    return relations.enrich_books(cat.books, cat.authors, cat.publishers).select(*DETAIL_COLUMNS)


def denormalize_books_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the detail view as a table sorted by id, and return it."""
    out = out or new_output_dir(spark, "book_details")
    view = denormalize_books(read_catalog(spark, root)).orderBy("id")
    return materialize(view, out)


def _parent_page(books: DataFrame, key: str, sort: str, page: int, page_size: int) -> DataFrame:
    spec = SortSpec.parse(sort, PARENT_BOOK_SORTS)
    b = books.select(key, "id", "title", "short_title", "year", "tags", "version")
    return paging.take_page(b, paging.ordering(spec, "title", "id"), page, page_size)


def author_books(cat, author_id: int = 1, sort: str = "id", page: int = 1,
                 page_size: int = paging.DEFAULT_PAGE_SIZE) -> DataFrame:
    """An author's page: names, and one page of the books listing the author first."""
    if author_id < 1:
        raise paging.PageError("author id must be at least 1")
    author = cat.authors.where(F.col("id") == author_id).select(
        F.col("id").alias("auth_id"), F.col("name").alias("author_name"),
        F.col("last_name").alias("author_last_name"))
    rows = _parent_page(cat.books.where(F.col("auth_id") == author_id), "auth_id", sort, page, page_size)
    # The page holds at most page_size rows; the author side is one key lookup.
    return rows.join(F.broadcast(author), "auth_id").select(
        F.col("auth_id").alias("author_id"), "author_name", "author_last_name", "position", "id", "title",
        "short_title", "year", "tags", "version", "total_records")


def author_books_query(spark: SparkSession, root: str) -> DataFrame:
    return author_books(read_catalog(spark, root))


def publisher_books(cat, publisher_id: int = 1, sort: str = "id", page: int = 1,
                    page_size: int = paging.DEFAULT_PAGE_SIZE) -> DataFrame:
    """A publisher's page: its name and one page of its books."""
    if publisher_id < 1:
        raise paging.PageError("publisher id must be at least 1")
    pub = cat.publishers.where(F.col("id") == publisher_id).select(
        F.col("id").alias("pub_id"), F.col("name").alias("publisher_name"))
    rows = _parent_page(cat.books.where(F.col("pub_id") == publisher_id), "pub_id", sort, page, page_size)
    return rows.join(F.broadcast(pub), "pub_id").select(
        F.col("pub_id").alias("publisher_id"), "publisher_name", "position", "id", "title", "short_title", "year",
        "tags", "version", "total_records")


def publisher_books_query(spark: SparkSession, root: str) -> DataFrame:
    return publisher_books(read_catalog(spark, root))


def name_matches(field_words: F.Column, query: str) -> F.Column:
    """Every word of ``query`` is a word of the field; a query without words matches nothing.

    The query's words are a constant expression, folded once by the optimizer.
    """
    q = words(F.lit(query))
    return (F.size(q) > 0) & F.forall(q, lambda w: F.array_contains(field_words, w))


def list_authors(cat, name: str = "", last_name: str = "", sort: str = "last_name", page: int = 1,
                 page_size: int = paging.DEFAULT_PAGE_SIZE) -> DataFrame:
    """Author listing with name search and book counts over both author roles."""
    spec = SortSpec.parse(sort, AUTHOR_SORTS)
    authors = cat.authors.select("id", "name", "last_name", "slug")
    if name:
        # Matching the full name covers the first-name and last-name cases too:
        # the words of "name last_name" are the words of both parts.
        full = F.concat_ws(" ", F.col("name"), F.col("last_name"))
        authors = authors.where(name_matches(words(full), name))
    if last_name:
        authors = authors.where(name_matches(words("last_name"), last_name))
    counts = relations.author_roles(cat.books).groupBy("author_id").agg(F.count(F.lit(1)).alias("book_count"))
    listed = (authors.join(counts, authors["id"] == counts["author_id"], "left")
              .select("id", "name", "last_name", "slug", F.coalesce("book_count", F.lit(0)).alias("book_count")))
    rows = paging.take_page(listed, paging.ordering(spec, "last_name", "id"), page, page_size)
    return rows.select("position", "id", "name", "last_name", "slug", "book_count", "total_records")


def list_authors_query(spark: SparkSession, root: str) -> DataFrame:
    return list_authors(read_catalog(spark, root))


def list_publishers(cat, name: str = "", sort: str = "name", page: int = 1,
                    page_size: int = paging.DEFAULT_PAGE_SIZE) -> DataFrame:
    """Publisher listing with name search and book counts."""
    spec = SortSpec.parse(sort, PUBLISHER_SORTS)
    pubs = cat.publishers.select("id", "name", "slug")
    if name:
        pubs = pubs.where(name_matches(words("name"), name))
    counts = cat.books.groupBy(F.col("pub_id").alias("_pid")).agg(F.count(F.lit(1)).alias("book_count"))
    listed = (pubs.join(counts, pubs["id"] == counts["_pid"], "left")
              .select("id", "name", "slug", F.coalesce("book_count", F.lit(0)).alias("book_count")))
    rows = paging.take_page(listed, paging.ordering(spec, "name", "id"), page, page_size)
    return rows.select("position", "id", "name", "slug", "book_count", "total_records")


def list_publishers_query(spark: SparkSession, root: str) -> DataFrame:
    return list_publishers(read_catalog(spark, root))


# Reference SQL (DuckDB) stating what the queries above return, written in the
# naive form: OR joins, membership joins and window totals.

AUTHOR_BOOK_COUNTS_SQL = """
SELECT a.id AS author_id,
       CAST(count(DISTINCT b.id) AS BIGINT) AS book_count,
       CAST(count(DISTINCT CASE WHEN b.auth_id = a.id THEN b.id END) AS BIGINT) AS first_count
FROM authors a LEFT JOIN books b ON b.auth_id = a.id OR b.auth2_id = a.id
GROUP BY a.id
"""

PUBLISHER_BOOK_COUNTS_SQL = """
SELECT p.id AS publisher_id, CAST(count(b.id) AS BIGINT) AS book_count
FROM publishers p LEFT JOIN books b ON b.pub_id = p.id
GROUP BY p.id
"""

AUTHOR_BOOK_PAIRS_SQL = """
SELECT a.id AS author_id, b.id AS book_id,
       CASE WHEN b.id IS NULL THEN NULL
            WHEN b.auth_id = a.id AND b.auth2_id = a.id THEN 'both'
            WHEN b.auth_id = a.id THEN 'first' ELSE 'second' END AS role
FROM authors a LEFT JOIN books b ON b.auth_id = a.id OR b.auth2_id = a.id
"""

UNREFERENCED_PARENTS_SQL = """
SELECT 'author' AS entity, a.id AS id, CAST(count(DISTINCT b.id) AS BIGINT) AS referencing_books,
       count(DISTINCT b.id) = 0 AS deletable
FROM authors a LEFT JOIN books b ON b.auth_id = a.id OR b.auth2_id = a.id GROUP BY a.id
UNION ALL
SELECT 'publisher', p.id, CAST(count(b.id) AS BIGINT), count(b.id) = 0
FROM publishers p LEFT JOIN books b ON b.pub_id = p.id GROUP BY p.id
"""

DISTINCT_TAGS_SQL = """
SELECT DISTINCT unnest(tags) AS tag FROM books
"""

LIST_TAGS_SQL = """
WITH vocabulary AS (SELECT DISTINCT unnest(tags) AS name FROM books)
SELECT CAST(row_number() OVER (ORDER BY name ASC NULLS LAST) AS BIGINT) AS position, name,
       CAST((SELECT count(*) FROM books b WHERE list_contains(b.tags, v.name)) AS BIGINT) AS book_count
FROM vocabulary v
"""

BOOK_SUMMARIES_SQL = """
SELECT b.id, b.created_at, b.title, b.short_title, b.year, b.tags, b.version, b.slug, b.filename,
       a.id AS author_id, a.name AS author_name, a.last_name AS author_last_name,
       p.id AS publisher_id, p.name AS publisher_name
FROM books b JOIN authors a ON a.id = b.auth_id JOIN publishers p ON p.id = b.pub_id
"""

DENORMALIZE_BOOKS_SQL = """
SELECT b.id, b.created_at, b.title, b.short_title, b.year, b.tags, b.version, b.slug, b.filename, b.isbn,
       b.description, b.pages, b.external_link, b.dir_dwl,
       a.id AS author_id, a.name AS author_name, a.last_name AS author_last_name, a.slug AS author_slug,
       a2.id AS author2_id, a2.name AS author2_name, a2.last_name AS author2_last_name, a2.slug AS author2_slug,
       p.id AS publisher_id, p.name AS publisher_name, p.slug AS publisher_slug
FROM books b JOIN authors a ON a.id = b.auth_id JOIN publishers p ON p.id = b.pub_id
LEFT JOIN authors a2 ON a2.id = b.auth2_id
"""

LIST_BOOKS_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY b.created_at DESC NULLS FIRST, b.title, b.id) AS BIGINT) AS position,
         b.id, b.title, b.short_title, b.year, b.tags, b.created_at, b.slug, b.filename, b.version, b.dir_dwl,
         a.id AS author_id, a.name AS author_name, a.last_name AS author_last_name, a.slug AS author_slug,
         a2.id AS author2_id, a2.name AS author2_name, a2.last_name AS author2_last_name,
         a2.slug AS author2_slug, p.id AS publisher_id, p.name AS publisher_name, p.slug AS publisher_slug,
         CAST(count(*) OVER () AS BIGINT) AS total_records
  FROM books b JOIN authors a ON a.id = b.auth_id JOIN publishers p ON p.id = b.pub_id
  LEFT JOIN authors a2 ON a2.id = b.auth2_id
) WHERE position BETWEEN 1 AND 20
"""

PAGINATE_ALL_SQL = """
SELECT id, position, CAST(ceil(position / 20.0) AS BIGINT) AS page,
       CAST(ceil(count(*) OVER () / 20.0) AS BIGINT) AS last_page
FROM (SELECT b.id, row_number() OVER (ORDER BY b.created_at DESC NULLS FIRST, b.title, b.id) AS position
      FROM books b JOIN authors a ON a.id = b.auth_id JOIN publishers p ON p.id = b.pub_id)
"""

AUTHOR_BOOKS_SQL = """
SELECT a.id AS author_id, a.name AS author_name, a.last_name AS author_last_name, x.position, x.id, x.title,
       x.short_title, x.year, x.tags, x.version, x.total_records
FROM authors a JOIN (
  SELECT b.auth_id, CAST(row_number() OVER (ORDER BY b.id, b.title, b.id) AS BIGINT) AS position, b.id, b.title,
         b.short_title, b.year, b.tags, b.version, CAST(count(*) OVER () AS BIGINT) AS total_records
  FROM books b WHERE b.auth_id = 1) x ON x.auth_id = a.id
WHERE a.id = 1 AND x.position <= 20
"""

PUBLISHER_BOOKS_SQL = """
SELECT p.id AS publisher_id, p.name AS publisher_name, x.position, x.id, x.title, x.short_title, x.year, x.tags,
       x.version, x.total_records
FROM publishers p JOIN (
  SELECT b.pub_id, CAST(row_number() OVER (ORDER BY b.id, b.title, b.id) AS BIGINT) AS position, b.id, b.title,
         b.short_title, b.year, b.tags, b.version, CAST(count(*) OVER () AS BIGINT) AS total_records
  FROM books b WHERE b.pub_id = 1) x ON x.pub_id = p.id
WHERE p.id = 1 AND x.position <= 20
"""

LIST_PUBLISHERS_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY p.name ASC NULLS LAST, p.name, p.id) AS BIGINT) AS position,
         p.id, p.name, p.slug, CAST(count(b.id) AS BIGINT) AS book_count,
         CAST(count(*) OVER () AS BIGINT) AS total_records
  FROM publishers p LEFT JOIN books b ON b.pub_id = p.id
  GROUP BY p.id, p.name, p.slug
) WHERE position <= 20
"""

LIST_AUTHORS_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY a.last_name ASC NULLS LAST, a.last_name, a.id) AS BIGINT) AS position,
         a.id, a.name, a.last_name, a.slug, CAST(count(DISTINCT b.id) AS BIGINT) AS book_count,
         CAST(count(*) OVER () AS BIGINT) AS total_records
  FROM authors a LEFT JOIN books b ON b.auth_id = a.id OR b.auth2_id = a.id
  GROUP BY a.id, a.name, a.last_name, a.slug
) WHERE position <= 20
"""


def requested_slugs(requests: DataFrame) -> DataFrame:
    """(slug, requests): distinct well-formed book slugs asked for by GET /v1/books/<slug>."""
    from estante.functions import web
    from estante.operators.traffic import dedupe

    seg = F.regexp_extract(web.path_only("path"), r"^/v1/books/([^/]+)\z", 1)
    asked = (dedupe(requests.where((F.col("method") == "GET") & (seg != "")))
             .select("request_id", F.try_url_decode(seg).alias("slug")))
    return (asked.where(F.col("slug").rlike(r"^[a-z0-9-]+\z"))
            .groupBy("slug").agg(F.count(F.lit(1)).alias("requests")))


def book_by_slug(cat) -> DataFrame:
    """The detail record of every book slug requested in the log that resolves to a book.

    A slug shared by several books resolves to the lowest id among those with
    both their first author and publisher, as a key lookup returns one row.
    """
    asked = requested_slugs(cat.requests)
    books = cat.books.where(F.col("slug").isNotNull()).join(asked.select("slug"), "slug", "left_semi")
    books = relations.with_existing_parents(books, cat.authors, cat.publishers)
    first = books.groupBy("slug").agg(F.min("id").alias("id"))
    detail = relations.enrich_books(books.join(first, ["slug", "id"], "left_semi"), cat.authors, cat.publishers)
    return detail.join(asked, "slug").select(
        "slug", "requests", "id", "title", "short_title", "year", "tags", "version", "filename", "description",
        "pages", "isbn", "external_link", "dir_dwl", "author_id", "author_name", "author_last_name", "author2_id",
        "publisher_id", "publisher_name")


def book_by_slug_query(spark: SparkSession, root: str) -> DataFrame:
    return book_by_slug(read_catalog(spark, root))


BOOK_BY_SLUG_SQL = """
WITH r AS (SELECT DISTINCT request_id, method, path FROM requests),
asked AS (
  SELECT url_decode(regexp_extract(split_part(path, '?', 1), '^/v1/books/([^/]+)$', 1)) AS slug,
         count(DISTINCT request_id) AS requests
  FROM r WHERE method = 'GET' AND regexp_extract(split_part(path, '?', 1), '^/v1/books/([^/]+)$', 1) <> ''
  GROUP BY 1),
hit AS (
  SELECT b.slug, min(b.id) AS id FROM books b JOIN authors a ON a.id = b.auth_id JOIN publishers p ON p.id = b.pub_id
  WHERE b.slug IN (SELECT slug FROM asked) GROUP BY b.slug)
SELECT s.slug, CAST(s.requests AS BIGINT) AS requests, b.id, b.title, b.short_title, b.year, b.tags, b.version,
       b.filename, b.description, b.pages, b.isbn, b.external_link, b.dir_dwl, a.id AS author_id,
       a.name AS author_name, a.last_name AS author_last_name, a2.id AS author2_id, p.id AS publisher_id,
       p.name AS publisher_name
FROM asked s JOIN hit h ON h.slug = s.slug JOIN books b ON b.id = h.id JOIN authors a ON a.id = b.auth_id
JOIN publishers p ON p.id = b.pub_id LEFT JOIN authors a2 ON a2.id = b.auth2_id
WHERE regexp_full_match(s.slug, '[a-z0-9-]+')
"""
