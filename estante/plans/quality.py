"""Data-quality jobs over the catalogue and accounts: rule checks, constraint
checks, the integrity report, and the typed load of the extracts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estante.operators import quality as Q
from estante.sources import schemas
from estante.sources.catalog import read_catalog, read_table
from estante.sources.storage import materialize, new_output_dir, write_table


def latest_book_year(cat) -> F.Column:
    """Year of the greatest books.created_at, as a scalar subquery."""
    from estante.operators.changes import utc_year

    return cat.books.select(utc_year(F.max("created_at"))).scalar()


def validate_books_query(spark: SparkSession, root: str) -> DataFrame:
    """Book rule failures, judged as of the newest book in the table."""
    cat = read_catalog(spark, root)
    return Q.validate_books(cat.books, latest_book_year(cat))


def validate_authors_publishers_query(spark: SparkSession, root: str) -> DataFrame:
    cat = read_catalog(spark, root)
    return Q.validate_authors_publishers(cat.authors, cat.publishers)


def validate_users_query(spark: SparkSession, root: str) -> DataFrame:
    return Q.validate_users(read_catalog(spark, root).users)


def check_unique_keys_query(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_unique_keys(read_catalog(spark, root))


def check_foreign_keys_query(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_foreign_keys(read_catalog(spark, root))


def check_tag_counts_query(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_tag_counts(read_catalog(spark, root).books)


def check_not_null_query(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_not_null(read_catalog(spark, root))


def integrity_checks(cat) -> list[tuple[str, DataFrame, F.Column | None]]:
    """(check family, violating rows, check-name column) of every check in the report."""
    return [
        ("unique", Q.check_unique_keys(cat), F.concat(F.lit("unique:"), F.col("key_name"))),
        ("reference", Q.check_foreign_keys(cat), F.concat(F.lit("reference:"), F.col("reference"))),
        ("tag_count", Q.check_tag_counts(cat.books), F.lit("tag_count")),
        ("not_null", Q.check_not_null(cat),
         F.concat(F.lit("not_null:"), F.col("table_name"), F.lit("."), F.col("column_name"))),
        ("valid_books", Q.validate_books(cat.books, latest_book_year(cat)), F.lit("valid:books")),
        ("valid_authors_publishers", Q.validate_authors_publishers(cat.authors, cat.publishers),
         F.lit("valid:authors_publishers")),
        ("valid_users", Q.validate_users(cat.users), F.lit("valid:users")),
    ]


def all_check_names() -> list[str]:
    names = [f"unique:{k}" for k in Q.KEY_NAMES]
    names += [f"reference:{r[0]}" for r in Q.REFERENCES]
    names += ["tag_count"]
    names += [f"not_null:{t}.{c}" for t, cols in schemas.REQUIRED_COLUMNS.items() for c in cols]
    names += ["valid:books", "valid:authors_publishers", "valid:users"]
    return names


def catalog_integrity_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write each check's violating rows aside, then one count per check, zeros included."""
    out = out or new_output_dir(spark, "integrity")
    cat = read_catalog(spark, root)
    counts = []
    for family, rows, name_col in integrity_checks(cat):
        written = materialize(rows, f"{out}/violations/{family}")
        if family == "not_null":
            # The null counts are already one row per column.
            counts.append(written.select(name_col.alias("check_name"), F.col("nulls").alias("violations")))
        else:
            counts.append(written.groupBy(name_col.alias("check_name")).agg(F.count(F.lit(1)).alias("violations")))
    found = reduce(DataFrame.unionByName, counts)
    names = spark.createDataFrame([(n,) for n in all_check_names()], "check_name string")
    report = names.join(found, "check_name", "left").select(
        "check_name", F.coalesce("violations", F.lit(0)).cast("long").alias("violations"))
    return materialize(report, f"{out}/report")


CATALOG_TABLES = ("books", "authors", "publishers", "users", "tokens", "permissions", "users_permissions")


def load_catalog(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Read each extract with its declared schema (conforming older books extracts),
    write each typed table to a new folder, and report the rows; a table whose written rows differ in number from those read fails the job."""
    out = out or new_output_dir(spark, "catalog")
    counts = []
    for t in CATALOG_TABLES:
        write_table(read_table(spark, root, t), f"{out}/{t}")
        written = spark.read.schema(schemas.TABLES[t]).parquet(f"{out}/{t}")
        rows_read, rows = read_table(spark, root, t).count(), written.count()
        if rows_read != rows:
            raise RuntimeError(f"{t}: {rows_read} rows read, {rows} written")
        counts.append((t, rows_read, rows))
    return materialize(spark.createDataFrame(counts, "table_name string, rows_read long, rows long"), f"{out}/row_counts").select("table_name", "rows")


# Reference SQL (DuckDB) for the constraint checks.

CHECK_TAG_COUNTS_SQL = """
SELECT id, CAST(len(tags) AS INTEGER) AS tag_count FROM books
WHERE tags IS NULL OR len(tags) < 1 OR len(tags) > 5
"""

CHECK_FOREIGN_KEYS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'books.auth_id' AS reference, CAST(b.id AS VARCHAR) AS child, b.auth_id AS missing_id FROM books b
  WHERE b.auth_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM authors a WHERE a.id = b.auth_id)
  UNION ALL
  SELECT 'books.auth2_id', CAST(b.id AS VARCHAR), b.auth2_id FROM books b
  WHERE b.auth2_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM authors a WHERE a.id = b.auth2_id)
  UNION ALL
  SELECT 'books.pub_id', CAST(b.id AS VARCHAR), b.pub_id FROM books b
  WHERE b.pub_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM publishers p WHERE p.id = b.pub_id)
  UNION ALL
  SELECT 'tokens.user_id', lower(hex(t.hash)), t.user_id FROM tokens t
  WHERE t.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users u WHERE u.id = t.user_id)
  UNION ALL
  SELECT 'users_permissions.user_id', CAST(g.user_id AS VARCHAR) || chr(31) || CAST(g.permission_id AS VARCHAR),
         g.user_id FROM users_permissions g
  WHERE g.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users u WHERE u.id = g.user_id)
  UNION ALL
  SELECT 'users_permissions.permission_id',
         CAST(g.user_id AS VARCHAR) || chr(31) || CAST(g.permission_id AS VARCHAR), g.permission_id
  FROM users_permissions g
  WHERE g.permission_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM permissions p WHERE p.id = g.permission_id)
)
"""

CHECK_UNIQUE_KEYS_SQL = """
WITH v AS (
  SELECT 'books.id' AS key_name, CAST(id AS VARCHAR) AS value FROM books
  UNION ALL SELECT 'books.slug', slug FROM books
  UNION ALL SELECT 'books.filename', filename FROM books
  UNION ALL SELECT 'authors.id', CAST(id AS VARCHAR) FROM authors
  UNION ALL SELECT 'authors.slug', slug FROM authors
  UNION ALL SELECT 'authors.name_last_name', name || chr(31) || last_name FROM authors
  UNION ALL SELECT 'publishers.id', CAST(id AS VARCHAR) FROM publishers
  UNION ALL SELECT 'publishers.slug', slug FROM publishers
  UNION ALL SELECT 'publishers.name', name FROM publishers
  UNION ALL SELECT 'users.id', CAST(id AS VARCHAR) FROM users
  UNION ALL SELECT 'users.email', lower(email) FROM users
  UNION ALL SELECT 'tokens.hash', lower(hex(hash)) FROM tokens
  UNION ALL SELECT 'permissions.id', CAST(id AS VARCHAR) FROM permissions
  UNION ALL SELECT 'users_permissions.pair', CAST(user_id AS VARCHAR) || chr(31) || CAST(permission_id AS VARCHAR)
            FROM users_permissions
)
SELECT key_name, value, CAST(count(*) AS BIGINT) AS rows FROM v WHERE value IS NOT NULL
GROUP BY key_name, value HAVING count(*) > 1
"""

VALIDATE_AUTHORS_PUBLISHERS_SQL = """
SELECT 'author' AS entity, id, 'last_name' AS field,
       CASE WHEN coalesce(last_name, '') = '' THEN 'required' ELSE 'too_long' END AS rule
FROM authors WHERE coalesce(last_name, '') = '' OR strlen(last_name) > 200
UNION ALL
SELECT 'publisher', id, 'name', CASE WHEN coalesce(name, '') = '' THEN 'required' ELSE 'too_long' END
FROM publishers WHERE coalesce(name, '') = '' OR strlen(name) > 200
"""

VALIDATE_USERS_SQL = """
WITH v AS (
  SELECT id,
    CASE WHEN coalesce(name, '') = '' THEN 'required' WHEN strlen(name) > 500 THEN 'too_long' END AS name_rule,
    CASE WHEN coalesce(email, '') = '' THEN 'required'
         WHEN NOT regexp_full_match(email, '[a-zA-Z0-9.!#$%&''*+/=?^_`{|}~-]+@[a-zA-Z0-9](?:[a-zA-Z0-9-]{0,61}[a-zA-Z0-9])?(?:\\.[a-zA-Z0-9](?:[a-zA-Z0-9-]{0,61}[a-zA-Z0-9])?)*')
           THEN 'invalid' END AS email_rule,
    CASE WHEN password_hash IS NULL OR octet_length(password_hash) = 0 THEN 'required' END AS hash_rule
  FROM users)
SELECT id, map_from_entries(list_filter([{'k': 'name', 'v': name_rule}, {'k': 'email', 'v': email_rule},
                                         {'k': 'password_hash', 'v': hash_rule}], lambda x: x.v IS NOT NULL)) AS errors
FROM v WHERE name_rule IS NOT NULL OR email_rule IS NOT NULL OR hash_rule IS NOT NULL
"""

CHECK_NOT_NULL_SQL = "SELECT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS nulls "
    f"FROM {t}"
    for t, cols in schemas.REQUIRED_COLUMNS.items() for c in cols
) + "\n) WHERE nulls > 0"

VALIDATE_BOOKS_SQL = """
WITH y AS (SELECT year(max(created_at)) AS current_year FROM books),
v AS (
  SELECT b.id,
    CASE WHEN coalesce(b.title, '') = '' THEN 'required' WHEN strlen(b.title) > 500 THEN 'too_long' END AS t_rule,
    CASE WHEN coalesce(b.year, 0) = 0 THEN 'required' WHEN b.year < 1000 THEN 'too_early'
         WHEN b.year > y.current_year THEN 'in_future' END AS y_rule,
    CASE WHEN len(coalesce(b.tags, [])) = 0 THEN 'too_few' WHEN len(b.tags) > 3 THEN 'too_many'
         WHEN len(list_distinct(b.tags)) + CASE WHEN len(list_filter(b.tags, lambda x: x IS NULL)) > 0 THEN 1 ELSE 0 END
              < len(b.tags) THEN 'repeated' END AS g_rule,
    CASE WHEN coalesce(b.auth_id, 0) < 1 THEN 'invalid' END AS a_rule,
    CASE WHEN coalesce(b.pub_id, 0) < 1 THEN 'invalid' END AS p_rule
  FROM books b, y)
SELECT id, map_from_entries(list_filter([{'k': 'title', 'v': t_rule}, {'k': 'year', 'v': y_rule},
                                         {'k': 'tags', 'v': g_rule}, {'k': 'author_id', 'v': a_rule},
                                         {'k': 'publisher_id', 'v': p_rule}], lambda x: x.v IS NOT NULL)) AS errors
FROM v WHERE coalesce(t_rule, y_rule, g_rule, a_rule, p_rule) IS NOT NULL
"""
