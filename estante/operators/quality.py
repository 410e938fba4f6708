"""Field rules and table constraints, evaluated over whole tables.

Rules follow the service's input validation: per field, rules run in order and
the first failure is kept; a null is judged as the empty value, so a null can
never pass a rule silently. The result per row is a map of field to rule code.
Constraint checks (keys, references, tag counts, required columns) are
aggregations and anti-joins; each returns the violating rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estante.sources.schemas import REQUIRED_COLUMNS

# The service's e-mail pattern, anchored so that nothing, not even a newline,
# may follow the address.
EMAIL_PATTERN = (
    r"^[a-zA-Z0-9.!#$%&'*+/=?^_`{|}~-]+@[a-zA-Z0-9](?:[a-zA-Z0-9-]{0,61}[a-zA-Z0-9])?"
    r"(?:\.[a-zA-Z0-9](?:[a-zA-Z0-9-]{0,61}[a-zA-Z0-9])?)*\z"
)

UNIT_SEPARATOR = "\u001f"


def first_failure(*rules: tuple[Column, str]) -> Column:
    """The code of the first failing rule, or null when all pass."""
    out = None
    for failed, code in rules:
        out = F.when(failed, F.lit(code)) if out is None else out.when(failed, F.lit(code))
    return out


def error_map(fields: dict[str, Column]) -> Column:
    """Map of field to first failure, keeping only failed fields."""
    pairs = [x for name, code in fields.items() for x in (F.lit(name), code)]
    return F.map_filter(F.create_map(*pairs), lambda k, v: v.isNotNull())


def text_rules(col: Column, max_bytes: int) -> Column:
    s = F.coalesce(col, F.lit(""))
    return first_failure((s == "", "required"), (F.octet_length(s) > max_bytes, "too_long"))


def book_errors(title: Column, year: Column, tags: Column, auth_id: Column, pub_id: Column,
                current_year: Column) -> Column:
    y = F.coalesce(year, F.lit(0))
    t = F.coalesce(tags, F.array().cast("array<string>"))
    return error_map({
        "title": text_rules(title, 500),
        "year": first_failure((y == 0, "required"), (y < 1000, "too_early"), (y > current_year, "in_future")),
        "tags": first_failure((F.size(t) == 0, "too_few"), (F.size(t) > 3, "too_many"),
                              (F.size(F.array_distinct(t)) < F.size(t), "repeated")),
        "author_id": first_failure((F.coalesce(auth_id, F.lit(0)) < 1, "invalid")),
        "publisher_id": first_failure((F.coalesce(pub_id, F.lit(0)) < 1, "invalid")),
    })


def validate_books(books: DataFrame, current_year: Column) -> DataFrame:
    """(id, errors) for every book failing at least one input rule."""
    errs = book_errors(F.col("title"), F.col("year"), F.col("tags"), F.col("auth_id"), F.col("pub_id"),
                       F.col("_current_year"))
    return (books.withColumn("_current_year", current_year)
            .select("id", errs.alias("errors")).where(F.size("errors") > 0))


def token_rules(token: Column) -> Column:
    """'required' for a missing or empty plaintext token, 'wrong_length' unless it has 26 bytes."""
    given = F.coalesce(token, F.lit(""))
    return first_failure((given == "", "required"), (F.octet_length(given) != 26, "wrong_length"))


def email_rules(email: Column) -> Column:
    e = F.coalesce(email, F.lit(""))
    return first_failure((e == "", "required"), (~e.rlike(EMAIL_PATTERN), "invalid"))


def user_errors(name: Column, email: Column, password_hash: Column) -> Column:
    return error_map({
        "name": text_rules(name, 500),
        "email": email_rules(email),
        "password_hash": first_failure((F.coalesce(F.length(password_hash), F.lit(0)) == 0, "required")),
    })


def validate_users(users: DataFrame) -> DataFrame:
    errs = user_errors(F.col("name"), F.col("email"), F.col("password_hash"))
    return users.select("id", errs.alias("errors")).where(F.size("errors") > 0)


def validate_authors_publishers(authors: DataFrame, publishers: DataFrame) -> DataFrame:
    a = authors.select(F.lit("author").alias("entity"), "id", F.lit("last_name").alias("field"),
                       text_rules(F.col("last_name"), 200).alias("rule"))
    p = publishers.select(F.lit("publisher").alias("entity"), "id", F.lit("name").alias("field"),
                          text_rules(F.col("name"), 200).alias("rule"))
    return a.unionByName(p).where(F.col("rule").isNotNull())


def _hex(c: Column) -> Column:
    return F.lower(F.hex(c))


def key_values(cat) -> list[tuple[str, DataFrame]]:
    """(key_name, DataFrame of one ``value`` column per row) for every declared key."""
    sep = F.lit(UNIT_SEPARATOR)
    return [
        ("books.id", cat.books.select(F.col("id").cast("string").alias("value"))),
        ("books.slug", cat.books.select(F.col("slug").alias("value"))),
        ("books.filename", cat.books.select(F.col("filename").alias("value"))),
        ("authors.id", cat.authors.select(F.col("id").cast("string").alias("value"))),
        ("authors.slug", cat.authors.select(F.col("slug").alias("value"))),
        ("authors.name_last_name", cat.authors.select(F.concat(F.col("name"), sep, F.col("last_name")).alias("value"))),
        ("publishers.id", cat.publishers.select(F.col("id").cast("string").alias("value"))),
        ("publishers.slug", cat.publishers.select(F.col("slug").alias("value"))),
        ("publishers.name", cat.publishers.select(F.col("name").alias("value"))),
        ("users.id", cat.users.select(F.col("id").cast("string").alias("value"))),
        ("users.email", cat.users.select(F.lower("email").alias("value"))),
        ("tokens.hash", cat.tokens.select(_hex(F.col("hash")).alias("value"))),
        ("permissions.id", cat.permissions.select(F.col("id").cast("string").alias("value"))),
        ("users_permissions.pair", cat.users_permissions.select(
            F.concat(F.col("user_id").cast("string"), sep, F.col("permission_id").cast("string")).alias("value"))),
    ]


KEY_NAMES = (
    "books.id", "books.slug", "books.filename", "authors.id", "authors.slug", "authors.name_last_name",
    "publishers.id", "publishers.slug", "publishers.name", "users.id", "users.email", "tokens.hash",
    "permissions.id", "users_permissions.pair",
)


def check_unique_keys(cat) -> DataFrame:
    """(key_name, value, rows) for every key value held by two or more rows; nulls never clash."""
    parts = [
        df.where(F.col("value").isNotNull()).groupBy("value").agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1).select(F.lit(name).alias("key_name"), "value", "rows")
        for name, df in key_values(cat)
    ]
    return reduce(DataFrame.unionByName, parts)


REFERENCES = (
    # (reference, child table, child column, parent table)
    ("books.auth_id", "books", "auth_id", "authors"),
    ("books.auth2_id", "books", "auth2_id", "authors"),
    ("books.pub_id", "books", "pub_id", "publishers"),
    ("tokens.user_id", "tokens", "user_id", "users"),
    ("users_permissions.user_id", "users_permissions", "user_id", "users"),
    ("users_permissions.permission_id", "users_permissions", "permission_id", "permissions"),
)


def _child_key(table: str) -> Column:
    if table == "books":
        return F.col("id").cast("string")
    if table == "tokens":
        return _hex(F.col("hash"))
    return F.concat(F.col("user_id").cast("string"), F.lit(UNIT_SEPARATOR), F.col("permission_id").cast("string"))


def check_foreign_keys(cat) -> DataFrame:
    """(reference, child, missing_id): child rows whose non-null reference has no parent."""
    parts = []
    for ref, child, col, parent in REFERENCES:
        c = getattr(cat, child)
        p = getattr(cat, parent).select(F.col("id").alias("_pid"))
        orphans = (c.where(F.col(col).isNotNull()).join(p, F.col(col) == p["_pid"], "left_anti")
                   .select(F.lit(ref).alias("reference"), _child_key(child).alias("child"),
                           F.col(col).alias("missing_id")))
        parts.append(orphans)
    return reduce(DataFrame.unionByName, parts).distinct()


def check_tag_counts(books: DataFrame) -> DataFrame:
    n = F.when(F.col("tags").isNull(), F.lit(None).cast("int")).otherwise(F.size("tags"))
    return books.select("id", n.alias("tag_count")).where(
        F.col("tag_count").isNull() | (F.col("tag_count") < 1) | (F.col("tag_count") > 5))


def null_counts(cat) -> DataFrame:
    """(table_name, column_name, nulls) for every required column, zeros included."""
    parts = []
    for table, cols in REQUIRED_COLUMNS.items():
        df = getattr(cat, table)
        agg = df.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in cols])
        stack = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulls")) for c in cols]))
        parts.append(agg.select(F.lit(table).alias("table_name"), stack))
    return reduce(DataFrame.unionByName, parts)


def check_not_null(cat) -> DataFrame:
    return null_counts(cat).where(F.col("nulls") > 0)
