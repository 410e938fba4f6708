"""Declared schemas of the catalogue, account and log tables.

Tables are always read with these schemas, never inferred ones, so that a
changed extract fails loudly instead of silently retyping a column.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _I, _S, _B = T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType()
_TS, _BIN = T.TimestampType(), T.BinaryType()
_TAGS = T.ArrayType(T.StringType())


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


BOOKS = _struct(
    ("id", _L), ("created_at", _TS), ("title", _S), ("short_title", _S), ("year", _I),
    ("tags", _TAGS), ("version", _I), ("auth_id", _L), ("pub_id", _L), ("slug", _S),
    ("filename", _S), ("isbn", _S), ("description", _S), ("pages", _I),
    ("external_link", _S), ("auth2_id", _L), ("dir_dwl", _B),
)
AUTHORS = _struct(
    ("id", _L), ("created_at", _TS), ("name", _S), ("last_name", _S), ("version", _I), ("slug", _S),
)
PUBLISHERS = _struct(("id", _L), ("created_at", _TS), ("name", _S), ("version", _I), ("slug", _S))
USERS = _struct(
    ("id", _L), ("created_at", _TS), ("name", _S), ("email", _S), ("password_hash", _BIN),
    ("activated", _B), ("version", _I),
)
TOKENS = _struct(("hash", _BIN), ("user_id", _L), ("expiry", _TS), ("scope", _S))
PERMISSIONS = _struct(("id", _L), ("code", _S))
USERS_PERMISSIONS = _struct(("user_id", _L), ("permission_id", _L))
REQUESTS = _struct(
    ("request_id", _L), ("ts", _TS), ("logged_at", _TS), ("method", _S), ("path", _S),
    ("real_ip", _S), ("forwarded_for", _S), ("remote_addr", _S), ("authorization", _S),
    ("required_permission", _S), ("status", _I), ("duration_us", _L),
)
CHANGE_FEED = _struct(
    ("seq", _L), ("received_at", _TS), ("entity", _S), ("action", _S), ("target_id", _L),
    ("expected_version", _I), ("payload", _S),
)
USER_UPDATES = _struct(
    ("seq", _L), ("received_at", _TS), ("user_id", _L), ("expected_version", _I), ("name", _S), ("email", _S),
    ("password_hash", _BIN), ("activated", _B),
)
ASSET_FILES = _struct(("path", _S), ("length", _L), ("modified_at", _TS))

TABLES: dict[str, T.StructType] = {
    "books": BOOKS,
    "authors": AUTHORS,
    "publishers": PUBLISHERS,
    "users": USERS,
    "tokens": TOKENS,
    "permissions": PERMISSIONS,
    "users_permissions": USERS_PERMISSIONS,
    "requests": REQUESTS,
    "change_feed": CHANGE_FEED,
    "user_updates": USER_UPDATES,
    "asset_files": ASSET_FILES,
}

# Book columns added after the first schema version; older extracts lack them.
BOOK_LATER_COLUMNS = ("isbn", "description", "pages", "external_link", "auth2_id", "dir_dwl")

# Columns the stored schema declares NOT NULL, per table.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "books": ("id", "created_at", "title", "short_title", "year", "tags", "version", "auth_id", "pub_id"),
    "authors": ("id", "created_at", "last_name", "version"),
    "publishers": ("id", "created_at", "name", "version"),
    "users": ("id", "created_at", "name", "email", "password_hash", "activated", "version"),
    "tokens": ("hash", "user_id", "expiry", "scope"),
    "permissions": ("id", "code"),
    "users_permissions": ("user_id", "permission_id"),
}
