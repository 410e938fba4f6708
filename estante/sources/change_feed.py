"""Strict ingest of the raw change feed.

Each change is one row with a JSON payload. A payload is accepted only when it
is exactly one JSON object whose keys are allowed for the change's entity and
action and whose values have the declared types. Rejections carry the first
failing reason, in this order: ``too_large``, ``empty``, ``malformed``, then
the first ``unknown_key`` or ``wrong_type`` in document order, and last
``extra_value`` (anything but white space after the object).

Size and emptiness are decided in the JVM, so oversized payloads never leave
it. Spark's JSON readers are lenient (single quotes, trailing values, repeated
keys), so the structural judgement is a small Python helper over each payload,
run as an Arrow-batched pandas UDF; typed fields are then extracted in the JVM
with ``from_json`` and an explicit schema.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estante.sources.storage import ship_package

MAX_PAYLOAD_BYTES = 1_048_576
JSON_WHITESPACE = " \t\n\r"

_BOOK = {
    "title": "string", "short_title": "string", "tags": "strings", "year": "int32", "author_id": "int64",
    "author2_id": "int64", "publisher_id": "int64", "isbn": "string", "description": "string", "pages": "int32",
    "dir_dwl": "bool", "external_link": "string",
}

# Allowed payload keys and their types, per (entity, action).
PAYLOAD_FIELDS: dict[tuple[str, str], dict[str, str]] = {
    ("book", "insert"): _BOOK,
    ("book", "patch"): _BOOK,
    ("author", "insert"): {"name": "string", "last_name": "string"},
    ("author", "rename"): {"name": "string", "last_name": "string"},
    ("publisher", "insert"): {"name": "string"},
    ("publisher", "rename"): {"name": "string"},
    ("user", "register"): {"name": "string", "email": "string", "password_hash": "string"},
    ("user", "activate"): {"token": "string"},
    ("token", "issue"): {"user_id": "int64", "token": "string", "scope": "string", "issued_at": "string"},
    ("token", "revoke"): {"user_id": "int64", "scope": "string"},
    ("permission", "grant"): {"user_id": "int64", "codes": "strings"},
}

# Changes that carry no payload: it is ignored, whatever it holds.
NO_PAYLOAD = {("book", "delete"), ("author", "delete"), ("publisher", "delete"), ("user", "delete")}

_SPARK_TYPES = {
    "string": T.StringType(), "strings": T.ArrayType(T.StringType()), "int32": T.IntegerType(),
    "int64": T.LongType(), "bool": T.BooleanType(),
}

_INT_RANGE = {"int32": (-(2**31), 2**31 - 1), "int64": (-(2**63), 2**63 - 1)}


class _Malformed(ValueError):
    pass


class _Object(list):
    """A decoded JSON object: its (key, value) pairs in document order."""


def _no_repeats(pairs):
    seen = set()
    for k, _ in pairs:
        if k in seen:
            raise _Malformed("repeated key")
        seen.add(k)
    return _Object(pairs)


def _reject_constant(name):
    raise _Malformed(name)


_DECODER = json.JSONDecoder(object_pairs_hook=_no_repeats, parse_constant=_reject_constant)


def _type_ok(value, kind: str) -> bool:
    if value is None:
        return True
    if isinstance(value, _Object):
        return False
    if kind == "string":
        return isinstance(value, str)
    if kind == "bool":
        return isinstance(value, bool)
    if kind == "strings":
        return isinstance(value, list) and all(v is None or isinstance(v, str) for v in value)
    if isinstance(value, bool) or not isinstance(value, int):
        return False
    lo, hi = _INT_RANGE[kind]
    return lo <= value <= hi


def judge_payload(text: str, fields: dict[str, str]) -> str | None:
    """Reason a payload (already known to be non-empty and small enough) is rejected, or None."""
    start = len(text) - len(text.lstrip(JSON_WHITESPACE))
    try:
        obj, end = _DECODER.raw_decode(text, start)
    except (ValueError, RecursionError):
        return "malformed"
    if not isinstance(obj, _Object):
        return "malformed"
    for key, value in obj:
        kind = fields.get(key)
        if kind is None:
            return "unknown_key"
        if not _type_ok(value, kind):
            return "wrong_type"
    if text[end:].strip(JSON_WHITESPACE):
        return "extra_value"
    return None


@F.pandas_udf(T.StringType())
def _judge(payload: pd.Series, entity: pd.Series, action: pd.Series) -> pd.Series:
    out = []
    for text, ent, act in zip(payload, entity, action):
        if text is None:
            out.append(None)
            continue
        fields = PAYLOAD_FIELDS.get((ent, act))
        out.append("unknown_action" if fields is None else judge_payload(text, fields))
    return pd.Series(out, dtype=object)


def distinct_changes(feed: DataFrame) -> DataFrame:
    """One row per seq: repeated deliveries are identical copies."""
    return feed.dropDuplicates(["seq"])


def with_reason(changes: DataFrame) -> DataFrame:
    """Add ``reason`` (null when accepted) and ``accepted`` to distinct changes."""
    ship_package(changes.sparkSession)
    free = F.lit(False)
    for ent, act in sorted(NO_PAYLOAD):
        free = free | ((F.col("entity") == ent) & (F.col("action") == act))
    p = F.col("payload")
    too_large = F.octet_length(p) > MAX_PAYLOAD_BYTES
    empty = p.isNull() | p.rlike("^[ \\t\\n\\r]*$")
    judged = _judge(F.when(~free & ~too_large & ~empty, p), F.col("entity"), F.col("action"))
    reason = (F.when(free, F.lit(None).cast("string"))
              .when(too_large, F.lit("too_large")).when(empty, F.lit("empty")).otherwise(judged))
    return changes.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


def payload_schema(entity: str, action: str) -> T.StructType:
    fields = PAYLOAD_FIELDS.get((entity, action), {})
    return T.StructType([T.StructField(k, _SPARK_TYPES[v], True) for k, v in fields.items()])


def typed_changes(judged: DataFrame, entity: str, action: str) -> DataFrame:
    """All changes of one kind with typed payload fields (null unless accepted).

    Columns: seq, received_at, target_id, expected_version, accepted, reason,
    and one column per payload field.
    """
    rows = judged.where((F.col("entity") == entity) & (F.col("action") == action))
    base = ["seq", "received_at", "target_id", "expected_version", "accepted", "reason"]
    schema = payload_schema(entity, action)
    if not schema.fields:
        return rows.select(*base)
    parsed = F.from_json(F.when(F.col("accepted"), F.col("payload")), schema)
    return rows.withColumn("_p", parsed).select(*base, *[F.col("_p")[f.name].alias(f.name) for f in schema.fields])


def ingest(feed: DataFrame) -> DataFrame:
    """(seq, entity, action, accepted, reason) for every distinct change, with its payload."""
    return with_reason(distinct_changes(feed))


def all_payload_fields() -> T.StructType:
    """Every payload field of every kind of change (names never clash in type)."""
    seen: dict[str, str] = {}
    for fields in PAYLOAD_FIELDS.values():
        for k, v in fields.items():
            if seen.setdefault(k, v) != v:
                raise ValueError(f"payload field {k} has two types")
    return T.StructType([T.StructField(k, _SPARK_TYPES[v], True) for k, v in seen.items()])


def typed_all(judged: DataFrame) -> DataFrame:
    """Accepted changes of every kind with all payload fields typed (absent ones null).

    The judge already allowed only each kind's own keys, so one parse with the
    union of all fields types every row in a single pass.
    """
    schema = all_payload_fields()
    parsed = F.from_json(F.col("payload"), schema)
    return (judged.where("accepted")
            .select("seq", "received_at", "entity", "action", "target_id", "expected_version", parsed.alias("_p"))
            .select("seq", "received_at", "entity", "action", "target_id", "expected_version", "_p.*"))
