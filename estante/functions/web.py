"""Request-log fields as Column expressions: client address, bearer token,
route patterns and query-string arguments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WS = r"\p{IsWhite_Space}"
# host:port, with an IPv6 host in brackets; neither part may hold brackets,
# and only the bracketed form allows colons inside the host.
_BRACKETED = r"^\[([^\[\]]*)\]:[^:\[\]]*\z"
_PLAIN = r"^([^:\[\]]*):[^:\[\]]*\z"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def client_ip(real_ip="real_ip", forwarded_for="forwarded_for", remote_addr="remote_addr") -> Column:
    """The caller's address as the rate limiter sees it.

    X-Real-IP if non-empty; else the leftmost X-Forwarded-For entry, trimmed
    (possibly to the empty string); else the host of ``host:port``, or the raw
    remote address when it does not split.
    """
    rip, fwd, raddr = _c(real_ip), _c(forwarded_for), _c(remote_addr)
    first_fwd = F.regexp_replace(F.substring_index(fwd, ",", 1), f"^{_WS}+|{_WS}+$", "")
    host = (F.when(raddr.rlike(_BRACKETED), F.regexp_extract(raddr, _BRACKETED, 1))
            .when(raddr.rlike(_PLAIN), F.regexp_extract(raddr, _PLAIN, 1))
            .otherwise(raddr))
    return (F.when(rip.isNotNull() & (rip != ""), rip)
            .when(fwd.isNotNull() & (fwd != ""), first_fwd)
            .otherwise(host))


def header_present(authorization="authorization") -> Column:
    h = _c(authorization)
    return h.isNotNull() & (h != "")


def bearer_pair(authorization="authorization") -> Column:
    """True when the header splits on single spaces into exactly ``Bearer`` and one more part."""
    parts = F.split(_c(authorization), " ", -1)
    return (F.size(parts) == 2) & (F.get(parts, 0) == "Bearer")


def bearer_token(authorization="authorization") -> Column:
    parts = F.split(_c(authorization), " ", -1)
    return F.when(bearer_pair(authorization), F.get(parts, 1))


def token_hash(token: Column) -> Column:
    """SHA-256 of the token's UTF-8 bytes, as 32 raw bytes."""
    return F.unhex(F.sha2(token, 256))


def path_only(path="path") -> Column:
    return F.substring_index(_c(path), "?", 1)


def query_string(path="path") -> Column:
    p = _c(path)
    return F.when(F.instr(p, "?") > 0, F.substring(p, F.instr(p, "?") + 1, 1 << 30)).otherwise(F.lit(""))


def query_pairs(query: Column) -> Column:
    """Decoded (key, value) pairs of a query string in order; pairs with a bad escape are dropped."""
    raw = F.split(query, "&", -1)
    decoded = F.transform(raw, lambda p: F.struct(
        F.try_url_decode(F.substring_index(p, "=", 1)).alias("key"),
        F.try_url_decode(F.when(F.instr(p, "=") > 0, F.substring(p, F.instr(p, "=") + 1, 1 << 30))
                         .otherwise(F.lit(""))).alias("value"),
    ))
    return F.filter(decoded, lambda kv: kv["key"].isNotNull() & kv["value"].isNotNull())


def query_arg(pairs: Column, key: str) -> Column:
    """First value of ``key``; an empty value counts as absent (null)."""
    v = F.try_element_at(F.filter(pairs, lambda kv: kv["key"] == key), F.lit(1))["value"]
    return F.when(v != "", v)


# The service's route table: method and pattern; ':name' matches one non-empty segment.
ROUTES = (
    ("GET", "/v1/healthcheck"), ("GET", "/v1/images"), ("GET", "/v1/pdfs"), ("GET", "/v1/epubs"),
    ("GET", "/v1/torrs"), ("GET", "/v1/books"), ("GET", "/v1/books/:slug"), ("GET", "/v1/authors"),
    ("GET", "/v1/authors/:id"), ("GET", "/v1/publishers"), ("GET", "/v1/publishers/:id"), ("GET", "/v1/tags"),
    ("GET", "/v1/metrics"),
    ("POST", "/v1/books"), ("POST", "/v1/authors"), ("POST", "/v1/publishers"), ("POST", "/v1/users"),
    ("POST", "/v1/tokens/authentication"),
    ("PATCH", "/v1/books/:id"), ("PATCH", "/v1/authors/:id"), ("PATCH", "/v1/publishers/:id"),
    ("DELETE", "/v1/books/:id"), ("DELETE", "/v1/authors/:id"), ("DELETE", "/v1/publishers/:id"),
    ("PUT", "/v1/users/activated"),
)


def _pattern_regex(pattern: str) -> str:
    parts = []
    for seg in pattern.strip("/").split("/"):
        parts.append("[^/]+" if seg.startswith(":") else seg.replace(".", r"\."))
    return "^/" + "/".join(parts) + r"\z"


def route(method="method", path="path") -> Column:
    """``METHOD /pattern`` of the matching route, or 'unmatched'."""
    m, p = _c(method), path_only(path)
    out = None
    for verb, pattern in ROUTES:
        cond = (m == verb) & p.rlike(_pattern_regex(pattern))
        label = F.lit(f"{verb} {pattern}")
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out.otherwise(F.lit("unmatched"))
