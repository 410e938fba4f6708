"""Order-dependent operators against plain sequential models: unique slugs, the token
bucket, global numbering, and strict JSON ingest."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from estante.operators import paging, traffic
from estante.sources.change_feed import judge_payload, with_reason, PAYLOAD_FIELDS


def slug_model(bases, taken=()):
    used, out = set(taken), []
    for b in bases:
        k = 0
        while (b if k == 0 else f"{b}-{k}") in used:
            k += 1
        s = b if k == 0 else f"{b}-{k}"
        used.add(s)
        out.append(s)
    return out


def bucket_model(events, rps=8, burst=16):
    """events: (id, key, micros); the contract's token bucket, event by event."""
    period, cap = int(1_000_000 / rps), burst * int(1_000_000 / rps)
    state, out = {}, {}
    for rid, key, t in sorted(events, key=lambda e: (e[1], e[2], e[0])):
        credit, last = state.get(key, (cap, t))
        credit = min(cap, credit + t - last)
        ok = credit >= period
        out[rid] = ok
        state[key] = (credit - period if ok else credit, t)
    return out


def run_bucket(spark, events, rps=8, burst=16, idle_us=None):
    base = dt.datetime(2024, 1, 1)
    rows = [(rid, key, base + dt.timedelta(microseconds=t)) for rid, key, t in events]
    df = spark.createDataFrame(rows, "request_id long, client string, ts timestamp")
    out = traffic.token_bucket(df, "client", ["ts", "request_id"], "request_id", rps, burst, idle_us)
    return {r.request_id: r for r in out.collect()}


def test_bucket_fixture_case(spark):
    events = [(i, "c", 0) for i in range(17)] + [(17, "c", 124_999), (18, "c", 125_000), (19, "c", 125_000)]
    got = run_bucket(spark, events)
    assert [got[i].allowed for i in range(16)] == [True] * 16
    assert [got[i].allowed for i in (16, 17, 18, 19)] == [False, False, True, False]


def test_bucket_equals_the_model_across_hours_and_clients(spark):
    rnd = random.Random(3)
    events, t = [], 0
    for rid in range(3000):
        # Bursts, pauses of a few seconds and pauses of hours, for a hot client and a tail.
        t += rnd.choice([0, 1000, 30_000, 120_000, 400_000, 3_000_000, 3_700_000_000])
        key = "hot" if rnd.random() < 0.4 else f"c{rnd.randint(1, 20)}"
        events.append((rid, key, t))
    got = run_bucket(spark, events)
    model = bucket_model(events)
    assert {k: v.allowed for k, v in got.items()} == model
    assert run_bucket(spark, events, rps=2, burst=3) and True


def test_eviction_flags(spark):
    minute = 60_000_000
    events = [(1, "c", 0), (2, "c", 10), (3, "c", 3 * minute + 20), (4, "c", 7 * minute + 21),
              (5, "c", 8 * minute), (6, "c", 11 * minute + 21), (7, "d", 5)]
    got = run_bucket(spark, events, idle_us=3 * minute)
    # Request 3 comes before the sweep at minute 4 that would have evicted the client; the
    # sweep at minute 7 evicts it (idle since 3:00.00002), so request 4 starts afresh.
    # Request 5 is idle for exactly 3 minutes at the 11:00 sweep, which is not more than 3.
    assert {k: v.fresh for k, v in got.items()} == {1: True, 2: False, 3: False, 4: True, 5: False,
                                                    6: False, 7: True}


def test_number_rows_is_a_permutation_in_order(spark):
    rnd = random.Random(5)
    rows = [(i, rnd.randint(0, 30)) for i in range(5000)]
    df = spark.createDataFrame(rows, "id long, k int").repartition(7)
    got = paging.number_rows(df, [F.col("k").desc(), F.col("id").asc()]).collect()
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert sorted((r.position, r.id) for r in got) == [(i + 1, r[0]) for i, r in enumerate(expected)]


BOOK = PAYLOAD_FIELDS[("book", "insert")]


@pytest.mark.parametrize("payload,reason", [
    ('{"title": "a", "tags": ["x"], "year": 1999}', None),
    ("{'title': 'a'}", "malformed"),
    ('{"title": "a"} {"title": "b"}', "extra_value"),
    ('{"title": "a"}}', "extra_value"),
    ('{"year": "1999"}', "wrong_type"),
    ('{"year": 1999.0}', "wrong_type"),
    ('{"Title": "a"}', "unknown_key"),
    ('{"zzz": 1, "year": "x"}', "unknown_key"),
    ('{"year": "x", "zzz": 1}', "wrong_type"),
    ('{"title": "a", "title": "b"}', "malformed"),
    ('["title"]', "malformed"),
    ('{"title": "a"', "malformed"),
    ('{"dir_dwl": 1}', "wrong_type"),
    ('{"tags": ["a", 1]}', "wrong_type"),
    ('{"title": null, "pages": null}', None),
])
def test_strict_json(payload, reason):
    assert judge_payload(payload, BOOK) == reason


def test_ingest_reasons_in_spark(spark):
    base = dt.datetime(2024, 2, 1)
    rows = [
        (1, base, "book", "insert", None, None, '{"title": "a"}'),
        (2, base, "book", "insert", None, None, "   \n"),
        (3, base, "book", "insert", None, None, None),
        (4, base, "book", "delete", 9, None, "not json at all"),
        (5, base, "book", "insert", None, None, '{"title": "' + "a" * 1_048_600 + '"}'),
        (6, base, "user", "register", None, None, '{"name": "n", "email": "e@x", "password_hash": "h"}'),
    ]
    from estante.sources import schemas

    df = spark.createDataFrame(rows, schemas.CHANGE_FEED)
    got = {r.seq: r.reason for r in with_reason(df).collect()}
    assert got == {1: None, 2: "empty", 3: "empty", 4: None, 5: "too_large", 6: None}


def test_rows_between_are_those_of_the_whole_order(spark):
    rnd = random.Random(12)
    values = [(i, rnd.choice([None, *range(20)])) for i in range(3000)]
    order = [F.col("k").desc_nulls_first(), F.col("id").asc()]
    df = spark.createDataFrame(values, "id long, k int").repartition(7)
    plain = sorted(values, key=lambda v: (v[1] is not None, -(v[1] or 0), v[0]))
    for first, last in ((1, 20), (1490, 1620), (2990, 3010), (4000, 4020)):
        got = paging.rows_between(df, order, first, last).collect()
        assert sorted((r.position, r.id) for r in got) == [(k, v[0]) for k, v in enumerate(plain, 1) if first <= k <= last]


def test_requests_meet_the_earlier_hours_in_one_join(spark):
    hour = 3_600_000_000
    times = [hour - 2_500_000, hour - 100_000, hour, hour + 100_000, 2 * hour - 1, 2 * hour + 1_999_998, 4 * hour]  # two seconds without requests part sessions
    events = spark.createDataFrame([("c", k, t) for k, t in enumerate(times)], "client string, request_id long, us long").selectExpr("client", "request_id", "timestamp_micros(us) AS ts")
    found = traffic._session_starts(events, "client", ["ts", "request_id"], 2_000_000)
    rows = found.orderBy("request_id").collect()
    assert [r._session for r in rows] == [times[k] for k in (0, 1, 1, 1, 4, 4, 6)]
    assert [r._prev for r in rows] == [None, *times[:-1]]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Join Inner") == 1
