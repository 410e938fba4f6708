"""Traffic analysis over the request log: de-duplication, counters and the
per-client token bucket.

Token bucket. With ``T = 1e6 / rps`` microseconds and capacity ``burst * T``,
each request first refills the client's credit by the time since its previous
request (capped at capacity), is allowed when credit >= T, and then pays T;
a denial costs nothing. Credit is integer microseconds, so results are exact.

Each decision depends on the earlier ones, so no window function expresses
it. But a gap of at least ``burst * T`` refills the bucket completely, which
cuts every client's history into independent *sessions*. Sessions are found
with windows over (client, hour) buckets, so a client that sends a third of
all requests is spread over many tasks; each session is then replayed in
order by a pandas function that streams over a sorted partition and keeps
only the current session's two numbers of state.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estante.sources.storage import dealt, ship_package

BUCKET_US = 3_600_000_000  # sessions are found per hour of traffic
MINUTE_US = 60_000_000


def dedupe(requests: DataFrame, key: str = "request_id") -> DataFrame:
    """One row per request: repeated log lines are identical copies."""
    return requests.dropDuplicates([key])


def _session_starts(events: DataFrame, key: str, order: list[str], cap_us: int) -> DataFrame:
    """Add ``_us`` (event time), ``_prev`` (the key's previous event time) and ``_session``
    (start time of the refill session the event belongs to)."""
    ev = events.withColumn("_us", F.unix_micros(F.col(order[0]))).withColumn(
        "_bucket", F.floor(F.col("_us") / F.lit(BUCKET_US)))
    w = Window.partitionBy(key, "_bucket").orderBy("_us", *order[1:])
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ev = ev.withColumn("_prev_in", F.lag("_us").over(w))
    # Only an hour's first event needs the hours before it; the others are settled in one sorted pass.
    ev = ev.withColumn("_session_in", F.max(F.when(F.col("_us") - F.col("_prev_in") >= cap_us, F.col("_us"))).over(run))
    hours = ev.groupBy(key, "_bucket").agg(
        F.min("_us").alias("_first_us"), F.max("_us").alias("_last_us"), F.max("_session_in").alias("_last_start"))
    # One row per key and hour: the previous non-empty hour's last event, and the session that the hour begins in.
    wb = Window.partitionBy(key).orderBy("_bucket")
    hours = hours.withColumn("_carry_prev", F.lag("_last_us").over(wb))
    starts = F.col("_carry_prev").isNull() | (F.col("_first_us") - F.col("_carry_prev") >= cap_us)
    hours = hours.withColumn("_opening", F.when(starts, F.col("_first_us")))
    before = F.last(F.coalesce("_last_start", "_opening"), ignorenulls=True).over(wb.rowsBetween(Window.unboundedPreceding, -1))
    hours = hours.withColumn("_opening", F.coalesce("_opening", before))
    ev = ev.join(hours.select(key, "_bucket", "_carry_prev", "_opening"), [key, "_bucket"])
    return (ev.withColumn("_prev", F.coalesce("_prev_in", "_carry_prev")).withColumn("_session", F.coalesce("_session_in", "_opening"))
            .drop("_prev_in", "_carry_prev", "_session_in", "_opening", "_bucket"))


def _bucket_replay(period_us: int, cap_us: int, with_state: bool):
    def replay(batches):
        cur_key, cur_session, credit, last = None, None, cap_us, None
        for pdf in batches:
            keys = pdf["_k"].to_numpy()
            sessions = pdf["_session"].to_numpy()
            times = pdf["_us"].to_numpy()
            allowed, credits = np.empty(len(pdf), dtype=bool), np.empty(len(pdf), dtype=np.int64)
            for i in range(len(pdf)):
                if keys[i] != cur_key or sessions[i] != cur_session:
                    cur_key, cur_session, credit, last = keys[i], sessions[i], cap_us, times[i]
                credit = min(cap_us, credit + int(times[i] - last))
                last = times[i]
                if credit >= period_us:
                    credit -= period_us
                    allowed[i] = True
                else:
                    allowed[i] = False
                credits[i] = credit
            out = pdf.drop(columns=["_session", "_us"])
            out["allowed"] = allowed
            if with_state:
                out["at_us"], out["credit"] = times, credits
            yield out
    return replay


def token_bucket(events: DataFrame, key: str, order: list[str], rid: str, rps: float = 8, burst: int = 16,
                 idle_us: int | None = None, with_state: bool = False) -> DataFrame:
    """(rid, key, allowed[, fresh]) for each event, by a per-``key`` token bucket.

    ``order`` is the event-time column then tie-breakers; ``rid`` is a unique
    event id. With ``idle_us`` the result also has ``fresh``: the key had no
    state at this event (its first event, or the first after a sweep at a whole
    minute found it idle for more than ``idle_us``). ``with_state`` adds the event's time and
    the credit left after it, both in microseconds.
    """
    ship_package(events.sparkSession)
    period_us = int(round(1_000_000 / rps))
    cap_us = burst * period_us
    ev = _session_starts(events, key, order, cap_us)
    if idle_us is not None:
        # First whole minute strictly after the previous event plus the idle limit.
        first_sweep = (F.floor((F.col("_prev") + F.lit(idle_us)) / F.lit(MINUTE_US)) + 1) * F.lit(MINUTE_US)
        ev = ev.withColumn("fresh", F.col("_prev").isNull() | (first_sweep < F.col("_us")))
    extra = ["fresh"] if idle_us is not None else []
    keyed = ev.select(F.col(key).alias("_k"), "_session", "_us", F.col(rid).alias("_rid"), *extra, *order[1:])
    fields = [T.StructField("_k", events.schema[key].dataType), T.StructField("_rid", events.schema[rid].dataType)]
    fields += [T.StructField("fresh", T.BooleanType())] if extra else []
    fields += [T.StructField("allowed", T.BooleanType())]
    fields += [T.StructField("at_us", T.LongType()), T.StructField("credit", T.LongType())] if with_state else []
    labels = (dealt(keyed, "_k", "_session")
              .sortWithinPartitions("_k", "_session", "_us", *order[1:])
              .select("_k", "_rid", *extra, "_session", "_us")
              .mapInPandas(_bucket_replay(period_us, cap_us, with_state), T.StructType(fields)))
    return labels.withColumnRenamed("_k", key).withColumnRenamed("_rid", rid)


def request_counters(requests: DataFrame) -> DataFrame:
    """(metric, status, value): received, sent, processing time and responses per status."""
    by_status = requests.groupBy("status").agg(
        F.count(F.lit(1)).alias("n"), F.sum("duration_us").alias("d"))
    return counters_from_status_totals(by_status)


def counters_from_status_totals(by_status: DataFrame) -> DataFrame:
    """The service's counters from per-status totals (n requests, d summed duration)."""
    totals = by_status.agg(
        F.sum("n").alias("received"),
        F.sum(F.when(F.col("status").isNotNull(), F.col("n"))).alias("sent"),
        F.sum("d").alias("time"),
    )
    def row(metric: str, value: str) -> F.Column:
        return F.struct(F.lit(metric).alias("metric"), F.lit(None).cast("int").alias("status"),
                        F.coalesce(value, F.lit(0)).cast("long").alias("value"))

    overall = totals.select(F.inline(F.array(
        row("requests_received", "received"), row("responses_sent", "sent"), row("processing_time_us", "time"))))
    per_status = by_status.where(F.col("status").isNotNull()).select(
        F.lit("responses_by_status").alias("metric"), "status", F.col("n").cast("long").alias("value"))
    return overall.unionByName(per_status)
