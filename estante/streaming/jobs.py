"""Structured Streaming versions of the request-log and change-feed jobs.

Each job reads its log as a file stream, keeps its progress and state in a
checkpoint folder, and can be stopped and restarted without losing or
repeating rows. ``run`` drives a job to the end of the available input
(``availableNow``); on a live log the same queries run with a processing-time
trigger instead.

Repeated log lines are identical copies that may arrive at any time, and files
may arrive out of order. So deduplication keeps every id seen in Spark's state
store, without a watermark: none would be late enough never to drop a first copy.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estante.operators import access, traffic
from estante.sources import schemas
from estante.sources.catalog import read_catalog, table_path
from estante.sources.change_feed import NO_PAYLOAD, PAYLOAD_FIELDS, typed_changes, with_reason
from estante.sources.storage import checkpointed, new_output_dir, ship_package, write_table


def stream_path(root: str, name: str) -> str:
    """A file-stream path for table ``name``: its folder, or a glob naming only its one file."""
    path = table_path(root, name)
    if os.path.isdir(path) or "://" in path:
        return path
    return path[:-1] + f"[{path[-1]}]"


def read_stream(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_path(root, name))


def distinct_requests(stream: DataFrame) -> DataFrame:
    return stream.dropDuplicates(["request_id"])


def run(query) -> None:
    """Wait for an ``availableNow`` query to drain its input, then surface any failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def published_totals(spark: SparkSession, work: str) -> DataFrame:
    """The request counters as of the last batch that :func:`running_metrics_stream` finished; can be read while it runs."""
    last = spark.read.schema("batch long, path string").parquet(f"{work}/published").orderBy(F.desc("batch"), "path").first()
    return traffic.counters_from_status_totals(spark.read.schema("status int, n long, d long").parquet(last["path"]))


def running_metrics_stream(spark: SparkSession, root: str, work: str | None = None,
                           max_files: int | None = None) -> DataFrame:
    """Running request counters, published whole after each micro-batch.

    Every batch writes its totals (a row per status) to a new folder, then adds one row that names it. A
    reader follows the newest such row, so neither a batch under way nor a crash ever hides or mixes totals.
    """
    work = work or new_output_dir(spark, "running_metrics")
    reqs = distinct_requests(read_stream(spark, root, "requests", max_files))
    by_status = reqs.groupBy("status").agg(F.count(F.lit(1)).alias("n"), F.sum("duration_us").alias("d"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        path = f"{work}/totals/{batch_id}-{uuid.uuid4().hex[:12]}"  # a repeated batch gets its own folder
        write_table(batch, path)
        pointer = batch.sparkSession.range(1).select(F.lit(batch_id).cast("long").alias("batch"), F.lit(path).alias("path"))
        pointer.coalesce(1).write.mode("append").parquet(f"{work}/published")

    q = (by_status.writeStream.outputMode("complete").foreachBatch(publish)
         .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    run(q)
    return published_totals(spark, work)


def authorize_stream(spark: SparkSession, root: str, work: str | None = None,
                     max_files: int | None = None) -> DataFrame:
    """Authorization decisions appended to a table as requests arrive (stream-static joins)."""
    work = work or new_output_dir(spark, "authorize_stream")
    cat = read_catalog(spark, root)
    reqs = distinct_requests(read_stream(spark, root, "requests", max_files))
    decided = access.authorize(reqs, cat.tokens, cat.users, cat.users_permissions, cat.permissions)
    q = (decided.writeStream.outputMode("append").format("parquet").option("path", f"{work}/decisions")
         .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    run(q)
    return spark.read.schema(decided.schema).parquet(f"{work}/decisions")


def ingest_change_feed_stream(spark: SparkSession, root: str, work: str | None = None,
                              max_files: int | None = None) -> DataFrame:
    """Judge changes as they arrive; accepted typed rows per kind and rejects go to their own tables.

    Each micro-batch is written under its batch id with overwrite, so a batch
    replayed after a restart replaces its own earlier partial output.
    """
    ship_package(spark)
    work = work or new_output_dir(spark, "ingest_stream")
    feed = read_stream(spark, root, "change_feed", max_files).dropDuplicates(["seq"])
    judged = with_reason(feed)
    kinds = sorted(set(PAYLOAD_FIELDS) | NO_PAYLOAD)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        batch.select("seq", "entity", "action", "accepted", "reason").write.mode("overwrite").parquet(
            f"{work}/decisions/batch={batch_id}")
        batch.where(~F.col("accepted")).select("seq", "entity", "action", "reason", "payload").write.mode(
            "overwrite").parquet(f"{work}/rejects/batch={batch_id}")
        for entity, action in kinds:
            typed = typed_changes(batch, entity, action).where("accepted").drop("accepted", "reason")
            typed.write.mode("overwrite").parquet(f"{work}/accepted/{entity}_{action}/batch={batch_id}")
        batch.unpersist()

    q = (judged.writeStream.foreachBatch(publish).option("checkpointLocation", f"{work}/checkpoint")
         .trigger(availableNow=True).start())
    run(q)
    return spark.read.parquet(f"{work}/decisions").select("seq", "entity", "action", "accepted", "reason")


# ---------------------------------------------------------------- rate limiting

MINUTE_US = 60_000_000


def mark_late(requests: DataFrame, lateness_us: int) -> DataFrame:
    """Add ``too_late``: ts is more than ``lateness_us`` before the greatest ts among rows logged strictly earlier."""
    rows = (requests.withColumn("_us", F.unix_micros("ts")).withColumn("_logged", F.unix_micros("logged_at"))
            .withColumn("_minute", F.floor(F.col("_logged") / F.lit(MINUTE_US))))
    # One row per minute of log time reaches the first window; the second looks inside a minute.
    per_minute = rows.groupBy("_minute").agg(F.max("_us").alias("_m")).withColumn(
        "_before", F.max("_m").over(Window.orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)))
    within = Window.partitionBy("_minute").orderBy("_logged").rangeBetween(Window.unboundedPreceding, -1)
    earlier = F.greatest(F.max("_us").over(within), F.col("_before"))
    return (rows.join(per_minute.select("_minute", "_before"), "_minute")
            .withColumn("too_late", F.coalesce(F.col("_us") < earlier - F.lit(lateness_us), F.lit(False)))
            .drop("_us", "_logged", "_minute", "_before"))


#: What one batch hands to the next: ``open`` requests whose label may still change, the ``bucket`` of clients
#: that haven't refilled, and the ``newest`` times seen, which decide what is too late.
LIMIT_STATE = "kind string, request_id long, client string, ts timestamp, logged_at timestamp, allowed boolean, credit long"


def _spent(buckets: DataFrame, period_us: int, cap_us: int) -> DataFrame:
    """Requests that leave a full bucket with the credit that each of ``buckets`` has at its time.

    Credit is paid in whole periods, so the payments are set a little before that time and refill to the exact rest.
    """
    owed = F.lit(cap_us) - F.col("credit")
    times = F.ceil(owed / F.lit(period_us))
    at = F.timestamp_micros(F.unix_micros("ts") - (times * period_us - owed))
    return (buckets.where(owed > 0).select(F.lit(None).cast("long").alias("request_id"), "client", at.alias("ts"), F.explode(F.sequence(F.lit(1), times.cast("int"))))
            .drop("col"))


def rate_limit_stream(spark: SparkSession, root: str, work: str | None = None, lateness_minutes: int = 10,
                      rps: float = 8, burst: int = 16, max_files: int | None = None) -> DataFrame:
    """Token-bucket labels over the request log read as a stream, in the order of logged_at.

    A request more than ``lateness_minutes`` behind the newest one logged before it is too late and written aside. So a label
    is final once no request before it can still arrive. Each batch labels its own requests and the open ones of the last batch, starting
    from the buckets as they stood; what it reads and keeps grows with the batch and the lateness, not with the log. Every batch writes
    folders under its number, its state last: one replayed after a crash replaces its own output. Any sequence of runs
    gives the labels of one uninterrupted run. Should a file come after files that were logged later, its requests are
    judged without those already final.
    """
    from estante.functions import web

    work = work or new_output_dir(spark, "rate_limit_stream")
    period_us = int(round(1_000_000 / rps))
    cap_us, lateness_us = burst * period_us, lateness_minutes * MINUTE_US

    def label(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession
        state = session.read.schema(LIMIT_STATE).parquet(f"{work}/state/batch={number - 1}") if number else session.createDataFrame([], LIMIT_STATE)
        columns = ["request_id", "client", "ts", "logged_at"]
        marked = checkpointed(mark_late(batch.select(*columns).unionByName(state.where("kind = 'newest'").select(*columns)), lateness_us))
        # Requests still to come are logged at ``last`` or later, and are judged against all that was logged before it.
        last = marked.agg(F.max("logged_at")).scalar()
        newest = marked.select("ts", "logged_at", (F.col("logged_at") < last).alias("earlier")).groupBy("earlier").agg(F.max("ts").alias("ts"), F.max("logged_at").alias("logged_at"))
        newest = checkpointed(newest)
        settled = newest.where("earlier").select(F.unix_micros("ts") - lateness_us).first()
        final = F.col("at_us") < (settled[0] if settled else 0)

        named = marked.where(F.col("request_id").isNotNull())
        named.where("too_late").select("request_id", "client", "ts").write.mode("overwrite").parquet(f"{work}/too_late/batch={number}")
        kept = named.where("NOT too_late").select("request_id", "client", "ts").union(state.where("kind = 'open'").select("request_id", "client", "ts"))
        labelled = checkpointed(traffic.token_bucket(kept.union(_spent(state.where("kind = 'bucket'"), period_us, cap_us)),
                                                     "client", ["ts", "request_id"], "request_id", rps, burst, with_state=True))
        done = F.col("request_id").isNotNull()
        labelled.where(done & final).select("request_id", "client", "allowed").write.mode("overwrite").parquet(f"{work}/labels/batch={number}")
        at, nothing = F.timestamp_micros("at_us").alias("ts"), F.lit(None)
        buckets = labelled.where(final & (F.col("at_us") > (settled[0] if settled else 0) - cap_us)).groupBy("client").agg(
            F.max_by(F.struct("at_us", "credit"), F.struct("at_us", "request_id", -F.col("credit"))).alias("b")).select("client", "b.*")
        (labelled.where(done & ~final).select(F.lit("open").alias("kind"), "request_id", "client", at, nothing.alias("logged_at"), "allowed", nothing.alias("credit"))
         .union(buckets.select(F.lit("bucket"), nothing, "client", at, nothing, nothing, "credit"))
         .union(newest.select(F.lit("newest"), nothing, nothing, "ts", "logged_at", nothing, nothing))
         .select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in state.schema))
         .write.mode("overwrite").parquet(f"{work}/state/batch={number}"))

    arrived = distinct_requests(read_stream(spark, root, "requests", max_files)).select("request_id", web.client_ip().alias("client"), "ts", "logged_at")
    run(arrived.writeStream.foreachBatch(label).option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    numbered = LIMIT_STATE + ", batch int"
    state = spark.read.schema(numbered).parquet(f"{work}/state")
    newest = state.agg(F.max("batch")).first()[0]
    labels = spark.read.schema("request_id long, client string, allowed boolean, batch int").parquet(f"{work}/labels").where(F.col("batch") <= newest)
    return labels.drop("batch").union(state.where((F.col("batch") == newest) & (F.col("kind") == "open")).select("request_id", "client", "allowed"))


def dedupe_requests_stream(spark: SparkSession, root: str, work: str | None = None,
                           max_files: int | None = None) -> DataFrame:
    """The clean request log written by a stream: one row per request, partitioned by UTC day of ts."""
    from estante.plans.traffic import utc_day

    work = work or new_output_dir(spark, "requests_clean_stream")
    clean = distinct_requests(read_stream(spark, root, "requests", max_files)).withColumn("day", utc_day())
    q = (clean.writeStream.outputMode("append").format("parquet").partitionBy("day")
         .option("path", f"{work}/requests").option("checkpointLocation", f"{work}/checkpoint")
         .trigger(availableNow=True).start())
    run(q)
    return spark.read.schema(clean.schema).parquet(f"{work}/requests").drop("day")
