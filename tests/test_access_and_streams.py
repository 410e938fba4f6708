"""The authorization ladder on made-up requests, and stream jobs against their batch forms."""

import datetime as dt
import hashlib
import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F
from estante.plans import traffic
from estante.sources import schemas
from estante.streaming import jobs

AT = dt.datetime(2024, 1, 10, 12, 0, 0)
# Made-up 26-character tokens for the test; they grant nothing anywhere.
GOOD = "A" * 26
INACTIVE = "B" * 26
EXPIRED = "C" * 26
READER = "D" * 26


def _h(t):
    return hashlib.sha256(t.encode()).digest()


def _split_requests(spark, src_root, n_files):
    """Copy the request log into a folder of files in logged_at order, as a live log grows."""
    reqs = spark.read.schema(schemas.REQUESTS).parquet(os.path.join(src_root, "requests.parquet"))
    folder = tempfile.mkdtemp(prefix="estante-log-")
    # A test-sized table: the window below moves it into one partition on purpose.
    ranked = reqs.withColumn("_part", F.ntile(n_files).over(Window.orderBy("logged_at", "request_id")))
    pieces = []
    for i in range(1, n_files + 1):
        path = os.path.join(folder, f"part{i}")
        ranked.where(F.col("_part") == i).drop("_part").write.parquet(path)
        pieces.append(path)
    return pieces


def test_streams_survive_a_restart_and_match_batch(spark, sf001):
    pieces = _split_requests(spark, sf001, 3)
    live = tempfile.mkdtemp(prefix="estante-live-")
    os.makedirs(os.path.join(live, "requests.parquet"))
    work = {name: tempfile.mkdtemp(prefix=f"estante-{name}-") for name in ("metrics", "limit", "auth", "clean")}
    for k, piece in enumerate(pieces):
        for f in os.listdir(piece):
            if f.endswith(".parquet"):
                os.link(os.path.join(piece, f), os.path.join(live, "requests.parquet", f"{k}-{f}"))
        # Each run stops at the end of the files present so far; the next one restarts from the checkpoint.
        for name in ("tokens", "users", "users_permissions", "permissions"):
            dst = os.path.join(live, f"{name}.parquet")
            if not os.path.exists(dst):
                os.symlink(os.path.join(sf001, f"{name}.parquet"), dst)
        metrics = jobs.running_metrics_stream(spark, live, work["metrics"], max_files=1)
        clean = jobs.dedupe_requests_stream(spark, live, work["clean"], max_files=1)
        decided = jobs.authorize_stream(spark, live, work["auth"], max_files=1)
    assert sorted(metrics.collect()) == sorted(traffic.request_metrics_query(spark, sf001).collect())
    clean_batch = traffic.clean_requests(traffic.read_catalog(spark, sf001))
    assert clean.count() == clean_batch.count() and clean.exceptAll(clean_batch).count() == 0
    batch = traffic.authorize_requests_query(spark, sf001)
    assert decided.count() == batch.count()
    assert decided.exceptAll(batch).count() == 0


def test_requests_without_a_user_are_joined_once(spark, sf001):
    """A second join by user would bring all requests without one into one task."""
    plan = traffic.authorize_requests_query(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Join" in line and "required_permission" in line]
