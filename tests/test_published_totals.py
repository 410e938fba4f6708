"""Running totals stay complete for readers when a batch fails halfway. The requests are made up."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.errors import StreamingQueryException

from estante.sources import schemas
from estante.streaming import jobs

START = dt.datetime(2024, 1, 1, 12)


def test_a_failed_batch_leaves_the_last_totals(spark, monkeypatch):
    root, work = tempfile.mkdtemp(prefix="estante-live-"), tempfile.mkdtemp(prefix="estante-totals-")

    def arrive(first, status):
        rows = [(i, START, START, "GET", "/v1/tags", "c", None, "1.2.3.4:5", None, None, status, 10) for i in range(first, first + 5)]
        spark.createDataFrame(rows, schemas.REQUESTS).coalesce(1).write.mode("append").parquet(os.path.join(root, "requests.parquet"))

    arrive(0, 200)
    before = sorted(jobs.running_metrics_stream(spark, root, work).collect())
    arrive(5, 404)

    def half_written(table, path):
        table.where("status = 404").write.parquet(path)
        raise OSError("the disk went away")

    with monkeypatch.context() as failing:
        failing.setattr(jobs, "write_table", half_written)
        with pytest.raises(StreamingQueryException):
            jobs.running_metrics_stream(spark, root, work)
    assert sorted(jobs.published_totals(spark, work).collect()) == before

    after = sorted(jobs.running_metrics_stream(spark, root, work).collect())
    assert after == sorted(jobs.running_metrics_stream(spark, root).collect()) != before
