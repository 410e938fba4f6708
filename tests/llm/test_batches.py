"""How texts reach the Python functions."""

import pyarrow as pa

from estante.llm.tasks import map_batches


def test_a_function_gets_a_few_rows_at_a_time(spark):
    def sizes(batch):
        return pa.RecordBatch.from_pydict({"id": batch.column("id"), "together": pa.array([batch.num_rows] * batch.num_rows, pa.int64())})

    found = map_batches(spark.range(0, 25, 1, 1), sizes, "id long, together long", rows=10).orderBy("id").collect()
    assert [tuple(r) for r in found] == [(i, 10 if i < 20 else 5) for i in range(25)]
