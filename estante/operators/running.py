"""Running sums and maxima over groups of any size."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Neighbouring values of the order column whose rows meet in one task.
STRETCH = 100_000


def running(rows: DataFrame, group: str, order: str, value: str, fold: Callable[[Column], Column]) -> DataFrame:
    """Replace ``value`` (never null) by the ``fold`` (``F.sum`` or ``F.max``) of it over the rows of the same ``group`` up to this one.

    ``order`` is a whole number; rows with equal ones count each other. A plain window would put a group into
    one task. Here a group is cut into stretches of the order column: each has its own window, and starts from the fold of all
    earlier stretches, which takes one row for each of them.
    """
    rows = rows.withColumn("_stretch", F.floor(F.col(order) / F.lit(STRETCH)))
    earlier = Window.partitionBy(group).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(group, "_stretch").agg(fold(F.col(value)).alias("_own"))
              .select(group, "_stretch", fold(F.col("_own")).over(earlier).alias("_start")))
    within = fold(F.col(value)).over(Window.partitionBy(group, "_stretch").orderBy(order))
    both = F.array_compact(F.array("_start", value))
    total = F.aggregate(both, F.lit(0).cast("long"), lambda a, b: a + b) if fold is F.sum else F.array_max(both)
    return rows.withColumn(value, within).join(starts, [group, "_stretch"]).withColumn(value, total).select(*[c for c in rows.columns if c != "_stretch"])
