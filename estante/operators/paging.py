"""Sorting, page selection, totals and global row numbering.

A page is a top-k: Spark keeps the best ``page * page_size`` rows per task and
merges them (``TakeOrderedAndProject``), so a shallow page never sorts the
whole table. Deep pages sort only the range of the order that holds them (:func:`rows_between`).
Whole-table numbering uses :func:`number_rows`, which sorts by range partitions and
numbers rows from per-partition counts, so no step ever moves every row into one task. The total travels as a scalar
subquery, computed once with partial aggregation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_PAGE = 10_000_000
MAX_PAGE_SIZE = 100
DEFAULT_PAGE_SIZE = 20

# Above this many rows before the end of the page, the page is cut from its range
# of the order instead of a top-k held by one task.
TOP_K_ROWS = 50_000

_PART_BITS = 33  # monotonically_increasing_id keeps the partition id above bit 33


class PageError(ValueError):
    """A bad page, page size or sort argument (the service answers 422)."""


@dataclass(frozen=True)
class SortSpec:
    key: str
    descending: bool = False

    @classmethod
    def parse(cls, sort: str, safelist: tuple[str, ...]) -> "SortSpec":
        key = sort[1:] if sort.startswith("-") else sort
        if key not in safelist:
            raise PageError(f"invalid sort value {sort!r}")
        return cls(key, sort.startswith("-"))

    def column(self, col: Column | None = None) -> Column:
        c = F.col(self.key) if col is None else col
        return c.desc_nulls_first() if self.descending else c.asc_nulls_last()


def check_page(page: int, page_size: int) -> None:
    if not 1 <= page <= MAX_PAGE:
        raise PageError("page must be between 1 and 10 million")
    if not 1 <= page_size <= MAX_PAGE_SIZE:
        raise PageError("page_size must be between 1 and 100")


def ordering(spec: SortSpec, *tiebreak: str) -> list[Column]:
    """The sort key, then fixed ascending tie-breakers (the last one unique)."""
    return [spec.column()] + [F.col(c).asc_nulls_last() for c in tiebreak]


def total(df: DataFrame) -> Column:
    """Row count of ``df`` as a scalar subquery column."""
    return df.select(F.count(F.lit(1))).scalar()


def _parts(rows: DataFrame) -> DataFrame:
    """_part, its number of rows and the number of rows in all earlier parts; one row per partition, which bounds the window."""
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    return counts.select("_part", "_n", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))


def number_rows(df: DataFrame, order: list[Column], position: str = "position") -> DataFrame:
    """Number all rows 1..n in ``order`` without a single-partition step.

    The sorted table is checkpointed so that the numbering is fixed, then each
    row adds its rank inside its range partition to the row count of all
    earlier partitions (a table of one row per partition).
    """
    from estante.sources.storage import checkpointed

    ranked = checkpointed(df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()))
    ranked = ranked.withColumn("_part", F.shiftright("_mid", _PART_BITS))
    mask = (1 << _PART_BITS) - 1
    return (
        ranked.join(F.broadcast(_parts(ranked)), "_part")
        .withColumn(position, F.col("_off") + F.col("_mid").bitwiseAND(F.lit(mask)) + 1)
        .drop("_part", "_mid", "_off", "_n")
    )


def rows_between(df: DataFrame, order: list[Column], first: int, last: int, position: str = "position") -> DataFrame:
    """Rows ``first`` to ``last`` (from 1) of ``df`` in ``order``, with their ``position``.

    The rows are dealt to ranges of the order and counted there. Only the ranges that hold a wanted
    row are sorted. ``order`` must be unique, so that no range can be much larger than the others.
    """
    from estante.sources.storage import checkpointed

    dealt = checkpointed(df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()))
    wanted = _parts(dealt).where((F.col("_off") < last) & (F.col("_off") + F.col("_n") >= first))
    rank = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    return (dealt.join(F.broadcast(wanted), "_part").withColumn(position, F.col("_off") + rank)
            .where(F.col(position).between(first, last)).drop("_part", "_off", "_n"))


def take_page(df: DataFrame, order: list[Column], page: int, page_size: int,
              position: str = "position", total_col: str | None = "total_records") -> DataFrame:
    """Rows ``(page-1)*page_size+1 .. page*page_size`` of ``df`` in ``order``.

    Adds ``position`` (1-based, over the whole ordered result) and, unless
    ``total_col`` is None, the size of the whole result.
    """
    check_page(page, page_size)
    first, last = (page - 1) * page_size + 1, page * page_size
    if last <= TOP_K_ROWS:
        head = df.orderBy(*order).limit(last)
        # At most ``last`` rows reach this window.
        rows = head.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("long"))
        rows = rows.filter(F.col(position) >= first)
    else:
        rows = rows_between(df, order, first, last, position)
    if total_col:
        rows = rows.withColumn(total_col, total(df))
    return rows


def page_metadata(page_rows: DataFrame, page: int, page_size: int, total_col: str = "total_records") -> DataFrame:
    """The listing's metadata: current_page, page_size, first_page, last_page, total_records.

    Built from the page's own rows, so a page past the end has no metadata
    row at all, as the service reports an empty metadata object then.
    """
    return (page_rows.groupBy().agg(F.max(total_col).alias("total_records"), F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > 0)
            .select(F.lit(page).cast("long").alias("current_page"), F.lit(page_size).cast("long").alias("page_size"),
                    F.lit(1).cast("long").alias("first_page"),
                    F.ceil(F.col("total_records") / F.lit(page_size)).cast("long").alias("last_page"),
                    "total_records"))
