"""Building blocks for applying changes to tables without mutating them.

A job takes the current tables and a DataFrame of changes ordered by ``seq``
and returns new tables plus one outcome per change. "First change per key"
is an aggregate of the minimum ``seq`` joined back on (key, seq): partial
aggregation keeps a hot key from reaching one task whole, and the join key
includes ``seq``, so it is never skewed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estante.operators import paging


def first_per(df: DataFrame, keys: list[str], flag: str = "_first", order: str = "seq") -> DataFrame:
    """Flag the row with the smallest ``order`` among rows sharing ``keys`` (null keys never first)."""
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    firsts = (df.where(~any_null)
              .groupBy(*keys).agg(F.min(order).alias(order)).withColumn(flag, F.lit(True)))
    return df.join(firsts, [*keys, order], "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def exists_in(df: DataFrame, key: Column | str, table: DataFrame, table_key: str, flag: str) -> DataFrame:
    """Flag rows whose ``key`` equals some ``table_key`` value of ``table``.

    The table is first semi-joined with the distinct keys the changes ask
    about, so a large table is only filtered, never aggregated whole.
    """
    k = F.col(key) if isinstance(key, str) else key
    wanted = df.select(k.alias("_wanted")).where(F.col("_wanted").isNotNull()).distinct()
    t = (table.select(F.col(table_key).alias(f"{flag}_k"))
         .join(wanted, F.col(f"{flag}_k") == wanted["_wanted"], "left_semi")
         .distinct().withColumn(flag, F.lit(True)))
    return (df.join(t, k == t[f"{flag}_k"], "left").drop(f"{flag}_k")
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))


def assign_ids(df: DataFrame, start: Column, order: str = "seq", id_col: str = "id") -> DataFrame:
    """Increasing ids ``start+1, start+2, ...`` in ``order``, without a single-partition step."""
    numbered = paging.number_rows(df, [F.col(order).asc()], "_pos")
    return numbered.withColumn(id_col, (start + F.col("_pos")).cast("long")).drop("_pos")


def max_id(table: DataFrame, col: str = "id") -> Column:
    """Largest id of ``table`` (0 when empty) as a scalar subquery."""
    return table.select(F.coalesce(F.max(col), F.lit(0)).cast("long")).scalar()


def to_second(ts: Column) -> Column:
    """A timestamp rounded to the whole second, as a timestamp(0) column stores it."""
    return F.timestamp_micros(F.floor((F.unix_micros(ts) + F.lit(500_000)) / F.lit(1_000_000)) * F.lit(1_000_000))


def utc_year(ts: Column) -> Column:
    """Calendar year of an instant in UTC, whatever the session time zone."""
    return F.year(F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int")))
