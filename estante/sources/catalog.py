"""Typed scans of the catalogue tables, and conforming of older extracts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estante.sources import schemas


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (a folder of ``<name>.parquet``)."""
    return os.path.join(root, f"{name}.parquet") if "://" not in root else f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema.

    Books extracts written before the later columns existed are conformed, so
    every caller sees the current books schema.
    """
    declared = schemas.TABLES[name]
    path = table_path(root, name)
    if name != "books":
        return spark.read.schema(declared).parquet(path)
    present = spark.read.parquet(path).schema.fieldNames()
    missing = [c for c in schemas.BOOK_LATER_COLUMNS if c not in present]
    if not missing:
        return spark.read.schema(declared).parquet(path)
    kept = T.StructType([f for f in declared.fields if f.name not in missing])
    return conform_books(spark.read.schema(kept).parquet(path))


def conform_books(books: DataFrame) -> DataFrame:
    """Bring a books extract up to the current schema.

    Columns added later arrive as typed nulls, except ``dir_dwl`` (direct
    download allowed), which defaults to true when the column is absent.
    Columns that exist are left exactly as read.
    """
    present = set(books.columns)
    fill = {}
    for field in schemas.BOOKS.fields:
        if field.name in present:
            continue
        if field.name == "dir_dwl":
            fill[field.name] = F.lit(True)
        else:
            fill[field.name] = F.lit(None).cast(field.dataType)
    return books.withColumns(fill).select(*schemas.BOOKS.fieldNames()) if fill else books


class Catalog:
    """Lazy bundle of the tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]


def read_catalog(spark: SparkSession, root: str) -> Catalog:
    return Catalog(spark, root)


def read_jdbc_table(spark: SparkSession, url: str, name: str, properties: dict[str, str],
                    partitions: int = 64) -> DataFrame:
    """Read one table from a relational store, split into ``partitions`` ranges of ``id``.

    The id bounds come from one aggregate query; each partition then reads its
    own range in parallel. Columns are cast to the declared schema.
    """
    declared = schemas.TABLES[name]
    key = "id" if "id" in declared.fieldNames() else declared.fieldNames()[0]
    bounds = (spark.read.jdbc(url, f"(SELECT min({key}) AS lo, max({key}) AS hi FROM {name}) b",
                              properties=properties).first())
    if bounds is None or bounds["lo"] is None or declared[key].dataType.typeName() != "long":
        df = spark.read.jdbc(url, name, properties=properties)
    else:
        df = spark.read.jdbc(url, name, column=key, lowerBound=int(bounds["lo"]), upperBound=int(bounds["hi"]) + 1,
                             numPartitions=partitions, properties=properties)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])


def write_jdbc_table(df: DataFrame, url: str, name: str, properties: dict[str, str]) -> None:
    """Append ``df`` to a relational table (a new table name per run keeps writes repeatable)."""
    df.write.mode("append").jdbc(url, name, properties=properties)
