"""Readers for the engine's tables, always with their fixed schemas.

A table is a Parquet file or folder named ``<name>.parquet`` under a base folder.
Reading with an explicit schema means no inference pass over the files, and the
scan's ``ReadSchema`` stays as narrow as each query's projection.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from reelscope import schemas


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of the engine's tables from ``base_dir`` with its fixed schema."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(base_dir, name))


class Tables:
    """The tables under one base folder, read lazily with fixed schemas."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    def catalog(self) -> DataFrame:
        return self.read("catalog")

    def providers(self) -> DataFrame:
        return self.read("providers")

    def listing_pages(self) -> DataFrame:
        return self.read("listing_pages")

    def title_details(self) -> DataFrame:
        return self.read("title_details")

    def grid_pages(self) -> DataFrame:
        return self.read("grid_pages")

    def title_pages(self) -> DataFrame:
        return self.read("title_pages")

    def api_items(self) -> DataFrame:
        return self.read("api_items")

    def html_items(self) -> DataFrame:
        return self.read("html_items")

    def crawl_loads(self) -> DataFrame:
        return self.read("crawl_loads")


def read_catalog(spark: SparkSession, source: str) -> DataFrame:
    """Read a stored catalog (a Parquet path) with the catalog's fixed schema.

    Every row and value is returned unchanged: no filter, dedup or trim.
    """
    return spark.read.schema(schemas.CATALOG).parquet(source)


def read_catalog_jdbc(spark: SparkSession, url: str, table: str, properties: dict,
                      num_partitions: int = 64) -> DataFrame:
    """Read the catalog from a relational database, split into id ranges.

    The id bounds come from one small query, so each partition reads a slice of
    the primary key instead of one task reading the whole table.
    """
    bounds = (spark.read.jdbc(url, f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {table}) b",
                              properties=properties).first())
    lo, hi = (bounds["lo"] or 0), (bounds["hi"] or 0)
    df = spark.read.jdbc(url, table, column="id", lowerBound=lo, upperBound=hi + 1,
                         numPartitions=num_partitions, properties=properties)
    return df.select([df[c].cast(f.dataType).alias(c)
                      for c, f in zip(schemas.CATALOG_COLUMNS, schemas.CATALOG.fields)])
