"""Source tables: one Parquet file or folder per table under a root path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Scan one source table. Filters and projections applied later are pushed
    into this Parquet scan by Catalyst."""
    return spark.read.parquet(table_path(source_dir, name))


class Sources:
    """Lazy accessor for the tables under one root: ``Sources(spark, root).flights``."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.source_dir, name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, name)
