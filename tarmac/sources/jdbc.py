"""Operational database extracts over JDBC.

Reads run on the executors: a numeric ``partition_column`` with bounds splits
one table read into ``num_partitions`` range queries, and ``fetchsize``
bounds the rows each cursor holds in memory (50,000 by default, the batch
size of the original extract). Filters and column selections applied to the
returned DataFrames are pushed into the database query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FETCH_ROWS = 50_000


def read_query(spark: SparkSession, url: str, query: str, properties: dict[str, str] | None = None) -> DataFrame:
    """The result of one SQL query as a DataFrame (one partition)."""
    return (
        spark.read.format("jdbc")
        .option("url", url)
        .option("query", query)
        .option("fetchsize", FETCH_ROWS)
        .options(**(properties or {}))
        .load()
    )


def extract_table(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    num_partitions: int = 1,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """A whole table, read in ``num_partitions`` parallel range queries when a
    numeric partition column and its bounds are given."""
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("fetchsize", FETCH_ROWS)
        .options(**(properties or {}))
    )
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower)
            .option("upperBound", upper)
            .option("numPartitions", num_partitions)
        )
    return reader.load()


def attach_schema(
    spark: SparkSession, url: str, schema: str, tables: list[str], properties: dict[str, str] | None = None
) -> list[str]:
    """Expose every listed table of a remote schema as a temporary view named
    like the table, so later SQL reads it in place (the catalog of a remote
    schema is listed with ``read_query`` against its information schema)."""
    names = []
    for name in tables:
        extract_table(spark, url, f"{schema}.{name}", properties=properties).createOrReplaceTempView(name)
        names.append(name)
    return names
