"""Connected components of a link table, with DataFrame joins only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.session import cut_lineage, job_dir


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Label the nodes of an undirected link table with their smallest node.

    ``links`` has one row per link; null ends and loops are ignored. Returns
    ``node`` and ``root`` (the smallest node reachable) for every node that has
    a link, the root itself included. An empty table gives an empty result.

    Alternates two steps until nothing changes: every node passes its smallest
    neighbour to its larger neighbours, then to its smaller ones. Both use a
    minimum per node (combined before the shuffle) and a join that Spark can
    split for a node with very many links, so no component is ever gathered in
    one place. Each round is checkpointed, which bounds the lineage.
    """
    edges = links.select(
        F.greatest(F.col(a), F.col(b)).alias("u"), F.least(F.col(a), F.col(b)).alias("v")
    ).where("u > v").distinct()
    edges = cut_lineage(edges)
    seen = _mark(edges)
    while True:
        edges = cut_lineage(_small_star(_large_star(edges)))
        now = _mark(edges)
        if now == seen:
            break
        seen = now
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots)


def small_side(table: DataFrame, max_rows: int = 2_000_000, values: Column | None = None) -> DataFrame:
    """Mark a computed table of short rows for broadcast if it has at most ``max_rows``; beyond, joins shuffle.

    For rows that hold lists, ``values`` gives the length of a row's lists, which then counts instead of the row.
    """
    table = cut_lineage(table)
    held = table.count() if values is None else table.agg(F.sum(values + 1)).first()[0] or 0
    return F.broadcast(table) if held <= max_rows else table


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write a table to a new folder under the shared one and read it back: as safe as a checkpoint, but packed."""
    path = f"{job_dir(table.sparkSession, name, fresh=True)}"
    table.write.option("compression", "zstd").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def _mark(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
    return tuple(row)


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest neighbour (or itself)."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node's smaller neighbours, and itself, to the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct()
