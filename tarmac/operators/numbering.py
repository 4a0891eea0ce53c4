"""Global row numbering without a single-partition window.

``Window.orderBy(...)`` with no partition key moves every row to one task. The
plan here range-partitions on the order (one shuffle), numbers rows inside each
partition with ``monotonically_increasing_id`` (whose low 33 bits are the
position within the partition), counts rows per partition (a table with one
row per partition), and adds each partition's running offset through a
broadcast join. The range-partitioned rows are checkpointed first: Spark samples
the range limits anew for each pass, and numbering and counting must see the
same partitions. The order must end in a unique key so that positions are
deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.session import cut_lineage, ship_library

_LOW_BITS = (1 << 33) - 1


def _order_columns(order: Sequence[str | Column]) -> list[Column]:
    cols = []
    for item in order:
        cols.append(F.col(item).asc_nulls_last() if isinstance(item, str) else item)
    return cols


def number_rows(
    df: DataFrame,
    order: Sequence[str | Column],
    name: str = "position",
    start: int = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Add a consecutive position (``start``, ``start + 1``, ...) in ``order``.

    ``partitions`` sets the number of range partitions; by default it is the
    session's shuffle partition count.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = _order_columns(order)
    ranged = (
        cut_lineage(df.repartitionByRange(n_parts, *order_cols).sortWithinPartitions(*order_cols))
        .withColumn("_tarmac_mid", F.monotonically_increasing_id())
        .withColumn("_tarmac_part", F.shiftright(F.col("_tarmac_mid"), 33))
        .withColumn("_tarmac_local", F.col("_tarmac_mid").bitwiseAND(F.lit(_LOW_BITS)))
    )
    counts = ranged.groupBy("_tarmac_part").agg(F.count(F.lit(1)).alias("_tarmac_n"))
    # One row per partition: a window over it is tiny.
    offsets = counts.select(
        "_tarmac_part",
        (
            F.coalesce(
                F.sum("_tarmac_n").over(
                    Window.orderBy("_tarmac_part").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            )
        ).alias("_tarmac_offset"),
    )
    numbered = ranged.join(F.broadcast(offsets), "_tarmac_part").withColumn(
        name, (F.col("_tarmac_offset") + F.col("_tarmac_local") + F.lit(start)).cast("bigint")
    )
    return numbered.drop("_tarmac_mid", "_tarmac_part", "_tarmac_local", "_tarmac_offset")


def seeded_order_key(seed: int, *keys: str) -> Column:
    """A reproducible pseudo-random sort key: md5 of ``seed:key``.

    It depends only on the row's key values, never on partitioning, and is
    available in Spark and DuckDB alike.
    """
    parts = [F.lit(str(seed))]
    for key in keys:
        parts.append(F.coalesce(F.col(key).cast("string"), F.lit("\\N")))
    return F.md5(F.concat_ws(":", *parts))


def running_totals(
    df: DataFrame,
    order: Sequence[str | Column],
    cols: Sequence[str],
    suffix: str = "_before",
    partitions: int | None = None,
) -> DataFrame:
    """Add, for each of ``cols``, the sum over all rows strictly before this one
    in ``order`` (an exclusive running total), without a single-partition window.

    Rows are range-partitioned on the order; each task sums its rows in order
    (``mapInPandas``), the per-partition totals (one row per partition) give
    broadcast offsets. The order must be a total order (end in a unique key).
    """
    import numpy as np
    import pandas as pd
    from pyspark import TaskContext
    from pyspark.sql import types as T

    spark = df.sparkSession
    ship_library(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = _order_columns(order)
    ranged = cut_lineage(df.repartitionByRange(n_parts, *order_cols).sortWithinPartitions(*order_cols))
    local_names = [f"{c}{suffix}" for c in cols]
    schema = T.StructType(
        list(df.schema.fields)
        + [T.StructField("_tarmac_part", T.IntegerType())]
        + [T.StructField(n, T.DoubleType()) for n in local_names]
    )

    def local(batches):
        pid = TaskContext.get().partitionId()
        carried = {c: 0.0 for c in cols}
        for pdf in batches:
            out = pdf.copy()
            out["_tarmac_part"] = pid
            for c, name in zip(cols, local_names):
                v = pd.to_numeric(pdf[c]).fillna(0).to_numpy(dtype="float64")
                inclusive = np.cumsum(v)
                out[name] = carried[c] + inclusive - v
                if len(v):
                    carried[c] += float(inclusive[-1])
            yield out

    numbered = ranged.mapInPandas(local, schema)
    totals = ranged.select(
        F.spark_partition_id().alias("_tarmac_part"), *[F.col(c).cast("double") for c in cols]
    ).groupBy("_tarmac_part").agg(*[F.sum(c).alias(f"_tot_{c}") for c in cols])
    w = Window.orderBy("_tarmac_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_tarmac_part",
        *[F.coalesce(F.sum(f"_tot_{c}").over(w), F.lit(0.0)).alias(f"_off_{c}") for c in cols],
    )
    joined = numbered.join(F.broadcast(offsets), "_tarmac_part", "left")
    for c, name in zip(cols, local_names):
        joined = joined.withColumn(name, F.col(name) + F.coalesce(F.col(f"_off_{c}"), F.lit(0.0)))
    return joined.drop("_tarmac_part", *[f"_off_{c}" for c in cols])
