"""Table profiling: shape, NULL counts, distinct counts, class shares,
histograms, kernel densities and grid counts.

Chart data is returned as the aggregate tables behind the charts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _distinct_safe(col: Column, dtype: T.DataType) -> Column:
    # Floating -0.0 and 0.0 are one value.
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return col + F.lit(0.0)
    return col


def type_name(dtype: T.DataType) -> str:
    """SQL name of a column type; a timestamp without time zone is "timestamp"."""
    if isinstance(dtype, T.TimestampNTZType):
        return "timestamp"
    return dtype.simpleString()


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: position, type, rows, NULLs and exact distinct non-NULL values.

    All counts come from a single aggregation over the table.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"_n{i}"))
        aggs.append(F.count_distinct(_distinct_safe(c, f.dataType)).alias(f"_d{i}"))
    stats = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(i + 1).cast("int").alias("position"),
            F.lit(type_name(f.dataType)).alias("data_type"),
            F.col("_rows").cast("bigint").alias("row_count"),
            F.col(f"_n{i}").cast("bigint").alias("null_count"),
            F.col(f"_d{i}").cast("bigint").alias("distinct_count"),
        )
        for i, f in enumerate(fields)
    ]
    return stats.select(F.explode(F.array(*rows)).alias("p")).select("p.*")


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values per column, as (column_name, null_count)."""
    stats = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in df.columns])
    return stats.unpivot([], df.columns, "column_name", "null_count")


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Class counts and shares, NULL excluded."""
    valid = df.filter(F.col(col).isNotNull())
    total = valid.agg(F.count(F.lit(1))).scalar()
    return valid.groupBy(col).agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "share", F.col("rows") / total
    )


def equal_width_histogram(
    df: DataFrame, col: str, label: str, bins: int = 30
) -> DataFrame:
    """Counts per (label, bin) over ``bins`` equal-width bins shared by all
    labels; the last bin is closed. Every bin is listed for every label.

    The bounds are scalar subqueries; the empty bins come from exploding the
    bin numbers per distinct label, then a left join to the counts.
    """
    valid = df.filter(F.col(col).isNotNull() & F.col(label).isNotNull())
    lo = valid.agg(F.min(col)).scalar()
    hi = valid.agg(F.max(col)).scalar()
    width = (hi - lo) / F.lit(bins)
    raw = F.when(width > 0, F.floor((F.col(col) - lo) / width)).otherwise(F.lit(0))
    binned = (
        valid.select(F.col(label), F.least(raw, F.lit(bins - 1)).cast("int").alias("bin"))
        .groupBy(label, "bin")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    grid = valid.select(label).distinct().select(
        F.col(label), F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin")
    )
    return grid.join(binned, [label, "bin"], "left").select(
        F.col(label),
        F.col("bin").cast("int"),
        (lo + F.col("bin") * width).alias("bin_start"),
        F.when(F.col("bin") == bins - 1, hi).otherwise(lo + (F.col("bin") + 1) * width).alias("bin_end"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
    )


def gaussian_kde(df: DataFrame, col: str, label: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density per label on a shared grid of ``points`` values
    from the smallest to the largest value; bandwidth ``stddev * n^(-1/5)``.

    Rows are first reduced to (label, value, count), so the work is
    ``distinct values x points``, not ``rows x points``; each distinct value
    then explodes over the grid and the kernel sums combine map-side.
    """
    valid = df.filter(F.col(col).isNotNull() & F.col(label).isNotNull())
    lo = valid.agg(F.min(col)).scalar()
    hi = valid.agg(F.max(col)).scalar()
    stats = valid.groupBy(label).agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp(col).alias("sd")
    )
    stats = stats.filter((F.col("n") >= 2) & (F.col("sd") > 0)).withColumn(
        "h", F.col("sd") * F.pow(F.col("n").cast("double"), F.lit(-0.2))
    )
    values = valid.groupBy(label, F.col(col).alias("_x")).agg(F.count(F.lit(1)).alias("_w"))
    spread = values.join(stats, label).select(
        F.col(label),
        "_x",
        "_w",
        "n",
        "h",
        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"),
    )
    grid_value = lo + F.col("point") * (hi - lo) / F.lit(max(points - 1, 1))
    kernel = F.exp(-F.pow((F.col("grid_value") - F.col("_x")) / F.col("h"), 2) / 2) / (
        F.col("h") * F.lit(math.sqrt(2 * math.pi))
    )
    dens = (
        spread.withColumn("grid_value", grid_value)
        .groupBy(label, "point", "grid_value", "n")
        .agg(F.sum(F.col("_w") * kernel).alias("_mass"))
    )
    return dens.select(
        F.col(label),
        F.col("point").cast("int"),
        F.col("grid_value").alias(col),
        (F.col("_mass") / F.col("n")).alias("density"),
    )


def grid_counts(df: DataFrame, x: str, y: str, label: str, step: float = 0.5) -> DataFrame:
    """Joint counts of two features by label on a ``step`` grid."""
    valid = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull() & F.col(label).isNotNull())
    return (
        valid.select(
            F.col(label),
            F.floor(F.col(x) / F.lit(step)).cast("int").alias("x_bin"),
            F.floor(F.col(y) / F.lit(step)).cast("int").alias("y_bin"),
        )
        .groupBy(label, "x_bin", "y_bin")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
