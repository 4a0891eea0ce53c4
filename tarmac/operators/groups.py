"""Comparisons of rows with global or per-group statistics.

Per-group statistics are computed with ``groupBy().agg()`` (partial
aggregation, so a group holding a third of the rows is pre-combined on every
task) and joined back on the group key. The aggregate has one row per group,
so the join either broadcasts it when Spark measures it small or runs as a
sort-merge join that adaptive execution splits when a key is skewed. Window
functions partitioned by a skewed key would instead put a whole group in one
task, so they are not used here. NULL group keys never match a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def global_stat(df: DataFrame, agg: Column) -> Column:
    """A scalar subquery: one aggregate of the whole ``df`` as a column."""
    return df.agg(agg).scalar()


def above_average(df: DataFrame, col: str) -> DataFrame:
    """Rows strictly above the mean of the non-NULL ``col``."""
    return df.filter(F.col(col) > global_stat(df, F.avg(col)))


def at_max(df: DataFrame, col: str) -> DataFrame:
    """All rows tied at the largest non-NULL ``col``."""
    return df.filter(F.col(col) == global_stat(df, F.max(col)))


def group_stats(df: DataFrame, keys: Sequence[str], col: str, **aggs: Column) -> DataFrame:
    """Per-group aggregates over rows with non-NULL keys."""
    valid = df
    for k in keys:
        valid = valid.filter(F.col(k).isNotNull())
    return valid.groupBy(*keys).agg(*[c.alias(n) for n, c in aggs.items()])


def with_group_mean(df: DataFrame, keys: Sequence[str], col: str, name: str) -> DataFrame:
    """Attach the group's mean of ``col``; rows with a NULL key drop out."""
    means = group_stats(df, keys, col, **{name: F.avg(col)})
    return df.join(means, list(keys), "inner")


def above_group_average(
    df: DataFrame, keys: Sequence[str], col: str, where: Column | None = None, name: str = "group_avg"
) -> DataFrame:
    """Rows above their group's mean. ``where`` narrows the rows returned,
    never the rows the mean is taken over."""
    joined = with_group_mean(df, keys, col, name)
    if where is not None:
        joined = joined.filter(where)
    return joined.filter(F.col(col) > F.col(name))


def count_below_group_average(df: DataFrame, keys: Sequence[str], col: str, name: str) -> DataFrame:
    """Per group, the rows strictly below the group's mean; groups with none are absent."""
    joined = with_group_mean(df, keys, col, "_group_avg")
    return (
        joined.filter(F.col(col) < F.col("_group_avg"))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(name))
    )


def at_group_extreme(
    df: DataFrame, keys: Sequence[str], col: str, largest: bool = True, **extra: Column
) -> DataFrame:
    """Rows equal to their group's max (or min) of ``col``, ties kept; rows with a
    NULL key or value are ignored. ``extra`` aggregates are attached per group."""
    valid = df.filter(F.col(col).isNotNull())
    for k in keys:
        valid = valid.filter(F.col(k).isNotNull())
    best = F.max(col) if largest else F.min(col)
    stats = valid.groupBy(*keys).agg(best.alias("_extreme"), *[c.alias(n) for n, c in extra.items()])
    return valid.join(stats, list(keys)).filter(F.col(col) == F.col("_extreme")).drop("_extreme")


def group_sizes(df: DataFrame, keys: Sequence[str], name: str = "group_rows") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def in_small_groups(df: DataFrame, keys: Sequence[str], n: int = 3) -> DataFrame:
    """Rows of groups (non-NULL keys) with fewer than ``n`` rows: a left semi join."""
    valid = df
    for k in keys:
        valid = valid.filter(F.col(k).isNotNull())
    small = group_sizes(valid, keys).filter(F.col("group_rows") < n).select(*keys)
    return df.join(small, list(keys), "left_semi")


def in_large_groups(df: DataFrame, keys: Sequence[str], n: int = 3, size: str | None = None) -> DataFrame:
    """Rows of groups (non-NULL keys) with more than ``n`` rows, with the group's row count as column ``size`` if named."""
    valid = df
    for k in keys:
        valid = valid.filter(F.col(k).isNotNull())
    large = group_sizes(valid, keys, size or "group_rows").filter(F.col(size or "group_rows") > n)
    return df.join(large, list(keys)) if size else df.join(large, list(keys), "left_semi")


def group_mean_median(
    df: DataFrame, keys: Sequence[str], col: str, more_than: int = 3
) -> DataFrame:
    """Count, mean and exact median of ``col`` per group with more than
    ``more_than`` rows (NULL keys and values dropped), in one aggregation.

    The exact median keeps a value-to-count map per group, merged across
    tasks, so memory grows with distinct values, not rows.
    """
    valid = df.filter(F.col(col).isNotNull())
    for k in keys:
        valid = valid.filter(F.col(k).isNotNull())
    return (
        valid.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(col).alias("mean"),
            F.median(col).alias("median"),
        )
        .filter(F.col("n") > more_than)
    )
