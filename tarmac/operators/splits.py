"""Train/test splits and folds as columns.

Positions come from ``number_rows`` (range partitioning, no single-partition
window). Random splits order rows by ``md5(seed:key)``, which depends only on
the key, so membership is reproducible whatever the partitioning and the
same in Spark and DuckDB.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.operators.numbering import number_rows, running_totals, seeded_order_key


def time_holdout(df: DataFrame, date_col: str, q: float = 0.8) -> DataFrame:
    """``is_train`` when the row's day number is at most the interpolated ``q``
    quantile of all day numbers; ``split_date`` is that quantile's whole day."""
    day = F.unix_date(F.col(date_col))
    split_day = df.agg(F.percentile(F.unix_date(F.col(date_col)), q)).scalar()
    return df.withColumn("is_train", day.cast("double") <= split_day).withColumn(
        "split_date", F.date_from_unix_date(F.floor(split_day).cast("int"))
    )


def expanding_folds(
    df: DataFrame, order: Sequence[str | Column], k: int = 5, position: str = "position"
) -> DataFrame:
    """Expanding-window folds: with ``t = n // (k + 1)``, fold ``i`` tests the
    ``t`` rows from ``n - (k - i) * t`` and trains on every row before them.
    ``test_fold`` is NULL for rows in no test block."""
    numbered = number_rows(df, order, name=position, start=0)
    n = df.agg(F.count(F.lit(1))).scalar()
    t = F.floor(n / F.lit(k + 1))
    first_test = n - F.lit(k) * t
    fold = F.floor((F.col(position) - first_test) / t)
    return numbered.withColumn(
        "test_fold",
        F.when((t > 0) & (F.col(position) >= first_test), fold.cast("int")),
    )


def shuffled_positions(df: DataFrame, key: Sequence[str], seed: int = 42, name: str = "_shuffle_pos") -> DataFrame:
    return number_rows(
        df.withColumn("_shuffle_key", seeded_order_key(seed, *key)),
        ["_shuffle_key", *key],
        name=name,
        start=0,
    ).drop("_shuffle_key")


def kfolds(df: DataFrame, key: Sequence[str], k: int = 5, seed: int = 42) -> DataFrame:
    """Shuffled folds of near-equal size: folds ``0 .. n % k - 1`` get one extra row."""
    pos = shuffled_positions(df, key, seed)
    return pos.withColumn("fold", (F.col("_shuffle_pos") % k).cast("int")).drop("_shuffle_pos")


def random_holdout(df: DataFrame, key: Sequence[str], test: float = 0.2, seed: int = 42) -> DataFrame:
    """``is_test`` on exactly ``ceil(test * n)`` rows chosen by a seeded shuffle."""
    n = df.agg(F.count(F.lit(1))).scalar()
    pos = shuffled_positions(df, key, seed)
    return pos.withColumn("is_test", F.col("_shuffle_pos") < F.ceil(n * F.lit(test))).drop(
        "_shuffle_pos"
    )


def stratified_folds(
    df: DataFrame, label: str, key: Sequence[str], k: int = 5, seed: int = 42
) -> DataFrame:
    """Class-balanced folds: within each label, rows are dealt round-robin in a
    seeded order, so per label the fold sizes differ by at most one.

    The position within a label is the global position in ``(label, shuffle
    key)`` order less the number of rows of smaller labels, which keeps a
    dominant label spread over many tasks.
    """
    keyed = df.withColumn("_shuffle_key", seeded_order_key(seed, *key))
    numbered = number_rows(keyed, [label, "_shuffle_key", *key], name="_gpos", start=0)
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    offsets = running_totals(sizes, [label], ["_n"]).select(label, F.col("_n_before").alias("_start"))
    out = numbered.join(offsets, label).withColumn(
        "fold", ((F.col("_gpos") - F.col("_start").cast("bigint")) % k).cast("int")
    )
    return out.drop("_shuffle_key", "_gpos", "_start")


def sample_rows(df: DataFrame, key: Sequence[str], n: int = 2000, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement, chosen by a seeded
    hash order: a distributed top-``n``, reproducible whatever the partitioning."""
    return (
        df.withColumn("_sample_key", seeded_order_key(seed, *key))
        .orderBy("_sample_key", *key)
        .limit(n)
        .drop("_sample_key")
    )
