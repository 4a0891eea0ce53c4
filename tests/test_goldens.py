"""Small hand-worked cases for the building blocks."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tarmac.functions import dates
from tarmac.functions.flights import is_late, minutes_late
from tarmac.operators import splits


def test_weekday_conventions(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 7),)], "d date")
    row = df.select(
        dates.iso_weekday("d").alias("iso"),
        dates.weekday_from_sunday("d").alias("sun0"),
        dates.weekday_from_monday("d").alias("mon0"),
        dates.season(F.month("d")).alias("season"),
    ).first()
    assert (row.iso, row.sun0, row.mon0, row.season) == (7, 0, 6, 0)


def test_lateness_boundary(spark):
    t0 = dt.datetime(2020, 1, 1, 10, 0, 0)
    rows = [(t0, t0 + dt.timedelta(minutes=15)), (t0, t0 + dt.timedelta(minutes=15, seconds=1)), (t0, None),
            (t0, t0 - dt.timedelta(seconds=30))]
    df = spark.createDataFrame(rows, "s timestamp_ntz, a timestamp_ntz")
    out = df.select(is_late("a", "s", 15).alias("late"), minutes_late("a", "s").alias("m")).collect()
    assert [r.late for r in out] == [0, 1, 0, 0]
    assert [r.m for r in out] == [15, 15, None, -1]


def test_expanding_fold_sizes(spark):
    df = spark.range(20).withColumnRenamed("id", "k")
    folds = splits.expanding_folds(df, ["k"], 5).collect()
    n = 20
    t = n // 6
    for i in range(5):
        train = [r for r in folds if r.position < n - (5 - i) * t]
        test = [r for r in folds if r.test_fold == i]
        assert len(train) == [5, 8, 11, 14, 17][i] and len(test) == 3
        assert max(r.position for r in train) < min(r.position for r in test)
    assert sum(1 for r in folds if r.test_fold is None) == 5


def test_holdout_and_kfold_sizes(spark):
    df = spark.range(23).withColumnRenamed("id", "k")
    hold = splits.random_holdout(df, ["k"], 0.2, 42)
    assert hold.filter("is_test").count() == math.ceil(0.2 * 23)
    sizes = sorted(r["count"] for r in splits.kfolds(df, ["k"], 5, 42).groupBy("fold").count().collect())
    assert sizes == [4, 4, 5, 5, 5]


def test_value_counts_and_large_groups(spark):
    from tarmac.operators import groups, profile

    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "c string")
    shares = {r.c: (r.rows, r.share) for r in profile.value_counts(df, "c").collect()}
    assert shares == {"a": (2, pytest.approx(2 / 3)), "b": (1, pytest.approx(1 / 3))}
    rows = spark.createDataFrame([(1, k) for k in "xxxxyyz"] + [(2, None)] * 5, "i int, k string")
    assert {r.k for r in groups.in_large_groups(rows, ["k"], 3).collect()} == {"x"}
    assert {r.k for r in groups.in_small_groups(rows, ["k"], 3).collect()} == {"y", "z"}
