from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from tarmac.operators.windows import Lag, TrailingMean, lag_window, sequential_features, trailing_mean_window
from tarmac.plans import delay
from tests.oracle import assert_matches

CASES = [
    (delay.delay_features_job, delay.DELAY_FEATURES_SQL),
    (delay.delay_trailing_rates_job, delay.DELAY_TRAILING_RATES_SQL),
    (delay.route_hour_delay_rates_job, delay.ROUTE_HOUR_DELAY_RATES_SQL),
    (delay.delay_time_holdout_job, delay.DELAY_TIME_HOLDOUT_SQL),
    (delay.delay_expanding_folds_job, delay.DELAY_EXPANDING_FOLDS_SQL),
    (delay.delay_class_weights_job, delay.DELAY_CLASS_WEIGHTS_SQL),
    (delay.delay_baseline_ranking_metrics_job, delay.DELAY_BASELINE_RANKING_METRICS_SQL),
    (delay.delay_baseline_threshold_sweep_job, delay.DELAY_BASELINE_THRESHOLD_SWEEP_SQL),
    (delay.delay_baseline_class_report_job, delay.DELAY_BASELINE_CLASS_REPORT_SQL),
]
IDS = [job.__name__ for job, _ in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql(spark, mid_dir, job, sql):
    assert_matches(job(spark, mid_dir), sql, mid_dir)


@pytest.mark.parametrize("job,sql", CASES[:5], ids=IDS[:5])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_matches(job(spark, odd_dir), sql, odd_dir)


def test_partitioned_windows_match_plain_windows(spark):
    # Skewed groups: key 0 holds most rows, so it spans many range partitions.
    rows = [(0 if i % 5 else i % 3, i, float(i % 7) if i % 11 else None) for i in range(600)]
    df = spark.createDataFrame(rows, "g int, t int, v double")
    feats = [Lag("lag_3", 3), TrailingMean("m_prev", 4), TrailingMean("m_full", 3, full=True),
             TrailingMean("m_cur", 3, full=True, include_current=True)]
    got = sequential_features(df, ["g"], ["t"], "v", feats, partitions=9)
    ref = lag_window(df, ["g"], ["t"], "v", 3, "lag_3")
    ref = trailing_mean_window(ref, ["g"], ["t"], "v", 4, "m_prev")
    ref = trailing_mean_window(ref, ["g"], ["t"], "v", 3, "m_full", full=True)
    ref = trailing_mean_window(ref, ["g"], ["t"], "v", 3, "m_cur", full=True, include_current=True)
    a = {r.t: r for r in got.collect()}
    b = {r.t: r for r in ref.collect()}
    assert a.keys() == b.keys()
    for t in a:
        for c in ("lag_3", "m_prev", "m_full", "m_cur"):
            x, y = a[t][c], b[t][c]
            assert (x is None and y is None) or abs(x - y) < 1e-12, (t, c, x, y)


def test_golden_windows(spark):
    df = spark.createDataFrame([(1, i, float(v)) for i, v in enumerate([1, 2, 3, 4])], "g int, t int, v double")
    out = sequential_features(df, ["g"], ["t"], "v", [TrailingMean("ma", 3, full=True, include_current=True)])
    assert [r.ma for r in out.orderBy("t").collect()] == [None, None, 2.0, 3.0]
    df2 = spark.createDataFrame([(1, i, float(v)) for i, v in enumerate([1, 0, 1, 1])], "g int, t int, v double")
    out2 = sequential_features(df2, ["g"], ["t"], "v", [TrailingMean("r", 2)])
    assert [r.r for r in out2.orderBy("t").collect()] == [None, 1.0, 0.5, 0.5]


def test_own_label_never_moves_own_rate(spark, small_dir):
    feats = delay.delay_features_job(spark, small_dir)
    flipped_id = feats.orderBy("flight_id").first().flight_id
    base = feats.filter(F.col("flight_id") == flipped_id).first().avg_delay_by_route_hour
    # The rate uses preceding rows only, so flipping the row's own label cannot change it.
    f2 = feats.withColumn("is_dep_delay_15", F.when(F.col("flight_id") == flipped_id, 1 - F.col("is_dep_delay_15")).otherwise(F.col("is_dep_delay_15")))
    again = sequential_features(f2.drop("avg_delay_by_route_hour"), ["route_id", "hour"], ["calendar_date", "flight_id"],
                                "is_dep_delay_15", [TrailingMean("avg_delay_by_route_hour", 30)])
    val = again.filter(F.col("flight_id") == flipped_id).first().avg_delay_by_route_hour
    assert (val or 0.0) == pytest.approx(base)


def test_explain_sample_is_exact_and_stable(spark, mid_dir):
    feats = delay.delay_features_job(spark, mid_dir)
    s1 = delay.delay_explain_sample(feats)
    s2 = delay.delay_explain_sample(feats.repartition(11))
    n = feats.count()
    assert s1.count() == min(2000, n)
    assert s1.select("flight_id").exceptAll(s2.select("flight_id")).count() == 0


def test_rows_without_a_value_read_a_trailing_mean_but_take_no_place_in_it(spark):
    # Most rows have no value, so the last values lie many rows and partitions back.
    rows = [(0 if i % 4 else 1, i, float(i % 5) if i % 9 == 0 else None) for i in range(700)]
    df = spark.createDataFrame(rows, "g int, t int, v double")
    found = sequential_features(df, ["g"], ["t"], "v", [TrailingMean("m", 3, skip_null=True), Lag("l", 2)], partitions=11)
    seen, before = {0: [], 1: []}, {0: [], 1: []}
    for row in sorted(found.collect(), key=lambda r: r.t):
        last, group = seen[row.g][-3:], before[row.g]
        assert row.m == (pytest.approx(sum(last) / len(last)) if last else None), row
        assert row.l == (group[-2] if len(group) > 1 else None)
        group.append(row.v)
        if row.v is not None:
            seen[row.g].append(row.v)
