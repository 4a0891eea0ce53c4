"""Randomised checks: partitioned operators equal their plain definitions."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tarmac.operators.numbering import number_rows, running_totals
from tarmac.operators.windows import Lag, TrailingMean, lag_window, sequential_features, trailing_mean_window

rows_strategy = st.lists(
    st.tuples(st.sampled_from([0, 0, 0, 0, 1, 2, None]), st.one_of(st.none(), st.integers(-5, 5))),
    min_size=1,
    max_size=120,
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, parts=st.integers(1, 7), n=st.integers(1, 6))
def test_sequential_features_equal_windows(spark, rows, parts, n):
    data = [(g, i, None if v is None else float(v)) for i, (g, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "g int, t int, v double")
    feats = [Lag("lag", n), TrailingMean("prev", n), TrailingMean("full", n, full=True)]
    got = {r.t: r for r in sequential_features(df, ["g"], ["t"], "v", feats, partitions=parts).collect()}
    ref = lag_window(df, ["g"], ["t"], "v", n, "lag")
    ref = trailing_mean_window(ref, ["g"], ["t"], "v", n, "prev")
    ref = trailing_mean_window(ref, ["g"], ["t"], "v", n, "full", full=True)
    for r in ref.collect():
        for c in ("lag", "prev", "full"):
            a, b = got[r.t][c], r[c]
            assert (a is None and b is None) or abs(a - b) < 1e-9, (r.t, c, a, b)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(keys=st.lists(st.integers(0, 3), min_size=1, max_size=80), parts=st.integers(1, 9))
def test_numbering_and_running_totals(spark, keys, parts):
    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k int, i int")
    numbered = number_rows(df, ["k", "i"], name="pos", start=0, partitions=parts).collect()
    order = sorted(range(len(keys)), key=lambda i: (keys[i], i))
    assert {r.i: r.pos for r in numbered} == {i: p for p, i in enumerate(order)}
    totals = {r.i: r.k_before for r in running_totals(df, ["k", "i"], ["k"], partitions=parts).collect()}
    acc = 0.0
    for i in order:
        assert totals[i] == acc
        acc += keys[i]
