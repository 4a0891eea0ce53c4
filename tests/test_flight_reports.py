from __future__ import annotations

import math

import pytest

from tarmac.plans import flight_history as fh
from tarmac.plans import flights as fl
from tests.oracle import assert_matches, duckdb_rows

CASES = [
    (fl.flight_status_filter_job, fl.FLIGHT_STATUS_FILTER_SQL),
    (fl.flight_sequence_numbers_job, fl.FLIGHT_SEQUENCE_NUMBERS_SQL),
    (fl.fare_percentiles_job, fl.FARE_PERCENTILES_SQL),
    (fl.flight_load_factor_job, fl.FLIGHT_LOAD_FACTOR_SQL),
    (fl.flight_booking_curve_job, fl.FLIGHT_BOOKING_CURVE_SQL),
    (fh.flight_history_sync_job, fh.FLIGHT_HISTORY_SYNC_SQL),
    (fl.group_booking_tickets_job, fl.GROUP_BOOKING_TICKETS_SQL),
    (fl.airline_monthly_punctuality_job, fl.AIRLINE_MONTHLY_PUNCTUALITY_SQL),
]
IDS = [job.__name__ for job, _ in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql(spark, mid_dir, job, sql):
    assert_matches(job(spark, mid_dir), sql, mid_dir)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_matches(job(spark, odd_dir), sql, odd_dir)


def test_sequence_numbers_are_consecutive_with_many_partitions(spark, mid_dir):
    from tarmac.operators.numbering import number_rows

    df = spark.read.parquet(f"{mid_dir}/flights.parquet").repartition(13)
    out = number_rows(df, ["scheduled_departure", "flight_id"], name="seq", start=1, partitions=7)
    seqs = sorted(r.seq for r in out.select("seq").collect())
    assert seqs == list(range(1, df.count() + 1))


def test_column_profile_matches_brute_force(spark, odd_dir):
    prof = {r.column_name: r for r in fl.table_column_profile_job(spark, odd_dir).collect()}
    df = spark.read.parquet(f"{odd_dir}/flights.parquet")
    assert [prof[c].position for c in df.columns] == list(range(1, len(df.columns) + 1))
    for c in df.columns:
        (n, nulls, distinct), = duckdb_rows(
            f"SELECT count(*), count(*) - count({c}), count(DISTINCT {c}) FROM flights", odd_dir
        )[1]
        assert (prof[c].row_count, prof[c].null_count, prof[c].distinct_count) == (n, nulls, distinct)
    assert prof["flight_id"].data_type == "bigint"
    assert prof["flight_no"].data_type == "string"
    assert prof["scheduled_departure"].data_type == "timestamp"


def test_approx_percentiles_within_rank_error(spark, odd_dir):
    approx = {r.fare_class: r for r in fl.fare_percentiles_approx_job(spark, odd_dir).collect()}
    amounts = {}
    for fc, amount in duckdb_rows(
        "SELECT lower(trim(fare_conditions)), CAST(amount AS DOUBLE) FROM (SELECT DISTINCT * FROM ticket_flights) "
        "WHERE fare_conditions IS NOT NULL AND amount IS NOT NULL",
        odd_dir,
    )[1]:
        amounts.setdefault(fc, []).append(amount)
    assert set(approx) == set(amounts)
    for fc, values in amounts.items():
        values.sort()
        n = len(values)
        assert approx[fc].segments == n
        for p, got in ((0.5, approx[fc].p50), (0.9, approx[fc].p90)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, got
            assert min(abs(r - target) for r in ranks) <= 0.01 * n


def test_changes_between_deliveries(spark):
    schema = "k string, a int, b string"
    before = spark.createDataFrame([("same", 1, None), ("same", 1, None), ("gone", 1, "x"), ("edit", 1, "x"), ("null", 1, "x")], schema)
    after = spark.createDataFrame([("same", 1, None), ("edit", 2, "x "), ("null", 1, None), ("new", None, None)], schema)
    found = {r.row_key: (r.change, r.changed_columns) for r in fh.table_changes("t", "k", before, after).collect()}
    assert found == {"gone": ("removed", []), "new": ("added", []), "edit": ("changed", ["a", "b"]), "null": ("changed", ["b"])}
    back = {r.row_key: (r.change, r.changed_columns) for r in fh.table_changes("t", "k", after, before).collect()}
    assert back == found | {"gone": ("added", []), "new": ("removed", [])}
