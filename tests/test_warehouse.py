from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tarmac.plans import warehouse as wh
from tests.oracle import assert_matches

CASES = [
    ("fact_flights", wh.fact_flights_job, wh.FACT_FLIGHTS_SQL),
    ("fact_flights_fanout", wh.fact_flights_fanout_job, wh.FACT_FLIGHTS_FANOUT_SQL),
    ("top_revenue_flights", wh.top_revenue_flights_job, wh.TOP_REVENUE_FLIGHTS_SQL),
    ("ticket_segments_dedup", wh.ticket_segments_dedup_job, wh.TICKET_SEGMENTS_DEDUP_SQL),
    ("dim_date", wh.dim_date_job, wh.DIM_DATE_SQL),
    ("dim_airport", wh.dim_airport_job, wh.DIM_AIRPORT_SQL),
    ("dim_aircraft", wh.dim_aircraft_job, wh.DIM_AIRCRAFT_SQL),
    ("dim_airline", wh.dim_airline_job, wh.DIM_AIRLINE_SQL),
    ("dim_route", wh.dim_route_job, wh.DIM_ROUTE_SQL),
    ("keyed_routes", wh.keyed_routes_job, wh.KEYED_ROUTES_SQL),
    ("booking_stats", wh.booking_stats_job, wh.BOOKING_STATS_SQL),
    ("city_quarter_revenue", wh.city_quarter_revenue_job, wh.CITY_QUARTER_REVENUE_SQL),
    ("warehouse_reference_check", wh.warehouse_reference_check_job, wh.WAREHOUSE_REFERENCE_CHECK_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, mid_dir, name, job, sql):
    assert_matches(job(spark, mid_dir), sql, mid_dir)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_matches(job(spark, odd_dir), sql, odd_dir)


def _frames(spark):
    flights = spark.createDataFrame(
        [
            (1, " AB1234", dt.datetime(2016, 1, 1, 8), "AAA", "BBB"),
            (2, None, dt.datetime(2016, 1, 2, 8), "AAA", "AAA"),
        ],
        "flight_id bigint, flight_no string, scheduled_departure timestamp_ntz, "
        "departure_airport string, arrival_airport string",
    )
    segs = spark.createDataFrame(
        [
            ("t1", 1, "Economy", Decimal("100.00")),
            ("t2", 1, "Economy", Decimal("200.00")),
            ("t3", 1, "Economy", Decimal("300.00")),
            ("t3", 1, "Economy", Decimal("300.00")),
            ("t9", 99, "Economy", Decimal("5.00")),
        ],
        "ticket_no string, flight_id bigint, fare_conditions string, amount decimal(12,2)",
    )
    passes = spark.createDataFrame(
        [("t1", 1), ("t2", 1), ("t2", 1)], "ticket_no string, flight_id bigint"
    )
    return flights, segs, passes


def test_fact_golden_rows(spark):
    flights, segs, passes = _frames(spark)
    rows = {r.flight_id: r for r in wh.fact_flights(flights, segs, passes).collect()}
    assert set(rows) == {1, 2}
    assert (rows[1].tickets_sold, rows[1].passenger_count, rows[1].revenue) == (3, 2, Decimal("600.00"))
    assert rows[1].airline_code == "AB"
    assert (rows[2].tickets_sold, rows[2].passenger_count, rows[2].revenue) == (0, 0, Decimal("0.00"))
    assert rows[2].airline_code is None
    fan = {r.flight_id: r for r in wh.fact_flights_fanout(flights, segs, passes).collect()}
    # gross 900.00 (the repeat counted) times 3 pass rows
    assert fan[1].revenue == Decimal("2700.00")
    assert fan[2].revenue == Decimal("0.00")


def test_dim_time_parts_of_day(spark):
    counts = {
        r.part_of_day: r["count"]
        for r in wh.dim_time(spark).groupBy("part_of_day").count().collect()
    }
    assert counts == {"morning": 420, "day": 300, "evening": 300, "night": 420}


def test_fact_survives_repartitioning(spark, mid_dir):
    from tarmac.sources.tables import Sources

    s = Sources(spark, mid_dir)
    a = wh.fact_flights(s.flights, s.ticket_flights, s.boarding_passes)
    b = wh.fact_flights(
        s.flights.repartition(3), s.ticket_flights.repartition(7), s.boarding_passes.repartition(5)
    )
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_warehouse_rerun_replaces(spark, small_dir, tmp_path):
    root = str(tmp_path / "wh")
    first = {r.table_name: r.row_count for r in wh.build_warehouse(spark, small_dir, root).collect()}
    second = {r.table_name: r.row_count for r in wh.build_warehouse(spark, small_dir, root).collect()}
    assert first == second
    assert len(first) == 14
    flights = spark.read.parquet(f"{small_dir}/flights.parquet").count()
    assert first["ods.flights"] == flights
    assert first["datamart.fact_flights"] == flights
    assert first["datamart.dim_time"] == 1440
    fact = spark.table("datamart.fact_flights")
    expected = wh.fact_flights_job(spark, small_dir)
    assert fact.exceptAll(expected).count() == 0
    assert spark.table("ods.ticket_flights").count() == spark.read.parquet(
        f"{small_dir}/ticket_flights.parquet"
    ).count()
    assert fact.filter(F.col("revenue") < 0).count() == 0


def test_create_once_keeps_existing_dimensions(spark, small_dir, mid_dir, tmp_path):
    root = str(tmp_path / "once")
    wh.build_warehouse(spark, small_dir, root)
    second = {r.table_name: r.row_count for r in wh.build_warehouse(spark, mid_dir, root, rebuild_dimensions=False).collect()}
    flights_small = spark.read.parquet(f"{small_dir}/flights.parquet").count()
    flights_mid = spark.read.parquet(f"{mid_dir}/flights.parquet").count()
    assert second["datamart.fact_flights"] == flights_mid
    assert second["ods.flights"] == flights_mid
    small_routes = wh.dim_route_job(spark, small_dir).count()
    assert second["datamart.dim_route"] == small_routes
    assert flights_small != flights_mid


def test_second_build_replaces_every_mart(spark, small_dir):
    found = {r.table_name: r for r in wh.warehouse_dims_rerun_job(spark, small_dir).collect()}
    assert len(found) == 7
    read = lambda name: spark.read.parquet(f"{small_dir}/{name}.parquet")
    for column, day in (("first_count", ""), ("row_count", "_next_day")):
        flights, airports = read(f"flights{day}"), read(f"airports{day}")
        fact = wh.fact_flights(flights, read("ticket_flights"), read("boarding_passes"))
        expected = {"fact_flights": fact, "dim_airport": wh.dim_airport(airports), "dim_date": wh.dim_date(flights), "dim_route": wh.dim_route(flights)}
        assert {name: found[f"datamart.{name}"][column] for name in expected} == {name: df.count() for name, df in expected.items()}
        assert spark.table("datamart.fact_flights").count() == found["datamart.fact_flights"].row_count


def test_missing_parents_are_counted_by_row_and_key(spark):
    child = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), ("b", None), (None, 3)], "k string, n int")
    parent = spark.createDataFrame([("a", 1), ("a", 1), ("B", 2)], "p string, m int")
    assert tuple(wh.orphans("one", child, ["k"], parent, ["p"]).first()) == ("one", 5, 2, 1)
    assert tuple(wh.orphans("pair", child, ["k", "n"], parent, ["p", "m"]).first()) == ("pair", 5, 1, 1)
    assert tuple(wh.orphans("none", child.limit(0), ["k"], parent, ["p"]).first()) == ("none", 0, 0, 0)
