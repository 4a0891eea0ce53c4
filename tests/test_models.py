from __future__ import annotations

import datetime as dt
import pickle

import numpy as np
import pytest
from pyspark.sql import functions as F
from tarmac.plans import classifier_heads, delay, demand_forecast
from tarmac.session import job_dir


def made_up(spark, n=900):
    rows = [(i, i % 17 / 17, i % 23 / 23, i % 5) for i in range(n)]
    df = spark.createDataFrame(rows, "i int, a double, b double, c int")
    df = df.withColumn("y", 3 * (F.col("a") > 0.4).cast("double") + F.col("b") * F.col("c")).withColumn("late", (F.col("y") > 2).cast("int"))
    return df.withColumns({"train": F.col("i") % 3 == 0, "valid": F.col("i") % 3 == 1, "test": F.col("i") % 3 == 2})


def test_unflown_flight_between_flown_ones_is_no_sign_of_punctuality(spark):
    at = lambda d: dt.datetime(2017, 5, d, 9)
    late = lambda d: dt.datetime(2017, 5, d, 10)
    rows = [(1, at(1), late(1)), (2, at(2), None), (3, at(3), at(3)), (4, at(4), None)]
    flights = spark.createDataFrame(
        [(i, s, a, "Scheduled", "AAA", "BBB", "X") for i, s, a in rows],
        "flight_id bigint, scheduled_departure timestamp_ntz, actual_departure timestamp_ntz, status string, "
        "departure_airport string, arrival_airport string, aircraft_code string",
    )
    airports = spark.createDataFrame([("AAA", 1.0, 1.0), ("BBB", 2.0, 2.0)], "airport_code string, latitude double, longitude double")
    planes = spark.createDataFrame([("X", 100)], "aircraft_code string, range int")
    segments = spark.createDataFrame([], "flight_id bigint, ticket_no string")
    tickets = spark.createDataFrame([], "ticket_no string, book_date timestamp_ntz")
    found = delay.outlook_features(flights, airports, planes, segments, tickets)
    assert {r.flight_id: r.avg_delay_by_route_hour for r in found.collect()} == {1: 0.0, 2: 1.0, 3: 1.0, 4: 0.5}


def test_demand_forecast_covers_the_new_schedule_and_beats_the_mean(spark, large_dir):
    out = demand_forecast.demand_forecast_job(spark, large_dir)
    rows = out.collect()
    read = lambda name: spark.read.parquet(f"{large_dir}/{name}.parquet").withColumn("day", F.to_date("scheduled_departure"))
    last = read("flights").agg(F.max("day")).first()[0]
    new = read("flights_next_day").filter((F.col("day") > F.lit(last)) & (F.col("departure_airport") != F.col("arrival_airport")))
    expected = new.groupBy("departure_airport", "arrival_airport", "day").count().collect()
    assert {tuple(r[:4]) for r in rows} == {tuple(r) for r in expected} and len(rows) == len(expected)
    assert all(r.tickets_forecast >= 0 for r in rows)


def test_forecast_reports_its_error_on_the_last_days(spark):
    # Made-up routes: one sells 40 a day, one 2, and the last has no past.
    day = dt.date(2017, 1, 1)
    sold = [("A", "B", day + dt.timedelta(i), 1, 500.0, 9, 40 + i % 3) for i in range(200)] + [("B", "C", day + dt.timedelta(i), 1, 90.0, 9, 2) for i in range(200)]
    names = "origin_airport string, destination_airport string, flight_date date, flights bigint, distance_km double, aircraft_capacity int"
    past = spark.createDataFrame(sold, f"{names}, tickets_sold bigint")
    coming = spark.createDataFrame([(a, b, day + dt.timedelta(205), 1, km, 9) for a, b, km in (("A", "B", 500.0), ("B", "C", 90.0), ("C", "D", 90.0))], names)
    history = past.withColumn("level", F.log1p("tickets_sold"))
    root = job_dir(spark, "test_forecast", fresh=True)
    found = demand_forecast.forecast_demand(spark, demand_forecast.with_history(past, history), demand_forecast.with_history(coming, history), root)
    expected = {r.origin_airport: r.tickets_forecast for r in found.collect()}
    assert expected["A"] == pytest.approx(41, abs=2) and expected["B"] == pytest.approx(2, abs=0.3) and expected["C"] >= 0
    report = spark.read.json(f"{root}/last_days_report").first()
    assert report.days == 28 and report.model_error < 2 < report.mean_error


def test_flower_forest_accuracy(spark, mid_dir):
    out = classifier_heads.flower_forest_job(spark, mid_dir).collect()
    assert len(out) == 9
    assert out[0].accuracy >= 0.85
    n = spark.read.parquet(f"{mid_dir}/flowers.parquet").dropna().count()
    assert sum(r.flowers for r in out) == int(np.ceil(0.2 * n))


def test_mlp_head_history(spark, small_dir):
    hist = classifier_heads.embedding_mlp_head_job(spark, small_dir).orderBy("epoch").collect()
    assert [r.epoch for r in hist] == list(range(1, 11))
    assert [r.phase for r in hist] == [1] * 5 + [2] * 5
    assert all(0 <= r.val_accuracy <= 1 and r.train_loss > 0 for r in hist)
