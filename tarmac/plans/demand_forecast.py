"""Forecast of daily ticket sales per route for flights that were just published.

The schedule is known ahead, sales are not: a day's features use its schedule
and what the route had sold before the month of two weeks earlier, so they look
the same for past days and for the coming ones. Routes without a past have an
empty history. The trees learn the logarithm of tickets sold, so a few extreme
days do not lift the forecasts of all others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.dates import weekday_from_monday
from tarmac.ml.boosting import Fit, fit_together
from tarmac.ml.trees import save_ensemble, score_many
from tarmac.plans.demand import demand_rows
from tarmac.plans.warehouse import keyed_routes
from tarmac.session import cut_lineage, job_dir
from tarmac.sources.tables import Sources

HORIZON_DAYS = 14
ROUTE = ["origin_airport", "destination_airport"]
FEATURES = ["flights", "dow", "month", "distance_km", "aircraft_capacity", "days_before", "level_before"]


def route_days(flights: DataFrame, airports: DataFrame, aircrafts: DataFrame) -> DataFrame:
    """The schedule by route and day: number of flights, distance and longest aircraft range; self-loops are left out."""
    planes = aircrafts.groupBy("aircraft_code").agg(F.max("range").alias("range"))
    named = flights.filter("departure_airport <> arrival_airport").select(
        F.col("departure_airport").alias("origin_airport"),
        F.col("arrival_airport").alias("destination_airport"),
        F.to_date("scheduled_departure").alias("flight_date"),
        "aircraft_code",
    )
    days = named.join(planes, "aircraft_code", "left").groupBy(*ROUTE, "flight_date").agg(
        F.count(F.lit(1)).alias("flights"), F.max("range").alias("aircraft_capacity")
    )
    return days.join(keyed_routes(flights, airports).select(*ROUTE, "route_id", "distance_km"), ROUTE, "left")


def with_history(days: DataFrame, sold: DataFrame) -> DataFrame:
    """Add how many days each route had sold, and their mean level, before the month of ``HORIZON_DAYS`` earlier.

    ``sold`` has the route, ``flight_date`` and ``level`` of past days. Sums are
    kept by route and month, so no route's days meet in one task.
    """
    monthly = sold.groupBy(*ROUTE, F.trunc("flight_date", "month").alias("month_of")).agg(
        F.count("level").alias("n"), F.sum("level").alias("total")
    )
    by_month = Window.partitionBy(*ROUTE).orderBy("month_of")
    until = F.coalesce(F.lead("month_of").over(by_month), F.add_months(monthly.agg(F.max("month_of")).scalar(), HORIZON_DAYS // 28 + 2))
    so_far = monthly.select(
        *ROUTE, F.sum("n").over(by_month).alias("days_before"), F.sum("total").over(by_month).alias("total_before"),
        F.sequence(F.add_months("month_of", 1), until, F.expr("interval 1 month")).alias("months"),
    ).withColumn("before", F.explode("months"))
    before = F.trunc(F.date_sub("flight_date", HORIZON_DAYS), "month")
    joined = days.withColumn("before", before).join(so_far, [*ROUTE, "before"], "left")
    dates = {"dow": weekday_from_monday(F.col("flight_date")), "month": F.month("flight_date")}
    return joined.withColumns(dates | {"level_before": F.col("total_before") / F.col("days_before")}).fillna(0, subset=FEATURES)


def forecast_demand(spark: SparkSession, past: DataFrame, coming: DataFrame, root: str) -> DataFrame:
    """Tickets expected per route and day of ``coming``; both inputs have the features, ``past`` also ``tickets_sold``.

    The number of rounds is chosen before the last ``HORIZON_DAYS`` days. A model
    fitted up to there is tested on them; its mean absolute error is reported
    under ``root`` beside that of the mean. The final model has seen all days.
    """
    day, level = F.unix_date("flight_date"), F.log1p("tickets_sold")
    past = cut_lineage(past.withColumns({"day": day, "level": level, "all_rows": F.lit(True)}))
    first, last = past.agg(F.min("day"), F.max("day")).first()
    test = (last or 0) - HORIZON_DAYS + 1
    tail = test - max(1, (test - (first or 0)) // 10)
    masks = {"early": F.col("day") < tail, "late": (F.col("day") >= tail) & (F.col("day") < test), "before": F.col("day") < test}
    rows = past.withColumns(masks)
    trial = fit_together(rows, "level", {"trial": Fit("early", FEATURES, "late")}, classification=False)["trial"]
    rounds = len(trial.trees) - 1
    fits = {"tested": Fit("before", FEATURES, rounds=rounds), "final": Fit("all_rows", FEATURES, rounds=rounds)}
    models = fit_together(rows, "level", fits, classification=False)
    save_ensemble(spark, models["final"], f"{root}/model")
    mean = rows.filter("before").agg(F.avg("tickets_sold")).scalar()
    error = lambda guess: F.avg(F.abs(guess - F.col("tickets_sold")))
    tested = score_many(rows.filter(F.col("day") >= test), {"margin": (models["tested"], FEATURES)})
    tested.agg(F.count(F.lit(1)).alias("days"), error(F.expm1("margin")).alias("model_error"), error(mean).alias("mean_error")).write.json(f"{root}/last_days_report")
    scored = score_many(coming, {"margin": (models["final"], FEATURES)})
    return scored.select(*ROUTE, "flight_date", "flights", F.greatest(F.expm1("margin"), F.lit(0.0)).alias("tickets_forecast"))


def demand_forecast_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast for the flights of the next day's schedule that depart after every known flight."""
    s = Sources(spark, source_dir)
    known = route_days(s.flights, s.airports, s.aircrafts)
    sold = demand_rows(s.flights, s.airports, s.aircrafts, s.ticket_flights, s.tickets).select("route_id", "flight_date", "tickets_sold")
    past = cut_lineage(known.join(sold, ["route_id", "flight_date"]).withColumn("level", F.log1p("tickets_sold")))
    last = s.flights.agg(F.max(F.to_date("scheduled_departure"))).scalar()
    new = s.flights_next_day.filter(F.to_date("scheduled_departure") > last)
    coming = route_days(new, s.airports_next_day, s.aircrafts_next_day)
    history = past.select(*ROUTE, "flight_date", "level")
    root = job_dir(spark, "demand_forecast", fresh=True)
    return forecast_demand(spark, with_history(past.drop("level"), history), with_history(coming, history), root)
