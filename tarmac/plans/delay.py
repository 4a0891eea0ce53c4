"""Departure-delay modelling data: the feature table, time splits, class
weights, baseline metrics and the explanation sample.

The feature table joins flights to keyed routes, aircraft and booking stats
(per-flight tables, so the joins are 1:1 or against small dimensions), then
adds the trailing delay rate per route and hour with the partitioned
sequential operator, so a busy route-hour never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.dates import weekday_from_sunday
from tarmac.functions.flights import is_late
from tarmac.operators import metrics, splits
from tarmac.operators.windows import TrailingMean, sequential_features
from tarmac.plans.warehouse import booking_stats, keyed_routes
from tarmac.sources.tables import Sources

FEATURES = [
    "dow",
    "month",
    "hour",
    "route_id",
    "great_circle_km",
    "aircraft_capacity",
    "tickets_sold_so_far",
    "avg_lead_time_days",
    "avg_delay_by_route_hour",
]
LABEL = "is_dep_delay_15"
COLUMNS = ["flight_id", "calendar_date", *FEATURES, LABEL]
TRAILING_ROWS = 30


def flight_rows(flights: DataFrame, airports: DataFrame, aircrafts: DataFrame) -> DataFrame:
    """Flights on a keyed route with a known aircraft: calendar, route and aircraft columns and the label.

    ``departed`` tells flights that left from those that have not (yet), which carry label 0.
    """
    routes = keyed_routes(flights, airports).filter(
        F.col("origin_airport_id").isNotNull() & F.col("destination_airport_id").isNotNull()
    )
    route_keys = routes.select(
        F.col("origin_airport").alias("departure_airport"),
        F.col("destination_airport").alias("arrival_airport"),
        "route_id",
        F.col("distance_km").alias("great_circle_km"),
    )
    planes = aircrafts.groupBy("aircraft_code").agg(F.max("range").alias("aircraft_capacity"))
    return (
        flights.join(route_keys, ["departure_airport", "arrival_airport"])
        .join(planes, "aircraft_code")
        .select(
            "flight_id",
            "scheduled_departure",
            "status",
            F.col("actual_departure").isNotNull().alias("departed"),
            F.to_date("scheduled_departure").alias("calendar_date"),
            weekday_from_sunday(F.to_date("scheduled_departure")).alias("dow"),
            F.month("scheduled_departure").cast("int").alias("month"),
            F.hour("scheduled_departure").cast("int").alias("hour"),
            "route_id",
            "great_circle_km",
            F.col("aircraft_capacity").cast("int"),
            is_late("actual_departure", "scheduled_departure", 15).alias(LABEL),
        )
    )


def with_booking_stats(rows: DataFrame, flights: DataFrame, ticket_flights: DataFrame, tickets: DataFrame) -> DataFrame:
    stats = booking_stats(flights, ticket_flights, tickets)
    return rows.join(stats, "flight_id", "left").withColumns(
        {"tickets_sold_so_far": F.col("tickets_sold").cast("bigint")}
    )


def trailing_rates(rows: DataFrame, value: str, rates: list[TrailingMean]) -> DataFrame:
    """Delay rates of earlier flights of the same route and departure hour."""
    return sequential_features(rows, keys=["route_id", "hour"], order=["calendar_date", "flight_id"], value=value, features=rates)


def delay_features(
    flights: DataFrame,
    airports: DataFrame,
    aircrafts: DataFrame,
    ticket_flights: DataFrame,
    tickets: DataFrame,
    trailing_rows: int = TRAILING_ROWS,
) -> DataFrame:
    rows = with_booking_stats(flight_rows(flights, airports, aircrafts), flights, ticket_flights, tickets)
    inputs = [c for c in COLUMNS if c != "avg_delay_by_route_hour"]
    with_rate = trailing_rates(rows.select(*inputs), LABEL, [TrailingMean("avg_delay_by_route_hour", trailing_rows)])
    return with_rate.fillna(0, subset=FEATURES).select(*COLUMNS)


def outlook_features(
    flights: DataFrame, airports: DataFrame, aircrafts: DataFrame, ticket_flights: DataFrame, tickets: DataFrame
) -> DataFrame:
    """Features for flights that have left and for those still to be scored.

    As in ``delay_features``, but the trailing rate takes the last 30 flights
    that did leave: one that has not is no sign of punctuality.
    """
    rows = with_booking_stats(flight_rows(flights, airports, aircrafts), flights, ticket_flights, tickets)
    rows = rows.withColumn("outcome", F.when(F.col("departed"), F.col(LABEL)))
    rate = TrailingMean("avg_delay_by_route_hour", TRAILING_ROWS, skip_null=True)
    found = trailing_rates(rows, "outcome", [rate]).fillna(0, subset=FEATURES)
    return found.select("scheduled_departure", "status", "departed", *COLUMNS)


def delay_trailing_rates(flights: DataFrame, airports: DataFrame, aircrafts: DataFrame) -> DataFrame:
    """Share of late departures among up to 7 and up to 30 earlier flights of the route and hour; 0 without any."""
    rows = flight_rows(flights, airports, aircrafts).select("flight_id", "calendar_date", "route_id", "hour", LABEL)
    rates = [TrailingMean("delay_rate_7d", 7), TrailingMean("delay_rate_30d", TRAILING_ROWS)]
    names = [r.name for r in rates]
    return trailing_rates(rows, LABEL, rates).fillna(0, subset=names).select("flight_id", "route_id", "hour", *names)


def route_hour_delay_rates(flights: DataFrame, airports: DataFrame, aircrafts: DataFrame) -> DataFrame:
    """Flights and their share of late departures per route and scheduled departure hour."""
    rows = flight_rows(flights, airports, aircrafts)
    return rows.groupBy("route_id", "hour").agg(F.count(F.lit(1)).alias("flights"), F.avg(LABEL).alias("late_share"))


def delay_time_holdout(features: DataFrame) -> DataFrame:
    return splits.time_holdout(features, "calendar_date", 0.8).select(
        "flight_id", "calendar_date", "is_train", "split_date"
    )


def delay_expanding_folds(features: DataFrame, k: int = 5) -> DataFrame:
    return splits.expanding_folds(features, ["calendar_date", "flight_id"], k).select(
        "flight_id", "position", "test_fold"
    )


def class_weights(df: DataFrame, label: str) -> DataFrame:
    """Balanced weights ``n / (classes * class_rows)`` per label value present."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("row_count"))
    n = df.agg(F.count(F.lit(1))).scalar()
    k = counts.agg(F.count(F.lit(1))).scalar()
    return counts.select(
        F.col(label),
        F.col("row_count").cast("bigint"),
        (n / (k * F.col("row_count"))).cast("double").alias("weight"),
    )


def with_holdout(features: DataFrame) -> DataFrame:
    return splits.time_holdout(features, "calendar_date", 0.8)


def delay_class_weights(features: DataFrame) -> DataFrame:
    train = with_holdout(features).filter("is_train")
    return class_weights(train, LABEL)


def _baseline_test(features: DataFrame) -> DataFrame:
    return with_holdout(features).filter(~F.col("is_train"))


def delay_baseline_ranking_metrics(features: DataFrame) -> DataFrame:
    return metrics.ranking_metrics(_baseline_test(features), LABEL, "avg_delay_by_route_hour")


def delay_baseline_threshold_sweep(features: DataFrame) -> DataFrame:
    return metrics.threshold_sweep(_baseline_test(features), LABEL, "avg_delay_by_route_hour")


def delay_baseline_class_report(features: DataFrame, threshold: float = 0.5) -> DataFrame:
    test = _baseline_test(features).withColumn(
        "_pred", F.when(F.col("avg_delay_by_route_hour") > threshold, 1).otherwise(0)
    )
    return metrics.binary_class_report(test, LABEL, "_pred")


def delay_explain_sample(features: DataFrame, n: int = 2000, seed: int = 42) -> DataFrame:
    return splits.sample_rows(features, ["flight_id"], n, seed).select(*COLUMNS)


# --- jobs ----------------------------------------------------------------------


def delay_features_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return delay_features(s.flights, s.airports, s.aircrafts, s.ticket_flights, s.tickets)


def delay_trailing_rates_job(spark, source_dir):
    s = Sources(spark, source_dir)
    return delay_trailing_rates(s.flights, s.airports, s.aircrafts)


def route_hour_delay_rates_job(spark, source_dir):
    s = Sources(spark, source_dir)
    return route_hour_delay_rates(s.flights, s.airports, s.aircrafts)


def delay_time_holdout_job(spark, source_dir):
    return delay_time_holdout(delay_features_job(spark, source_dir))


def delay_expanding_folds_job(spark, source_dir):
    return delay_expanding_folds(delay_features_job(spark, source_dir))


def delay_class_weights_job(spark, source_dir):
    return delay_class_weights(delay_features_job(spark, source_dir))


def delay_baseline_ranking_metrics_job(spark, source_dir):
    return delay_baseline_ranking_metrics(delay_features_job(spark, source_dir))


def delay_baseline_threshold_sweep_job(spark, source_dir):
    return delay_baseline_threshold_sweep(delay_features_job(spark, source_dir))


def delay_baseline_class_report_job(spark, source_dir):
    return delay_baseline_class_report(delay_features_job(spark, source_dir))


def delay_explain_sample_job(spark, source_dir):
    return delay_explain_sample(delay_features_job(spark, source_dir))


# --- SQL twins (DuckDB) ----------------------------------------------------------

_KEYED = """
a AS (SELECT airport_code, any_value(latitude) FILTER (WHERE latitude IS NOT NULL) AS lat,
             any_value(longitude) FILTER (WHERE longitude IS NOT NULL) AS lon
      FROM airports GROUP BY airport_code),
ai AS (SELECT *, row_number() OVER (ORDER BY airport_code) AS airport_id FROM a),
r AS (SELECT DISTINCT departure_airport AS o, arrival_airport AS d FROM flights
      WHERE departure_airport <> arrival_airport),
rk AS (SELECT *, row_number() OVER (ORDER BY o, d) AS route_id FROM r),
routes AS (
  SELECT rk.route_id, rk.o, rk.d,
         2 * 6371.0 * asin(sqrt(pow(sin(radians(dd.lat - oo.lat) / 2), 2)
           + cos(radians(oo.lat)) * cos(radians(dd.lat)) * pow(sin(radians(dd.lon - oo.lon) / 2), 2))) AS km
  FROM rk JOIN ai oo ON rk.o = oo.airport_code JOIN ai dd ON rk.d = dd.airport_code),
seg AS (SELECT DISTINCT * FROM ticket_flights),
bs AS (SELECT f.flight_id, count(*) AS sold,
              avg(CAST(f.scheduled_departure AS DATE) - CAST(t.book_date AS DATE)) AS lead
       FROM flights f JOIN seg s ON f.flight_id = s.flight_id JOIN tickets t ON s.ticket_no = t.ticket_no
       GROUP BY f.flight_id),
base AS (
  SELECT f.flight_id, CAST(f.scheduled_departure AS DATE) AS calendar_date,
         CAST(dayofweek(f.scheduled_departure) AS INTEGER) AS dow,
         CAST(month(f.scheduled_departure) AS INTEGER) AS month,
         CAST(hour(f.scheduled_departure) AS INTEGER) AS hour,
         routes.route_id, routes.km AS great_circle_km, ac.cap AS aircraft_capacity,
         bs.sold AS tickets_sold_so_far, bs.lead AS avg_lead_time_days,
         CASE WHEN date_diff('microsecond', f.scheduled_departure, f.actual_departure) > 900000000
              THEN 1 ELSE 0 END AS is_dep_delay_15
  FROM flights f
  JOIN routes ON f.departure_airport = routes.o AND f.arrival_airport = routes.d
  JOIN (SELECT aircraft_code, max(range) AS cap FROM aircrafts GROUP BY aircraft_code) ac
    ON f.aircraft_code = ac.aircraft_code
  LEFT JOIN bs ON f.flight_id = bs.flight_id),
feat AS (
  SELECT flight_id, calendar_date, coalesce(dow, 0) AS dow, coalesce(month, 0) AS month,
         coalesce(hour, 0) AS hour, coalesce(route_id, 0) AS route_id,
         coalesce(great_circle_km, 0) AS great_circle_km, coalesce(aircraft_capacity, 0) AS aircraft_capacity,
         coalesce(tickets_sold_so_far, 0) AS tickets_sold_so_far,
         coalesce(avg_lead_time_days, 0) AS avg_lead_time_days,
         coalesce(avg(is_dep_delay_15) OVER (PARTITION BY route_id, hour ORDER BY calendar_date, flight_id
                  ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING), 0) AS avg_delay_by_route_hour,
         is_dep_delay_15
  FROM base)
"""

DELAY_FEATURES_SQL = "WITH " + _KEYED + " SELECT * FROM feat"

DELAY_TRAILING_RATES_SQL = "WITH " + _KEYED + """
SELECT flight_id, route_id, hour,
       coalesce(avg(is_dep_delay_15) OVER (PARTITION BY route_id, hour ORDER BY calendar_date, flight_id
                ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING), 0) AS delay_rate_7d,
       avg_delay_by_route_hour AS delay_rate_30d
FROM feat
"""

ROUTE_HOUR_DELAY_RATES_SQL = "WITH " + _KEYED + """
SELECT route_id, hour, count(*) AS flights, avg(is_dep_delay_15) AS late_share FROM feat GROUP BY route_id, hour
"""

_HOLDOUT = (
    "WITH "
    + _KEYED
    + """,
q AS (SELECT quantile_cont(date_diff('day', DATE '1970-01-01', calendar_date), 0.8) AS split_day FROM feat),
ho AS (SELECT feat.*, date_diff('day', DATE '1970-01-01', calendar_date) <= q.split_day AS is_train,
              CAST(DATE '1970-01-01' + CAST(floor(q.split_day) AS INTEGER) AS DATE) AS split_date
       FROM feat, q)
"""
)

DELAY_TIME_HOLDOUT_SQL = _HOLDOUT + " SELECT flight_id, calendar_date, is_train, split_date FROM ho"

DELAY_EXPANDING_FOLDS_SQL = (
    "WITH "
    + _KEYED
    + """,
pos AS (SELECT flight_id, row_number() OVER (ORDER BY calendar_date, flight_id) - 1 AS position,
               count(*) OVER () AS n FROM feat)
SELECT flight_id, position,
       CASE WHEN n // 6 > 0 AND position >= n - 5 * (n // 6)
            THEN CAST((position - (n - 5 * (n // 6))) // (n // 6) AS INTEGER) END AS test_fold
FROM pos
"""
)

DELAY_CLASS_WEIGHTS_SQL = _HOLDOUT + """,
tr AS (SELECT * FROM ho WHERE is_train),
c AS (SELECT is_dep_delay_15, count(*) AS row_count FROM tr GROUP BY is_dep_delay_15)
SELECT is_dep_delay_15, row_count,
       (SELECT count(*) FROM tr) / ((SELECT count(*) FROM c) * row_count) AS weight
FROM c
"""

DELAY_BASELINE_THRESHOLD_SWEEP_SQL = _HOLDOUT + """,
te AS (SELECT * FROM ho WHERE NOT is_train),
t AS (SELECT unnest([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS threshold),
c AS (SELECT t.threshold,
             count(*) FILTER (WHERE avg_delay_by_route_hour > t.threshold AND is_dep_delay_15 = 1) AS tp,
             count(*) FILTER (WHERE avg_delay_by_route_hour > t.threshold AND is_dep_delay_15 <> 1) AS fp,
             count(*) FILTER (WHERE NOT avg_delay_by_route_hour > t.threshold AND is_dep_delay_15 = 1) AS fn
      FROM t LEFT JOIN te ON true GROUP BY t.threshold),
m AS (SELECT threshold, tp, fp, fn,
             CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
             CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
             CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
      FROM c)
SELECT CAST(threshold AS DOUBLE) AS threshold, tp, fp, fn, precision, recall, f1,
       row_number() OVER (ORDER BY f1 DESC, threshold) = 1 AS is_best
FROM m
"""

DELAY_BASELINE_RANKING_METRICS_SQL = _HOLDOUT + """,
te AS (SELECT avg_delay_by_route_hour AS s, is_dep_delay_15 AS y FROM ho WHERE NOT is_train),
tot AS (SELECT count(*) AS n, sum(y) AS p, count(*) - sum(y) AS q FROM te),
ps AS (SELECT s, sum(y) AS pos, count(*) - sum(y) AS neg FROM te GROUP BY s),
cum AS (SELECT s, pos, neg,
               coalesce(sum(neg) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below,
               sum(pos) OVER (ORDER BY s DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
               sum(neg) OVER (ORDER BY s DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp
        FROM ps)
SELECT tot.n AS n_test, CAST(tot.p AS BIGINT) AS n_positive,
       CASE WHEN tot.p > 0 AND tot.q > 0
            THEN (SELECT sum(pos * (neg_below + 0.5 * neg)) FROM cum) / (tot.p * tot.q) END AS roc_auc,
       CASE WHEN tot.p > 0 AND tot.q > 0
            THEN (SELECT sum(CASE WHEN pos > 0 THEN pos * tp / (tp + fp) END) FROM cum) / tot.p END
         AS average_precision
FROM tot
"""

DELAY_BASELINE_CLASS_REPORT_SQL = _HOLDOUT + """,
te AS (SELECT is_dep_delay_15 AS y, CASE WHEN avg_delay_by_route_hour > 0.5 THEN 1 ELSE 0 END AS p
       FROM ho WHERE NOT is_train),
c AS (SELECT count(*) FILTER (WHERE y = 1 AND p = 1) AS tp, count(*) FILTER (WHERE y <> 1 AND p = 1) AS fp,
             count(*) FILTER (WHERE y = 1 AND p <> 1) AS fn, count(*) FILTER (WHERE y <> 1 AND p <> 1) AS tn
      FROM te),
k AS (SELECT *, tp + fp + fn + tn AS total,
             CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p1,
             CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS r1,
             CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1_1,
             CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS p0,
             CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS r0,
             CASE WHEN 2 * tn + fn + fp = 0 THEN 0.0 ELSE 2 * tn / (2 * tn + fn + fp) END AS f1_0
      FROM c)
SELECT '0' AS row_label, p0 AS precision, r0 AS recall, f1_0 AS f1, tn + fp AS support,
       tn AS predicted_0, fp AS predicted_1 FROM k
UNION ALL SELECT '1', p1, r1, f1_1, tp + fn, fn, tp FROM k
UNION ALL SELECT 'accuracy', NULL, NULL, CASE WHEN total = 0 THEN 0.0 ELSE (tp + tn) / total END, total, NULL, NULL FROM k
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, total, NULL, NULL FROM k
UNION ALL SELECT 'weighted avg',
       CASE WHEN total = 0 THEN 0.0 ELSE (p0 * (tn + fp) + p1 * (tp + fn)) / total END,
       CASE WHEN total = 0 THEN 0.0 ELSE (r0 * (tn + fp) + r1 * (tp + fn)) / total END,
       CASE WHEN total = 0 THEN 0.0 ELSE (f1_0 * (tn + fp) + f1_1 * (tp + fn)) / total END,
       total, NULL, NULL FROM k
"""
