"""Flight, fare and booking reports: disruption filter, column profile, global
schedule numbering, fare percentiles and group bookings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.dates import as_date_literal
from tarmac.functions.flights import micros_between, minutes_late
from tarmac.operators.groups import in_large_groups
from tarmac.operators.numbering import number_rows
from tarmac.operators.profile import column_profile
from tarmac.plans.warehouse import dedup_segments
from tarmac.sources.tables import Sources

WINDOW_START = "2017-01-01"
WINDOW_END = "2017-06-30"


def flight_status_filter(
    flights: DataFrame,
    start: str | dt.date = WINDOW_START,
    end: str | dt.date = WINDOW_END,
    statuses: tuple[str, ...] = ("Delayed", "Cancelled"),
    late_minutes: int = 60,
) -> DataFrame:
    """Disrupted flights departing in [start, end] between different airports:
    a disrupted status or a departure more than ``late_minutes`` late."""
    # The date window as a half-open timestamp range, so the Parquet scan can
    # skip row groups by their departure statistics.
    lo = as_date_literal(start).cast("timestamp_ntz")
    hi = F.date_add(as_date_literal(end), 1).cast("timestamp_ntz")
    late = micros_between(F.col("scheduled_departure"), F.col("actual_departure")) > F.lit(
        late_minutes * 60_000_000
    )
    picked = flights.filter(
        (F.col("scheduled_departure") >= lo)
        & (F.col("scheduled_departure") < hi)
        & (F.col("departure_airport") != F.col("arrival_airport"))
        & (F.col("status").isin(*statuses) | late)
    )
    return _classify(picked)


def _classify(picked: DataFrame) -> DataFrame:
    gap = micros_between(F.col("scheduled_departure"), F.col("actual_departure"))
    return picked.select(
        "flight_id",
        "status",
        "scheduled_departure",
        minutes_late("actual_departure", "scheduled_departure").alias("delay_minutes"),
        F.when(F.col("actual_departure").isNull(), "not departed")
        .when(gap <= F.lit(15 * 60_000_000), "on time")
        .when(gap <= F.lit(60 * 60_000_000), "late")
        .otherwise("very late")
        .alias("delay_class"),
    )


def flight_sequence_numbers(flights: DataFrame) -> DataFrame:
    """Global 1-based position in (scheduled_departure, flight_id) order, and 'F<seq>'."""
    numbered = number_rows(
        flights.select("flight_id", "scheduled_departure"),
        ["scheduled_departure", "flight_id"],
        name="seq",
        start=1,
    )
    return numbered.select(
        "flight_id", "seq", F.concat(F.lit("F"), F.col("seq").cast("string")).alias("label")
    )


def fare_classes(ticket_flights: DataFrame) -> DataFrame:
    """Distinct segments with a normalised fare class (trimmed, lower case) and an amount."""
    segs = dedup_segments(ticket_flights)
    return segs.filter(F.col("fare_conditions").isNotNull() & F.col("amount").isNotNull()).select(
        F.lower(F.trim("fare_conditions")).alias("fare_class"),
        F.col("amount").cast("double").alias("amount"),
    )


def fare_percentiles(ticket_flights: DataFrame) -> DataFrame:
    """Exact interpolated median and 90th percentile per fare class.

    The exact percentile keeps a value-to-count map per class, merged across
    tasks: memory follows distinct fares, not segments.
    """
    return (
        fare_classes(ticket_flights)
        .groupBy("fare_class")
        .agg(
            F.count(F.lit(1)).alias("segments"),
            F.min("amount").alias("min_amount"),
            F.percentile("amount", 0.5).alias("p50"),
            F.percentile("amount", 0.9).alias("p90"),
            F.max("amount").alias("max_amount"),
        )
    )


def fare_percentiles_approx(ticket_flights: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate percentiles per fare class from mergeable quantile sketches;
    rank error at most ``1 / accuracy`` of the class size."""
    q = F.percentile_approx("amount", [0.5, 0.9], accuracy)
    return (
        fare_classes(ticket_flights)
        .groupBy("fare_class")
        .agg(F.count(F.lit(1)).alias("segments"), q.alias("_q"))
        .select("fare_class", "segments", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def flight_load_factor(
    flights: DataFrame, ticket_flights: DataFrame, boarding_passes: DataFrame, seats: DataFrame
) -> DataFrame:
    """Per flight: seats of its aircraft, tickets sold, passengers boarded and
    the sold and boarded shares of seats (NULL when the aircraft has no seat map)."""
    from tarmac.plans.warehouse import pass_totals, segment_totals

    capacity = seats.select("aircraft_code", "seat_no").distinct().groupBy("aircraft_code").agg(
        F.count(F.lit(1)).alias("seats")
    )
    base = (
        flights.select("flight_id", "aircraft_code")
        .join(capacity, "aircraft_code", "left")
        .join(segment_totals(ticket_flights).select("flight_id", "tickets_sold"), "flight_id", "left")
        .join(pass_totals(boarding_passes).select("flight_id", "passenger_count"), "flight_id", "left")
    )
    sold = F.coalesce("tickets_sold", F.lit(0)).cast("bigint")
    boarded = F.coalesce("passenger_count", F.lit(0)).cast("bigint")
    return base.select(
        "flight_id",
        "aircraft_code",
        F.col("seats").cast("bigint"),
        sold.alias("tickets_sold"),
        boarded.alias("boarded"),
        F.when(F.col("seats") > 0, sold / F.col("seats")).alias("sold_share"),
        F.when(F.col("seats") > 0, boarded / F.col("seats")).alias("boarded_share"),
    )


def airline_monthly_punctuality(flights: DataFrame, minutes: int = 15) -> DataFrame:
    """Per airline code and month of departure: departed flights, the share
    more than ``minutes`` late, and the mean delay in minutes."""
    from tarmac.functions.flights import airline_code

    departed = flights.filter(F.col("actual_departure").isNotNull() & F.col("flight_no").isNotNull())
    gap = micros_between(F.col("scheduled_departure"), F.col("actual_departure"))
    return departed.groupBy(
        airline_code("flight_no").alias("airline_code"),
        F.date_trunc("month", F.col("scheduled_departure")).cast("date").alias("month"),
    ).agg(
        F.count(F.lit(1)).alias("departed"),
        F.avg(F.when(gap > F.lit(minutes * 60_000_000), 1.0).otherwise(0.0)).alias("late_share"),
        F.avg(gap / F.lit(60_000_000.0)).alias("mean_delay_minutes"),
    )


# --- jobs ----------------------------------------------------------------------


def group_booking_tickets(tickets: DataFrame, more_than: int = 3) -> DataFrame:
    """All tickets of bookings with more than ``more_than`` tickets, with the size of the party."""
    found = in_large_groups(tickets, ["book_ref"], more_than, "party_size")
    return found.select("ticket_no", "book_ref", "passenger_name", "book_date", "party_size")


DAYS_BEFORE = [60, 30, 14, 7, 3, 1, 0]


def flight_booking_curve(flights: DataFrame, ticket_flights: DataFrame, tickets: DataFrame) -> DataFrame:
    """Per flight, the tickets sold by each of ``DAYS_BEFORE`` departure, and their share of all sold by then.

    Segments are counted per flight and booking day before they meet the flights,
    so a flight with very many tickets is no larger than any other.
    """
    booked = dedup_segments(ticket_flights).select("flight_id", "ticket_no").join(
        tickets.select("ticket_no", F.to_date("book_date").alias("book_day")), "ticket_no"
    )
    daily = booked.groupBy("flight_id", "book_day").agg(F.count(F.lit(1)).alias("sold"))
    lead = F.datediff(F.to_date("scheduled_departure"), F.col("book_day"))
    leads = flights.select("flight_id", "scheduled_departure").join(daily, "flight_id", "left").withColumn("lead", lead)
    sold = [F.coalesce(F.sum(F.when(F.col("lead") >= d, F.col("sold"))), F.lit(0)).alias(f"by_{d}") for d in DAYS_BEFORE]
    rows = [F.struct(F.lit(d).alias("days_before"), F.col(f"by_{d}").alias("tickets_sold")) for d in DAYS_BEFORE]
    curve = leads.groupBy("flight_id").agg(*sold).select("flight_id", F.col("by_0").alias("all_sold"), F.inline(F.array(*rows)))
    share = F.when(F.col("all_sold") > 0, F.col("tickets_sold") / F.col("all_sold"))
    return curve.select("flight_id", "days_before", "tickets_sold", share.alias("sold_share"))


def flight_booking_curve_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return flight_booking_curve(s.flights, s.ticket_flights, s.tickets)


def group_booking_tickets_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return group_booking_tickets(Sources(spark, source_dir).tickets)


def flight_status_filter_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return flight_status_filter(Sources(spark, source_dir).flights)


def table_column_profile_job(spark, source_dir):
    return column_profile(Sources(spark, source_dir).flights)


def flight_sequence_numbers_job(spark, source_dir):
    return flight_sequence_numbers(Sources(spark, source_dir).flights)


def fare_percentiles_job(spark, source_dir):
    return fare_percentiles(Sources(spark, source_dir).ticket_flights)


def fare_percentiles_approx_job(spark, source_dir):
    return fare_percentiles_approx(Sources(spark, source_dir).ticket_flights)


def flight_load_factor_job(spark, source_dir):
    s = Sources(spark, source_dir)
    return flight_load_factor(s.flights, s.ticket_flights, s.boarding_passes, s.seats)


def airline_monthly_punctuality_job(spark, source_dir):
    return airline_monthly_punctuality(Sources(spark, source_dir).flights)


# --- SQL twins (DuckDB) ----------------------------------------------------------

FLIGHT_LOAD_FACTOR_SQL = """
WITH cap AS (SELECT aircraft_code, count(*) AS seats FROM (SELECT DISTINCT aircraft_code, seat_no FROM seats)
             GROUP BY aircraft_code),
s AS (SELECT flight_id, count(DISTINCT ticket_no) AS sold FROM ticket_flights GROUP BY flight_id),
p AS (SELECT flight_id, count(DISTINCT ticket_no) AS boarded FROM boarding_passes GROUP BY flight_id)
SELECT f.flight_id, f.aircraft_code, cap.seats, coalesce(s.sold, 0) AS tickets_sold,
       coalesce(p.boarded, 0) AS boarded,
       CASE WHEN cap.seats > 0 THEN coalesce(s.sold, 0) / cap.seats END AS sold_share,
       CASE WHEN cap.seats > 0 THEN coalesce(p.boarded, 0) / cap.seats END AS boarded_share
FROM flights f LEFT JOIN cap ON f.aircraft_code = cap.aircraft_code
LEFT JOIN s ON f.flight_id = s.flight_id LEFT JOIN p ON f.flight_id = p.flight_id
"""

AIRLINE_MONTHLY_PUNCTUALITY_SQL = """
WITH d AS (SELECT substr(trim(flight_no), 1, 2) AS airline_code,
                  CAST(date_trunc('month', scheduled_departure) AS DATE) AS month,
                  date_diff('microsecond', scheduled_departure, actual_departure) AS gap
           FROM flights WHERE actual_departure IS NOT NULL AND flight_no IS NOT NULL)
SELECT airline_code, month, count(*) AS departed,
       avg(CASE WHEN gap > 900000000 THEN 1.0 ELSE 0.0 END) AS late_share,
       avg(gap / 60000000.0) AS mean_delay_minutes
FROM d GROUP BY airline_code, month
"""

FLIGHT_STATUS_FILTER_SQL = """
WITH f AS (SELECT *, date_diff('microsecond', scheduled_departure, actual_departure) AS gap FROM flights)
SELECT flight_id, status, scheduled_departure,
       CAST(floor(gap / 60000000.0) AS BIGINT) AS delay_minutes,
       CASE WHEN actual_departure IS NULL THEN 'not departed'
            WHEN gap <= 900000000 THEN 'on time'
            WHEN gap <= 3600000000 THEN 'late'
            ELSE 'very late' END AS delay_class
FROM f
WHERE CAST(scheduled_departure AS DATE) BETWEEN DATE '2017-01-01' AND DATE '2017-06-30'
  AND departure_airport <> arrival_airport
  AND (status IN ('Delayed', 'Cancelled') OR gap > 3600000000)
"""

FLIGHT_SEQUENCE_NUMBERS_SQL = """
SELECT flight_id, row_number() OVER (ORDER BY scheduled_departure, flight_id) AS seq,
       'F' || CAST(row_number() OVER (ORDER BY scheduled_departure, flight_id) AS VARCHAR) AS label
FROM flights
"""

FARE_PERCENTILES_SQL = """
WITH s AS (SELECT DISTINCT * FROM ticket_flights),
c AS (SELECT lower(trim(fare_conditions)) AS fare_class, CAST(amount AS DOUBLE) AS amount FROM s
      WHERE fare_conditions IS NOT NULL AND amount IS NOT NULL)
SELECT fare_class, count(*) AS segments, min(amount) AS min_amount,
       quantile_cont(amount, 0.5) AS p50, quantile_cont(amount, 0.9) AS p90, max(amount) AS max_amount
FROM c GROUP BY fare_class
"""

GROUP_BOOKING_TICKETS_SQL = """
SELECT ticket_no, book_ref, passenger_name, book_date, party_size
FROM (SELECT *, count(*) OVER (PARTITION BY book_ref) AS party_size FROM tickets) WHERE party_size > 3
"""

FLIGHT_BOOKING_CURVE_SQL = """
WITH b AS (SELECT s.flight_id, CAST(t.book_date AS DATE) AS book_day
           FROM (SELECT DISTINCT * FROM ticket_flights) s JOIN tickets t USING (ticket_no)),
d AS (SELECT unnest([60, 30, 14, 7, 3, 1, 0]) AS days_before),
c AS (SELECT f.flight_id, d.days_before,
             count(b.book_day) FILTER (CAST(f.scheduled_departure AS DATE) - b.book_day >= d.days_before) AS tickets_sold,
             count(b.book_day) FILTER (CAST(f.scheduled_departure AS DATE) - b.book_day >= 0) AS all_sold
      FROM flights f CROSS JOIN d LEFT JOIN b ON f.flight_id = b.flight_id GROUP BY f.flight_id, d.days_before)
SELECT flight_id, days_before, tickets_sold, CASE WHEN all_sold > 0 THEN tickets_sold / all_sold END AS sold_share FROM c
"""
