"""Flight warehouse: operational store, six dimensions and the flight fact.

Scale notes. ``ticket_flights`` is the largest table and one flight can hold
a tenth of its rows, so nothing here shuffles raw segment rows on
``flight_id`` alone: whole-row repeats are removed by a shuffle on
``(flight_id, ticket_no)``, which spreads a hot flight over every task, and
per-flight totals are then combined map-side before the ``flight_id``
exchange, which carries at most one partial row per flight and task. The
three per-flight tables (flights, segment totals, pass totals) join 1:1 on
``flight_id``, so those joins have no skew either.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.flights import airline_code, haversine_km
from tarmac.operators.numbering import number_rows
from tarmac.session import job_dir
from tarmac.sources.tables import Sources

ODS_TABLES = [
    "flights",
    "tickets",
    "ticket_flights",
    "boarding_passes",
    "airports",
    "aircrafts",
    "seats",
]


# --- per-flight child totals -------------------------------------------------


def dedup_segments(ticket_flights: DataFrame) -> DataFrame:
    """Whole-row repeats removed (two NULL amounts count as equal)."""
    return ticket_flights.distinct()


def segment_totals(ticket_flights: DataFrame) -> DataFrame:
    """Per flight: distinct tickets, revenue over distinct rows, and the gross
    sum over every row (repeats included).

    A ticket never holds two different rows for one flight, so grouping on
    ``(flight_id, ticket_no)`` is the whole-row dedup.
    """
    per_ticket = ticket_flights.groupBy("flight_id", "ticket_no").agg(
        F.max("amount").alias("amount"),
        F.sum("amount").alias("gross_amount"),
    )
    return per_ticket.groupBy("flight_id").agg(
        F.count("ticket_no").alias("tickets_sold"),
        F.sum("amount").alias("revenue"),
        F.sum("gross_amount").alias("gross_amount"),
        F.count(F.lit(1)).alias("segment_rows"),
    )


def pass_totals(boarding_passes: DataFrame) -> DataFrame:
    """Per flight: distinct boarded tickets and the number of pass rows."""
    per_ticket = boarding_passes.groupBy("flight_id", "ticket_no").agg(
        F.count(F.lit(1)).alias("scans")
    )
    return per_ticket.groupBy("flight_id").agg(
        F.count("ticket_no").alias("passenger_count"),
        F.sum("scans").alias("pass_rows"),
    )


def _fact_base(flights: DataFrame, segs: DataFrame, passes: DataFrame) -> DataFrame:
    return (
        flights.select(
            "flight_id",
            F.to_date("scheduled_departure").alias("date_id"),
            "departure_airport",
            airline_code("flight_no").alias("airline_code"),
            "arrival_airport",
        )
        .join(segs, "flight_id", "left")
        .join(passes, "flight_id", "left")
    )


def fact_flights(
    flights: DataFrame, ticket_flights: DataFrame, boarding_passes: DataFrame
) -> DataFrame:
    """One row per flight with boarded passengers, tickets sold and true revenue."""
    base = _fact_base(flights, segment_totals(ticket_flights), pass_totals(boarding_passes))
    return base.select(
        "flight_id",
        "date_id",
        "departure_airport",
        "airline_code",
        "arrival_airport",
        F.coalesce("passenger_count", F.lit(0)).cast("bigint").alias("passenger_count"),
        F.coalesce("tickets_sold", F.lit(0)).cast("bigint").alias("tickets_sold"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(18,2)").alias("revenue"),
    )


def fact_flights_fanout(
    flights: DataFrame, ticket_flights: DataFrame, boarding_passes: DataFrame
) -> DataFrame:
    """The flight fact with the literal revenue of joining segments and passes
    on ``flight_id`` alone: gross segment sum times pass rows (1 when none).

    The product is computed from the two totals, never by building the join.
    """
    base = _fact_base(flights, segment_totals(ticket_flights), pass_totals(boarding_passes))
    multiplier = F.greatest(F.coalesce("pass_rows", F.lit(0)), F.lit(1)).cast("decimal(20,0)")
    revenue = F.coalesce(F.col("gross_amount"), F.lit(0)).cast("decimal(22,2)") * multiplier
    return base.select(
        "flight_id",
        "date_id",
        "departure_airport",
        "airline_code",
        "arrival_airport",
        F.coalesce("passenger_count", F.lit(0)).cast("bigint").alias("passenger_count"),
        F.coalesce("tickets_sold", F.lit(0)).cast("bigint").alias("tickets_sold"),
        revenue.cast("decimal(22,2)").alias("revenue"),
    )


def top_revenue_flights(fact: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` highest-revenue flights, ties by smaller flight_id.

    ``orderBy().limit()`` plans as a per-task top-n merged on one task, so only
    ``n`` rows per task move.
    """
    top = fact.orderBy(F.col("revenue").desc_nulls_last(), F.col("flight_id").asc()).limit(n)
    ranked = top.withColumn(
        "rank",
        F.row_number().over(
            Window.orderBy(F.col("revenue").desc_nulls_last(), F.col("flight_id").asc())
        ).cast("int"),
    )
    return ranked.select(
        "rank",
        "flight_id",
        "date_id",
        "departure_airport",
        "arrival_airport",
        "tickets_sold",
        "revenue",
    )


# --- dimensions --------------------------------------------------------------


def dim_date(flights: DataFrame, ts: str = "scheduled_departure") -> DataFrame:
    """Every calendar day from the first to the last departure date."""
    bounds = flights.agg(F.min(F.to_date(ts)).alias("lo"), F.max(F.to_date(ts)).alias("hi"))
    days = bounds.select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("calendar_date")
    )
    return days.select(
        "calendar_date",
        (F.weekday("calendar_date") + 1).cast("int").alias("day_of_week"),
        F.month("calendar_date").cast("int").alias("month"),
        F.quarter("calendar_date").cast("int").alias("quarter"),
        F.year("calendar_date").cast("int").alias("year"),
        F.lit(False).alias("is_holiday"),
    )


def dim_time(spark: SparkSession) -> DataFrame:
    """1,440 minutes of the day with their part of day: 5-11 morning,
    12-16 day, 17-21 evening, otherwise night."""
    minutes = spark.range(0, 24 * 60, numPartitions=1)
    hh = (F.col("id") / 60).cast("int")
    return minutes.select(
        hh.alias("hh"),
        (F.col("id") % 60).cast("int").alias("mi"),
    ).withColumn(
        "part_of_day",
        F.when(F.col("hh").between(5, 11), "morning")
        .when(F.col("hh").between(12, 16), "day")
        .when(F.col("hh").between(17, 21), "evening")
        .otherwise("night"),
    )


def dim_airport(airports: DataFrame) -> DataFrame:
    return airports.select(
        "airport_code", "airport_name", "city", "timezone", "longitude", "latitude"
    ).distinct()


def dim_aircraft(aircrafts: DataFrame) -> DataFrame:
    return aircrafts.select("aircraft_code", "model", "range").distinct()


def dim_airline(flights: DataFrame) -> DataFrame:
    return (
        flights.filter(F.col("flight_no").isNotNull())
        .select(airline_code("flight_no").alias("airline_code"))
        .distinct()
    )


def dim_route(flights: DataFrame) -> DataFrame:
    return (
        flights.filter(F.col("departure_airport") != F.col("arrival_airport"))
        .select(
            F.col("departure_airport").alias("origin_airport"),
            F.col("arrival_airport").alias("destination_airport"),
        )
        .distinct()
    )


def keyed_routes(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Routes numbered in (origin, destination) order with airport ids (codes
    numbered in ascending order) and haversine distance."""
    codes = airports.groupBy("airport_code").agg(
        F.first("latitude", ignorenulls=True).alias("latitude"),
        F.first("longitude", ignorenulls=True).alias("longitude"),
    )
    airport_ids = number_rows(codes, ["airport_code"], name="airport_id", start=1)
    routes = number_rows(
        dim_route(flights), ["origin_airport", "destination_airport"], name="route_id", start=1
    )
    o = airport_ids.select(
        F.col("airport_code").alias("origin_airport"),
        F.col("airport_id").alias("origin_airport_id"),
        F.col("latitude").alias("o_lat"),
        F.col("longitude").alias("o_lon"),
    )
    d = airport_ids.select(
        F.col("airport_code").alias("destination_airport"),
        F.col("airport_id").alias("destination_airport_id"),
        F.col("latitude").alias("d_lat"),
        F.col("longitude").alias("d_lon"),
    )
    joined = routes.join(o, "origin_airport", "left").join(d, "destination_airport", "left")
    return joined.select(
        "route_id",
        "origin_airport",
        "destination_airport",
        "origin_airport_id",
        "destination_airport_id",
        haversine_km(F.col("o_lat"), F.col("o_lon"), F.col("d_lat"), F.col("d_lon")).alias(
            "distance_km"
        ),
    )


def booking_stats(flights: DataFrame, ticket_flights: DataFrame, tickets: DataFrame) -> DataFrame:
    """Per flight: joined segment count and mean booking lead in whole days.

    Segments join tickets on ``ticket_no`` (no skew on that key), are summed
    per flight with map-side partial aggregation, and only then meet
    ``flights``. The mean lead is ``(count * departure_day - sum(book_day)) /
    count``, the exact integer sum of day differences divided once.
    """
    segs = ticket_flights.select("flight_id", "ticket_no").distinct()
    booked = segs.join(
        tickets.select("ticket_no", F.unix_date(F.to_date("book_date")).alias("book_day")),
        "ticket_no",
    )
    per_flight = booked.groupBy("flight_id").agg(
        F.count(F.lit(1)).alias("tickets_sold"),
        F.count("book_day").alias("n_booked"),
        F.sum("book_day").alias("sum_book_day"),
    )
    dep = flights.select("flight_id", F.unix_date(F.to_date("scheduled_departure")).alias("dep_day"))
    joined = per_flight.join(dep, "flight_id")
    lead = F.when(
        F.col("n_booked") > 0,
        (F.col("n_booked") * F.col("dep_day") - F.col("sum_book_day")).cast("double")
        / F.col("n_booked"),
    )
    return joined.select(
        "flight_id",
        F.col("tickets_sold").cast("bigint").alias("tickets_sold"),
        lead.alias("avg_lead_time_days"),
    )


# --- the daily job -----------------------------------------------------------


def _ensure_table(spark: SparkSession, name: str, df: DataFrame, path: str) -> None:
    """Create an empty external Parquet table shaped like ``df`` if absent."""
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path=path, source="parquet", schema=df.schema)


def build_warehouse(
    spark: SparkSession, source_dir: str, root: str, rebuild_dimensions: bool = True, delivered_as: dict[str, str] | None = None
) -> DataFrame:
    """Land the seven source tables in ``ods``, rebuild the dimensions and the
    fact in ``datamart``, and return the row count of every written table.

    Each table is overwritten in place (``insertInto(overwrite=True)``), so a
    rerun replaces rather than appends. With ``rebuild_dimensions=False`` a
    dimension that already holds rows is left alone (create-once); the fact is
    always rebuilt. Writes are one action per table and are not atomic across
    tables. ``delivered_as`` names the source of tables that come under another name.
    """
    src = Sources(spark, source_dir)
    for ns in ("ods", "datamart"):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {ns} LOCATION '{root}/{ns}'")
    for name in ODS_TABLES:
        df = src.table((delivered_as or {}).get(name, name))
        target = f"ods.{name}"
        _ensure_table(spark, target, df, f"{root}/ods/{name}")
        df.write.insertInto(target, overwrite=True)

    ods = {name: spark.table(f"ods.{name}") for name in ODS_TABLES}
    marts = {
        "dim_date": dim_date(ods["flights"]),
        "dim_time": dim_time(spark),
        "dim_airport": dim_airport(ods["airports"]),
        "dim_aircraft": dim_aircraft(ods["aircrafts"]),
        "dim_airline": dim_airline(ods["flights"]),
        "dim_route": dim_route(ods["flights"]),
        "fact_flights": fact_flights(
            ods["flights"], ods["ticket_flights"], ods["boarding_passes"]
        ),
    }
    for name, df in marts.items():
        target = f"datamart.{name}"
        existed = spark.catalog.tableExists(target)
        _ensure_table(spark, target, df, f"{root}/datamart/{name}")
        keep = (
            not rebuild_dimensions
            and name.startswith("dim_")
            and existed
            and spark.table(target).limit(1).count() > 0
        )
        if not keep:
            df.write.insertInto(target, overwrite=True)

    written = [f"ods.{n}" for n in ODS_TABLES] + [f"datamart.{n}" for n in marts]
    counts = [
        spark.table(t).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias("table_name"), F.col("row_count").cast("bigint")
        )
        for t in written
    ]
    result = counts[0]
    for df in counts[1:]:
        result = result.unionByName(df)
    return result


NEXT_DAY = {name: f"{name}_next_day" for name in ("flights", "airports", "aircrafts")}


def rerun_warehouse(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """Rows of every mart after a first build, and after a second one over the next day's sources."""
    first = [tuple(r) for r in build_warehouse(spark, source_dir, root).collect()]
    before = spark.createDataFrame(first, "table_name string, first_count bigint")
    after = build_warehouse(spark, source_dir, root, delivered_as=NEXT_DAY)
    return before.join(after, "table_name").filter(F.col("table_name").startswith("datamart."))


def orphans(name: str, child: DataFrame, keys: list[str], parent: DataFrame, parent_keys: list[str]) -> DataFrame:
    """One row for a reference: rows of ``child``, those whose non-NULL keys no ``parent`` row has, and how many such keys.

    The child is counted per key before it is joined, so frequent keys cost no more than rare ones.
    """
    known = parent.select(*(F.col(p).alias(k) for p, k in zip(parent_keys, keys))).distinct().withColumn("_known", F.lit(True))
    counted = child.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).join(known, keys, "left")
    orphan = F.col("_known").isNull()
    for key in keys:
        orphan &= F.col(key).isNotNull()
    return counted.agg(
        F.lit(name).alias("reference"),
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("row_count"),
        F.coalesce(F.sum(F.when(orphan, F.col("_rows"))), F.lit(0)).alias("orphan_rows"),
        F.count_if(orphan).alias("orphan_keys"),
    )


def check_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Missing parents for all seven references among the airline sources, given by table name."""
    references = [
        ("flights", ["departure_airport"], "airports", ["airport_code"]),
        ("flights", ["arrival_airport"], "airports", ["airport_code"]),
        ("flights", ["aircraft_code"], "aircrafts", ["aircraft_code"]),
        ("seats", ["aircraft_code"], "aircrafts", ["aircraft_code"]),
        ("ticket_flights", ["ticket_no"], "tickets", ["ticket_no"]),
        ("ticket_flights", ["flight_id"], "flights", ["flight_id"]),
        ("boarding_passes", ["ticket_no", "flight_id"], "ticket_flights", ["ticket_no", "flight_id"]),
    ]
    found = [orphans(f"{c}.{','.join(keys)}", tables[c], keys, tables[p], theirs) for c, keys, p, theirs in references]
    return reduce(DataFrame.unionByName, found)


def city_quarter_revenue(fact: DataFrame, airports: DataFrame) -> DataFrame:
    """Flights, passengers, tickets and revenue per quarter and departure city, with the change from the quarter before.

    Flights of unknown airports count under city NULL. Quarters follow each other
    in the calendar: after a quarter without flights the change is NULL.
    """
    cities = airports.groupBy("airport_code").agg(F.min("city").alias("city"))
    sums = {"passengers": "passenger_count", "tickets_sold": "tickets_sold", "revenue": "revenue"}
    quarters = (
        fact.join(cities, fact.departure_airport == cities.airport_code, "left")
        .groupBy(F.year("date_id").alias("year"), F.quarter("date_id").alias("quarter"), "city")
        .agg(F.count(F.lit(1)).alias("flights"), *(F.sum(c).alias(name) for name, c in sums.items()))
    )
    # A city has one row per quarter here, so its window is short.
    number, by_city = F.col("year") * 4 + F.col("quarter"), Window.partitionBy("city").orderBy("year", "quarter")
    change = F.when(F.lag(number).over(by_city) == number - 1, F.col("revenue") - F.lag("revenue").over(by_city))
    money = "decimal(18,2)"
    return quarters.select(
        "year", "quarter", "city", "flights", "passengers", "tickets_sold",
        F.col("revenue").cast(money).alias("revenue"), change.cast(money).alias("revenue_change"),
    )


# --- jobs over a source folder ----------------------------------------------


def fact_flights_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return fact_flights(s.flights, s.ticket_flights, s.boarding_passes)


def fact_flights_fanout_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return fact_flights_fanout(s.flights, s.ticket_flights, s.boarding_passes)


def top_revenue_flights_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_revenue_flights(fact_flights_job(spark, source_dir))


def ticket_segments_dedup_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return dedup_segments(Sources(spark, source_dir).ticket_flights)


def dim_date_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return dim_date(Sources(spark, source_dir).flights)


def dim_airport_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return dim_airport(Sources(spark, source_dir).airports)


def dim_aircraft_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return dim_aircraft(Sources(spark, source_dir).aircrafts)


def dim_airline_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return dim_airline(Sources(spark, source_dir).flights)


def dim_route_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return dim_route(Sources(spark, source_dir).flights)


def keyed_routes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return keyed_routes(s.flights, s.airports)


def booking_stats_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return booking_stats(s.flights, s.ticket_flights, s.tickets)


def warehouse_build_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_warehouse(spark, source_dir, job_dir(spark, "warehouse"))


def warehouse_dims_rerun_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return rerun_warehouse(spark, source_dir, job_dir(spark, "warehouse"))


def warehouse_reference_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The references within the next day's sources, before they are loaded."""
    s = Sources(spark, source_dir)
    return check_references({name: s.table(NEXT_DAY.get(name, name)) for name in ODS_TABLES})


def city_quarter_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return city_quarter_revenue(fact_flights_job(spark, source_dir), Sources(spark, source_dir).airports)


# --- SQL twins (DuckDB) --------------------------------------------------------

FACT_FLIGHTS_SQL = """
WITH seg AS (SELECT DISTINCT * FROM ticket_flights),
s AS (SELECT flight_id, count(DISTINCT ticket_no) AS tickets_sold, sum(amount) AS revenue
      FROM seg GROUP BY flight_id),
p AS (SELECT flight_id, count(DISTINCT ticket_no) AS passenger_count
      FROM boarding_passes GROUP BY flight_id)
SELECT f.flight_id, CAST(f.scheduled_departure AS DATE) AS date_id, f.departure_airport,
       substr(trim(f.flight_no), 1, 2) AS airline_code, f.arrival_airport,
       coalesce(p.passenger_count, 0) AS passenger_count,
       coalesce(s.tickets_sold, 0) AS tickets_sold,
       CAST(coalesce(s.revenue, 0) AS DECIMAL(18,2)) AS revenue
FROM flights f LEFT JOIN s ON f.flight_id = s.flight_id LEFT JOIN p ON f.flight_id = p.flight_id
"""

FACT_FLIGHTS_FANOUT_SQL = """
WITH seg AS (SELECT DISTINCT * FROM ticket_flights),
s AS (SELECT flight_id, count(DISTINCT ticket_no) AS tickets_sold FROM seg GROUP BY flight_id),
g AS (SELECT flight_id, sum(amount) AS gross FROM ticket_flights GROUP BY flight_id),
p AS (SELECT flight_id, count(DISTINCT ticket_no) AS passenger_count, count(*) AS pass_rows
      FROM boarding_passes GROUP BY flight_id)
SELECT f.flight_id, CAST(f.scheduled_departure AS DATE) AS date_id, f.departure_airport,
       substr(trim(f.flight_no), 1, 2) AS airline_code, f.arrival_airport,
       coalesce(p.passenger_count, 0) AS passenger_count,
       coalesce(s.tickets_sold, 0) AS tickets_sold,
       CAST(coalesce(g.gross, 0) * greatest(coalesce(p.pass_rows, 0), 1) AS DECIMAL(22,2)) AS revenue
FROM flights f LEFT JOIN s ON f.flight_id = s.flight_id LEFT JOIN g ON f.flight_id = g.flight_id
LEFT JOIN p ON f.flight_id = p.flight_id
"""

TOP_REVENUE_FLIGHTS_SQL = (
    "WITH fact AS ("
    + FACT_FLIGHTS_SQL
    + """)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, flight_id) AS INTEGER) AS rank,
       flight_id, date_id, departure_airport, arrival_airport, tickets_sold, revenue
FROM fact ORDER BY revenue DESC, flight_id LIMIT 5
"""
)

TICKET_SEGMENTS_DEDUP_SQL = "SELECT DISTINCT ticket_no, flight_id, fare_conditions, amount FROM ticket_flights"

DIM_DATE_SQL = """
WITH b AS (SELECT min(CAST(scheduled_departure AS DATE)) AS lo,
                  max(CAST(scheduled_departure AS DATE)) AS hi FROM flights),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS calendar_date FROM b)
SELECT calendar_date, CAST(isodow(calendar_date) AS INTEGER) AS day_of_week,
       CAST(month(calendar_date) AS INTEGER) AS month, CAST(quarter(calendar_date) AS INTEGER) AS quarter,
       CAST(year(calendar_date) AS INTEGER) AS year, false AS is_holiday
FROM d
"""

DIM_AIRPORT_SQL = """
SELECT DISTINCT airport_code, airport_name, city, timezone, longitude, latitude FROM airports
"""

DIM_AIRCRAFT_SQL = "SELECT DISTINCT aircraft_code, model, range FROM aircrafts"

DIM_AIRLINE_SQL = """
SELECT DISTINCT substr(trim(flight_no), 1, 2) AS airline_code FROM flights WHERE flight_no IS NOT NULL
"""

DIM_ROUTE_SQL = """
SELECT DISTINCT departure_airport AS origin_airport, arrival_airport AS destination_airport
FROM flights WHERE departure_airport <> arrival_airport
"""

KEYED_ROUTES_SQL = """
WITH a AS (SELECT airport_code, any_value(latitude) FILTER (WHERE latitude IS NOT NULL) AS lat,
                  any_value(longitude) FILTER (WHERE longitude IS NOT NULL) AS lon
           FROM airports GROUP BY airport_code),
ai AS (SELECT *, row_number() OVER (ORDER BY airport_code) AS airport_id FROM a),
r AS (SELECT DISTINCT departure_airport AS origin_airport, arrival_airport AS destination_airport
      FROM flights WHERE departure_airport <> arrival_airport),
rk AS (SELECT *, row_number() OVER (ORDER BY origin_airport, destination_airport) AS route_id FROM r)
SELECT rk.route_id, rk.origin_airport, rk.destination_airport,
       o.airport_id AS origin_airport_id, d.airport_id AS destination_airport_id,
       2 * 6371.0 * asin(sqrt(pow(sin(radians(d.lat - o.lat) / 2), 2)
           + cos(radians(o.lat)) * cos(radians(d.lat)) * pow(sin(radians(d.lon - o.lon) / 2), 2))) AS distance_km
FROM rk LEFT JOIN ai o ON rk.origin_airport = o.airport_code
LEFT JOIN ai d ON rk.destination_airport = d.airport_code
"""

BOOKING_STATS_SQL = """
WITH seg AS (SELECT DISTINCT * FROM ticket_flights)
SELECT f.flight_id, count(*) AS tickets_sold,
       avg(CAST(f.scheduled_departure AS DATE) - CAST(t.book_date AS DATE)) AS avg_lead_time_days
FROM flights f JOIN seg s ON f.flight_id = s.flight_id JOIN tickets t ON s.ticket_no = t.ticket_no
GROUP BY f.flight_id
"""

CITY_QUARTER_REVENUE_SQL = (
    "WITH fact AS ("
    + FACT_FLIGHTS_SQL
    + """),
c AS (SELECT DISTINCT airport_code, city FROM airports),
q AS (SELECT CAST(year(date_id) AS INTEGER) AS year, CAST(quarter(date_id) AS INTEGER) AS quarter, c.city,
             count(*) AS flights, sum(passenger_count) AS passengers, sum(tickets_sold) AS tickets_sold, sum(revenue) AS revenue
      FROM fact LEFT JOIN c ON fact.departure_airport = c.airport_code GROUP BY ALL)
SELECT q.*, q.revenue - b.revenue AS revenue_change
FROM q LEFT JOIN q b ON q.city IS NOT DISTINCT FROM b.city AND q.year * 4 + q.quarter = b.year * 4 + b.quarter + 1
"""
)

_REFERENCE_SQL = """
SELECT '{child}.{keys}' AS reference, (SELECT count(*) FROM {source}) AS row_count,
       count(*) AS orphan_rows, count(DISTINCT ({keys})) AS orphan_keys
FROM {source} c WHERE NOT EXISTS (SELECT 1 FROM {parent} p WHERE {match})
"""

WAREHOUSE_REFERENCE_CHECK_SQL = " UNION ALL ".join(
    _REFERENCE_SQL.format(
        child=child, keys=keys, source=NEXT_DAY.get(child, child), parent=parent,
        match=" AND ".join(f"p.{theirs or k} = c.{k}" for k in keys.split(",")),
    )
    for child, keys, parent, theirs in [
        ("flights", "departure_airport", "airports_next_day", "airport_code"),
        ("flights", "arrival_airport", "airports_next_day", "airport_code"),
        ("flights", "aircraft_code", "aircrafts_next_day", ""),
        ("seats", "aircraft_code", "aircrafts_next_day", ""),
        ("ticket_flights", "ticket_no", "tickets", ""),
        ("ticket_flights", "flight_id", "flights_next_day", ""),
        ("boarding_passes", "ticket_no,flight_id", "ticket_flights", ""),
    ]
)
