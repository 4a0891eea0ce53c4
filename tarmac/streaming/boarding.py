"""Boarded passengers per flight from boarding scans read as a stream.

Each micro-batch folds its scans to one row per ``(flight_id, ticket_no)``, so a
flight holding a tenth of all scans is still spread over many tasks, and writes
them to a folder named by the batch id (a replayed batch overwrites its own
folder, so nothing is counted twice). The per-flight result folds all batch folders:
minima, maxima and distinct tickets are unchanged by seeing a ticket row more
than once, so no state is kept between batches and nothing is dropped for
lateness. A batch costs what it reads, not the size of everything seen so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.session import job_dir
from tarmac.sources.tables import table_path
from tarmac.streaming.common import BATCH_FILES, parquet_stream, run_until_caught_up

SCAN_SCHEMA = T.StructType(
    [
        T.StructField("ticket_no", T.StringType()),
        T.StructField("flight_id", T.LongType()),
        T.StructField("boarding_no", T.IntegerType()),
        T.StructField("seat_no", T.StringType()),
        T.StructField("boarded_at", T.TimestampNTZType()),
    ]
)
TICKET_SCHEMA = T.StructType(
    [
        T.StructField("flight_id", T.LongType()),
        T.StructField("ticket_no", T.StringType()),
        T.StructField("first_boarded_at", T.TimestampNTZType()),
        T.StructField("last_boarded_at", T.TimestampNTZType()),
    ]
)


def _write_batch(root: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        per_ticket = batch.groupBy("flight_id", "ticket_no").agg(
            F.min("boarded_at").alias("first_boarded_at"), F.max("boarded_at").alias("last_boarded_at")
        )
        per_ticket.write.mode("overwrite").parquet(f"{root}/tickets/batch={batch_id:08d}")

    return handle


def ticket_rows(spark: SparkSession, root: str) -> DataFrame:
    """All batch outputs folded to one row per (flight_id, ticket_no)."""
    rows = spark.read.schema(TICKET_SCHEMA).parquet(f"{root}/tickets")
    return rows.groupBy("flight_id", "ticket_no").agg(
        F.min("first_boarded_at").alias("first_boarded_at"), F.max("last_boarded_at").alias("last_boarded_at")
    )


def boarded_passengers(tickets: DataFrame) -> DataFrame:
    return tickets.groupBy("flight_id").agg(
        F.count("ticket_no").cast("bigint").alias("passengers"),
        F.min("first_boarded_at").alias("first_boarded_at"),
        F.max("last_boarded_at").alias("last_boarded_at"),
    )


def run_boarding_stream(spark: SparkSession, source: str, root: str, table: str | None = None) -> DataFrame:
    """Consume every scan available at ``source`` (resuming from the
    checkpoint under ``root``) and return boarded passengers per flight."""
    scans = parquet_stream(spark, source, SCAN_SCHEMA, BATCH_FILES)
    run_until_caught_up(scans, f"{root}/checkpoint", _write_batch(root))
    spark.createDataFrame([], TICKET_SCHEMA).write.mode("overwrite").parquet(f"{root}/tickets/batch=empty")
    result = boarded_passengers(ticket_rows(spark, root))
    if table:
        result.createOrReplaceTempView(table)
    return result


def boarding_pass_stream_job(spark: SparkSession, source_dir: str) -> DataFrame:
    root = job_dir(spark, "boarding_pass_stream", fresh=True)
    table = "boarding_tickets_" + root.rsplit("-", 1)[-1]
    return run_boarding_stream(spark, table_path(source_dir, "boarding_passes"), root, table)


BOARDING_PASS_STREAM_SQL = """
SELECT flight_id, count(DISTINCT ticket_no) AS passengers, min(boarded_at) AS first_boarded_at,
       max(boarded_at) AS last_boarded_at
FROM boarding_passes GROUP BY flight_id
"""
