"""What consecutive deliveries of the flight sources hold: changes between two of them, and a history of all flights."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.upsert import KeyViolation, ensure_keyed_table, ensure_table, key_violations, upsert
from tarmac.session import job_dir
from tarmac.sources.tables import Sources


def table_changes(name: str, key: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """Keys that were added, removed or changed from ``before`` to ``after``, with the names of differing columns.

    NULL equals NULL; whole-row repeats change nothing.
    """
    others = [c for c in before.columns if c != key]
    packed = lambda df, side: df.distinct().select(key, F.struct(*others).alias(side))
    both = packed(before, "old").join(packed(after, "new"), key, "full")
    differs = [F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in others]
    added, removed = F.col("old").isNull(), F.col("new").isNull()
    names = F.when(added | removed, F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differs)))
    found = both.select(
        F.lit(name).alias("table_name"),
        F.col(key).cast("string").alias("row_key"),
        F.when(added, "added").when(removed, "removed").otherwise("changed").alias("change"),
        names.alias("changed_columns"),
    )
    return found.filter((F.col("change") != "changed") | (F.size("changed_columns") > 0))


def sync_flights(spark: SparkSession, extract: DataFrame, root: str, prefix: str) -> DataFrame:
    """Stage one delivery and merge it into the history, which keeps flights that a later delivery no longer has.

    A NULL or repeated ``flight_id`` stops the sync before the history changes.
    """
    staging, history = f"{prefix}_staging", f"{prefix}_history"
    ensure_table(spark, staging, extract.schema, f"{root}/staging")
    ensure_keyed_table(spark, history, extract.schema, f"{root}/history/empty")
    extract.write.insertInto(staging, overwrite=True)
    staged = spark.table(staging)
    if wrong := key_violations(staged, ["flight_id"]).limit(5).collect():
        raise KeyViolation(f"missing or repeated flight ids: {[r.flight_id for r in wrong]}")
    upsert(spark, history, staged, ["flight_id"], f"{root}/history")
    return spark.table(history)


def source_changes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Changes of the flight, airport and aircraft sources from one daily load to the next."""
    s, keys = Sources(spark, source_dir), {"flights": "flight_id", "airports": "airport_code", "aircrafts": "aircraft_code"}
    return reduce(DataFrame.unionByName, (table_changes(t, key, s.table(t), s.table(f"{t}_next_day")) for t, key in keys.items()))


def flight_history_sync_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """All flights of two consecutive deliveries, each as last delivered."""
    s, root = Sources(spark, source_dir), job_dir(spark, "flight_history", fresh=True)
    prefix = f"flights_{root.rsplit('-', 1)[-1]}"
    sync_flights(spark, s.flights, root, prefix)
    return sync_flights(spark, s.flights_next_day, root, prefix)


FLIGHT_HISTORY_SYNC_SQL = """
SELECT * FROM flights_next_day
UNION ALL SELECT * FROM flights WHERE flight_id NOT IN (SELECT flight_id FROM flights_next_day)
"""
