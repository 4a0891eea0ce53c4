"""Global positions stay consecutive when Spark samples range limits coarsely."""

from __future__ import annotations

from pyspark.sql import functions as F

from tarmac.operators.numbering import number_rows, running_totals


def test_positions_and_totals_with_coarse_range_limits(spark):
    setting = "spark.sql.execution.rangeExchange.sampleSizePerPartition"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "1")
    try:
        rows = spark.range(5000).select("id", F.xxhash64("id").alias("k"), F.lit("x").alias("payload")).repartition(7)
        numbered = number_rows(rows, ["k", "id"]).orderBy("k", "id").collect()
        assert [r.position for r in numbered] == list(range(5000))
        totals = running_totals(rows.withColumn("one", F.lit(1)), ["k", "id"], ["one"]).orderBy("k", "id").collect()
        assert [r.one_before for r in totals] == list(range(5000))
    finally:
        spark.conf.set(setting, before)
