"""The shop's order extract applied as a change stream.

Each micro-batch is upserted into the target, where the greatest ``(updated_at, row)``
per id of target and batch wins: a late row older than the stored version cannot win,
whole-row repeats change nothing, and nothing is dropped for lateness. The target itself
is all the state there is. A batch that is applied again, after a stop
between its write and the checkpoint's commit, changes nothing. Every batch rewrites
target buckets, so batches take many files at once. Rows with a NULL id are written to a quarantine folder per batch
(overwritten on replay). The target keeps ``updated_at`` as its version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.operators.upsert import ensure_keyed_table, upsert
from tarmac.plans.shop import EXTRACT_SCHEMA, ORDER_COLUMNS
from tarmac.session import job_dir
from tarmac.sources.tables import table_path
from tarmac.streaming.common import BATCH_FILES, parquet_stream, run_until_caught_up

TARGET_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("total_amount", T.DecimalType(12, 2)),
        T.StructField("status", T.StringType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)


def apply_changes(batch: DataFrame, table: str, root: str) -> None:
    """Merge changed orders into the target; versions older than the stored ones lose."""
    upsert(batch.sparkSession, table, batch, ["order_id"], f"{root}/orders", newest_by=["updated_at"])


def run_order_stream(spark: SparkSession, source: str, root: str, table: str) -> DataFrame:
    """Consume every change available at ``source`` and return the target."""
    ensure_keyed_table(spark, table, TARGET_SCHEMA, f"{root}/orders/empty")
    changes = parquet_stream(spark, source, EXTRACT_SCHEMA, BATCH_FILES)

    def quarantine(batch: DataFrame, batch_id: int) -> None:
        batch.filter(F.col("id").isNull()).withColumn("reason", F.lit("NULL id")).write.mode(
            "overwrite"
        ).parquet(f"{root}/quarantine/batch-{batch_id:08d}")

    keyed = changes.filter(F.col("id").isNotNull()).withColumnRenamed("id", "order_id")
    run_until_caught_up(
        changes.filter(F.col("id").isNull()), f"{root}/quarantine_checkpoint", quarantine, "append"
    )
    run_until_caught_up(keyed, f"{root}/checkpoint", lambda batch, _: apply_changes(batch, table, root))
    return spark.table(table).select(*ORDER_COLUMNS)


def order_sync_stream_job(spark: SparkSession, source_dir: str) -> DataFrame:
    root = job_dir(spark, "order_sync_stream", fresh=True)
    table = "order_stream_" + root.rsplit("-", 1)[-1]
    return run_order_stream(spark, table_path(source_dir, "shop_orders"), root, table)


ORDER_SYNC_STREAM_SQL = """
WITH r AS (SELECT * FROM shop_orders WHERE id IS NOT NULL),
m AS (SELECT id, max(updated_at) AS mx FROM r GROUP BY id)
SELECT DISTINCT r.id AS order_id, r.user_id, r.created_at, r.total_amount, r.status
FROM r JOIN m ON r.id = m.id AND r.updated_at = m.mx
"""
