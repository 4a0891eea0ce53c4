"""Balance of the training labels, checked before any model is fitted."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.profile import value_counts
from tarmac.plans.delay import LABEL as LATE
from tarmac.plans.delay import flight_rows
from tarmac.plans.images import ingest
from tarmac.sources.tables import Sources


def class_balance(labels: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Rows and share of every value of each dataset's label column; NULL labels are left out."""
    found = [
        value_counts(rows, column).select(
            F.lit(name).alias("dataset"), F.col(column).cast("string").alias("label"), F.col("rows").alias("row_count"), "share"
        )
        for name, (rows, column) in labels.items()
    ]
    return reduce(DataFrame.unionByName, found)


def training_class_balance_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return class_balance(
        {
            "passengers": (s.passengers, "survived"),
            "flights": (flight_rows(s.flights, s.airports, s.aircrafts), LATE),
            "flowers": (s.flowers, "species"),
            "images": (ingest(spark, s.images), "class_name"),
        }
    )
