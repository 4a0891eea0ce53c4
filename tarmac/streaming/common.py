"""Shared pieces of the streaming loads: file sources and bounded runs."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: Files per batch for loads whose batches each cost a fixed amount of work.
BATCH_FILES = 1000


def _is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path, local or in any store Spark reads, is a folder."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(place).isDirectory()


def parquet_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int = 1
) -> DataFrame:
    """A Parquet file stream in file order. ``path`` may be a folder of files
    or one file (streamed through its folder with a file-name filter)."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet") and not _is_folder(spark, path):
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder or ".")
    return reader.parquet(path)


def run_until_caught_up(
    stream: DataFrame,
    checkpoint: str,
    handler: Callable[[DataFrame, int], None],
    output_mode: str = "update",
    name: str | None = None,
) -> None:
    """Process everything available now through ``handler`` (a foreachBatch
    function) and stop. Progress lives in ``checkpoint``, so a later run
    resumes after the last committed batch."""
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
        .trigger(availableNow=True)
    )
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
