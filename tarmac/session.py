"""Spark session construction and the shared work folder.

Jobs that write tables, models or streaming checkpoints put them under the
folder named by ``spark.checkpoint.dir``, which on a cluster is shared storage
visible to every executor. The library never invents a machine-local folder:
callers (tests, local runs) that have no such setting pass one explicitly.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "tarmac",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    ``checkpoint_dir`` is only applied when the cluster has not named one.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not _configured_checkpoint_dir(spark):
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs (``spark.checkpoint.dir``)."""
    value = _configured_checkpoint_dir(spark)
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder on shared storage "
            "(for example with build_session(checkpoint_dir=...))"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def job_dir(spark: SparkSession, job: str, fresh: bool = False) -> str:
    """A folder for one job's outputs under the shared folder.

    With ``fresh`` a new, unique sub-folder is returned, so nothing written by
    an earlier run is ever reused or removed.
    """
    base = f"{shared_dir(spark)}/tarmac/{job}"
    if fresh:
        return f"{base}/run-{uuid.uuid4().hex[:12]}"
    return base


def cut_lineage(df):
    """Materialise a DataFrame in the shared checkpoint folder.

    Reliable checkpoints survive executor loss, unlike cached or
    locally-checkpointed data.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make ``tarmac`` importable in Python workers (pandas UDF stages pickle
    functions by module reference). Zips the package once per application and
    adds it with ``addPyFile``; harmless where the package is installed."""
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import os
    import tempfile
    import zipfile

    package = os.path.dirname(os.path.abspath(__file__))
    shared = _configured_checkpoint_dir(spark)
    local_shared = shared.removeprefix("file:") if shared else None
    if local_shared and os.path.isdir(local_shared):
        folder = os.path.join(local_shared, "tarmac", "lib", uuid.uuid4().hex[:12])
        os.makedirs(folder, exist_ok=True)
    else:
        # The archive only feeds addPyFile, which copies it to the executors.
        folder = tempfile.mkdtemp(prefix="tarmac-lib-")
    archive = os.path.join(folder, "tarmac.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, _, files in os.walk(package):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(dirpath, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
