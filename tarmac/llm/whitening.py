"""Whitening of stored vectors: uncorrelated components of unit variance."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.session import ship_library
from tarmac.sources.tables import read_table

#: A vector entry c counts as the whole number floor(SCALE * c) + SHIFT.
SCALE, SHIFT = 1024, 100_000
#: Entries beyond this are counted as this, which keeps whole numbers exact.
LARGEST = 2.0**40


def _whole(batch: pa.RecordBatch, width: int) -> np.ndarray:
    """The entries of a batch as whole numbers, one row per vector; missing last entries count as 0.0."""
    lists = batch.column("entries")
    entries = np.zeros((len(lists), width))
    entries[np.arange(width) < np.diff(lists.offsets.to_numpy())[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return np.floor(SCALE * np.clip(entries, -LARGEST, LARGEST)).astype(np.int64) + SHIFT


def _exact(values: np.ndarray, largest_result: int) -> np.ndarray:
    """``values`` in 64 bits, or as unbounded numbers where a result could exceed them."""
    return values if largest_result < 2**63 else values.astype(object)


def _totals(rows: DataFrame, measure) -> list[int]:
    """Exact totals over all rows of the whole numbers that ``measure`` returns for a batch.

    A task sends one short row per number, whatever the number of vectors.
    """

    def add_up(batches):
        total = None
        for batch in batches:
            if batch.num_rows:
                found = np.array([int(v) for v in measure(batch)], object)
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(map(str, total))], ["at", "part"])

    parts = rows.mapInArrow(add_up, "at int, part string")
    found = parts.groupBy("at").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total")).collect()
    return [int(r.total) for r in sorted(found, key=lambda r: r.at)]


def covariance(rows: DataFrame, width: int) -> tuple[int, list[int], np.ndarray]:
    """Number of vectors, sums per dimension, and the covariance matrix of whole-number vectors.

    Only variances are added up: those of every dimension and of every sum of
    two dimensions. Since var(a + b) = var(a) + var(b) + 2 cov(a, b), they give
    all covariances. Values are centred on the whole part of their mean before
    they are squared; what the fractions of the means add is taken off exactly.
    """
    n, *sums = _totals(rows, lambda batch: [batch.num_rows, *_whole(batch, width).sum(0, dtype=object)])
    centres = np.array([s // n for s in sums])
    first, second = np.triu_indices(width, 1)

    def squares(batch):
        centred = _whole(batch, width) - centres
        centred = _exact(centred, 4 * len(centred) * int(np.abs(centred).max()) ** 2)
        own = (centred**2).sum(0)
        return [*own, *(v for a in range(width - 1) for v in ((centred[:, a : a + 1] + centred[:, a + 1 :]) ** 2).sum(0))]

    found, left = np.array(_totals(rows, squares), object), np.array([s % n for s in sums], object)
    own = found[:width] * n - left**2
    both = found[width:] * n - (left[first] + left[second]) ** 2
    exact = np.diag(own)
    exact[first, second] = exact[second, first] = (both - own[first] - own[second]) // 2
    return n, sums, (exact / (n * n)).astype(float)


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 8) -> DataFrame:
    """The first ``components`` whitened components of every vector, one row each.

    Columns: ``key``, component (from 1, by falling variance), n (vectors used),
    deviation (exact squared distance of n times the vector from the sum of
    all), whitened, explained (share of the total variance) and identity_error
    (largest difference of the whitened components' covariance from identity).

    Vectors that are null or hold a null or non-finite entry are left out, from
    the statistics too. Shorter vectors are filled up with 0.0; repeated rows
    count and are returned each time. A component without variance has a null
    ``whitened``. An empty table gives an empty result. Other columns are ignored.
    """
    spark, kind = vectors.sparkSession, vectors.schema[key].dataType.simpleString()
    ship_library(spark)
    entries = F.col(vector).cast("array<double>")
    finite = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = vectors.select(F.col(key).alias("key"), entries.alias("entries")).where(finite)
    width = rows.agg(F.max(F.size("entries"))).first()[0] or 0
    if not width:
        numbers = "component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double"
        return spark.createDataFrame([], f"key {kind}, {numbers}").withColumnRenamed("key", key)
    n, sums, matrix = covariance(rows, width)
    variances, axes = np.linalg.eigh(matrix)
    variances, axes = variances[::-1][:components], axes[:, ::-1][:, :components]
    present = variances > variances[0] * width * np.finfo(float).eps
    directions = axes[:, present] / np.sqrt(variances[present])
    centres, left = np.array([s // n for s in sums]), np.array([s % n for s in sums])

    def project(batches):
        for batch in batches:
            centred = _whole(batch, width) - centres
            largest = int(np.abs(centred).max(initial=0))
            squares = (_exact(centred, width * largest**2) ** 2).sum(1).astype(object)
            mixed = (_exact(centred, width * largest * n) * left).sum(1).astype(object)
            deviation = squares * n**2 - mixed * 2 * n + sum(int(v) ** 2 for v in left)
            whitened = ((centred - left / n) @ directions).ravel()
            ends = pa.array(np.arange(len(centred) + 1, dtype=np.int32) * directions.shape[1])
            columns = [batch.column("key"), pa.array(map(str, deviation), pa.string()), pa.ListArray.from_arrays(ends, pa.array(whitened))]
            yield pa.RecordBatch.from_arrays(columns, ["key", "deviation", "whitened"])

    found = rows.mapInArrow(project, f"key {kind}, deviation string, whitened array<double>")
    error = None
    if pairs := [(i, j) for i in range(int(present.sum())) for j in range(i + 1)]:
        spread = found.agg(*(F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs)).first()
        error = max(abs(value - (i == j)) for value, (i, j) in zip(spread, pairs))
    total = float(np.trace(matrix))
    shares = F.array(*(F.lit(float(v) / total if total else None).cast("double") for v in variances))
    component = F.explode(F.sequence(F.lit(1), F.lit(len(variances)))).alias("component")
    return found.select(F.col("key").alias(key), F.col("deviation").cast("decimal(38,0)").alias("deviation"), "whitened", component).select(
        key,
        "component",
        F.lit(n).cast("bigint").alias("n"),
        "deviation",
        F.get("whitened", F.col("component") - 1).alias("whitened"),
        F.get(shares, F.col("component") - 1).alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )


def whiten_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whitened components of all ``embeddings``; a deviation too large for a long is null."""
    found = whiten(read_table(spark, source_dir, "embeddings"))
    return found.withColumn("deviation", F.expr("try_cast(deviation AS bigint)"))
