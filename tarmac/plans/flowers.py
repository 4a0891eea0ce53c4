"""Flower measurements: exact nearest-neighbour classification, its
confusion matrix, and the grid counts behind a petal scatter plot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.knn import as_vector, exact_knn, majority_vote
from tarmac.operators.metrics import confusion
from tarmac.operators.profile import grid_counts
from tarmac.sources.tables import Sources

MEASUREMENTS = ["sepal_length_cm", "sepal_width_cm", "petal_length_cm", "petal_width_cm"]


def measured(flowers: DataFrame) -> DataFrame:
    """Flowers with all four measurements and a species."""
    cond = F.col("species").isNotNull()
    for c in MEASUREMENTS:
        cond = cond & F.col(c).isNotNull()
    return flowers.filter(cond)


def flower_knn(flowers: DataFrame, k: int = 5) -> DataFrame:
    rows = measured(flowers).withColumn("_vec", as_vector(MEASUREMENTS))
    neighbours = exact_knn(rows, "id", "_vec", k)
    votes = majority_vote(neighbours, rows, "id", "species")
    return rows.select("id", "species").join(
        votes.withColumnRenamed("query_id", "id"), "id", "left"
    ).select(
        "id",
        "species",
        F.col("predicted").alias("predicted_species"),
        "nearest_id",
        "nearest_distance",
    )


def flower_knn_confusion(knn: DataFrame) -> DataFrame:
    classes = knn.select(F.col("species").alias("cls")).distinct()
    return confusion(knn, "species", "predicted_species", classes).withColumnRenamed("n", "flowers")


def flower_scatter_counts(flowers: DataFrame, step: float = 0.5) -> DataFrame:
    counts = grid_counts(flowers, "petal_length_cm", "petal_width_cm", "species", step)
    return counts.select(
        "species",
        F.col("x_bin").alias("length_bin"),
        F.col("y_bin").alias("width_bin"),
        F.col("rows").alias("flowers"),
    )


# --- jobs ----------------------------------------------------------------------


def flower_knn_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return flower_knn(Sources(spark, source_dir).flowers)


def flower_knn_confusion_job(spark, source_dir):
    return flower_knn_confusion(flower_knn_job(spark, source_dir))


def flower_scatter_counts_job(spark, source_dir):
    return flower_scatter_counts(Sources(spark, source_dir).flowers)


# --- SQL twins (DuckDB) ----------------------------------------------------------

_KNN = """
v AS (SELECT id, species, sepal_length_cm AS a, sepal_width_cm AS b, petal_length_cm AS c, petal_width_cm AS d
      FROM flowers WHERE species IS NOT NULL AND sepal_length_cm IS NOT NULL AND sepal_width_cm IS NOT NULL
        AND petal_length_cm IS NOT NULL AND petal_width_cm IS NOT NULL),
p AS (SELECT x.id, y.id AS nid, y.species AS ns,
             sqrt(pow(x.a - y.a, 2) + pow(x.b - y.b, 2) + pow(x.c - y.c, 2) + pow(x.d - y.d, 2)) AS dist
      FROM v x JOIN v y ON x.id <> y.id),
top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY dist, nid) AS rk FROM p) WHERE rk <= 5),
votes AS (SELECT id, ns, count(*) AS c FROM top GROUP BY id, ns),
win AS (SELECT id, ns AS predicted_species, row_number() OVER (PARTITION BY id ORDER BY c DESC, ns) AS w FROM votes),
knn AS (SELECT v.id, v.species, win.predicted_species, t1.nid AS nearest_id, t1.dist AS nearest_distance
        FROM v LEFT JOIN win ON v.id = win.id AND win.w = 1 LEFT JOIN top t1 ON v.id = t1.id AND t1.rk = 1)
"""

FLOWER_KNN_SQL = "WITH " + _KNN + " SELECT * FROM knn"

FLOWER_KNN_CONFUSION_SQL = "WITH " + _KNN + """,
s AS (SELECT DISTINCT species FROM knn),
c AS (SELECT species, predicted_species, count(*) AS n FROM knn GROUP BY species, predicted_species)
SELECT a.species AS actual, b.species AS predicted, coalesce(c.n, 0) AS flowers,
       (SELECT avg(CASE WHEN species = predicted_species THEN 1.0 ELSE 0.0 END) FROM knn) AS accuracy
FROM s a CROSS JOIN s b LEFT JOIN c ON c.species = a.species AND c.predicted_species = b.species
"""

FLOWER_SCATTER_COUNTS_SQL = """
SELECT species, CAST(floor(petal_length_cm / 0.5) AS INTEGER) AS length_bin,
       CAST(floor(petal_width_cm / 0.5) AS INTEGER) AS width_bin, count(*) AS flowers
FROM flowers WHERE species IS NOT NULL AND petal_length_cm IS NOT NULL AND petal_width_cm IS NOT NULL
GROUP BY 1, 2, 3
"""
