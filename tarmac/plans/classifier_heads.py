"""Small classifiers: a random forest on flower measurements and a
one-hidden-layer network head trained in warm-started phases with a
per-epoch training history."""

from __future__ import annotations

from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.ml.models import forest, packed
from tarmac.operators import splits
from tarmac.operators.metrics import confusion
from tarmac.operators.numbering import number_rows
from tarmac.plans.embeddings import participating
from tarmac.plans.flowers import MEASUREMENTS, measured
from tarmac.session import job_dir
from tarmac.sources.tables import Sources


def flower_forest(spark: SparkSession, flowers: DataFrame, root: str, trees: int = 100) -> DataFrame:
    """Forest on the four measurements (never the id: rows are sorted by
    species), evaluated on a seeded ``ceil(0.2 n)`` holdout."""
    rows = measured(flowers)
    split = splits.random_holdout(rows, ["id"], 0.2, 42)
    indexer = StringIndexer(inputCol="species", outputCol="label", stringOrderType="alphabetAsc").fit(rows)
    assembler = VectorAssembler(inputCols=MEASUREMENTS, outputCol="features")
    train = assembler.transform(indexer.transform(split.filter(~F.col("is_test"))))
    test = assembler.transform(indexer.transform(split.filter("is_test")))
    model = forest(trees).fit(packed(train))
    model.write().overwrite().save(f"{root}/model")
    named = IndexToString(inputCol="prediction", outputCol="predicted_species", labels=indexer.labels)
    pred = named.transform(model.transform(test))
    classes = rows.select(F.col("species").alias("cls")).distinct()
    return confusion(pred, "species", "predicted_species", classes).withColumnRenamed("n", "flowers")


def _history_row(model, rows: DataFrame) -> tuple[float, float]:
    scored = model.transform(rows).select(
        vector_to_array("probability").alias("p"), F.col("label").cast("int").alias("y"), "prediction"
    )
    row = scored.agg(
        F.avg(-F.log(F.greatest(F.element_at("p", F.col("y") + 1), F.lit(1e-15)))).alias("loss"),
        F.avg((F.col("prediction") == F.col("y")).cast("double")).alias("acc"),
    ).collect()[0]
    return float(row.loss), float(row.acc)


def train_head(
    spark: SparkSession,
    train: DataFrame,
    valid: DataFrame,
    n_features: int,
    n_classes: int,
    root: str,
    hidden: int = 128,
    phases: tuple[int, ...] = (5, 5),
    seed: int = 42,
) -> DataFrame:
    """Train ``[n_features, hidden, n_classes]`` one epoch (one full-batch
    L-BFGS step) at a time; every epoch starts from the previous weights and
    each phase continues from the last. Rows need ``features`` and ``label``."""
    weights = None
    history = []
    epoch = 0
    model = None
    for phase, epochs in enumerate(phases, start=1):
        for _ in range(epochs):
            epoch += 1
            est = MultilayerPerceptronClassifier(
                layers=[n_features, hidden, n_classes], maxIter=1, seed=seed, solver="l-bfgs"
            )
            if weights is not None:
                est = est.setInitialWeights(weights)
            model = est.fit(train)
            weights = model.weights
            tl, ta = _history_row(model, train)
            vl, va = _history_row(model, valid)
            history.append((phase, epoch, tl, ta, vl, va))
    model.write().overwrite().save(f"{root}/head")
    table = spark.createDataFrame(
        history,
        "phase int, epoch int, train_loss double, train_accuracy double, val_loss double, val_accuracy double",
    )
    table.write.mode("overwrite").parquet(f"{root}/history")
    return spark.read.parquet(f"{root}/history")


def embedding_mlp_head(spark: SparkSession, embeddings: DataFrame, root: str) -> DataFrame:
    rows = participating(embeddings)
    labels = number_rows(rows.select("label").distinct(), ["label"], name="label_index", start=0)
    n_classes = labels.count()
    dim = rows.select(F.size("embedding")).first()[0]
    data = rows.join(labels, "label").select(
        "vec_id", array_to_vector("_vec").alias("features"), F.col("label_index").cast("double").alias("label")
    )
    split = splits.random_holdout(data, ["vec_id"], 0.2, 42).cache()
    train, valid = split.filter(~F.col("is_test")), split.filter("is_test")
    out = train_head(spark, train, valid, dim, n_classes, root)
    split.unpersist()
    return out


def flower_forest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return flower_forest(spark, Sources(spark, source_dir).flowers, job_dir(spark, "flower_forest", fresh=True))


def embedding_mlp_head_job(spark, source_dir):
    return embedding_mlp_head(spark, Sources(spark, source_dir).embeddings, job_dir(spark, "embedding_mlp_head", fresh=True))
