"""Score texts for toxicity: boosted trees over dense features, calibrated by isotonic regression."""

from __future__ import annotations

import re
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.session import cut_lineage, ship_library
from tarmac.sources.tables import read_table

#: Common insults, the seed of the lexicon; the rest is learned from labelled texts.
INSULTS = frozenset("idiot moron loser scum trash clown stupid pathetic worthless disgusting dumb fool jerk creep filth imbecile".split())
#: Second-person words of English, German, French and Spanish.
YOU = frozenset("you your yours yourself du dich dir dein deine sie ihr tu toi te ton ta vous votre tú ti usted tus".split())
#: Digits and signs that stand for letters in disguised words.
DISGUISE = str.maketrans("013457@$!|", "oieastasil")
EDGES = ".,;:!?\"'()[]{}<>*#%&|-_"
#: Starts only where a run of letters or signs starts, so that long runs are read once.
DISGUISED = re.compile(r"(?<![^\W\d_])(?<![013457@$!|*])[^\W\d_]*+[013457@$!|*]++[^\W\d_][^\s]*")
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BEYOND_ASCII = re.compile(r"[^\x00-\x7f]+")
FEATURES = ("hits", "hit_density", "insults", "distinct_hits", "near_you", "capitals", "punctuation", "disguised")


def stems(word: str) -> tuple[str, ...]:
    """The word and its first 4 to 6 letters: insults are often inflected."""
    return (word + "$", word[:4], word[:5], word[:6]) if len(word) > 3 else (word + "$",)


def plain_words(text: str) -> list[str]:
    return [w.strip(EDGES) for w in text.lower().split()]


def count_capitals(text: str) -> int:
    plain = text.encode("ascii", "ignore")
    return len(plain) - len(plain.translate(None, CAPITALS)) + sum(map(str.isupper, "".join(BEYOND_ASCII.findall(text))))


def dense_features(text: str, lexicon: frozenset[str]) -> list[float]:
    """Lexicon densities, nearness to second-person words, capitals, punctuation and disguised insults."""
    words = plain_words(text)
    n = max(1, len(words))
    harsh = {w for w in set(words) if w in INSULTS or not lexicon.isdisjoint(stems(w))}
    at = [i for i, w in enumerate(words) if w in harsh] if harsh else []
    near = sum(not YOU.isdisjoint(words[max(0, i - 3) : i + 4]) for i in at)
    hidden = 0
    for m in DISGUISED.finditer(text):
        word = m[0].lower().strip(EDGES)
        hidden += word not in harsh and word.translate(DISGUISE).replace("*", "") in INSULTS
    capitals = count_capitals(text)
    marks = text.count("!") + text.count("?")
    return [float(len(at)), len(at) / n, float(sum(words[i] in INSULTS for i in at)), float(len(harsh)), float(near), capitals / max(1, len(text)), marks / n, float(hidden)]


def learn_lexicon(labelled: DataFrame, max_stems: int = 5000, min_docs: int = 3, ratio: float = 20.0) -> frozenset[str]:
    """Stems that stand ``ratio`` times as often in toxic texts as in others, at most ``max_stems``."""

    def split(batches):
        for batch in batches:
            rows = [(s, y) for t, y in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist())
                    for s in {s for w in set(plain_words(t or "")) if w for s in stems(w)}]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.int32())], ["stem", "toxic"])

    totals = labelled.agg(F.sum("toxic"), F.count(F.lit(1))).first()
    bad, fine = totals[0] or 0, totals[1] - (totals[0] or 0)
    if not bad or not fine:
        return frozenset()
    counts = labelled.select("text", "toxic").mapInArrow(split, "stem string, toxic int").groupBy("stem").agg(F.sum("toxic").alias("bad"), F.count(F.lit(1)).alias("n"))
    lift = (F.col("bad") / bad) / ((F.col("n") - F.col("bad") + 0.5) / fine)
    rows = counts.where((F.col("bad") >= min_docs) & (lift >= ratio)).orderBy(F.desc("bad"), "stem").limit(max_stems).collect()
    return frozenset(r.stem for r in rows)


def measure(docs: DataFrame, lexicons: list[frozenset[str]], keep: tuple[str, ...] = ()) -> DataFrame:
    """``features`` of each text, with the lexicon that its column ``fold`` names, and the columns of ``keep``."""
    spark = docs.sparkSession
    ship_library(spark)
    shared = spark.sparkContext.broadcast(lexicons)

    def compute(batches):
        for batch in batches:
            texts, folds = batch.column("text").to_pylist(), batch.column("fold").to_pylist()
            rows = [dense_features(t or "", shared.value[f]) for t, f in zip(texts, folds)]
            yield pa.RecordBatch.from_arrays([*[batch.column(k) for k in keep], pa.array(rows, pa.list_(pa.float64()))], [*keep, "features"])

    fields = [f"{k} {docs.schema[k].dataType.simpleString()}" for k in keep]
    out = docs.select("text", "fold", *keep).mapInArrow(compute, ", ".join([*fields, "features array<double>"]))
    return out.withColumn("features", array_to_vector("features"))


def score_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = 20000, trees: int = 20, threshold: float = 0.7) -> DataFrame:
    """Score every document between 0 and 1 for toxicity.

    Labels are used of documents whose ``crc32(doc_id)`` leaves a remainder other
    than 1 by 3, at most ``max_labelled`` of them in hash order; the others are
    ``held_out``. Labelled texts get their features from a lexicon learned on the
    other half of them. A third of them calibrates the trees' probabilities.

    Returns ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from
    ``threshold``). Null and empty texts are scored by their empty features. If
    the labels hold one class only, its share is every score, and 0 without labels.
    Repeated rows are scored alike; an empty table gives an empty result.
    """
    ship_library(docs.sparkSession)
    fold = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3))
    docs = docs.select("doc_id", "text")
    usable = labels.where(F.col("toxic").isNotNull() & (fold != 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    usable = usable.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    known = docs.dropDuplicates(["doc_id"]).join(usable, "doc_id")
    known = cut_lineage(known.withColumn("fold", F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(2)).cast("int")))
    classes = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    held = (fold == 1).alias("held_out")
    if len(classes) < 2:
        score = F.lit(float(next(iter(classes), 0)))
        return docs.select("doc_id", held, score.alias("score"), (score >= threshold).cast("int").alias("predicted"))
    lexicons = [learn_lexicon(known.where(F.col("fold") == 1 - k)) for k in (0, 1)]
    lexicons.append(reduce(frozenset.union, lexicons))
    rows = cut_lineage(measure(known, lexicons, ("doc_id", "toxic")).withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit(8)), F.lit(3))))
    model = GBTClassifier(labelCol="toxic", maxIter=trees, maxDepth=3, stepSize=0.3, seed=42).fit(rows.where("part > 0"))
    chance = vector_to_array("probability")[1].alias("chance")
    isotonic = IsotonicRegression(featuresCol="chance", labelCol="label", predictionCol="score")
    curve = isotonic.fit(model.transform(rows.where("part = 0")).select(chance, F.col("toxic").cast("double").alias("label")))
    scored = measure(docs.withColumn("fold", F.lit(2)), lexicons, ("doc_id",))
    scored = curve.transform(model.transform(scored).select("doc_id", chance))
    # The curve has steps; a little of the trees' own order keeps ranks within a step.
    score = F.least(F.lit(1.0), F.greatest(F.lit(0.0), 0.99 * F.col("score") + 0.01 * F.col("chance")))
    return scored.select("doc_id", held, score.alias("score")).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def score_toxicity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of all ``documents``, learned from ``labels``."""
    return score_toxicity(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"))
