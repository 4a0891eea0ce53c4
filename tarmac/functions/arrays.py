"""Array expressions for score vectors and image tensors (higher-order
functions, evaluated in the JVM)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def softmax(scores: Column) -> Column:
    """exp(s_i) / sum_j exp(s_j), computed as exp(s_i - max) for stability."""
    mx = F.array_max(scores).cast("double")
    exps = F.transform(scores, lambda x: F.exp(x.cast("double") - mx))
    total = F.aggregate(exps, F.lit(0.0), lambda acc, x: acc + x)
    return F.transform(exps, lambda x: x / total)


def softmax_top_k(scores: Column, k: int = 3) -> Column:
    """The ``k`` most likely classes as ``array<struct<class_index, probability>>``,
    most likely first, equal scores broken by smaller index (k = 1 is argmax)."""
    mx = F.array_max(scores).cast("double")
    total = F.aggregate(
        F.transform(scores, lambda x: F.exp(x.cast("double") - mx)), F.lit(0.0), lambda acc, x: acc + x
    )
    keyed = F.transform(
        scores,
        lambda x, i: F.struct(
            (-x.cast("double")).alias("neg"), i.alias("class_index"), x.cast("double").alias("s")
        ),
    )
    best = F.slice(F.array_sort(keyed), 1, k)
    return F.transform(
        best,
        lambda c: F.struct(
            c["class_index"].alias("class_index"), (F.exp(c["s"] - mx) / total).alias("probability")
        ),
    )


def channel_means(pixels: Column, channels: int = 3) -> Column:
    """Mean of each channel of a channels-last pixel array, as an array."""
    n = F.size(pixels) / F.lit(channels)
    indexed = F.transform(pixels, lambda x, i: F.struct(x.cast("double").alias("v"), (i % channels).alias("c")))
    return F.array(
        *[
            F.aggregate(
                F.filter(indexed, lambda s, ch=ch: s["c"] == ch),
                F.lit(0.0),
                lambda acc, s: acc + s["v"],
            )
            / n
            for ch in range(channels)
        ]
    )
