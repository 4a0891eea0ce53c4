"""Attributions of tree ensembles against a sample of background rows.

The attribution of a feature is its Shapley value in the game of switching a
background row's features, one after another, to those of the explained row,
averaged over all orders and background rows (Lundberg et al., "From local
explanations to global understanding with explainable AI for trees", 2020, the
interventional form).

A leaf is reached by a mix of two rows if each feature on its path fits in the
row that the feature is taken from. So for one leaf a row is fully described by
which of the path's features fit in it, and the background by how many of its
rows show each such pattern. One small table per leaf then answers for every
explained row, however large the background is.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.ml.trees import Ensemble, Tree
from tarmac.session import ship_library


@cache
def _shares(k: int) -> np.ndarray:
    """What a leaf of value 1 adds to each of ``k`` features, by the patterns of the explained and the background row."""
    shares, full = np.zeros((2**k, 2**k, k)), 2**k - 1
    for own in range(2**k):
        for other in range(2**k):
            if own | other == full and own != other:
                gained, lost = own & ~other, other & ~own
                u, v = gained.bit_count(), lost.bit_count()
                for j in range(k):
                    if gained >> j & 1:
                        shares[own, other, j] = factorial(u - 1) * factorial(v) / factorial(u + v)
                    elif lost >> j & 1:
                        shares[own, other, j] = -factorial(u) * factorial(v - 1) / factorial(u + v)
    return shares


def _leaves(tree: Tree):
    """Every leaf's value with the range (above, up to) of each feature on its path."""
    waiting = [(tree.root, {})]
    while waiting:
        node, ranges = waiting.pop()
        feature = int(tree.feature[node])
        if feature < 0:
            yield float(tree.value[node]), ranges
            continue
        low, high = ranges.get(feature, (-np.inf, np.inf))
        threshold = float(tree.threshold[node])
        waiting.append((int(tree.left[node]), ranges | {feature: (low, min(high, threshold))}))
        waiting.append((int(tree.right[node]), ranges | {feature: (max(low, threshold), high)}))


def _patterns(x: np.ndarray, ranges: dict[int, tuple[float, float]]) -> np.ndarray:
    found = np.zeros(len(x), np.int64)
    for j, (feature, (low, high)) in enumerate(ranges.items()):
        found |= ((x[:, feature] > low) & (x[:, feature] <= high)).astype(np.int64) << j
    return found


class BackgroundExplainer:
    """Attributions of an ensemble's margin against ``background`` rows.

    Tables grow with two to the number of features on a path, so trees should
    not be deeper than about ten levels.
    """

    def __init__(self, ensemble: Ensemble, background: np.ndarray):
        self.n_features, self.tables = ensemble.n_features, []
        for tree, weight in zip(ensemble.trees, ensemble.weights):
            for value, ranges in _leaves(tree):
                if ranges:
                    counts = np.bincount(_patterns(background, ranges), minlength=2 ** len(ranges)) / len(background)
                    table = weight * value * np.einsum("abj,b->aj", _shares(len(ranges)), counts)
                    self.tables.append((ranges, table))

    def __call__(self, x: np.ndarray) -> np.ndarray:
        found = np.zeros((len(x), self.n_features))
        for ranges, table in self.tables:
            found[:, list(ranges)] += table[_patterns(x, ranges)]
        return found


def explain_rows(rows: DataFrame, model: Ensemble, background: DataFrame, features: Sequence[str], key: str) -> DataFrame:
    """One row per row of ``rows`` and feature: ``key``, feature, attribution, base_margin and rank.

    ``background`` must be a sample of bounded size with at least one row; it is
    sent to every task. A row's attributions and base_margin add up to its margin.
    """
    spark = rows.sparkSession
    ship_library(spark)
    sample = background.select(*(F.col(c).cast("double") for c in features)).toPandas().to_numpy()
    shared, names = spark.sparkContext.broadcast((model, sample)), list(features)

    def explain(batches):
        explainer = BackgroundExplainer(*shared.value)
        for pdf in batches:
            yield pd.DataFrame({key: pdf[key], "found": list(explainer(pdf[names].to_numpy(float)))})

    kind = rows.schema[key].dataType.simpleString()
    explained = rows.select(key, *names).mapInPandas(explain, f"{key} {kind}, found array<double>")
    parts = [F.struct((-F.abs(F.get("found", F.lit(i)))).alias("order"), F.lit(f).alias("feature"), F.get("found", F.lit(i)).alias("attribution")) for i, f in enumerate(names)]
    ranked = explained.select(key, F.posexplode(F.array_sort(F.array(*parts))).alias("at", "part"))
    base = float(model.margin(sample).mean())
    return ranked.select(key, "part.feature", "part.attribution", F.lit(base).alias("base_margin"), (F.col("at") + 1).alias("rank"))
