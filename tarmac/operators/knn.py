"""Exact k-nearest neighbours by Euclidean distance, ties broken by smaller id.

Many points of few dimensions are cut into boxes, and a query visits only the
boxes that may hold a nearer point, see ``_knn_in_boxes``. In many dimensions
nearly every box may, so there every query is compared with every point and the
work is quadratic; what the plan controls is memory and data movement:

points are hashed into tiles of about ``tile_rows`` rows (the tile count
comes from a count of the points), queries into as many tiles or, to keep all
cores busy, more; every (query tile, point tile) pair meets
in one ``cogroup`` task, so no task holds more than two tiles, whatever the
data size or key distribution, and nothing passes through the driver.

Each task keeps only its ``k`` best candidates per query; the candidates are
then merged with a per-query ``row_number() <= k``, which Spark evaluates as
a group limit before and after the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.session import cut_lineage, ship_library

TILE_ROWS = 32768
#: Query tiles are no smaller than this; below ``TILE_ROWS`` they only spread the work.
MIN_QUERY_ROWS = 2048
QUERY_CHUNK = 128
#: So many points, evenly picked, give a first bound on the distance of the k-th neighbour.
PROBES = 2048
#: Exact distances are taken for so many pairs at a time.
EXACT_ROWS = 1 << 16
#: Up to so many dimensions, boxes of about ``BOX_ROWS`` points spare most comparisons.
BOX_DIMENSIONS, BOX_ROWS = 8, 4096
#: So many points at most decide where boxes are cut.
CUT_SAMPLE = 40_000


def _stack(series: pd.Series) -> np.ndarray:
    if len(series) == 0:
        return np.zeros((0, 0))
    return np.stack([np.asarray(v, dtype="float64") for v in series.to_numpy()])


def _top_k(
    qid: np.ndarray, qvec: np.ndarray, rid: np.ndarray, rvec: np.ndarray, k: int, exclude_self: bool
) -> pd.DataFrame:
    """Best ``k`` (distance, id) per query among the given points.

    A matrix product gives all squared distances up to rounding; only points that
    may be among the best by these get their exact distance.
    """
    usable = [np.isfinite(v).all(axis=1) if v.size else np.zeros(len(v), bool) for v in (qvec, rvec)]
    qid, qvec, rid, rvec = qid[usable[0]], qvec[usable[0]], rid[usable[1]], rvec[usable[1]]
    out = [(np.zeros(0, "int64"), np.zeros(0, "int64"), np.zeros(0))]
    if len(rid) and len(qid):
        by_id = np.argsort(rid, kind="stable")
        rid, rvec = rid[by_id], rvec[by_id]
        scale = max(np.abs(qvec).max(), np.abs(rvec).max()) or 1.0
        small = (rvec / scale).T
        norms = np.sum(small * small, axis=0)
        rounding = 32 * (len(small) + 8) * np.finfo(float).eps
        take = min(k, len(rid))
        stride = max(1, len(rid) // max(PROBES, take))
        # For few dimensions, starting the threads of a matrix library costs more than they save.
        product = np.matmul if len(small) > 8 else lambda a, b: np.einsum("ij,jk->ik", a, b)
    for start in range(0, len(qid) if len(rid) else 0, QUERY_CHUNK):
        ids, q = qid[start : start + QUERY_CHUNK], qvec[start : start + QUERY_CHUNK]
        own = np.sum((q / scale) ** 2, axis=1)
        rough = product(q / scale, -2 * small)
        rough += norms
        if exclude_self:
            first, last = np.searchsorted(rid, ids, "left"), np.searchsorted(rid, ids, "right")
            for row in np.flatnonzero(first < last):
                rough[row, first[row] : last[row]] = np.inf
        bound = np.partition(rough[:, ::stride], take - 1, axis=1)[:, take - 1]
        row, at = np.divmod(np.flatnonzero(rough <= (bound + rounding * (own + norms.max()))[:, None]), len(rid))
        dist = np.empty(len(row))
        for i in range(0, len(row), EXACT_ROWS):
            diff = q[row[i : i + EXACT_ROWS]] - rvec[at[i : i + EXACT_ROWS]]
            dist[i : i + EXACT_ROWS] = np.sqrt(np.sum(diff * diff, axis=1))
        if exclude_self:
            dist[rid[at] == ids[row]] = np.inf
        order = np.lexsort((at, dist, row))  # points stand by id
        row, at, dist = row[order], at[order], dist[order]
        best = (np.arange(len(row)) - np.searchsorted(row, row) < take) & np.isfinite(dist)
        out.append((ids[row[best]], rid[at[best]], dist[best]))
    return pd.DataFrame(dict(zip(("query_id", "neighbour_id", "distance"), map(np.concatenate, zip(*out)))))


_CAND_SCHEMA = T.StructType(
    [
        T.StructField("query_id", T.LongType()),
        T.StructField("neighbour_id", T.LongType()),
        T.StructField("distance", T.DoubleType()),
    ]
)


def exact_knn(
    points: DataFrame,
    id_col: str,
    vec_col: str,
    k: int,
    queries: DataFrame | None = None,
    exclude_self: bool = True,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Neighbours of every query among ``points``: (query_id, rank 1..k,
    neighbour_id, distance). ``queries`` defaults to the points themselves; a
    point is never its own neighbour when ``exclude_self``."""
    pts = points.select(F.col(id_col).cast("bigint").alias("_id"), F.col(vec_col).alias("_vec"))
    qs = pts if queries is None else queries.select(
        F.col(id_col).cast("bigint").alias("_id"), F.col(vec_col).alias("_vec")
    )
    ship_library(points.sparkSession)
    n_points = pts.count()
    if n_points > tile_rows and pts.select(F.max(F.size("_vec"))).first()[0] <= BOX_DIMENSIONS:
        cands = _knn_in_boxes(pts, qs, n_points, k, exclude_self, min(tile_rows, BOX_ROWS))
        return _nearest(cands, k)

    tiles = max(1, math.ceil(n_points / tile_rows))
    n_queries = n_points if queries is None else qs.count()
    busy = min(math.ceil(n_queries / MIN_QUERY_ROWS), 4 * points.sparkSession.sparkContext.defaultParallelism)
    query_tiles = max(1, math.ceil(n_queries / tile_rows), busy)
    tile_of = lambda n: F.pmod(F.xxhash64(F.col("_id")), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = qs.select("_id", "_vec", tile_of(query_tiles).alias("_qt"), every(tiles).alias("_rt"))
    right = pts.select("_id", "_vec", tile_of(tiles).alias("_rt"), every(query_tiles).alias("_qt"))

    def block(q: pd.DataFrame, r: pd.DataFrame) -> pd.DataFrame:
        return _top_k(
            q["_id"].to_numpy(dtype="int64"),
            _stack(q["_vec"]),
            r["_id"].to_numpy(dtype="int64"),
            _stack(r["_vec"]),
            k,
            exclude_self,
        )

    cands = (
        left.groupBy("_qt", "_rt")
        .cogroup(right.groupBy("_qt", "_rt"))
        .applyInPandas(block, _CAND_SCHEMA)
    )
    return _nearest(cands, k)


def _nearest(cands: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("query_id").orderBy("distance", "neighbour_id")
    return (
        cands.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "neighbour_id", "distance")
    )


def _cuts(sample: np.ndarray, boxes: int) -> list[tuple[int, float]]:
    """Dimension and value of the cuts of a tree with ``boxes`` leaves, a power of two, in heap order."""
    cuts, parts = [], [sample]
    while len(parts) < boxes:
        halves = []
        for part in parts:
            dimension = int(np.argmax(np.ptp(part, axis=0))) if len(part) else 0
            value = float(np.median(part[:, dimension])) if len(part) else 0.0
            cuts.append((dimension, value))
            halves += [part[part[:, dimension] <= value], part[part[:, dimension] > value]]
        parts = halves
    return cuts


def _boxed(rows: DataFrame, cuts: list[tuple[int, float]]) -> DataFrame:
    """``_id`` and ``_vec`` with ``_box``, the leaf that ``_vec`` falls in."""
    dimensions, values = np.array([c[0] for c in cuts]), np.array([c[1] for c in cuts])

    def place(batches):
        for pdf in batches:
            vectors, node = _stack(pdf["_vec"]), np.zeros(len(pdf), np.int64)
            for _ in range(len(cuts).bit_length() if len(pdf) else 0):
                node = 2 * node + 1 + (vectors[np.arange(len(pdf)), dimensions[node]] > values[node])
            yield pdf.assign(_box=node - len(cuts))

    return rows.select("_id", "_vec").mapInPandas(place, "_id bigint, _vec array<double>, _box int")


def _knn_in_boxes(pts: DataFrame, qs: DataFrame, n_points: int, k: int, exclude_self: bool, box_rows: int) -> DataFrame:
    """Candidates that hold the ``k`` nearest points of every query.

    A query first searches its own box. The distance of its k-th neighbour there
    tells which other boxes may hold a nearer point, and it visits all of these.
    A sample only decides where boxes are cut. Of points in one place, those
    with the ``k`` + 1 smallest ids can be neighbours.
    """
    finite = F.forall("_vec", lambda x: F.abs(x) < float("inf"))
    order = F.xxhash64("_id", "_vec")
    sample = np.array([r[0] for r in pts.where(finite).select("_vec").orderBy(order).limit(CUT_SAMPLE).collect()], float)
    if not len(sample):
        return pts.sparkSession.createDataFrame([], _CAND_SCHEMA)
    boxes = 1 << max(1, math.ceil(math.log2(min(n_points / box_rows, CUT_SAMPLE / 20))))
    cuts = _cuts(sample, boxes)
    place = Window.partitionBy("_vec").orderBy("_id")
    near = pts.where(finite).withColumns({"_other": F.dense_rank().over(place), "_copy": F.row_number().over(Window.partitionBy("_vec", "_id").orderBy("_id"))})
    near = cut_lineage(_boxed(near.where((F.col("_other") <= k + 1) & (F.col("_copy") <= k)), cuts))
    sides = [f(F.get("_vec", F.lit(i))) for f in (F.min, F.max) for i in range(sample.shape[1])]
    found = np.array([list(r) for r in near.groupBy("_box").agg(*sides).collect()], float)
    numbers, low, high = found[:, 0].astype(np.int32), *np.split(found[:, 1:], 2, axis=1)

    def search(q: pd.DataFrame, r: pd.DataFrame) -> pd.DataFrame:
        return _top_k(q["_id"].to_numpy("int64"), _stack(q["_vec"]), r["_id"].to_numpy("int64"), _stack(r["_vec"]), k, exclude_self)

    def search_own(key: tuple, q: pd.DataFrame, r: pd.DataFrame) -> pd.DataFrame:
        best = search(q, r)
        if not len(q):
            return best.assign(_vec=None, _box=0, _to=0)
        by_id = best.groupby("query_id")["distance"].agg(["size", "max"]).reindex(q["_id"])
        full = by_id["size"].to_numpy() >= k * q.groupby("_id")["_id"].transform("size").to_numpy()
        reach = np.where(full, by_id["max"].to_numpy(), np.inf) * (1 + 1e-12)
        vectors, visits = _stack(q["_vec"]), []
        for start in range(0, len(q), QUERY_CHUNK):
            v = vectors[start : start + QUERY_CHUNK, None]
            gap = np.sqrt((np.maximum(0, np.maximum(low - v, v - high)) ** 2).sum(axis=2))
            row, to = np.nonzero((gap <= reach[start : start + QUERY_CHUNK, None]) & (numbers != key[0]))
            visits.append((row + start, numbers[to]))
        row, to = map(np.concatenate, zip(*visits))
        visits = pd.DataFrame({"query_id": q["_id"].to_numpy()[row], "_vec": q["_vec"].to_numpy()[row], "_box": key[0], "_to": to})
        return pd.concat([best.assign(_vec=None, _box=0, _to=-1), visits.assign(neighbour_id=0, distance=0.0)])[[*best.columns, "_vec", "_box", "_to"]]

    schema = "query_id bigint, neighbour_id bigint, distance double, _vec array<double>, _box int, _to int"
    queries = _boxed(qs.where(finite), cuts)
    own = cut_lineage(queries.groupBy("_box").cogroup(near.groupBy("_box")).applyInPandas(search_own, schema))
    visits = own.where("_to >= 0").select(F.col("query_id").alias("_id"), "_vec", "_box", "_to")
    visited = near.withColumnRenamed("_box", "_to").join(visits.select(F.col("_box").alias("_box"), "_to").distinct(), "_to")
    others = visits.groupBy("_box", "_to").cogroup(visited.groupBy("_box", "_to")).applyInPandas(search, _CAND_SCHEMA)
    return own.where("_to < 0").select("query_id", "neighbour_id", "distance").unionByName(others)


def majority_vote(
    neighbours: DataFrame, labels: DataFrame, id_col: str, label_col: str
) -> DataFrame:
    """Most frequent neighbour label per query, the smallest label on ties,
    with the first neighbour and its distance."""
    lab = labels.select(F.col(id_col).cast("bigint").alias("neighbour_id"), F.col(label_col).alias("_label"))
    joined = neighbours.join(lab, "neighbour_id")
    votes = joined.groupBy("query_id", "_label").agg(F.count(F.lit(1)).alias("_votes"))
    winner = votes.groupBy("query_id").agg(
        F.min_by("_label", F.struct((-F.col("_votes")).alias("v"), F.col("_label").alias("l"))).alias(
            "predicted"
        )
    )
    first = neighbours.filter(F.col("rank") == 1).select(
        "query_id", F.col("neighbour_id").alias("nearest_id"), F.col("distance").alias("nearest_distance")
    )
    return winner.join(first, "query_id")


def as_vector(cols: Sequence[str]):
    """Numeric columns as one ``array<double>`` column."""
    return F.array(*[F.col(c).cast("double") for c in cols])
