from __future__ import annotations

import time

import numpy as np
import pandas as pd
import pytest

from tarmac.operators.knn import _top_k, exact_knn


def test_tiled_search_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    pts = rng.integers(0, 4, size=(300, 3)).astype(float)  # many exact ties
    df = spark.createDataFrame([(i, [float(x) for x in p]) for i, p in enumerate(pts)], "id bigint, v array<double>")
    got = exact_knn(df, "id", "v", 5, tile_rows=37).collect()
    byq = {}
    for r in got:
        byq.setdefault(r.query_id, []).append((r.rank, r.neighbour_id, r.distance))
    for q in range(300):
        d = np.sqrt(((pts - pts[q]) ** 2).sum(axis=1))
        order = sorted((d[j], j) for j in range(300) if j != q)[:5]
        mine = [(nid, dist) for _, nid, dist in sorted(byq[q])]
        assert [j for _, j in order] == [nid for nid, _ in mine]


def test_exact_distances_are_taken_for_near_points_only():
    # Made-up points; comparing all pairs one by one takes far over ten seconds.
    rng = np.random.default_rng(3)
    pts, ids = rng.normal(size=(60_000, 4)), np.arange(60_000)
    start = time.process_time()
    found = _top_k(ids[:5000], pts[:5000], ids, pts, 3, True)
    assert time.process_time() - start < 10
    for q in (0, 777, 4999):
        d = np.sqrt(((pts - pts[q]) ** 2).sum(axis=1))
        assert found[found.query_id == q].neighbour_id.tolist() == np.argsort(d)[1:4].tolist()


def test_many_points_of_few_dimensions_are_not_all_compared(spark):
    # Made-up points; comparing all pairs takes over a minute.
    rng = np.random.default_rng(5)
    pts = np.round(rng.normal(size=(120_000, 4)), 2)
    df = spark.createDataFrame(pd.DataFrame({"id": np.arange(len(pts)), "v": list(pts)}), "id bigint, v array<double>")
    start = time.time()
    found = {(r.query_id, r.rank): r.neighbour_id for r in exact_knn(df, "id", "v", 3).where("query_id % 10000 = 0").collect()}
    assert time.time() - start < 45
    for q in range(0, len(pts), 10_000):
        d = np.sqrt(((pts - pts[q]) ** 2).sum(axis=1))
        d[q] = np.inf
        assert [found[q, rank] for rank in (1, 2, 3)] == np.lexsort((np.arange(len(pts)), d))[:3].tolist()
