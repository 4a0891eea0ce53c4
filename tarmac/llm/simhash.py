"""Near-duplicate documents: SimHash fingerprints searched through vantage-point trees."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.components import connected_components
from tarmac.session import cut_lineage, ship_library
from tarmac.sources.tables import read_table

#: Bytes of A-Z become a-z; all others stay.
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def simhash(text: bytes, shingle_words: int = 3, seed: int = 42) -> int:
    """The 64-bit SimHash of a UTF-8 text over its word shingles.

    Words are runs of non-white-space with A-Z lower-cased. A bit is set if it
    is set in more than half of the shingles' XXH64 values. A text with fewer
    words than a shingle has one shingle, a text without words gives 0.
    """
    words = text.translate(LOWER).split()
    if not words:
        return 0
    parts = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.fromiter((digest(join(p), seed) for p in parts), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):
        block = hashes[at : at + 65536].astype("<u8", copy=False).view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fp`` (the SimHash as a signed long) of every document; null text is empty."""
    ship_library(docs.sparkSession)

    def compute(batches):
        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            fps = np.array([simhash(t or b"", shingle_words) for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(fps)], ["doc_id", "fp"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(compute, f"doc_id {kind}, fp bigint")


def build_tree(sample: np.ndarray, levels: int, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Vantage points and radii of a complete binary tree over sampled fingerprints.

    Node ``i`` has the children ``2i + 1`` (near) and ``2i + 2`` (far). The radius
    halves the sample that reaches the node.
    """
    points, radii = np.zeros(2**levels - 1, np.uint64), np.full(2**levels - 1, 32, np.int16)
    held = {0: sample}
    for node in range(len(points)):
        own = held.pop(node, sample[:0])
        if not len(own):
            points[node] = sample[node % len(sample)]
            continue
        points[node] = own[node % len(own)]
        away = np.bitwise_count(own ^ points[node]).astype(np.int16)
        radii[node] = np.median(away)
        near, far = sides(away, radii[node], reach)
        held[2 * node + 1], held[2 * node + 2] = own[near], own[far]
    return points, radii


def sides(away: np.ndarray, radius, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Who belongs to the near and to the far side of a vantage point.

    By the triangle inequality, two fingerprints within ``reach`` bits differ by
    at most ``reach`` in their distance to any vantage point. The sides overlap
    in ``reach`` distances, so such a pair always shares a side.
    """
    low = (reach + 1) // 2
    return away <= radius + reach - low, away > radius - low


def link_group(fps: np.ndarray, reach: int, block_rows: int = 2048) -> tuple[np.ndarray, np.ndarray]:
    """Star links (member, smallest member) of the groups within distinct fingerprints.

    Large sets are split at vantage points as in the outer tree; blocks that no
    vantage point splits are compared in strips, so memory stays bounded.
    """
    out, todo = [], [np.sort(fps)]
    while todo:
        part = todo.pop()
        if len(part) > block_rows:
            away = np.bitwise_count(part ^ part[len(part) // 2]).astype(np.int16)
            near, far = sides(away, np.median(away), reach)
            if max(near.sum(), far.sum()) < 0.9 * len(part):
                todo += [part[near], part[far]]
                continue
        linked = np.zeros(len(part), bool)
        for at in range(0, len(part), 256):
            close = np.bitwise_count(part[at : at + 256, None] ^ part[None]) <= reach
            linked[at : at + 256] = close.sum(axis=1) > 1
        rest = part[linked]
        while len(rest):
            root, frontier, rest = rest[0], rest[:1], rest[1:]
            while len(frontier) and len(rest):
                step, frontier = frontier[:256], frontier[256:]
                hit = (np.bitwise_count(step[:, None] ^ rest[None]) <= reach).any(axis=0)
                found, rest = rest[hit], rest[~hit]
                out.append(np.stack([found, np.full(len(found), root)]))
                frontier = np.concatenate([frontier, found])
    pairs = np.concatenate(out, axis=1) if out else np.zeros((2, 0), np.uint64)
    return pairs[0], pairs[1]


def link_fingerprints(
    distinct: DataFrame, max_bits: int = 2, leaf_rows: int = 4096, sample_rows: int = 65536, max_levels: int = 15
) -> DataFrame:
    """Links ``a``-``b`` that connect all distinct fingerprints ``fp`` within ``max_bits`` bits.

    A vantage-point tree is built over at most ``sample_rows`` fingerprints and
    sent to the tasks (at most 2^``max_levels`` nodes of 10 bytes). Every
    fingerprint goes to each leaf its distance bounds can't rule out; a leaf
    returns spanning links, never all pairs. Leaves that are still large are
    split further inside their task.
    """
    spark = distinct.sparkSession
    ship_library(spark)
    n = distinct.count()
    sample = distinct.orderBy(F.xxhash64("fp"), "fp").limit(sample_rows).collect()
    sample = np.array([r.fp for r in sample], np.int64).view(np.uint64)
    levels = min(max_levels, max(0, math.ceil(math.log(max(n, 1) / leaf_rows) / math.log(1 / 0.6))))
    points, radii = build_tree(sample, levels, max_bits)
    tree = spark.sparkContext.broadcast((points, radii))

    def route(batches):
        points, radii = tree.value
        for batch in batches:
            fps = batch.column("fp").to_numpy(zero_copy_only=False).view(np.uint64)
            node = np.zeros(len(fps), np.int64)
            for _ in range(levels):
                near, far = sides(np.bitwise_count(fps ^ points[node]).astype(np.int16), radii[node], max_bits)
                fps = np.concatenate([fps[near], fps[far]])
                node = np.concatenate([2 * node[near] + 1, 2 * node[far] + 2])
            yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(fps.view(np.int64))], ["leaf", "fp"])

    def link(table: pa.Table) -> pa.Table:
        a, b = link_group(table.column("fp").to_numpy().view(np.uint64), max_bits)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    return distinct.select("fp").mapInArrow(route, "leaf bigint, fp bigint").groupBy("leaf").applyInArrow(link, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by at most ``max_bits`` differing bits.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest ``doc_id`` reachable over any chain of links, the document itself
    included. Equal texts collapse to one fingerprint before the search, so a
    huge group of copies costs one row. Null and empty texts have fingerprint 0
    and link like any other. Repeated rows are returned as often as they come;
    other columns are ignored; an empty table gives an empty result.
    """
    marked = cut_lineage(fingerprints(docs, shingle_words))
    distinct = cut_lineage(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(link_fingerprints(distinct, max_bits), "a", "b")
    placed = distinct.join(roots, distinct.fp == roots.node, "left").select("fp", "first_id", F.coalesce("root", "fp").alias("root"))
    smallest = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = placed.join(smallest, "root").select("fp", "component_id")
    return marked.join(classes, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups over all ``documents``: three-word shingles, up to two differing bits."""
    return near_duplicates(read_table(spark, source_dir, "documents"))
