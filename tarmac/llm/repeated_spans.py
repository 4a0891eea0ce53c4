"""Remove byte spans that repeat across a corpus, found by merging Burrows-Wheeler transforms."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.session import cut_lineage, ship_library
from tarmac.sources.tables import read_table

#: Bytes of the anchors that bring equal strings together.
GRAM = 40
#: Documents are cut into pieces of this size; positions in a piece fit 20 bits.
PIECE = 1 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD6E8FEB86659FD93


def _powers(base: int) -> np.ndarray:
    """base^0 ... base^PIECE, modulo 2^64."""
    factors = np.full(PIECE + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


_POWERS, _INVERSES = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


def _scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(29))


def _sums(data: np.ndarray) -> np.ndarray:
    """Sums of which the difference of two, divided by a power of the base, is a hash of the bytes between."""
    table = _scramble(np.arange(1, 257, dtype=np.uint64) * np.uint64(3) * _MIX)
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(table[data] * _POWERS[: len(data)], dtype=np.uint64)])


def string_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A hash of each ``width``-byte string."""
    total = _sums(data)
    return _scramble((total[width:] - total[:-width]) * _INVERSES[: len(data) - width + 1])


def anchored_runs(data: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Runs of consecutive ``width``-byte strings that share an anchor.

    The anchor of a string is its ``GRAM``-byte part of least hash, the leftmost of
    equals. It depends on the string alone, so equal strings have equal anchors.
    Returns start, number of strings, anchor hash and a hash of all bytes of each run.
    """
    if len(data) < width:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    total = _sums(data)
    low = np.uint64(PIECE - 1)
    grams = _scramble((total[GRAM:] - total[:-GRAM]) * _INVERSES[: len(data) - GRAM + 1])
    least = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
    span, window = 1, width - GRAM + 1
    while span * 2 <= window:
        least, span = np.minimum(least[:-span], least[span:]), span * 2
    if window > span:
        least = np.minimum(least[: span - window], least[window - span :])
    start = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    count = np.diff(np.append(start, len(least)))
    whole = _scramble((total[start + count + width - 1] - total[start]) * _INVERSES[start] + count.astype(np.uint64))
    return start, count, least[start] & ~low, whole


def _joined(doc: np.ndarray, start: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, ...]:
    """Put adjoining runs of a document together; rows are sorted by document and start."""
    if not len(doc):
        return doc, start, count
    first = np.flatnonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + count[:-1])]))
    return doc[first], start[first], np.add.reduceat(count, first)


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Sort all suffixes of a text whose last symbol is its only 0."""
    rank, n, step = text.astype(np.int64), len(text), 1
    for _ in range(3):  # eight symbols at once, as far as they fit
        if int(rank.max()) >= 1 << 31:
            break
        after = np.zeros(n, np.int64)
        after[: max(0, n - step)] = rank[step:]
        rank, step = rank * (int(rank.max()) + 1) + after, step * 2
    while True:
        order = np.argsort(rank)
        key = rank[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.concatenate([[0], key[1:] != key[:-1]]))
        if rank[order[-1]] == n - 1:
            return order
        after = np.zeros(n, np.int64)
        after[: max(0, n - step)] = rank[step:] + 1
        rank, step = rank * (n + 1) + after, step * 2


def repeated_intervals(shards: list[np.ndarray], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge the transforms of several texts up to common prefixes of ``width`` symbols.

    Only the shards' own suffixes are sorted. The merge starts from any interleaving
    and refines it: reading the transforms in the present order and dealing the
    rows out by what was read sorts them by that much more. The transforms hold the
    two symbols before a suffix, so ``width`` must be even. A row opens an interval where its symbol, or the interval it came from, differs from the row
    before. Returns shard, position and interval of every suffix in merged order.
    """
    orders = [suffix_order(text) for text in shards]
    wide = [text.astype(np.uint16) for text in shards]
    transforms = [text[order - 2] * np.uint16(256) + text[order - 1] for text, order in zip(wide, orders)]
    source = np.repeat(np.arange(len(shards), dtype=np.int32), [len(t) for t in shards])
    interval = np.zeros(len(source), np.int32)
    symbols = np.empty(len(source), np.uint16)
    for _ in range(width // 2):
        for number, transform in enumerate(transforms):
            symbols[source == number] = transform
        dealt = np.argsort(symbols, kind="stable")
        source, interval, symbols = source[dealt], interval[dealt], symbols[dealt]
        opens = (symbols[1:] != symbols[:-1]) | (interval[1:] != interval[:-1])
        interval = np.concatenate([[0], np.cumsum(opens, dtype=np.int32)]).astype(np.int32)
    position = np.empty(len(source), np.int64)
    for number, order in enumerate(orders):
        position[source == number] = order
    return source, position, interval


def later_strings(texts: list[bytes], doc: np.ndarray, start: np.ndarray, width: int, shard_bytes: int) -> tuple[np.ndarray, ...]:
    """Of the ``width``-byte strings in the given texts, those that also start earlier: document, start, count."""
    sizes = np.array([len(t) for t in texts])
    shard_of = np.cumsum(sizes) * max(2, -(-int(sizes.sum()) // shard_bytes)) // (int(sizes.sum()) + 1)
    # 0 ends a shard and 1 a text. UTF-8 leaves 13 byte values unused, so the others fit below 256.
    used = np.bincount(np.frombuffer(b"".join(texts), np.uint8), minlength=256) > 0
    symbol = (np.cumsum(used) + 1).astype(np.uint8)
    shards, docs, places = [], [], []
    for number in np.unique(shard_of):
        own = np.flatnonzero(shard_of == number)
        room = sizes[own] + 1
        data = symbol[np.frombuffer(b"\0".join(texts[i] for i in own) + b"\0", np.uint8)]
        data[np.cumsum(room) - 1] = 1
        inside = np.arange(len(data)) - np.repeat(np.cumsum(room) - room, room)
        data[-1] = 0
        shards.append(data)
        docs.append(np.repeat(doc[own], room))
        places.append(np.where(inside + width < np.repeat(room, room), inside + np.repeat(start[own], room), -1))
    source, position, interval = repeated_intervals(shards, width)
    offset = np.cumsum([0] + [len(s) for s in shards])[source] + position
    d, p = np.concatenate(docs)[offset], np.concatenate(places)[offset]
    whole = p >= 0
    d, p, interval = d[whole], p[whole], interval[whole]
    size = np.bincount(interval)
    twice = size[interval] > 1
    d, p, interval = d[twice], p[twice], interval[twice]
    order = np.lexsort((p, d, interval))
    d, p, interval = d[order], p[order], interval[order]
    later = np.concatenate([[False], interval[1:] == interval[:-1]])[: len(d)]
    d, p = d[later], p[later]
    order = np.lexsort((p, d))
    return _joined(d[order], p[order], np.ones(len(order), np.int64))


def _groups(batches, columns: list[str], least: int):
    """Batches of at least ``least`` rows or bytes that never split a ``key``; input is sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column("key").to_numpy(zero_copy_only=False)
        cut = int(np.searchsorted(keys, keys[-1]))
        if sum(b.nbytes for b in held) + batch.nbytes >= least and (cut or held and held[-1].column("key")[-1].as_py() != keys[-1]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)]).select(columns)
            held = []
            batch = batch.slice(cut)
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held).select(columns)


SPANS = ["doc_id", "start", "count"]


def _spans(doc, start, count, key=None, hot=None) -> pa.RecordBatch:
    arrays = [pa.array(np.asarray(x, np.int64)) for x in (doc, start, count)]
    if key is None:
        return pa.RecordBatch.from_arrays(arrays, SPANS)
    return pa.RecordBatch.from_arrays([*arrays, key, hot], [*SPANS, "key", "hot"])


def repeated_strings(docs: DataFrame, width: int = 100, shard_bytes: int = 1 << 17, hot_texts: int = 5000) -> DataFrame:
    """Starts of all ``width``-byte strings that also start earlier, as ``doc_id``, ``start``, ``count``.

    ``docs`` has an integer ``doc_id`` and the ``text`` as bytes.

    1. Documents are cut into runs of strings with a common anchor. A run equal to
       an earlier one of its batch is settled at once, so copies cost little.
    2. Runs meet by anchor. Equal runs are settled by their hash; anchors with one
       run hold nothing that repeats and end here.
    3. Different runs with the same anchor get their text. Their texts form shards
       whose transforms are merged to find common strings.
    4. Anchors with over ``hot_texts`` runs, as in a phrase that stands in very many
       surroundings, would fill one task. Their strings meet by a hash of all their
       bytes instead, so equal ones still meet and different ones part.
    """
    spark = docs.sparkSession
    ship_library(spark)

    def cut(batches):
        for batch in batches:
            ids, parts = batch.column("doc_id").to_pylist(), []
            for row in np.unique(np.array(ids, np.int64), return_index=True)[1]:
                data = np.frombuffer(batch.column("text")[int(row)].as_py() or b"", np.uint8)
                for at in range(0, max(1, len(data) - width + 1), PIECE - width + 1):
                    start, count, key, whole = anchored_runs(data[at : at + PIECE], width)
                    parts.append((np.full(len(start), ids[row], np.int64), start + at, count, key, whole))
            if not parts:
                continue
            doc, start, count, key, whole = (np.concatenate(x) for x in zip(*parts))
            _, first, which = np.unique(whole, return_index=True, return_inverse=True)
            new = first[which] == np.arange(len(which))
            sure = _joined(doc[~new], start[~new], count[~new])
            columns = [np.concatenate([a[new], b]) for a, b in zip((doc, start, count), sure)]
            known = np.concatenate([np.zeros(new.sum(), bool), np.ones(len(sure[0]), bool)])
            spread = _scramble(sure[0].astype(np.uint64) ^ (sure[1].astype(np.uint64) << np.uint64(32)))
            keys = np.concatenate([key[new], spread]).view(np.int64)
            wholes = np.concatenate([whole[new], np.zeros(len(sure[0]), np.uint64)]).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*columns, keys, wholes, known)], [*SPANS, "key", "whole", "known"])

    def meet(batches):
        for table in _groups(batches, [*SPANS, "key", "whole", "known"], 1 << 23):
            doc, start, count, key, whole, known = (table.column(c).to_numpy() for c in table.column_names)
            order = np.lexsort((start, doc, whole, known, key))
            same = [x[order] for x in (key, whole, doc, start)]
            once = np.concatenate([[True], np.any([x[1:] != x[:-1] for x in same], axis=0)])  # a repeated row counts once
            doc, start, count, key, whole, known = (x[order][once] for x in (doc, start, count, key, whole, known))
            new_key = np.concatenate([[True], (key[1:] != key[:-1]) | (known[1:] != known[:-1])])
            first = (new_key | np.concatenate([[True], whole[1:] != whole[:-1]])) & ~known
            texts = np.add.reduceat(first.astype(np.int64), np.flatnonzero(new_key))[np.cumsum(new_key) - 1]
            out = ~first | (texts > 1)
            yield _spans(doc[out], start[out], count[out], pa.array(key[out], mask=~first[out]), pa.array(texts[out] > hot_texts))

    def fetch(batches):
        for batch in batches:
            rows = []
            for doc, text, runs in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "runs"))):
                for r in runs or ():
                    rows.append((r["key"], doc, r["start"], text[r["start"] : r["start"] + r["count"] + width - 1]))
            columns = list(zip(*rows)) if rows else [[]] * 4
            types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["key", "doc_id", "start", "piece"])

    def single(batches):
        for batch in batches:
            for doc, text, runs in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "runs"))):
                data = np.frombuffer(text, np.uint8)
                keys = np.concatenate([string_hashes(data[r["start"] : r["start"] + r["count"] + width - 1], width) for r in runs])
                start = np.concatenate([np.arange(r["start"], r["start"] + r["count"]) for r in runs])
                arrays = [pa.array(x) for x in (np.full(len(start), doc, np.int64), start, keys.view(np.int64))]
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "start", "key"])

    def merge(batches):
        for table in _groups(batches, ["doc_id", "start", "piece"], 1 << 18):
            doc, start = table.column("doc_id").to_numpy(), table.column("start").to_numpy()
            yield _spans(*later_strings(table.column("piece").to_pylist(), doc, start, width, shard_bytes))

    span = "doc_id bigint, start bigint, count bigint"
    runs = docs.mapInArrow(cut, f"{span}, key bigint, whole bigint, known boolean")
    met = cut_lineage(runs.repartition("key").sortWithinPartitions("key").mapInArrow(meet, f"{span}, key bigint, hot boolean"))
    gathered = lambda runs: runs.groupBy("doc_id").agg(F.collect_list(F.struct("start", "count", "key")).alias("runs"))
    open_, hot = gathered(met.where("key IS NOT NULL AND NOT hot")), met.where("key IS NOT NULL AND hot")
    pieces = docs.join(open_, "doc_id", "left").select("doc_id", "text", "runs").mapInArrow(fetch, "key bigint, doc_id bigint, start bigint, piece binary")
    merged = pieces.repartition("key").sortWithinPartitions("key").mapInArrow(merge, span)
    found = met.where("key IS NULL").select(*SPANS).unionByName(merged)
    if hot.isEmpty():
        return found
    strings = cut_lineage(docs.join(gathered(hot), "doc_id").select("doc_id", "text", "runs").mapInArrow(single, "doc_id bigint, start bigint, key bigint"))
    firsts = strings.groupBy("key").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    later = strings.join(firsts, "key").where(F.struct("doc_id", "start") != F.col("first"))
    return found.unionByName(later.select("doc_id", "start", F.lit(1).cast("bigint").alias("count")))


def remove_repeated_spans(docs: DataFrame, width: int = 100) -> DataFrame:
    """Remove every byte covered by a ``width``-byte string that also starts earlier.

    Earlier means a smaller ``doc_id``, or a smaller start in the same document.
    Strings are judged on the text as given and never cross documents. Returns
    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs),
    ``kept_sha256`` and ``kept`` (the remaining bytes; a cut may split a character).

    Null text counts as empty. ``doc_id`` must be an integer; repeated rows count
    as one document. Other columns are ignored; an empty table gives an empty result.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    spans = repeated_strings(docs, width).groupBy("doc_id").agg(F.collect_list(F.struct("start", "count")).alias("spans"))

    def remove(batches):
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                kept, end, removed, n = [], 0, 0, 0
                for a, b in sorted((s["start"], s["start"] + s["count"] + width - 1) for s in spans or ()):
                    if a > end or not n:
                        kept.append(text[end:a])
                        n += 1
                        end = a
                    removed += max(0, b - end)
                    end = max(end, b)
                kept = b"".join([*kept, text[end:]])
                rows.append((len(text), removed, n, hashlib.sha256(kept).hexdigest(), kept))
            columns = list(zip(*rows)) if rows else [[]] * 5
            types = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array(c, t) for c, t in zip(columns, types)]],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
            )

    schema = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary"
    return docs.join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(remove, schema)


def remove_repeated_spans_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sizes and digests of all ``documents`` without their repeated 100-byte strings."""
    return remove_repeated_spans(read_table(spark, source_dir, "documents")).drop("kept")
