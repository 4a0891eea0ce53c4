"""Find benchmark passages in a corpus with an FM-index per shard of documents."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.simhash import LOWER
from tarmac.session import ship_library
from tarmac.sources.tables import read_table

#: Digits, letters (A-Z lower-cased) and all bytes of non-ASCII characters stay; the rest separates words.
WORD_BYTES = bytes(c if chr(c).isascii() and chr(c).isalnum() or c > 127 else 32 for c in LOWER)


def split_words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


class FMIndex:
    """Counts and places of word sequences in a sequence of word numbers.

    The text is sorted by suffix (by doubling the compared length), its
    Burrows-Wheeler transform is kept as a wavelet matrix, and every
    ``sample``-th text position is stored at its suffix. ``text`` holds
    numbers from 1 to ``largest``; a 0 is put at its end.
    """

    def __init__(self, text: np.ndarray, largest: int, sample: int = 8):
        text = np.append(text, 0).astype(np.int64)
        n = len(text)
        rank = np.unique(text, return_inverse=True)[1]
        step = 1
        while True:
            after = np.zeros(n, np.int64)
            after[: n - step] = rank[step:] + 1
            key = rank * (n + 1) + after
            order = np.argsort(key, kind="stable")
            rank = np.empty(n, np.int64)
            rank[order] = np.cumsum(np.append(0, np.diff(key[order]) != 0))
            step *= 2
            if rank.max() == n - 1 or step >= n:
                break
        bwt = text[order - 1]
        self.n, self.bits = n, max(1, largest.bit_length())
        self.first = np.append(0, np.cumsum(np.bincount(text, minlength=2**self.bits)))
        self.levels = []
        for bit in range(self.bits - 1, -1, -1):
            ones = (bwt >> bit) & 1
            self.levels.append(np.append(0, np.cumsum(ones)))
            bwt = np.concatenate([bwt[ones == 0], bwt[ones == 1]])
        self.bottom = bwt
        self.sampled = order % sample == 0
        self.samples = order[self.sampled]
        self.sample_rank = np.append(0, np.cumsum(self.sampled))

    def rank(self, symbol: np.ndarray, upto: np.ndarray) -> np.ndarray:
        """How often each symbol stands before a place of the transform."""
        low, high = np.zeros_like(upto), upto
        for level, ones in enumerate(self.levels):
            bit = (symbol >> (self.bits - 1 - level)) & 1
            zeros = self.n - ones[-1]
            low, high = (np.where(bit, zeros + ones[x], x - ones[x]) for x in (low, high))
        return high - low

    def symbol(self, row: np.ndarray) -> np.ndarray:
        value = np.zeros_like(row)
        for ones in self.levels:
            bit = ones[row + 1] - ones[row]
            row = np.where(bit, self.n - ones[-1] + ones[row], row - ones[row])
            value = value * 2 + bit
        return value

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the suffixes that begin with each phrase (padded on the right), by backward search."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.n)
        for at in range(phrases.shape[1] - 1, -1, -1):
            go = np.flatnonzero((at < lengths) & (low < high))
            symbol = phrases[go, at]
            start = self.first[symbol]
            low[go], high[go] = start + self.rank(symbol, low[go]), start + self.rank(symbol, high[go])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes: walk back to a sampled one and count the steps."""
        where, steps, open_ = np.zeros(len(rows), np.int64), 0, np.arange(len(rows))
        rows = rows.copy()
        while len(open_):
            now = rows[open_]
            done = self.sampled[now]
            where[open_[done]] = self.samples[self.sample_rank[now[done]]] + steps
            open_, now = open_[~done], now[~done]
            symbol = self.symbol(now)
            rows[open_] = self.first[symbol] + self.rank(symbol, now)
            steps += 1
        return where


class Phrases:
    """Windows of benchmark items as word numbers, ready to be searched."""

    def __init__(self, items: list[tuple[object, bytes | None]], width: int):
        self.vocabulary: dict[bytes, int] = {}
        windows: dict[tuple[int, ...], set] = {}
        for item_id, text in items:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 2) for w in split_words(text)]
            for at in range(max(1, len(ids) - width + 1) if ids else 0):
                windows.setdefault(tuple(ids[at : at + width]), set()).add(item_id)
        self.owners = list(windows.values())
        self.lengths = np.array([len(w) for w in windows], np.int64)
        self.shortest = int(self.lengths.min()) if windows else 0
        self.table = np.zeros((len(windows), width), np.int64)
        for row, window in enumerate(windows):
            self.table[row, : len(window)] = window

    def find(self, texts: list[bytes | None]) -> Iterator[tuple[int, np.ndarray, set]]:
        """Word count, hit intervals (rows of start and end, in words) and matching items of each document of a shard.

        Only runs of benchmark words that are long enough for the shortest window
        can hold one, so only they enter the index; 1 stands between them.
        """
        known, counts, runs, origin, base = self.vocabulary.get, [], [], [], 0
        for text in texts:
            ids = np.array([known(w, 0) for w in split_words(text)], np.int64)
            edges = np.flatnonzero(np.diff(np.concatenate([[0], ids != 0, [0]])))
            for start, end in edges.reshape(-1, 2)[np.diff(edges.reshape(-1, 2), axis=1)[:, 0] >= max(1, self.shortest)]:
                runs += [ids[start:end], [1]]
                origin.append(np.arange(base + start, base + end + 1))
            counts.append(len(ids))
            base += len(ids) + 1
        ends = np.cumsum(np.array(counts, np.int64) + 1)
        hit, items = np.zeros(base + 1, np.int64), [set() for _ in texts]
        if runs and len(self.lengths):
            index, origin = FMIndex(np.concatenate(runs), len(self.vocabulary) + 1), np.concatenate(origin)
            low, high = index.search(self.table, self.lengths)
            found = high - low
            phrase = np.repeat(np.arange(len(found)), found)
            rows = np.arange(found.sum()) - np.repeat(np.cumsum(found) - found, found) + low[phrase]
            at = origin[index.locate(rows)]
            np.add.at(hit, at, 1)
            np.add.at(hit, at + self.lengths[phrase], -1)
            for doc, row in np.unique(np.stack([np.searchsorted(ends, at, side="right"), phrase]), axis=1).T:
                items[doc] |= self.owners[row]
        edges = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(hit) > 0, [0]]))).reshape(-1, 2)
        cuts = np.searchsorted(edges[:, 0], np.append(0, ends))
        for doc, (end, n, own) in enumerate(zip(ends, counts, items)):
            yield n, edges[cuts[doc] : cuts[doc + 1]] - (end - 1 - n), own


def covered(intervals: Column) -> Column:
    """How many words lie in at least one of the intervals (``a`` to before ``b``)."""
    start = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("end"))
    step = lambda acc, x: F.struct(
        (acc.n + F.greatest(F.lit(0), x.b - F.greatest(acc.end, x.a))).alias("n"), F.greatest(acc.end, x.b).alias("end"))
    return F.aggregate(F.sort_array(intervals), start, step).n


def find_contamination(docs: DataFrame, benchmark: DataFrame, width: int = 13, share: float = 0.05, block_items: int = 20000) -> DataFrame:
    """Mark documents that contain passages of a benchmark.

    Words are lower-cased runs of letters, digits and non-ASCII characters. Every
    ``width`` consecutive words of an item are a window; a shorter item is one
    window. Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside occurring
    windows), ``n_items``, ``items_sha256`` (of the matching item ids as sorted
    text, comma-joined) and ``contaminated``: ``n_hit`` reaches ``share`` of the words.

    The benchmark is a stated query set: a task gets the windows of one block of
    ``block_items`` items, and each batch of documents is one shard with an index of its
    own. With several blocks the documents are read once for each, and their hits are
    put together before words are counted. Null and empty texts have no words and are clean, as all are if the
    benchmark is empty. Repeated rows are judged alike; other columns are ignored.
    """
    spark = docs.sparkSession
    ship_library(spark)
    rows = benchmark.select("item_id", F.col("text").cast("binary").alias("text")).distinct().toLocalIterator()
    blocks, block = [], []
    for row in rows:
        block.append((row.item_id, bytes(row.text) if row.text is not None else None))
        if len(block) == block_items:
            blocks.append(spark.sparkContext.broadcast(block))
            block = []
    if block or not blocks:
        blocks.append(spark.sparkContext.broadcast(block))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def search(block):
        def mark(batches):
            phrases = Phrases(block.value, width)
            for batch in batches:
                found = phrases.find(batch.column("text").cast(pa.binary()).to_pylist())
                rows = [(n, [{"a": a, "b": b} for a, b in hits.tolist()], [str(i) for i in items]) for n, hits, items in found]
                columns = zip(*rows) if rows else [[]] * 3
                arrays = [pa.array(c, t) for c, t in zip(columns, types)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("version"), *arrays], names)

        return texts.mapInArrow(mark, schema)

    names = ["doc_id", "version", "n_words", "hits", "items"]
    types = [pa.int64(), pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])), pa.list_(pa.string())]
    schema = f"doc_id {kind}, version bigint, n_words bigint, hits array<struct<a:bigint,b:bigint>>, items array<string>"
    texts = docs.select("doc_id", F.xxhash64("text").alias("version"), "text")
    found = reduce(DataFrame.unionByName, map(search, blocks))
    if len(blocks) > 1:
        together = lambda c: F.flatten(F.collect_list(c)).alias(c)
        found = found.groupBy("doc_id", "version", "n_words").agg(together("hits"), together("items"), F.count(F.lit(1)).alias("rows"))
        found = found.withColumn("row", F.explode(F.sequence(F.lit(1), F.expr(f"rows div {len(blocks)}"))))
    items = F.sort_array(F.array_distinct("items"))
    marked = found.select(
        "doc_id", "n_words", covered(F.col("hits")).alias("n_hit"), F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
    )
    return marked.withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") / F.col("n_words") >= share))


def find_contamination_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """All ``documents`` searched for 13-word passages of ``benchmark``."""
    return find_contamination(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
