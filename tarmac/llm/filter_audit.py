"""What each filter of a cleaning chain removes, in every order the filters could run."""

from __future__ import annotations

import re
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tarmac.session import cut_lineage, ship_library
from tarmac.sources.tables import read_table

#: The filters of a text corpus, by name.
TEXT_FILTERS = {
    "A": "under 50 words",
    "B": "under 65% distinct words",
    "C": "over 5% capital letters A-Z",
    "D": "holds one of # $ % & * |",
    "E": "the same text has a smaller document id",
}
_SYMBOLS = re.compile(rb"[#$%&*|]")
#: All bytes but A-Z, and those that continue a UTF-8 character.
_NO_CAPITALS, _LATER_BYTES = bytes(set(range(256)) - set(range(65, 91))), bytes(range(128, 192))


def _failures(text: bytes) -> int:
    """Which of the filters A to D a text fails, as bits from the lowest."""
    words = text.split()  # at the white space of ASCII only, as these are bytes
    capitals, length = len(text.translate(None, _NO_CAPITALS)), len(text.translate(None, _LATER_BYTES))
    return (
        (len(words) < 50)
        | (100 * len(set(words)) < 65 * len(words)) << 1
        | (100 * capitals > 5 * length) << 2
        | (_SYMBOLS.search(text) is not None) << 3
    )


def text_failures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` (the source, "" for null) and ``failed``, a bit per failed filter of ``TEXT_FILTERS``.

    Copies are found by a 128-bit digest: each digest's smallest id passes filter
    E, and a join on ids, which no group of copies can skew, gives the others away.
    """
    ship_library(docs.sparkSession)

    def judge(batches):
        for batch in batches:
            texts = [t or b"" for t in batch.column("text").to_pylist()]
            columns = [pa.array(map(xxh3_128_digest, texts), pa.binary()), pa.array(map(_failures, texts), pa.int32())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("part"), *columns], ["doc_id", "part", "digest", "failed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.col("text").cast("binary").alias("text"))
    judged = cut_lineage(texts.mapInArrow(judge, f"doc_id {kind}, part string, digest binary, failed int"))
    first = judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copy = F.when(F.col("first").isNull(), 16).otherwise(0)
    return judged.join(first, ["doc_id", "digest"], "left").select("doc_id", "part", F.col("failed").bitwiseOR(copy).alias("failed"))


def positional_popcount(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit ``words`` have each bit set, from the lowest bit.

    Carry-save adders turn three words of one weight into a sum word of that
    weight and a carry word of double the weight, for all 32 bits at once, until
    at most two words of each weight are left to be read bit by bit.
    """
    counts, weight = np.zeros(32, np.int64), 1
    while len(words):
        carries = []
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[: 3 * third].reshape(3, third)
            carries.append(a & b | (a ^ b) & c)
            words = np.concatenate([a ^ b ^ c, words[3 * third :]])
        counts += weight * (words[:, None] >> np.arange(32, dtype=np.uint32) & 1).sum(0, dtype=np.int64)
        words, weight = np.concatenate(carries) if carries else words[:0], 2 * weight
    return counts


def survivors(failures: DataFrame, classes: list[str]) -> DataFrame:
    """Per ``part``, how many documents survive each of the 32 subsets of five filters.

    ``failures`` has ``part``, ``failed`` (a bit per filter) and a boolean column
    for every name in ``classes``. Returns ``part`` and ``counts``: 32 numbers for
    all documents, then 32 for every class. Entry s of them is for the filters
    whose bits are set in s.
    """
    ship_library(failures.sparkSession)
    subsets = np.arange(32)
    # The truth table: bit s of entry f is set if a document that fails the filters f survives the filters s.
    table = ((subsets[:, None] & subsets == 0) << subsets).sum(1).astype(np.uint32)

    def count(batches):
        found = {}
        for batch in batches:
            words, parts = table[batch.column("failed").to_numpy()], batch.column("part").dictionary_encode()
            names, codes = parts.dictionary.to_pylist(), parts.indices.to_numpy()
            members = np.array([np.ones(len(words), bool), *(batch.column(c).to_numpy(zero_copy_only=False) for c in classes)])
            order = np.argsort(codes, kind="stable")
            for name, rows in zip(names, np.split(order, np.cumsum(np.bincount(codes, minlength=len(names)))[:-1])):
                counts = np.concatenate([positional_popcount(words[rows[member[rows]]]) for member in members])
                found[name] = found.get(name, 0) + counts
            if len(found) > 10_000:
                yield _table(found)
                found = {}
        yield _table(found)

    width = 32 * (1 + len(classes))
    partial = failures.select("part", "failed", *classes).mapInArrow(count, "part string, counts array<bigint>")
    totals = partial.groupBy("part").agg(*(F.sum(F.col("counts")[i]).alias(f"n{i}") for i in range(width)))
    return totals.select("part", F.array(*(f"n{i}" for i in range(width))).alias("counts"))


def _table(found: dict[str, np.ndarray]) -> pa.RecordBatch:
    counts = pa.array([v.tolist() for v in found.values()], pa.list_(pa.int64()))
    return pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), counts], ["part", "counts"])


def audit_filters(failures: DataFrame, filters: str, classes: list[str]) -> DataFrame:
    """Effect of every step of every order of five ``filters`` (one letter each), per ``part``.

    Columns: part, filter_order, step, kept, removed, redundant (failing, but
    gone before), unique_fails (failing no other filter), ``<class>_lost``
    (removed members of each class) and shapley (removed by this filter, added up
    over all orders). All follow from the subset counts of ``survivors``, which
    also says what ``failures`` must hold. An empty table gives an empty result.
    """
    if len(filters) != 5:
        raise ValueError("the subsets of exactly five filters are counted")
    orders = np.array(list(permutations(range(5))))
    after = np.cumsum(1 << orders, axis=1).ravel()
    own = orders.ravel()
    before, names = after - (1 << own), ["".join(filters[i] for i in order) for order in orders for _ in order]
    columns = ["kept", "removed", "redundant", "unique_fails", *(f"{c}_lost" for c in classes), "shapley"]

    def report(batches):
        for batch in batches:
            for part, flat in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist()):
                counts = np.array(flat).reshape(-1, 32)
                left, lost = counts[0], counts[:, before] - counts[:, after]
                shares = np.array([lost[0][own == i].sum() for i in range(5)])
                failing, unique = left[0] - left[1 << own], left[31 ^ 1 << own] - left[31]
                values = [left[after], lost[0], failing - lost[0], unique, *lost[1:], shares[own]]
                steps = pa.array(np.tile(np.arange(1, 6, dtype=np.int32), len(orders)))
                yield pa.RecordBatch.from_arrays([pa.array([part] * len(own)), pa.array(names), steps, *map(pa.array, values)], ["part", "filter_order", "step", *columns])

    kinds = ", ".join(f"{c} bigint" for c in columns)
    return survivors(failures, classes).mapInArrow(report, f"part string, filter_order string, step int, {kinds}")


def audit_text_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``audit_filters`` for ``TEXT_FILTERS`` over ``docs``, with the good and toxic documents that ``labels`` marks.

    Null texts count as empty and null sources as "". Repeated rows count each
    time; a document is good or toxic if any of its label rows says so.
    """
    marks = labels.groupBy("doc_id").agg(*(F.max(F.col(c) == 1).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))))
    marked = text_failures(docs).join(marks, "doc_id", "left").fillna(False, ["good", "toxic"])
    return audit_filters(marked, "".join(TEXT_FILTERS), ["good", "toxic"])


def audit_text_filters_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The audit over all ``documents`` and ``labels``."""
    return audit_text_filters(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"))
