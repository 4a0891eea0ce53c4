"""Filter audit against a plain replay of every filter order, on small made-up documents."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import numpy as np

from tarmac.llm.filter_audit import audit_text_filters, positional_popcount

PLAIN = " ".join(f"word{i}" for i in range(60))
#: Made-up texts that fail the filters in many combinations.
TEXTS = [
    None, "", PLAIN, PLAIN, PLAIN + " # ", "to " * 80, "TO " * 80, "LOUD " + PLAIN, "SHORT #", PLAIN.upper(), "", "é" * 40,
    PLAIN.replace(" ", " "), " \n\t".join(PLAIN.split()), "A" * 5 + "b" * 95, "A" * 6 + "b" * 94, "x | y " * 4000, PLAIN,
]


def rows_of(docs, labels):
    """Replay: apply the filters one after another in all orders."""
    texts = {}
    for doc_id, text, *_ in sorted(docs):
        texts.setdefault(text or "", doc_id)

    def failures(doc_id, text):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        return {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": texts[text] < doc_id,
        }

    found, totals = {}, Counter()
    for part in {d[2] or "" for d in docs}:
        judged = [(d[0], failures(d[0], d[1])) for d in docs if (d[2] or "") == part]
        for order in permutations("ABCDE"):
            left = judged
            for step, name in enumerate(order, 1):
                gone = [d for d, f in left if f[name]]
                left = [(d, f) for d, f in left if not f[name]]
                failing = [f for _, f in judged if f[name]]
                found[part, "".join(order), step] = (
                    len(left), len(gone), len(failing) - len(gone), sum(sum(f.values()) == 1 for f in failing),
                    sum(labels.get(d, (0, 0))[0] == 1 for d in gone), sum(labels.get(d, (0, 0))[1] == 1 for d in gone), name,
                )
                totals[part, name] += len(gone)
    return {k: (*v[:-1], totals[k[0], v[-1]]) for k, v in found.items()}


def test_audit_equals_a_replay_of_all_orders(spark):
    docs = [(i, t, ["web", "books", None, ""][i % 4], "kept") for i, t in enumerate(TEXTS)]
    labels = {i: (i % 2, int(i % 3 == 0)) for i in range(0, len(TEXTS), 2)} | {5: (None, 1)}
    found = audit_text_filters(
        spark.createDataFrame(docs, "doc_id bigint, text string, source string, part string").repartition(3),
        spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id bigint, quality int, toxic int"),
    )
    assert found.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert {tuple(r[:3]): tuple(r[3:]) for r in found.collect()} == rows_of(docs, labels)


def test_audit_of_an_empty_table_is_empty(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, source string")
    assert audit_text_filters(docs, spark.createDataFrame([], "doc_id bigint, quality int, toxic int")).count() == 0


def test_positional_popcount_counts_every_bit():
    random = np.random.default_rng(7)
    for size in (0, 1, 2, 3, 4, 10, 1000, 4097):
        words = random.integers(0, 2**32, size, dtype=np.uint32)
        assert positional_popcount(words).tolist() == [int((words >> np.uint32(b) & 1).sum()) for b in range(32)]
