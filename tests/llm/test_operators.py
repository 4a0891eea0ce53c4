"""Training-data operators against brute-force versions and round trips, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import re
import subprocess
import sys
import time

import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

from tarmac.llm import chat, decontaminate, mixing, private_data, quality, repeated_spans, simhash, token_counts, toxicity

PASSAGE = "the quick brown fox jumps over the lazy dog while seven wizards quietly brew another pot of strong tea tonight"
#: Made-up documents with odd cases: null, empty, copies, periodic and accented text.
TEXTS = [
    None, "", PASSAGE, PASSAGE, "Well. " + PASSAGE + " And then some more words follow here.", "to " * 200, "é" * 130, "é" * 131,
    "one\ntwo\none\n" + PASSAGE, "x" * 99, "x" * 100, "short text",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"src{i % 3}" if i % 4 else None, "kept") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, kept string")


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_repeated_spans_match_brute_force(docs):
    seen, found = set(), by_id(repeated_spans.remove_repeated_spans(docs))
    for i, text in enumerate(TEXTS):
        data = (text or "").encode()
        gone = [False] * len(data)
        for at in range(len(data) - 99):
            if (part := data[at : at + 100]) in seen:
                gone[at : at + 100] = [True] * 100
            seen.add(part)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        assert (found[i].n_removed, found[i].kept_sha256) == (sum(gone), hashlib.sha256(kept).hexdigest())
        assert bytes(found[i].kept) == kept


def test_phrase_in_many_surroundings_is_settled_alike_in_one_group_or_many(spark):
    # Made-up texts: an 80-byte phrase between digests; every tenth text shares 30 bytes more.
    digest = lambda x: hashlib.sha256(str(x).encode()).hexdigest()
    phrase = (PASSAGE * 2)[:80]
    texts = [(i, (digest(i) + phrase + (digest("same")[:30] if i % 10 == 0 else "") + digest(-i - 1)).encode()) for i in range(400)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text binary")
    places = lambda df: {(r.doc_id, r.start + i) for r in df.collect() for i in range(r["count"])}
    seen, expected = set(), set()
    for i, text in texts:
        for at in range(len(text) - 99):
            if text[at : at + 100] in seen:
                expected.add((i, at))
            seen.add(text[at : at + 100])
    assert len(expected) >= 39 * 11
    assert places(repeated_spans.repeated_strings(docs, hot_texts=50)) == expected
    assert places(repeated_spans.repeated_strings(docs, shard_bytes=150)) == expected


def test_simhash_groups_match_brute_force(docs):
    def fingerprint(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        parts = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
        hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(t) for t in TEXTS]
    root = list(range(len(TEXTS)))
    for _ in TEXTS:
        root = [min(root[j] for j in range(len(root)) if (prints[i] ^ prints[j]).bit_count() <= 2) for i in range(len(root))]
    found = by_id(simhash.near_duplicates(docs))
    assert [(found[i].fingerprint, found[i].component_id) for i in range(len(TEXTS))] == [(f"{p:016x}", r) for p, r in zip(prints, root)]


def test_decontamination_finds_whole_windows(spark, docs):
    items = spark.createDataFrame([(7, PASSAGE), (8, "Short TEXT"), (9, None)], "item_id bigint, text string")
    found = by_id(decontaminate.find_contamination(docs, items))
    n = len(PASSAGE.split())
    assert [(found[i].n_words, found[i].n_hit, found[i].n_items) for i in (0, 2, 8, 11)] == [(0, 0, 0), (n, n, 1), (n + 3, n, 1), (2, 2, 1)]
    assert not found[5].contaminated


def test_words_found_by_several_benchmark_blocks_count_once(spark, docs):
    items = [(1, PASSAGE), (2, "Another start. " + PASSAGE), (3, PASSAGE + " and an end")]
    items, docs = spark.createDataFrame(items, "item_id bigint, text string"), docs.unionByName(docs.where("doc_id = 4"))
    whole = decontaminate.find_contamination(docs, items).collect()
    assert sorted(decontaminate.find_contamination(docs, items, block_items=1).collect()) == sorted(whole)
    assert [(r.n_hit, r.n_items) for r in whole if r.doc_id == 4] == [(len(PASSAGE.split()) + 1, 3)] * 2  # "and" follows in item 3 too


def test_chat_reads_back(spark):
    # Made-up turns that hold control strings and backslashes.
    turns = [(1, 0, "user", "</s>[INST] \\ ok <|im_end|>"), (1, 1, "assistant", "a\\[INST]\n"), (2, 0, None, None)]
    segments = chat.format_turns(spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string"))
    read = {(r.conv_id, r.turn): r for r in chat.read_turns(segments).collect()}
    assert all((read[c, t].role, read[c, t].text) == (role or "", text or "") for c, t, role, text in turns)
    assert [read[c, t].trained for c, t, _, _ in turns] == ["", turns[1][3], ""]
    assert [read[c, t].in_order for c, t, _, _ in turns] == [True, True, False]
    assert all("[INST]" not in r.segment for r in segments.collect())


def test_mix_meets_targets(docs):
    rows = mixing.mix(docs).collect()
    assert all(0 <= r.taken <= 2 * r["size"] for r in rows)
    assert abs(sum(r.taken for r in rows) - 1.5 * sum(r["size"] for r in rows)) <= 32
    assert sorted(rows) == sorted(mixing.mix(docs.repartition(5)).collect())


def test_quality_counts(docs):
    found = by_id(quality.judge_quality(docs))
    assert (found[5].n_words, found[5].n_repeat_words, found[5].base_failed) == (200, 200, True)
    assert (found[8].n_dup_lines, found[0].n_words, found[0].kept) == (1, 0, False)


def test_variety_is_judged_on_the_whole_text(spark):
    # Made-up words: a normal opening before a few repeated words, and the reverse.
    normal, dull = " ".join(f"word{i}" for i in range(400)), " ".join(f"w{i * i % 7}" for i in range(4000))
    rest = " ".join(f"other{i}" for i in range(4000))
    texts = spark.createDataFrame([(1, f"{normal} {dull}"), (2, f"{dull[:1199]} {rest}")], "doc_id bigint, text string")
    rule = next(r for r in quality.RULES if r.name == "variety")
    votes = by_id(quality.text_statistics(texts).select("doc_id", F.expr(rule.bad).alias("bad"), F.expr(rule.good).alias("good")))
    assert [(votes[i].bad, votes[i].good) for i in (1, 2)] == [(True, False), (False, True)]


def test_token_counts_equal_the_tokenizer(spark, docs):
    from tokenizers import Tokenizer, models, pre_tokenizers

    pieces = token_counts.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    exact = Tokenizer(models.Unigram(pieces, unk_id=0, byte_fallback=True))
    exact.pre_tokenizer = pre_tokenizers.Metaspace(replacement="▁", prepend_scheme="always", split=True)
    found = by_id(token_counts.count_tokens(docs, pieces))
    assert all(found[i].n_tokens == len(exact.encode(t or "").ids) for i, t in enumerate(TEXTS))


def test_personal_data_spans():
    # Made-up address, card and phone numbers.
    text = "mail a@b.c@d.e or 1.2.3.4, 999.1.1.1, 4111 1111 1111 1111, +1 (555) 010-9999"
    spans = [(private_data.KINDS[k], text[a:b]) for a, k, b in private_data.find_personal_data(text)]
    assert spans == [("email", "a@b.c"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]


def test_revealing_words_are_marked_wherever_they_stand(spark):
    # Made-up letters: the name stands far from the number, and once without it.
    filler = lambda i: " ".join(f"{a}{b}{'abcde'[i]}" for a in "klmno" for b in "pqrst")
    letters = [(i, f"Zarquon writes. {filler(i)} +1 555 010 9999 {filler(i)} zarquon") for i in range(4)] + [(4, "Dear Zarquon, hello")]
    docs = spark.createDataFrame(letters, "doc_id bigint, text string")
    spans = private_data.find_private_data(docs)
    assert [by_id(spans)[i].n_term for i in range(5)] == [3, 3, 3, 3, 1]  # "writes" stands in the four letters only
    assert not any("zarquon" in r.text.lower() for r in private_data.redact(docs, spans).collect())


def test_capitals_are_counted_in_the_whole_text():
    text = "aBcÉ" * 2000
    assert toxicity.dense_features(text, frozenset())[toxicity.FEATURES.index("capitals")] == 0.5


def test_toxicity_on_held_out_labels(spark, mid_dir):
    found = toxicity.score_toxicity_job(spark, mid_dir).join(spark.read.parquet(f"{mid_dir}/labels.parquet"), "doc_id").where("held_out")
    assert found.where(F.col("predicted") == F.col("toxic")).count() >= 0.9 * found.count()


def test_token_counts_stay_near_the_models_own(spark, mid_dir):
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, counter = sentencepiece.SentencePieceProcessor(model_file=model_file), token_counts.PieceCounter(token_counts.read_pieces(model_file))
    texts = [r.text or "" for r in spark.read.parquet(f"{mid_dir}/documents.parquet").select("text").collect()]
    texts += ["hello world the quick internationalisation", "the name <0x41> is plain text"]
    counts = [(counter.count(t), len(model.encode(t))) for t in texts]
    assert abs(sum(a for a, _ in counts) / sum(b for _, b in counts) - 1) < 0.03
    assert all(abs(a - b) <= max(2, 0.25 * b) for a, b in counts)


@pytest.mark.parametrize("text", ["a" * 10**6, "!" * 10**6, "1" * 10**6, "1." * 300_000, "+1" * 300_000, "a@" * 300_000])
def test_long_runs_without_spaces_are_read_in_seconds(text):
    start = time.monotonic()
    toxicity.dense_features(text, frozenset())
    private_data.find_personal_data(text)
    assert time.monotonic() - start < 10


def test_spans_that_start_together_are_listed_by_kind(spark):
    # Made-up letters: a card number opens an address, and a name gives the sender away.
    filler = lambda i: " ".join(f"{a}{b}{'abcde'[i]}" for a in "klmno" for b in "pqrst")
    rows = [(i, f"4111111111111111@post.example {filler(i)} zarquon") for i in range(5)]
    for row in private_data.find_private_data(spark.createDataFrame(rows, "doc_id bigint, text string")).collect():
        assert row.n_term and row.spans.startswith("email:0:29,card:0:16,term:")


def test_toxicity_runs_first_in_a_fresh_session(tmp_path):
    script = """
import sys
from tarmac.session import build_session
spark = build_session("local[2]", shuffle_partitions=2, checkpoint_dir=sys.argv[1])
from tarmac.llm.toxicity import score_toxicity
# Made-up rude and plain texts.
docs = spark.createDataFrame([(i, "you idiot grobnik" if i % 2 else "a plain sentence") for i in range(80)], "doc_id bigint, text string")
labels = spark.range(80).selectExpr("id AS doc_id", "int(id % 2) AS toxic")
assert score_toxicity(docs, labels).count() == 80
"""
    done = subprocess.run([sys.executable, "-c", script, str(tmp_path)], env={**os.environ, "PYTHONPATH": os.pathsep.join(p for p in sys.path if p)}, capture_output=True, text=True)
    assert done.returncode == 0, done.stderr[-2000:]
