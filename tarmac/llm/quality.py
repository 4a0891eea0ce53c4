"""Quality filtering by weak supervision: rules vote, their accuracies are estimated, a posterior decides."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.words import let, words
from tarmac.session import cut_lineage
from tarmac.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """Votes bad (-1) where ``bad`` holds, good (1) where ``good`` holds, else abstains (0)."""

    name: str
    bad: str
    good: str


RULES = (
    Rule("symbols", "n_symbols > 0.1 * n_words", "false"),
    Rule("capitals", "n_capitals > 0.4 * word_chars", "false"),
    Rule("repeats", "n_repeat_words > 0.25 * n_words", "false"),
    Rule("lines", "n_dup_lines > 0.3 * n_lines AND n_dup_lines > 2", "false"),
    Rule("word_length", "word_chars < 2.5 * n_words OR word_chars > 14 * n_words", "false"),
    Rule("variety", "n_distinct_words < 0.2 * n_words", "n_distinct_words > 0.4 * n_words"),
    Rule("endings", "n_stops = 0 AND n_words > 400", "false"),
)

#: What a vote is worth before any document is seen: its share among good and among bad documents.
#: A rule finds one kind of junk, so it misses most bad documents but is seldom wrong about a good one.
PRIOR = {1: (0.3, 0.2), 0: (0.69, 0.69), -1: (0.01, 0.11)}


def repeated_window_words(tokens: Column, width: int = 8) -> Column:
    """How many words lie in a window of ``width`` words that occurs twice or more."""
    windows = F.when(
        F.size(tokens) > width,
        F.transform(F.sequence(F.lit(1), F.size(tokens) - width + 1), lambda i: F.xxhash64(F.slice(tokens, i, width))),
    )

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def union(rows: Column) -> Column:
            twice = F.filter(rows, lambda r, j: (F.get(rows, j - 1).h == r.h) | (F.get(rows, j + 1).h == r.h))
            starts = F.sort_array(F.transform(twice, lambda r: r.i))
            total = F.aggregate(
                starts,
                F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
                lambda acc, i: F.struct((acc.n + i + width - F.greatest(acc.end, i)).alias("n"), (i + width).alias("end")),
            )
            return total.n

        return let(placed, union)

    return let(
        windows, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0)
    )


def distinct_in_blocks(tokens: Column, width: int = 400) -> Column:
    """Distinct words of each ``width`` consecutive words, added up: unlike those of the whole text, their share doesn't fall with its length."""
    blocks = F.sequence(F.lit(0), F.greatest(F.size(tokens) - 1, F.lit(0)), F.lit(width))
    return F.aggregate(blocks, F.lit(0), lambda n, at: n + F.size(F.array_distinct(F.slice(tokens, at + 1, width))))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts per document that the rules read; words are runs of non-white-space."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^ \t-\r]"))
    count = lambda pattern: F.regexp_count("text", F.lit(pattern))
    return (
        docs.select("doc_id", text.alias("text"))
        .withColumns({"tokens": words(F.col("text")), "lines": lines})
        .select(
            "doc_id",
            F.size("tokens").cast("bigint").alias("n_words"),
            F.length(F.array_join("tokens", "")).cast("bigint").alias("word_chars"),
            count(r"[#*$%&|<>]").cast("bigint").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
            F.coalesce(repeated_window_words(F.col("tokens")), F.lit(0)).cast("bigint").alias("n_repeat_words"),
            F.size("lines").alias("n_lines"),
            count(r"\p{Lu}").alias("n_capitals"),
            count(r"[.!?][ \n]").alias("n_stops"),
            distinct_in_blocks(F.col("tokens")).alias("n_distinct_words"),
        )
    )


def estimate_rules(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 50, weight: float = 5.0) -> tuple[float, list[dict[int, float]]]:
    """Expectation-maximisation over counted vote patterns, without labels.

    Returns the log odds of a good document and, per rule and vote, what the vote
    adds to them. Rules start with the shares in ``PRIOR``, which count as
    ``weight`` documents of each class; this settles small tables and keeps the
    two classes from changing places.
    """
    n_rules = len(patterns[0][0]) if patterns else 0
    odds, gains = 0.0, [{v: math.log(good / bad) for v, (good, bad) in PRIOR.items()} for _ in range(n_rules)]
    for _ in range(rounds):
        good = [1 / (1 + math.exp(-min(50, max(-50, odds + sum(g[v] for g, v in zip(gains, p)))))) for p, _ in patterns]
        n_good = sum(q * n for q, (_, n) in zip(good, patterns))
        n_bad = sum((1 - q) * n for q, (_, n) in zip(good, patterns))
        odds = math.log((n_good + weight * 0.7) / (n_bad + weight * 0.3))
        for j in range(n_rules):
            for v, (share_good, share_bad) in PRIOR.items():
                up = sum(q * n for q, (p, n) in zip(good, patterns) if p[j] == v) + weight * share_good
                down = sum((1 - q) * n for q, (p, n) in zip(good, patterns) if p[j] == v) + weight * share_bad
                gains[j][v] = math.log(up / (n_good + weight)) - math.log(down / (n_bad + weight))
    return odds, gains


def judge_quality(docs: DataFrame, threshold: float = 0.5, min_words: int = 20, max_repeated: float = 0.3) -> DataFrame:
    """Decide which documents to keep.

    Returns ``doc_id``, the counts ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` and ``n_repeat_words``, ``base_failed`` (under ``min_words``
    words, or more than ``max_repeated`` of them in repeated eight-word windows),
    ``kept`` and ``quality``, the posterior probability that the document is
    good. A document is kept if it passes the base rules and its posterior
    reaches ``threshold``. Null and empty texts have no words and fail. Repeated
    rows are judged alike; an empty table gives an empty result.

    Only counted vote patterns, at most three to the number of rules, reach the
    process that estimates the rules. They cover all documents that pass the base
    rules; the others are decided and would only teach the estimate one kind of junk.
    """
    vote = lambda r: F.when(F.expr(r.bad), -1).when(F.expr(r.good), 1).otherwise(0)
    voted = text_statistics(docs).withColumn("votes", F.array(*[vote(r) for r in RULES]))
    voted = cut_lineage(voted.drop("n_lines", "n_capitals", "n_stops", "n_distinct_words"))
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") / F.greatest(F.col("n_words"), F.lit(1)) > max_repeated)
    rows = voted.where(~failed).groupBy("votes").count().collect()
    odds, gains = estimate_rules(sorted((tuple(r.votes), r["count"]) for r in rows))
    score = F.lit(odds)
    for j, gain in enumerate(gains):
        v = F.col("votes")[j]
        score = score + F.when(v == 1, gain[1]).when(v == -1, gain[-1]).otherwise(gain[0])
    posterior = 1 / (1 + F.exp(-score))
    return voted.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (posterior >= threshold)).alias("kept"), posterior.alias("quality"),
    )


def judge_quality_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality verdict on every row of ``documents``."""
    return judge_quality(read_table(spark, source_dir, "documents"))
