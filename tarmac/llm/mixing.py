"""Mix sources to target weights: whole blocks apportioned by highest quotients."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.words import words
from tarmac.session import cut_lineage
from tarmac.sources.tables import read_table


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_repeats: int) -> DataFrame:
    """Words each source should give: ``share`` of all words split by weight.

    Sources take the weights in turn, by code point with null last. A source
    stops at ``max_repeats`` times its size and the excess goes to the others by
    weight, until none is above: the common factor ``level`` of the uncapped
    sources is found from running sums in order of cap per weight. The table has
    one row per source.
    """
    every = Window.partitionBy(F.lit(0))
    by_source = every.orderBy(F.col("source").asc_nulls_last())
    before = every.orderBy("room", "source_rank").rowsBetween(Window.unboundedPreceding, -1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(F.col("source_rank") - 1, F.lit(len(weights))) + 1).cast("int"))
    table = (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
        .withColumn("source_rank", F.row_number().over(by_source))
        .withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("room", F.col("cap") / F.col("weight"))
    )
    budget = F.least(F.lit(share) * F.sum("source_size").over(every), F.sum("cap").over(every))
    left = budget - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    table = table.withColumn("try", left / weight_left)
    level = F.coalesce(
        F.min_by(F.when(F.col("try") <= F.col("room"), F.col("try")), F.when(F.col("try") <= F.col("room"), F.col("room"))).over(every),
        F.max("room").over(every),
    )
    return table.withColumn("target", F.least(F.col("cap"), level * F.col("weight"))).select(
        "source", "source_rank", "source_size", "n_docs", "target"
    )


def apportion(parties: DataFrame, group: Sequence[str], key: str, votes: str, seats: str) -> DataFrame:
    """Add ``quota``: the ``seats`` of each group given to its parties by Sainte-Laguë.

    The k-th seat of a party has the quotient votes / (2k - 1), and the highest
    quotients win. Rounding votes / (votes per seat) is right up to few seats;
    only quotients near that limit are listed and ranked, so the work grows with
    the parties and not with the seats. Equal quotients go to the lower ``key``.
    """
    w = Window.partitionBy(*(group or [F.lit(0)]))
    total = F.sum(votes).over(w)
    first = parties.withColumn("_n", F.count(F.lit(1)).over(w)).withColumn("_total", total)
    first = first.withColumn(
        "_base", F.coalesce(F.floor(F.col(votes) * F.col(seats) / F.nullif(F.col("_total"), F.lit(0)) + 0.5), F.lit(0)).cast("bigint")
    ).withColumn("_open", F.when(F.col("_total") > 0, F.col(seats) - F.sum("_base").over(w)).otherwise(0))
    near = F.ceil((F.abs("_open") + F.col("_n")) * F.col(votes) / F.col("_total")) + 1
    near = F.when(F.col("_open") < 0, F.least(near, F.col("_base"))).otherwise(near)
    up = F.col("_open") > 0
    listed = (
        first.where(F.col("_open") != 0)
        .withColumn("_k", F.explode(F.when(near > 0, F.sequence(F.lit(1), near)).otherwise(F.array().cast("array<bigint>"))))
        .withColumn("_seat", F.when(up, F.col("_base") + F.col("_k")).otherwise(F.col("_base") - F.col("_k") + 1))
        .withColumn("_quotient", F.col(votes) / (2 * F.col("_seat") - 1))
        .withColumn("_place", F.row_number().over(w.orderBy(F.when(up, -F.col("_quotient")).otherwise(F.col("_quotient")), key)))
        .where(F.col("_place") <= F.abs("_open"))
    )
    keys = [*group, key]
    moved = listed.groupBy(*keys).agg(F.sum(F.signum("_open")).cast("bigint").alias("_moved"))
    return first.join(moved, keys, "left").withColumn("quota", F.col("_base") + F.coalesce("_moved", F.lit(0))).drop(
        "_n", "_total", "_base", "_open", "_moved"
    )


def _overlap(a: Column, b: Column, c: Column, d: Column) -> Column:
    return F.greatest(F.lit(0), F.least(b, d) - F.greatest(a, c))


def mix(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    max_repeats: int = 2,
    block_words: int = 16,
    shard_docs: int = 4000,
    seed: int = 42,
) -> DataFrame:
    """How many words of each document a weighted mix of its sources takes.

    Returns ``doc_id``, ``size`` (words; null text has none), ``source_size``,
    ``target`` (words wanted of the source) and ``taken`` (words taken, repeats
    counted, at most ``max_repeats`` times the size).

    Every source is dealt to shards of about ``shard_docs`` documents by a hash
    of ``doc_id``, so a source that holds much of the corpus spreads over many
    tasks. Blocks of ``block_words`` words are given to the sources, then to
    each source's shards, by Sainte-Laguë quotas. A shard puts its documents in
    seeded order and takes its quota as a run of blocks from a seeded start,
    going round as often as needed. The result depends on rows and seed only.
    Repeated rows count as further documents; an empty table gives none.
    """
    sizes = cut_lineage(docs.select("doc_id", "source", F.size(words(F.col("text"))).cast("bigint").alias("size")))
    sources = source_targets(sizes, weights, share, max_repeats)
    blocks = F.round(F.sum("target").over(Window.partitionBy(F.lit(0))) / block_words).cast("bigint")
    sources = apportion(sources.withColumn("blocks", blocks), [], "source_rank", "target", "blocks").drop("blocks")
    sources = cut_lineage(sources.withColumnRenamed("quota", "source_blocks"))
    placed = (
        sizes.alias("d").join(sources.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")))
        .select("doc_id", "size", "source_rank", "source_size", "target", "source_blocks",
                F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.ceil(F.col("n_docs") / shard_docs)).alias("shard"))
    )
    shards = placed.groupBy("source_rank", "shard").agg(F.sum("size").alias("shard_size"), F.first("source_blocks").alias("source_blocks"))
    shards = apportion(shards, ["source_rank"], "shard", "shard_size", "source_blocks").select("source_rank", "shard", "shard_size", "quota")
    order = Window.partitionBy("source_rank", "shard").orderBy(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id", "size")
    start = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    run = F.least(F.col("quota") * block_words, F.col("shard_size") * max_repeats)
    rounds = F.coalesce(F.floor(run / F.nullif(F.col("shard_size"), F.lit(0))), F.lit(0))
    at = F.pmod(F.xxhash64(F.lit(seed + 2), "source_rank", "shard"), F.greatest(F.lit(1), F.ceil(F.col("shard_size") / block_words))) * block_words
    taken = (
        placed.withColumn("a", start).withColumn("b", F.col("a") + F.col("size"))
        .join(shards, ["source_rank", "shard"])
        .withColumn("rounds", rounds).withColumn("c", at).withColumn("d", F.col("c") + run - F.col("rounds") * F.col("shard_size"))
    )
    a, b, c, d, n = (F.col(x) for x in ("a", "b", "c", "d", "shard_size"))
    return taken.select(
        "doc_id", "size", "source_size", "target",
        (F.col("rounds") * F.col("size") + _overlap(a, b, c, d) + _overlap(a, b, c - n, d - n)).cast("bigint").alias("taken"),
    )


def mix_sources_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mix all ``documents``: weights 5, 2, 1 in turn, 150% of all words, each document at most twice."""
    return mix(read_table(spark, source_dir, "documents"))
