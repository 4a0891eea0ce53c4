"""Format chat conversations for training, with a loss mask, from a declarative template."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.sources.tables import read_table


@dataclass(frozen=True)
class Template:
    """How turns are marked and which of them are trained on.

    A turn reads ``start`` role ``middle`` text ``end``. ``controls`` are the
    strings a tokenizer gives a meaning of its own, here those of this template
    and of other common ones; they never stand in a formatted text except where
    the template puts them. ``follows`` is the state machine over roles: for the
    state before a turn ("" at the beginning) the roles that may come next.
    """

    start: str = "<|im_start|>"
    middle: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    controls: tuple[str, ...] = (
        "<|im_start|>", "<|im_sep|>", "<|im_end|>", "<|endoftext|>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<s>", "</s>",
    )
    trained: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
    )


CHAT = Template()


def escape(text: Column, template: Template = CHAT) -> Column:
    """Double each backslash and put one after the first character of each control string."""
    text = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    for control in template.controls:
        text = F.replace(text, F.lit(control), F.lit(control[0] + "\\" + control[1:]))
    return text


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_turns(turns: DataFrame, template: Template = CHAT) -> DataFrame:
    """One text segment per turn, with its loss flag and whether its role may stand there.

    Returns ``conv_id``, ``turn``, ``segment`` (the marked and escaped turn),
    ``loss_from`` and ``loss_to`` (code points of the segment that are trained
    on, end exclusive; equal where none are) and ``in_order``. Joined in order,
    the segments of a conversation are its formatted text.

    Null text or roles count as empty. Rows with the same turn number go by role,
    then text. Turns out of order, or with a role the template does not know, are
    formatted and flagged; nothing is dropped.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = F.lag("role", 1, "").over(order)
    allowed = F.lit(False)
    for state, roles in template.follows.items():
        allowed = allowed | ((before == state) & F.col("role").isin(*roles))
    head = F.concat(F.lit(template.start), escape(F.col("role"), template), F.lit(template.middle))
    body = escape(F.col("text"), template)
    return (
        turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
        .withColumns({"in_order": allowed, "head": head, "body": body})
        .select(
            "conv_id", "turn", F.concat("head", "body", F.lit(template.end)).alias("segment"),
            F.length("head").alias("loss_from"),
            (F.length("head") + F.when(F.col("role").isin(*template.trained), F.length("body")).otherwise(0)).alias("loss_to"),
            "in_order",
        )
    )


def read_turns(segments: DataFrame, template: Template = CHAT) -> DataFrame:
    """Read role, text and trained text back from formatted segments."""
    inner = F.expr(f"substring(segment, {len(template.start) + 1}, length(segment) - {len(template.start) + len(template.end)})")
    return segments.select(
        "conv_id", "turn", "in_order", F.length("segment").alias("chars"),
        unescape(F.substring_index(inner, template.middle, 1)).alias("role"),
        unescape(F.expr(f"substring(segment, instr(segment, '{template.middle}') + {len(template.middle)}, "
                        f"length(segment) - instr(segment, '{template.middle}') - {len(template.middle) + len(template.end) - 1})")).alias("text"),
        unescape(F.expr("substring(segment, loss_from + 1, loss_to - loss_from)")).alias("trained"),
    )


def conversation_digests(segments: DataFrame, template: Template = CHAT) -> DataFrame:
    """Per conversation, sizes and digests of what its formatted text reads back as.

    ``turns_sha256`` covers role, line feed, text and line feed of each turn,
    ``loss_sha256`` the text under the loss mask. A digest needs the whole
    conversation in one row; only turns of the same conversation meet.
    """
    turns = F.array_sort(F.collect_list(F.struct("turn", "role", "text", "trained")))
    whole = lambda part: F.array_join(F.transform("turns", part), "")
    return (
        read_turns(segments, template)
        .groupBy("conv_id")
        .agg(F.count(F.lit(1)).alias("n_turns"), turns.alias("turns"), F.sum("chars").alias("formatted_chars"), F.every("in_order").alias("valid"))
        .select(
            "conv_id", "n_turns",
            F.sha2(whole(lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), 256).alias("turns_sha256"),
            F.length(whole(lambda t: t.trained)).cast("bigint").alias("loss_chars"),
            F.sha2(whole(lambda t: t.trained), 256).alias("loss_sha256"),
            "formatted_chars", "valid",
        )
    )
