"""Find personal data, and the words that give it away."""

from __future__ import annotations

import hashlib
import re
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.components import small_side
from tarmac.session import cut_lineage, ship_library
from tarmac.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DIGIT = re.compile(r"[0-9]")
DOTTED = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
GROUPED = re.compile(r"[0-9](?:[ -]?[0-9])+")
DIALLED = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORD = re.compile(r"[^\W\d_]{3,}")


def passes_luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def find_emails(text: str) -> list[tuple[int, int]]:
    """Leftmost addresses; each character is looked at once, however long a run without ``@`` is."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at)):
            end = domain.end()
            found.append((start, end))
        at = text.find("@", max(end, at + 1))
    return found


def find_personal_data(text: str) -> list[tuple[int, int, int]]:
    """Spans (start, kind number, end) in code points, in order of start, then kind."""
    found = [(a, 0, b) for a, b in find_emails(text)]
    if DIGIT.search(text):
        for m in DOTTED.finditer(text):
            if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
                found.append((m.start(), 1, m.end()))
        for m in GROUPED.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((m.start(), 2, m.end()))
        if "+" in text:
            found += [(m.start(), 3, m.end()) for m in DIALLED.finditer(text) if 9 <= len(DIGIT.findall(m[0])) <= 15]
    return sorted(found)


def _written(spans) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, kind, end in spans)


def _context(text: str, start: int, end: int, reach: int) -> list[str]:
    before = [m[0].lower() for m in WORD.finditer(text, max(0, start - 40 * reach), start)]
    after = (m[0].lower() for m in WORD.finditer(text, end, min(len(text), end + 40 * reach)))
    return before[-reach:] + list(islice(after, reach))


def find_terms(text: str, terms: set[str]) -> list[tuple[int, int]]:
    """Every occurrence of the terms outside personal data, which has spans of its own."""
    found, reach, spans = [], 0, iter([*find_personal_data(text), (len(text) + 1, 0, 0)])
    start, _, end = next(spans)
    for m in WORD.finditer(text):
        while start < m.end():
            reach = max(reach, end)
            start, _, end = next(spans)
        if m.start() >= reach and m[0].lower() in terms:
            found.append((m.start(), m.end()))
    return found


def find_private_data(docs: DataFrame, reach: int = 5, min_contexts: int = 3, disclosure: float = 0.8) -> DataFrame:
    """Find personal data and the words that reveal it.

    Base spans are e-mail addresses, IP addresses, payment cards that pass the
    Luhn check and phone numbers. A word reveals a value if knowing the word tells
    who is meant: of all documents with the word, a share of at least
    ``disclosure`` holds the value too, anywhere in the text. The share is
    estimated from the whole corpus, over at least ``min_contexts`` documents in
    which the ``reach`` words on each side of the value differ, so copies of one
    document are no evidence. Words that stand that near to a value in as many
    different surroundings count too, also within one document. Every occurrence
    of a revealing word is a span, in all documents, with the value or without.

    Returns ``doc_id``, the counts ``n_email``, ``n_ip``, ``n_card``, ``n_phone``
    and ``n_term``, ``base_sha256`` (of the base spans as ``kind:start:end``, in
    code points, comma-joined) and ``spans`` (base and ``term`` spans together).
    ``redact`` removes them. Null text counts as empty; repeated rows are reported
    alike; other columns are ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    ship_library(spark)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def scan(batches):
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                text = text or ""
                spans = find_personal_data(text)
                near = []
                for start, k, end in spans:
                    value = hashlib.blake2b(f"{k}:{text[start:end].lower()}".encode(), digest_size=12).hexdigest()
                    words = _context(text, start, end, reach)
                    place = hashlib.blake2b(" ".join(words).encode(), digest_size=8).hexdigest()
                    near.append({"value": value, "place": place, "terms": words})
                base = _written((s, KINDS[k], e) for s, k, e in spans)
                counts = [sum(s[1] == k for s in spans) for k in range(4)]
                rows.append((*counts, base, near))
            columns = list(zip(*rows)) if rows else [[]] * 6
            types = [pa.int64()] * 4 + [pa.string(), near_type]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *[pa.array(c, t) for c, t in zip(columns, types)]], names)

    near_type = pa.list_(pa.struct([("value", pa.string()), ("place", pa.string()), ("terms", pa.list_(pa.string()))]))
    names = ["doc_id", *[f"n_{k}" for k in KINDS], "base", "near"]
    schema = f"doc_id {kind}, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base string, near array<struct<value:string,place:string,terms:array<string>>>"
    found = cut_lineage(docs.select("doc_id", "text").mapInArrow(scan, schema))

    def mark(batches):
        for batch in batches:
            texts, terms = batch.column("text").to_pylist(), batch.column("terms").to_pylist()
            spans = [[{"a": a, "kind": "term", "b": b} for a, b in find_terms(t, set(own))] for t, own in zip(texts, terms)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, added_type)], ["doc_id", "added"])

    added_type = pa.list_(pa.struct([("a", pa.int64()), ("kind", pa.string()), ("b", pa.int64())]))
    held = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}]{3,}"), F.lit(0)))
    near = found.select("doc_id", F.inline("near"))
    close = near.select("doc_id", "value", "place", F.explode("terms").alias("term")).groupBy("value", "term")
    close = close.agg(F.countDistinct("place").alias("places"), F.countDistinct("doc_id").alias("n_both"))

    # Only values in enough different surroundings can be revealed, so only their documents are split into words here.
    holders = near.groupBy("doc_id", "value").agg(F.min("place").alias("place"))
    often = holders.groupBy("value").agg(F.countDistinct("place").alias("places")).where(F.col("places") >= min_contexts)
    holders = holders.join(small_side(often.select("value")), "value").groupBy("doc_id").agg(F.collect_list(F.struct("value", "place")).alias("values"))
    far = docs.select("doc_id", "text").join(small_side(holders), "doc_id").select("values", F.explode(held).alias("term")).select("term", F.inline("values"))
    far = far.groupBy("value", "term", "place").agg(F.count(F.lit(1)).alias("n")).groupBy("value", "term")
    far = far.agg(F.count(F.lit(1)).alias("places"), F.sum("n").alias("n_both"))

    together = close.unionByName(far).where(F.col("places") >= min_contexts).groupBy("term").agg(F.max("n_both").alias("n_both"))
    together = small_side(together)
    words = docs.select("doc_id", F.explode(held).alias("term"))
    spread = words.groupBy("term").agg(F.count(F.lit(1)).alias("n_term")).join(together, "term")
    telling = small_side(spread.where(F.col("n_both") / F.col("n_term") >= disclosure).select("term"))
    terms = words.join(telling, "term").groupBy("doc_id").agg(F.collect_set("term").alias("terms"))
    added = docs.select("doc_id", "text").join(small_side(terms), "doc_id").mapInArrow(mark, f"doc_id {kind}, added array<struct<a:bigint,kind:string,b:bigint>>")
    added = added.where(F.size("added") > 0).groupBy("doc_id").agg(F.first("added").alias("added"))
    pieces = F.transform(F.filter(F.split("base", ","), lambda s: s != ""), lambda s: F.struct(
        F.split(s, ":")[1].cast("bigint").alias("a"), F.split(s, ":")[0].alias("kind"), F.split(s, ":")[2].cast("bigint").alias("b")))
    listed = F.array(*map(F.lit, (*KINDS, "term")))
    placed = F.transform(F.concat(pieces, F.col("added")), lambda s: F.struct(s.a, F.array_position(listed, s.kind), s.b, s.kind.alias("kind")))
    joined = F.array_join(F.transform(F.array_sort(placed), lambda s: F.concat_ws(":", s.kind, s.a, s.b)), ",")
    return found.join(added, "doc_id", "left").select(
        "doc_id", *[f"n_{k}" for k in KINDS], F.sha2("base", 256).alias("base_sha256"),
        F.when(F.col("added").isNull(), F.col("base")).otherwise(joined).alias("spans"),
        F.coalesce(F.size("added"), F.lit(0)).cast("bigint").alias("n_term"),
    )


def redact(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` with each base span generalised to its kind, as in ``[phone]``, and revealing words removed."""
    pieces = F.filter(F.split("spans", ","), lambda s: s != "")
    part = lambda s, i: F.split(s, ":")[i]
    start = F.struct(F.lit("").alias("text"), F.lit(0).cast("bigint").alias("at"))

    def step(acc, s):
        a, b = part(s, 1).cast("bigint"), part(s, 2).cast("bigint")
        label = F.when((a < acc.at) | (part(s, 0) == "term"), "").otherwise(F.concat(F.lit("["), part(s, 0), F.lit("]")))
        before = F.substring("whole", acc.at.cast("int") + 1, F.greatest(F.lit(0), a - acc.at).cast("int"))
        return F.struct(F.concat(acc.text, before, label).alias("text"), F.greatest(acc.at, b).alias("at"))

    done = F.aggregate(pieces, start, step)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("whole")).join(spans.select("doc_id", "spans"), "doc_id")
    return texts.withColumn("done", done).select("doc_id", F.concat("done.text", F.expr("substring(whole, int(done.at) + 1)")).alias("text"))


def find_private_data_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in all ``documents``, with the words that reveal it."""
    return find_private_data(read_table(spark, source_dir, "documents"))
