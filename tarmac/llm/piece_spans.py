"""SentencePiece encoding that knows where in the source text each piece came from."""

from __future__ import annotations

import os
import re
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.session import ship_library
from tarmac.sources.tables import read_table

#: What a space becomes inside pieces.
SPACE = "▁"


def read_rules(compiled: bytes) -> dict[str, str]:
    """The replacements of a compiled character map: the byte length of a double-array trie, the trie, then the
    zero-ended replacements, which the trie's leaves point to."""
    if not compiled:
        return {}
    size = int.from_bytes(compiled[:4], "little")
    units, targets = np.frombuffer(compiled, "<u4", size // 4, 4).astype(np.int64), compiled[4 + size :]
    letters = np.arange(1, 256)

    def children_of(place: int) -> int:
        unit = int(units[place])
        return place ^ (unit >> 10 << (unit >> 6 & 8))

    rules, waiting = {}, [(b"", children_of(0))]
    while waiting:
        prefix, base = waiting.pop()
        places = base ^ letters
        inside = places < len(units)
        for letter in letters[inside][units[places[inside]] & 0x800000FF == letters[inside]].tolist():
            source, place = prefix + bytes([letter]), base ^ letter
            below = children_of(place)
            if units[place] >> 8 & 1:
                start = int(units[below] & 0x7FFFFFFF)
                rules[source.decode()] = targets[start : targets.index(0, start)].decode()
            waiting.append((source, below))
    return rules


class PieceEncoder:
    """Encodes texts with a byte-pair SentencePiece model and maps pieces back to bytes of the text.

    A text is normalised by the longest matching rule of the model's character
    map, keeping for every resulting character the source byte it starts from.
    It is then cut where no piece of the vocabulary can reach across, and each
    part is merged on its own; results are kept for up to ``keep`` parts.
    """

    def __init__(self, model: bytes, keep: int = 500_000):
        from sentencepiece import sentencepiece_model_pb2 as formats

        proto = formats.ModelProto.FromString(model)
        kinds, spec = formats.ModelProto.SentencePiece, proto.normalizer_spec
        if proto.trainer_spec.model_type != formats.TrainerSpec.BPE or proto.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("only byte-pair models that mark the start of words are supported")
        if any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in proto.pieces):
            raise ValueError("models with user-defined or unused pieces are not supported")
        self.dummy_prefix, self.one_space, self.escape = spec.add_dummy_prefix, spec.remove_extra_whitespaces, spec.escape_whitespaces
        self.rules, self.lengths = read_rules(spec.precompiled_charsmap), {}
        for source in sorted(self.rules, key=len, reverse=True):
            self.lengths.setdefault(source[0], {})[len(source)] = None
        self.rule_start = re.compile(f"[{re.escape(''.join(self.lengths))}]") if self.rules else None
        self.pieces = {p.piece: (i, p.score) for i, p in enumerate(proto.pieces) if p.type == kinds.NORMAL}
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == kinds.BYTE}
        self.unknown = next(i for i, p in enumerate(proto.pieces) if p.type == kinds.UNKNOWN)
        self.parts = self._part_pattern()
        self.known, self.keep = {}, keep

    def _part_pattern(self) -> re.Pattern:
        """Matches the parts of a normalised text that no piece reaches across."""
        longer = [p.lstrip(SPACE) for p in self.pieces if len(p) > 1]
        if any(SPACE in p for p in longer):
            return re.compile("(?s).+")
        letters = {c for p in longer for c in p if c.isalpha()}
        others = {c for p in longer for c in p} - letters
        groups = [letters, others] if all(letters.issuperset(p) or others.issuperset(p) for p in longer) else [letters | others]
        runs = [f"{SPACE}*[{re.escape(''.join(sorted(g)))}]+|" for g in groups if g]
        return re.compile(f"(?s){''.join(runs)}{SPACE}+|.")

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and the source byte that each of its characters, and its end, starts from."""
        codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
        origins = np.zeros(len(codes) + 1, np.int64)
        np.cumsum(1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF), out=origins[1:])
        if self.rules:
            text, origins = self._replace(text, origins)
        if self.one_space:
            blank = np.frombuffer(text.encode("utf-32-le"), "<u4") == 32
            kept = np.flatnonzero(~(blank & np.r_[True, blank[:-1]]))
            if len(kept) and blank[kept[-1]]:
                kept, end = kept[:-1], origins[kept[-1]]
            else:
                end = origins[-1]
            text, origins = re.sub("  +", " ", text).strip(" "), np.r_[origins[kept], end]
        if text and self.dummy_prefix:
            text, origins = " " + text, np.r_[origins[0], origins]
        return text.replace(" ", SPACE) if self.escape else text, origins

    def _replace(self, text: str, origins: np.ndarray) -> tuple[str, np.ndarray]:
        texts, places, done = [], [], 0
        for found in self.rule_start.finditer(text):
            at = found.start()
            if at < done:
                continue
            length = next((n for n in self.lengths[found[0]] if at + n <= len(text) and text[at : at + n] in self.rules), 0)
            if length:
                target = self.rules[text[at : at + length]]
                texts += text[done:at], target
                places += origins[done:at], np.full(len(target), origins[at])
                done = at + length
        return "".join([*texts, text[done:]]), np.concatenate([*places, origins[done:]])

    def _merge(self, part: str) -> tuple[tuple[int, ...], tuple[int, ...]]:
        """Ids and lengths of a part's pieces: the best-scored neighbours merge first, the leftmost of equals."""
        symbols, pieces = list(part), self.pieces
        after, before = list(range(1, len(part) + 1)), list(range(-1, len(part) - 1))
        queue = []
        for i in range(len(part) - 1):
            if found := pieces.get(part[i : i + 2]):
                queue.append((-found[1], i, part[i : i + 2]))
        heapify(queue)
        while queue:
            _, i, merged = heappop(queue)
            j = after[i]
            if not symbols[i] or j == len(part) or len(symbols[i]) + len(symbols[j]) != len(merged):
                continue
            symbols[i], symbols[j], after[i] = merged, "", after[j]
            if after[i] < len(part):
                before[after[i]] = i
                if found := pieces.get(merged + symbols[after[i]]):
                    heappush(queue, (-found[1], i, merged + symbols[after[i]]))
            if before[i] >= 0 and (found := pieces.get(symbols[before[i]] + merged)):
                heappush(queue, (-found[1], before[i], symbols[before[i]] + merged))
        ids, lengths = [], []
        for symbol in filter(None, symbols):
            if symbol in pieces:
                ids.append(pieces[symbol][0])
            elif self.bytes:
                data = symbol.encode()
                ids += [self.bytes[b] for b in data]
                lengths += [0] * (len(data) - 1)
            else:
                ids.append(self.unknown)
            lengths.append(len(symbol))
        return tuple(ids), tuple(lengths)

    def __call__(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids, and one bound more: piece i stands for the bytes of ``text`` from bound i to bound i + 1.

        Of a character spelled in byte pieces, the last one has the character's bytes.
        """
        text, origins = self.normalise(text)
        found, known = [], self.known
        for part in self.parts.findall(text):
            pieces = known.get(part)
            if pieces is None:
                pieces = self._merge(part)
                if len(part) <= 64:
                    if len(known) >= self.keep:
                        known.clear()
                    known[part] = pieces
            found.append(pieces)
        ids = np.fromiter(chain.from_iterable(p[0] for p in found), np.int32)
        bounds = np.zeros(len(ids) + 1, np.int64)
        np.cumsum(np.fromiter(chain.from_iterable(p[1] for p in found), np.int64), out=bounds[1:])
        bounds = origins[bounds]
        if not self.bytes and len(ids):
            first = np.r_[True, (ids[1:] != self.unknown) | (ids[:-1] != self.unknown)]
            ids, bounds = ids[first], np.r_[bounds[:-1][first], bounds[-1]]
        return ids, bounds


def encode_pieces(docs: DataFrame, model: bytes, batch_rows: int = 500) -> DataFrame:
    """``doc_id``, ``ids``, ``bounds`` and ``decoded`` of every document under a SentencePiece model.

    ``ids`` are the piece ids without begin and end marks. Piece i stands for
    the UTF-8 bytes of the text from ``bounds[i]`` to ``bounds[i + 1]``.
    ``decoded`` is the text that the ids decode to. Null and empty texts have no
    ids, one bound (0) and decode to an empty text. Repeated rows are encoded
    alike, other columns are ignored, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    ship_library(spark)
    shared = spark.sparkContext.broadcast((PieceEncoder(model), model))

    def encode(batches):
        from sentencepiece import SentencePieceProcessor

        encoder, decoder = shared.value[0], SentencePieceProcessor(model_proto=shared.value[1])
        for batch in batches:
            for start in range(0, batch.num_rows, batch_rows):
                rows = batch.slice(start, batch_rows)
                found = [encoder(t or "") for t in rows.column("text").to_pylist()]
                columns = [rows.column("doc_id"), _lists([f[0] for f in found]), _lists([f[1].astype(np.int32) for f in found])]
                columns.append(pa.array([decoder.decode(f[0].tolist()) if len(f[0]) else "" for f in found], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "bounds", "decoded"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids array<int>, bounds array<int>, decoded string")


def _lists(rows: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(rows)))


def encode_pieces_job(spark: SparkSession, source_dir: str, model_file: str | None = None) -> DataFrame:
    """Token count and digests of ids and decoded text for all ``documents``; the model defaults to the piece
    model in ``TOKENIZER_DIR``."""
    with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        encoded = encode_pieces(read_table(spark, source_dir, "documents"), file.read())
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
