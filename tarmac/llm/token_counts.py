"""Count unigram tokens of texts without building them."""

from __future__ import annotations

import math
import os

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tarmac.session import ship_library
from tarmac.sources.tables import read_table

#: What a space becomes; every word starts with one.
SPACE = "▁"
IMPOSSIBLE = -1000.0


class PieceCounter(dict):
    """Token counts by word: the best segmentation into scored vocabulary pieces.

    An automaton lists all pieces that end at each character, and dynamic
    programming carries the best score and its number of pieces. On equal scores
    the longest last piece wins. A character that no piece covers costs 10 more
    than the worst piece and counts as its UTF-8 bytes. Counts are kept for up
    to ``keep`` words.
    """

    def __init__(self, pieces: list[tuple[str, float]], keep: int = 1_000_000):
        super().__init__()
        self.pieces, self.keep = ahocorasick.Automaton(), keep
        for piece, score in pieces:
            if piece:
                self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.unknown = min(score for _, score in pieces) - 10.0

    def __missing__(self, word: str) -> int:
        text = SPACE + word
        ending: list[list] = [[] for _ in text]
        for end, match in self.pieces.iter(text):
            ending[end].append(match)
        scores, counts = [0.0], [0]
        for end, matches in enumerate(ending):
            best, count, longest, single = None, 0, 0, False
            for length, score in matches:
                score += scores[end + 1 - length]
                single |= length == 1
                if best is None or score > best or (score == best and length > longest):
                    best, count, longest = score, counts[end + 1 - length] + 1, length
            if not single and (best is None or scores[end] + self.unknown > best):
                best, count = scores[end] + self.unknown, counts[end] + len(text[end].encode())
            scores.append(best)
            counts.append(count)
        if len(self) >= self.keep:
            self.clear()
        self[word] = counts[-1]
        return counts[-1]

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        words = text.replace(SPACE, " ").split(" ")
        return sum(map(self.__getitem__, words[1:] if not words[0] else words))


def read_pieces(model_file: str) -> list[tuple[str, float]]:
    """Pieces of a SentencePiece model file with their log-probabilities.

    A unigram model holds them. The scores of a byte-pair model are ranks, most
    frequent merge first: by Zipf's law its n-th piece has a share near 1 / n.
    The names of byte pieces are no text, so as text they are all but impossible.
    """
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2 as formats

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size()) if not model.is_control(i)]
    with open(model_file, "rb") as file:
        kind = formats.ModelProto.FromString(file.read()).trainer_spec.model_type
    if kind != formats.TrainerSpec.BPE:
        return pieces
    total = math.log(sum(1 / n for n in range(1, len(pieces) + 1)))
    shares = [(piece, -math.log(1 - score) - total) for piece, score in pieces]
    return [(piece, IMPOSSIBLE if model.is_byte(i) or model.is_unknown(i) else share) for piece, share in shares for i in [model.piece_to_id(piece)]]


def count_tokens(docs: DataFrame, pieces: list[tuple[str, float]]) -> DataFrame:
    """``doc_id``, ``n_chars`` and ``n_tokens`` of every document under a unigram vocabulary.

    Null and empty texts have no tokens. Repeated rows are counted alike, other
    columns are ignored, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    ship_library(spark)
    shared = spark.sparkContext.broadcast(pieces)

    def count(batches):
        counter = PieceCounter(shared.value)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            n = np.array([(len(t or ""), counter.count(t)) for t in texts], np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n[:, 0]), pa.array(n[:, 1])], ["doc_id", "n_chars", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n_chars bigint, n_tokens bigint")


def count_tokens_job(spark: SparkSession, source_dir: str, model_file: str | None = None) -> DataFrame:
    """Token counts of all ``documents``; the vocabulary defaults to the piece model in ``TOKENIZER_DIR``."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_table(spark, source_dir, "documents"), read_pieces(model_file))
