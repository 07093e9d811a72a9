"""Token counts under a unigram vocabulary, without building the tokens.

A text's best segmentation is the one whose pieces' scores add up to the most.
Spaces open a word and no piece reaches across one, so each word is solved on
its own: an Aho-Corasick automaton lists the pieces ending at each character,
and a table over the characters carries the best score and its piece count.
"""

import functools
import math
import os
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from barlytics.llm.storage import slices
from barlytics.llm.tokens import distinct_words

SPACE = "▁"
"""Stands for a space in the pieces of a vocabulary."""
UNKNOWN_PENALTY = 10.0
"""An unknown character scores this much less than the lowest piece."""
BYTE_PIECES = frozenset(f"<0x{byte:02X}>" for byte in range(256))
"""A vocabulary with these writes an unknown character as its UTF-8 bytes."""


class PieceCounts(dict):
    """From a word, with its leading space sign, to its number of tokens.

    Filled as words turn up; ``max_words`` bounds the memory, not the result.
    """

    def __init__(self, vocabulary: tuple[tuple[str, float], ...], max_words: int = 1_500_000):
        super().__init__()
        self.max_words = max_words
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        self.pieces = ahocorasick.Automaton()
        self.by_bytes = BYTE_PIECES <= {piece for piece, _ in vocabulary}
        for piece, score in vocabulary:
            if piece and piece not in BYTE_PIECES:
                self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()

    def __missing__(self, word: str) -> int:
        count = self.solve(SPACE + word)
        if len(word) <= 64:
            if len(self) >= self.max_words:
                self.clear()
            self[word] = count
        return count

    def solve(self, word: str) -> int:
        """Tokens of one word.  Of equal scores the longest last piece wins.
        An unknown character is as many tokens as it has bytes; without pieces
        for bytes, a run of unknown characters is one token."""
        scores, counts, unknown = [0.0], [0], [False]
        found = self.pieces.iter(word)
        end, piece = next(found, (len(word), None))
        for at in range(len(word)):
            best, count, single = None, 0, False
            while end == at:  # longest piece first
                length, score = piece
                start = at + 1 - length
                total = score + scores[start]
                if best is None or total > best:
                    best, count = total, counts[start] + 1
                single |= length == 1
                end, piece = next(found, (len(word), None))
            lone = False
            if not single and (best is None or self.unknown + scores[at] > best):
                added = len(word[at].encode()) if self.by_bytes else not unknown[at]
                best, count, lone = self.unknown + scores[at], counts[at] + added, True
            scores.append(best)
            counts.append(count)
            unknown.append(lone)
        return counts[-1]

    def count(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each whole text; 0 for null and empty ones."""
        # A first space is the one that the first word would get anyway.
        plain = pc.replace_substring_regex(pc.replace_substring(pc.fill_null(texts, ""), SPACE, " "), r"\A ", "")
        split = pc.split_pattern(plain, " ")
        words, place, last_word = distinct_words(split)
        counts = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        totals = np.diff(np.append(0, np.cumsum(counts[place]))[last_word], prepend=0)
        return np.where(pc.equal(pc.fill_null(texts, ""), "").to_numpy(zero_copy_only=False), 0, totals)


@functools.lru_cache(maxsize=2)
def piece_counts(vocabulary: tuple[tuple[str, float], ...]) -> PieceCounts:
    return PieceCounts(vocabulary)


def ranked_vocabulary(path: str) -> tuple[tuple[str, float], ...]:
    """The pieces of a SentencePiece file, most frequent first, each with the
    log-frequency that Zipf's law gives its rank."""
    model = SentencePieceProcessor(model_file=path)
    return tuple((model.id_to_piece(i), -math.log(i + 1)) for i in range(model.get_piece_size()))


def count_tokens(docs: DataFrame, vocabulary: tuple[tuple[str, float], ...]) -> DataFrame:
    """doc_id and n_tokens of every whole text of ``docs``.

    One row for each row given, repeated ones too; other columns are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = piece_counts(vocabulary)
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts.count(batch.column("text")))], ["doc_id", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(count, "doc_id long, n_tokens long")


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every text of ``documents``, for budgeting a training run."""
    vocabulary = ranked_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), vocabulary)
