"""Toxicity by compression distance.

Two zstandard dictionaries are made, one of ordinary words and one that also
has the words and word beginnings that mark toxic texts.  Beginnings stand for
words that take many forms, each of them rare.  A text is cut into windows of a few words, and both
compress each of them.  Where toxic language stands, the toxic dictionary
saves bytes that the other does not.  How many windows save how much gives a
score, through thresholds and weights calibrated on texts that the dictionaries
have not seen.
"""

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.llm.hashed_words import Texts, joined, mixed, runs, simplified, word_windows
from barlytics.llm.storage import labelled_sample, slices

WINDOW_WORDS = 8
SAVINGS = (1, 3, 5, 7)
"""Bytes saved in a window, from which it counts."""
OPENING = b" the quick brown fox jumps over the lazy dog and runs "
"""Put before each window.  Both dictionaries hold it, so that no window is too
short or too odd for zstandard to compress at all."""
CUT_OFFS = ((5.0, 0.01), (5.0, 0.03), (7.0, 0.01), (7.0, 0.03))
"""Standard errors by which a word or beginning must be more frequent in toxic
texts, and the share of the toxic texts that must have it.  Texts that the
dictionaries have not seen decide between the pairs."""
BEGINNING_BYTES = range(5, 13)
"""Sizes of the word beginnings that are compared; zstandard refers to no less."""
NO_HASH = np.uint64(0xFFFFFFFFFFFFFFFF)


class ToxicityModel(NamedTuple):
    ordinary: bytes
    toxic: bytes
    weights: np.ndarray


def without_copies(texts: pa.Array, tries: int = 4) -> np.ndarray:
    """Which texts to learn from: of near copies, whose rare words would look
    frequent, only the first.  Copies are told by the smallest hash of their
    five-word windows, under several hash functions."""
    smallest = np.concatenate([_smallest_hashes(simplified(joined(part)), tries) for part in _parts(texts)] or [np.empty((0, tries), np.uint64)])
    first = np.ones(len(texts), bool)
    for column in smallest.T:
        _, where, which = np.unique(column, return_index=True, return_inverse=True)
        first &= (where[which] == np.arange(len(texts))) | (column == NO_HASH)
    return first


def _parts(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts about a megabyte at a time, to bound the memory."""
    return (part.column("text") for part in slices([pa.record_batch({"text": texts})], "text", 1 << 20))


def _smallest_hashes(texts: Texts, tries: int) -> np.ndarray:
    words = runs(texts)
    at, hashes = word_windows(words, 5)
    text = words.text_of()[at]
    smallest = np.full((tries, len(texts)), NO_HASH)
    for k in range(tries):
        np.minimum.at(smallest[k], text, mixed(hashes + np.uint64(k)))
    return smallest.T


def _words(texts: pa.Array) -> Iterator[set[bytes]]:
    """The distinct words of each text."""
    for part in map(simplified, map(joined, _parts(texts))):
        for first, last in zip(part.bounds, part.bounds[1:]):
            yield set(part.data[first:last].tobytes().split())


def _marks(words: set[bytes]) -> set[bytes]:
    """The words with a space on either side, and their beginnings with one
    before them."""
    return {b" " + word + b" " for word in words} | {b" " + word[:size] for word in words for size in BEGINNING_BYTES if size < len(word)}


def _spaced(words: Iterable[bytes]) -> bytes:
    """The words with a space on either side, as they stand in a text."""
    return b"".join(b" " + word + b" " for word in words)


def trained_dictionaries(texts: pa.Array, toxic: np.ndarray, ordinary_words: int = 3_000) -> list[tuple[bytes, bytes]]:
    """The ordinary and the toxic dictionary under each of ``CUT_OFFS``.  The
    marks that tell most stand last, where zstandard refers to them in the
    fewest bits."""
    first = without_copies(texts)
    bad_texts, good_texts = (texts.filter(pa.array(first & (toxic == mark))) for mark in (1, 0))
    n_bad, n_good = max(1, len(bad_texts)), max(1, len(good_texts))
    bad = {mark: times for mark, times in Counter(chain.from_iterable(map(_marks, _words(bad_texts)))).items() if times > 2}
    good = Counter(chain.from_iterable(_marks(words) & bad.keys() for words in _words(good_texts)))
    often = sorted((-times, word) for word, times in Counter(chain.from_iterable(_words(good_texts))).items() if times > 1)

    def distinct(mark: bytes) -> float:
        both = (bad[mark] + good[mark]) / (n_bad + n_good)
        spread = math.sqrt(both * (1 - both) * (1 / n_bad + 1 / n_good)) or 1.0
        return (bad[mark] / n_bad - good[mark] / n_good) / spread

    ranked = sorted((distinct(mark), mark) for mark in bad)
    found = []
    for least_distinct, least_share in CUT_OFFS:
        telling = [mark for d, mark in ranked if d > least_distinct and bad[mark] > least_share * n_bad]
        held = b""
        for mark in sorted(telling, key=len, reverse=True):  # what a longer mark holds needs no place of its own
            held += mark + b"\n" if mark not in held else b""
        kept = set(held.split(b"\n"))
        toxic_words = re.compile(b"|".join(re.escape(mark.strip()) for mark in telling) or b"(?!)")
        ordinary = _spaced(reversed(list(islice((word for _, word in often if not toxic_words.search(word)), ordinary_words)))) + OPENING
        found.append((ordinary, b"".join(mark.rstrip() + b" " for mark in telling if mark in kept) + ordinary))
    return list(dict.fromkeys(found))


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters(
        window_log=17, hash_log=15, chain_log=14, search_log=4, min_match=5, target_length=16, strategy=zstandard.STRATEGY_BTLAZY2, write_content_size=0, write_dict_id=0, write_checksum=0
    )
    return zstandard.ZstdCompressor(compression_params=settings, dict_data=zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT))


def _windows(texts: Texts) -> tuple[bytes, bytes, np.ndarray]:
    """All windows, each after ``OPENING``, in one run of bytes; the place and
    size of each in zstandard's form; and the text of each."""
    words = runs(texts, b" ")
    held = np.diff(words.ends, prepend=0)
    in_text = np.arange(len(words.first)) - np.repeat(words.ends - held, held)
    opens = np.flatnonzero(in_text % WINDOW_WORDS == 0)
    first, last = words.first[opens], words.last[np.append(opens, len(words.first))[1:] - 1]
    # Each word keeps a space on either side, as in the dictionaries.
    spaced = Texts(np.append(texts.data, np.uint8(32)), texts.bounds)
    size = last - first
    at = np.cumsum(size + len(OPENING) + 1) - (size + len(OPENING) + 1)
    out = np.full(int(size.sum()) + len(opens) * (len(OPENING) + 1), ord(" "), np.uint8)
    out[(at[:, None] + np.arange(len(OPENING))).ravel()] = np.tile(np.frombuffer(OPENING, np.uint8), len(opens))
    before = np.cumsum(size) - size
    step = np.arange(int(size.sum()))
    out[np.repeat(at + len(OPENING) - before, size) + step] = spaced.data[np.repeat(first - before, size) + step]
    return out.tobytes(), np.stack([at, size + len(OPENING) + 1], 1).astype(np.uint64).tobytes(), words.text_of()[opens]


class ToxicityScorer:
    def __init__(self, ordinary: bytes, toxic: bytes):
        self.compressors = [_compressor(ordinary), _compressor(toxic)]

    def features(self, texts: pa.Array) -> np.ndarray:
        """For each whole text a 1, the share of windows that save each of
        ``SAVINGS``, and the logarithm of their number."""
        plain = simplified(joined(texts))
        data, places, text = _windows(plain)
        sizes = [self._sizes(c, data, places, len(text)) for c in self.compressors]
        saved = sizes[0] - sizes[1]
        total = np.bincount(text, minlength=len(plain))
        counts = [np.bincount(text[saved >= least], minlength=len(plain)) for least in SAVINGS]
        shares = [np.sqrt(n / np.maximum(1, total)) for n in counts]
        return np.stack([np.ones(len(plain)), *shares, *map(np.log1p, counts), np.log1p(total)], 1)

    @staticmethod
    def _sizes(compressor: zstandard.ZstdCompressor, data: bytes, places: bytes, count: int) -> np.ndarray:
        if not count:
            return np.empty(0, np.int64)
        packed = compressor.multi_compress_to_buffer(zstandard.BufferWithSegments(data, places), threads=1)
        return np.fromiter((len(packed[k]) for k in range(count)), np.int64, count)


def logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 1.0, steps: int = 25) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method."""
    weights = np.zeros(features.shape[1])
    ridge = penalty * np.eye(len(weights))
    ridge[0, 0] = 1e-6
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (labels - p) - ridge @ weights
        weights = weights + np.linalg.solve((features * (p * (1 - p))[:, None]).T @ features + ridge, slope)
    return weights


def left_out_loss(features: np.ndarray, labels: np.ndarray, folds: int = 4) -> float:
    """Log loss of a logistic regression on rows left out of its fit."""
    fold, loss = np.arange(len(labels)) % folds, 0.0
    for k in range(folds):
        total = features[fold == k] @ logistic(features[fold != k], labels[fold != k])
        loss += np.logaddexp(0, np.where(labels[fold == k] == 1, -total, total)).sum()
    return loss


def trained(texts: pa.Array, toxic: np.ndarray) -> ToxicityModel:
    """Dictionaries from every other text, cut-offs and weights from the rest."""
    odd = np.arange(len(texts)) % 2 == 1
    rest, best = texts.filter(pa.array(odd)), None
    for ordinary, bad in trained_dictionaries(texts.filter(pa.array(~odd)), toxic[~odd]):
        scorer = ToxicityScorer(ordinary, bad)
        features = np.concatenate([scorer.features(part) for part in _parts(rest)] or [scorer.features(rest)])
        loss = left_out_loss(features, toxic[odd])
        if best is None or loss < best[0]:
            best = loss, ToxicityModel(ordinary, bad, logistic(features, toxic[odd]))
    return best[1]


def scored(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score (0 to 1) of every row's whole text; a null text counts
    as an empty one.  Columns besides doc_id and text are ignored."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = ToxicityScorer(model.ordinary, model.toxic)
        for batch in slices(batches, "text", 1 << 20):
            total = scorer.features(batch.column("text")) @ model.weights
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(1 / (1 + np.exp(-total)))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score, "doc_id long, score double")


def document_toxicity(spark: SparkSession, sf_dir: str, training_rows: int = 10_000, threshold: float = 0.3) -> DataFrame:
    """Toxicity of all ``documents``, learnt from at most ``training_rows``
    labelled ones; a fixed quarter of the ids is held out from learning."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out)
    sample = labelled_sample(docs, labels, "toxic", training_rows)
    model = trained(sample.column("text"), sample.column("toxic").to_numpy())
    return scored(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
