"""Quality rules for web texts, applied as a short-circuit cascade.

A document is kept if no rule rejects it.  Rules differ a lot in what they
cost and in how much they reject, so both are measured on a sample first, and
the rule that rejects most per second goes first.  Each rule then reads only
the documents that all rules before it left.  The order changes the time that
a run takes and never its result.
"""

import time
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.llm.hashed_words import Runs, Texts, joined, runs, within_texts, word_windows
from barlytics.llm.storage import slices, text_filter

Rule = Callable[[Texts], np.ndarray]
"""Says for each text whether it is rejected."""

SYMBOLS = b"#*$%&|<>"
SLICE_BYTES = 1 << 20


def _one_of(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


def word_counts(words: Runs) -> np.ndarray:
    return np.diff(words.ends, prepend=0)


def symbol_counts(texts: Texts) -> np.ndarray:
    return texts.totals(_one_of(SYMBOLS)[texts.data])


def line_counts(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Lines with a word, and how many of these equal an earlier line."""
    lines, words = runs(texts, b"\n"), runs(texts)
    worded = np.searchsorted(words.first, lines.last) > np.searchsorted(words.first, lines.first)
    text = lines.text_of()[worded]
    _, first_ones = np.unique(within_texts(lines.hashes[worded], text), return_index=True)
    held = np.bincount(text, minlength=len(texts))
    return held, held - np.bincount(text[first_ones], minlength=len(texts))


def repeated_word_counts(words: Runs, length: int = 3) -> np.ndarray:
    """Words inside a window of ``length`` words that its text has twice."""
    at, hashes = word_windows(words, length)
    text = words.text_of()
    _, which, times = np.unique(within_texts(hashes, text[at]), return_inverse=True, return_counts=True)
    repeated = at[times[which] > 1]
    hit = np.zeros(len(text), bool)
    for k in range(length):
        hit[repeated + k] = True
    return np.bincount(text[hit], minlength=len(words.ends))


def too_short(texts: Texts) -> np.ndarray:
    return word_counts(runs(texts)) < 50


def repeats_itself(texts: Texts) -> np.ndarray:
    words = runs(texts)
    return 100 * repeated_word_counts(words) > 50 * word_counts(words)


def full_of_symbols(texts: Texts) -> np.ndarray:
    """More than one symbol to ten words."""
    return 10 * symbol_counts(texts) > word_counts(runs(texts))


def repeats_lines(texts: Texts) -> np.ndarray:
    """More than half of the lines are copies of earlier ones."""
    lines, copies = line_counts(texts)
    return 2 * copies > lines


def shouts(texts: Texts) -> np.ndarray:
    """More than a third of the ASCII letters are capitals."""
    upper = texts.totals((texts.data >= ord("A")) & (texts.data <= ord("Z")))
    lower = texts.totals((texts.data >= ord("a")) & (texts.data <= ord("z")))
    return 2 * upper > lower


BASE_RULES: dict[str, Rule] = {"too_short": too_short, "repeats_itself": repeats_itself}
STYLE_RULES: dict[str, Rule] = {"full_of_symbols": full_of_symbols, "repeats_lines": repeats_lines, "shouts": shouts}
RULES = BASE_RULES | STYLE_RULES


def ordered(docs: DataFrame, rules: dict[str, Rule], sample_rows: int = 2_000) -> list[Rule]:
    """``rules`` by the texts that each rejects per second on a random sample.

    About ``sample_rows`` rows are tried; the sample sets only the order.
    """

    def trial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            texts, seconds, rejected = joined(batch.column("text")), [], []
            for rule in rules.values():
                start = time.thread_time()
                rejected.append(int(rule(texts).sum()))
                seconds.append(time.thread_time() - start)
            yield pa.RecordBatch.from_pydict({"rule": list(rules), "seconds": seconds, "rejected": rejected})

    share = min(1.0, sample_rows / max(1, docs.count()))
    tried = docs.select(F.col("text").cast("string")).sample(share, seed=1).mapInArrow(trial, "rule string, seconds double, rejected long")
    totals = tried.groupBy("rule").agg((F.sum("rejected") / F.sum("seconds")).alias("worth"))
    worth = dict(totals.collect())  # one row per rule
    return [rules[name] for name in sorted(rules, key=lambda name: -(worth.get(name) or 0))]


def cascade(texts: pa.Array, rules: list[Rule]) -> np.ndarray:
    """Which of the texts pass all rules; each rule sees only what is left."""
    left = np.arange(len(texts))
    for rule in rules:
        if len(left):
            left = left[~rule(joined(texts.take(pa.array(left))))]
    passed = np.zeros(len(texts), bool)
    passed[left] = True
    return passed


def passing(docs: DataFrame, rules: dict[str, Rule] = RULES) -> DataFrame:
    """The rows of ``docs`` whose text no rule rejects, with all their columns.

    A null text counts as an empty one.  Repeated rows are judged alike, and
    an empty table stays empty.
    """
    in_order = ordered(docs, rules)
    return docs.where(text_filter(lambda texts: cascade(texts, in_order), SLICE_BYTES))


MEASURES = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean"


def measured(docs: DataFrame, rules: dict[str, Rule] = STYLE_RULES) -> DataFrame:
    """For each row of ``docs`` its measures and its verdict.

    ``base_failed`` follows from the measures as the base rules have it.  Only
    texts that pass those go through the cascade of ``rules``.  A null text
    has no words, which fails; columns besides doc_id and text are ignored.
    """
    in_order = ordered(docs, rules)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            texts = joined(batch.column("text"))
            words = runs(texts)
            n_words, repeated = word_counts(words), repeated_word_counts(words)
            # A character is one byte that continues no other.
            characters = texts.totals((texts.data & 0xC0) != 0x80) - texts.totals(_one_of(b" \t\n\v\f\r")[texts.data])
            failed = (n_words < 50) | (100 * repeated > 50 * n_words)
            kept = ~failed
            kept[kept] = cascade(batch.column("text").filter(pa.array(~failed)), in_order)
            columns = [n_words, characters, symbol_counts(texts), line_counts(texts)[1], repeated, failed, kept]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns)], MEASURES.replace(",", "").split()[::2])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(measure, MEASURES)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for all ``documents``."""
    return measured(spark.read.parquet(f"{sf_dir}/documents.parquet"))
