"""Quality grades of texts by ordinal regression.

Ratings have an order but no distances, so a cumulative-link model fits them:
one weight per hashed piece of text gives a text a single score, and ordered
thresholds cut the scores into grades.  The chance of a grade above ``k`` is
the logistic function of the score less threshold ``k``.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.llm.hashed_words import Texts, joined
from barlytics.llm.storage import labelled_sample, slices, text_filter

PIECE_BYTES = 4
BUCKETS = 1 << 16
NEUTRAL_PIECES = 64
"""Added to each text's pieces with a weight of 0, so that a short text, which
says little, is not judged by a piece or two."""


class GradeModel(NamedTuple):
    weights: np.ndarray
    """For each bucket of text pieces."""
    thresholds: np.ndarray
    """Ascending, one fewer than there are grades."""

    def above(self, texts: pa.Array) -> np.ndarray:
        """For each text and threshold, the chance of a grade above it."""
        whole = joined(texts)
        buckets, inside = _buckets(whole)
        score = whole.totals(np.where(inside, self.weights[buckets], 0.0)) / (NEUTRAL_PIECES + whole.totals(inside))
        return _logistic(score[:, None] - self.thresholds)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _buckets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """For each byte the bucket of the piece that starts there, and whether
    that piece lies within one text."""
    data = np.append(texts.data, np.zeros(PIECE_BYTES - 1, np.uint8)).astype(np.uint32)
    piece = sum(data[k : k + len(texts.data)] << np.uint32(8 * k) for k in range(PIECE_BYTES))
    inside = np.ones(len(texts.data), bool)
    for k in range(1, PIECE_BYTES):
        ends = texts.bounds[1:] - k
        inside[ends[ends >= texts.bounds[:-1]]] = False
    return (piece * np.uint32(2654435761)) >> np.uint32(16), inside


def trained(texts: pa.Array, grades: np.ndarray, steps: int = 120, rate: float = 2.0, penalty: float = 1e-6) -> GradeModel:
    """Fit weights and thresholds to whole texts and their grades (0, 1, ...)."""
    levels = int(grades.max()) if len(grades) else 1
    weights, gaps = np.zeros(BUCKETS), np.zeros(max(1, levels))
    if not len(grades) or not levels:
        return GradeModel(weights, np.full(1, -30.0))  # nothing to tell apart: all pass
    column, value, first = _frequencies(texts)
    slope_w, slope_g = np.zeros(BUCKETS), np.zeros(levels)
    over = grades[:, None] > np.arange(levels)
    # The first threshold is free; each later one lies exp(gap) above the one before.
    for _ in range(steps):
        thresholds = np.cumsum(np.append(gaps[0], np.exp(gaps[1:])))
        score = np.add.reduceat(np.append(weights[column] * value, 0.0), first)[: len(grades)]
        above = np.hstack([np.ones((len(grades), 1)), _logistic(score[:, None] - thresholds), np.zeros((len(grades), 1))])
        row = np.arange(len(grades))
        upper, lower = above[row, grades], above[row, grades + 1]
        # Slopes of -log(upper - lower), the loss of a text in its own grade.
        by_score = upper + lower - 1
        change = (above * (1 - above)) / np.maximum(upper - lower, 1e-9)[:, None]
        by_threshold = np.zeros((len(grades), levels + 2))
        by_threshold[row, grades] = change[row, grades]
        by_threshold[row, grades + 1] -= change[row, grades + 1]
        toward = by_threshold[:, 1:-1].mean(0)
        step_g = np.append(toward.sum(), [toward[k:].sum() * np.exp(gaps[k]) for k in range(1, levels)])
        step_w = np.bincount(column, value * np.repeat(by_score, np.diff(np.append(first, len(column)))), BUCKETS) / len(grades) + penalty * weights
        slope_w += step_w**2
        slope_g += step_g**2
        weights -= rate * 10 * step_w / np.sqrt(slope_w + 1e-12)
        gaps -= 0.1 * step_g / np.sqrt(slope_g + 1e-12)
    return GradeModel(weights, np.cumsum(np.append(gaps[0], np.exp(gaps[1:]))))


def _frequencies(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's buckets and their shares of its pieces, and where each text
    begins among them.  A text of no piece has bucket 0 at share 0."""
    columns, values, sizes = [], [], []
    for k in range(len(texts)):
        whole = joined(texts[k : k + 1])
        buckets, inside = _buckets(whole)
        found, times = np.unique(buckets[inside], return_counts=True)
        if not len(found):
            found, times = np.zeros(1, np.uint32), np.zeros(1)
        columns.append(found.astype(np.int32))
        values.append((times / (NEUTRAL_PIECES + inside.sum())).astype(np.float32))
        sizes.append(len(found))
    return np.concatenate(columns), np.concatenate(values), np.cumsum(sizes) - sizes


def graded(docs: DataFrame, model: GradeModel) -> DataFrame:
    """doc_id, expected_grade and tail_probability (of any grade above the
    lowest) of every row's whole text.

    A null text counts as an empty one, which scores 0.  Repeated rows are
    graded alike; columns besides doc_id and text are ignored.
    """

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            above = model.above(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(above.sum(1)), pa.array(above[:, 0])], ["doc_id", "expected_grade", "tail_probability"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(grade, "doc_id long, expected_grade double, tail_probability double")


def accepted(docs: DataFrame, model: GradeModel, least: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text is above the
    lowest grade with a chance of ``least`` or more."""
    return docs.where(text_filter(lambda texts: model.above(texts)[:, 0] >= least))


def training_value() -> Column:
    """Grades from two ratings: 0 for poor text, 1 for good but toxic text, 2
    for good text."""
    return F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2)


def rated_model(spark: SparkSession, sf_dir: str, training_rows: int = 6_000) -> GradeModel:
    """A model of at most ``training_rows`` of the rated ``documents``."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").withColumn("grade", training_value())
    sample = labelled_sample(spark.read.parquet(f"{sf_dir}/documents.parquet"), labels, "grade", training_rows)
    return trained(sample.column("text"), sample.column("grade").to_numpy())


def document_grades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expected grade of all ``documents``, and whether to keep each."""
    scores = graded(spark.read.parquet(f"{sf_dir}/documents.parquet"), rated_model(spark, sf_dir))
    return scores.withColumn("kept", F.col("tail_probability") >= 0.5)
