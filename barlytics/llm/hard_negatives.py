"""Hard negatives for training embeddings: rows of another label that score
almost as high against an anchor as a row of its own label.

Scores are exact inner products of integer vectors.  For each eight dimensions
of an anchor a table holds the sum of every subset of its components.  A
candidate is kept as bit planes, so that a byte of a plane names one subset:
its score is looked up, plane by plane, and each plane counts twice the one
below it.

Anchors are taken in blocks of bounded size.  Every task has one block and goes
once through its own candidates, so no vector is shuffled, and only the best
few rows per anchor leave a task.
"""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlytics.llm.storage import stored

ANCHORS_PER_BLOCK = 4_096
"""Anchors whose vectors are sent to all tasks at once."""
ROWS_AT_ONCE, ANCHORS_AT_ONCE = 1_024, 512
UNITS = 256
"""Steps between two whole numbers that a component is rounded down to."""
NO_SCORE = np.iinfo(np.int64).min


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """By group of eight dimensions and by byte: for each anchor the sum of the
    components whose bits the byte has."""
    groups = anchors.T.reshape(-1, 8, len(anchors))
    sums = np.zeros((len(groups), 1, len(anchors)), anchors.dtype)
    for bit in range(8):
        sums = np.concatenate([sums, sums + groups[:, bit : bit + 1]], axis=1)
    return sums


def bit_planes(vectors: np.ndarray) -> np.ndarray:
    """The bytes of each plane and row, lowest bits first; the last plane has
    the signs."""
    planes = int(np.where(vectors < 0, ~vectors, vectors).max(initial=0)).bit_length() + 1
    return np.stack([np.packbits((vectors >> plane & 1).astype(bool), axis=1, bitorder="little") for plane in range(planes)])


def scores(planes: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """The inner product of each row with each anchor."""
    total = np.zeros((planes.shape[1], sums.shape[2]), sums.dtype)
    looked_up = np.empty_like(total)
    for plane in range(len(planes) - 1, -1, -1):
        total *= 2
        for group, of_bytes in enumerate(sums):
            np.take(of_bytes, planes[plane, :, group], axis=0, out=looked_up, mode="clip")
            total += looked_up
        if plane == len(planes) - 1:
            total *= -1  # in two's complement the highest bit counts below zero
    return total


class Search(NamedTuple):
    """A block of anchors, and for each the ranges of scores to search.

    Within a range the ``count`` best rows are wanted, of the anchor's own
    label or of any other.
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    own_label: bool
    count: int

    def run(self, batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Range (numbered through all anchors), score and id of the best rows."""
        best, low = (np.empty(0, np.int64),) * 3, self.low.copy()
        for batch in batches:
            ids, labels = batch.column("vec_id").to_numpy(), batch.column("label").to_numpy()
            vectors = whole_numbers(batch.column("embedding"), self.vectors.shape[1])
            for rows, anchors in self._blocks(labels):
                found = self._fitting(ids[rows], labels[rows], vectors[rows], anchors, low)
                best = best_rows(*(np.concatenate(both) for both in zip(best, found)), self.count)
                # Where all wanted rows are found, only better ones matter from here on.
                last = np.arange(self.count - 1, len(best[0]))
                last = last[best[0][last] == best[0][last - self.count + 1]]
                low.ravel()[best[0][last]] = best[1][last]
        return best

    def _blocks(self, labels: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Rows and anchors to compare, a bounded number at a time."""
        every = [(np.arange(len(labels)), np.arange(len(self.ids)))]
        if self.own_label:
            every = [(np.flatnonzero(labels == label), np.flatnonzero(self.labels == label)) for label in np.intersect1d(labels, self.labels)]
        for rows, anchors in every:
            for row in range(0, len(rows), ROWS_AT_ONCE):
                for anchor in range(0, len(anchors), ANCHORS_AT_ONCE):
                    yield rows[row : row + ROWS_AT_ONCE], anchors[anchor : anchor + ANCHORS_AT_ONCE]

    def _fitting(self, ids, labels, vectors, anchors, low) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        widest = vectors.shape[1] * max(1, int(np.abs(self.vectors[anchors]).max(initial=0))) * 2 * max(1, int(np.abs(vectors).max(initial=0)))
        kind = np.int32 if 0 < widest < 1 << 30 else np.int64
        score = scores(bit_planes(vectors), subset_sums(self.vectors[anchors].astype(kind)))
        fits = ((labels[:, None] == self.labels[anchors]) == self.own_label) & (ids[:, None] != self.ids[anchors])
        found = []
        for k in range(low.shape[1]):
            row, column = np.nonzero(fits & (score >= low[anchors, k]) & (score <= self.high[anchors, k]))
            found.append((anchors[column] * low.shape[1] + k, score[row, column].astype(np.int64), ids[row]))
        return tuple(np.concatenate(part) for part in zip(*found))


def best_rows(place: np.ndarray, score: np.ndarray, ids: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each place the ``count`` rows of the highest scores, ties by smaller
    id.  An id counts once, with its best score."""
    order = np.lexsort((-score, ids, place))
    again = (np.diff(place[order]) == 0) & (np.diff(ids[order]) == 0)
    order = order[np.append(True, ~again)[: len(order)]]
    order = order[np.lexsort((ids[order], -score[order], place[order]))]
    nth = np.arange(len(order)) - np.searchsorted(place[order], place[order])
    order = order[nth < count]
    return place[order], score[order], ids[order]


def whole_numbers(vectors: pa.Array, width: int) -> np.ndarray:
    """``floor(UNITS * x)`` of every component; missing ones count as 0, and
    those beyond ``width`` are left out."""
    sizes, values = vectors.value_lengths().to_numpy(zero_copy_only=False), vectors.flatten().to_numpy(zero_copy_only=False)
    at = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out = np.zeros((len(vectors), width), np.int64)
    inside = at < width
    out[np.repeat(np.arange(len(vectors)), sizes)[inside], at[inside]] = np.floor(UNITS * values[inside].astype(np.float64))
    return out


def usable(embeddings: DataFrame) -> DataFrame:
    """vec_id, label and embedding of the rows that have an id, a label and
    only finite components.  Other columns are left out."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = embeddings.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>"))
    return rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))


def mined(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """Hard negatives from ``rows`` for each of ``anchors``, both as ``usable``
    gives them.

    An anchor's positives are the best ``positives`` rows of its label besides
    itself.  Each positive gets the best ``negatives`` rows of other labels
    whose score is between ``least_percent`` % and all of its own.  Higher
    scores come first, ties by smaller id.  Fewer are returned where there are
    fewer.  Rows that share a vec_id are one candidate, with its best score,
    and one anchor.  An empty table gives an empty result.
    """
    one_each = anchors.groupBy("vec_id").agg(F.max(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*")
    one_each = stored(one_each, "anchors")
    blocks = max(1, -(-one_each.count() // ANCHORS_PER_BLOCK))
    blocked = one_each.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))

    open_range = blocked.withColumn("ranges", F.array(F.struct(F.lit(None).cast("long").alias("positive_id"), F.lit(None).cast("long").alias("score"))))
    found = _searched(rows, open_range, blocks, True, positives, least_percent)
    near = stored(_ranked(found, ["anchor_id"], positives).select("anchor_id", F.col("id").alias("positive_id"), "score"), "positives")

    ranges = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "score")).alias("ranges"))
    found = _searched(rows, blocked.join(ranges, "vec_id"), blocks, False, negatives, least_percent)
    ranked = _ranked(found, ["anchor_id", "positive_id", "positive_score"], negatives)
    return ranked.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


FOUND = "anchor_id long, positive_id long, positive_score long, id long, score long"


def _searched(rows: DataFrame, anchors: DataFrame, blocks: int, own_label: bool, count: int, least_percent: int) -> DataFrame:
    """The best rows of each task, one pass over ``rows`` for each block."""
    parts = []
    for block in range(blocks):
        held = anchors.where(F.col("block") == block).orderBy("vec_id").toArrow().combine_chunks()  # about ANCHORS_PER_BLOCK rows
        parts.append(stored(rows.mapInArrow(_search_of(held, own_label, count, least_percent), FOUND), "found"))
    return reduce(DataFrame.union, parts)


def _search_of(held: pa.Table, own_label: bool, count: int, least_percent: int):
    ranges = held["ranges"].to_pylist()
    width = max(map(len, ranges), default=1)
    # A range that an anchor lacks is empty: its lower end is above its upper end.
    low, high = np.full((len(ranges), width), 0), np.full((len(ranges), width), -1)
    named = np.zeros((len(ranges), width, 2), np.int64)
    for anchor, mine in enumerate(ranges):
        for k, positive in enumerate(mine):
            score = positive["score"]
            if score is None:
                low[anchor, k], high[anchor, k] = NO_SCORE, np.iinfo(np.int64).max
            else:
                low[anchor, k], high[anchor, k] = -(-least_percent * score // 100), score
                named[anchor, k] = positive["positive_id"], score
    vectors = held["embedding"].combine_chunks() if held.num_rows else pa.array([], pa.list_(pa.float64()))
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    dimensions = -(-max(vectors.value_lengths().to_pylist(), default=0) // 8) * 8
    search = Search(held["vec_id"].to_numpy(), held["label"].to_numpy(), whole_numbers(vectors, dimensions), low, high, own_label, count)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, score, ids = search.run(batches)
        of = named.reshape(-1, 2)[place]
        columns = [search.ids[place // width], of[:, 0], of[:, 1], ids, score]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "positive_id", "positive_score", "id", "score"])

    return find


def _ranked(found: DataFrame, keys: list[str], count: int) -> DataFrame:
    """The best rows of all tasks together."""
    once = found.groupBy(*keys, "id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "id"))
    return once.withColumn("rank", rank).where(F.col("rank") <= count)


def embedding_negatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hard negatives from all ``embeddings``, with every hundredth id as an
    anchor.  Every seventh id first gets the next of the ten labels, so that
    some rows are near those of another label."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = usable(spark.read.parquet(f"{sf_dir}/embeddings.parquet").withColumn("label", moved))
    return mined(rows, rows.where("vec_id % 100 = 0"))
