"""Best-fit packing of tokenized documents into sequences of fixed length.

Pieces go into bins by the sum-of-squares rule: each is placed where the
squared numbers of open bins per remaining gap add up to the least, which
keeps many different gaps open and so leaves little unused in the end.
"""

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.llm.storage import slices, stored
from barlytics.llm.tokens import read_tokenizer, word_ids

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int) -> DataFrame:
    """Each whole text's ids and ``end_id``, cut into pieces of ``capacity``.

    Only longer documents are cut; their last piece may be shorter.  A null
    or empty text is ``end_id`` alone.  Repeated rows stay; columns besides
    doc_id and text are ignored.
    """
    definition = read_tokenizer(tokenizer_path)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            ids, ends = word_ids(definition).encode(batch.column("text"), end_id)
            lengths = np.diff(ends, prepend=0)
            pieces = -(-lengths // capacity)
            doc = np.repeat(np.arange(len(ends)), pieces)
            piece = np.arange(len(doc)) - (np.cumsum(pieces) - pieces)[doc]
            length = np.minimum(capacity, lengths[doc] - piece * capacity)
            first = (ends - lengths)[doc] + piece * capacity
            sums = [zlib.crc32(ids[a : a + n]) for a, n in zip(first.tolist(), length.tolist(), strict=True)]
            columns = [batch.column("doc_id").take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(piece * capacity), pa.array(length), pa.array(sums, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


def pack(pieces: DataFrame, capacity: int, pieces_per_task: int = 20_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to
    ``capacity``.

    The rows are dealt out evenly whatever their keys are, and each task packs
    its own: a few unfilled bins per ``pieces_per_task`` rows is all that more
    tasks cost.  An empty table gives an empty result.
    """

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = list(frames)
        if held:
            own = pd.concat(held).sort_values("length", ascending=False, kind="stable")
            bins, offsets = sum_of_squares(own["length"].to_numpy(), capacity)
            yield own.assign(sequence_id=(TaskContext.get().partitionId() << 32) + bins, offset=offsets)

    tasks = max(1, -(-pieces.count() // pieces_per_task))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return pieces.repartition(tasks).mapInPandas(place, f"{schema}, sequence_id long, offset long")


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each length, in the order given, and its place there."""
    open_bins = np.zeros(capacity + 1)  # by gap
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    bins, offsets, opened = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for row, length in enumerate(lengths.tolist()):
        # Filling a gap takes one bin from its count and adds one to the count of what is left.
        before, after = open_bins[length:capacity], open_bins[: capacity - length]
        change = np.where(before > 0, after - before + 1, np.inf)
        if len(change) and before[0] > 0:
            change[0] = 0.5 - before[0]  # a full bin is open no more
        best = int(change.argmin()) if len(change) else -1
        if best >= 0 and change[best] <= open_bins[capacity - length] + 0.5:
            gap = length + best
            bins[row] = waiting[gap].pop()
            open_bins[gap] -= 1
        else:
            gap, bins[row] = capacity, opened
            opened += 1
        offsets[row] = capacity - gap
        if gap > length:
            waiting[gap - length].append(bins[row])
            open_bins[gap - length] += 1
    return bins, offsets


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All ``documents`` packed into sequences of at most 2048 tokens."""
    return pack_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def pack_texts(docs: DataFrame, capacity: int = 2048) -> DataFrame:
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(stored(token_pieces(docs, tokenizer, end_id=0, capacity=capacity), "token_pieces"), capacity)
