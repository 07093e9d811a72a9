"""Token-id files: documents as packed ids in one global order.

A corpus is written as blocks of documents in ascending ``doc_id``.  A block
is one row of a Parquet folder, so that Spark commits, lists and prunes the
files on any store:

==============  ===========================================================
part, part_at   file order, and the number of ids in that part before the block
doc_id          the block's documents
n_tokens        ids of each, with the end id
word_end        words of ``packed`` up to each document's end
packed          all ids in Simple-8b words, little-endian
==============  ===========================================================
"""

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlytics.llm import simple8b
from barlytics.llm.storage import slices
from barlytics.llm.tokens import ID_TYPE, read_tokenizer, word_ids
from barlytics.session import run_folder

BLOCKS = "part int, part_at long, doc_id array<long>, n_tokens array<long>, word_end array<long>, packed binary"


def write_token_files(docs: DataFrame, tokenizer_path: str, path: str, end_id: int, text_bytes_per_part: int = 32 << 20) -> None:
    """Encode every whole text of ``docs`` (doc_id, text) and write the files.

    ``end_id`` closes each document; a null or empty text is that id alone.
    Repeated rows are kept, next to each other.  Other columns are ignored.
    Texts move once, to put them in order, and are encoded after that.
    """
    definition = read_tokenizer(tokenizer_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, part, part_at = word_ids(definition), TaskContext.get().partitionId(), 0
        for batch in slices(batches, "text", 1 << 20):
            ids, ends = ids_of.encode(batch.column("text"), end_id)
            words, word_end = simple8b.encode(ids, ends)
            row = {"part": part, "part_at": part_at, "doc_id": batch.column("doc_id").to_pylist(), "n_tokens": np.diff(ends, prepend=0), "word_end": word_end, "packed": words.tobytes()}
            yield pa.RecordBatch.from_pylist([row], _arrow_blocks())
            part_at += int(ends[-1])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, round(size / text_bytes_per_part))
    in_order = texts.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    in_order.mapInArrow(encode, BLOCKS).write.parquet(path)


def _arrow_blocks() -> pa.Schema:
    longs = pa.list_(pa.int64())
    return pa.schema([("part", pa.int32()), ("part_at", pa.int64()), ("doc_id", longs), ("n_tokens", longs), ("word_end", longs), ("packed", pa.binary())])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: doc_id, start (ids of all documents before it),
    n_tokens, and ids_crc32 over its ids as little-endian 32-bit integers."""
    blocks = spark.read.schema(BLOCKS).parquet(path)
    # One row per part: the running total over parts is over file counts, not documents.
    parts = blocks.groupBy("part").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n)).alias("held"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("part_start"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = {name: batch.column(name)[row] for name in ("part", "part_at", "doc_id", "n_tokens", "packed")}
                counts = block["n_tokens"].values.to_numpy()
                ids = simple8b.decode(np.frombuffer(block["packed"].as_buffer(), "<u8")).astype(ID_TYPE)
                ends = np.cumsum(counts)
                sums = [zlib.crc32(ids[a:b]) for a, b in zip((ends - counts).tolist(), ends.tolist(), strict=True)]
                at = ends - counts + block["part_at"].as_py()
                part = np.full(len(counts), block["part"].as_py(), np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(part), block["doc_id"].values, pa.array(at), pa.array(counts), pa.array(sums, pa.int64())], ["part", "doc_id", "at", "n_tokens", "ids_crc32"])

    docs = blocks.select("part", "part_at", "doc_id", "n_tokens", "packed").mapInArrow(decode, "part int, doc_id long, at long, n_tokens long, ids_crc32 long")
    return docs.join(starts, "part").select("doc_id", (F.col("part_start") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all ``documents`` as token-id files and read them back."""
    path = run_folder(spark, "token_files")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    write_token_files(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), path, end_id=1)
    return read_token_files(spark, path)
