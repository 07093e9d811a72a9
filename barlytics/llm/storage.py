"""Helpers the corpus jobs share: stored intermediate tables and bounded slices."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.session import run_folder

KEY_BITS = 1 << 27
"""Of the bitmap of ``likely_among``: 16 MB."""


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under ``spark.checkpoint.dir``
    and read it back, so that later jobs neither recompute it nor depend on
    the executors that made it."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def looked_up(rows: DataFrame, values: DataFrame, key: str) -> DataFrame:
    """A left join of ``rows``, a stored table, with ``values``, which has one
    row for each ``key``.

    A key with more than a thousandth of all rows would fill one task of a
    shuffled join.  There are fewer than a thousand such keys, so their values
    are broadcast, and only the rows of all other keys are shuffled.
    """
    often = rows.groupBy(key).agg(F.count("*").alias("held")).where(F.col("held") * 1000 > rows.count()).select(key, F.lit(True).alias("often"))
    marked = rows.join(F.broadcast(often.join(values, key, "left")), key, "left")
    rest = marked.where("often IS NULL").select(rows.columns).join(values, key, "left")
    return marked.where("often").select(rest.columns).union(rest)


def likely_among(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key``, a number, is in the table ``keys``, and a few others.

    A join that follows need not shuffle what can't match.  Only a bitmap of
    hashed keys is broadcast, which has ``KEY_BITS`` however many keys there are,
    and the rows stay where they are.
    """
    place = F.pmod(F.xxhash64(F.col(key).cast("long")), F.lit(KEY_BITS)) + 1
    bucket, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place).cast("int")
    maps = keys.select(bucket.alias("key_bucket"), bit.alias("key_bit")).repartition("key_bucket").groupBy("key_bucket").agg(F.bitmap_construct_agg("key_bit").alias("key_bits"))
    byte = F.conv(F.hex(F.substring("key_bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return rows.join(F.broadcast(maps), bucket == F.col("key_bucket")).where(F.getbit(byte, bit % 8) == 1).select(rows.columns)


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that ``column`` holds about ``max_bytes`` of text
    in each slice.  A longer value gets a slice of its own; none is cut."""
    for batch in batches:
        sizes = [len(v) if v is not None else 0 for v in _views(batch.column(column))]
        start = held = 0
        for row, size in enumerate(sizes):
            if row > start and held + size > max_bytes:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += size
        if batch.num_rows > start:
            yield batch.slice(start)


def text_filter(passes: Callable[[pa.Array], np.ndarray], max_bytes: int = 1 << 20) -> Column:
    """A condition on the whole ``text`` of each row.  Only texts go to Python,
    in slices of ``max_bytes``, and only the verdicts come back."""

    @F.arrow_udf("boolean")
    def verdict(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        verdicts = [passes(piece.column("text")) for piece in slices(iter([batch]), "text", max_bytes)]
        return pa.array(np.concatenate(verdicts) if verdicts else np.empty(0, bool), pa.bool_())

    return verdict(F.col("text").cast("string"))


def _views(values: pa.Array) -> Iterator[memoryview | None]:
    return (v.as_buffer() and memoryview(v.as_buffer()) if v.is_valid else None for v in values)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> pa.RecordBatch:
    """Texts and labels of at most ``most`` documents, chosen and ordered by a
    hash of their ids, for training a model.

    Rows without an id, a text or a label are left out, as are repeated ids.
    ``most`` bounds what is broadcast and what the driver holds.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull()).groupBy("doc_id").agg(F.max(label).alias(label))
    place = F.xxhash64("doc_id")
    chosen = known.select("doc_id", label, place.alias("place")).orderBy("place", "doc_id").limit(most)
    texts = docs.where(F.col("text").isNotNull()).select("doc_id", F.col("text").cast("string"))
    rows = texts.join(F.broadcast(chosen), "doc_id").select("text", label, "place").toArrow()
    rows = rows.sort_by([("place", "ascending"), ("text", "ascending")]).combine_chunks()
    return pa.RecordBatch.from_arrays([rows.column(name).combine_chunks() if rows.num_rows else pa.array([], rows.schema.field(name).type) for name in ("text", label)], ["text", label])
