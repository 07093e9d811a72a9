"""Near-duplicate documents by BagMinHash signatures.

A document is a bag of its five-word shingles, each as often as it occurs.
Two documents are near duplicates if their bags overlap by 0.8 or more: the sum
of the smaller counts over the sum of the larger ones.  Classes join documents
over chains of such links.

BagMinHash gives each shingle a stream of random points in time, at a rate in
proportion to its count, and a signature keeps the earliest point in each of
its places.  Counts are cut into ranges (0 to 1, 1 to 2, 2 to 4, and so on).
Each range has a stream of its own, and a count that ends within a range keeps
the points below it, so that a shingle that occurs a thousand times costs a few
streams.  Two signatures agree in a place with the chance of the overlap.

Documents whose signatures agree in a whole band of places are candidates, and
each candidate pair is verified on the whole texts.
"""

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.llm.hashed_words import joined, mixed, runs, simplified, within_texts, word_windows
from barlytics.llm.storage import likely_among, looked_up, slices, stored

SHINGLE_WORDS = 5
LEAST_OVERLAP = 0.8
BANDS, ROWS = 32, 6
"""At an overlap of 0.8 all bands differ for 1 pair in 17,000."""
PLACES = BANDS * ROWS
BLOCK_ROWS = 400
"""Members of a large band that are compared at a time with as many others."""
STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, hash and count of each distinct shingle of each text.  A text of
    fewer than five words has one shingle; one without words has none."""
    plain = simplified(joined(texts))
    words = runs(plain, b" ")
    held = np.diff(words.ends, prepend=0)
    at, hashes = word_windows(words, SHINGLE_WORDS)
    text = words.text_of()[at]
    for length in range(1, SHINGLE_WORDS):
        if (held == length).any():
            start, short = word_windows(words, length)
            mine = held[words.text_of()[start]] == length
            text, hashes = np.append(text, words.text_of()[start[mine]]), np.append(hashes, short[mine])
    _, first, times = np.unique(within_texts(hashes, text), return_index=True, return_counts=True)
    return text[first], hashes[first], times


def signatures(text: np.ndarray, hashes: np.ndarray, times: np.ndarray, n_texts: int, places: int = PLACES) -> np.ndarray:
    """One row per text: the identity of the earliest point in each place, or
    zeros for a text without shingles."""
    # Ranges 0 to 1, 1 to 2, 2 to 4 and on, as far as each count reaches.
    depth = np.ceil(np.log2(times)).astype(np.int64) + 1
    item = np.repeat(np.arange(len(times)), depth)
    level = np.arange(len(item)) - np.repeat(np.cumsum(depth) - depth, depth)
    low, size = np.where(level, 2.0 ** (level - 1), 0.0), 2.0 ** np.maximum(level - 1, 0)
    stream = mixed(hashes[item] + STEP * level.astype(np.uint64))
    text, reach = text[item], (times[item] - low) / size
    total = np.bincount(text, np.minimum(reach, 1.0) * size, n_texts)
    earliest, identity = np.full(n_texts * places, np.inf), np.zeros(n_texts * places, np.uint64)
    until = (math.log(places) + 5) / np.maximum(total, 1) / places
    left = np.arange(len(stream))
    while len(left):
        _first_points(earliest, identity, text[left], stream[left], size[left], reach[left], until, places)
        unfilled = np.isinf(earliest.reshape(n_texts, places)).any(1) & (total > 0)
        until = np.where(unfilled, until * 2, until)
        left = np.flatnonzero(unfilled[text])
    return identity.reshape(n_texts, places)


def _first_points(earliest, identity, text, stream, size, reach, until, places) -> None:
    """Run every stream until its text's time is up and keep earliest points."""
    now, state, rate = np.zeros(len(text)), stream, size * places
    while len(text):
        state = mixed(state + STEP)
        now = now - np.log(((state >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / rate
        on = now <= until[text]
        text, now, state, rate, reach = text[on], now[on], state[on], rate[on], reach[on]
        drawn = mixed(state ^ STEP)
        held = (drawn >> np.uint64(40)) * 2.0**-24 < reach
        place = text[held] * places + ((drawn[held] & np.uint64(0xFFFFFFFF)) % np.uint64(places)).astype(np.int64)
        np.minimum.at(earliest, place, now[held])
        won = earliest[place] == now[held]
        identity[place[won]] = state[held][won]


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One hash per band of each signature, different from band to band."""
    bands = signature.reshape(len(signature), BANDS, ROWS)
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(signature), 1))
    for row in range(ROWS):
        keys = mixed(keys * STEP + bands[:, :, row])
    return keys.view(np.int64)


def overlaps(left: pa.Array, right: pa.Array) -> np.ndarray:
    """The weighted Jaccard similarity of each pair of texts."""
    both = [shingles(side) for side in (left, right)]
    totals = [np.bincount(text, times, len(left)) for text, _, times in both]
    keys = [within_texts(hashes, text) for text, hashes, _ in both]
    _, a, b = np.intersect1d(*keys, assume_unique=True, return_indices=True)
    shared = np.bincount(both[0][0][a], np.minimum(both[0][2][a], both[1][2][b]), len(left))
    return shared / np.maximum(1, totals[0] + totals[1] - shared)


def _signed(docs: DataFrame) -> DataFrame:
    """doc_id, a digest of the words, and the band keys of each text."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            texts = batch.column("text")
            plain = simplified(joined(texts))
            digests = [hashlib.blake2b(b" ".join(plain.data[a:b].tobytes().split()), digest_size=16).digest() for a, b in zip(plain.bounds, plain.bounds[1:])]
            keys = band_keys(signatures(*shingles(texts), len(texts)))
            bands = pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1) * BANDS, pa.int32()), pa.array(keys.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(digests, pa.binary()), bands], ["doc_id", "words", "bands"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(sign, "doc_id long, words binary, bands array<long>")


def _linked(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose texts overlap enough."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text_b", 1 << 20):
            near = overlaps(batch.column("text_a"), batch.column("text_b")) >= LEAST_OVERLAP
            yield batch.select(["a", "b"]).filter(pa.array(near))

    text = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    of_b = pairs.join(text.withColumnsRenamed({"id": "b", "text": "text_b"}), "b")
    both = of_b.join(text.withColumnsRenamed({"id": "a", "text": "text_a"}), "a")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(verify, "a long, b long")


def _linked_in_blocks(members: DataFrame, docs: DataFrame) -> DataFrame:
    """Pairs (a, b) that connect whatever the members of each band connect.

    A large band is dealt into blocks, and each two blocks are compared in one
    task of bounded size.  Only connections leave it, at most one per document,
    and never the pairs.
    """
    blocks = F.ceil(F.col("n") / BLOCK_ROWS).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), blocks).cast("int")
    dealt = members.select("band", "doc_id", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    dealt = dealt.select("band", "doc_id", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def connect(group: pa.Table) -> pa.Table:
        ids, text = group["doc_id"].to_numpy(), group["text"].combine_chunks()
        roots = connected(text if isinstance(text, pa.Array) else pa.concat_arrays(text.chunks))
        return pa.table({"a": ids[roots], "b": ids}).filter(pa.array(roots != np.arange(len(ids))))

    return dealt.join(texts, "doc_id").groupBy("band", "low", "high").applyInArrow(connect, "a long, b long")


def connected(texts: pa.Array, columns: int = 8_192) -> np.ndarray:
    """For each text the first one that chains of overlaps connect it with."""
    text, hashes, times = shingles(texts)
    # The second occurrence of a shingle is an item of its own, and so on: bags become sets.
    item = np.repeat(np.arange(len(times)), times)
    nth = np.arange(len(item)) - np.repeat(np.cumsum(times) - times, times)
    text = text[item]
    _, column, holders = np.unique(mixed(hashes[item] + STEP * nth.astype(np.uint64)), return_inverse=True, return_counts=True)
    held = np.bincount(text, minlength=len(texts))
    number = np.cumsum(holders > 1) - 1
    common = holders[column] > 1
    text, column = text[common], number[column[common]]
    shared = np.zeros((len(texts), len(texts)), np.float32)
    for start in range(0, int((holders > 1).sum()), columns):
        here = (column >= start) & (column < start + columns)
        holds = np.zeros((len(texts), columns), np.float32)
        holds[text[here], column[here] - start] = 1
        shared += holds @ holds.T
    near = shared >= LEAST_OVERLAP * (held[:, None] + held - shared)
    np.fill_diagonal(near, True)
    root = np.arange(len(texts))
    while True:
        lower = np.where(near, root, len(root)).min(1) if len(root) else root
        if (lower == root).all():
            return root
        root = lower


def components(links: DataFrame) -> DataFrame:
    """id and root (smallest id) of everything that ``links`` (a, b) connect.

    Every edge leads from an id to a smaller one.  A round moves each edge's end
    on to the smallest id that this end leads to, and then hangs everything that
    an id leads to on the smallest of them, until all hang on a root.  A round
    moves (id, id) rows only, and its result is a stored table.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("root")).where("id != root").distinct(), "links")
    seen = _summary(edges)
    while True:
        onward = edges.groupBy(F.col("id").alias("root")).agg(F.min("root").alias("least"))
        moved = looked_up(edges, onward, "root").select("id", F.coalesce("least", "root").alias("root")).distinct()
        lowest = moved.groupBy("id").agg(F.min("root").alias("least"))
        hung = moved.join(lowest, "id").where("root != least").select(F.col("root").alias("id"), F.col("least").alias("root"))
        edges = stored(hung.union(lowest.select("id", F.col("least").alias("root"))).distinct(), "links")
        now = _summary(edges)
        if now == seen:
            return edges
        seen = now


def _summary(edges: DataFrame) -> tuple:
    return edges.agg(F.count("*"), F.sum(F.xxhash64("id", "root").cast("decimal(38,0)"))).first()


def duplicate_classes(docs: DataFrame) -> DataFrame:
    """doc_id and class_id of each row of ``docs``; a class is named by its
    smallest doc_id, which is the document to keep.

    Texts of the same words are copies whatever their case and punctuation, and
    so are all texts without words, null ones too.  Copies count as one text
    from there on.  Rows that share a doc_id are one document; rows whose
    doc_id is null get a null class.  Other columns are ignored.
    """
    docs = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    signed = stored(_signed(docs), "signatures")
    copies = signed.groupBy("words").agg(F.min("doc_id").alias("first"))
    firsts = signed.join(copies, (signed["doc_id"] == copies["first"]) & (signed["words"] == copies["words"])).select("doc_id", "bands")
    bands = stored(firsts.select("doc_id", F.explode("bands").alias("band")), "bands")

    # Most bands have one member, which is left out before anything is joined.
    least = stored(bands.groupBy("band").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("last")).where("a != last").select("band", "a"), "shared_bands")
    members = stored(likely_among(bands, least, "band").distinct(), "members")

    # Each band's smallest member against all others: as many pairs as members.
    stars = stored(looked_up(members, least, "band").where("doc_id != a").select("a", F.col("doc_id").alias("b")).distinct(), "candidates")
    # Every document that shares a band is in a pair; the texts of all others stay where they are from here on.
    paired = stars.select(F.col("a").alias("doc_id")).union(stars.select("b")).distinct()
    docs = stored(likely_among(docs, paired, "doc_id"), "candidate_texts")
    roots = components(_linked(stars, docs))

    # Only where a band still holds several classes can a link be missing.
    open_members = _open_members(members, roots)
    few = open_members.where(F.col("n") <= BLOCK_ROWS // 16)
    other = few.select("band", F.col("doc_id").alias("b"), F.col("root").alias("root_b"))
    rest = few.withColumnRenamed("doc_id", "a").join(other, "band").where("a < b and root != root_b").select("a", "b").distinct()
    found = _linked(rest, docs).union(_linked_in_blocks(open_members.where(F.col("n") > BLOCK_ROWS // 16), docs))
    roots = components(roots.select(F.col("id").alias("a"), F.col("root").alias("b")).union(found))

    of_copies = copies.join(roots, copies["first"] == roots["id"], "left").select("words", F.coalesce("root", "first").alias("class_id"))
    return looked_up(signed.select("doc_id", "words"), stored(of_copies, "classes"), "words").select("doc_id", "class_id")


def _open_members(members: DataFrame, roots: DataFrame) -> DataFrame:
    """band, doc_id, root and n of the ``n`` members of bands with several
    classes, without each band's smallest, which all others have been compared
    with."""
    placed = members.join(roots.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn("root", F.coalesce("root", "doc_id"))
    bands = placed.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.min("doc_id").alias("tried"), F.count("*").alias("n")).where("low != high")
    return stored(placed.join(bands, "band").where("doc_id != tried").select("band", "doc_id", "root", "n"), "open_bands")


def document_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate class of all ``documents``."""
    return duplicate_classes(spark.read.parquet(f"{sf_dir}/documents.parquet"))
