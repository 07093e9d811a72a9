"""Which documents repeat passages of a benchmark.

An item's windows are its spans of ``SPAN`` words; an item of fewer words is
one window.  Comparing every span of every document would be slow, so both
sides are winnowed first: of the ``GRAM``-word hashes in each span only the
smallest is kept.  Equal spans keep equal hashes, so each shared span leaves
at least one shared fingerprint.  Only around those are whole spans compared.

All of it is DataFrame functions; hashed words are joined, and no plan pairs
documents with each other.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlytics.llm.storage import stored

SPAN = 10
GRAM = 5
PER_SPAN = SPAN - GRAM + 1
"""GRAM-word hashes in a span, from which winnowing keeps the smallest."""
NOT_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ROW = ("doc_id", "text_hash")


def words(text: Column) -> Column:
    """Lower-case words of ASCII letters, digits and all other characters
    beyond ASCII; none for null."""
    return F.array_remove(F.split(F.translate(F.coalesce(text.cast("string"), F.lit("")), UPPER, LOWER), NOT_WORDS), "")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once a row, not once for each
    element that a function inside ``use`` walks over."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _starts(count: Column) -> Column:
    """1 to ``count``; nothing if that is below 1."""
    return F.when(count > 0, F.sequence(F.lit(1), count)).otherwise(F.array().cast("array<int>"))


def spans(hashes: Column, length: int) -> Column:
    """A hash for each span of ``length`` word hashes, in order."""
    return F.transform(_starts(F.size(hashes) - (length - 1)), lambda at: F.xxhash64(F.slice(hashes, at, length)))


def passages(text: Column, length: Column | int) -> Column:
    """The words of each span of ``length`` words, in order."""
    return _once(words(text), lambda w: F.transform(_starts(F.size(w) - length + 1), lambda at: F.array_join(F.slice(w, at, length), " ")))


def winnowed(hashes: Column) -> Column:
    """The distinct fingerprints of a text given by its word hashes."""

    def smallest(grams: Column) -> Column:
        return F.transform(_starts(F.size(grams) - (PER_SPAN - 1)), lambda at: F.array_min(F.slice(grams, at, PER_SPAN)))

    return F.array_distinct(_once(spans(hashes, GRAM), smallest))


def _hashed(text: Column) -> Column:
    return F.transform(words(text), lambda word: F.xxhash64(word))


def _span_hashes(text: Column, length: int) -> Column:
    return _once(_hashed(text), lambda hashes: spans(hashes, length))


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """length, window (the words) and items (distinct ids) of each distinct
    window.  Items without words have none; null ids are left out."""
    length = F.least(F.size(words(F.col("text"))), F.lit(SPAN))
    item = benchmark.where(F.col("item_id").isNotNull()).select(F.col("item_id").cast("string"), "text", length.alias("length"))
    each = item.where("length > 0").select("item_id", "length", F.explode(passages(F.col("text"), F.col("length"))).alias("window"))
    return each.groupBy("length", "window").agg(F.collect_set("item_id").alias("items"))


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """For each row of ``docs``: doc_id, n_words, n_hit (words inside a
    benchmark window), n_items, items_sha256 and contaminated.

    A null or empty text has no words and no hits.  Repeated rows each get
    their result; columns besides doc_id and text are ignored.  An empty
    benchmark hits nothing.
    """
    windows = stored(benchmark_windows(benchmark), "benchmark_windows")
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    hits = stored(_hits(rows, windows), "benchmark_hits")
    # Windows that overlap share words: each adds only what lies beyond the ones before it.
    before = Window.partitionBy(*ROW).orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.coalesce(F.max(F.col("start") + F.col("length")).over(before), F.lit(0))
    new = F.greatest(F.lit(0), F.col("start") + F.col("length") - F.greatest(F.col("start"), covered))
    items = F.array_sort(F.array_distinct(F.flatten(F.collect_set("items"))))
    found = hits.withColumn("new", new).groupBy(*ROW).agg(F.sum("new").alias("n_hit"), items.alias("items"))
    counted = rows.select(*ROW, F.size(words(F.col("text"))).cast("long").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return counted.join(_renamed(found), _same_row(), "left").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def _renamed(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed({name: f"hit_{name}" for name in ROW})


def _same_row() -> Column:
    return F.col("doc_id").eqNullSafe(F.col("hit_doc_id")) & F.col("text_hash").eqNullSafe(F.col("hit_text_hash"))


def _hits(rows: DataFrame, windows: DataFrame) -> DataFrame:
    """doc_id, text_hash, start, length and items of each benchmark window in
    a document."""
    lengths = [r[0] for r in windows.select("length").distinct().collect()]  # at most SPAN numbers
    marks = windows.where(F.col("length") == SPAN).select(F.explode(_once(_hashed(F.col("window")), winnowed)).alias("mark")).distinct()
    suspects = rows.select(*ROW, F.explode(_once(_hashed(F.col("text")), winnowed)).alias("mark")).join(marks, "mark", "left_semi").select(*ROW)
    # A span shorter than SPAN may leave no fingerprint, so short items are looked up at every word.
    for length in sorted(set(lengths) - {SPAN}):
        short = windows.where(F.col("length") == length).select(F.xxhash64(_hashed(F.col("window"))).alias("mark"))
        each = rows.select(*ROW, F.explode(_span_hashes(F.col("text"), length)).alias("mark"))
        suspects = suspects.union(each.join(short, "mark", "left_semi").select(*ROW))
    texts = rows.join(_renamed(suspects.distinct()), _same_row(), "left_semi")
    found = None
    for length in lengths:
        own = windows.where(F.col("length") == length)
        each = texts.select(*ROW, F.posexplode(passages(F.col("text"), length)).alias("start", "window"))
        part = each.join(own, "window").select(*ROW, "start", "length", "items")
        found = part if found is None else found.union(part)
    if found is None:
        return rows.select(*ROW, F.lit(0).alias("start"), F.lit(0).alias("length"), F.array().cast("array<string>").alias("items")).where(F.lit(False))
    return found


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each of the ``documents`` repeats ``benchmark`` texts."""
    return contamination(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
