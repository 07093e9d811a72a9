"""Loading cleaned price batches into the keyed prices table.

``price_loads`` holds batches of master-file rows; batches apply in
(loaded_at, batch_id) order to a table keyed by (Ticker, Date), a batch's
time being the earliest ``loaded_at`` among its rows.  A row
cannot be keyed when its Date or Ticker is NULL, when the Ticker is longer
than the key column allows, or when its key occurs more than once in its
batch.  Keys compare exactly: case and white space are kept.

Most questions about a load have a declarative answer.
:func:`classify_load_rows` tags every incoming row in one pass: rows that
cannot be keyed are split off before any shuffle (so a flood of NULL keys
never lands in one task), and the rest are hash-partitioned once by
(Ticker, Date) and sorted by batch order.  Two window passes over that one
partitioning find keys repeated within a batch (the rows of the same batch
are peers in the batch order), the batch that first stored each key, and
whether a row is the latest version of its key.  Every other answer is a
filter or a per-batch count of that one tagged frame.

Two loaders are stateful and really write:

* :func:`load_strict` refuses a whole batch if any of its rows breaks the
  key, which makes each batch's fate depend on the batches accepted before
  it.  Spark finds which batches share keys; only the verdicts, one a batch,
  are reached one after another.
* :func:`apply_batches` applies batches to a durable table that later calls
  extend.  A batch counts only once it is in the commit log, so one cut off
  midway leaves no trace, and a committed batch is not applied again.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlytics.operators.indicators import trading_signals as signals_from_prices
from barlytics.schema import MAX_TICKER_LENGTH, PRICE_COLUMNS
from barlytics.session import run_folder
from barlytics.sources.parts import read_or_empty, read_parts, write_part
from barlytics.sources.tables import read_table

log = logging.getLogger("barlytics")

BATCH_ORDER = ["loaded_at", "batch_id"]
VALUE_COLUMNS = ["Open", "High", "Low", "Close", "AdjClose", "Volume"]
INVALID_REASONS = ["null_key", "long_ticker", "repeated_in_batch"]


def with_batch_time(loads: DataFrame) -> DataFrame:
    """Give every row its batch's time: the earliest ``loaded_at`` of the batch.

    A batch is loaded once, so all its rows should carry one time; taking
    the earliest keeps the batch order well defined when they do not.  The
    per-batch times are one small row per batch, joined back (broadcast by
    adaptive execution once their size is known).
    """
    times = loads.groupBy("batch_id").agg(F.min("loaded_at").alias("_batch_time"))
    return (
        loads.join(times, "batch_id")
        .withColumn("loaded_at", F.col("_batch_time"))
        .drop("_batch_time")
    )


def is_valid(reason: Column) -> Column:
    """Whether a classified row can be keyed (stored or already stored)."""
    return ~F.coalesce(reason.isin(*INVALID_REASONS), F.lit(False))


def _key_window():
    return Window.partitionBy("Ticker", "Date").orderBy(*BATCH_ORDER)


def _same_values(stored: str) -> Column:
    """Whether a row equals the stored struct in every value, NULL matching NULL."""
    checks = [F.col(c).eqNullSafe(F.col(f"{stored}.{c}")) for c in VALUE_COLUMNS]
    out = checks[0]
    for c in checks[1:]:
        out = out & c
    return out


def classify_load_rows(loads: DataFrame) -> DataFrame:
    """Every incoming row with what loading it does.

    Added columns: ``reason`` (``null_key``, ``long_ticker``,
    ``repeated_in_batch``, ``already_stored`` or NULL when the row stores
    its key), ``stored_batch_id`` and ``same_values`` (for rows whose key an
    earlier batch stored) and ``latest`` (the valid row of the last batch to
    carry its key, the version an upsert keeps).
    """
    key_check = (
        F.when(F.col("Date").isNull() | F.col("Ticker").isNull(), F.lit("null_key"))
        .when(F.length("Ticker") > MAX_TICKER_LENGTH, F.lit("long_ticker"))
    )
    flagged = with_batch_time(loads).withColumn("reason", key_check)
    unkeyed = flagged.where(F.col("reason").isNotNull()).withColumns(
        {
            "stored_batch_id": F.lit(None).cast("bigint"),
            "same_values": F.lit(None).cast("boolean"),
            "latest": F.lit(False),
        }
    )
    w = _key_window()
    copies = F.count(F.lit(1)).over(w.rangeBetween(Window.currentRow, Window.currentRow))
    keyed = flagged.where(F.col("reason").isNull()).withColumn(
        "reason", F.when(copies > 1, F.lit("repeated_in_batch"))
    )
    repeated = keyed.where(F.col("reason").isNotNull()).withColumns(
        {
            "stored_batch_id": F.lit(None).cast("bigint"),
            "same_values": F.lit(None).cast("boolean"),
            "latest": F.lit(False),
        }
    )
    first = F.first(F.struct("batch_id", *VALUE_COLUMNS)).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    valid = (
        keyed.where(F.col("reason").isNull())
        .withColumns({"_stored": first, "_next": F.lead("batch_id").over(w)})
        .withColumns(
            {
                "reason": F.when(
                    F.col("_stored.batch_id") != F.col("batch_id"), F.lit("already_stored")
                ),
                "stored_batch_id": F.col("_stored.batch_id"),
                "same_values": _same_values("_stored"),
                "latest": F.col("_next").isNull(),
            }
        )
        .withColumns(
            {
                "stored_batch_id": F.when(
                    F.col("reason").isNotNull(), F.col("stored_batch_id")
                ),
                "same_values": F.when(F.col("reason").isNotNull(), F.col("same_values")),
            }
        )
        .drop("_stored", "_next")
    )
    return unkeyed.unionByName(repeated).unionByName(valid)


def _loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_loads")


def _stored_rows(rows: DataFrame) -> DataFrame:
    return rows.select(*PRICE_COLUMNS, "batch_id")


def invalid_rows(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isin(*INVALID_REASONS)).select(
        "batch_id", "Date", "Ticker", "Close", "Volume", "reason"
    )


def conflicting_rows(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason") == "already_stored").select(
        "batch_id", "Ticker", "Date", "stored_batch_id", "same_values"
    )


def first_versions(classified: DataFrame) -> DataFrame:
    """The table a skip-on-conflict load builds: each key's first valid row."""
    return _stored_rows(classified.where(F.col("reason").isNull()))


def latest_versions(classified: DataFrame) -> DataFrame:
    """The table an upsert builds: each key's row from the last batch carrying it."""
    return _stored_rows(classified.where(F.col("latest")))


def batch_counts(classified: DataFrame) -> DataFrame:
    """Per batch: rows read, invalid, already stored, and inserted."""
    return classified.groupBy("batch_id").agg(
        F.max("loaded_at").alias("loaded_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("reason").isin(*INVALID_REASONS)).alias("invalid"),
        F.count_if(F.col("reason") == "already_stored").alias("conflicts"),
        F.count_if(F.col("reason").isNull()).alias("inserted"),
    )


def invalid_price_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming rows that cannot be keyed, with the first reason."""
    return invalid_rows(classify_load_rows(_loads(spark, data_dir)))


def key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid incoming rows whose key an earlier batch already stored."""
    return conflicting_rows(classify_load_rows(_loads(spark, data_dir)))


def load_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch_counts(classify_load_rows(_loads(spark, data_dir)))


def signals_from_loaded(prices: DataFrame) -> DataFrame:
    """The signals of stored prices that have a Close."""
    return signals_from_prices(prices.where(F.col("Close").isNotNull()))


def loaded_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signals computed from the prices table the merged loads built."""
    return signals_from_loaded(latest_versions(classify_load_rows(_loads(spark, data_dir))))


# ---------------------------------------------------------------------------
# Strict loading: a batch that breaks the key is refused whole.


@dataclass
class StrictLoad:
    """Outcome of a strict load: the stored table and one row per batch."""

    table: DataFrame
    report: DataFrame


STORED_BEFORE = -1
"""The place, before all batches, of the rows that a table holds already."""


def shared_keys(keys: DataFrame) -> DataFrame:
    """Each batch's ``place`` with the places of the ``earlier`` batches that
    share a key with it, for batches that share any."""
    carriers = keys.groupBy("Ticker", "Date").agg(F.sort_array(F.collect_set("place")).alias("places"))
    # Batches that reload the same range share many keys: take each set of batches once.
    carriers = carriers.where(F.size("places") > 1).select("places").distinct()
    each = carriers.select("places", F.explode("places").alias("place"))
    pairs = each.select("place", F.explode("places").alias("earlier")).where(F.col("earlier") < F.col("place"))
    return pairs.distinct().groupBy("place").agg(F.collect_list("earlier").alias("earlier"))


def load_strict(spark: SparkSession, loads: DataFrame, out_dir: str) -> StrictLoad:
    """Apply batches in order; refuse any batch with an unkeyable row or a
    key already stored, and append all rows of the others.

    Creates the typed table (``table/``) if absent, appends accepted
    batches, and records every batch's outcome (``report/``: batch_id,
    status, reason, rows stored).  Spark finds, for all batches at once,
    those with an unkeyable row and which of the others share a key.  What
    remains to be done in batch order needs no price rows: a batch is refused
    if it shares a key with one that was accepted before it.
    """
    table_dir = f"{out_dir}/table"
    spark.createDataFrame([], _table_schema(loads)).write.mode("append").parquet(table_dir)
    first_invalid = F.min(F.when(F.col("reason").isin(*INVALID_REASONS), F.col("reason")))
    per_batch = classify_load_rows(loads).groupBy("batch_id").agg(
        F.max("loaded_at").alias("loaded_at"), F.count(F.lit(1)).alias("rows"), first_invalid.alias("reason")
    )
    # One small row per batch, in the order in which they apply.
    batches = per_batch.orderBy(*BATCH_ORDER).collect()
    places = [(b["batch_id"], place) for place, b in enumerate(batches) if b["reason"] is None]
    keyed = loads.join(spark.createDataFrame(places, "batch_id bigint, place int"), "batch_id")
    keys = keyed.select("Ticker", "Date", "place").unionByName(
        spark.read.parquet(table_dir).select("Ticker", "Date", F.lit(STORED_BEFORE).alias("place"))
    )
    refused: set[int] = set()
    for place, earlier in shared_keys(keys).orderBy("place").toLocalIterator():
        if not refused.issuperset(earlier):
            refused.add(place)
    loaded = [(b, place) for b, place in places if place not in refused]
    keyed.join(spark.createDataFrame(loaded, "batch_id bigint, place int").select("place"), "place", "left_semi").select(
        *PRICE_COLUMNS, "batch_id"
    ).write.mode("append").parquet(table_dir)
    outcomes = []
    for place, b in enumerate(batches):
        reason = b["reason"] or ("key_stored" if place in refused else None)
        outcomes.append((b["batch_id"], "refused" if reason else "loaded", reason, 0 if reason else b["rows"]))
    log.info("%d of %d batches loaded", len(loaded), len(batches))
    report = spark.createDataFrame(
        outcomes, "batch_id bigint, status string, reason string, rows_stored bigint"
    )
    report.write.mode("overwrite").parquet(f"{out_dir}/report")
    return StrictLoad(spark.read.parquet(table_dir), spark.read.parquet(f"{out_dir}/report"))


def _table_schema(loads: DataFrame):
    return loads.select(*PRICE_COLUMNS, "batch_id").schema


def load_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored table of a strict load, where a breaking batch is refused whole."""
    return load_strict(spark, _loads(spark, data_dir), run_folder(spark, "load_prices")).table


# ---------------------------------------------------------------------------
# Stored tables: batches applied in parts, with a commit log.

MOST_COMMITS = 8
COMMITS = "part string, batch_id bigint, loaded_at timestamp"
APPLIED = (
    "Date date, Ticker string, Open double, High double, Low double, Close double, AdjClose double, "
    "Volume bigint, loaded_at timestamp, batch_id bigint, reason string, stored boolean"
)


def committed_batches(spark: SparkSession, state_dir: str) -> DataFrame:
    """The commit log: one row per committed batch, with the part that holds it."""
    return read_or_empty(spark, f"{state_dir}/commits", COMMITS)


def applied_rows(
    spark: SparkSession, state_dir: str, buckets: list[int] | None = None, commits: DataFrame | None = None
) -> DataFrame:
    """The valid rows of all committed batches, or of the ``commits`` given."""
    commits = committed_batches(spark, state_dir) if commits is None else commits
    return read_parts(spark, f"{state_dir}/rows", APPLIED, commits, buckets).where("stored")


def quarantined_rows(spark: SparkSession, state_dir: str) -> DataFrame:
    """The rows of committed batches that could not be keyed, with the reason."""
    rows = read_parts(spark, f"{state_dir}/rows", APPLIED, committed_batches(spark, state_dir))
    return invalid_rows(rows.where("NOT stored"))


def merged_table(spark: SparkSession, state_dir: str, buckets: list[int] | None = None) -> DataFrame:
    """The stored table: per key, the row of the latest committed batch.

    ``max`` over a struct led by the batch order merges map-side, so many
    versions of a key collapse before the exchange.
    """
    latest = F.max(F.struct(*BATCH_ORDER, *VALUE_COLUMNS)).alias("v")
    rows = applied_rows(spark, state_dir, buckets).groupBy("Ticker", "Date").agg(latest)
    return _stored_rows(rows.select("Ticker", "Date", "v.*"))


def apply_batches(
    spark: SparkSession,
    loads: DataFrame,
    state_dir: str,
    batches_per_commit: int = 0,
    max_groups: int | None = None,
    skip_stored: bool = False,
) -> list[int]:
    """Apply every batch of ``loads`` not yet committed under ``state_dir``.

    Pending batches are taken in batch order, ``batches_per_commit`` at a
    time (0: all at once), for at most ``max_groups`` groups.  A long backlog
    is taken in ``MOST_COMMITS`` larger groups instead, as each reads the loads
    once: a call cut off then loses one of these at most.  The rows of a
    group become one part, in which those that cannot be keyed are kept apart
    with their reason, and only then do its batches enter the commit log.
    With ``skip_stored`` valid rows are left out if their key is stored, which
    makes the valid rows the table; without it they are merged on reading.
    Returns the batch ids committed by this call.
    """
    times = loads.groupBy("batch_id").agg(F.min("loaded_at").alias("loaded_at"))
    pending = times.join(committed_batches(spark, state_dir), "batch_id", "left_anti")
    # One small row per pending batch, in the order they apply.
    order = [tuple(r) for r in pending.select("batch_id", "loaded_at").orderBy(*BATCH_ORDER).collect()]
    size = max(batches_per_commit or len(order), -(-len(order) // MOST_COMMITS), 1)
    applied: list[int] = []
    for i in list(range(0, len(order), size))[:max_groups]:
        group = spark.createDataFrame(order[i : i + size], "batch_id bigint, loaded_at timestamp")
        rows = classify_load_rows(loads.join(group, "batch_id", "left_semi"))
        rows = rows.withColumn("stored", is_valid(F.col("reason")))
        if skip_stored:
            keys = applied_rows(spark, state_dir).select("Ticker", "Date", F.lit(True).alias("stored"))
            rows = rows.where(~F.col("reason").eqNullSafe("already_stored")).join(keys, ["Ticker", "Date", "stored"], "left_anti")
        part = write_part(rows.select(*PRICE_COLUMNS, "loaded_at", "batch_id", "reason", "stored"), f"{state_dir}/rows", "stored")
        group.select(F.lit(part).alias("part"), "batch_id", "loaded_at").coalesce(1).write.mode("append").parquet(f"{state_dir}/commits")
        applied.extend(b for b, _ in order[i : i + size])
        log.info("committed batches %s", applied[i:])
    return applied


def load_prices_ignore(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """The stored table after a load that skips stored keys and quarantines rows
    that cannot be keyed.

    ``state_dir`` names the folder of an earlier call: its table is then
    extended by the batches that it lacks."""
    state_dir = state_dir or run_folder(spark, "load_prices_ignore")
    apply_batches(spark, _loads(spark, data_dir), state_dir, skip_stored=True)
    return _stored_rows(applied_rows(spark, state_dir))


def upsert_prices(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """The stored table after merging all batches: each key's latest version.

    ``state_dir`` names the folder of an earlier call to go on from."""
    state_dir = state_dir or run_folder(spark, "upsert_prices")
    apply_batches(spark, _loads(spark, data_dir), state_dir)
    return merged_table(spark, state_dir)


def restart_price_load(
    spark: SparkSession, data_dir: str, state_dir: str | None = None, batches_per_commit: int = 16
) -> DataFrame:
    """As :func:`upsert_prices`, but committing a part of the batches at a time, so
    that a call cut off in a long backlog loses little.

    ``state_dir`` names the folder of the call that was cut off."""
    state_dir = state_dir or run_folder(spark, "restart_price_load")
    apply_batches(spark, _loads(spark, data_dir), state_dir, batches_per_commit)
    return merged_table(spark, state_dir)


# ---------------------------------------------------------------------------
# Prices as they stood.


def price_versions(applied: DataFrame) -> DataFrame:
    """Every state that each key went through, from its valid rows in all batches.

    A batch that carries the stored values again makes no version; one that
    returns to older values does.  A version holds from ``valid_from`` until
    before ``valid_to``, which is NULL for the current one.
    """
    in_order = _key_window()
    values = F.struct(*VALUE_COLUMNS)
    changes = applied.withColumn("_before", F.lag(values).over(in_order)).where(
        F.col("_before").isNull() | ~_same_values("_before")
    )
    return changes.select(
        "Ticker",
        "Date",
        F.row_number().over(in_order).alias("version"),
        *VALUE_COLUMNS,
        "batch_id",
        F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(in_order).alias("valid_to"),
    )


def prices_as_of(versions: DataFrame, moment: Column) -> DataFrame:
    """The prices table as it stood at ``moment``."""
    stood = (F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment))
    return _stored_rows(versions.where(stood))


def price_history(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """All versions of the merged prices.

    They come from the stored rows of every batch, which later calls with the
    same ``state_dir`` extend."""
    state_dir = state_dir or run_folder(spark, "price_history")
    apply_batches(spark, _loads(spark, data_dir), state_dir)
    return price_versions(applied_rows(spark, state_dir))
