"""Current bar per (symbol, session) from the vendor feed.

The feed repeats messages (resends) and sends later versions of a bar
(revisions, late bars).  The current bar is the version with the greatest
``published_at``, then the greatest ``seq``.

Plan shape: one aggregation keyed by (symbol, session).  ``max`` over a
struct whose leading fields are (published_at, seq) picks the current version
and merges map-side, so duplicates collapse before the shuffle; the distinct
``seq`` count is the size of a per-bar set of message numbers (a handful per
bar), which merges map-side too, so both ride on one exchange.  Keying the shuffle on the pair
rather than the ticker spreads a heavily traded ticker over many tasks.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BAR_FIELDS = ["open", "high", "low", "close", "adj_close", "volume"]


def current_bars(quotes: DataFrame) -> DataFrame:
    """One row per (Ticker, Date): the current version of each bar.

    Rows with a NULL close are ignored.  ``revisions`` counts the distinct
    message numbers seen for the bar among rows with a close.
    """
    latest = F.max(F.struct("published_at", "seq", *_BAR_FIELDS)).alias("b")
    return (
        quotes.where(F.col("close").isNotNull())
        .groupBy(F.col("symbol").alias("Ticker"), F.col("session").alias("Date"))
        .agg(latest, F.size(F.collect_set("seq")).cast("bigint").alias("revisions"))
        .select(
            "Ticker",
            "Date",
            F.col("b.open").alias("Open"),
            F.col("b.high").alias("High"),
            F.col("b.low").alias("Low"),
            F.col("b.close").alias("Close"),
            F.col("b.adj_close").alias("AdjClose"),
            F.col("b.volume").alias("Volume"),
            F.col("b.seq").alias("seq"),
            F.col("b.published_at").alias("published_at"),
            F.col("revisions"),
        )
    )


def price_rows(quotes: DataFrame) -> DataFrame:
    """The prices table (eight columns) built from the vendor feed.

    The current version of each bar is picked with a per-bar top-1 over the
    feed hash-partitioned by symbol.  A symbol carries a few messages per
    trading day, so its partition is bounded by the calendar; the per-ticker
    indicator windows that usually follow need the same partitioning, so
    the whole signals job shuffles the feed once.
    """
    order = [F.col("published_at").desc(), F.col("seq").desc()]
    w = Window.partitionBy("symbol", "session").orderBy(*order)
    return (
        quotes.where(F.col("close").isNotNull())
        .repartition("symbol")
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .select(
            F.col("session").alias("Date"),
            F.col("symbol").alias("Ticker"),
            F.col("open").alias("Open"),
            F.col("high").alias("High"),
            F.col("low").alias("Low"),
            F.col("close").alias("Close"),
            F.col("adj_close").alias("AdjClose"),
            F.col("volume").alias("Volume"),
        )
    )
