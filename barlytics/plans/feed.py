"""Jobs over the vendor bar feed (``quotes``).

The prices come from :func:`barlytics.operators.bars.current_bars` and the
indicators from :mod:`barlytics.operators.indicators`.  Each job below is a
single lazy plan: one aggregation on (symbol, session) to pick the current
bar, one exchange on the ticker for all windows, then per-ticker or per-date
reductions.
"""

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlytics.functions import fmt2, utc_date
from barlytics.operators.bars import current_bars, price_rows
from barlytics.operators.indicators import (
    latest_per_ticker,
    ticker_window,
    trading_signals as signals_from_prices,
    with_indicators,
)
from barlytics.schema import SIGNAL_COLUMNS
from barlytics.sources.storage import replace_table
from barlytics.sources.tables import read_quotes

log = logging.getLogger("barlytics")


def _feed_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    prices = price_rows(read_quotes(spark, data_dir)).select("Date", "Ticker", "Close", "Volume")
    return with_indicators(prices, keep_helpers=True)


def signals_from_feed(quotes: DataFrame) -> DataFrame:
    """The signals table computed from a vendor feed DataFrame."""
    return signals_from_prices(price_rows(quotes))


def current_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current bar per ticker and trading day, after resends and revisions."""
    return current_bars(read_quotes(spark, data_dir))


def trading_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns, averages, volatility, peak, drawdown, spikes and BUY/SELL state."""
    return signals_from_feed(read_quotes(spark, data_dir))


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return _feed_indicators(spark, data_dir).select(
        "Ticker", "Date", "Close", "PrevClose", "DailyReturn"
    )


def moving_average_20(spark: SparkSession, data_dir: str) -> DataFrame:
    return _feed_indicators(spark, data_dir).select(
        "Ticker", "Date", "Close", "MA20", F.col("Rows20").alias("Rows")
    )


def moving_average_50(spark: SparkSession, data_dir: str) -> DataFrame:
    return _feed_indicators(spark, data_dir).select(
        "Ticker", "Date", "Close", "MA50", F.col("Rows50").alias("Rows")
    )


def rolling_volatility_30(spark: SparkSession, data_dir: str) -> DataFrame:
    return _feed_indicators(spark, data_dir).select("Ticker", "Date", "Close", "Volatility30")


def historical_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    return _feed_indicators(spark, data_dir).select("Ticker", "Date", "Close", "HistoricalPeak")


def average_volume_20(spark: SparkSession, data_dir: str) -> DataFrame:
    return _feed_indicators(spark, data_dir).select(
        "Ticker", "Date", "Volume", "AvgVolume20", "VolumeRows"
    )


def drawdown_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    return _feed_indicators(spark, data_dir).select(
        "Ticker", "Date", "Close", "HistoricalPeak", "DrawdownPct"
    )


def spike_rows(signals: DataFrame) -> DataFrame:
    """Rows flagged as volume spikes, with the ratio to the 20-row average."""
    return signals.where(F.col("VolumeSpike") == 1).select(
        "Ticker",
        "Date",
        "Volume",
        "AvgVolume20",
        F.try_divide(F.col("Volume"), F.col("AvgVolume20")).alias("Ratio"),
    )


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticker-days trading more than twice their 20-row average volume."""
    return spike_rows(trading_signals(spark, data_dir))


def signal_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return _feed_indicators(spark, data_dir).select("Ticker", "Date", "MA20", "MA50", "SignalFlag")


def flag_changes(signals: DataFrame) -> DataFrame:
    """Rows whose crossover state differs from the ticker's previous row."""
    w = ticker_window()
    return (
        signals.withColumns(
            {
                "PreviousDate": F.lag("Date").over(w),
                "PreviousFlag": F.lag("SignalFlag").over(w),
            }
        )
        .where(F.col("PreviousFlag").isNotNull() & (F.col("PreviousFlag") != F.col("SignalFlag")))
        .select("Ticker", "Date", "SignalFlag", "PreviousDate", "PreviousFlag", "Close")
    )


def signal_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The days a ticker's crossover state flips: the trades of the strategy."""
    return flag_changes(trading_signals(spark, data_dir))


def latest_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ticker's most recent signals row."""
    return latest_per_ticker(trading_signals(spark, data_dir)).select(*SIGNAL_COLUMNS)


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows by (Ticker, Date): a top-k, not a full sort."""
    return df.orderBy("Ticker", "Date").limit(n)


def signals_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return preview(trading_signals(spark, data_dir))


def signals_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole signals table ordered by Date, then Ticker."""
    return trading_signals(spark, data_dir).orderBy("Date", "Ticker")


def buy_candidates(latest: DataFrame) -> DataFrame:
    return latest.where(F.col("SignalFlag") == "BUY").select(
        "Ticker",
        "Date",
        "Close",
        "MA20",
        "MA50",
        (F.try_divide(F.col("MA20") - F.col("MA50"), F.col("MA50")) * 100).alias("Spread"),
    )


def buy_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers whose latest crossover state is BUY."""
    return buy_candidates(latest_per_ticker(trading_signals(spark, data_dir)))


def summarize_by_date(signals: DataFrame) -> DataFrame:
    """Per trading day: BUY/SELL counts, spikes, mean return and drawdown."""
    return signals.groupBy("Date").agg(
        F.count(F.lit(1)).alias("tickers"),
        F.count_if(F.col("SignalFlag") == "BUY").alias("buy"),
        F.count_if(F.col("SignalFlag") == "SELL").alias("sell"),
        F.count_if(F.col("VolumeSpike") == 1).alias("spikes"),
        F.avg("DailyReturn").alias("mean_return"),
        F.avg("DrawdownPct").alias("mean_drawdown"),
    )


def daily_signal_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summarize_by_date(trading_signals(spark, data_dir))


def trend_series(
    signals: DataFrame, series=("Close", "MA20", "MA50"), ids=("Ticker", "Date")
) -> DataFrame:
    """Long-form chart series: one (ids..., Series, Value) row per value of
    each series column present."""
    present = [c for c in series if c in signals.columns]
    return signals.select(*ids, *present).unpivot(list(ids), present, "Series", "Value")


def price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return trend_series(trading_signals(spark, data_dir))


def signals_in_range(signals: DataFrame, first, last) -> DataFrame:
    """Signals rows dated within [first, last].

    The filter sits above the windows, so averages and the running peak still
    see each ticker's full history before the range.
    """
    return signals.where(F.col("Date").between(F.lit(first), F.lit(last)))


def signals_date_range(
    spark: SparkSession,
    data_dir: str,
    first: _dt.date = _dt.date(2026, 1, 1),
    last: _dt.date = _dt.date(2026, 3, 31),
) -> DataFrame:
    return signals_in_range(trading_signals(spark, data_dir), first, last)


def kpi_text(latest: DataFrame, signal: str = "SignalFlag") -> DataFrame:
    """Latest values with their dashboard texts: price, return %, volatility."""
    return latest.select(
        "Ticker",
        "Date",
        "Close",
        "DailyReturn",
        "Volatility30",
        signal,
        F.concat(F.lit("$"), fmt2(F.col("Close"))).alias("Price"),
        F.concat(fmt2(F.col("DailyReturn") * 100), F.lit("%")).alias("ReturnText"),
        fmt2(F.col("Volatility30")).alias("VolatilityText"),
    )


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest price, return, volatility and signal per ticker, with texts."""
    return kpi_text(latest_per_ticker(trading_signals(spark, data_dir)))


def late_messages(quotes: DataFrame) -> DataFrame:
    """Messages published on a later UTC day than their session.

    The window on (symbol, session) finds the first message number of each
    bar; the de-duplication of resent copies then reuses that partitioning.
    """
    first_seq = F.min("seq").over(Window.partitionBy("symbol", "session"))
    lag_days = F.datediff(utc_date(F.col("published_at")), F.col("session"))
    return (
        quotes.select("seq", "symbol", "session", "published_at")
        .withColumns({"first_seq": first_seq, "lag_days": lag_days.cast("int")})
        .where(F.col("lag_days") >= 1)
        .dropDuplicates(["symbol", "session", "seq"])
        .select(
            "seq",
            F.col("symbol").alias("Ticker"),
            F.col("session").alias("Date"),
            "published_at",
            "lag_days",
            (F.col("seq") > F.col("first_seq")).alias("is_revision"),
        )
    )


def late_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_messages(read_quotes(spark, data_dir))


def bar_versions(quotes: DataFrame) -> DataFrame:
    """Bars sent in more than one version, with the first and current close."""
    versions = (
        quotes.where(F.col("close").isNotNull())
        .groupBy(F.col("symbol").alias("Ticker"), F.col("session").alias("Date"))
        .agg(
            F.size(F.collect_set("seq")).cast("bigint").alias("versions"),
            F.min(F.struct("published_at", "seq", "close")).alias("first"),
            F.max(F.struct("published_at", "seq", "close")).alias("current"),
        )
        .where(F.col("versions") > 1)
    )
    return versions.select(
        "Ticker",
        "Date",
        "versions",
        F.col("first.close").alias("first_close"),
        F.col("current.close").alias("current_close"),
        (
            F.try_divide(F.col("current.close") - F.col("first.close"), F.col("first.close"))
            * 100
        ).alias("change_pct"),
    )


def revised_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return bar_versions(read_quotes(spark, data_dir))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 5th/50th/95th percentiles of each ticker's daily returns.

    ``percentile_approx`` is a mergeable sketch, so it aggregates map-side
    before the exchange.
    """
    returns = daily_returns(spark, data_dir).where(F.col("DailyReturn").isNotNull())
    q = F.percentile_approx("DailyReturn", [0.05, 0.5, 0.95], 10000)
    return (
        returns.groupBy("Ticker")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "Ticker",
            "n",
            F.col("q")[0].alias("p05"),
            F.col("q")[1].alias("p50"),
            F.col("q")[2].alias("p95"),
        )
    )


def approx_distinct_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct symbols per session (HyperLogLog++, 1% error)."""
    return (
        read_quotes(spark, data_dir)
        .groupBy("session")
        .agg(
            F.count(F.lit(1)).alias("exact_rows"),
            F.approx_count_distinct("symbol", 0.01).alias("tickers"),
        )
    )


def approx_volatility_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate cross-ticker median of the 30-row volatility per day."""
    vol = trading_signals(spark, data_dir).where(F.col("Volatility30").isNotNull())
    return vol.groupBy("Date").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("Volatility30", 0.5, 10000).alias("median_volatility"),
    )


def sort_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed's prices in export order: by Ticker (code point), then Date.

    A global sort range-partitions the rows, so the ordered output is
    produced in parallel, one key range per task.
    """
    return price_rows(read_quotes(spark, data_dir)).orderBy("Ticker", "Date")


SIGNALS_TABLE = "trading_signals"


def rebuild_signals(spark: SparkSession, quotes: DataFrame, name: str = SIGNALS_TABLE) -> DataFrame:
    """Replace the stored signals table with a full recomputation and log a
    ten-row preview ordered by (Ticker, Date); returns the stored table."""
    table = replace_table(spark, signals_from_feed(quotes), name)
    for row in preview(table).collect():
        log.info("signals preview: %s", row.asDict())
    return table


def rebuild_signals_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return rebuild_signals(spark, read_quotes(spark, data_dir))
