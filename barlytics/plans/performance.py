"""How the crossover strategy and each ticker fared, from the signals.

Both jobs reuse the signals' per-ticker partitioning: the position of a day
is the previous row's state (a lag over the same window), and the per-ticker
totals are one aggregation keyed by ticker over one row per trading day.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlytics.operators.indicators import ticker_window
from barlytics.plans.feed import trading_signals


def worst_drawdowns(signals: DataFrame) -> DataFrame:
    """Per ticker: the deepest drawdown below the running peak, its date
    (the earliest, on ties), the peak it fell from, and the latest drawdown."""
    deepest = F.min(F.struct("DrawdownPct", "Date", "HistoricalPeak", "Close")).alias("w")
    latest = F.max(F.struct("Date", "DrawdownPct")).alias("l")
    return (
        signals.where(F.col("DrawdownPct").isNotNull())
        .groupBy("Ticker")
        .agg(deepest, latest)
        .select(
            "Ticker",
            F.col("w.DrawdownPct").alias("MaxDrawdownPct"),
            F.col("w.Date").alias("TroughDate"),
            F.col("w.HistoricalPeak").alias("Peak"),
            F.col("w.Close").alias("Trough"),
            F.col("l.DrawdownPct").alias("CurrentDrawdownPct"),
        )
    )


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return worst_drawdowns(trading_signals(spark, data_dir))


def strategy_returns(signals: DataFrame) -> DataFrame:
    """Per ticker: the compounded return of holding only on days after a BUY
    state, next to buy-and-hold over the same rows.

    A day's position is the previous row's state, so a signal is acted on
    the next trading day.  A day's return is taken from the last close above
    zero before it.  Rows without such a close, or whose own close is zero or
    NULL, count as flat.  Returns compound as exp(sum(log(1 + r))).
    """
    held = F.lag("SignalFlag").over(ticker_window()) == "BUY"
    traded = F.when(F.col("Close") > 0, F.col("Close"))
    before = F.last(traded, ignorenulls=True).over(ticker_window().rowsBetween(Window.unboundedPreceding, -1))
    r = F.coalesce(traded / before - 1, F.lit(0.0))
    days = signals.select(
        "Ticker", F.coalesce(held, F.lit(False)).alias("held"), r.alias("r")
    )
    return days.groupBy("Ticker").agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if("held").alias("days_held"),
        (F.exp(F.sum(F.log1p(F.when(F.col("held"), F.col("r")).otherwise(0.0)))) - 1).alias(
            "StrategyReturn"
        ),
        (F.exp(F.sum(F.log1p(F.col("r")))) - 1).alias("BuyHoldReturn"),
    )


def crossover_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return strategy_returns(trading_signals(spark, data_dir))
