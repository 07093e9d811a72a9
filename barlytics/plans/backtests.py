"""What trading on the crossover state would have earned.

A ticker is held on the day after a BUY, so that no signal earns its own day's
return.  All rows of a ticker go through one exchange; what leaves it is one
row per date, or per ticker and year.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlytics.operators.bars import price_rows
from barlytics.operators.indicators import running, signal_flag, ticker_window, trading_signals
from barlytics.sources.tables import read_quotes

SHORT_ROWS, LONG_ROWS = (10, 20, 30), (50, 100, 200)


def daily_gain() -> Column:
    """Change since the last Close above 0; a Close of 0 or less is a faulty
    bar, on which nothing is won or lost.  NULL before the first good one."""
    good = F.when(F.col("Close") > 0, F.col("Close"))
    before = F.last(good, ignorenulls=True).over(ticker_window().rowsBetween(Window.unboundedPreceding, -1))
    return F.when(before.isNotNull(), F.coalesce(good / before - 1, F.lit(0.0)))


def _held(flag: Column) -> Column:
    return F.coalesce(F.lag(flag).over(ticker_window()) == "BUY", F.lit(False))


def portfolio(prices: DataFrame) -> DataFrame:
    """One row per Date: returns and growth of all held tickers in equal parts,
    and of all tickers."""
    rows = trading_signals(prices).select("Date", "Ticker", daily_gain().alias("gain"), _held(F.col("SignalFlag")).alias("held"))
    held = F.when(F.col("held"), F.col("gain"))
    days = rows.groupBy("Date").agg(
        F.count(held).alias("held"),
        F.coalesce(F.avg(held), F.lit(0.0)).alias("strategy_return"),
        F.coalesce(F.avg("gain"), F.lit(0.0)).alias("market_return"),
    )
    so_far = Window.orderBy("Date").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row per trading day
    growth = {f"{name}_value": F.exp(F.sum(F.log1p(f"{name}_return")).over(so_far)) for name in ("strategy", "market")}
    return days.withColumns(growth)


def _average(rows: int) -> Column:
    """Mean of the last ``rows`` closes, from running sums.  They are decimal,
    so that a flat price has equal averages of any length."""
    w = ticker_window()
    first = F.coalesce(F.lag("total", rows).over(w), F.lit(0).cast("decimal(38,12)"))
    return (F.col("total") - first).cast("double") / F.least(F.col("nth"), F.lit(rows))


def tuned(prices: DataFrame) -> DataFrame:
    """Mean result of every pair of averages in each year, and the pair that did
    best in the years before."""
    w = ticker_window()
    rows = prices.select("Ticker", "Date", "Close").withColumns(
        {"total": F.sum(F.col("Close").cast("decimal(28,12)")).over(running(w)).cast("decimal(38,12)"), "nth": F.row_number().over(w), "gain": daily_gain()}
    )
    rows = rows.withColumns({f"ma{n}": _average(n) for n in SHORT_ROWS + LONG_ROWS})
    pairs = [(short, long) for short in SHORT_ROWS for long in LONG_ROWS]
    rows = rows.withColumns({f"held_{s}_{l}": _held(signal_flag(F.col(f"ma{s}"), F.col(f"ma{l}"))) for s, l in pairs})

    results = [
        F.struct(
            F.lit(s).alias("short_rows"),
            F.lit(l).alias("long_rows"),
            F.expm1(F.coalesce(F.sum(F.when(F.col(f"held_{s}_{l}"), F.log1p("gain"))), F.lit(0.0))).alias("result"),
        )
        for s, l in pairs
    ]
    by_ticker = rows.where(F.col("gain").isNotNull()).groupBy("Ticker", F.year("Date").alias("year")).agg(F.array(*results).alias("results"))
    years = by_ticker.select("year", F.inline("results")).groupBy("year", "short_rows", "long_rows").agg(F.count("*").alias("tickers"), F.avg("result").alias("mean_result"))

    earlier = Window.partitionBy("short_rows", "long_rows").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    best = Window.partitionBy("year").orderBy(F.desc("past_result"), "short_rows", "long_rows")
    past = years.withColumn("past_result", F.avg("mean_result").over(earlier))
    return past.withColumn("chosen", F.col("past_result").isNotNull() & (F.row_number().over(best) == 1))


def portfolio_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily return and growth of a portfolio of all BUY tickers against the
    whole market."""
    return portfolio(price_rows(read_quotes(spark, data_dir)))


def tune_crossover(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each pair of moving averages traded by year, and which pair the
    earlier years would have chosen."""
    return tuned(price_rows(read_quotes(spark, data_dir)))
