"""Per-ticker window indicators over a prices table.

Every indicator shares one window specification, partitioned by ticker and
ordered by date, so Spark plans a single hash exchange on the ticker, one
sort and one ``Window`` node for all of them.  Frames count rows, not
calendar days, and short frames at the start of a ticker are used as they
are (no warm-up).  A ticker holds one row per trading day once prices are
keyed, so a window partition is bounded by the calendar (about 250 rows a
year) however large the table grows; the scale goes into the number of
tickers, which the exchange spreads across tasks.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barlytics.schema import SIGNAL_COLUMNS

# Frame lengths and thresholds of the signal rules.
SHORT_MA_ROWS = 20
LONG_MA_ROWS = 50
VOLATILITY_ROWS = 30
VOLUME_ROWS = 20
SPIKE_FACTOR = 2
# Relative margin by which the short average must exceed the long one for BUY,
# so that floating-point noise between equal averages stays SELL.
CROSS_TOLERANCE = 1e-12


def ticker_window(ticker: str = "Ticker", date: str = "Date") -> WindowSpec:
    return Window.partitionBy(ticker).orderBy(date)


def trailing(w: WindowSpec, rows: int) -> WindowSpec:
    """This row and up to ``rows - 1`` rows before it."""
    return w.rowsBetween(-(rows - 1), Window.currentRow)


def running(w: WindowSpec) -> WindowSpec:
    return w.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def daily_return(close: Column, prev: Column) -> Column:
    """Change from the previous close as a fraction of it; NULL when it is 0."""
    return F.try_divide(close - prev, prev)


def drawdown_pct(close: Column, peak: Column) -> Column:
    """Distance below the running peak in percent; NULL when the peak is 0."""
    return F.try_divide(close - peak, peak) * F.lit(100)


def signal_flag(short: Column, long: Column, tol: float = CROSS_TOLERANCE) -> Column:
    """BUY while the short average is above the long one, else SELL."""
    return F.when(short - long > F.lit(tol) * F.abs(long), F.lit("BUY")).otherwise(
        F.lit("SELL")
    )


def volume_spike_test(volume: Column, n: Column, total: Column, factor: int = SPIKE_FACTOR) -> Column:
    """Volume strictly above ``factor`` times the frame mean, compared exactly.

    ``volume * n > factor * total`` in integers avoids rounding the mean.
    """
    return volume.isNotNull() & (volume * n > F.lit(factor) * total)


def with_indicators(prices: DataFrame, keep_helpers: bool = False) -> DataFrame:
    """Add the nine indicator columns to ``prices`` (Ticker, Date, Close, Volume).

    With ``keep_helpers`` the frame sizes used (``Rows20``, ``Rows50``,
    ``VolumeRows``) and ``PrevClose`` are kept as well.
    """
    w = ticker_window()
    w20 = trailing(w, SHORT_MA_ROWS)
    wv = trailing(w, VOLUME_ROWS)
    df = prices.withColumns(
        {
            "PrevClose": F.lag("Close", 1).over(w),
            "MA20": F.avg("Close").over(w20),
            "Rows20": F.count(F.lit(1)).over(w20).cast("int"),
            "MA50": F.avg("Close").over(trailing(w, LONG_MA_ROWS)),
            "Rows50": F.count(F.lit(1)).over(trailing(w, LONG_MA_ROWS)).cast("int"),
            "Volatility30": F.stddev_samp("Close").over(trailing(w, VOLATILITY_ROWS)),
            "HistoricalPeak": F.max("Close").over(running(w)),
            "AvgVolume20": F.avg("Volume").over(wv),
            "VolumeRows": F.count("Volume").over(wv).cast("int"),
            "VolumeSum": F.sum("Volume").over(wv),
        }
    )
    df = df.withColumns(
        {
            "DailyReturn": daily_return(F.col("Close"), F.col("PrevClose")),
            "DrawdownPct": drawdown_pct(F.col("Close"), F.col("HistoricalPeak")),
            "VolumeSpike": F.when(
                volume_spike_test(F.col("Volume"), F.col("VolumeRows"), F.col("VolumeSum")),
                F.lit(1),
            ).otherwise(F.lit(0)),
            "SignalFlag": signal_flag(F.col("MA20"), F.col("MA50")),
        }
    )
    if keep_helpers:
        return df.drop("VolumeSum")
    return df.select(*SIGNAL_COLUMNS)


def trading_signals(prices: DataFrame) -> DataFrame:
    """The thirteen-column signals table from a keyed prices table."""
    return with_indicators(prices.select("Date", "Ticker", "Close", "Volume"))


def latest_per_ticker(df: DataFrame, order_cols=("Date",), ticker: str = "Ticker") -> DataFrame:
    """Each ticker's row with the greatest ``order_cols`` (in order).

    Planned as a per-ticker top-1 (``WindowGroupLimit``); on a table already
    hash-partitioned by ticker, such as the signals, it adds no exchange.
    """
    w = Window.partitionBy(ticker).orderBy(*[F.col(c).desc() for c in order_cols])
    return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")
