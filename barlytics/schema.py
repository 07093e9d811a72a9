"""Fixed schemas and column lists shared by the jobs."""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The eight columns of the keyed prices table, in storage order.
PRICE_COLUMNS = ["Date", "Ticker", "Open", "High", "Low", "Close", "AdjClose", "Volume"]

PRICES = StructType(
    [
        StructField("Date", DateType()),
        StructField("Ticker", StringType()),
        StructField("Open", DoubleType()),
        StructField("High", DoubleType()),
        StructField("Low", DoubleType()),
        StructField("Close", DoubleType()),
        StructField("AdjClose", DoubleType()),
        StructField("Volume", LongType()),
    ]
)

# The thirteen columns of the signals table, in order.
SIGNAL_COLUMNS = [
    "Date",
    "Ticker",
    "Close",
    "Volume",
    "DailyReturn",
    "MA20",
    "MA50",
    "Volatility30",
    "HistoricalPeak",
    "AvgVolume20",
    "DrawdownPct",
    "VolumeSpike",
    "SignalFlag",
]

# The vendor bar feed, one row per published message.
QUOTES = StructType(
    [
        StructField("seq", LongType()),
        StructField("symbol", StringType()),
        StructField("session", DateType()),
        StructField("open", DoubleType()),
        StructField("high", DoubleType()),
        StructField("low", DoubleType()),
        StructField("close", DoubleType()),
        StructField("adj_close", DoubleType()),
        StructField("volume", LongType()),
        StructField("published_at", TimestampType()),
    ]
)

# Default lookback of a download run: five times 365 calendar days.
DEFAULT_LOOKBACK_DAYS = 1825

# Longest ticker text the keyed prices table accepts.
MAX_TICKER_LENGTH = 10
