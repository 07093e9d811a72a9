"""Signals as they were known at the time.

The vendor sends some bars late and revises others, so that a backtest over
today's history acts on closes that nobody had yet.
"""

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.operators.indicators import LONG_MA_ROWS, SHORT_MA_ROWS, signal_flag
from barlytics.sources.tables import read_quotes

MICROS_PER_DAY = 86_400_000_000
AVERAGES = "Ticker string, day int, known_day int, KnownClose double, KnownMA20 double, KnownMA50 double, MA20 double, MA50 double"


def known_signals(quotes: DataFrame) -> DataFrame:
    """Each bar's signal today, and what it was at the end (UTC) of its Date.

    A message counts from the day on which it was published, and not before its
    session.  Of a session's messages that arrive on one day only the last one
    matters, so a ticker's rows are as many as its trading days, but for late
    ones, and one task goes through them day by day.
    """
    day = F.unix_date("session")
    published = F.unix_micros(F.col("published_at").cast("timestamp"))
    messages = quotes.where(F.col("close").isNotNull()).select(
        F.col("symbol").alias("Ticker"),
        day.alias("day"),
        F.greatest(day, F.floor(published / MICROS_PER_DAY).cast("int")).alias("known_from"),
        F.struct(published.alias("published"), "seq", "close").alias("version"),
    )
    last = messages.groupBy("Ticker", "day", "known_from").agg(F.max("version").alias("version"))
    known = last.select("Ticker", "day", "known_from", "version.*").groupBy("Ticker").applyInArrow(_day_by_day, AVERAGES)
    now = signal_flag(F.col("MA20"), F.col("MA50"))
    then = F.when(F.col("known_day").isNotNull(), signal_flag(F.col("KnownMA20"), F.col("KnownMA50")))
    return known.select(
        "Ticker",
        F.date_from_unix_date("day").alias("Date"),
        F.date_from_unix_date("known_day").alias("KnownDate"),
        "KnownClose",
        "KnownMA20",
        "KnownMA50",
        then.alias("KnownFlag"),
        now.alias("SignalFlag"),
        (~then.eqNullSafe(now)).alias("changed"),
    )


def _day_by_day(messages: pa.Table) -> pa.Table:
    """For one ticker, the averages on every day as known then and as known now."""
    messages = messages.sort_by([("known_from", "ascending")])
    arriving = list(zip(*(messages[name].to_pylist() for name in ("known_from", "day", "published", "seq", "close"))))
    days = np.unique(messages["day"].to_numpy()).tolist()
    sessions: list[int] = []  # known so far, in order, each with its version and close
    versions: list[tuple] = []
    closes: list[float] = []
    then, at = [], 0
    for today in [*days, None]:
        while at < len(arriving) and (today is None or arriving[at][0] <= today):
            _, day, *version, close = arriving[at]
            place, at = bisect_left(sessions, day), at + 1
            if place == len(sessions) or sessions[place] != day:
                sessions.insert(place, day)
                versions.insert(place, version)
                closes.insert(place, close)
            elif version > versions[place]:
                versions[place], closes[place] = version, close
        if today is not None:
            then.append((sessions[-1], closes[-1], *_averages(closes, len(closes))) if closes else (None,) * 4)
    now = [_averages(closes, end) for end in range(1, len(closes) + 1)]
    rows = zip(*((messages["Ticker"][0].as_py(), day, *known, *final) for day, known, final in zip(days, then, now)))
    kinds = [pa.string(), pa.int32(), pa.int32(), *[pa.float64()] * 5]
    names = [column.split()[0] for column in AVERAGES.split(", ")]
    return pa.Table.from_arrays([pa.array(column, kind) for column, kind in zip(rows, kinds)], names)


def _averages(closes: list[float], end: int) -> tuple[float, float]:
    short, long = (closes[max(0, end - rows) : end] for rows in (SHORT_MA_ROWS, LONG_MA_ROWS))
    return sum(short) / len(short), sum(long) / len(long)


def signals_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each evening's crossover state from the messages published by then,
    beside today's answer."""
    return known_signals(read_quotes(spark, data_dir))
