"""Indicator rules on small frames built here, against a plain-Python version."""

import datetime as dt
import math
import statistics

import pytest

from barlytics.operators.indicators import latest_per_ticker, trading_signals
from barlytics.plans.feed import flag_changes

START = dt.date(2024, 1, 1)


def _brute(rows):
    """Signals of one ticker's rows [(date, close, volume)] in date order."""
    out = []
    closes, vols = [], []
    peak = None
    for i, (d, c, v) in enumerate(rows):
        closes.append(c)
        vols.append(v)
        prev = closes[i - 1] if i else None
        ret = None if prev in (None, 0) else (c - prev) / prev
        ma20 = statistics.fmean(closes[-20:])
        ma50 = statistics.fmean(closes[-50:])
        w30 = closes[-30:]
        vol30 = statistics.stdev(w30) if len(w30) > 1 else None
        peak = c if peak is None else max(peak, c)
        dd = None if peak == 0 else (c - peak) / peak * 100
        frame = [x for x in vols[-20:] if x is not None]
        avgv = statistics.fmean(frame) if frame else None
        spike = int(v is not None and avgv is not None and v * len(frame) > 2 * sum(frame))
        flag = "BUY" if ma20 - ma50 > 1e-12 * abs(ma50) else "SELL"
        out.append((d, c, v, ret, ma20, ma50, vol30, peak, avgv, dd, spike, flag))
    return out


def _frame(spark, data):
    schema = "Date date, Ticker string, Close double, Volume bigint"
    return spark.createDataFrame(data, schema)


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def test_signals_match_plain_computation(spark):
    # Made-up prices: a trend, a zero close, missing volumes and a volume burst.
    a = [(START + dt.timedelta(days=i), 10 + (i % 7) - (i // 9), 1000 + 10 * i) for i in range(70)]
    a[12] = (a[12][0], 0.0, a[12][2])
    a[30] = (a[30][0], a[30][1], None)
    a[40] = (a[40][0], a[40][1], 90000)
    b = [(START + dt.timedelta(days=3 * i), 50.0 + i, None if i % 5 == 0 else 500) for i in range(25)]
    data = [(d, "AAA", float(c), v) for d, c, v in a] + [(d, "0042", float(c), v) for d, c, v in b]
    # Rows arrive out of order; the windows order by date.
    data.reverse()
    got = {(r["Ticker"], r["Date"]): r for r in trading_signals(_frame(spark, data)).collect()}
    cols = ["Date", "Close", "Volume", "DailyReturn", "MA20", "MA50", "Volatility30",
            "HistoricalPeak", "AvgVolume20", "DrawdownPct", "VolumeSpike", "SignalFlag"]
    for ticker, rows in (("AAA", a), ("0042", b)):
        for want in _brute([(d, float(c), v) for d, c, v in rows]):
            row = got[(ticker, want[0])]
            for name, w in zip(cols, want):
                assert _close(row[name], w), (ticker, want[0], name, row[name], w)
    assert len(got) == len(a) + len(b)


def test_equal_averages_stay_sell(spark):
    data = [(START + dt.timedelta(days=i), "FLAT", 0.1, 100) for i in range(60)]
    flags = {r["SignalFlag"] for r in trading_signals(_frame(spark, data)).collect()}
    assert flags == {"SELL"}


def test_first_row_and_short_frames(spark):
    data = [(START, "ONE", 5.0, 10)]
    (row,) = trading_signals(_frame(spark, data)).collect()
    assert row["DailyReturn"] is None and row["Volatility30"] is None
    assert row["MA20"] == row["MA50"] == 5.0 and row["SignalFlag"] == "SELL"
    assert row["VolumeSpike"] == 0 and row["DrawdownPct"] == 0.0


def test_later_rows_do_not_change_earlier_ones(spark):
    base = [(START + dt.timedelta(days=i), "T", 10.0 + (i * 37 % 11), 100 + i) for i in range(60)]
    full = {r["Date"]: r for r in trading_signals(_frame(spark, base)).collect()}
    cut = {r["Date"]: r for r in trading_signals(_frame(spark, base[:35])).collect()}
    for d, r in cut.items():
        assert r == full[d]


def test_latest_and_flag_changes(spark):
    data = [(START + dt.timedelta(days=i), "T", float(c), 1) for i, c in enumerate([1] * 30 + [5] * 30)]
    signals = trading_signals(_frame(spark, data))
    (latest,) = latest_per_ticker(signals).collect()
    assert latest["Date"] == START + dt.timedelta(days=59)
    changes = flag_changes(signals).collect()
    assert [c["SignalFlag"] for c in changes] == ["BUY"]
    assert changes[0]["Date"] == START + dt.timedelta(days=30)


@pytest.mark.parametrize("partitions", [1, 7])
def test_partitioning_does_not_matter(spark, partitions):
    data = [(START + dt.timedelta(days=i), t, float(i % 13 + 1), i) for t in ("A", "B", "C") for i in range(55)]
    df = _frame(spark, data).repartition(partitions)
    got = sorted(tuple(r) for r in trading_signals(df).collect())
    want = sorted(tuple(r) for r in trading_signals(_frame(spark, data)).collect())
    assert got == want


def test_parse_date_formats(spark):
    from pyspark.sql import functions as F

    from barlytics.functions import parse_date

    df = spark.createDataFrame(
        [("2024-02-29 00:00:00-05:00",), ("2024-02-30",), ("03/15/2024",), ("junk",), (None,)], "t string"
    )
    iso = [r[0] for r in df.select(parse_date(F.col("t"))).collect()]
    both = [r[0] for r in df.select(parse_date(F.col("t"), ("MM/dd/yyyy",))).collect()]
    assert iso == [dt.date(2024, 2, 29), None, None, None, None]
    assert both == [dt.date(2024, 2, 29), None, dt.date(2024, 3, 15), None, None]
