"""Properties of the indicators on generated prices (Hypothesis)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from barlytics.operators.indicators import trading_signals

START = dt.date(2020, 1, 1)

prices = st.lists(
    st.tuples(
        st.sampled_from(["A", "b", "007", "^X"]),
        st.integers(min_value=0, max_value=400),
        st.one_of(st.just(0.0), st.floats(min_value=0.01, max_value=1e6, allow_nan=False)),
        st.one_of(st.none(), st.integers(min_value=0, max_value=10**9)),
    ),
    min_size=1,
    max_size=120,
    unique_by=lambda t: (t[0], t[1]),
)

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def _signals(spark, rows):
    data = [(START + dt.timedelta(days=d), t, c, v) for t, d, c, v in rows]
    df = spark.createDataFrame(data, "Date date, Ticker string, Close double, Volume bigint")
    return {(r["Ticker"], r["Date"]): r for r in trading_signals(df).collect()}


@SETTINGS
@given(rows=prices)
def test_peak_never_falls_and_bounds_hold(spark, rows):
    got = _signals(spark, rows)
    assert len(got) == len(rows)
    by_ticker = {}
    for (t, d), r in sorted(got.items()):
        by_ticker.setdefault(t, []).append(r)
    for series in by_ticker.values():
        peaks = [r["HistoricalPeak"] for r in series]
        assert peaks == sorted(peaks)
        for r in series:
            assert r["HistoricalPeak"] >= r["Close"]
            assert r["DrawdownPct"] is None or r["DrawdownPct"] <= 1e-9
            assert r["VolumeSpike"] in (0, 1) and r["SignalFlag"] in ("BUY", "SELL")
        assert series[0]["DailyReturn"] is None and series[0]["VolumeSpike"] == 0


@SETTINGS
@given(rows=prices)
def test_tickers_do_not_affect_each_other(spark, rows):
    together = _signals(spark, rows)
    for ticker in {t for t, *_ in rows}:
        alone = _signals(spark, [r for r in rows if r[0] == ticker])
        assert alone == {k: v for k, v in together.items() if k[0] == ticker}
