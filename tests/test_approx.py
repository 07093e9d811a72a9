"""Approximate sketches stay within their stated error of the exact values."""

from pyspark.sql import functions as F

from barlytics.plans.feed import (
    approx_distinct_tickers,
    approx_return_quantiles,
    approx_volatility_median,
    daily_returns,
    trading_signals,
)
from barlytics.sources.tables import read_quotes


def test_distinct_tickers_close_to_exact(spark, small_dir):
    exact = {r[0]: r[1] for r in read_quotes(spark, small_dir).groupBy("session").agg(F.count_distinct("symbol")).collect()}
    got = {r["session"]: r["tickers"] for r in approx_distinct_tickers(spark, small_dir).collect()}
    assert got.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(got[k] - v) <= max(1, 0.05 * v)


def _rank_ok(values, q, got):
    """``got`` is a value of the sample whose rank is near q of the count."""
    values = sorted(values)
    n = len(values)
    lo = values[max(0, int(q * n) - 2)]
    hi = values[min(n - 1, int(q * n) + 2)]
    return lo <= got <= hi


def test_return_quantiles_near_exact_ranks(spark, small_dir):
    returns = {}
    for r in daily_returns(spark, small_dir).where("DailyReturn IS NOT NULL").collect():
        returns.setdefault(r["Ticker"], []).append(r["DailyReturn"])
    for r in approx_return_quantiles(spark, small_dir).collect():
        vals = returns[r["Ticker"]]
        assert r["n"] == len(vals)
        for q, name in ((0.05, "p05"), (0.5, "p50"), (0.95, "p95")):
            assert _rank_ok(vals, q, r[name])


def test_volatility_median_near_exact_rank(spark, small_dir):
    vols = {}
    for r in trading_signals(spark, small_dir).where("Volatility30 IS NOT NULL").collect():
        vols.setdefault(r["Date"], []).append(r["Volatility30"])
    for r in approx_volatility_median(spark, small_dir).collect():
        assert r["n"] == len(vols[r["Date"]])
        assert _rank_ok(vols[r["Date"]], 0.5, r["median_volatility"])
