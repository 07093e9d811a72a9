"""Download plans and closest peers against plain versions over made-up rows."""

import datetime as dt
import random
import tracemalloc

import numpy as np
import pyarrow as pa

from barlytics.plans import correlations, downloads
from barlytics.schema import QUOTES

START = dt.date(2024, 1, 1)
REQUESTS = "request_id long, run_id long, ticker string, as_of date, lookback_days int, requested_at timestamp"
PRICES = "Ticker string, Date date, Close double"


def day(n):
    return START + dt.timedelta(days=n)


def requests(spark, rows):
    """Rows of request id, ticker, as-of day, lookback and minute of the request."""
    stamp = lambda minute: dt.datetime(2024, 6, 1) + dt.timedelta(minutes=minute)
    return spark.createDataFrame([(i, i // 3, t, None if a is None else day(a), back, stamp(m)) for i, t, a, back, m in rows], REQUESTS)


def test_only_unsettled_days_are_fetched_again(spark):
    rows = [(0, "A", 100, 50, 0), (1, "A", 101, 50, 1), (2, "a", 101, 20, 2), (3, "A", 101, 60, 3), (4, "A", 101, 60, 4), (5, None, 101, 5, 5), (6, "A", None, 5, 6)]
    got = downloads.days_to_fetch(requests(spark, rows)).orderBy("request_id", "fetch_from").collect()
    assert [(r.request_id, (r.fetch_from - START).days, (r.fetch_until - START).days, r.days) for r in got] == [
        (0, 50, 100, 50), (1, 86, 101, 15), (2, 81, 101, 20), (3, 41, 50, 9),
    ]
    assert downloads.days_to_fetch(requests(spark, [])).count() == 0


def test_plans_match_a_plan_by_single_days(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice("AB"), rng.choice([100, 160, rng.randrange(300)]), rng.choice([0, 5, 20, 60, None]), rng.randrange(50)) for i in range(120)]
    expected, earlier = set(), []
    for i, ticker, as_of, back, minute in sorted(rows, key=lambda r: (r[4], r[0])):
        window = set(range(as_of - (1825 if back is None else back), as_of))
        left = set(window)
        for other, until, days in earlier:
            if other == ticker:
                left -= days if until == as_of else {d for d in days if until - d > 14}
        earlier.append((ticker, as_of, window))
        expected |= {(i, d) for d in left}
    got = downloads.days_to_fetch(requests(spark, rows)).collect()
    assert sum(r.days for r in got) == len(expected)
    assert {(r.request_id, (r.fetch_from - START).days + n) for r in got for n in range(r.days)} == expected
    starts = {(r.request_id, r.fetch_from) for r in got}
    assert not any((r.request_id, r.fetch_until) in starts for r in got)


def test_latest_fetches_equal_the_latest_run_of_all_bars(spark):
    rng = random.Random(6)
    rows = [(i, rng.choice("ABCD"), None, rng.choice([3, 20, None]), i // 3) for i in range(60)]
    asked = requests(spark, [(i, t, 10 + 5 * ((i // 3) * 7 % 11), b, m) for i, t, _, b, m in rows])
    sent = lambda n: dt.datetime.combine(day(n), dt.time(21))
    quotes = spark.createDataFrame([(n, t, day(n), 1.0, 2.0, 0.5, 1.5, 1.5, n, sent(n)) for t in "ABCX" for n in range(0, 40, 2)], QUOTES)
    plain = downloads.latest_fetch_per_ticker(downloads.extract_bars(asked, quotes))
    columns = ["Ticker", "Date", "run_id", "Close"]
    got = sorted(map(tuple, downloads.latest_fetches(asked, quotes).select(columns).collect()))
    assert got == sorted(map(tuple, plain.select(columns).collect())) and got


def test_messages_nobody_asked_for_are_dropped_before_the_shuffle(spark):
    quotes = spark.createDataFrame([], QUOTES)
    plan = downloads.extract_bars(requests(spark, [(0, "A", 10, 5, 0)]), quotes)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate [symbol") < plan.index("LeftSemi")


def test_closest_peers_match_numpy(spark):
    rng = np.random.default_rng(3)
    market, closes, rows = rng.normal(0, 0.01, 60), {}, []
    for k in range(14):
        moves = 0.01 * k / 14 * rng.normal(size=60) + market * (1 if k % 3 else -1)
        closes[f"T{k:02}"] = {n: float(c) for n, c in enumerate(50 * np.cumprod(1 + moves)) if rng.random() > 0.1}
    closes["FLAT"] = dict.fromkeys(range(60), 5.0)
    closes["SHORT"] = {n: 5.0 + n for n in range(12)}
    for ticker, series in closes.items():
        rows += [(ticker, day(n), close) for n, close in series.items()]
    gains = {}
    for ticker, series in closes.items():
        dates = sorted(series)
        gains[ticker] = {b: series[b] / series[a] - 1 for a, b in zip(dates, dates[1:])}
    expected = {}
    for a in gains:
        for b in gains:
            both = sorted(gains[a].keys() & gains[b].keys())
            if a != b and len(both) >= 20 and "FLAT" not in (a, b):
                expected[a, b] = np.corrcoef([gains[a][d] for d in both], [gains[b][d] for d in both])[0, 1], len(both)
    prices = spark.createDataFrame(rows, PRICES)
    for block in (1000, 4):
        got = correlations.closest_peers(prices, peers=5, least_days=20, block_tickers=block).collect()
        assert len(got) == 14 * 5
        for r in got:
            value, days = expected[r.Ticker, r.Peer]
            assert abs(r.correlation - value) < 1e-9 and r.days == days
            assert abs(sorted((v for (a, _), (v, _) in expected.items() if a == r.Ticker), reverse=True)[r.rank - 1] - value) < 1e-9
    assert correlations.closest_peers(prices.limit(0)).count() == 0


def test_comparing_two_blocks_takes_little_more_memory_than_their_returns():
    tickers, days = 400, 1000
    each_day = np.tile(np.arange(days, dtype=np.int32), 2 * tickers)
    gains = pa.StructArray.from_arrays([pa.array(each_day), pa.array(np.random.default_rng(1).standard_normal(len(each_day)))], ["day", "gain"])
    own = np.repeat(np.array([0, 1], dtype=np.int32), tickers)
    group = pa.table({
        "Ticker": [f"T{i}" for i in range(2 * tickers)],
        "gains": pa.ListArray.from_arrays(pa.array(np.arange(0, len(each_day) + 1, days, dtype=np.int32)), gains),
        "own": own, "low": np.zeros_like(own), "high": np.ones_like(own),
    })
    tracemalloc.start()
    found = correlations.compare_blocks(group, peers=3, least_days=250)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 5 * 8 * len(each_day)
    series = gains.field("gain").to_numpy().reshape(2 * tickers, days)
    best = -np.sort(-np.corrcoef(series)[:tickers, tickers:], axis=1)[:, :3]
    assert np.allclose(found["correlation"].to_numpy()[: 3 * tickers].reshape(-1, 3), best)
