"""Backtests, hindsight and history reports against plain versions over a
small made-up feed."""

import datetime as dt
import math
import random

import pytest

from barlytics.operators.bars import price_rows
from barlytics.plans import backtests, hindsight
from barlytics.schema import PRICES, QUOTES

DAY = dt.timedelta(days=1)
START = dt.date(2021, 11, 1)


@pytest.fixture(scope="module")
def messages():
    """Three tickers with late, revised, resent, missing and faulty bars."""
    rng, out, seq = random.Random(21), [], 0
    for ticker in ("AAA", "bbb", "^C"):
        close = 50.0
        for n in range(150):
            day = START + n * DAY
            if rng.random() < 0.06:
                continue
            close = round(close * rng.uniform(0.95, 1.05), 2)
            for late in [rng.choice([0] * 8 + [1, 4])] + [rng.randint(0, 6)] * (rng.random() < 0.1):
                seq += 1
                value = rng.choice([close] * 20 + [None, 0.0, close + 3])
                sent = dt.datetime.combine(day + late * DAY, dt.time(21, seq % 60), dt.timezone.utc)
                row = (seq, ticker, day, rng.choice([None, close]), close + 1, close - 1, value, value, rng.choice([None, 100 + n]), sent)
                out += [row] * rng.choice([1, 1, 1, 2])
    rng.shuffle(out)
    return out


@pytest.fixture(scope="module")
def quotes(spark, messages):
    return spark.createDataFrame(messages, QUOTES)


def closes(messages, ticker, until=None):
    """Session and current close, in order, from what was published before ``until``."""
    best = {}
    for seq, symbol, day, _, _, _, close, _, _, sent in messages:
        if symbol == ticker and close is not None and (until is None or (sent.date() <= until and day <= until)):
            best[day] = max(best.get(day, (sent, seq, close)), (sent, seq, close))
    return [(day, best[day][2]) for day in sorted(best)]


def mean(values):
    return sum(values) / len(values)


def flag(values, short=20, long=50):
    a, b = mean(values[-short:]), mean(values[-long:])
    return "BUY" if a - b > 1e-12 * abs(b) else "SELL"


def tickers(messages):
    return sorted({m[1] for m in messages})


def test_signals_as_known(quotes, messages):
    got = {(r.Ticker, r.Date): r for r in hindsight.known_signals(quotes).collect()}
    count = 0
    for ticker in tickers(messages):
        final = closes(messages, ticker)
        for n, (day, _) in enumerate(final):
            r, known, count = got[ticker, day], closes(messages, ticker, day), count + 1
            assert r.SignalFlag == flag([c for _, c in final[: n + 1]])
            if not known:
                assert (r.KnownDate, r.KnownClose, r.KnownMA20, r.KnownFlag, r.changed) == (None, None, None, None, True)
                continue
            values = [c for _, c in known]
            assert (r.KnownDate, r.KnownClose, r.KnownFlag) == (*known[-1], flag(values))
            assert r.KnownMA20 == pytest.approx(mean(values[-20:])) and r.KnownMA50 == pytest.approx(mean(values[-50:]))
            assert r.changed == (r.KnownFlag != r.SignalFlag)
    assert count == len(got) and any(r.KnownDate != r.Date for r in got.values())


def gains(series, short=20, long=50):
    """Day, return and whether held, of each row that has a return."""
    good, out = None, []
    for n, (day, close) in enumerate(series):
        if good is not None:
            out.append((day, close / good - 1 if close > 0 else 0.0, flag([c for _, c in series[:n]], short, long) == "BUY"))
        good = close if close > 0 else good
    return out


def test_portfolio(quotes, messages):
    series = {t: closes(messages, t) for t in tickers(messages)}
    rows = [row for t in series for row in gains(series[t])]
    value = market = 1.0
    got = backtests.portfolio(price_rows(quotes)).orderBy("Date").collect()
    assert [r.Date for r in got] == sorted({day for s in series.values() for day, _ in s})
    for r in got:
        held, every = [g for day, g, h in rows if day == r.Date and h], [g for day, g, _ in rows if day == r.Date]
        value, market = value * (1 + (mean(held) if held else 0)), market * (1 + (mean(every) if every else 0))
        assert r.held == len(held) and r.strategy_value == pytest.approx(value) and r.market_value == pytest.approx(market)


def test_a_hand_worked_portfolio(spark):
    rows = [("A", 10.0), ("A", 12.0), ("A", 0.0), ("A", 15.0), ("A", 12.0)]  # BUY on days 2, 4 and 5
    prices = spark.createDataFrame([(START + n * DAY, t, None, None, None, c, None, None) for n, (t, c) in enumerate(rows)], PRICES)
    prices = prices.withColumn("Close", prices["Close"])
    got = backtests.portfolio(prices).orderBy("Date").collect()
    # All averages are equal while there are fewer than 20 rows, so nothing is ever held.
    assert [r.held for r in got] == [0] * 5 and [r.strategy_value for r in got] == [1.0] * 5
    assert [round(r.market_return, 9) for r in got] == [0, 0.2, 0, 0.25, -0.2]
    assert got[-1].market_value == pytest.approx(1.2)


def test_tuning(quotes, messages):
    want, past = {}, {}
    for year in (2021, 2022):
        for short in (10, 20, 30):
            for long in (50, 100, 200):
                results = []
                for ticker in tickers(messages):
                    mine = [(g, h) for day, g, h in gains(closes(messages, ticker), short, long) if day.year == year]
                    if mine:
                        results.append(math.prod(1 + g for g, h in mine if h) - 1)
                want[year, short, long] = (len(results), mean(results), past.get((short, long)))
                past[short, long] = mean(results)
    got = {(r.year, r.short_rows, r.long_rows): r for r in backtests.tuned(price_rows(quotes)).collect()}
    assert got.keys() == want.keys()
    for key, (count, result, earlier) in want.items():
        assert got[key].tickers == count and got[key].mean_result == pytest.approx(result)
        assert got[key].past_result == (None if earlier is None else pytest.approx(earlier))
    best = max((k for k in want if k[0] == 2022), key=lambda k: (round(want[k][2], 12), -k[1], -k[2]))
    assert [k for k, r in got.items() if r.chosen] == [best]
