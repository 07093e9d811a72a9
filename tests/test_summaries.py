"""Figures from daily summaries against the whole history."""

import math
from bisect import bisect_left, bisect_right

from barlytics.plans.feed import daily_returns
from barlytics.plans.summaries import date_range_summaries
from barlytics.sources.tables import read_quotes


def test_ranges_are_within_their_error(spark, small_dir):
    returns = [(r["Date"], r["DailyReturn"]) for r in daily_returns(spark, small_dir).where("DailyReturn IS NOT NULL").collect()]
    symbols = read_quotes(spark, small_dir).select("session", "symbol").distinct().collect()
    rows = date_range_summaries(spark, small_dir).collect()
    days = {s for s, _ in symbols}
    assert len(rows) == len({(d.year, d.month) for d in days}) + len({d.year for d in days})
    for row in rows:
        inside = lambda day: row["first_day"] <= day <= row["last_day"]
        values = sorted(v for day, v in returns if inside(day))
        assert row["returns"] == len(values)
        for name, q in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95)):
            if values:
                first, last = bisect_left(values, row[name]) + 1, bisect_right(values, row[name])
                rank = math.ceil(q * len(values))
                assert first <= last and first - rank <= max(1, 0.01 * len(values)) and rank - last <= max(1, 0.01 * len(values))
            else:
                assert row[name] is None
        exact = len({symbol for day, symbol in symbols if inside(day)})
        assert abs(row["tickers"] - exact) <= 0.05 * exact


def test_chosen_ranges(spark, small_dir):
    ranges = spark.sql("SELECT DATE'1900-01-01' AS first_day, DATE'2100-12-31' AS last_day UNION ALL SELECT DATE'1900-01-01', DATE'1900-02-01'")
    (whole,) = date_range_summaries(spark, small_dir, ranges).collect()
    assert whole["returns"] == daily_returns(spark, small_dir).where("DailyReturn IS NOT NULL").count()
