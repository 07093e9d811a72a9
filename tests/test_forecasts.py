"""Volatility forecasts: held-out accuracy, and no look ahead."""

import datetime

from pyspark.sql import functions as F

from barlytics.plans.feed import signals_from_feed
from barlytics.plans.forecasts import forecast, forecast_volatility, with_outlook
from barlytics.sources.tables import read_quotes
from tests.conftest import assert_same_rows

FIRST_DAY = datetime.date(2026, 1, 1)


def test_beats_present_volatility(spark, data_root):
    rows = forecast_volatility(spark, f"{data_root}/sf0.01", FIRST_DAY)
    assert rows.where("Forecast IS NULL OR isnan(Forecast) OR Forecast < 0").isEmpty()
    error = lambda guess: F.sum(F.abs(F.col(guess) - F.col("Actual")) / F.col("Close"))
    known = rows.where("Close > 0 AND Actual IS NOT NULL").agg(F.count("*"), error("Forecast"), error("Volatility30")).first()
    assert known[0] >= 1000 and known[1] <= 0.9 * known[2]


def test_later_sessions_change_no_forecast(spark, small_dir):
    quotes = read_quotes(spark, small_dir)
    day = datetime.date(2026, 2, 2)
    known = lambda rows: forecast(with_outlook(signals_from_feed(rows)), FIRST_DAY).where(F.col("Date") <= F.lit(day)).drop("Actual")
    assert_same_rows(known(quotes.where(F.col("session") <= F.lit(day))), known(quotes))


def test_without_earlier_years(spark, small_dir):
    rows = forecast(with_outlook(signals_from_feed(read_quotes(spark, small_dir))), datetime.date(1990, 1, 1))
    assert not rows.isEmpty() and rows.where("NOT Forecast <=> Volatility30").isEmpty()
