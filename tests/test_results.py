"""Hand-worked cases for results that are easy to get subtly wrong."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from barlytics.functions.columns import parse_number, parse_volume
from barlytics.plans import fallback, loads
from barlytics.plans.performance import strategy_returns
from barlytics.sources.catalog import first_available_source


def test_only_plain_numbers_are_numbers(spark):
    texts = ["12.5", " 7 ", "-.5", "1e3", "12d", "12f", "Infinity", "-inf", "NaN", "", "1,000", "0x10", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(parse_number(F.col("t"))).collect()] == [12.5, 7.0, -0.5, 1000.0] + [None] * 9


def test_volumes_are_exact(spark):
    texts = ["850618.0", "9007199254740993", "9007199254740993.9", "-3.7", "99999999999999999999", "12d"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(parse_volume(F.col("t"))).collect()] == [850618, 9007199254740993, 9007199254740993, -3, None, None]


def test_returns_span_a_zero_close(spark):
    rows = [("A", date(2024, 1, d), close, "BUY") for d, close in ((1, 100.0), (2, 0.0), (3, 105.0), (4, None), (5, 210.0))]
    got = strategy_returns(spark.createDataFrame(rows, "Ticker string, Date date, Close double, SignalFlag string")).first()
    assert got.BuyHoldReturn == pytest.approx(1.1) and got.StrategyReturn == pytest.approx(1.1)
    assert (got.days, got.days_held) == (5, 4)


def test_loads_keep_the_type_of_batch_ids(spark, small_dir):
    for job in (loads.load_prices, loads.restart_price_load):
        assert dict(job(spark, small_dir).dtypes)["batch_id"] == "bigint"


def test_a_damaged_source_is_not_passed_over(spark):
    def damaged():
        raise ValueError("damaged")

    good = spark.createDataFrame([("A", 0.1)], "Ticker string, DailyReturn double")
    assert first_available_source(spark, [("database", damaged, True), ("backup", lambda: good, False)])[0] == "backup"
    with pytest.raises(ValueError, match="damaged"):
        first_available_source(spark, [("backup", damaged, False), ("master", lambda: good, False)])
    with pytest.raises(FileNotFoundError):
        fallback.first_usable([fallback.Source("backup", lambda: good, good.limit(0))])


def test_order_of_sources(spark):
    good = spark.createDataFrame([("A",)], "Ticker string")

    def fail():
        return spark.read.parquet("/no/such/table")

    database, backup = fallback.Source("database", fail), fallback.Source("backup", lambda: good, good)
    assert fallback.first_usable([database, backup]).first().source == "backup"
    header_only = fallback.Source("backup", lambda: good.limit(0), good)
    assert fallback.first_usable([header_only, backup]).collect() == []  # there, though it has no rows
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        fallback.first_usable([fallback.Source("backup", fail, good), backup])


def test_fallback_takes_the_first_source_with_rows(spark, small_dir):
    got = fallback.source_fallback(spark, small_dir).groupBy("setup", "source").count().collect()
    assert {(r.setup, r.source) for r in got} == {(1, "database"), (2, "backup"), (3, "master")}
    assert {r.setup: r["count"] for r in got}[1] == loads.loaded_signals(spark, small_dir).count()
