"""The keyed prices table in the catalog and the dashboard's source order."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barlytics.plans.exports import write_backup
from barlytics.plans.feed import signals_from_feed
from barlytics.sources.catalog import KeyConflict, append_prices, create_prices_table, dashboard_source
from barlytics.sources.storage import write_master_csv
from barlytics.sources.tables import read_quotes

SCHEMA = "Date date, Ticker string, Open double, High double, Low double, Close double, AdjClose double, Volume bigint"


def _batch(spark, rows):
    return spark.createDataFrame([(d, t, None, None, None, c, None, None) for d, t, c in rows], SCHEMA)


def test_append_refuses_or_skips_conflicts(spark, scratch_dir):
    create_prices_table(spark, "prices_case", f"{scratch_dir}/prices")
    create_prices_table(spark, "prices_case", f"{scratch_dir}/prices")
    d1, d2 = dt.date(2024, 1, 2), dt.date(2024, 1, 3)
    assert append_prices(spark, _batch(spark, [(d1, "AAA", 1.0), (d1, "aaa", 2.0)]), "prices_case") == 2
    with pytest.raises(KeyConflict):
        append_prices(spark, _batch(spark, [(d1, "AAA", 5.0), (d2, "AAA", 6.0)]), "prices_case")
    with pytest.raises(KeyConflict):
        append_prices(spark, _batch(spark, [(None, "BBB", 5.0)]), "prices_case")
    added = append_prices(
        spark,
        _batch(spark, [(d1, "AAA", 5.0), (d2, "AAA", 6.0), (d2, "CCC", 1.0), (d2, "CCC", 2.0), (None, "X", 1.0)]),
        "prices_case",
        on_conflict="ignore",
    )
    assert added == 1
    got = sorted((r["Ticker"], r["Date"], r["Close"]) for r in spark.table("prices_case").collect())
    assert got == [("AAA", d1, 1.0), ("AAA", d2, 6.0), ("aaa", d1, 2.0)]


def test_source_order(spark, small_dir, scratch_dir):
    quotes = read_quotes(spark, small_dir)
    signals = signals_from_feed(quotes)
    missing = f"{scratch_dir}/nothing"
    with pytest.raises(FileNotFoundError):
        dashboard_source(spark, missing, missing)
    # Only the master CSV of prices exists: the signals are computed from it.
    prices = quotes.select(
        F.col("session").alias("Date"), F.col("symbol").alias("Ticker"),
        F.col("open").alias("Open"), F.col("high").alias("High"), F.col("low").alias("Low"),
        F.col("close").alias("Close"), F.col("adj_close").alias("AdjClose"), F.col("volume").alias("Volume"),
    ).where("Close IS NOT NULL").dropDuplicates(["Ticker", "Date"])
    write_master_csv(prices, f"{scratch_dir}/master")
    name, df = dashboard_source(spark, missing, f"{scratch_dir}/master")
    assert name == "master" and "SignalFlag" in df.columns and df.count() == prices.count()
    # With a backup present it wins.
    write_backup(signals, f"{scratch_dir}/backup")
    name, df = dashboard_source(spark, f"{scratch_dir}/backup", f"{scratch_dir}/master")
    assert name == "backup" and df.count() == signals.count()
