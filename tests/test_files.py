"""Writers and readers: what is written reads back unchanged, reruns leave
one copy, and ticker texts survive folder names and CSV."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barlytics.plans.downloads import read_staged, write_raw_by_ticker
from barlytics.plans.exports import read_backup, write_backup
from barlytics.plans.feed import rebuild_signals, signals_from_feed
from barlytics.sources.storage import read_master_csv, replace_table, write_master_csv
from barlytics.sources.tables import read_quotes
from tests.conftest import assert_same_rows

# Made-up tickers in every text form the vendor uses.
TICKERS = ["^QPLA", "013369", "ZEWL.D", "KTGP", "A B"]


def _prices(spark):
    rows = [
        (dt.date(2024, 1, 2) + dt.timedelta(days=i), t, 1.0 + i, 2.0, 0.5, 0.1 + i / 3, None, 1000 * i)
        for t in TICKERS
        for i in range(5)
    ]
    schema = "Date date, Ticker string, Open double, High double, Low double, Close double, AdjClose double, Volume bigint"
    return spark.createDataFrame(rows, schema)


def test_master_csv_round_trip(spark, scratch_dir):
    prices = _prices(spark)
    write_master_csv(prices, f"{scratch_dir}/master")
    write_master_csv(prices, f"{scratch_dir}/master")
    assert_same_rows(read_master_csv(spark, f"{scratch_dir}/master"), prices, places=15)


def test_backup_reads_back_exactly(spark, small_dir, scratch_dir):
    signals = signals_from_feed(read_quotes(spark, small_dir))
    write_backup(signals, f"{scratch_dir}/backup")
    back = read_backup(spark, f"{scratch_dir}/backup")
    want = signals.select(
        "Ticker", "Date", "Close", "Volume", "DailyReturn", "Volatility30", "MA20", "MA50",
        F.col("SignalFlag").alias("Signal"),
    )
    # Doubles are compared exactly: the CSV text must round-trip.
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, want.collect()))


def test_staged_folders_keep_ticker_text(spark, scratch_dir):
    bars = _prices(spark).withColumn("run_id", F.lit(1).cast("bigint"))
    write_raw_by_ticker(bars, f"{scratch_dir}/raw")
    # A later run replaces only the tickers it carries.
    later = bars.where(F.col("Ticker") == "013369").withColumn("run_id", F.lit(2).cast("bigint")).where(
        F.col("Date") > dt.date(2024, 1, 3)
    )
    write_raw_by_ticker(later, f"{scratch_dir}/raw")
    got = read_staged(spark, f"{scratch_dir}/raw")
    want = bars.where(F.col("Ticker") != "013369").unionByName(later)
    assert_same_rows(got.select(*want.columns), want, places=15)


def test_rebuild_twice_leaves_one_copy(spark, small_dir):
    quotes = read_quotes(spark, small_dir)
    rebuild_signals(spark, quotes, "signals_rebuild_case")
    table = rebuild_signals(spark, quotes, "signals_rebuild_case")
    assert_same_rows(table, signals_from_feed(quotes))


def test_failed_replace_keeps_old_table(spark):
    good = spark.createDataFrame([(1, "a")], "k int, v string")
    replace_table(spark, good, "replace_case")
    # Made-up failure: a division by zero under ANSI mode, raised mid-write.
    bad = spark.range(3).select((F.lit(1) / (F.col("id") - F.col("id"))).cast("int").alias("k"), F.lit("b").alias("v"))
    with pytest.raises(Exception):
        replace_table(spark, bad, "replace_case")
    assert [tuple(r) for r in spark.table("replace_case").collect()] == [(1, "a")]
