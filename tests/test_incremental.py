"""Incremental jobs end where the full jobs do, across stops and restarts."""

from datetime import date, datetime

from pyspark.sql import functions as F
from barlytics.plans.loads import (
    apply_batches,
    classify_load_rows,
    latest_versions,
    merged_table,
)
from barlytics.schema import PRICE_COLUMNS
from barlytics.sources.parts import write_part
from barlytics.sources.tables import read_table
from tests.conftest import assert_same_rows


def test_restartable_merge_after_cut_off_batch(spark, small_dir, scratch_dir):
    loads = read_table(spark, small_dir, "price_loads")
    ids = [r[0] for r in loads.groupBy("batch_id").agg(F.max("loaded_at").alias("t")).orderBy("t", "batch_id").collect()]
    # First sitting: the earlier half of the batches, one commit each.
    apply_batches(spark, loads.where(F.col("batch_id").isin(ids[: len(ids) // 2])), scratch_dir, 1)
    # A batch cut off midway: its rows were written but never committed.
    stray = classify_load_rows(loads.where(F.col("batch_id") == ids[-1])).withColumn("Close", F.lit(-1.0))
    write_part(stray.select(*PRICE_COLUMNS, "loaded_at", "batch_id", "reason", F.lit(True).alias("stored")), f"{scratch_dir}/rows", "stored")
    assert merged_table(spark, scratch_dir).where(F.col("Close") == -1.0).count() == 0
    # Second sitting: everything; committed batches are skipped, the rest applied.
    applied = apply_batches(spark, loads, scratch_dir, 1)
    assert applied == ids[len(ids) // 2 :]
    assert apply_batches(spark, loads, scratch_dir, 1) == []
    assert_same_rows(merged_table(spark, scratch_dir), latest_versions(classify_load_rows(loads)))


def test_a_long_backlog_takes_few_commits(spark, scratch_dir):
    columns = "batch_id long, loaded_at timestamp, Date date, Ticker string, Close double"
    rows = [(b, datetime(2024, 2, 1), date(2024, 1, 1 + b % 7), "A", float(b)) for b in range(60)]
    loads = spark.createDataFrame(rows, columns).withColumns({c: F.col("Close") for c in ("Open", "High", "Low", "AdjClose")})
    loads = loads.withColumn("Volume", F.col("batch_id"))
    assert apply_batches(spark, loads, scratch_dir, 2) == list(range(60))
    assert spark.read.parquet(f"{scratch_dir}/commits").select("part").distinct().count() <= 8
    assert_same_rows(merged_table(spark, scratch_dir), latest_versions(classify_load_rows(loads)))
