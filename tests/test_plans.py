"""Physical plans: the flagship over stored prices is one exchange, one
sort and one window, reads only the columns it needs, runs no Python, and a
ticker filter reaches the file scan."""

from pyspark.sql import functions as F

from barlytics.operators.bars import price_rows
from barlytics.operators.indicators import trading_signals
from barlytics.sources.tables import read_quotes


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _stored_prices(spark, small_dir, scratch_dir):
    path = f"{scratch_dir}/prices"
    price_rows(read_quotes(spark, small_dir)).write.parquet(path)
    return spark.read.parquet(path)


def test_signals_plan_shape(spark, small_dir, scratch_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(trading_signals(_stored_prices(spark, small_dir, scratch_dir)))
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert plan.count("Exchange hashpartitioning(Ticker") == 1
    assert plan.count("Exchange") == 1
    assert plan.count("Window [") == 1
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "ReadSchema: struct<Date:date,Ticker:string,Close:double,Volume:bigint>" in plan


def test_ticker_filter_reaches_scan(spark, small_dir, scratch_dir):
    signals = trading_signals(_stored_prices(spark, small_dir, scratch_dir))
    plan = _plan(signals.where(F.col("Ticker") == "QXV"))
    assert "PushedFilters: [IsNotNull(Ticker), EqualTo(Ticker,QXV)]" in plan
