"""One small summary per trading day, from which any range of dates is answered.

A summary holds mergeable sketches of the day's returns and symbols.  Merging
them keeps the error of a single sketch, so figures for ten years are as good as
those for a week, and cost no look at the history.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.plans.feed import signals_from_feed
from barlytics.session import run_folder
from barlytics.sources.tables import read_quotes

RETURNS_K = 1000
"""Size of a sketch of returns: ranks are off by about 0.4 % of the rows at most."""
TICKERS_LG_K = 14
"""Size of a sketch of symbols: counts are off by about 0.8 %."""
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def day_summaries(quotes: DataFrame) -> DataFrame:
    """Per trading day of the feed, the number of returns and the two sketches."""
    symbols = quotes.where("session IS NOT NULL").groupBy(F.col("session").alias("Date")).agg(F.hll_sketch_agg("symbol", TICKERS_LG_K).alias("tickers"))
    returns = signals_from_feed(quotes).where("DailyReturn IS NOT NULL").groupBy("Date").agg(
        F.count("*").alias("returns"), F.kll_sketch_agg_double("DailyReturn", RETURNS_K).alias("spread")
    )
    return symbols.join(returns, "Date", "left")


def calendar_ranges(days: DataFrame) -> DataFrame:
    """The calendar months and years that hold a trading day."""
    year = F.year("Date")
    month = F.struct(F.trunc("Date", "month").alias("first_day"), F.last_day("Date").alias("last_day"))
    whole_year = F.struct(F.make_date(year, F.lit(1), F.lit(1)).alias("first_day"), F.make_date(year, F.lit(12), F.lit(31)).alias("last_day"))
    return days.select(F.explode(F.array(month, whole_year)).alias("range")).select("range.*").distinct()


def summarize_ranges(days: DataFrame, ranges: DataFrame) -> DataFrame:
    """Figures for each range (``first_day`` to ``last_day``, both included) that
    holds a trading day, from the daily summaries alone."""
    dates = ranges.withColumn("Date", F.explode(F.sequence("first_day", "last_day")))
    merged = dates.join(days, "Date").groupBy("first_day", "last_day").agg(
        F.coalesce(F.sum("returns"), F.lit(0)).alias("returns"),
        F.kll_merge_agg_double("spread").alias("spread"),
        F.hll_sketch_estimate(F.hll_union_agg("tickers")).alias("tickers"),
    )
    quantile = lambda q: F.when(F.col("returns") > 0, F.kll_sketch_get_quantile_double("spread", F.lit(q)))
    return merged.select("first_day", "last_day", "returns", *[quantile(q).alias(name) for name, q in QUANTILES.items()], "tickers")


def date_range_summaries(spark: SparkSession, data_dir: str, ranges: DataFrame | None = None) -> DataFrame:
    """Returns and tickers of the ``ranges`` given, or of every calendar month and year."""
    path = run_folder(spark, "day_summaries")
    day_summaries(read_quotes(spark, data_dir)).write.parquet(path)
    days = spark.read.parquet(path)
    return summarize_ranges(days, calendar_ranges(days) if ranges is None else ranges)
