"""Forecasts of each ticker's coming price volatility, for sizing positions by risk."""

import datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.operators.indicators import VOLATILITY_ROWS, ticker_window, trailing
from barlytics.plans.feed import trading_signals

RETURN_ROWS = (10, 30, 90, 250)
"""Frames of returns whose spread tells how restless a ticker is, short to long term."""
FEATURES = ["recent", *(f"spread{n}" for n in RETURN_ROWS)]


def with_outlook(signals: DataFrame) -> DataFrame:
    """Signals with what a forecast may know, and with ``Actual``, the volatility
    30 rows later, whose frame starts after the row.

    The features are parts of the price, so that one model serves all tickers.
    """
    w = ticker_window()
    price = F.when(F.col("Close") > 0, F.col("Close"))
    spread = lambda n: F.coalesce(F.stddev_samp("DailyReturn").over(trailing(w, n)), F.lit(0.0))
    return signals.select(
        "Ticker",
        "Date",
        "Close",
        "Volatility30",
        F.lead("Volatility30", VOLATILITY_ROWS).over(w).alias("Actual"),
        F.lead("Date", VOLATILITY_ROWS).over(w).alias("known_on"),
        F.row_number().over(w).alias("row"),
        F.coalesce(F.col("Volatility30") / price, F.lit(0.0)).alias("recent"),
        *[spread(n).alias(f"spread{n}") for n in RETURN_ROWS],
    ).where(F.col("row") >= VOLATILITY_ROWS)


def forecast(outlook: DataFrame, first_day: datetime.date) -> DataFrame:
    """Forecasts from ``first_day`` on by a linear model of the time before it.

    It learns only from rows whose outcome was known by then.  Where there are
    none, or the price is not above 0, the forecast is the present volatility.
    """
    known = outlook.where((F.col("known_on") < F.lit(first_day)) & (F.col("Close") > 0) & F.col("Actual").isNotNull())
    known = known.withColumn("outcome", F.col("Actual") / F.col("Close"))
    swing = F.col("Volatility30")
    if not known.isEmpty():
        examples = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(known)
        model = LinearRegression(featuresCol="features", labelCol="outcome", loss="huber", maxIter=50).fit(examples)
        expected = sum((F.col(name) * float(weight) for name, weight in zip(FEATURES, model.coefficients)), F.lit(float(model.intercept)))
        swing = F.when(F.col("Close") > 0, F.greatest(expected, F.lit(0.0)) * F.col("Close")).otherwise(swing)
    return outlook.where(F.col("Date") >= F.lit(first_day)).select("Ticker", "Date", "Close", "Volatility30", swing.alias("Forecast"), "Actual")


def forecast_volatility(
    spark: SparkSession, data_dir: str, first_day: datetime.date = datetime.date(2026, 1, 1)
) -> DataFrame:
    """Each ticker's expected price volatility over its next 30 rows, from ``first_day`` on."""
    return forecast(with_outlook(trading_signals(spark, data_dir)), first_day)
