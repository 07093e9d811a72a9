"""Which tickers move together.

Every two tickers are compared over all dates on which both have a return.
Tickers are dealt into blocks, and one task compares two blocks by a few matrix
products.  Only each ticker's best peers leave it, never the pairs.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlytics.operators.bars import price_rows
from barlytics.plans.backtests import daily_gain
from barlytics.session import run_folder
from barlytics.sources.tables import read_quotes

PEERS, LEAST_DAYS = 10, 250
BLOCK_TICKERS = 1000
STRIP_TICKERS = 100
"""Tickers of one block that are compared with the other at a time, which bounds
the memory of the products."""
FOUND = pa.schema([("Ticker", pa.string()), ("Peer", pa.string()), ("correlation", pa.float64()), ("days", pa.int64())])


def correlations(gains: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Correlation and number of common days of each row of ``gains`` with each
    row of ``others``.  NaN marks a day without a return, and a pair without a
    correlation because one side never changes."""
    (x, has_x), (y, has_y) = ((np.nan_to_num(side), (~np.isnan(side)).astype(float)) for side in (gains, others))
    days = has_x @ has_y.T
    n = np.maximum(days, 1)
    sum_x, sum_y = x @ has_y.T, has_x @ y.T
    squares_x, squares_y = (x * x) @ has_y.T, has_x @ (y * y).T
    spread_x, spread_y = squares_x - sum_x**2 / n, squares_y - sum_y**2 / n
    with np.errstate(invalid="ignore", divide="ignore"):
        found = (x @ y.T - sum_x * sum_y / n) / np.sqrt(spread_x * spread_y)
    # Where next to nothing is left of the squares, rounding decides: take these pairs one by one.
    for a, b in np.argwhere((spread_x <= 1e-5 * squares_x) | (spread_y <= 1e-5 * squares_y)):
        both = ~np.isnan(gains[a]) & ~np.isnan(others[b])
        one, other = gains[a][both], others[b][both]
        found[a, b] = np.nan
        if len(one) and np.ptp(one) and np.ptp(other):
            one, other = one - one.mean(), other - other.mean()
            found[a, b] = one @ other / np.sqrt((one @ one) * (other @ other))
    return np.clip(found, -1, 1), days.astype(np.int64)


def return_table(lists: pa.ListArray) -> np.ndarray:
    """One row per ticker and one column per day on which any has a return; NaN
    where a ticker has none."""
    flat, ends = lists.flatten(), lists.offsets.to_numpy() - lists.offsets[0].as_py()
    day, gain = flat.field("day").to_numpy(), flat.field("gain").to_numpy()
    first = day.min()
    seen = np.zeros(day.max() - first + 1, dtype=bool)
    seen[day - first] = True
    column = np.cumsum(seen) - 1
    table = np.full((len(lists), seen.sum()), np.nan)
    # Ticker by ticker, as an index of all returns would be larger than they are.
    for row, (start, end) in enumerate(zip(ends[:-1], ends[1:])):
        table[row, column[day[start:end] - first]] = gain[start:end]
    return table


def compare_blocks(group: pa.Table, peers: int, least_days: int) -> pa.Table:
    """The best peers of each ticker of two blocks in the other one, or of each
    ticker of a single block in its own."""
    names, own = group["Ticker"].to_numpy(), group["own"].to_numpy()
    low, high = group["low"][0].as_py(), group["high"][0].as_py()
    lists = group["gains"].combine_chunks()
    table = return_table(lists if isinstance(lists, pa.Array) else pa.concat_arrays(lists.chunks))
    left, right = np.flatnonzero(own == low), np.flatnonzero(own == high)
    found, common = np.empty((len(left), len(right))), np.empty((len(left), len(right)), dtype=np.int64)
    others = table[right]
    for start in range(0, len(left), STRIP_TICKERS):
        strip = slice(start, start + STRIP_TICKERS)
        found[strip], common[strip] = correlations(table[left[strip]], others)
    found[common < least_days] = np.nan
    if low == high:  # one block with itself: both sides of a pair get one value
        found[np.triu_indices(len(left))] = np.nan
        found = np.fmax(found, found.T)
    out = []
    for mine, theirs, scores, shared in [(left, right, found, common)] + ([] if low == high else [(right, left, found.T, common.T)]):
        order = np.argsort(-scores, axis=1, kind="stable")[:, :peers]  # NaN comes last
        row, best = np.repeat(np.arange(len(mine)), order.shape[1]), order.ravel()
        compared = ~np.isnan(scores[row, best])
        row, best = row[compared], best[compared]
        out.append(pa.table([names[mine[row]], names[theirs[best]], scores[row, best], shared[row, best]], schema=FOUND))
    return pa.concat_tables(out)


def closest_peers(prices: DataFrame, peers: int = PEERS, least_days: int = LEAST_DAYS, block_tickers: int = BLOCK_TICKERS) -> DataFrame:
    """The ``peers`` tickers with the greatest correlation to each ticker, among
    those with ``least_days`` common dates.  Equal ones rank by name."""
    spark = prices.sparkSession
    gains = prices.select("Ticker", F.unix_date("Date").alias("day"), daily_gain().alias("gain")).where("gain IS NOT NULL")
    path = run_folder(spark, "ticker_returns")
    # One return a day: a ticker's list is bounded by the calendar.
    gains.groupBy("Ticker").agg(F.collect_list(F.struct("day", "gain")).alias("gains")).where(F.size("gains") >= least_days).write.parquet(path)
    series = spark.read.parquet(path)

    blocks = -(-series.count() // block_tickers) or 1
    own = F.pmod(F.xxhash64("Ticker"), F.lit(blocks)).cast("int")
    dealt = series.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    dealt = dealt.select("Ticker", "gains", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))

    def compare(group: pa.Table) -> pa.Table:
        return compare_blocks(group, peers, least_days)

    found = dealt.groupBy("low", "high").applyInArrow(compare, "Ticker string, Peer string, correlation double, days long")
    rank = F.row_number().over(Window.partitionBy("Ticker").orderBy(F.desc("correlation"), "Peer"))
    return found.withColumn("rank", rank).where(F.col("rank") <= peers).select("Ticker", "Peer", "rank", "correlation", "days")


def correlated_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten tickers that move most like each ticker."""
    return closest_peers(price_rows(read_quotes(spark, data_dir)))
