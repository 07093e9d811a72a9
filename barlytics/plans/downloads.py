"""Download runs: staging requested tickers' history from the vendor feed.

A download run asks for a list of tickers as of a date; its window is
``[as_of - lookback_days, as_of)`` in calendar days, 1825 (five times 365)
when no lookback is given.  Instead of fetching ticker after ticker, the
history is a scan of the feed's current bars joined with the requests: an
equi-join on the ticker with the window as a range condition.  The request
side is one row per (run, ticker); adaptive execution broadcasts it when its
measured size is small and otherwise shuffles both sides by ticker, with
skew splitting for a ticker that many runs ask for.

Staged history is written as one CSV folder per ticker (``Ticker=<text>``),
each with a header row and ISO dates.  A run replaces the folders of the
tickers it fetched and leaves all others untouched: Spark's dynamic
partition overwrite does exactly that.  Because a later run replaces a
folder wholesale, the folders after a series of runs hold, per ticker, the
bars of the latest run that fetched it; :func:`stage_runs` computes that end
state and writes it in one job rather than one job per run.
"""

from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType

from barlytics.operators.bars import current_bars
from barlytics.schema import DEFAULT_LOOKBACK_DAYS
from barlytics.session import run_folder
from barlytics.sources.tables import read_quotes, read_table

BAR_COLUMNS = ["Open", "High", "Low", "Close", "AdjClose", "Volume"]
RUN_ORDER = ["requested_at", "run_id"]
UNSETTLED_DAYS = 14
"""Days after which late and revised bars are no longer expected."""
PLANNED = pa.schema([("request_id", pa.int64()), ("run_id", pa.int64()), ("Ticker", pa.string()), ("start", pa.int32()), ("until", pa.int32())])

# Schema of a staged folder read back; Ticker comes from the folder name and
# stays text, so leading zeros, carets and dots survive.
STAGED = StructType(
    [
        StructField("Date", DateType()),
        StructField("Open", DoubleType()),
        StructField("High", DoubleType()),
        StructField("Low", DoubleType()),
        StructField("Close", DoubleType()),
        StructField("AdjClose", DoubleType()),
        StructField("Volume", LongType()),
        StructField("run_id", LongType()),
        StructField("Ticker", StringType()),
    ]
)


def run_windows(requests: DataFrame) -> DataFrame:
    """One row per run: as_of, lookback used, window bounds, tickers asked
    for and the run's earliest request time."""
    lookback = F.coalesce(F.max("lookback_days"), F.lit(DEFAULT_LOOKBACK_DAYS)).cast("int")
    return (
        requests.groupBy("run_id")
        .agg(
            F.max("as_of").alias("as_of"),
            lookback.alias("lookback_days"),
            F.count_distinct("ticker").alias("tickers"),
            F.min("requested_at").alias("requested_at"),
        )
        .select(
            "run_id",
            "as_of",
            "lookback_days",
            F.date_sub("as_of", F.col("lookback_days")).alias("start_date"),
            F.col("as_of").alias("end_date"),
            "tickers",
            "requested_at",
        )
    )


def requested_tickers(requests: DataFrame) -> DataFrame:
    """One row per distinct (run, ticker) with the run's window."""
    asked = requests.select("run_id", "ticker").distinct()
    return asked.join(run_windows(requests).drop("tickers"), "run_id")


def requested_bars(asked: DataFrame, quotes: DataFrame) -> DataFrame:
    """Current bars of all requested tickers, from the first to the last day
    that any run asks for.  Messages outside are dropped before the shuffle
    that picks each bar's version."""
    spans = asked.groupBy("ticker").agg(F.min("start_date").alias("first"), F.max("end_date").alias("last"))
    inside = (quotes["symbol"] == spans["ticker"]) & (quotes["session"] >= spans["first"]) & (quotes["session"] < spans["last"])
    return current_bars(quotes.join(spans, inside, "left_semi")).select("Ticker", "Date", *BAR_COLUMNS)


def extract_bars(requests: DataFrame, quotes: DataFrame) -> DataFrame:
    """Current bars of each run's tickers inside its window."""
    asked = requested_tickers(requests)
    bars = requested_bars(asked, quotes)
    cond = (
        (bars["Ticker"] == asked["ticker"])
        & (bars["Date"] >= asked["start_date"])
        & (bars["Date"] < asked["end_date"])
    )
    return bars.join(asked, cond).select("run_id", "requested_at", bars["Ticker"], "Date", *BAR_COLUMNS)


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "download_requests"), read_quotes(spark, data_dir)


def lookback_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_windows(read_table(spark, data_dir, "download_requests"))


def extract_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's requested history, scanned from the feed."""
    return extract_bars(*_inputs(spark, data_dir)).drop("requested_at")


def fetch_counts(requests: DataFrame, quotes: DataFrame) -> DataFrame:
    """Per requested (run, ticker): bars in the window and their date range."""
    got = (
        extract_bars(requests, quotes)
        .groupBy("run_id", F.col("Ticker").alias("ticker"))
        .agg(
            F.count(F.lit(1)).alias("bars"),
            F.min("Date").alias("first_date"),
            F.max("Date").alias("last_date"),
        )
    )
    return requested_tickers(requests).join(got, ["run_id", "ticker"], "left")


def missing_requests(requests: DataFrame, quotes: DataFrame) -> DataFrame:
    """Requested tickers a run got no bar for; ``known`` says whether the
    feed has the symbol at all."""
    symbols = quotes.select(F.col("symbol").alias("ticker")).distinct().withColumn(
        "known", F.lit(True)
    )
    return (
        fetch_counts(requests, quotes)
        .where(F.col("bars").isNull())
        .join(symbols, "ticker", "left")
        .select("run_id", "ticker", "as_of", F.coalesce("known", F.lit(False)).alias("known"))
    )


def missing_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing_requests(*_inputs(spark, data_dir))


def summarize_runs(requests: DataFrame, quotes: DataFrame) -> DataFrame:
    return (
        fetch_counts(requests, quotes)
        .groupBy("run_id")
        .agg(
            F.count(F.lit(1)).alias("requested"),
            F.count("bars").alias("fetched"),
            F.coalesce(F.sum("bars"), F.lit(0)).cast("bigint").alias("bars"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
        .select(
            "run_id",
            "requested",
            "fetched",
            (F.col("requested") - F.col("fetched")).alias("missing"),
            "bars",
            "first_date",
            "last_date",
        )
    )


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summarize_runs(*_inputs(spark, data_dir))


def latest_fetch_per_ticker(bars: DataFrame) -> DataFrame:
    """Bars of the latest run (by request time, then id) that fetched each ticker.

    The ranking runs over one small row per (ticker, run); the bars are
    then kept by a join on that result, so no window ever holds a ticker's
    whole history across runs.
    """
    runs = bars.groupBy("Ticker", "run_id").agg(F.max("requested_at").alias("requested_at"))
    w = Window.partitionBy("Ticker").orderBy(*[F.col(c).desc() for c in RUN_ORDER])
    latest = runs.withColumn("_rank", F.row_number().over(w)).where("_rank = 1")
    return bars.join(latest.select("Ticker", "run_id"), ["Ticker", "run_id"], "left_semi")


def latest_fetches(requests: DataFrame, quotes: DataFrame) -> DataFrame:
    """What :func:`latest_fetch_per_ticker` keeps of all runs' bars, without a
    row for each run and bar: every bar looks up the latest run that fetched it
    in its ticker's list of runs, and stays if no other bar has a later one."""
    asked = requested_tickers(requests)
    run = F.struct(*RUN_ORDER, "start_date", "end_date")
    runs = asked.groupBy(F.col("ticker").alias("Ticker")).agg(F.collect_list(run).alias("runs"))
    date = F.col("Date")
    fetched_by = F.array_max(F.filter("runs", lambda r: (date >= r["start_date"]) & (date < r["end_date"])))
    bars = requested_bars(asked, quotes).join(runs, "Ticker").withColumn("run", fetched_by).drop("runs").where("run IS NOT NULL")
    latest = bars.groupBy("Ticker").agg(F.max("run").alias("latest"))
    return bars.join(latest, "Ticker").where("run = latest").select("Ticker", "Date", *BAR_COLUMNS, "run.run_id")


def write_raw_by_ticker(bars: DataFrame, path: str) -> None:
    """Write bars as one CSV folder per ticker under ``path``, replacing only
    the folders of the tickers present in ``bars``.

    Range partitioning on (Ticker, Date) keeps each folder to a few files
    while splitting a heavily traded ticker by date across several tasks.
    """
    (
        bars.select("Date", *BAR_COLUMNS, "run_id", "Ticker")
        .repartitionByRange("Ticker", "Date")
        .sortWithinPartitions("Ticker", "Date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("header", True)
        .option("dateFormat", "yyyy-MM-dd")
        .partitionBy("Ticker")
        .csv(path)
    )


def read_staged(spark: SparkSession, path: str) -> DataFrame:
    """Read staged folders back with the ticker as text from the folder name."""
    return (
        spark.read.schema(STAGED)
        .option("header", True)
        .option("dateFormat", "yyyy-MM-dd")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def days_to_fetch(requests: DataFrame, unsettled_days: int = UNSETTLED_DAYS) -> DataFrame:
    """The stretches of days that each request still has to fetch.

    Requests are taken in order of time and id.  One settles the days of its
    window that lie more than ``unsettled_days`` before its as-of date; younger
    bars may still come late or be revised, so only a request with the same
    as-of date can leave them out.

    Each ticker's requests stream through one task, which keeps the settled
    stretches and not the requests, so that its memory is bounded by the
    calendar.  Requests without a ticker or an as-of date ask for nothing.
    """
    lookback = F.coalesce("lookback_days", F.lit(DEFAULT_LOOKBACK_DAYS))
    asked = requests.where("ticker IS NOT NULL AND as_of IS NOT NULL").select(
        "request_id", "run_id", F.col("ticker").alias("Ticker"), "requested_at", F.unix_date("as_of").alias("until"), lookback.alias("days")
    )

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ticker, settled, covered = None, [], {}
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if row["Ticker"] != ticker:
                    ticker, settled, covered = row["Ticker"], [], {}
                until, start = row["until"], row["until"] - row["days"]
                # Windows with one as-of date end together, so the longest one covers the others.
                end = min(until, covered.get(until, until))
                out += [(row["request_id"], row["run_id"], ticker, *gap) for gap in gaps(settled, start, end)]
                covered[until] = min(end, start)
                settled = with_stretch(settled, start, until - unsettled_days)
            yield pa.RecordBatch.from_pylist([dict(zip(PLANNED.names, row)) for row in out], PLANNED)

    in_order = asked.repartition("Ticker").sortWithinPartitions("Ticker", "requested_at", "request_id")
    planned = in_order.mapInArrow(plan, "request_id long, run_id long, Ticker string, start int, until int")
    dates = [F.date_from_unix_date("start").alias("fetch_from"), F.date_from_unix_date("until").alias("fetch_until")]
    return planned.select("request_id", "run_id", "Ticker", *dates, (F.col("until") - F.col("start")).alias("days"))


def gaps(stretches: list[tuple[int, int]], start: int, end: int) -> list[tuple[int, int]]:
    """What the sorted, separate ``stretches`` leave free between two days."""
    free = []
    for low, high in stretches[max(0, bisect_right(stretches, (start,)) - 1) :]:
        if low >= end:
            break
        if low > start:
            free.append((start, low))
        start = max(start, high)
    return free + [(start, end)] if start < end else free


def with_stretch(stretches: list[tuple[int, int]], start: int, end: int) -> list[tuple[int, int]]:
    """``stretches`` and one more, merged with those that it touches."""
    if start >= end:
        return stretches
    apart = [s for s in stretches if s[1] < start or s[0] > end]
    touched = [s for s in stretches if s[1] >= start and s[0] <= end]
    merged = min([start, *(s[0] for s in touched)]), max([end, *(s[1] for s in touched)])
    return sorted([*apart, merged])


def plan_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The days that each download request still has to fetch."""
    return days_to_fetch(read_table(spark, data_dir, "download_requests"))


def stage_runs(spark: SparkSession, requests: DataFrame, quotes: DataFrame, out_dir: str) -> DataFrame:
    """Stage every run's history under ``out_dir/raw`` and report the empty
    requests under ``out_dir/missing``; returns the staged folders read back."""
    raw = f"{out_dir}/raw"
    write_raw_by_ticker(latest_fetches(requests, quotes), raw)
    missing_requests(requests, quotes).write.mode("overwrite").parquet(f"{out_dir}/missing")
    return read_staged(spark, raw)


def stage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all runs and return the per-ticker folders read back."""
    requests, quotes = _inputs(spark, data_dir)
    staged = stage_runs(spark, requests, quotes, run_folder(spark, "stage_history"))
    return staged.select("Ticker", "Date", *BAR_COLUMNS, "run_id")


def write_raw_by_ticker_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every run's bars by ticker and read the folder back."""
    return stage_history(spark, data_dir).drop("run_id")
