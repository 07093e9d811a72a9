"""The daily refresh: from download requests to the tables of the dashboard.

A refresh takes all requests of runs that no earlier one took, and goes through
``STEPS`` in order.  Each step writes its output to a new folder, and then a row
to the ledger.  Nobody reads a folder that the ledger does not name, so that a
refresh cut off anywhere goes on with its first unfinished step, and ends as if
it had never stopped.
"""

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.operators.indicators import latest_per_ticker, trading_signals
from barlytics.plans.downloads import extract_bars, latest_fetch_per_ticker, requested_tickers, write_raw_by_ticker
from barlytics.plans.exports import write_backup
from barlytics.plans.feed import kpi_text
from barlytics.plans.incremental import _read_or_none
from barlytics.schema import MAX_TICKER_LENGTH, PRICE_COLUMNS
from barlytics.session import run_folder
from barlytics.sources.storage import write_master_csv
from barlytics.sources.tables import read_quotes, read_table

LEDGER = "refresh long, step string, path string"


class Refresh(NamedTuple):
    """One refresh: its number, its inputs, and where its finished steps and the
    steps of all refreshes before it are."""

    number: int
    requests: DataFrame
    quotes: DataFrame
    done: dict[str, str]
    before: dict[str, list[str]]

    def read(self, step: str) -> DataFrame:
        return self.quotes.sparkSession.read.parquet(self.done[step])

    def prices(self) -> DataFrame:
        """The keyed prices table: each bar as the latest refresh fetched it."""
        stored = self.quotes.sparkSession.read.parquet(*self.before.get("prices", []), self.done["prices"])
        values = [c for c in PRICE_COLUMNS if c not in ("Ticker", "Date")]
        latest = stored.groupBy("Ticker", "Date").agg(F.max(F.struct("refresh", *values)).alias("bar"))
        return latest.select("Ticker", "Date", "bar.*").select(*PRICE_COLUMNS)


def _requests(now: Refresh, path: str) -> None:
    new = now.requests
    if earlier := now.before.get("requests"):
        new = new.join(new.sparkSession.read.parquet(*earlier).select("run_id").distinct(), "run_id", "left_anti")
    new.write.parquet(path)


def _bars(now: Refresh, path: str) -> None:
    extract_bars(now.read("requests"), now.quotes).write.parquet(path)


def _raw(now: Refresh, path: str) -> None:
    write_raw_by_ticker(latest_fetch_per_ticker(now.read("bars")), path)


def _missing(now: Refresh, path: str) -> None:
    fetched = now.read("bars").select("run_id", F.col("Ticker").alias("ticker")).distinct()
    requested_tickers(now.read("requests")).join(fetched, ["run_id", "ticker"], "left_anti").write.parquet(path)


def _too_long() -> Column:
    return F.length("Ticker") > MAX_TICKER_LENGTH


def _quarantine(now: Refresh, path: str) -> None:
    now.read("bars").where(_too_long()).groupBy("Ticker").agg(F.count("*").alias("bars")).write.parquet(path)


def _prices(now: Refresh, path: str) -> None:
    # All runs of a refresh read the same feed, so that copies of a bar are equal.
    bars = now.read("bars").where(~_too_long()).dropDuplicates(["Ticker", "Date"])
    bars.select(*PRICE_COLUMNS, F.lit(now.number).cast("long").alias("refresh")).write.parquet(path)


STEPS: dict[str, Callable[[Refresh, str], object]] = {
    "requests": _requests,
    "bars": _bars,
    "raw": _raw,
    "missing": _missing,
    "quarantine": _quarantine,
    "prices": _prices,
    "master": lambda now, path: write_master_csv(now.prices(), path),
    "signals": lambda now, path: trading_signals(now.prices()).write.parquet(path),
    "backup": lambda now, path: write_backup(now.read("signals"), path),
    "figures": lambda now, path: kpi_text(latest_per_ticker(now.read("signals"))).write.parquet(path),
}


def finished_steps(spark: SparkSession, state_dir: str) -> dict[int, dict[str, str]]:
    """By refresh and step, the folder of the output; ten small rows a refresh."""
    ledger = _read_or_none(spark, f"{state_dir}/ledger")
    steps: dict[int, dict[str, str]] = {}
    for number, step, path in ledger.select("refresh", "step", "path").collect() if ledger is not None else ():
        steps.setdefault(number, {})[step] = path
    return steps


def run_refresh(spark: SparkSession, requests: DataFrame, quotes: DataFrame, state_dir: str) -> dict[str, str]:
    """Finish the refresh that was cut off, if any, or else take all new
    requests.  Returns the folders of the current outputs by step.  Without new
    requests nothing changes."""
    finished = finished_steps(spark, state_dir)
    number = max(finished, default=1)
    if finished.get(number, {}).keys() == STEPS.keys():
        taken = spark.read.parquet(*(steps["requests"] for steps in finished.values())).select("run_id").distinct()
        if requests.join(taken, "run_id", "left_anti").isEmpty():
            return finished[number]
        number += 1
    done = finished.pop(number, {})
    before = {step: [steps[step] for steps in finished.values()] for step in STEPS} if finished else {}
    for step, work in STEPS.items():
        if step not in done:
            path = f"{state_dir}/{step}/{uuid.uuid4().hex}"
            work(Refresh(number, requests, quotes, done, before), path)
            spark.createDataFrame([(number, step, path)], LEDGER).write.mode("append").parquet(f"{state_dir}/ledger")
            done[step] = path
    return done


def daily_refresh(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """The signals table after all download runs have been fetched and loaded.

    ``state_dir`` names the folder of an earlier call to go on from."""
    state_dir = state_dir or run_folder(spark, "daily_refresh")
    requests, quotes = read_table(spark, data_dir, "download_requests"), read_quotes(spark, data_dir)
    return spark.read.parquet(run_refresh(spark, requests, quotes, state_dir)["signals"])
