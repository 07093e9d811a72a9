"""Keyed tables in the catalog, relational databases over JDBC, and the
dashboard's choice of source.

The prices table is keyed by (Ticker, Date).  Parquet tables cannot declare
a primary key, so :func:`append_prices` checks the key before writing: no
NULL key parts, no key twice in the batch, and no key already stored (a
left-semi join with the stored table, which Spark plans as a broadcast or a
shuffle join by the measured sizes).  The ticker column is declared
``VARCHAR(10)``, which Spark enforces on write.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.operators.indicators import trading_signals
from barlytics.plans.exports import read_backup
from barlytics.schema import MAX_TICKER_LENGTH, PRICE_COLUMNS
from barlytics.sources.storage import read_master_csv

log = logging.getLogger("barlytics")

PRICES_DDL = (
    "Date DATE, Ticker VARCHAR({n}), Open DOUBLE, High DOUBLE, Low DOUBLE, "
    "Close DOUBLE, AdjClose DOUBLE, Volume BIGINT"
).format(n=MAX_TICKER_LENGTH)

# Column types for a database table created by Spark's JDBC writer.
JDBC_COLUMN_TYPES = f"Ticker VARCHAR({MAX_TICKER_LENGTH})"


class KeyConflict(ValueError):
    """A batch that would break the (Ticker, Date) key of a table."""


def create_prices_table(spark: SparkSession, name: str, location: str | None = None) -> DataFrame:
    """Create the typed prices table if it is absent; return it."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({PRICES_DDL}) USING parquet{where}")
    return spark.table(name)


def scan_table(spark: SparkSession, database: str, name: str) -> DataFrame:
    """A stored table of a database in the catalog."""
    return spark.table(f"{database}.{name}")


def key_problems(batch: DataFrame, stored: DataFrame) -> dict[str, bool]:
    """Which key rules a batch breaks: NULL key parts, keys repeated in the
    batch, keys already stored.  Each test stops at its first offending row."""
    keyed = batch.where(F.col("Date").isNotNull() & F.col("Ticker").isNotNull())
    repeats = keyed.groupBy("Ticker", "Date").count().where("count > 1")
    stored_keys = keyed.join(stored.select("Ticker", "Date"), ["Ticker", "Date"], "left_semi")
    return {
        "null_keys": not batch.where(F.col("Date").isNull() | F.col("Ticker").isNull()).isEmpty(),
        "repeated_keys": not repeats.isEmpty(),
        "stored_keys": not stored_keys.isEmpty(),
    }


def append_prices(spark: SparkSession, batch: DataFrame, name: str, on_conflict: str = "error") -> int:
    """Append a batch of prices to table ``name`` under its key.

    ``on_conflict="error"`` refuses the whole batch when any row has a NULL
    key part, a key repeated in the batch, or a key already stored;
    ``"ignore"`` appends only the rows whose key is valid, unique in the
    batch and not yet stored.  Returns the number of rows appended.
    """
    if on_conflict not in ("error", "ignore"):
        raise ValueError("on_conflict must be 'error' or 'ignore'")
    stored = spark.table(name)
    rows = batch.select(*PRICE_COLUMNS)
    if on_conflict == "error":
        problems = key_problems(rows, stored)
        if any(problems.values()):
            broken = ", ".join(k for k, v in problems.items() if v)
            raise KeyConflict(f"batch refused for table {name}: {broken}")
        insert = rows
    else:
        keyed = rows.where(F.col("Date").isNotNull() & F.col("Ticker").isNotNull())
        unique = keyed.join(
            keyed.groupBy("Ticker", "Date").count().where("count = 1").drop("count"),
            ["Ticker", "Date"],
            "left_semi",
        )
        insert = unique.join(stored.select("Ticker", "Date"), ["Ticker", "Date"], "left_anti")
    insert = insert.select(*PRICE_COLUMNS).cache()
    try:
        n = insert.count()
        insert.write.insertInto(name)
    finally:
        insert.unpersist()
    log.info("appended %d rows to %s", n, name)
    return n


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str], mode: str = "append") -> None:
    """Write rows to a database table; the caller supplies URL and credentials."""
    (
        df.write.option("createTableColumnTypes", JDBC_COLUMN_TYPES)
        .jdbc(url, table, mode=mode, properties=properties)
    )


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    partition_column: str = "Date",
    bounds: tuple[str, str] | None = None,
    partitions: int = 16,
) -> DataFrame:
    """Read a database table, split into ``partitions`` ranges of
    ``partition_column`` between ``bounds`` so several tasks read at once."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in properties.items():
        reader = reader.option(k, v)
    if bounds:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", bounds[0])
            .option("upperBound", bounds[1])
            .option("numPartitions", partitions)
        )
    return reader.load()


def _prices_to_signals(df: DataFrame) -> DataFrame:
    if "DailyReturn" in df.columns:
        return df
    return trading_signals(df)


def first_available_source(
    spark: SparkSession,
    readers: list[tuple[str, Callable[[], DataFrame], bool]],
) -> tuple[str, DataFrame]:
    """The first source that can be read, as (name, signals).

    ``readers`` are (name, read, is_database) in order of preference.  A
    database is skipped when it cannot be read or holds no rows, a file source
    only when it is missing: a damaged one raises, so that nobody is shown
    older data without notice.  A source
    holding only prices (no ``DailyReturn``) gets the signals computed.
    Raises when no source can be read.
    """
    reasons = []
    for name, read, is_database in readers:
        try:
            df = read()
            if is_database and df.isEmpty():
                reasons.append(f"{name}: empty")
                log.info("source %s skipped: empty", name)
                continue
        except Exception as err:
            if not is_database and "PATH_NOT_FOUND" not in str(err):
                raise
            reasons.append(f"{name}: {type(err).__name__}")
            log.info("source %s skipped: %s", name, err)
            continue
        return name, _prices_to_signals(df)
    raise FileNotFoundError("no signals source could be read: " + "; ".join(reasons))


def dashboard_source(
    spark: SparkSession,
    backup_path: str,
    master_path: str,
    jdbc: tuple[str, str, dict[str, str]] | None = None,
) -> tuple[str, DataFrame]:
    """The dashboard's order: the database, then the backup, then the master CSV."""
    readers = []
    if jdbc is not None:
        url, table, props = jdbc
        readers.append(("database", lambda: read_jdbc(spark, url, table, props), True))
    readers.append(
        ("backup", lambda: read_backup(spark, backup_path).withColumnRenamed("Signal", "SignalFlag"), False)
    )
    readers.append(("master", lambda: read_master_csv(spark, master_path), False))
    return first_available_source(spark, readers)
