"""Writers and readers for the tables the jobs produce.

* The master CSV: header line, ISO dates, rows ordered by (Ticker, Date),
  written as a folder of part files by Spark's CSV writer.  The global sort
  range-partitions the rows, so the parts in name order are the file in
  order; no single task ever holds the whole table.  ``overwrite`` replaces
  any earlier master in that folder.
* The signals table: each build is written completely into a fresh folder
  and only then does the catalog entry switch to it, so readers never see a
  half-written table and a failed build leaves the previous one in place.
"""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from barlytics.schema import PRICES
from barlytics.session import run_folder

log = logging.getLogger("barlytics")


def write_master_csv(prices: DataFrame, path: str) -> int:
    """Overwrite ``path`` with the prices as CSV, ordered by Ticker then Date.

    Returns the number of rows written.  They are counted after the sort,
    which reads its input twice.
    """
    written = Observation()
    (
        prices.select(*PRICES.fieldNames())
        .orderBy("Ticker", "Date")
        .observe(written, F.count(F.lit(1)).alias("rows"))
        .write.mode("overwrite")
        .option("header", True)
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )
    return int(written.get["rows"])


def read_master_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a master CSV with the fixed eight-column price schema.

    The schema keeps tickers as text, so leading zeros, carets and dots
    survive, and no type is inferred again on read.
    """
    return (
        spark.read.schema(PRICES)
        .option("header", True)
        .option("dateFormat", "yyyy-MM-dd")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def replace_table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Replace catalog table ``name`` with ``df`` and return the stored rows.

    The rows go to a new folder under the checkpoint root first.  Only after
    that write has committed does the catalog switch: an existing table with
    the same columns is pointed at the new folder in one metadata change,
    otherwise the old entry is dropped and a new one created.  A failed
    write therefore leaves the previous table as it was, and a rerun simply
    switches again, so the table never holds two copies of a row.
    """
    location = run_folder(spark, f"tables/{name}")
    df.write.mode("errorifexists").parquet(location)
    written = spark.read.parquet(location)
    if spark.catalog.tableExists(name) and spark.table(name).schema == written.schema:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(name, path=location, source="parquet")
    log.info("table %s now reads %s", name, location)
    return spark.table(name)
