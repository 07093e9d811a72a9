"""Signal backup files: writing them, reading them back, and the dashboard
views built on them.

A backup export is a CSV file whose first line names some of the signal
columns, in any order, with stray quotes and spaces; later lines are rows.
Files are stored one row per line as (path, line_no, line), so every file is
read by its own header: the headers are resolved into a one-row-per-file
table, joined back on ``path`` (broadcast at run time when the file list is
small), and each data line is typed by its file's positions.

Text clean-up follows the dashboard: tickers lose every quote, outer white
space (tabs too) and case, and ``nan`` or empty tickers become NULL; dates
are the valid ``yyyy-mm-dd`` at the start of the stripped field; numbers that
are empty, ``nan`` or junk become NULL; the signal is ``SignalFlag`` when the
file has that column, else ``Signal``, else the text ``N/A``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.functions import (
    iso_date_prefix,
    normalize_signal,
    normalize_ticker,
    parse_number,
    parse_volume,
    strip_ws,
    unquote_field,
)
from barlytics.operators.indicators import latest_per_ticker
from barlytics.plans.feed import kpi_text, signals_from_feed, trend_series
from barlytics.session import run_folder
from barlytics.sources.rawfiles import split_fields
from barlytics.sources.tables import read_quotes, read_table

# Columns a backup file may carry, besides the signal.
EXPORT_COLUMNS = ["Date", "Ticker", "Close", "Volume", "DailyReturn", "Volatility30", "MA20", "MA50"]
SIGNAL_NAMES = ["SignalFlag", "Signal"]
EXPORT_OUTPUT = ["path", "line_no", *EXPORT_COLUMNS, "Signal"]
_DOUBLES = ["Close", "DailyReturn", "Volatility30", "MA20", "MA50"]


def clean_header_name(name: Column) -> Column:
    """A header name without any ' or " and without outer white space."""
    return strip_ws(F.regexp_replace(name, "['\"]", ""))


def export_headers(export_lines: DataFrame) -> DataFrame:
    """One row per backup file: its cleaned header names and the 1-based
    position of each known column (0 when absent)."""
    heads = (
        export_lines.where(F.col("line_no") == 1)
        .groupBy("path")
        .agg(F.min("line").alias("line"))
        .select("path", F.transform(split_fields(F.col("line")), clean_header_name).alias("names"))
    )
    positions = {
        f"pos_{c}": F.array_position("names", F.lit(c)).cast("int")
        for c in EXPORT_COLUMNS + SIGNAL_NAMES
    }
    return heads.withColumns(positions)


def _text(pos: str) -> Column:
    """The unquoted field at a file position; NULL when the file lacks it."""
    return F.when(F.col(pos) > 0, unquote_field(F.try_element_at(F.col("fields"), F.col(pos))))


def typed_exports(texts: DataFrame) -> DataFrame:
    """Type a frame of raw export texts (one ``<Column>_txt`` per column,
    ``sig_txt``, and ``has_signal``) by the dashboard's clean-up rules."""
    typed = {
        "Date": iso_date_prefix(strip_ws(F.col("Date_txt"))),
        "Ticker": normalize_ticker(F.col("Ticker_txt")),
        "Volume": parse_volume(F.col("Volume_txt")),
        "Signal": F.when(F.col("has_signal"), normalize_signal(F.col("sig_txt"))).otherwise(
            F.lit("N/A")
        ),
    }
    typed.update({c: parse_number(F.col(f"{c}_txt")) for c in _DOUBLES})
    return texts.withColumns(typed)


def parsed_exports(export_lines: DataFrame) -> DataFrame:
    """Every data line of every backup file, typed, with helper columns:
    the raw ticker text (``Ticker_txt``) and which averages the file has."""
    headers = export_headers(export_lines)
    lines = export_lines.where(F.col("line_no") > 1).select(
        "path", "line_no", F.split(F.col("line"), ",", -1).alias("fields")
    )
    signal_pos = F.when(F.col("pos_SignalFlag") > 0, F.col("pos_SignalFlag")).otherwise(
        F.col("pos_Signal")
    )
    texts = (
        lines.join(headers.drop("names"), "path")
        .withColumn("pos_sig", signal_pos)
        .select(
            "path",
            "line_no",
            *[_text(f"pos_{c}").alias(f"{c}_txt") for c in EXPORT_COLUMNS],
            _text("pos_sig").alias("sig_txt"),
            (F.col("pos_sig") > 0).alias("has_signal"),
            (F.col("pos_MA20") > 0).alias("has_MA20"),
            (F.col("pos_MA50") > 0).alias("has_MA50"),
        )
    )
    return typed_exports(texts)


def _exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsed_exports(read_table(spark, data_dir, "export_lines"))


def read_signal_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of every backup file, each file read by its own header."""
    return _exports(spark, data_dir).select(*EXPORT_OUTPUT)


def ticker_choices(exports: DataFrame) -> DataFrame:
    """The distinct cleaned tickers, sorted by code point."""
    return exports.where(F.col("Ticker").isNotNull()).select("Ticker").distinct().orderBy("Ticker")


def ticker_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sorted tickers the dashboard offers for selection."""
    return ticker_choices(_exports(spark, data_dir))


def rows_of_ticker(exports: DataFrame, ticker: Column) -> DataFrame:
    """Rows whose cleaned Ticker equals the cleaned ``ticker`` expression."""
    return exports.where(F.col("Ticker") == normalize_ticker(ticker))


def ticker_history(spark: SparkSession, data_dir: str, ticker: str | None = None) -> DataFrame:
    """All backup rows of one chosen ticker.

    ``ticker`` is cleaned as the files' tickers are, so case, quotes and
    outer white space do not matter.  Without one, the selector's initial
    choice is used: the first ticker of the sorted list, here typed in lower
    case.  That choice is a one-row aggregate joined on the ticker, so
    nothing is brought back to the driver.
    """
    exports = _exports(spark, data_dir)
    if ticker is not None:
        chosen = rows_of_ticker(exports, F.lit(ticker))
    else:
        first = exports.agg(F.min("Ticker").alias("_choice")).select(
            normalize_ticker(F.lower(F.col("_choice"))).alias("_choice")
        )
        chosen = exports.join(first, F.col("Ticker") == F.col("_choice")).drop("_choice")
    return chosen.select(*EXPORT_OUTPUT)


def export_series(exports: DataFrame) -> DataFrame:
    """Long-form chart rows: Close always, MA20 and MA50 where the file has them."""
    rows = exports.where(F.col("Ticker").isNotNull() & F.col("Date").isNotNull())
    long = trend_series(
        rows.select("path", "line_no", "Ticker", "Date", "Close", "MA20", "MA50", "has_MA20", "has_MA50")
        .withColumnRenamed("Ticker", "_t"),
        series=("Close", "MA20", "MA50"),
        ids=("path", "line_no", "_t", "Date", "has_MA20", "has_MA50"),
    )
    present = (
        (F.col("Series") == "Close")
        | ((F.col("Series") == "MA20") & F.col("has_MA20"))
        | ((F.col("Series") == "MA50") & F.col("has_MA50"))
    )
    return long.where(present).select(
        "path", "line_no", F.col("_t").alias("Ticker"), "Date", "Series", "Value"
    )


def export_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_series(_exports(spark, data_dir))


def latest_export_rows(exports: DataFrame) -> DataFrame:
    """Per ticker, the row with the greatest Date, then path, then line."""
    rows = exports.where(F.col("Ticker").isNotNull() & F.col("Date").isNotNull())
    return latest_per_ticker(rows, order_cols=("Date", "path", "line_no"))


def kpi_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest price, return, volatility and signal per ticker, from the backups."""
    return kpi_text(latest_export_rows(_exports(spark, data_dir)), signal="Signal")


def duplicate_export_keys(exports: DataFrame) -> DataFrame:
    """(Ticker, Date) pairs carried by several backup rows, with the row the
    dashboard shows (greatest path, then line)."""
    return (
        exports.where(F.col("Ticker").isNotNull() & F.col("Date").isNotNull())
        .groupBy("Ticker", "Date")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("Ticker_txt").alias("spellings"),
            F.count_distinct("Close").alias("closes"),
            F.max(F.struct("path", "line_no")).alias("chosen"),
        )
        .where(F.col("copies") > 1)
        .select(
            "Ticker",
            "Date",
            "copies",
            "spellings",
            "closes",
            F.col("chosen.path").alias("chosen_path"),
            F.col("chosen.line_no").alias("chosen_line_no"),
        )
    )


def export_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_export_keys(_exports(spark, data_dir))


# ---------------------------------------------------------------------------
# Writing a backup.

BACKUP_COLUMNS = [
    "Date",
    "Ticker",
    "Close",
    "Volume",
    "DailyReturn",
    "MA20",
    "MA50",
    "Volatility30",
    "HistoricalPeak",
    "AvgVolume20",
    "DrawdownPct",
    "VolumeSpike",
    "SignalFlag",
]


def write_backup(signals: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the signals as CSV.

    The backup is a folder of part files, each a complete CSV with its own
    header line, written in parallel: no single task holds the table.  Dates
    are ``yyyy-mm-dd``, NULL is an empty field, and doubles are written in
    their shortest round-trip form, so reading them back gives the same
    values.
    """
    (
        signals.select(*BACKUP_COLUMNS)
        .write.mode("overwrite")
        .option("header", True)
        .option("dateFormat", "yyyy-MM-dd")
        .option("nullValue", "")
        .csv(path)
    )


def read_backup(spark: SparkSession, path: str) -> DataFrame:
    """Read a backup folder by the dashboard's rules.

    Every field is read as text by its header name, then typed exactly as
    :func:`read_signal_exports` types export lines.
    """
    raw = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("nullValue", "")
        .option("enforceSchema", False)
        .csv(path)
    )
    cols = set(raw.columns)

    def txt(name: str) -> Column:
        return F.col(name) if name in cols else F.lit(None).cast("string")

    signal = next((n for n in SIGNAL_NAMES if n in cols), None)
    texts = raw.select(
        *[txt(c).alias(f"{c}_txt") for c in EXPORT_COLUMNS],
        (txt(signal) if signal else F.lit(None).cast("string")).alias("sig_txt"),
        F.lit(signal is not None).alias("has_signal"),
    )
    return typed_exports(texts).select(
        "Ticker", "Date", "Close", "Volume", "DailyReturn", "Volatility30", "MA20", "MA50", "Signal"
    )


def write_signals_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed's signals as the backup and return it read back."""
    path = f"{run_folder(spark, 'signals_backup')}/backup"
    write_backup(signals_from_feed(read_quotes(spark, data_dir)), path)
    return read_backup(spark, path)
