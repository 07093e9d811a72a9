"""Signals from the first usable source, as the dashboard needs them.

The database comes first, then the backup files, then the master CSV, which
holds prices only, so that the signals are computed from it.
"""

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.plans.cleaning import raw_to_signals
from barlytics.plans.exports import read_signal_exports
from barlytics.plans.loads import loaded_signals
from barlytics.sources.tables import read_table

log = logging.getLogger("barlytics")

DASHBOARD = {
    "Ticker": "string", "Date": "date", "Close": "double", "Volume": "bigint", "DailyReturn": "double",
    "Volatility30": "double", "MA20": "double", "MA50": "double", "Signal": "string",
}


def dashboard_columns(signals: DataFrame) -> DataFrame:
    """The columns that the dashboard reads, NULL where a source has none."""
    if "Signal" not in signals.columns:
        signals = signals.withColumnRenamed("SignalFlag", "Signal")
    return signals.select(
        *[(F.col(c) if c in signals.columns else F.lit(None)).cast(kind).alias(c) for c, kind in DASHBOARD.items()]
    )


class Source(NamedTuple):
    """Where signals may come from.  A database has no ``lines``; a file source
    has the table of its lines, which is empty if there is no file."""

    name: str
    read: Callable[[], DataFrame]
    lines: DataFrame | None = None


def first_usable(sources: list[Source]) -> DataFrame:
    """All rows of the first source that can be used, its name as ``source``.

    Sources are opened in order and only as far as needed.  A database is
    passed over if it cannot be reached or is empty.  A file source is passed
    over only if it is missing: a damaged one raises, so that nobody is shown
    older data without notice.  So does having no source at all.
    """
    for source in sources:
        if source.lines is None:
            try:
                rows = dashboard_columns(source.read())
                usable = not rows.isEmpty()
            except (PySparkException, OSError) as error:
                log.warning("source %s cannot be reached: %s", source.name, type(error).__name__)
                usable = False
        elif usable := not source.lines.isEmpty():
            rows = dashboard_columns(source.read())
        if usable:
            return rows.select(F.lit(source.name).alias("source"), "*")
    raise FileNotFoundError(f"no signals in any of: {', '.join(source.name for source in sources)}")


def source_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the dashboard shows with all sources (setup 1), with an empty
    signals table (2), and with the master CSV alone (3)."""
    signals = loaded_signals(spark, data_dir)
    exports, raw = (read_table(spark, data_dir, name) for name in ("export_lines", "raw_lines"))
    backup = Source("backup", lambda: read_signal_exports(spark, data_dir), exports)
    master = Source("master", lambda: raw_to_signals(spark, data_dir), raw)
    setups = [
        [Source("database", lambda: signals), backup, master],
        [Source("database", lambda: signals.limit(0)), backup, master],
        [master],
    ]
    first, second, third = (first_usable(sources).select(F.lit(n).alias("setup"), "*") for n, sources in enumerate(setups, 1))
    return first.union(second).union(third)
