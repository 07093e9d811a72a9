"""Raw vendor CSV files stored one row per line: (path, line_no, line).

Each file carries its own header on line 1, in one of several layouts, so a
single CSV reader with one schema would read columns by the wrong names.
Instead the headers are resolved per file into a small table (one row per
file), and every data line is split and typed by the positions its own
file's header names.  The header table is joined back on ``path``; it holds
one row per file, so adaptive execution measures it at run time and
broadcasts it when it is small, and shuffles both sides by path otherwise.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.functions import (
    is_missing_text,
    iso_date_prefix,
    parse_number,
    parse_volume,
    unquote_field,
)

# Only files whose name ends in this suffix are read (case matters).
RAW_SUFFIX = "_raw.csv"

# Columns a usable file must map, in the order their absence is reported.
REQUIRED = ["Date", "Open", "High", "Low", "Close", "Volume"]
CANONICAL = ["Date", "Open", "High", "Low", "Close", "AdjClose", "Volume"]

# Header names are matched by substring after removing spaces and underscores
# and lower-casing; the first matching rule wins.
_MAP_NAME = (
    "CASE WHEN x LIKE '%date%' THEN 'Date' "
    "WHEN x LIKE '%open%' THEN 'Open' "
    "WHEN x LIKE '%high%' THEN 'High' "
    "WHEN x LIKE '%low%' THEN 'Low' "
    "WHEN x LIKE '%close%' AND x NOT LIKE '%adj%' THEN 'Close' "
    "WHEN x LIKE '%adj%' THEN 'AdjClose' "
    "WHEN x LIKE '%vol%' THEN 'Volume' END"
)

# A header without a column named exactly Date has its first name replaced.
_NAMED = (
    "transform(names, (n, i) -> CASE WHEN i = 0 AND NOT array_contains(names, 'Date') "
    "THEN 'Date' ELSE n END)"
)

_MAPPED = (
    f"transform(transform({_NAMED}, n -> lower(regexp_replace(n, '[ _]', ''))), "
    f"x -> {_MAP_NAME})"
)

# The first canonical name used a second time, by the position of that second
# use: one left-to-right pass that remembers the names seen so far.
_FIRST_REPEAT = (
    "aggregate(mapped, named_struct('seen', cast(array() AS array<string>), "
    "'dup', cast(NULL AS string)), (acc, x) -> named_struct("
    "'seen', concat(acc.seen, array(x)), "
    "'dup', coalesce(acc.dup, CASE WHEN x IS NOT NULL AND array_contains(acc.seen, x) "
    "THEN x END)), acc -> acc.dup)"
)

# The first required column the header does not map.
_FIRST_ABSENT = "try_element_at(filter(array({}), c -> NOT array_contains(mapped, c)), 1)".format(
    ", ".join(f"'{c}'" for c in REQUIRED)
)


def clean_line(line: Column) -> Column:
    """The line without one leading byte-order mark and one trailing CR."""
    return F.regexp_replace(line, r"\A\x{FEFF}|\r\z", "")


def split_fields(text: Column) -> Column:
    """Split at every comma; a field wrapped in double quotes loses them."""
    return F.transform(F.split(text, ",", -1), unquote_field)


def file_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def is_raw_file(path: Column) -> Column:
    return file_name(path).endswith(RAW_SUFFIX)


def ticker_from_file_name(name: Column) -> Column:
    """The file name up to its first underscore, case and characters kept."""
    return F.substring_index(name, "_", 1)


def raw_file_list(raw_lines: DataFrame) -> DataFrame:
    """One row per distinct path: its file name, whether it is read, its ticker."""
    path = F.col("path")
    return (
        raw_lines.groupBy("path")
        .agg(F.count(F.lit(1)).alias("lines"))
        .select(
            "path",
            file_name(path).alias("file_name"),
            is_raw_file(path).alias("matched"),
            F.when(is_raw_file(path), ticker_from_file_name(file_name(path))).alias("Ticker"),
            "lines",
        )
    )


def resolve_headers(raw_lines: DataFrame) -> DataFrame:
    """One row per raw file with its resolved header.

    Columns: path, Ticker, header (line 1 cleaned), names (its fields),
    mapped (canonical name per position, NULL for ignored columns), status
    (``ok``, ``duplicate X`` or ``missing X``) and ``pos_<name>``, the
    1-based position of each canonical column (0 when absent).
    """
    heads = (
        raw_lines.where((F.col("line_no") == 1) & is_raw_file(F.col("path")))
        .groupBy("path")
        .agg(F.min("line").alias("line"))
        .select(
            "path",
            ticker_from_file_name(file_name(F.col("path"))).alias("Ticker"),
            clean_line(F.col("line")).alias("header"),
        )
        .withColumn("names", split_fields(F.col("header")))
        .withColumn("mapped", F.expr(_MAPPED))
        .withColumns({"repeat": F.expr(_FIRST_REPEAT), "absent": F.expr(_FIRST_ABSENT)})
    )
    status = (
        F.when(F.col("repeat").isNotNull(), F.concat(F.lit("duplicate "), F.col("repeat")))
        .when(F.col("absent").isNotNull(), F.concat(F.lit("missing "), F.col("absent")))
        .otherwise(F.lit("ok"))
    )
    positions = {f"pos_{c}": F.array_position("mapped", F.lit(c)).cast("int") for c in CANONICAL}
    return heads.withColumn("status", status).withColumns(positions).drop("repeat", "absent")


def data_lines(raw_lines: DataFrame, unquote: bool = True) -> DataFrame:
    """Every non-empty line after line 1 of a raw file, split into fields.

    With ``unquote=False`` the fields keep any wrapping quotes; the typed
    path unquotes only the handful of fields it reads, which is cheaper than
    rewriting every field of every line.
    """
    text = clean_line(F.col("line"))
    split = split_fields if unquote else (lambda t: F.split(t, ",", -1))
    return (
        raw_lines.where((F.col("line_no") > 1) & is_raw_file(F.col("path")))
        .select("path", "line_no", text.alias("text"))
        .where(F.col("text") != "")
        .select("path", "line_no", split(F.col("text")).alias("fields"))
    )


def _field(pos: str) -> Column:
    """The unquoted field at the file's position for a column; NULL when absent."""
    return F.when(F.col(pos) > 0, unquote_field(F.try_element_at(F.col("fields"), F.col(pos))))


_TEXT = {"Date": "d_txt", "Open": "o_txt", "High": "h_txt", "Low": "l_txt",
         "Close": "c_txt", "AdjClose": "a_txt", "Volume": "v_txt"}


def _names_header(text: Column) -> Column:
    """Whether a date field names a ticker, price or date, in any case."""
    low = F.lower(text)
    return low.contains("ticker") | low.contains("price") | low.contains("date")


def classify_lines(raw_lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Every data line of a usable file, typed, with the first reason it is
    rejected (NULL for lines that become price rows).

    Reasons, in order: ``header_text`` (the date text names a ticker, price
    or date, as repeated and multi-line headers do), ``missing_date``,
    ``missing_close``, ``bad_date`` (no valid leading yyyy-mm-dd) and
    ``bad_close`` (the close is not a number).

    The work is staged: each field's text is extracted once, parsed once,
    and the checks read the parsed columns, so no expression is evaluated
    twice per line.
    """
    usable = headers.where(F.col("status") == "ok").select(
        "path", "Ticker", *[f"pos_{c}" for c in CANONICAL]
    )
    texts = (
        data_lines(raw_lines, unquote=False)
        .join(usable, "path")
        .select(
            "path",
            "line_no",
            "Ticker",
            (F.col("pos_AdjClose") > 0).alias("has_adj"),
            *[_field(f"pos_{c}").alias(t) for c, t in _TEXT.items()],
        )
    )
    parsed = texts.select(
        "path",
        "line_no",
        "Ticker",
        "d_txt",
        "c_txt",
        iso_date_prefix(F.col("d_txt")).alias("Date"),
        parse_number(F.col("o_txt")).alias("Open"),
        parse_number(F.col("h_txt")).alias("High"),
        parse_number(F.col("l_txt")).alias("Low"),
        parse_number(F.col("c_txt")).alias("Close"),
        F.when(F.col("has_adj"), parse_number(F.col("a_txt"))).alias("adj"),
        "has_adj",
        parse_volume(F.col("v_txt")).alias("Volume"),
    )
    d_txt, c_txt = F.col("d_txt"), F.col("c_txt")
    reason = (
        F.when(_names_header(d_txt), F.lit("header_text"))
        .when(d_txt.isNull() | (d_txt == ""), F.lit("missing_date"))
        .when(is_missing_text(c_txt), F.lit("missing_close"))
        .when(F.col("Date").isNull(), F.lit("bad_date"))
        .when(F.col("Close").isNull(), F.lit("bad_close"))
    )
    return parsed.select(
        "path",
        "line_no",
        "Ticker",
        reason.alias("reason"),
        "Date",
        "Open",
        "High",
        "Low",
        "Close",
        F.when(F.col("has_adj"), F.col("adj")).otherwise(F.col("Close")).alias("AdjClose"),
        "Volume",
    )


def accepted_bars(classified: DataFrame) -> DataFrame:
    """Lines that pass every check, typed, duplicates still present."""
    return classified.where(F.col("reason").isNull()).select(
        "path", "line_no", "Date", "Ticker", "Open", "High", "Low", "Close", "AdjClose", "Volume"
    )


def first_copy_per_key(bars: DataFrame) -> DataFrame:
    """One row per (Ticker, Date): the copy with the smallest path, then line.

    ``min`` over a struct led by (path, line_no) merges map-side, so repeated
    history from many download runs collapses before the exchange.  Given
    classified lines (with ``reason``), rejected lines count as no copy:
    the struct is NULL for them and ``min`` skips it, which avoids a filter
    that Spark would evaluate with a second parse of every line; keys left
    without any copy are dropped after the aggregation.
    """
    values = ["Open", "High", "Low", "Close", "AdjClose", "Volume"]
    copy = F.struct("path", "line_no", *values)
    if "reason" in bars.columns:
        copy = F.when(F.col("reason").isNull(), copy)
    return (
        bars.groupBy("Ticker", "Date")
        .agg(F.min(copy).alias("b"))
        .where(F.col("b").isNotNull())
        .select("Date", "Ticker", *[F.col(f"b.{c}").alias(c) for c in values])
    )
