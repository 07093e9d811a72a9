"""Column-level helpers used across the jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing white space, tabs and other Unicode spaces included.
_OUTER_WS = r"(?U)^\s+|\s+$"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (tabs too, unlike ``trim``)."""
    return F.regexp_replace(c, _OUTER_WS, "")


def unquote_field(c: Column) -> Column:
    """Drop one pair of double quotes wrapping a whole CSV field.

    A plain test of the first and last character, cheaper than a pattern
    on every field of every line.
    """
    n = F.length(c)
    wrapped = (n >= 2) & c.startswith('"') & c.endswith('"')
    return F.when(wrapped, F.substring(c, F.lit(2), n - 2)).otherwise(c)


def iso_date_prefix(text: Column) -> Column:
    """The valid calendar date written ``yyyy-mm-dd`` at the start of ``text``.

    Whatever follows the date (a time, a zone, stray text) is ignored, so the
    written day is kept rather than shifted into another time zone.  Impossible
    dates such as 2024-02-30 and other layouts give NULL.
    """
    head = F.substring(text, 1, 10)
    return F.when(
        head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
        F.try_to_date(head, "yyyy-MM-dd"),
    )


def parse_date(text: Column, formats: tuple[str, ...] = ()) -> Column:
    """A date from text: the ISO date at its start, else the first of
    ``formats`` (Spark datetime patterns such as ``MM/dd/yyyy``) that parses
    the whole text; NULL when none does.  Formats are passed in, never
    guessed, so ``01/02/2024`` is not read two ways."""
    parsed = [iso_date_prefix(text)] + [F.try_to_date(text, f) for f in formats]
    return F.coalesce(*parsed) if len(parsed) > 1 else parsed[0]


def is_missing_text(c: Column) -> Column:
    """Empty, NULL, ``N/A`` or ``NaN`` (any case): a field with no value."""
    return c.isNull() | (c == "") | F.lower(c).isin("n/a", "nan")


def _decimal_text(text: Column) -> Column:
    """The text if it is a plain decimal number.  A cast alone would also take
    texts such as ``12d`` and ``Infinity``."""
    return F.when(text.rlike(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"), text)


def parse_number(text: Column) -> Column:
    """A decimal number from CSV text; empty, N/A, NaN or junk give NULL."""
    return _decimal_text(text).try_cast("double")


def parse_volume(text: Column) -> Column:
    """The integer part of a numeric CSV field (``850618.0`` gives 850618).

    Read as a decimal, since a double is inexact from 2**53 on."""
    return _decimal_text(text).try_cast("decimal(38,18)").try_cast("bigint")


def normalize_ticker(c: Column) -> Column:
    """Ticker text as the dashboard compares it.

    Removes every single and double quote, strips white space (tabs too) and
    upper-cases; an empty result or ``nan`` in any case becomes NULL.  Digits
    and leading zeros stay text.
    """
    t = F.upper(strip_ws(F.regexp_replace(c.cast("string"), "['\"]", "")))
    return F.when((t != "") & (t != "NAN"), t)


def normalize_signal(c: Column) -> Column:
    """Signal text stripped and upper-cased; empty gives NULL."""
    s = F.upper(strip_ws(c.cast("string")))
    return F.when(s != "", s)


def fmt2(x: Column) -> Column:
    """Two-decimal text of a double, correctly rounded, ties to even.

    No thousands separator, minus sign kept, NULL for NULL.
    """
    return F.call_function("format_number", x, F.lit("0.00"))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


# Hash buckets of tickers in partitioned logs: a job that touches a few
# tickers rereads only their buckets' folders.
TICKER_BUCKETS = 64


def ticker_bucket(ticker: Column, buckets: int = TICKER_BUCKETS) -> Column:
    """The log bucket of a ticker: a hash of its text modulo ``buckets``."""
    return F.pmod(F.xxhash64(ticker), F.lit(buckets)).cast("int")
