"""Column expressions: text clean-up, parsing and dashboard formatting.

All are built from ``pyspark.sql.functions`` so they run inside whole-stage
codegen; none is a Python UDF.
"""

from barlytics.functions.columns import (
    fmt2,
    is_missing_text,
    iso_date_prefix,
    normalize_signal,
    normalize_ticker,
    parse_date,
    parse_number,
    parse_volume,
    strip_ws,
    ticker_bucket,
    unquote_field,
    utc_date,
)

__all__ = [
    "fmt2",
    "is_missing_text",
    "iso_date_prefix",
    "normalize_signal",
    "normalize_ticker",
    "parse_date",
    "parse_number",
    "parse_volume",
    "strip_ws",
    "ticker_bucket",
    "unquote_field",
    "utc_date",
]
