"""Cleaning raw files of mixed layouts, on lines written out here."""

import datetime as dt

from pyspark.sql import functions as F
from barlytics.sources.rawfiles import classify_lines, resolve_headers

# Made-up vendor files: (path, lines).
FILES = {
    "raw/20240101T0000/AAA_raw.csv": [
        "﻿Date,Close,High,Low,Open,Volume,Ticker\r",
        '2024-01-02,"10.5",11,10,10.2,1000,AAA\r',
        "2024-01-03,N/A,11,10,10.2,1000,AAA\r",
        "Date,Close,High,Low,Open,Volume,Ticker\r",
        "2024-02-30,10.1,11,10,10.2,1000,AAA\r",
        "01/04/2024,10.1,11,10,10.2,1000,AAA\r",
        "2024-01-05,#VALUE!,11,10,10.2,,AAA\r",
        "2024-01-08,10.8,11,10,,,AAA\r",
        "",
    ],
    "raw/20240102T0000/AAA_raw.csv": [
        "Date,Close,High,Low,Open,Volume,Ticker",
        "2024-01-02,99.0,99,99,99,9,AAA",
        "2024-01-09,11.0,12,10,10,850618.0,AAA",
    ],
    "raw/20240101T0000/BRK_B_raw.csv": [
        "Price,Close,High,Low,Open,Volume",
        "Ticker,BRK.B,BRK.B,BRK.B,BRK.B,BRK.B",
        "Date,,,,,",
        "2024-01-02 00:00:00-05:00,400.25,401,399,400,5000",
    ],
    "raw/20240101T0000/CCC_raw.csv": [
        "time stamp,open_price,Day High,Day Low,close_price,Adj Close,Vol",
        "2024-01-02 00:00:00-05:00,5,6,4,5.5,,77.0",
    ],
    "raw/20240101T0000/DDD_raw.csv": ["Date,Open,Adj Open,High,Low,Close,Volume", "2024-01-02,1,1,1,1,1,1"],
    "raw/20240101T0000/README.txt": ["not a price file"],
}


def _raw(spark):
    rows = [(p, i + 1, line) for p, lines in FILES.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "path string, line_no int, line string")


def test_headers_and_statuses(spark):
    got = {r["path"].split("/")[-1]: (r["Ticker"], r["status"]) for r in resolve_headers(_raw(spark)).collect()}
    assert got == {
        "AAA_raw.csv": ("AAA", "ok"),
        "BRK_B_raw.csv": ("BRK", "ok"),
        "CCC_raw.csv": ("CCC", "ok"),
        "DDD_raw.csv": ("DDD", "duplicate Open"),
    }


def test_reasons(spark):
    raw = _raw(spark)
    lines = classify_lines(raw, resolve_headers(raw))
    first = {r["line_no"]: r["reason"] for r in lines.where(F.col("path") == "raw/20240101T0000/AAA_raw.csv").collect()}
    assert first == {
        2: None, 3: "missing_close", 4: "header_text", 5: "bad_date",
        6: "bad_date", 7: "bad_close", 8: None,
    }
