"""Reference SQL (DuckDB dialect) for the cleaning jobs over ``raw_lines``."""

from barlytics.plans.feed_sql import SIGNAL_SELECT, signals_with

_FILES = r"""
f AS (
  SELECT path, regexp_extract(path, '[^/]*$') AS file_name,
         count(*) AS lines
  FROM raw_lines GROUP BY path),
h0 AS (
  SELECT path, split_part(regexp_extract(path, '[^/]*$'), '_', 1) AS Ticker,
         regexp_replace(regexp_replace(min(line), '^' || chr(65279), ''), '\r$', '') AS header
  FROM raw_lines
  WHERE line_no = 1 AND suffix(regexp_extract(path, '[^/]*$'), '_raw.csv')
  GROUP BY path),
h1 AS (
  SELECT *, list_transform(string_split(header, ','),
                           lambda x: regexp_replace(x, '^"(.*)"$', '\1')) AS names
  FROM h0),
h2 AS (
  SELECT *, list_transform(
      list_transform(CASE WHEN list_contains(names, 'Date') THEN names
                          ELSE list_concat(['Date'], names[2:]) END,
                     lambda n: lower(replace(replace(n, ' ', ''), '_', ''))),
      lambda x: CASE WHEN x LIKE '%date%' THEN 'Date'
                     WHEN x LIKE '%open%' THEN 'Open'
                     WHEN x LIKE '%high%' THEN 'High'
                     WHEN x LIKE '%low%' THEN 'Low'
                     WHEN x LIKE '%close%' AND x NOT LIKE '%adj%' THEN 'Close'
                     WHEN x LIKE '%adj%' THEN 'AdjClose'
                     WHEN x LIKE '%vol%' THEN 'Volume' END) AS mapped
  FROM h1),
h3 AS (
  SELECT *,
    list_filter(list_transform(range(1, len(mapped) + 1),
        lambda i: CASE WHEN mapped[i] IS NOT NULL
                        AND list_position(mapped[1:i - 1], mapped[i]) IS NOT NULL
                       THEN mapped[i] END), lambda r: r IS NOT NULL) AS repeats,
    list_filter(['Date', 'Open', 'High', 'Low', 'Close', 'Volume'],
                lambda c: list_position(mapped, c) IS NULL) AS absent
  FROM h2),
h AS (
  SELECT path, Ticker, header, names, mapped,
         CASE WHEN len(repeats) > 0 THEN 'duplicate ' || repeats[1]
              WHEN len(absent) > 0 THEN 'missing ' || absent[1]
              ELSE 'ok' END AS status,
         coalesce(list_position(mapped, 'Date'), 0) AS pDate,
         coalesce(list_position(mapped, 'Open'), 0) AS pOpen,
         coalesce(list_position(mapped, 'High'), 0) AS pHigh,
         coalesce(list_position(mapped, 'Low'), 0) AS pLow,
         coalesce(list_position(mapped, 'Close'), 0) AS pClose,
         coalesce(list_position(mapped, 'AdjClose'), 0) AS pAdj,
         coalesce(list_position(mapped, 'Volume'), 0) AS pVolume
  FROM h3),
dl AS (
  SELECT r.path, r.line_no,
         list_transform(string_split(
             regexp_replace(regexp_replace(r.line, '^' || chr(65279), ''), '\r$', ''), ','),
             lambda x: regexp_replace(x, '^"(.*)"$', '\1')) AS fields
  FROM raw_lines r
  WHERE r.line_no > 1 AND suffix(regexp_extract(r.path, '[^/]*$'), '_raw.csv')
    AND regexp_replace(regexp_replace(r.line, '^' || chr(65279), ''), '\r$', '') <> ''),
t AS (
  SELECT dl.path, dl.line_no, h.Ticker, h.pAdj,
         CASE WHEN pDate > 0 THEN fields[pDate] END AS d,
         CASE WHEN pOpen > 0 THEN fields[pOpen] END AS o,
         CASE WHEN pHigh > 0 THEN fields[pHigh] END AS hi,
         CASE WHEN pLow > 0 THEN fields[pLow] END AS lo,
         CASE WHEN pClose > 0 THEN fields[pClose] END AS c,
         CASE WHEN pAdj > 0 THEN fields[pAdj] END AS a,
         CASE WHEN pVolume > 0 THEN fields[pVolume] END AS v
  FROM dl JOIN h ON dl.path = h.path WHERE h.status = 'ok'),
n AS (
  SELECT *,
    CASE WHEN regexp_full_match(substr(d, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(substr(d, 1, 10), '%Y-%m-%d') AS DATE) END AS pd,
    CASE WHEN c IS NULL OR c = '' OR lower(c) IN ('n/a', 'nan') THEN NULL
         ELSE nullif(TRY_CAST(c AS DOUBLE), 'NaN'::DOUBLE) END AS pc
  FROM t),
cl AS (
  SELECT path, line_no, Ticker,
    CASE WHEN regexp_matches(d, '(?i)ticker|price|date') THEN 'header_text'
         WHEN d IS NULL OR d = '' THEN 'missing_date'
         WHEN c IS NULL OR c = '' OR lower(c) IN ('n/a', 'nan') THEN 'missing_close'
         WHEN pd IS NULL THEN 'bad_date'
         WHEN pc IS NULL THEN 'bad_close' END AS reason,
    pd AS Date,
    CASE WHEN o = '' OR lower(o) IN ('n/a', 'nan') THEN NULL
         ELSE nullif(TRY_CAST(o AS DOUBLE), 'NaN'::DOUBLE) END AS Open,
    CASE WHEN hi = '' OR lower(hi) IN ('n/a', 'nan') THEN NULL
         ELSE nullif(TRY_CAST(hi AS DOUBLE), 'NaN'::DOUBLE) END AS High,
    CASE WHEN lo = '' OR lower(lo) IN ('n/a', 'nan') THEN NULL
         ELSE nullif(TRY_CAST(lo AS DOUBLE), 'NaN'::DOUBLE) END AS Low,
    pc AS Close,
    CASE WHEN pAdj = 0 THEN pc
         WHEN a = '' OR lower(a) IN ('n/a', 'nan') THEN NULL
         ELSE nullif(TRY_CAST(a AS DOUBLE), 'NaN'::DOUBLE) END AS AdjClose,
    CASE WHEN v = '' OR lower(v) IN ('n/a', 'nan') THEN NULL
         ELSE TRY_CAST(trunc(nullif(TRY_CAST(v AS DOUBLE), 'NaN'::DOUBLE)) AS BIGINT) END AS Volume
  FROM n),
ab AS (
  SELECT path, line_no, Date, Ticker, Open, High, Low, Close, AdjClose, Volume
  FROM cl WHERE reason IS NULL),
cp AS (
  SELECT Date, Ticker, Open, High, Low, Close, AdjClose, Volume FROM (
    SELECT *, row_number() OVER (PARTITION BY Ticker, Date ORDER BY path, line_no) AS rn
    FROM ab) WHERE rn = 1)
"""

_WITH = "WITH " + _FILES

RAW_FILE_TICKERS_SQL = _WITH + """
SELECT path, file_name, suffix(file_name, '_raw.csv') AS matched,
       CASE WHEN suffix(file_name, '_raw.csv') THEN split_part(file_name, '_', 1) END AS Ticker,
       lines
FROM f
"""

RESOLVE_RAW_HEADERS_SQL = _WITH + "SELECT path, Ticker, mapped, status FROM h"

SCAN_RAW_CSV_SQL = _WITH + """
SELECT dl.path, dl.line_no, h.names AS header, dl.fields FROM dl JOIN h ON dl.path = h.path
"""

RAW_ROW_REJECTS_SQL = _WITH + "SELECT path, line_no, Ticker, reason FROM cl WHERE reason IS NOT NULL"

RAW_BARS_SQL = _WITH + "SELECT * FROM ab"

CLEAN_PRICES_SQL = _WITH + "SELECT * FROM cp"

MASTER_CSV_ROUNDTRIP_SQL = CLEAN_PRICES_SQL

RAW_DUPLICATE_BARS_SQL = _WITH + """
SELECT Ticker, Date, count(*) AS copies, count(DISTINCT path) AS files,
       count(DISTINCT Close) AS closes,
       arg_min(path, (path, line_no)) AS kept_path,
       CAST(arg_min(line_no, (path, line_no)) AS INTEGER) AS kept_line_no
FROM ab GROUP BY Ticker, Date HAVING count(*) > 1
"""

CLEAN_ROW_COUNTS_SQL = _WITH + """
SELECT (SELECT count(*) FROM h) AS files_matched,
       (SELECT count(*) FROM h WHERE status <> 'ok') AS files_quarantined,
       (SELECT count(*) FROM cl) AS data_lines,
       (SELECT count(*) FROM cl WHERE reason IS NOT NULL) AS rows_rejected,
       (SELECT count(*) FROM ab) AS rows_accepted,
       (SELECT count(*) FROM cp) AS rows_written
"""

RAW_LAYOUT_COUNTS_SQL = _WITH + """
, acc AS (SELECT path, count(*) AS accepted FROM ab GROUP BY path)
SELECT h.header, count(*) AS files,
       count(*) FILTER (WHERE h.status <> 'ok') AS quarantined,
       CAST(coalesce(sum(acc.accepted), 0) AS BIGINT) AS rows_accepted,
       count(DISTINCT h.Ticker) AS tickers
FROM h LEFT JOIN acc ON h.path = acc.path GROUP BY h.header
"""

RAW_TO_SIGNALS_SQL = signals_with(CLEAN_PRICES_SQL) + f"SELECT {SIGNAL_SELECT} FROM s"
