"""Reference SQL (DuckDB dialect) for the signal backup jobs.

Restates :mod:`barlytics.plans.exports` over ``export_lines`` (and
``quotes`` for the backup writer) registered as views; the tests compare
both.
"""

from barlytics.plans.feed_sql import TRADING_SIGNALS_SQL

# h: one row per file with its cleaned header names; d: data lines split
# into fields; t: each known column's raw text; e: the typed rows.
_PARSED = r"""
WITH h AS (
  SELECT path,
         list_transform(
           list_transform(string_split(min(line), ','),
                          lambda x: regexp_replace(x, '^"(.*)"$', '\1', 's')),
           lambda n: regexp_replace(regexp_replace(n, '[''"]', '', 'g'),
                                    '^\s+|\s+$', '', 'g')) AS names
  FROM export_lines WHERE line_no = 1 GROUP BY path),
d AS (
  SELECT path, line_no,
         list_transform(string_split(line, ','),
                        lambda x: regexp_replace(x, '^"(.*)"$', '\1', 's')) AS f
  FROM export_lines WHERE line_no > 1),
p AS (
  SELECT d.path, d.line_no, d.f,
         coalesce(list_position(names, 'Date'), 0) AS pDate,
         coalesce(list_position(names, 'Ticker'), 0) AS pTicker,
         coalesce(list_position(names, 'Close'), 0) AS pClose,
         coalesce(list_position(names, 'Volume'), 0) AS pVolume,
         coalesce(list_position(names, 'DailyReturn'), 0) AS pRet,
         coalesce(list_position(names, 'Volatility30'), 0) AS pVol30,
         coalesce(list_position(names, 'MA20'), 0) AS pMA20,
         coalesce(list_position(names, 'MA50'), 0) AS pMA50,
         coalesce(list_position(names, 'SignalFlag'), list_position(names, 'Signal'), 0) AS pSig
  FROM d JOIN h ON d.path = h.path),
t AS (
  SELECT path, line_no, pSig > 0 AS has_signal, pMA20 > 0 AS has_MA20, pMA50 > 0 AS has_MA50,
         CASE WHEN pDate > 0 THEN f[pDate] END AS d,
         CASE WHEN pTicker > 0 THEN f[pTicker] END AS tk,
         CASE WHEN pClose > 0 THEN f[pClose] END AS c,
         CASE WHEN pVolume > 0 THEN f[pVolume] END AS v,
         CASE WHEN pRet > 0 THEN f[pRet] END AS r,
         CASE WHEN pVol30 > 0 THEN f[pVol30] END AS vo,
         CASE WHEN pMA20 > 0 THEN f[pMA20] END AS m20,
         CASE WHEN pMA50 > 0 THEN f[pMA50] END AS m50,
         CASE WHEN pSig > 0 THEN f[pSig] END AS s
  FROM p),
u AS (
  SELECT *,
    upper(regexp_replace(regexp_replace(tk, '[''"]', '', 'g'), '^\s+|\s+$', '', 'g')) AS tku,
    regexp_replace(d, '^\s+|\s+$', '', 'g') AS ds,
    upper(regexp_replace(s, '^\s+|\s+$', '', 'g')) AS su
  FROM t),
e AS (
  SELECT path, line_no, has_MA20, has_MA50, tk AS Ticker_txt,
    CASE WHEN regexp_full_match(substr(ds, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(substr(ds, 1, 10), '%Y-%m-%d') AS DATE) END AS Date,
    CASE WHEN tku <> '' AND tku <> 'NAN' THEN tku END AS Ticker,
    nullif(TRY_CAST(c AS DOUBLE), 'NaN'::DOUBLE) AS Close,
    TRY_CAST(trunc(nullif(TRY_CAST(v AS DOUBLE), 'NaN'::DOUBLE)) AS BIGINT) AS Volume,
    nullif(TRY_CAST(r AS DOUBLE), 'NaN'::DOUBLE) AS DailyReturn,
    nullif(TRY_CAST(vo AS DOUBLE), 'NaN'::DOUBLE) AS Volatility30,
    nullif(TRY_CAST(m20 AS DOUBLE), 'NaN'::DOUBLE) AS MA20,
    nullif(TRY_CAST(m50 AS DOUBLE), 'NaN'::DOUBLE) AS MA50,
    CASE WHEN NOT has_signal THEN 'N/A' WHEN su <> '' THEN su END AS Signal
  FROM u)
"""

_EXPORT_SELECT = (
    "path, line_no, Date, Ticker, Close, Volume, DailyReturn, Volatility30, MA20, MA50, Signal"
)

READ_SIGNAL_EXPORTS_SQL = _PARSED + f"SELECT {_EXPORT_SELECT} FROM e"

TICKER_LIST_SQL = _PARSED + "SELECT DISTINCT Ticker FROM e WHERE Ticker IS NOT NULL"

TICKER_HISTORY_SQL = _PARSED + f"""
SELECT {_EXPORT_SELECT} FROM e
WHERE Ticker = (SELECT upper(min(Ticker)) FROM e)
"""

EXPORT_TREND_SQL = _PARSED + """
, k AS (SELECT * FROM e WHERE Ticker IS NOT NULL AND Date IS NOT NULL)
SELECT path, line_no, Ticker, Date, 'Close' AS Series, Close AS Value FROM k
UNION ALL SELECT path, line_no, Ticker, Date, 'MA20', MA20 FROM k WHERE has_MA20
UNION ALL SELECT path, line_no, Ticker, Date, 'MA50', MA50 FROM k WHERE has_MA50
"""

KPI_SNAPSHOT_SQL = _PARSED + """
, l AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY Ticker
                                 ORDER BY Date DESC, path DESC, line_no DESC) AS rn
    FROM e WHERE Ticker IS NOT NULL AND Date IS NOT NULL) WHERE rn = 1)
SELECT Ticker, Date, Close, DailyReturn, Volatility30, Signal,
       '$' || printf('%.2f', Close) AS Price,
       printf('%.2f', DailyReturn * 100) || '%' AS ReturnText,
       printf('%.2f', Volatility30) AS VolatilityText
FROM l
"""

EXPORT_DUPLICATES_SQL = _PARSED + """
SELECT Ticker, Date, count(*) AS copies, count(DISTINCT Ticker_txt) AS spellings,
       count(DISTINCT Close) AS closes,
       arg_max(path, (path, line_no)) AS chosen_path,
       arg_max(line_no, (path, line_no)) AS chosen_line_no
FROM e WHERE Ticker IS NOT NULL AND Date IS NOT NULL
GROUP BY Ticker, Date HAVING count(*) > 1
"""

WRITE_SIGNALS_BACKUP_SQL = f"""
SELECT Ticker, Date, Close, Volume, DailyReturn, Volatility30, MA20, MA50, SignalFlag AS Signal
FROM ({TRADING_SIGNALS_SQL})
"""
