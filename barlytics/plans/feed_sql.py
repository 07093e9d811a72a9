"""Reference SQL (DuckDB dialect) for the vendor-feed jobs.

Each statement restates a job of :mod:`barlytics.plans.feed` over the stored
tables registered as views under their own names.  The test suite runs both
and compares the results.
"""


def _frame(rows: int | None) -> str:
    lower = "UNBOUNDED PRECEDING" if rows is None else f"{rows - 1} PRECEDING"
    return f"OVER (PARTITION BY Ticker ORDER BY Date ROWS BETWEEN {lower} AND CURRENT ROW)"


CURRENT_QUOTES_SQL = """
WITH q AS (SELECT * FROM quotes WHERE close IS NOT NULL),
r AS (SELECT symbol, session, count(DISTINCT seq) AS revisions FROM q GROUP BY symbol, session),
b AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, session
                                 ORDER BY published_at DESC, seq DESC) AS rn
    FROM q) WHERE rn = 1)
SELECT b.symbol AS Ticker, b.session AS Date, b.open AS Open, b.high AS High, b.low AS Low,
       b.close AS Close, b.adj_close AS AdjClose, b.volume AS Volume, b.seq AS seq,
       b.published_at AS published_at, r.revisions AS revisions
FROM b JOIN r ON b.symbol = r.symbol AND b.session = r.session
"""

# The window columns of the signals, over a relation ``p`` of prices.
_WINDOW_COLUMNS = f"""
  SELECT Date, Ticker, Close, Volume,
         lag(Close) OVER (PARTITION BY Ticker ORDER BY Date) AS PrevClose,
         avg(Close) {_frame(20)} AS MA20,
         CAST(count(*) {_frame(20)} AS INTEGER) AS Rows20,
         avg(Close) {_frame(50)} AS MA50,
         CAST(count(*) {_frame(50)} AS INTEGER) AS Rows50,
         stddev_samp(Close) {_frame(30)} AS Volatility30,
         max(Close) {_frame(None)} AS HistoricalPeak,
         avg(Volume) {_frame(20)} AS AvgVolume20,
         CAST(count(Volume) {_frame(20)} AS INTEGER) AS VolumeRows,
         sum(Volume) {_frame(20)} AS VolumeSum
  FROM p
"""

_DERIVED_COLUMNS = """
  SELECT *,
         (Close - PrevClose) / nullif(PrevClose, 0) AS DailyReturn,
         (Close - HistoricalPeak) / nullif(HistoricalPeak, 0) * 100 AS DrawdownPct,
         CAST(CASE WHEN Volume IS NOT NULL AND Volume * VolumeRows > 2 * VolumeSum
                   THEN 1 ELSE 0 END AS INTEGER) AS VolumeSpike,
         CASE WHEN MA20 - MA50 > 1e-12 * abs(MA50) THEN 'BUY' ELSE 'SELL' END AS SignalFlag
  FROM b
"""

SIGNAL_SELECT = (
    "Date, Ticker, Close, Volume, DailyReturn, MA20, MA50, Volatility30, "
    "HistoricalPeak, AvgVolume20, DrawdownPct, VolumeSpike, SignalFlag"
)


def signals_with(prices_sql: str) -> str:
    """A WITH prefix defining ``s`` (all signal and helper columns) over prices."""
    return f"""
WITH p AS ({prices_sql}),
b AS ({_WINDOW_COLUMNS}),
s AS ({_DERIVED_COLUMNS})
"""


_FEED = signals_with(CURRENT_QUOTES_SQL)

TRADING_SIGNALS_SQL = _FEED + f"SELECT {SIGNAL_SELECT} FROM s"

DAILY_RETURNS_SQL = _FEED + "SELECT Ticker, Date, Close, PrevClose, DailyReturn FROM s"
MOVING_AVERAGE_20_SQL = _FEED + "SELECT Ticker, Date, Close, MA20, Rows20 AS Rows FROM s"
MOVING_AVERAGE_50_SQL = _FEED + "SELECT Ticker, Date, Close, MA50, Rows50 AS Rows FROM s"
ROLLING_VOLATILITY_30_SQL = _FEED + "SELECT Ticker, Date, Close, Volatility30 FROM s"
HISTORICAL_PEAK_SQL = _FEED + "SELECT Ticker, Date, Close, HistoricalPeak FROM s"
AVERAGE_VOLUME_20_SQL = _FEED + "SELECT Ticker, Date, Volume, AvgVolume20, VolumeRows FROM s"
DRAWDOWN_PCT_SQL = _FEED + "SELECT Ticker, Date, Close, HistoricalPeak, DrawdownPct FROM s"
VOLUME_SPIKES_SQL = _FEED + (
    "SELECT Ticker, Date, Volume, AvgVolume20, Volume / AvgVolume20 AS Ratio "
    "FROM s WHERE VolumeSpike = 1"
)
SIGNAL_FLAGS_SQL = _FEED + "SELECT Ticker, Date, MA20, MA50, SignalFlag FROM s"
SIGNAL_CHANGES_SQL = _FEED + """
, c AS (
  SELECT Ticker, Date, SignalFlag, Close,
         lag(Date) OVER (PARTITION BY Ticker ORDER BY Date) AS PreviousDate,
         lag(SignalFlag) OVER (PARTITION BY Ticker ORDER BY Date) AS PreviousFlag
  FROM s)
SELECT Ticker, Date, SignalFlag, PreviousDate, PreviousFlag, Close
FROM c WHERE PreviousFlag IS NOT NULL AND PreviousFlag <> SignalFlag
"""

_LATEST = """
, l AS (SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY Ticker ORDER BY Date DESC) AS rn FROM s)
  WHERE rn = 1)
"""

LATEST_BAR_SQL = _FEED + _LATEST + f"SELECT {SIGNAL_SELECT} FROM l"
SIGNALS_PREVIEW_SQL = _FEED + f"SELECT {SIGNAL_SELECT} FROM s ORDER BY Ticker, Date LIMIT 10"
SIGNALS_BY_DATE_SQL = _FEED + f"SELECT {SIGNAL_SELECT} FROM s ORDER BY Date, Ticker"
BUY_LIST_SQL = _FEED + _LATEST + """
SELECT Ticker, Date, Close, MA20, MA50, (MA20 - MA50) / nullif(MA50, 0) * 100 AS Spread
FROM l WHERE SignalFlag = 'BUY'
"""
DAILY_SIGNAL_SUMMARY_SQL = _FEED + """
SELECT Date, count(*) AS tickers,
       count(*) FILTER (WHERE SignalFlag = 'BUY') AS buy,
       count(*) FILTER (WHERE SignalFlag = 'SELL') AS sell,
       count(*) FILTER (WHERE VolumeSpike = 1) AS spikes,
       avg(DailyReturn) AS mean_return,
       avg(DrawdownPct) AS mean_drawdown
FROM s GROUP BY Date
"""
PRICE_TREND_SQL = _FEED + """
SELECT Ticker, Date, 'Close' AS Series, Close AS Value FROM s
UNION ALL SELECT Ticker, Date, 'MA20', MA20 FROM s
UNION ALL SELECT Ticker, Date, 'MA50', MA50 FROM s
"""
SIGNALS_DATE_RANGE_SQL = _FEED + (
    f"SELECT {SIGNAL_SELECT} FROM s "
    "WHERE Date BETWEEN DATE '2026-01-01' AND DATE '2026-03-31'"
)
DASHBOARD_KPIS_SQL = _FEED + _LATEST + """
SELECT Ticker, Date, Close, DailyReturn, Volatility30, SignalFlag,
       '$' || printf('%.2f', Close) AS Price,
       printf('%.2f', DailyReturn * 100) || '%' AS ReturnText,
       printf('%.2f', Volatility30) AS VolatilityText
FROM l
"""

LATE_QUOTES_SQL = """
WITH m AS (SELECT DISTINCT * FROM quotes),
f AS (SELECT symbol, session, min(seq) AS first_seq FROM m GROUP BY symbol, session)
SELECT m.seq AS seq, m.symbol AS Ticker, m.session AS Date, m.published_at AS published_at,
       CAST(CAST(timezone('UTC', m.published_at) AS DATE) - m.session AS INTEGER) AS lag_days,
       m.seq > f.first_seq AS is_revision
FROM m JOIN f ON m.symbol = f.symbol AND m.session = f.session
WHERE CAST(timezone('UTC', m.published_at) AS DATE) - m.session >= 1
"""

REVISED_BARS_SQL = """
WITH m AS (SELECT DISTINCT * FROM quotes WHERE close IS NOT NULL),
g AS (
  SELECT symbol, session, count(*) AS versions,
         arg_min(close, (published_at, seq)) AS first_close,
         arg_max(close, (published_at, seq)) AS current_close
  FROM m GROUP BY symbol, session HAVING count(*) > 1)
SELECT symbol AS Ticker, session AS Date, versions, first_close, current_close,
       (current_close - first_close) / nullif(first_close, 0) * 100 AS change_pct
FROM g
"""

SORT_PRICES_SQL = """
SELECT Date, Ticker, Open, High, Low, Close, AdjClose, Volume FROM (""" + CURRENT_QUOTES_SQL + """)
"""

REBUILD_SIGNALS_TABLE_SQL = TRADING_SIGNALS_SQL
