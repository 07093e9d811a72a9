"""Reference SQL (DuckDB dialect) for the download-run jobs over
``download_requests`` and ``quotes``."""

from barlytics.plans.feed_sql import CURRENT_QUOTES_SQL

# w: one row per run with its window; rq: distinct requested (run, ticker);
# x: the current bars of each request inside its window.
_RUNS = f"""
WITH w AS (
  SELECT run_id, as_of, lookback_days, CAST(as_of - lookback_days AS DATE) AS start_date,
         as_of AS end_date, tickers, requested_at
  FROM (SELECT run_id, max(as_of) AS as_of,
               CAST(coalesce(max(lookback_days), 1825) AS INTEGER) AS lookback_days,
               count(DISTINCT ticker) AS tickers, min(requested_at) AS requested_at
        FROM download_requests GROUP BY run_id)),
rq AS (
  SELECT a.run_id, a.ticker, w.as_of, w.start_date, w.end_date, w.requested_at
  FROM (SELECT DISTINCT run_id, ticker FROM download_requests) a JOIN w USING (run_id)),
cb AS ({CURRENT_QUOTES_SQL}),
x AS (
  SELECT rq.run_id, rq.requested_at, cb.Ticker, cb.Date, cb.Open, cb.High, cb.Low, cb.Close,
         cb.AdjClose, cb.Volume
  FROM cb JOIN rq ON cb.Ticker = rq.ticker AND cb.Date >= rq.start_date
                 AND cb.Date < rq.end_date),
f AS (
  SELECT rq.run_id, rq.ticker, rq.as_of, count(x.Date) AS bars,
         min(x.Date) AS first_date, max(x.Date) AS last_date
  FROM rq LEFT JOIN x ON x.run_id = rq.run_id AND x.Ticker = rq.ticker
  GROUP BY rq.run_id, rq.ticker, rq.as_of),
st AS (
  SELECT x.* FROM x JOIN (
    SELECT Ticker, arg_max(run_id, (requested_at, run_id)) AS run_id
    FROM x GROUP BY Ticker) l USING (Ticker, run_id))
"""

LOOKBACK_WINDOWS_SQL = _RUNS + "SELECT * FROM w"

EXTRACT_HISTORY_SQL = _RUNS + """
SELECT run_id, Ticker, Date, Open, High, Low, Close, AdjClose, Volume FROM x
"""

MISSING_TICKERS_SQL = _RUNS + """
SELECT run_id, ticker, as_of, ticker IN (SELECT symbol FROM quotes) AS known
FROM f WHERE bars = 0
"""

RUN_SUMMARY_SQL = _RUNS + """
SELECT run_id, count(*) AS requested, count(*) FILTER (WHERE bars > 0) AS fetched,
       count(*) FILTER (WHERE bars = 0) AS missing, CAST(sum(bars) AS BIGINT) AS bars,
       min(first_date) AS first_date, max(last_date) AS last_date
FROM f GROUP BY run_id
"""

STAGE_HISTORY_SQL = _RUNS + """
SELECT Ticker, Date, Open, High, Low, Close, AdjClose, Volume, run_id FROM st
"""

WRITE_RAW_BY_TICKER_SQL = _RUNS + """
SELECT Ticker, Date, Open, High, Low, Close, AdjClose, Volume FROM st
"""
