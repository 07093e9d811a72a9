"""Reference SQL (DuckDB dialect) for the strategy and drawdown reports."""

from barlytics.plans.feed_sql import TRADING_SIGNALS_SQL

MAX_DRAWDOWN_SQL = f"""
WITH s AS ({TRADING_SIGNALS_SQL}),
d AS (SELECT * FROM s WHERE DrawdownPct IS NOT NULL)
SELECT Ticker,
       min(DrawdownPct) AS MaxDrawdownPct,
       arg_min(Date, (DrawdownPct, Date)) AS TroughDate,
       arg_min(HistoricalPeak, (DrawdownPct, Date)) AS Peak,
       arg_min(Close, (DrawdownPct, Date)) AS Trough,
       arg_max(DrawdownPct, Date) AS CurrentDrawdownPct
FROM d GROUP BY Ticker
"""

CROSSOVER_PERFORMANCE_SQL = f"""
WITH s AS ({TRADING_SIGNALS_SQL}),
p AS (
  SELECT Ticker, coalesce(CASE WHEN Close > 0 THEN Close END / last_value(CASE WHEN Close > 0 THEN Close END IGNORE NULLS)
           OVER (PARTITION BY Ticker ORDER BY Date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1, 0.0) AS r,
         coalesce(lag(SignalFlag) OVER (PARTITION BY Ticker ORDER BY Date) = 'BUY', false) AS held
  FROM s)
SELECT Ticker, count(*) AS days, count(*) FILTER (WHERE held) AS days_held,
       exp(sum(ln(1 + CASE WHEN held THEN r ELSE 0.0 END))) - 1 AS StrategyReturn,
       exp(sum(ln(1 + r))) - 1 AS BuyHoldReturn
FROM p GROUP BY Ticker
"""
