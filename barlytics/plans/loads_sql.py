"""Reference SQL (DuckDB dialect) for the price-load jobs.

Restates :mod:`barlytics.plans.loads` over ``price_loads`` registered as a
view; the tests compare both.  The strict loader has no statement here: its
batch-by-batch refusals are checked against a plain loop instead.
"""

from barlytics.plans.feed_sql import SIGNAL_SELECT, signals_with

_PRICE_SELECT = "Date, Ticker, Open, High, Low, Close, AdjClose, Volume, batch_id"

# pl: the rows with their batch's time (its earliest loaded_at); k: every
# row with its key check; c: keyable rows with their copies in the
# batch; v: valid rows, ranked first and last per key in batch order.
_CLASSIFIED = """
WITH pl AS (
  SELECT * REPLACE (min(loaded_at) OVER (PARTITION BY batch_id) AS loaded_at) FROM price_loads),
k AS (
  SELECT *, CASE WHEN Date IS NULL OR Ticker IS NULL THEN 'null_key'
                 WHEN length(Ticker) > 10 THEN 'long_ticker' END AS kreason
  FROM pl),
c AS (
  SELECT *, count(*) OVER (PARTITION BY batch_id, Ticker, Date) AS copies
  FROM k WHERE kreason IS NULL),
v AS (
  SELECT *,
         row_number() OVER (PARTITION BY Ticker, Date ORDER BY loaded_at, batch_id) AS first_rank,
         row_number() OVER (PARTITION BY Ticker, Date
                            ORDER BY loaded_at DESC, batch_id DESC) AS last_rank
  FROM c WHERE copies = 1),
inv AS (
  SELECT batch_id, Date, Ticker, Close, Volume, kreason AS reason FROM k WHERE kreason IS NOT NULL
  UNION ALL
  SELECT batch_id, Date, Ticker, Close, Volume, 'repeated_in_batch' FROM c WHERE copies > 1),
conf AS (
  SELECT v.batch_id, v.Ticker, v.Date, f.batch_id AS stored_batch_id,
         (v.Open IS NOT DISTINCT FROM f.Open AND v.High IS NOT DISTINCT FROM f.High
          AND v.Low IS NOT DISTINCT FROM f.Low AND v.Close IS NOT DISTINCT FROM f.Close
          AND v.AdjClose IS NOT DISTINCT FROM f.AdjClose
          AND v.Volume IS NOT DISTINCT FROM f.Volume) AS same_values
  FROM v JOIN v AS f ON f.Ticker = v.Ticker AND f.Date = v.Date AND f.first_rank = 1
  WHERE v.first_rank > 1)
"""

INVALID_PRICE_KEYS_SQL = _CLASSIFIED + "SELECT * FROM inv"

KEY_CONFLICTS_SQL = _CLASSIFIED + "SELECT * FROM conf"

LOAD_PRICES_IGNORE_SQL = _CLASSIFIED + f"SELECT {_PRICE_SELECT} FROM v WHERE first_rank = 1"

UPSERT_PRICES_SQL = _CLASSIFIED + f"SELECT {_PRICE_SELECT} FROM v WHERE last_rank = 1"

RESTART_PRICE_LOAD_SQL = UPSERT_PRICES_SQL

LOAD_ROW_COUNTS_SQL = _CLASSIFIED + """
, b AS (SELECT batch_id, max(loaded_at) AS loaded_at, count(*) AS rows
        FROM pl GROUP BY batch_id),
i AS (SELECT batch_id, count(*) AS n FROM inv GROUP BY batch_id),
x AS (SELECT batch_id, count(*) AS n FROM conf GROUP BY batch_id)
SELECT b.batch_id, b.loaded_at, b.rows,
       coalesce(i.n, 0)::BIGINT AS invalid, coalesce(x.n, 0)::BIGINT AS conflicts,
       (b.rows - coalesce(i.n, 0) - coalesce(x.n, 0))::BIGINT AS inserted
FROM b LEFT JOIN i USING (batch_id) LEFT JOIN x USING (batch_id)
"""

_UPSERTED_PRICES = f"""
SELECT * FROM ({_CLASSIFIED} SELECT {_PRICE_SELECT} FROM v WHERE last_rank = 1)
WHERE Close IS NOT NULL
"""

LOADED_SIGNALS_SQL = signals_with(_UPSERTED_PRICES) + f"SELECT {SIGNAL_SELECT} FROM s"
