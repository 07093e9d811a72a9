"""Reference SQL (DuckDB dialect) for the streaming feed jobs.

Once every message has arrived, each streamed table equals the batch
computation over the whole feed, so the statements are those of the batch
jobs.
"""

from barlytics.plans.feed_sql import (
    CURRENT_QUOTES_SQL,
    DASHBOARD_KPIS_SQL,
    TRADING_SIGNALS_SQL,
    VOLUME_SPIKES_SQL,
)

STREAM_CURRENT_QUOTES_SQL = CURRENT_QUOTES_SQL
STREAM_TRADING_SIGNALS_SQL = TRADING_SIGNALS_SQL
STREAM_LATEST_KPIS_SQL = DASHBOARD_KPIS_SQL
STREAM_VOLUME_SPIKE_ALERTS_SQL = VOLUME_SPIKES_SQL
