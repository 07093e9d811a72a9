"""Every job by name: a function of (SparkSession, data folder) returning
its result as a DataFrame."""

from barlytics.plans import backtests, cleaning, correlations, downloads, exports, fallback, feed, forecasts, hindsight, history, incremental, loads, performance, refresh, summaries
from barlytics.streaming import feed as streaming

JOBS = {
    # The vendor feed and the signals.
    "current_quotes": feed.current_quotes,
    "trading_signals": feed.trading_signals,
    "daily_returns": feed.daily_returns,
    "moving_average_20": feed.moving_average_20,
    "moving_average_50": feed.moving_average_50,
    "rolling_volatility_30": feed.rolling_volatility_30,
    "historical_peak": feed.historical_peak,
    "average_volume_20": feed.average_volume_20,
    "drawdown_pct": feed.drawdown_pct,
    "volume_spikes": feed.volume_spikes,
    "signal_flags": feed.signal_flags,
    "signal_changes": feed.signal_changes,
    "latest_bar": feed.latest_bar,
    "signals_preview": feed.signals_preview,
    "signals_by_date": feed.signals_by_date,
    "signals_date_range": feed.signals_date_range,
    "buy_list": feed.buy_list,
    "daily_signal_summary": feed.daily_signal_summary,
    "price_trend": feed.price_trend,
    "dashboard_kpis": feed.dashboard_kpis,
    "sort_prices": feed.sort_prices,
    "rebuild_signals_table": feed.rebuild_signals_table,
    "late_quotes": feed.late_quotes,
    "revised_bars": feed.revised_bars,
    "approx_return_quantiles": feed.approx_return_quantiles,
    "approx_distinct_tickers": feed.approx_distinct_tickers,
    "approx_volatility_median": feed.approx_volatility_median,
    "max_drawdown": performance.max_drawdown,
    "crossover_performance": performance.crossover_performance,
    "source_fallback": fallback.source_fallback,
    "daily_refresh": refresh.daily_refresh,
    "signals_as_known": hindsight.signals_as_known,
    "portfolio_backtest": backtests.portfolio_backtest,
    "tune_crossover": backtests.tune_crossover,
    "correlated_tickers": correlations.correlated_tickers,
    "missing_sessions": history.missing_sessions,
    "period_bars": history.period_bars,
    "reconcile_prices": history.reconcile_prices,
    "identify_raw_files": history.identify_raw_files,
    "forecast_volatility": forecasts.forecast_volatility,
    "date_range_summaries": summaries.date_range_summaries,
    # Raw vendor files.
    "scan_raw_csv": cleaning.scan_raw_csv,
    "resolve_raw_headers": cleaning.resolve_raw_headers,
    "raw_file_tickers": cleaning.raw_file_tickers,
    "raw_row_rejects": cleaning.raw_row_rejects,
    "raw_bars": cleaning.raw_bars,
    "raw_duplicate_bars": cleaning.raw_duplicate_bars,
    "clean_prices": cleaning.clean_prices,
    "clean_row_counts": cleaning.clean_row_counts,
    "master_csv_roundtrip": cleaning.master_csv_roundtrip,
    "raw_layout_counts": cleaning.raw_layout_counts,
    "raw_to_signals": cleaning.raw_to_signals,
    "incremental_raw_ingest": incremental.incremental_raw_ingest,
    # Loading price batches.
    "invalid_price_keys": loads.invalid_price_keys,
    "key_conflicts": loads.key_conflicts,
    "load_prices": loads.load_prices,
    "load_prices_ignore": loads.load_prices_ignore,
    "upsert_prices": loads.upsert_prices,
    "restart_price_load": loads.restart_price_load,
    "price_history": loads.price_history,
    "load_row_counts": loads.load_row_counts,
    "loaded_signals": loads.loaded_signals,
    "incremental_signals": incremental.incremental_signals,
    # Signal backups.
    "read_signal_exports": exports.read_signal_exports,
    "ticker_list": exports.ticker_list,
    "ticker_history": exports.ticker_history,
    "export_trend": exports.export_trend,
    "kpi_snapshot": exports.kpi_snapshot,
    "export_duplicates": exports.export_duplicates,
    "write_signals_backup": exports.write_signals_backup,
    # Download runs.
    "lookback_windows": downloads.lookback_windows,
    "extract_history": downloads.extract_history,
    "plan_downloads": downloads.plan_downloads,
    "missing_tickers": downloads.missing_tickers,
    "run_summary": downloads.run_summary,
    "stage_history": downloads.stage_history,
    "write_raw_by_ticker": downloads.write_raw_by_ticker_job,
    # Streaming.
    "stream_current_quotes": streaming.stream_current_quotes,
    "stream_trading_signals": streaming.stream_trading_signals,
    "stream_latest_kpis": streaming.stream_latest_kpis,
    "stream_volume_spike_alerts": streaming.stream_volume_spike_alerts,
}
