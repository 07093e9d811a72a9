"""barlytics: daily market-bar analytics on Spark.

Cleans vendor price files into one table keyed by (Ticker, Date), derives
returns, moving averages, rolling volatility, running peaks, drawdowns,
volume spikes and a moving-average crossover state, and builds the
latest-value and trend tables a dashboard reads.  Every job is a DataFrame
plan; Spark partitions, shuffles and spills the work.
"""

__version__ = "0.1.0"
