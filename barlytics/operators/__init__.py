"""DataFrame-to-DataFrame operators: current bars, indicators, latest rows."""
