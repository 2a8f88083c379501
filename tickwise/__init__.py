"""tickwise: daily market time-series analytics on Spark.

The library turns raw vendor feeds of daily price bars, index closes, run logs and
ticker lists into clean bar tables, technical indicators, per-symbol training sets,
per-symbol sequence models trained as grouped Spark jobs, and scored forecasts.
Everything is keyed by symbol so that the work spreads over a cluster by symbol
and session date.
"""

__version__ = "0.1.0"
