"""barsmith: one-minute market bars on Apache Spark.

Ingests daily archives and live kline feeds, keeps history as date-partitioned
Parquet, stitches history with live data, maintains daily and N-minute rollups,
reports coverage and data quality, selects liquid symbol universes and computes
return, volatility, correlation and momentum analytics.

Everything is expressed with DataFrames so Catalyst plans it; Python runs only
where Spark has no built-in (unzipping archives, streaming gap state, user hooks).
"""

__all__ = ["schemas", "session", "clock"]
