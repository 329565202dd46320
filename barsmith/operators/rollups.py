"""OHLCV rollups: daily, N-minute and live-day bars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith import schemas
from barsmith.functions.bars import ohlcv_aggregates, utc_date, valid_time, vwap


def valid_bars(bars: DataFrame) -> DataFrame:
    """Bars whose open_time has a year in 1900..9999."""
    return bars.where(valid_time("open_time"))


def daily_bars(bars: DataFrame, provisional: bool = False) -> DataFrame:
    """One row per UTC day and symbol: the OHLCV rollup of that day's valid bars."""
    out = (
        valid_bars(bars)
        .groupBy(utc_date("open_time").alias("date"), "symbol")
        .agg(*ohlcv_aggregates())
        .withColumn("vwap", vwap())
        .withColumn("provisional", F.lit(provisional))
    )
    return out.select(*schemas.DAILY_COLUMNS)


def bucket_start(width_minutes: int, c: str = "open_time"):
    """Start of the width-minute bucket holding a time, aligned to 1970-01-01 UTC."""
    width_us = int(width_minutes) * 60_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(F.col(c)) / width_us).cast("bigint") * width_us)


def resample_bars(bars: DataFrame, width_minutes: int = 30) -> DataFrame:
    """N-minute bars: OHLCV, taker sums and VWAP per symbol and bucket.

    Buckets align to UTC midnight whenever the width divides a day; empty
    buckets give no row.
    """
    if width_minutes <= 0:
        raise ValueError("width_minutes must be positive")
    out = (
        valid_bars(bars)
        .groupBy(bucket_start(width_minutes).alias("open_time"), "symbol")
        .agg(*ohlcv_aggregates(taker=True))
        .withColumn("vwap", vwap())
    )
    return out.select(*schemas.RESAMPLED.fieldNames())


def rollup_to_days(resampled: DataFrame) -> DataFrame:
    """Days from N-minute bars; equals ``daily_bars`` of the one-minute input."""
    out = (
        resampled.groupBy(utc_date("open_time").alias("date"), "symbol")
        .agg(*ohlcv_aggregates())
        .withColumn("vwap", vwap())
        .withColumn("provisional", F.lit(False))
    )
    return out.select(*schemas.DAILY_COLUMNS)


def live_day_rollup(live: DataFrame, day) -> DataFrame:
    """Daily rollup of one day's live bars, with the newest bar time and bar count."""
    rows = live.where(utc_date("open_time") == F.lit(day).cast("date"))
    return (
        rows.groupBy("symbol")
        .agg(
            *ohlcv_aggregates(),
            F.max("open_time").alias("last_bar"),
            F.count(F.lit(1)).alias("bars"),
        )
        .withColumn("vwap", vwap())
        .withColumn("date", F.lit(day).cast("date"))
        .select(
            "date", "symbol", "open", "high", "low", "close", "volume", "quote_volume",
            "num_trades", "vwap", "last_bar", "bars",
        )
    )
