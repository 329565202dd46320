"""Per symbol-day liquidity and the volatility filter."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.bars import last_value, positive_ratio, utc_date, valid_time
from barsmith.operators.returns import calendar_returns


def daily_liquidity(bars: DataFrame) -> DataFrame:
    """One row per symbol and UTC day of valid bars: dollar volume (0 when all
    null), volume, and the close of the latest bar with a close.

    This per-symbol-day table is the input of every universe and signal
    computation; it is ``symbols x days`` rows whatever the bar volume.
    """
    return (
        bars.where(valid_time("open_time"))
        .groupBy("symbol", utc_date("open_time").alias("date"))
        .agg(
            F.coalesce(F.sum("quote_volume"), F.lit(0.0)).alias("dollar_volume"),
            F.sum("volume").alias("volume"),
            last_value("close").alias("close"),
        )
    )


def between_dates(df: DataFrame, first: dt.date, last: dt.date, c: str = "date") -> DataFrame:
    return df.where((F.col(c) >= F.lit(first)) & (F.col(c) <= F.lit(last)))


def daily_dollar_volume(liquidity: DataFrame) -> DataFrame:
    return liquidity.select("symbol", "date", "dollar_volume", "close")


def average_daily_dollar_volume(liquidity: DataFrame) -> DataFrame:
    """Mean daily dollar volume over the days each symbol has data."""
    return liquidity.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("days"), F.avg("dollar_volume").alias("avg_dv")
    )


def daily_volume_rank(liquidity: DataFrame) -> DataFrame:
    """Each symbol's position by dollar volume within its day, ties by symbol.

    Partitioned by date: a day holds one row per symbol.
    """
    w = Window.partitionBy("date").orderBy(F.col("dollar_volume").desc(), F.col("symbol").asc())
    return liquidity.select("date", "symbol", "dollar_volume", F.row_number().over(w).alias("rank"))


def liquidity_stats(liquidity: DataFrame, as_of: dt.date, lookback_days: int = 20) -> DataFrame:
    """Dollar volume, VWAP and ``avg_daily_dv = dollar_volume / lookback_days``
    over the inclusive window ``[as_of - lookback_days, as_of]``."""
    window = between_dates(liquidity, as_of - dt.timedelta(days=lookback_days), as_of)
    return (
        window.groupBy("symbol")
        .agg(F.sum("dollar_volume").alias("dollar_volume"), F.sum("volume").alias("volume"))
        .select(
            "symbol",
            "dollar_volume",
            positive_ratio("dollar_volume", "volume").alias("vwap"),
            (F.col("dollar_volume") / F.lit(float(lookback_days))).alias("avg_daily_dv"),
        )
    )


def volatility_filter(
    liquidity: DataFrame, as_of: dt.date, lookback_days: int = 20, min_vol: float = 0.20, periods_per_year: int = 365
) -> DataFrame:
    """Annualised deviation of daily log returns on the window's shared
    calendar, and whether it reaches ``min_vol`` (everyone passes when
    ``min_vol <= 0``)."""
    window = between_dates(liquidity, as_of - dt.timedelta(days=lookback_days), as_of)
    rets = calendar_returns(window, "log")
    symbols = window.select("symbol").distinct()
    scale = math.sqrt(periods_per_year)
    stats = rets.groupBy("symbol").agg(
        F.count("ret").alias("returns"),
        F.when(F.count("ret") >= 2, F.stddev_samp("ret") * scale).alias("ann_vol"),
    )
    out = symbols.join(stats, "symbol", "left").select(
        "symbol", F.coalesce("returns", F.lit(0)).cast("bigint").alias("returns"), "ann_vol"
    )
    passes = F.lit(True) if min_vol <= 0 else F.coalesce(F.col("ann_vol") >= F.lit(min_vol), F.lit(False))
    return out.withColumn("passes", passes)
