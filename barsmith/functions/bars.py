"""Bar-level expressions: validity, ratios and the OHLCV rollup."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bars whose open_time falls outside these years are corrupt (typically
# microsecond epochs stored as milliseconds) and are left out of rollups.
FIRST_VALID = dt.datetime(1900, 1, 1, tzinfo=dt.timezone.utc)
LAST_VALID = dt.datetime(9999, 12, 31, 23, 59, 59, 999999, tzinfo=dt.timezone.utc)

MINUTES_PER_YEAR = 525600


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_time(c: str | Column = "open_time") -> Column:
    """True when the year of the time lies in 1900..9999 (UTC).

    Written as a range on the column itself so that it reaches the Parquet scan
    as a pushed filter.
    """
    x = col(c)
    return (x >= F.lit(FIRST_VALID)) & (x <= F.lit(LAST_VALID))


def utc_date(c: str | Column = "open_time") -> Column:
    """The UTC day of a timestamp (the session zone is pinned to UTC)."""
    return F.to_date(col(c))


def parse_number(text: Column) -> Column:
    """Text as a double; null unless it is a finite number."""
    value = F.trim(text).try_cast("double")
    return F.when(F.abs(value) < float("inf"), value)


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den, null when either is null or den is zero; never NaN or infinite."""
    d = col(den)
    return F.when(d != 0, F.try_divide(col(num), d))


def positive_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den only where den > 0 (the VWAP convention)."""
    d = col(den)
    return F.when(d > 0, F.try_divide(col(num), d))


def first_value(value: str, order: str | Column = "open_time") -> Column:
    """Value of the earliest row whose value is not null."""
    v = F.col(value)
    return F.min_by(v, F.when(v.isNotNull(), col(order)))


def last_value(value: str, order: str | Column = "open_time") -> Column:
    """Value of the latest row whose value is not null."""
    v = F.col(value)
    return F.max_by(v, F.when(v.isNotNull(), col(order)))


def ohlcv_aggregates(order: str | Column = "open_time", taker: bool = False) -> list[Column]:
    """The OHLCV rollup: first open, highest high, lowest low, last close, sums.

    All of these are declarative aggregates with a partial (map-side) phase, so
    a rollup shuffles one row per group and partition, whatever the skew.
    """
    aggs = [
        first_value("open", order).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        last_value("close", order).alias("close"),
        F.sum("volume").alias("volume"),
        F.sum("quote_volume").alias("quote_volume"),
        F.sum("num_trades").cast("bigint").alias("num_trades"),
    ]
    if taker:
        aggs += [
            F.sum("taker_buy_base_volume").alias("taker_buy_base_volume"),
            F.sum("taker_buy_quote_volume").alias("taker_buy_quote_volume"),
        ]
    return aggs


def vwap(quote: str = "quote_volume", volume: str = "volume") -> Column:
    return positive_ratio(quote, volume)
