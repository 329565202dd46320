"""Merging rows into the daily bar table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith import schemas


def conform_daily(df: DataFrame) -> DataFrame:
    """Bring rows to the daily schema: fixed order and types, extras dropped,
    absent columns added as null, and a missing or null ``provisional`` false."""
    present = set(df.columns)
    cols = []
    for field in schemas.DAILY.fields:
        if field.name in present:
            c = F.col(field.name).cast(field.dataType)
        else:
            c = F.lit(None).cast(field.dataType)
        if field.name == "provisional":
            c = F.coalesce(c, F.lit(False))
        cols.append(c.alias(field.name))
    return df.select(*cols)


def window_dates(yesterday: dt.date, backfill_days: int) -> tuple[dt.date, dt.date]:
    """First and last date of the ``max(1, backfill_days)`` days ending yesterday."""
    days = max(1, int(backfill_days))
    return yesterday - dt.timedelta(days=days - 1), yesterday


def merge_daily(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Every stored row whose (date, symbol) has no fresh row, plus the fresh rows."""
    fresh = conform_daily(fresh)
    # Repeated stored rows of one key are copies; keep one.
    kept = (
        conform_daily(stored)
        .dropDuplicates(["date", "symbol"])
        .join(fresh.select("date", "symbol"), ["date", "symbol"], "left_anti")
    )
    return kept.unionByName(fresh)


PROVISIONAL_COLUMNS = T.StructType(
    [T.StructField("written", T.BooleanType())]
    + schemas.DAILY.fields[:-1]
    + [T.StructField("last_bar", T.TimestampType()), T.StructField("provisional", T.BooleanType())]
)
