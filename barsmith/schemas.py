"""Column layouts of the stored and derived tables."""

from __future__ import annotations

from pyspark.sql import types as T

BAR_VALUE_FIELDS = [
    T.StructField("open_time", T.TimestampType()),
    T.StructField("close_time", T.TimestampType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("quote_volume", T.DoubleType()),
    T.StructField("num_trades", T.LongType()),
    T.StructField("taker_buy_base_volume", T.DoubleType()),
    T.StructField("taker_buy_quote_volume", T.DoubleType()),
]

BAR_VALUE_COLUMNS = [f.name for f in BAR_VALUE_FIELDS]

# One-minute history: one row per symbol and minute traded, filed under a UTC date.
HISTORY = T.StructType(
    [T.StructField("symbol", T.StringType()), T.StructField("date", T.DateType())]
    + BAR_VALUE_FIELDS
)
HISTORY_COLUMNS = HISTORY.fieldNames()

# A live bar as the stream and the live tables carry it.
LIVE_BAR = T.StructType([T.StructField("symbol", T.StringType())] + BAR_VALUE_FIELDS)
LIVE_BAR_COLUMNS = LIVE_BAR.fieldNames()

# The daily bar table.
DAILY = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("quote_volume", T.DoubleType()),
        T.StructField("num_trades", T.LongType()),
        T.StructField("vwap", T.DoubleType()),
        T.StructField("provisional", T.BooleanType()),
    ]
)
DAILY_COLUMNS = DAILY.fieldNames()

# N-minute bars.
RESAMPLED = T.StructType(
    [
        T.StructField("open_time", T.TimestampType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("quote_volume", T.DoubleType()),
        T.StructField("num_trades", T.LongType()),
        T.StructField("taker_buy_base_volume", T.DoubleType()),
        T.StructField("taker_buy_quote_volume", T.DoubleType()),
        T.StructField("vwap", T.DoubleType()),
    ]
)

# Record of every history day written from an archive.
INGEST_LOG = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("archive_id", T.LongType()),
        T.StructField("checksum", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)
