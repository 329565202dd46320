"""Backfill responses: JSON arrays of positional kline rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.functions.bars import parse_number
from barsmith.functions.epochs import epoch_to_millis, parse_epoch


def parse_pages(pages: DataFrame) -> DataFrame:
    """One row per well-formed kline row of each page, kept when it lies in
    the page's request ``[start_ms, end_ms)``: ``start_ms <= open_time`` and
    ``close_time < end_ms``. Non-array payloads and short or
    malformed rows are ignored; the other rows of their page count.
    """
    rows = pages.select(
        "page_id", "symbol", "start_ms", "end_ms", "fetched_at",
        F.explode(F.from_json(F.col("payload"), "array<string>")).alias("_row"),
    )
    rows = rows.withColumn("_r", F.from_json("_row", "array<string>"))
    r = F.col("_r")
    open_ms = epoch_to_millis(parse_epoch(F.trim(F.get(r, 0))))
    close_ms = epoch_to_millis(parse_epoch(F.trim(F.get(r, 6))))
    typed = rows.where(F.size(r) >= 11).select(
        "page_id", "symbol", "start_ms", "end_ms", "fetched_at",
        open_ms.alias("_open_ms"),
        close_ms.alias("_close_ms"),
        parse_number(F.get(r, 1)).alias("open"),
        parse_number(F.get(r, 2)).alias("high"),
        parse_number(F.get(r, 3)).alias("low"),
        parse_number(F.get(r, 4)).alias("close"),
        parse_number(F.get(r, 5)).alias("volume"),
        parse_number(F.get(r, 7)).alias("quote_volume"),
        parse_number(F.get(r, 8)).try_cast("bigint").alias("num_trades"),
        parse_number(F.get(r, 9)).alias("taker_buy_base_volume"),
        parse_number(F.get(r, 10)).alias("taker_buy_quote_volume"),
    )
    inside = (F.col("_open_ms") >= F.col("start_ms")) & (F.col("_close_ms") < F.col("end_ms"))
    return (
        typed.where(F.col("_open_ms").isNotNull() & F.col("_close_ms").isNotNull() & inside)
        .withColumn("open_time", F.timestamp_millis("_open_ms"))
        .withColumn("close_time", F.timestamp_millis("_close_ms"))
        .drop("_open_ms", "_close_ms")
    )
