"""Exchange listings and another venue's coin lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions.symbols import clean_name, is_usdt_perpetual


def eligible_symbols(instruments: DataFrame) -> DataFrame:
    """Listings the service trades: USDT quote, TRADING, PERPETUAL and an
    ASCII alphanumeric name (exact case); each symbol once."""
    ok = is_usdt_perpetual(F.col("quote_asset"), F.col("status"), F.col("contract_type"), F.col("symbol"))
    return instruments.where(ok).select("symbol").distinct()


def override_symbols(spark: SparkSession, names: list[str]) -> DataFrame:
    """A user's symbol list, trimmed, upper-cased, without blanks or repeats."""
    given = spark.createDataFrame([(n,) for n in names], "raw string")
    return given.select(clean_name(F.col("raw")).alias("symbol")).where(F.col("symbol").isNotNull()).distinct()


def discover_symbols(instruments: DataFrame, override: list[str] | None = None) -> DataFrame:
    """The symbols to ingest: the eligible listings, or a non-empty override."""
    if override:
        return override_symbols(instruments.sparkSession, override)
    return eligible_symbols(instruments)


def coin_names(coin_lists: DataFrame) -> DataFrame:
    """Distinct coin names from every list body, split on commas and white
    space, trimmed, upper-cased, blanks dropped."""
    parts = coin_lists.select(F.explode(F.split(F.col("body"), r"[,\s]+")).alias("raw"))
    return parts.select(clean_name(F.col("raw")).alias("coin")).where(F.col("coin").isNotNull()).distinct()
