"""Matching another venue's coin names to listed symbols, both ways."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUOTE = "USDT"
MULTIPLIER = "1000"


def candidates(coins: DataFrame) -> DataFrame:
    """Candidate symbols per coin in order of preference (``pos``).

    A coin ``K<rest>`` (longer than one character) first tries the multiplier
    contract ``1000<rest>USDT``; every coin then tries ``<coin>USDT``.
    """
    coin = F.col("coin")
    multiplier = F.concat(F.lit(MULTIPLIER), F.substr(coin, F.lit(2)), F.lit(QUOTE))
    plain = F.concat(coin, F.lit(QUOTE))
    options = F.when(coin.startswith("K") & (F.length(coin) > 1), F.array(multiplier, plain)).otherwise(
        F.array(plain)
    )
    return coins.select("coin", F.posexplode(options).alias("pos", "symbol"))


def build_symbol_map(coins: DataFrame, listed: DataFrame) -> DataFrame:
    """One row per coin: its symbol (first listed candidate, null if none),
    whether it matched, and the reverse coin of that symbol: the greatest coin
    that reaches it."""
    hits = candidates(coins).join(listed.select("symbol"), "symbol", "inner")
    forward = hits.groupBy("coin").agg(F.min_by("symbol", "pos").alias("symbol"))
    reverse = forward.groupBy("symbol").agg(F.max("coin").alias("reverse_coin"))
    return (
        coins.join(forward, "coin", "left")
        .join(reverse, "symbol", "left")
        .select("coin", "symbol", F.col("symbol").isNotNull().alias("matched"), "reverse_coin")
    )


def translate(names: DataFrame, symbol_map: DataFrame) -> DataFrame:
    """For each symbol name: the coin the reverse map gives (null if none) and
    the symbol that coin maps back to."""
    reverse = symbol_map.where("matched").select("symbol", F.col("reverse_coin").alias("coin")).distinct()
    forward = symbol_map.where("matched").select("coin", F.col("symbol").alias("back"))
    return names.join(reverse, "symbol", "left").join(forward, "coin", "left").select("symbol", "coin", "back")
