"""Summary statistics of bar columns, exact and approximate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OHLCV = ["open", "high", "low", "close", "volume"]


def _long(history: DataFrame, columns: list[str]) -> DataFrame:
    """One row per (column name, value), nulls dropped."""
    return history.select(*columns).unpivot([], columns, "column", "value").where(F.col("value").isNotNull())


def _every_column(stats: DataFrame, columns: list[str]) -> DataFrame:
    """``stats`` with a row for each column, those without any value included."""
    names = stats.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    return names.join(stats, "column", "left").withColumn("count", F.coalesce("count", F.lit(0)).cast("bigint"))


def exact_quantiles(long: DataFrame, probs: list[float], accuracy: int = 10_000) -> DataFrame:
    """Exact quantiles per ``column``, ``q<i>`` for the i-th of the ascending ``probs``.

    They interpolate linearly between the order statistics at ``q * (count - 1)``.
    A mergeable sketch brackets each quantile; values outside the brackets are only
    counted, and just the distinct values inside them (about a thousandth) are
    sorted to find the ranks.
    """
    margin = 5 / accuracy
    edges = [min(max(q + d, 0.0), 1.0) for q in probs for d in (-margin, margin)]
    sketch = long.groupBy("column").agg(
        F.percentile_approx("value", edges, accuracy).alias("_edges"), F.count("value").alias("_count")
    )
    value = F.col("value")

    def point(at, outside: bool):
        return F.struct(at.cast("double").alias("at"), F.lit(outside).alias("outside"))

    place = F.when(value < F.col("_edges")[0], point(F.lit(None), True))
    for i in range(len(probs)):
        top = F.col("_edges")[2 * i + 1]
        place = place.when(value <= top, point(value, False))
        if i + 1 < len(probs):
            place = place.when(value < F.col("_edges")[2 * i + 2], point(top, True))
        else:
            place = place.otherwise(point(top, True))

    counted = long.join(F.broadcast(sketch), "column").groupBy("column", "_count", place.alias("_p")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    upto = F.sum("_n").over(Window.partitionBy("column").orderBy(F.col("_p.at").asc_nulls_first(), "_p.outside"))
    ranked = counted.withColumn("_upto", upto)

    def at_rank(rank):
        here = (rank >= F.col("_upto") - F.col("_n")) & (rank < F.col("_upto"))
        missed = F.raise_error(F.lit("a quantile lies outside its bracket")).cast("double")
        return F.max(F.when(here & F.col("_p.outside"), missed).when(here, F.col("_p.at")))

    out = []
    for i, q in enumerate(probs):
        pos = (F.col("_count") - 1) * F.lit(float(q))
        low, high = at_rank(F.floor(pos)), at_rank(F.ceil(pos))
        out.append((low + F.max(pos - F.floor(pos)) * (high - low)).alias(f"q{i}"))
    return ranked.groupBy("column").agg(*out)


def describe(history: DataFrame, columns: list[str] = OHLCV) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max, one row per column.

    Quartiles are exact (see ``exact_quantiles``); the moments are ordinary
    partial aggregates.
    """
    long = _long(history, columns)
    moments = long.groupBy("column").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    both = moments.join(exact_quantiles(long, [0.25, 0.5, 0.75]), "column", "left")
    return _every_column(both, columns).select(
        "column", "count", "mean", "std", "min",
        F.col("q0").alias("p25"), F.col("q1").alias("p50"), F.col("q2").alias("p75"), "max",
    )


def approx_describe(history: DataFrame, columns: list[str] = OHLCV, accuracy: int = 10_000) -> DataFrame:
    """As ``describe`` but with sketch quartiles (rank error about 1/accuracy),
    which merge map-side and need no sort of the column."""
    long = _long(history, columns)
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    stats = long.groupBy("column").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        q.alias("_q"),
        F.max("value").alias("max"),
    )
    return _every_column(stats, columns).select(
        "column", "count", "mean", "std", "min",
        F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"), "max",
    )


def approx_quantiles(values: DataFrame, key: str, value: str, accuracy: int = 10_000) -> DataFrame:
    """Per key: exact count and sketch p50, p90 and p99 of ``value``."""
    q = F.percentile_approx(value, [0.5, 0.9, 0.99], accuracy)
    return (
        values.where(F.col(value).isNotNull())
        .groupBy(key)
        .agg(F.count(value).alias("n"), q.alias("_q"))
        .select(key, "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )
