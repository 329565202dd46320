"""Ordered per-symbol computations that stay balanced under skew.

A window partitioned by symbol alone sends every row of a symbol to one task,
and one symbol may hold a large share of all bars. These helpers instead work
on ``(symbol, day)`` groups, which hold at most 1,440 one-minute bars, and
carry what crosses a day boundary through a small per-symbol-day table
(``symbols x days`` rows, independent of bar volume).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows per window partition in ``rolling``; a symbol's sequence is cut into
# chunks of this many rows, each with a halo of the rows before it.
CHUNK_ROWS = 200_000


def previous_values(
    df: DataFrame,
    columns: list[str],
    key: str = "symbol",
    day: str = "date",
    order: str = "open_time",
) -> DataFrame:
    """Adds ``prev_<c>`` for each column and ``prev_<order>``: the values of the
    immediately preceding row of the same key in ``order``, across days and gaps.

    Inside a day this is ``lag`` over ``(key, day)``; the first row of a day
    takes the last row of the key's previous day with data, found by a
    ``lag`` over the per-key-day table. Rows are shuffled once, by
    ``(key, day)``, which serves both the join and the window.
    """
    cols = list(dict.fromkeys([*columns, order]))
    last_of_day = df.groupBy(key, day).agg(
        *[F.max_by(F.col(c), F.col(order)).alias(f"_last_{c}") for c in cols if c != order],
        F.max(order).alias(f"_last_{order}"),
    )
    by_day = Window.partitionBy(key).orderBy(day)
    carried = last_of_day.select(
        key, day, *[F.lag(f"_last_{c}").over(by_day).alias(f"_carry_{c}") for c in cols]
    )
    within = Window.partitionBy(key, day).orderBy(order)
    joined = df.join(carried, [key, day], "left")
    first_in_day = F.lag(order).over(within).isNull()
    out = joined.select(
        *df.columns,
        *[
            F.when(first_in_day, F.col(f"_carry_{c}")).otherwise(F.lag(c).over(within)).alias(f"prev_{c}")
            for c in cols
        ],
    )
    return out


def with_position(
    df: DataFrame, key: str = "symbol", day: str = "date", order: str = "open_time"
) -> DataFrame:
    """Adds ``_pos``: 1-based position of each row within its key, by ``order``.

    Row numbers are taken within ``(key, day)`` and offset by the number of the
    key's rows on earlier days, summed over the small per-key-day table.
    """
    counts = df.groupBy(key, day).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(key).orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(key, day, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(key, day).orderBy(order)
    return df.join(offsets, [key, day], "inner").withColumn(
        "_pos", F.col("_offset") + F.row_number().over(within)
    ).drop("_offset")


def rolling(
    df: DataFrame,
    frame_rows: int,
    aggregates: Callable[[Window], list[Column]],
    key: str = "symbol",
    day: str = "date",
    order: str = "open_time",
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Row-count frame aggregates (the row and the ``frame_rows - 1`` before it).

    Each key's sequence is cut into chunks of ``chunk_rows`` positions; the last
    ``frame_rows - 1`` rows of a chunk are copied into the next chunk as a halo,
    so every frame lies inside one chunk and no task holds more than
    ``chunk_rows + frame_rows`` rows of one key. ``aggregates`` receives the
    window spec and returns the aggregate columns to add.
    """
    if chunk_rows < frame_rows:
        raise ValueError("chunk_rows must be at least frame_rows")
    halo = frame_rows - 1
    positioned = with_position(df, key, day, order)
    chunk = F.floor((F.col("_pos") - 1) / chunk_rows).cast("bigint")
    in_next_halo = (F.col("_pos") - 1) % chunk_rows >= chunk_rows - halo if halo > 0 else F.lit(False)
    spread = positioned.withColumn("_chunk", chunk).withColumn(
        "_part",
        F.explode(F.when(in_next_halo, F.array(F.col("_chunk"), F.col("_chunk") + 1)).otherwise(F.array(F.col("_chunk")))),
    )
    w = Window.partitionBy(key, "_part").orderBy("_pos").rowsBetween(-halo, 0)
    out = spread.select("*", *aggregates(w)).where(F.col("_part") == F.col("_chunk"))
    return out.drop("_chunk", "_part", "_pos")


def latest_n(
    df: DataFrame,
    n: int,
    key: str = "symbol",
    day: str = "date",
    order: str = "open_time",
    rank_col: str = "rn",
) -> DataFrame:
    """The ``n`` rows of each key with the greatest ``order`` (``rn = 1`` newest).

    Days are counted from the newest on the per-key-day table; only days still
    needed are kept, and the rank inside a day is offset by the rows of later
    days. No window spans a whole key.
    """
    counts = df.groupBy(key, day).agg(F.count(F.lit(1)).alias("_n"))
    later = Window.partitionBy(key).orderBy(F.col(day).desc()).rowsBetween(Window.unboundedPreceding, -1)
    needed = counts.select(key, day, F.coalesce(F.sum("_n").over(later), F.lit(0)).alias("_after")).where(
        F.col("_after") < n
    )
    within = Window.partitionBy(key, day).orderBy(F.col(order).desc())
    ranked = df.join(needed, [key, day], "inner").withColumn(
        rank_col, (F.col("_after") + F.row_number().over(within)).cast("int")
    )
    return ranked.where(F.col(rank_col) <= n).drop("_after")
