"""Reads of stored history and live data, stitching, reports and maintenance."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith import schemas
from barsmith.clock import SNAPSHOT_CLOCK, Clock, as_date
from barsmith.functions.bars import utc_date
from barsmith.operators import live as live_ops
from barsmith.operators import quality
from barsmith.operators.sequence import latest_n
from barsmith.session import run_folder
from barsmith.sources import tables
from barsmith.sources.store import read_or_empty, write_partitioned

DEFAULT_SYMBOL = "VEXAUSDT"


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_history(spark, tables_dir)


def _between(df: DataFrame, start: dt.date | None, end: dt.date | None) -> DataFrame:
    if start is not None:
        df = df.where(F.col("date") >= F.lit(as_date(start)))
    if end is not None:
        df = df.where(F.col("date") < F.lit(as_date(end)))
    return df


# ---------------------------------------------------------------- scans


def scan_bars(history: DataFrame, symbols: list[str] | DataFrame, start=None, end=None) -> DataFrame:
    """Stored bars of some symbols for days in ``[start, end)`` (bounds optional).

    A short list becomes an ``IN`` filter pushed to the scan; a DataFrame of
    symbols is applied as a semi join, so repeated entries repeat nothing.
    """
    rows = _between(history, start, end)
    if isinstance(symbols, DataFrame):
        return rows.join(symbols.select("symbol").distinct(), "symbol", "left_semi")
    return rows.where(F.col("symbol").isin(list(dict.fromkeys(symbols))))


def scan_symbol(
    spark: SparkSession, tables_dir: str, symbol: str = DEFAULT_SYMBOL, start="2025-04-01", end="2025-05-01"
) -> DataFrame:
    """One symbol's stored bars for days in ``[start, end)``."""
    return scan_bars(_history(spark, tables_dir), [symbol], start, end)


def scan_cross_section(
    spark: SparkSession, tables_dir: str, start="2025-05-01", end="2025-05-15", extra: tuple[str, ...] = (DEFAULT_SYMBOL,)
) -> DataFrame:
    """Stored bars of every trading listing (plus ``extra`` names) over ``[start, end)``."""
    listed = tables.read_table(spark, tables_dir, tables.INSTRUMENTS).where(F.col("status") == "TRADING").select("symbol")
    wanted = listed.unionByName(spark.createDataFrame([(s,) for s in extra], "symbol string"))
    return scan_bars(_history(spark, tables_dir), wanted, start, end)


# ---------------------------------------------------------------- reports


def list_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct symbols present in stored history."""
    return quality.list_symbols(_history(spark, tables_dir))


def symbol_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last stored day per symbol, with stored day count and span."""
    return quality.symbol_ranges(_history(spark, tables_dir))


def store_status(spark: SparkSession, tables_dir: str, clock: Clock = SNAPSHOT_CLOCK) -> DataFrame:
    """Store health summary."""
    return quality.store_status(_history(spark, tables_dir), clock.yesterday)


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of the daily bar table."""
    return quality.table_profile(tables.read_daily(spark, tables_dir))


def finalization_report(spark: SparkSession, tables_dir: str, recent_days: int = 6) -> DataFrame:
    """Provisional status of the latest days of the daily table."""
    return quality.finalization_report(tables.read_daily(spark, tables_dir), recent_days)


def timestamp_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored symbol-days holding bars with impossible years."""
    return quality.timestamp_audit(_history(spark, tables_dir))


def missing_dates(spark: SparkSession, tables_dir: str, start="2025-03-03", end=SNAPSHOT_CLOCK.today) -> DataFrame:
    """Days without stored data per symbol within ``[start, end)``."""
    return quality.missing_dates(_history(spark, tables_dir), as_date(start), as_date(end))


# ---------------------------------------------------------------- live data


def _live_tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return (
        tables.read_table(spark, tables_dir, tables.LIVE_BARS),
        tables.read_table(spark, tables_dir, tables.CURRENT_BARS),
    )


def live_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed live bars plus the current bar, one row per minute."""
    completed, current = _live_tables(spark, tables_dir)
    return live_ops.live_view(completed, current).drop("_live_rank")


def feed_health(spark: SparkSession, tables_dir: str, clock: Clock = SNAPSHOT_CLOCK) -> DataFrame:
    """Freshness and coverage of the live feed."""
    completed, current = _live_tables(spark, tables_dir)
    rows = completed.select("symbol", "open_time").unionByName(current.select("symbol", "open_time"))
    return quality.feed_health(rows, clock.now, clock.today)


def stitched_all(
    spark: SparkSession, tables_dir: str, today=SNAPSHOT_CLOCK.today, lookback_days: int | None = 5, symbols=None
) -> DataFrame:
    completed, current = _live_tables(spark, tables_dir)
    return live_ops.stitch(_history(spark, tables_dir), completed, current, as_date(today), lookback_days, symbols)


def stitch_symbol(
    spark: SparkSession, tables_dir: str, symbol: str = DEFAULT_SYMBOL, today=SNAPSHOT_CLOCK.today, lookback_days: int | None = 3
) -> DataFrame:
    """One symbol's history plus live bars over a lookback, history first."""
    return stitched_all(spark, tables_dir, today, lookback_days, [symbol])


def stitch_cross_section(
    spark: SparkSession, tables_dir: str, today=SNAPSHOT_CLOCK.today, lookback_days: int | None = 5
) -> DataFrame:
    """History plus live bars for all symbols over a lookback."""
    return stitched_all(spark, tables_dir, today, lookback_days)


def stitch_date_range(
    spark: SparkSession, tables_dir: str, start="2025-05-26", end="2025-05-30", today=SNAPSHOT_CLOCK.today, symbols=None
) -> DataFrame:
    """History plus live bars of the days in ``[start, end)``; None leaves a side open."""
    completed, current = _live_tables(spark, tables_dir)
    first, last = (None if day is None else as_date(day) for day in (start, end))
    return live_ops.stitch_between(_history(spark, tables_dir), completed, current, as_date(today), first, last, symbols)


def latest_rows(spark: SparkSession, tables_dir: str, n: int = 5, today=SNAPSHOT_CLOCK.today, lookback_days: int = 5) -> DataFrame:
    """The newest ``n`` stitched bars per symbol."""
    bars = stitched_all(spark, tables_dir, today, lookback_days).withColumn("date", utc_date("open_time"))
    return latest_n(bars, n).select("symbol", "open_time", "close", "volume", "quote_volume", "source", "rn")


def bars_as_json(bars: DataFrame) -> DataFrame:
    """One JSON record per bar, times as ``YYYY-MM-DDTHH:MM:SSZ``, nulls kept."""
    iso = "yyyy-MM-dd'T'HH:mm:ss'Z'"
    fields = [
        F.date_format("open_time", iso).alias("open_time"),
        F.date_format("close_time", iso).alias("close_time"),
        *[F.col(c) for c in schemas.BAR_VALUE_COLUMNS[2:]],
    ]
    record = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return bars.select("open_time", record.alias("record"))


def export_json(
    spark: SparkSession,
    tables_dir: str,
    symbol: str = DEFAULT_SYMBOL,
    today=SNAPSHOT_CLOCK.today,
    lookback_days: int | None = 3,
    out_path: str | None = None,
) -> DataFrame:
    """A symbol's stitched bars as JSON records; optionally also written as JSON lines."""
    records = bars_as_json(stitch_symbol(spark, tables_dir, symbol, today, lookback_days))
    if out_path is not None:
        records.select("record").write.mode("overwrite").text(out_path)
    return records


def register_views(spark: SparkSession, tables_dir: str) -> list[str]:
    """Register the stored tables as temporary views under their names."""
    names = [tables.BARS, tables.LIVE_BARS, tables.CURRENT_BARS, tables.DAILY]
    for name in names:
        tables.read_table(spark, tables_dir, name).createOrReplaceTempView(name)
    return names


# A sample question a user might ask: yesterday's traded symbols by dollar volume.
SAMPLE_SQL = """
SELECT symbol, sum(quote_volume) AS dollar_volume, sum(num_trades) AS trades, count(*) AS bars
FROM bars_1m
WHERE date = DATE'2025-05-29'
GROUP BY symbol
"""


def sql_query(spark: SparkSession, tables_dir: str, text: str = SAMPLE_SQL, args: dict | None = None) -> DataFrame:
    """Run user SQL over the stored bar, live and daily tables."""
    register_views(spark, tables_dir)
    return spark.sql(text, args=args)


# ---------------------------------------------------------------- maintenance


def rollover(live: DataFrame, history: DataFrame, today: dt.date) -> DataFrame:
    """Live rows left after finished days that history holds are expired."""
    day = utc_date("open_time")
    held = history.where(F.col("date") < F.lit(today)).select("symbol", "date").distinct()
    tagged = live.withColumn("date", day)
    expired_candidates = tagged.where(F.col("date") < F.lit(today))
    kept_old = expired_candidates.join(held, ["symbol", "date"], "left_anti")
    return tagged.where(F.col("date") >= F.lit(today)).unionByName(kept_old).drop("date")


def day_rollover(spark: SparkSession, tables_dir: str, today=SNAPSHOT_CLOCK.today) -> DataFrame:
    """The live table after expiring finished days that history now holds.

    The live table is rewritten by whole date partitions into a run folder;
    the current-bar table is not touched.
    """
    completed = tables.read_table(spark, tables_dir, tables.LIVE_BARS)
    kept = rollover(completed, _history(spark, tables_dir), as_date(today))
    out = run_folder(spark, "live_after_rollover")
    write_partitioned(kept.withColumn("date", utc_date("open_time")), out, sort_by=("symbol", "open_time"))
    read_schema = T.StructType([*completed.schema.fields, T.StructField("date", T.DateType())])
    return read_or_empty(spark, out, read_schema).drop("date")


def repair_timestamps(history: DataFrame) -> DataFrame:
    """History with microsecond epochs stored as milliseconds divided back.

    A row is corrupt when its open_time in milliseconds exceeds 5e12; both time
    columns are divided by 1,000, truncated to whole milliseconds. Correct rows
    are unchanged, so repairing twice changes nothing.
    """
    ms_open = F.unix_millis("open_time")
    corrupt = ms_open > 5_000_000_000_000

    def fix(c):
        return F.when(corrupt, F.timestamp_millis(F.floor(F.unix_millis(c) / 1000).cast("bigint"))).otherwise(F.col(c))

    return history.withColumn("_fixed", corrupt).withColumns({"open_time": fix("open_time"), "close_time": fix("close_time")})


def repair_report(repaired: DataFrame) -> DataFrame:
    per_day = repaired.groupBy("symbol", "date").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("_fixed").alias("fixed_rows")
    )
    return per_day.withColumn("status", F.when(F.col("fixed_rows") > 0, "fixed").otherwise("ok"))


def timestamp_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair history into a new location and report each symbol-day's status."""
    repaired = repair_timestamps(_history(spark, tables_dir))
    out = run_folder(spark, "history_repaired")
    write_partitioned(repaired.drop("_fixed"), out, sort_by=("symbol", "open_time"))
    return repair_report(repaired).select("symbol", "date", "rows", "fixed_rows", "status")


# Recovers the symbol and the date from a per-symbol, per-day file path, for
# both "<symbol>/1m/<YYYY-MM-DD>.parquet" and "symbol=<s>/date=<d>/part-*".
PATH_PATTERN = r"/(symbol=)?([^/]+)/(?:1m/|date=)(\d{4}-\d{2}-\d{2})(?:\.parquet$|/)"


def write_path_layout(history: DataFrame, root: str) -> None:
    """Lay bars out as one folder per symbol and day."""
    together = history.hint("rebalance", "symbol", "date")
    together.write.mode("overwrite").partitionBy("symbol", "date").parquet(root)


def _unescape(text: Column) -> Column:
    """Text without its percent escapes; a plus sign stands for itself."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def read_path_layout(spark: SparkSession, root: str) -> DataFrame:
    """Read a tree of per-symbol, per-day bar files, taking the symbol and the
    date from each file's path rather than from its contents."""
    files = spark.read.option("recursiveFileLookup", "true").parquet(root)
    path = F.col("_metadata.file_path")
    # Paths come as URIs; names of partition folders carry escapes of their own below that.
    name = _unescape(F.regexp_extract(path, PATH_PATTERN, 2))
    return files.select(
        F.when(F.regexp_extract(path, PATH_PATTERN, 1) == "", name).otherwise(_unescape(name)).alias("symbol"),
        F.regexp_extract(path, PATH_PATTERN, 3).cast("date").alias("date"),
        *schemas.BAR_VALUE_COLUMNS,
    )


def scan_path_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lay history out per symbol and day, then read it back from the paths."""
    root = run_folder(spark, "path_layout")
    write_path_layout(_history(spark, tables_dir), root)
    return read_path_layout(spark, root)


def filter_valid_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored bars whose open time has a year in 1900..9999."""
    from barsmith.operators.rollups import valid_bars

    return valid_bars(_history(spark, tables_dir))
