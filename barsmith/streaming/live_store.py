"""The live store: closed bars by date and hour, and the current bar per symbol."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith import schemas
from barsmith.functions.bars import utc_date
from barsmith.operators.sequence import latest_n
from barsmith.session import path_exists, stage
from barsmith.sources.store import VersionedTable, read_or_empty

LIVE_TABLE = T.StructType(
    [
        *schemas.LIVE_BAR.fields, T.StructField("source", T.StringType()), T.StructField("part", T.StringType()),
        T.StructField("date", T.DateType()), T.StructField("hour", T.IntegerType()),
    ]
)
CURRENT_TABLE = T.StructType([*schemas.LIVE_BAR.fields, T.StructField("is_closed", T.BooleanType())])

#: Where a stored bar comes from. Of an expired bar only the time is kept.
FEED, BACKFILL, EXPIRED = "feed", "backfill", "expired"


def bar_preference() -> list:
    """Order of preference between two versions of the same closed bar."""
    return [F.col("num_trades").desc_nulls_last(), F.col("quote_volume").desc_nulls_last()]


def snapshot_preference() -> list:
    """Order of preference between snapshots of a symbol's current bar."""
    return [
        F.col("open_time").desc_nulls_last(),
        F.col("is_closed").desc_nulls_last(),
        F.col("num_trades").desc_nulls_last(),
        F.col("quote_volume").desc_nulls_last(),
    ]


def best_per_key(df: DataFrame, keys: list[str], preference: list) -> DataFrame:
    """One row per key: the first by ``preference`` (groups are tiny)."""
    w = Window.partitionBy(*keys).orderBy(*preference)
    return df.withColumn("_best", F.row_number().over(w)).where("_best = 1").drop("_best")


def hour_number() -> Column:
    """Hours since 1970 of a row of a table by date and hour, from these columns only."""
    return F.datediff("date", F.lit(dt.date(1970, 1, 1))) * 24 + F.col("hour")


class LiveStore:
    """Closed live bars, one row each, and the current bar of each symbol.

    The live table is partitioned by date and hour. A micro-batch or backfill reads
    and replaces only the hours that its bars fall into. What replaces them is written
    beside the table first; a store that finds such a write after a failure carries it
    out again, so no hour is lost half-way. Each bar names the part, the batch or
    backfill, that it came from: a repeated part does not meet its own bars and
    so reports the same ones again, and nothing is lost between the store and what
    follows it.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._current = VersionedTable(spark, f"{self.root}/current_bar", CURRENT_TABLE)
        self._recovered = False

    @property
    def table_path(self) -> str:
        return f"{self.root}/live_bars"

    @property
    def _pending_path(self) -> str:
        return f"{self.root}/_pending"

    def _rows(self, hours: list[int] | None = None) -> DataFrame:
        """Stored bars, expired ones included, of all hours or of some."""
        rows = read_or_empty(self.spark, self.table_path, LIVE_TABLE)
        if hours is not None:
            rows = rows.where(hour_number().isin(hours))
        return rows.where(F.col("symbol").isNotNull())

    def closed(self, hours: list[int] | None = None) -> DataFrame:
        """Closed bars, one per (symbol, open_time), with their source; of all hours or of some, counted from 1970."""
        return self._rows(hours).where(F.col("source") != EXPIRED).drop("part", "hour")

    def current(self) -> DataFrame:
        return self._current.read()

    def _put(self, rows: DataFrame) -> None:
        (
            rows.hint("rebalance", "date", "hour").sortWithinPartitions("date", "hour", "symbol", "open_time").write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic").partitionBy("date", "hour").parquet(self.table_path)
        )

    def _recover(self) -> None:
        """Repeat the last replacement, which may have stopped half-way before a restart."""
        if not self._recovered and path_exists(self.spark, f"{self._pending_path}/_SUCCESS"):
            self._put(read_or_empty(self.spark, self._pending_path, LIVE_TABLE))
        self._recovered = True

    def _replace(self, rows: DataFrame) -> None:
        """Put ``rows`` in place of all rows of the hours that they fall into."""
        self._put(stage(rows.select(*LIVE_TABLE.fieldNames()), path=self._pending_path))

    def merge_closed(self, bars: DataFrame, part: str, source: str = FEED) -> DataFrame:
        """Add closed bars as the part named ``part``; returns those that were new or
        better than the stored version. Bars of the feed are preferred to backfilled ones."""
        self._recover()
        incoming = bars.select(
            *schemas.LIVE_BAR_COLUMNS, F.lit(source).alias("source"), F.lit(part).alias("part"),
            utc_date("open_time").alias("date"), F.hour("open_time").alias("hour"),
        )
        hours = [r.hour for r in incoming.select(hour_number().alias("hour")).distinct().collect()]
        if hours:
            rank = F.when(F.col("source") == EXPIRED, 0).when(F.col("source") == FEED, 1).otherwise(2)
            others = self._rows(hours).where(F.col("part") != part).withColumn("_new", F.lit(False))
            both = others.unionByName(incoming.withColumn("_new", F.lit(True)))
            self._replace(best_per_key(both, ["symbol", "open_time"], [rank, *bar_preference(), F.col("_new")]))
        return self._rows(hours).where(F.col("part") == part).select(*schemas.LIVE_BAR_COLUMNS)

    def merge_current(self, snapshots: DataFrame) -> None:
        """Keep, per symbol, the greatest (open_time, is_closed, num_trades,
        quote_volume) snapshot seen so far; independent of arrival order."""
        both = self.current().unionByName(snapshots.select(*CURRENT_TABLE.fieldNames()))
        self._current.write(best_per_key(both, ["symbol"], snapshot_preference()))

    def trim(self, buffer: int, history: DataFrame | None = None, today: dt.date = dt.date(1970, 1, 1)) -> None:
        """Keep the newest ``buffer`` bars of each symbol and drop those of days
        before ``today`` that ``history`` holds, if given. Only hours that lose bars are
        written again.

        Expired bars still count towards the buffer, so their times stay;
        a late bar then meets the same buffer as if it had come in time.
        """
        self._recover()
        before = self._rows()
        kept = latest_n(before, buffer).drop("rn")
        if history is None:
            history = self.spark.createDataFrame([], "symbol string, date date")
        old_days = kept.where(F.col("date") < F.lit(today)).select("symbol", "date").distinct()
        held = history.where(F.col("date") < F.lit(today)).join(old_days, ["symbol", "date"], "left_semi")
        marked = kept.join(held.select("symbol", "date").distinct().withColumn("_held", F.lit(True)), ["symbol", "date"], "left")
        values = [c for c in schemas.LIVE_BAR_COLUMNS if c not in ("symbol", "open_time")]
        after = marked.withColumns({
            **{c: F.when(F.col("_held").isNull(), F.col(c)) for c in values},
            "source": F.when(F.col("_held"), EXPIRED).otherwise(F.col("source")),
        })

        def live(rows: DataFrame, name: str) -> DataFrame:
            return rows.groupBy("date", "hour").agg(F.count("*").alias(name), F.count_if(F.col("source") != EXPIRED).alias(f"{name}_live"))

        hours = live(before, "was").join(live(after, "is"), ["date", "hour"], "left").na.fill(0)
        changed = hours.where("was <> is or was_live <> is_live").select("date", "hour", F.col("is").alias("left"), hour_number().alias("n")).collect()
        if changed:
            # An hour that loses all its bars keeps one row without a symbol, which reads pass over.
            emptied = self.spark.createDataFrame([(r.date, r.hour) for r in changed if not r.left], "date date, hour int")
            rows = after.where(hour_number().isin([r.n for r in changed])).select(*LIVE_TABLE.fieldNames())
            self._replace(rows.unionByName(emptied, allowMissingColumns=True))
