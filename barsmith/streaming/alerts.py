"""Alerts on sudden price moves, kept right as late bars come and handed to user code row by row."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith.functions.bars import utc_date
from barsmith.session import path_exists, run_folder, stage
from barsmith.sources.store import read_or_empty
from barsmith.streaming import services
from barsmith.streaming.live_store import LiveStore, hour_number

ALERT = T.StructType(
    [
        T.StructField("symbol", T.StringType()), T.StructField("open_time", T.TimestampType()), T.StructField("close", T.DoubleType()),
        T.StructField("base_time", T.TimestampType()), T.StructField("move", T.DoubleType()), T.StructField("source", T.StringType()),
    ]
)
BY_HOUR = T.StructType([*ALERT.fields, T.StructField("date", T.DateType()), T.StructField("hour", T.IntegerType())])


def price_moves(bars: DataFrame, minutes: int = 15, least: float = 0.01) -> DataFrame:
    """Bars that close at least ``least`` away from their base, the symbol's earliest bar of the ``minutes`` before.

    Bars without a close above 0 are ignored. Each symbol is cut into stretches of so
    many minutes, and a bar also serves the stretch after its own as a base, so no task
    needs a whole symbol.
    """
    size = minutes * 60_000
    at = F.unix_millis("open_time")
    stretch = F.floor(at / size)
    copies = F.explode(F.array(F.struct(stretch.alias("stretch"), F.lit(True).alias("own")), F.struct((stretch + 1).alias("stretch"), F.lit(False).alias("own"))))
    rows = bars.where("close > 0").select("symbol", "open_time", "close", "source", at.alias("_ms"), copies.alias("_c"))
    before = Window.partitionBy("symbol", "_c.stretch").orderBy("_ms").rangeBetween(-size, -1)
    based = rows.withColumns({"base_time": F.first("open_time").over(before), "_base": F.first("close").over(before)})
    moved = based.where("_c.own and _base is not null").withColumn("move", F.col("close") / F.col("_base") - 1)
    return moved.where(F.abs("move") >= least).select(*ALERT.fieldNames())


class AlertBook:
    """The alerts of all live bars so far, by date and hour, and a log of each new or changed one.

    A late bar can raise an alert itself and be another base for the bars after it. So
    each part of new bars settles the hours that it touches, and the hours after them, anew.
    """

    def __init__(self, spark: SparkSession, store: LiveStore):
        self.spark = spark
        self.store = store
        self.path = f"{store.root}/alerts"
        self.log_path = f"{store.root}/alert_log"

    def read(self) -> DataFrame:
        return read_or_empty(self.spark, self.path, BY_HOUR).where(F.col("symbol").isNotNull())

    def on_bars(self, origin: str, bars: DataFrame, batch_id: int) -> None:
        """Hook for new bars of the feed or of backfill pages."""
        hour = F.floor(F.unix_millis("open_time") / 3_600_000).cast("int")
        touched = {r.h for r in bars.select(hour.alias("h")).distinct().collect()}
        settled = sorted(touched | {h + 1 for h in touched})
        if not settled:
            return
        found = price_moves(self.store.closed(sorted({*settled, *(h - 1 for h in settled)}))).where(hour.isin(settled))
        found = found.withColumns({"date": utc_date("open_time"), "hour": F.hour("open_time")})
        # Each hour keeps one row without a symbol, so that one without alerts replaces what it had.
        hours = self.spark.createDataFrame([(h,) for h in settled], "h long").select(F.timestamp_seconds(F.col("h") * 3600).alias("t"))
        marks = hours.select(utc_date("t").alias("date"), F.hour("t").alias("hour"))
        fresh = stage(found.unionByName(marks, allowMissingColumns=True), path=f"{self.store.root}/_staging/alerts")
        part = f"{self.log_path}/part={origin}-{batch_id}"
        # What a part changed is written before the change is made, and once.
        if not path_exists(self.spark, f"{part}/_SUCCESS"):
            known = self.read().where(hour_number().isin(settled))
            news = fresh.where(F.col("symbol").isNotNull()).select(*ALERT.fieldNames()).exceptAll(known.select(*ALERT.fieldNames()))
            news.write.mode("overwrite").parquet(part)
        fresh.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date", "hour").parquet(self.path)


def deliver(spark: SparkSession, book: AlertBook, user_code) -> None:
    """Hand each alert logged since the last run to ``user_code``, in the tasks.

    ``user_code`` is a function of a row, or an object with ``open(partition, epoch)``,
    ``process(row)`` and ``close(error)``. After a failure an epoch comes again with the
    same rows and number, by which ``open`` can tell and refuse it.
    """
    if path_exists(spark, book.log_path):
        logged = spark.readStream.schema(ALERT).parquet(f"{book.log_path}/*")
        writer = logged.writeStream.foreach(user_code).option("checkpointLocation", f"{book.store.root}/_checkpoints/alerts")
        writer.trigger(availableNow=True).start().awaitTermination()


def stream_price_alerts(spark: SparkSession, tables_dir: str, root: str | None = None, user_code: Callable | None = None) -> DataFrame:
    """Live bars, backfilled ones included, that close at least 1% away from 15 minutes before.

    New and corrected alerts also go to ``user_code``: see ``deliver``.
    """
    root = root or run_folder(spark, "price_alerts")
    book = AlertBook(spark, LiveStore(spark, root))
    subscribed = services.subscribed_symbols(spark, tables_dir)
    store = services.ingest_feed(spark, services.landed_messages(spark, tables_dir), subscribed, root, on_bar=partial(book.on_bars, "feed"))
    services.fill_gaps(store, services.landed_pages(spark, tables_dir), subscribed, partial(book.on_bars, "pages"))
    if user_code:
        deliver(spark, book, user_code)
    return book.read().select(*ALERT.fieldNames())
