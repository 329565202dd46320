"""The live feed: landed kline messages to the live store."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith.schemas import LIVE_BAR_COLUMNS
from barsmith.session import is_folder, spread
from barsmith.sources import ticks as tick_parser
from barsmith.sources.rest import parse_pages
from barsmith.sources.tables import table_path
from barsmith.streaming.live_store import BACKFILL, LiveStore, bar_preference, best_per_key

TICK_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("conn_id", T.IntegerType()),
        T.StructField("payload", T.StringType()),
    ]
)


PAGE_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("start_ms", T.LongType()),
        T.StructField("end_ms", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)


def landed_stream(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """A table as a stream of what lands in it, be it one file or a folder of files."""
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(schema)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def tick_stream(spark: SparkSession, landing_dir: str, file_pattern: str = "*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """Streaming DataFrame of landed message files (Parquet) in a folder."""
    reader = spark.readStream.schema(TICK_SCHEMA).option("pathGlobFilter", file_pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.parquet(landing_dir)


def subscribed_snapshots(messages: DataFrame, subscribed: DataFrame) -> DataFrame:
    """Parsed snapshots of subscribed symbols (a stream-static semi join)."""
    parsed = tick_parser.parse_ticks(messages)
    return parsed.join(subscribed.select("symbol"), "symbol", "left_semi")


def closed_bars(snapshots: DataFrame) -> DataFrame:
    """Closed bars, one per (symbol, open_time), preferring the most trades."""
    closed = snapshots.where(F.col("is_closed"))
    return best_per_key(closed, ["symbol", "open_time"], bar_preference())


class FeedWriter:
    """``foreachBatch`` body: quarantine rejects, merge closed bars, update
    the current bar, then run the user's hooks. Every step is a merge by key,
    so replaying a batch after a failure changes nothing; its hooks run again on
    the same bars."""

    def __init__(
        self,
        store: LiveStore,
        subscribed: DataFrame,
        quarantine_path: str | None = None,
        on_tick: Callable[[DataFrame, int], None] | None = None,
        on_bar: Callable[[DataFrame, int], None] | None = None,
        after_batch: Callable[[DataFrame, DataFrame, int], None] | None = None,
    ):
        self.store = store
        self.subscribed = subscribed
        self.quarantine_path = quarantine_path
        self.on_tick = on_tick
        self.on_bar = on_bar
        self.after_batch = after_batch

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # Parse the micro-batch once; the quarantine, the current bar and the
        # closed bars all read the cached result.
        parsed = tick_parser.parse_messages(spread(batch), keep_payload=False).persist()
        try:
            if self.quarantine_path:
                rejects = parsed.where(F.col("reject_reason").isNotNull()).select(*batch.columns, "reject_reason")
                # One folder per batch: a replayed batch rewrites its own rejects.
                rejects.write.mode("overwrite").parquet(f"{self.quarantine_path}/batch_id={batch_id}")
            good = parsed.where(F.col("reject_reason").isNull()).select(
                "msg_id", "received_at", *tick_parser.SNAPSHOT_COLUMNS
            )
            snaps = good.join(self.subscribed.select("symbol"), "symbol", "left_semi")
            if self.on_tick:
                self.on_tick(snaps, batch_id)
            self.store.merge_current(snaps)
            changed = self.store.merge_closed(closed_bars(snaps), f"batch-{batch_id}")
            if self.on_bar:
                self.on_bar(changed, batch_id)
            if self.after_batch:
                self.after_batch(snaps, changed, batch_id)
        finally:
            parsed.unpersist()


class PageWriter:
    """``foreachBatch`` body for backfill pages: merge the bars that the live store lacks.

    The feed's own version of a bar is preferred, whichever comes first."""

    def __init__(self, store: LiveStore, subscribed: DataFrame, on_bar: Callable[[DataFrame, int], None] | None = None):
        self.store = store
        self.subscribed = subscribed
        self.on_bar = on_bar

    def __call__(self, pages: DataFrame, batch_id: int) -> None:
        added = self.store.merge_closed(page_bars(pages, self.subscribed), f"pages-{batch_id}", BACKFILL)
        if self.on_bar:
            self.on_bar(added, batch_id)


def page_bars(pages: DataFrame, subscribed: DataFrame) -> DataFrame:
    """Bars of subscribed symbols from backfill pages, one per minute."""
    bars = parse_pages(pages).join(subscribed.select("symbol"), "symbol", "left_semi")
    return best_per_key(bars.select(*LIVE_BAR_COLUMNS), ["symbol", "open_time"], bar_preference())


def run_feed(
    messages: DataFrame,
    writer: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    output_mode: str = "append",
):
    """Start the feed query. ``available_now`` drains what has landed and stops
    (a scheduled run); otherwise it keeps running on a processing-time trigger."""
    stream = messages.writeStream.outputMode(output_mode).foreachBatch(writer).option("checkpointLocation", checkpoint)
    if available_now:
        stream = stream.trigger(availableNow=True)
    elif processing_time:
        stream = stream.trigger(processingTime=processing_time)
    query = stream.start()
    if available_now:
        query.awaitTermination()
    return query
