"""Streaming services over landed kline messages, and their batch results.

Each service drains the landed messages with an ``availableNow`` trigger into
checkpointed sinks under a store folder, then returns what the sinks hold.
Run again with the same folder and new files, it resumes from its checkpoint.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith import schemas
from barsmith.clock import SNAPSHOT_CLOCK, Clock
from barsmith.functions.bars import ohlcv_aggregates, utc_date, vwap
from barsmith.session import path_exists, run_folder, stage, temporary_tables
from barsmith.sources import listings, rest, tables
from barsmith.sources.store import VersionedTable, read_or_empty, write_partitioned
from barsmith.streaming import feed, gaps, timers
from barsmith.streaming.live_store import (
    BACKFILL, CURRENT_TABLE, LiveStore, bar_preference, best_per_key, snapshot_preference,
)

log = logging.getLogger(__name__)

CLOSED_COLUMNS = schemas.LIVE_BAR_COLUMNS


def subscribed_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listings.eligible_symbols(tables.read_table(spark, tables_dir, tables.INSTRUMENTS))


def landed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.landed_stream(spark, tables_dir, tables.TICKS, feed.TICK_SCHEMA)


def landed_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.landed_stream(spark, tables_dir, tables.REST_PAGES, feed.PAGE_SCHEMA)


def ingest_feed(
    spark: SparkSession,
    messages: DataFrame,
    subscribed: DataFrame,
    root: str,
    on_tick: Callable[[DataFrame, int], None] | None = None,
    on_bar: Callable[[DataFrame, int], None] | None = None,
    after_batch: Callable[[DataFrame, DataFrame, int], None] | None = None,
) -> LiveStore:
    """Run the live feed into the store at ``root`` until the landed messages
    are drained; the checkpoint lives beside the store."""
    store = LiveStore(spark, root)
    writer = feed.FeedWriter(store, subscribed, f"{root}/quarantine", on_tick, on_bar, after_batch)
    feed.run_feed(messages, writer, f"{root}/_checkpoints/feed")
    return store


def live_feed_ingest(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Closed live bars after ingesting the landed messages, one per minute."""
    root = root or run_folder(spark, "live")
    store = ingest_feed(spark, landed_messages(spark, tables_dir), subscribed_symbols(spark, tables_dir), root)
    return store.closed().select(*CLOSED_COLUMNS)


def stream_current_bar(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Latest bar state per symbol, kept by a checkpointed update-mode aggregation.

    The aggregation keeps one row of state per symbol; ``max_by`` over the
    preference key makes the result independent of arrival order.
    """
    root = root or run_folder(spark, "current_bar")
    snaps = feed.subscribed_snapshots(landed_messages(spark, tables_dir), subscribed_symbols(spark, tables_dir))
    order = F.struct("open_time", "is_closed", "num_trades", "quote_volume")
    value = F.struct(*[c for c in CLOSED_COLUMNS if c != "symbol"], "is_closed")
    latest = snaps.groupBy("symbol").agg(F.max_by(value, order).alias("bar"))
    table = VersionedTable(spark, f"{root}/current_bar", CURRENT_TABLE)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("symbol", "bar.*")
        table.write(best_per_key(table.read().unionByName(rows), ["symbol"], snapshot_preference()))

    query = (
        latest.writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", f"{root}/_checkpoints/current")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return table.read()


def stream_rolling_buffer(spark: SparkSession, tables_dir: str, n: int = 1440, root: str | None = None) -> DataFrame:
    """The newest ``n`` closed bars per symbol (by count, not time).

    The store is trimmed after each micro-batch, so it never holds more between two of
    them, and a bar that comes too late for the buffer leaves it again.
    """
    root = root or run_folder(spark, "rolling_buffer")
    store = LiveStore(spark, root)
    ingest_feed(
        spark, landed_messages(spark, tables_dir), subscribed_symbols(spark, tables_dir), root, after_batch=lambda *_: store.trim(n)
    )
    return store.closed().select(*CLOSED_COLUMNS)


def stream_gap_detect(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Gaps in each symbol's closed bars, tracked in checkpointed state."""
    root = root or run_folder(spark, "gaps")
    snaps = feed.subscribed_snapshots(landed_messages(spark, tables_dir), subscribed_symbols(spark, tables_dir))
    table = gaps.GapTable(spark, f"{root}/gaps")
    query = (
        gaps.gap_stream(snaps.where(F.col("is_closed")))
        .writeStream.outputMode("update")
        .foreachBatch(table)
        .option("checkpointLocation", f"{root}/_checkpoints/gaps")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return table.read()


def fill_gaps(store: LiveStore, pages: DataFrame, subscribed: DataFrame, on_bar=None) -> LiveStore:
    """Run the stream of backfill pages into the live store until what has landed is drained.

    Pages that land later are read by the next run alone. A batch that is repeated after a
    failure adds the same bars and calls the hook again.
    """
    feed.run_feed(pages, feed.PageWriter(store, subscribed, on_bar), f"{store.root}/_checkpoints/pages")
    return store


def gap_backfill(
    spark: SparkSession, tables_dir: str, root: str | None = None, on_bar: Callable[[DataFrame, int], None] | None = None
) -> DataFrame:
    """Fill the outage from backfill pages; returns the bars the backfill adds.

    The table of open gaps at ``root`` follows: see ``stream_open_gaps``.
    """
    root = root or run_folder(spark, "gap_fill")
    track_open_gaps(spark, tables_dir, root, on_bar)
    return LiveStore(spark, root).closed().where(F.col("source") == BACKFILL).select(*CLOSED_COLUMNS)


def track_open_gaps(
    spark: SparkSession, tables_dir: str, root: str, on_bar: Callable[[DataFrame, int], None] | None = None
) -> gaps.GapTable:
    """Bring the live store and the table of open gaps up to what has landed of messages and pages."""
    subscribed = subscribed_symbols(spark, tables_dir)
    store = ingest_feed(spark, landed_messages(spark, tables_dir), subscribed, root, on_bar=on_bar)
    fill_gaps(store, landed_pages(spark, tables_dir), subscribed, on_bar)
    snaps = feed.subscribed_snapshots(landed_messages(spark, tables_dir), subscribed)
    table = gaps.GapTable(spark, f"{root}/open_gaps")
    feed.run_feed(
        gaps.open_gap_stream(snaps.where(F.col("is_closed")), landed_pages(spark, tables_dir), subscribed), table,
        f"{root}/_checkpoints/open_gaps", output_mode="update",
    )
    return table


def stream_open_gaps(
    spark: SparkSession, tables_dir: str, root: str | None = None, on_bar: Callable[[DataFrame, int], None] | None = None
) -> DataFrame:
    """The outages that a backfill must still request: minutes between a symbol's bars that no page has settled.

    Messages and pages are two inputs of one state per symbol. A gap leaves the table
    once pages cover it, whether they bring bars or say that there was no trade. Run
    again with the same ``root``, the job reads only what has landed since.
    """
    found = track_open_gaps(spark, tables_dir, root or run_folder(spark, "open_gaps"), on_bar).read()
    return found.withColumnRenamed("missing_bars", "open_minutes")


DAILY_STREAM = T.StructType(
    [*[f for f in schemas.DAILY.fields if f.name != "provisional"], T.StructField("bars", T.LongType())]
)


def live_daily(closed: DataFrame) -> DataFrame:
    """Daily rollup of closed live bars with the number of bars."""
    return (
        closed.groupBy(utc_date("open_time").alias("date"), "symbol")
        .agg(*ohlcv_aggregates(), F.count(F.lit(1)).alias("bars"))
        .withColumn("vwap", vwap())
        .select(*DAILY_STREAM.fieldNames())
    )


def stream_daily_bars(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Daily bars kept up to date from closed live bars, late ones included.

    After each micro-batch the days it touched are re-aggregated from the
    (deduplicated) live store and replaced in the daily stream table.
    """
    root = root or run_folder(spark, "stream_daily")
    daily_path = f"{root}/daily"
    store = LiveStore(spark, root)

    def refresh(snaps: DataFrame, changed: DataFrame, batch_id: int) -> None:
        days = changed.select(utc_date("open_time").alias("date")).distinct()
        closed = store.closed().where(F.col("date").isin([r.date for r in days.collect()]))
        fresh = stage(live_daily(closed), path=f"{root}/_staging/daily")
        write_partitioned(fresh, daily_path, mode="overwrite", dynamic=True)

    ingest_feed(spark, landed_messages(spark, tables_dir), subscribed_symbols(spark, tables_dir), root, after_batch=refresh)
    return read_or_empty(spark, daily_path, DAILY_STREAM)


def stream_feed_health(spark: SparkSession, tables_dir: str, clock: Clock = SNAPSHOT_CLOCK, root: str | None = None) -> DataFrame:
    """Per subscribed symbol: newest message, newest bar time and its age."""
    root = root or run_folder(spark, "feed_health")
    snaps = feed.subscribed_snapshots(landed_messages(spark, tables_dir), subscribed_symbols(spark, tables_dir))
    fresh = snaps.groupBy("symbol").agg(
        F.max("received_at").alias("last_message"), F.max("open_time").alias("last_open_time")
    )
    schema = T.StructType(
        [
            T.StructField("symbol", T.StringType()),
            T.StructField("last_message", T.TimestampType()),
            T.StructField("last_open_time", T.TimestampType()),
        ]
    )
    table = VersionedTable(spark, f"{root}/freshness", schema)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merged = table.read().unionByName(batch).groupBy("symbol").agg(
            F.max("last_message").alias("last_message"), F.max("last_open_time").alias("last_open_time")
        )
        table.write(merged)

    (
        fresh.writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", f"{root}/_checkpoints/health")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    age = F.floor((F.unix_micros(F.lit(clock.now)) - F.unix_micros("last_open_time")) / 1_000_000).cast("bigint")
    return table.read().select(
        "symbol", "last_message", "last_open_time", age.alias("age_seconds"), (age > 600).alias("stale")
    )


PROVISIONAL = T.StructType(
    [*schemas.DAILY.fields[:-1], T.StructField("last_bar", T.TimestampType()), T.StructField("provisional", T.BooleanType())]
)


class ProvisionalCloser:
    """Publishes a day's provisional daily bars once, at a cutoff before midnight.

    Snapshots received before the cutoff are folded into a per-(symbol,
    open_time) table keeping the greatest (is_closed, num_trades) version, whatever
    order they are read in. Each batch with such snapshots asks for an alarm at the
    cutoff by the service's clock. When it rings, with or without a later message, the
    day is rolled up and, unless the feed is stale or official rows exist, replaces the
    day in the daily table. The alarm's state and a marker file make the close fire at
    most once per day across restarts.
    """

    REQUEST = "name string, due_ms bigint"

    def __init__(self, spark, root, daily_path, day: dt.date, cutoff: dt.datetime, max_staleness_minutes: float = 10.0):
        self.spark = spark
        self.root = root.rstrip("/")
        self.daily_path = daily_path
        self.day = day
        self.cutoff = cutoff
        self.max_staleness_minutes = max_staleness_minutes
        self._snapshots = VersionedTable(spark, f"{self.root}/provisional_snapshots/{day.isoformat()}", CURRENT_TABLE)

    @property
    def requests_path(self) -> str:
        return f"{self.root}/provisional_requests/{self.day.isoformat()}"

    @property
    def published_path(self) -> str:
        return f"{self.root}/provisional_published/{self.day.isoformat()}"

    @property
    def marker_path(self) -> str:
        return f"{self.root}/provisional_fired/{self.day.isoformat()}"

    def snapshots(self) -> DataFrame:
        return self._snapshots.read()

    def on_batch(self, snaps: DataFrame, changed: DataFrame, batch_id: int) -> None:
        early = snaps.where(
            (F.col("received_at") < F.lit(self.cutoff)) & (utc_date("open_time") == F.lit(self.day))
        ).select(*CLOSED_COLUMNS, "is_closed")
        pref = [F.col("is_closed").desc_nulls_last(), *bar_preference()]
        self._snapshots.write(best_per_key(self.snapshots().unionByName(early), ["symbol", "open_time"], pref))
        asked = self.spark.createDataFrame([(self.day.isoformat(), int(self.cutoff.timestamp() * 1000))], self.REQUEST)
        asked.coalesce(1).write.mode("overwrite").parquet(f"{self.requests_path}/batch={batch_id}")

    def start_timer(self, grace_seconds: float = 5.0):
        """Start the query that fires the close once the clock reaches the cutoff.

        Messages received just before the cutoff get ``grace_seconds`` to be read.
        """
        grace = int(grace_seconds * 1000)
        asked = self.spark.readStream.schema(self.REQUEST).parquet(f"{self.requests_path}/*")
        asked = asked.select("name", (F.col("due_ms") + grace).alias("due_ms"))
        return timers.ring(asked, self.on_alarm, f"{self.root}/_checkpoints/provisional_alarm")

    def on_alarm(self, rung: DataFrame, batch_id: int) -> None:
        # All partitions must be read, or Spark takes the state as not committed.
        if self.day.isoformat() in [r.name for r in rung.select("name").collect()]:
            self.fire()

    def fire(self) -> bool:
        """Publish if not yet done; returns whether rows were written."""
        if path_exists(self.spark, self.marker_path):
            return False
        bars = self.snapshots()
        limit_us = int(self.max_staleness_minutes * 60 * 1_000_000)
        newest_age = bars.agg((F.unix_micros(F.lit(self.cutoff)) - F.unix_micros(F.max("open_time"))).alias("a")).first()[0]
        stored = read_or_empty(self.spark, self.daily_path, schemas.DAILY)
        official = (
            stored.where((F.col("date") == F.lit(self.day)) & ~F.coalesce(F.col("provisional"), F.lit(False)))
            .limit(1)
            .count()
        )
        publish = newest_age is not None and newest_age <= limit_us and official == 0
        if publish:
            rows = (
                bars.groupBy("symbol")
                .agg(*ohlcv_aggregates(), F.max("open_time").alias("last_bar"))
                .withColumn("vwap", vwap())
                .withColumn("date", F.lit(self.day))
                .withColumn("provisional", F.lit(True))
                .select(*PROVISIONAL.fieldNames())
            )
            with temporary_tables(self.spark):
                rows = stage(rows)
                rows.write.mode("overwrite").parquet(self.published_path)
                write_partitioned(rows.drop("last_bar"), self.daily_path, mode="overwrite", dynamic=True)
        else:
            log.info("provisional close for %s skipped", self.day)
        self.spark.createDataFrame([(self.day, publish)], "date date, published boolean").write.mode(
            "overwrite"
        ).parquet(self.marker_path)
        return publish

    def published(self) -> DataFrame:
        return read_or_empty(self.spark, self.published_path, PROVISIONAL)


def stream_provisional_close(
    spark: SparkSession,
    tables_dir: str,
    day: dt.date = SNAPSHOT_CLOCK.today,
    lead_seconds: int = 120,
    max_staleness_minutes: float = 10.0,
    root: str | None = None,
) -> DataFrame:
    """The day's provisional bars published from the tick stream at the cutoff.

    The stream runs until the landed messages are drained. Then the service waits for
    its clock to reach the cutoff (``lead_seconds`` before midnight), which for a day in
    the past it has, and the close fires.
    """
    from barsmith.plans.daily import seed_daily_table

    root = root or run_folder(spark, "stream_provisional")
    daily_path = seed_daily_table(spark, tables_dir, "daily_stream_provisional", day, day)
    cutoff = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), dt.timezone.utc) - dt.timedelta(
        seconds=lead_seconds
    )
    closer = ProvisionalCloser(spark, root, daily_path, day, cutoff, max_staleness_minutes)
    ingest_feed(spark, landed_messages(spark, tables_dir), subscribed_symbols(spark, tables_dir), root, after_batch=closer.on_batch)
    if path_exists(spark, closer.requests_path):
        timer = closer.start_timer(grace_seconds=0 if cutoff <= dt.datetime.now(dt.timezone.utc) else 5)
        try:
            while not path_exists(spark, closer.marker_path):
                timer.awaitTermination(1)
        finally:
            timer.stop()
    return closer.published()


class HookRecorder:
    """Example hooks: record what every tick and completed-bar call received.

    A call that is repeated after a failure replaces its own record."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _record(self, kind: str, rows: DataFrame, batch_id: int) -> None:
        rows.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("symbol").alias("symbols")).select(
            F.lit(kind).alias("hook"), F.lit(batch_id).cast("bigint").alias("batch_id"), "rows", "symbols"
        ).write.mode("overwrite").parquet(f"{self.path}/call={kind}-{batch_id}")

    def on_tick(self, ticks: DataFrame, batch_id: int) -> None:
        self._record("tick", ticks, batch_id)

    def on_bar(self, bars: DataFrame, batch_id: int) -> None:
        self._record("bar", bars, batch_id)

    def on_backfill(self, bars: DataFrame, batch_id: int) -> None:
        """As ``on_bar``; batches of backfill pages count down from -1."""
        self._record("bar", bars, -1 - batch_id)

    def read(self) -> DataFrame:
        schema = "hook string, batch_id bigint, rows bigint, symbols bigint"
        if path_exists(self.spark, self.path):
            return self.spark.read.schema(schema).parquet(self.path).drop("call")
        return self.spark.createDataFrame([], schema)


def stream_hooks(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Run hooks on every tick batch and every completed bar, backfilled bars
    included; returns what each hook call received."""
    root = root or run_folder(spark, "hooks")
    hooks = HookRecorder(spark, f"{root}/hook_calls")
    subscribed = subscribed_symbols(spark, tables_dir)
    store = ingest_feed(spark, landed_messages(spark, tables_dir), subscribed, root, on_tick=hooks.on_tick, on_bar=hooks.on_bar)
    fill_gaps(store, landed_pages(spark, tables_dir), subscribed, on_bar=hooks.on_backfill)
    return hooks.read()


def active_symbols(history: DataFrame, snapshots: DataFrame, rsd: float | None = None) -> DataFrame:
    """Distinct symbols trading each UTC day, from history and live snapshots.

    By default the count is exact: the (date, symbol) pairs are few (symbols
    x days), so a partial aggregation on the pairs followed by a count per
    date costs no more than a sketch. With ``rsd`` a HyperLogLog++ sketch of
    that relative error is used instead, for keys of much higher cardinality.
    """
    from barsmith.functions.bars import valid_time

    days = history.where(valid_time("open_time")).select(utc_date("open_time").alias("date"), "symbol")
    live = snapshots.select(utc_date("open_time").alias("date"), "symbol").where(F.col("date").isNotNull())
    both = days.unionByName(live)
    if rsd is not None:
        return both.groupBy("date").agg(F.approx_count_distinct("symbol", rsd).alias("symbols"))
    pairs = both.distinct()
    return pairs.groupBy("date").agg(F.count(F.lit(1)).alias("symbols"))


def approx_active_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct symbols trading each UTC day, history plus live."""
    from barsmith.sources.ticks import parse_ticks

    snaps = parse_ticks(tables.read_table(spark, tables_dir, tables.TICKS))
    return active_symbols(tables.read_history(spark, tables_dir), snaps)


def stream_ticks(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The continuous table of parsed snapshots of subscribed symbols, appended
    by a checkpointed stream (a stream-static semi join on the listings)."""
    root = root or run_folder(spark, "ticks")
    snaps = feed.subscribed_snapshots(landed_messages(spark, tables_dir), subscribed_symbols(spark, tables_dir))
    (
        snaps.writeStream.format("parquet")
        .option("path", f"{root}/snapshots")
        .option("checkpointLocation", f"{root}/_checkpoints/ticks")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return spark.read.schema(snaps.schema).parquet(f"{root}/snapshots")


def live_store_service(
    spark: SparkSession, tables_dir: str, today: dt.date = SNAPSHOT_CLOCK.today, buffer: int = 1440, root: str | None = None
) -> DataFrame:
    """Run the live store: append closed bars, fill outages, keep the newest
    ``buffer`` bars of each symbol and expire days that history holds."""
    root = root or run_folder(spark, "live_service")
    subscribed = subscribed_symbols(spark, tables_dir)
    store = ingest_feed(spark, landed_messages(spark, tables_dir), subscribed, root)
    fill_gaps(store, landed_pages(spark, tables_dir), subscribed)
    store.trim(buffer, tables.read_history(spark, tables_dir), today)
    return store.closed().select(*CLOSED_COLUMNS, "source")


FILLED_GAPS = T.StructType(
    [*gaps.GAP_SCHEMA.fields, *[T.StructField(c, T.LongType()) for c in ("pages", "filled_bars", "still_missing")]]
)


def fill_detected_gaps(found: DataFrame, pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The bars with which pages fill the gaps they were requested for, and each gap
    with its pages, its filled minutes and what is still missing."""
    key = ["symbol", "gap_start_ms"]
    answered = pages.where(F.from_json("payload", "array<string>").isNotNull()).select(
        F.col("symbol").alias("_symbol"), "page_id", "start_ms", "end_ms"
    )
    asked = (F.col("symbol") == F.col("_symbol")) & (F.col("start_ms") < F.col("gap_end_ms")) & (
        F.col("end_ms") > F.col("gap_start_ms")
    )
    requests = found.join(answered, asked).groupBy(*key).agg(F.count_distinct("page_id").alias("pages"))

    best = best_per_key(rest.parse_pages(pages).select(*CLOSED_COLUMNS), ["symbol", "open_time"], bar_preference())
    bars = best.withColumnRenamed("symbol", "_symbol").withColumn("_open_ms", F.unix_millis("open_time"))
    inside = (F.col("symbol") == F.col("_symbol")) & (F.col("_open_ms") >= F.col("gap_start_ms")) & (
        F.col("_open_ms") < F.col("gap_end_ms")
    )
    filling = found.select(*key, "gap_end_ms").join(bars, inside)
    filled = filling.groupBy(*key).agg(F.count(F.lit(1)).alias("filled_bars"))
    record = found.join(requests, key, "left").join(filled, key, "left").na.fill(0, ["pages", "filled_bars"])
    record = record.withColumn("still_missing", F.col("missing_bars") - F.col("filled_bars"))
    return filling.select(*CLOSED_COLUMNS), record.select(*FILLED_GAPS.fieldNames())


def stream_gap_fill_range(
    spark: SparkSession, tables_dir: str, root: str | None = None, on_bar: Callable[[DataFrame, int], None] | None = None
) -> DataFrame:
    """Fill each gap of the live feed from the pages requested for it; returns the
    gap table with what is still missing."""
    root = root or run_folder(spark, "gap_ranges")
    found = stream_gap_detect(spark, tables_dir, root)
    store = ingest_feed(spark, landed_messages(spark, tables_dir), subscribed_symbols(spark, tables_dir), root, on_bar=on_bar)
    pages = tables.read_table(spark, tables_dir, tables.REST_PAGES)
    bars, record = fill_detected_gaps(found, pages)
    # Another set of pages is another part, so it never replaces what these ones brought.
    name = pages.agg(F.coalesce(F.bit_xor(F.xxhash64("page_id")), F.lit(0))).first()[0]
    added = store.merge_closed(bars, f"ranges-{name}", BACKFILL)
    table = VersionedTable(spark, f"{root}/filled_gaps", FILLED_GAPS)
    table.write(record)
    if on_bar:
        on_bar(added, -1)
    return table.read()
