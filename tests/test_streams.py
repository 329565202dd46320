"""Streaming services end where a batch statement over all landed messages ends."""

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from barsmith.streaming import expected_sql as ref
from barsmith.streaming import alerts, services

from conftest import assert_same_rows, duck


def compare(got, sql, tables_dir):
    con = duck(tables_dir)
    rel = con.sql(sql)
    assert [c.lower() for c in got.columns] == [c.lower() for c in rel.columns], (got.columns, rel.columns)
    stamps = [f.name for f in got.schema.fields if f.dataType.typeName() == "timestamp"]
    got = got.withColumns({c: F.unix_micros(c) for c in stamps})
    if stamps:
        replaced = ", ".join(f'epoch_us("{c}") AS "{c}"' for c in stamps)
        rel = con.sql(f"SELECT * REPLACE ({replaced}) FROM ({sql})")
    assert_same_rows(got.collect(), rel.fetchall())


def test_stream_over_several_files_and_a_restart(spark, sf_dir, tmp_path):
    """Messages landed as several files, shuffled across them, processed in
    two runs that share a checkpoint, end as the batch statement does."""
    table = pq.read_table(os.path.join(sf_dir, "ticks.parquet"))
    n = table.num_rows
    order = sorted(range(n), key=lambda i: (i * 7919) % n)
    landing = tmp_path / "landing"
    landing.mkdir()
    parts = 5
    for p in range(parts):
        pq.write_table(table.take(order[p::parts]), landing / f"part-{p}.parquet")
    root = str(tmp_path / "store")
    subscribed = services.subscribed_symbols(spark, sf_dir)
    from barsmith.streaming import feed

    first = feed.tick_stream(spark, str(landing), "part-[0-2].parquet", files_per_batch=1)
    services.ingest_feed(spark, first, subscribed, root)
    for p in range(3, parts):
        shutil.copy(landing / f"part-{p}.parquet", landing / f"late-{p}.parquet")
    second = feed.tick_stream(spark, str(landing), "*-[0-4].parquet", files_per_batch=2)
    store = services.ingest_feed(spark, second, subscribed, root)
    compare(store.closed().select(*services.CLOSED_COLUMNS), ref.CLOSED_BARS_SQL, sf_dir)


@pytest.mark.parametrize("which", ["sf0.01", "sf0.1"])
def test_stream_provisional_close(spark, which):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], which)
    compare(services.stream_provisional_close(spark, tables_dir), ref.STREAM_PROVISIONAL_SQL, tables_dir)


def test_close_fires_by_the_clock_once_and_keeps_early_bars_read_late(spark, sf_dir, tmp_path):
    """The later messages come first, none comes at the cutoff, and a restart doesn't fire again."""
    import datetime as dt
    import time

    tables_dir = tmp_path / "tables"
    (tables_dir / "ticks.parquet").mkdir(parents=True)
    ticks = pq.read_table(f"{sf_dir}/ticks.parquet").sort_by([("received_at", "descending")])
    half = len(ticks) // 2
    pq.write_table(ticks.slice(0, half), tables_dir / "ticks.parquet" / "a.parquet")
    pq.write_table(ticks.slice(half), tables_dir / "ticks.parquet" / "b.parquet")
    os.utime(tables_dir / "ticks.parquet" / "a.parquet", (1, 1))
    day = dt.date(2025, 5, 30)
    subscribed = services.subscribed_symbols(spark, sf_dir)
    root, daily = str(tmp_path / "store"), str(tmp_path / "daily")
    cutoff = dt.datetime(2025, 5, 30, 22, tzinfo=dt.timezone.utc)
    closer = services.ProvisionalCloser(spark, root, daily, day, cutoff)
    from barsmith.streaming import feed

    messages = feed.tick_stream(spark, str(tables_dir / "ticks.parquet"), files_per_batch=1)
    services.ingest_feed(spark, messages, subscribed, root, after_batch=closer.on_batch)
    assert not os.path.exists(closer.marker_path)  # messages after the cutoff alone don't fire it
    timer = closer.start_timer(grace_seconds=0)
    for _ in range(120):
        if os.path.exists(closer.marker_path):
            break
        timer.awaitTermination(1)
    timer.stop()
    early = services.feed.subscribed_snapshots(spark.read.parquet(f"{sf_dir}/ticks.parquet"), subscribed).where(
        (F.col("received_at") < F.lit(cutoff)) & (F.to_date("open_time") == F.lit(day))
    )
    expected = {r.symbol: r.bar for r in early.groupBy("symbol").agg(F.max("open_time").alias("bar")).collect()}
    assert expected and {r.symbol: r.last_bar for r in closer.published().collect()} == expected
    assert closer.fire() is False
    again = closer.start_timer(grace_seconds=0)
    time.sleep(5)
    again.stop()
    assert again.exception() is None and closer.published().count() == len(expected)


def test_provisional_close_writes_when_fresh(spark, tmp_path):
    """With a clock just after the newest live bar the day is published."""
    import datetime as dt

    from barsmith.plans import daily
    from barsmith.sources.store import read_or_empty
    from barsmith import schemas

    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    live = daily.live_rows(spark, tables_dir)
    newest = live.agg(F.max("open_time")).first()[0].replace(tzinfo=dt.timezone.utc)
    path = daily.seed_daily_table(spark, tables_dir, "provisional_test", newest.date(), newest.date())
    rows = daily.publish_provisional(live, path, newest.date(), newest + dt.timedelta(minutes=5))
    got = rows.collect()
    assert got and all(r.written and r.provisional for r in got)
    table = read_or_empty(spark, path, schemas.DAILY).where(F.col("date") == F.lit(newest.date()))
    assert table.count() == len(got) and table.where("provisional").count() == len(got)
    skipped = daily.publish_provisional(live, path, newest.date(), newest + dt.timedelta(minutes=11)).collect()
    assert len(skipped) == 1 and skipped[0].written is False


def test_gap_table_replaces_the_gaps_of_the_symbols_it_hears_of(spark, tmp_path):
    from barsmith.streaming.gaps import GAP_SCHEMA, GapTable

    table = GapTable(spark, str(tmp_path / "gaps"))
    table(spark.createDataFrame([("A", 100, 200, 1), ("A", 300, 400, 1), ("B", 10, 20, 1), ("C", 5, 6, 1)], GAP_SCHEMA), 0)
    # A's second gap was filled by a late bar, and so was C's only one.
    second = spark.createDataFrame([("A", 100, 200, 1), ("C", -1, -1, 0)], GAP_SCHEMA)
    table(second, 1)
    table(second, 1)  # a replayed batch changes nothing
    assert sorted((r.symbol, r.gap_start_ms) for r in table.read().collect()) == [("A", 100), ("B", 10)]


def test_gap_table_keeps_only_recent_versions_it_wrote(spark, tmp_path):
    from barsmith.streaming.gaps import GAP_SCHEMA, GapTable

    table = GapTable(spark, str(tmp_path / "gaps"))
    for batch in range(5):
        table(spark.createDataFrame([("A", 100 + batch, 200 + batch, 1)], GAP_SCHEMA), batch)
    versions = sorted(p.name for p in (tmp_path / "gaps" / "active").iterdir() if p.name.startswith("batch_id="))
    assert versions == ["batch_id=3", "batch_id=4"]
    assert [(r.symbol, r.gap_start_ms) for r in table.read().collect()] == [("A", 104)]


class HeldState:
    """Stands in for the state that Spark keeps for a symbol."""

    exists = False

    def update(self, value):
        self.exists, self.get = True, value


@pytest.mark.parametrize("batches", [1, 2, 7])
def test_gaps_of_any_length_are_found_in_any_order_and_batching(batches):
    import numpy as np
    import pandas as pd

    from barsmith.streaming.gaps import track_gaps

    minute, day = 60_000, 1440
    # Bars, a gap of an hour, five days of bars, an outage of four days, more bars.
    minutes = np.concatenate([np.arange(30), np.arange(90, 90 + 5 * day), np.arange(90 + 9 * day, 120 + 9 * day)])
    order = np.random.default_rng(batches).permutation(np.append(minutes, minutes[:40]))
    state = HeldState()
    for part in np.array_split(order, batches):
        bars = pd.DataFrame({"open_ms": part * minute, "close_ms": part * minute + minute - 1})
        out = list(track_gaps(("A",), iter([bars]), state))[0]
    assert out[["gap_start_ms", "gap_end_ms", "missing_bars"]].values.tolist() == [
        [30 * minute, 90 * minute, 60], [(90 + 5 * day) * minute, (90 + 9 * day) * minute, 4 * day]
    ]


def test_tick_table_may_be_a_folder_of_files(spark, sf_dir, tmp_path):
    """The feed reads the same messages from one file and from a folder of several."""
    import pyarrow.parquet as pq

    for name in ("instruments", "live_bars"):
        shutil.copy(f"{sf_dir}/{name}.parquet", tmp_path / f"{name}.parquet")
    ticks = pq.read_table(f"{sf_dir}/ticks.parquet")
    folder = tmp_path / "ticks.parquet"
    folder.mkdir()
    for k in range(3):
        pq.write_table(ticks.slice(k * (len(ticks) // 3 + 1), len(ticks) // 3 + 1), folder / f"part-{k}.parquet")
    got = services.live_feed_ingest(spark, str(tmp_path))
    assert got.count() > 0
    compare(got, ref.CLOSED_BARS_SQL, sf_dir)


def live_bar(symbol, day, minute, trades=1):
    import datetime as dt

    at = dt.datetime(2025, 5, day, 0, minute, tzinfo=dt.timezone.utc)
    return (symbol, at, at, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, trades, 1.0, 1.0)


def test_hooks_see_every_bar_when_a_batch_dies_after_the_store_write(spark, sf_dir, tmp_path):
    """The batch that failed is repeated, with the same bars for what follows the store."""
    root = str(tmp_path / "store")
    messages, subscribed = services.landed_messages(spark, sf_dir), services.subscribed_symbols(spark, sf_dir)

    def dies(bars, batch_id):
        raise RuntimeError("made up for the test")

    with pytest.raises(Exception, match="made up for the test"):
        services.ingest_feed(spark, messages, subscribed, root, on_bar=dies)
    seen = []
    store = services.ingest_feed(spark, messages, subscribed, root, on_bar=lambda bars, _: seen.append(bars.count()))
    assert sum(seen) == store.closed().count() > 0
    compare(store.closed().select(*services.CLOSED_COLUMNS), ref.CLOSED_BARS_SQL, sf_dir)


def test_gaps_close_when_pages_land_later(spark, sf_dir, tmp_path):
    """Pages that land after the first run settle its gaps, and only they are read and handed to the hook."""
    tables_dir, root = tmp_path / "tables", str(tmp_path / "store")
    tables_dir.mkdir()
    for name in ("instruments", "ticks"):
        shutil.copy(f"{sf_dir}/{name}.parquet", tables_dir / f"{name}.parquet")
    pages = pq.read_table(f"{sf_dir}/rest_pages.parquet")
    landing = tables_dir / "rest_pages.parquet"
    landing.mkdir()
    pq.write_table(pages.slice(0, 1), landing / "first.parquet")
    before = services.stream_open_gaps(spark, str(tables_dir), root).collect()
    pq.write_table(pages.slice(1), landing / "second.parquet")
    added = []
    after = services.stream_open_gaps(spark, str(tables_dir), root, on_bar=lambda bars, _: added.append(bars.count()))
    assert sum(r.open_minutes for r in before) > after.agg(F.sum("open_minutes")).first()[0] and sum(added) > 0
    compare(after, ref.OPEN_GAPS_SQL, sf_dir)
    from barsmith.streaming.live_store import LiveStore

    filled = LiveStore(spark, root).closed().where("source = 'backfill'").select(*services.CLOSED_COLUMNS)
    compare(filled, ref.BACKFILLED_BARS_SQL, sf_dir)


def test_a_replacement_that_stopped_half_way_is_carried_out_again(spark, tmp_path):
    from barsmith import schemas
    from barsmith.streaming.live_store import LiveStore

    store = LiveStore(spark, str(tmp_path))
    bars = lambda *rows: spark.createDataFrame(list(rows), schemas.LIVE_BAR)
    store.merge_closed(bars(live_bar("A", 1, 1), live_bar("A", 2, 1)), "batch-0")
    put = LiveStore._put

    def dies(self, rows):
        shutil.move(tmp_path / "live_bars" / "date=2025-05-01", tmp_path / "lost")
        raise RuntimeError("made up for the test")

    LiveStore._put = dies
    try:
        with pytest.raises(RuntimeError):
            store.merge_closed(bars(live_bar("A", 1, 2)), "batch-1")
    finally:
        LiveStore._put = put
    again = LiveStore(spark, str(tmp_path))
    assert again.merge_closed(bars(live_bar("A", 1, 2)), "batch-1").count() == 1
    assert sorted((r.date.day, r.open_time.minute) for r in again.closed().collect()) == [(1, 1), (1, 2), (2, 1)]


def test_a_batch_replaces_only_the_hours_of_its_bars(spark, tmp_path):
    from barsmith import schemas
    from barsmith.streaming.live_store import LiveStore

    store = LiveStore(spark, str(tmp_path))
    store.merge_closed(spark.createDataFrame([live_bar("A", 1, 1), live_bar("A", 2, 1)], schemas.LIVE_BAR), "batch-0")
    files = lambda day: {p.name for p in (tmp_path / "live_bars" / f"date=2025-05-0{day}").glob("hour=*/*.parquet")}
    first, second = files(1), files(2)
    better = store.merge_closed(spark.createDataFrame([live_bar("A", 2, 1, trades=9)], schemas.LIVE_BAR), "batch-1")
    assert better.count() == 1 and files(1) == first and files(2) != second
    assert spark.read.parquet(str(tmp_path / "live_bars")).count() == 2


def test_alerts_are_delivered_once_and_corrected_by_late_bars(spark, tmp_path):
    class Recorder:
        """User code that writes what it is handed to a file per partition and epoch."""

        def __init__(self, folder):
            self.folder = folder

        def open(self, partition, epoch):
            self.file = open(f"{self.folder}/{epoch}-{partition}", "w")
            return True

        def process(self, row):
            self.file.write(f"{row.symbol} {row.open_time:%d %H:%M} {row.move:.2f}\n")

        def close(self, error):
            self.file.close()

    from barsmith import schemas
    from barsmith.streaming.live_store import LiveStore

    def bar(minute, close):
        values = list(live_bar("A", 1, minute))
        values[schemas.LIVE_BAR_COLUMNS.index("close")] = close
        return tuple(values)

    store = LiveStore(spark, str(tmp_path / "store"))
    book = alerts.AlertBook(spark, store)
    (tmp_path / "seen").mkdir()

    def add(part, *bars):
        added = store.merge_closed(spark.createDataFrame(list(bars), schemas.LIVE_BAR), f"batch-{part}")
        book.on_bars("feed", added, part)
        alerts.deliver(spark, book, Recorder(str(tmp_path / "seen")))
        seen = sorted(line for f in (tmp_path / "seen").iterdir() if not f.name.startswith(".") for line in f.read_text().splitlines())
        return {r.open_time.minute: (r.base_time.minute, round(r.move, 2)) for r in book.read().collect()}, seen

    book_now, seen = add(0, bar(20, 100.0), bar(30, 110.0), bar(46, 111.0))
    assert book_now == {30: (20, 0.1)} and len(seen) == 1
    # A late bar becomes the base of the one that rose, which then has not moved, and of none other.
    book_now, seen = add(1, bar(15, 110.0))
    assert book_now == {20: (15, -0.09)} and len(seen) == 2
    assert add(1, bar(15, 110.0)) == (book_now, seen)


def test_trimmed_store_is_the_same_however_late_bars_come(spark, tmp_path):
    import datetime as dt

    from barsmith import schemas
    from barsmith.streaming.live_store import LiveStore

    held = spark.createDataFrame([("A", dt.date(2025, 5, 1))], "symbol string, date date")
    bars = [live_bar("A", 1, 1), live_bar("A", 1, 2), live_bar("A", 2, 0), live_bar("A", 2, 1), live_bar("B", 1, 0)]
    results = []
    for name, parts in {"once": [bars], "late": [bars[1:4], [bars[0], bars[1]], bars[4:]]}.items():
        store = LiveStore(spark, str(tmp_path / name))
        for i, part in enumerate(parts):
            store.merge_closed(spark.createDataFrame(part, schemas.LIVE_BAR), f"batch-{i}")
            store.trim(3, held, dt.date(2025, 5, 3))
        results.append(sorted((r.symbol, str(r.date), r.open_time.minute) for r in store.closed().collect()))
    # A keeps its three newest bars, of which history holds one; B's day is not in history.
    assert results[0] == results[1] == [("A", "2025-05-02", 0), ("A", "2025-05-02", 1), ("B", "2025-05-01", 0)]


def test_unfinished_versions_are_not_read(spark, tmp_path):
    from barsmith.sources.store import VersionedTable

    table = VersionedTable(spark, str(tmp_path / "table"), spark.range(0).schema)
    for n in (1, 2, 3, 4):
        table.write(spark.range(n))
    (tmp_path / "table" / "version=9").mkdir()
    assert table.read().count() == 4
    assert sorted(p.name for p in (tmp_path / "table").iterdir()) == ["version=2", "version=3", "version=9"]
