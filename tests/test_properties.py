"""Laws the jobs keep: rollups compose, reruns change nothing, layout round trips."""

import json
import os
import re

from pyspark.sql import functions as F

from barsmith import schemas
from barsmith.clock import SNAPSHOT_CLOCK
from barsmith.operators import rollups
from barsmith.plans import daily, history
from barsmith.sources import tables
from barsmith.sources.store import read_or_empty

from conftest import assert_same_rows


def test_thirty_minute_bars_roll_up_to_the_daily_bars(spark, sf_dir):
    bars = tables.read_history(spark, sf_dir)
    via_buckets = rollups.rollup_to_days(rollups.resample_bars(bars, 30))
    direct = rollups.daily_bars(bars)
    assert_same_rows(via_buckets.collect(), direct.collect(), rel=1e-12)


def test_daily_bars_do_not_depend_on_partitioning_or_order(spark, sf_dir):
    bars = tables.read_history(spark, sf_dir)
    one = rollups.daily_bars(bars.coalesce(1)).collect()
    many = rollups.daily_bars(bars.repartition(7, F.rand(seed=5)).sortWithinPartitions(F.desc("open_time"))).collect()
    assert_same_rows(one, many, rel=1e-12)


def test_upsert_twice_equals_once(spark, sf_dir):
    path = daily.seed_daily_table(spark, sf_dir, "upsert_law")
    bars = tables.read_history(spark, sf_dir)
    daily.upsert_daily_table(bars, path, SNAPSHOT_CLOCK.yesterday, 14)
    once = read_or_empty(spark, path, schemas.DAILY).collect()
    daily.upsert_daily_table(bars, path, SNAPSHOT_CLOCK.yesterday, 14)
    twice = read_or_empty(spark, path, schemas.DAILY).collect()
    assert_same_rows(once, twice, rel=0)


def test_upsert_keeps_provisional_rows_without_fresh_data(spark, sf_dir):
    path = daily.seed_daily_table(spark, sf_dir, "upsert_provisional")
    before = {(r.date, r.symbol) for r in read_or_empty(spark, path, schemas.DAILY).where("provisional").collect()}
    assert before
    daily.upsert_daily_table(tables.read_history(spark, sf_dir), path, SNAPSHOT_CLOCK.yesterday, 14)
    after = {(r.date, r.symbol): r.provisional for r in read_or_empty(spark, path, schemas.DAILY).collect()}
    first, last = SNAPSHOT_CLOCK.yesterday.replace(day=16), SNAPSHOT_CLOCK.yesterday
    fresh = {
        (r.date, r.symbol)
        for r in rollups.daily_bars(tables.read_history(spark, sf_dir)).collect()
        if first <= r.date <= last
    }
    for key in before:
        assert after[key] is (key not in fresh)


def test_repair_twice_changes_nothing_and_dates_line_up(spark, sf_dir):
    bars = tables.read_history(spark, sf_dir)
    once = history.repair_timestamps(bars).drop("_fixed")
    twice = history.repair_timestamps(once)
    assert twice.where("_fixed").count() == 0
    assert once.where(F.to_date("open_time") != F.col("date")).count() == 0
    fixed = history.repair_timestamps(bars).where("_fixed")
    assert fixed.count() > 0
    step = F.unix_millis("close_time") - F.unix_millis("open_time")
    assert fixed.where(step != 59_999).count() == 0


def test_export_json_records(spark, sf_dir):
    rows = history.export_json(spark, sf_dir).collect()
    assert rows
    iso = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$")
    keys = [
        "open_time", "close_time", "open", "high", "low", "close", "volume", "quote_volume", "num_trades",
        "taker_buy_base_volume", "taker_buy_quote_volume",
    ]
    stitched = {r.open_time: r for r in history.stitch_symbol(spark, sf_dir).collect()}
    for r in rows:
        rec = json.loads(r.record)
        assert list(rec) == keys
        assert iso.match(rec["open_time"]) and iso.match(rec["close_time"])
        src = stitched[r.open_time]
        for k in keys[2:]:
            assert rec[k] == src[k]


def test_path_layout_round_trip(spark, sf_dir, tmp_path):
    bars = tables.read_history(spark, sf_dir).where(F.col("date") >= "2025-05-20")
    root = str(tmp_path / "layout")
    history.write_path_layout(bars, root)
    back = history.read_path_layout(spark, root).select(*schemas.HISTORY_COLUMNS)
    stamps = ["open_time", "close_time"]
    as_us = {c: F.unix_micros(c) for c in stamps}
    assert_same_rows(back.withColumns(as_us).collect(), bars.withColumns(as_us).collect(), rel=0)
    files = [f for _, _, fs in os.walk(root) for f in fs if f.endswith(".parquet")]
    assert files


def test_upsert_without_a_table_is_a_full_build(spark, sf_dir, tmp_path):
    path = str(tmp_path / "daily")
    bars = tables.read_history(spark, sf_dir)
    daily.upsert_daily_table(bars, path, SNAPSHOT_CLOCK.yesterday, 14)
    got = read_or_empty(spark, path, schemas.DAILY).collect()
    assert_same_rows(got, rollups.daily_bars(bars).collect(), rel=0)
