"""Plans prune at the scan and keep Python out of the relational jobs."""

import contextlib
import io

import pytest

from barsmith.plans import analytics, daily, history
from barsmith.streaming import expected_sql as stream_sql
from barsmith.streaming import services

from conftest import assert_same_rows, duck

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize(
    "job,needles",
    [
        (history.scan_symbol, ["GreaterThanOrEqual(date,2025-04-01)", "LessThan(date,2025-05-01)", "EqualTo(symbol,VEXAUSDT)"]),
        (analytics.hourly_vwap, ["EqualTo(symbol,VEXAUSDT)", "GreaterThanOrEqual(date,2025-05-22)"]),
        (analytics.top_dollar_volume, ["GreaterThanOrEqual(date,2025-05-28)", "LessThanOrEqual(date,2025-05-30)"]),
        (history.stitch_symbol, ["GreaterThanOrEqual(date,2025-05-27)", "LessThan(date,2025-05-30)"]),
    ],
)
def test_date_and_symbol_bounds_reach_the_scan(spark, sf_dir, job, needles):
    text = plan_text(job(spark, sf_dir))
    pushed = " ".join(line for line in text.splitlines() if line.startswith("PushedFilters"))
    for needle in needles:
        assert needle in pushed, needle


def test_projections_are_pruned(spark, sf_dir):
    text = plan_text(analytics.daily_dollar_volume(spark, sf_dir))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("taker_buy" not in line and "close_time" not in line for line in schemas)


@pytest.mark.parametrize(
    "job",
    [
        analytics.daily_dollar_volume,
        analytics.bar_returns,
        analytics.rolling_volatility,
        analytics.symbol_summary,
        analytics.build_universe,
        analytics.momentum_signal,
        history.stitch_cross_section,
        history.latest_rows,
        daily.conform_schema,
        daily.live_daily_bars,
    ],
)
def test_relational_jobs_run_without_python(spark, sf_dir, job):
    text = plan_text(job(spark, sf_dir))
    assert not any(node in text for node in PYTHON_NODES)


def test_wide_matrix_holds_every_stored_cell(spark, sf_dir):
    cells = {(r.date, s): v for r in analytics.wide_matrix(spark, sf_dir).collect() for s, v in r["values"].items()}
    stored = duck(sf_dir).sql(
        "SELECT date, symbol, close FROM daily_store WHERE date BETWEEN DATE '2025-05-01' AND DATE '2025-05-28'"
    ).fetchall()
    assert cells == {(day, symbol): close for day, symbol, close in stored} and cells


def test_user_sql_reads_the_stored_tables(spark, sf_dir):
    text = "SELECT symbol, count(*) AS n FROM live_bars WHERE num_trades >= :least GROUP BY symbol"
    got = history.sql_query(spark, sf_dir, text, {"least": 2}).collect()
    assert_same_rows(got, duck(sf_dir).sql(text.replace(":least", "2")).fetchall())
    assert got


def test_hooks_receive_all_ticks_closed_bars_and_backfilled_bars(spark, sf_dir):
    calls = services.stream_hooks(spark, sf_dir).collect()

    def count(sql: str) -> int:
        return duck(sf_dir).sql(f"SELECT count(*) FROM ({sql})").fetchall()[0][0]

    assert sum(r.rows for r in calls if r.hook == "tick") == count(stream_sql.STREAM_TICKS_SQL)
    assert sum(r.rows for r in calls if r.hook == "bar" and r.batch_id >= 0) == count(stream_sql.CLOSED_BARS_SQL)
    assert sum(r.rows for r in calls if r.batch_id == -1) == count(stream_sql.BACKFILLED_BARS_SQL) > 0
