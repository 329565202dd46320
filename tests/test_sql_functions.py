"""SQL table functions give what the jobs of the same purpose give, and read only the days asked for."""

import os

import pytest
from pyspark.sql import functions as F

from barsmith.plans import analytics, history, sql_functions
from barsmith.plans import expected_sql as ref

from conftest import assert_same_rows, duck


@pytest.fixture(scope="module")
def tables_dir(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    sql_functions.register_functions(spark, path)
    return path


def test_sample_statement(spark, tables_dir):
    got = sql_functions.sql_universe_bars(spark, tables_dir).withColumn("hour", F.unix_micros("hour")).collect()
    want = duck(tables_dir).sql(f"SELECT * REPLACE (epoch_us(hour) AS hour) FROM ({ref.UNIVERSE_BARS_SQL})").fetchall()
    assert got
    assert_same_rows(got, want)


@pytest.mark.parametrize("day,size", [("2025-05-29", 10), ("2025-05-10", 5), ("2025-03-12", 10), ("2024-01-01", 10)])
def test_universe_of_any_day(spark, tables_dir, day, size):
    got = spark.sql(f"SELECT * FROM universe(DATE'{day}', size => {size})").collect()
    assert_same_rows(got, analytics.build_universe(spark, tables_dir, day, size=size).collect())


@pytest.mark.parametrize("first,past", [("2025-05-26", "2025-05-30"), ("2025-05-29", None), ("2025-05-30", "2025-05-30")])
def test_bars_of_any_range(spark, tables_dir, first, past):
    end = f"DATE'{past}'" if past else "NULL"
    got = spark.sql(f"SELECT * FROM stitched_bars(DATE'{first}', {end})")
    want = history.stitch_date_range(spark, tables_dir, first, past).select(got.columns)
    assert got.count() == want.count() and got.exceptAll(want).isEmpty()
    assert got.isEmpty() == (first == past)


def test_the_bounds_of_a_call_reach_every_scan(spark, tables_dir):
    text = "SELECT count(*) FROM stitched_bars(DATE'2025-05-27', DATE'2025-05-29')"
    plan = spark.sql(text)._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    filters = [above for above, line in zip(lines, lines[1:]) if "FileScan" in line]
    assert len(filters) == 4 and all("Filter" in line and ">= 2025-05-27" in line for line in filters), plan
