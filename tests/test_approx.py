"""Sketch-based statistics stay within their promised rank error."""

import math
import os

import numpy as np
import pandas as pd

from barsmith.plans import analytics, history


def rank_ok(values: np.ndarray, v: float, q: float, tol: float = 0.01) -> bool:
    n = len(values)
    below = int(np.sum(values < v))
    upto = int(np.sum(values <= v))
    target = math.ceil(q * n)
    lo, hi = below + 1, upto
    slack = tol * n
    return upto > below and not (hi < target - slack or lo > target + slack)


def valid_bars(tables_dir):
    bars = pd.read_parquet(os.path.join(tables_dir, "bars_1m.parquet"))
    keep = bars["open_time"].apply(lambda x: 1900 <= x.year <= 9999)
    return bars[keep]


def test_approx_bar_quantiles_ranks(spark, sf_dir):
    bars = valid_bars(sf_dir)
    got = analytics.approx_bar_quantiles(spark, sf_dir).collect()
    assert got
    for r in got:
        vals = bars.loc[bars.symbol == r.symbol, "quote_volume"].dropna().to_numpy()
        assert r.n == len(vals)
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert rank_ok(vals, r[name], q), (r.symbol, name)


def test_approx_describe_ranks_and_exact_moments(spark, sf_dir):
    bars = pd.read_parquet(os.path.join(sf_dir, "bars_1m.parquet"))
    got = {r.column: r for r in analytics.approx_describe_bars(spark, sf_dir).collect()}
    for col in ["open", "high", "low", "close", "volume"]:
        vals = bars[col].dropna().to_numpy()
        r = got[col]
        assert r["count"] == len(vals)
        assert math.isclose(r["mean"], float(vals.mean()), rel_tol=1e-9)
        assert r["min"] == vals.min() and r["max"] == vals.max()
        for name, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            assert rank_ok(vals, r[name], q), (col, name)


def test_active_symbols_are_exact_here(spark, sf_dir):
    got = {r.date: r.symbols for r in analytics_active(spark, sf_dir)}
    bars = valid_bars(sf_dir)
    days = bars.assign(d=bars.open_time.dt.tz_convert("UTC").dt.date)[["d", "symbol"]]
    from barsmith.sources import tables, ticks

    snaps = ticks.parse_ticks(tables.read_table(spark, sf_dir, "ticks")).select("symbol", "open_time").toPandas()
    snaps = snaps.dropna(subset=["open_time"])
    live = pd.DataFrame({"d": pd.to_datetime(snaps.open_time).dt.date, "symbol": snaps.symbol})
    both = pd.concat([days, live]).drop_duplicates()
    want = both.groupby("d").size().to_dict()
    assert got == want


def analytics_active(spark, sf_dir):
    from barsmith.streaming import services

    return services.approx_active_symbols(spark, sf_dir).collect()


def test_history_scans_stay_unchanged(spark, sf_dir):
    assert history.filter_valid_dates(spark, sf_dir).count() == len(valid_bars(sf_dir))


def test_quartiles_are_exact_and_every_column_has_a_row(spark):
    import numpy as np

    from barsmith.operators import stats

    draw = np.random.default_rng(5)
    skewed = np.where(draw.random(30_000) < 0.4, 7.0, np.round(draw.lognormal(2, 2, 30_000), 2))
    rows = spark.createDataFrame([(float(v), None) for v in skewed], "price double, empty double")
    got = {r["column"]: r for r in stats.describe(rows, ["price", "empty"]).collect()}
    price = got["price"]
    assert np.allclose([price.p25, price.p50, price.p75], np.quantile(skewed, [0.25, 0.5, 0.75]), rtol=1e-12)
    assert got["empty"]["count"] == 0 and got["empty"].p50 is None
    assert {r["column"] for r in stats.approx_describe(rows, ["price", "empty"]).collect()} == {"price", "empty"}
