"""Universe and momentum jobs against a pandas brute force of their rules."""

import datetime as dt
import math
import os

import numpy as np
import pandas as pd
import pytest

from barsmith.plans import analytics


def daily_table(tables_dir: str) -> pd.DataFrame:
    bars = pd.read_parquet(os.path.join(tables_dir, "bars_1m.parquet"), columns=["symbol", "open_time", "close", "quote_volume"])
    valid = bars["open_time"].apply(lambda x: 1900 <= x.year <= 9999)
    bars = bars[valid].copy()
    bars["date"] = bars["open_time"].dt.tz_convert("UTC").dt.date
    rows = []
    for (sym, day), g in bars.groupby(["symbol", "date"]):
        g = g.sort_values("open_time")
        closes = g.dropna(subset=["close"])
        rows.append((sym, day, g["quote_volume"].sum(min_count=1) if g["quote_volume"].notna().any() else 0.0,
                     closes["close"].iloc[-1] if len(closes) else np.nan))
    return pd.DataFrame(rows, columns=["symbol", "date", "dv", "close"])


def brute_universe(daily, as_of, lookback=20, size=10, mcd=5, min_vol=0.2):
    pool = int(size * 1.5)
    data = daily[(daily.date >= as_of - dt.timedelta(days=lookback + mcd + 5)) & (daily.date <= as_of)]
    win = data[data.date >= as_of - dt.timedelta(days=lookback)]
    wide = win.pivot(index="date", columns="symbol", values="close").sort_index()
    logret = np.log(wide / wide.shift(1))
    logret = logret.where(np.isfinite(logret))
    vol = logret.std(ddof=1) * math.sqrt(365)
    counts = logret.count()
    passing = [s for s in wide.columns if counts[s] >= 2 and vol[s] >= min_vol]
    totals = win.groupby("symbol")["dv"].sum()
    cand = sorted(passing, key=lambda s: (-totals[s], s))[:pool]
    if mcd <= 1:
        return [(s, totals[s]) for s in cand[:size]]
    recent = sorted(data.date.unique())[-mcd:]
    ranks = {}
    for day in recent:
        d = data[data.date == day].sort_values(["dv", "symbol"], ascending=[False, True])
        for i, s in enumerate(d.symbol, 1):
            ranks[(day, s)] = i
    ok = [s for s in cand if all(ranks.get((day, s), 9999) <= pool for day in recent)]
    return [(s, totals[s]) for s in sorted(ok, key=lambda s: (-totals[s], s))[:size]]


@pytest.mark.parametrize("which", ["sf0.01", "sf0.1"])
def test_build_universe_matches_brute_force(spark, which):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], which)
    daily = daily_table(tables_dir)
    for as_of in [dt.date(2025, 5, 15), dt.date(2025, 5, 29)]:
        want = brute_universe(daily, as_of)
        got = analytics.build_universe(spark, tables_dir, as_of=as_of).orderBy("symbol").collect()
        assert sorted(r.symbol for r in got) == sorted(s for s, _ in want)
        tot = dict(want)
        for r in got:
            assert math.isclose(r.total_dv, tot[r.symbol], rel_tol=1e-9)
        top = brute_universe(daily, as_of, mcd=1)
        got_top = analytics.universe_top_n(spark, tables_dir, as_of=as_of).orderBy("rank").collect()
        assert [r.symbol for r in got_top] == [s for s, _ in top]


def test_universe_history_equals_single_dates(spark):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    hist = analytics.universe_history(spark, tables_dir, first="2025-05-20", last="2025-05-24").collect()
    for day in range(20, 25):
        as_of = dt.date(2025, 5, day)
        single = {r.symbol for r in analytics.build_universe(spark, tables_dir, as_of=as_of).collect()}
        assert {r.symbol for r in hist if r.as_of == as_of} == single


def brute_signal(daily, as_of, size=20):
    members = [s for s, _ in brute_universe(daily, as_of, size=size)]
    panel = daily[(daily.symbol.isin(members)) & (daily.date >= as_of - dt.timedelta(days=24)) & (daily.date <= as_of)]
    dates = sorted(panel.date.unique(), reverse=True)
    liq = daily[(daily.date >= as_of - dt.timedelta(days=20)) & (daily.date <= as_of)].groupby("symbol")["dv"].sum() / 20.0
    rows = []
    for s in members:
        m = None
        if len(dates) >= 21:
            closes = panel[panel.symbol == s].set_index("date")["close"]
            c_last, c_base = closes.get(dates[0], np.nan), closes.get(dates[20], np.nan)
            if pd.notna(c_last) and pd.notna(c_base) and c_base != 0:
                m = c_last / c_base - 1
        if m is not None and s in liq.index:
            rows.append((s, m, liq[s]))
    sig = pd.DataFrame(rows, columns=["symbol", "m", "dv"])
    n = len(sig)
    if n == 0:
        return sig
    sig["rank"] = sig["m"].rank(method="average")
    cut = int(n * 0.3)
    sig["position"] = np.where(sig["rank"] > n - cut, 1.0, np.where(sig["rank"] <= cut, -1.0, 0.0))
    sig["weight"] = 0.0
    for side in (1.0, -1.0):
        sel = sig.position == side
        if sel.any():
            sig.loc[sel, "weight"] = side * sig.loc[sel, "dv"] / sig.loc[sel, "dv"].sum()
    return sig


def test_momentum_signal_and_backtest_match_brute_force(spark):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    daily = daily_table(tables_dir)
    as_of = dt.date(2025, 5, 29)
    want = brute_signal(daily, as_of).set_index("symbol")
    got = {r.symbol: r for r in analytics.momentum_signal(spark, tables_dir, as_of=as_of).collect()}
    assert set(got) == set(want.index)
    for s, r in got.items():
        assert math.isclose(r.momentum_20d, want.loc[s, "m"], rel_tol=1e-9)
        assert r.rank == want.loc[s, "rank"] and r.position == want.loc[s, "position"]
        assert math.isclose(r.weight, want.loc[s, "weight"], rel_tol=1e-9, abs_tol=1e-12)

    closes = daily.set_index(["symbol", "date"])["close"]
    back = {r.formation_date: r for r in analytics.momentum_backtest(spark, tables_dir, first="2025-05-20", last="2025-05-24").collect()}
    assert len(back) == 5
    for day in range(20, 25):
        f = dt.date(2025, 5, day)
        sig = brute_signal(daily, f)
        pnl, n = 0.0, 0
        for _, row in sig.iterrows():
            c0, c1 = closes.get((row.symbol, f), np.nan), closes.get((row.symbol, f + dt.timedelta(days=1)), np.nan)
            if pd.notna(c0) and pd.notna(c1) and c0 != 0:
                pnl += row.weight * (c1 / c0 - 1)
                n += 1
        assert back[f].symbols == n
        assert math.isclose(back[f].pnl, pnl, rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(back[f].gross, float(sig["weight"].abs().sum()) if len(sig) else 0.0, rel_tol=1e-9, abs_tol=1e-12)
