"""Operators on small rows built here, checked against brute force or by hand."""

import datetime as dt
import io
import math
import os
import re
import zipfile

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from barsmith.functions.epochs import epoch_to_timestamp
from barsmith.operators import momentum, returns, sequence, symbol_map
from barsmith.sources import listings, ticks

UTC = dt.timezone.utc


def minute(day: int, m: int) -> dt.datetime:
    return dt.datetime(2025, 5, day, tzinfo=UTC) + dt.timedelta(minutes=m)


@pytest.fixture()
def sparse_bars(spark):
    """Three symbols; one has most rows, one has sparse days and a null close."""
    rows = []
    for d in range(1, 6):
        for m in range(0, 60, 1):
            rows.append(("HOT", minute(d, m), float(100 + d + m % 7)))
        if d % 2:
            rows.append(("THIN", minute(d, 5), float(10 + d)))
    rows.append(("ONE", minute(3, 0), 5.0))
    rows.append(("THIN", minute(4, 10), None))
    df = spark.createDataFrame(rows, "symbol string, open_time timestamp, close double")
    return df.withColumn("date", F.to_date("open_time"))


def test_previous_values_match_plain_lag(sparse_bars):
    got = sequence.previous_values(sparse_bars, ["close"]).select("symbol", "open_time", "prev_close", "prev_open_time")
    w = Window.partitionBy("symbol").orderBy("open_time")
    want = sparse_bars.select(
        "symbol", "open_time", F.lag("close").over(w).alias("prev_close"), F.lag("open_time").over(w).alias("prev_open_time")
    )
    assert sorted(got.collect()) == sorted(want.collect())


def test_rolling_with_small_chunks_matches_plain_window(sparse_bars):
    def aggs(w):
        return [F.stddev_samp("close").over(w).alias("sd"), F.count("close").over(w).alias("n")]

    got = sequence.rolling(sparse_bars, 20, aggs, chunk_rows=25).select("symbol", "open_time", "sd", "n")
    w = Window.partitionBy("symbol").orderBy("open_time").rowsBetween(-19, 0)
    want = sparse_bars.select("symbol", "open_time", *aggs(w))
    g = {(r.symbol, r.open_time): (r.sd, r.n) for r in got.collect()}
    e = {(r.symbol, r.open_time): (r.sd, r.n) for r in want.collect()}
    assert g.keys() == e.keys()
    for k in e:
        assert g[k][1] == e[k][1]
        if e[k][0] is None:
            assert g[k][0] is None
        else:
            assert math.isclose(g[k][0], e[k][0], rel_tol=1e-9)


def test_latest_n_matches_plain_row_number(sparse_bars):
    got = sequence.latest_n(sparse_bars, 7).select("symbol", "open_time", "rn")
    w = Window.partitionBy("symbol").orderBy(F.col("open_time").desc())
    want = sparse_bars.select("symbol", "open_time", F.row_number().over(w).alias("rn")).where("rn <= 7")
    assert sorted(got.collect()) == sorted(want.collect())


def test_epochs_in_ms_and_us_give_the_same_instant(spark):
    df = spark.createDataFrame([(1704067200000,), (1704067200000000,), (1704067200123999,)], "e long")
    got = [r[0] for r in df.select(epoch_to_timestamp(F.col("e"))).collect()]
    assert got[0] == got[1] == dt.datetime(2024, 1, 1)
    assert got[2] == dt.datetime(2024, 1, 1, 0, 0, 0, 123000)


def test_parse_ticks_keeps_wrapped_and_bare_messages(spark):
    k = '"k":{"t":1704067200000,"T":1704067259999,"s":"AAAUSDT","o":"1","h":"2","l":"0.5","c":"1.5","v":"10","q":"15","n":4,"V":"6","Q":"9","x":true}'
    # Made-up messages for the test: wrapped, bare, truncated, without k, with a key missing.
    rows = [
        (1, f'{{"stream":"aaausdt@kline_1m","data":{{"e":"kline","s":"AAAUSDT",{k}}}}}'),
        (2, f'{{"e":"kline","s":"AAAUSDT",{k}}}'),
        (3, '{"e":"kline","s":"AAAUSDT","k":{"t":17040'),
        (4, '{"result":null,"id":1}'),
        (5, '{"e":"kline","k":{"t":1704067200000,"s":"AAAUSDT"}}'),
    ]
    msgs = spark.createDataFrame(rows, "msg_id long, payload string").withColumn("received_at", F.current_timestamp())
    parsed = ticks.parse_ticks(msgs).orderBy("msg_id").collect()
    assert [r.msg_id for r in parsed] == [1, 2]
    assert parsed[0].open_time == dt.datetime(2024, 1, 1) and parsed[0].is_closed is True
    assert parsed[0].num_trades == 4 and parsed[0].taker_buy_quote_volume == 9.0
    reasons = {r.msg_id: r.reject_reason for r in ticks.rejected_ticks(msgs).collect()}
    assert reasons == {3: "invalid_json", 4: "no_kline", 5: "missing_field"}


def _zip(name: str, text: str) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr(name, text)
    return buf.getvalue()


def test_symbol_map_prefers_multiplier_contract(spark):
    listed = spark.createDataFrame([("1000PEPEUSDT",), ("KAITOUSDT",), ("KUSDT",), ("PEPEUSDT",)], "symbol string")
    # Made-up coin list body for the test, with padding, case and repeats.
    lists = spark.createDataFrame([(" kpepe, KAITO\tK ,, NOPE kpepe PEPE",)], "body string")
    coins = listings.coin_names(lists)
    got = {r.coin: (r.symbol, r.matched, r.reverse_coin) for r in symbol_map.build_symbol_map(coins, listed).collect()}
    assert got == {
        "KPEPE": ("1000PEPEUSDT", True, "KPEPE"),
        "KAITO": ("KAITOUSDT", True, "KAITO"),
        "K": ("KUSDT", True, "K"),
        "NOPE": (None, False, None),
        "PEPE": ("PEPEUSDT", True, "PEPE"),
    }


def test_eligible_listings_drop_dated_halted_other_quote_and_non_ascii(spark):
    rows = [
        ("AAAUSDT", "USDT", "TRADING", "PERPETUAL"),
        ("BBBUSDT_250926", "USDT", "TRADING", "CURRENT_QUARTER"),
        ("CCCUSDT", "USDT", "SETTLING", "PERPETUAL"),
        ("DDDUSDC", "USDC", "TRADING", "PERPETUAL"),
        ("龍USDT", "USDT", "TRADING", "PERPETUAL"),
        ("E-USDT", "USDT", "TRADING", "PERPETUAL"),
        ("FFFUSDT", None, None, ""),
    ]
    df = spark.createDataFrame(rows, "symbol string, quote_asset string, status string, contract_type string")
    assert [r.symbol for r in listings.eligible_symbols(df).collect()] == ["AAAUSDT"]


def test_momentum_ranks_average_ties_and_weights(spark):
    scores = spark.createDataFrame(
        [(dt.date(2025, 5, 1), f"S{i}", m, 1.0 + i) for i, m in enumerate([0.1, 0.2, 0.2, 0.3])],
        "as_of date, symbol string, momentum_20d double, avg_daily_dv double",
    )
    ranks = {r.symbol: r.rank for r in momentum.long_short(scores).collect()}
    assert ranks == {"S0": 1.0, "S1": 2.5, "S2": 2.5, "S3": 4.0}

    ten = spark.createDataFrame(
        [(dt.date(2025, 5, 1), f"S{i}", float(i), 10.0 + i) for i in range(10)],
        "as_of date, symbol string, momentum_20d double, avg_daily_dv double",
    )
    w = momentum.long_short(ten)
    exp = momentum.exposure(w).first()
    assert (exp.longs, exp.shorts) == (3, 3)
    assert math.isclose(exp.gross, 2.0) and math.isclose(exp.net, 0.0, abs_tol=1e-12)

    three = ten.where("momentum_20d < 3")
    assert all(r.weight == 0.0 for r in momentum.long_short(three).collect())


def test_correlation_matches_pandas_pairwise(spark):
    import numpy as np

    rng = np.random.default_rng(7)
    rows = []
    for d in range(12):
        for s in ["A", "B", "C", "FLAT"]:
            if s == "C" and d % 3 == 0:
                continue
            value = 0.0 if s == "FLAT" else float(rng.normal(0, 0.02))
            rows.append((dt.date(2025, 5, 1) + dt.timedelta(days=d), s, value))
    df = spark.createDataFrame(rows, "date date, symbol string, ret double")
    got = {(r.symbol_a, r.symbol_b): (r.n, r.corr) for r in returns.return_correlation(df, dates_per_block=5).collect()}
    wide = pd.DataFrame(rows, columns=["date", "symbol", "ret"]).pivot(index="date", columns="symbol", values="ret")
    corr = wide.corr()
    for a, b in [("A", "B"), ("A", "C"), ("B", "C")]:
        n, c = got[(a, b)]
        assert n == int(wide[[a, b]].dropna().shape[0])
        assert c == round(float(corr.loc[a, b]), 2)
    assert got[("A", "FLAT")][1] is None


def test_correlation_does_not_depend_on_the_grouping_of_symbols(spark):
    import numpy as np

    rng = np.random.default_rng(1)
    days = [dt.date(2025, 5, 1) + dt.timedelta(days=d) for d in range(20)]
    rows = [(d, f"S{k}", float(rng.normal())) for d in days for k in range(15) if rng.random() < 0.8]
    df = spark.createDataFrame(rows, "date date, symbol string, ret double")
    whole = sorted(returns.return_correlation(df, symbol_groups=1).collect())
    assert len(whole) == 15 * 14 // 2 and all(r.symbol_a < r.symbol_b for r in whole)
    assert sorted(returns.return_correlation(df, dates_per_block=7, symbol_groups=4).collect()) == whole


def test_calendar_returns_leave_holes_null(spark):
    rows = [
        ("A", dt.date(2025, 5, 1), 10.0), ("A", dt.date(2025, 5, 2), 11.0), ("A", dt.date(2025, 5, 3), 12.1),
        ("B", dt.date(2025, 5, 1), 20.0), ("B", dt.date(2025, 5, 3), 22.0),
    ]
    df = spark.createDataFrame(rows, "symbol string, date date, close double")
    got = {(r.date.day, r.symbol): r.ret for r in returns.daily_returns(df).collect()}
    assert math.isclose(got[(2, "A")], 0.1) and math.isclose(got[(3, "A")], 0.1)
    assert got[(2, "B")] is None and got[(3, "B")] is None


def test_exact_quantiles_with_a_dominant_value_match_numpy(spark):
    import numpy as np

    from barsmith.operators import stats

    rng = np.random.default_rng(3)
    values = np.concatenate([np.zeros(400), rng.normal(5, 2, 600)])
    rows = [("S", i, float(v)) for i, v in enumerate(values)] + [("S", 10_000, None)]
    df = spark.createDataFrame(rows, "symbol string, open_time long, volume double")
    got = stats.describe(df, ["volume"]).first()
    clean = values[~np.isnan(values)]
    assert got["count"] == 1000
    for name, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
        assert math.isclose(got[name], float(np.quantile(clean, q)), rel_tol=1e-12, abs_tol=1e-12)


def test_messages_count_only_if_all_their_text_is_json(spark):
    """Made-up messages, damaged on purpose."""
    from barsmith.sources import ticks

    k = '{"t":60000,"T":119999,"s":"A","o":"NaN","h":"2","l":"1","c":"1.5","v":"1","q":"2","n":3,"V":"1","Q":"1","x":true}'
    good = [f'{{"k":{k}}}', f'{{"data":{{"k":{k}}}}}', f'{{"data":5,"k":{k}}}', f'{{"data":null,"k":{k}}} ']
    bad = [f"{good[0]}{rest}" for rest in (" trailing", "{}", "}", "]", ",5")] + [good[0][:-1], f"[{good[0]}]", "", "5", None]
    messages = spark.createDataFrame(list(enumerate([*good, *bad, "{}"])), "msg_id long, payload string")
    got = {r.msg_id: r for r in ticks.parse_messages(messages).collect()}
    assert all(got[i].reject_reason is None and got[i].close == 1.5 and got[i].open is None for i in range(4))
    assert [got[i].reject_reason for i in range(4, len(got))] == ["invalid_json"] * len(bad) + ["no_kline"]


def test_text_that_closes_its_object_early_is_no_message(spark):
    """Made-up payloads that are JSON only inside the text around them."""
    from barsmith.sources.ticks import parse_messages

    kline = '{"k":{' + ",".join(f'"{k}":"1"' for k in ["t", "T", "s", "o", "h", "l", "c", "v", "q", "n", "V", "Q", "x"]) + "}}"
    texts = [kline, f" {kline}\n", f'{kline},"z":0', f"{kline},{kline}", f"{kline}]", f"{kline},1],[1", kline[:-1], f"{kline} x"]
    rows = parse_messages(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "msg_id long, payload string")).collect()
    assert [r.reject_reason for r in sorted(rows, key=lambda r: r.msg_id)] == [None, None, *["invalid_json"] * 6]


def test_message_parsing_is_compiled(spark, capsys):
    """The JVM only interprets methods of over 8,000 bytes, which makes parsing several times slower."""
    messages = spark.createDataFrame([(1, "{}")], "msg_id long, payload string").withColumn("received_at", F.current_timestamp())
    for parsed in (
        ticks.parse_messages(messages, keep_payload=False), ticks.parse_messages(messages), ticks.parse_ticks(messages),
        ticks.rejected_ticks(messages),
    ):
        parsed.explain("codegen")
        sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
        assert sizes and max(map(int, sizes)) <= 8000


def test_path_layout_keeps_every_symbol(spark, tmp_path):
    import shutil

    from barsmith import schemas
    from barsmith.plans import history
    from barsmith.sources import tables

    bar = tables.read_history(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")).where("date = '2025-05-20'").limit(1)
    names = ["A+B", "A=B", "a/b", "50%", "a b", "%2B", "1000X", "ä:b", "q?#"]
    bars = bar.drop("symbol").crossJoin(spark.createDataFrame([(n,) for n in names], "symbol string")).select(*schemas.HISTORY_COLUMNS)
    history.write_path_layout(bars, str(tmp_path / "hive"))
    assert sorted(r.symbol for r in history.read_path_layout(spark, str(tmp_path / "hive")).collect()) == sorted(names)
    file = next((tmp_path / "hive").rglob("*.parquet"))
    for name in ("A+B", "A=B", "a b"):
        (tmp_path / "plain" / name / "1m").mkdir(parents=True)
        shutil.copy(file, tmp_path / "plain" / name / "1m" / "2025-05-20.parquet")
    assert sorted(r.symbol for r in history.read_path_layout(spark, str(tmp_path / "plain")).collect()) == ["A+B", "A=B", "a b"]


def test_missing_dates_joins_symbol_days_not_bars(spark, sf_dir):
    import datetime as dt

    from barsmith.operators.quality import missing_dates
    from barsmith.sources import tables

    found = missing_dates(tables.read_history(spark, sf_dir), dt.date(2025, 5, 1), dt.date(2025, 5, 30))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Join LeftAnti" in plan and "Aggregate [symbol" in plan.split("Join LeftAnti")[1].split("Relation")[-2]


def test_an_older_archive_stands_in_for_a_corrupt_newer_one(spark):
    import datetime as dt
    import io
    import zipfile

    from barsmith.operators.backfill import ingest

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as z:
        z.writestr("a.csv", "1748000000000,1,1,1,1,1,1748000059999,1,1,1,1,0\n")
    day, at = dt.date(2025, 5, 23), dt.datetime(2025, 5, 24)
    rows = [(1, "A", day, "a.zip", buffer.getvalue(), None, at), (2, "A", day, "a.zip", b"corrupt", None, at + dt.timedelta(1))]
    archives = spark.createDataFrame(
        rows, "archive_id long, symbol string, trade_date date, file_name string, content binary, checksum_text string, landed_at timestamp"
    )
    outcomes, bars = ingest(spark.createDataFrame([("A", day)], "symbol string, date date"), archives, dt.date(2025, 5, 30))
    assert [(r.outcome, r.archive_id, r.rows) for r in outcomes.collect()] == [("downloaded", 1, 1)] and bars.count() == 1
