"""The daily table audit and the feed reconciliation, on small rows made up for the tests."""

import datetime as dt
import io
import zipfile

from pyspark.sql import functions as F

from barsmith import schemas
from barsmith.plans import audits

DAY = dt.date(2025, 5, 1)


def at(minute: int, day: dt.date = DAY) -> dt.datetime:
    return dt.datetime.combine(day, dt.time(0, minute), dt.timezone.utc)


def bar(symbol: str, minute: int, close: float | None, day: dt.date = DAY) -> tuple:
    return (symbol, day, at(minute, day), at(minute, day), 1.0, 2.0, 0.5, close, 10.0, 10.0, 3, 1.0, 1.0)


def zipped(close: float, day: dt.date = DAY) -> bytes:
    ms = int(at(0, day).timestamp() * 1000)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("bars.csv", f"{ms},1,2,0.5,{close},10,{ms + 59999},10,3,1,1,0\n")
    return out.getvalue()


def test_landed_archives_fill_only_days_that_history_lacks(spark):
    history = spark.createDataFrame([bar("HELD", 0, 1.5)], schemas.HISTORY)
    landed = [
        (1, "HELD", DAY, zipped(9.0), None, at(1)),
        (2, "NEW", DAY, zipped(1.0), None, at(1)),
        (3, "NEW", DAY, zipped(2.0), None, at(2)),
        (4, "NEW", DAY, b"not a zip", None, at(3)),
        (5, "NEW", DAY, zipped(3.0), "0000  wrong digest", at(4)),
    ]
    schema = "archive_id long, symbol string, trade_date date, content binary, checksum_text string, landed_at timestamp"
    bars = audits.official_bars(history, spark.createDataFrame(landed, schema))
    assert sorted((r.symbol, r.close) for r in bars.collect()) == [("HELD", 1.5), ("NEW", 2.0)]


def test_audit_names_the_state_of_every_day(spark):
    def day(symbol, close=1.0, provisional=False):
        return (DAY, symbol, 1.0, 2.0, 0.5, close, 10.0, 10.0, 3, 1.0, provisional)

    official = [day(s) for s in ("missing", "provisional", "stale", "null", "current")]
    stored = [
        day("waiting", provisional=True), day("unbacked", provisional=None), day("provisional", 7.0, True),
        day("stale", 1.1), day("null", None), day("current", 1.0 + 1e-12), day("current", 1.0 + 1e-12),
    ]
    rows = audits.audit_daily(*[spark.createDataFrame(x, schemas.DAILY) for x in (official, stored)]).collect()
    got = {r.symbol: r.status for r in rows}
    assert len(rows) == 7 and got.pop("null") == "stale"
    assert got == {s: s for s in got}


def test_a_symbol_that_the_feed_lost_has_no_coverage(spark):
    official = spark.createDataFrame([bar("A", m, 1.0) for m in range(4)] + [bar("LOST", 0, 1.0)], schemas.HISTORY)
    live = spark.createDataFrame(
        [bar("A", 0, 1.0), bar("A", 1, 1.5), bar("A", 2, None), bar("A", 9, 1.0), bar("UNJUDGED", 0, 1.0)], schemas.HISTORY
    )
    rows = audits.reconcile(live, official).orderBy("symbol").drop("date").collect()
    assert [tuple(r) for r in rows] == [("A", 4, 4, 3, 2, 0.75), ("LOST", 1, 0, 0, 0, 0.0)]
    assert audits.reconcile(live.where(F.lit(False)), official).agg(F.sum("live_bars")).first()[0] == 0
