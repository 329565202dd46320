"""Planning and ingesting missing history days from landed archives."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith import schemas
from barsmith.operators.quality import missing_dates
from barsmith.session import stage
from barsmith.sources.archives import decode_lines, verify_archives

# The first day archives exist for.
HISTORY_START = dt.date(2019, 9, 8)


def archive_names(plan: DataFrame) -> DataFrame:
    """Adds the archive and sidecar file names of each planned symbol-day."""
    zip_name = F.concat_ws("", F.col("symbol"), F.lit("-1m-"), F.date_format("date", "yyyy-MM-dd"), F.lit(".zip"))
    return plan.withColumn("zip_name", zip_name).withColumn("checksum_name", F.concat(zip_name, F.lit(".CHECKSUM")))


def plan_full(history: DataFrame, symbols: DataFrame, start: dt.date, today: dt.date) -> DataFrame:
    """Every day in ``[start, today)`` that the given symbols lack in history."""
    return archive_names(missing_dates(history, start, today, symbols))


def plan_update(history: DataFrame, today: dt.date, backfill_days: int = 14) -> DataFrame:
    """The stored symbols' missing days among the ``backfill_days`` ending yesterday."""
    start = today - dt.timedelta(days=backfill_days)
    return archive_names(missing_dates(history, start, today, history.select("symbol").distinct()))


def judged_archives(plan: DataFrame, archives: DataFrame) -> DataFrame:
    """The archives of each planned symbol-day with the verdict on their checksum, without their content."""
    judged = verify_archives(archives).select("archive_id", "symbol", "trade_date", "landed_at", "status", "checksum")
    return judged.join(plan.select("symbol", F.col("date").alias("trade_date")), ["symbol", "trade_date"], "left_semi")


def ingest(plan: DataFrame, archives: DataFrame, today: dt.date) -> tuple[DataFrame, DataFrame]:
    """Outcome per planned day and the decoded bars to append.

    Returns ``(outcomes, bars)``: outcomes has (symbol, date, outcome,
    archive_id, checksum, rows) with outcome 'downloaded', 'skipped' (no
    archive) or 'failed' (no archive verifies and has bars). Of several archives of
    a day the newest that verifies and has bars counts. Bars are
    the rows of downloaded days, filed under the archive's date. Days on or
    after ``today`` are never planned for writing.
    """
    plan = plan.where(F.col("date") < F.lit(today))
    judged = judged_archives(plan, archives)
    usable = judged.where(F.col("status") == "ok").select("archive_id")
    # Stored, so that outcomes and bars come from one pass over the archives.
    decoded = stage(decode_lines(archives.join(usable, "archive_id", "left_semi")), "decoded_archives")
    decoded = decoded.where(F.col("open_time").isNotNull())
    rows = decoded.groupBy("archive_id").agg(F.count(F.lit(1)).alias("rows"))
    newest = Window.partitionBy("symbol", "trade_date").orderBy(
        F.col("rows").isNotNull().desc(), F.col("landed_at").desc(), F.col("archive_id").desc()
    )
    chosen = judged.join(rows, "archive_id", "left").withColumn("_newest", F.row_number().over(newest)).where("_newest = 1")
    judged = chosen.select(
        "symbol", F.col("trade_date").alias("date"), "archive_id", "checksum", F.coalesce("rows", F.lit(0)).alias("rows"),
        F.when(F.col("rows").isNotNull(), "downloaded").otherwise("failed").alias("outcome"),
    )
    outcomes = plan.select("symbol", "date").join(judged, ["symbol", "date"], "left").withColumn(
        "outcome", F.coalesce(F.col("outcome"), F.lit("skipped"))
    )
    good = outcomes.where(F.col("outcome") == "downloaded").select("archive_id")
    bars = decoded.join(good, "archive_id", "left_semi").withColumn("date", F.col("trade_date"))
    return outcomes, bars.select(*schemas.HISTORY_COLUMNS)


def outcome_counts(outcomes: DataFrame, symbols: DataFrame | None = None) -> DataFrame:
    """Downloaded, skipped and failed day counts per symbol (every symbol of
    ``symbols`` gets a row, zeros included)."""
    counts = outcomes.groupBy("symbol").agg(
        F.count_if(F.col("outcome") == "downloaded").alias("downloaded"),
        F.count_if(F.col("outcome") == "skipped").alias("skipped"),
        F.count_if(F.col("outcome") == "failed").alias("failed"),
    )
    if symbols is None:
        return counts
    return symbols.select("symbol").distinct().join(counts, "symbol", "left").select(
        "symbol", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("downloaded", "skipped", "failed")]
    )


def ingest_log_rows(outcomes: DataFrame) -> DataFrame:
    """The ingest-log record of each downloaded day."""
    return outcomes.where(F.col("outcome") == "downloaded").select(
        "symbol", "date", "archive_id", "checksum", F.col("rows").cast("bigint"), F.current_timestamp().alias("written_at")
    )
