"""Removal of boilerplate lines: lines that many sites share."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.scratch import read, written

SKETCH_BITS = 12
HAS_WORD = r"[^\x20\x09-\x0D]"


def shared_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """Hashes of the lines found on ``min_sites`` sites or more, from rows ``line, site``.

    A sketch of the sites of each line is built where the rows are and merged by
    aggregation. Only lines whose estimate lies within three standard errors
    (one site at least) of the bound are counted exactly.
    """
    margin = max(1.0, 3 * 1.04 / math.sqrt(2**SKETCH_BITS) * min_sites)
    spread = lines.groupBy("line").agg(F.hll_sketch_agg("site", F.lit(SKETCH_BITS)).alias("sites"))
    spread = spread.select("line", F.hll_sketch_estimate("sites").alias("sites")).where(F.col("sites") >= min_sites - margin)
    spread = written(spread, "spread")
    near = spread.where(F.col("sites") <= min_sites + margin).select("line")
    exact = lines.distinct().join(near, "line").groupBy("line").agg(F.count("*").alias("sites"))
    return (
        spread.where(F.col("sites") > min_sites + margin).select("line")
        .union(exact.where(F.col("sites") >= min_sites).select("line"))
    )


def without_shared_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", site_col: str = "source", min_sites: int = 10
) -> DataFrame:
    """Every document without the lines that ``min_sites`` sites or more share.

    A text without any line of its own is itself a copy and not a page with
    boilerplate: it stays whole, for document deduplication to judge. Lines
    without a word stay and do not count as its own. Returns ``id_col, clean_text, n_lines,
    n_removed``; null texts stay null, with no lines. A null site counts as one
    site of its own. Ids are unique and not null; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"), F.col(site_col).alias("_site"))
    site = F.coalesce(F.concat(F.lit("="), F.col("_site").cast("string")), F.lit(""))
    split = texts.select("_id", site.alias("site"), F.posexplode(F.split("_text", "\n")).alias("at", "content"))
    split = split.where(F.col("content").rlike(HAS_WORD))
    lines = split.select("_id", "site", "at", F.xxhash64("content").alias("line"))
    shared = shared_lines(lines.select("line", "site"), min_sites)
    found = lines.join(shared, "line").groupBy("_id").agg(F.collect_list("at").alias("_at"))
    joined = texts.join(found, "_id", "left")
    n_worded = F.size(F.filter(F.split("_text", "\n"), lambda line: line.rlike(HAS_WORD)))
    joined = joined.select("_id", "_text", F.when(F.size("_at") < n_worded, F.col("_at")).alias("_drop"))
    rest = F.filter(F.split("_text", "\n"), lambda line, i: ~F.array_contains("_drop", i))
    return joined.select(
        F.col("_id").alias(id_col),
        F.when(F.col("_drop").isNull(), F.col("_text")).otherwise(F.array_join(rest, "\n")).alias("clean_text"),
        F.coalesce(F.when(F.col("_text").isNotNull(), F.size(F.split("_text", "\n"))), F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce(F.when(F.col("_drop").isNotNull(), F.size("_drop")), F.lit(0)).cast("bigint").alias("n_removed"),
    )


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the boilerplate lines that ten sources or more share."""
    return without_shared_lines(read(spark, tables_dir, "documents"))
