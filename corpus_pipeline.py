"""Turns raw documents into a training mix, stage by stage.

Each stage takes what the one before kept, does one job on all of it and hands on
documents with the same columns; the last adds how often a document goes into
the mix. Results are written between stages, so a lost executor costs at most
the work of one; they and a stage's own tables go once the next result is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm import decontamination, line_dedup, mixing, near_duplicates, quality_rules
from barsmith.llm.scratch import read
from barsmith.session import delete_own_folder, run_folder, stage, temporary_tables


def _with_texts(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """``docs`` with the column ``new_text`` of ``texts`` as their text, and its length where they have one."""
    changed = docs.drop("text").join(texts.select("doc_id", F.col("new_text").alias("text")), "doc_id")
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(*[F.col(f"`{c}`") for c in docs.columns])


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the current quality policy."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    ledger = quality_rules.rule_ledger(rows, id_col="row")
    return ledger.where(quality_rules.passes("failed_rules", quality_rules.POLICIES["v2"])).select("row.*")


def cut_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the boilerplate lines that many sources share."""
    clean = line_dedup.without_shared_lines(docs)
    return _with_texts(docs, clean.withColumnRenamed("clean_text", "new_text"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    kept = near_duplicates.near_duplicates(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the passages that they share with the benchmark."""
    found = decontamination.benchmark_passages(docs, read(spark, tables_dir, "benchmark"))
    return _with_texts(docs, found.withColumn("new_text", decontamination.without_spans(F.col("text"), F.col("spans"))))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the mix takes, with ``copies``, how often."""
    taken = mixing.mix_sources(docs).where("copies > 0").select("doc_id", "copies")
    return docs.join(taken, "doc_id")


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", cut_shared_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", cut_benchmark_passages),
    ("source mix", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs, before = read(spark, tables_dir, "documents"), None
    for _, step in STAGES:
        path = run_folder(spark, "corpus")
        with temporary_tables(spark):
            docs = stage(step(spark, docs, tables_dir), path=path)
        if before:
            delete_own_folder(spark, before)
        before = path
    return docs
