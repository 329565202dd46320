"""Quality rules as a ledger of failure bits, and policies over it.

The ledger evaluates every rule once per document and stores what was measured
and which rules failed, as one bit each. A policy is a named set of rules, so a
new policy, or the effect of leaving a rule out, needs no second pass over the
texts: both are bit operations on the ledger.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.scratch import read

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = r"[^#*$%&|<>]+"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]

#: Rules in the order of their bits: a document fails where the condition holds.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_word_windows": "100 * n_repeat_words > 50 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
    "duplicate_lines": "100 * n_dup_lines > 30 * n_lines",
    "some_repetition": "100 * n_repeat_words > 20 * n_words",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
}
BASE = ["too_few_words", "repeated_word_windows"]
POLICIES = {
    "v1": BASE,
    "v2": [*BASE, "symbols"],
    "strict": list(RULES),
}


def policy_mask(rules: list[str]) -> int:
    """The bits of the named rules."""
    return sum(1 << list(RULES).index(r) for r in rules)


def _repeated_windows(docs: DataFrame, words: str) -> DataFrame:
    """Add ``n_repeat_words``: words inside a run of three words that the text holds twice or more.

    Runs are compared by hash. Sorting the hashes shows whether any occurs twice;
    only then are their places sorted and the words under them counted.
    """
    size = F.size(words)
    runs = F.transform(F.col(words), lambda w, i: F.xxhash64(w, F.get(F.col(words), i + 1), F.get(F.col(words), i + 2)))
    docs = docs.withColumn("_runs", F.slice(runs, 1, F.greatest(size - 2, F.lit(0))))
    docs = docs.withColumn("_sorted", F.sort_array("_runs"))
    again = F.exists(F.filter(F.col("_sorted"), lambda h, i: h == F.get("_sorted", i + 1)), lambda h: F.lit(True))
    placed = F.sort_array(F.transform("_runs", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    docs = docs.withColumn("_placed", F.when(again, placed))
    same = lambda x, i, by: F.coalesce(F.get("_placed", i + by)["h"] == x["h"], F.lit(False))
    places = F.sort_array(F.transform(F.filter("_placed", lambda x, i: same(x, i, 1) | same(x, i, -1)), lambda x: x["i"]))
    docs = docs.withColumn("_places", places)
    covered = F.transform("_places", lambda p, i: F.least(F.lit(3), F.coalesce(F.get("_places", i + 1) - p, F.lit(3))))
    total = F.aggregate(covered, F.lit(0).cast("bigint"), lambda a, x: a + x)
    return docs.withColumn("n_repeat_words", F.coalesce(total, F.lit(0)).cast("bigint")).drop(
        "_runs", "_sorted", "_placed", "_places"
    )


def rule_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, the measures and ``failed_rules``, a bit per failed rule.

    A null text has no words and fails the rule on their number. Other columns
    are ignored, so they may have any names.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    docs = docs.select(F.col(id_col).alias("_id"), text.alias("_text"))
    lines = F.filter(F.split("_text", "\n"), lambda x: x.rlike(WORD))
    docs = docs.select(
        "_id",
        F.regexp_extract_all("_text", F.lit(WORD), F.lit(0)).alias("_words"),
        F.length(F.regexp_replace("_text", SYMBOLS, "")).cast("bigint").alias("n_symbols"),
        F.length(F.regexp_replace("_text", r"[\x20\x09-\x0D]+", "")).cast("bigint").alias("word_chars"),
        lines.alias("_lines"),
    )
    measures = F.struct(
        F.size("_words").cast("bigint").alias("n_words"), "word_chars", "n_symbols",
        F.size("_lines").cast("bigint").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"), "n_repeat_words",
    )
    # As a generated row the measures are computed once. Otherwise a later filter on
    # them would be pushed into the steps above and repeat those for every word.
    docs = _repeated_windows(docs, "_words").select("_id", F.inline(F.array(measures)))
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return docs.select(F.col("_id").alias(id_col), *MEASURES, failed.alias("failed_rules"))


def passes(failed: str, rules: list[str]) -> Column:
    """Whether the ledger column ``failed`` has none of ``rules``."""
    return F.col(failed).bitwiseAND(F.lit(policy_mask(rules))) == 0


def ablation(ledger: DataFrame, rules: list[str]) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that only it rejects.

    The ledger is first counted per combination of bits, of which there are few.
    """
    failed = F.col("failed_rules").bitwiseAND(F.lit(policy_mask(rules))).alias("failed")
    combined = ledger.groupBy(failed).agg(F.count("*").alias("n"))
    rule = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(policy_mask([r])).alias("bit")) for r in rules]))
    return combined.select("failed", "n", rule.alias("r")).groupBy(F.col("r.rule").alias("rule")).agg(
        F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_only_this"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of the current policy for every document."""
    ledger = rule_ledger(read(spark, tables_dir, "documents"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("failed_rules", BASE)).alias("base_failed"), passes("failed_rules", POLICIES["v2"]).alias("kept"),
        "failed_rules",
    )
