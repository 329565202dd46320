"""Mixing sources to target shares of the words, document by document.

A target beyond a source's own size takes every document that many whole times;
what remains is a subset-sum problem. It is solved on counts of documents by
exact size, of which a source has few, and the solution says how many documents
of each size to take. Which ones is decided by a seeded hash.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barsmith.llm.scratch import read, written

WORD = r"[^\x20\x09-\x0D]+"
#: Parts that the documents of one source and size are ranked in, so that no task ranks them all.
PARTS = 1024
#: The budget in words that is left to dynamic programming.
EXACT_WORDS = 1 << 16


def source_targets(sources: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Add ``target`` to rows ``source_key, source_size``.

    Sources in code point order, null last, take the ``weights`` in turn. They
    share ``share`` times all words by weight; none gets over ``most`` times its
    own size, and what that leaves over goes to the others by weight. Sorted by
    size over weight, the sources that stop at their bound come first, so two
    running sums find them all.
    """
    named = Window.orderBy(F.col("source_key") == "", "source_key")
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(F.row_number().over(named) - 1, len(weights)) + 1)
    sources = sources.withColumn("weight", turn).withColumn("bound", F.col("source_size") * F.lit(float(most)))
    ranked = Window.orderBy(F.col("bound") / F.col("weight"), "source_key")
    before = ranked.rowsBetween(Window.unboundedPreceding, -1)
    after = ranked.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.lit(float(share)) * F.sum("source_size").over(everything) - F.coalesce(F.sum("bound").over(before), F.lit(0.0))
    sources = sources.withColumn("level", left / F.sum("weight").over(after))
    place = F.struct((F.col("bound") / F.col("weight")).alias("ratio"), "source_key", "level")
    first_free = F.min(F.when(F.col("bound") > F.col("level") * F.col("weight"), place)).over(everything)
    sources = sources.withColumn("level", first_free["level"])
    return sources.withColumn("target", F.least("bound", F.coalesce(F.col("level") * F.col("weight"), F.col("bound")))).drop(
        "weight", "bound", "level"
    )


def subset_sum(sizes: list[int], counts: list[int], budget: int) -> list[int]:
    """How many documents of each size to take for a total of ``budget`` words, or the most below it.

    An even share of every size comes first, then whole documents from the
    largest down, until the rest is small enough for a bounded knapsack. Its
    reachable totals are the bits of one integer, kept after each step.
    """
    total = sum(s * c for s, c in zip(sizes, counts))
    if not total or budget <= 0:
        return [0] * len(sizes)
    if budget >= total:
        return list(counts)
    taken = [max(0, c * budget // total - 1) for c in counts]
    rest = budget - sum(s * t for s, t in zip(sizes, taken))
    largest_first = sorted((s, i) for i, s in enumerate(sizes) if s)[::-1]
    for size, i in largest_first:
        n = min(counts[i] - taken[i], max(0, rest - EXACT_WORDS) // size)
        taken[i] += n
        rest -= n * size
    reached, steps = 1, []
    within = (1 << (rest + 1)) - 1
    for size, i in largest_first:
        left, n = min(counts[i] - taken[i], rest // size), 1
        while left and not reached >> rest & 1:
            n = min(n, left)
            steps.append((reached, size * n, i, n))
            reached |= (reached << size * n) & within
            left, n = left - n, n * 2
    at = reached.bit_length() - 1
    for before, words, i, n in reversed(steps):
        if not before >> at & 1:
            taken[i] += n
            at -= words
    return taken


def _fit(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("size")
    total, target = int(rows["source_size"].iloc[0]), float(rows["target"].iloc[0])
    whole = int(target // total) if total else 0
    budget = round(target - whole * total)
    taken = subset_sum(rows["size"].tolist(), rows["n"].tolist(), budget)
    return pd.DataFrame({"source_key": key[0], "size": rows["size"], "whole": whole, "extra": taken})


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 1,
) -> DataFrame:
    """How often each document goes into a mix of all sources.

    Sizes are words; the targets are those of ``source_targets``. Returns
    ``id_col, size, source_size, target, taken, copies``: ``taken`` is ``size``
    times ``copies``, and its sum per source is the target up to the nearest
    reachable total. Runs with the same seed and documents agree. A null or
    empty text has size 0 and goes in with the whole copies only. Ids are unique
    and not null; other columns are ignored.
    """
    source = F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(""))
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("bigint")
    drawn = F.xxhash64(F.lit(seed), F.col(id_col))
    sized = written(docs.select(F.col(id_col).alias("id"), source.alias("source_key"), size.alias("size"), drawn.alias("drawn")), "sizes")
    sized = sized.withColumn("part", F.pmod("drawn", F.lit(PARTS)))

    cells = written(sized.groupBy("source_key", "size", "part").agg(F.count("*").alias("n")), "cells")
    counts = cells.groupBy("source_key", "size").agg(F.sum("n").alias("n"))
    sources = counts.groupBy("source_key").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    sources = written(source_targets(sources, list(weights), share, most), "targets")
    plan = counts.join(sources, "source_key").groupBy("source_key").applyInPandas(
        _fit, "source_key string, size bigint, whole bigint, extra bigint"
    )
    before = Window.partitionBy("source_key", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).join(plan, ["source_key", "size"])
    cells = cells.select("source_key", "size", "part", "whole", (F.col("extra") - F.col("before")).alias("extra"))
    rank = F.row_number().over(Window.partitionBy("source_key", "size", "part").orderBy("drawn", "id"))
    copies = F.col("whole") + (rank <= F.col("extra")).cast("bigint")
    return (
        sized.join(cells, ["source_key", "size", "part"])
        .withColumn("copies", copies)
        .join(sources, "source_key")
        .select(F.col("id").alias(id_col), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
    )


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that each document gives to a mix of all sources by weights 3, 1 and 2 in turn."""
    return mix_sources(read(spark, tables_dir, "documents"))
