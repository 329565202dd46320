"""Near-duplicate documents by min-max hashing of word shingles.

1. Each text becomes the set of its word shingles. Every permutation gives two
   signature values, the set's minimum and its maximum, so half the usual hash
   evaluations fill the signature. Bands of the signature are hashed.
2. Texts with equal sets collapse into one class. Classes that share a band are
   joined, through the smallest member of the band only, into clusters. A
   cluster holds every possible partner of its members, so no link crosses it.
3. Within a cluster, links are confirmed on the full sets. Clusters too large
   for one task are cut into blocks, and every pair of blocks is a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm import hashing
from barsmith.llm.components import components
from barsmith.llm.scratch import read, written

SHINGLE_WORDS = 5
PERMUTATIONS = 40
BAND_ROWS = 4
#: Shingles of a block of a cluster; a task holds two blocks.
BLOCK_SHINGLES = 4_000_000


def min_max_bands(flat: np.ndarray, starts: np.ndarray, permutations: int, band_rows: int) -> np.ndarray:
    """Band hashes (sets x bands) of the sets that begin at ``starts`` in ``flat``."""
    factors = hashing.mix(np.arange(1, permutations + 1, dtype=np.uint64)) | np.uint64(1)
    found = []
    for first in range(0, permutations, band_rows):
        low = np.full(len(starts), first, np.uint64)
        high = np.full(len(starts), permutations + first, np.uint64)
        for factor in factors[first : first + band_rows]:
            permuted = flat * factor
            low = hashing.mix(low * hashing.STEP + np.minimum.reduceat(permuted, starts))
            high = hashing.mix(high * hashing.STEP + np.maximum.reduceat(permuted, starts))
        found += [low, high]
    return np.stack(found, axis=1)


def _signed(batches: Iterator[pa.RecordBatch], words: int, permutations: int, band_rows: int):
    for batch in batches:
        ids, texts = batch.column(0), hashing.text_bytes(batch.column(1))
        for part in hashing.blocks(texts):
            flat, starts = hashing.shingles(hashing.Words(texts[part]), words)
            sets = [np.unique(flat[a:b]) for a, b in zip(starts[:-1], starts[1:])]
            full = np.flatnonzero(np.diff(starts))
            bands = [None] * len(sets)
            if len(full):
                for i, row in zip(full, min_max_bands(flat, starts[full], permutations, band_rows).view(np.int64)):
                    bands[i] = row
            yield pa.record_batch({
                "id": ids[part.start : part.stop],
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "set_sum": pa.array(np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                "set_mix": pa.array(np.array([hashing.mix(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                "bands": pa.array(bands, pa.list_(pa.int64())),
            })


def _sets(batches: Iterator[pa.RecordBatch], words: int):
    for batch in batches:
        texts = hashing.text_bytes(batch.column("text"))
        rest = batch.select([c for c in batch.schema.names if c != "text"])
        for part in hashing.blocks(texts):
            flat, starts = hashing.shingles(hashing.Words(texts[part]), words)
            sets = [np.unique(flat[a:b]).tobytes() for a, b in zip(starts[:-1], starts[1:])]
            yield pa.record_batch(
                [*rest.slice(part.start, part.stop - part.start).columns, pa.array(sets, pa.binary())],
                [*rest.schema.names, "shingles"],
            )


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the smallest index it is linked to, over any number of links.

    Two sets are linked if 100 * intersection >= percent * union. The set that
    shares most with the others goes first; members of its group need no turn of
    their own, as each of their links leads into the group or to a set that has
    its turn. Sets with too many elements found nowhere else can't have a link.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets], np.int64)
    flat, owner = np.concatenate(sets), np.repeat(np.arange(n), sizes)
    order = np.argsort(flat, kind="stable")
    value, place = flat[order], owner[order]
    begins = np.flatnonzero(np.concatenate([[True], value[1:] != value[:-1]]))
    lengths = np.diff(np.append(begins, len(value)))
    run = np.empty(len(flat), np.int64)
    run[order] = np.repeat(np.arange(len(begins)), lengths)
    common = np.bincount(owner, weights=lengths[run] > 1, minlength=n).astype(np.int64)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    group = np.arange(n)
    hub = int(np.argmax(np.bincount(owner, weights=lengths[run], minlength=n) / np.maximum(sizes, 1)))
    smallest = sizes.min()
    for i in [hub, *(x for x in range(n) if x != hub)]:
        most = np.minimum(common[i], sizes)
        least_union = sizes[i] + np.maximum(sizes, smallest) - most
        if i != hub and group[i] == group[hub] or not np.count_nonzero(100 * most >= percent * least_union):
            continue
        runs = run[bounds[i] : bounds[i + 1]]
        runs = runs[lengths[runs] > 1]
        count = lengths[runs]
        at = np.repeat(begins[runs] - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())
        shared = np.bincount(place[at], minlength=n)
        near = np.flatnonzero(100 * shared >= percent * (sizes[i] + sizes - shared))
        if len(near) > 1:
            joined = np.unique(group[near])
            group[np.isin(group, joined)] = joined[0]
    return group


def _confirmed(percent: int):
    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        ids = table.column("id")
        group = linked([np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()], percent)
        far = np.flatnonzero(group != np.arange(len(group)))
        return pa.table({"a": ids.take(pa.array(far)), "b": ids.take(pa.array(group[far]))})

    return link


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    percent: int = 80,
    words: int = SHINGLE_WORDS,
    permutations: int = PERMUTATIONS,
    band_rows: int = BAND_ROWS,
) -> DataFrame:
    """The near-duplicate group of every document.

    Documents are linked if their shingle sets satisfy 100 * intersection >=
    ``percent`` * union. Returns ``id_col, n_shingles, component_id, kept``:
    ``component_id`` is the smallest id reachable over links, and ``kept`` marks
    the one document of each group that has it. A null or wordless text has no
    shingles and stands alone; a text shorter than a shingle is one shingle.
    Ids are unique and not null; other columns of ``docs`` are ignored.

    With the defaults a pair at 80 % shares no band with probability 3e-5, at
    85 % with 4e-7.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signed = written(
        texts.mapInArrow(
            lambda batches: _signed(batches, words, permutations, band_rows),
            f"id {kind}, n_shingles bigint, set_sum bigint, set_mix bigint, bands array<bigint>",
        ),
        "signatures",
    )
    equal = ["n_shingles", "set_sum", "set_mix"]
    classes = signed.where("n_shingles > 0").groupBy(*equal).agg(F.min_by("bands", "id").alias("bands"), F.min("id").alias("id"))
    banded = written(classes.select("id", "n_shingles", "bands"), "classes").select("id", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub <> last")
    near = banded.join(hubs, "band").select(F.col("id").alias("a"), F.col("hub").alias("b"))
    clusters = written(components(near), "clusters")

    sizes = clusters.join(signed.select("id", "n_shingles"), "id")
    n_blocks = sizes.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    placed = clusters.join(n_blocks, "component").select(
        "id", "component", "blocks", F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("own")
    )
    sets = texts.join(placed, "id").select("id", "component", "blocks", "own", "text").mapInArrow(
        lambda batches: _sets(batches, words), f"id {kind}, component {kind}, blocks int, own int, shingles binary"
    )
    other = F.explode(F.expr("if(blocks = 1, array(0), filter(sequence(0, blocks - 1), x -> x <> own))"))
    tasks = sets.select("id", "component", "own", "shingles", other.alias("other")).select(
        "id", "component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "shingles"
    )
    links = tasks.groupBy("component", "i", "j").applyInArrow(_confirmed(percent), f"a {kind}, b {kind}")
    found = components(links).withColumnRenamed("id", "class_id")

    members = classes.select(*equal, F.col("id").alias("class_id")).join(found, "class_id", "left")
    members = members.select(*equal, F.coalesce("component", "class_id").alias("component"))
    grouped = signed.select("id", *equal).join(members, equal, "left")
    component = F.coalesce("component", "id")
    return grouped.select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), (component == F.col("id")).alias("kept")
    )


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document at 85 % shared shingles."""
    return near_duplicates(read(spark, tables_dir, "documents"), percent=85)
