"""Removal of long byte strings that occur more than once in a corpus.

Every string of ``length`` bytes (a window) is sent to where its equals are,
without sending the text itself:

1. The windows of a text are cut into pieces by their anchor, the smallest hash
   of a few bytes inside them. Equal windows have equal anchors. Only a hash of
   each piece is shuffled. A piece found twice is repeated throughout; one whose
   anchor occurs nowhere else is unique throughout.
2. The rest, where texts agree in part, are indexed in shards of whole anchors.
   A Burrows-Wheeler transform is searched breadth first: the intervals of all
   strings of one length give, extended backwards by a byte, those of the next,
   and so common-prefix lengths in increasing order. The search stops at
   ``length``: rows without a value by then share at least that much.
3. An anchor of very many different pieces would make a shard too large. Their
   windows are hashed where the texts are and only counted, so that no task needs
   the text around a common passage from all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barsmith.llm import hashing
from barsmith.llm.scratch import read, written
from barsmith.llm.suffixes import packed, suffix_order

ANCHOR_BYTES = 32
#: Bytes of text that are indexed together.
SHARD_BYTES = 2 << 20
#: Different pieces with one anchor, or windows in as many lengths of a window, beyond which windows are counted by hash.
COMMON_ANCHOR = 10_000
#: Windows of such pieces that stay together at most, until they prove to have an equal elsewhere.
SPLIT_WINDOWS = 32


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` neighbouring values."""
    n = len(values)
    rows = -(-n // width)
    padded = np.full(rows * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = values
    table = padded.reshape(rows, width)
    ahead = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(table, axis=1).ravel()
    return np.minimum(ahead[: n - width + 1], behind[width - 1 : n])


def pieces(texts: list[bytes], length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Runs of windows of one text that share their smallest anchor hash.

    Returns arrays: text, first window, windows, anchor hash, hash of the piece's
    bytes, whether the anchor occurs in the piece more than once.
    """
    raw = np.frombuffer(b"".join(texts), np.uint8)
    bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
    if len(raw) < length:
        none = np.zeros(0, np.int64)
        return none, none, none, none.view(np.uint64), none.view(np.uint64), none.astype(bool)
    spans = hashing.Spans(raw)
    at = np.arange(len(raw) - anchor + 1)
    grams = spans.hashes(at, at + anchor)
    width = length - anchor + 1
    least = sliding_min(grams, width)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))[: len(least)]
    valid = np.arange(len(least)) + length <= bounds[owner + 1]
    change = np.ones(len(least) + 1, bool)
    change[1:-1] = (least[1:] != least[:-1]) | (owner[1:] != owner[:-1]) | (valid[1:] != valid[:-1])
    edges = np.flatnonzero(change)
    first, end = edges[:-1][valid[edges[:-1]]], edges[1:][valid[edges[:-1]]]
    key = least[first]
    again = [np.count_nonzero(grams[a : b + width - 1] == k) > 1 for a, b, k in zip(first.tolist(), end.tolist(), key)]
    text = owner[first]
    return text, first - bounds[text], end - first, key, spans.hashes(first, end - 1 + length), np.array(again, bool)


def repeated_places(symbols: np.ndarray, length: int) -> np.ndarray:
    """Which places of a text begin ``length`` symbols that begin elsewhere in it too.

    The last symbol is the text's only 0.
    """
    n = len(symbols)
    order = suffix_order(symbols, length + 1)
    before = symbols[order - 1]
    step = np.empty(n, np.int64)
    step[np.argsort(before, kind="stable")] = np.arange(n)
    # The intervals of all strings of a few symbols; all shorter common prefixes end at their bounds.
    known = min(7, length)
    prefix = packed(symbols, known, 9)[order]
    differs = np.ones(n + 1, bool)
    differs[1:-1] = prefix[1:] != prefix[:-1]
    edges = np.flatnonzero(differs)
    low, high = edges[:-1], edges[1:]
    for _ in range(known, length):
        sizes = high - low
        begins = np.cumsum(sizes) - sizes
        rows = np.repeat(low - begins, sizes) + np.arange(sizes.sum())
        interval = np.repeat(np.arange(len(low)), sizes)
        symbol, target = before[rows], step[rows]
        by = np.argsort(target)
        interval, symbol, target = interval[by], symbol[by], target[by]
        cut = np.flatnonzero((interval[1:] != interval[:-1]) | (symbol[1:] != symbol[:-1])) + 1
        low, high = target[np.concatenate([[0], cut])], target[np.append(cut, len(target)) - 1] + 1
        new = ~differs[high]
        low, high = low[new], high[new]
        if not len(low):
            break
        differs[high] = True
    found = np.zeros(n, bool)
    found[order] = ~differs[:-1] | ~differs[1:]
    return found


def _runs(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], marked.astype(np.int8), [0]])))
    return edges[0::2], edges[1::2]


def _cut_pieces(length: int, anchor: int):
    def run(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            ids, texts = batch.column(0), hashing.text_bytes(batch.column(1))
            for part in hashing.blocks(texts):
                text, first, n, key, content, again = pieces(texts[part], length, anchor)
                yield pa.record_batch({
                    "id": ids.take(pa.array(text + part.start)),
                    "first": pa.array(first, pa.int64()),
                    "n": pa.array(n, pa.int64()),
                    "key": pa.array(key.view(np.int64)),
                    "content": pa.array(content.view(np.int64)),
                    "again": pa.array(again),
                })

    return run


def _piece_texts(length: int):
    """The bytes of the pieces asked for of each text."""

    def run(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            texts = hashing.text_bytes(batch.column("text"))
            found = [
                (p, text[p["first"] : p["first"] + p["n"] - 1 + length])
                for text, asked in zip(texts, batch.column("asked").to_pylist()) for p in asked
            ]
            yield pa.record_batch({
                **{c: pa.array([p[c] for p, _ in found], pa.int64()) for c in ("key", "content", "n")},
                "bytes": pa.array([b for _, b in found], pa.binary()),
            })

    return run


def _window_hashes(length: int):
    """The pieces asked for of each text, cut into runs of windows that share nearly all bytes, with a hash of each window."""

    def run(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            texts, asked = hashing.text_bytes(batch.column("text")), batch.column("asked")
            for part in hashing.blocks(texts):
                found = []
                for text, wanted in zip(texts[part], asked[part.start : part.stop].to_pylist()):
                    for p in wanted:
                        own = text[p["first"] : p["first"] + p["n"] - 1 + length]
                        _, at, _, deal, same, again = pieces([own], length, length - SPLIT_WINDOWS + 1)
                        begin = np.arange(p["n"])
                        windows = hashing.Spans(np.frombuffer(own, np.uint8)).hashes(begin, begin + length).view(np.int64)
                        runs = zip(at.tolist(), deal.view(np.int64).tolist(), same.view(np.int64).tolist(), again.tolist(), np.split(windows, at[1:]))
                        found += [(p["key"], p["content"], p["n"], *r) for r in runs]
                names = ["key", "content", "n", "at", "deal", "same", "again", "windows"]
                kinds = [*[pa.int64()] * 6, pa.bool_(), pa.list_(pa.int64())]
                yield pa.record_batch([pa.array([f[i] for f in found], kind) for i, kind in enumerate(kinds)], names)

    return run


def counted_repeats(runs: DataFrame) -> DataFrame:
    """Repeated windows ``key, content, n, low, high`` of the rows of ``_window_hashes``.

    Equal windows are in runs of one ``deal``. If all runs of it are equal, they
    are repeated throughout; otherwise their windows are counted one by one.
    """
    deals = runs.groupBy("deal").agg(
        F.count("*").alias("copies"), F.max("again").alias("inside"), (F.min("same") == F.max("same")).alias("equal")
    )
    deals = deals.where("copies > 1 or inside").select("deal", (F.col("equal") & (F.col("copies") > 1)).alias("whole"))
    known = runs.join(deals, "deal")
    piece = ["key", "content", "n"]
    whole = known.where("whole").select(*piece, F.col("at").alias("low"), (F.col("at") + F.size("windows")).alias("high"))
    windows = known.where("not whole").select(*piece, "at", F.posexplode("windows").alias("i", "window"))
    repeated = windows.groupBy("window").agg(F.count("*").alias("copies")).where("copies > 1").select("window")
    low = F.col("at") + F.col("i")
    return whole.union(windows.join(repeated, "window").select(*piece, low.alias("low"), (low + 1).alias("high")))


def _search(length: int):
    """Repeated windows of the pieces of each shard; batches come in order of ``key``."""

    def shard(rows: list[pa.RecordBatch]):
        table = pa.Table.from_batches(rows)
        texts = table.column("bytes").to_pylist()
        raw = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8)
        sizes = np.array([len(t) for t in texts])
        begins = np.concatenate([[0], np.cumsum(sizes + 1)])
        symbols = raw.astype(np.uint16) + 2
        symbols[begins[1:] - 1] = 1
        symbols[-1] = 0
        found = repeated_places(symbols, length)
        windows = np.zeros(len(symbols) + 1, np.int64)
        windows[begins[:-1]] += 1
        windows[begins[:-1] + sizes - length + 1] -= 1
        low, high = _runs(found & (np.cumsum(windows)[:-1] > 0))
        owner = np.searchsorted(begins, low, side="right") - 1
        rows = table.select(["key", "content", "n"]).take(pa.array(owner))
        rows = rows.append_column("low", pa.array(low - begins[owner])).append_column("high", pa.array(high - begins[owner]))
        return rows.combine_chunks().to_batches()

    def run(batches: Iterator[pa.RecordBatch]):
        held, size, last = [], 0, None
        for batch in batches:
            key = batch.column("key").to_numpy()
            ends = np.concatenate([[0], np.cumsum([len(b) for b in batch.column("bytes").to_pylist()])])
            starts = [0, *(np.flatnonzero(key[1:] != key[:-1]) + 1).tolist(), len(key)]
            for a, b in zip(starts, starts[1:]):
                if size >= SHARD_BYTES and key[a] != last:
                    yield from shard(held)
                    held, size = [], 0
                held.append(batch.slice(a, b - a))
                size, last = size + ends[b] - ends[a], key[a]
        if held:
            yield from shard(held)

    return run


def _keep(batches: Iterator[pa.RecordBatch]):
    for batch in batches:
        kept, removed, spans = [], [], []
        for text, found in zip(hashing.text_bytes(batch.column("text")), batch.column("spans").to_pylist()):
            merged: list[list[int]] = []
            for low, high in sorted((s["low"], s["high"]) for s in found or []):
                if merged and low <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], high)
                else:
                    merged.append([low, high])
            edges = [0, *(x for span in merged for x in span), len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(edges[0::2], edges[1::2])))
            removed.append(len(text) - len(kept[-1]))
            spans.append([{"low": a, "high": b} for a, b in merged])
        kind = pa.list_(pa.struct([("low", pa.int64()), ("high", pa.int64())]))
        yield pa.record_batch({
            "id": batch.column("id"), "kept": pa.array(kept, pa.binary()),
            "n_removed": pa.array(removed, pa.int64()), "spans": pa.array(spans, kind),
        })


def without_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400, anchor: int = ANCHOR_BYTES
) -> DataFrame:
    """Every document without the bytes covered by a repeated string.

    A string of ``length`` bytes is repeated if it begins at two places or more
    of any documents, overlaps included; all places are removed. Texts are UTF-8
    bytes (null: none) and strings never cross from one text to the next.
    Returns ``id_col, kept`` (binary: a cut may fall inside a character),
    ``n_removed`` and ``spans``, the longest removed runs as byte offsets. Ids
    are unique and not null; other columns are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = written(
        texts.mapInArrow(
            _cut_pieces(length, anchor), f"id {kind}, first bigint, n bigint, key bigint, content bigint, again boolean"
        ),
        "pieces",
    )
    same = ["key", "content", "n"]
    distinct = found.groupBy(*same).agg(
        F.count("*").alias("copies"), F.min_by("first", F.struct("id", "first")).alias("first"), F.min("id").alias("id"), F.max("again").alias("again")
    )
    by_key = Window.partitionBy("key")
    distinct = distinct.withColumns({"variants": F.count("*").over(by_key), "windows": F.sum("n").over(by_key)})
    is_common = (F.col("variants") > COMMON_ANCHOR) | (F.col("windows") > COMMON_ANCHOR * length)
    shared = written(distinct.where("copies > 1 or variants > 1 or again").withColumn("common", is_common), "shared")

    def cut(wanted: DataFrame, run, columns: str) -> DataFrame:
        asked = wanted.groupBy("id").agg(F.collect_list(F.struct("first", "n", "key", "content")).alias("asked"))
        return texts.join(asked, "id").select("text", "asked").mapInArrow(run, f"key bigint, content bigint, n bigint, {columns}")

    wanted = shared.where("variants > 1 or again")
    partly = (
        cut(wanted.where("not common"), _piece_texts(length), "bytes binary").repartition("key").sortWithinPartitions("key")
        .mapInArrow(_search(length), "key bigint, content bigint, n bigint, low bigint, high bigint")
    )
    common = wanted.where("common")
    if not common.isEmpty():
        runs = cut(common, _window_hashes(length), "at bigint, deal bigint, same bigint, again boolean, windows array<bigint>")
        partly = partly.union(counted_repeats(written(runs, "runs")))
    whole = shared.where("copies > 1").select(*same, F.lit(0).cast("bigint").alias("low"), F.col("n").alias("high"))
    repeated = whole.union(partly.join(whole, same, "left_anti"))
    spans = found.join(repeated, same).groupBy("id").agg(
        F.collect_list(
            F.struct((F.col("first") + F.col("low")).alias("low"), (F.col("first") + F.col("high") + length - 1).alias("high"))
        ).alias("spans")
    )
    return texts.join(spans, "id", "left").mapInArrow(
        _keep, f"id {kind}, kept binary, n_removed bigint, spans array<struct<low:bigint,high:bigint>>"
    ).withColumnRenamed("id", id_col)


def repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is text of 400 bytes or more that occurs elsewhere, and a digest of the rest."""
    cut = without_repeats(read(spark, tables_dir, "documents"))
    return cut.select(
        "doc_id", (F.length("kept") + F.col("n_removed")).alias("n_bytes"), "n_removed",
        F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
