"""Finding and cutting benchmark passages out of training documents.

Each shard of documents gets an FM-index over its words: the Burrows-Wheeler
transform in a wavelet matrix, whose ranks let all test phrases be searched
backwards at once, and the places of every few suffixes, from which those of
the matches follow. Only stretches of words that could hold a phrase are
indexed: those in which every pair of neighbours also occurs in the benchmark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm import hashing
from barsmith.llm.scratch import read
from barsmith.llm.suffixes import suffix_order

#: 0-9, a-z and everything beyond ASCII, after A-Z are lowered.
WORD_BYTES = np.isin(np.arange(256), [*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)])
#: Benchmark text searched for in one pass over the documents.
BLOCK_BYTES = 32 << 20
SAMPLED = 8
SPANS = "array<struct<first:bigint,last:bigint,start:bigint,end:bigint>>"


class WordIndex:
    """FM-index of a sequence of numbers whose last one is its only 0."""

    def __init__(self, symbols: np.ndarray):
        self.bits = max(1, int(symbols.max()).bit_length())
        order = suffix_order(symbols, len(symbols), self.bits)
        self.before = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=(1 << self.bits) + 1))])
        self.levels = []
        rest = self.transform = symbols[order - 1]
        for bit in range(self.bits - 1, -1, -1):
            ones = (rest >> bit) & 1
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones)]), len(ones) - int(ones.sum())))
            rest = np.concatenate([rest[ones == 0], rest[ones == 1]])
        self.marked = order % SAMPLED == 0
        self.place = np.where(self.marked, order, 0)

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the transform before each place."""
        start = np.zeros_like(at)
        for bit, ones, zeros in self.levels:
            one = (symbol >> bit) & 1 == 1
            start = np.where(one, zeros + ones[start], start - ones[start])
            at = np.where(one, zeros + ones[at], at - ones[at])
        return at - start

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First row and end of the rows that begin with each phrase, one phrase per line."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.transform), np.int64)
        for symbol in phrases.T[::-1]:
            low = self.before[symbol] + self.rank(symbol, low)
            high = self.before[symbol] + self.rank(symbol, high)
        return low, np.maximum(low, high)

    def places(self, rows: np.ndarray) -> np.ndarray:
        """Where the suffixes of the rows begin: steps back to a sampled one, counted."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        while len(left := np.flatnonzero(~self.marked[rows])):
            symbol = self.transform[rows[left]]
            rows[left] = self.before[symbol] + self.rank(symbol, rows[left])
            steps[left] += 1
        return self.place[rows] + steps


class Phrases:
    """The windows of ``window`` words of benchmark items; a shorter item is one window."""

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        words = hashing.Words([text for _, text in items], WORD_BYTES)
        self.words = np.unique(words.hash)
        number = np.searchsorted(self.words, words.hash) + 1
        found: dict[tuple[int, ...], set[str]] = {}
        pairs = set()
        for (item, _), a, b in zip(items, words.of_text[:-1], words.of_text[1:]):
            own = number[a:b].tolist()
            pairs.update(zip(own, own[1:]))
            for k in range(max(1, len(own) - window + 1) if own else 0):
                found.setdefault(tuple(own[k : k + window]), set()).add(item)
        self.pairs = np.unique(np.array([a * (len(self.words) + 1) + b for a, b in pairs], np.int64))
        self.shortest = min(map(len, found), default=0)
        self.by_length = {}
        for n in sorted({len(p) for p in found}):
            same = [p for p in found if len(p) == n]
            self.by_length[n] = np.array(same, np.int64), [sorted(found[p]) for p in same]

    def number(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word, 0 where no item has it."""
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, at + 1, 0)

    def occurrences(self, words: hashing.Words) -> Iterator[tuple[int, int, list[str]]]:
        """First word, number of words and items of each occurrence."""
        number = self.number(words.hash)
        pair = number[:-1] * (len(self.words) + 1) + number[1:]
        at = np.minimum(np.searchsorted(self.pairs, pair), max(0, len(self.pairs) - 1))
        tied = np.zeros(len(number) + 1, bool)
        if len(self.pairs):
            tied[1:-1] = (self.pairs[at] == pair) & (number[:-1] > 0) & (number[1:] > 0)
        tied[words.of_text] = False
        begins = np.flatnonzero(~tied[:-1])
        sizes = np.diff(np.append(begins, len(number)))
        useful = (sizes >= self.shortest) & (number[begins] > 0)
        begins, sizes = begins[useful], sizes[useful]
        if not len(begins):
            return
        # Each stretch is followed by a number that no phrase has.
        start = np.cumsum(sizes + 1) - sizes - 1
        word = np.repeat(begins - start, sizes + 1) + np.arange((sizes + 1).sum())
        symbols = np.append(number[np.minimum(word, len(number) - 1)], 0)
        symbols[start + sizes] = len(self.words) + 1
        index = WordIndex(symbols)
        for n, (phrases, items) in self.by_length.items():
            low, high = index.search(phrases)
            counts = high - low
            rows = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            for phrase, place in zip(np.repeat(np.arange(len(phrases)), counts).tolist(), index.places(rows).tolist()):
                yield int(word[place]), n, items[phrase]


def _search(broadcast, window: int):
    def run(batches: Iterator[pa.RecordBatch]):
        phrases = Phrases(broadcast.value, window)
        for batch in batches:
            texts = hashing.text_bytes(batch.column("text"))
            spans, items = batch.column("spans").to_pylist(), batch.column("items").to_pylist()
            counts = []
            for part in hashing.blocks(texts):
                words = hashing.Words(texts[part], WORD_BYTES)
                counts += np.diff(words.of_text).tolist()
                if not phrases.shortest or not len(words.hash):
                    continue
                for first, n, found in sorted(phrases.occurrences(words), key=lambda x: x[:2]):
                    i = int(np.searchsorted(words.of_text, first, side="right")) - 1
                    own, offset = spans[part.start + i], words.text_start[i]
                    own.append({
                        "first": first - int(words.of_text[i]), "last": first - int(words.of_text[i]) + n,
                        "start": int(words.start[first] - offset), "end": int(words.end[first + n - 1] - offset),
                    })
                    items[part.start + i] += found
            yield pa.record_batch([
                batch.column("id"), batch.column("text"), pa.array(counts, pa.int64()),
                pa.array([merged(s) for s in spans], batch.schema.field("spans").type),
                pa.array([sorted(set(x)) for x in items], pa.list_(pa.string())),
            ], ["id", "text", "n_words", "spans", "items"])

    return run


def merged(spans: list[dict]) -> list[dict]:
    """Runs of words that any of the spans covers."""
    out: list[dict] = []
    for s in sorted(spans, key=lambda s: s["first"]):
        if out and s["first"] <= out[-1]["last"]:
            if s["last"] > out[-1]["last"]:
                out[-1] |= {"last": s["last"], "end": s["end"]}
        else:
            out.append(dict(s))
    return out


def _item_blocks(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[list[tuple[str, bytes]]]:
    block, size = [], 0
    rows = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).alias("text")).dropna()
    for row in rows.toLocalIterator():
        block.append((row["item"], row["text"].encode()))
        size += len(block[-1][1])
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    yield block


def benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", window: int = 10,
) -> DataFrame:
    """Where the documents repeat ``window`` consecutive words of a benchmark item.

    An item of fewer words counts as a whole; one without words, or a null id or
    text, never matches. Returns ``id_col, text, n_words, spans, items``: merged
    runs of matched words (``first``, ``last``: word numbers; ``start``, ``end``:
    bytes; ends exclusive) and the ids of the items found. Null texts have no
    words. The benchmark is sent to the tasks in blocks of bounded size, each of
    which takes a pass over the documents. Other columns are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, text string, n_words bigint, spans {SPANS}, items array<string>"
    rows = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.array().cast(SPANS).alias("spans"),
        F.array().cast("array<string>").alias("items"),
    )
    context = docs.sparkSession.sparkContext
    for block in _item_blocks(benchmark, item_col, item_text_col):
        rows = rows.mapInArrow(_search(context.broadcast(block), window), schema)
    return rows.withColumnRenamed("id", id_col)


def without_spans(text, spans):
    """``text`` with the byte ranges of ``spans`` cut out."""
    whole = F.encode(text, "UTF-8")
    state = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("out"))

    def add(s, x):
        gap = F.decode(F.substring(whole, (s["at"] + 1).cast("int"), (x["start"] - s["at"]).cast("int")), "UTF-8")
        return F.struct(x["end"].alias("at"), F.concat(s["out"], gap).alias("out"))

    rest = lambda s: F.concat(s["out"], F.decode(F.substring(whole, (s["at"] + 1).cast("int"), F.length(whole)), "UTF-8"))
    return F.when(F.size(spans) > 0, F.aggregate(spans, state, add, rest)).otherwise(text)


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document stand in a passage of the benchmark, and of which items."""
    found = benchmark_passages(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["last"] - s["first"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"), "items").select(
        "doc_id", "n_words", "n_hit", "n_items",
        F.sha2(F.array_join(F.sort_array("items"), ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
