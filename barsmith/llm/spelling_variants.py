"""Words of a corpus that are one letter apart, each with the common form it may be a misspelling of.

Comparing all words with each other is out of the question, and so is shuffling all
of a word's possible edits. Instead every word makes its edits in place and looks
them up in Bloom filters of the vocabulary, one per word length, which every task
holds. The few edits that a filter knows are joined to the vocabulary itself, which
removes those it was wrong about.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm import hashing
from barsmith.llm.scratch import for_tasks, written

#: Latin letters; code points in order. Of the capitals only A-Z are lowered.
WORD = r"[A-Za-zÀ-ÿ]+"
CAPITALS = "".join(map(chr, range(65, 91)))
LETTERS = np.array([*range(97, 123), *range(0xC0, 0x100)], np.uint32)
#: Words of this length or longer share a filter.
LONGEST = 64
#: Filter bits per word. Beyond ``MOST_BLOCKS`` blocks of 64 bits (32 MB) words share
#: bits more often: then more edits reach the join, and the result stays the same.
BITS = 32
MOST_BLOCKS = 1 << 22
#: Edits that a task looks up at once.
EDITS = 1 << 20


def vocabulary(docs: DataFrame, text_col: str = "text", min_letters: int = 6, min_count: int = 5) -> DataFrame:
    """The words of all texts with ``min_letters`` and ``min_count`` occurrences or more: ``word, n``."""
    runs = docs.select(F.explode(F.regexp_extract_all(F.col(text_col), F.lit(WORD), F.lit(0))).alias("word"))
    # Counted as written first, so that only distinct words are shuffled and lowered.
    counts = runs.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n"))
    lowered = counts.select(F.translate("word", CAPITALS, CAPITALS.lower()).alias("word"), "n")
    return lowered.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The places of words of equal length, and a matrix of their code points."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(lengths, kind="stable")
    for places in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        size = lengths[places[0]] if len(places) else 0
        step = max(1, EDITS // (len(LETTERS) * max(1, size)))
        for at in range(0, len(places) if size else 0, step):
            some = places[at : at + step]
            yield some, np.frombuffer("".join(words[i] for i in some).encode("utf-32-le"), np.uint32).reshape(len(some), size)


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def _values(codes: np.ndarray) -> np.ndarray:
    return hashing.mix(codes.astype(np.uint64) + np.uint64(1))


def _block_and_bits(sums: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """A word's block in a filter of so many blocks, and the four bits set there."""
    hashes, one = hashing.mix(sums), np.uint64(1)
    bits = np.zeros(hashes.shape, np.uint64)
    for shift in (0, 6, 12, 18):
        bits |= one << ((hashes >> np.uint64(shift)) & np.uint64(63))
    return ((hashes >> np.uint64(24)) % np.uint64(blocks)).astype(np.int64), bits


class Filters:
    """Blocked Bloom filters of words, one per length, side by side in one array of blocks."""

    def __init__(self, counts: dict[int, int]):
        wanted = np.array([max(1, -(-counts.get(size, 0) * BITS // 64)) for size in range(LONGEST + 1)])
        self.sizes = np.maximum(1, wanted * min(1, MOST_BLOCKS / wanted.sum())).astype(np.int64)
        self.begins = np.cumsum(self.sizes) - self.sizes
        self.bits = np.zeros(self.sizes.sum(), np.uint64)

    def place(self, sums: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        block, bits = _block_and_bits(sums, self.sizes[min(size, LONGEST)])
        return block + self.begins[min(size, LONGEST)], bits

    def may_hold(self, sums: np.ndarray, size: int) -> np.ndarray:
        block, bits = self.place(sums, size)
        return self.bits[block] & bits == bits


def _filter_bits(filters: Filters):
    def run(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for _, codes in by_length(batch.column("word").to_pylist()):
                sums = (_values(codes) * _powers(hashing.BASE, codes.shape[1])).sum(axis=1, dtype=np.uint64)
                block, bits = filters.place(sums, codes.shape[1])
                yield pa.record_batch({"block": pa.array(block), "bits": pa.array(bits.view(np.int64))})

    return run


def _known_edits(shared):
    """Edits of each word that the filters know: one letter less, or a later letter in place of one.

    The other edits of a word are found from the word that they lead to.
    """

    def run(batches: Iterator[pa.RecordBatch]):
        filters, letter_values = shared(), _values(LETTERS)
        for batch in batches:
            words = batch.column("word").to_pylist()
            own, other = [], []
            for places, codes in by_length(words):
                size = codes.shape[1]
                powers = _powers(hashing.BASE, size)
                values = _values(codes)
                before = np.concatenate([np.zeros((len(codes), 1), np.uint64), np.cumsum(values * powers, axis=1, dtype=np.uint64)], axis=1)
                whole = before[:, -1:]
                shorter = before[:, :-1] + (whole - before[:, 1:]) * np.uint64(hashing.UNBASE)
                known = filters.may_hold(shorter, size - 1)
                # Of equal neighbours only the last is taken out.
                known[:, :-1] &= codes[:, :-1] != codes[:, 1:]
                for row, at in zip(*(x.tolist() for x in np.nonzero(known))):
                    word = words[places[row]]
                    own.append(word)
                    other.append(word[:at] + word[at + 1 :])
                for at in range(size):
                    changed = whole + (letter_values - values[:, at : at + 1]) * powers[at]
                    known = filters.may_hold(changed, size) & (LETTERS > codes[:, at : at + 1])
                    for row, letter in zip(*(x.tolist() for x in np.nonzero(known))):
                        word = words[places[row]]
                        own.append(word)
                        other.append(word[:at] + chr(LETTERS[letter]) + word[at + 1 :])
            yield pa.record_batch({"word": pa.array(own, pa.string()), "other": pa.array(other, pa.string())})

    return run


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of words that differ by one inserted, deleted or replaced letter: ``word, near, near_n``, in both directions.

    ``words`` has distinct words of Latin letters and their counts: ``word, n``.
    """
    shard = F.least(F.length("word"), F.lit(LONGEST)).alias("size")
    filters = Filters({r.size: r.n for r in words.groupBy(shard).agg(F.count("*").alias("n")).collect()})
    blocks = words.select("word").mapInArrow(_filter_bits(filters), "block bigint, bits bigint")
    filled = blocks.groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()
    filters.bits[filled.column("block").to_numpy()] = filled.column("bits").to_numpy().view(np.uint64)
    shared = for_tasks(words.sparkSession, filters)
    # A word makes far more work than its bytes suggest, so words are spread by number.
    parts = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    edits = words.select("word").repartition(parts).mapInArrow(_known_edits(shared), "word string, other string")
    known = edits.join(words.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other").join(words, "word")
    return known.select("word", F.inline(F.array(
        F.struct(F.col("word").alias("from"), F.col("other").alias("near"), F.col("other_n").alias("near_n")),
        F.struct(F.col("other").alias("from"), F.col("word").alias("near"), F.col("n").alias("near_n")),
    ))).select(F.col("from").alias("word"), "near", "near_n")


def last_forms(forms: DataFrame) -> DataFrame:
    """Where the way from each ``word`` to its ``form``, that word's form and so on ends: ``word, root``.

    Each step doubles the way gone, so a way of n words takes about log2(n) steps.
    """
    roots = written(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(onward, "root", "left_semi").isEmpty():
            return roots
        roots = written(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")


def spelling_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """Each word with the common form that it may be a variant of.

    ``words`` has distinct words of Latin letters and their counts, as ``vocabulary``
    returns them: ``word, n``. Two words are near if one inserted, deleted or replaced
    letter leads from one to the other. A word's ``form`` is its most frequent near word
    (ties: the first in code-point order) if that occurs at least ``times`` (2 or more)
    times as often, else null. ``root`` is the end of the way from form to form, the word
    itself without one. Returns ``word, form, root, n, n_near, form_n``; an empty table
    gives none.
    """
    if times < 2:
        raise ValueError("a form must be at least 2 times as frequent")
    words = written(words.select("word", "n"), "vocabulary")
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    found = words.join(near, "word", "left").withColumn("best", F.when(-F.col("best.less") >= times * F.col("n"), F.col("best")))
    found = written(
        found.select("word", F.col("best.near").alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), (-F.col("best.less")).alias("form_n")),
        "forms",
    )
    roots = last_forms(found.where(F.col("form").isNotNull()))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
