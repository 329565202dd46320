"""Log-probabilities of texts under a hierarchical Pitman-Yor model of word pairs.

Every common word, as the word before, is a restaurant; the words that follow it are
its customers. Customers of one word share tables, and each table sends one customer
to the restaurant that all contexts share as their parent. Words too rare to be a
context or a dish of their own are one dish; which rare word it is comes from one more
restaurant. Seatings are sampled by Gibbs, a dish of a restaurant at a time, and
predictive probabilities are averaged over samples.

A word is common if it makes up a given share of all training tokens, so there are at
most as many common words as that share goes into 1. Tables per common word are
therefore small at any size of corpus and travel with the tasks; what grows with the
corpus, counts of pairs and of rare words, is only joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm import hashing
from barsmith.llm.scratch import for_tasks, read, written
from barsmith.session import delete_own_folder, run_folder

#: The hash that stands for the end of a text.
END = np.uint64(1)
#: Numbers of the dish of all rare words, of the end (also the context of a first word), and the context of rare words.
RARE, LAST, SPELLING = 0, 1, -1
BLOCK_BYTES = 8 << 20
PAIR = np.int64(1) << np.int64(32)


def tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of each text and of its end, and the text each belongs to."""
    words = hashing.Words(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(words.of_text) + 1)
    hashes = np.full(len(owner), END)
    is_word = np.ones(len(owner), bool)
    is_word[words.of_text[1:] + np.arange(len(texts))] = False
    hashes[is_word] = words.hash
    return hashes, owner


def sizes_fit(largest: np.ndarray, ties: np.ndarray, discount: float) -> np.ndarray:
    """Log weight of a largest table of this size, shared with so many equal ones."""
    exact = np.arange(1, 4096)
    small = np.concatenate([[0, 0], np.cumsum(np.log((exact - discount) / (exact + 1)))])
    tail = small[4096] - (1 + discount) * np.log(np.maximum(largest, 4096) / 4096)
    return np.where(largest < 4096, small[np.minimum(largest, 4096)], tail) - np.log(ties)


def reseat(rng, customers, tables, fit, mass, discount: float, moves: int) -> tuple[np.ndarray, np.ndarray]:
    """New seatings of dishes, given all others: their tables, and the weight of their largest one.

    ``mass`` is the weight with which a customer opens a table, next to customers less
    ``discount`` for each table there is. Seen from its largest table, the others of a
    dish are then a Poisson number of tables whose sizes are independent, but for what is
    left to the largest. So they are drawn that way, and the draw is accepted by the
    weight of what is left.
    """
    tables, fit = tables.copy(), fit.copy()
    for _ in range(moves):
        others = rng.poisson(np.where(customers > 1, mass / discount, 0))
        at = np.flatnonzero(others)
        size = rng.geometric(np.maximum(rng.beta(discount, 1 - discount, others.sum()), 1e-12))
        begins = np.cumsum(others[at]) - others[at]
        left, ties = customers.copy(), np.ones(len(customers))
        left[at] -= np.add.reduceat(size, begins) if len(at) else 0
        greatest = np.maximum.reduceat(size, begins) if len(at) else size
        ties[at] += np.add.reduceat(size == np.repeat(left[at], others[at]), begins) if len(at) else 0
        possible = left >= 1
        possible[at] &= left[at] >= greatest
        new = sizes_fit(np.maximum(left, 1), ties, discount)
        taken = possible & (np.log(rng.random(len(customers))) < new - fit)
        tables[taken], fit[taken] = others[taken] + 1, new[taken]
    return tables, fit


@dataclass
class Restaurants:
    """What all tasks know: common words, customers and tables per context, and the parent restaurant.

    Arrays per context begin with the one of rare words.
    """

    words: np.ndarray
    numbers: np.ndarray
    counts: np.ndarray
    n_tokens: int
    n_types: int
    n_rare: int
    customers: np.ndarray
    discounts: np.ndarray
    strength: float
    tables: np.ndarray = None
    arrivals: np.ndarray = None
    parent_tables: np.ndarray = None
    #: Per sample: the weight of the parent in each context, and the parent's probability of each dish.
    samples: list = field(default_factory=list)
    #: Pairs that are common themselves, in order, with the logarithm by which they beat an unseen pair.
    pairs: np.ndarray = None
    gains: np.ndarray = None

    def dishes(self, hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, self.numbers[at], RARE)

    def parent(self, dish: np.ndarray, own: np.ndarray | int = 0) -> np.ndarray:
        """The parent's probability of dishes without ``own`` of their customers there."""
        d = self.discounts[2]
        others = self.arrivals[dish] - own
        tables = np.minimum(self.parent_tables[dish], others)
        everyone = self.strength + self.arrivals.sum() - own
        return (others - d * tables + (self.strength + d * self.parent_tables.sum()) / len(self.arrivals)) / everyone

    def seat_parent(self, rng, arrivals: np.ndarray) -> None:
        """Seat the customers that the contexts' tables send to the parent."""
        d, self.arrivals = self.discounts[2], arrivals
        tables = (arrivals > 0).astype(np.int64)
        fit = sizes_fit(np.maximum(arrivals, 1), np.ones(len(arrivals)), d)
        for _ in range(20):
            mass = (self.strength + d * (tables.sum() - tables)) / len(arrivals)
            tables, fit = reseat(rng, arrivals, tables, fit, mass, d, 1)
        self.parent_tables = tables

    def keep_sample(self) -> None:
        d = np.where(np.arange(len(self.tables)) == 0, self.discounts[0], self.discounts[1])
        weight = (self.strength + d * self.tables) / (self.strength + self.customers)
        self.samples.append((weight, self.parent(np.arange(len(self.arrivals)))))

    def unseen(self, context: np.ndarray, dish: np.ndarray) -> np.ndarray:
        """The averaged probability of dishes in contexts where they were never served."""
        known = np.where(context == SPELLING, 0, dish)
        total = sum(w[context + 1] * np.where(context == SPELLING, 1 / (self.n_rare + 1), p[known]) for w, p in self.samples)
        return total / len(self.samples)


def _count_words(batches: Iterator[pa.RecordBatch]):
    for batch in batches:
        texts = hashing.text_bytes(batch.column("text"))
        for part in hashing.blocks(texts, BLOCK_BYTES):
            word, n = np.unique(tokens(texts[part])[0], return_counts=True)
            yield pa.record_batch({"word": pa.array(word.view(np.int64)), "n": pa.array(n)})


def _pairs(model: Restaurants, hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The dish of every token and its context, the dish before it."""
    dish = model.dishes(hashes)
    before = np.concatenate([[LAST], dish[:-1]])
    before[np.flatnonzero(np.diff(owner, prepend=-1))] = LAST
    return before, dish


def _count_pairs(shared):
    def run(batches: Iterator[pa.RecordBatch]):
        model = shared()
        for batch in batches:
            texts = hashing.text_bytes(batch.column("text"))
            for part in hashing.blocks(texts, BLOCK_BYTES):
                before, dish = _pairs(model, *tokens(texts[part]))
                pair, n = np.unique(before * PAIR + dish, return_counts=True)
                yield pa.record_batch({"context": pa.array(pair // PAIR, pa.int32()), "dish": pa.array(pair % PAIR), "n": pa.array(n)})

    return run


SEATING = "context int, dish bigint, n bigint, tables bigint, fit double, sampled bigint"


def _sweep(model: Restaurants, sweep: int, keep: bool, moves: int):
    """Reseat every dish of every context, given the totals of the sweep before."""

    def run(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            if not batch.num_rows:
                continue
            context, dish, n, tables, fit, sampled = (c.to_numpy() for c in batch.columns)
            # The same rows are seated alike if a task is repeated.
            rng = np.random.default_rng([sweep, context[0] + 1, abs(int(dish[0])), len(n)])
            spelling = context == SPELLING
            parent = np.where(spelling, 1 / (model.n_rare + 1), model.parent(np.where(spelling, 0, dish), np.where(spelling, 0, tables)))
            tables, fit = tables.copy(), fit.copy()
            for level, rows in enumerate((spelling, ~spelling)):
                d = model.discounts[level]
                others = np.maximum(model.tables[context[rows] + 1] - tables[rows], 0)
                mass = (model.strength + d * others) * np.maximum(parent[rows], 0)
                tables[rows], fit[rows] = reseat(rng, n[rows], tables[rows], fit[rows], mass, d, moves)
            columns = [context, dish, n, tables, fit, sampled + tables * keep]
            yield pa.record_batch([pa.array(c) for c in columns], batch.schema.names)

    return run


def _gains(shared):
    """How much likelier each pair or rare word that was seen is than an unseen one, as a logarithm."""

    def run(batches: Iterator[pa.RecordBatch]):
        model = shared()
        for batch in batches:
            context, dish, n, sampled = (batch.column(c).to_numpy() for c in ("context", "dish", "n", "sampled"))
            d = np.where(context == SPELLING, model.discounts[0], model.discounts[1])
            own = (n - d * sampled / len(model.samples)) / (model.strength + model.customers[context + 1])
            gain = np.log10(1 + own / model.unseen(context, dish))
            yield pa.record_batch({"context": batch.column("context"), "dish": batch.column("dish"), "n": batch.column("n"), "gain": pa.array(gain)})

    return run


def _discount(once: int | None, twice: int | None) -> float:
    """The usual estimate from how many dishes were served once and twice."""
    once, twice = once or 0, twice or 0
    return float(np.clip(once / max(1, once + 2 * twice), 0.1, 0.9))


def _totals(seats: DataFrame, key: str, size: int) -> np.ndarray:
    """Tables per context, or per dish of the common words, as an array."""
    rows = seats.groupBy(key).agg(F.sum("tables").alias("tables")).toArrow()
    total = np.zeros(size, np.int64)
    total[rows.column(key).to_numpy() + (key == "context")] = rows.column("tables").to_numpy()
    return total


def train(
    docs: DataFrame, text_col: str = "text", share: float = 2e-5, strength: float = 1.0, burn_in: int = 3, samples: int = 3, moves: int = 3
) -> tuple[Restaurants, DataFrame]:
    """Learn a model from all texts; returns what tasks need to know, and the table of seen pairs and rare words.

    Words that make up ``share`` of all tokens or more are dishes and contexts of their
    own. ``strength`` is the concentration of every restaurant. After ``burn_in`` sweeps
    over all seatings, each of ``samples`` more counts towards the averages; a sweep tries
    ``moves`` new seatings of each dish.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(text_col).alias("text"))
    words = written(texts.mapInArrow(_count_words, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")), "words")
    end = int(END)
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("types")).first()
    is_common = (F.col("n") >= share * total.tokens) | (F.col("word") == end)
    common = words.where(is_common).toArrow()
    hashes, counts = common.column("word").to_numpy().view(np.uint64), common.column("n").to_numpy()
    order = np.argsort(hashes)
    order = order[hashes[order] != END]
    listed = np.concatenate([[END], hashes[order]])
    n_end = int(counts[hashes == END].sum())
    rare = words.where(~is_common)
    of_rare = rare.agg(
        F.count("*").alias("types"), F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"),
        F.count_if(F.col("n") == 1).alias("once"), F.count_if(F.col("n") == 2).alias("twice"),
    ).first()
    size = len(listed) + 1
    model = Restaurants(
        listed, np.arange(1, size), np.concatenate([[0, n_end], counts[order]]), total.tokens, total.types, of_rare.types,
        np.zeros(size + 1, np.int64), np.full(3, 0.5), strength,
    )
    pairs = texts.mapInArrow(_count_pairs(for_tasks(spark, model)), "context int, dish bigint, n bigint")
    seen = pairs.groupBy("context", "dish").agg(F.sum("n").alias("n")).union(rare.select(F.lit(SPELLING), "word", "n"))
    zero = F.lit(0).cast("bigint")
    # A dish begins with all its customers at one table.
    first = seen.select("context", "dish", "n", F.lit(1).cast("bigint").alias("tables"), F.lit(float("-inf")).alias("fit"), zero.alias("sampled"))
    folder = run_folder(spark, "seatings")
    first.write.parquet(f"{folder}/0")
    seats = spark.read.schema(SEATING).parquet(f"{folder}/0")
    few = seats.where(F.col("context") >= 0).agg(F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    by_context = seats.groupBy("context").agg(F.sum("n").alias("n")).toArrow()
    model.customers[by_context.column("context").to_numpy() + 1] = by_context.column("n").to_numpy()
    model.discounts = np.array([_discount(of_rare.once, of_rare.twice), _discount(*few), 0.5])
    for sweep in range(burn_in + samples + 1):
        if sweep:
            keep = sweep > burn_in
            seats.mapInArrow(_sweep(model, sweep, keep, moves), SEATING).write.parquet(f"{folder}/{sweep}")
            seats = spark.read.schema(SEATING).parquet(f"{folder}/{sweep}")
            delete_own_folder(spark, f"{folder}/{sweep - 1}")
        model.tables = _totals(seats, "context", size + 1)
        model.seat_parent(np.random.default_rng(sweep), _totals(seats.where(F.col("context") >= 0), "dish", size))
        if sweep > burn_in:
            model.keep_sample()
    gains = written(seats.mapInArrow(_gains(for_tasks(spark, model)), "context int, dish bigint, n bigint, gain double"), "gains")
    delete_own_folder(spark, folder)
    often = (F.col("context") >= 0) & (F.col("n") >= share * total.tokens)
    top = gains.where(often).toArrow()
    keys = top.column("context").to_numpy() * PAIR + top.column("dish").to_numpy()
    model.pairs, model.gains = np.sort(keys), top.column("gain").to_numpy()[np.argsort(keys)]
    return model, gains.where(~often)


def _grouped(keys: np.ndarray, owner: np.ndarray, ids: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
    """Distinct keys, and for each the ids of the texts that hold it, once for each time."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    begins = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(keys) else np.zeros(0, np.int64)
    offsets = pa.array(np.append(begins, len(keys)), pa.int32())
    return ordered[begins], pa.ListArray.from_arrays(offsets, ids.take(pa.array(owner[order])))


def _score_parts(shared):
    """Per text, its score as if all rare pairs were unseen; and rows that ask for what these pairs add."""

    def run(batches: Iterator[pa.RecordBatch]):
        model = shared()
        for batch in batches:
            ids, texts = batch.column("id"), hashing.text_bytes(batch.column("text"))
            for part in hashing.blocks(texts, BLOCK_BYTES):
                some = ids.slice(part.start, part.stop - part.start)
                hashes, owner = tokens(texts[part])
                before, dish = _pairs(model, hashes, owner)
                rare, pair = dish == RARE, before * PAIR + dish
                count = model.counts[dish]
                score = np.log10(model.unseen(before, dish))
                score[rare] += np.log10(model.unseen(np.array([SPELLING]), np.array([0])))
                known = np.zeros(len(pair), bool)
                if len(model.pairs):
                    at = np.minimum(np.searchsorted(model.pairs, pair), len(model.pairs) - 1)
                    known = model.pairs[at] == pair
                    score[known] += model.gains[at[known]]
                base = np.log10(np.where(rare, 0, count) + 1) - np.log10(model.n_tokens + model.n_types + 1)
                size = len(some)
                own = {
                    "n_tokens": np.bincount(owner, minlength=size), "n_known": np.bincount(owner, ~rare & (count > 0), size).astype(np.int64),
                    "base_score": np.bincount(owner, base, size), "score": np.bincount(owner, score, size),
                }
                # Keys of their own spread the texts' rows over all tasks.
                spread = hashing.mix(np.arange(size, dtype=np.uint64) + hashes.sum(dtype=np.uint64)).view(np.int64)
                seen, in_pairs = _grouped(pair[~known], owner[~known], some)
                words, in_words = _grouped(hashes[rare].view(np.int64), owner[rare], some)
                each = pa.ListArray.from_arrays(pa.array(np.arange(size + 1), pa.int32()), some)
                for context, key, docs, sums in (
                    (np.full(size, -2), spread, each, own), (seen // PAIR, seen % PAIR, in_pairs, {}), (np.full(len(words), SPELLING), words, in_words, {})
                ):
                    none = np.zeros(len(key))
                    yield pa.record_batch({
                        "context": pa.array(context, pa.int32()), "dish": pa.array(key, pa.int64()), "docs": docs,
                        **{c: pa.array(sums.get(c, none), pa.int64() if c.startswith("n_") else pa.float64()) for c in own},
                    })

    return run


def score_documents(docs: DataFrame, model: Restaurants, gains: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The log10 probability of every text under a model that ``train`` returned.

    A text's tokens are its words (longest runs of characters other than ASCII white
    space, A-Z lowered) and its end. Returns ``id_col, n_tokens``; ``n_known``, tokens seen
    in training; ``train_tokens``; ``base_score``, where each token counts with its own
    frequency plus one; and ``score``. A null or empty text has its end only. Ids are
    unique and not null; other columns are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    parts = texts.mapInArrow(
        _score_parts(for_tasks(docs.sparkSession, model)),
        f"context int, dish bigint, docs array<{kind}>, n_tokens bigint, n_known bigint, base_score double, score double",
    )
    is_word = F.col("context") == SPELLING
    seen = gains.select("context", "dish", "gain", F.when(is_word, F.log10(F.col("n") + 1)).alias("base"), is_word.cast("bigint").alias("known"))
    worth = parts.join(seen, ["context", "dish"], "left").select(
        F.explode("docs").alias(id_col), "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        (F.col("base_score") + F.coalesce("base", F.lit(0.0))).alias("base_score"), (F.col("score") + F.coalesce("gain", F.lit(0.0))).alias("score"),
    )
    sums = worth.groupBy(id_col).agg(*[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")])
    return sums.select(id_col, "n_tokens", "n_known", F.lit(model.n_tokens).cast("bigint").alias("train_tokens"), "base_score", "score")


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How probable every document is, by a model that learns from six in seven of them."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scored = score_documents(docs, *train(docs.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
