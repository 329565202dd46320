"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. Its features and those of its neighbours speak for
one or the other, and adjoining lines tend to agree. The forward-backward
algorithm turns that into the probability that each line is good; weighted by
length, these add up to the quality of the document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm import hashing
from barsmith.llm.scratch import read

#: Features of a line: a constant; logarithms of its words and of its bytes per
#: word; shares of its bytes that are capitals, digits, exclamation marks, bars
#: and other symbols; shares of its words that repeat the word before, any
#: earlier word of the line, or any earlier line.
N_FEATURES = 11


@dataclass
class Lines:
    """The lines with a word of several texts: features, lengths, and where each text's begin."""

    features: np.ndarray
    size: np.ndarray
    of_text: np.ndarray


def line_features(texts: list[bytes]) -> Lines:
    words = hashing.Words(texts, lower=False)
    raw = words.raw
    ends = np.flatnonzero(raw == 10)
    line_of_word = np.searchsorted(ends, words.start)
    per_line = np.bincount(line_of_word, minlength=len(ends))
    full = np.flatnonzero(per_line)
    starts = np.concatenate([[0], ends[:-1] + 1])
    if not len(full):
        return Lines(np.zeros((0, 3 * N_FEATURES)), np.zeros(0), np.zeros(len(texts) + 1, np.int64))
    size = (ends - starts)[full].astype(float)
    n = per_line[full].astype(float)

    def share(*ranges: tuple[int, int]) -> np.ndarray:
        hit = np.zeros(256, bool)
        for a, b in ranges:
            hit[a : b + 1] = True
        total = np.concatenate([[0], np.cumsum(hit[raw])])
        return (total[ends[full]] - total[starts[full]]) / size

    key = (line_of_word.astype(np.uint64) << np.uint64(40)) | (words.hash >> np.uint64(24))
    same = np.concatenate([[False], key[1:] == key[:-1]])
    ordered = np.sort(key)
    again = ordered[1:][ordered[1:] == ordered[:-1]] >> np.uint64(40)
    count = lambda lines: np.bincount(lines.astype(np.int64), minlength=len(ends))[full] / n
    text_of_line = np.searchsorted(words.text_start, starts[full], side="right") - 1
    sums = np.add.reduceat(words.hash, np.searchsorted(line_of_word, full))
    content = hashing.mix(sums) ^ hashing.mix(text_of_line.astype(np.uint64))
    earlier = np.ones(len(full))
    earlier[np.unique(content, return_index=True)[1]] = 0
    own = np.stack([
        np.ones(len(full)), np.log1p(n), np.log(size / n), share((65, 90)), share((48, 57)), share((33, 33)), share((124, 124)),
        share((35, 38), (42, 42), (60, 62), (64, 64)), count(line_of_word[same]), count(again), earlier,
    ], axis=1)
    of_text = np.searchsorted(text_of_line, np.arange(len(texts) + 1))
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[of_text[:-1][of_text[:-1] < len(own)]] = 0
    last = of_text[1:] - 1
    after[last[last >= 0]] = 0
    return Lines(np.concatenate([own, before, after], axis=1), size, of_text)


def _turns(of_text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Line numbers and texts of the first lines of all texts, then of the second, and so on."""
    counts = np.diff(of_text)
    by_size = np.argsort(-counts, kind="stable")
    for k in range(int(counts.max(initial=0))):
        own = by_size[: np.searchsorted(-counts[by_size], -k, side="left")]
        yield of_text[own] + k, own


def marginals(scores: np.ndarray, change: np.ndarray, of_text: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Probability of each line's labels, summed pairs of neighbours' labels, and log partition sum.

    ``scores`` holds the log weight of each line being good, against bad at 0;
    ``change[a, b]`` that of label b after label a. All texts move on together.
    """
    emit = np.stack([np.zeros(len(scores)), scores], axis=1)
    forward, backward = emit.copy(), np.zeros_like(emit)
    turns = list(_turns(of_text))
    both = lambda x: np.logaddexp(x[:, 0], x[:, 1])
    for (now, _) in turns[1:]:
        forward[now] += both(forward[now - 1][:, :, None] + change)
    for (now, _) in turns[:0:-1]:
        ahead = (emit[now] + backward[now])[:, None, :] + change
        backward[now - 1] = np.logaddexp(ahead[:, :, 0], ahead[:, :, 1])
    joint = forward + backward
    total = np.logaddexp(joint[:, 0], joint[:, 1])
    pairs = np.zeros((2, 2))
    for (now, _) in turns[1:]:
        ahead = forward[now - 1][:, :, None] + change + (emit[now] + backward[now])[:, None, :]
        pairs += np.exp(ahead - total[now][:, None, None]).sum(axis=0)
    first = of_text[:-1][np.diff(of_text) > 0]
    return np.exp(joint - total[:, None]), pairs, float(total[first].sum())


@dataclass
class LineModel:
    """Weights of the (scaled) features and of label changes, and the score of a text without words."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    change: np.ndarray
    empty: float

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Quality of each text from 0 to 1."""
        lines = line_features(texts)
        out = np.full(len(texts), self.empty)
        full = np.flatnonzero(np.diff(lines.of_text))
        if len(full):
            good = marginals((lines.features - self.mean) / self.scale @ self.weights, self.change, lines.of_text)[0][:, 1]
            starts = lines.of_text[full]
            out[full] = np.add.reduceat(good * lines.size, starts) / np.add.reduceat(lines.size, starts)
        return np.clip(out, 0.0, 1.0)


def fit(texts: list[bytes], labels: np.ndarray, steps: int = 150, rate: float = 0.1, shrink: float = 1e-3) -> LineModel:
    """Gradient ascent on the likelihood that all lines of a text have its label.

    Without texts every score is 0.5; without a word in them, the share of good ones.
    """
    lines = line_features(texts)
    n = lines.features.shape[1]
    empty = float((labels.sum() + 1) / (len(labels) + 2))
    model = LineModel(np.zeros(n), np.ones(n), np.zeros(n), np.zeros((2, 2)), empty)
    if not len(lines.size):
        return model
    constant = lines.features.std(axis=0) < 1e-9
    model.mean = np.where(constant, 0.0, lines.features.mean(axis=0))
    model.scale = np.where(constant, 1.0, lines.features.std(axis=0))
    features = (lines.features - model.mean) / model.scale
    counts = np.diff(lines.of_text)
    target = np.repeat(labels, counts).astype(float)
    seen = np.diag([np.sum((counts - 1)[(counts > 0) & (labels == k)]) for k in (0, 1)]).astype(float)
    values = np.zeros(n + 4)
    first, second = np.zeros(n + 4), np.zeros(n + 4)
    for step in range(1, steps + 1):
        chance, pairs, _ = marginals(features @ values[:n], values[n:].reshape(2, 2), lines.of_text)
        slope = np.concatenate([features.T @ (target - chance[:, 1]), (seen - pairs).ravel()]) / len(texts) - shrink * values
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope**2
        values += rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    model.weights, model.change = values[:n], values[n:].reshape(2, 2)
    return model


def train(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, sample_rows: int, seed: int = 1) -> LineModel:
    """A model of at most ``sample_rows`` labelled documents, drawn by a seeded hash of their id."""
    drawn = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    drawn = drawn.orderBy(F.xxhash64(F.lit(seed), "id"), "id").limit(sample_rows)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = texts.join(drawn, "id").orderBy("id").select("text", "label").toArrow()
    return fit(hashing.text_bytes(rows.column("text").combine_chunks()), rows.column("label").to_numpy())


def score_documents(docs: DataFrame, model: LineModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, score``: the quality of every whole text; null and wordless ones get the share of good texts."""
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            texts = hashing.text_bytes(batch.column(1))
            scores = [model.score(texts[part]) for part in hashing.blocks(texts)]
            yield pa.record_batch({"id": batch.column(0), "score": pa.array(np.concatenate([np.zeros(0), *scores]))})

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, f"id {kind}, score double")
    return rows.withColumnRenamed("id", id_col)


def document_scores(spark: SparkSession, tables_dir: str, sample_rows: int = 6000) -> DataFrame:
    """Quality of every document by a model that learned from four fifths of the labels."""
    docs, labels = read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    model = train(docs, labels.where(~held_out), "doc_id", "text", "quality", sample_rows)
    scored = score_documents(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
