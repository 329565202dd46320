"""Stretches of a text in which the same words come round again and again.

A dictionary of basic factors names every stretch of 1, 2, 4, 8, ... words by the
names of its halves, so equal stretches have equal names. The occurrences of a
factor within twice its length form an arithmetic progression. Its step, the way
to the factor's next occurrence, is the period of the text around it: neighbouring
places with the same step belong to one run, which reaches from the first of them
to the end of the last one's next occurrence. Only factors that a text holds twice
can grow, so little is left after the first lengths unless a text does repeat itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm import hashing

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def runs_of_words(names: np.ndarray, of_text: np.ndarray, min_words: int, min_repeats: int) -> tuple[np.ndarray, ...]:
    """The runs in a sequence of named words: first word, word after the last, period.

    ``of_text[i]:of_text[i + 1]`` are the words of text ``i``; a run never leaves its text.
    """
    n = len(names)
    owner = np.repeat(np.arange(len(of_text) - 1), np.diff(of_text))
    end = of_text[1:][owner]
    name = hashing.mix(names + hashing.mix(owner.astype(np.uint64)))
    places, size, found = np.arange(n), 1, []
    while len(places):
        order = places[np.argsort(name[places], kind="stable")]
        equal = name[order[1:]] == name[order[:-1]]
        way = order[1:] - order[:-1]
        # A period is read from the shortest factor that holds it, so each run turns up once.
        steps = equal & (way <= size) & (2 * way > size)
        step = np.zeros(n + 1, np.int64)
        step[order[:-1][steps]] = way[steps]
        edges = np.flatnonzero(np.diff(step, prepend=0))
        first, period = edges[step[edges] > 0], step[edges][step[edges] > 0]
        last = edges[np.searchsorted(edges, first, side="right")] - 1
        after = last + size + period
        long = after - first >= np.maximum(min_words, min_repeats * period)
        found.append((first[long], after[long], period[long]))
        twice = np.concatenate([[False], equal]) | np.concatenate([equal, [False]])
        places = np.sort(order[twice])
        places = places[places + 2 * size <= end[places]]
        name[:-size] = hashing.mix(name[:-size] * hashing.STEP + name[size:])
        size *= 2
    first, after, period = (np.concatenate(part) for part in zip(*found)) if found else (np.zeros(0, np.int64),) * 3
    by = np.lexsort((period, first))
    return first[by], after[by], period[by]


def _find(min_words: int, min_repeats: int):
    def run(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            texts = hashing.text_bytes(batch.column("text"))
            for part in hashing.blocks(texts):
                words = hashing.Words(texts[part], lower=False)
                first, after, period = runs_of_words(words.hash, words.of_text, min_words, min_repeats)
                dropped = np.zeros(len(words.hash) + 1, np.int64)
                np.add.at(dropped, first + period, 1)
                np.add.at(dropped, after, -1)
                kept = np.cumsum(dropped)[:-1] == 0
                begins = words.of_text
                bounds = np.searchsorted(first, begins)
                rows = {"start": first - begins[np.searchsorted(begins, first, side="right") - 1], "length": after - first, "period": period}
                runs = pa.StructArray.from_arrays([pa.array(v, pa.int64()) for v in rows.values()], list(rows))
                collapsed = [
                    b" ".join(t.split() if a == b else compress(t.split(), kept[begins[i] : begins[i + 1]].tolist()))
                    for i, (t, a, b) in enumerate(zip(texts[part], bounds, bounds[1:]))
                ]
                yield pa.record_batch({
                    "id": batch.column("id").slice(part.start, part.stop - part.start),
                    "runs": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), runs),
                    "collapsed": pa.array(collapsed, pa.binary()).cast(pa.string()),
                })

    return run


def periodic_runs(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 6, min_repeats: int = 4
) -> DataFrame:
    """The periodic runs of every text, and the text with each run's words once.

    Words are longest runs of characters other than ASCII white space. A run is a
    longest stretch of ``min_words`` words or more whose words equal those one
    ``period`` further, for the smallest such period, with at least ``min_repeats``
    (3 or more) periods in it. Returns one row per row of ``docs``: ``id_col``;
    ``runs``, in order of their ``start`` (counted in words from 0) and period;
    ``collapsed``, the words joined by one space without those that a run repeats.
    A null text counts as empty: no runs and an empty ``collapsed``. Repeated rows
    each give a row; other columns are ignored, so they may have any names.
    """
    if min_repeats < 3:
        raise ValueError("a run needs min_repeats of 3 or more")
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = texts.mapInArrow(_find(min_words, min_repeats), f"id {kind}, runs {RUNS}, collapsed string")
    return found.withColumnRenamed("id", id_col)
