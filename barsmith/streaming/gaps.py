"""Gap tracking per symbol in checkpointed streaming state.

The state of a symbol holds its runs of closed bars without a missing minute:
where each begins and ends. New bars extend, join or add runs, so the gaps
between them do not depend on arrival order, on batch boundaries or on how late
a bar is, and the state grows with the number of gaps only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from barsmith.session import delete_own_folder, stage
from barsmith.sources.rest import parse_pages
from barsmith.sources.store import read_or_empty

MINUTE_MS = 60_000

GAP_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("gap_start_ms", T.LongType()),
        T.StructField("gap_end_ms", T.LongType()),
        T.StructField("missing_bars", T.LongType()),
    ]
)
STATE_SCHEMA = T.StructType([T.StructField(c, T.BinaryType()) for c in ("first_ms", "last_ms", "close_ms")])


def join_runs(first_ms: np.ndarray, last_ms: np.ndarray, close_ms: np.ndarray, step: int = MINUTE_MS) -> tuple[np.ndarray, ...]:
    """Runs in order of time, those joined that touch or overlap.

    A run has the open times of its first and last bar and the last close time;
    ``step`` is the time from one bar to the next.
    """
    order = np.argsort(first_ms, kind="stable")
    first_ms, last_ms, close_ms = first_ms[order], last_ms[order], close_ms[order]
    reached = np.maximum.accumulate(last_ms)
    starts = np.flatnonzero(np.concatenate([[True], first_ms[1:] - reached[:-1] > step]))
    return first_ms[starts], np.maximum.reduceat(last_ms, starts), np.maximum.reduceat(close_ms, starts)


def track_gaps(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """applyInPandasWithState body: fold new closed bars into the symbol's runs
    and emit the gaps between them."""
    runs = tuple(np.frombuffer(part, dtype=np.int64) for part in state.get) if state.exists else (np.zeros(0, np.int64),) * 3
    for pdf in batches:
        opens, closes = pdf["open_ms"].to_numpy(dtype=np.int64), pdf["close_ms"].to_numpy(dtype=np.int64)
        if len(opens):
            runs = join_runs(*(np.concatenate(pair) for pair in zip(runs, (opens, opens, closes))))
    first_ms, last_ms, close_ms = runs
    if not len(first_ms):
        return
    state.update(tuple(part.tobytes() for part in runs))
    out = {
        "gap_start_ms": close_ms[:-1] + 1,
        "gap_end_ms": first_ms[1:],
        "missing_bars": (first_ms[1:] - last_ms[:-1]) // MINUTE_MS - 1,
    }
    if len(first_ms) == 1:
        # A row without a gap (start -1) still tells the sink to clear the symbol.
        out = {"gap_start_ms": [-1], "gap_end_ms": [-1], "missing_bars": [0]}
    yield pd.DataFrame({"symbol": key[0], **out}).astype({c: "int64" for c in out})


def gap_stream(closed: DataFrame) -> DataFrame:
    """Streaming gaps from a stream of closed bars (symbol, open_time, close_time)."""
    bars = closed.select(
        "symbol", F.unix_millis("open_time").alias("open_ms"), F.unix_millis("close_time").alias("close_ms")
    )
    return bars.groupBy("symbol").applyInPandasWithState(
        track_gaps, GAP_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout
    )


#: One row per closed bar, and one per answered page with the first and last minute that it covers.
EVENTS = "symbol string, is_page boolean, first_minute bigint, last_minute bigint"


def gap_events(closed: DataFrame, pages: DataFrame, subscribed: DataFrame) -> DataFrame:
    """What opens and settles gaps, from closed bars and backfill pages, which may both be streams."""
    minute = F.floor(F.unix_millis("open_time") / MINUTE_MS).alias("first_minute")
    wanted = pages.join(subscribed.select("symbol"), "symbol", "left_semi")
    answered = wanted.where(F.from_json("payload", "array<string>").isNotNull()).select(
        "symbol", F.lit(True).alias("is_page"), F.ceil(F.col("start_ms") / MINUTE_MS).alias("first_minute"),
        # The last minute that ends before ``end_ms``.
        (F.floor(F.col("end_ms") / MINUTE_MS) - 1).alias("last_minute"),
    )
    bars = closed.select("symbol", minute).unionByName(parse_pages(wanted).select("symbol", minute))
    return bars.select("symbol", F.lit(False).alias("is_page"), "first_minute", F.col("first_minute").alias("last_minute")).unionByName(
        answered.where("first_minute <= last_minute")
    )


def open_runs(bars: tuple[np.ndarray, np.ndarray], settled: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """First and last minutes of the stretches between runs of bars that no settled stretch covers."""
    low, high = bars[1][:-1] + 1, bars[0][1:] - 1
    if not len(low):
        return low, high
    # All bounds in order of time: a minute is open where it lies in a gap and in no settled stretch.
    at = np.concatenate([low, high + 1, settled[0], settled[1] + 1])
    gap = np.concatenate([np.ones(len(low)), -np.ones(len(low)), np.zeros(2 * len(settled[0]))])
    cover = np.concatenate([np.zeros(2 * len(low)), np.ones(len(settled[0])), -np.ones(len(settled[0]))])
    times, first = np.unique(at, return_inverse=True)
    is_open = (np.cumsum(np.bincount(first, gap)) > 0) & (np.cumsum(np.bincount(first, cover)) == 0)
    edges = np.flatnonzero(np.diff(np.concatenate([[False], is_open])))
    return times[edges[0::2]].astype(np.int64), times[edges[1::2]].astype(np.int64) - 1


OPEN_STATE = T.StructType([T.StructField(c, T.BinaryType()) for c in ("bars_first", "bars_last", "pages_first", "pages_last")])


def track_open(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """applyInPandasWithState body: fold bars and pages into a symbol's runs of both, and emit the gaps still open."""
    held = [np.frombuffer(part, np.int64) for part in state.get] if state.exists else [np.zeros(0, np.int64)] * 4
    for pdf in batches:
        is_page = pdf["is_page"].to_numpy(dtype=bool)
        for at, rows in ((0, pdf[~is_page]), (2, pdf[is_page])):
            if len(rows):
                first, last = (np.concatenate([held[at + i], rows[c].to_numpy(np.int64)]) for i, c in enumerate(("first_minute", "last_minute")))
                held[at], held[at + 1], _ = join_runs(first, last, last, step=1)
    state.update(tuple(part.tobytes() for part in held))
    first, last = open_runs((held[0], held[1]), (held[2], held[3]))
    out = {"gap_start_ms": first * MINUTE_MS, "gap_end_ms": (last + 1) * MINUTE_MS, "missing_bars": last - first + 1}
    if not len(first):
        out = {"gap_start_ms": [-1], "gap_end_ms": [-1], "missing_bars": [0]}
    yield pd.DataFrame({"symbol": key[0], **out}).astype({c: "int64" for c in out})


def open_gap_stream(closed: DataFrame, pages: DataFrame, subscribed: DataFrame) -> DataFrame:
    """Streaming table of gaps that no page has settled, from a stream of closed bars and one of backfill pages."""
    return gap_events(closed, pages, subscribed).groupBy("symbol").applyInPandasWithState(
        track_open, GAP_SCHEMA, OPEN_STATE, "update", GroupStateTimeout.NoTimeout
    )


class GapTable:
    """``foreachBatch`` sink for the emitted gaps.

    All gaps are kept as one small version per batch: batch N reads the newest
    version before N, replaces the gaps of the symbols it heard of and writes
    version N. A replayed batch reads the same input and rewrites the same folder.
    """

    _VERSIONED = T.StructType([*GAP_SCHEMA.fields, T.StructField("batch_id", T.LongType())])

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._written: list[int] = []

    @property
    def active_path(self) -> str:
        return f"{self.path}/active"

    def _active_before(self, batch_id: int | None) -> DataFrame:
        versions = read_or_empty(self.spark, self.active_path, self._VERSIONED)
        if batch_id is not None:
            versions = versions.where(F.col("batch_id") < batch_id)
        latest = versions.agg(F.max("batch_id")).first()[0]
        if latest is None:
            return self.spark.createDataFrame([], GAP_SCHEMA)
        return versions.where(F.col("batch_id") == latest).select(*GAP_SCHEMA.fieldNames())

    def read(self) -> DataFrame:
        return self._active_before(None)

    def __call__(self, emitted: DataFrame, batch_id: int) -> None:
        emitted = stage(emitted, path=f"{self.path}/_staging/emitted")
        untouched = self._active_before(batch_id).join(emitted.select("symbol").distinct(), "symbol", "left_anti")
        active = untouched.unionByName(emitted.where(F.col("gap_start_ms") >= 0))
        active.write.mode("overwrite").parquet(f"{self.active_path}/batch_id={batch_id}")
        # A replay of this batch needs the version before it; older versions
        # that this sink wrote in this run are no longer read.
        if batch_id not in self._written:
            self._written.append(batch_id)
        for old_id in [b for b in self._written if b < batch_id - 1]:
            delete_own_folder(self.spark, f"{self.active_path}/batch_id={old_id}")
            self._written.remove(old_id)
