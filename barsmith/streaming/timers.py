"""Alarms by the service's own clock, kept in checkpointed streaming state."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class Alarm(StatefulProcessor):
    """Rings once per name, when the processing clock reaches the time asked for.

    Requests have the columns ``name, due_ms``. Later requests for a name change
    nothing; one that is due already rings at once. No further input is needed
    for an alarm to ring, and one that has rung stays silent after a restart.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle = handle
        self._asked = handle.getValueState("asked", "due_ms bigint")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        due = min(int(pdf["due_ms"].min()) for pdf in rows)
        if not self._asked.exists():
            self._asked.update((due,))
            self._handle.registerTimer(max(due, timerValues.getCurrentProcessingTimeInMs() + 1))
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield pd.DataFrame({"name": [key[0]], "due_ms": [self._asked.get()[0]]})

    def close(self) -> None:
        pass


def ring(requests: DataFrame, on_alarm: Callable[[DataFrame, int], None], checkpoint: str, every: str = "1 second"):
    """Start the query that hands each alarm to ``on_alarm``, from a stream of requests."""
    spark: SparkSession = requests.sparkSession
    before = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, ROCKS_DB)
    try:
        rung = requests.groupBy("name").transformWithStateInPandas(
            statefulProcessor=Alarm(), outputStructType="name string, due_ms bigint", outputMode="Append", timeMode="ProcessingTime"
        )
        return (
            rung.writeStream.outputMode("append").foreachBatch(on_alarm).option("checkpointLocation", checkpoint)
            .trigger(processingTime=every).start()
        )
    finally:
        spark.conf.set(PROVIDER, before)
