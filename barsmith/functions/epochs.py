"""Epoch numbers to UTC timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An epoch above this many milliseconds (year ~2128) is taken to be microseconds.
MICROS_THRESHOLD = 5_000_000_000_000


def epoch_to_millis(epoch: Column) -> Column:
    """Milliseconds from a ms or µs epoch, truncating µs to whole ms."""
    return F.when(epoch > MICROS_THRESHOLD, F.floor(epoch / 1000).cast("bigint")).otherwise(epoch)


def epoch_to_timestamp(epoch: Column) -> Column:
    """UTC timestamp from an epoch in ms or µs, decided per value."""
    return F.timestamp_millis(epoch_to_millis(epoch.cast("bigint")))


def parse_epoch(text: Column) -> Column:
    """A decimal string (or number) to a long, null when it is not an integer."""
    return text.try_cast("bigint")
