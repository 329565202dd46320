"""Intermediate tables and document tables of the corpus jobs."""

from __future__ import annotations

import pickle
from collections.abc import Callable
from typing import TypeVar

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from barsmith.session import prepare, stage


T = TypeVar("T")


def for_tasks(spark: SparkSession, value: T) -> Callable[[], T]:
    """A function by which tasks get a broadcast ``value``.

    Its classes travel with it, so executors need not have this package.
    """
    packed = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: pickle.loads(packed.value)


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a tables folder."""
    prepare(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` computed once into the shared folder and read back, so that later
    steps neither repeat its work nor lose it with an executor."""
    return stage(df, label)
