"""Session settings and the shared folder that jobs write to."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

_FALLBACK_DIR: dict[int, str] = {}
#: Folders staged inside the current ``temporary_tables`` block; none outside of one.
_STAGED: ContextVar[list[str] | None] = ContextVar("staged", default=None)


def ship_code() -> None:
    """Send this package's Python functions to executors by value.

    The few Python tasks (unzipping archives, pairwise sums, stream state)
    then run on executors where the package is not installed.
    """
    import barsmith
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(barsmith)


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session settings the jobs rely on.

    Days are UTC days, so the session zone must be UTC whatever the caller's
    default. Adaptive execution re-plans joins and coalesces small shuffles.
    """
    ship_code()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables and checkpoints.

    Read from ``spark.checkpoint.dir``. Only when the session has none (a local
    test session) is a private folder created and registered as the checkpoint
    directory.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    key = id(spark.sparkContext)
    if key not in _FALLBACK_DIR:
        _FALLBACK_DIR[key] = tempfile.mkdtemp(prefix="barsmith-")
        spark.sparkContext.setCheckpointDir(_FALLBACK_DIR[key])
    return _FALLBACK_DIR[key]


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/barsmith-runs/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on whatever file system holds it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in a folder; none when it does not exist."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [entry.getPath().getName() for entry in fs.listStatus(hpath)] if fs.exists(hpath) else []


def delete_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller created itself earlier in this run."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath):
        fs.delete(hpath, True)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete what ``stage`` writes inside the block, without a path of its own, when the block ends.

    Results that jobs return may still read those tables, so write them inside the
    block too.
    """
    made: list[str] = []
    token = _STAGED.set(made)
    try:
        yield
    finally:
        _STAGED.reset(token)
        for path in made:
            delete_own_folder(spark, path)


def stage(df, label: str = "stage", path: str | None = None):
    """Materialise ``df`` as Parquet and read it back.

    Cuts the lineage (for instance before overwriting the files a plan reads)
    while computing the plan once; executors that are lost afterwards do not
    force a recomputation. Without ``path`` a new folder under the shared
    folder is used, which ``temporary_tables`` can remove; long-running services
    pass a fixed ``path`` of their own, which each call overwrites, so scratch does
    not grow with every batch.
    """
    spark = df.sparkSession
    if path is None:
        path = f"{shared_dir(spark)}/barsmith-stage/{label}-{uuid.uuid4().hex[:12]}"
        made = _STAGED.get()
        if made is not None:
            made.append(path)
        df.write.mode("errorifexists").parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def spread(df):
    """Spread raw rows over the cluster before costly work on each.

    A landed file can hold all its rows in one row group, which one task would then
    work on alone. Input that is read in as many parts as a shuffle has is left as it is, so large
    inputs are never shuffled here. ``df`` comes straight from a scan.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df if df.rdd.getNumPartitions() >= max(partitions, 32) else df.repartition(partitions)
