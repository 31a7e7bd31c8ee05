"""Session settings the jobs rely on: the shared checkpoint folder and run folders."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_CONF = "spark.checkpoint.dir"
_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()  # folders of the tables that materialize wrote
_cleaning: dict[int, tuple[int, str | None]] = {}  # sessions under brief_shuffles: how often, and their own setting
_lock = Lock()


def checkpoint_root(spark: SparkSession) -> str:
    """Shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Lineage cuts, training state and job outputs that need a home live below
    it, so they survive the loss of any executor and a new application finds
    them again.  A local session that names none uses a folder below its SQL
    warehouse.
    """
    root = spark.conf.get(_CHECKPOINT_CONF, None)
    if not root and (own := spark.sparkContext.getCheckpointDir()):
        root = own.rstrip("/").rpartition("/")[0]  # Spark adds a new subfolder for each application
    if not root:
        if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
            raise ValueError(f"set {_CHECKPOINT_CONF} to a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_kwtopics_checkpoints"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` when none is set."""
    if not spark.sparkContext.getCheckpointDir() and not spark.conf.get(_CHECKPOINT_CONF, None):
        spark.sparkContext.setCheckpointDir(fallback)
    return checkpoint_root(spark)


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/kwtopics-runs/{name}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within it, a query's shuffle files go as soon as the query ends, not when the driver next collects garbage."""
    key = id(spark)
    with _lock:
        depth, own = _cleaning.get(key) or (0, spark.conf.get(_CLEANUP_CONF, None))
        _cleaning[key] = depth + 1, own
        spark.conf.set(_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _lock:
            depth, own = _cleaning.pop(key)
            if depth > 1:
                _cleaning[key] = depth - 1, own
            elif own is None:
                spark.conf.unset(_CLEANUP_CONF)
            else:
                spark.conf.set(_CLEANUP_CONF, own)


def materialize(df: DataFrame, name: str = "cut", compression: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet below the checkpoint root and read it back.

    This cuts the lineage (a lost executor recomputes nothing before this
    point) in one job, and later scans can prune columns and push filters,
    which an RDD checkpoint cannot.  :func:`discard` removes the table again.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/kwtopics-tables/{name}-{uuid.uuid4().hex[:12]}"
    with brief_shuffles(spark):
        df.write.parquet(path, compression=compression)
    table = spark.read.parquet(path)
    _written[table] = path
    return table


def is_materialized(df: DataFrame) -> bool:
    """Whether ``df`` is a table that :func:`materialize` returned."""
    return df in _written


def discard(*tables: DataFrame) -> None:
    """Remove tables that :func:`materialize` returned, once nothing reads them any more; others stay."""
    for table in tables:
        if path := _written.pop(table, None):
            spark = table.sparkSession
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
