"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

They outlive any executor, so a lost one costs only its running tasks.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from py4j.protocol import Py4JJavaError
from pyspark import SparkContext
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    monotonically_increasing_id,
    shiftleft,
    spark_partition_id,
    when,
)

from citeloom.sources.storage import ManagedDirectory

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_app_scratch_dirs: WeakKeyDictionary[SparkContext, dict[str, str]] = WeakKeyDictionary()
_scoped_tables: ContextVar[list[ManagedDirectory] | None] = ContextVar(
    "scoped_tables", default=None
)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="citeloom-"))
    return sc.getCheckpointDir()


def _get_app_scratch_dir(spark: SparkSession) -> str:
    checkpoint_dir = _get_checkpoint_dir(spark)
    cache = _app_scratch_dirs.setdefault(spark.sparkContext, {})
    if checkpoint_dir not in cache:
        scratch_dir = ManagedDirectory(spark, checkpoint_dir, "citeloom")
        scratch_dir.keep_until_exit()
        cache[checkpoint_dir] = scratch_dir.location
    return cache[checkpoint_dir]


def new_scratch_location(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that is cleaned up when the application exits."""
    return f"{_get_app_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads from it.

    This truncates the lineage like a checkpoint. It also gives the optimizer accurate size
    statistics and a columnar copy that supports pruning.
    """
    spark = rows.sparkSession
    table_dir = ManagedDirectory(spark, _get_app_scratch_dir(spark), "rows")
    if (scoped_dirs := _scoped_tables.get()) is not None:
        scoped_dirs.append(table_dir)
    (rows.write.partitionBy(partition_by) if partition_by else rows.write).parquet(
        table_dir.location
    )
    return spark.read.schema(rows.schema).parquet(table_dir.location)


def observe_metrics(rows: DataFrame, **metrics: str) -> tuple[DataFrame, Observation]:
    """Attach SQL aggregate metrics that are computed in the same pass as the next write."""
    observation = Observation()
    metric_cols = (F.expr(f"{expr} AS {name}") for name, expr in metrics.items())
    return rows.observe(observation, *metric_cols), observation


def observe_metrics_before_shuffle(
    rows: DataFrame, **metrics: str
) -> tuple[DataFrame, Callable[[], dict | None]]:
    """Like ``observe_metrics``, for rows that are shuffled before they are written.

    In that case Spark double-counts recomputed partitions, and loses the metrics if the shuffle
    is empty. Call the returned function after the write to get the exact metrics, or None if they
    are missing or unreliable.
    """
    first_row_id = shiftleft(spark_partition_id().cast("bigint"), 33)
    partition_marker = when(
        monotonically_increasing_id() == first_row_id, spark_partition_id()
    )
    marked_df = rows.withColumn("_opened", partition_marker)
    marked_df, observation = observe_metrics(
        marked_df, _partitions="collect_list(_opened)", **metrics
    )

    def get_metrics() -> dict | None:
        try:
            values = observation.get
        except Py4JJavaError:
            return None
        partition_ids = values.pop("_partitions", None)
        return (
            values
            if partition_ids and len(partition_ids) == len(set(partition_ids))
            else None
        )

    return marked_df.drop("_opened"), get_metrics


def materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like ``materialize``, but also return the row count."""
    rows, observation = observe_metrics(rows, n_rows="count(*)")
    return materialize(rows), observation.get["n_rows"]


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch tables that ``materialize`` created inside the block."""
    scoped_dirs: list[ManagedDirectory] = []
    token = _scoped_tables.set(scoped_dirs)
    try:
        yield
    finally:
        _scoped_tables.reset(token)
        for table_dir in scoped_dirs:
            table_dir.discard()
