"""Spark session configuration and the shared checkpoint directory for intermediate results."""

import tempfile
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from waybill.files import Folder, literal_path

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Required for correct results.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Keep the last value of a duplicate JSON key.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Otherwise Spark 4.1 can skip a required shuffle after a union, splitting a group across partitions.
    "spark.sql.unionOutputPartitioning": "false",
}

# Defaults, applied only if the cluster has not set a value.
PREFERRED_SETTINGS = {
    # Optimize skewed joins even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # By default, listing thousands of small files launches one task per file.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "128",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply this library's required and preferred settings to an existing session."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    for name, value in PREFERRED_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def create_session(app_name: str = "waybill") -> SparkSession:
    """Start a configured session; the master and the resources come from spark-submit."""
    builder = SparkSession.builder.config(
        "spark.cleaner.referenceTracking.cleanCheckpoints", True
    )
    return configure(builder.appName(app_name).getOrCreate())


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session setting for the duration of a ``with`` block."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def task_count(spark: SparkSession) -> int:
    """Return the task count for shuffles that adaptive query execution (AQE) cannot size.

    Uses ``spark.sql.shuffle.partitions`` if it is set or dynamic allocation is enabled, and the
    default parallelism otherwise.
    """
    dynamic_allocation = (
        spark.conf.get("spark.dynamicAllocation.enabled", "false") == "true"
    )
    if dynamic_allocation or spark.conf.get(SHUFFLE_PARTITIONS, None):
        return int(spark.conf.get(SHUFFLE_PARTITIONS))
    return spark.sparkContext.defaultParallelism


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    active_dir = sc.getCheckpointDir()
    if not checkpoint_dir and not active_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="waybill-")
    # Spark reads the setting only at startup, and then checkpoints to a subdirectory of it.
    if checkpoint_dir and not (active_dir or "").startswith(
        Folder(spark, checkpoint_dir).qualified_path()
    ):
        sc.setCheckpointDir(checkpoint_dir)
    return (checkpoint_dir or active_dir).rstrip("/")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared checkpoint directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within a ``with`` block, preserving its partitioning."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to truncate its lineage. The result survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize as Parquet for smaller files, column pruning and size statistics for the planner."""
    path = scratch_folder(rows.sparkSession, prefix)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(literal_path(path))


def materialize_with_metrics(rows: DataFrame, *metrics: Column) -> tuple:
    """Return the materialized DataFrame followed by each metric's value, computed in the same pass."""
    observation = Observation()
    names = [f"value_{i}" for i in range(len(metrics))]
    observed = rows.observe(
        observation, *(m.alias(name) for m, name in zip(metrics, names))
    )
    return materialize(observed), *map(observation.get.get, names)


def observe_row_count(rows: DataFrame) -> tuple[DataFrame, Callable[[], int]]:
    """Return the observed DataFrame and a row count function to call only after an action on it.

    An observation recounts a partition each time it is read, e.g. for sort sampling or a retry.
    To correct for this, it also records the first row ID of every partition read. If partitions
    were read an unequal number of times, or none was read, the function runs a separate count.
    """
    observation = Observation()
    row_id = f"_row_{uuid.uuid4().hex}"
    with_row_id = rows.withColumn(row_id, F.monotonically_increasing_id())
    # The lower 33 bits of the ID are the row number within the partition.
    first_row_ids = F.collect_list(F.when(F.col(row_id) % 2**33 == 0, F.col(row_id)))
    observed = with_row_id.observe(
        observation, F.count("*").alias("rows"), first_row_ids.alias("starts")
    )

    def get_row_count() -> int:
        try:
            metrics = observation.get
        except Py4JJavaError:
            # Spark prunes empty branches of the plan, along with their observations.
            return rows.count()
        scan_counts = set(Counter(metrics.get("starts")).values())
        return (
            metrics["rows"] // scan_counts.pop()
            if len(scan_counts) == 1
            else rows.count()
        )

    return observed.drop(row_id), get_row_count


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list:
    """Run independent jobs concurrently, waiting for all to finish before raising any failure."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
