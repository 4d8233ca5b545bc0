"""Spark session setup and helpers for checkpointing, caching, broadcasting and concurrency."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, expr

log = logging.getLogger(__name__)

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_BROADCAST_ROWS = 500_000

_SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A refresh generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Tuning defaults, applied only when the key is not already configured.
_TUNING_CONF = {
    # The jobs are compute-heavy, so even a small shuffle is worth spreading across all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    # Without this, a small cached result keeps one task and one file per shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Responses can be hundreds of kilobytes, so the default 4,096-row batch could exhaust the heap.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for the jobs. Job results are the same on any other session."""
    settings = _SESSION_CONF | dict(settings or {})
    builder = SparkSession.builder.appName("tidegauge").config(map=settings)
    spark = (builder.master(master) if master else builder).getOrCreate()
    cluster_conf = spark.sparkContext.getConf()
    for key, value in _TUNING_CONF.items():
        if key not in settings and not cluster_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidegauge-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    path = f"{get_checkpoint_dir(spark).rstrip('/')}/tidegauge-{uuid.uuid4().hex}"
    log.info("Writing to %s", path)
    return path


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    spark = rows.sparkSession
    checkpoint_dir = get_checkpoint_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return rows.checkpoint()


def observe_metrics(
    rows: DataFrame, observation: Observation, aggregates: Sequence[str]
) -> DataFrame:
    """Attach ``observation`` to ``rows`` to collect the SQL ``aggregates`` on the next action.

    The DataFrame is rebound to a cloned session. In Spark 4.1 a session that has used an observation
    is no longer serializable, which would break any ML models the caller applies in it.
    """
    spark = rows.sparkSession
    dataset_cls = spark._jvm.org.apache.spark.sql.classic.Dataset
    rebound_jdf = dataset_cls.ofRows(
        spark._jsparkSession.cloneSession(), rows._jdf.logicalPlan()
    )
    return DataFrame(rebound_jdf, spark).observe(observation, *map(expr, aggregates))


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Count ``rows`` and add a broadcast hint if within the row limit. Assumes a narrow schema.

    Spark would make the same choice at runtime, but only after shuffling the other side of the join.
    """
    return broadcast(rows) if rows.count() <= _MAX_BROADCAST_ROWS else rows


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Run a Spark action for all ``items`` concurrently, so stragglers do not idle the cluster."""
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
