"""Spark session configuration and parallelism helpers."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from threading import Lock
from typing import Any, TypeVar

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource

T = TypeVar("T")

# Settings the jobs rely on to handle data skew and large streaming state.
_SCALE_SETTINGS = {
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # No stream drops late rows, so state is unbounded and must be kept off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

SETTINGS = {
    **_SCALE_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # A load or micro-batch generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_PARALLEL_ACTIONS = 8

_REGISTRATION_LOCK = Lock()


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the settings that the jobs are tuned for."""
    conf = SparkConf().setAll(list({**SETTINGS, **(overrides or {})}.items()))
    return SparkSession.builder.appName("stockflow").config(conf=conf).getOrCreate()


def apply_scale_settings(spark: SparkSession) -> SparkSession:
    """Apply the settings for data skew, large state and file listing, keeping any that are already set."""
    # By default, Spark launches one listing task for each file in a batch.
    listing_settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": spark.sparkContext.defaultParallelism
    }
    for name, value in (_SCALE_SETTINGS | listing_settings).items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def register_data_source(spark: SparkSession, source: type[DataSource]) -> str:
    """Register a Python data source for use from this thread, with filter pushdown. Return its format name."""
    registration_key = f"spark.stockflow.registered.{source.name()}"
    with _REGISTRATION_LOCK:
        # Spark resolves data sources through the thread's active session, which a new thread does not have.
        spark._jsparkSession.setActiveSession(spark._jsparkSession)
        if not spark.conf.get(registration_key, None):
            spark.dataSource.register(source)
            spark.conf.set("spark.sql.python.filterPushdown.enabled", True)
            spark.conf.set(registration_key, True)
    return source.name()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, preferring AQE's initial partition count if set."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def ensure_min_partitions(
    df: DataFrame, min_partitions: int | None = None
) -> DataFrame:
    """Repartition to at least ``min_partitions`` partitions, by default one per cluster core.

    Use before work that costs much more than the scan. Input with enough partitions is returned unchanged.
    """
    min_partitions = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(min_partitions)
        if df.rdd.getNumPartitions() < min_partitions
        else df
    )


def run_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently, so that small tables do not leave the cluster idle.

    Wait for all actions to finish, then return their results in order or raise the first failure.
    """
    with ThreadPoolExecutor(MAX_PARALLEL_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def run_parallel_by_name(
    spark: SparkSession, actions: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run named actions with :func:`run_parallel` and return the results keyed by name."""
    return dict(zip(actions, run_parallel(spark, *actions.values())))
