"""Utilities for creating a Spark session and sharing it between concurrent jobs."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import lru_cache, wraps
from typing import TypeVar

import pyarrow as pa
from pyspark import SparkContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from pyspark.util import inheritable_thread_target

Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

# Feature vectors for this many typical reviews take about 200 MB.
CACHED_ROWS_PER_CORE = 250_000

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Delete checkpoints from shared storage once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Text processing is CPU-heavy per byte, so even small shuffles should use every core.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Reuse generated code across jobs and micro-batches instead of recompiling it.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column operation triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Training passes are short, and TCP adds latency to each round trip to a Python worker.
    "spark.python.unix.domain.socket.enabled": "true",
}


def build_session(name: str, master: str | None = None, **options: str) -> SparkSession:
    """Get or create a session with the package defaults, none of which affect results."""
    builder = SparkSession.builder.appName(name).config(
        map={**SESSION_DEFAULTS, **options}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def configured(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config options, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in options}
    try:
        for name, value in options.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]], rows_each: int = 0
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order.

    If each action caches ``rows_each`` rows, concurrency is limited by the cluster's estimated cache capacity.
    """
    job_capacity = (
        CACHED_ROWS_PER_CORE
        * spark.sparkContext.defaultParallelism
        // max(rows_each, 1)
    )
    with ThreadPoolExecutor(
        max(1, min(MAX_CONCURRENT_JOBS, job_capacity))
        if rows_each
        else MAX_CONCURRENT_JOBS
    ) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def built_once(build: Callable[..., Result]) -> Callable[..., Result]:
    """Memoize a column expression builder per SparkContext. Its arguments must be hashable.

    Each expression node requires JVM calls, and streaming queries need the same expressions in every micro-batch.
    """
    cached_build = lru_cache(maxsize=128)(lambda _context, *args: build(*args))
    return wraps(build)(lambda *args: cached_build(SparkContext.getOrCreate(), *args))


def create_local_df(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as a run record, without triggering a job."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema)), spark_schema
    )


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's code with the tasks that use it, so it need not be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
