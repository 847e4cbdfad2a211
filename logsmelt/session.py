"""SparkSession helpers for running the jobs standalone. Every function also works with a user-provided session."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.app.name": "logsmelt",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Partitioned writes rely on adaptive query execution (AQE) to split large partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Logs compress so well that an input split of the default size takes minutes to parse.
    "spark.sql.files.maxPartitionBytes": "32m",
    # For the same reason, even a fraction of a megabyte justifies a separate task when cores are idle.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Jobs and micro-batches repeat the same query plans. These two settings let them reuse the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every Column costs more than building the plan does.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Maps (session, config key) to the original value, followed by the value of each active override.
_overrides: dict[tuple[SparkSession, str], list[str]] = {}
_overrides_lock = Lock()


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Return the active session, or create one with `settings` overriding the defaults."""
    builder = SparkSession.builder.config(map=DEFAULT_SETTINGS | (settings or {}))
    return SparkSession.getActiveSession() or builder.getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, applying them in order and restoring them in reverse order.

    Contexts in different threads may overlap: a setting's original value is restored when the last one exits.
    """
    exit_stack = ExitStack()
    try:
        with _overrides_lock:
            for key, value in settings.items():
                _overrides.setdefault((spark, key), [spark.conf.get(key)]).append(value)
                exit_stack.callback(_end_override, spark, key, value)
                spark.conf.set(key, value)
        yield
    finally:
        with _overrides_lock:
            exit_stack.close()


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> None:
    """Run independent jobs concurrently to make use of idle cores, and wait for all of them to finish."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job)) for job in jobs[1:]
        ]
        for job in jobs[:1]:
            job()
        for future in futures:
            future.result()


def _end_override(spark: SparkSession, key: str, value: str) -> None:
    values = _overrides.pop((spark, key))
    del values[
        max(index for index, stored_value in enumerate(values) if stored_value == value)
    ]
    if len(values) > 1:
        _overrides[spark, key] = values
    spark.conf.set(key, values[-1])
