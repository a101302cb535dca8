"""Spark session configuration and concurrent execution of independent jobs within a session."""

import re
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

# These settings affect performance and skew handling, not results.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed partitions in joins. Above 2,000 partitions Spark averages shuffle block sizes,
    # which hides skew unless it is configured to record outliers accurately.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Avoid sorts in joins whose partitions are small at runtime and in writes to few output partitions.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # An update runs many short jobs, so share the codegen cache and reduce planning overhead.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Local mode needs few shuffle partitions and can list files without launching a Spark job.
LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "100000",
}

# Cap the input size per task. Spark's default open cost adds 4 MB per file, which limits a task to 32 files.
SPLIT_SIZE_KEY = "spark.sql.files.maxPartitionBytes"
SPLIT_SETTINGS = {SPLIT_SIZE_KEY: "16m", "spark.sql.files.openCostInBytes": "64k"}

# In a sort or aggregation, narrow rows take 10-20 times their Parquet or shuffle size in memory.
ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
SMALL_TASK_SETTINGS = SPLIT_SETTINGS | {ADVISORY_PARTITION_SIZE_KEY: "16m"}
INITIAL_SHUFFLE_PARTITIONS_KEY = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
TABLE_BYTES_PER_PARTITION = 4 * 2**20

# By default, AQE splits a skewed join partition only when it exceeds both 256 MB and five times the median size.
SKEW_THRESHOLD_KEY = "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"
SKEW_FACTOR_KEY = "spark.sql.adaptive.skewJoin.skewedPartitionFactor"

# Reference counts of active `setting_unless_set` contexts, by session and config key.
_holders: Counter[tuple[SparkSession, str]] = Counter()
_holders_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. If `master` is omitted, spark-submit provides it."""
    local_settings = LOCAL_SETTINGS if is_local(master or "") else {}
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**DEFAULT_SETTINGS, **local_settings, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(master: str) -> bool:
    """Return whether the master URL selects single-process local mode."""
    return re.fullmatch(r"local(\[.*\])?", master) is not None


@contextmanager
def setting_unless_set(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a tuning option unless the session already sets it. It is unset when the last thread exits."""
    with _holders_lock:
        if is_unset := spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
        if is_ref_counted := is_unset or (spark, name) in _holders:
            _holders[spark, name] += 1
    try:
        yield
    finally:
        if is_ref_counted:
            with _holders_lock:
                _holders[spark, name] -= 1
                if not _holders[spark, name]:
                    del _holders[spark, name]
                    spark.conf.unset(name)


def configure_small_tasks(spark: SparkSession, table_bytes: int) -> None:
    """Configure the session so that task count, not task size, grows with table size. Results are unaffected.

    Sizes already set on the session are preserved. Shuffles start with enough partitions for a table of `table_bytes`,
    and adaptive query execution (AQE) coalesces the small ones. In joins, AQE also splits skewed partitions that exceed
    both the advisory partition size and twice the median.
    """
    with _holders_lock:
        advisory_size = (
            spark.conf.get(ADVISORY_PARTITION_SIZE_KEY, None)
            or SMALL_TASK_SETTINGS[ADVISORY_PARTITION_SIZE_KEY]
        )
        for name, value in (
            SMALL_TASK_SETTINGS
            | {SKEW_THRESHOLD_KEY: advisory_size, SKEW_FACTOR_KEY: "2"}
        ).items():
            if spark.conf.get(name, None) is None:
                spark.conf.set(name, value)
            elif (spark, name) in _holders:
                # Another thread set this temporarily. Add a reference so it is not unset when that thread exits.
                _holders[spark, name] += 1
        current_partitions = spark.conf.get(
            INITIAL_SHUFFLE_PARTITIONS_KEY, None
        ) or spark.conf.get("spark.sql.shuffle.partitions")
        if (required_partitions := table_bytes // TABLE_BYTES_PER_PARTITION) > int(
            current_partitions
        ):
            spark.conf.set(INITIAL_SHUFFLE_PARTITIONS_KEY, str(required_partitions))


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def read_with_small_splits(
    spark: SparkSession,
    table_bytes: int,
    read_table: Callable[[SparkSession], DataFrame],
) -> DataFrame:
    """Apply `configure_small_tasks` and read a table with small input splits, even if the session uses large ones.

    Deduplicating by key sorts a task's entire input, so split size determines its memory use. Splits follow the config
    of the session that opened the files, so a copy of the session reads them and the caller's split size is unchanged.
    """
    configure_small_tasks(spark, table_bytes)
    if _parse_byte_size(spark.conf.get(SPLIT_SIZE_KEY)) <= _parse_byte_size(
        SPLIT_SETTINGS[SPLIT_SIZE_KEY]
    ):
        return read_table(spark)
    read_session = spark.newSession()
    for name, value in (
        spark.conf.getAll | SPLIT_SETTINGS
    ).items() - read_session.conf.getAll.items():
        read_session.conf.set(name, value)
    view_name = f"tillhouse_{uuid.uuid4().hex}"
    read_table(read_session).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `job` on each item in a thread pool, so that small Spark jobs use the cores that large ones leave idle.

    Waits for all jobs to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
