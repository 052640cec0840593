"""Spark session configuration and the shared directory for checkpoints and scratch tables."""

import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

BROADCAST_ROW_LIMIT = 200_000
# Controls whether tables on a mounted disk get a checksum file alongside each data file.
CHECKSUM_FILES_KEY = "spark.cartlake.checksumFiles"


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("cartlake").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            **(settings or {}),
        }
    )
    return configure((builder.master(master) if master else builder).getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Set the session time zone to UTC, used for all dates and hours, and apply tuning defaults.

    Existing tuning settings are not overridden.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    defaults = {}
    cores = spark.sparkContext.defaultParallelism
    if _is_local(spark):
        # Even a small load spans hundreds of hourly partitions, too many for one task to write.
        defaults["spark.sql.adaptive.coalescePartitions.minPartitionSize"] = "1k"
        defaults["spark.sql.shuffle.partitions"] = cores
        defaults[CHECKSUM_FILES_KEY] = "false"
        defaults["spark.sql.sources.parallelPartitionDiscovery.parallelism"] = cores
    elif spark.conf.get("spark.sql.shuffle.partitions", None) is None:
        # Start high: AQE coalescing merges small partitions but never adds more.
        defaults["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] = max(
            8 * cores, 200
        )
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not _is_local(spark):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="cartlake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_folder(spark).rstrip('/')}/cartlake-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the data survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def broadcast_if_small(rows: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Checkpoint a narrow DataFrame and add a broadcast hint if it has at most ``limit`` rows."""
    rows = checkpointed(rows)
    return broadcast(rows) if rows.count() <= limit else rows


def run_concurrently(spark: SparkSession, job: Callable, arguments: Iterable) -> list:
    """Run a few independent Spark jobs concurrently so straggler tasks do not leave cores idle.

    Waits for all jobs to finish, then returns their results or raises the first failed job's error.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), arg) for arg in arguments
        ]
    return [future.result() for future in futures]


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
