"""Spark session setup and checkpointing of intermediate results to shared storage."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Each task writes factor rows to only a few partitions, so concurrent writers avoid a sort.
    OPEN_FILES_SETTING: "16",
    # Streaming queries reuse several hundred generated classes in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing a Python call site per Column operation dominates planning time for wide DataFrames.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings; any other session also works."""
    builder = SparkSession.builder.appName("candlemill")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def open_files(spark: SparkSession, min_writers: int) -> Iterator[None]:
    """Temporarily let each task write to at least ``min_writers`` partitions without sorting."""
    previous = spark.conf.get(OPEN_FILES_SETTING)
    spark.conf.set(OPEN_FILES_SETTING, max(int(previous), min_writers))
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES_SETTING, previous)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder every executor can reach, as named by ``spark.checkpoint.dir``.

    A local session that names none gets a temporary folder, removed when the process ends.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or current_dir
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder on shared storage."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="candlemill-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if not current_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(
    df: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return global SQL aggregates computed in the same job."""
    observation = Observation()
    columns = (F.expr(aggregate).alias(name) for name, aggregate in aggregates.items())
    return materialize(df.observe(observation, *columns)), observation.get


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count computed in the same job."""
    materialized, metrics = materialize_with_metrics(df, rows="count(*)")
    return materialized, metrics["rows"]


def write_scratch(df: DataFrame, prefix: str) -> DataFrame:
    """Like :func:`materialize`, but write compressed Parquet to allow column pruning on read."""
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)
