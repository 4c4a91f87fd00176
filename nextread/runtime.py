"""Spark session utilities for shared scratch storage, checkpointing and parallelism."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Optional: clean up unreferenced checkpoints and skip call-site capture when building query plans.
SESSION_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a new temporary folder until the process ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="nextread-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_folder(spark)}/nextread-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory so that it survives executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def broadcast_if_small(frame: DataFrame, max_rows: int) -> DataFrame:
    """Checkpoint the small side of a join and add a broadcast hint if it has at most ``max_rows`` rows.

    Larger inputs are shuffled in a form that lets adaptive query execution (AQE) split skewed join partitions.
    """
    checkpointed = materialize(frame)
    return (
        F.broadcast(checkpointed) if checkpointed.count() <= max_rows else checkpointed
    )


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks needed to use all cores, allowing for executors that join a cluster later."""
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if _is_local(spark)
        else max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def repartition_evenly(frame: DataFrame, key: str) -> DataFrame:
    """Hash-partition rows evenly across all cores, ahead of per-row work that far outweighs the shuffle cost.

    AQE sizes partitions by bytes and would otherwise coalesce this work into a few tasks.
    """
    return frame.repartition(get_parallelism(frame.sparkSession), F.xxhash64(key))


def spread(frame: DataFrame, key: str) -> DataFrame:
    """Repartition a scan unless it already has enough input files for full parallelism."""
    return (
        frame
        if len(frame.inputFiles()) >= get_parallelism(frame.sparkSession)
        else repartition_evenly(frame, key)
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    if len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0).select(F.inline(F.array().cast(ArrayType(struct_type)))).limit(0)
    )


def union_with_label(label_col: str, frames: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames by column name, prepending a label column that holds each one's key in ``frames``."""
    return reduce(
        DataFrame.unionByName,
        (df.select(F.lit(name).alias(label_col), "*") for name, df in frames.items()),
    )
