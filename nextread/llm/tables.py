"""Materialization of intermediate DataFrames and bounded sampling."""

from pyspark.sql import Column, DataFrame

from nextread.runtime import new_scratch_path
from nextread.sources.files import HadoopFolder

# Maximum number of rows to broadcast, assuming narrow rows of a few numbers or words each.
BROADCAST_ROWS = 500_000


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to the session's shared scratch directory and read it back.

    The files are kept for the lifetime of the application. Like a checkpoint, the result survives executor
    loss. Unlike a checkpoint, it supports column pruning and has size statistics.
    """
    spark = df.sparkSession
    scratch_path = new_scratch_path(spark)
    HadoopFolder(spark, scratch_path).create_for_this_run()
    df.write.parquet(f"{scratch_path}/rows", compression="zstd")
    return spark.read.schema(df.schema).parquet(f"{scratch_path}/rows")


def bounded_sample(df: DataFrame, sample_key: Column, limit: int) -> DataFrame:
    """Sample at most ``limit`` rows with the lowest ``sample_key``, which should be uniform on [0, 1).

    A pre-filter limits the sort to about ``2 * limit`` rows.
    """
    return (
        df.filter(sample_key * df.count() < 2 * limit).orderBy(sample_key).limit(limit)
    )
