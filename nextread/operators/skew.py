"""Skew-aware grouping, joining and ranking for data with hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextread.runtime import broadcast_if_small, get_parallelism

ROWS_PER_PART = 256
PARTS_PER_TASK = 8
# Above this many hot keys, the lookup uses a shuffle join instead of a broadcast. All are salted either way.
BROADCAST_KEYS = 500_000


def bucket(num_buckets: int | Column, *columns: str | Column) -> Column:
    """Hash the columns to a bucket in ``[0, num_buckets)``. The result is deterministic across task retries."""
    return F.pmod(F.xxhash64(*columns), F.lit(num_buckets)).cast("int")


def explode_buckets(num_buckets: int | Column) -> Column:
    """Replicate each row once per bucket in ``[0, num_buckets)``."""
    return F.explode(F.sequence(F.lit(0), F.lit(num_buckets).cast("int") - 1))


def compute_group_sizes(
    rows: DataFrame, keys: list[str], rows_per_part: int
) -> DataFrame:
    """Return ``(*keys, rows, parts)``: each group's row count and the number of salt buckets it needs."""
    return rows.groupBy(*keys).agg(
        F.count("*").alias("rows"), F.ceil(F.count("*") / rows_per_part).alias("parts")
    )


def _find_hot_keys(sizes: DataFrame, keys: list[str]) -> DataFrame:
    hot_keys = sizes.filter(F.col("parts") > 1).select(
        *(F.col(key).alias(f"hot_{key}") for key in keys), "parts"
    )
    return broadcast_if_small(hot_keys, BROADCAST_KEYS)


def _with_salt_counts(
    rows: DataFrame, hot_keys: DataFrame, keys: list[str]
) -> DataFrame:
    conditions = [F.col(key).eqNullSafe(F.col(f"hot_{key}")) for key in keys]
    return rows.join(hot_keys, conditions, "left").select(
        *rows.columns, F.coalesce("parts", F.lit(1)).alias("parts")
    )


def salt_hot_groups(
    rows: DataFrame, keys: list[str], by: str, rows_per_part: int
) -> DataFrame:
    """Add a ``part`` salt column that splits each hot group evenly by the hash of ``by``."""
    with_counts = _with_salt_counts(
        rows, _find_hot_keys(compute_group_sizes(rows, keys, rows_per_part), keys), keys
    )
    return with_counts.withColumn("part", bucket(F.col("parts"), by)).drop("parts")


def separate_hot_groups(
    rows: DataFrame, keys: list[str], by: str, sizes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return small groups as is and hot groups salted as in ``salt_hot_groups``, given ``compute_group_sizes`` output."""
    with_counts = _with_salt_counts(rows, _find_hot_keys(sizes, keys), keys)
    hot_rows = with_counts.filter(F.col("parts") > 1).withColumn(
        "part", bucket(F.col("parts"), by)
    )
    return with_counts.filter(F.col("parts") == 1).drop("parts"), hot_rows.drop("parts")


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    by: str | Column,
    how: str = "inner",
    rows_per_part: int = ROWS_PER_PART,
) -> DataFrame:
    """Perform an inner or left join, salting hot keys to distribute their rows across tasks.

    Use this where adaptive query execution cannot split a skewed join, such as when ``lookup`` is
    aggregated on the join keys. Only the lookup rows of hot keys are replicated.
    """
    max_parts = PARTS_PER_TASK * get_parallelism(rows.sparkSession)
    salted_rows, replicated_lookup = salt_join_inputs(
        rows, lookup, keys, by, rows_per_part, max_parts
    )
    return salted_rows.join(replicated_lookup, [*keys, "part"], how).drop("part")


def salt_join_inputs(
    rows: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    by: str | Column,
    rows_per_part: int,
    max_parts: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add a ``part`` column to both sides, salting each hot key's rows and replicating its lookup rows per salt."""
    num_salts = F.least("parts", F.lit(max_parts))
    hot_keys = _find_hot_keys(compute_group_sizes(rows, keys, rows_per_part), keys)
    salted_rows = _with_salt_counts(rows, hot_keys, keys).withColumn(
        "part", bucket(num_salts, by)
    )
    replicated_lookup = _with_salt_counts(lookup, hot_keys, keys).withColumn(
        "part", explode_buckets(num_salts)
    )
    return salted_rows.drop("parts"), replicated_lookup.drop("parts")


def top_per_group(
    rows: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    k: int,
) -> DataFrame:
    """Return the top k rows of each group with their ``rank``.

    Spark also applies the limit before the shuffle, so each task shuffles at most k rows of a hot group.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("rank", rank).filter(F.col("rank") <= k)
