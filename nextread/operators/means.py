"""Weighted means and sums of vectors per owner (the grouping key).

A join followed by an aggregate would copy a vector for every weight. Instead, the weights are shuffled with
ids only, and each task looks up the vectors in its block or accumulates them from a stream.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextread.kernels.matrices import VectorBlock, chunk_slices
from nextread.kernels.sums import (
    MEANS_SCHEMA,
    SUMS_SCHEMA,
    Sums,
    add_partial_sums,
    merge_batch_sums,
    sum_over_blocks,
    sum_rows,
)
from nextread.operators.lanes import map_partitions_with_vectors
from nextread.operators.skew import (
    compute_group_sizes,
    separate_hot_groups,
    salt_hot_groups,
)
from nextread.operators.vector_set import Batches, VectorSet, VectorTask
from nextread.runtime import repartition_evenly, empty_frame, materialize

TERM_COLUMNS = ("owner", "member", "weight")
COLLECT_BYTES = 64 * 2**20
# A partition may hold this many terms per running sum it has room for. One owner uses at most an eighth of the total.
TERMS_PER_SUM, PARTS_PER_LANE = 32, 8
SUMS_AT_ONCE = 2_048
# Memory cost of a stored sum relative to a vector, since sums use double precision.
SUM_LOAD = 2

# Takes the current vectors, or None if there are none yet; returns a mean per owner.
MeansUpdater = Callable[[VectorSet | None], DataFrame]


def compute_weighted_means(
    weights: DataFrame,
    vectors: VectorSet,
    owner_col: str,
    member_col: str,
    keep_zero: bool = True,
    is_stored: bool = False,
) -> DataFrame:
    """Return ``(owner_col, terms, embedding)`` with the mean of each owner's member vectors, weighted by ``weight``.

    ``weights`` has one row per owner and member. Members without a valid vector are excluded from both the
    numerator and the denominator, as are all-zero vectors unless ``keep_zero`` is set; ``terms`` counts the
    rest. Sums use double precision, nothing is normalized, and a null owner forms its own group.

    With broadcast vectors, each owner's terms are limited to one block, so a single streaming pass is enough.
    With streamed vectors only hot keys need partial sums first; with shuffled vectors, all keys do. Both modes
    read the weights more than once and checkpoint them, unless ``is_stored`` indicates they are already on disk.
    """
    terms = _prepare_terms(vectors, weights, owner_col, member_col, is_stored)
    if vectors.is_streamed:
        means, hot_key_sums = _compute_streamed_sums(
            terms, vectors, keep_zero, Sums.to_means, MEANS_SCHEMA
        )
        return compute_means_from_sums(hot_key_sums, owner_col).union(means)
    if not vectors.is_shared:
        return compute_means_from_sums(
            _compute_partial_sums(terms, vectors, keep_zero), owner_col
        )
    task = _make_sum_task(vectors.width, keep_zero, Sums.to_means)
    terms = _partition_by_owner(terms)
    return vectors.map_rows(
        terms, F.array("member"), ["owner"], task, MEANS_SCHEMA
    ).toDF(owner_col, "terms", "embedding")


def compute_partial_sums(
    weights: DataFrame,
    vectors: VectorSet,
    owner_col: str,
    member_col: str,
    keep_zero: bool = True,
) -> DataFrame:
    """Return weighted partial sums for ``compute_means_from_sums``. Hot keys are split across tasks."""
    return _compute_partial_sums(
        _prepare_terms(vectors, weights, owner_col, member_col), vectors, keep_zero
    )


def compute_means_from_sums(sums: DataFrame, owner_col: str) -> DataFrame:
    """Merge any number of partial sums per owner into ``(owner_col, terms, embedding)``."""
    return finalize_sums(sums, Sums.to_means, MEANS_SCHEMA).toDF(
        owner_col, "terms", "embedding"
    )


def make_means_updater(
    sums: DataFrame,
    weights: DataFrame,
    fixed_vectors: VectorSet,
    owner_col: str,
    member_col: str,
) -> MeansUpdater:
    """Build an updater that combines partial ``sums`` of ``fixed_vectors`` with ``weights`` on changing vectors.

    If the fixed vectors exceed one block, the sums and weights are partitioned once, so updates shuffle neither.
    Only owners too large for a partition are aggregated in a shuffle. Materialize expensive ``weights`` first.
    """
    terms = _select_terms(weights, owner_col, member_col)
    hot_keys = (
        terms.groupBy("owner")
        .count()
        .filter(F.col("count") > _max_terms_per_part(fixed_vectors))
    )
    if fixed_vectors.is_shared:
        updaters = [_make_shuffle_updater(materialize(sums), terms)]
    elif hot_keys.isEmpty():
        updaters = [_make_partitioned_updater(sums, terms, fixed_vectors)]
    else:
        inputs, hot_keys = (materialize(sums), terms), F.broadcast(
            materialize(hot_keys)
        )
        updaters = [
            _make_shuffle_updater(
                *(df.join(hot_keys, "owner", "left_semi") for df in inputs)
            ),
            _make_partitioned_updater(
                *(df.join(hot_keys, "owner", "left_anti") for df in inputs),
                fixed_vectors,
            ),
        ]
    return lambda vectors: reduce(
        DataFrame.union, (update(vectors) for update in updaters)
    ).toDF(owner_col, "terms", "embedding")


def finalize_sums(
    sums: DataFrame, finalize: Callable[[Sums], pa.RecordBatch], schema: str
) -> DataFrame:
    """Merge each owner's partial sums and convert the totals to rows of ``schema``."""
    return _partition_by_owner(sums).mapInArrow(
        lambda batches: map(finalize, _merge_partial_sums(batches)), schema
    )


def sum_matrices(
    rows: DataFrame,
    compute_matrix: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum ``compute_matrix`` over all batches of ``rows``. This reduction is used to fit small models.

    Each task emits one matrix of the given shape. If those exceed 64 MB in total, they are first
    summed row by row in a shuffle, so the data collected to the driver does not grow with the input.
    """
    height = shape[0]

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(compute_matrix, batches), np.zeros(shape))
        yield Sums(
            pa.array(np.arange(height)),
            np.ones(height, np.int64),
            np.ones(height),
            total,
        ).to_batch()

    partial_sums = rows.mapInArrow(sum_partition, SUMS_SCHEMA)
    if rows.rdd.getNumPartitions() * math.prod(shape) * 8 > COLLECT_BYTES:
        partial_sums = finalize_sums(partial_sums, Sums.to_batch, SUMS_SCHEMA)
    total = np.zeros(shape)
    for batch in filter(len, partial_sums.toArrow().to_batches()):
        sums = Sums.from_batch(batch)
        np.add.at(total, np.asarray(sums.owners), sums.totals)
    return total


def _select_terms(weights: DataFrame, owner_col: str, member_col: str) -> DataFrame:
    non_null = weights.dropna(subset=[member_col, "weight"])
    return non_null.select(
        F.col(owner_col).cast("long"), member_col, F.col("weight").cast("double")
    ).toDF(*TERM_COLUMNS)


def _prepare_terms(
    vectors: VectorSet,
    weights: DataFrame,
    owner_col: str,
    member_col: str,
    is_stored: bool = False,
) -> DataFrame:
    terms = _select_terms(weights, owner_col, member_col)
    return terms if is_stored or vectors.is_shared else materialize(terms)


def _compute_partial_sums(
    terms: DataFrame, vectors: VectorSet, keep_zero: bool
) -> DataFrame:
    task = _make_sum_task(vectors.width, keep_zero, Sums.to_batch)
    if vectors.is_streamed:
        complete_sums, hot_key_sums = _compute_streamed_sums(
            terms, vectors, keep_zero, Sums.to_batch, SUMS_SCHEMA
        )
        return hot_key_sums.union(complete_sums)
    if vectors.is_shared:
        return vectors.map_rows(
            _partition_by_owner(terms), F.array("member"), ["owner"], task, SUMS_SCHEMA
        )
    salted = salt_hot_groups(
        terms, ["owner"], "member", math.ceil(vectors.block_rows / 8)
    )
    return vectors.map_rows(
        salted, F.array("member"), ["owner", "part"], task, SUMS_SCHEMA
    )


def _max_terms_per_part(vectors: VectorSet) -> int:
    return vectors.lane_rows * TERMS_PER_SUM // PARTS_PER_LANE


def _make_shuffle_updater(sums: DataFrame, terms: DataFrame) -> MeansUpdater:
    def update_means(vectors: VectorSet | None) -> DataFrame:
        return compute_means_from_sums(
            (
                sums.union(compute_partial_sums(terms, vectors, "owner", "member"))
                if vectors
                else sums
            ),
            "owner",
        )

    return update_means


def _make_partitioned_updater(
    sums: DataFrame, terms: DataFrame, fixed_vectors: VectorSet
) -> MeansUpdater:
    width = fixed_vectors.width

    def compute_means(partition: pa.RecordBatch, batches: Batches) -> Batches:
        local_terms = partition.select(TERM_COLUMNS).filter(
            partition["member"].is_valid()
        )
        new_sums = sum_over_blocks(
            local_terms, (VectorBlock(batch, width, True) for batch in batches), width
        ).to_batch()
        fixed_sums = (
            partition.select(new_sums.column_names)
            .filter(partition["member"].is_null())
            .cast(new_sums.schema)
        )
        all_sums = pa.Table.from_batches(
            [fixed_sums, new_sums.filter(np.asarray(new_sums["terms"]) > 0)]
        ).sort_by("owner")
        return map(
            Sums.to_means,
            _merge_partial_sums(filter(len, all_sums.to_batches(SUMS_AT_ONCE))),
        )

    sum_count, term_count = terms.agg(F.count_distinct("owner"), F.count("*")).first()
    memory_cost = SUM_LOAD * sum_count + term_count / TERMS_PER_SUM
    partitions = materialize(
        fixed_vectors.in_lanes(
            sums.unionByName(terms, allowMissingColumns=True), ["owner"], memory_cost
        )
    )
    empty_vectors = fixed_vectors.like(fixed_vectors.rows.limit(0), 0)
    return lambda vectors: map_partitions_with_vectors(
        partitions, (vectors or empty_vectors).packs, compute_means, MEANS_SCHEMA
    )


def _compute_streamed_sums(
    terms: DataFrame,
    vectors: VectorSet,
    keep_zero: bool,
    finalize: Callable[[Sums], pa.RecordBatch],
    schema: str,
) -> tuple[DataFrame, DataFrame]:
    """Return finalized rows for owners summed in a single partition, and partial sums for hot keys."""
    sizes = materialize(
        compute_group_sizes(terms, ["owner"], _max_terms_per_part(vectors))
    )
    is_hot = F.col("parts") > 1
    unsalted, salted = separate_hot_groups(terms, ["owner"], "member", sizes)
    return (
        _sum_in_partitions(
            unsalted,
            ["owner"],
            sizes.filter(~is_hot),
            vectors,
            keep_zero,
            finalize,
            schema,
        ),
        _sum_in_partitions(
            salted,
            ["owner", "part"],
            sizes.filter(is_hot),
            vectors,
            keep_zero,
            Sums.to_batch,
            SUMS_SCHEMA,
        ),
    )


def _sum_in_partitions(
    terms: DataFrame,
    keys: list[str],
    sizes: DataFrame,
    vectors: VectorSet,
    keep_zero: bool,
    finalize: Callable[[Sums], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    width = vectors.width

    def sum_partition(partition: pa.RecordBatch, batches: Batches) -> Batches:
        sums = sum_over_blocks(
            partition,
            (VectorBlock(batch, width, keep_zero) for batch in batches),
            width,
        )
        non_empty_rows = np.flatnonzero(sums.terms)
        for rows in (
            non_empty_rows[chunk]
            for chunk in chunk_slices(len(non_empty_rows), SUMS_AT_ONCE)
        ):
            yield finalize(
                Sums(sums.owners.take(rows), *(column[rows] for column in sums[1:]))
            )

    sum_count, term_count = sizes.agg(F.sum("parts"), F.sum("rows")).first()
    if not sum_count:
        return empty_frame(terms.sparkSession, schema)
    return vectors.stream_past(
        terms, keys, max(sum_count, term_count / TERMS_PER_SUM), sum_partition, schema
    )


def _make_sum_task(
    width: int, keep_zero: bool, finalize: Callable[[Sums], pa.RecordBatch]
) -> VectorTask:
    def sum_terms(batches: Iterable[pa.RecordBatch], vectors: pa.Table) -> Batches:
        block = VectorBlock(vectors, width, keep_zero)
        return map(
            finalize, merge_batch_sums(_sum_batch(batch, block) for batch in batches)
        )

    return sum_terms


def _sum_batch(batch: pa.RecordBatch, block: VectorBlock) -> Sums:
    found, rows = block.locate(batch["member"])
    return sum_rows(
        batch["owner"].filter(found),
        np.asarray(batch["weight"])[found],
        block,
        rows[found],
    )


def _partition_by_owner(rows: DataFrame) -> DataFrame:
    return repartition_evenly(rows, "owner").sortWithinPartitions("owner")


def _merge_partial_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[Sums]:
    return merge_batch_sums(
        add_partial_sums(Sums.from_batch(batch)) for batch in batches
    )
