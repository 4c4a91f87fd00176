"""How a table of vectors reaches the tasks that need it.

No task holds more than about one *block* of vectors. A small table, of one block at most, is broadcast,
after its rows have been counted. A larger one is *streamed* past lanes of the rows that need it. Once it
is so large that a lane needs almost none of it, it is shuffled, each task getting only what it needs.
"""

import math
from collections.abc import Callable, Iterable
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nextread.functions.vectors import DEFAULT_WIDTH, is_usable, is_valid
from nextread.kernels.matrices import (
    to_dense_matrix,
    select_vectors_by_id,
    to_vector_array,
)
from nextread.operators.lanes import (
    Batches,
    PartitionTask,
    repartition_by_keys,
    map_partitions_with_vectors,
    pack_vectors,
)
from nextread.operators.skew import bucket
from nextread.runtime import materialize
from nextread.spaces import VectorSpace

BLOCK_BYTES = 192 * 2**20
BATCH_ROWS = 8_192
# A block holds millions of narrow vectors. Unless its size is given, no more than these are collected to broadcast.
BROADCAST_ROWS = 2**17
LANES_PER_BLOCK, MAX_LANE_ROWS = 4, 32_768
# Every lane reads all streamed vectors. Beyond so many blocks, shuffling those that it needs costs less.
MAX_STREAMED_BLOCKS = 64

# Takes batches of rows and a table with the vectors they refer to; yields batches of results.
VectorTask = Callable[[Iterable[pa.RecordBatch], pa.Table], Batches]


def as_points(
    frame: DataFrame, id_column: str, vector_column: str = "embedding"
) -> DataFrame:
    """``(id, vector)`` for the rows that have an id."""
    points = frame.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")
    )
    return points.where(F.col("id").isNotNull())


class VectorSet:
    """Vectors under unique ids, prepared once for any number of searches and lookups.

    ``rows`` have ``id`` and ``vector``, and may have the integer search labels ``cell``, ``block`` and
    ``group``; ``frame`` is just those columns, for the vectors of the right width. Malformed vectors
    are allowed and ignored. The rows are read more than once, so materialize costly ones. ``encoder``
    names what made the vectors, if that is known.
    """

    def __init__(
        self,
        rows: DataFrame,
        width: int = DEFAULT_WIDTH,
        block_rows: int | None = None,
        encoder: str | None = None,
    ):
        labels = [name for name in ("cell", "block", "group") if name in rows.columns]
        self.space = VectorSpace(encoder, width)
        self.rows = rows
        self.frame = rows.select("id", "vector", *labels).where(
            f"size(vector) = {width}"
        )
        self.width = width
        self.block_rows = block_rows or BLOCK_BYTES // (4 * width + 32)
        self.broadcast_rows = block_rows or min(self.block_rows, BROADCAST_ROWS)

    @cached_property
    def size(self) -> int:
        """An upper bound on the number of vectors, counted without reading them."""
        return self.rows.count()

    @property
    def blocks(self) -> int:
        """How many blocks the vectors fill."""
        return max(1, math.ceil(self.size / self.block_rows))

    @property
    def is_shared(self) -> bool:
        """Whether the vectors are few enough to broadcast."""
        return self.size <= self.broadcast_rows

    @property
    def is_streamed(self) -> bool:
        """Whether the vectors are too many to broadcast, yet few enough to be read whole for a lookup."""
        return not self.is_shared and self.blocks <= MAX_STREAMED_BLOCKS

    @property
    def lane_rows(self) -> int:
        """How many vectors, or rows of that weight, one lane holds."""
        return min(math.ceil(self.block_rows / LANES_PER_BLOCK), MAX_LANE_ROWS)

    @cached_property
    def packs(self) -> DataFrame:
        """The vectors as they are streamed, with the members of a cell side by side."""
        frame = self.frame
        if "cell" in frame.columns:
            frame = frame.repartitionByRange("cell", "id").sortWithinPartitions("cell")
        return pack_vectors(frame, min(self.lane_rows, BATCH_ROWS))

    @cached_property
    def shared(self) -> Broadcast | None:
        """The vectors as a broadcast Arrow table, or None if they are too many."""
        if not self.is_shared:
            return None
        table = self.frame.toArrow()
        # In one piece and without nulls, the vectors need no further copy in the tasks.
        table = table.set_column(
            1, "vector", to_vector_array(to_dense_matrix(table["vector"], self.width))
        )
        return self.frame.sparkSession.sparkContext.broadcast(table)

    def like(self, rows: DataFrame, size: int | None = None) -> "VectorSet":
        """Other vectors of the same space and block size. A known bound on their ``size`` saves a count."""
        others = VectorSet(rows, self.width, self.block_rows, self.space.encoder)
        others.broadcast_rows = self.broadcast_rows
        if size is not None:
            others.size = size
        return others

    def subset(self, rows: DataFrame) -> "VectorSet":
        """Some or all of these ids, perhaps with labels."""
        return self.like(rows, self.size)

    def valid(self) -> DataFrame:
        """The rows that have a valid vector, with all their columns."""
        return self.rows.where(is_valid("vector", self.width))

    def usable(self) -> DataFrame:
        """The rows that have a usable vector, with all their columns."""
        return self.rows.where(is_usable("vector", self.width))

    def in_lanes(self, rows: DataFrame, keys: list[str], load: float) -> DataFrame:
        """Deal ``rows`` into lanes of bounded size.

        ``load`` is the memory that all rows need together, counted in vectors. Rows with equal ``keys``
        share a lane, so the caller must split hot groups. Every core gets as many lanes as the others.
        """
        cores = rows.sparkSession.sparkContext.defaultParallelism
        return repartition_by_keys(
            rows, keys, cores * max(1, math.ceil(load / self.lane_rows / cores))
        )

    def stream_past(
        self,
        rows: DataFrame,
        keys: list[str],
        load: float,
        task: PartitionTask,
        schema: str,
    ) -> DataFrame:
        """Run ``task`` over ``rows`` as ``in_lanes`` deals them, showing all the vectors to each lane."""
        return map_partitions_with_vectors(
            self.in_lanes(rows, keys, load), self.packs, task, schema
        )

    def map_rows(
        self,
        rows: DataFrame,
        wanted: Column,
        keys: list[str],
        task: VectorTask,
        schema: str,
        lookups: int | None = None,
    ) -> DataFrame:
        """Run ``task`` over ``rows``, giving it the vectors of the ids in each row's ``wanted`` array.

        With broadcast vectors the rows stay where they are. Otherwise they are dealt into blocks by
        ``keys`` and sorted by them, so the caller must split hot groups. Each block picks its vectors
        out of the streamed ones. Beyond that, a vector is sent once per block that wants it, not once
        per row, which keeps a bestseller from skewing the join.

        A known bound on the total length of the arrays, ``lookups``, saves a checkpoint and a count. Unless
        the vectors are broadcast or streamed, the rows are then read twice and should be materialized.
        """
        shared, width = self.shared, self.width
        if shared is not None:
            return rows.mapInArrow(lambda batches: task(batches, shared.value), schema)

        def sorted_task(
            batches: Iterable[pa.RecordBatch], vectors: pa.Table
        ) -> Batches:
            ordered = pa.Table.from_batches(batches).sort_by(
                [(key, "ascending") for key in keys]
            )
            return task(ordered.to_batches(BATCH_ROWS), vectors)

        def picking_task(lane: pa.RecordBatch, batches: Batches) -> Batches:
            vectors = select_vectors_by_id(
                np.unique(lane["wanted"].flatten().drop_null()), batches, width
            )
            return sorted_task([lane.drop_columns("wanted")], vectors)

        if lookups is None:
            rows = materialize(rows)
            lookups = rows.agg(F.sum(F.size(wanted))).first()[0]
        blocks = math.ceil((lookups or 1) / self.block_rows)
        if self.is_streamed:
            wanting = rows.withColumn("wanted", wanted)
            return self.stream_past(
                wanting, keys, blocks * self.lane_rows, picking_task, schema
            )
        placed = rows.withColumn("slot", bucket(blocks, *keys))
        needed = (
            placed.select("slot", F.explode(wanted).alias("id"))
            .distinct()
            .join(self.frame, "id")
        )
        return map_blocks(placed, needed, blocks, sorted_task, schema)


def map_blocks(
    rows: DataFrame, vectors: DataFrame, slots: int, task: VectorTask, schema: str
) -> DataFrame:
    """Run ``task`` once per ``slot``, a number below ``slots``, on the rows and the vectors that have it.

    A task holds both sides in memory, so the caller must keep each to about one block.
    """
    result_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(own_rows: pa.Table, own_vectors: pa.Table) -> pa.Table:
        results = (
            task(own_rows.to_batches(BATCH_ROWS), own_vectors)
            if own_rows.num_rows
            else ()
        )
        return pa.Table.from_batches(
            (batch.cast(result_schema) for batch in results), result_schema
        )

    def grouped(frame: DataFrame) -> GroupedData:
        # Fresh column ids keep the two sides apart when they derive from the same frame.
        return frame.toDF(*frame.columns).repartitionById(slots, "slot").groupBy("slot")

    return grouped(rows).cogroup(grouped(vectors)).applyInArrow(run, schema)
