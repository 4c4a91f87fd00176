"""Join rows with a large vector table without shuffling a copy of the vectors for every task.

The vectors are checkpointed once as serialized batches (*packs*) of a few thousand. The rows are split into
bounded-size partitions (*lanes*), and a cross join gives each task one partition and a stream of packs. Vectors are
read once per partition but written only once, and a task holds only a few packs. Rows are also shuffled as packs.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextread.kernels.matrices import rebatch
from nextread.kernels.packs import deserialize_batches, serialize_rows
from nextread.operators.skew import bucket
from nextread.runtime import materialize

# ``monotonically_increasing_id`` numbers each partition's rows from a multiple of this.
IDS_PER_PARTITION = 2**33
# Bytes of rows that a task buffers before splitting them into one pack per target partition.
TARGET_BATCH_BYTES = 16 * 2**20

Batches = Iterator[pa.RecordBatch]
# Takes one partition's rows and all vector batches, in any order; yields result batches.
PartitionTask = Callable[[pa.RecordBatch, Batches], Iterable[pa.RecordBatch]]


def pack_vectors(vectors: DataFrame, rows_per_pack: int) -> DataFrame:
    """Materialize the vectors as a binary column ``pack``. A null sentinel row lets tasks run even without vectors."""

    def serialize(batches: Batches) -> Batches:
        for table in rebatch(rows_per_pack, batches):
            yield pa.record_batch({"pack": [serialize_rows(table)]})

    sentinel = vectors.sparkSession.range(0, 1, 1, 1).select(F.lit(None).cast("binary"))
    return materialize(vectors.mapInArrow(serialize, "pack binary").union(sentinel))


def repartition_by_keys(
    df: DataFrame, keys: list[str], num_partitions: int
) -> DataFrame:
    """Bucket ``df`` by ``keys`` into ``num_partitions`` partitions. The partitioning survives checkpointing."""

    def serialize_by_partition(batches: Batches) -> Batches:
        for batch in _coalesce_batches(batches):
            order, rows = (
                np.argsort(np.asarray(batch["lane"]), kind="stable"),
                batch["row"],
            )
            partition_ids, offsets = np.unique(
                np.asarray(batch["lane"])[order], return_index=True
            )
            packs = [
                serialize_rows(pa.Table.from_struct_array(rows.take(idx)))
                for idx in np.split(order, offsets[1:])
            ]
            yield pa.record_batch({"lane": partition_ids, "pack": packs})

    return (
        df.select(
            bucket(num_partitions, *keys).alias("lane"),
            F.struct(*df.columns).alias("row"),
        )
        .mapInArrow(serialize_by_partition, "lane int, pack binary")
        .repartitionById(num_partitions, "lane")
        .groupBy("lane")
        .agg(F.collect_list("pack").alias("rows"))
    )


def tag_existing_partitions(df: DataFrame) -> DataFrame:
    """Serialize each partition and tag it with its partition id, without a shuffle.

    Partition sizes must be bounded, as they are in the output of ``map_partitions_with_vectors``.
    """

    def serialize(batches: Batches) -> Batches:
        if packs := [
            serialize_rows(pa.Table.from_batches([batch]))
            for batch in batches
            if len(batch)
        ]:
            yield pa.record_batch({"rows": [packs]})

    return df.mapInArrow(serialize, "rows array<binary>").select(
        F.spark_partition_id().alias("lane"), "rows"
    )


def map_partitions_with_vectors(
    partitions: DataFrame, packs: DataFrame, task: PartitionTask, schema: str
) -> DataFrame:
    """Run ``task`` on each non-empty partition, streaming all vectors to it."""

    def process_partition(batches: Batches) -> Batches:
        if task_inputs := _split_rows_and_vectors(batches):
            yield from task(*task_inputs)
        # Chained calls run several Python workers per core, so release memory before this one goes idle.
        del task_inputs
        pa.default_memory_pool().release_unused()

    # The join buffers its right side and streams its left. Without the hint, the packs might be broadcast.
    joined = packs.coalesce(1).hint("shuffle_replicate_nl").crossJoin(partitions)
    rows_if_first = F.when(
        F.monotonically_increasing_id() % IDS_PER_PARTITION == 0, F.col("rows")
    )
    return joined.select("lane", rows_if_first.alias("rows"), "pack").mapInArrow(
        process_partition, schema
    )


def _coalesce_batches(batches: Batches) -> Batches:
    """Combine the input into non-empty batches of about ``TARGET_BATCH_BYTES``."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= TARGET_BATCH_BYTES:
            yield _concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield _concat_batches(buffer)


def _concat_batches(batches: Iterable[pa.RecordBatch]) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(
        pa.concat_arrays([batch.to_struct_array() for batch in batches])
    )


def _split_rows_and_vectors(batches: Batches) -> tuple[pa.RecordBatch, Batches] | None:
    """Return a partition's rows and the vector batches. Rows are copied so that the accompanying packs can be freed."""
    first_batch = next(batches, None)
    if first_batch is None:
        return None
    partition_rows = _concat_batches(deserialize_batches(first_batch["rows"].flatten()))
    return partition_rows, _unpack_vectors(
        chain(iter([first_batch]), batches), first_batch["lane"][0].as_py()
    )


def _unpack_vectors(batches: Iterable[pa.RecordBatch], partition_id: int) -> Batches:
    for batch in batches:
        if batch["lane"].unique().to_pylist() != [partition_id]:
            raise RuntimeError("a task was given more than one lane")
        yield from deserialize_batches(batch["pack"])
