"""Batched export of points from the executors to an external store."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from typing import Protocol
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as arrow_fs
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nextread.kernels.matrices import rebatch
from nextread.runtime import get_parallelism
from nextread.sources.files import HadoopFolder

DEFAULT_BATCH_SIZE = 1000

BatchSender = Callable[[str, pa.Table], None]


class Sink(Protocol):
    """Destination for exported batches. Must be picklable, as it is sent to the executors."""

    def connect(self) -> AbstractContextManager[BatchSender]:
        """Open a connection for one task and yield a function that takes a batch id and its points.

        Writes must be idempotent: a retried task resends the same batches with the same ids.
        """


def export_points(
    points: DataFrame,
    sink: Sink,
    batch_size: int | None = None,
    senders: int | None = None,
) -> int:
    """Send all points to ``sink`` and return the number sent.

    Points are partitioned by id across ``senders`` parallel tasks, one per core by default. Only a task's
    last batch may be partial, and no batch is empty. A ``batch_size`` of None or 0 defaults to 1000.
    """
    rows_per_batch = batch_size or DEFAULT_BATCH_SIZE
    if rows_per_batch < 0:
        raise ValueError(
            f"the batch size must not be negative, but is {rows_per_batch}"
        )

    def send_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        with sink.connect() as send:
            for batch_index, batch in enumerate(
                rebatch(rows_per_batch, record_batches)
            ):
                send(f"{partition_id:05d}-{batch_index:08d}", batch)
                yield pa.record_batch({"sent": [batch.num_rows]})

    partitioned_df = points.repartition(
        senders or get_parallelism(points.sparkSession), "id"
    )
    sent_counts_df = partitioned_df.sortWithinPartitions("id").mapInArrow(
        send_partition, "sent bigint"
    )
    return sent_counts_df.agg(F.sum("sent")).first()[0] or 0


@dataclass(frozen=True)
class FolderSink:
    """Sink that writes each batch to a Parquet file named after its batch id."""

    uri: str

    @classmethod
    def create(cls, spark: SparkSession, path: str) -> "FolderSink":
        """Create a sink in a shared folder, which must be new or empty to avoid duplicates from an earlier export."""
        folder = HadoopFolder(spark, path)
        if folder.last_name("*") is not None:
            raise FileExistsError(
                f"{folder.uri} is not empty; give every export a folder of its own"
            )
        folder.create()
        return cls(folder.uri)

    @contextmanager
    def connect(self) -> Iterator[BatchSender]:
        fs, folder = arrow_fs.FileSystem.from_uri(
            quote(self.uri.replace("s3a://", "s3://", 1), safe=":/@")
        )

        def send(batch_id: str, batch: pa.Table) -> None:
            num_rows = batch.num_rows
            table = batch.append_column("batch_id", pa.repeat(batch_id, num_rows))
            table = table.append_column(
                "batch_size", pa.repeat(pa.scalar(num_rows, pa.int32()), num_rows)
            )
            temp_path = f"{folder}/.{batch_id}.{uuid.uuid4().hex}"
            pq.write_table(table, temp_path, filesystem=fs)
            fs.move(temp_path, f"{folder}/{batch_id}.parquet")

        yield send

    def read(self, spark: SparkSession, point_schema: StructType) -> DataFrame:
        """Read the exported points with their ``batch_id`` and ``batch_size`` columns."""
        return spark.read.schema(
            f"{point_schema.toDDL()}, batch_id string, batch_size int"
        ).parquet(self.uri)
