"""Storage locations for named tables: file system folders and catalog namespaces."""

import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from nextread.runtime import materialize
from nextread.sources.files import HadoopFolder

# Dense floats always overflow a Parquet dictionary, so a small limit falls back to plain encoding sooner.
VECTOR_DICTIONARY_BYTES = 32 * 2**10
# Subfolders (or table name components, in a catalog) for staged writes and replaced versions.
DRAFTS, REPLACED = "_drafts", "_replaced"
# Spark's session catalog, and the formats for which it drops a table before overwriting it.
SESSION_CATALOG = "spark_catalog"
PLAIN_FORMATS = ("parquet", "orc", "json", "csv")


class UnreadableTableError(RuntimeError):
    """Raised when a table is missing or cannot be opened."""


def write_and_count(df: DataFrame, save: Callable[[DataFrameWriter], None]) -> int:
    """Write ``df`` and return its row count without a second pass."""
    observation = Observation()
    writer = df.observe(observation, F.count(F.lit(1)).alias("rows")).write
    if any(data_type == "array<float>" for _, data_type in df.dtypes):
        writer.option("parquet.dictionary.page.size", VECTOR_DICTIONARY_BYTES)
    save(writer)
    return observation.get["rows"]


class Location(ABC):
    """Base class for a folder or namespace that stores tables in a single format."""

    def __init__(
        self, spark: SparkSession, address: str, table_format: str = "parquet"
    ):
        self.spark = spark
        self.address = address.strip()
        self.table_format = table_format
        self._written_schemas: dict[str, StructType] = {}

    def read(self, name: str) -> DataFrame:
        """Read a table, raising ``UnreadableTableError`` with the table name on failure."""
        try:
            return self._open(name)
        except (PySparkException, Py4JJavaError) as error:
            raise UnreadableTableError(
                f"cannot read table {name} in {self.address}"
            ) from error

    def replace(self, name: str, df: DataFrame) -> int:
        """Overwrite a table, creating the location if needed, and return the number of rows written."""
        self.create()
        row_count = write_and_count(df, lambda writer: self._overwrite(name, writer))
        self._written_schemas[name] = df.schema
        return row_count

    def contains(self, other: "Location") -> bool:
        """Return whether ``other`` is this location or is nested in it, ignoring case and surrounding whitespace."""
        return other._full_address().lower().startswith(self._full_address().lower())

    @abstractmethod
    def create(self) -> None:
        """Create the location if it does not exist."""

    @abstractmethod
    def replaced_entries(self) -> list[str]:
        """List the paths or table names of replaced versions, which a retention policy may delete."""

    @abstractmethod
    def replace_dates(
        self, name: str, df: DataFrame, column: str, dates: Sequence[date]
    ) -> int:
        """Overwrite only the given date partitions of a table partitioned by ``column``."""

    @abstractmethod
    def stream(self, reader: DataStreamReader, name: str, schema: str) -> DataFrame:
        """Stream the rows appended to a table, using the declared schema."""

    @abstractmethod
    def _open(self, name: str) -> DataFrame: ...

    @abstractmethod
    def _overwrite(self, name: str, writer: DataFrameWriter) -> None: ...

    @abstractmethod
    def _full_address(self) -> str:
        """Return the fully qualified address with a trailing separator."""


class Folder(Location):
    """A folder that stores each table as a file or subfolder named ``<name>.<format>``."""

    def child(self, name: str) -> str:
        """Return the path of an entry in this folder."""
        return f"{self.address.rstrip('/')}/{name}"

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return self.child(f"{name}.{self.table_format}")

    def create(self) -> None:
        HadoopFolder(self.spark, self.address).create()

    def replace_entry(self, entry: str, write: Callable[[str], Any]) -> None:
        """Write an entry to a staging path and swap it in, so a failed write leaves the old version intact.

        The old version is retained and listed by ``replaced_entries``.
        """
        folder = HadoopFolder(self.spark, self.address)
        versioned_name = f"{entry}.{time.time_ns()}"
        write(self.child(f"{DRAFTS}/{versioned_name}"))
        if folder.has(entry):
            folder.move(entry, f"{REPLACED}/{versioned_name}")
        folder.move(f"{DRAFTS}/{versioned_name}", entry)

    def replaced_entries(self) -> list[str]:
        versions = HadoopFolder(self.spark, self.child(REPLACED)).entries()
        current = HadoopFolder(self.spark, self.address).entries()
        return [
            self.child(f"{REPLACED}/{name}")
            for name in versions
            if name.rpartition(".")[0] in current
        ]

    def replace_dates(
        self, name: str, df: DataFrame, column: str, dates: Sequence[date]
    ) -> int:
        observation = Observation()
        observed_df = df.observe(
            observation,
            *(F.count_if(F.col(column) == day).alias(str(day)) for day in dates),
        )
        observed_df.write.save(
            self.path(name),
            self.table_format,
            "overwrite",
            column,
            partitionOverwriteMode="dynamic",
        )
        # Dynamic partition overwrite skips dates with no incoming rows, so clear those partitions explicitly.
        for day in (day for day, row_count in observation.get.items() if not row_count):
            df.drop(column).limit(0).write.save(
                f"{self.path(name)}/{column}={day}", self.table_format, "overwrite"
            )
        return sum(observation.get.values())

    def stream(self, reader: DataStreamReader, name: str, schema: str) -> DataFrame:
        return reader.load(self.path(name), self.table_format, schema)

    def _open(self, name: str) -> DataFrame:
        load = partial(
            self.spark.read.load,
            format=self.table_format,
            schema=self._written_schemas.get(name),
        )
        try:
            return load(self.path(name))
        except AnalysisException as error:
            # The path is missing between the two renames of a swap, so fall back to the last replaced version.
            last_version = HadoopFolder(self.spark, self.child(REPLACED)).last_name(
                f"{name}.{self.table_format}.*"
            )
            if error.getCondition() != "PATH_NOT_FOUND" or last_version is None:
                raise
            return load(self.child(f"{REPLACED}/{last_version}"))

    def _overwrite(self, name: str, writer: DataFrameWriter) -> None:
        self.replace_entry(
            f"{name}.{self.table_format}",
            lambda path: writer.save(path, self.table_format),
        )

    def _full_address(self) -> str:
        return HadoopFolder(self.spark, self.address).uri.rstrip("/") + "/"


class Namespace(Location):
    """A catalog namespace, addressed as ``schema`` or ``catalog.schema``."""

    def contains(self, other: Location) -> bool:
        """Return whether ``other`` is in this namespace or its catalog.

        Sharing the session catalog only counts if both addresses specify it explicitly.
        """
        catalog = self._full_address().partition(".")[0].lower()
        match_catalog = catalog != SESSION_CATALOG or (
            "." in self.address and "." in other.address
        )
        return (
            match_catalog and other._full_address().lower().startswith(f"{catalog}.")
        ) or super().contains(other)

    def replaced_entries(self) -> list[str]:
        current = self._names("*")
        versions = [
            name
            for name in self._names(f"*_{REPLACED}_*")
            if name.rpartition(f"_{REPLACED}_")[0] in current
        ]
        return [f"{self.address}.{name}" for name in versions]

    def create(self) -> None:
        self.spark.sql(
            "CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:name)", {"name": self.address}
        )

    def replace_dates(
        self, name: str, df: DataFrame, column: str, dates: Sequence[date]
    ) -> int:
        self.create()
        table = f"{self.address}.{name}"
        df = materialize(df)
        df.limit(0).write.saveAsTable(
            table, self.table_format, "ignore", partitionBy=column
        )
        for day in dates:
            statement = f"INSERT OVERWRITE {table} PARTITION ({column} = DATE '{day}') SELECT * FROM {{rows}}"
            self.spark.sql(statement, rows=df.filter(F.col(column) == day).drop(column))
        return df.count()

    def stream(self, reader: DataStreamReader, name: str, schema: str) -> DataFrame:
        return reader.table(f"{self.address}.{name}").to(StructType.fromDDL(schema))

    def _open(self, name: str) -> DataFrame:
        try:
            return self.spark.table(f"{self.address}.{name}")
        except AnalysisException as error:
            # The table is missing between the two renames of a swap, so fall back to the last replaced version.
            is_missing = error.getCondition() == "TABLE_OR_VIEW_NOT_FOUND"
            if not is_missing or not (versions := self._names(f"{name}_{REPLACED}_*")):
                raise
            return self.spark.table(f"{self.address}.{max(versions)}")

    def _overwrite(self, name: str, writer: DataFrameWriter) -> None:
        table = f"{self.address}.{name}"
        version = time.time_ns()
        if self.table_format not in PLAIN_FORMATS:
            writer.saveAsTable(table, self.table_format, "overwrite")
            return
        writer.saveAsTable(f"{table}_{DRAFTS}_{version}", self.table_format)
        if self.spark.catalog.tableExists(table):
            self._rename(table, f"{table}_{REPLACED}_{version}")
        self._rename(f"{table}_{DRAFTS}_{version}", table)

    def _rename(self, table: str, new_name: str) -> None:
        self.spark.sql(
            "ALTER TABLE IDENTIFIER(:old) RENAME TO IDENTIFIER(:new)",
            {"old": table, "new": new_name},
        )

    def _names(self, pattern: str) -> list[str]:
        exists = self.spark.catalog.databaseExists(self.address)
        return (
            [
                table.name
                for table in self.spark.catalog.listTables(self.address, pattern)
            ]
            if exists
            else []
        )

    def _full_address(self) -> str:
        parts = [part.strip(" `") for part in self.address.split(".")]
        if len(parts) == 1:
            parts.insert(0, self.spark.catalog.currentCatalog())
        return ".".join(parts) + "."


def open_location(
    spark: SparkSession, address: str, table_format: str = "parquet"
) -> Location:
    """Return a ``Folder`` if the address contains a slash, otherwise a catalog ``Namespace``."""
    location_cls = Folder if "/" in address else Namespace
    return location_cls(spark, address, table_format)
