"""Vector collections: tables of points ``(id, vector, payload)`` with a fixed vector space and metric."""

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from nextread.functions.vectors import is_valid
from nextread.runtime import materialize
from nextread.sources.files import Manifest
from nextread.sources.versioned import KeyedTable
from nextread.spaces import VectorSpace

METRIC = "cosine"


class RejectedUpdateError(ValueError):
    """Raised when a collection update fails validation. No changes are committed."""


class MissingCollectionError(LookupError):
    """Raised when the requested collection does not exist."""


class Collection:
    """A table of points keyed by unique id. All updates are atomic."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        folder: str,
        width: int,
        metric: str,
        payload: str,
        encoder: str | None = None,
    ):
        self.width = width
        self.metric = metric
        self.space = VectorSpace(encoder, width)
        self.description = {
            "folder": folder,
            "width": width,
            "metric": metric,
            "payload": payload,
            "encoder": encoder,
        }
        schema = f"id bigint, vector array<float>, payload {payload}"
        self._table = KeyedTable(spark, f"{root}/{folder}", schema, ["id"])

    def points(self) -> DataFrame:
        """Read the current snapshot of all points."""
        return self._table.read()

    def restore(self, points: DataFrame) -> int:
        """Overwrite the collection with a snapshot of points, without validation, and return the row count."""
        return self._table.replace(points)

    def upsert(
        self,
        points: DataFrame,
        delete_ids: DataFrame | None = None,
        before_commit: Callable[[], object] = lambda: None,
    ) -> int:
        """Upsert ``points`` by id, delete ``delete_ids`` and leave all other points unchanged.

        Returns the number of input points. Rejects the entire update if an id is null or duplicated, or if a
        vector is invalid for the collection's dimension. ``points`` is evaluated only once, after which
        ``before_commit`` runs alongside the validation checks.
        """
        observation = Observation()
        observed_points = points.withColumn(
            "valid", is_valid("vector", self.width)
        ).observe(
            observation,
            F.count(F.lit(1)).alias("sent"),
            F.count("id").alias("named"),
            F.min(F.when(~F.col("valid"), F.col("id"))).alias("invalid"),
        )

        def validate_points(staged_points: DataFrame) -> None:
            if observation.get["named"] < observation.get["sent"]:
                raise RejectedUpdateError("a point has no id")
            if (invalid_id := observation.get["invalid"]) is not None:
                raise RejectedUpdateError(
                    f"the vector of point {invalid_id} does not have {self.width} finite elements"
                )
            if (
                duplicate := staged_points.groupBy("id")
                .count()
                .filter(F.col("count") > 1)
                .first()
            ):
                raise RejectedUpdateError(
                    f"the update holds id {duplicate.id} more than once"
                )

        return self._table.merge(
            observed_points,
            delete_ids,
            checks=[validate_points, lambda _: before_commit()],
        )

    def retain(self, ids: DataFrame) -> int:
        """Delete points whose id is not in ``ids``, without reading vectors, and return the number deleted."""
        stale_ids = materialize(
            self.points().select("id").join(ids.select("id"), "id", "left_anti")
        )
        deleted_count = stale_ids.count()
        if deleted_count:
            self._table.merge(None, stale_ids)
        return deleted_count


class CollectionStore:
    """A directory of named collections."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._manifest = Manifest(spark, path)

    def open(self, *names: str) -> list[Collection]:
        """Open the named collections from one manifest snapshot, so they stay consistent during a rebuild."""
        _, entries = self._manifest.read()
        for name in names:
            if name not in entries:
                raise MissingCollectionError(
                    f"there is no collection {name} in {self.path}"
                )
        return [Collection(self.spark, self.path, **entries[name]) for name in names]

    def spaces(self) -> dict[str, VectorSpace]:
        """Return the vector space of each existing collection."""
        _, entries = self._manifest.read()
        return {
            name: VectorSpace(entry.get("encoder"), entry["width"])
            for name, entry in entries.items()
        }

    def ensure(
        self, name: str, width: int, payload: str, encoder: str | None = None
    ) -> Collection:
        """Get or create the named collection, preserving the settings and points of an existing one.

        If the collection has no recorded encoder (e.g. after an import), it is assigned ``encoder``.
        """
        entry = self._manifest.read()[1].get(name)
        config = entry or self.draft(name, width, payload).description
        collection = Collection(
            self.spark,
            self.path,
            **config | {"encoder": config.get("encoder") or encoder},
        )
        if collection.description != entry:
            self.switch_to({name: collection})
        return collection

    def draft(
        self, name: str, width: int, payload: str, encoder: str | None = None
    ) -> Collection:
        """Create an empty staging collection that is hidden from readers until ``switch_to`` publishes it."""
        if width < 1:
            raise ValueError(f"the width must be positive, not {width}")
        return Collection(
            self.spark,
            self.path,
            f"{name}-{uuid.uuid4().hex[:12]}",
            width,
            METRIC,
            payload,
            encoder,
        )

    def switch_to(self, collections: Mapping[str, Collection]) -> None:
        """Atomically update the manifest to point each name at the given collection."""
        version, entries = self._manifest.read()
        entries.update(
            {name: collection.description for name, collection in collections.items()}
        )
        self._manifest.write(version + 1, entries)
