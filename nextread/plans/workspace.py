"""Access to a deployment's inputs and outputs, resolved through their configured names."""

import json
import logging
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextread.operators.behaviors import normalize_behavior_log, build_user_behaviors
from nextread.operators.vector_set import VectorSet, as_points
from nextread.operators.weights import user_book_weights
from nextread.runtime import run_concurrently
from nextread.settings import BookVectorSource, PointSource, Settings
from nextread.sources import schemas
from nextread.sources.collections import Collection, CollectionStore
from nextread.sources.locations import Folder, Location, open_location
from nextread.sources.versioned import KeyedTable, TotalsTable
from nextread.spaces import VectorSpaceMismatchError, VectorSpace

logger = logging.getLogger(__name__)

BOOKS, USERS = "books", "users"
PAYLOAD_SCHEMAS = {BOOKS: schemas.BOOK_PAYLOAD, USERS: schemas.USER_PAYLOAD}
# Source tables containing points from previous runs.
SOURCE_POINT_TABLES = {BOOKS: "book_collection", USERS: "user_collection"}
# Metadata key on a table's first column that stores the table's vector space.
SPACE_KEY = "vector_space"


class Workspace:
    """I/O context passed to every job. Rejects an output or store location inside the source."""

    def __init__(self, spark: SparkSession, settings: Settings):
        self.spark = spark
        self.settings = settings
        self.source = open_location(spark, settings.source, settings.source_format)
        self._output = (
            open_location(spark, settings.output, settings.output_format)
            if settings.output
            else None
        )
        self._store = Folder(spark, settings.store) if settings.store else None
        if self._store is None and isinstance(self._output, Folder):
            self._store = Folder(spark, self._output.child("store"))
        for target in filter(None, (self._output, self._store)):
            self.refuse_source(target)

    def refuse_source(self, target: Location) -> None:
        """Raise ``ValueError`` if ``target`` is inside the read-only source."""
        if self.source.contains(target):
            raise ValueError(
                f"refusing to write to {target.address}: the source {self.source.address} is read-only"
            )

    def table(self, name: str) -> DataFrame:
        """Read the current contents of a source table by its logical name."""
        return self.source.read(self.settings.name_of(name))

    def tables(self, *names: str) -> list[DataFrame]:
        """Read multiple source tables, listing their files concurrently."""
        return run_concurrently(
            self.spark, *(partial(self.table, name) for name in names)
        )

    def behaviors(self) -> DataFrame:
        """Combine cart events and paid sales into a single behavior log."""
        return build_user_behaviors(
            *self.tables("fact_cart", "fact_sales"), self.settings.paid_statuses
        )

    def site_behaviors(self) -> DataFrame:
        """Read and normalize the site's behavior log, which covers all five action types."""
        return normalize_behavior_log(self.table("behavior_log"))

    def weights(self, behaviors: DataFrame | None = None) -> DataFrame:
        """Compute the weight matrix from ``behaviors``, defaulting to cart events and paid sales."""
        return user_book_weights(
            self.behaviors() if behaviors is None else behaviors,
            self.settings.action_weights,
        )

    @property
    def output(self) -> Location:
        """The location of the output tables."""
        if self._output is None:
            raise ValueError("this job needs an output location")
        return self._output

    def write(self, name: str, df: DataFrame, space: VectorSpace | None = None) -> int:
        """Overwrite an output table and return the row count. If given, ``space`` is saved as column metadata."""
        if space is not None:
            df = df.withMetadata(df.columns[0], {SPACE_KEY: json.dumps(space)})
        row_count = self.output.replace(self.settings.name_of(name), df)
        logger.info("Wrote %d rows to %s", row_count, self.settings.name_of(name))
        return row_count

    def written(self, name: str) -> DataFrame:
        """Read an output table by its logical name."""
        return self._written_with_space(name)[0]

    def written_vectors(self, name: str) -> tuple[DataFrame, VectorSpace]:
        """Read an output table and its vector space, falling back to the settings if the format stores no space."""
        df, space = self._written_with_space(name)
        encoder = self.settings.encoder
        return df, space or VectorSpace(encoder and repr(encoder), self.settings.width)

    def fitted(self, name: str, vectors: VectorSet) -> DataFrame:
        """Read a fitted model table, raising if it records a different vector space than ``vectors``."""
        df, space = self._written_with_space(name)
        if space not in (None, vectors.space):
            raise VectorSpaceMismatchError(
                f"{name} was fitted to vectors from {space}, not from {vectors.space}; fit it again"
            )
        return df

    def _written_with_space(self, name: str) -> tuple[DataFrame, VectorSpace | None]:
        df = self.output.read(self.settings.name_of(name))
        first_field = df.schema[0]
        if SPACE_KEY not in first_field.metadata:
            return df, None
        return df.withMetadata(first_field.name, {}), VectorSpace(
            *json.loads(first_field.metadata[SPACE_KEY])
        )

    @property
    def store(self) -> Folder:
        """The folder for collections, running totals, JSON files and streaming checkpoints."""
        if self._store is None:
            raise ValueError("this job needs a store folder, or a folder as its output")
        return self._store

    def store_path(self, name: str) -> str:
        """Resolve a logical name to a path in the store folder."""
        return self.store.child(self.settings.name_of(name))

    def keyed_table(
        self, name: str, schema: str, *keys: str, is_sorted: bool = False
    ) -> KeyedTable:
        """Open a store table that is upserted by key. Set ``is_sorted`` if it also serves key lookups."""
        return KeyedTable(self.spark, self.store_path(name), schema, keys, is_sorted)

    def totals_table(self, name: str, schema: str, *keys: str) -> TotalsTable:
        """Open a store table that keeps running weight totals by key."""
        return TotalsTable(
            self.spark, self.store_path(name), schema, keys, is_sorted=True
        )

    def encoded_books(self) -> KeyedTable:
        """Open the table of incrementally updated book vectors."""
        return self.keyed_table("encoded_books", schemas.ENCODED_BOOKS, "book_id")

    def book_vectors(self) -> tuple[DataFrame, VectorSpace]:
        """Read ``(book_id, embedding)`` and the vector space from the configured table, raising if it is missing."""
        match BookVectorSource(self.settings.book_vectors):
            case BookVectorSource.ENCODED:
                return self.written_vectors("book_embeddings")
            case BookVectorSource.INCREMENTAL:
                df = self.encoded_books().read_existing()
                space_fields = df.select("encoder", F.size("embedding")).first() or (
                    None,
                    self.settings.width,
                )
                return df.select("book_id", "embedding"), VectorSpace(*space_fields)
            case BookVectorSource.SOURCE:
                return self.table("book_vectors"), VectorSpace(
                    None, self.settings.width
                )

    def vector_set(
        self, points: DataFrame, space: VectorSpace | None = None
    ) -> VectorSet:
        """Wrap ``(id, vector)`` rows with the configured block size, assuming external vectors by default."""
        encoder, width = space or (None, self.settings.width)
        return VectorSet(points, width, self.settings.block_rows, encoder)

    def book_vector_set(self) -> VectorSet:
        """Load the book vectors as a ``VectorSet`` for averaging or search."""
        df, space = self.book_vectors()
        return self.vector_set(as_points(df, "book_id"), space)

    @cached_property
    def collections(self) -> CollectionStore:
        """The published collections."""
        return CollectionStore(self.spark, self.store_path("collections"))

    def collection(self, kind: str) -> Collection:
        """Get the ``books`` or ``users`` collection, creating an empty one if it does not exist."""
        return self.collections.ensure(
            self.settings.name_of(kind), self.settings.width, PAYLOAD_SCHEMAS[kind]
        )

    def collection_for(self, kind: str, space: VectorSpace) -> Collection:
        """Get or create a collection for publishing, restricting future writes to vectors from ``space``."""
        self.check_space(space)
        return self.collections.ensure(
            self.settings.name_of(kind),
            space.width,
            PAYLOAD_SCHEMAS[kind],
            space.encoder,
        )

    def check_space(self, space: VectorSpace) -> None:
        """Raise if either collection is incompatible with ``space``. Performs no writes."""
        existing_spaces = self.collections.spaces() if self._store else {}
        for name in filter(
            existing_spaces.get, map(self.settings.name_of, (BOOKS, USERS))
        ):
            existing_spaces[name].admit(space, f"the points of collection {name}")

    def searched(self, *kinds: str) -> list[VectorSet]:
        """Load the points of each kind from the configured point source, all from the same build."""
        if PointSource(self.settings.points) is PointSource.SOURCE:
            return [
                self.vector_set(points)
                for points in self.tables(
                    *(SOURCE_POINT_TABLES[kind] for kind in kinds)
                )
            ]
        collections = self.collections.open(*map(self.settings.name_of, kinds))
        return [
            self.vector_set(collection.points(), collection.space)
            for collection in collections
        ]

    def searched_books(self) -> VectorSet:
        """Load the book points used as search candidates."""
        return self.searched(BOOKS)[0]

    def users_and_books(self) -> tuple[DataFrame, VectorSet]:
        """Load the user points (queries) and book points (candidates) for similarity search."""
        users, books = self.searched(USERS, BOOKS)
        return users.rows, books
