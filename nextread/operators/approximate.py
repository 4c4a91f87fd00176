"""Approximate nearest neighbour search with an inverted file (IVF) index (Jégou, Douze and Schmid, 2011).

Items are clustered into cells, and each query scans only the cells of its nearest centroids.
Candidate retrieval is approximate; the scores and ranking of the retrieved items are exact.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextread.operators.clustering import Centres, cluster
from nextread.operators.recommend import validate_k, exclude_self_matches
from nextread.operators.search import nearest, explode_hits
from nextread.operators.skew import bucket
from nextread.operators.vector_set import VectorSet
from nextread.runtime import materialize, spread

# Further k-means iterations move the centroids too little to improve recall.
INDEX_PASSES = 2
# Search defaults: probes as a multiple of sqrt(number of cells), and minimum candidates as a multiple of k.
PROBES_PER_ROOT = 2
CANDIDATES_PER_HIT = 8


@dataclass(frozen=True)
class CellIndex:
    """IVF index holding the usable items with their assigned ``cell``, plus each cell's centroid and size."""

    items: VectorSet
    centres: Centres
    sizes: np.ndarray

    @classmethod
    def build(
        cls, items: VectorSet, num_cells: int | None = None, passes: int = INDEX_PASSES
    ) -> "CellIndex":
        """Cluster the n usable items into ``num_cells`` cells, sqrt(n) by default.

        Search does not require convergence, so k-means runs for at most ``passes`` iterations.
        """
        clusters = cluster(items, num_cells, passes, must_settle=False)
        return cls(
            items.like(clusters.members, int(clusters.sizes.sum())),
            clusters.centres,
            clusters.sizes,
        )

    @classmethod
    def around(cls, centroids: Centres, items: VectorSet) -> "CellIndex":
        """Build an index from existing centroids by assigning each item to the nearest one."""
        assigned = spread(items.usable(), "id").select(
            "id", "vector", centroids.nearest(F.col("vector")).alias("cell")
        )
        return cls.of_placed(centroids, items.like(materialize(assigned)))

    @classmethod
    def of_placed(cls, centroids: Centres, items: VectorSet) -> "CellIndex":
        """Build an index from items that are already assigned to cells."""
        sizes = np.zeros(centroids.count, np.int64)
        for cell, size in items.frame.groupBy("cell").count().collect():
            sizes[cell] = size
        return cls(items, centroids, sizes)

    def nearest(
        self,
        queries: DataFrame,
        k: int,
        n_probe: int | None = None,
        only: DataFrame | None = None,
    ) -> DataFrame:
        """Return ``(id, hits)`` from each query's ``n_probe`` nearest cells, probing more if needed to reach k items.

        Probing every cell gives the exact result. By default a query probes 2 * sqrt(number of cells) cells,
        and continues until it has 8 * k candidates. Each query's results are independent of the other queries.
        ``only`` optionally restricts the search to the queries whose ``id`` it contains.
        """
        if n_probe is not None and n_probe < 1:
            raise ValueError(f"at least one cell must be probed, not {n_probe}")
        defaults = (
            math.ceil(PROBES_PER_ROOT * math.sqrt(self.centres.count)),
            CANDIDATES_PER_HIT * k,
        )
        items = self.items if self.items.is_streamed else self._in_blocks()
        return nearest(
            self._with_cells(queries, *((n_probe, k) if n_probe else defaults)),
            items,
            k,
            only=only,
        )

    def recall_curve(
        self, queries: DataFrame, probe_counts: Sequence[int], k: int | None = None
    ) -> DataFrame:
        """Return ``(n_probe, recall, scanned_share)`` for each probe count, aggregated over all queries."""
        ranked = materialize(self._with_cells(queries, self.centres.count))
        hits = self._hit_depths(ranked, validate_k(k)).withColumn("hits", F.lit(1))
        cell_size = F.get(
            F.lit(self.sizes.tolist()).cast("array<bigint>"), F.col("cell")
        )
        scanned = ranked.select(F.posexplode("cells").alias("place", "cell")).select(
            (F.col("place") + 1).alias("depth"), cell_size.cast("double").alias("items")
        )

        def probed_share(metric: str, n_probe: int) -> Column:
            return F.try_divide(
                F.sum(F.col(metric) * (F.col("depth") <= n_probe).cast("int")),
                F.sum(metric),
            )

        points = [
            F.struct(F.lit(n), probed_share("hits", n), probed_share("items", n))
            for n in probe_counts
        ]
        curve = hits.unionByName(scanned, allowMissingColumns=True).agg(
            F.array(*points).alias("curve")
        )
        return curve.select(F.inline("curve")).toDF(
            "n_probe", "recall", "scanned_share"
        )

    def _in_blocks(self) -> VectorSet:
        """Partition an item set that is too large to stream into equal-sized blocks of neighbouring cells.

        This keeps each query's probed cells within a few blocks. A hot cell is split across several blocks.
        """
        if self.items.is_shared:
            return self.items
        order = self.centres.neighbourly_order(self.sizes, self.items.blocks)
        sizes = self.sizes[order]
        layout = self.centres.spark.createDataFrame(
            pa.table({"cell": order, "size": sizes, "end": sizes.cumsum()})
        )
        offset = F.col("end") - 1 - bucket(F.col("size"), "id")
        block = F.floor(offset * self.items.blocks / max(int(sizes.sum()), 1)).cast(
            "int"
        )
        assigned = self.items.frame.join(F.broadcast(layout), "cell").select(
            "id", "vector", "cell", block.alias("block")
        )
        return self.items.subset(materialize(assigned))

    def _with_cells(
        self, queries: DataFrame, n_probe: int, min_candidates: int = 0
    ) -> DataFrame:
        cells = self.centres.ranking(
            F.col("vector"), n_probe, self.sizes, min_candidates
        )
        return queries.select("id", "vector", cells.alias("cells"))

    def _hit_depths(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the number of probes needed to reach each exact hit. The queries must rank all cells."""
        return (
            nearest(queries, self.items, k)
            .select("id", F.explode("hits.item").alias("item"))
            .join(self.items.frame.select(F.col("id").alias("item"), "cell"), "item")
            .join(queries.select("id", "cells"), "id")
            .select(F.array_position("cells", F.col("cell")).alias("depth"))
        )


def recommend_approximately(
    users: DataFrame, index: CellIndex, k: int | None = None, n_probe: int | None = None
) -> DataFrame:
    """Return full top-k lists as ``(user_id, rank, book_id, score)`` without scoring every user-book pair."""
    return explode_hits(index.nearest(users, validate_k(k), n_probe))


def find_approximate_neighbours(
    books: DataFrame, index: CellIndex, k: int | None = None, n_probe: int | None = None
) -> DataFrame:
    """Return ``(book_id, rank, similar_book_id, score)`` for each book's k nearest neighbours, excluding itself."""
    k = validate_k(k)
    hits = exclude_self_matches(index.nearest(books, k + 1, n_probe), k)
    return explode_hits(hits, "book_id", "similar_book_id")
