"""Group near-duplicate documents using circulant MinHash, LSH banding and exact Jaccard verification.

No step materializes all pairs in a bucket:

1. Documents with identical shingle sets are linked to the one with the smallest id, which represents them.
2. Each remaining document is compared only with the most frequent leader of its buckets. This connects a
   near-duplicate cluster of any size with one comparison per member.
3. Buckets that still span multiple components are searched exhaustively, in blocks of bounded size.

To handle skew, hot keys are salted or split into blocks when their rows carry shingle sets. Rows with only ids
are pre-aggregated or joined to a materialized table, so adaptive query execution can split skewed partitions.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nextread.kernels.matrices import to_list_array, to_vector_array
from nextread.llm.batches import split_batches_by_size
from nextread.llm.columns import text_or_empty, deterministic_uniform
from nextread.llm.components import connected_components, relabel
from nextread.llm.minhash import (
    CirculantMinHash,
    MinHashSettings,
    find_component_links,
    build_shingle_sets,
)
from nextread.llm.tables import BROADCAST_ROWS, materialize
from nextread.operators.skew import bucket, explode_buckets, salted_join
from nextread.runtime import broadcast_if_small

# Minimum block size, as a fraction of a full block.
SMALLEST_BLOCK = 1 / 32


def group_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for each row of ``docs``.

    ``component_id`` is the smallest id in the connected component, and that document is marked ``kept``.
    Texts are split on ASCII whitespace, with A to Z lowercased, and are never truncated.

    Null or empty texts have no shingles and never match. Rows that share an id form a single node with
    the edges of all their texts. Rows with a null id never match; they are kept with a null component.
    An empty input returns no rows.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("id"), text_or_empty().alias("text")
    )
    signatures = materialize(_compute_signatures(texts, settings))
    valid_signatures = signatures.filter(
        F.col("id").isNotNull() & (F.col("n_shingles") > 0)
    )
    representatives = materialize(_deduplicate_by_fingerprint(valid_signatures))
    duplicate_fingerprints = representatives.filter(F.col("copies") > 1).select(
        "fingerprint", F.col("id").alias("original")
    )
    exact_links = valid_signatures.join(duplicate_fingerprints, "fingerprint").select(
        "id", "original"
    )

    bucket_members = materialize(_find_candidate_buckets(representatives))
    candidate_ids = broadcast_if_small(
        bucket_members.select("id").distinct(), BROADCAST_ROWS
    )
    # Hint a sort-merge join: near duplicates compress so well that Spark could underestimate and broadcast the sets.
    shingle_sets = materialize(
        _compute_shingle_sets(
            texts.join(candidate_ids, "id", "left_semi").distinct(), settings
        )
    ).hint("merge")
    components = connected_components(
        exact_links.union(_link_to_leaders(bucket_members, shingle_sets, settings))
    )
    merged_components = connected_components(
        _remaining_links(
            _build_comparison_groups(bucket_members, components), shingle_sets, settings
        )
    )

    singletons = signatures.select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("id").alias("component_id")
    )
    assignments = relabel(
        relabel(singletons, "component_id", components),
        "component_id",
        merged_components,
    )
    return assignments.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return the rows marked ``kept`` by ``group_near_duplicates``, preserving all columns.

    Rows that share an id are deduplicated by keeping the first, ordered by text and then by the other columns.
    """
    id_counts = group_near_duplicates(docs, settings).groupBy("doc_id", "kept").count()
    dropped_or_repeated = materialize(
        id_counts.filter(~F.col("kept") | (F.col("count") > 1))
    )
    excluded_ids, repeated_ids = (
        broadcast_if_small(ids.select("doc_id"), BROADCAST_ROWS)
        for ids in (dropped_or_repeated, dropped_or_repeated.filter("kept"))
    )
    first_row = F.min_by(
        F.struct("*"), F.struct("text", F.to_json(F.struct("*")))
    ).alias("first")
    deduplicated = (
        docs.join(repeated_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(first_row)
        .select("first.*")
    )
    return docs.join(
        excluded_ids, docs["doc_id"] == excluded_ids["doc_id"], "left_anti"
    ).unionByName(deduplicated)


def _compute_signatures(texts: DataFrame, settings: MinHashSettings) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        minhash = CirculantMinHash(settings)
        for batch in split_batches_by_size(batches):
            shingle_sets = build_shingle_sets(batch["text"], settings.shingle_words)
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "fingerprint": [
                        xxhash.xxh3_128_digest(shingles.tobytes())
                        for shingles in shingle_sets
                    ],
                    "buckets": to_vector_array(minhash.buckets(shingle_sets)),
                }
            )

    return texts.mapInArrow(
        hash_batches,
        "id long, n_shingles long, fingerprint binary, buckets array<long>",
    )


def _compute_shingle_sets(texts: DataFrame, settings: MinHashSettings) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            shingle_sets = build_shingle_sets(batch["text"], settings.shingle_words)
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "shingles": to_list_array(
                        np.concatenate(shingle_sets), list(map(len, shingle_sets))
                    ),
                }
            )

    return texts.mapInArrow(shingle_batches, "id long, shingles array<long>")


def _deduplicate_by_fingerprint(signatures: DataFrame) -> DataFrame:
    """Return one row per distinct shingle set."""
    first_value_aggs = [F.first(name).alias(name) for name in ("n_shingles", "buckets")]
    return signatures.groupBy("fingerprint").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), *first_value_aggs
    )


def _find_candidate_buckets(representatives: DataFrame) -> DataFrame:
    """Return ``(bucket, id, n_shingles, count)`` for the members of buckets with a ``count`` of at least two."""
    bucket_members = representatives.select(
        F.explode("buckets").alias("bucket"), "id", "n_shingles"
    )
    return bucket_members.join(
        materialize(
            bucket_members.groupBy("bucket").count().filter(F.col("count") > 1)
        ),
        "bucket",
    )


def _select_bucket_leaders(bucket_members: DataFrame) -> DataFrame:
    """Return ``(id, leader)``. A bucket's leader is the member with the most LSH collisions, likely the original."""
    centrality = F.sum("count").over(
        Window.partitionBy("id", "n_shingles")
    ) + deterministic_uniform("id")
    scored_members = bucket_members.withColumn("centrality", centrality)
    leaders = materialize(
        scored_members.groupBy("bucket").agg(
            F.max_by("id", "centrality").alias("leader")
        )
    )
    non_leaders = bucket_members.join(leaders, "bucket").filter(
        F.col("id") != F.col("leader")
    )
    return materialize(
        non_leaders.groupBy("id").agg(
            F.mode("leader", deterministic=True).alias("leader")
        )
    )


def _link_to_leaders(
    bucket_members: DataFrame, shingle_sets: DataFrame, settings: MinHashSettings
) -> DataFrame:
    candidate_pairs = salted_join(
        _select_bucket_leaders(bucket_members),
        shingle_sets.toDF("leader", "others"),
        ["leader"],
        by="id",
    ).join(shingle_sets, "id")
    intersection = F.array_intersect("shingles", "others")
    sizes = [
        F.size(shingles).cast("long")
        for shingles in (intersection, "shingles", "others")
    ]
    return candidate_pairs.filter(settings.are_similar(*sizes)).select("id", "leader")


def _build_comparison_groups(
    bucket_members: DataFrame, components: DataFrame
) -> DataFrame:
    """Return comparison groups as ``(host, id, component, n_shingles)`` for buckets that span multiple components.

    A bucket's ``host`` is its smallest component id; documents from other components are its guests. Buckets
    with the same host form one group, so each shingle set is shuffled once per host rather than once per band.
    """
    labelled_members = materialize(
        relabel(
            bucket_members.drop("leader").withColumn("component", F.col("id")),
            "component",
            components,
        )
    )
    component_ranges = labelled_members.groupBy("bucket").agg(
        F.min("component").alias("host"), F.max("component").alias("last")
    )
    hosts = materialize(
        component_ranges.filter(F.col("host") != F.col("last")).drop("last")
    )
    return materialize(
        labelled_members.join(hosts, "bucket")
        .select("host", "id", "component", "n_shingles")
        .distinct()
    )


def _compute_block_counts(
    comparison_groups: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Compute the number of blocks for the host and guest (non-host) documents of each comparison group.

    A small guest side is cheap to replicate, so host blocks shrink to match its size, down to ``SMALLEST_BLOCK``.
    """
    is_guest = F.col("component") != F.col("host")
    block_fraction = F.col("n_shingles") / settings.block_shingles
    host_size, guest_size = (
        F.sum(F.when(condition, F.least(block_fraction, F.lit(1))))
        for condition in (~is_guest, is_guest)
    )
    host_blocks = F.ceil(
        host_size / F.greatest(F.least(guest_size, F.lit(1)), F.lit(SMALLEST_BLOCK))
    )
    block_counts = comparison_groups.groupBy("host").agg(
        host_blocks.alias("own_blocks"), F.ceil(guest_size).alias("guest_blocks")
    )
    return materialize(block_counts.dropna())


def _find_prunable_candidates(
    comparison_groups: DataFrame, shingle_sets: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return ``(host, id)`` for non-host documents that share too few shingles with other components in their group.

    These cannot gain further links. This prunes, in linear time, large groups that only share a common passage.
    """
    metadata_cols = {
        "set": F.xxhash64("shingles"),
        "size": F.size("shingles").cast("long"),
    }
    group_sets = comparison_groups.join(shingle_sets.withColumns(metadata_cols), "id")
    occurrences = group_sets.select(
        "host",
        "id",
        "component",
        *metadata_cols,
        F.explode("shingles").alias("shingle")
    )
    min_component = F.min("component").alias("low")
    max_component = F.max("component").alias("high")
    component_ranges = occurrences.groupBy("host", "shingle").agg(
        min_component, max_component
    )
    exclusive_shingles = materialize(
        component_ranges.filter(
            (F.col("low") == F.col("high")) & (F.col("low") != F.col("host"))
        ).drop("high")
    )
    guest_shingles = occurrences.filter(F.col("component") != F.col("host")).join(
        exclusive_shingles, ["host", "shingle"], "left"
    )
    overlap_bounds = guest_shingles.groupBy("host", "id", "set", "size").agg(
        F.count_if(F.col("low").isNull()).alias("reach")
    )
    can_match = F.bool_or(
        settings.are_similar(F.col("reach"), F.col("size"), F.col("reach"))
    )
    return (
        overlap_bounds.groupBy("host", "id")
        .agg(can_match.alias("has_hope"))
        .filter(~F.col("has_hope"))
        .drop("has_hope")
    )


def _remaining_links(
    comparison_groups: DataFrame, shingle_sets: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Find links between components by comparing block pairs. Host-host pairs are already connected and are skipped."""
    block_counts = _compute_block_counts(comparison_groups, settings)
    large_groups = block_counts.filter(F.col("guest_blocks") > 1)
    if not large_groups.isEmpty():
        prunable_candidates = _find_prunable_candidates(
            comparison_groups.join(large_groups, "host", "left_semi"),
            shingle_sets,
            settings,
        )
        comparison_groups = materialize(
            comparison_groups.join(prunable_candidates, ["host", "id"], "left_anti")
        )
        block_counts = _compute_block_counts(comparison_groups, settings)

    is_guest = F.col("component") != F.col("host")
    host_blocks = F.col("own_blocks")
    guest_blocks = F.col("guest_blocks")
    block_id = F.when(is_guest, bucket(guest_blocks, "id")).otherwise(
        guest_blocks + bucket(host_blocks, "id")
    )
    other_block_id = explode_buckets(
        F.when(is_guest, guest_blocks + host_blocks).otherwise(guest_blocks)
    )
    block_assignments = comparison_groups.join(block_counts, "host").select(
        "host",
        "id",
        "component",
        block_id.alias("block"),
        other_block_id.alias("other"),
    )
    block_pairs = block_assignments.filter(F.col("block") != F.col("other")).select(
        "host",
        F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"),
        "id",
        "component",
    )

    def compare_blocks(block_pair: pa.Table) -> pa.Table:
        links = find_component_links(
            np.asarray(block_pair["component"]),
            block_pair["shingles"].combine_chunks(),
            settings,
        )
        left, right = np.array(list(links), np.int64).reshape(-1, 2).T
        return pa.table({"left": left, "right": right})

    return (
        block_pairs.join(shingle_sets, "id")
        .groupBy("host", "low", "high")
        .applyInArrow(compare_blocks, "left long, right long")
    )
