"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

Each document first gets the whole number of copies guaranteed by its source's target. The remaining word
budget is sampled with unequal probabilities: documents are ranked by the odds of a uniform draw divided by
their inclusion odds, and a fixed number with the lowest values is selected. Sample sizes are fixed up front
for each class of similarly sized documents, so that the sample also stays close to its target word count.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextread.llm.columns import deterministic_uniform
from nextread.llm.tables import BROADCAST_ROWS, materialize
from nextread.runtime import broadcast_if_small

# In Java regexes, whitespace is the space and the ASCII control characters from tab to carriage return.
WORD_PATTERN = r"\S+"
CLASSES_PER_DOUBLING = 4
SAMPLE_SIZE_SCHEMA = "struct<size_class: long, population: long, sample_size: long>"


@dataclass(frozen=True)
class MixSettings:
    """Budget and sampling settings for source mixing.

    The mix has ``budget`` times the corpus word count, with at most ``max_copies`` copies of any document.
    Beyond its guaranteed copies, a document's inclusion probability is proportional to ``size ** size_power``:
    0 gives uniform probabilities, and higher powers include the longest documents with certainty.
    """

    budget: float = 1.0
    max_copies: int = 3
    size_power: float = 0.5
    seed: int = 0

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_copies < 1:
            raise ValueError(
                "budget must not be negative, and max_copies must be positive"
            )


def assign_cyclic_weights(docs: DataFrame, weight_cycle: list[float]) -> DataFrame:
    """Return ``(source, weight)``, assigning ``weight_cycle`` round-robin to sources in code point order, nulls last."""
    source_idx = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return (
        docs.select("source")
        .distinct()
        .withColumn(
            "weight", F.get(F.lit(weight_cycle), source_idx % len(weight_cycle))
        )
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return ``(doc_id, source, size, source_size, target, copies)`` for each ``(doc_id, source, text)`` row.

    Sizes are word counts of the full text, split on ASCII whitespace. The budget is allocated according to
    the ``(source, weight)`` rows of ``weights``. Each target is capped at ``max_copies`` times its source's size,
    and the excess is redistributed by weight. The result is deterministic and independent of partitioning.

    Null or empty texts have size 0 and get no copies. A null source is treated as a regular source, and
    sources without a positive weight have a target of 0. Rows with the same id, source and text are sampled as
    one unit and get the same number of copies. Null ids are preserved, and an empty input returns no rows.
    """
    plan = _plan_unit_copies(docs, weights, settings).withColumn(
        "row", F.explode(F.sequence(F.lit(1), "rows"))
    )
    return plan.select(
        "unit.doc_id", "unit.source", "size", "source_size", "target", "copies"
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return ``docs`` with each row repeated according to its ``copies`` in ``plan_mix``."""
    selected_units = (
        _plan_unit_copies(docs, weights, settings)
        .filter(F.col("copies") > 0)
        .select("unit", "copies")
    )
    selected_docs = docs.select(
        _sampling_unit_key().alias("unit"), F.struct("*").alias("document")
    ).join(selected_units, "unit")
    return selected_docs.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    ).select("document.*")


def _sampling_unit_key() -> Column:
    return F.struct("doc_id", "source", F.xxhash64("text").alias("digest"))


def _logit(probability: Column) -> Column:
    return F.log(probability) - F.log1p(-probability)


def _allocate_capped_shares(
    df: DataFrame, group_keys: list[str], tie_break_col: str
) -> DataFrame:
    """Add a ``share`` column that splits each group's ``total`` by ``weight``, redistributing any excess over ``cap``.

    Rows with the lowest cap-to-weight ratio saturate first. Each possible number of saturated rows implies
    an allocation rate for the rest, and the maximum of these rates is the correct one.
    """
    group_window = Window.partitionBy(*group_keys)
    cap_ratio_window = group_window.orderBy(
        F.try_divide("cap", "weight").desc_nulls_first(), tie_break_col
    )
    saturated_total = F.sum("cap").over(group_window) - F.sum("cap").over(
        cap_ratio_window
    )
    rates = df.withColumn(
        "rate",
        F.try_divide(
            F.col("total") - saturated_total, F.sum("weight").over(cap_ratio_window)
        ),
    )
    share = F.coalesce(F.max("rate").over(group_window), F.lit(0)) * F.col("weight")
    return rates.withColumn("share", F.least(share, "cap")).drop("rate")


def _compute_source_targets(
    size_counts: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Return ``(origin, source_size, target)``. The unpartitioned windows only process one row per source."""
    positive_weights = weights.filter(F.col("weight") > 0).groupBy(
        F.struct("source").alias("origin")
    )
    source_sizes = size_counts.groupBy("origin").agg(
        F.sum(F.col("words") * F.col("units")).alias("source_size")
    )
    weighted_sources = source_sizes.join(
        positive_weights.agg(F.sum("weight").cast("double").alias("weight")),
        "origin",
        "left",
    )
    allocation_cols = {
        "weight": F.coalesce("weight", F.lit(0.0)),
        "cap": F.when(F.col("weight").isNull(), 0).otherwise(
            settings.max_copies * F.col("source_size")
        ),
        "total": settings.budget * F.sum("source_size").over(Window.partitionBy()),
    }
    shares = _allocate_capped_shares(
        weighted_sources.withColumns(allocation_cols), [], "origin"
    )
    return shares.select("origin", "source_size", F.col("share").alias("target"))


def _compute_inclusion_probabilities(
    size_counts: DataFrame, targets: DataFrame, settings: MixSettings
) -> DataFrame:
    """Compute the guaranteed copies (``certain``) and extra-copy probability (``chance``) per source and unit size."""
    base_copies = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    total_words = F.col("words") * F.col("units")
    allocation_cols = {
        "total": F.col("target") - base_copies * F.col("source_size"),
        "cap": total_words,
        "weight": total_words
        * F.pow(F.greatest("words", F.lit(1)), settings.size_power),
    }
    shares = _allocate_capped_shares(
        size_counts.join(targets, "origin").withColumns(allocation_cols),
        ["origin"],
        "words",
    )
    expected_copies = F.coalesce(base_copies + F.try_divide("share", "cap"), F.lit(0))
    return shares.select(
        *size_counts.columns,
        "source_size",
        "target",
        F.floor(expected_copies).alias("certain"),
        (expected_copies % 1).alias("chance"),
        F.floor(CLASSES_PER_DOUBLING * F.log2("words")).alias("size_class"),
    )


def _compute_sample_sizes(probabilities: DataFrame) -> DataFrame:
    """Return ``(origin, size_class, population, sample_size)``, carrying rounding errors to the next smaller class."""
    expected_units = F.col("chance") * F.col("units")
    size_classes = (
        probabilities.filter(F.col("chance") > 0)
        .groupBy("origin", "size_class")
        .agg(
            F.sum("units").alias("units"),
            F.sum(expected_units * F.col("words")).alias("owed"),
            (F.sum(expected_units * F.col("words")) / F.sum(expected_units)).alias(
                "mean_words"
            ),
        )
    )

    def allocate_sample_size(acc: Column, size_class: Column) -> Column:
        target_words = acc["owed"] + size_class["owed"]
        # Round twice so that floating-point summation order cannot change how an exact half is rounded.
        rounded_size = F.round(
            F.round(target_words / size_class["mean_words"], 4)
        ).cast("long")
        sample_size = F.greatest(F.lit(0), F.least(rounded_size, size_class["units"]))
        entry = F.struct(
            size_class["size_class"], size_class["units"], sample_size
        ).cast(SAMPLE_SIZE_SCHEMA)
        remainder = target_words - sample_size * size_class["mean_words"]
        return F.struct(
            remainder.alias("owed"),
            F.array_append(acc["settled"], entry).alias("settled"),
        )

    empty_array = F.array().cast(f"array<{SAMPLE_SIZE_SCHEMA}>")
    classes_desc = F.sort_array(
        F.collect_list(F.struct("size_class", "units", "owed", "mean_words")), asc=False
    )
    allocation = F.aggregate(
        classes_desc,
        F.struct(F.lit(0.0).alias("owed"), empty_array.alias("settled")),
        allocate_sample_size,
    )
    return (
        size_classes.groupBy("origin")
        .agg(allocation["settled"].alias("settled"))
        .select("origin", F.inline("settled"))
    )


def _add_pareto_ranks(units: DataFrame, seed: int) -> DataFrame:
    """Add each unit's ``rank`` within its source and size class, without sorting a whole class in one task.

    The log ranking values have a density of at most 1/4. They are binned so that both the number of bins
    and the units per bin grow only with the square root of the class's ``population``.
    """
    stratum_keys = ["origin", "size_class"]
    sort_key = _logit(deterministic_uniform(F.lit(seed), "unit")) - _logit(
        F.col("chance")
    )
    binned = units.withColumn("order", sort_key).withColumn(
        "bin", F.floor(F.col("order") * F.sqrt("population") / 4)
    )
    rank_offset = F.sum("count").over(
        Window.partitionBy(*stratum_keys).orderBy("bin")
    ) - F.col("count")
    bin_offsets = (
        binned.groupBy(*stratum_keys, "bin")
        .count()
        .select(*stratum_keys, "bin", rank_offset.alias("ahead"))
    )
    rank_in_bin = F.row_number().over(
        Window.partitionBy(*stratum_keys, "bin").orderBy("order", "unit")
    )
    return binned.join(bin_offsets, [*stratum_keys, "bin"]).withColumn(
        "rank", F.col("ahead") + rank_in_bin
    )


def _plan_unit_copies(
    docs: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Compute ``copies`` per sampling unit. ``origin`` wraps the source in a struct to make a null-safe join key."""
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    row_counts = docs.groupBy(
        _sampling_unit_key().alias("unit"), word_count.alias("size")
    ).agg(F.count("*").alias("rows"))
    units = materialize(row_counts).withColumns(
        {"origin": F.struct("unit.source"), "words": F.col("size") * F.col("rows")}
    )
    size_counts = materialize(
        units.groupBy("origin", "words").agg(F.count("*").alias("units"))
    )
    probabilities = materialize(
        _compute_inclusion_probabilities(
            size_counts,
            broadcast_if_small(
                _compute_source_targets(size_counts, weights, settings), BROADCAST_ROWS
            ),
            settings,
        )
    )
    sample_sizes = broadcast_if_small(
        _compute_sample_sizes(probabilities), BROADCAST_ROWS
    )

    units = units.join(
        broadcast_if_small(probabilities, BROADCAST_ROWS), ["origin", "words"]
    )
    ranked_units = _add_pareto_ranks(
        units.filter(F.col("chance") > 0).join(sample_sizes, ["origin", "size_class"]),
        settings.seed,
    )
    is_sampled = (F.col("rank") <= F.col("sample_size")).cast("long")
    columns = ["unit", "rows", "size", "source_size", "target"]
    fixed_units = units.filter(F.col("chance") <= 0).select(
        *columns, F.col("certain").alias("copies")
    )
    return fixed_units.union(
        ranked_units.select(*columns, F.col("certain") + is_sampled)
    )
