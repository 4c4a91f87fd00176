"""Extract the main text of web pages using gradient-boosted trees over DOM nodes and hierarchical decoding."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextread.kernels.matrices import to_dense_matrix, to_vector_array
from nextread.llm.batches import split_batches_by_size, text_slices
from nextread.llm.boosting import BoostedTrees, fit_boosted_trees
from nextread.llm.columns import text_or_empty, deterministic_uniform
from nextread.llm.dom import ARTICLE, TEXT, DomForest
from nextread.llm.node_features import compute_node_features
from nextread.llm.page_layouts import SyntheticPage
from nextread.llm.tables import bounded_sample, materialize


@dataclass(frozen=True)
class ExtractorSettings:
    """Training settings for the main text extractor.

    Training uses at most ``sample_nodes`` nodes, sampled from up to ``sample_pages`` input pages and
    ``layout_pages`` synthetic pages.
    """

    sample_pages: int = 200
    layout_pages: int = 2400
    sample_nodes: int = 60_000
    trees: int = 60
    depth: int = 6


def fit_extractor(
    pages: DataFrame,
    main_text_col: str | None = None,
    settings: ExtractorSettings = ExtractorSettings(),
) -> BoostedTrees:
    """Train a classifier for main text nodes on a bounded sample of ``html`` pages.

    ``main_text_col`` optionally names a ground-truth column. A page without ground truth is labelled
    automatically if it has a single article element, and is skipped otherwise. Synthetic pages are always
    included, so even an empty input produces a working extractor.
    """
    ground_truth = F.col(main_text_col) if main_text_col else F.lit(None).cast("string")
    input_pages = pages.select(
        text_or_empty("html").alias("html"), ground_truth.alias("main_text")
    )
    sample = bounded_sample(
        input_pages, deterministic_uniform("html"), settings.sample_pages
    )
    training_pages = sample.unionByName(
        _generate_synthetic_pages(pages.sparkSession, settings.layout_pages)
    )
    nodes = materialize(
        training_pages.mapInArrow(_label_nodes, "features array<float>, label boolean")
    )
    table = bounded_sample(
        nodes, deterministic_uniform("features", "label"), settings.sample_nodes
    ).toArrow()
    if not table.num_rows:
        raise ValueError("there is no labelled page to learn from")
    features = to_dense_matrix(table["features"], len(table["features"][0]))
    return fit_boosted_trees(
        features, np.asarray(table["label"]), settings.trees, settings.depth
    )


def extract_main_text(pages: DataFrame, extractor: BoostedTrees) -> DataFrame:
    """Return ``pages`` with a ``text`` column holding the main text extracted from the full ``html``.

    Character references are decoded, whitespace is collapsed, and the selected blocks are joined with
    spaces in document order. Handles malformed markup and pages of any length or depth. Null or empty
    pages, and pages without main text, produce an empty string. Nodes with a probability of exactly 0.5
    are dropped. Duplicate rows are preserved, an existing ``text`` column is overwritten, and an empty
    input returns no rows. Does not shuffle.
    """

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in text_slices(batch):
                yield pa.array(
                    extract_batch_texts(batch[chunk].to_pylist(), extractor),
                    pa.string(),
                )

    return pages.withColumn("text", extract(text_or_empty("html")))


def extract_batch_texts(pages: list[str], extractor: BoostedTrees) -> list[str]:
    """Extract the main text of each page in a small batch."""
    forest = DomForest(pages)
    is_main_text = forest.decode(extractor.log_odds(compute_node_features(forest))) & (
        forest.kinds == TEXT
    )
    spans = map(slice, forest.roots, forest.ends[forest.roots])
    return [
        " ".join(compress(forest.texts[span], is_main_text[span])) for span in spans
    ]


def _generate_synthetic_pages(spark: SparkSession, num_pages: int) -> DataFrame:
    def generate_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = [SyntheticPage(seed) for seed in batch["id"].to_pylist()]
            yield pa.RecordBatch.from_pylist(
                [{"html": page.html, "main_text": page.main_text} for page in pages]
            )

    return spark.range(num_pages).mapInArrow(
        generate_pages, "html string, main_text string"
    )


def _label_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each node's features and whether it contains main text, skipping pages that cannot be labelled."""
    for batch in split_batches_by_size(batches, "html"):
        forest = DomForest(batch["html"].to_pylist())
        in_boilerplate = forest.above(forest.is_furniture) > 0
        is_main_text = (
            (forest.kinds == TEXT)
            & (forest.above(forest.kinds == ARTICLE) > 0)
            & ~in_boilerplate
        )
        is_labelled = (
            (forest.below(forest.kinds == ARTICLE) == 1)
            & (forest.below(is_main_text) > 0)
        )[forest.pages]
        for root, ground_truth in zip(forest.roots, batch["main_text"].to_pylist()):
            if ground_truth is not None:
                span, padded_truth = (
                    slice(root, forest.ends[root]),
                    f" {' '.join(ground_truth.split())} ",
                )
                is_main_text[span] = [
                    bool(text) and f" {text} " in padded_truth
                    for text in forest.texts[span]
                ]
                is_labelled[span] = True
        features = compute_node_features(forest)[is_labelled]
        labels = forest.below(is_main_text)[is_labelled] > 0
        yield pa.record_batch({"features": to_vector_array(features), "label": labels})
