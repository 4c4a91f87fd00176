"""Predict book categories from embeddings, to impute missing labels and flag likely incorrect ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextread.functions.text import normalize_text
from nextread.operators.approximate import CellIndex
from nextread.operators.recommend import exclude_self_matches
from nextread.operators.skew import top_per_group
from nextread.operators.vector_set import VectorSet

DEFAULT_NUM_NEIGHBOURS = 10


def predict_categories(
    catalog: DataFrame, books: VectorSet, k: int = DEFAULT_NUM_NEIGHBOURS
) -> DataFrame:
    """Return ``(book_id, label, predicted)`` for each catalog book with a usable vector.

    Uses weighted k-NN over the labelled books, where the n-th neighbour has weight 1/n. Each book is excluded
    from its own neighbours, so comparing ``predicted`` with ``label`` gives leave-one-out accuracy.
    """
    labels = catalog.select(
        F.col("book_id").alias("id"),
        normalize_text(F.col("category_name")).alias("label"),
    )
    catalog_vectors = books.usable().select("id", "vector").join(labels, "id")
    index = CellIndex.build(
        books.like(catalog_vectors.filter(F.col("label").isNotNull()))
    )
    votes = (
        exclude_self_matches(
            index.nearest(books.frame, k + 1, only=labels.select("id")), k
        )
        .select("id", F.posexplode("hits.item").alias("place", "item"))
        .join(labels.toDF("item", "predicted"), "item")
        .groupBy("id", "predicted")
        .agg(F.round(F.sum(1 / (F.col("place") + 1)), 9).alias("votes"))
    )
    predictions = top_per_group(votes, ["id"], [F.desc("votes"), "predicted"], 1)
    return catalog_vectors.join(predictions, "id", "left").select(
        F.col("id").alias("book_id"), "label", "predicted"
    )
