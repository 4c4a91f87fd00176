"""Each deployment uses a single vector space, and jobs reject inputs from a different one."""

import pytest
from pyspark.sql import functions as F

from nextread.operators.encoders import HashingEncoder
from nextread.plans import models, publishing, rankings, users
from nextread.plans.workspace import USERS
from nextread.spaces import VectorSpaceMismatchError


class ReversedEncoder(HashingEncoder):
    """Encoder that reverses the text to produce a different vector space with the same dimension."""

    def encode(self, text):
        return super().encode(F.reverse(text))


def test_rejects_stale_index_and_projection_after_rebuild(open_workspace):
    workspace = open_workspace(book_vectors="source")
    publishing.import_collections(workspace)
    models.build_cell_index(workspace)
    models.fit_projection(workspace)
    publishing.rebuild_collections(workspace)
    for job in (rankings.indexed_best_books, rankings.compressed_best_books):
        with pytest.raises(VectorSpaceMismatchError, match="fit it again"):
            job(open_workspace())
