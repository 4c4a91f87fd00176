"""DOM node features for the main-text extractor."""

from collections.abc import Iterator

import numpy as np

from nextread.llm.dom import (
    ARTICLE,
    FURNITURE,
    HEADER,
    HEADING,
    HEADLINE,
    LIST,
    MAIN,
    TABLE,
    TEXT,
    DomForest,
)

# A boilerplate node, such as a form or a "has-sidebar" element, is treated as a page wrapper if it contains
# the headline or main element and more than this fraction of the page's non-link text.
WRAPPER_SHARE = 0.2
# Siblings of the same kind are similar if their subtrees are the same size or both have at least this many nodes.
LARGE_SUBTREE = 4


def compute_node_features(forest: DomForest) -> np.ndarray:
    """Return a feature matrix with one row per node. Each row depends only on the node's own page."""
    metrics = _NodeMetrics(forest)
    columns = [
        *metrics.densities(),
        *metrics.markup(),
        *metrics.position(),
        *metrics.relation_to_best_container(),
    ]
    return np.stack(columns, axis=1, dtype=np.float32, casting="unsafe")


class _NodeMetrics:
    """Per-node statistics. ``prose`` counts non-link characters, and ``is_free`` marks nodes outside boilerplate."""

    def __init__(self, forest: DomForest):
        self.forest = forest
        kinds = forest.kinds
        ones = np.ones(len(forest.kinds), int)
        self.chars, self.link_chars, self.punctuation, self.tags = map(
            forest.below, forest.amounts
        )
        self.prose = self.chars - self.link_chars
        self.link_share = self.link_chars / (self.chars + 1)
        self.page_share = self.prose / (self.prose[forest.pages] + 1)
        self.runs = forest.below(kinds == TEXT)
        self.headlines = forest.below(kinds == HEADLINE)
        self.depth = forest.above(ones)
        self.siblings = forest.in_children(ones)[forest.parents]

        size_bucket = np.minimum(forest.below(ones), LARGE_SUBTREE)
        sibling_keys = (
            forest.parents * (FURNITURE + 1) + kinds
        ) * LARGE_SUBTREE + size_bucket
        _, group_ids, group_sizes = np.unique(
            sibling_keys, return_inverse=True, return_counts=True
        )
        self.alike_siblings = group_sizes[group_ids]

        is_page_wrapper = (self.headlines + forest.below(kinds == MAIN) > 0) & (
            self.page_share > WRAPPER_SHARE
        )
        self.is_free = forest.above(forest.is_furniture & ~is_page_wrapper) == 0
        self.headers = forest.above((kinds == HEADER) | forest.hinted["header"])
        self.is_free_text = (kinds == TEXT) & self.is_free & (self.headers == 0)

        # Score containers by the non-link, non-boilerplate text in children with a single text run.
        # The best container is the one with the highest score on its page.
        container_scores = forest.in_children(
            forest.below(self.prose * self.is_free_text) * (self.runs == 1)
        ) * (self.runs > 1)
        page_max = np.maximum.reduceat(container_scores, forest.roots)[
            np.searchsorted(forest.roots, forest.pages)
        ]
        self.held_share = container_scores / (page_max + 1)
        self.is_best = (container_scores == page_max) & (container_scores > 0)

    def densities(self) -> Iterator[np.ndarray]:
        """Yield kind, size and density features for the subtrees of each node, its parent and its grandparent."""
        forest = self.forest
        text_density = self.chars / (self.tags + 1)
        ratios = (
            self.link_share,
            self.page_share,
            self.held_share,
            self.alike_siblings / (self.siblings + 1),
        )
        for values in (forest.kinds, self.chars, self.headlines, text_density, *ratios):
            yield from (
                values,
                values[forest.parents],
                values[forest.parents[forest.parents]],
            )
        yield from (
            self.runs,
            forest.below(self.is_free_text),
            self.punctuation / (self.chars + 1),
        )

    def markup(self) -> Iterator[np.ndarray]:
        """Yield semantic tag and attribute hint features for each node's ancestors, subtree and page."""
        forest, kinds = self.forest, self.forest.kinds
        yield from (self.is_free, self.headers)
        yield from map(
            forest.above, (forest.is_furniture, kinds == LIST, kinds == TABLE)
        )
        for mask in (
            kinds == ARTICLE,
            kinds == MAIN,
            kinds == HEADLINE,
            forest.hinted["content"],
        ):
            ancestor_counts = forest.above(mask & self.is_free)
            subtree_counts = forest.below(mask & self.is_free)
            is_only_elsewhere = (ancestor_counts + subtree_counts == 0) & (
                subtree_counts[forest.pages] > 0
            )
            yield from (
                ancestor_counts,
                subtree_counts,
                subtree_counts[forest.pages],
                is_only_elsewhere,
            )

    def position(self) -> Iterator[np.ndarray]:
        """Yield features for each node's depth, size relative to its siblings, and position in the page."""
        forest = self.forest
        is_headline = self.forest.kinds == HEADLINE
        yield from (
            self.depth,
            self.siblings,
            self.chars * self.siblings / (self.chars[forest.parents] + 1),
        )
        yield forest.earlier(self.chars * (forest.kinds == TEXT)) / (
            self.chars[forest.pages] + 1
        )
        yield self.headlines[forest.pages] - forest.earlier(is_headline)
        yield forest.above(forest.in_children(is_headline) > 0)

    def relation_to_best_container(self) -> Iterator[np.ndarray]:
        """Yield features for whether each node is inside, beside or after the best container.

        Nodes off the path from the root to that container also get the statistics of the enclosing subtree
        that branches off the path.
        """
        forest = self.forest
        is_off_path = self.forest.below(self.is_best) == 0
        yield from map(
            forest.above,
            (self.is_best, forest.in_children(self.is_best) > 0, is_off_path),
        )
        yield forest.earlier(self.is_best)
        is_branch_root = is_off_path & ~is_off_path[forest.parents]
        heading_counts = forest.below(forest.kinds == HEADING)
        counts = (
            self.runs,
            self.link_chars,
            self.prose,
            heading_counts,
            self.headlines,
            self.alike_siblings,
        )
        # Integer values keep the cumulative sums exact, so rounding errors cannot leak between pages.
        for values in (
            forest.kinds,
            *counts,
            np.floor(100 * self.link_share),
            np.floor(100 * self.page_share),
        ):
            yield forest.above(values * is_branch_root)
