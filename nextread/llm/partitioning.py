"""Balanced partitioning of a sample's k-NN graph, and a classifier that generalises it to all vectors."""

import numpy as np

SMOOTHING_ROUNDS = 30
SWAP_ROUNDS = 30
TRAINING_STEPS = 400
TRAINING_BATCH = 512
LEARNING_RATE = 0.05
WEIGHT_DECAY = 1e-4


def balanced_partition(
    neighbours: np.ndarray, num_partitions: int, rng: np.random.Generator
) -> np.ndarray:
    """Assign nodes to equal-sized partitions with a small edge cut, given one row of neighbour indices per node."""
    sources = np.repeat(np.arange(len(neighbours)), neighbours.shape[1])
    targets = neighbours.ravel()
    edges = np.hstack([[sources, targets], [targets, sources]])
    return _partition(
        edges[:, edges[0] != edges[1]], len(neighbours), num_partitions, rng
    )


def _partition(
    edges: np.ndarray, num_nodes: int, num_partitions: int, rng: np.random.Generator
) -> np.ndarray:
    labels = np.zeros(num_nodes, np.int64)
    if num_partitions > 1:
        num_left_partitions = num_partitions // 2
        is_left = _bisect(
            edges, num_nodes, num_nodes * num_left_partitions // num_partitions, rng
        )
        for mask, label_offset, num_subpartitions in (
            (is_left, 0, num_left_partitions),
            (~is_left, num_left_partitions, num_partitions - num_left_partitions),
        ):
            subgraph_edges = (np.cumsum(mask) - 1)[edges[:, mask[edges].all(axis=0)]]
            labels[mask] = label_offset + _partition(
                subgraph_edges, mask.sum(), num_subpartitions, rng
            )
    return labels


def _bisect(
    edges: np.ndarray, num_nodes: int, num_left_nodes: int, rng: np.random.Generator
) -> np.ndarray:
    """Bisect the graph along an approximate Fiedler vector, then refine the cut with positive-gain node swaps."""
    sources, targets = edges
    degrees = np.bincount(sources, minlength=num_nodes)
    fiedler = rng.standard_normal(num_nodes)
    for _ in range(SMOOTHING_ROUNDS):
        fiedler = (fiedler + np.bincount(sources, fiedler[targets], num_nodes)) / (
            degrees + 1
        )
        fiedler -= fiedler.mean()
    side = np.ones(num_nodes)
    side[np.argsort(fiedler, kind="stable")[:num_left_nodes]] = -1
    for _ in range(SWAP_ROUNDS):
        gain = -side * np.bincount(sources, side[targets], num_nodes)
        # Consider only a random subset per round, so that adjacent nodes do not oscillate between sides.
        candidates = np.flatnonzero(rng.random(num_nodes) < 0.5)
        ranked_nodes = candidates[np.argsort(-gain[candidates], kind="stable")]
        left = ranked_nodes[side[ranked_nodes] < 0]
        right = ranked_nodes[side[ranked_nodes] > 0]
        pairs = np.stack([left[: len(right)], right[: len(left)]])
        side[pairs[:, gain[pairs].sum(axis=0) > 0]] *= -1
    return side < 0


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_classifier(
    features: np.ndarray, labels: np.ndarray, num_classes: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit a softmax regression to each row's label distribution using Adam, and return the weights."""
    weights, first_moment, second_moment = np.zeros((3, features.shape[1], num_classes))
    for step in range(1, TRAINING_STEPS + 1):
        batch_idx = rng.integers(len(features), size=TRAINING_BATCH)
        errors = softmax(features[batch_idx] @ weights)
        np.subtract.at(
            errors,
            (np.arange(TRAINING_BATCH)[:, None], labels[batch_idx]),
            1 / labels.shape[1],
        )
        gradient = (
            features[batch_idx].T @ errors / TRAINING_BATCH + WEIGHT_DECAY * weights
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        weights -= LEARNING_RATE * (1 - step / TRAINING_STEPS) * update
    return weights
