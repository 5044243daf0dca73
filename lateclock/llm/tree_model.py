"""A tree-structured conditional random field that labels each node as content or non-content.

Each parent-child edge has a pairwise potential that depends on the child's features. It is
normalized over the child's two states, so uninformative children do not accumulate evidence about
their parent. Each node also has a unary potential, scaled by its salience, through which
informative descendants raise their ancestors' probability. Sum-product gives the exact marginals.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from lateclock.llm.training import sigmoid

BUCKETS = 1 << 16
# Weight matrix columns: a child's logit given each parent state, and its unary logit.
UNDER_OTHER, UNDER_CONTENT, OWN = range(3)


class Forest(NamedTuple):
    """The nodes of one or more trees. A root has parent -1; `features` has a row for each node."""

    parents: np.ndarray
    depths: np.ndarray
    features: np.ndarray
    salience: np.ndarray


def join_trees(trees: Sequence[Forest]) -> Forest:
    sizes = np.array([len(tree.parents) for tree in trees])
    parents, *rest = map(np.concatenate, zip(*trees, strict=True))
    offsets = np.repeat(np.cumsum(sizes) - sizes, sizes)
    return Forest(np.where(parents < 0, -1, parents + offsets), *rest)


def log_potentials(weights: np.ndarray, forest: Forest) -> np.ndarray:
    """Compute each node's logits, one per column of the weight matrix."""
    logits = sum(weights[buckets] for buckets in forest.features.T)
    logits[:, OWN] *= forest.salience
    return logits


def sum_product(logits: np.ndarray, forest: Forest) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's probability of content, both marginal and given each parent state.

    A root is treated as the child of a content node. All trees are processed together by level.
    """
    by_depth = np.argsort(forest.depths, kind="stable")
    levels = np.split(by_depth, np.cumsum(np.bincount(forest.depths))[:-1])
    pairwise = logits[:, :OWN]
    # Upward pass: accumulate the log odds of content from each node's subtree.
    evidence = logits[:, OWN].copy()
    for nodes in reversed(levels[1:]):
        messages = np.logaddexp(
            0, pairwise[nodes] + evidence[nodes, None]
        ) - np.logaddexp(0, pairwise[nodes])
        np.add.at(
            evidence,
            forest.parents[nodes],
            messages[:, UNDER_CONTENT] - messages[:, UNDER_OTHER],
        )
    # Downward pass: propagate the parent's belief, excluding the child's own message.
    conditionals = sigmoid(pairwise + evidence[:, None])
    marginals = np.ones(len(evidence) + 1)
    for nodes in levels:
        parent_prob, (given_other, given_content) = (
            marginals[forest.parents[nodes]],
            conditionals[nodes].T,
        )
        marginals[nodes] = (1 - parent_prob) * given_other + parent_prob * given_content
    return marginals[:-1], conditionals


def likelihood_gradient(
    weights: np.ndarray, forest: Forest, labels: np.ndarray
) -> np.ndarray:
    """Compute the gradient of the labels' log likelihood: observed minus expected statistics."""
    logits = log_potentials(weights, forest)
    marginals, conditionals = sum_product(logits, forest)
    prior = sigmoid(logits[:, :OWN])
    parent_labels, parent_probs = (
        np.append(values, 1)[forest.parents] for values in (labels, marginals)
    )
    observed = np.column_stack([1 - parent_labels, parent_labels]) * (
        labels[:, None] - prior
    )
    expected = np.column_stack([1 - parent_probs, parent_probs]) * (
        conditionals - prior
    )
    node_grads = np.column_stack(
        [observed - expected, forest.salience * (labels - marginals)]
    )
    buckets = forest.features.ravel()
    n_features = forest.features.shape[1]
    return np.column_stack(
        [np.bincount(buckets, c.repeat(n_features), BUCKETS) for c in node_grads.T]
    )


def fit_weights(
    trees: Sequence[Forest],
    labels: Sequence[np.ndarray],
    epochs: int = 15,
    batch_size: int = 64,
    learning_rate: float = 0.3,
    l2_penalty: float = 0.02,
) -> np.ndarray:
    """Maximize the L2-regularized log likelihood of the node labels with AdaGrad."""
    batches = [
        (
            join_trees(trees[i : i + batch_size]),
            np.concatenate(labels[i : i + batch_size]),
        )
        for i in range(0, len(trees), batch_size)
    ]
    weights = np.zeros((BUCKETS, 3))
    squared_grad_sum = np.ones((BUCKETS, 3))
    for forest, batch_labels in batches * epochs:
        gradient = (
            likelihood_gradient(weights, forest, batch_labels) - l2_penalty * weights
        )
        squared_grad_sum += gradient**2
        weights += learning_rate * gradient / np.sqrt(squared_grad_sum)
    return weights
