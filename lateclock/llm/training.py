"""Shared classifier training utilities: holdout split, bounded sampling and calibration."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    crc32,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from lateclock.llm.texts import sanitize_text
from lateclock.workspace import materialize

HELD_OUT_ONE_IN = 5


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set used for evaluation."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % HELD_OUT_ONE_IN == 0).alias("held_out")


def training_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return `doc_id` and `label_col` aliased to `label`, excluding held-out documents."""
    return labels.filter(~is_held_out()).select("doc_id", col(label_col).alias("label"))


def bounded_sample(df: DataFrame, key: Column, max_rows: int) -> DataFrame:
    """Return the `max_rows` rows with the smallest hash of `key`, regardless of partitioning.

    Prefiltering on the hash means only about twice that many rows reach the final sort and limit.
    """
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    key_hash = shiftrightunsigned(xxhash64(key), 11)
    return df.filter(key_hash < fraction * 2.0**53).orderBy(key_hash).limit(max_rows)


def labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Materialize at most `max_examples` distinct texts as `text`, `doc_id` and `label`.

    Labels other than 0 and 1, and labels without a document, are ignored. Duplicate texts are
    merged into one example with the smallest id and the majority label (ties resolve to 1). If an
    id has several texts, the lexicographically greatest is used.
    """
    valid_labels = (
        labels.select("doc_id", col("label").try_cast("int").alias("label"))
        .filter(col("label").isin(0, 1))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .distinct()
    )
    sampled_labels = bounded_sample(
        valid_labels, struct("doc_id", "label"), max_examples
    )
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .groupBy(sanitize_text())
        .agg(
            F.min("doc_id").cast("long").alias("doc_id"),
            F.round(avg("label")).cast("int").alias("label"),
        )
    )
    n_partitions = docs.sparkSession.sparkContext.defaultParallelism
    return materialize(examples.repartition(n_partitions), "examples")


def sigmoid(x: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -x))


@dataclass(frozen=True)
class Calibration:
    """Platt scaling: a logistic model that maps raw scores to the probability of label 1."""

    intercept: float
    slopes: np.ndarray

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return sigmoid(self.intercept + (scores * self.slopes).sum(axis=1))


def calibrate(
    scores: np.ndarray, labels: np.ndarray, l2_penalty: float = 1e-3
) -> Calibration:
    """Fit Platt scaling with the damped Newton method, given one row of scores per example.

    Targets are smoothed away from 0 and 1, so the slopes stay finite for separable or single-class
    data. With no examples, the model always predicts 0.5.
    """
    if not len(labels):
        return Calibration(0.0, np.zeros(scores.shape[1]))
    n_pos = labels.sum()
    targets = np.where(
        labels == 1, (n_pos + 1) / (n_pos + 2), 1 / (len(labels) - n_pos + 2)
    )
    mean = scores.mean(axis=0)
    std = scores.std(axis=0)
    std[std < 1e-9] = 1
    design = np.column_stack([np.ones(len(labels)), (scores - mean) / std])

    def loss(weights: np.ndarray) -> float:
        logits = design @ weights
        return (
            np.logaddexp(0, logits) - targets * logits
        ).sum() + l2_penalty * weights @ weights / 2

    weights = np.zeros(design.shape[1])
    for _ in range(100):
        probs = sigmoid(design @ weights)
        hessian = (design.T * (probs * (1 - probs))) @ design + l2_penalty * np.eye(
            len(weights)
        )
        step = np.linalg.solve(
            hessian, design.T @ (probs - targets) + l2_penalty * weights
        )
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-9:
            break
    slopes = weights[1:] / std
    return Calibration(float(weights[0] - slopes @ mean), slopes)
