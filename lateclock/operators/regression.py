"""Ridge and logistic regression for small feature sets."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, posexplode, zeroifnull


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one coefficient per feature, fitted on `n_rows` rows."""

    features: Mapping[str, Column]
    intercept: float
    coefficients: Mapping[str, float]
    n_rows: int

    def score(self) -> Column:
        terms = (
            x.cast("double") * self.coefficients[name]
            for name, x in self.features.items()
        )
        return sum(terms, lit(self.intercept))


def fit_ridge(
    df: DataFrame,
    features: Mapping[str, Column],
    target: Column,
    weight: Column,
    penalty: float,
) -> LinearModel:
    """Minimize the squared errors plus `penalty` times the squared coefficients, in closed form.

    `weight` is each row's frequency weight. A single aggregation builds the normal equations,
    whose size depends only on the number of features.
    """
    terms = [lit(1.0), *(feature.cast("double") for feature in features.values())]
    products = [
        array(*(F.sum(weight * a * b) for b in [*terms, target])) for a in terms
    ]
    sums = np.array(df.agg(*products).first(), dtype=float)
    if np.isnan(sums[0, 0]):
        return LinearModel(features, 0.0, dict.fromkeys(features, 0.0), 0)
    penalty_matrix = np.diag([0.0] + [penalty] * len(features))
    intercept, *slopes = np.linalg.solve(
        sums[:, :-1] + penalty_matrix, sums[:, -1]
    ).tolist()
    coefficients = dict(zip(features, slopes, strict=True))
    return LinearModel(features, intercept, coefficients, n_rows=int(sums[0, 0]))


def fit_logistic(
    counts: DataFrame, features: Mapping[str, Column], penalty: float
) -> LinearModel:
    """Minimize the log loss plus half `penalty` times the squared coefficients.

    `counts` holds `successes` and `failures`. These are first aggregated by feature values, so the
    optimizer iterates over distinct feature vectors instead of all rows. Scores are log odds.
    """
    feature_values = array(*(feature.cast("double") for feature in features.values()))
    aggregated = counts.groupBy(feature_values.alias("values")).agg(
        F.sum("failures").alias("failures"), F.sum("successes").alias("successes")
    )
    failures, successes = counts.agg(
        zeroifnull(F.sum("failures")), zeroifnull(F.sum("successes"))
    ).first()
    n_rows = failures + successes
    if not failures or not successes:
        smoothed_log_odds = float(np.log((successes + 1) / (failures + 1)))
        return LinearModel(
            features, smoothed_log_odds, dict.fromkeys(features, 0.0), n_rows
        )

    training_df = aggregated.select(
        array_to_vector("values").alias("features"),
        posexplode(array("failures", "successes")).alias("label", "weight"),
    )
    model = LogisticRegression(
        weightCol="weight",
        regParam=penalty / n_rows,
        standardization=False,
        tol=1e-14,
        maxIter=500,
    ).fit(training_df.filter(col("weight") > 0))
    coefficients = dict(
        zip(features, model.coefficients.toArray().tolist(), strict=True)
    )
    return LinearModel(features, model.intercept, coefficients, n_rows)
