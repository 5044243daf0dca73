"""Ridge regression on indicator variables, solved from normal equations aggregated in Spark."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    inline,
    lit,
    struct,
    transform,
)

# Limit on non-absorbed effects, such as teams, because their normal equations are dense.
MAX_EFFECTS = 2_000

_OUTCOME = "outcome"


def effect(*name_parts: Column | str, penalty: float) -> Column:
    """Build a term for `fit_effects`, named by joining the parts with colons, e.g. `team:17`."""
    name = concat_ws(":", *(lit(part).cast("string") for part in name_parts))
    return struct(name.alias("unknown"), lit(float(penalty)).alias("penalty"))


@dataclass(frozen=True)
class Effects:
    """The fitted effects and their `covariance`, in units of the noise variance.

    `places` maps each effect name to its index in the arrays.
    """

    places: Mapping[str, int]
    n_shots: np.ndarray
    estimates: np.ndarray
    covariance: np.ndarray

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per effect with its name (`unknown`), `n_shots` and `estimate`."""
        columns = [
            pa.array(list(self.places), pa.string()),
            self.n_shots,
            self.estimates,
        ]
        return spark.createDataFrame(
            pa.table(columns, ["unknown", "n_shots", "estimate"])
        )

    def add_up(self, effects: Column) -> Column:
        """Return the `total` and `variance` of an effects array. Unseen effects are estimated at 0."""

        def sum_terms(terms: list[dict]) -> dict[str, float]:
            penalties = {term["unknown"]: term["penalty"] for term in terms}
            indices = [self.places[name] for name in penalties if name in self.places]
            priors = [penalties[name] for name in penalties if name not in self.places]
            variance = self.covariance[np.ix_(indices, indices)].sum() + sum(
                1 / p for p in priors if p
            )
            return {"total": self.estimates[indices].sum(), "variance": variance}

        @arrow_udf("total double, variance double")
        def add_up(term_lists: pa.Array) -> pa.Array:
            return pa.array([sum_terms(terms) for terms in term_lists.to_pylist()])

        return add_up(effects)


def fit_effects(
    cells: DataFrame, absorb: str | None = None, penalty: float = 0.0
) -> Effects:
    """Solve the regression exactly, modeling each cell's `mean` as the sum of its `effects`.

    Cells are weighted by `n_shots`. Each value of the column `absorb`, such as a person, gets an
    additional effect with the given `penalty`. No shot has two of these, so they are eliminated from
    the normal equations by summing over each value's cells (the Schur complement), and their number
    is unlimited.
    """
    terms = cells.select("n_shots", inline("effects")).groupBy("unknown", "penalty")
    terms = sorted(terms.sum("n_shots").take(MAX_EFFECTS + 1))
    if len(terms) > MAX_EFFECTS:
        raise ValueError(
            f"a model can have {MAX_EFFECTS} effects besides the absorbed ones"
        )

    def make_entry(name: Column, value: Column) -> Column:
        return struct(name.alias("name"), value.cast("double").alias("value"))

    # The normal equations are a weighted sum of the outer products of these sparse vectors.
    indicators = transform("effects", lambda term: make_entry(term["unknown"], lit(1)))
    vector = concat(indicators, array(make_entry(lit(_OUTCOME), col("mean"))))
    vectors = cells.select(
        col("n_shots").cast("double").alias("weight"), vector.alias("vector")
    )
    if absorb:
        group_sums = (
            cells.select(absorb, "n_shots", inline(vector))
            .groupBy(absorb, "name")
            .agg(
                F.sum(col("n_shots") * col("value")).alias("sum"),
                F.sum("n_shots").alias("n"),
            )
            .groupBy(absorb)
            .agg(
                -1 / (F.max("n") + penalty),
                collect_list(make_entry(col("name"), col("sum"))),
            )
        )
        vectors = vectors.union(group_sums.drop(absorb))
    products = (
        vectors.withColumn("a", explode("vector"))
        .withColumn("b", explode("vector"))
        .groupBy("a.name", "b.name")
        .agg(F.sum(col("weight") * col("a.value") * col("b.value")))
    )

    indices = {term.unknown: index for index, term in enumerate(terms)}
    system = np.zeros((len(terms) + 1, len(terms) + 1))
    for a, b, product in products.collect():
        system[indices.get(a, -1), indices.get(b, -1)] = product
    normal = system[:-1, :-1] + np.diag([term.penalty for term in terms])
    n_shots = np.array([n_shots for *_, n_shots in terms], np.int64)
    return Effects(
        indices,
        n_shots,
        np.linalg.solve(normal, system[:-1, -1]),
        np.linalg.inv(normal),
    )


def absorbed_effects(
    cells: DataFrame, model: Effects, absorb: str, penalty: float
) -> DataFrame:
    """Return each absorbed value's `n_shots` and `estimate`, its regularized mean residual."""
    residual = col("mean") - model.add_up(col("effects"))["total"]
    estimate = F.sum(col("n_shots") * col("residual")) / (F.sum("n_shots") + penalty)
    return (
        cells.withColumn("residual", residual)
        .groupBy(absorb)
        .agg(F.sum("n_shots").alias("n_shots"), estimate.alias("estimate"))
    )
