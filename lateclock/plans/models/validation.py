"""Temporal holdout validation: train on earlier seasons and evaluate on later ones."""

import json
import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, count

from lateclock.sources import paths
from lateclock.workspace import new_folder

logger = logging.getLogger(__name__)

LAST_TRAINING_SEASON = 2021


def report_holdout_loss(
    predictions: DataFrame,
    metric: str,
    model_loss: Column,
    baseline_loss: Column,
    output: str | None,
) -> None:
    """Log the mean loss of the model and the constant baseline, and write both as JSON."""
    spark = predictions.sparkSession
    losses = predictions.agg(count("*"), avg(model_loss), avg(baseline_loss))
    n_rows, model, baseline = losses.first()
    logger.info(
        "held-out %s on %d rows: model %s, constant %s", metric, n_rows, model, baseline
    )
    report = {
        "measure": metric,
        "n_rows": n_rows,
        "model": model,
        "constant_baseline": baseline,
    }
    path = paths.join(output or new_folder(spark, "validation"), "held_out.json")
    paths.write_text(spark, path, json.dumps(report) + "\n")
