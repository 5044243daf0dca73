"""Team ratings adjusted for strength of schedule."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from lateclock.operators.listing import team_results
from lateclock.schemas import DOUBLE, LONG, STRING, schema
from lateclock.sources.inputs import GAME_LISTING

# A weight below 1 guarantees that the rating equations have a unique solution.
SCHEDULE_WEIGHT = 0.9

RATINGS_SCHEMA = schema(
    season_label=STRING,
    team_id=LONG,
    n_results=LONG,
    mean_margin=DOUBLE,
    schedule_strength=DOUBLE,
    rating=DOUBLE,
)

# Each iteration scales the error by SCHEDULE_WEIGHT. Run enough to converge to double precision.
_NUM_ITERATIONS = math.ceil(math.log(2**-60, SCHEDULE_WEIGHT))


def rate_teams(listing: DataFrame) -> DataFrame:
    """Rate each team per season as its mean margin plus 0.9 times its opponents' mean rating.

    Results are aggregated to one row per team and opponent, then each season is solved separately.
    """
    return (
        team_results(listing)
        .groupBy("season_label", "team_id", "opponent_id")
        .agg(count("*").alias("n_meetings"), F.sum("margin").alias("points"))
        .groupBy("season_label")
        .applyInArrow(_rate_season, RATINGS_SCHEMA)
    )


def _rate_season(matchups: pa.Table) -> pa.Table:
    matchups = matchups.sort_by(
        [("team_id", "ascending"), ("opponent_id", "ascending")]
    )
    teams, team_idx = np.unique(matchups["team_id"].to_numpy(), return_inverse=True)
    # Opponents with no results get index -1, which selects the 0 rating appended below.
    opponent_idx = (
        pc.index_in(matchups["opponent_id"], pa.array(teams)).fill_null(-1).to_numpy()
    )
    n_meetings = matchups["n_meetings"].to_numpy()
    n_results = np.bincount(team_idx, n_meetings)
    margin = rating = np.bincount(team_idx, matchups["points"].to_numpy()) / n_results
    for _ in range(_NUM_ITERATIONS):
        schedule_strength = (
            np.bincount(team_idx, n_meetings * np.append(rating, 0)[opponent_idx])
            / n_results
        )
        rating = margin + SCHEDULE_WEIGHT * schedule_strength
    season = matchups["season_label"][: len(teams)]
    return pa.table(
        [season, teams, n_results.astype(int), margin, schedule_strength, rating],
        RATINGS_SCHEMA.names,
    )


def team_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute team ratings per season, with the strength of schedule the raw comparison omits."""
    return rate_teams(GAME_LISTING.read(spark, data_dir))
