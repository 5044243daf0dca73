"""Data quality checks for stored plays, and counts of plays excluded from the comparison."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    struct,
    when,
)

from lateclock.functions.numeric import is_known
from lateclock.functions.shots import (
    has_running_score,
    has_side,
    in_scope,
    is_shot_type,
    score_state,
    shot_bucket,
)
from lateclock.operators.labeling import replace_nan_with_null
from lateclock.operators.last_plays import (
    last_play_candidates,
    with_period_end_from_cells,
)
from lateclock.operators.listing import with_canonical_ids
from lateclock.operators.ordered import OrderedGroups, Scan, previous
from lateclock.schemas import PERIOD_KEY, ACTION_KEY
from lateclock.settings import AWAY, DEFAULT_RULES, HOME, ClockRules
from lateclock.sources.inputs import GAME_LISTING, LANDED_PLAYS


def shot_filter_funnel(
    spark: SparkSession, data_dir: str, rules: ClockRules = DEFAULT_RULES
) -> DataFrame:
    """Count stored plays by the first filter they fail, or by shot bucket if they pass them all."""
    checks = {
        "not_regulation": in_scope(rules),
        "not_field_goal": col("is_field_goal") == 1,
        "other_action": is_shot_type(),
        "no_clock": is_known("seconds_remaining"),
        "no_side": has_side(),
        "no_running_score": has_running_score(),
    }
    failure = coalesce(
        *(when(~check.eqNullSafe(True), name) for name, check in checks.items())
    )
    seconds = col("seconds_remaining")
    bucket = coalesce(
        shot_bucket(rules),
        when((seconds >= 0) & (seconds < rules.min_late), "heave").otherwise(
            "outside_clock"
        ),
    )

    # Only the end-score check depends on other rows, so aggregate the plays before applying it.
    labeled = LANDED_PLAYS.read(spark, data_dir).withColumn(
        "outcome", coalesce(failure, bucket)
    )
    counts = with_period_end_from_cells(
        last_play_candidates(labeled, [*PERIOD_KEY, "season", "outcome"])
    )
    missing_end = col("end_home").isNull() | col("end_away").isNull()
    outcome = col("outcome")
    final_outcome = when(
        missing_end & ~outcome.isin(*checks), "no_end_score"
    ).otherwise(outcome)
    return (
        counts.groupBy("season", final_outcome.alias("outcome"))
        .agg(F.sum("n_plays").alias("n_plays"))
        .withColumn(
            "share",
            col("n_plays") / F.sum("n_plays").over(Window.partitionBy("season")),
        )
    )


def play_sequence_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate and skipped action numbers, clock increases and score drops per period."""
    plays = replace_nan_with_null(LANDED_PLAYS.read(spark, data_dir)).dropna(
        subset=ACTION_KEY
    )
    return OrderedGroups(plays, PERIOD_KEY, ["action_number"]).transform(
        _count_anomalies
    )


def _count_anomalies(plays: DataFrame, scan: Scan) -> DataFrame:
    state = struct(
        F.min("seconds_remaining").alias("seconds"),
        F.max("score_home_ff").alias("home"),
        F.max("score_away_ff").alias("away"),
    )
    actions = plays.groupBy(*ACTION_KEY).agg(
        state.alias("now"), count("*").alias("n_rows")
    )
    curr, prev = col("now"), col("before")
    expected_count = F.max("action_number") - F.min("action_number") + 1
    score_dropped = (curr["home"] < prev["home"]) | (curr["away"] < prev["away"])
    return (
        scan(actions, before=previous(curr))
        .groupBy(*PERIOD_KEY)
        .agg(
            count("*").alias("n_steps"),
            count_if(col("n_rows") > 1).alias("n_shared"),
            (expected_count - count("*")).alias("n_skipped"),
            count_if(curr["seconds"] > prev["seconds"]).alias("n_clock_rises"),
            count_if(score_dropped).alias("n_score_drops"),
        )
    )


def doubtful_period_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag periods whose end score is missing or depends on how ties and data gaps are handled."""
    state = col("state")
    # Bitwise NOT reverses the action number's sort order, so the minimum struct holds the lowest
    # score among the plays with the highest action number.
    reversed_state = state.withField("number", bitwise_not(state["number"]))
    period_stats = (
        LANDED_PLAYS.read(spark, data_dir)
        .filter(col("period").isNotNull())
        .withColumn("state", score_state())
        .groupBy(*PERIOD_KEY)
        .agg(
            F.max(state).alias("last"),
            F.min(when(state["number"].isNotNull(), reversed_state)).alias("rival"),
            struct(
                *(F.max(state[side]).alias(side) for side in ("home", "away"))
            ).alias("peak"),
            bool_or(state["number"].isNull()).alias("has_unnumbered"),
        )
    )
    end = col("last")
    min_end = col("rival")
    peak = col("peak")
    below_peak = (end["home"] < peak["home"]) | (end["away"] < peak["away"])
    flags = {
        "missing_end": end["home"].isNull() | end["away"].isNull(),
        "tied_end": min_end.isNotNull()
        & (min_end.dropFields("number") != end.dropFields("number")),
        "has_unnumbered": col("has_unnumbered"),
        "below_peak": below_peak.eqNullSafe(True),
    }
    return period_stats.select(
        *PERIOD_KEY,
        end["home"].alias("end_home"),
        end["away"].alias("end_away"),
        *(flag.alias(name) for name, flag in flags.items()),
    ).filter(greatest(*flags))


def final_score_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored final scores with the game listing to find games that may need reloading."""
    last_play = F.max(struct("period", "last"))["last"]
    final_scores = (
        last_play_candidates(LANDED_PLAYS.read(spark, data_dir), PERIOD_KEY)
        .groupBy("game_id")
        .agg(
            last_play["home"].alias("final_home"), last_play["away"].alias("final_away")
        )
    )
    listed_scores = (
        with_canonical_ids(GAME_LISTING.read(spark, data_dir))
        .groupBy("game_id")
        .agg(
            F.max(when(col("location") == HOME, col("pts"))).alias("listed_home"),
            F.max(when(col("location") == AWAY, col("pts"))).alias("listed_away"),
            count("*").alias("n_listing_rows"),
        )
    )
    home_matches = col("final_home") == col("listed_home")
    away_matches = col("final_away") == col("listed_away")
    status = (
        when(col("n_listing_rows").isNull(), "unlisted")
        .when(home_matches.isNull() | away_matches.isNull(), "incomplete")
        .when(home_matches & away_matches, "match")
        .otherwise("mismatch")
    )
    games = final_scores.join(listed_scores, "game_id", "left")
    return games.withColumn("status", status).drop("n_listing_rows")
