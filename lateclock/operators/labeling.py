"""Label shots with their period's end scores and the change in the shooter's lead.

These operators keep one row per shot. Statistics are cheaper to compute from `shot_counts`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from lateclock.functions.numeric import nan_to_null
from lateclock.functions.shots import (
    in_scope,
    is_shot,
    is_timed_shot,
    lead,
    running_lead,
    score_state,
    shot_bucket,
)
from lateclock.operators.joins import join_group_totals
from lateclock.operators.last_plays import last_plays
from lateclock.operators.ordered import OrderedGroups, Scan, previous
from lateclock.schemas import (
    ANALYSIS_COLUMNS,
    DOUBLE,
    PERIOD_KEY,
    ACTION_KEY,
    require_columns,
)
from lateclock.settings import DEFAULT_RULES, ClockRules


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column."""
    double_cols = [field.name for field in df.schema if field.dataType == DOUBLE]
    return df.withColumns({name: nan_to_null(name) for name in double_cols})


def period_ends(plays: DataFrame) -> DataFrame:
    """Return one row per period with the action number and running scores of its last play.

    All three values come from the same play, so the end scores are null if that play has none.
    """
    return last_plays(plays.filter(col("period").isNotNull()), PERIOD_KEY).select(
        *PERIOD_KEY,
        col("last.number").alias("last_action_number"),
        col("last.home").alias("end_home"),
        col("last.away").alias("end_away"),
        "n_plays",
    )


def with_period_end(df: DataFrame, plays: DataFrame) -> DataFrame:
    """Add `end_home` and `end_away`, derived from `plays`, to the rows that have a period.

    A window would save a scan, but it would shuffle every play and send a hot period to one task.
    Instead, the plays are aggregated to one row per period before the shuffle.
    """
    end_scores = period_ends(plays).drop("last_action_number")
    return join_group_totals(df, end_scores, PERIOD_KEY, size="n_plays")


def prepare_for_labeling(plays: DataFrame, rules: ClockRules) -> DataFrame:
    """Filter plays to the periods in scope, setting `shot_distance` to null where unknown."""
    require_columns(plays.columns, ("game_id", *ANALYSIS_COLUMNS), "the plays")
    has_distance = "shot_distance" in plays.columns
    distance = nan_to_null("shot_distance") if has_distance else lit(None).cast(DOUBLE)
    return plays.filter(in_scope(rules)).withColumn("shot_distance", distance)


def timed_shots(plays: DataFrame, rules: ClockRules = DEFAULT_RULES) -> DataFrame:
    """Return shots that have a side, a clock and a running score, adding the shooter's `lead`.

    Each row has an `fga_count` of 1, so code that expects shot counts also accepts single shots.
    """
    shots = prepare_for_labeling(plays, rules).filter(is_timed_shot())
    return shots.withColumns({"lead": running_lead(), "fga_count": lit(1)})


def with_net(shots: DataFrame) -> DataFrame:
    """Add `end_lead` and `net`, dropping shots where either end score is null."""
    return (
        shots.filter(col("end_home").isNotNull() & col("end_away").isNotNull())
        .withColumn("end_lead", lead(col("end_home"), col("end_away")))
        .withColumn("net", col("end_lead") - col("lead"))
    )


def usable_shots(plays: DataFrame, rules: ClockRules = DEFAULT_RULES) -> DataFrame:
    """Return shots at any clock time with `net`, the change in the shooter's lead by period end."""
    return with_net(
        with_period_end(timed_shots(plays, rules), plays.filter(in_scope(rules)))
    )


def late_shots(plays: DataFrame, rules: ClockRules = DEFAULT_RULES) -> DataFrame:
    """Return the usable shots that fall in either bucket, with their `shot_bucket`."""
    # The bucket implies this range, but only a plain comparison is pushed down to the scan.
    late_df = usable_shots(plays, rules).filter(
        col("seconds_remaining").between(0, rules.horizon)
    )
    return late_df.withColumn("shot_bucket", shot_bucket(rules)).dropna(
        subset="shot_bucket"
    )


def late_shots_with_prior_lead(
    plays: DataFrame, rules: ClockRules = DEFAULT_RULES
) -> DataFrame:
    """Return the late shots with `prior_lead`, the shooter's lead at the previous action number.

    Shots with no prior play, or whose prior play has no running score, are dropped.
    """
    is_late = is_shot() & (col("seconds_remaining") <= rules.horizon)
    play_states = (
        plays.filter(in_scope(rules))
        .dropna(subset=ACTION_KEY)
        .select(*ACTION_KEY, score_state().alias("state"), is_late.alias("is_late"))
    )

    def with_prior_state(df: DataFrame, scan: Scan) -> DataFrame:
        actions = df.groupBy(*ACTION_KEY).agg(
            F.max("state").alias("state"),
            count_if("is_late").alias("n_late"),
        )
        return scan(actions, prior=previous(col("state"))).drop("state")

    actions = OrderedGroups(play_states, PERIOD_KEY, ["action_number"]).transform(
        with_prior_state
    )
    return (
        join_group_totals(
            late_shots(plays, rules),
            actions.filter("n_late > 0"),
            ACTION_KEY,
            size="n_late",
        )
        .withColumn("prior_lead", lead(col("prior.home"), col("prior.away")))
        .filter(col("prior_lead").isNotNull())
        .drop("prior")
    )
