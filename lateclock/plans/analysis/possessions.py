"""Analyze whether shooting early yields an extra possession."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    var_samp,
    when,
)

from lateclock.functions.shots import (
    value_for_side,
    has_side,
    in_scope,
    is_home,
    is_shot_type,
    is_timed_shot,
    lead,
    running_lead,
    shot_bucket,
)
from lateclock.operators.joins import join_group_totals, lookup_join
from lateclock.operators.labeling import (
    prepare_for_labeling,
    with_net,
    with_period_end,
    replace_nan_with_null,
)
from lateclock.operators.last_plays import last_play_candidates
from lateclock.operators.ordered import (
    OrderedGroups,
    Scan,
    nulls_last,
    previous,
    running_total,
)
from lateclock.operators.possessions import (
    BALL_ACTIONS,
    SHOT_CLOCK_SECONDS,
    possessions,
)
from lateclock.operators.summary import mean_of
from lateclock.schemas import PERIOD_KEY, ACTION_KEY
from lateclock.settings import AWAY, DEFAULT_RULES, HOME, ClockRules
from lateclock.sources.inputs import LANDED_PLAYS
from lateclock.workspace import materialize

# Minimum seconds needed to attempt a shot, and minimum shot clock left for it to count as hurried.
SECONDS_TO_SHOOT = 2
HURRIED_SHOT_CLOCK = 10


def _attempts_with_period_facts(plays: DataFrame) -> DataFrame:
    """Return field goal attempts with their period-end scores and `opponents_last`.

    `opponents_last` is the action number of the opponent's last attempt in the period.
    """
    is_attempt = (col("is_field_goal") == 1) & has_side()
    plays_by_side = plays.withColumn("location", when(is_attempt, col("location")))
    last_play = col("last")
    period_stats = (
        last_play_candidates(plays_by_side, [*PERIOD_KEY, "location"])
        .groupBy(*PERIOD_KEY)
        .agg(
            F.sum("n_plays").alias("n_plays"),
            F.max(last_play)["home"].alias("end_home"),
            F.max(last_play)["away"].alias("end_away"),
            F.max(when(is_home(), last_play["number"])).alias("last_home"),
            F.max(when(~is_home(), last_play["number"])).alias("last_away"),
        )
    )
    attempts = join_group_totals(
        plays.filter(is_attempt), period_stats, PERIOD_KEY, size="n_plays"
    )
    return attempts.withColumn(
        "opponents_last", value_for_side(col("last_away"), col("last_home"))
    )


def ball_back_rate(
    spark: SparkSession, data_dir: str, rules: ClockRules = DEFAULT_RULES
) -> DataFrame:
    """Count how often the opponent shoots after a late shot, and the shooter's side shoots again.

    Action numbers are compared with per-period aggregates to avoid a self-join on attempts. A shot
    has a reply if it precedes the opponent's last attempt. It is `ball_back` if it precedes the
    last opponent attempt that was followed by an attempt from the shooter's side.
    """
    plays = prepare_for_labeling(LANDED_PLAYS.read(spark, data_dir), rules)
    action_no = col("action_number")
    bucket = shot_bucket(rules).alias("shot_bucket")
    fields = [
        action_no,
        "location",
        bucket,
        running_lead().alias("lead"),
        "end_home",
        "end_away",
    ]
    late_shot = when(
        is_timed_shot() & bucket.isNotNull(), struct(*fields, "opponents_last")
    )
    answered_action_no = when(action_no < col("opponents_last"), action_no)
    counts = materialize(
        _attempts_with_period_facts(plays)
        .groupBy(*PERIOD_KEY, late_shot.alias("shot"))
        .agg(
            count("*").alias("fga_count"),
            F.max(when(is_home(), answered_action_no)).alias("home"),
            F.max(when(~is_home(), answered_action_no)).alias("away"),
        ),
        "attempt-cells",
    )
    last_answered = counts.groupBy(*PERIOD_KEY).agg(
        F.max("home").alias("answered_home"), F.max("away").alias("answered_away")
    )
    shots = with_net(
        counts.select(*PERIOD_KEY, "shot.*", "fga_count").filter(action_no.isNotNull())
    )
    outcome = (
        when(
            action_no < value_for_side(col("answered_away"), col("answered_home")),
            "ball_back",
        )
        .when(action_no < col("opponents_last"), "reply_only")
        .otherwise("no_reply")
    )
    share = col("fga_count") / F.sum("fga_count").over(
        Window.partitionBy("shot_bucket")
    )
    return (
        lookup_join(shots, last_answered, PERIOD_KEY)
        .groupBy("shot_bucket", outcome.alias("outcome"))
        .agg(
            F.sum("fga_count").alias("fga_count"), mean_of(col("net")).alias("mean_net")
        )
        .select("shot_bucket", "outcome", "fga_count", share.alias("share"), "mean_net")
    )


def possession_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each period into spells: consecutive on-ball plays by the same side."""
    plays = (
        replace_nan_with_null(LANDED_PLAYS.read(spark, data_dir))
        .filter(has_side() & col("action_type").isin(*BALL_ACTIONS))
        .dropna(subset=ACTION_KEY)
    )
    sort_keys = ["action_number", *nulls_last(-col("seconds_remaining")), "location"]
    return OrderedGroups(plays, PERIOD_KEY, sort_keys).transform(_split_into_spells)


def _split_into_spells(plays: DataFrame, scan: Scan) -> DataFrame:
    seconds = col("seconds_remaining")
    events = plays.groupBy(*ACTION_KEY, seconds, "location").agg(
        count("*").alias("n_plays"), count_if(is_shot_type()).alias("n_shots")
    )
    events = scan(events, side_before=previous(col("location")))
    is_new_spell = ~col("location").eqNullSafe(col("side_before"))
    return (
        scan(events, spell_no=running_total(is_new_spell.cast("int")))
        .groupBy(*PERIOD_KEY, col("spell_no").cast("int").alias("spell_no"), "location")
        .agg(
            F.min("action_number").alias("first_action"),
            F.max("action_number").alias("last_action"),
            F.sum("n_plays").alias("n_plays"),
            F.sum("n_shots").alias("n_shots"),
            F.max(seconds).alias("start_seconds"),
            F.min(seconds).alias("end_seconds"),
        )
    )


def true_possessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every possession with its game clock and reconstructed shot clock."""
    return possessions(LANDED_PLAYS.read(spark, data_dir))


def audit_early_shots(
    possessions_df: DataFrame, rules: ClockRules = DEFAULT_RULES
) -> DataFrame:
    """Classify the two-for-one outcome for each period and side from possession data.

    - `had_chance`: the side gained possession early enough to shoot in the window, but late enough
      that using the full shot clock would have missed it. The last such possession is used.
    - `choice`: the timing of the side's shot.
    - `sought`: it shot before the window closed, with at least `HURRIED_SHOT_CLOCK` seconds left
      on the shot clock.
    - `completed`: it then regained possession and the opponent had no further possession.

    Possessions known to start with only enough time for a heave are ignored.
    """
    possession_no = col("possession_no")
    gained_at = col("gained_at")
    is_chance = (gained_at >= rules.window_low + SECONDS_TO_SHOOT) & (
        gained_at < rules.window_low + SHOT_CLOCK_SECONDS
    )

    def agg_side(location: str) -> Column:
        is_own = col("location") == location
        is_usable = gained_at.isNull() | (gained_at >= rules.min_late)
        attempt_cols = ["attempted", "attempt_at", "attempt_shot_clock"]
        chance = struct(possession_no, gained_at, "lead", *attempt_cols)
        return struct(
            lit(location).alias("location"),
            F.max(when(is_own & is_chance, chance)).alias("chance"),
            F.max(when(is_own & is_usable, possession_no).otherwise(0)).alias(
                "own_last"
            ),
            F.max(when(~is_own & is_usable, possession_no).otherwise(0)).alias(
                "opponents_last"
            ),
        )

    side_summaries = (
        possessions_df.filter(in_scope(rules))
        .groupBy(*PERIOD_KEY)
        .agg(
            F.max("season").alias("season"),
            array(agg_side(HOME), agg_side(AWAY)).alias("sides"),
        )
        .select("season", *PERIOD_KEY, inline("sides"))
    )
    chance = col("chance")
    shot_at = chance["attempt_at"]
    is_hurried = chance["attempt_shot_clock"] >= HURRIED_SHOT_CLOCK
    choice = (
        when(~chance["attempted"], "no_shot")
        .when(shot_at > rules.window_high, "before_window")
        .when(shot_at < rules.window_low, "waited")
        .when(is_hurried, "early")
        .when(~is_hurried, "unhurried_in_window")
        .when(chance.isNotNull(), "unclocked")
    )
    sought = ((shot_at >= rules.window_low) & is_hurried).eqNullSafe(True)
    got_ball_back = (col("own_last") > chance["possession_no"]).eqNullSafe(True)
    completed = sought & got_ball_back & (col("own_last") > col("opponents_last"))
    finding = (
        when(chance.isNull(), "no_chance")
        .when(choice.isin("no_shot", "unclocked"), choice)
        .when(~sought, "not_sought")
        .when(completed, "completed")
        .otherwise("denied")
    )
    return side_summaries.select(
        "season",
        *PERIOD_KEY,
        "location",
        "chance.gained_at",
        "chance.lead",
        "chance.attempt_at",
        "chance.attempt_shot_clock",
        chance.isNotNull().alias("had_chance"),
        choice.alias("choice"),
        sought.alias("sought"),
        got_ball_back.alias("got_ball_back"),
        completed.alias("completed"),
        finding.alias("finding"),
    )


def deliberate_early_shot_audit(
    spark: SparkSession, data_dir: str, rules: ClockRules = DEFAULT_RULES
) -> DataFrame:
    """Report per period whether each side had, attempted and completed a two-for-one chance."""
    return audit_early_shots(true_possessions(spark, data_dir), rules)


def two_for_one_payoff(
    spark: SparkSession, data_dir: str, rules: ClockRules = DEFAULT_RULES
) -> DataFrame:
    """Compare shooting early with waiting, among sides that had a two-for-one chance.

    All audited chances are grouped by `choice`; `waited` covers only shots after the window.
    Net is measured from the start of the possession to the end of the period, so baselines are
    comparable and the shot's own points are included. Chances missing either score are excluded
    from the net statistics and counted in `n_unscored`.
    """
    plays = LANDED_PLAYS.read(spark, data_dir).filter(in_scope(rules))
    chances = audit_early_shots(possessions(plays), rules).filter("had_chance")
    net = lead(col("end_home"), col("end_away")) - col("lead")
    return (
        with_period_end(materialize(chances, "chances"), plays)
        .groupBy("choice")
        .agg(
            count("*").alias("n_chances"),
            count_if(net.isNull()).alias("n_unscored"),
            avg(col("got_ball_back").cast("int")).alias("ball_back_share"),
            avg(net).alias("mean_net"),
            sqrt(try_divide(var_samp(net), count(net))).alias("std_error"),
        )
    )
