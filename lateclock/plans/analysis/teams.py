"""Late-shot volume and outcomes by team and player."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    lit,
    row_number,
    zeroifnull,
)

from lateclock.functions.numeric import clamp
from lateclock.functions.shots import value_for_side, in_window, is_made, is_player
from lateclock.operators.listing import game_dates, home_margins
from lateclock.operators.ordered import OrderedGroups
from lateclock.operators.shot_counts import late_shot_counts
from lateclock.operators.summary import (
    mean_of,
    count_shots_where,
    bucket_comparison_aggs,
    total_of,
)
from lateclock.settings import DEFAULT_RULES, ClockRules
from lateclock.sources.inputs import GAME_LISTING, LANDED_PLAYS, PLAYERS, TEAMS
from lateclock.workspace import materialize

MAX_WINDOW_EDGE = 3


def team_window_usage(
    spark: SparkSession, data_dir: str, rules: ClockRules = DEFAULT_RULES
) -> DataFrame:
    """Return the window shot share and each bucket's mean net points, per season and team."""
    window_share = col("n_window") / (col("n_window") + col("n_patient"))
    return (
        late_shot_counts(
            LANDED_PLAYS.read(spark, data_dir), rules, ["season", "team_id"]
        )
        .groupBy("season", "team_id")
        .agg(*bucket_comparison_aggs())
        .join(TEAMS.read(spark, data_dir), "team_id", "left")
        .select(
            "season",
            "team_id",
            "team_name",
            "n_window",
            "n_patient",
            window_share.alias("window_share"),
            "mean_net_window",
            "mean_net_patient",
        )
    )


def top_late_shooters(
    spark: SparkSession, data_dir: str, rules: ClockRules = DEFAULT_RULES, top: int = 5
) -> DataFrame:
    """Return the players with the most late shots, per season and bucket."""
    rank_window = Window.partitionBy("season", "shot_bucket").orderBy(
        desc("fga_count"), desc("made_count"), "person_id"
    )
    metrics = {
        "fga_count": F.sum("fga_count"),
        "made_count": count_shots_where(is_made()),
        "mean_net": mean_of(col("net")),
    }
    group_columns = ["season", "person_id", "action_type"]
    return (
        late_shot_counts(LANDED_PLAYS.read(spark, data_dir), rules, group_columns)
        .filter(is_player())
        .groupBy("season", "shot_bucket", "person_id")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top)
        .join(PLAYERS.read(spark, data_dir), "person_id", "left")
        .select("season", "shot_bucket", "place", "person_id", "player_name", *metrics)
    )


def team_rolling_window_use(
    spark: SparkSession,
    data_dir: str,
    rules: ClockRules = DEFAULT_RULES,
    n_games: int = 10,
) -> DataFrame:
    """Compute each team's rolling share of late shots in the window over its last `n_games`."""
    team_games = materialize(
        late_shot_counts(LANDED_PLAYS.read(spark, data_dir), rules, ["team_id"])
        .filter(col("team_id").isNotNull())
        .groupBy("team_id", "game_id")
        .agg(
            F.sum("fga_count").alias("n_late"),
            count_shots_where(in_window()).alias("n_window"),
        )
        .join(game_dates(GAME_LISTING.read(spark, data_dir)), "game_id"),
        "team-games",
    )
    rolling_sums = OrderedGroups(
        team_games, ["team_id"], ["game_date", "game_id"]
    ).trailing_sums(n_games, recent_window=col("n_window"), recent_late=col("n_late"))
    share = (col("recent_window") / col("recent_late")).alias("rolling_share")
    return rolling_sums.select(
        "team_id", "game_id", "game_date", "n_late", "n_window", share
    )


def win_rate_by_window_use(
    spark: SparkSession, data_dir: str, rules: ClockRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the home win rate by window shot differential (home minus away)."""
    plays = LANDED_PLAYS.read(spark, data_dir)
    shot_differentials = (
        late_shot_counts(plays, rules)
        .filter(in_window())
        .groupBy("game_id")
        .agg(total_of(value_for_side(lit(1), lit(-1))).alias("surplus"))
    )
    window_edge = clamp(zeroifnull("surplus"), -MAX_WINDOW_EDGE, MAX_WINDOW_EDGE)
    home_won = col("home_margin") > 0
    return (
        plays.select("game_id")
        .distinct()
        .join(home_margins(GAME_LISTING.read(spark, data_dir)), "game_id")
        .join(shot_differentials, "game_id", "left")
        .groupBy(window_edge.cast("int").alias("window_edge"))
        .agg(
            count("*").alias("n_games"),
            count_if(home_won).alias("home_wins"),
            avg(home_won.cast("int")).alias("home_win_rate"),
            avg("home_margin").alias("mean_home_margin"),
        )
    )
