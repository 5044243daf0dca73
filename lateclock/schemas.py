"""Table schemas, and helpers to build and validate them."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas` followed by the named columns."""
    base_fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        base_fields + [StructField(*column) for column in columns.items()]
    )


def select_fields(source_schema: StructType, names: Iterable[str]) -> StructType:
    """Return a schema with only the named fields, in the given order."""
    return StructType([source_schema[name] for name in names])


def require_columns(
    available: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise a ValueError listing any required columns missing from the source, ignoring case."""
    available_lower = {name.lower() for name in available}
    missing = [name for name in required if name.lower() not in available_lower]
    if missing:
        raise ValueError(f"required column missing from {source}: {', '.join(missing)}")


def empty(spark: SparkSession, target_schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    null_columns = (
        lit(None).cast(field.dataType).alias(field.name) for field in target_schema
    )
    return spark.range(0).select(*null_columns).limit(0)


SEASON_PARTITION_COLUMNS = ("season",)
GAME_KEY = ("season", "game_id")
PERIOD_KEY = ("game_id", "period")
ACTION_KEY = (*PERIOD_KEY, "action_number")

FEED_SCHEMA = schema(
    feed_row=LONG,
    game_id=STRING,
    season=LONG,
    logged_at=TIMESTAMP,
    actionid=LONG,
    actionnumber=STRING,
    period=STRING,
    clock=STRING,
    teamid=LONG,
    teamtricode=STRING,
    personid=LONG,
    isfieldgoal=STRING,
    actiontype=STRING,
    shotresult=STRING,
    scorehome=STRING,
    scoreaway=STRING,
    location=STRING,
    description=STRING,
    shotdistance=STRING,
)

PLAYS_SCHEMA = schema(
    game_id=STRING,
    season=LONG,
    action_number=LONG,
    period=LONG,
    clock=STRING,
    team_id=LONG,
    team_tricode=STRING,
    person_id=LONG,
    is_field_goal=LONG,
    action_type=STRING,
    shot_result=STRING,
    score_home=DOUBLE,
    score_away=DOUBLE,
    location=STRING,
    description=STRING,
    shot_distance=DOUBLE,
    seconds_remaining=DOUBLE,
    score_home_ff=DOUBLE,
    score_away_ff=DOUBLE,
)

# Play columns required to label shots.
ANALYSIS_COLUMNS = (
    "action_number",
    "period",
    "seconds_remaining",
    "score_home_ff",
    "score_away_ff",
    "is_field_goal",
    "action_type",
    "location",
)

RESPONSES_SCHEMA = schema(
    response_id=LONG,
    game_id=STRING,
    season=LONG,
    attempt=INT,
    fetched_at=TIMESTAMP,
    http_status=INT,
    body=STRING,
)

LISTING_SCHEMA = schema(
    game_id=STRING,
    season_label=STRING,
    season_type=STRING,
    game_date=DATE,
    team_id=LONG,
    opponent_id=LONG,
    location=STRING,
    pts=LONG,
    plus_minus=LONG,
)

FILE_ARCHIVE_SCHEMA = schema(file_path=STRING, modified_at=TIMESTAMP, file_bytes=BINARY)

TEAMS_SCHEMA = schema(
    team_id=LONG, team_tricode=STRING, team_name=STRING, conference=STRING
)

PLAYERS_SCHEMA = schema(person_id=LONG, player_name=STRING, court_role=STRING)

CLOCK_SETTINGS_SCHEMA = schema(
    setting_id=LONG,
    window_low=LONG,
    window_high=LONG,
    min_late=LONG,
    heave_ft=DOUBLE,
    regulation_only=BOOLEAN,
)
