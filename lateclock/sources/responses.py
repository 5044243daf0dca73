"""Parse feed responses: JSON bodies whose `game.actions` array holds the plays of one game."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    posexplode,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from lateclock.operators.hot_groups import HotGroups
from lateclock.operators.normalize import parse_raw_plays, with_running_scores
from lateclock.schemas import (
    BOOLEAN,
    GAME_KEY,
    INT,
    LONG,
    PLAYS_SCHEMA,
    RESPONSES_SCHEMA,
    STRING,
    select_fields,
    schema,
)
from lateclock.sources.batch_log import Table
from lateclock.workspace import materialize

MAX_ATTEMPTS = 5
HTTP_OK = 200

# The JSON fields of a play. All are read as strings because numbers may be quoted or unquoted.
ACTION_SCHEMA = schema(
    actionNumber=STRING,
    period=STRING,
    clock=STRING,
    teamId=STRING,
    teamTricode=STRING,
    personId=STRING,
    isFieldGoal=STRING,
    actionType=STRING,
    shotResult=STRING,
    scoreHome=STRING,
    scoreAway=STRING,
    location=STRING,
    description=STRING,
    shotDistance=STRING,
)

FETCHED_PLAYS_SCHEMA = schema(PLAYS_SCHEMA, play_no=INT, response_id=LONG)

FAILED_RESPONSES = Table(
    "failed_responses",
    schema(
        select_fields(
            RESPONSES_SCHEMA,
            (name for name in RESPONSES_SCHEMA.names if name != "body"),
        ),
        failure=STRING,
    ),
    sought_by=("response_id",),
)

_FRAME_KEY = f"frame_{uuid.uuid4().hex}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}


def _parse_actions(body: Column, element_type: DataType) -> Column:
    """Parse `game.actions`, returning null unless the whole body is JSON matching the schema."""
    # Spark ignores anything after the first JSON value, so wrap the body in an array followed by a
    # sentinel. Without the random key, the body can't forge the sentinel or reopen the array.
    body_schema = schema(
        game=schema(actions=ArrayType(element_type)), **{_FRAME_KEY: BOOLEAN}
    )
    wrapper_schema = schema(**{_FRAME_KEY: ArrayType(body_schema)}, malformed=STRING)
    wrapped = concat(
        lit(f'{{"{_FRAME_KEY}":['), body, lit(f',{{"{_FRAME_KEY}":true}}]}}')
    )
    valid = F.filter(
        array(from_json(wrapped, wrapper_schema, _STRICT_JSON_OPTIONS)),
        lambda parsed: get(parsed[_FRAME_KEY], 1)[_FRAME_KEY]
        & parsed["malformed"].isNull(),
    )
    return get(get(valid, 0)[_FRAME_KEY], 0)["game"]["actions"]


def actions(body: Column, play_schema: StructType = ACTION_SCHEMA) -> Column:
    """Parse the plays in a response body. Non-object elements become plays with null fields."""
    fallback = transform(
        _parse_actions(body, STRING), lambda raw: from_json(raw, play_schema)
    )
    return coalesce(_parse_actions(body, play_schema), fallback)


def assess_responses(responses_df: DataFrame) -> DataFrame:
    """Replace each body with its `n_plays`, or with a `failure` reason if it is unusable.

    The result is materialized so that selecting responses does not parse or shuffle the bodies.
    """
    fetch_failure = when(col("attempt") > MAX_ATTEMPTS, "too_many_attempts").when(
        ~col("http_status").eqNullSafe(HTTP_OK), "http_error"
    )
    n_plays = array_size(
        actions(col("body"), select_fields(ACTION_SCHEMA, ["period"]))
    ).cast("long")
    assessed_df = (
        responses_df.withColumn("n_plays", when(fetch_failure.isNull(), n_plays))
        .withColumn(
            "failure", fetch_failure.when(col("n_plays").isNull(), "malformed_body")
        )
        .drop("body")
    )
    return materialize(assessed_df, "assessed-responses")


def parse_response_plays(
    df: DataFrame, selected_df: DataFrame, hot_groups: HotGroups
) -> DataFrame:
    """Parse and normalize the plays from each game's selected `response_id`.

    `hot_groups` identifies skewed responses. A single shuffle on `response_id` distributes the
    parsing and is shared by the join and the running scores.
    """
    raw_df = (
        df.join(selected_df, "response_id", "left_semi")
        .repartition("response_id")
        .select(*GAME_KEY, "response_id", posexplode(actions(col("body"))))
        .select(*GAME_KEY, "response_id", (col("pos") + 1).alias("play_no"), "col.*")
    )
    return with_running_scores(
        parse_raw_plays(raw_df), "play_no", hot_groups, (*GAME_KEY, "response_id")
    )
