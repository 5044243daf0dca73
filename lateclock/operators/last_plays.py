"""Find the last play of each group without sorting the plays.

Spark uses a sort aggregate for the maximum of a struct, but a hash aggregate for a number, which
takes half the time. Each play's `score_state` is therefore packed into an order-preserving bigint.
The rare state that doesn't fit, such as a negative or fractional score, uses overflow columns.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, shiftleft, shiftright, struct, when

from lateclock.functions.shots import score_state
from lateclock.schemas import DOUBLE, LONG, PERIOD_KEY, schema

SCORE_STATE = schema(number=LONG, home=DOUBLE, away=DOUBLE)

# Each field's bit offset and width. Fields store value + 1, so that null (0) sorts first.
_BIT_LAYOUT = {"number": (32, 31), "home": (16, 16), "away": (0, 16)}


def last_plays(plays: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per group with its `n_plays` and its maximum `score_state` as `last`."""
    candidates = last_play_candidates(plays, keys).groupBy(*keys)
    return candidates.agg(
        F.sum("n_plays").alias("n_plays"), F.max("last").alias("last")
    )


def last_play_candidates(plays: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like `last_plays`, but with a separate row for each state in a group that can't be packed."""
    return (
        plays.withColumn("packed", _pack_score_state())
        .groupBy(*keys, *_overflow_fields())
        .agg(count("*").alias("n_plays"), F.max("packed").alias("packed"))
        .select(*keys, "n_plays", _unpack_score_state().alias("last"))
    )


def with_period_end_from_cells(
    cells: DataFrame, period_key: Sequence[str] = PERIOD_KEY
) -> DataFrame:
    """Add `end_home` and `end_away` using a window over each period's few candidate rows."""
    last = col("last")
    return (
        cells.withColumn("last", F.max(last).over(Window.partitionBy(*period_key)))
        .withColumns({"end_home": last["home"], "end_away": last["away"]})
        .drop("last")
    )


@cache
def _pack_score_state() -> Column:
    def pack_field(name: str, offset: int, width: int) -> Column:
        value = score_state()[name]
        fits = value.between(0, 2**width - 2) & (value == floor(value))
        return shiftleft(when(value.isNull(), 0).when(fits, floor(value) + 1), offset)

    return sum(pack_field(name, *layout) for name, layout in _BIT_LAYOUT.items())


@cache
def _overflow_fields() -> tuple[Column, ...]:
    overflows = col("packed").isNull()
    return tuple(
        when(overflows, score_state()[name]).alias(f"unfit_{name}")
        for name in _BIT_LAYOUT
    )


@cache
def _unpack_score_state() -> Column:
    def unpack_field(name: str, offset: int, width: int) -> Column:
        stored = shiftright("packed", offset).bitwiseAND(2**width - 1)
        return when(stored > 0, stored - 1).otherwise(col(f"unfit_{name}")).alias(name)

    return struct(
        *(unpack_field(name, *layout) for name, layout in _BIT_LAYOUT.items())
    )
