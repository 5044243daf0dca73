"""Compute shot counts and net margin changes in one scan of the plays, without a join.

Each period is pre-aggregated into a few cells before the shuffle: one per combination of shot
dimensions, and one for all other plays. Each cell keeps its last play, and the latest of those
marks the period end. The cell count depends on dimension cardinality rather than row count, so
large periods and duplicates cause no skew. Raw distances and clock times would produce one cell
per shot; jobs that need them use `labeling`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from lateclock.functions.shots import is_timed_shot, running_lead, shot_bucket
from lateclock.operators.labeling import prepare_for_labeling, with_net
from lateclock.operators.last_plays import (
    last_play_candidates,
    with_period_end_from_cells,
)
from lateclock.schemas import PERIOD_KEY
from lateclock.settings import DEFAULT_RULES, ClockRules


def shot_counts(
    plays: DataFrame, rules: ClockRules, condition: Column, by: Sequence[Column | str]
) -> DataFrame:
    """Return `fga_count` and `net` of matching usable shots per period, side, `lead` and `by`.

    `by` should hold low-cardinality dimensions, such as the team or whole seconds remaining.
    """
    return resolve_cell_nets(_aggregate_cells(plays, rules, condition, by, PERIOD_KEY))


def late_shot_counts(
    plays: DataFrame,
    rules: ClockRules = DEFAULT_RULES,
    by: Sequence[Column | str] = (),
    period_key: Sequence[str] = PERIOD_KEY,
) -> DataFrame:
    """Build the study's base table: `shot_counts` for late shots, also grouped by `shot_bucket`."""
    return resolve_cell_nets(late_shot_cells(plays, rules, by, period_key), period_key)


def late_shot_cells(
    plays: DataFrame,
    rules: ClockRules,
    by: Sequence[Column | str] = (),
    period_key: Sequence[str] = PERIOD_KEY,
) -> DataFrame:
    """Build the cells for `late_shot_counts`. Cells from several loads can be resolved together."""
    bucket = shot_bucket(rules)
    is_late = (col("seconds_remaining") <= rules.horizon) & bucket.isNotNull()
    return _aggregate_cells(
        plays, rules, is_late, [bucket.alias("shot_bucket"), *by], period_key
    )


def resolve_cell_nets(
    cells: DataFrame, period_key: Sequence[str] = PERIOD_KEY
) -> DataFrame:
    """Derive each period's end from its cells and return the shot cells with their `net`."""
    shots = with_period_end_from_cells(cells, period_key).filter(
        col("location").isNotNull()
    )
    return with_net(shots.withColumnRenamed("n_plays", "fga_count"))


def _aggregate_cells(
    plays: DataFrame,
    rules: ClockRules,
    condition: Column,
    by: Sequence[Column | str],
    period_key: Sequence[str],
) -> DataFrame:
    plays = prepare_for_labeling(plays, rules).filter(col("game_id").isNotNull())
    dims = [col("location"), running_lead().alias("lead")]
    dims += [col(dim) if isinstance(dim, str) else dim for dim in by]
    names = plays.select(dims).columns
    shot_dims = {
        name: when(col("counts"), dim) for name, dim in zip(names, dims, strict=True)
    }
    flagged = plays.withColumn("counts", condition & is_timed_shot()).withColumns(
        shot_dims
    )
    return last_play_candidates(flagged, [*period_key, *shot_dims])
