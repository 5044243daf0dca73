"""Analysis parameters and play-by-play constants."""

from collections.abc import Iterator
from dataclasses import dataclass

# The two shot buckets that the analysis compares.
WINDOW_BUCKET = "two_for_one_window"
PATIENT_BUCKET = "patient_late"

# Values of `location` and `action_type` as they appear in the feed.
HOME = "h"
AWAY = "v"
MADE_SHOT = "Made Shot"
MISSED_SHOT = "Missed Shot"
FREE_THROW = "Free Throw"
REBOUND = "Rebound"
TURNOVER = "Turnover"
FOUL = "Foul"

QUARTERS = 4
QUARTER_SECONDS = 720
OVERTIME_SECONDS = 300


@dataclass(frozen=True)
class ClockRules:
    """Thresholds for assigning shots to buckets. Times are seconds remaining in the period.

    Window shots fall between `window_low` and `window_high`, inclusive. Later shots are patient,
    except heaves: those with less than `min_late` remaining, from farther than `heave_ft`.
    """

    window_low: int = 28
    window_high: int = 38
    min_late: int = 3
    heave_ft: float = 35.0
    regulation_only: bool = True

    def __post_init__(self) -> None:
        if not 0 <= self.window_low <= self.window_high:
            raise ValueError(
                f"not a clock window: {self.window_low} to {self.window_high} seconds"
            )
        if self.min_late < 0:
            raise ValueError(f"min_late must not be negative: {self.min_late}")

    @property
    def horizon(self) -> int:
        """The upper bound on seconds remaining for a shot in any bucket."""
        return max(self.window_high, self.min_late)


@dataclass(frozen=True)
class SeasonRange:
    """Seasons from `first` to `last`, inclusive. A season is identified by the year it ends."""

    first: int = 2010
    last: int = 2025

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(f"not a season range: {self.first} to {self.last}")

    def __iter__(self) -> Iterator[int]:
        return iter(range(self.first, self.last + 1))


DEFAULT_RULES = ClockRules()
DEFAULT_SEASONS = SeasonRange()
ALL_SEASONS = SeasonRange(-(2**63), 2**63 - 1)
