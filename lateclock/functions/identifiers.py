"""Column expressions that normalize and parse game ids and season labels."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    format_string,
    greatest,
    length,
    lit,
    lpad,
    regexp_extract,
    right,
    substring_index,
    when,
)

from lateclock.settings import SeasonRange

GAME_ID_DIGITS = 10


def canonical_game_id(text: Column) -> Column:
    """Zero-pad the id's value to ten digits without truncating. Return null for non-digit input."""
    digits = regexp_extract(text, r"\A\s*0*(\d+)\s*\z", 1)
    width = greatest(length(digits), lit(GAME_ID_DIGITS))
    return when(digits != "", lpad(digits, width, lit("0")))


def season_label(season: Column) -> Column:
    """Format a season's end year as a label, e.g. 2010 as `2009-10`."""
    return format_string("%d-%s", season - 1, right(season.cast("string"), lit(2)))


def season_of_label(label: Column) -> Column:
    """Parse a season label into its end year. Return null if the label is not canonical."""
    season = substring_index(label, "-", 1).try_cast("int").cast("long") + 1
    return when(season_label(season) == label, season)


def season_of_path(path: Column) -> Column:
    """Extract the first `Season=<digits>` partition value from a path, or null if absent."""
    return regexp_extract(path, r"Season=(\d+)", 1).try_cast("int")


def in_seasons(seasons: SeasonRange) -> Column:
    """Return true for rows whose `season` is within the inclusive range."""
    return col("season").between(seasons.first, seasons.last)
