"""Parse numbers and game clocks from feed strings. Malformed input yields null, never an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    octet_length,
    regexp_extract,
    substring,
    when,
)

# Spark casts also accept `NaN`, `Infinity`, `12d` and hexadecimal, so validate with a regex first.
_INTEGER = r"\A\s*[+-]?\d+\s*\z"
_DECIMAL = r"\A\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\s*\z"
_EXACT_DOUBLE_DIGITS = 15

# The game clock is an ISO 8601 duration with optional minutes and required seconds: `PT07M12.00S`.
_CLOCK = r"\A\s*PT(?:(\d+)M)?(\d+(?:\.\d*)?|\.\d+)S"
_FIXED_WIDTH_CLOCK = r"\APT\d\dM\d\d\.\d\dS"


def decimal_number(text: Column) -> Column:
    """Parse a finite decimal number as a double, ignoring surrounding whitespace."""
    value = text.try_cast("double")
    is_finite_decimal = text.rlike(_DECIMAL) & (F.abs(value) < float("inf"))
    # Fast path: nearly all values are empty or short, which is much cheaper to check than a regex.
    return when((text != "") & (_is_short_numeral(text) | is_finite_decimal), value)


def whole_number(text: Column) -> Column:
    """Parse like `decimal_number`, but truncate to a bigint. Long ids retain full precision."""
    is_long_id = (octet_length(text) > _EXACT_DOUBLE_DIGITS) & text.rlike(_INTEGER)
    truncated = decimal_number(text).try_cast("long")
    return when(is_long_id, text.try_cast("long")).otherwise(truncated)


def _is_short_numeral(text: Column) -> Column:
    """Check for a numeral of at most four bytes that starts and ends with a digit.

    Such strings are too short to match any of the extra formats that Spark casts accept.
    """
    return (
        (octet_length(text) <= 4)
        & (text >= "0")
        & substring(text, -1, 1).between("0", "9")
    )


def is_number(text: Column) -> Column:
    """Return true if the trimmed string is a finite decimal number. Null yields false."""
    return decimal_number(text).isNotNull()


def is_blank(text: Column) -> Column:
    """Return true for empty or whitespace-only strings."""
    return (text == "") | ~text.rlike(r"\S")


def is_clock(text: Column) -> Column:
    """Return true if the trimmed string starts with a game clock. Null yields false."""
    return coalesce(text.rlike(_CLOCK), lit(False))


def clock_seconds(text: Column) -> Column:
    """Parse the seconds left in the period: `PT07M12.00S` is 432 and ` PT21.40S est` is 21.4."""
    fallback = when(text.rlike(_CLOCK), _parse_seconds_regex(text))
    return when(
        text.rlike(_FIXED_WIDTH_CLOCK), _parse_seconds_fixed_width(text)
    ).otherwise(fallback)


def _parse_seconds_fixed_width(text: Column) -> Column:
    """Parse a fixed-width clock. Covers nearly all values and is 3x as fast as the regex."""
    minutes, seconds, hundredths = (
        substring(text, pos, 2).cast("int") for pos in (3, 6, 9)
    )
    return 60.0 * minutes + (100.0 * seconds + hundredths) / 100


def _parse_seconds_regex(text: Column) -> Column:
    minutes, seconds = (
        concat(lit("0"), regexp_extract(text, _CLOCK, group)).cast("double")
        for group in (1, 2)
    )
    return 60 * minutes + seconds
