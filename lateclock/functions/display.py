"""Column expressions that format values for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, isnan, lit, when

from lateclock.settings import PATIENT_BUCKET, WINDOW_BUCKET, ClockRules


def bucket_label(bucket: Column, rules: ClockRules) -> Column:
    """Append the clock limits to a bucket name. Unrecognized names are returned unchanged."""
    limits = {
        WINDOW_BUCKET: f"{rules.window_low}-{rules.window_high}",
        PATIENT_BUCKET: (
            f"0-{rules.min_late} ≤ {rules.heave_ft:g} ft, {rules.min_late}-{rules.window_low - 1}"
        ),
    }
    labels = [when(bucket == name, f"{name} ({text})") for name, text in limits.items()]
    return coalesce(*labels, bucket)


def four_decimals(value: Column) -> Column:
    """Format to four decimal places with half-even rounding. Return `nan` for null or NaN."""
    # Java 17 rounds the double 0.00005 as an exact tie, although it is slightly above the midpoint.
    adjusted = when(F.abs(value) == 0.00005, value * 2).otherwise(value)
    formatted = call_function("format_number", adjusted, lit("0.0000"))
    return when(value.isNull() | isnan(value), "nan").otherwise(formatted)
