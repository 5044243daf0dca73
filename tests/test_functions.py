"""Test column expressions on individual values. Malformed strings are synthetic."""

import re
from itertools import product
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from lateclock.functions import identifiers, parsing
from lateclock.functions.display import bucket_label, four_decimals
from lateclock.functions.shots import shot_bucket
from lateclock.settings import (
    DEFAULT_RULES,
    PATIENT_BUCKET,
    WINDOW_BUCKET,
    ClockRules,
    SeasonRange,
)
from lateclock.sources.inputs import LANDED_PLAYS
from tests.builders import NAN, make_df, shot


def apply(spark, column_fn, values) -> dict:
    values = list(values)
    df = spark.createDataFrame(pa.table({"place": range(len(values)), "value": values}))
    # Force a shuffle so the expression is evaluated with codegen, as it is on real tables.
    results = df.repartition(2).select("place", column_fn(col("value"))).collect()
    return {values[index]: result for index, result in results}


def assert_maps(spark, column_fn, expected: dict) -> None:
    assert apply(spark, column_fn, expected) == expected


def test_decimal_number(spark):
    numbers = {
        "12": 12,
        "12.0": 12,
        " 12\t": 12,
        "-3": -3,
        "+.5": 0.5,
        "7.": 7,
        "1.5E3": 1500,
    }
    invalid = [
        None,
        "",
        " ",
        "-",
        ".",
        "NaN",
        "inf",
        "1e999",
        "24 ft",
        "12d",
        "0x1p3",
        "1 2",
        "١٢",
    ]
    assert_maps(spark, parsing.decimal_number, numbers | dict.fromkeys(invalid))


def test_short_number_fast_path_matches_regex(spark):
    strings = [
        "".join(chars)
        for n in range(1, 5)
        for chars in product("019.-+e dxp", repeat=n)
    ]
    decimal_pattern = re.compile(r" *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)? *")
    expected = {
        text: float(text) if decimal_pattern.fullmatch(text) else None
        for text in strings
    }
    assert_maps(spark, parsing.decimal_number, expected)


def test_whole_number_truncates_fractions_and_preserves_long_ids(spark):
    expected = {
        "4.9": 4,
        "-4.9": -4,
        " 7 ": 7,
        "9007199254740993": 2**53 + 1,
        "1.6E9": 16 * 10**8,
    }
    assert_maps(
        spark, parsing.whole_number, expected | dict.fromkeys(["9" * 30, "1e30", "Q4"])
    )


def test_clock_seconds(spark):
    clocks = {
        "PT07M12.00S": 432,
        " PT21.40S est": 21.4,
        "PT100M5S": 6005,
        "PT.5S": 0.5,
        "PT3.S": 3,
    }
    invalid = [
        None,
        "",
        "PT0H4M9S",
        "PT3.1.0S",
        "PT02M",
        "PT-0.40S",
        "0:31",
        "pt21.4s",
        "PT.S",
    ]
    assert_maps(spark, parsing.clock_seconds, clocks | dict.fromkeys(invalid))
    assert_maps(
        spark,
        parsing.is_clock,
        dict.fromkeys(clocks, True) | dict.fromkeys(invalid, False),
    )


def test_fixed_width_clock_parsing_is_bit_exact(spark):
    parts = product(
        (0, 11), (f"{hundredths / 100:05.2f}" for hundredths in range(6000))
    )
    expected = {
        f"PT{minutes:02d}M{text}S": 60 * minutes + float(text)
        for minutes, text in parts
    }
    assert_maps(spark, parsing.clock_seconds, expected)


def test_game_ids_are_zero_padded_without_truncation(spark):
    ids = {
        " 41 ": "0000000041",
        "0" * 20 + "41": "0000000041",
        "0": "0" * 10,
        "1" * 25: "1" * 25,
    }
    invalid = [None, "", "TBD", "-41", "41.0", "4 1", "٤١"]
    assert_maps(spark, identifiers.canonical_game_id, ids | dict.fromkeys(invalid))


def test_season_labels_round_trip(spark):
    labels = {2010: "2009-10", 2000: "1999-00", 2025: "2024-25"}
    invalid = dict.fromkeys(
        ["2009-11", "2009-2010", " 2009-10", "02009-10", "2009", "soon", ""]
    )
    assert_maps(spark, identifiers.season_label, labels)
    assert_maps(
        spark, identifiers.season_of_label, {v: k for k, v in labels.items()} | invalid
    )


def test_season_of_path_uses_first_numeric_match(spark):
    expected = {
        "a/Season=2019/Season=2020/f": 2019,
        "Season=x/Season=7": 7,
        "season=2019/f": None,
    }
    assert_maps(spark, identifiers.season_of_path, expected)


def test_four_decimals_matches_python_rounding(spark):
    rng = Random(0)
    values = [0.03125, -0.03125, 0.09375, 1234567.5, 0.0, -0.00001, 2.5]
    values += [tie / 100_000 for tie in range(-2005, 2005, 10)]
    values += [rng.uniform(-9, 9) for _ in range(500)]
    assert_maps(spark, four_decimals, {value: f"{value:.4f}" for value in values})
    assert set(apply(spark, four_decimals, [None, NAN]).values()) == {"nan"}


def test_bucket_labels_reflect_clock_rules(spark):
    rules = ClockRules(window_low=30, window_high=40, min_late=2, heave_ft=32.5)
    expected = {
        WINDOW_BUCKET: "two_for_one_window (30-40)",
        PATIENT_BUCKET: "patient_late (0-2 ≤ 32.5 ft, 2-29)",
        "all": "all",
    }
    assert_maps(spark, lambda bucket: bucket_label(bucket, rules), expected)


def test_bucket_boundaries(spark):
    cases = [
        (38.1, 10.0, None),
        (38.0, 10.0, WINDOW_BUCKET),
        (28.0, 80.0, WINDOW_BUCKET),
        (27.99, 10.0, PATIENT_BUCKET),
        (3.0, 80.0, PATIENT_BUCKET),
        (2.99, 35.0, PATIENT_BUCKET),
        (2.99, 35.1, None),
        (0.0, None, PATIENT_BUCKET),
        (0.0, NAN, PATIENT_BUCKET),
        (-0.1, 10.0, None),
        (NAN, 10.0, None),
        (None, 10.0, None),
    ]
    shots = [
        shot(1, seconds, 0, 0, shot_distance=distance_ft)
        for seconds, distance_ft, _ in cases
    ]
    buckets = (
        make_df(spark, LANDED_PLAYS, shots).select(shot_bucket(DEFAULT_RULES)).collect()
    )
    assert [row[0] for row in buckets] == [bucket for *_, bucket in cases]


@pytest.mark.parametrize(
    "make",
    [
        lambda: ClockRules(window_low=40, window_high=30),
        lambda: ClockRules(min_late=-1),
        lambda: SeasonRange(2020, 2019),
    ],
)
def test_invalid_settings_are_rejected(make):
    with pytest.raises(ValueError):
        make()
