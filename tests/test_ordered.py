"""Tests for window operations against a Python reference, with and without hot-group splitting."""

from collections import Counter, defaultdict
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from lateclock.operators.hot_groups import MAX_GROUP_ROWS
from lateclock.operators.ordered import (
    OrderedGroups,
    latest,
    nulls_last,
    previous,
    running_total,
    upcoming,
)
from tests.support import assert_rows_equal, final_plan, settings


@pytest.fixture(scope="module")
def groups() -> dict[str | None, list[dict]]:
    """Return sorted rows by key: two hot groups (one with a null key) and many small groups."""
    rng, groups = Random(0), defaultdict(list)
    for serial in range(900):
        key = rng.choice(["hot", None, f"small {rng.randrange(60)}"])
        rank = rng.choice([None, *range(20)])
        value = rng.randrange(100) if rng.random() < 0.08 else None
        groups[key].append({"key": key, "rank": rank, "serial": serial, "value": value})
    for rows in groups.values():
        rows.sort(key=lambda row: (row["rank"] is None, row["rank"], row["serial"]))
    return groups


@pytest.fixture(params=[10_000, 15], ids=["whole", "in pieces"])
def ordered(request, spark, groups):
    rows = sorted(
        (row for group in groups.values() for row in group), key=lambda r: r["serial"]
    )
    order_by = [*nulls_last(col("rank")), "serial"]
    with settings(spark, {MAX_GROUP_ROWS: request.param}):
        yield OrderedGroups(
            spark.createDataFrame(pa.Table.from_pylist(rows)), ["key"], order_by
        )


def non_null_values(rows: list[dict]) -> list[int]:
    return [row["value"] for row in rows if row["value"] is not None]


def test_scan_matches_python_reference(ordered, groups):
    expected = [
        (
            row["serial"],
            [None, *non_null_values(rows[: i + 1])][-1],
            [None, *non_null_values(rows[:i])][-1],
            [*non_null_values(rows[i:]), None][0],
            (
                sum(non_null_values(rows[: i + 1]))
                if non_null_values(rows[: i + 1])
                else None
            ),
        )
        for rows in groups.values()
        for i, row in enumerate(rows)
    ]
    window_funcs = (latest, previous, upcoming, running_total)
    window_exprs = {func.__name__: func(col("value")) for func in window_funcs}
    scanned = ordered.scan(**window_exprs)
    assert scanned.columns == ["key", "rank", "serial", "value", *window_exprs]
    assert_rows_equal(scanned.select("serial", *window_exprs), expected)


def test_scans_can_be_chained(ordered, groups):
    def compute_triangular_numbers(df, scan):
        numbered = scan(df, place=running_total(lit(1)))
        return scan(numbered, total=running_total(col("place"))).select(
            "serial", "total"
        )

    expected = [
        (row["serial"], row_number * (row_number + 1) // 2)
        for rows in groups.values()
        for row_number, row in enumerate(rows, 1)
    ]
    assert_rows_equal(ordered.transform(compute_triangular_numbers), expected)


@pytest.mark.parametrize("span", [1, 4, 40])
def test_trailing_sums(ordered, groups, span):
    expected = [
        (
            row["serial"],
            sum(other["serial"] for other in rows[max(0, i + 1 - span) : i + 1]),
        )
        for rows in groups.values()
        for i, row in enumerate(rows)
    ]
    assert_rows_equal(
        ordered.trailing_sums(span, total=col("serial"))["serial", "total"], expected
    )


def test_hot_group_is_split_across_partitions(spark):
    key = when(col("id") < 100_000, 0).otherwise(col("id")).alias("key")
    df = spark.range(120_000).select("id", key)
    with settings(spark, {MAX_GROUP_ROWS: 5_000, "spark.sql.adaptive.enabled": False}):
        scanned = OrderedGroups(df, ["key"], ["id"]).scan(place=running_total(lit(1)))
        result = scanned.select("place", spark_partition_id().alias("task")).toArrow()
    assert max(result["place"].to_pylist()) == 100_000
    assert max(Counter(result["task"].to_pylist()).values()) < 35_000


def test_transform_uses_single_shuffle_for_small_groups(spark):
    def aggregate_and_scan(df, scan):
        counts = scan(
            df.groupBy("key", "rank").count(), seen=running_total(col("count"))
        )
        return scan(counts, before=previous(col("seen"))).groupBy("key").sum("before")

    df = spark.range(1000).selectExpr("id % 50 AS key", "id % 7 AS rank")
    plan = final_plan(
        OrderedGroups(df, ["key"], ["rank"]).transform(aggregate_and_scan)
    )
    assert plan.count("Exchange") == 1
