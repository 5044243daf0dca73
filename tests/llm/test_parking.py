"""Test that an offloaded column is rejoined to the correct rows, even after a shuffle."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lateclock import workspace
from lateclock.llm import parking
from lateclock.llm.parking import OffloadedColumn
from tests.support import assert_rows_equal, final_plan, max_task_shuffle_rows, settings

SQUARES = [(n, n * n) for n in range(5_000)]


def make_parked_squares(spark, n_partitions: int) -> OffloadedColumn:
    numbers = spark.range(len(SQUARES), numPartitions=n_partitions)
    return OffloadedColumn(
        numbers.withColumn("square", col("id") * col("id")), "square"
    )


def rejoin_squares(offloaded: OffloadedColumn, df):
    def select_columns(batches):
        return (batch.select(["id", "square"]) for batch in batches)

    return offloaded.map_rejoined(df, select_columns, "id long, square long")


def test_rejoin_restores_values_after_shuffle(spark):
    offloaded = make_parked_squares(spark, 3)
    assert "square" not in offloaded.rest.columns
    assert_rows_equal(
        rejoin_squares(
            offloaded, offloaded.rest.orderBy(F.hash("id")).limit(len(SQUARES))
        ),
        SQUARES,
    )


def test_large_partition_is_split_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(parking, "ROWS_PER_FILE", 300)
    offloaded = make_parked_squares(spark, 1)
    actual = rejoin_squares(offloaded, offloaded.rest)
    assert (
        max_task_shuffle_rows(spark, lambda: assert_rows_equal(actual, SQUARES))
        <= len(SQUARES) / 3
    )


def test_rejoin_raises_on_missing_rows(spark):
    offloaded = make_parked_squares(spark, 1)
    with pytest.raises(Exception, match="did not come back once each"):
        rejoin_squares(offloaded, offloaded.rest.filter("id != 7")).collect()


def test_rejoin_supports_special_characters_in_path(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        workspace, "shared_folder", lambda _: str(tmp_path / "été b+100%")
    )
    offloaded = make_parked_squares(spark, 2)
    actual = rejoin_squares(offloaded, offloaded.rest)
    assert "Join" not in final_plan(actual)
    assert_rows_equal(actual, SQUARES)


def test_rejoin_supports_filesystem_only_spark_can_read(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(workspace, "shared_folder", lambda _: "viewfs://parking/shared")
    with settings(
        spark, {"fs.viewfs.mounttable.parking.link./shared": tmp_path.as_uri()}
    ):
        offloaded = make_parked_squares(spark, 2)
        assert_rows_equal(rejoin_squares(offloaded, offloaded.rest), SQUARES)
