"""Tests for atomic batch commits, upserts by key and compaction."""

import pytest

from lateclock.schemas import LONG, STRING, schema
from lateclock.sources import batch_log
from lateclock.sources.batch_log import BatchLog, Table
from tests.builders import read_tree_files, to_arrow
from tests.support import assert_rows_equal, to_row_tuples

SCORES = Table(
    "scores", schema(game=STRING, points=LONG), key=("game",), partition_by=("game",)
)
REMARKS = Table("remarks", SCORES.schema, file_format="json")


@pytest.fixture
def log(spark, tmp_path):
    return BatchLog(spark, str(tmp_path / "a log"))


@pytest.fixture
def rows(spark):
    def make_df(*pairs):
        records = ({"game": game, "points": points} for game, points in pairs)
        return spark.createDataFrame(to_arrow(SCORES.schema, records))

    return make_df


def test_new_log_is_empty(log):
    assert not log.numbers()
    assert log.read(SCORES).dtypes == [("game", "string"), ("points", "bigint")]
    assert log.read(SCORES).isEmpty() and log.read_last(SCORES).isEmpty()


def test_upsert_replaces_rows_by_key_without_rewriting_files(log, rows):
    with log.batch() as batch:
        batch.upsert(SCORES, rows(("007", 1), ("007", 1), ("008", 2)))
    original_files = read_tree_files(log.root)
    for points in (3, 4):
        with log.batch() as batch:
            batch.upsert(SCORES, rows(("007", points), (f"01{points}", 0)))
    assert_rows_equal(
        log.read_with_history(SCORES),
        [
            ("007", 4, 2, True),
            ("008", 2, 0, False),
            ("013", 0, 1, False),
            ("014", 0, 2, False),
        ],
    )
    assert original_files.items() <= read_tree_files(log.root).items()


def test_failed_batch_is_not_visible_in_any_table(log, rows):
    with log.batch() as batch:
        batch.append(SCORES, rows(("007", 1)))
    with pytest.raises(KeyError), log.batch() as batch:
        batch.upsert(SCORES, rows(("007", 2)))
        batch.append(REMARKS, rows(("007", 2)))
        assert_rows_equal(batch.written(SCORES), [("007", 2)])
        raise KeyError
    with log.batch() as batch:
        batch.append(REMARKS, rows(("009", 3)))
    assert list(log.numbers()) == [0, 1]
    assert_rows_equal(log.read(SCORES), [("007", 1)])
    assert_rows_equal(log.read(REMARKS), [("009", 3)])


def test_concurrent_commit_of_same_batch_is_rejected(log, rows):
    with pytest.raises(
        RuntimeError, match="already committed"
    ), log.batch() as slow_batch:
        slow_batch.append(REMARKS, rows(("slow", 1)))
        with log.batch() as quick_batch:
            quick_batch.append(REMARKS, rows(("quick", 1)))
    assert_rows_equal(log.read(REMARKS), [("quick", 1)])


def test_compaction_preserves_rows_and_history_in_fewer_directories(
    spark, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_log, "FOLDED_AT_ONCE", 2)
    log, expected = BatchLog(spark, str(tmp_path), folding=True), {}
    for batch_number in range(10):
        updates = {"always": batch_number, f"game {batch_number % 4}": batch_number}
        with log.batch() as batch:
            batch.upsert(SCORES, rows(*updates.items()))
            batch.append(REMARKS, rows(("remark", batch_number)))
        expected |= {
            game: (game, batch_number, batch_number, game in expected)
            for game in updates
        }
        assert_rows_equal(log.read_with_history(SCORES), expected.values())
    reopened = BatchLog(spark, log.root)
    assert_rows_equal(
        reopened.read_with_history(REMARKS),
        [("remark", n, n, False) for n in range(10)],
    )
    assert to_row_tuples(reopened.read_last(REMARKS)) == [("remark", 9)]
    assert [
        len(reopened.folders(t)) for t in (SCORES, SCORES.replacements, REMARKS)
    ] == [3, 2, 3]
