"""Test game file trees with schema drift and deliberately corrupted files."""

import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from lateclock.operators.sql import LATE_SHOTS, NET_SUMMARY
from lateclock.operators.summary import SUMMARY
from lateclock.plans.files import inspection, repair, rewriting
from lateclock.plans.ingest.sql import FED
from lateclock.plans.reports.publishing import aggregate_tree
from lateclock.plans.reports.recovery import repair_to_report
from lateclock.schemas import ANALYSIS_COLUMNS, LONG, PLAYS_SCHEMA
from lateclock.settings import DEFAULT_RULES, WINDOW_BUCKET
from lateclock.sources import file_tree, parquet_files
from lateclock.sources.file_tree import GameFileTree, validate_tree_files, list_files
from lateclock.sources.inputs import GAME_FILES, LANDED_PLAYS, PLAY_FEED
from lateclock.sources.parquet_files import probe_file
from tests.builders import (
    NAN,
    add_files,
    add_rows,
    corrupt_column_chunk,
    read_tree_files,
    make_df,
    game_id,
    game_path,
    parquet_bytes,
    play,
    raw,
    shot,
    parquet_without_row_groups,
    write_tree,
)
from tests.support import assert_matches_sql, assert_rows_equal, run_sql, settings

PARQUET_WITH_INTEGERS = parquet_bytes(
    [{"game_id": game_id(1), "Season": 2019, "score_home_ff": 2}] * 2
)
PARQUET_WITH_DOUBLES = parquet_bytes(
    [{"Game_ID": game_id(2), "period": 1.9, "score_home_ff": NAN}]
)
PARQUET_WITH_BOTH_IDS = parquet_bytes(
    [{"Game_ID": "other", "game_id": game_id(3), "extra": True}]
)
EMPTY_PARQUET = parquet_bytes(pa.table({"game_id": pa.array([], pa.string())}))

VALID_FILES = {
    game_path(1): PARQUET_WITH_INTEGERS,
    f"backup/a/b/{game_path(1, 2018)}": PARQUET_WITH_INTEGERS,
    game_path(2, 2021): PARQUET_WITH_DOUBLES,
    "_old 100%/.loose [1].parquet": PARQUET_WITH_BOTH_IDS,
    game_path(4): EMPTY_PARQUET,
}
CORRUPT_FILES = {
    game_path(5, 2030): PARQUET_WITH_INTEGERS[:-20],
    game_path(6): b"",
    game_path(7): b"game,points\n7,2\n",
    game_path(8): parquet_without_row_groups(),
    game_path(9): corrupt_column_chunk(PARQUET_WITH_INTEGERS, row_group=0, column=0),
}
IGNORED_FILES = {
    game_path(1, name="part-0.parquet.partial"): PARQUET_WITH_INTEGERS,
    game_path(10, name="part-0.parquet.partial"): PARQUET_WITH_INTEGERS,
    game_path(11, name="part-0.PARQUET"): PARQUET_WITH_INTEGERS,
    "notes.txt.gz": b"not compressed at all",
    "_SUCCESS": b"",
}
FILES = VALID_FILES | CORRUPT_FILES | IGNORED_FILES


@pytest.fixture
def archive(data_dir):
    add_files(data_dir, FILES)
    return data_dir


def test_archive_is_restored_byte_for_byte_and_fully_listed(spark, archive, tmp_path):
    root = rewriting.restore_tree(spark, archive, str(tmp_path / "my tree"))
    assert read_tree_files(root) == FILES
    assert_rows_equal(
        list_files(spark, root),
        [(path, len(content)) for path, content in FILES.items()],
    )
    with pytest.raises(FileExistsError):
        rewriting.restore_tree(spark, archive, root)


def test_restore_rejects_path_traversal(spark, data_dir, tmp_path):
    add_files(data_dir, {"../escaped": b""})
    with pytest.raises(PythonException, match="leads out of the tree"):
        rewriting.restore_tree(spark, data_dir, str(tmp_path / "tree"))
    assert not (tmp_path / "escaped").exists()


def test_probe_distinguishes_valid_and_corrupt_files(spark, archive):
    n_rows = dict(zip(VALID_FILES, [2, 2, 1, 1, 0], strict=True))
    assert_rows_equal(
        inspection.probe_game_files(spark, archive).drop("season"),
        [
            (path, path in VALID_FILES, n_rows.get(path), len(FILES[path]))
            for path in VALID_FILES | CORRUPT_FILES
        ],
    )


def test_probe_logs_warning_for_each_corrupt_file(caplog):
    for path, content in (VALID_FILES | CORRUPT_FILES).items():
        probe_file(pa.BufferReader(content), path)
    assert [record.args[0] for record in caplog.records] == list(CORRUPT_FILES)


def test_coverage_counts_seasons_of_readable_files(spark, archive):
    assert_rows_equal(
        inspection.file_coverage(spark, archive),
        [(5, 2018, 2021, 3, 5, sorted(CORRUPT_FILES))],
    )


def test_coverage_lists_first_eight_corrupt_files(spark, data_dir):
    names = [f"{letter}.parquet" for letter in "ézyxwvuCBA"]
    add_files(data_dir, dict.fromkeys(names, b""))
    expected = (0, None, None, 0, 10, sorted(names)[:8])
    assert_rows_equal(inspection.file_coverage(spark, data_dir), [expected])


def test_schema_drift(spark, archive):
    assert_rows_equal(
        inspection.file_schema_drift(spark, archive),
        [
            ("game_id", "BYTE_ARRAY", 4, 5, 1, False),
            ("Game_ID", "BYTE_ARRAY", 2, 2, 3, False),
            ("Season", "INT64", 2, 4, 3, False),
            ("score_home_ff", "INT64", 2, 4, 2, True),
            ("score_home_ff", "DOUBLE", 1, 1, 2, True),
            ("period", "DOUBLE", 1, 1, 4, False),
            ("extra", "BOOLEAN", 1, 1, 4, False),
        ],
    )


def test_required_columns(spark, archive):
    column_results = dict.fromkeys(ANALYSIS_COLUMNS, (5, 6, game_path(1), True))
    column_results["period"] = (4, 5, game_path(1), False)
    column_results["score_home_ff"] = (2, 1, game_path(4), False)
    expected = [(name, *result) for name, result in column_results.items()]
    assert_rows_equal(inspection.required_column_check(spark, archive), expected)


def test_drifted_files_are_read_with_unified_schema(spark, archive):
    plays_df = rewriting.read_drifted_files(spark, archive)
    assert plays_df.drop("file_path").schema == PLAYS_SCHEMA
    assert_rows_equal(
        plays_df["game_id", "season", "period", "score_home_ff"],
        [
            *[(game_id(1), 2019, None, 2)] * 4,
            (game_id(2), None, 1, None),
            (game_id(3), None, None, None),
        ],
    )


def test_casts_numeric_strings_and_integer_ids(spark, tmp_path):
    rows = [
        {
            "game_id": int(game_id(1)),
            "score_home": " 12.0 ",
            "period": NAN,
            "location": None,
        },
        {"game_id": None, "score_home": "n/a", "period": 1e30, "location": None},
    ]
    plays_df = (
        GameFileTree(spark, write_tree(tmp_path, {"a.parquet": parquet_bytes(rows)}))
        .read()
        .plays
    )
    assert_rows_equal(
        plays_df[list(rows[0])], [(game_id(1), 12, None, None), (None,) * 4]
    )


@pytest.mark.parametrize(
    ("share_bytes", "rows_held"),
    [(1 << 20, 100), (1 << 20, 10), (200, 100)],
    ids=["held", "decoded twice", "in shares"],
)
def test_partially_corrupt_file_is_skipped_entirely(
    spark, tmp_path, monkeypatch, share_bytes, rows_held
):
    monkeypatch.setattr(file_tree, "SHARE_BYTES", share_bytes)
    monkeypatch.setattr(parquet_files, "ROWS_HELD", rows_held)
    content = parquet_bytes(
        [{"game_id": "1", "period": n} for n in range(50)], row_group_size=10
    )
    files = {
        "whole.parquet": content,
        "torn.parquet": corrupt_column_chunk(content, row_group=3, column=1),
    }
    tree = GameFileTree(spark, write_tree(tmp_path, files)).read()
    assert_rows_equal(
        tree.plays["file_path", "period"], [("whole.parquet", n) for n in range(50)]
    )
    assert_rows_equal(
        tree.files["file_path", "readable"], zip(files, [True, False], strict=True)
    )


def test_validation_reports_column_missing_from_all_files(spark, tmp_path):
    files_df = GameFileTree(spark, write_tree(tmp_path, FILES)).read().files
    with pytest.raises(ValueError, match=": location$"):
        validate_tree_files(files_df, "the tree", required=["period", "location"])


def test_report_retains_aggregates_instead_of_raw_plays(spark, tmp_path):
    content = parquet_bytes([shot(n, 30 + n % 2 * 100, 0, 0) for n in range(500)])
    aggregates = aggregate_tree(
        spark, write_tree(tmp_path, {game_path(1): content}), DEFAULT_RULES
    )
    assert (aggregates.plays.count(), aggregates.files.count()) == (2, 1)


def read_reference_rows(file: dict) -> list[dict] | None:
    """The plays of an archived file, read on its own; None if it is no readable Parquet file."""

    def coerce_value(row: dict, name: str) -> object:
        value = (
            {"game_id": row.get("Game_ID"), "season": row.get("Season")} | row
        ).get(name)
        if value is None or value != value:
            return None
        return int(value) if PLAYS_SCHEMA[name].dataType == LONG else value

    if not file["file_path"].endswith(".parquet"):
        return None
    try:
        parquet_file = pq.ParquetFile(pa.BufferReader(file["file_bytes"]))
        rows = parquet_file.read_row_groups(
            range(parquet_file.num_row_groups or 1)
        ).to_pylist()
    except (pa.ArrowException, OSError):
        return None
    return [
        {name: coerce_value(row, name) for name in PLAYS_SCHEMA.names} for row in rows
    ]


def test_sample_files_match_reference_reader(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    files = pq.read_table(GAME_FILES.path(data_dir)).to_pylist()
    expected = [
        (file["file_path"], *row.values())
        for file in files
        for row in read_reference_rows(file) or []
    ]
    assert_rows_equal(rewriting.read_drifted_files(spark, data_dir), expected)


def test_compaction_falls_back_to_season_in_partition_path(spark, archive):
    assert_rows_equal(
        rewriting.compact_file_tree(spark, archive),
        [
            (2019, game_id(1), 4, 0, 2, None),
            (2021, game_id(2), 1, 0, None, None),
            (None, game_id(3), 1, 0, None, None),
        ],
    )


def test_repair_reloads_only_corrupt_and_partially_written_games(
    spark, archive, output
):
    feed = [
        raw(10 * game + n, game_id=game_id(game))
        for game in (1, 5, 6, 10)
        for n in range(3)
    ]
    add_rows(archive, PLAY_FEED, feed)
    assert_rows_equal(
        repair.repair_unreadable_games(spark, archive, output),
        [
            (2020, game_id(1), "kept", 2),
            (2021, game_id(2), "kept", 1),
            (2020, game_id(4), "kept", 0),
            (2030, game_id(5), "missing", 0),
            *((2020, game_id(game), "missing", 0) for game in (7, 8, 9)),
            *((2020, game_id(game), "repaired", 3) for game in (6, 10)),
        ],
    )
    quarantined_files = CORRUPT_FILES | {
        path: FILES[path] for path in FILES if path.endswith(".partial")
    }
    assert read_tree_files(Path(output, repair.QUARANTINE)) == quarantined_files

    tree = read_tree_files(Path(output, repair.TREE))
    for game in (6, 10):
        plays = pq.read_table(pa.BufferReader(tree.pop(game_path(game))))
        assert plays.select(
            ["game_id", "Season", "seconds_remaining"]
        ).to_pylist() == 3 * [
            {"game_id": game_id(game), "Season": 2020, "seconds_remaining": 30}
        ]
    assert tree == {
        path: content
        for path, content in FILES.items()
        if path not in quarantined_files
    }


def test_repair_identifies_games_by_main_file_and_preserves_readable_files(
    spark, data_dir, output
):
    valid_files = {
        game_path(1): PARQUET_WITH_INTEGERS,
        game_path(1, name="part-0-1.parquet"): PARQUET_WITH_INTEGERS,
        game_path(2, name="part-0-1.parquet"): PARQUET_WITH_INTEGERS,
        game_path(3, name="part-1.parquet"): PARQUET_WITH_INTEGERS,
    }
    invalid_files = {
        game_path(1, name="part-1.parquet"): b"torn",
        game_path(1, name="part-1.parquet.partial"): PARQUET_WITH_INTEGERS,
        game_path(3): b"",
    }
    add_files(data_dir, valid_files | invalid_files)
    add_rows(data_dir, PLAY_FEED, [])
    games_df = repair.repair_unreadable_games(spark, data_dir, output)
    assert_rows_equal(
        games_df.drop("season"), [(game_id(1), "kept", 2), (game_id(3), "missing", 0)]
    )
    assert read_tree_files(Path(output, repair.TREE)) == valid_files


def test_patch_contains_only_repaired_games(spark, tmp_path, output):
    feed_df = make_df(
        spark, PLAY_FEED, [raw(game, game_id=game_id(game)) for game in (1, 6)]
    )
    source_dir = write_tree(tmp_path / "source", FILES)
    repair.repair_tree(source_dir, feed_df, output)
    assert read_tree_files(Path(output, repair.TREE)).keys() == {game_path(6)}
    assert read_tree_files(source_dir) == FILES


def test_orphaned_continuation_file_is_ignored(spark, tmp_path):
    files = {f"{game_path(1)}{file_tree.CONTINUED}1": PARQUET_WITH_INTEGERS}
    assert GameFileTree(spark, write_tree(tmp_path, files)).read().rows.isEmpty()


def test_post_repair_report_includes_recovered_games(spark, data_dir, output):
    unchanged_files = {
        game_path(1): parquet_bytes([shot(1, 30, 0, 0), play(2, 0, 4, 0)]),
        game_path(1, name="part-0.parquet.partial"): b"",
        game_path(2, name="part-1.parquet"): b"torn",
    }
    corrupt_paths = [
        game_path(2),
        game_path(3),
        game_path(4, name="part-0.parquet.partial"),
    ]
    add_files(data_dir, unchanged_files | dict.fromkeys(corrupt_paths, b"torn"))
    add_rows(data_dir, PLAY_FEED, [raw(game, game_id=game_id(game)) for game in (1, 2)])
    assert_rows_equal(
        repair_to_report(spark, data_dir, output),
        [
            ("before", WINDOW_BUCKET, 1, 4, 0, 4, 1, 3, 0, 3),
            ("after", WINDOW_BUCKET, 2, 2, 2, 2, 2, 1, 1, 2),
        ],
    )
    tree = read_tree_files(Path(output, repair.TREE))
    assert tree.pop(game_path(2)) and tree == unchanged_files
    before, after = (
        Path(output, f"{stage}.md").read_text() for stage in ("before", "after")
    )
    assert game_path(3) in before and game_path(3) not in after


def test_repaired_sample_report_matches_sql_over_files_and_feed(
    spark, data_root, data_dir
):
    sample_dir = str(data_root / "sf0.1")
    plays = []
    readable_games = set()
    all_games = set()
    for file in pq.read_table(GAME_FILES.path(sample_dir)).to_pylist():
        path = file["file_path"].removesuffix(".partial")
        path_match = re.fullmatch(r"Season=(\d+)/Game_ID=(\d+)/part-0\.parquet", path)
        game_keys = {(int(path_match[1]), path_match[2])} if path_match else set()
        all_games |= game_keys
        if (rows := read_reference_rows(file)) is not None:
            plays += rows
            readable_games |= game_keys
    unreadable_filter = f"(season, game_id) IN {tuple(all_games - readable_games)}"
    reloaded_rows = run_sql(
        f"WITH {FED} FROM fed WHERE {unreadable_filter}", sample_dir
    ).to_pylist()
    add_rows(data_dir, LANDED_PLAYS, plays + reloaded_rows)
    after_df = repair_to_report(spark, sample_dir).filter("stage = 'after'")
    query = (
        f"WITH {LATE_SHOTS} SELECT shot_bucket, {NET_SUMMARY} FROM late GROUP BY ALL"
    )
    assert_matches_sql(after_df.select(SUMMARY.names), query, data_dir)
    n_reloaded = len({row["game_id"] for row in reloaded_rows})
    expected = [(n_reloaded, len(all_games - readable_games) - n_reloaded)] * 2
    assert_rows_equal(after_df["games_reloaded", "games_missing"], expected)


def test_repair_is_idempotent(spark, archive, output):
    feed_df = make_df(spark, PLAY_FEED, [raw(1, game_id=game_id(6))])
    tree = repair.WritableTree(
        output, lambda root: rewriting.restore_tree(spark, archive, root)
    )
    tree.mend(feed_df, tidy=False)
    repaired_files = read_tree_files(tree.root)
    assert_rows_equal(
        tree.mend(feed_df, tidy=False).select("status").distinct(), [("kept",)]
    )
    assert read_tree_files(tree.root) == repaired_files


def test_file_move_tasks_are_safe_to_retry(spark, tmp_path, output, monkeypatch):
    feed_df = make_df(spark, PLAY_FEED, [raw(1)])

    def run_tasks_twice(df, task):
        file_tree.for_each_row(df, task)
        file_tree.for_each_row(df, task)

    monkeypatch.setattr(repair, "for_each_row", run_tasks_twice)
    source_dir = write_tree(tmp_path / "source", {game_path(1): b"torn"})
    repair.repair_tree(source_dir, feed_df, output, whole=True)
    assert read_tree_files(Path(output, repair.QUARANTINE)) == {game_path(1): b"torn"}
    ((path, content),) = read_tree_files(Path(output, repair.TREE)).items()
    assert (
        path == game_path(1)
        and probe_file(pa.BufferReader(content), path)["n_rows"] == 1
    )


def test_repair_splits_skewed_game_across_files(spark, tmp_path, hot_groups):
    source_dir = write_tree(tmp_path / "source", {game_path(1): b""})
    feed_df = make_df(spark, PLAY_FEED, map(raw, range(200)))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        games_df = repair.repair_tree(source_dir, feed_df, str(tmp_path / "first"))
    assert_rows_equal(games_df, [(2020, game_id(1), "repaired", 200)])
    assert read_tree_files(source_dir) == {game_path(1): b""}

    repaired_dir = str(tmp_path / "first" / repair.TREE)
    assert len(read_tree_files(repaired_dir)) > 1
    content = GameFileTree(spark, repaired_dir).read()
    assert (content.plays.count(), content.files.count()) == (200, 1)
    rerun_df = repair.repair_tree(
        repaired_dir, feed_df, str(tmp_path / "second"), whole=True
    )
    assert_rows_equal(rerun_df, [(2020, game_id(1), "kept", 200)])
    assert read_tree_files(tmp_path / "second" / repair.TREE) == read_tree_files(
        repaired_dir
    )
