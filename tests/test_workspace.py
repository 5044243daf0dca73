"""Tables are materialized in the shared directory, and cleanup deletes only a job's own scratch data."""

import logging
from contextlib import ExitStack
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from lateclock.notices import MAX_LOGGED_EXAMPLES, write_row_warnings
from lateclock.session import READER_BATCH_SIZE_CONF, use_small_reader_batches
from lateclock.workspace import (
    CHECKPOINT_DIR,
    materialize,
    drop_materialized,
    scratch_space,
    shared_folder,
)
from tests.support import assert_rows_equal, settings


def get_first_input_file(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path)


def mock_session_without_shared_dir(master: str) -> Mock:
    session = Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    df = materialize(spark.range(3), "numbers")
    assert get_first_input_file(df).is_relative_to(spark.conf.get(CHECKPOINT_DIR))


def test_only_local_session_falls_back_to_local_dir():
    assert shared_folder(mock_session_without_shared_dir("local[2]")).startswith(
        "file:"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        shared_folder(mock_session_without_shared_dir("yarn"))


def test_scratch_space_deletes_its_own_tables_only(spark):
    retained_file = get_first_input_file(materialize(spark.range(3), "kept"))
    with pytest.raises(KeyError), scratch_space(spark):
        scratch_file = get_first_input_file(materialize(spark.range(3), "passing"))
        raise KeyError
    assert retained_file.exists() and not scratch_file.exists()


def test_only_materialized_tables_can_be_dropped(spark, output):
    df = materialize(spark.range(3), "passing")
    df.write.parquet(output)
    materialized_file = get_first_input_file(df)
    drop_materialized(df)
    with pytest.raises(KeyError):
        drop_materialized(spark.read.parquet(output))
    assert not materialized_file.exists() and spark.read.parquet(output).count() == 3


def test_temporary_conf_persists_until_last_overlapping_context_exits(spark):
    with ExitStack() as first, ExitStack() as second:
        first.enter_context(use_small_reader_batches(spark))
        second.enter_context(use_small_reader_batches(spark))
        first.close()
        assert spark.conf.get(READER_BATCH_SIZE_CONF) == "64"
    assert spark.conf.get(READER_BATCH_SIZE_CONF, None) is None


def test_temporary_conf_is_unset_on_exit_and_does_not_override_caller_conf(spark):
    with use_small_reader_batches(spark):
        assert spark.conf.get(READER_BATCH_SIZE_CONF) == "64"
    assert spark.conf.get(READER_BATCH_SIZE_CONF, None) is None
    with settings(spark, {READER_BATCH_SIZE_CONF: 500}), use_small_reader_batches(
        spark
    ):
        assert spark.conf.get(READER_BATCH_SIZE_CONF) == "500"


def test_row_warnings_are_capped_in_log_and_written_in_full(spark, caplog):
    with caplog.at_level(logging.WARNING, "lateclock"), scratch_space(spark):
        warnings_dir = write_row_warnings(spark.range(500), "row %s is odd")
    assert len(caplog.messages) == MAX_LOGGED_EXAMPLES + 1
    assert (
        caplog.messages[-1]
        == f"warnings of this kind: 500, all listed in {warnings_dir}"
    )
    assert_rows_equal(
        spark.read.text(warnings_dir), [(f"row {n} is odd",) for n in range(500)]
    )
