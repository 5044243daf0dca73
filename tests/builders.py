"""Builders for small test inputs. All games, people and corrupt values are synthetic."""

import io
import json
import os
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lateclock.sources.inputs import GAME_FILES, InputTable

NAN = float("nan")
TIP_OFF = datetime(2020, 5, 1, 19, tzinfo=UTC)


def game_id(number: int) -> str:
    return f"{40_000_000 + number:010d}"


GAME_ID = game_id(1)


def play(number, seconds, home, away, **changes) -> dict:
    """Build a stored non-shot play with the given action number, clock and running score."""
    return {
        "game_id": GAME_ID,
        "season": 2020,
        "period": 1,
        "action_number": number,
        "seconds_remaining": seconds,
        "score_home_ff": home,
        "score_away_ff": away,
        "is_field_goal": 0,
        "action_type": "period",
        "location": "",
    } | changes


def shot(number, seconds, home, away, **changes) -> dict:
    """Build a stored shot, defaulting to a miss by the home team."""
    defaults = {
        "is_field_goal": 1,
        "action_type": "Missed Shot",
        "location": "h",
        "team_id": 1,
        "person_id": 1,
        "shot_distance": 10.0,
    }
    return play(number, seconds, home, away, **defaults | changes)


def raw(feed_row: int, **changes) -> dict:
    """Build a valid feed row, logged `feed_row` seconds after tip-off."""
    return {
        "feed_row": feed_row,
        "game_id": GAME_ID,
        "season": 2020,
        "logged_at": TIP_OFF + timedelta(seconds=feed_row),
        "actionid": feed_row,
        "actionnumber": str(feed_row),
        "period": "1",
        "clock": "PT00M30.00S",
        "isfieldgoal": "1",
        "actiontype": "Made Shot",
        "scorehome": "2",
        "scoreaway": "0",
        "location": "h",
    } | changes


def listed(game: str | None, season: int = 2020, **changes) -> dict:
    """Build a listing row for a playoff game."""
    label = f"{season - 1}-{season % 100:02d}"
    return {"game_id": game, "season_label": label, "season_type": "Playoffs"} | changes


def document(*actions: object) -> str:
    return json.dumps(
        {"meta": {"code": 200}, "game": {"gameId": "ignored", "actions": actions}}
    )


def response(response_id: int, body: str | None, **changes) -> dict:
    return {
        "response_id": response_id,
        "game_id": GAME_ID,
        "season": 2020,
        "attempt": 1,
        "fetched_at": TIP_OFF,
        "http_status": 200,
        "body": body,
    } | changes


def to_arrow(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark: SparkSession, table: InputTable, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(to_arrow(table.schema, rows))


def add_rows(data_dir: str, table: InputTable, rows: Iterable[dict]) -> Path:
    """Atomically add a Parquet file to an input table, with a later mtime than its existing files."""
    table_dir = Path(table.path(data_dir))
    table_dir.mkdir(exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    temp_file = table_dir / "_unfinished"
    pq.write_table(to_arrow(table.schema, rows), temp_file)
    os.utime(temp_file, (TIP_OFF.timestamp() + file_index,) * 2)
    return temp_file.rename(table_dir / f"part-{file_index}.parquet")


def parquet_bytes(rows: list[dict] | pa.Table, **options) -> bytes:
    """Serialize rows to Parquet bytes, inferring the schema from the data."""
    sink = io.BytesIO()
    table = rows if isinstance(rows, pa.Table) else pa.Table.from_pylist(rows)
    pq.write_table(table, sink, **options)
    return sink.getvalue()


def parquet_without_row_groups() -> bytes:
    sink = io.BytesIO()
    pq.ParquetWriter(sink, pa.schema([("game_id", pa.string())])).close()
    return sink.getvalue()


def corrupt_column_chunk(content: bytes, row_group: int, column: int) -> bytes:
    """Return the Parquet bytes with one column chunk overwritten and the footer intact."""
    chunk = pq.read_metadata(io.BytesIO(content)).row_group(row_group).column(column)
    start = chunk.dictionary_page_offset or chunk.data_page_offset
    size = chunk.total_compressed_size
    return content[:start] + b"\xff" * size + content[start + size :]


def game_path(number: int, season: int = 2020, name: str = "part-0.parquet") -> str:
    return f"Season={season}/Game_ID={game_id(number)}/{name}"


def add_files(
    data_dir: str, files: Mapping[str, bytes], modified_at: datetime = TIP_OFF
) -> None:
    """Add files to the game file archive."""
    rows = (
        {"file_path": path, "modified_at": modified_at, "file_bytes": content}
        for path, content in files.items()
    )
    add_rows(data_dir, GAME_FILES, rows)


def write_tree(root: Path, files: Mapping[str, bytes]) -> str:
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    return str(root)


def read_tree_files(root: str | Path) -> dict[str, bytes]:
    files = (path for path in Path(root).rglob("*") if path.is_file())
    return {path.relative_to(root).as_posix(): path.read_bytes() for path in files}
