"""Input tables in a data directory, read with declared schemas."""

import posixpath
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_position,
    col,
    from_json,
    get,
    lit,
    lower,
    map_keys,
    map_values,
    transform,
)
from pyspark.sql.types import StructField, StructType

from lateclock import schemas
from lateclock.functions.parsing import whole_number
from lateclock.sources import paths


@dataclass(frozen=True)
class InputTable:
    """A source table, stored in the data directory as the file or directory `<name>.parquet`."""

    name: str
    schema: StructType
    required: tuple[str, ...]

    def path(self, data_dir: str) -> str:
        return paths.join(data_dir, f"{self.name}.parquet")

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return self.read_path(spark, self.path(data_dir))

    def read_path(self, spark: SparkSession, path: str) -> DataFrame:
        """Read `path` as JSON Lines or CSV based on its extension, defaulting to Parquet.

        A missing required column raises an error; other missing columns are filled with null.
        Columns are cast to their declared types.
        """
        # Text formats are read as strings, so that `12`, `"12"` and `n/a` use the same parser.
        match posixpath.splitext(path.rstrip("/"))[1]:
            case ".json":
                raw_df = _read_json_lines(spark, path, self.schema.names, self.required)
            case ".csv":
                raw_df = spark.read.csv(path, header=True, multiLine=True, escape='"')
                schemas.require_columns(raw_df.columns, self.required, path)
            case _:
                inferred = {
                    field.name.lower(): field
                    for field in spark.read.parquet(path).schema
                }
                schemas.require_columns(inferred, self.required, path)
                # The schema is inferred from one file, and other files may have more columns.
                read_schema = StructType(
                    [inferred.get(field.name, field) for field in self.schema]
                )
                raw_df = spark.read.schema(read_schema).parquet(path)
        return _conform_to_schema(raw_df, self.schema)

    def stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int
    ) -> DataFrame:
        """Read the table as a stream that processes each Parquet file once."""
        path = self.path(data_dir)
        if paths.is_file(spark, path):
            # The file source accepts a directory or a glob pattern, but not a plain file.
            path = paths.join(data_dir, f"{{{posixpath.basename(path)}}}")
        # By default, Spark ignores new files that are over a week older than the latest one.
        reader = spark.readStream.options(
            maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
        )
        return reader.schema(self.schema).parquet(path)


def _read_json_lines(
    spark: SparkSession, path: str, names: list[str], required: tuple[str, ...]
) -> DataFrame:
    """Read the given keys as strings, ignoring key case, without a schema inference pass."""
    record = from_json("value", "map<string, string>")
    df = spark.read.text(path).select(record.alias("record"))
    df = df.select(transform(map_keys("record"), lower), map_values("record"))
    df = df.toDF("keys", "values")
    # The scan for each required key stops at the first line that contains it.
    found_keys = [
        name for name in required if df.filter(array_contains("keys", name)).take(1)
    ]
    schemas.require_columns(found_keys, required, path)
    indices = {name: array_position("keys", name).cast("int") - 1 for name in names}
    return df.select(
        *(get("values", index).alias(name) for name, index in indices.items())
    )


def _conform_to_schema(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Cast to `target_schema`, filling missing columns with null and dropping extra ones."""
    source_types = {field.name.lower(): field.dataType for field in df.schema}

    def conform_column(field: StructField) -> Column | str:
        source_type = source_types.get(field.name)
        if source_type == field.dataType:
            return field.name
        value = lit(None) if source_type is None else col(field.name)
        if source_type == schemas.STRING and field.dataType in (
            schemas.INT,
            schemas.LONG,
        ):
            value = whole_number(value)
        return value.try_cast(field.dataType).alias(field.name)

    return df.select(*map(conform_column, target_schema))


PLAY_FEED = InputTable(
    "play_feed", schemas.FEED_SCHEMA, ("feed_row", *schemas.GAME_KEY, "isfieldgoal")
)
FEED_RESPONSES = InputTable(
    "feed_responses",
    schemas.RESPONSES_SCHEMA,
    ("response_id", *schemas.GAME_KEY, "attempt", "http_status", "body"),
)
GAME_LISTING = InputTable(
    "game_listing", schemas.LISTING_SCHEMA, ("game_id", "season_label", "season_type")
)
LANDED_PLAYS = InputTable(
    "landed_plays", schemas.PLAYS_SCHEMA, ("game_id", *schemas.ANALYSIS_COLUMNS)
)
GAME_FILES = InputTable(
    "game_files", schemas.FILE_ARCHIVE_SCHEMA, ("file_path", "file_bytes")
)
TEAMS = InputTable("teams", schemas.TEAMS_SCHEMA, ("team_id",))
PLAYERS = InputTable("players", schemas.PLAYERS_SCHEMA, ("person_id",))
CLOCK_SETTINGS = InputTable(
    "clock_settings",
    schemas.CLOCK_SETTINGS_SCHEMA,
    tuple(schemas.CLOCK_SETTINGS_SCHEMA.names),
)
