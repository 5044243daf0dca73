"""File utilities for any file system available through Spark's Hadoop configuration."""

import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def join(folder: str, *parts: str) -> str:
    return "/".join([str(folder).rstrip("/"), *parts])


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects, which PySpark has no public API for."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def to_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, which resolves the same way on every node."""
    filesystem, hadoop_path = resolve(spark, path)
    return filesystem.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = resolve(spark, path)
    return filesystem.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = resolve(spark, path)
    return filesystem.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a small directory, or an empty list if it does not exist."""
    filesystem, hadoop_path = resolve(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in filesystem.listStatus(hadoop_path)
    )


def read_text(spark: SparkSession, path: str) -> str:
    filesystem, hadoop_path = resolve(spark, path)
    with closing(filesystem.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode("utf-8")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a UTF-8 file, creating parent directories as needed."""
    filesystem, hadoop_path = resolve(spark, path)
    with closing(filesystem.create(hadoop_path)) as stream:
        stream.write(bytearray(text.encode("utf-8")))


def create_text_file_atomically(spark: SparkSession, path: str, text: str) -> bool:
    """Create a text file atomically via a temp file. Return False if it already exists."""
    filesystem, hadoop_path = resolve(spark, path)
    if filesystem.exists(hadoop_path):
        return False
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    write_text(spark, temp_path, text)
    return filesystem.rename(resolve(spark, temp_path)[1], hadoop_path)
