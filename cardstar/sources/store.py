"""Small files in any folder that Spark can reach, local or remote."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _at(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it takes it."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), target


def exists(spark: SparkSession, path: str) -> bool:
    system, target = _at(spark, path)
    return system.exists(target)


def is_file(spark: SparkSession, path: str) -> bool:
    system, target = _at(spark, path)
    return system.exists(target) and system.getFileStatus(target).isFile()


def full_path(spark: SparkSession, path: str) -> str:
    """``path`` with its file system and no relative part, so that it can be read from anywhere."""
    system, target = _at(spark, path)
    return system.makeQualified(target).toString()


def names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``; none if it is missing."""
    system, target = _at(spark, folder)
    return sorted(entry.getPath().getName() for entry in system.listStatus(target)) if system.exists(target) else []


def create(spark: SparkSession, path: str) -> bool:
    """Make an empty file and tell whether it is new.  It is there at once or not at all."""
    system, target = _at(spark, path)
    return system.createNewFile(target)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new file; an existing one is an error."""
    system, target = _at(spark, path)
    out = system.create(target, False)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    system, target = _at(spark, path)
    stream = system.open(target)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
