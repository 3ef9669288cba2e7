"""Session helpers: the shared checkpoint folder and reliable lineage cuts."""

from __future__ import annotations

import atexit
import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
WAREHOUSE_CONF = "spark.sql.warehouse.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables.

    It is the one that ``spark.checkpoint.dir`` names, else the one set on the
    context, else a folder in the session's warehouse.  None of them is local
    to a machine on a cluster, so tables survive the loss of an executor.
    """
    named = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    return named or spark.sparkContext.getCheckpointDir() or os.path.join(spark.conf.get(WAREHOUSE_CONF), "_checkpoints")


def shared_scratch(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that this module made."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(target, True)


def _remove_at_exit(spark: SparkSession, path: str) -> None:
    try:
        _remove(spark, path)
    except (Py4JError, OSError, AttributeError):  # the JVM has ended before this process
        pass


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a Parquet table in the shared checkpoint folder and
    read it back, cutting its lineage.

    Columnar files are smaller and faster to write and read than serialized
    rows, and a lost executor rereads them instead of recomputing the plan.
    The table stays as long as this process, because results may read it.
    """
    path = shared_scratch(df.sparkSession, "lineage")
    atexit.register(_remove_at_exit, df.sparkSession, path)
    return _stored(df, path)


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Settings that hold for what runs inside the block; afterwards the session has its own again."""
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yields a function like ``reliable_checkpoint`` whose tables go when the block ends.

    What the block returns must not read them.
    """
    folder = shared_scratch(spark, "scratch")
    count = iter(range(1 << 62))
    try:
        yield lambda df: _stored(df, os.path.join(folder, str(next(count))))
    finally:
        _remove(spark, folder)
