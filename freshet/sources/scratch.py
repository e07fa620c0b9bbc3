"""Checkpoints and intermediate tables on shared storage, which survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from freshet.sources.files import resolve_hadoop_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory.

    If none is configured, fall back to a temporary directory in local mode and raise otherwise.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="freshet-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Materialize `df` and truncate its lineage, so it can be reused without recomputation."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(df.sparkSession))
    return df.checkpoint()


class Workspace:
    """A scratch directory for one job's intermediate tables, under the checkpoint directory.

    As a context manager, it deletes its directory on exit, so nothing used after the ``with``
    block may depend on its tables.
    """

    def __init__(self, spark: SparkSession, prefix: str):
        self._spark = spark
        self._folder = new_scratch_path(spark, prefix)
        self._numbers = count()

    def table(self, df: DataFrame, *partition_by: str, **options) -> DataFrame:
        """Write `df` as Parquet and read it back, cleaning up its shuffle files.

        Prefer this to a checkpoint for iterative state. A checkpoint inherits its plan's size
        estimate, and each join multiplies the estimates, so they reach millions of digits after
        about twenty iterations. A file scan uses the actual file size instead.
        """
        path = f"{self._folder}/{next(self._numbers)}"
        writer = df.write.options(**{"compression": "zstd", **options})
        with setting(self._spark, _SHUFFLE_CLEANUP_KEY, "true"):
            writer.partitionBy(*partition_by).parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def union(self, schema: str) -> DataFrame:
        """Return the union of all tables written so far."""
        return self._spark.read.schema(schema).parquet(
            self._folder, recursiveFileLookup=True
        )

    def release(self) -> None:
        """Delete all tables written so far."""
        file_system, hadoop_path = resolve_hadoop_path(self._spark, self._folder)
        file_system.delete(hadoop_path, True)

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *exc_info) -> None:
        self.release()


def kept(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize `df` in its own directory, so it survives cleanup of its source workspace."""
    return Workspace(df.sparkSession, prefix).table(df)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark session config, restoring it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)
