"""File system helpers for driver-side listing and for task I/O where no Spark format applies."""

import re
from os.path import abspath

from pyarrow import fs
from pyspark.sql import SparkSession


def resolve_arrow_path(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style location to an Arrow file system and path.

    A location without a scheme, or with ``file:``, must be mounted on every executor.
    """
    if re.match(r"file:|[^:]*(/|$)", location):
        return fs.LocalFileSystem(), abspath(re.sub(r"^file:(//)?", "", location))
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", location))


def resolve_hadoop_path(spark: SparkSession, location: str):
    """Resolve any location that Spark can read to a Hadoop file system and path."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def glob_paths(spark: SparkSession, base_dir: str, pattern: str) -> list[str]:
    """Return the paths that match `pattern`, relative to `base_dir`."""
    file_system, glob_path = resolve_hadoop_path(spark, f"{base_dir}/{pattern}")
    paths = [
        status.getPath().toString()
        for status in file_system.globStatus(glob_path) or []
    ]
    return ["/".join(path.split("/")[-1 - pattern.count("/") :]) for path in paths]
