"""Helpers for file paths shared by batch and streaming readers."""

from __future__ import annotations

from pyspark.sql import SparkSession


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` names a single file on the cluster's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def stream_path(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch. A folder is watched as it is; a single
    file becomes a pattern matching only that file, since a file stream
    watches folders."""
    if path.endswith("/") or not is_file(spark, path):
        return path
    return f"{path[:-1]}[{path[-1]}]"
