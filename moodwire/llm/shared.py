"""Files in the folder that all executors share."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from moodwire.session import work_dir


def share_file(spark: SparkSession, name: str, data: bytes) -> str:
    """Write `data` under a new path in the shared folder. Returns the path, which
    `SparkContext.addFile` can have every executor fetch, new executors included."""
    path = f"{work_dir(spark, 'files')}/{name}"
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target)
    out.write(bytearray(data))
    out.close()
    return path


def ship_package(spark: SparkSession) -> None:
    """Let executors import this library, also where it is installed on the driver only."""
    if "moodwire.zip" not in spark.sparkContext._python_includes:
        package, archive = Path(__file__).resolve().parents[1], io.BytesIO()
        with zipfile.ZipFile(archive, "w") as packed:
            for source in sorted(package.rglob("*.py")):
                packed.write(source, source.relative_to(package.parent))
        spark.sparkContext.addPyFile(share_file(spark, "moodwire.zip", archive.getvalue()))


def store_path(spark: SparkSession, path: str) -> str:
    """`path` in a form that `pyarrow.fs` opens in every executor: with the scheme that the cluster's
    default file system gives it. Raises ValueError for stores that pyarrow can't open."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    full = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(target).toString()
    scheme, _, rest = full.partition(":")
    full = {"file": f"file:///{rest.lstrip('/')}", "s3a": f"s3:{rest}", "s3n": f"s3:{rest}"}.get(scheme, full)
    try:
        fs.FileSystem.from_uri(full)
    except (pa.ArrowInvalid, pa.ArrowNotImplementedError) as err:
        raise ValueError(f"files under {path} can't be opened outside Spark; set spark.checkpoint.dir to a folder that pyarrow.fs supports") from err
    return full
