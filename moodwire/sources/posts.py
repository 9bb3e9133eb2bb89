"""The landed post feed."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import DataType, TimestampNTZType, TimestampType

from moodwire.schemas import POSTS
from moodwire.sources.files import stream_path

FEW_FILES = 64
"""Up to so many files are checked without a Spark job."""


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a full path as Spark writes it, and the path in it."""
    scheme, _, rest = path.partition(":")
    return fs.FileSystem.from_uri({"file": f"file:///{rest.lstrip('/')}", "s3a": f"s3:{rest}"}.get(scheme, path))


def schema_fault(path: str) -> str:
    """Why a Parquet file doesn't fit the posts' schema, from its footer; empty if it fits. Spark itself
    reads a missing column as nulls."""
    store, inner = open_store(path)
    try:
        with store.open_input_file(inner) as source:
            found = {f.name: f.dataType for f in from_arrow_schema(pq.read_schema(source))}
    except pa.ArrowInvalid as err:
        return f"can't be read: {str(err).splitlines()[0]}"
    wrong = [f.name for f in POSTS if found.get(f.name) != f.dataType and not _timestamps(found.get(f.name), f.dataType)]
    return f"does not fit the posts' schema: {', '.join(wrong)}" if wrong else ""


def schema_faults(files: DataFrame) -> DataFrame:
    """``files`` (path) with the fault of each, found in tasks: path, fault."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = batch.column("path").to_pylist()
            with ThreadPoolExecutor(8) as pool:
                yield pa.RecordBatch.from_pydict({"path": paths, "fault": pa.array(pool.map(schema_fault, paths), pa.string())})

    return files.select("path").mapInArrow(check, "path string, fault string")


def check_files(spark: SparkSession, path: str) -> None:
    """Raise an error naming a Parquet file under ``path`` that does not fit the posts' schema."""
    files = spark.read.schema(POSTS).parquet(path).inputFiles()
    if len(files) <= FEW_FILES:
        with ThreadPoolExecutor(16) as pool:
            bad = next(((file, fault) for file, fault in zip(files, pool.map(schema_fault, files)) if fault), None)
    else:
        listed = spark.createDataFrame([(file,) for file in files], "path string").repartition(-(-len(files) // FEW_FILES))
        bad = schema_faults(listed).filter("fault != ''").first()
    if bad:
        raise ValueError(" ".join(bad))


def _timestamps(*kinds: DataType | None) -> bool:
    return all(isinstance(kind, (TimestampType, TimestampNTZType)) for kind in kinds)


def read_posts(spark: SparkSession, path: str, streaming: bool = False, fmt: str = "parquet",
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed posts with the declared schema, as a batch or a stream.

    The schema is applied, never inferred; rows, repeats and nulls are kept
    as landed. Parquet files that lack a column or hold another type fail the
    read; for a stream, those present when it is set up. JSON files are read in
    FAILFAST mode for the same reason.
    """
    if fmt == "parquet":
        check_files(spark, path)
    if streaming:
        reader = spark.readStream.schema(POSTS)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        path = stream_path(spark, path)
    else:
        reader = spark.read.schema(POSTS)
    if fmt == "json":
        reader = reader.option("mode", "FAILFAST")
    return reader.format(fmt).load(path).select(*POSTS.fieldNames())
