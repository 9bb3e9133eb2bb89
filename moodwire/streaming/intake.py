"""Take in landed post files continuously, and set aside those that don't fit the posts' schema."""

from __future__ import annotations

from shutil import copyfileobj

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodwire.schemas import POSTS
from moodwire.sources.posts import open_store, schema_faults

INTAKE = "path string, fault string, batch_id long"
FILE = "path string, modificationTime timestamp, length long, content binary"


def run_intake(spark: SparkSession, landing: str, root: str, checkpoint: str, trigger: str | None = "availableNow",
               max_files_per_trigger: int = 1000) -> StreamingQuery:
    """Start taking in the Parquet files that land in ``landing``.

    Rows of fitting files go to ``root``/posts. Unfit ones are copied unchanged to ``root``/unfit, whole even
    if some rows could be read, and the job goes on. ``root``/files lists every file with its fault, if any.
    A file is known by its name, so a mended file must land under a new one. Each micro-batch replaces its own writes when it runs
    again. Tie one ``root`` to one ``checkpoint``.
    """
    def set_aside(path: str, batch_id: int) -> None:
        store, source = open_store(path)
        target_store, target = open_store(f"{unfit}/{batch_id}-{path.rsplit('/', 1)[-1]}")
        target_store.create_dir(target.rpartition("/")[0])
        with store.open_input_stream(source, compression=None) as data, target_store.open_output_stream(target, compression=None) as out:
            copyfileobj(data, out)

    def take_in(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        told = f"{root}/files/batch_id={batch_id}"
        schema_faults(batch.select("path")).write.mode("overwrite").parquet(told)
        files = session.read.schema("path string, fault string").parquet(told).collect()  # at most max_files_per_trigger
        for bad in (f["path"] for f in files if f["fault"]):
            set_aside(bad, batch_id)
        good = [f["path"] for f in files if not f["fault"]]
        rows = session.read.schema(POSTS).parquet(*good) if good else session.createDataFrame([], POSTS)
        rows.write.mode("overwrite").parquet(f"{root}/posts/batch_id={batch_id}")

    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/unfit")
    unfit = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(jvm_path).toString()
    # Without their content, only the files' names are read here.
    names = (spark.readStream.format("binaryFile").schema(FILE).option("pathGlobFilter", "*.parquet")
             .option("maxFilesPerTrigger", max_files_per_trigger).load(landing).select("path"))
    writer = names.writeStream.option("checkpointLocation", checkpoint).foreachBatch(take_in)
    return (writer.trigger(availableNow=True) if trigger in (None, "availableNow") else writer.trigger(processingTime=trigger)).start()


def read_intake(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The posts taken in, and all files seen: path, fault (null for fitting ones), batch_id."""
    return (spark.read.schema(POSTS).parquet(f"{root}/posts").select(*POSTS.fieldNames()),
            spark.read.schema(INTAKE).parquet(f"{root}/files").withColumn("fault", F.nullif("fault", F.lit(""))))
