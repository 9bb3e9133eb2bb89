"""The stored tables under one root folder.

=========================  ===============================  =====================
table                      layout                           write
=========================  ===============================  =====================
keyword_sentiment          partitioned by day, batch_id     upsert per batch
current_keyword_sentiment  one folder                       replaced whole
tweet_text                 partitioned by day, batch_id     upsert per batch
rejects                    partitioned by batch_id          per batch
log_records                partitioned by day, batch_id     per batch, continuous job only
deleted_posts              one folder                       appended
keyword_hours              partitioned by day               once per expired day
expired                    one folder                       appended
=========================  ===============================  =====================

Parquet has no MERGE, so an upsert writes the batch's rows under their own
``(day, batch_id)`` partitions with dynamic partition overwrite: a retried
batch replaces exactly its own earlier write. Readers resolve the latest row
per key.

Series rows of many batches written at once share one partition a day, since a
folder for each batch takes far longer to write than its few rows. Such partitions
are listed in ``<table>_mixed``. A batch written again takes the place of its rows
there too.

Compaction and deletion never touch files that others may be reading. They add
files with the rows that remain, and then list the files that these replace in
``<table>_replaced``, in one write of one file; readers leave listed files out.
So batches written meanwhile stay, and a job stopped at any point has either
changed nothing or is complete. Listed files are emptied by the next compaction,
or at once by a deletion.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from moodwire.functions.time import batch_time, day_key
from moodwire.operators.aggregate import resolve_archive, resolve_series, series_rows
from moodwire.operators.log import KEYS, numeric_id
from moodwire.schemas import ARCHIVE, ARCHIVE_COLUMNS, CURRENT, HOURS, RECORDS, REJECTS, SERIES

SERIES_TABLE = "keyword_sentiment"
CURRENT_TABLE = "current_keyword_sentiment"
ARCHIVE_TABLE = "tweet_text"
REJECTS_TABLE = "rejects"
RECORDS_TABLE = "log_records"
DELETED_TABLE = "deleted_posts"
HOURS_TABLE = "keyword_hours"
EXPIRED_TABLE = "expired"
# Schema, partition columns, and a column that every row has: emptied partitions keep one row of nulls.
_LAYOUT = {
    SERIES_TABLE: (SERIES, ["day", "batch_id"], "timestamp"),
    CURRENT_TABLE: (CURRENT, [], None),
    ARCHIVE_TABLE: (ARCHIVE, ["day", "batch_id"], "id"),
    REJECTS_TABLE: (REJECTS, ["batch_id"], "topic"),
    RECORDS_TABLE: (RECORDS, ["day", "batch_id"], "topic"),
}
_NAMED = [SERIES_TABLE, CURRENT_TABLE, ARCHIVE_TABLE, REJECTS_TABLE]
_NO_DAY = "0"
_REPLACED = "file string"
_MIXED = "run long"
# A file's path inside its table: partition folders and name.
_FILE = "substring_index(_metadata.file_path, '/', -{})"


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)


def _stored_schema(table: str) -> StructType:
    """The schema of a table's files: rows moved by a compaction keep the batch that wrote them in ``written``."""
    schema, parts, _ = _LAYOUT[table]
    return StructType([*schema.fields, StructField("written", LongType())]) if parts else schema


def _replaced_path(root: str, table: str) -> str:
    return table_path(root, f"{table}_replaced")


def _replaced(spark: SparkSession, root: str, table: str) -> set[str]:
    """The table's files that others have replaced, as paths inside the table."""
    path = _replaced_path(root, table)
    return {r["file"] for r in spark.read.schema(_REPLACED).parquet(path).toLocalIterator()} if _exists(spark, path) else set()


def _mixed_path(root: str, table: str) -> str:
    return table_path(root, f"{table}_mixed")


def _mixed(spark: SparkSession, root: str, table: str) -> set[str]:
    """The partition folders in which rows of many batches are stored as they were written."""
    path = _mixed_path(root, table)
    return {f"batch_id={r['run']}" for r in spark.read.schema(_MIXED).parquet(path).toLocalIterator()} if _exists(spark, path) else set()


def _inner_path(table: str, file: str) -> str:
    return "/".join(file.split("/")[-len(_LAYOUT[table][1]) - 1:])


def _files(spark: SparkSession, table: str, root: str, days: list[str] | None = None, all_files: bool = False) -> DataFrame | None:
    """The files of a table, or of some of its days, that others haven't replaced, as they are; None if there are none."""
    path, reader = table_path(root, table), spark.read.schema(_stored_schema(table))
    found = [p for p in ([path] if days is None else [f"{path}/day={day}" for day in days]) if _exists(spark, p)]
    stored = reader.option("basePath", path).parquet(*found) if found else None
    replaced = set() if all_files or stored is None else _replaced(spark, root, table)
    if replaced:
        # Replaced files aren't opened at all, since they may be emptied at any time.
        live = [file for file in stored.inputFiles() if _inner_path(table, file) not in replaced]
        stored = reader.option("basePath", path).parquet(*live) if live else None
    return stored


def _live(table: str, stored: DataFrame, *more: str) -> DataFrame:
    """The rows of ``stored`` files; ``more`` may name ``_file``, the file each is in."""
    schema, parts, always = _LAYOUT[table]
    if not parts:
        return stored
    return stored.withColumn("_file", F.expr(_FILE.format(len(parts) + 1))).filter(F.col(always).isNotNull()).select(
        *(F.coalesce("written", "batch_id").alias("batch_id") if name == "batch_id" else name for name in schema.fieldNames()), *more)


def _read(spark: SparkSession, table: str, root: str, days: list[str] | None = None) -> DataFrame:
    """A stored table, or some days of it, with its declared schema; empty if never written."""
    stored = _files(spark, table, root, days)
    return spark.createDataFrame([], _LAYOUT[table][0]) if stored is None else _live(table, stored)


def latest_day(spark: SparkSession, root: str) -> str | None:
    """The newest day for which the series has rows."""
    for day in reversed(stored_days(spark, root)):
        if not _read(spark, SERIES_TABLE, root, [day]).isEmpty():
            return day
    return None


def ensure_tables(spark: SparkSession, root: str) -> None:
    """Create the named tables, empty, where they are absent; safe to repeat.

    A table always has at least one file, if without rows, so that SQL can name it before the first write.
    """
    for table in _NAMED:
        _, parts, _ = _LAYOUT[table]
        first = "/".join([table_path(root, table), *(f"{part}={_NO_DAY}" for part in parts)])
        if not _exists(spark, first):
            spark.createDataFrame([], StructType([f for f in _stored_schema(table) if f.name not in parts])).write.mode("ignore").parquet(first)
        if parts and not _exists(spark, _replaced_path(root, table)):
            spark.createDataFrame([], _REPLACED).write.mode("ignore").parquet(_replaced_path(root, table))


_VIEW_SQL = {
    SERIES_TABLE: """SELECT keyword, day, timestamp, max_by(sentiment, batch_id) AS sentiment,
        max_by(weighted, batch_id) AS weighted, max_by(count, batch_id) AS count FROM {rows} GROUP BY keyword, day, timestamp""",
    CURRENT_TABLE: "SELECT keyword, sentiment, weighted, count FROM {rows}",
    ARCHIVE_TABLE: """SELECT day, latest.timestamp, id, latest.keyword, latest.text FROM (
        SELECT day, id, max(struct(timestamp, keyword, text)) AS latest FROM {rows} GROUP BY day, id)""",
    REJECTS_TABLE: """SELECT DISTINCT key, value, topic, partition, offset, arrival FROM {rows}""",
}
_VIEW_COMMENT = "Stored table at its latest state"


def register_tables(spark: SparkSession, root: str, namespace: str = "sentiment") -> None:
    """Name the stored tables of ``root`` in the session catalog under ``namespace``.

    Each name is a view that holds every key once, as last written, and follows the table from
    its first write on. A view made here before is pointed at ``root``; any other table or view of that name is
    left alone and raises an error.
    """
    ensure_tables(spark, root)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")
    for table in _NAMED:
        schema, parts, always = _LAYOUT[table]
        name = f"`{namespace}`.`{table}`"
        if spark.catalog.tableExists(f"{namespace}.{table}"):
            about = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
            if about.get("Type") != "VIEW" or about.get("Comment") != _VIEW_COMMENT:
                raise ValueError(f"{namespace}.{table} exists and was not registered by this library")
        # Partition values are read from folder names, whose types Spark guesses.
        values = {f.name: f"CAST(`{f.name}` AS {f.dataType.simpleString()})" for f in schema.fields}
        live = ""
        if parts:
            values["batch_id"] = "coalesce(written, batch_id)"
            live = f" WHERE {always} IS NOT NULL AND {_FILE.format(len(parts) + 1)} NOT IN (SELECT file FROM parquet.`{_replaced_path(root, table)}`)"
        typed = ", ".join(f"{value} AS `{column}`" for column, value in values.items())
        rows = f"(SELECT {typed} FROM parquet.`{table_path(root, table)}`{live})"
        spark.sql(f"CREATE OR REPLACE VIEW {name} COMMENT '{_VIEW_COMMENT}' AS {_VIEW_SQL[table].format(rows=rows)}")


def list_tables(spark: SparkSession, namespace: str = "sentiment") -> DataFrame:
    """The stored tables named in ``namespace``: namespace, tableName, the number of
    rows, and the newest day for tables kept by day."""
    found = {r["tableName"] for r in spark.sql(f"SHOW TABLES IN `{namespace}`").filter("NOT isTemporary").collect()}
    counts = [spark.table(f"{namespace}.{table}").agg(
        F.count("*").alias("rows"), (F.max("day") if "day" in parts else F.lit(None).cast("string")).alias("newestDay")).select(
            F.lit(namespace).alias("namespace"), F.lit(table).alias("tableName"), "rows", "newestDay")
        for table, (_, parts, _) in _LAYOUT.items() if table in found]
    return reduce(DataFrame.unionByName, counts)


def query_table(spark: SparkSession, root: str, table: str, sql: str, view: str | None = None) -> DataFrame:
    """Answer ``sql`` over a stored table resolved to its latest state, named as ``view``.

    Filters in ``sql`` on the partition columns prune the folders read.
    """
    readers = {SERIES_TABLE: read_series, CURRENT_TABLE: read_current, ARCHIVE_TABLE: read_archive,
               REJECTS_TABLE: read_rejects}
    readers[table](spark, root).createOrReplaceTempView(view or table)
    return spark.sql(sql)


def _upsert(rows: DataFrame, root: str, table: str, mode: str = "overwrite") -> None:
    # Dealt out by partition folder, large ones split: the number of files follows the data's size.
    _, parts, _ = _LAYOUT[table]
    stored = rows if "written" in rows.columns else rows.withColumn("written", F.lit(None).cast("long"))
    (stored.select(*_stored_schema(table).fieldNames()).hint("rebalance", *parts).write.mode(mode)
     .option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(table_path(root, table)))


def _append(rows: DataFrame, root: str, table: str, mixed: bool = False) -> int:
    """Add rows of any batches in a partition of their own, and return its number. ``mixed``: not compacted yet."""
    run = -(uuid.uuid4().int >> 66)  # below all batches
    if mixed:
        rows.sparkSession.createDataFrame([(run,)], _MIXED).coalesce(1).write.mode("append").parquet(_mixed_path(root, table))
    _upsert(rows.withColumns({"written": F.col("batch_id"), "batch_id": F.lit(run).cast("long")}), root, table, "append")
    return run


def _list_replaced(spark: SparkSession, root: str, table: str, names: list[str]) -> None:
    spark.createDataFrame([(name,) for name in names], _REPLACED).coalesce(1).write.mode("append").parquet(_replaced_path(root, table))


def _drop_earlier(spark: SparkSession, root: str, table: str, partition: int) -> None:
    """Let the rows just written to ``partition`` take the place of all that their batches wrote before on the same days."""
    folder, parts = f"batch_id={partition}", ["day", "batch_id"]
    days = [day for day in stored_days(spark, root, table) if _exists(spark, f"{table_path(root, table)}/day={day}/{folder}")]
    stored = _files(spark, table, root, days)
    if stored is None or all(f"/{folder}/" in file for file in stored.inputFiles()):
        return
    rows, new = _live(table, stored, "_file"), F.col("_file").contains(f"/{folder}/")
    batches, earlier = rows.filter(new).select(*parts).distinct(), rows.filter(~new)
    names = [r["_file"] for r in earlier.join(batches, parts, "left_semi").select("_file").distinct().collect()]
    if names:
        held = spark.createDataFrame([(name,) for name in names], "_file string")
        _append(earlier.join(held, "_file", "left_semi").join(batches, parts, "left_anti"), root, table, mixed=True)
        _list_replaced(spark, root, table, names)


def _with_batch(rows: DataFrame, batch_id: int | None) -> DataFrame:
    if batch_id is None:
        if "batch_id" not in rows.columns:
            raise ValueError("rows need a batch_id column or a batch_id argument")
        return rows
    return rows.withColumn("batch_id", F.lit(batch_id).cast("long"))


def _arrival_day() -> Column:
    return day_key(batch_time(F.col("arrival")))


def _unexpired(rows: DataFrame, root: str, day: Column | None = None) -> DataFrame:
    """``rows`` without those of expired days."""
    spark, path = rows.sparkSession, table_path(root, EXPIRED_TABLE)
    if not _exists(spark, path):
        return rows
    first = spark.read.schema("first_kept string").parquet(path).agg(F.max("first_kept")).first()[0]
    return rows.filter((F.col("day") if day is None else day) >= F.lit(first))


def upsert_series(agg: DataFrame, root: str, batch_id: int | None = None) -> None:
    """Store minute aggregates by day: those of one batch, ``batch_id``, or of all that the column batch_id names.

    Rows repeated within one batch are stored once. Readers see the row of
    the largest batch_id per (keyword, day, timestamp). A batch written again replaces its
    earlier rows; if that is interrupted, write it once more.
    """
    spark, rows = agg.sparkSession, _with_batch(agg, batch_id)
    stored = _unexpired(series_rows(rows, F.col("batch_id").cast("long").alias("batch_id")), root)
    stored = stored.dropDuplicates(["keyword", "timestamp", "batch_id"])
    if batch_id is None:
        _drop_earlier(spark, root, SERIES_TABLE, _append(stored, root, SERIES_TABLE, mixed=True))
        return
    _upsert(stored, root, SERIES_TABLE)
    if _exists(spark, _mixed_path(root, SERIES_TABLE)):
        _drop_earlier(spark, root, SERIES_TABLE, batch_id)


def read_series_batches(spark: SparkSession, root: str) -> DataFrame:
    """The series as stored, every batch's rows: the series columns and batch_id."""
    return _read(spark, SERIES_TABLE, root).select(*SERIES.fieldNames())


def read_latest_day(spark: SparkSession, root: str) -> DataFrame:
    """The resolved series of the newest stored day only; the newest minute is in it."""
    day = latest_day(spark, root)
    if day is None:
        return resolve_series(spark.createDataFrame([], SERIES))
    return resolve_series(_read(spark, SERIES_TABLE, root, [day]).select(*SERIES.fieldNames()))


def read_series(spark: SparkSession, root: str) -> DataFrame:
    """The series resolved to its latest state."""
    return resolve_series(read_series_batches(spark, root))


def replace_current(snapshot: DataFrame, root: str) -> None:
    """Replace the whole snapshot table, also with an empty snapshot."""
    rows = snapshot.select("keyword", F.col("sentiment").cast(SERIES["sentiment"].dataType),
                           F.col("weighted").cast(SERIES["weighted"].dataType), F.col("count").cast("int"))
    rows.write.mode("overwrite").parquet(table_path(root, CURRENT_TABLE))


def read_current(spark: SparkSession, root: str) -> DataFrame:
    return _read(spark, CURRENT_TABLE, root)


def upsert_archive(rows: DataFrame, root: str, batch_id: int | None = None) -> None:
    """Store archive rows (day, timestamp, id, keyword, text) under (day, batch_id).

    Repeated posts are stored as they come: readers resolve one row per (day, id)
    and ``compact_archive`` stores each post once per day.
    Writing the same batch again replaces its own partitions.
    """
    rows = _unexpired(_with_batch(rows, batch_id), root)
    _upsert(rows.withColumn("batch_id", F.col("batch_id").cast("long")), root, ARCHIVE_TABLE)


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """The archive resolved to one row per (day, id)."""
    return resolve_archive(_read(spark, ARCHIVE_TABLE, root)).select(*ARCHIVE_COLUMNS)


def read_archive_rows(spark: SparkSession, root: str, days: list[str]) -> DataFrame:
    """Some days of the archive as stored, repeated posts included."""
    return _read(spark, ARCHIVE_TABLE, root, days)


def archive_files(spark: SparkSession, root: str) -> dict[str, list[str]]:
    """The archive's files by day, as paths inside the table, without those that others have replaced."""
    stored, found = _files(spark, ARCHIVE_TABLE, root), {}
    for file in stored.inputFiles() if stored is not None else []:
        inner = _inner_path(ARCHIVE_TABLE, file)
        found.setdefault(inner.split("/")[0].removeprefix("day="), []).append(inner)
    found.pop(_NO_DAY, None)
    return found


def write_rejects(rejects: DataFrame, root: str, batch_id: int | None = None) -> None:
    """Store rejected records under their batch_id partition."""
    _upsert(_unexpired(_with_batch(rejects, batch_id), root, _arrival_day()), root, REJECTS_TABLE)


def read_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Rejected records, each once: key, value, topic, partition, offset, arrival."""
    return _read(spark, REJECTS_TABLE, root).select("key", "value", "topic", "partition", "offset", "arrival").distinct()


def write_records(records: DataFrame, root: str, batch_id: int) -> None:
    """Store decoded records under (day, batch_id), for minutes to be worked out again when more arrive."""
    _upsert(_unexpired(_with_batch(records, batch_id), root), root, RECORDS_TABLE)


def read_records(spark: SparkSession, root: str, days: list[str]) -> DataFrame:
    """The decoded records of some days, repeated deliveries included."""
    return _read(spark, RECORDS_TABLE, root, days)


def restate_day(day_rows: DataFrame, root: str, day: str, batch_id: int) -> None:
    """Replace one day of the series with ``day_rows``, leaving other days as they are.

    The day's partition folder is overwritten as a whole; rows of other days
    in ``day_rows`` are ignored.
    """
    rows = _unexpired(day_rows.filter(F.col("day") == F.lit(day)), root)
    rows = series_rows(rows, F.lit(batch_id).cast("long").alias("batch_id")).drop("day").withColumn("written", F.lit(None).cast("long"))
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("batch_id").parquet(f"{table_path(root, SERIES_TABLE)}/day={day}"))


def stored_days(spark: SparkSession, root: str, table: str = SERIES_TABLE) -> list[str]:
    """The ``day`` partitions of a stored table, from the folder listing."""
    path = table_path(root, table)
    if not _exists(spark, path):
        return []
    fs, hpath = _fs(spark, path)
    names = [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()]
    return sorted({name[4:] for name in names if name.startswith("day=")} - {_NO_DAY})


def _resolved(table: str, rows: DataFrame) -> DataFrame:
    """Stored rows, each key once, under the batch that wrote the row."""
    if table == SERIES_TABLE:
        return resolve_series(rows, keep_batch=True)
    if table == ARCHIVE_TABLE:
        latest = F.max(F.struct("timestamp", "keyword", "text", "batch_id")).alias("_w")
        return rows.groupBy("day", "id").agg(latest).select("_w.timestamp", "id", "_w.keyword", "_w.text", "day", "_w.batch_id")
    return rows.dropDuplicates(KEYS)


def _replace(spark: SparkSession, root: str, table: str, change: Callable[[DataFrame], DataFrame], days: list[str] | None = None,
             least: int = 1) -> None:
    """Let what ``change`` makes of a table's rows, or of some days', take the place of the files that hold
    them, if there are at least so many files or some are mixed."""
    stored = _files(spark, table, root, days)
    if stored is None:
        return
    files = _live(table, stored, "_file").select("_file").distinct()
    names = [r["_file"] for r in files.collect()]  # Spark's driver lists these files in any case
    if len(names) < least and _mixed(spark, root, table).isdisjoint(name.split("/")[-2] for name in names):
        return
    _append(change(_live(table, stored)), root, table)
    _list_replaced(spark, root, table, names)


def _empty_replaced(spark: SparkSession, root: str, table: str) -> None:
    """Overwrite the partitions that hold replaced files only with a row of nulls each."""
    gone = _replaced(spark, root, table)
    if not gone:
        return
    (schema, parts, _), held = _LAYOUT[table], {}
    for file in _files(spark, table, root, all_files=True).inputFiles():
        inner = _inner_path(table, file)
        held.setdefault(tuple(folder.split("=", 1)[1] for folder in inner.split("/")[:-1]), set()).add(inner)
    emptied = [part for part, names in held.items() if names <= gone]
    if emptied:
        values = spark.createDataFrame(emptied, ", ".join(f"{part} string" for part in parts))
        _upsert(values.select(*((F.col(f.name) if f.name in parts else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema)), root, table)


def _compact(spark: SparkSession, root: str, table: str, days: list[str] | None) -> None:
    _empty_replaced(spark, root, table)
    days = stored_days(spark, root, table) if days is None else days
    _replace(spark, root, table, lambda rows: _resolved(table, rows), days, len(days) + 1)


def compact_series(spark: SparkSession, root: str, days: list[str] | None = None) -> None:
    """Rewrite the series so each (keyword, day, timestamp) is stored once,
    under the batch that last wrote it. Compacting again changes nothing.

    The days given, else all. Batches may be written and queries run meanwhile: queries
    started before this compaction should have ended when the next one begins.
    """
    _compact(spark, root, SERIES_TABLE, days)


def compact_archive(spark: SparkSession, root: str, days: list[str] | None = None) -> None:
    """Rewrite the archive so each post is stored once per day, under the batch
    that wrote the row kept. Readers see the same rows before and after. Days and
    running jobs as in ``compact_series``."""
    _compact(spark, root, ARCHIVE_TABLE, days)


def compact_records(spark: SparkSession, root: str, days: list[str] | None = None) -> None:
    """Rewrite the decoded records of the continuous job so each is stored once. Days and
    running jobs as in ``compact_series``."""
    _compact(spark, root, RECORDS_TABLE, days)


def read_deleted(spark: SparkSession, root: str) -> DataFrame | None:
    """The ids (long) of deleted posts; None if there never were any."""
    path = table_path(root, DELETED_TABLE)
    return spark.read.schema("id long").parquet(path).distinct() if _exists(spark, path) else None


def without_deleted(rows: DataFrame, root: str, post_id: Column) -> DataFrame:
    """``rows`` without those of deleted posts. Rows without a numeric id always stay."""
    deleted = read_deleted(rows.sparkSession, root)
    return rows if deleted is None else rows.join(deleted.withColumnRenamed("id", "_deleted"), post_id == F.col("_deleted"), "left_anti")


def delete_posts(spark: SparkSession, root: str, ids: DataFrame, touched: DataFrame, restated: DataFrame) -> None:
    """Record the deletion of posts (``ids``: id), erase them from all tables, and let the minutes
    ``restated`` take the place of the ``touched`` ones (day, timestamp) in the series.

    No text of a deleted post stays in the stored files. Hours of expired days still count them. Stop jobs that write to ``root`` first. If this
    is interrupted, run it again.
    """
    ids.select(F.col("id").cast("long")).dropna().distinct().write.mode("append").parquet(table_path(root, DELETED_TABLE))
    for table, post_id in ((ARCHIVE_TABLE, F.col("id")), (REJECTS_TABLE, numeric_id(F.col("key"))), (RECORDS_TABLE, numeric_id(F.col("key")))):
        _replace(spark, root, table, lambda rows, post_id=post_id: without_deleted(rows, root, post_id))
        _empty_replaced(spark, root, table)

    def restate(rows: DataFrame) -> DataFrame:
        newest = rows.agg(F.max("batch_id")).first()[0] or 0
        kept = rows.join(touched.select("timestamp").distinct(), "timestamp", "left_anti")
        return kept.unionByName(series_rows(_unexpired(restated, root), F.lit(newest).cast("long").alias("batch_id")))

    _replace(spark, root, SERIES_TABLE, restate, [r["day"] for r in touched.select("day").distinct().collect()])
    _empty_replaced(spark, root, SERIES_TABLE)


def change_keywords(spark: SparkSession, root: str, kept: DataFrame, added: DataFrame) -> None:
    """Keep the series' minutes of the keywords in ``kept`` only, and add the minutes ``added``, in one step."""
    ensure_tables(spark, root)

    def change(rows: DataFrame) -> DataFrame:
        newest = rows.agg(F.max("batch_id")).first()[0] or 0
        return rows.join(kept, "keyword", "left_semi").select(*SERIES.fieldNames()).unionByName(
            series_rows(_unexpired(added, root), F.lit(newest).cast("long").alias("batch_id")))

    _replace(spark, root, SERIES_TABLE, change, least=0)


def expire(spark: SparkSession, root: str, first: str, hours: DataFrame) -> None:
    """Let ``hours`` take the place of the minutes before the day ``first``, and erase all other rows of those days.

    The day is recorded, and rows of earlier days are left out of all later writes.
    """
    (hours.select(*HOURS.fieldNames()).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(table_path(root, HOURS_TABLE)))
    spark.createDataFrame([(first,)], "first_kept string").coalesce(1).write.mode("append").parquet(table_path(root, EXPIRED_TABLE))
    for table in (SERIES_TABLE, ARCHIVE_TABLE, RECORDS_TABLE):
        _replace(spark, root, table, lambda rows: rows.filter(F.lit(False)), [day for day in stored_days(spark, root, table) if day < first])
        _empty_replaced(spark, root, table)
    _replace(spark, root, REJECTS_TABLE, lambda rows: _unexpired(rows, root, _arrival_day()))
    _empty_replaced(spark, root, REJECTS_TABLE)


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """The whole stored history: keyword, span ('hour' for expired days, else 'minute'), timestamp, sentiment, weighted, count."""
    path = table_path(root, HOURS_TABLE)
    hours = spark.read.schema(HOURS).parquet(path) if _exists(spark, path) else spark.createDataFrame([], HOURS)
    both = hours.withColumn("span", F.lit("hour")).unionByName(read_series(spark, root).withColumn("span", F.lit("minute")))
    return both.select("keyword", "span", "timestamp", F.col("sentiment").cast("double").alias("sentiment"),
                       F.col("weighted").cast("double").alias("weighted"), F.col("count").cast("long").alias("count"))
