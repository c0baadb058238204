"""Durable outputs: appended tables, keyed tables merged batch by batch, and
day-partitioned landing of topic records.

A keyed table is a log of per-batch deltas (``<table>/batch=<id>``) plus
optional snapshots (``<table>/_snapshots/upto=<id>``).  A batch writes only
the keys it touched, into its own folder, so the cost of a merge follows the
batch, not the table, and a replayed batch overwrites its own folder (merges
are idempotent).  Reading folds the newest snapshot and the later deltas with
the table's merge rule, which must be associative (sums, latest-by-batch,
maxima); :func:`compact` folds the log into a new snapshot.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import StructType

from marketstream.functions.time import utc_day
from marketstream.sources.topics import ENVELOPE_COLUMNS, RECORD_ID

BATCH = "batch"
#: Folder inside a landed table that lists the ids of its erased records.
ERASED = "_erased"
Fold = Callable[[DataFrame], DataFrame]
#: Bytes of payload that one task should get at most when records are dealt out.
TASK_BYTES = 64 << 20


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling run has made itself."""
    fs, hpath = _fs(spark, path)
    fs.delete(hpath, True)


def _numbered(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Ids of complete ``<prefix><id>`` sub-folders (with a _SUCCESS marker)."""
    fs, hpath = _fs(spark, folder)
    if not fs.exists(hpath):
        return []
    found = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.startswith(prefix) and fs.exists(status.getPath().suffix("/_SUCCESS")):
            found.append(int(name[len(prefix):]))
    return sorted(found)


def latest_id(spark: SparkSession, folder: str, prefix: str) -> int:
    """Largest id of the complete ``<prefix><id>`` sub-folders of ``folder``."""
    ids = _numbered(spark, folder, prefix)
    if not ids:
        raise FileNotFoundError(f"no complete {prefix}<id> folder in {folder}")
    return ids[-1]


def merge_batch(table: str, rows: DataFrame, batch_id: int) -> None:
    """Record a batch's rows (already reduced to one row per touched key)."""
    rows.write.mode("overwrite").parquet(f"{table}/{BATCH}={batch_id}")


def read_keyed(spark: SparkSession, table: str, fold: Fold,
               upto: int | None = None) -> DataFrame:
    """Current content of a keyed table: ``fold`` over the newest snapshot and
    the deltas after it (up to batch ``upto`` when given).  ``fold`` receives
    rows with a ``batch`` column and returns one row per key."""
    batches = [b for b in _numbered(spark, table, f"{BATCH}=") if upto is None or b <= upto]
    snaps = [s for s in _numbered(spark, f"{table}/_snapshots", "upto=")
             if upto is None or s <= upto]
    parts = []
    if snaps:
        parts.append(spark.read.parquet(f"{table}/_snapshots/upto={snaps[-1]}")
                     .withColumn(BATCH, F.lit(snaps[-1])))
    later = [b for b in batches if not snaps or b > snaps[-1]]
    if later:
        paths = [f"{table}/{BATCH}={b}" for b in later]
        parts.append(spark.read.option("basePath", table).parquet(*paths))
    if not parts:
        raise FileNotFoundError(f"keyed table {table} holds no batch")
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return fold(rows)


def keyed_before(spark: SparkSession, table: str, fold: Fold, batch_id: int) -> DataFrame | None:
    """Content of a keyed table before batch ``batch_id``; None if it held nothing yet.

    A batch that runs again thus starts from the same content as the first time.
    """
    if not any(b < batch_id for b in _numbered(spark, table, f"{BATCH}=")):
        return None
    return read_keyed(spark, table, fold, batch_id - 1)


def compact(spark: SparkSession, table: str, fold: Fold, upto: int) -> None:
    """Fold the log up to batch ``upto`` into a snapshot read in its place."""
    read_keyed(spark, table, fold, upto).write.mode("overwrite") \
        .parquet(f"{table}/_snapshots/upto={upto}")


def latest_by_batch(keys: Sequence[str]) -> Fold:
    """Merge rule: the row of the newest batch wins per key."""
    def fold(rows: DataFrame) -> DataFrame:
        newest = Window.partitionBy(*keys).orderBy(F.col(BATCH).desc())
        return rows.withColumn("_r", F.row_number().over(newest)) \
            .where(F.col("_r") == 1).drop("_r", BATCH)
    return fold


def append_rows(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows to a parquet table (the audit log, the quarantine)."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_batch_output(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch of an output to its own folder ``batch=<id>``;
    a replayed batch overwrites its folder, so outputs hold each row once."""
    df.write.mode("overwrite").format(fmt).save(f"{path}/batch={batch_id}")


def replace_batch_partitions(df: DataFrame, path: str, batch_id: int,
                             partition_by: Sequence[str], **options: str) -> None:
    """Write a batch under ``<path>/<col>=<value>/batch=<id>``, replacing only
    those folders (dynamic partition overwrite): appends that a replay of the
    same batch cannot duplicate."""
    (df.withColumn(BATCH, F.lit(batch_id)).write.mode("overwrite")
     .options(partitionOverwriteMode="dynamic", **options)
     .partitionBy(*partition_by, BATCH).parquet(path))


def _day_versions(spark: SparkSession, table: str, upto: int | None = None) -> dict[str, str]:
    """Folder of the newest complete version of each day, by the day's folder name."""
    fs, commits = _fs(spark, f"{table}/_commits")
    if not fs.exists(commits):
        return {}
    done = {int(s.getPath().getName()) for s in fs.listStatus(commits)}
    newest: dict[str, int] = {}
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table}/day=*/{BATCH}=*")
    for status in fs.globStatus(pattern):
        day, version = status.getPath().getParent().getName(), int(status.getPath().getName().split("=")[1])
        if version in done and (upto is None or version <= upto):
            newest[day] = max(version, newest.get(day, version))
    return {day: f"{table}/{day}/{BATCH}={version}" for day, version in newest.items()}


def read_days(spark: SparkSession, table: str, schema: StructType, upto: int | None = None,
              days: Sequence[dt.date | None] | None = None) -> DataFrame:
    """Rows of a table kept by :func:`merge_days`, after batch ``upto`` or the latest one, of some ``days`` or all."""
    folders = _day_versions(spark, table, upto)
    if days is not None:
        wanted = {f"day={'__HIVE_DEFAULT_PARTITION__' if day is None else day}" for day in days}
        folders = {day: path for day, path in folders.items() if day in wanted}
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", table).parquet(*folders.values()).select(*schema.names)


def merge_days(spark: SparkSession, table: str, rows: DataFrame, merge: Callable[[DataFrame], DataFrame], batch_id: int) -> None:
    """Merge a batch into the stored days that it touches, as ``<table>/day=<date>/batch=<id>``.

    ``merge`` gets the stored and the new rows of these days and returns what is
    to be stored.  A day's newest complete version counts; readers see a batch
    once all of its days are written.  A batch that runs again starts from the
    same versions and replaces its own.  Older versions may be deleted when no
    reader needs them.
    """
    days = [row[0] for row in rows.select("day").distinct().collect()]
    stored = read_days(spark, table, rows.schema, batch_id - 1, days)
    # Days differ in size: large ones are spread over several files.
    replace_batch_partitions(merge(stored.unionByName(rows)).hint("rebalance", "day"), table, batch_id, ["day"])
    fs, mark = _fs(spark, f"{table}/_commits/{batch_id}")
    fs.create(mark, True).close()


def write_messages(messages: DataFrame, batch_id: int, *, fmt: str = "parquet", path: str | None = None,
                   options: dict[str, str] | None = None) -> None:
    """Send a batch of keyed messages, each to the topic that it names.

    Kafka gets topic, key and value; a batch sent again after a crash comes
    twice there.  Otherwise the messages of a ``job`` go to files in
    ``<path>/topic=<name>/job=<job>/batch=<id>``, which such a batch replaces, so
    each is there once; :func:`marketstream.sources.topics.read_topic` reads them.
    """
    if fmt == "kafka":
        messages.select("topic", "key", "value").write.format("kafka").options(**(options or {})).save()
    else:
        # Several topics carry the same purchases as text, which zstd packs well.
        replace_batch_partitions(messages, path, batch_id, ["topic", "job"], compression="zstd")


def deal_out(records: DataFrame, payload_bytes: int, task_bytes: int = TASK_BYTES) -> DataFrame:
    """Deal topic records out by their id to more tasks than usual, where each
    would get more than ``task_bytes`` of the ``payload_bytes`` that they hold."""
    tasks = payload_bytes // task_bytes + 1
    if tasks <= int(records.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return records
    return records.repartition(tasks, *RECORD_ID)


def land_records(spark: SparkSession, envelopes: DataFrame, table: str, task_bytes: int = TASK_BYTES) -> None:
    """Append envelope rows not yet in the day-partitioned ``table``.

    Copies inside the batch collapse to one; records already landed (same
    topic, partition, offset) are skipped, looking only at the days this
    batch touches, so reruns and restarts add nothing twice.  Records that were
    erased (see :mod:`marketstream.sources.erasure`) stay away.

    Large batches are dealt out to more tasks (see :func:`deal_out`).
    """
    rows = envelopes.select(*ENVELOPE_COLUMNS).withColumn("day", utc_day(F.col("timestamp")))
    days = rows.groupBy("day").agg(F.min("offset").alias("low"), F.max("offset").alias("high"),
                                   F.sum(F.octet_length("value")).alias("bytes")).collect()
    rows = deal_out(rows, sum(r["bytes"] or 0 for r in days), task_bytes).dropDuplicates(RECORD_ID)
    if exists(spark, table):
        # The schema is given, as a run that broke off may have left a folder without data;
        # the range of offsets lets the reader skip files by their statistics.
        landed = spark.read.schema(rows.schema).parquet(table) \
            .where(F.col("day").isin([r["day"] for r in days])
                   & F.col("offset").between(min((r["low"] for r in days), default=0),
                                             max((r["high"] for r in days), default=0))) \
            .select(*RECORD_ID)
        rows = rows.join(landed, RECORD_ID, "left_anti")
        if exists(spark, f"{table}/{ERASED}"):
            rows = rows.join(spark.read.parquet(f"{table}/{ERASED}"), RECORD_ID, "left_anti").select(*rows.columns)
    rows.write.mode("append").partitionBy("day").parquet(table)


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()
