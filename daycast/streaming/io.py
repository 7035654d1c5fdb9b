"""Streaming sources, sinks and runs.

Sources: a topic is a stream of envelope rows, either any stream with these columns, a
:class:`Storage` in any format (such as ``kafka`` with ``startingOffsets=earliest``) or a
Parquet file or folder read with the file source, which also tracks what it has read in
the checkpoint.

Sinks: append to files (exactly once through the sink's commit log), a keyed
upsert through ``foreachBatch`` and :class:`KeyedTable`, and per-batch folders
for side outputs (a replayed batch overwrites its own folder, so side outputs
are also exactly once).

Runs: ``run_until_drained`` uses ``trigger(availableNow=True)`` and waits for
the query to finish; ``run_for`` keeps a processing-time trigger and stops
after a fixed time, as a long-running job would be stopped.
"""

from __future__ import annotations

import contextlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from daycast.sources.keyed_table import KeyedTable
from daycast.sources.storage import BROKER_COLUMNS, Storage


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the cluster's file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def table_stream(
    spark: SparkSession,
    path: str | DataFrame | Storage,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the file or folder at ``path`` (earliest first, by file time), Parquet unless it is a ``Storage``.

    The file source watches folders; a single file is watched through its
    folder with a file-name filter. A stream given in place of a path, such as one
    from a message broker, is used as it is; its own options limit its micro-batches.
    """
    if isinstance(path, DataFrame):
        return path.select(*schema.names)
    source = path if isinstance(path, Storage) else Storage(path=path)
    reader, path = spark.readStream.format(source.format).options(**source.options), source.path
    if path is None:
        return reader.load().withColumnsRenamed(BROKER_COLUMNS).select(*schema.names)
    reader = reader.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_directory(spark, path):
        return reader.load(path)
    folder, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).load(folder or ".")


ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
DEFAULT_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"


@contextlib.contextmanager
def stateful_settings(
    spark: SparkSession,
    partitions: int | None,
    store: str | None = ROCKSDB_STATE_STORE,
    track_rows: bool = False,
):
    """Settings a new stateful query fixes in its checkpoint: state partitions and store.

    They are read only when a query starts for the first time; a restart
    keeps the ones in its checkpoint. Unless the session names a state store
    other than Spark's in-memory default, ``store`` is used: the RocksDB store
    keeps join and aggregation state off the JVM heap, so state that grows
    with the data (or several stateful queries in one session) does not
    exhaust executor memory. Unless ``track_rows`` is set, RocksDB does not
    count its rows (the count costs a read before every write); progress
    reports then show no state row totals. ``None`` for ``partitions`` leaves
    the session settings untouched.
    """
    if partitions is None:
        yield
        return
    wanted = {"spark.sql.shuffle.partitions": str(partitions)}
    if store and spark.conf.get(_STORE_KEY, DEFAULT_STATE_STORE) == DEFAULT_STATE_STORE:
        wanted[_STORE_KEY] = store
        wanted["spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"] = str(track_rows).lower()
    before = {k: spark.conf.get(k, None) for k in wanted}
    for k, v in wanted.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def default_state_partitions(spark: SparkSession) -> int:
    """State partitions of a new query: the session's shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_until_drained(
    writer: DataStreamWriter,
    spark: SparkSession | None = None,
    partitions: int | None = None,
    timeout_s: float | None = None,
    track_state_rows: bool = False,
) -> StreamingQuery:
    """Start with ``availableNow``, process everything there is, and stop."""
    ctx = (
        stateful_settings(spark, partitions, track_rows=track_state_rows)
        if spark is not None
        else contextlib.nullcontext()
    )
    with ctx:
        query = writer.trigger(availableNow=True).start()
    finished = query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination()
    if finished is False and query.isActive:
        query.stop()
        raise TimeoutError(f"streaming query did not drain within {timeout_s} s")
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
    return query


def run_for(
    writer: DataStreamWriter,
    seconds: float,
    interval: str = "2 minutes",
    spark: SparkSession | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Run with a processing-time trigger of ``interval``, then stop after ``seconds``."""
    ctx = stateful_settings(spark, partitions) if spark is not None else contextlib.nullcontext()
    with ctx:
        query = writer.trigger(processingTime=interval).start()
    query.awaitTermination(seconds)
    query.stop()
    return query


def storage_append(stream: DataFrame, target: Storage, checkpoint: str) -> DataStreamWriter:
    """Append a stream to ``target``.

    A folder's commit log makes it exactly once. A broker may get the messages of a
    micro-batch again that stopped half-way, and sets offsets and times itself.
    """
    if target.path is None:
        stream = stream.withColumnsRenamed({own: broker for broker, own in BROKER_COLUMNS.items()})
    writer = stream.writeStream.format(target.format).options(**target.options).outputMode("append")
    if target.path is not None:
        writer = writer.option("path", target.path)
    return writer.option("checkpointLocation", checkpoint)


def parquet_append(
    stream: DataFrame, path: str, checkpoint: str, files_per_batch: int | None = None
) -> DataStreamWriter:
    """Append a stream to a Parquet folder, exactly once.

    ``files_per_batch`` (off by default) shuffles each micro-batch into that
    many partitions, so a batch writes that many files; one file per batch
    suits small, frequent batches, but it also makes the last stage serial.
    """
    if files_per_batch:
        stream = stream.repartition(files_per_batch)
    return storage_append(stream, Storage(path=path), checkpoint)


def read_parquet_sink(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a streaming Parquet sink through its commit log (only committed files)."""
    return spark.read.schema(schema).parquet(path)


def keyed_upsert(
    stream: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    prepare: Callable[[DataFrame, int], DataFrame],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Merge every micro-batch, shaped by ``prepare(batch, batch_id)``, into ``table``.

    The table is compacted at its own interval, so it stays quick to read however long
    the stream runs.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(prepare(batch, batch_id))
        table.compact_if_due(batch.sparkSession, batch_id)

    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(merge)
    )


def batch_folder(path: str, batch_id: int) -> str:
    """The folder that micro-batch ``batch_id`` owns under ``path``."""
    return f"{path}/batch={batch_id}"
