"""A keyed table on files: upsert by primary key, read like any table.

A merge appends the incoming rows as they are, and a read keeps the greatest row
per key by precedence (then by value, so ties are settled the same way whatever the
read order). No stored row is ever rewritten: a merge that stops half-way loses
nothing that was there, and repeating it changes nothing.

Reads slow down as changes pile up, so :meth:`KeyedTable.compact` writes the current rows
as a new version, which counts from the moment its success marker exists. Streams do so
after every ``compact_every`` micro-batches: a read then meets the changes of that many at
most, and the rewriting is spread over them. Older versions stay, since a job may still
read them; remove them when no job runs. The table assumes one writer at a time.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import types as T

from daycast.operators.keyed import latest_per_key


@dataclass(frozen=True)
class KeyedTable:
    """A folder of tables that together hold one row per ``key``.

    ``schema`` lists every stored column: key, precedence, values and the columns that
    compacted rows are partitioned by (which must be functions of the key). ``format`` is
    any file format of Spark that can hold them, with its ``options``.
    """

    path: str
    schema: T.StructType
    key: Sequence[str]
    precedence: Sequence[str]
    partition_by: Sequence[str] = ()
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    compact_every: int = 50

    @property
    def values(self) -> list[str]:
        fixed = set(self.key) | set(self.precedence) | set(self.partition_by)
        return [f.name for f in self.schema.fields if f.name not in fixed]

    def exists(self, spark: SparkSession) -> bool:
        return any(self._versions(spark).values())

    def create(self, spark: SparkSession) -> "KeyedTable":
        """Create the empty table if it is absent; an existing table is kept."""
        if not self.exists(spark):
            self._write_version(spark.createDataFrame([], self.schema))
        return self

    def read(self, spark: SparkSession) -> DataFrame:
        """All stored columns of the current row of every key."""
        version = self._current(spark)
        reader = spark.read.format(self.format).options(**self.options).schema(self.schema)
        cols = self.schema.names
        stored = reader.load(f"{version}/rows").select(*cols)
        stored = stored.unionByName(reader.load(f"{version}/changes").select(*cols))
        # Grouping by the partition columns too lets filters on them reach the scans.
        keys = [*self.key, *[p for p in self.partition_by if p not in self.key]]
        return latest_per_key(stored, keys, self.precedence, self.values, keep_precedence=True).select(*cols)

    def merge(self, batch: DataFrame) -> None:
        """Upsert ``batch`` (all stored columns) into the table by key."""
        changes = f"{self._current(batch.sparkSession)}/changes"
        self._writer(batch.select(*self.schema.names)).mode("append").save(changes)

    def compact(self, spark: SparkSession) -> None:
        """Write the current rows as a new version, which later reads and merges use."""
        self._write_version(self.read(spark))

    def compact_if_due(self, spark: SparkSession, batch_id: int) -> None:
        """Compact after the last of every ``compact_every`` micro-batches."""
        if (batch_id + 1) % self.compact_every == 0:
            self.compact(spark)

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.write.format(self.format).options(**self.options)

    def _write_version(self, rows: DataFrame) -> None:
        spark = rows.sparkSession
        folder = f"{self.path}/v{max(self._versions(spark), default=0) + 1}"
        self._writer(spark.createDataFrame([], self.schema)).save(f"{folder}/changes")
        # Adaptive execution then writes few, reasonably sized files per partition.
        rows = rows.hint("rebalance", *self.partition_by)
        self._writer(rows).partitionBy(*self.partition_by).save(f"{folder}/rows")

    def _versions(self, spark: SparkSession) -> dict[int, bool]:
        """The number of every version begun, and whether it was written to its end."""
        new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        root = new_path(self.path)
        fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(root):
            return {}
        folders = [status.getPath() for status in fs.listStatus(root)]
        return {int(f.getName()[1:]): fs.exists(new_path(f, "rows/_SUCCESS")) for f in folders}

    def _current(self, spark: SparkSession) -> str:
        complete = [number for number, done in self._versions(spark).items() if done]
        if not complete:
            raise FileNotFoundError(f"no keyed table at {self.path}")
        return f"{self.path}/v{max(complete)}"
