"""Where tables and topics are kept: any Spark data source, as the caller names it."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: Names that a message broker's connector gives to the columns of a message.
BROKER_COLUMNS = {"partition": "partition_id", "offset": "log_offset", "timestamp": "arrived_at"}


@dataclass(frozen=True)
class Storage:
    """A data source ``format`` with its ``options``, and the ``path`` if it keeps files.

    Without a path it is a message broker or another service, which its options name.
    """

    format: str = "parquet"
    path: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        """All rows, with the columns of ``schema``."""
        reader = spark.read.format(self.format).options(**self.options)
        if self.path is None:
            return reader.load().withColumnsRenamed(BROKER_COLUMNS).select(*schema.names)
        return reader.schema(schema).load(self.path).select(*schema.names)

    def write(self, rows: DataFrame, *partition_by: str, mode: str = "error") -> None:
        """Write ``rows``: to new files, in folders by ``partition_by``, or to the service."""
        writer = rows.write.format(self.format).options(**self.options)
        if self.path is None:
            writer.mode("append").save()
        else:
            writer.mode(mode).partitionBy(*partition_by).save(self.path)
