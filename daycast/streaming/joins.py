"""Stateful streaming feature joins.

The stream form of :func:`daycast.operators.features.feature_rows`. A feature row is
emitted in the micro-batch in which the last of its three reports arrives, and
``lateness_days`` bounds how late that may be. There are two forms:

:func:`store_feature_rows` keeps the reports it has seen as a table and joins each
micro-batch with the days around its own. It suits whole topics: a report is written once
and joined by sorted runs, however many there are. The jobs use this form.

:func:`stream_feature_rows` keeps them in Spark's state store, for small and frequent
micro-batches, where every report costs several reads and writes of single state rows.
The report stream is joined with two shifted copies of itself in chained stream-stream
inner joins (append mode).

Without a lateness bound the second form keeps every report in state forever, which
is exact however late a report comes, but state grows with the data. With
``lateness_days`` each branch carries the report's own day as its event time, under
one watermark: whichever of the three places in a row a report takes, it is dropped
once it is more days late than the bound. The days that join are a fixed distance
apart, which lets Spark evict state that nothing in time can still match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from daycast.functions.calendar import calendar_parts
from daycast.operators.features import DIRECTIONS, day_offset_join
from daycast.sources.schemas import FEATURE_ROW_COLUMNS, REPORT_SCHEMA, VALUE_COLUMNS
from daycast.streaming.io import batch_folder

_DAY_SECONDS = 86_400


def day_start_ts(date: Column) -> Column:
    """Midnight UTC at the start of ``date`` as a TIMESTAMP, whatever the session zone."""
    return F.timestamp_seconds(F.unix_date(date).cast("long") * F.lit(_DAY_SECONDS))


def stream_feature_rows(
    reports: DataFrame,
    direction: str = "past",
    lateness_days: int | None = None,
) -> DataFrame:
    """Feature rows from a stream of decoded reports (station, date, degrees, raining)."""
    sign = DIRECTIONS[direction]
    base = reports.where(F.col("station").isNotNull() & F.col("date").isNotNull()).select(
        "station", "date", "degrees", "raining"
    )

    if lateness_days is not None and lateness_days < 1:
        raise ValueError("lateness_days must be at least 1")

    def branch(days: int, prefix: str) -> DataFrame:
        # Relabel each report to the day whose row it completes.
        out = base.select(
            F.col("station").alias(f"{prefix}station"),
            F.date_sub(F.col("date"), days).alias(f"{prefix}join_day"),
            *([] if prefix else [F.col("date")]),
            *(F.col(c).alias(f"{prefix}{c}") for c in ("degrees", "raining")),
            *([] if lateness_days is None else [day_start_ts(F.date_sub("date", lag(days))).alias(f"{prefix}ts")]),
        )
        # Spark drops what is as old as the watermark, so that a report just as late as
        # the bound would go without the additional second.
        return out if lateness_days is None else out.withWatermark(f"{prefix}ts", f"{lateness_days - 1} days 1 second")

    def lag(days: int) -> int:
        # The first join may hold a row back for a day, so the second one runs a day behind
        # it. Its reports are dated back by this day, which the common watermark, set by the
        # oldest branch, makes up for in all three.
        return 1 if abs(days) == 2 else 0

    joined = branch(0, "")
    for offset in (1, 2):
        prefix, days = f"prev{offset}_", sign * offset
        on = (F.col("station") == F.col(f"{prefix}station")) & (F.col("join_day") == F.col(f"{prefix}join_day"))
        if lateness_days is not None:
            # An equality, as two bounds: Spark derives how long to keep state from bounds.
            ts = F.col("ts") + F.make_dt_interval(F.lit(days - lag(days)))
            on &= (F.col(f"{prefix}ts") >= ts) & (F.col(f"{prefix}ts") <= ts)
        joined = joined.join(branch(days, prefix), on, "inner").drop(f"{prefix}ts")
    # Calendar parts are derived after the joins, so join state holds only
    # the report itself.
    return joined.select("*", *calendar_parts(F.col("date"))).select(*FEATURE_ROW_COLUMNS)


STORED_REPORT_SCHEMA = T.StructType([*REPORT_SCHEMA.fields, T.StructField("batch", T.LongType())])


def completed_rows(stored: DataFrame, batch_id: int, direction: str = "past") -> DataFrame:
    """Feature rows whose last report came with micro-batch ``batch_id``.

    ``stored`` holds reports with the ``batch`` they came with.
    """
    joined = stored
    for offset in (1, 2):
        joined = day_offset_join(
            joined, stored, values=[*VALUE_COLUMNS, "batch"], offset=offset, direction=direction
        )
    completed = joined.where(F.greatest("batch", "prev1_batch", "prev2_batch") == batch_id)
    return completed.select("*", *calendar_parts(F.col("date"))).select(*FEATURE_ROW_COLUMNS)


def store_feature_rows(
    spark: SparkSession,
    reports: DataFrame,
    folder: str,
    direction: str = "past",
    lateness_days: int | None = None,
) -> DataStreamWriter:
    """Write the feature rows of a stream of decoded reports to ``rows`` in ``folder``.

    Each micro-batch owns its folders in ``reports``, ``rows`` and ``newest``, which it
    overwrites when it is replayed. With ``lateness_days``, a report is dropped if it is
    more days older than the newest one of earlier micro-batches; so no micro-batch joins
    reports from further back than two days more.
    """
    if lateness_days is not None and lateness_days < 1:
        raise ValueError("lateness_days must be at least 1")

    def complete(batch: DataFrame, batch_id: int) -> None:
        new = batch.where(F.col("station").isNotNull() & F.col("date").isNotNull())
        newest = None
        if lateness_days is not None and batch_id > 0:
            newest = spark.read.parquet(batch_folder(f"{folder}/newest", batch_id - 1)).first()["day"]
        if newest is not None:
            new = new.where(F.col("date") >= F.date_from_unix_date(F.lit(newest - lateness_days)))
        new.select(*REPORT_SCHEMA.names).write.mode("overwrite").parquet(batch_folder(f"{folder}/reports", batch_id))

        # The session of a micro-batch plans without adaptive execution; this one need not.
        stored = spark.read.schema(STORED_REPORT_SCHEMA).parquet(f"{folder}/reports")
        day = F.unix_date("date")
        first, last = stored.where(F.col("batch") == batch_id).agg(F.min(day), F.max(day)).first()
        if lateness_days is not None:
            days = [day for day in (newest, last) if day is not None]
            spark.createDataFrame([(max(days, default=None),)], "day int").write.mode("overwrite").parquet(
                batch_folder(f"{folder}/newest", batch_id)
            )
        if first is None:
            near = stored.where(F.lit(False))
        else:
            around = (F.date_from_unix_date(F.lit(limit)) for limit in (first - 2, last + 2))
            near = stored.where(F.col("date").between(*around))
        completed_rows(near, batch_id, direction).write.mode("overwrite").parquet(
            batch_folder(f"{folder}/rows", batch_id)
        )

    return reports.writeStream.option("checkpointLocation", f"{folder}/checkpoint").foreachBatch(complete)
