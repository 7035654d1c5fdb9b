"""Jobs over the keyed prediction table and its write log.

The keyed table holds one prediction per (station, year, month, day): the
write with the greatest batch id, then the latest write time, then the larger
prediction. It is derived from the write log with one aggregation, or kept up
to date by merging each write batch into a :class:`KeyedTable`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daycast.functions.calendar import day_of
from daycast.functions.validation import first_failure
from daycast.operators import features as feat
from daycast.operators.features import usable_features
from daycast.operators.keyed import PREDICTION_PRECEDENCE
from daycast.plans.inputs import keyed_json_reports, latest_json_reports, prediction_table
from daycast.sources import tables
from daycast.sources.keyed_table import KeyedTable
from daycast.sources.schemas import FEATURE_COLUMNS, PREDICTION_COLUMNS, PREDICTION_KEY, PREDICTION_WRITES_SCHEMA
from daycast.streaming import io
from daycast.workspace import run_folder

PREDICTION_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("prediction", T.DoubleType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
    ]
)


def prediction_keyed_table(path: str, precedence: Sequence[str] = PREDICTION_PRECEDENCE, **storage) -> KeyedTable:
    """The keyed prediction table at ``path``, partitioned by year and month.

    ``storage`` may name its file ``format`` and ``options``.
    """
    return KeyedTable(
        path=path,
        schema=PREDICTION_TABLE_SCHEMA,
        key=PREDICTION_KEY,
        precedence=precedence,
        partition_by=["year", "month"],
        **storage,
    )


def keyed_upsert_predictions(spark: SparkSession, folder: str, run: str | None = None,
                             max_files: int | None = None) -> DataFrame:
    """Stream the recorded prediction writes into a keyed table, micro-batch by micro-batch.

    The table keeps the maximum by (batch id, write time, prediction) per key, so the
    result does not depend on how writes fall into micro-batches, and replaying one
    changes nothing. ``run`` is the folder of an earlier run to go on with; ``max_files``
    limits the input files of a micro-batch.
    """
    run = run or run_folder(spark, "keyed_upsert_predictions")
    table = prediction_keyed_table(f"{run}/predictions").create(spark)
    writes = io.table_stream(
        spark, tables.table_path(folder, tables.PREDICTION_WRITES), PREDICTION_WRITES_SCHEMA, max_files
    )
    io.run_until_drained(io.keyed_upsert(writes, table, f"{run}/checkpoint", lambda batch, _: batch))
    return table.read(spark).select(*PREDICTION_COLUMNS)


def rain_predicted_days(spark: SparkSession, folder: str) -> DataFrame:
    """All keyed-table rows that predict rain."""
    return prediction_table(spark, folder).where(F.col("prediction") == 1.0)


def predictions_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per station and month: days covered and days predicted rainy."""
    return prediction_table(spark, folder).groupBy("station", "year", "month").agg(
        F.count("*").alias("days"),
        F.sum((F.col("prediction") == 1.0).cast("long")).alias("rain_days"),
    )


def prediction_flips(spark: SparkSession, folder: str) -> DataFrame:
    """Keys whose prediction changed between successive writes, and how often.

    Identical rows count once. The window is partitioned by the full key (one
    station-day), so a partition holds only that key's distinct writes, at
    most one per write batch and write time however often a batch was
    replayed.
    """
    writes = tables.prediction_writes(spark, folder).distinct()
    w = Window.partitionBy(*PREDICTION_KEY).orderBy("batch_id", "written_at", "prediction")
    marked = writes.select(
        *PREDICTION_KEY,
        "batch_id",
        "written_at",
        "prediction",
        (F.lag("prediction").over(w) != F.col("prediction")).cast("long").alias("flip"),
    )
    per_key = marked.groupBy(*PREDICTION_KEY).agg(
        F.count("*").alias("writes"),
        F.coalesce(F.sum("flip"), F.lit(0)).cast("long").alias("flips"),
        F.max(F.struct("batch_id", "written_at", "prediction")).alias("last"),
    )
    return per_key.where(F.col("flips") > 0).select(
        *PREDICTION_KEY, "writes", "flips", F.col("last.prediction").alias("final_prediction")
    )


def prediction_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per month: usable future-direction feature days on the JSON topic with a prediction."""
    reports = keyed_json_reports(spark, folder, "prediction_coverage")
    rows = usable_features(feat.feature_rows(reports, "future"), FEATURE_COLUMNS)
    days = rows.select(*PREDICTION_KEY).distinct()
    keyed = prediction_table(spark, folder).select(*PREDICTION_KEY, F.lit(1).alias("hit"))
    joined = days.join(keyed, PREDICTION_KEY, "left")
    return (
        joined.groupBy("year", "month")
        .agg(
            F.count("*").alias("feature_days"),
            F.count("hit").alias("predicted_days"),
        )
        .withColumn("coverage", F.col("predicted_days") / F.col("feature_days"))
    )


def view_prediction_count(spark: SparkSession, folder: str) -> DataFrame:
    """The number of rows in the keyed prediction table."""
    return prediction_table(spark, folder).agg(F.count("*").alias("rows"))


def view_rain_predictions(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The first ``n`` rain predictions in key order (station by code point, then date parts).

    ``orderBy(...).limit(n)`` plans as a top-k: each task keeps its n best rows.
    Spark compares strings by their UTF-8 bytes, which is code point order.
    """
    return (
        rain_predicted_days(spark, folder)
        .orderBy("station", "year", "month", "day")
        .limit(n)
    )


def _labelled_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed predictions joined to the latest reported rain flag of that station and day."""
    keyed = prediction_table(spark, folder).withColumn(
        "date", day_of(F.col("year"), F.col("month"), F.col("day"))
    )
    labels = latest_json_reports(spark, folder).select("station", "date", "raining")
    return keyed.join(labels, ["station", "date"], "inner").where(F.col("raining").isin(0, 1))


def prediction_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Share of keyed predictions that match the rain flag reported later."""
    pairs = _labelled_predictions(spark, folder)
    hit = (F.col("prediction") == F.col("raining").cast("double")).cast("long")
    return pairs.agg(
        F.count("*").alias("matched"), F.coalesce(F.sum(hit), F.lit(0)).cast("long").alias("correct")
    ).select(
        "matched",
        "correct",
        F.when(F.col("matched") > 0, F.col("correct") / F.col("matched")).alias("accuracy"),
    )


def prediction_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """Per station: true/false positives and negatives of keyed predictions."""
    pairs = _labelled_predictions(spark, folder)

    def cell(pred: float, rain: int, name: str):
        hit = (F.col("prediction") == pred) & (F.col("raining") == rain)
        return F.sum(hit.cast("long")).alias(name)

    return pairs.groupBy("station").agg(
        cell(1.0, 1, "tp"), cell(1.0, 0, "fp"), cell(0.0, 0, "tn"), cell(0.0, 1, "fn")
    )


def prediction_write_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per write batch: rows, distinct keys and the youngest and oldest predicted day."""
    writes = tables.prediction_writes(spark, folder)
    predicted = day_of(F.col("year"), F.col("month"), F.col("day"))
    written_day = F.date_from_unix_date(
        F.floor(F.unix_micros("written_at") / F.lit(86_400_000_000)).cast("int")
    )
    lag = F.datediff(written_day, predicted)
    key = F.struct(*[F.col(c) for c in PREDICTION_KEY])
    return writes.groupBy("batch_id").agg(
        F.count("*").alias("rows"),
        F.count_distinct(key).alias("keys"),
        F.min(lag).cast("int").alias("min_lag"),
        F.max(lag).cast("int").alias("max_lag"),
    )


def replayed_batch_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write batches stored more than once (distinct write times), as after a restart."""
    writes = tables.prediction_writes(spark, folder)
    return (
        writes.groupBy("batch_id")
        .agg(
            F.count_distinct("written_at").alias("write_times"),
            F.count("*").alias("rows"),
            F.min("written_at").alias("first_written"),
        )
        .where(F.col("write_times") >= 2)
    )


# DuckDB SQL over the same tables, stating the results above for tests.

KEYED_PREDICTIONS_SQL = """
SELECT station, year, month, day, prediction FROM (
    SELECT *, row_number() OVER (
        PARTITION BY station, year, month, day
        ORDER BY batch_id DESC, written_at DESC, prediction DESC) AS rn
    FROM prediction_writes
) WHERE rn = 1
"""

RAIN_PREDICTED_DAYS_SQL = f"SELECT * FROM ({KEYED_PREDICTIONS_SQL}) WHERE prediction = 1.0"

PREDICTIONS_BY_MONTH_SQL = f"""
SELECT station, year, month, CAST(count(*) AS BIGINT) AS days,
       CAST(sum(CASE WHEN prediction = 1.0 THEN 1 ELSE 0 END) AS BIGINT) AS rain_days
FROM ({KEYED_PREDICTIONS_SQL}) GROUP BY station, year, month
"""

PREDICTION_COUNT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS rows
FROM (SELECT DISTINCT station, year, month, day FROM prediction_writes)
"""

FIRST_RAIN_PREDICTIONS_SQL = (
    f"SELECT * FROM ({RAIN_PREDICTED_DAYS_SQL}) ORDER BY station, year, month, day LIMIT 10"
)

PREDICTION_FLIPS_SQL = """
WITH w AS (SELECT DISTINCT * FROM prediction_writes),
o AS (
    SELECT *,
           lag(prediction) OVER (PARTITION BY station, year, month, day
                                 ORDER BY batch_id, written_at, prediction) AS prev,
           row_number() OVER (PARTITION BY station, year, month, day
                              ORDER BY batch_id DESC, written_at DESC, prediction DESC) AS rn
    FROM w
)
SELECT station, year, month, day,
       CAST(count(*) AS BIGINT) AS writes,
       CAST(sum(CASE WHEN prev IS NOT NULL AND prev <> prediction THEN 1 ELSE 0 END) AS BIGINT) AS flips,
       max(CASE WHEN rn = 1 THEN prediction END) AS final_prediction
FROM o
GROUP BY station, year, month, day
HAVING sum(CASE WHEN prev IS NOT NULL AND prev <> prediction THEN 1 ELSE 0 END) > 0
"""

WRITE_LAG_SQL = """
WITH w AS (
    SELECT batch_id, station, year, month, day,
           date_diff('day', make_date(year, month, day),
                     CAST(timezone('UTC', written_at) AS DATE)) AS lag
    FROM prediction_writes
)
SELECT batch_id, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT struct_pack(s := station, y := year, m := month, d := day)) AS BIGINT) AS keys,
       CAST(min(lag) AS INTEGER) AS min_lag, CAST(max(lag) AS INTEGER) AS max_lag
FROM w GROUP BY batch_id
"""

REPLAYED_BATCHES_SQL = """
SELECT batch_id, CAST(count(DISTINCT written_at) AS BIGINT) AS write_times,
       CAST(count(*) AS BIGINT) AS rows, min(written_at) AS first_written
FROM prediction_writes
GROUP BY batch_id
HAVING count(DISTINCT written_at) >= 2
"""


def unscorable_feature_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per month, future-direction feature rows on the JSON topic that cannot be scored, and why.

    A row cannot be scored when one of the seven features is null or NaN; the
    reason is the first such feature in model order. The scoring stream skips
    these rows; this report says how many there are and which reading is
    missing, month by month.
    """
    reports = keyed_json_reports(spark, folder, "unscorable_feature_report")
    rows = feat.feature_rows(reports, "future")
    checks = []
    for c in FEATURE_COLUMNS:
        bad = F.col(c).isNull()
        if c.endswith("degrees"):
            bad = bad | F.isnan(F.col(c))
        checks.append((c, ~bad))
    reason = first_failure(checks)
    counted = rows.select("year", "month", reason.alias("reason"))
    return counted.groupBy("year", "month").agg(
        F.count("*").alias("feature_rows"),
        F.count("reason").alias("unscorable_rows"),
        *[F.count(F.when(F.col("reason") == c, 1)).alias(f"missing_{c}") for c in FEATURE_COLUMNS[3:]],
    )
