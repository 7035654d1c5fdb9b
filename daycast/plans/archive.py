"""Batch jobs over the report archive: features, climate figures, runs and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daycast.functions.calendar import with_calendar
from daycast.functions.validation import first_failure, report_checks
from daycast.operators import features as feat
from daycast.operators.runs import daily_flags, runs
from daycast.sources import tables
from daycast.workspace import run_folder


def finite_or_null(x):
    """The value when it is a number other than NaN, else null (for averages and extremes)."""
    return F.when(~F.isnan(x), x)


def archive_features(spark: SparkSession, folder: str, direction: str) -> DataFrame:
    """Feature rows over the archive as stored (repeats multiply)."""
    return feat.feature_rows(tables.report_archive(spark, folder), direction)


def archive_features_future(spark: SparkSession, folder: str) -> DataFrame:
    return archive_features(spark, folder, "future")


def archive_features_past(spark: SparkSession, folder: str) -> DataFrame:
    return archive_features(spark, folder, "past")


def day_offset_join_next(spark: SparkSession, folder: str) -> DataFrame:
    """Each archive report with the same station's report of the next day."""
    archive = tables.report_archive(spark, folder)
    return feat.day_offset_join(archive, offset=1, direction="future").select(
        "station", "date", "degrees", "raining", "prev1_degrees", "prev1_raining"
    )


def day_offset_join_previous(spark: SparkSession, folder: str) -> DataFrame:
    """Each archive report with the same station's report of the previous day."""
    archive = tables.report_archive(spark, folder)
    return feat.day_offset_join(archive, offset=1, direction="past").select(
        "station", "date", "degrees", "raining", "prev1_degrees", "prev1_raining"
    )


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    """Every archive report with its year, month and day of month."""
    return with_calendar(tables.report_archive(spark, folder))


def monthly_station_climate(spark: SparkSession, folder: str) -> DataFrame:
    """Per station and month: reports, mean/min/max degrees and rainy days."""
    rows = tables.report_archive(spark, folder).where(
        F.col("station").isNotNull() & F.col("date").isNotNull()
    )
    deg = finite_or_null(F.col("degrees"))
    return rows.groupBy(
        "station", F.year("date").alias("year"), F.month("date").alias("month")
    ).agg(
        F.count("*").alias("reports"),
        F.avg(deg).alias("mean_degrees"),
        F.min(deg).alias("min_degrees"),
        F.max(deg).alias("max_degrees"),
        F.count_distinct(F.when(F.col("raining") == 1, F.col("date"))).alias("rain_days"),
    )


def approx_degree_quantiles(
    spark: SparkSession, folder: str, accuracy: int = 10_000
) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of degrees per month of year.

    ``percentile_approx`` keeps a bounded sketch per group (relative rank
    error about 1/``accuracy``) and merges sketches map-side.
    """
    rows = tables.report_archive(spark, folder).where(
        F.col("degrees").isNotNull() & ~F.isnan("degrees") & F.col("date").isNotNull()
    )
    q = F.percentile_approx("degrees", [0.1, 0.5, 0.9], accuracy)
    return (
        rows.groupBy(F.month("date").alias("month"))
        .agg(q.alias("q"))
        .select("month", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"))
    )


def rain_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Every run of consecutive rainy days per station."""
    days = daily_flags(tables.report_archive(spark, folder), F.col("raining") == 1)
    return runs(days.where(F.col("flag") == 1).select("station", "date"))


def longest_dry_spell(spark: SparkSession, folder: str) -> DataFrame:
    """Per station, the longest run of dry days and the day it began (earliest on ties)."""
    archive = tables.report_archive(spark, folder).where(
        F.col("station").isNotNull() & F.col("date").isNotNull()
    )
    days = archive.groupBy("station", "date").agg(
        F.max((F.col("raining") == 0).cast("int")).alias("has_dry"),
        F.max((F.col("raining") == 1).cast("int")).alias("has_rain"),
    )
    dry = days.where((F.col("has_dry") == 1) & (F.coalesce(F.col("has_rain"), F.lit(0)) == 0))
    spells = runs(dry.select("station", "date"))
    best = spells.groupBy("station").agg(
        F.max(F.struct(F.col("days"), F.negative(F.unix_date("start_date")).alias("neg"))).alias("b")
    )
    return best.select(
        "station",
        F.col("b.days").alias("longest"),
        F.date_from_unix_date(F.negative(F.col("b.neg"))).alias("start_date"),
    )


def rain_transition_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per station, counts of (yesterday, today) rain combinations over day pairs."""
    pairs = day_offset_join_previous(spark, folder).where(
        F.col("raining").isin(0, 1) & F.col("prev1_raining").isin(0, 1)
    )

    def combo(yesterday: int, today: int, name: str):
        hit = (F.col("prev1_raining") == yesterday) & (F.col("raining") == today)
        return F.sum(hit.cast("long")).alias(name)

    return pairs.groupBy("station").agg(
        combo(0, 0, "dry_dry"),
        combo(0, 1, "dry_rain"),
        combo(1, 0, "rain_dry"),
        combo(1, 1, "rain_rain"),
    )


def conditional_rain_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Rain rate of a day given the rain flags of the two days before."""
    rows = archive_features_past(spark, folder).where(
        F.col("raining").isin(0, 1)
        & F.col("prev1_raining").isin(0, 1)
        & F.col("prev2_raining").isin(0, 1)
    )
    return (
        rows.groupBy("prev1_raining", "prev2_raining")
        .agg(F.count("*").alias("rows"), F.sum((F.col("raining") == 1).cast("long")).alias("rain_rows"))
        .withColumn("rain_rate", F.col("rain_rows") / F.col("rows"))
    )


def classify_archive(archive: DataFrame) -> DataFrame:
    """Archive rows unchanged plus ``valid`` and the first failing check as ``reason``."""
    reason = first_failure(
        report_checks(
            F.col("station"), F.col("date"), F.col("degrees"), F.col("raining"), strip=True
        )
    )
    return archive.select(
        "station", "date", "degrees", "raining", reason.isNull().alias("valid"), reason.alias("reason")
    )


def archive_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Validate every archive row; valid and failed rows are stored in separate tables.

    One pass writes a table partitioned by ``valid``; each partition folder is
    one of the two tables. The result is read back from what was written.
    """
    out = run_folder(spark, "archive_quarantine")
    classify_archive(tables.report_archive(spark, folder)).write.partitionBy("valid").parquet(out)
    return spark.read.parquet(out).select(
        "station", "date", "degrees", "raining", F.col("valid").cast("boolean").alias("valid"), "reason"
    )


def archive_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Archive station-days stored more than once, and whether the copies disagree.

    NaN equals NaN and null equals null, as in grouping.
    """
    rows = tables.report_archive(spark, folder).where(
        F.col("station").isNotNull() & F.col("date").isNotNull()
    )
    per_value = rows.groupBy("station", "date", "degrees", "raining").agg(F.count("*").alias("n"))
    return (
        per_value.groupBy("station", "date")
        .agg(F.sum("n").alias("rows"), F.count("*").alias("distinct_values"))
        .where(F.col("rows") >= 2)
        .select(
            "station",
            "date",
            F.col("rows").cast("long").alias("rows"),
            "distinct_values",
            (F.col("distinct_values") > 1).alias("conflicting"),
        )
    )


# DuckDB SQL over the same tables, stating the results above for tests.

CALENDAR_FEATURES_SQL = """
SELECT station, date, degrees, raining,
       CAST(year(date) AS INTEGER) AS year,
       CAST(month(date) AS INTEGER) AS month,
       CAST(day(date) AS INTEGER) AS day
FROM report_archive
"""

_FEATURES_SQL = """
SELECT r.station, r.date, r.degrees, r.raining,
       CAST(year(r.date) AS INTEGER) AS year,
       CAST(month(r.date) AS INTEGER) AS month,
       CAST(day(r.date) AS INTEGER) AS day,
       a.degrees AS prev1_degrees, a.raining AS prev1_raining,
       b.degrees AS prev2_degrees, b.raining AS prev2_raining
FROM report_archive r
JOIN report_archive a ON a.station = r.station AND a.date = r.date {sign} 1
JOIN report_archive b ON b.station = r.station AND b.date = r.date {sign} 2
"""
ARCHIVE_FEATURES_FUTURE_SQL = _FEATURES_SQL.format(sign="+")
ARCHIVE_FEATURES_PAST_SQL = _FEATURES_SQL.format(sign="-")

_PAIRS_SQL = """
SELECT r.station, r.date, r.degrees, r.raining,
       a.degrees AS prev1_degrees, a.raining AS prev1_raining
FROM report_archive r
JOIN report_archive a ON a.station = r.station AND a.date = r.date {sign} 1
"""
NEXT_DAY_PAIRS_SQL = _PAIRS_SQL.format(sign="+")
PREVIOUS_DAY_PAIRS_SQL = _PAIRS_SQL.format(sign="-")

RAIN_TRANSITIONS_SQL = """
SELECT r.station,
       CAST(sum(CASE WHEN a.raining = 0 AND r.raining = 0 THEN 1 ELSE 0 END) AS BIGINT) AS dry_dry,
       CAST(sum(CASE WHEN a.raining = 0 AND r.raining = 1 THEN 1 ELSE 0 END) AS BIGINT) AS dry_rain,
       CAST(sum(CASE WHEN a.raining = 1 AND r.raining = 0 THEN 1 ELSE 0 END) AS BIGINT) AS rain_dry,
       CAST(sum(CASE WHEN a.raining = 1 AND r.raining = 1 THEN 1 ELSE 0 END) AS BIGINT) AS rain_rain
FROM report_archive r
JOIN report_archive a ON a.station = r.station AND a.date = r.date - 1
WHERE r.raining IN (0, 1) AND a.raining IN (0, 1)
GROUP BY r.station
"""

CONDITIONAL_RAIN_RATES_SQL = """
WITH f AS ({features})
SELECT prev1_raining, prev2_raining,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(sum(CASE WHEN raining = 1 THEN 1 ELSE 0 END) AS BIGINT) AS rain_rows,
       sum(CASE WHEN raining = 1 THEN 1 ELSE 0 END) / count(*) AS rain_rate
FROM f
WHERE raining IN (0, 1) AND prev1_raining IN (0, 1) AND prev2_raining IN (0, 1)
GROUP BY prev1_raining, prev2_raining
""".format(features=ARCHIVE_FEATURES_PAST_SQL)

ARCHIVE_CONFLICTS_SQL = """
SELECT station, date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT struct_pack(d := degrees, r := raining)) AS BIGINT) AS distinct_values,
       count(DISTINCT struct_pack(d := degrees, r := raining)) > 1 AS conflicting
FROM report_archive
WHERE station IS NOT NULL AND date IS NOT NULL
GROUP BY station, date
HAVING count(*) >= 2
"""

_RUNS_SQL = """
WITH days AS (
    SELECT station, date FROM report_archive
    WHERE station IS NOT NULL AND date IS NOT NULL
    GROUP BY station, date
    HAVING {condition}
), islands AS (
    SELECT station, date,
           date - CAST(row_number() OVER (PARTITION BY station ORDER BY date) AS INTEGER) AS island
    FROM days
), spells AS (
    SELECT station, min(date) AS start_date, max(date) AS end_date, CAST(count(*) AS INTEGER) AS days
    FROM islands GROUP BY station, island
)
"""
RAIN_SPELLS_SQL = _RUNS_SQL.format(
    condition="max(CASE WHEN raining = 1 THEN 1 ELSE 0 END) = 1"
) + "SELECT station, start_date, end_date, days FROM spells"
LONGEST_DRY_SPELL_SQL = _RUNS_SQL.format(
    condition="max(CASE WHEN raining = 0 THEN 1 ELSE 0 END) = 1 "
    "AND max(CASE WHEN raining = 1 THEN 1 ELSE 0 END) = 0"
) + """
SELECT station, days AS longest, start_date FROM (
    SELECT *, row_number() OVER (PARTITION BY station ORDER BY days DESC, start_date ASC) AS rn
    FROM spells
) WHERE rn = 1
"""
