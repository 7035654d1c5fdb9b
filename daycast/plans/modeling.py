"""Model jobs on archive feature rows: split, fit, evaluate, search, score.

Feature rows are written once to the run folder and read back before model
fitting. That cuts the lineage (a lost executor does not recompute the joins)
and lets the several passes of tree training scan Parquet instead of
re-running the feature joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daycast.operators import features as feat
from daycast.operators import modeling as ml
from daycast.sources import tables
from daycast.sources.schemas import FEATURE_COLUMNS
from daycast.workspace import materialize, run_folder, stable_folder


def labelled_archive_rows(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Usable past-direction archive feature rows with a 0/1 label, and their side."""
    rows = feat.usable_features(
        feat.feature_rows(tables.report_archive(spark, folder), "past"), FEATURE_COLUMNS, "raining"
    )
    return ml.store_training_rows(ml.with_side(rows), f"{out}/feature_rows")


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each usable archive feature row with its side, 'train' or 'test' (about 80/20)."""
    rows = feat.usable_features(
        feat.feature_rows(tables.report_archive(spark, folder), "past"), FEATURE_COLUMNS, "raining"
    )
    return ml.with_side(rows).select("station", "date", "side")


def _fit_and_score(rows: DataFrame, label: str, model_path: str | None = None, **params):
    train = rows.where(F.col("side") == "train")
    test = rows.where(F.col("side") == "test")
    model = ml.fit_rain_tree(train, label=label, **params)
    if model_path is not None:
        ml.save_model(model, model_path)
    return model, ml.score(model, test)


def rain_tree_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the rain tree on train rows, save it, and score the test rows."""
    out = run_folder(spark, "rain_tree_fit")
    rows = labelled_archive_rows(spark, folder, out)
    _, scored = _fit_and_score(rows, "raining", model_path=f"{out}/model")
    return scored.select("station", "date", "raining", "prediction")


def planted_rule_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the tree to a label the features determine (rain yesterday, dry the day before)."""
    out = run_folder(spark, "planted_rule_tree")
    rows = feat.usable_features(
        feat.feature_rows(tables.report_archive(spark, folder), "past"), FEATURE_COLUMNS
    )
    planted = ((F.col("prev1_raining") == 1) & (F.col("prev2_raining") == 0)).cast("int")
    rows = materialize(ml.with_side(rows.withColumn("planted", planted)), f"{out}/feature_rows")
    _, scored = _fit_and_score(rows, "planted")
    return scored.select("station", "date", F.col("planted").cast("int").alias("planted"), "prediction")


def model_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows, correct predictions and accuracy of the fitted rain tree."""
    return ml.accuracy(rain_tree_fit(spark, folder))


def majority_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Rainy and dry usable feature rows and the accuracy of always guessing the larger class."""
    rows = feat.usable_features(
        feat.feature_rows(tables.report_archive(spark, folder), "past"), FEATURE_COLUMNS, "raining"
    )
    counts = rows.agg(
        F.sum((F.col("raining") == 1).cast("long")).alias("rain_rows"),
        F.sum((F.col("raining") == 0).cast("long")).alias("dry_rows"),
    ).select(
        F.coalesce("rain_rows", F.lit(0)).alias("rain_rows"),
        F.coalesce("dry_rows", F.lit(0)).alias("dry_rows"),
    )
    total = F.col("rain_rows") + F.col("dry_rows")
    return counts.select(
        "rain_rows",
        "dry_rows",
        F.when(total > 0, F.greatest("rain_rows", "dry_rows") / total).alias("majority_share"),
    )


def rain_tree_depth_search(spark: SparkSession, folder: str, depths=range(1, 11)) -> DataFrame:
    """Held-out accuracy of the rain tree at each depth; the best depth is chosen.

    Each fit is a distributed Spark ML job over the written feature rows; the
    loop over depths runs on the driver and keeps only one number per depth.
    """
    out = run_folder(spark, "rain_tree_depth_search")
    rows = ml.store_assembled_rows(labelled_archive_rows(spark, folder, out), f"{out}/assembled")
    train, test = (rows.where(F.col("side") == side) for side in ("train", "test"))
    results = []
    with ml.small_scans(spark):
        for depth in depths:
            _, tree = ml.rain_tree(maxDepth=depth).getStages()
            acc = ml.accuracy(ml.score(tree.fit(train), test)).select("accuracy").first()["accuracy"]
            results.append((int(depth), None if acc is None else float(acc)))
    best = max(results, key=lambda r: (-1.0 if r[1] is None else r[1], -r[0]))[0]
    schema = T.StructType(
        [
            T.StructField("depth", T.IntegerType()),
            T.StructField("accuracy", T.DoubleType()),
            T.StructField("chosen", T.BooleanType()),
        ]
    )
    return spark.createDataFrame([(d, a, d == best) for d, a in results], schema)


def future_training_rows(features: DataFrame) -> DataFrame:
    """Usable future-direction feature rows with a 0/1 label."""
    return feat.usable_features(features, FEATURE_COLUMNS, "raining")


def train_on_rows(rows: DataFrame, model_path: str) -> DataFrame:
    """Split, fit, save the model and report usable/train/test rows and test accuracy."""
    spark = rows.sparkSession
    sided = ml.with_side(rows).select("raining", "side", *FEATURE_COLUMNS)
    sided = ml.store_training_rows(sided, f"{run_folder(spark, 'train_on_rows')}/rows")
    with ml.small_scans(spark):
        model, scored = _fit_and_score(sided, "raining", model_path=model_path)
    counts = sided.agg(
        F.count("*").alias("usable_rows"),
        F.sum((F.col("side") == "train").cast("long")).alias("train_rows"),
    )
    acc = ml.accuracy(scored)
    # Each side is one aggregated row; the test figures enter as scalar subqueries.
    return counts.select(
        "usable_rows",
        F.coalesce("train_rows", F.lit(0)).alias("train_rows"),
        acc.select("test_rows").scalar().alias("test_rows"),
        acc.select("accuracy").scalar().alias("accuracy"),
    )


def model_path_for(spark: SparkSession, folder: str) -> str:
    """Where the training job saves (and scoring jobs load) the model for ``folder``."""
    return f"{stable_folder(spark, 'rain_model', folder)}/model"


# DuckDB SQL over the same tables, stating the split and the baseline for tests.

_USABLE_PAST_ROWS_SQL = """
SELECT r.station, r.date, r.raining
FROM report_archive r
JOIN report_archive a ON a.station = r.station AND a.date = r.date - 1
JOIN report_archive b ON b.station = r.station AND b.date = r.date - 2
WHERE a.degrees IS NOT NULL AND NOT isnan(a.degrees) AND a.raining IS NOT NULL
  AND b.degrees IS NOT NULL AND NOT isnan(b.degrees) AND b.raining IS NOT NULL
  AND r.raining IN (0, 1)
"""

HOLDOUT_SPLIT_SQL = f"""
SELECT station, date,
       CASE WHEN CAST(('0x' || substr(md5(concat_ws('|', '42', station, CAST(date AS VARCHAR))), 1, 8))
                      AS BIGINT) % 100 < 80
            THEN 'train' ELSE 'test' END AS side
FROM ({_USABLE_PAST_ROWS_SQL})
"""

MAJORITY_BASELINE_SQL = f"""
SELECT CAST(sum(CASE WHEN raining = 1 THEN 1 ELSE 0 END) AS BIGINT) AS rain_rows,
       CAST(sum(CASE WHEN raining = 0 THEN 1 ELSE 0 END) AS BIGINT) AS dry_rows,
       greatest(sum(CASE WHEN raining = 1 THEN 1 ELSE 0 END),
                sum(CASE WHEN raining = 0 THEN 1 ELSE 0 END)) / count(*) AS majority_share
FROM ({_USABLE_PAST_ROWS_SQL})
"""
