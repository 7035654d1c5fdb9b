"""The rain decision tree: split, fit, score, measure, save and load.

The model is a Spark ML ``Pipeline`` of a ``VectorAssembler`` over the seven
feature columns and a ``DecisionTreeClassifier`` for ``raining``. Keeping the
assembler in the saved ``PipelineModel`` stores the feature list with the tree,
so a scoring job cannot feed the columns in another order.

The hold-out split hashes (seed, station, date) instead of drawing random
numbers, so it does not depend on partitioning or on re-evaluation, and all
feature rows of one station-day land on the same side.
"""

from __future__ import annotations

import contextlib
from collections.abc import Iterator, Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daycast.sources.schemas import FEATURE_COLUMNS

TREE_DEFAULTS = dict(
    impurity="gini", maxDepth=5, maxBins=32, minInstancesPerNode=1, minInfoGain=0.0
)


# Stored feature rows take a few bytes each, but over a hundred while a tree is fitted. So
# tables for fitting are written in files of this many rows and read in small parts.
ROWS_PER_FILE = 1_000_000
_SCAN_BYTES, _SCAN_KEY = 16 << 20, "spark.sql.files.maxPartitionBytes"


@contextlib.contextmanager
def small_scans(spark: SparkSession) -> Iterator[None]:
    """Let each task read no more of a stored table than it can hold while fitting a model."""
    before = spark.conf.get(_SCAN_KEY)
    spark.conf.set(_SCAN_KEY, str(_SCAN_BYTES))
    try:
        yield
    finally:
        spark.conf.set(_SCAN_KEY, before)


def store_training_rows(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` to ``path`` for fitting, which reads them several times; return them read back."""
    writer = rows.write.mode("overwrite").option("maxRecordsPerFile", ROWS_PER_FILE)
    writer.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.parquet(path)


def split_bucket(station: Column, date: Column, seed: int = 42) -> Column:
    """A number in 0..99 from the first 32 bits of md5('seed|station|date')."""
    digest = F.md5(F.concat_ws("|", F.lit(str(seed)), station, date.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % 100


def with_side(rows: DataFrame, seed: int = 42, train_percent: int = 80) -> DataFrame:
    """Add ``side``: 'train' for about ``train_percent``% of rows, else 'test'."""
    bucket = split_bucket(F.col("station"), F.col("date"), seed)
    return rows.withColumn(
        "side", F.when(bucket < train_percent, F.lit("train")).otherwise(F.lit("test"))
    )


def rain_tree(
    label: str = "raining",
    features: Sequence[str] = FEATURE_COLUMNS,
    seed: int = 42,
    **params,
) -> Pipeline:
    """An unfitted pipeline: assemble ``features`` in order, then a decision tree."""
    if label in features:
        raise ValueError(f"the label {label!r} cannot also be a feature")
    settings = {**TREE_DEFAULTS, **params}
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    tree = DecisionTreeClassifier(
        labelCol=label, featuresCol="features", predictionCol="prediction", seed=seed, **settings
    )
    return Pipeline(stages=[assembler, tree])


def rain_classifiers(label: str = "raining", features: Sequence[str] = FEATURE_COLUMNS, seed: int = 42) -> dict[str, Pipeline]:
    """Unfitted pipelines of several kinds over the same features, by name."""
    columns = dict(labelCol=label, featuresCol="features", predictionCol="prediction")
    others = {
        "random_forest": RandomForestClassifier(numTrees=20, maxDepth=5, seed=seed, **columns),
        "gradient_boosted_trees": GBTClassifier(maxIter=20, maxDepth=3, seed=seed, **columns),
        "logistic_regression": LogisticRegression(**columns),
    }
    tree = rain_tree(label, features, seed)
    return {"decision_tree": tree} | {
        name: Pipeline(stages=[tree.getStages()[0], classifier]) for name, classifier in others.items()
    }


def store_assembled_rows(rows: DataFrame, path: str, label: str = "raining") -> DataFrame:
    """Store ``label``, ``side`` and the assembled features of ``rows``, for fitting many trees on them.

    Every fit reads its rows three times before the tree grows. Most of that time would go
    into assembling the same features again.
    """
    assembler, _ = rain_tree(label).getStages()
    assembled = assembler.transform(rows.withColumn(label, F.col(label).cast("double")))
    return store_training_rows(assembled.select(label, "side", "features"), path)


def fit_rain_tree(train: DataFrame, label: str = "raining", **params) -> PipelineModel:
    """Fit the rain tree on ``train`` (label cast to double, as Spark ML expects)."""
    data = train.withColumn(label, F.col(label).cast("double"))
    return rain_tree(label=label, **params).fit(data)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``prediction`` (0.0 or 1.0) to ``rows``; helper columns are dropped."""
    scored = model.transform(rows)
    return scored.drop("features", "rawPrediction", "probability")


def accuracy(scored: DataFrame, label: str = "raining", prediction: str = "prediction") -> DataFrame:
    """One row: test_rows, correct, accuracy (null when there are no rows)."""
    hit = (F.col(prediction) == F.col(label).cast("double")).cast("long")
    return scored.agg(
        F.count("*").alias("test_rows"), F.coalesce(F.sum(hit), F.lit(0)).cast("long").alias("correct")
    ).select(
        "test_rows",
        "correct",
        F.when(F.col("test_rows") > 0, F.col("correct") / F.col("test_rows")).alias("accuracy"),
    )


def save_model(model: PipelineModel, path: str) -> str:
    """Save ``model`` (assembler and tree) to ``path``, replacing an earlier one."""
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
