"""From raw documents to packed training sequences, stage by stage.

Each stage works on all that the one before it kept, and its result is written to the
shared folder, so that a failed stage starts from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daycast.llm import queries
from daycast.workspace import materialize, run_folder

STAGES = [
    ("quality classifier", queries.keep_good_documents),
    ("near-duplicates", queries.keep_one_of_each_group),
    ("benchmark decontamination", queries.drop_benchmark_leaks),
    ("secret scan", queries.redact_secrets),
    ("packing", queries.pack_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``folder``."""
    work = run_folder(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, folder), f"{work}/{number}")
    return docs
