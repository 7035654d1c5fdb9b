"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daycast.workspace import materialize, run_folder


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has long columns ``a`` and ``b``; direction, repeats and self-links
    do not matter. Returns ``node`` and ``component``, one row per node named in a
    link; rows with a null end are no links.

    Each round, a node takes the smallest label among its neighbours', passes it
    on to the node that its old label names, and then takes the label of its
    label, so that labels travel in doubling steps. Every round is written to the
    shared folder: joins then read plain tables, whose skewed keys adaptive
    execution splits, and a lost executor repeats one round at most.
    """
    folder = run_folder(links.sparkSession, "components")
    links = links.where("a <> b").select("a", "b")
    both = materialize(links.union(links.select("b", "a")).distinct(), f"{folder}/links")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
    labels = labels.select("node", F.least("node", "near").alias("label"))
    labels, total, turn = materialize(labels, f"{folder}/0"), None, 0
    while total != (total := labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]):
        turn += 1
        seen = both.join(labels, both.b == labels.node).select(F.col("a").alias("node"), "label")
        seen = seen.withColumn("own", F.lit(None).cast("long"))
        least = (
            seen.union(labels.select("node", "label", F.col("label").alias("own")))
            .groupBy("node")
            .agg(F.min("label").alias("label"), F.min("own").alias("own"))
        )
        told = least.select(F.explode(F.array("node", "own")).alias("node"), "label")
        told = told.groupBy("node").agg(F.min("label").alias("label"))
        told = materialize(told, f"{folder}/{turn}-told")
        next_label = told.select(F.col("node").alias("label"), F.col("label").alias("next"))
        labels = told.join(next_label, "label").select("node", F.col("next").alias("label"))
        labels = materialize(labels, f"{folder}/{turn}")
    return labels.withColumnRenamed("label", "component")
