"""Labelled documents for fitting a classifier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_FOLDS = 5


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of the documents whose labels are never learnt from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % _FOLDS == 0


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """At most ``most`` documents as ``text`` and ``label`` (0 or 1), about equally many of each.

    Chosen by the hash of their ``doc_id``, so the same tables give the same sample.
    Held-out documents, null labels and rows without a ``doc_id`` are left out.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label"))
    known = known.where(F.col("label").isin(0, 1) & ~held_out())
    order = [F.xxhash64("doc_id"), "doc_id"]
    half = [known.where(F.col("label") == y).orderBy(*order).limit(most // 2) for y in (0, 1)]
    return docs.select("doc_id", "text").join(half[0].union(half[1]), "doc_id").select("text", "label")
