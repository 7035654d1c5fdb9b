"""Change history of keyed readings: which values were current from when to when."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def revisions(
    messages: DataFrame, keys: Sequence[str], precedence: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """One row per change of the ``values`` of a key, in the order of ``precedence``.

    The first of the precedence columns is the time of arrival. A message that repeats the
    values before it (null equals null, NaN equals NaN) is no change. Adds ``revision`` from
    1, ``known_from`` and ``known_to``, null for the current one. One shuffle by key serves
    both windows; a key's messages are sorted with spilling, not held in memory.
    """
    in_order = Window.partitionBy(*keys).orderBy(*precedence)
    now, before = F.struct(*values), F.lag(F.struct(*values)).over(in_order)
    changes = messages.withColumn("_before", before).where(F.col("_before").isNull() | ~now.eqNullSafe(F.col("_before")))
    return changes.select(
        *keys,
        F.row_number().over(in_order).alias("revision"),
        *values,
        F.col(precedence[0]).alias("known_from"),
        F.lead(precedence[0]).over(in_order).alias("known_to"),
    )


def known_at(time: Column) -> Column:
    """Whether a revision was the current one at ``time``."""
    return (F.col("known_from") <= time) & (F.col("known_to").isNull() | (time < F.col("known_to")))
