"""Reductions to one row per key by an explicit precedence.

``latest_per_key`` keeps, for each key, the row that is greatest in the given
precedence columns (then in the value columns, so that ties are settled the
same way whatever order the rows are read in). It is one hash aggregation of
``max(struct(...))``: Spark combines map-side before the shuffle, so a key
that holds a large share of the rows costs one partial row per task, not a
hot reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daycast.sources.schemas import PREDICTION_COLUMNS, PREDICTION_KEY


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    precedence: Sequence[str],
    values: Sequence[str],
    keep_precedence: bool = False,
) -> DataFrame:
    """One row per ``keys``: the greatest by ``precedence``, then by ``values``."""
    packed = F.max(F.struct(*[F.col(c) for c in [*precedence, *values]])).alias("_winner")
    out_cols = [*precedence, *values] if keep_precedence else list(values)
    return df.groupBy(*keys).agg(packed).select(
        *keys, *[F.col(f"_winner.{c}").alias(c) for c in out_cols]
    )


# A keyed prediction write wins by batch number, then write time, then the
# larger prediction.
PREDICTION_PRECEDENCE = ["batch_id", "written_at"]


def keyed_predictions(writes: DataFrame) -> DataFrame:
    """The keyed prediction table: the last write for each (station, year, month, day)."""
    return latest_per_key(writes, PREDICTION_KEY, PREDICTION_PRECEDENCE, ["prediction"]).select(
        *PREDICTION_COLUMNS
    )


# Among messages for one station and day, the latest arrival wins; the log
# position settles equal arrival times.
MESSAGE_PRECEDENCE = ["arrived_at", "partition_id", "log_offset"]


def latest_reports(decoded: DataFrame) -> DataFrame:
    """One report per (station, date) from decoded messages: the latest arrival wins."""
    rows = decoded.where(F.col("station").isNotNull() & F.col("date").isNotNull())
    return latest_per_key(rows, ["station", "date"], MESSAGE_PRECEDENCE, ["degrees", "raining"])
