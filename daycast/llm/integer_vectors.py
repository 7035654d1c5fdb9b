"""Vectors as whole numbers, so that sums and products over all rows are exact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daycast.workspace import materialize

#: Scaled components are held within this, so that squares add up in 64 bits.
LIMIT = 1 << 23


def integer_vectors(vectors: DataFrame, scale: int, path: str, keep: tuple[str, ...] = ("vec_id",)) -> DataFrame:
    """Write ``keep`` and ``x``, each component of ``embedding`` as floor(``scale`` * component).

    Rows whose vector is null, empty or holds null or non-finite components are left out,
    and so are those whose length is not that of the first such row by ``vec_id``. Scaled
    components beyond ``LIMIT`` in size count as that.
    """
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & finite)
    first = rows.orderBy(F.asc_nulls_last("vec_id"), "embedding").select(F.size("embedding")).first()
    scaled = lambda c: F.floor(F.greatest(F.least(c.cast("double") * scale, F.lit(float(LIMIT))), F.lit(-float(LIMIT))))
    whole = F.transform("embedding", lambda c: scaled(c).cast("int"))
    return materialize(rows.where(F.size("embedding") == (first[0] if first else 0)).select(*keep, whole.alias("x")), path)
