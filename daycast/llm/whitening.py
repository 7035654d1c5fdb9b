"""Whitening: vectors turned and scaled so that their components are uncorrelated, with variance 1.

The sums of products behind the covariance are exact. Each dimension's numbers, shifted to
start at zero, are cut into bits; the bits of 64 rows make a word. The rows that have both of
two bits set are counted by AND and popcount, and each count has the weight of its bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daycast.llm.integer_vectors import LIMIT, integer_vectors
from daycast.workspace import materialize, run_folder

_LONG = 1 << 63


def whiten(vectors: DataFrame, components: int = 32, scale: int = 64) -> DataFrame:
    """Project each ``embedding`` on the leading eigenvectors of the covariance, each scaled to variance 1.

    Components are taken as floor(``scale`` * component). Returns ``vec_id``, ``whitened`` (an
    array, strongest component first), ``explained`` (each component's share of the variance),
    ``n`` (vectors fitted), ``deviation`` (squared distance from the mean times n squared,
    exact; null if it does not fit 64 bits) and ``identity_error`` (how far the covariance of
    ``whitened`` is from the identity, at most).

    Rows that ``integer_vectors`` leaves out are not fitted and have no row. Repeated rows
    count each. Directions without variance are no components, so equal vectors have none. An
    empty table has an empty result. Other columns are ignored.
    """
    folder = run_folder(vectors.sparkSession, "whitening")
    rows = integer_vectors(vectors, scale, f"{folder}/integers")
    n, sums, products = _moments(rows)
    # n * n times the covariance, in whole numbers.
    centred = n * products - np.outer(sums, sums)
    covariance = (centred / max(n * n, 1)).astype(float)
    values, axes = np.linalg.eigh(covariance) if n else (np.zeros(0), np.zeros((0, 0)))
    total = float(np.trace(covariance))
    kept = np.flatnonzero(values > total * len(values) * np.finfo(float).eps)[::-1][:components]
    turned = rows.select("vec_id", _project(n, sums, axes[:, kept] / np.sqrt(values[kept]))("x").alias("own"))
    turned = materialize(turned.select("vec_id", "own.*"), f"{folder}/whitened")
    return turned.select(
        "vec_id",
        "whitened",
        F.array(*[F.lit(float(v)) for v in values[kept] / (total or 1)]).cast("array<double>").alias("explained"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        F.lit(_identity_error(turned, len(kept))).alias("identity_error"),
    )


def cross_products(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of the columns and of the products of any two columns, from packed bit planes."""
    low = x.min(axis=0)
    shifted = np.zeros((-len(x) % 64 + len(x), x.shape[1]), np.int64)
    shifted[: len(x)] = x - low
    bits = max(int(shifted.max()).bit_length(), 1)
    planes = shifted.T[:, None] >> np.arange(bits)[None, :, None] & 1
    words = np.ascontiguousarray(np.packbits(planes.astype(bool), axis=2)).view(np.uint64)
    weights = 1 << np.arange(bits)
    sums = np.bitwise_count(words).sum(axis=2, dtype=np.int64) @ weights
    flat = words.reshape(-1, words.shape[2])
    products = np.zeros((len(low), len(low)), np.int64)
    for at, own in enumerate(words):
        for weight, plane in zip(weights, own, strict=True):
            both = np.bitwise_count(flat & plane).sum(axis=1, dtype=np.int64)
            products[at] += weight * (both.reshape(-1, bits) @ weights)
    moved = np.outer(low, sums)
    return sums + len(x) * low, products + moved + moved.T + len(x) * np.outer(low, low)


def _moments(rows: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """The number of rows, the sums of ``x`` and of its products, in whole numbers of any size.

    One number for each pair of dimensions reaches the driver.
    """

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for batch in batches:
            if len(batch):
                # A column of ones makes the count and the sums products like the others.
                x = np.stack(batch["x"].to_numpy()).astype(np.int64)
                total = total + cross_products(np.column_stack([np.ones(len(x), np.int64), x]))[1].astype(object)
        if np.ndim(total):
            yield pd.DataFrame({"cell": np.arange(total.size), "total": [Decimal(v) for v in total.ravel()]})

    cells = rows.select("x").mapInPandas(add, "cell long, total decimal(38, 0)")
    cells = cells.groupBy("cell").agg(F.sum("total").alias("total")).orderBy("cell").collect()
    side = int(np.sqrt(len(cells)))
    total = np.array([int(r.total) for r in cells], object).reshape(side, side)
    return (total[0, 0], total[0, 1:], total[1:, 1:]) if side else (0, total[0:0].ravel(), total)


def _project(n: int, sums: np.ndarray, axes: np.ndarray):
    @F.pandas_udf("deviation long, whitened array<double>")
    def project(x: pd.Series) -> pd.DataFrame:
        if not len(x):
            return pd.DataFrame({"deviation": [], "whitened": []})
        kind = np.int64 if 4 * n * LIMIT < _LONG else object
        centred = n * np.stack(x.to_numpy()).astype(kind) - sums.astype(kind)
        most = max(int(abs(centred).max()), 1)
        exact = centred.astype(np.int64 if most * most * len(sums) < _LONG else object)
        deviation = [int(d) if d < _LONG else None for d in (exact * exact).sum(axis=1)]
        whitened = (centred / n).astype(float) @ axes
        return pd.DataFrame({"deviation": pd.array(deviation, "Int64"), "whitened": list(whitened)})

    return project


def _identity_error(turned: DataFrame, size: int) -> float:
    """The largest entry of the covariance of ``whitened`` minus the identity."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            if len(batch):
                own = np.column_stack([np.ones(len(batch)), np.stack(batch["whitened"].to_numpy())])
                total += own.T @ own
        yield pd.DataFrame({"cell": np.arange(total.size), "total": total.ravel()})

    if not size:
        return 0.0
    cells = turned.select("whitened").mapInPandas(add, "cell int, total double")
    cells = cells.groupBy("cell").agg(F.sum("total").alias("total")).orderBy("cell").collect()
    total = np.array([r.total for r in cells]).reshape(size + 1, size + 1)
    mean = total[0, 1:] / total[0, 0]
    covariance = total[1:, 1:] / total[0, 0] - np.outer(mean, mean)
    return float(abs(covariance - np.eye(size)).max())
