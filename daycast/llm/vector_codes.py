"""Vector compression: each part of a vector becomes the number of its nearest codebook entry.

The distinct parts of a batch, in lexicographic order, form a trie. Going down it, the
distances to all entries are summed up one dimension at a time, once for all parts that
begin alike; at the leaves they are complete.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daycast.llm.integer_vectors import integer_vectors
from daycast.workspace import run_folder

#: Trie nodes of one depth that are gone down together.
_NODES = 1024


def compress_vectors(
    vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256
) -> tuple[DataFrame, np.ndarray]:
    """Code each ``embedding`` by ``parts`` codebooks of at most ``entries`` (256 or fewer) entries.

    Components are taken as floor(``scale`` * component). The codebooks start as the parts of
    the vectors with the smallest ``vec_id``; each round assigns all parts to their nearest
    entries (the first of equally near ones) and moves each entry to the floor of its parts'
    mean. Returns the rows with ``vec_id``, ``label``, ``code`` (a byte for each part) and
    ``error`` (squared distances to the entries, summed), and the codebooks by part, entry
    and dimension.

    Rows that ``integer_vectors`` leaves out have no code. Rows without a ``vec_id`` come
    last in the choice of first entries; repeated rows count each. Lengths that do not
    divide by ``parts`` are an error. An empty table has no entries and no codes.
    """
    rows = integer_vectors(vectors, scale, f"{run_folder(vectors.sparkSession, 'vector_codes')}/integers", ("vec_id", "label"))
    first = [r.x for r in rows.orderBy(F.asc_nulls_last("vec_id"), "x").limit(entries).select("x").collect()]
    if not first:
        return rows.select("vec_id", "label", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")), np.zeros((parts, 0, 0), int)
    if len(first[0]) % parts:
        raise ValueError(f"vectors of {len(first[0])} components have no {parts} equal parts")
    books = np.array(first, np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)
    for _ in range(rounds):
        cells = rows.select("x").mapInPandas(_sums(books), "cell int, total long")
        cells = cells.groupBy("cell").agg(F.sum("total").alias("total")).collect()
        totals = np.zeros(books.shape[0] * books.shape[1] * (books.shape[2] + 1), np.int64)
        totals[[r.cell for r in cells]] = [r.total for r in cells]
        totals = totals.reshape(*books.shape[:2], -1)
        used = totals[..., :1]
        books = np.where(used > 0, totals[..., 1:] // np.maximum(used, 1), books)
    coded = rows.select("vec_id", "label", _codes(books)("x").alias("coded"))
    return coded.select("vec_id", "label", "coded.code", "coded.error"), books


def nearest_entries(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part and its squared distance; parts are distinct and in order."""
    nearest, error = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
    # True where a part begins a new node: it differs from the one before it up to here.
    begins = np.ones(parts.shape, bool)
    begins[1:] = np.logical_or.accumulate(parts[1:] != parts[:-1], axis=1)

    def descend(nodes: np.ndarray, end: int, depth: int, above: np.ndarray) -> None:
        if depth == parts.shape[1]:
            nearest[nodes] = above.argmin(axis=1)
            error[nodes] = above.min(axis=1)
            return
        children = np.flatnonzero(begins[nodes[0] : end, depth]) + nodes[0]
        parents = np.searchsorted(nodes, children, "right") - 1
        for at in range(0, len(children), _NODES):
            own = children[at : at + _NODES]
            step = (parts[own, depth, None] - book[None, :, depth]) ** 2
            last = children[at + _NODES] if at + _NODES < len(children) else end
            descend(own, last, depth + 1, above[parents[at : at + _NODES]] + step)

    if len(parts):
        descend(np.zeros(1, np.int64), len(parts), 0, np.zeros((1, len(book)), np.int64))
    return nearest, error


def _assigned(x: pd.Series, books: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each part position: the distinct parts, which of them each row has, how often, nearest entries, errors."""
    rows = np.stack(x.to_numpy()).astype(np.int64).reshape(len(x), len(books), -1)
    for at, book in enumerate(books):
        parts, own, counts = np.unique(rows[:, at], axis=0, return_inverse=True, return_counts=True)
        yield parts, own.ravel(), counts, *nearest_entries(parts, book)


def _sums(books: np.ndarray):
    """Per entry, the number of its parts and the sum of each of their components, as numbered cells."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        for batch in batches:
            if len(batch):
                for total, (parts, _, counts, nearest, _) in zip(totals, _assigned(batch["x"], books), strict=True):
                    np.add.at(total, nearest, np.column_stack([counts, counts[:, None] * parts]))
        cells = np.flatnonzero(totals)
        yield pd.DataFrame({"cell": cells, "total": totals.ravel()[cells]})

    return add


def _codes(books: np.ndarray):
    @F.pandas_udf("code binary, error long")
    def code(x: pd.Series) -> pd.DataFrame:
        if not len(x):
            return pd.DataFrame({"code": [], "error": []})
        found = [(nearest[own], error[own]) for _, own, _, nearest, error in _assigned(x, books)]
        codes = np.column_stack([nearest for nearest, _ in found]).astype(np.uint8)
        return pd.DataFrame({"code": [row.tobytes() for row in codes], "error": sum(error for _, error in found)})

    return code
