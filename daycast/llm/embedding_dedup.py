"""Near-duplicate embeddings by comparing tiles, leading principal axes first.

Vectors are turned so that their first coordinates carry the most. The product of
two tiles is summed up a few coordinates at a time; what is still missing is at most
the product of the two remainders' lengths, so nearly all pairs are given up after
the first coordinates and only the others are finished.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daycast.llm.buckets import spanning_links
from daycast.llm.components import connected_components
from daycast.llm.files import new_file, open_file
from daycast.workspace import materialize, run_folder

_STEP = 16
#: Bounds are rounded, so a pair is given up only if it misses the threshold by more than this.
_MARGIN = 1e-9


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.98, tile_rows: int = 1024) -> DataFrame:
    """Link vectors with the same ``label`` whose cosine is at least ``threshold``.

    Takes ``vec_id``, ``embedding`` and ``label``. Returns a row for each row: ``vec_id``,
    ``n_links`` (other vectors linked directly), ``component_id`` (smallest ``vec_id``
    that links lead to, itself included) and ``kept`` (it is that vector). Rows with a null
    id or label, and vectors that are null, zero or hold a null or non-finite component,
    link with nothing; vectors of different lengths do not link. Equal vectors are
    compared once and counted each. Other columns are ignored.
    """
    spark, folder = vectors.sparkSession, run_folder(vectors.sparkSession, "embeddings")
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = finite & F.exists("v", lambda x: x != 0) & F.col("vec_id").isNotNull() & F.col("label").isNotNull()
    groups = rows.where(usable).groupBy("label", "v").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    groups = materialize(groups, f"{folder}/distinct")

    axes = _principal_axes(groups)
    tiles = materialize(
        groups.mapInPandas(_turn(axes), "label string, size int, lead double, node long, copies long, v array<double>")
        .repartitionByRange("label", "size", "lead", "node")
        .sortWithinPartitions("label", "size", "lead", "node")
        .mapInPandas(
            _write_tiles(axes, folder, tile_rows), "label string, size int, tile long, path string, low double, high double"
        ),
        f"{folder}/tiles",
    )
    # The leading coordinates of unit vectors this alike differ by no more than the vectors do.
    reach = float(np.sqrt(max(0.0, 2 - 2 * threshold))) + _MARGIN
    other = tiles.select("label", "size", *(F.col(c).alias(f"{c}_2") for c in ("tile", "path", "low", "high")))
    pairs = tiles.join(other, ["label", "size"]).where(
        (F.col("tile") <= F.col("tile_2"))
        & (F.col("low_2") <= F.col("high") + reach)
        & (F.col("low") <= F.col("high_2") + reach)
    )
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = materialize(
        pairs.select("path", "path_2").repartition(tasks).mapInPandas(_compare(threshold), "a long, b long, links long"),
        f"{folder}/links",
    )
    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    parts = connected_components(found.where("b IS NOT NULL").select("a", "b"))
    parts = parts.select("node", "component")
    groups = materialize(
        groups.join(counts, "node", "left").join(parts, "node", "left").select(
            "label",
            "v",
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component", "node").alias("component_id"),
        ),
        f"{folder}/groups",
    )
    return rows.join(groups, ["label", "v"], "left").select(
        "vec_id",
        F.when(F.col("vec_id").isNotNull(), F.col("n_links")).alias("n_links"),
        F.when(F.col("vec_id").isNotNull(), F.coalesce("component_id", "vec_id")).alias("component_id"),
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        "component_id",
        F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"),
    )


def _unit(v: np.ndarray) -> np.ndarray:
    v = v / np.abs(v).max(axis=1, keepdims=True)
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def _by_size(batch: pd.DataFrame) -> Iterator[tuple[int, pd.DataFrame, np.ndarray]]:
    for size, rows in batch.groupby(batch["v"].map(len)):
        yield int(size), rows, np.stack(rows["v"].to_numpy())


def _principal_axes(groups: DataFrame) -> dict[int, np.ndarray]:
    """For each vector length the axes, strongest first, from the second moments of all vectors.

    Each task adds up its own rows; one number per pair of coordinates reaches the driver.
    """

    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, _, v in _by_size(batch):
                unit = _unit(v)
                sums[size] = sums.get(size, 0) + unit.T @ unit
        for size, total in sums.items():
            yield pd.DataFrame({"size": size, "i": range(size), "row": list(total)})

    rows = groups.select("v").mapInPandas(moments, "size int, i int, row array<double>")
    cells = rows.select("size", "i", F.posexplode("row").alias("j", "x")).groupBy("size", "i", "j").agg(F.sum("x").alias("x"))
    totals: dict[int, np.ndarray] = {}
    for r in cells.collect():
        totals.setdefault(r.size, np.zeros((r.size, r.size)))[r.i, r.j] = r.x
    return {size: np.linalg.eigh(total)[1][:, ::-1] for size, total in totals.items()}


def _turn(axes: dict[int, np.ndarray]):
    def turn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, rows, v in _by_size(batch):
                lead = _unit(v) @ axes[size][:, 0]
                own = {"label": rows["label"].astype(str), "size": size, "lead": lead}
                yield pd.DataFrame(own | {c: rows[c] for c in ("node", "copies", "v")})

    return turn


def _write_tiles(axes: dict[int, np.ndarray], folder: str, tile_rows: int):
    """Cut the sorted rows into tiles of one label, each a file of its own."""

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, made = TaskContext.get().partitionId(), []

        def close(rows: pd.DataFrame) -> None:
            unit, size = _unit(np.stack(rows["v"].to_numpy())), int(rows["size"].iloc[0])
            tile = part << 32 | len(made)
            path = f"{folder}/files/{part:06d}-{len(made):06d}.npz"
            buffer = io.BytesIO()
            np.savez(buffer, unit=unit, turned=unit @ axes[size], node=rows["node"], copies=rows["copies"])
            with new_file(path) as stream:
                stream.write(buffer.getvalue())
            made.append((rows["label"].iloc[0], size, tile, path, rows["lead"].min(), rows["lead"].max()))

        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch])
            parts = [
                own.iloc[at : at + tile_rows]
                for _, own in rows.groupby(["label", "size"], sort=False)
                for at in range(0, len(own), tile_rows)
            ]
            for own in parts[:-1]:
                close(own)
            rest = parts[-1] if parts else None
        if rest is not None:
            close(rest)
        yield pd.DataFrame(made, columns=["label", "size", "tile", "path", "low", "high"])

    return write


@lru_cache(maxsize=4)
def _tile(path: str) -> dict[str, np.ndarray]:
    with open_file(path) as stream:
        return dict(np.load(io.BytesIO(stream.read())))


def _compare(threshold: float):
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for one, two in zip(batch["path"], batch["path_2"], strict=True):
                here, there = _tile(one), _tile(two)
                i, j = similar_rows(here, there, threshold)
                if one == two:
                    i, j = i[i != j], j[i != j]
                a, b = here["node"][i], there["node"][j]
                counted = [(here["node"], i, there["copies"][j])]
                if one != two:
                    counted.append((there["node"], j, here["copies"][i]))
                for nodes, rows, copies in counted:
                    links = np.bincount(rows, copies, len(nodes)).astype(int)
                    own = links > 0
                    yield pd.DataFrame({"a": nodes[own], "b": pd.array([None] * own.sum(), "Int64"), "links": links[own]})
                a, b = spanning_links(a, b)
                yield pd.DataFrame({"a": a, "b": pd.array(b, "Int64"), "links": 0})

    return compare


def similar_rows(one: dict, two: dict, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """The rows of two tiles whose cosine reaches the threshold, as two arrays of row numbers."""
    a, b = one["turned"], two["turned"]
    i, j = np.arange(len(a)), np.arange(len(b))
    product = np.zeros((len(a), len(b)))
    for at in range(0, a.shape[1], _STEP):
        product += a[i, at : at + _STEP] @ b[j, at : at + _STEP].T
        missing = np.outer(*(np.linalg.norm(x[k, at + _STEP :], axis=1) for x, k in ((a, i), (b, j))))
        hope = product + missing >= threshold - _MARGIN
        rows, columns = hope.any(axis=1), hope.any(axis=0)
        i, j, product = i[rows], j[columns], product[np.ix_(rows, columns)]
        if not len(i):
            break
    rows, columns = np.nonzero(one["unit"][i] @ two["unit"][j].T >= threshold)
    return i[rows], j[columns]
