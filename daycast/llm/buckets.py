"""Comparing the rows that share a bucket, whatever the size of the bucket."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daycast.workspace import materialize

Rows = dict[str, np.ndarray]
Links = tuple[np.ndarray, np.ndarray]
#: The columns that tell tiles apart.
TILE = ["bucket", "low", "high"]


def crowded(rows: DataFrame, folder: str, span: tuple[str, str] | None = None) -> DataFrame:
    """The rows whose ``bucket`` holds others as well, with its size as ``n``.

    With ``span``, the names of a row's least and greatest source, only buckets that hold
    different sources count, and both columns are dropped.

    Both the sizes and the result are written under ``folder``, so that a join on
    the bucket reads plain tables and can split the rows of a large one.
    """
    if span is None:
        sizes = rows.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    else:
        # Most buckets hold one row: counting before the shuffle too would hardly make them fewer.
        sizes = rows.select("bucket", *span).repartition("bucket").groupBy("bucket")
        sizes = sizes.agg(F.count("*").alias("n"), F.min(span[0]).alias("low"), F.max(span[1]).alias("high"))
        sizes, rows = sizes.where("n > 1 AND low < high").drop("low", "high"), rows.drop(*span)
    return materialize(rows.join(materialize(sizes, f"{folder}/sizes"), "bucket"), f"{folder}/rows")


def deal_tiles(rows: DataFrame, tile_rows: int = 1024) -> DataFrame:
    """Deal each bucket into shards of about ``tile_rows`` rows, and lay out every pair of shards.

    Adds ``shard``, ``low`` and ``high``; the rows of a tile, which are those of the two shards
    ``low`` and ``high``, follow each other in one task.
    """
    shards = F.ceil(F.col("n") / tile_rows).cast("int")
    tiles = (
        rows.withColumn("shard", F.pmod(F.xxhash64("node"), shards).cast("int"))
        .withColumn("with", F.explode(F.sequence(F.lit(0), shards - 1)))
        .withColumns({"low": F.least("shard", "with"), "high": F.greatest("shard", "with")})
        .drop("n", "with")
    )
    # The number of tasks is given, since the work in a tile does not follow its bytes.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return tiles.repartition(tasks, *TILE).sortWithinPartitions(*TILE)


def link_in_buckets(
    rows: DataFrame, compare: Callable[[Rows, Rows], Links], tile_rows: int = 1024
) -> DataFrame:
    """Links ``a``, ``b`` that ``compare`` finds among rows with the same ``bucket``.

    ``rows`` comes from ``crowded`` and has a unique long ``node`` per row of a bucket
    and what ``compare`` needs. Every two rows of a bucket meet: a large bucket is
    dealt into shards of about ``tile_rows`` rows, and each pair of shards is worked on
    by itself. ``compare`` gets the columns of two shards, or twice the same ones, and
    returns the nodes at both ends of what it links; of these, as many links are kept
    as connect the same nodes.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for tile in _tiles(batches):
            here = tile["shard"] == tile["low"][0]
            own = {name: values[here] for name, values in tile.items()}
            other = own if here.all() else {name: values[~here] for name, values in tile.items()}
            if len(own["node"]) and len(other["node"]):
                a, b = spanning_links(*compare(own, other))
                if len(a):
                    yield pd.DataFrame({"a": a, "b": b})

    return deal_tiles(rows, tile_rows).mapInPandas(run, "a long, b long")


def _tiles(batches: Iterator[pd.DataFrame]) -> Iterator[Rows]:
    """The rows of each tile in turn; a tile may span several batches."""
    rest: Rows = {}
    for batch in batches:
        rows = {name: batch[name].to_numpy() for name in batch.columns}
        if rest:
            rows = {name: np.concatenate([rest[name], rows[name]]) for name in rows}
        if not len(rows["bucket"]):
            continue
        new = np.zeros(len(rows["bucket"]) - 1, bool)
        for name in TILE:
            new |= rows[name][1:] != rows[name][:-1]
        starts = [0, *(np.flatnonzero(new) + 1).tolist()]
        for a, b in zip(starts, starts[1:], strict=False):
            yield {name: values[a:b] for name, values in rows.items()}
        rest = {name: values[starts[-1] :] for name, values in rows.items()}
    if rest:
        yield rest


def spanning_links(a: np.ndarray, b: np.ndarray) -> Links:
    """Few links that connect the same nodes: from each node to the smallest one it reaches."""
    if not len(a):
        return a, b
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    one, two = at[: len(a)], at[len(a) :]
    label = np.arange(len(nodes))
    while True:
        least = np.minimum(label[one], label[two])
        new = label.copy()
        np.minimum.at(new, one, least)
        np.minimum.at(new, two, least)
        np.minimum.at(new, label, new)
        new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    linked = label != np.arange(len(nodes))
    return nodes[linked], nodes[label[linked]]
