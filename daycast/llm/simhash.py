"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Comparing each fingerprint with all others, or sending all trees everywhere,
would not scale. A fingerprint within ``radius`` bits of another equals it in at
least two of ``radius + 2`` blocks of its bits, so trees are built per pair of
blocks and value, where the fingerprints that can match meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daycast.llm.buckets import Links, Rows, crowded, link_in_buckets
from daycast.llm.components import connected_components
from daycast.llm.shingles import lowered_words, shingle_hashes
from daycast.workspace import materialize, run_folder

_SLICE = 1 << 14


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of the text's word shingles, repeats included; 0 without words."""
    hashes = shingle_hashes(lowered_words(text), shingle)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _SLICE):
        own = hashes[at : at + _SLICE].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(own, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(bits.view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int, *keep: Column) -> DataFrame:
    """``docs`` rows as ``doc_id``, ``keep`` and ``fingerprint``, a long with the 64 bits."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        found = np.array([fingerprint(text, shingle) for text in texts], np.uint64)
        return pd.Series(found.view(np.int64))

    return docs.select("doc_id", *keep, simhash("text").alias("fingerprint"))


class BKTree:
    """Fingerprints below each other by their distance in bits.

    A child of a node hangs on the edge numbered by its distance to that node, so
    a search follows only edges within the radius of its own distance.
    """

    def __init__(self, prints: np.ndarray):
        self._prints = prints
        self._edges: list[dict[int, int]] = [{} for _ in prints]
        values = prints.tolist()
        for new in range(1, len(values)):
            node = 0
            while (edge := (values[node] ^ values[new]).bit_count()) in self._edges[node]:
                node = self._edges[node][edge]
            self._edges[node][edge] = new

    def near(self, queries: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, int]]:
        """The queries within the radius of each node, for nodes that have any.

        All queries walk the tree together; only those that an edge is open to follow it.
        """
        waiting = [(0, np.arange(len(queries)))]
        while waiting:
            node, asked = waiting.pop()
            far = np.bitwise_count(queries[asked] ^ self._prints[node]).astype(np.int64)
            if (hit := asked[far <= radius]).size:
                yield hit, node
            for edge, child in self._edges[node].items():
                if (open_to := asked[np.abs(far - edge) <= radius]).size:
                    waiting.append((child, open_to))


def _blocks(radius: int) -> list[Column]:
    """Pairs of bit blocks, each with its own number, as keys of buckets."""
    cuts = [64 * k // (radius + 2) for k in range(radius + 3)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(cuts, cuts[1:], strict=False)]
    return [
        F.xxhash64(F.lit(k), F.col("fingerprint").bitwiseAND(F.lit(_signed(x | y))))
        for k, (x, y) in enumerate(combinations(masks, 2))
    ]


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4, *keep: Column) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``radius`` bits.

    Takes ``doc_id`` and ``text``; returns ``doc_id``, ``fingerprint`` (long) and
    ``component_id``, the smallest ``doc_id`` that can be reached over links, itself
    included. ASCII letters are lower-cased and words parted at ASCII white space. A
    text with fewer words than ``shingle`` is one shingle; a null, empty or blank text
    has fingerprint 0 and links like any other. Rows without a ``doc_id`` keep a null
    component, unless a copy with an id lends them its own. Repeated rows stay. Other
    columns are ignored, but for those in ``keep``, which follow ``doc_id``.
    """
    folder = run_folder(docs.sparkSession, "simhash")
    prints = materialize(fingerprints(docs, shingle, *keep), f"{folder}/fingerprints")
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    firsts = materialize(firsts.where("node IS NOT NULL"), f"{folder}/firsts")
    keyed = firsts.select("node", "fingerprint", F.explode(F.array(*_blocks(radius))).alias("bucket"))
    links = link_in_buckets(crowded(keyed, f"{folder}/buckets"), partial(_links, radius=radius))
    parts = connected_components(links)
    groups = firsts.join(parts, firsts.node == parts.node, "left").select(
        F.col("fingerprint"), F.coalesce("component", firsts.node).alias("component_id")
    )
    groups = materialize(groups, f"{folder}/groups")
    return prints.join(groups, "fingerprint", "left").select(
        *[c for c in prints.columns if c != "fingerprint"], "fingerprint", "component_id"
    )


def _links(own: Rows, other: Rows, radius: int) -> Links:
    """All links between the rows of a bucket that lie within the radius."""
    tree = BKTree(own["fingerprint"].view(np.uint64))
    found = [
        (other["node"][hit], np.full(hit.size, own["node"][node]))
        for hit, node in tree.near(other["fingerprint"].view(np.uint64), radius)
    ]
    if not found:
        return own["node"][:0], own["node"][:0]
    a, b = (np.concatenate(x) for x in zip(*found, strict=True))
    return a, b
