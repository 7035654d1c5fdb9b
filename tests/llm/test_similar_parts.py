"""Parts of texts and their links, against plain rules."""

from __future__ import annotations

import tracemalloc
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from daycast.llm import paragraph_dedup, repeated_strings
from daycast.llm.buckets import TILE


def components(nodes, links):
    label = {node: node for node in nodes}
    for _ in nodes:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


@pytest.mark.parametrize("meetings", [1, 1 << 21])
def test_links_join_what_is_similar_within_a_tile(monkeypatch, meetings):
    monkeypatch.setattr(paragraph_dedup, "_MEETINGS", meetings)
    random = np.random.default_rng(5)
    rows, expected = [], []
    # The last two buckets are dealt into two shards, of which one tile holds both.
    for bucket, high in [(1, 0), (2, 0), (3, 1), (4, 1)]:
        base = random.integers(0, 1 << 32, 10, np.uint64)
        tile = []
        for k in range(12):
            own = np.where(random.random(10) < 0.1, random.integers(0, 1 << 32, 10, np.uint64), base)
            own = np.append(own, own[: k % 3])
            tile.append((100 * bucket + k, k % 2 if high else 0, own))
        rows += [
            {"node": node, "shard": shard, "bucket": bucket, "low": 0, "high": high, "shingles": own.astype("<u4").tobytes()}
            for node, shard, own in tile
        ]
        for (a, x, one), (b, y, two) in combinations(tile, 2):
            alike = len(set(one) & set(two)) >= 0.8 * len(set(one) | set(two))
            if alike and (x != y or not high):
                expected.append((a, b))
    table = pd.DataFrame(rows).sort_values(TILE, kind="stable")
    # Batches end within tiles.
    batches = [table[at : at + 7] for at in range(0, len(table), 7)]
    found = pd.concat(paragraph_dedup._similar(iter([table[:0], *batches]), 0.8))
    assert expected
    assert components(table["node"], found.itertuples(index=False)) == components(table["node"], expected)


def test_texts_are_cut_alike_alone_and_together():
    random = np.random.default_rng(6)
    word = lambda: "".join(random.choice(list("abcé"), random.integers(1, 6))) + random.choice(["", "", "", "", ".", "\n"])
    texts = [None, "", " \n", "x" * 5000, *(" ".join(word() for _ in range(n)) for n in (3, 7, 8, 30, 400)), "na " * 90, ""]
    hashes, begins, text, start, end = paragraph_dedup.cut_parts(texts, 8)
    together = [(t, s - begins[t], e - begins[t], hashes[s : e - 4].tolist()) for t, s, e in zip(text, start, end, strict=True)]
    alone = []
    for k, one in enumerate(texts):
        hashes, _, _, start, end = paragraph_dedup.cut_parts([one], 8)
        alone += [(k, s, e, hashes[s : e - 4].tolist()) for s, e in zip(start, end, strict=True)]
    assert sorted(together) == sorted(alone)
    assert all(e - s >= 8 for _, s, e, _ in alone)
    assert {t for t, *_ in alone} >= {7, 8, 9}
    # Equal words have equal hashes, and others do not.
    words = [(one or "").encode().lower().split() for one in texts]
    named = {tuple(words[t][s + k : s + k + 5]): h for t, s, _, own in alone for k, h in enumerate(own)}
    assert len(set(named.values())) == len(named)
    assert all(named[tuple(words[t][s + k : s + k + 5])] == h for t, s, _, own in alone for k, h in enumerate(own))


def test_many_small_buckets_are_compared_in_little_memory():
    """Each bucket holds two ranges of 151 strings; in every third one, they share the first 51."""
    random, buckets = np.random.default_rng(7), 3000
    one, two = (random.integers(97, 123, (buckets, 550), np.uint8) for _ in range(2))
    two[::3, :450], two[:, 450] = one[::3, :450], ord("A")
    bucket = np.repeat(np.arange(buckets), 2)
    number = np.zeros(2 * buckets, np.int32)
    columns = {
        "bucket": bucket, "digest": np.arange(2 * buckets), "strings": number + np.int32(151), "part": number,
        "split": number > 0, "piece": [row.tobytes() for pair in zip(one, two, strict=True) for row in pair],
    }
    batch = pa.RecordBatch.from_pydict({name: pa.array(values) for name, values in columns.items()})
    tracemalloc.start()
    found = pa.Table.from_batches(repeated_strings._repeats(400)(iter([batch[:2501], batch[2501:]])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found["digest"].to_pylist() == [k for k in range(2 * buckets) if k // 2 % 3 == 0]
    assert set(zip(found["low"].to_pylist(), found["high"].to_pylist(), strict=True)) == {(0, 51)}
    assert peak < 120e6


def test_equal_parts_of_neighbouring_documents_are_one_row(spark):
    line = "one two three four five six seven eight nine.\n"
    rows = [(3, line), (1, "A first line of eight words, all its own.\n" + line), (2, line * 2), (None, line), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    parts = paragraph_dedup._parts(docs, 8, False).groupBy("node").agg({"doc_id": "min", "first_word": "count"})
    found = {r.node: r for r in paragraph_dedup._parts(docs, 8, True).collect()}
    assert {r.node: r["min(doc_id)"] for r in parts.collect()} == {node: r.first_doc for node, r in found.items()}
    assert sorted((r.first_doc, r.last_doc) for r in found.values())[-1] == (1, 3)
    assert all(len(r.shingles) >= 4 * 4 for r in found.values())
