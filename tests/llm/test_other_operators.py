"""Classifiers, archives and embeddings on small tables with odd rows."""

from __future__ import annotations

import hashlib
from base64 import b32encode
from pathlib import Path

import numpy as np

from daycast.llm import embedding_dedup, quality, queries, toxicity, warc
from daycast.llm.boosting import fit_trees
from daycast.llm.buckets import crowded, link_in_buckets
from daycast.llm.components import connected_components


def test_components_of_paths_stars_and_loops(spark):
    random = np.random.default_rng(1)
    path = random.permutation(60).tolist()
    links = [*zip(path, path[1:], strict=False), *((100, k) for k in range(101, 150)), (200, 200), (None, 3), (7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == dict.fromkeys(range(60), 0) | dict.fromkeys(range(100, 150), 100)


def test_every_two_rows_of_a_large_bucket_meet(spark, scratch):
    rows = spark.range(300).selectExpr("id AS node", "IF(id < 299, 1L, 2L) AS bucket")

    def chain(own, other):
        a, b = np.meshgrid(own["node"], other["node"], indexing="ij")
        return a[abs(a - b) == 1], b[abs(a - b) == 1]

    parts = connected_components(link_in_buckets(crowded(rows, scratch), chain, tile_rows=16)).collect()
    assert {(r.node, r.component) for r in parts} == {(k, 0) for k in range(299)}


def test_archives_keep_each_payload_once(spark, scratch):
    html = {5: "<p>a</p>", 3: "<p>a</p>", 9: None, 8: "", 1: "<p>é</p>" * 4000, 7: "<p>a</p>", 2: "b"}
    pages = [(k, None if k == 2 else f"http://x.example/{k}", h, "extra") for k, h in html.items()]
    pages = spark.createDataFrame(pages, "page_id long, url string, html string, digest string")
    write = lambda name: warc.write_warc(pages, f"{scratch}/{name}", "2024-01-01T00:00:00Z", range_bytes=9000, file_bytes=300)
    manifest = write("one")
    assert {r.sha256 for r in manifest.collect()} == {r.sha256 for r in write("two").repartition(3).collect()}
    assert manifest.count() > 1
    got = {r.page_id: r for r in warc.read_warc(manifest).collect()}
    first = {5: 3, 7: 3, 9: 8}
    for key, text in html.items():
        payload, r = (text or "").encode(), got[key]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), b32encode(hashlib.sha1(payload).digest()).decode())
        assert (r.record_type, r.refers_to) == (("revisit", first[key]) if key in first else ("response", None))
        assert r.payload == (None if key in first else payload)
    assert warc.read_warc(warc.write_warc(pages.limit(0), f"{scratch}/none", "2024-01-01T00:00:00Z")).count() == 0


def test_archive_files_roll_by_compressed_size(spark, scratch):
    html = "array_join(transform(sequence(1, 8000), k -> sha2(concat(id, ' ', k), 256)), '')"
    pages = spark.range(48).selectExpr("id AS page_id", "'http://x.example/' AS url", f"{html} AS html")
    pages.write.parquet(f"{scratch}/pages.parquet")
    assert queries.archive_pages(spark, scratch).count() == 48
    files = list(Path(spark.conf.get("spark.checkpoint.dir")).glob("daycast/warc/*/archives/000000-*.warc.gz"))
    assert len(files) > 1 and all(file.stat().st_size <= queries.ARCHIVE_FILE_BYTES for file in files)


def test_vectors_link_as_all_pairs_do(spark):
    random = np.random.default_rng(4)
    base = random.normal(size=(12, 24))
    vectors = [(base[k % 12] + random.normal(size=24) * 0.02 * (k % 7)).tolist() for k in range(150)]
    rows = [(k, v, k % 12 % 3) for k, v in enumerate(vectors)] + [(200, vectors[0], 0), (201, vectors[0], None)]
    odd = [(202, None, 0), (203, [0.0] * 24, 0), (204, [float("nan")] * 24, 0), (205, [None] * 24, 0), (206, [1.0], 0)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_dedup.near_duplicate_vectors(frame, 0.98, 20).collect()}
    usable = [r for r in rows if r[2] is not None]
    unit = np.array([v for _, v, _ in usable])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    labels, ids = np.array([y for *_, y in usable]), np.array([k for k, *_ in usable])
    linked = (unit @ unit.T >= 0.98) & (labels[:, None] == labels[None])
    component = ids.copy()
    for _ in ids:
        component = np.where(linked, component[None], 999).min(axis=1)
    expected = {k: (n - 1, c, k == c) for k, n, c in zip(ids.tolist(), linked.sum(axis=1).tolist(), component.tolist(), strict=True)}
    assert got == expected | {k: (0, k, True) for k in range(201, 207)}
    assert embedding_dedup.near_duplicate_vectors(frame.limit(0)).count() == 0


def test_trees_learn_a_rule_and_survive_one_label():
    x = np.random.default_rng(6).normal(size=(4000, 3))
    y = ((x[:, 0] > 0) ^ (x[:, 1] > 0.5)).astype(int)
    model = fit_trees(x[:3000], y[:3000])
    assert ((model.predict(x[3000:]) >= 0.5) == y[3000:]).mean() > 0.97
    assert (fit_trees(x, np.ones(4000)).predict(x) > 0.9).all()


def _sentences(seed: int, insult: bool) -> str:
    """Made-up sentences; an insult is one made-up word in one of them."""
    random = np.random.default_rng(seed)
    out = [" ".join(random.choice([f"word{k}" for k in range(60)], 8)) for _ in range(6)]
    if insult:
        out[seed % 6] += f" grumpf{seed % 5}"
    return ". ".join(out)


def test_toxicity_learns_from_documents_and_points_at_sentences(spark):
    rows = [(_sentences(k, k % 2 == 0), int(k % 2 == 0)) for k in range(600)]
    model = toxicity.fit_toxicity(spark.createDataFrame([*rows, (None, 1), ("", 0)], "text string, label int"))
    texts = [(k, _sentences(k, k % 2 == 0), "x") for k in range(1000, 1100)] + [(1, None, "x"), (3, "", "x"), (None, "...", "x")]
    got = toxicity.score_toxicity(spark.createDataFrame(texts, "doc_id long, text string, score string"), model).collect()
    assert len(got) == 103
    assert np.mean([(r.score >= 0.5) == (r.doc_id is not None and r.doc_id % 2 == 0) for r in got]) > 0.97
    text = dict((k, t) for k, t, _ in texts)
    assert all("grumpf" in text[r.doc_id][s.start : s.end] for r in got for s in r.sentences)


def test_quality_tells_prose_from_shouting(spark):
    rows = [(_sentences(k, False) if k % 2 else _sentences(k, False).upper() + "!!", k % 2) for k in range(400)]
    model = quality.fit_quality(spark.createDataFrame(rows, "text string, label int"))
    texts = spark.createDataFrame([(1, rows[1][0]), (2, rows[2][0]), (3, None), (4, "")], "doc_id long, text string")
    got = {r.doc_id: r.quality_score for r in quality.score_quality(texts, model).collect()}
    assert got[1] > 0.9 and got[2] < 0.1 and got[3] == got[4]
    assert quality.score_quality(texts.limit(0), model).count() == 0
