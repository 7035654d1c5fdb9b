"""The stages from raw documents to packed sequences, on made-up documents with odd rows."""

from __future__ import annotations

import os

import numpy as np
import pytest

from daycast.llm import queries

STAGES = [queries.keep_good_documents, queries.keep_one_of_each_group, queries.drop_benchmark_leaks, queries.redact_secrets]
DOCS = "doc_id long, text string, lang string, source string, n_chars long, secrets string, quality_score string, text_hash string"


def prose(seed: int, words: int = 60) -> str:
    """Made-up sentences."""
    random = np.random.default_rng(seed)
    return " ".join(f"{w}." if k % 9 == 8 else w for k, w in enumerate(random.choice([f"wor{chr(97 + k)}d" for k in range(26)], words)))


@pytest.fixture()
def folder(spark, scratch, monkeypatch) -> str:
    monkeypatch.setenv("TOKENIZER_DIR", os.environ["TOKENIZER_DIR"])
    texts = {k: prose(k) if k % 2 else "!!! $$$ 1111 " * 9 + str(k) for k in range(400)}
    spark.createDataFrame([(k, k % 2, 0) for k in texts], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(0, prose(7001, 40))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    copy = prose(5000)
    odd = [
        # Copies under ids 900 and 901; another text has id 901 as well.
        (900, copy), (901, copy), (901, prose(5001)), (None, prose(5002)), (902, None), (903, ""),
        (904, f"{prose(5003)} {prose(7001, 40)} {prose(5004)}"),
        # An invented password.
        (905, f"{prose(5005)} password = hunter2hunter2 {prose(5006)}"), (906, prose(5007)), (906, prose(5007)),
    ]
    rows = [(k, t, "en", "s", len(t or ""), "own", "good", "h") for k, t in [*texts.items(), *odd]]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{scratch}/documents.parquet")
    return scratch


def test_stages_keep_clean_rows_and_their_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for stage in STAGES:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
    rows = docs.collect()
    texts = [(r.doc_id, r.text) for r in rows]
    assert all((r.secrets, r.quality_score, r.text_hash, r.n_chars) == ("own", "good", "h", len(r.text)) for r in rows if r.text)
    assert {(900, prose(5000)), (901, prose(5001)), (None, prose(5002)), (906, prose(5007))} <= set(texts)
    assert (901, prose(5000)) not in texts and 904 not in dict(texts)
    assert texts.count((906, prose(5007))) == 2
    assert dict(texts)[905] == f"{prose(5005)} [secret] {prose(5006)}"
    assert sum(k is not None and k < 400 and k % 2 == 0 for k, _ in texts) == 0
    assert sum(k is not None and k < 400 for k, _ in texts) == 200
    pieces = queries.pack_documents(spark, docs, folder).collect()
    assert len(pieces) == len(texts) and all(len(r.ids) == 4 * r.length for r in pieces)


def test_stages_take_an_empty_table(spark, folder):
    none = spark.createDataFrame([], DOCS)
    for stage in STAGES[1:]:
        assert stage(spark, none, folder).count() == 0
    assert queries.pack_documents(spark, none, folder).count() == 0
