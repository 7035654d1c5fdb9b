"""A corpus as token ids: one wavelet-matrix file per shard, in document order."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daycast.llm.encoding import ID, encoded
from daycast.llm.files import new_file, open_file
from daycast.llm.wavelet import read_shard, write_shard
from daycast.workspace import materialize


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int,
    shard_tokens: int = 1 << 22,
) -> DataFrame:
    """Encode ``text`` and write the ids under ``folder`` in ascending ``doc_id`` order.

    Documents are range-sorted by ``doc_id``; each task fills shards of whole
    documents and closes one when it holds ``shard_tokens`` ids. A null or empty
    text is its end id alone. Rows without a ``doc_id`` come first and keep none;
    rows that share one follow each other in the order of their texts. Other
    columns are ignored. Returns the manifest, one row per shard: ``path``,
    ``docs``, ``tokens`` and ``start``, the number of ids before it. An empty
    table has an empty manifest.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, made, start = TaskContext.get().partitionId(), [], 0
        keys: list = []
        ids: list[bytes] = []
        held = 0

        def close() -> None:
            nonlocal keys, ids, held, start
            path = f"{folder}/shards/{part:06d}-{len(made):06d}.wvm"
            lengths = [len(x) // ID.itemsize for x in ids]
            with new_file(path) as stream:
                write_shard(stream, np.frombuffer(b"".join(ids), ID), keys, lengths)
            made.append((part, path, len(keys), held, start))
            keys, ids, held, start = [], [], 0, start + held

        for batch in batches:
            texts = encoded(batch["text"].tolist(), tokenizer, end_id)
            for key, own in zip(batch["doc_id"], texts, strict=True):
                keys.append(None if key is None else int(key))
                ids.append(own)
                held += len(own) // ID.itemsize
                if held >= shard_tokens:
                    close()
        if keys:
            close()
        yield pd.DataFrame(made, columns=["part", "path", "docs", "tokens", "start"])

    # Keys travel as strings: pandas would turn a long column with nulls into floats.
    shards = materialize(
        docs.select("doc_id", "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .select(F.col("doc_id").cast("string").alias("doc_id"), "text")
        .mapInPandas(write, "part int, path string, docs long, tokens long, start long"),
        f"{folder}/shard_sizes",
    )
    # One row per writing task, so a single running sum is cheap.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    tasks = shards.groupBy("part").agg(F.sum("tokens").alias("own"))
    tasks = tasks.select("part", F.coalesce(F.sum("own").over(before), F.lit(0)).alias("base"))
    return shards.join(tasks, "part").select(
        "path", "docs", "tokens", (F.col("base") + F.col("start")).alias("start")
    )


def read_token_store(manifest: DataFrame) -> DataFrame:
    """Read every shard back: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` per document."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch["path"], batch["start"], strict=True):
                with open_file(path) as stream:
                    matrix, keys, lengths = read_shard(stream)
                ids = matrix.ids().astype(ID, copy=False)
                ends = np.cumsum(lengths)
                sums = [zlib.crc32(ids[b - n : b]) for n, b in zip(lengths, ends, strict=True)]
                yield pd.DataFrame({
                    "doc_id": pd.array(keys, "Int64"),
                    "start": start + ends - lengths,
                    "n_tokens": lengths,
                    "ids_crc32": sums,
                })

    # Shards are few and heavy: deal them out one by one, not by the size of their rows.
    tasks = int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return manifest.repartition(tasks).mapInPandas(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )
