"""Document quality from statistics of the whole text, by boosted trees."""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daycast.llm.boosting import BoostedTrees, fit_trees

#: Kinds of bytes whose share in the text is a feature each.
_KINDS = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n", b".", b",;:", b"!?", b"|", b"<>{}[]()/\\=_", b"#$%&*@^~+",
    bytes(range(128, 256)),
)
_MEMBER = np.array([[byte in kind for byte in range(256)] for kind in _KINDS], float)


def statistics(text: str | None) -> list[float]:
    """Features of one text; a null text counts as empty."""
    text = text or ""
    counts = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
    size = max(1, int(counts.sum()))
    share = counts[counts > 0] / size
    words, lines = text.split(), text.split("\n")
    n, ends = max(1, len(words)), counts[[33, 46, 63]].sum()
    return [
        np.log1p(len(words)),
        size / n,
        len(set(words)) / n,
        sum(map(eq, words, words[1:])) / n,
        max(map(len, words), default=0),
        np.log1p(len(lines)),
        len(set(lines)) / len(lines),
        n / (1 + ends),
        -float((share * np.log2(share)).sum()),
        *(_MEMBER @ counts / size),
    ]


def _features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"label": batch["label"], "x": [statistics(text) for text in batch["text"]]})


def fit_quality(sample: DataFrame) -> BoostedTrees:
    """Fit to a bounded ``sample`` of ``text`` and ``label`` (1: good)."""
    rows = sample.mapInPandas(_features, "label int, x array<double>").collect()
    rows = sorted((r.label, r.x) for r in rows)
    return fit_trees(np.array([x for _, x in rows]).reshape(len(rows), -1), np.array([y for y, _ in rows]))


def score_quality(docs: DataFrame, model: BoostedTrees, name: str = "quality_score") -> DataFrame:
    """``docs`` with a column ``name`` between 0 and 1, higher for better texts.

    Every row keeps its columns and gets a score; null and empty texts are scored
    as what they are, texts without words. An existing column ``name`` is replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def judge(texts: pd.Series) -> pd.Series:
        if not len(texts):
            return pd.Series([], dtype=float)
        return pd.Series(model.value.predict(np.array([statistics(text) for text in texts])))

    return docs.withColumn(name, judge("text"))
