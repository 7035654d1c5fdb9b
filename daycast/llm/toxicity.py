"""Toxicity by multiple-instance learning: documents have labels, sentences get scores.

A document is toxic if at least one of its sentences is. Each sentence has a
probability of its own, and the document's is their noisy-or. Only document
labels are needed to fit it, and the fitted model then points at sentences.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SLOTS = 1 << 18
_WORD = re.compile(r"\w+")
_SENTENCE = re.compile(r"[^.!?\n]+")
_REMEMBER = 300_000
#: The logit of a sentence that says nothing: thousands of them still make no toxic document.
_BIAS = -10.0
_RATE, _DECAY = 1.0, 1e-3


def _slots(word: str) -> tuple[int, int]:
    """Weights of a word: one for itself and one for its first letters, which new words may share."""
    data = word.encode()
    return zlib.crc32(data) % _SLOTS, zlib.crc32(word[:4].encode(), 7) % _SLOTS


def _softplus(x: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, x)


@dataclass
class SentenceModel:
    """A weight per hashed word and word start, and the score of a sentence without any."""

    weights: np.ndarray
    bias: float
    _known: dict[str, float] = field(default_factory=dict)

    def __getstate__(self) -> dict:
        return {"weights": self.weights, "bias": self.bias, "_known": {}}

    def sentences(self, text: str | None) -> list[tuple[int, int, float]]:
        """Start, end and logit of each sentence that has words."""
        known, out = self._known, []
        for match in _SENTENCE.finditer(text or ""):
            if words := set(_WORD.findall(match[0].lower())):
                for word in words.difference(known):
                    known[word] = float(sum(self.weights[slot] for slot in _slots(word)))
                out.append((*match.span(), self.bias + sum(map(known.__getitem__, words))))
        if len(known) > _REMEMBER:
            known.clear()
        return out

    def score(self, sentences: list[tuple[int, int, float]]) -> float:
        """Noisy-or over the sentences; 0 without any."""
        return float(-np.expm1(-_softplus(np.array([z for *_, z in sentences])).sum()))


def _instances(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per document the slots of its sentences' distinct words, and how many each sentence has."""
    for batch in batches:
        rows = []
        for text, label in zip(batch["text"], batch["label"], strict=True):
            found = [set(_WORD.findall(x.lower())) for x in _SENTENCE.findall(text or "")]
            found = [words for words in found if words]
            slots = [s for words in found for word in sorted(words) for s in _slots(word)]
            sizes = [2 * len(words) for words in found]
            rows.append((label, np.array(slots, "<i4").tobytes(), np.array(sizes, "<i4").tobytes()))
        yield pd.DataFrame(rows, columns=["label", "slots", "sizes"])


def fit_toxicity(sample: DataFrame, passes: int = 16, seed: int = 7) -> SentenceModel:
    """Fit sentence weights to the document labels of a bounded ``sample`` (``text``, ``label``).

    Texts without words teach nothing. A sample without both labels gives a model
    that finds every document harmless.
    """
    rows = sample.mapInPandas(_instances, "label int, slots binary, sizes binary").collect()
    docs = [(r.label, np.frombuffer(r.slots, "<i4"), np.frombuffer(r.sizes, "<i4")) for r in rows if r.sizes]
    weights = np.zeros(_SLOTS, np.float32)
    if len({y for y, *_ in docs}) < 2:
        return SentenceModel(weights, 3 * _BIAS)
    docs.sort(key=lambda d: (d[0], len(d[1]), d[1].tobytes()))
    speed = np.full(_SLOTS, 1e-2, np.float32)
    random = np.random.default_rng(seed)
    for turn in range(passes):
        order = random.permutation(len(docs))
        for at in range(0, len(docs), 64):
            part = [docs[i] for i in order[at : at + 64]]
            slots, sizes = (np.concatenate([d[k] for d in part]) for k in (1, 2))
            toxic = np.array([d[0] for d in part])
            owner = np.repeat(np.arange(len(part)), [len(d[2]) for d in part])
            starts = np.cumsum(sizes) - sizes
            z = np.add.reduceat(weights[slots].astype(float), starts) + _BIAS
            harm = np.bincount(owner, _softplus(z), len(part))
            # Of a harmless document every sentence should fall; of a toxic one those should
            # rise that already look worst, the more the less the document is explained.
            pull = np.where(toxic == 1, -1 / np.expm1(np.clip(harm, 1e-6, 50)), 1.0)
            slope = np.clip(pull[owner], -1e3, 1) / (1 + np.exp(-z))
            grad = np.bincount(slots, np.repeat(slope, sizes), _SLOTS) + _DECAY * weights
            speed += grad**2
            weights -= (_RATE / np.sqrt(speed) * grad).astype(np.float32)
    return SentenceModel(weights, _BIAS)


def score_toxicity(docs: DataFrame, model: SentenceModel) -> DataFrame:
    """Score every whole ``text``: ``doc_id``, ``score`` and the offending ``sentences``.

    ``score`` is between 0 and 1; null, empty and wordless texts score 0. ``sentences``
    lists start, end and score of the sentences that are toxic by themselves (0.5 or
    more). Every row gives one row, with or without a ``doc_id``; other columns are ignored.
    """
    model = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("score double, sentences array<struct<start:int,end:int,score:double>>")
    def judge(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            found = model.value.sentences(text)
            bad = [
                {"start": a, "end": b, "score": float(1 / (1 + np.exp(-z)))} for a, b, z in found if z >= 0
            ]
            rows.append((model.value.score(found), bad))
        return pd.DataFrame(rows, columns=["score", "sentences"])

    return docs.select("doc_id", judge("text").alias("judged")).select("doc_id", "judged.*")
