"""Token ids by the ``tokenizers`` library, with the ids of known words kept.

Byte-level and word-level BPE never merge across a single space between two
other characters, so the ids of a text are those of its words in a row. Most
words of a corpus have been seen before, which saves most of the merging.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, filterfalse

import numpy as np
from tokenizers import Tokenizer

#: The width of one stored id: unsigned, little-endian.
ID = np.dtype("<u4")
_BREAK = re.compile(r"(?<=\S) (?=\S)")
_WIDE_SPACE = re.compile(r"\s\s")
_LONG_WORD = 64


#: Between a word and the mark that follows it, and between a line's last mark and the next word.
_JOINT = re.compile(r"(?<=[^\W\d_])(?=[.,;:!?])|(?<=[.,;:!?]\n)(?=[^\W\d_])")


class Encoder:
    """Encodes texts to the bytes of their ids.

    ``remember`` bounds how many words are kept, apart from as many of their parts:
    words without the marks around them. Rarer words are encoded anew.
    """

    def __init__(self, path: str, remember: int = 400_000):
        self._tokenizer = Tokenizer.from_file(path)
        self._remember = remember
        self._known: dict[str, bytes] = {}
        self._parts: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, 4 bytes each; an empty text has none."""
        known, parts = self._known, self._parts
        cut = [_words(text) for text in texts]
        found = [list(map(known.get, words)) for words in cut]
        gaps = [[k for k, x in enumerate(ids) if x is None] for ids in found]
        fresh = {words[k] for words, own in zip(cut, gaps, strict=True) for k in own}
        pieces = {word: _parts(word) for word in fresh}
        new = set(filterfalse(parts.__contains__, chain.from_iterable(pieces.values())))
        parts.update(self._encode_parts(list(new)))
        late = {word: b"".join([parts[x] for x in own]) for word, own in pieces.items()}
        for words, ids, own in zip(cut, found, gaps, strict=True):
            for k in own:
                ids[k] = late[words[k]]
        if len(known) < self._remember:
            known.update((word, ids) for word, ids in late.items() if len(word) <= _LONG_WORD)
        full = len(parts) > self._remember
        for part in new:
            if full or len(part) > _LONG_WORD:
                del parts[part]
        return [b"".join(ids) for ids in found]

    def _encode_parts(self, parts: list[str]) -> Iterator[tuple[str, bytes]]:
        texts = [x[1:] if x[0] == "\t" else f" {x}" for x in parts]
        ids = [x.ids for x in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        flat = np.fromiter(chain.from_iterable(ids), ID).tobytes()
        ends = (np.cumsum([len(x) for x in ids], dtype=int) * ID.itemsize).tolist()
        return ((x, flat[a:b]) for x, a, b in zip(parts, [0, *ends], ends, strict=False))


def _parts(word: str) -> list[str]:
    """The word without its marks, the marks, and what follows on the next line, each but the first after a tab."""
    if word.isalpha():
        return [word]
    first, *rest = _JOINT.split(word)
    return [first, *("\t" + part for part in rest)]


def _words(text: str) -> list[str]:
    """The text cut at single spaces; the first word is marked by a tab, as no space precedes it."""
    if not text:
        return []
    if text[0] == " " or text[-1] == " " or _WIDE_SPACE.search(text):
        words = _BREAK.split(text)
    else:
        words = text.split(" ")
    words[0] = "\t" + words[0]
    return words


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of this process for a tokenizer file."""
    return Encoder(path)


def encoded(texts: list[str | None], path: str, end_id: int, step: int = 256):
    """Yield the id bytes of each text (null: empty), closed by ``end_id``."""
    end, own = np.array([end_id], ID).tobytes(), encoder(path)
    for at in range(0, len(texts), step):
        for ids in own.encode([text or "" for text in texts[at : at + step]]):
            yield ids + end
