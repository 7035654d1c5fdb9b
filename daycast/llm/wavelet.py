"""Wavelet matrix over token ids: succinct bit planes with rank and select.

Plane by plane, from the highest bit down, the ids are split stably into those
with a 0 and those with a 1. The planes alone hold the whole sequence, and
answer three questions without decoding it: which id is at a position, how
often an id occurs before a position, and where its k-th occurrence is.
"""

from __future__ import annotations

import json
import struct

import numpy as np
import zstandard

_MAGIC = b"WVMX1\n"
_BLOCK = 64  # bytes of a plane between two sums of its ones


def _word(bits: int) -> type:
    """The narrowest type that holds so many bits, as less memory is moved."""
    return np.uint8 if bits <= 8 else np.uint16 if bits <= 16 else np.uint32


class _Plane:
    """Bits with the number of ones before each block."""

    def __init__(self, packed: np.ndarray, length: int):
        self.packed, self.length = packed, length
        padded = np.zeros(-(-max(len(packed), 1) // _BLOCK) * _BLOCK, np.uint8)
        padded[: len(packed)] = packed
        ones = np.bitwise_count(padded).reshape(-1, _BLOCK).sum(axis=1, dtype=np.int64)
        self.sums = np.concatenate([[0], np.cumsum(ones)])
        self.zeros = length - int(self.sums[-1])

    def bit(self, at: int) -> int:
        return int(self.packed[at >> 3] >> (at & 7)) & 1

    def ones(self, before: int) -> int:
        block = before // (8 * _BLOCK)
        own = self.packed[block * _BLOCK : before >> 3]
        count = int(self.sums[block]) + int(np.bitwise_count(own).sum())
        if before & 7:
            count += int(self.packed[before >> 3] & ((1 << (before & 7)) - 1)).bit_count()
        return count

    def rank(self, bit: int, before: int) -> int:
        ones = self.ones(before)
        return ones if bit else before - ones

    def select(self, bit: int, nth: int) -> int:
        """The position of the bit's occurrence number ``nth``, from 0."""
        sums = self.sums if bit else np.arange(len(self.sums)) * 8 * _BLOCK - self.sums
        block = int(np.searchsorted(sums, nth, side="right")) - 1
        own = np.unpackbits(self.packed[block * _BLOCK : (block + 1) * _BLOCK], bitorder="little")
        return block * 8 * _BLOCK + int(np.flatnonzero(own == bit)[nth - int(sums[block])])


class WaveletMatrix:
    """A sequence of ids below ``2 ** len(planes)``."""

    def __init__(self, planes: list[_Plane], length: int):
        self._planes, self._length = planes, length

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        levels, planes = int(ids.max(initial=1)).bit_length(), []
        rest = ids
        for level in reversed(range(levels)):
            rest = rest.astype(_word(level + 1), copy=False)
            bits = (rest >> level) & 1 == 1
            planes.append(_Plane(np.packbits(bits, bitorder="little"), len(ids)))
            rest = np.concatenate([rest[~bits], rest[bits]])
        return cls(planes, len(ids))

    def __len__(self) -> int:
        return self._length

    def access(self, at: int) -> int:
        """The id at a position."""
        if not 0 <= at < self._length:
            raise IndexError(at)
        value = 0
        for plane in self._planes:
            bit = plane.bit(at)
            value = value << 1 | bit
            at = plane.rank(bit, at) + bit * plane.zeros
        return value

    def count(self, token: int, before: int | None = None) -> int:
        """How often the id occurs before a position, or in all."""
        if token >> len(self._planes):
            return 0
        first, last = 0, self._length if before is None else before
        for plane, bit in self._bits(token):
            first = plane.rank(bit, first) + bit * plane.zeros
            last = plane.rank(bit, last) + bit * plane.zeros
        return last - first

    def find(self, token: int, nth: int = 0) -> int:
        """The position of the id's occurrence number ``nth``, from 0."""
        if not 0 <= nth < self.count(token):
            raise IndexError(nth)
        at = 0
        for plane, bit in self._bits(token):
            at = plane.rank(bit, at) + bit * plane.zeros
        at += nth
        for plane, bit in reversed(list(self._bits(token))):
            at = plane.select(bit, at - bit * plane.zeros)
        return at

    def _bits(self, token: int):
        top = len(self._planes) - 1
        return ((plane, token >> (top - k) & 1) for k, plane in enumerate(self._planes))

    def ids(self) -> np.ndarray:
        """The whole sequence, rebuilt from the lowest plane up."""
        out = np.zeros(self._length, np.uint8)
        for level, plane in enumerate(reversed(self._planes)):
            bits = np.unpackbits(plane.packed, count=self._length, bitorder="little").view(bool)
            out = out.astype(_word(level + 1), copy=False)
            before = np.empty_like(out)
            before[~bits] = out[: plane.zeros]
            before[bits] = out[plane.zeros :] | out.dtype.type(1 << level)
            out = before
        return out


def write_shard(stream, ids: np.ndarray, doc_ids: list[int | None], lengths: list[int]) -> None:
    """One file: a header, the documents' keys and lengths, then each plane, compressed."""
    pack = zstandard.ZstdCompressor(level=1).compress
    keys = np.array([0 if x is None else x for x in doc_ids], "<i8").tobytes()
    gone = np.packbits([x is None for x in doc_ids]).tobytes()
    parts = [pack(x) for x in (keys, gone, np.array(lengths, "<i8").tobytes())]
    parts += [pack(x.packed.tobytes()) for x in WaveletMatrix.build(ids)._planes]
    head = {"docs": len(doc_ids), "tokens": len(ids), "parts": [len(x) for x in parts]}
    head = json.dumps(head).encode()
    stream.write(_MAGIC + struct.pack("<I", len(head)) + head)
    for part in parts:
        stream.write(part)


def read_shard(stream) -> tuple[WaveletMatrix, list[int | None], np.ndarray]:
    """The matrix, the documents' keys and their lengths in tokens."""
    if stream.read(len(_MAGIC)) != _MAGIC:
        raise ValueError("not a token shard")
    head = json.loads(stream.read(struct.unpack("<I", stream.read(4))[0]))
    unpack = zstandard.ZstdDecompressor().decompress
    keys, gone, lengths, *planes = (unpack(stream.read(n)) for n in head["parts"])
    gone = np.unpackbits(np.frombuffer(gone, np.uint8), count=head["docs"])
    doc_ids = [None if g else k for k, g in zip(np.frombuffer(keys, "<i8").tolist(), gone, strict=True)]
    matrix = WaveletMatrix(
        [_Plane(np.frombuffer(x, np.uint8), head["tokens"]) for x in planes], head["tokens"]
    )
    return matrix, doc_ids, np.frombuffer(lengths, "<i8")
