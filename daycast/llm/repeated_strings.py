"""Long byte strings that occur more than once, cut out of whole texts.

Equal strings are found as suffix arrays are built by bucket refinement: strings are put
into buckets by a short piece of them, and buckets are split by the buckets of what stands
further on, until these cover the whole length.

To keep the buckets small and few, a string is not filed under its first piece but under
the one with the least hash, which is the same wherever the string stands. Neighbouring
strings mostly share it, so a row stands for a whole range of them. Only the ranges whose
bucket holds another one are looked at again, with their text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daycast.workspace import materialize, run_folder

#: Strings that are hashed at a time; a position among them takes so many bits.
_BLOCK, _POSITION = 1 << 18, 20
_RANGE = ["bucket", "digest", "strings"]
_MIX = np.uint64(0x9E3779B97F4A7C15)


def remove_repeated_strings(docs: DataFrame, length: int = 400, bucket_ranges: int = 1 << 14) -> DataFrame:
    """Cut from each ``text`` the bytes in any string of ``length`` that also starts elsewhere.

    Texts are UTF-8 bytes, and strings do not cross texts. All occurrences go, the first too,
    also within one text and where they overlap; what counts is the text as given. Returns
    ``doc_id``, ``n_bytes``, ``removed`` (maximal stretches with ``start`` and ``end``,
    exclusive) and ``kept`` (the other bytes in a row).

    A null text is an empty one, and texts shorter than ``length`` stay as they are. Repeated
    rows are copies of each other; rows without a ``doc_id`` and those that share one are
    treated like all others. Other columns are ignored. ``length`` is at least 4.

    A bucket of more than ``bucket_ranges`` different ranges is dealt out to several tasks,
    which then compare the hashes of their strings.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "repeated_strings")
    key = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_hash long"
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("bytes"))
    texts = texts.select("doc_id", F.xxhash64("bytes").alias("text_hash"), "bytes")

    ranges = texts.where(F.length("bytes") >= length).mapInArrow(
        _ranges(length), f"{key}, bucket long, digest long, first int, strings int, periodic boolean"
    )
    ranges = materialize(ranges, f"{folder}/ranges")
    shared = ranges.groupBy("bucket").agg(F.count("*").alias("n"), F.max("periodic").alias("periodic"))
    shared = materialize(shared.where("n > 1 OR periodic").select("bucket"), f"{folder}/shared")
    ranges = materialize(ranges.join(shared, "bucket"), f"{folder}/candidates")

    distinct = ranges.groupBy(*_RANGE).agg(
        F.count("*").alias("copies"),
        F.max("periodic").alias("periodic"),
        F.min(F.struct("doc_id", "text_hash", "first")).alias("place"),
    )
    distinct = materialize(distinct, f"{folder}/distinct")
    sizes = materialize(distinct.groupBy("bucket").agg(F.count("*").alias("n")), f"{folder}/sizes")
    open_ranges = distinct.join(sizes, "bucket").where("n > 1 OR (copies = 1 AND periodic)")
    wanted = open_ranges.groupBy(F.col("place.doc_id").alias("own_id"), F.col("place.text_hash").alias("own_hash")).agg(
        F.collect_list(F.struct(*_RANGE, "n", "place.first")).alias("wanted")
    )
    same_text = F.col("doc_id").eqNullSafe(F.col("own_id")) & (F.col("text_hash") == F.col("own_hash"))
    pieces = texts.join(wanted, same_text).select("bytes", "wanted").mapInArrow(
        _pieces(length), "bucket long, digest long, strings int, n long, piece binary"
    )
    parts = F.ceil(F.col("n") / bucket_ranges)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = (
        pieces.withColumn("part", F.pmod("digest", parts).cast("int"))
        .withColumn("split", parts > 1)
        .repartition(tasks, "bucket", "part")
        .sortWithinPartitions("bucket", "part")
        .select(*_RANGE, "part", "split", "piece")
        .mapInArrow(_repeats(length), "bucket long, digest long, strings int, low int, high int, string long")
    )
    found = materialize(found, f"{folder}/found")
    # Strings that occur once in their part of a bucket may still occur in another part.
    loose = found.where("string IS NOT NULL")
    again = loose.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").select("string")
    repeated = (
        found.where("string IS NULL")
        .select(*_RANGE, "low", "high")
        .union(loose.join(again, "string").select(*_RANGE, "low", "high"))
        .union(distinct.where("copies > 1").select(*_RANGE, F.lit(0), "strings"))
    )
    spans = (
        ranges.join(materialize(repeated, f"{folder}/repeated"), _RANGE)
        .groupBy(F.col("doc_id").alias("own_id"), F.col("text_hash").alias("own_hash"))
        .agg(F.collect_list(F.struct(
            (F.col("first") + F.col("low")).alias("start"), (F.col("first") + F.col("high") + (length - 1)).alias("end")
        )).alias("spans"))
    )
    without = F.pandas_udf(_without, "start array<int>, end array<int>, kept binary")
    cut = texts.join(spans, same_text, "left").select(
        "doc_id", F.length("bytes").alias("n_bytes"), without("bytes", "spans.start", "spans.end").alias("cut")
    )
    removed = F.arrays_zip(F.col("cut.start").alias("start"), F.col("cut.end").alias("end"))
    return cut.select("doc_id", "n_bytes", removed.alias("removed"), "cut.kept")


class _Text:
    """Bytes whose substrings can be hashed in constant time."""

    def __init__(self, data: np.ndarray):
        values, powers, self._inverse = _hash_tables(max(1 << len(data).bit_length(), _BLOCK))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * powers[: len(data)], out=self._sums[1:])

    def hashes(self, at: np.ndarray, size: int | np.ndarray) -> np.ndarray:
        """Hashes of the ``size`` bytes from each position on."""
        own = (self._sums[at + size] - self._sums[at]) * self._inverse[at]
        own ^= own >> np.uint64(32)
        own *= _MIX
        return own ^ (own >> np.uint64(29))


@lru_cache(maxsize=2)
def _hash_tables(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number for each byte, and the powers of an odd number and of its inverse."""
    values = np.random.default_rng(7).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
    base = 0xD1342543DE82EF95
    powers = [np.full(size, x, np.uint64) for x in (base, pow(base, -1, 1 << 64))]
    for own in powers:
        own[0] = 1
        np.cumprod(own, out=own)
    return values, *powers


def _ranges(length: int):
    """Ranges of strings that share their bucket: the first one's place, their number and a hash of their bytes."""
    gram = length // 4

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("bytes").cast(pa.large_binary())
            offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
            data = np.frombuffer(texts.buffers()[2], np.uint8) if len(texts) else np.zeros(0, np.uint8)
            for at in range(int(offsets[0]), int(offsets[-1]) - length + 1, _BLOCK):
                block = data[at : min(at + _BLOCK + length - 1, int(offsets[-1]))]
                first, *columns = _block_ranges(block, offsets[1:] - at, length, gram)
                own = np.searchsorted(offsets, first + at, "right") - 1
                rows = pa.array(own)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(rows),
                        batch.column("text_hash").take(rows),
                        *(pa.array(c) for c in (*columns[:2], (first + at - offsets[own]).astype(np.int32), *columns[2:])),
                    ],
                    ["doc_id", "text_hash", "bucket", "digest", "first", "strings", "periodic"],
                )

    return cut


def _block_ranges(block: np.ndarray, ends: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """First string, bucket, digest, number of strings and period flag of each range in a block of texts.

    ``ends`` are the texts' ends, as seen from the block. A string in a range repeats within
    the range itself only if the text there has a period; then the piece with the least hash
    stands there more than once.
    """
    text, window = _Text(block), length - gram + 1
    hashes = text.hashes(np.arange(len(block) - gram + 1), gram)
    mask = np.uint64((1 << _POSITION) - 1)
    least = (hashes & ~mask) | np.arange(len(hashes), dtype=np.uint64)
    size = 1
    while size * 2 <= window:
        least, size = np.minimum(least[:-size], least[size:]), size * 2
    if size < window:
        least = np.minimum(least[: len(least) - (window - size)], least[window - size :])
    place = (least & mask).astype(np.int64)
    near = ends[np.searchsorted(ends, 1) : np.searchsorted(ends, len(block) + length)]
    crossing = np.zeros(len(place) + 1, np.int32)
    np.add.at(crossing, np.clip(near - length + 1, 0, len(place)), 1)
    np.add.at(crossing, np.clip(near, 0, len(place)), -1)
    starts = np.flatnonzero(np.cumsum(crossing[:-1]) == 0)
    place, bucket = place[starts], hashes[place[starts]]
    new = np.ones(len(starts), bool)
    new[1:] = (bucket[1:] != bucket[:-1]) | (starts[1:] != starts[:-1] + 1)
    begins = np.flatnonzero(new)
    # Where a text has a period, a range could go on for long: it is cut.
    run = np.arange(len(starts)) - np.repeat(begins, np.diff(np.append(begins, len(starts))))
    begins = np.flatnonzero(run % window == 0)
    strings = np.diff(np.append(begins, len(starts)))
    periodic = place[begins] != place[begins + strings - 1]
    first = starts[begins]
    digest = text.hashes(first, strings + length - 1)
    return first, bucket[begins].view(np.int64), digest.view(np.int64), strings.astype(np.int32), periodic


def _pieces(length: int):
    """The bytes of each wanted range."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column("wanted")
            rows = wanted.flatten()
            first, strings = (rows.field(c).to_numpy() for c in ("first", "strings"))
            texts = np.repeat(np.arange(len(batch)), wanted.value_lengths().to_numpy())
            data = [memoryview(x.as_buffer()) for x in batch.column("bytes")]
            pieces = [
                data[k][a:b] for k, a, b in zip(texts.tolist(), first.tolist(), (first + strings + length - 1).tolist(), strict=True)
            ]
            names = [*_RANGE, "n"]
            yield pa.RecordBatch.from_arrays([*(rows.field(c) for c in names), pa.array(pieces, pa.binary())], [*names, "piece"])

    return cut


def _repeats(length: int):
    """The strings of each range that occur more than once in the same part of a bucket.

    ``low`` and ``high`` number the range's strings. For split buckets, each different string
    also has a row with its hash.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_buckets(batches):
            pieces = rows.column("piece").cast(pa.large_binary())
            offsets = np.frombuffer(pieces.buffers()[1], np.int64)[pieces.offset : pieces.offset + len(pieces) + 1]
            text = _Text(np.frombuffer(pieces.buffers()[2], np.uint8)[offsets[0] : offsets[-1]])
            strings = rows.column("strings").to_numpy().astype(np.int64)
            owner = np.repeat(np.arange(len(rows)), strings)
            number = np.arange(len(owner)) - np.repeat(np.cumsum(strings) - strings, strings)
            starts = (offsets[:-1] - offsets[0])[owner] + number
            again = np.flatnonzero(occurs_again(text, starts, length))
            new = np.ones(len(again), bool)
            new[1:] = (np.diff(again) != 1) | (np.diff(owner[again]) != 0)
            begins = np.flatnonzero(new)
            low = again[begins]
            high = again[np.append(begins[1:], len(again)) - 1] if len(again) else again
            split = np.flatnonzero(np.asarray(rows.column("split"))[owner])
            hashes, first = np.unique(text.hashes(starts[split], length), return_index=True)
            loose = split[first]
            own = pa.array(np.concatenate([owner[low], owner[loose]]))
            yield pa.RecordBatch.from_arrays(
                [
                    *(rows.column(c).take(own) for c in _RANGE),
                    pa.array(np.concatenate([number[low], number[loose]]).astype(np.int32)),
                    pa.array(np.concatenate([number[high], number[loose]]).astype(np.int32) + np.int32(1)),
                    pa.concat_arrays([pa.nulls(len(low), pa.int64()), pa.array(hashes.view(np.int64))]),
                ],
                [*_RANGE, "low", "high", "string"],
            )

    return compare


def _whole_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows again, with no part of a bucket in two batches, and few strings in each."""
    rest = None
    for batch in batches:
        rows = batch if rest is None else pa.concat_batches([rest, batch])
        if not len(rows):
            continue
        last = (rows.column("bucket").to_numpy() == rows.column("bucket")[-1].as_py()) & (
            rows.column("part").to_numpy() == rows.column("part")[-1].as_py()
        )
        at = int(last.argmax())
        if at:
            yield from _small_steps(rows.slice(0, at))
        rest = rows.slice(at)
    if rest is not None:
        yield rest


def _small_steps(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Whole parts of buckets, about ``_BLOCK`` strings at a time: a string takes far more memory than its bytes."""
    strings = rows.column("strings").to_numpy().astype(np.int64)
    begins = np.ones(len(rows), bool)
    begins[1:] = (np.diff(rows.column("bucket").to_numpy()) != 0) | (np.diff(rows.column("part").to_numpy()) != 0)
    begins = np.flatnonzero(begins)
    step = (np.cumsum(strings) - strings)[begins] // _BLOCK
    for a, b in pairwise([*begins[np.diff(step, prepend=-1) != 0].tolist(), len(rows)]):
        yield rows.slice(a, b - a)


def occurs_again(text: _Text, starts: np.ndarray, length: int) -> np.ndarray:
    """Whether the string of ``length`` bytes at each start also stands at another one."""
    again = np.zeros(len(starts), bool)
    initial = text.hashes(starts, length // 4)
    left = np.flatnonzero(_shared(np.unique(initial, return_inverse=True)[1]))
    again[left[_shared(_buckets(text, starts[left], length, length // 4))]] = True
    return again


def _shared(buckets: np.ndarray) -> np.ndarray:
    return np.bincount(buckets)[buckets] > 1 if len(buckets) else np.zeros(0, bool)


def _buckets(text: _Text, at: np.ndarray, size: int, gram: int) -> np.ndarray:
    """A bucket number for each position, the same for equal strings of ``size`` bytes.

    The buckets of half the size, of these positions and of those where the second half
    begins, are refined: sorted by both, each different pair is a bucket of its own.
    """
    if size <= gram:
        return text.hashes(at, size)
    half = -(-size // 2)
    own = _buckets(text, np.concatenate([at, at + (size - half)]), half, gram)
    here, later = own[: len(at)], own[len(at) :]
    order = np.lexsort((later, here))
    new = np.zeros(len(at), np.int64)
    new[1:] = (np.diff(here[order]) != 0) | (np.diff(later[order]) != 0)
    buckets = np.empty(len(at), np.int64)
    buckets[order] = np.cumsum(new)
    return buckets


def _without(data: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
    """Put the spans together where they touch, and the bytes outside them in a row."""
    rows = []
    for text, start, end in zip(data, starts, ends, strict=True):
        if start is None:
            rows.append(([], [], text))
            continue
        order = np.argsort(start)
        start, reach = start[order], np.maximum.accumulate(end[order])
        new = np.flatnonzero(np.append(True, start[1:] > reach[:-1]))
        start, end = start[new], reach[np.append(new[1:], len(reach)) - 1]
        edges = zip([0, *end.tolist()], [*start.tolist(), len(text)], strict=True)
        rows.append((start, end, b"".join([text[a:b] for a, b in edges])))
    return pd.DataFrame(rows, columns=["start", "end", "kept"])
