"""Packing documents into training sequences by best fit over a length histogram.

How many pieces of each length there are is all that best fit needs to know, so
the plan is made from at most one count per length, however large the corpus is.
Each piece then takes the slot that was planned for its rank among the pieces of
its length.
"""

from __future__ import annotations

import uuid
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daycast.llm.encoding import ID, encoded
from daycast.workspace import materialize, run_folder

#: Slots for ranks ``rank`` and up of a length: ``each`` in each sequence from number
#: ``sequence_id`` on, the first of them at ``offset``.
_PLAN = "length int, slots array<struct<rank long, sequence_id long, each long, offset long>>"
#: How ids are kept until they are read again, where all of a batch fit.
_NARROW = np.dtype("<u2")
_STEP = 1000


def plan_best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Slots for ``counts[length]`` pieces of each length, longest first, each where least room is left.

    Sequences that are filled alike are kept as one range, so the plan's size
    depends on the number of lengths and not of pieces.
    """
    open_ranges: dict[int, list[tuple[int, int]]] = defaultdict(list)
    rooms: list[int] = []
    plan, used = [], 0

    def keep(room: int, first: int, number: int) -> None:
        if room and number:
            if not open_ranges[room]:
                insort(rooms, room)
            open_ranges[room].append((first, number))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                new = -(-left // (capacity // length))
                keep(capacity, used, new)
                used += new
                continue
            room = rooms[at]
            first, number = open_ranges[room].pop()
            if not open_ranges[room]:
                rooms.pop(at)
            each = min(room // length, left)
            full = min(number, left // each)
            plan.append((length, rank, first, full, each, capacity - room))
            keep(room - each * length, first, full)
            keep(room, first + full, number - full)
            rank, left = rank + full * each, left - full * each
    return plan


def token_pieces(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int, keep_ids: bool = False
) -> DataFrame:
    """Encode each ``text`` with its end id and cut it into pieces of at most ``capacity`` ids.

    One row per piece: ``doc_id``, ``piece`` from 0, ``start``, ``length``, ``ids_crc32`` (of
    the ids as little-endian unsigned 32-bit integers) and, if asked for, the ``ids``: of 16
    bits each if all of the piece fit, else of 32. ``part`` and ``nth`` number the pieces of
    one length within each task. A null or empty text is one piece with the end id; rows
    without a ``doc_id`` and repeated ones are cut as well. Other columns are ignored.
    """
    width = capacity * ID.itemsize

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, seen = TaskContext.get().partitionId(), defaultdict(int)
        columns = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth", "ids"]
        for batch in batches:
            rows = []
            texts = encoded(batch["text"].tolist(), tokenizer, end_id)
            for key, ids in zip(batch["doc_id"], texts, strict=True):
                if len(rows) >= _STEP:
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
                for piece, at in enumerate(range(0, len(ids), width)):
                    own = ids[at : at + width]
                    length = len(own) // ID.itemsize
                    rows.append((
                        key, piece, at // ID.itemsize, length, zlib.crc32(own), part, seen[length],
                        _narrowed(own) if keep_ids else None,
                    ))
                    seen[length] += 1
            yield pd.DataFrame(rows, columns=columns)

    # Keys travel as strings: pandas would turn a long column with nulls into floats.
    pieces = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text").mapInPandas(
        cut,
        "doc_id string, piece int, start long, length int, ids_crc32 long, part int, nth long, ids binary",
    )
    pieces = pieces.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))
    return pieces if keep_ids else pieces.drop("ids")


def _narrowed(ids: bytes) -> bytes:
    own = np.frombuffer(ids, ID)
    return own.astype(_NARROW).tobytes() if own.max() <= np.iinfo(_NARROW).max else ids


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give each of the ``pieces`` its ``sequence_id`` and its ``offset`` there.

    Sequences hold at most ``capacity`` ids without gaps and are numbered from 0. Pieces
    of equal length are told apart by ``part`` and ``nth`` only, so repeated rows all get
    a place of their own. An empty table gives an empty result.

    The ids do not move for this: the pieces are written in buckets by ``part``, and what is
    joined to them is a row for each part and one for each length.
    """
    spark, folder = pieces.sparkSession, run_folder(pieces.sparkSession, "packing")
    pieces = _bucketed(pieces, f"{folder}/pieces")
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = materialize(pieces.groupBy("length", "part").agg(F.count("*").alias("n")), f"{folder}/counts")
    firsts = counts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    firsts = firsts.groupBy("part").agg(F.map_from_entries(F.collect_list(F.struct("length", "first"))).alias("firsts"))
    firsts = materialize(firsts, f"{folder}/firsts")

    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = defaultdict(list)
    for length, rank, sequence, _, each, offset in plan_best_fit(histogram, capacity):
        slots[length].append((rank, sequence, each, offset))
    # At most one row for each length up to the capacity.
    slots = F.broadcast(spark.createDataFrame(list(slots.items()), _PLAN))
    ranked = pieces.join(firsts.hint("shuffle_hash"), "part").withColumn("rank", F.expr("firsts[length] + nth"))
    placed = ranked.join(slots, "length").withColumn("slot", F.expr("element_at(filter(slots, s -> s.rank <= rank), -1)"))
    return placed.withColumns({
        "sequence_id": F.expr("slot.sequence_id + (rank - slot.rank) div slot.each"),
        "offset": F.expr("slot.offset + (rank - slot.rank) % slot.each * length"),
    }).drop("rank", "firsts", "nth", "part", "slots", "slot")


def _bucketed(pieces: DataFrame, path: str) -> DataFrame:
    """Write the pieces so that a join on ``part`` reads them where they lie."""
    spark, name = pieces.sparkSession, f"pieces_{uuid.uuid4().hex}"
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces.write.bucketBy(tasks, "part").option("path", path).format("parquet").saveAsTable(name)
    written = spark.table(name)
    # Only the name goes; the files under ``path`` stay and are read from there.
    spark.sql(f"DROP TABLE {name}")
    return written


def write_sequences(packed: DataFrame) -> DataFrame:
    """Put the ids of ``packed`` pieces together, write the sequences and return them.

    ``packed`` comes from ``pack``, with ``ids``. One row per sequence: ``sequence_id``, and its
    ``pieces`` in order (``offset``, ``length``, ``doc_id``, ``piece``, ``start``, ``ids``). Pieces
    without a ``doc_id`` and repeated ones have places like all others; no pieces, no sequences.
    """
    piece = F.struct("offset", "length", "doc_id", "piece", "start", "ids")
    sequences = packed.repartition("sequence_id").groupBy("sequence_id").agg(F.array_sort(F.collect_list(piece)).alias("pieces"))
    return materialize(sequences, f"{run_folder(packed.sparkSession, 'sequences')}/sequences")


def read_pieces(sequences: DataFrame) -> DataFrame:
    """One row per piece of the ``sequences``, with its ``ids`` and their checksum as they stand there.

    The ids are little-endian unsigned 32-bit integers.
    """

    def widen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), _STEP):
                rows = batch.slice(at, _STEP)
                lengths, stored = rows.column("length").to_pylist(), rows.column("ids").to_pylist()
                ids = [
                    own if len(own) == n * ID.itemsize else np.frombuffer(own, _NARROW).astype(ID).tobytes()
                    for n, own in zip(lengths, stored, strict=True)
                ]
                rows = rows.set_column(rows.schema.get_field_index("ids"), "ids", pa.array(ids, pa.binary()))
                yield rows.append_column("ids_crc32", pa.array([zlib.crc32(own) for own in ids], pa.int64()))

    pieces = sequences.select("sequence_id", F.inline("pieces"))
    columns = [f"`{c}` {t}" for c, t in pieces.dtypes]
    return pieces.mapInArrow(widen, ", ".join([*columns, "ids_crc32 long"]))
