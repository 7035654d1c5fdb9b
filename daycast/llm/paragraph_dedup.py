"""Passages that repeat across documents, by MinHash banding of short paragraphs.

A copied passage can sit in the middle of another document's paragraph, so lines
are cut at the ends of sentences, and the parts are what is compared. Short sentences
are compared together with those that follow, long ones whole and in pieces. Neighbouring
parts that repeat elsewhere are put together again into passages.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daycast.llm.buckets import TILE, crowded, deal_tiles, spanning_links
from daycast.llm.components import connected_components
from daycast.workspace import materialize, run_folder

_SHINGLE = 5
#: Sentences of so many words are also cut inside, at least once in every window of words.
_LONG = 24
_WINDOW = 16
#: Bytes of white space, and those that end a sentence.
_SPACE = np.isin(np.arange(256), list(b" \t\n\r\v\f"))
_CLOSING = np.isin(np.arange(256), list(b".!?"))
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: So many words are hashed, so many documents cut, and so many shared shingles compared, at a time.
_WORDS = 1 << 16
_DOCUMENTS = 200
_MEETINGS = 1 << 21


def choose_bands(similarity: float, recall: float, most: int = 64) -> tuple[int, int]:
    """Bands and rows per band that find a pair of this similarity with at least this chance.

    Of these, the choice with the fewest bands, which is the fewest rows to shuffle.
    """
    fits = (
        (bands, -rows) for bands in range(1, most + 1) for rows in range(1, 9)
        if 1 - (1 - similarity**rows) ** bands >= recall
    )
    bands, rows = min(fits)
    return bands, -rows


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread what tells values apart over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * _FACTOR
    return values ^ (values >> np.uint64(29))


def _shingles(letters: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hashes of every five words in a row, for words between these places."""
    words = [np.zeros(0, np.uint64)]
    for at in range(0, len(starts), _WORDS):
        start, length = starts[at : at + _WORDS], (stops - starts)[at : at + _WORDS]
        offset = np.cumsum(length) - length
        place = np.arange(length.sum()) - np.repeat(offset, length)
        powers = np.cumprod(np.full(length.max(), _FACTOR))
        values = (letters[place + np.repeat(start, length)] + np.uint64(1)) * powers[place]
        words.append(_mixed(np.add.reduceat(values, offset)))
    hashes = np.concatenate(words)
    last = max(len(hashes) - _SHINGLE + 1, 0)
    return _mixed(sum(hashes[k : k + last] * _FACTOR ** np.uint64(k) for k in range(_SHINGLE)))


def cut_parts(texts: list[str | None], least_words: int) -> tuple[np.ndarray, ...]:
    """Cut all texts into parts; words are numbered through all of them.

    Returns the hashes of all shingles, the first word of each text, and each part's text,
    first word and end.

    Sentences end at line breaks and after words that close one. Long ones are parts, and
    are also cut at places that their own words choose, since a copy may hold only some of
    them. From each piece between two cuts, a part takes in those that follow until it has
    ``least_words`` words. So a copy is cut alike whatever stands around it.
    """
    coded = [(text or "").encode() for text in texts]
    letters = np.frombuffer(b"\n".join(coded).lower(), np.uint8)
    edges = np.flatnonzero(np.diff(_SPACE[letters], prepend=True, append=True))
    starts, stops = edges[::2], edges[1::2]
    hashes = _shingles(letters, starts, stops)
    closed = np.flatnonzero(_CLOSING[letters[stops - 1]]) + 1
    lines = np.searchsorted(starts, np.flatnonzero(letters == ord("\n")))
    cut = np.zeros(len(starts) + 1, bool)
    cut[np.concatenate([[0], closed, lines, [len(starts)]])] = True
    cuts = np.flatnonzero(cut)
    first, last = cuts[:-1], cuts[1:]
    long = last - first >= _LONG
    if long.any():
        # The least hash of every window: equal words give equal cuts, none far apart.
        windows = np.lib.stride_tricks.sliding_window_view(hashes, _WINDOW)
        at = np.arange(len(windows))
        sentence = np.searchsorted(last, at, "right")
        inside = long[sentence] & (at + _WINDOW <= last[sentence] - _SHINGLE + 1)
        cut[(at + windows.argmin(axis=1))[inside]] = True
        cuts = np.flatnonzero(cut)
    end = np.searchsorted(cuts, cuts + least_words)
    whole = end < len(cuts)
    start, end = np.append(cuts[whole], first[long]), np.append(cuts[end[whole]], last[long])

    sizes = np.array([len(text) + 1 for text in coded])
    begins = np.searchsorted(starts, np.cumsum(sizes) - sizes)
    text = np.searchsorted(begins, start, "right") - 1
    within = end <= np.append(begins, len(starts))[text + 1]
    return hashes, begins, text[within], start[within], end[within]


def _parts(docs: DataFrame, least_words: int, distinct: bool) -> DataFrame:
    """The parts of all documents; ``node`` is a hash of a part's shingles.

    With ``distinct``, equal parts of neighbouring documents are one row, which has the first
    and last of these and the shingles, 32 bits each, in order.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), _DOCUMENTS):
                yield rows(batch[at : at + _DOCUMENTS])

    def rows(some: pd.DataFrame) -> pd.DataFrame:
        hashes, begins, text, start, end = cut_parts(some["text"].tolist(), least_words)
        sums = np.append(np.uint64(0), np.cumsum(hashes))
        last = end - _SHINGLE + 1
        doc_id, node = some["doc_id"].to_numpy()[text], (sums[last] - sums[start]).view(np.int64)
        if not distinct:
            return pd.DataFrame({"doc_id": doc_id, "first_word": start - begins[text], "n_words": end - start, "node": node})
        order = np.lexsort((doc_id, node))
        new = np.diff(node[order]) != 0
        first, final = order[np.append(True, new)[: len(order)]], order[np.append(new, True)[: len(order)]]
        short = hashes.astype("<u4").tobytes()
        return pd.DataFrame({
            "node": node[first],
            "first_doc": doc_id[first],
            "last_doc": doc_id[final],
            "shingles": [short[4 * a : 4 * b] for a, b in zip(start[first].tolist(), last[first].tolist(), strict=True)],
        })

    columns = "doc_id long, first_word int, n_words int, node long"
    if distinct:
        columns = "node long, first_doc long, last_doc long, shingles binary"
    return docs.where("doc_id IS NOT NULL").select("doc_id", "text").mapInPandas(cut, columns)


def _banded(bands: int, rows: int):
    """MinHash keys of each paragraph, one bucket per band."""
    odd = np.random.default_rng(11).integers(0, 1 << 63, bands * rows, np.uint64) * 2 + 1

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            sizes = batch["shingles"].map(len).to_numpy() // 4
            values = np.frombuffer(b"".join(batch["shingles"]), "<u4").astype(np.uint64) + np.uint64(1)
            starts = np.cumsum(sizes) - sizes
            for band in range(bands):
                bucket = np.full(len(batch), band, np.uint64)
                for factor in odd[band * rows : (band + 1) * rows]:
                    mixed = values * factor
                    mixed = (mixed ^ (mixed >> np.uint64(29))) * factor
                    bucket = bucket * odd[0] + np.minimum.reduceat(mixed, starts)
                yield batch[["node", "first_doc", "last_doc"]].assign(bucket=bucket.view(np.int64))

    return keys


def _similar(batches: Iterator[pd.DataFrame], least: float) -> Iterator[pd.DataFrame]:
    """Links between the parts in each tile, all tiles of a batch at once."""
    rest: list[pd.DataFrame] = []
    for batch in batches:
        rows = pd.concat([*rest, batch], ignore_index=True)
        if len(rows):
            tile = rows.groupby(TILE, sort=False).ngroup().to_numpy()
            # The last tile may go on in the next batch.
            ended = tile < tile[-1]
            yield _links(rows[ended], tile[ended], least)
            rest = [rows[~ended]]
    for rows in rest:
        yield _links(rows, np.zeros(len(rows), np.int64), least)


def _links(rows: pd.DataFrame, tile: np.ndarray, least: float) -> pd.DataFrame:
    """Links between rows of a tile whose shingle sets have a Jaccard similarity of at least ``least``.

    Rows meet by way of the shingles that they share, and so often as they share one.
    """
    across = (rows["low"] != rows["high"]).to_numpy()
    second = across & (rows["shard"] == rows["high"]).to_numpy()
    # Rows are numbered by tile and shard, so that an order by number keeps both together.
    order = np.lexsort((second, tile))
    node, across, second, tile = rows["node"].to_numpy()[order], across[order], second[order], tile[order]
    shingles = rows["shingles"].to_numpy()[order]
    lengths = np.fromiter(map(len, shingles), np.int64, len(rows)) // 4
    members = np.frombuffer(b"".join(shingles), "<u4").astype(np.uint64) << np.uint64(32)
    members |= np.repeat(np.arange(len(rows), dtype=np.uint64), lengths)
    members.sort()
    # Each set's members once.
    members = members[np.append(True, members[1:] != members[:-1])[: len(members)]]
    row, value = (members & np.uint64(0xFFFFFFFF)).astype(np.int64), members >> np.uint64(32)
    size = np.bincount(row, minlength=len(rows))

    new = np.append(True, (value[1:] != value[:-1]) | (tile[row[1:]] != tile[row[:-1]]))[: len(row)]
    group = np.cumsum(new) - 1
    end = np.append(np.flatnonzero(new)[1:], len(row))[group]
    # Within a shard, a row meets those after it; of two shards, the first meets the second.
    other = np.bincount(group, second[row]).astype(np.int64)[group]
    begin = np.where(across[row], np.where(second[row], end, end - other), np.arange(len(row)) + 1)

    meeting = np.flatnonzero(end > begin)
    meeting = meeting[np.argsort(row[meeting], kind="stable")]
    left, begin, count = row[meeting], begin[meeting], (end - begin)[meeting]
    # Each row has a counter for every row of its tile.
    starts = np.searchsorted(tile, tile)
    width = np.searchsorted(tile, tile, "right") - starts
    counters = np.cumsum(width) - width
    # Blocks of whole rows, each with about as many meetings and counters as memory allows.
    work = np.bincount(left, count, len(rows)).astype(np.int64) + width
    block = ((np.cumsum(work) - work) // _MEETINGS)[left]
    found = [(node[:0], node[:0])]
    for a, b in pairwise([*np.flatnonzero(np.diff(block, prepend=-1)).tolist(), len(left)]):
        own, n, first = left[a:b], count[a:b], counters[left[a]]
        met = row[np.arange(n.sum()) + np.repeat(begin[a:b] - np.cumsum(n) + n, n)]
        shared = np.bincount(met + np.repeat(counters[own] - starts[own] - first, n))
        pairs = np.flatnonzero(shared)
        i = np.searchsorted(counters, pairs + first, "right") - 1
        j, shared = pairs + first - counters[i] + starts[i], shared[pairs]
        close = shared >= least * (size[i] + size[j] - shared)
        found.append(spanning_links(node[i[close]], node[j[close]]))
    a, b = spanning_links(*(np.concatenate(ends) for ends in zip(*found, strict=True)))
    return pd.DataFrame({"a": a, "b": b})


@contextmanager
def _shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete an execution's shuffle files as soon as its result is written.

    Every step reads the written table of the one before it, so nothing needs them again.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


@contextmanager
def _stored_by_node(rows: DataFrame, path: str) -> Iterator[DataFrame]:
    """Write ``rows`` to ``path``, bucketed so that joins on ``node`` need not shuffle them again.

    Spark knows of the buckets only through its catalog, which names the table meanwhile.
    """
    spark = rows.sparkSession
    name = f"parts_{uuid.uuid4().hex}"
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows.write.bucketBy(tasks, "node").option("compression", "zstd").option("path", path).saveAsTable(name)
    try:
        yield spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")


def _repeated_parts(distinct: DataFrame, folder: str, similarity: float, recall: float) -> DataFrame:
    """Each ``node`` of a component that spans documents, with the first of these as ``origin``."""
    bands, rows = choose_bands(similarity, recall)
    # Overlapping parts of one document collide with each other; only buckets that reach
    # further matter.
    keyed = distinct.mapInPandas(_banded(bands, rows), "node long, first_doc long, last_doc long, bucket long")
    colliding = crowded(keyed, f"{folder}/buckets", ("first_doc", "last_doc"))
    colliding = colliding.join(distinct.select("node", "shingles"), "node")
    links = deal_tiles(colliding).mapInPandas(lambda batches: _similar(batches, similarity), "a long, b long")
    # All others are in one document and like no other part.
    known = (
        distinct.drop("shingles")
        .join(connected_components(links), "node", "left")
        .where("component IS NOT NULL OR first_doc < last_doc")
        .withColumn("component_id", F.coalesce("component", "node"))
    )
    known = materialize(known.drop("component"), f"{folder}/components")
    spread = known.groupBy("component_id").agg(F.min("first_doc").alias("origin"), F.max("last_doc").alias("last_doc"))
    spread = spread.where("origin < last_doc").drop("last_doc")
    return materialize(known.select("node", "component_id").join(spread, "component_id"), f"{folder}/repeats")


def repeated_passages(
    docs: DataFrame,
    similarity: float = 0.8,
    recall: float = 0.99,
    least_part: int = 8,
    least_passage: int = 20,
) -> DataFrame:
    """Find passages that two or more documents share, and mark all but the first for removal.

    Parts of at least ``least_part`` words are alike if the Jaccard similarity of their
    five-word shingles reaches ``similarity``; alike parts form components. Parts of a
    component that spans documents are put together if fewer than ``least_part`` words lie
    between them, and count from ``least_passage`` words on, so that single common lines
    do not. A passage has a row for each stretch that goes as a whole, and for each of
    ``least_passage`` words or more that stays. Returns
    ``doc_id``, ``first_word`` and ``n_words`` (as words between white space),
    ``component_id`` (a number for the stretch's first part) and ``removed``, false for
    all words in a component's first occurrence by ``doc_id``, so that one copy stays.

    Null, empty and short texts have no passages. Rows without a ``doc_id`` are passed
    over, since nothing could be removed from them by name; rows that share one count as
    one document. Other columns are ignored.
    """
    folder = run_folder(docs.sparkSession, "paragraphs")
    # Most parts occur once: sorting them before the shuffle too would hardly make them fewer.
    distinct = _parts(docs, least_part, True).repartition("node").groupBy("node").agg(
        F.min("first_doc").alias("first_doc"), F.max("last_doc").alias("last_doc"), F.any_value("shingles").alias("shingles")
    )
    with _shuffles_dropped(docs.sparkSession), _stored_by_node(distinct, f"{folder}/distinct") as stored:
        repeats = _repeated_parts(stored, folder, similarity, recall)
    parts = _parts(docs, least_part, False).join(repeats, "node")
    return _passages(_first_marked(parts.repartition("doc_id")), least_part, least_passage)


def _first_marked(parts: DataFrame) -> DataFrame:
    """Add ``end`` and ``first``, true for a component's first occurrence.

    Parts of one component that overlap, as in a text that repeats itself, occur once.
    """
    in_order = Window.partitionBy("doc_id", "component_id").orderBy("first_word", "n_words")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (
        parts.withColumn("end", F.col("first_word") + F.col("n_words"))
        .withColumn("again", F.when(F.col("first_word") >= reached, 1).otherwise(0))
        .withColumn("first", (F.col("doc_id") == F.col("origin")) & (F.sum("again").over(in_order) == 0))
    )


def _passages(parts: DataFrame, least_part: int, least_passage: int) -> DataFrame:
    """Put neighbouring parts together, where all or none of them are to be removed.

    Words in any first occurrence stay, whatever other parts they are in.
    """
    in_order = Window.partitionBy("doc_id").orderBy("at")
    edge = lambda at, step: F.struct(F.col(at).alias("at"), F.lit(step).alias("step"))
    edges = parts.select(
        "doc_id", "component_id", "first", F.inline(F.array(edge("first_word", 1), edge("end", -1)))
    )
    kinds = {"kept": F.col("first"), "later": ~F.col("first")}
    sums = [F.sum(F.when(kind, F.col("step")).otherwise(0)).alias(name) for name, kind in kinds.items()]
    begun = [
        F.min(F.when(kind & (F.col("step") == 1), F.col("component_id"))).alias(f"{name}_id")
        for name, kind in kinds.items()
    ]
    # Between two edges, all words are in the same parts.
    spans = (
        edges.groupBy("doc_id", "at")
        .agg(*sums, *begun)
        .select(
            "doc_id",
            "at",
            F.lead("at").over(in_order).alias("end"),
            *(F.sum(name).over(in_order).alias(name) for name in kinds),
            *(F.last(f"{name}_id", ignorenulls=True).over(in_order).alias(f"{name}_id") for name in kinds),
        )
        .where("kept > 0 OR later > 0")
        .withColumn("removed", F.col("kept") == 0)
        .withColumn("component_id", F.when(F.col("removed"), F.col("later_id")).otherwise(F.col("kept_id")))
    )
    apart = F.coalesce(F.col("at") - F.lag("end").over(in_order) >= least_part, F.lit(True))
    turned = F.col("removed") != F.lag("removed").over(in_order)
    spans = spans.withColumns({"apart": apart, "turned": apart | turned}).withColumns({
        "passage": F.sum(F.col("apart").cast("int")).over(in_order),
        "stretch": F.sum(F.col("turned").cast("int")).over(in_order),
    })
    whole = Window.partitionBy("doc_id", "passage")
    return (
        spans.withColumn("whole", F.max("end").over(whole) - F.min("at").over(whole))
        .where(F.col("whole") >= least_passage)
        .groupBy("doc_id", "stretch")
        .agg(
            F.min("at").alias("first_word"),
            (F.max("end") - F.min("at")).alias("n_words"),
            F.min_by("component_id", "at").alias("component_id"),
            F.first("removed").alias("removed"),
        )
        .where(F.col("removed") | (F.col("n_words") >= least_passage))
        .drop("stretch")
    )
