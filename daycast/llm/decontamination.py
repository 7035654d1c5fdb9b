"""Benchmark items that leaked into documents, by SimHash of item-sized windows.

All steps are DataFrame functions. A document can only hold an item if it shares
five-word shingles with it, so windows are laid where shared shingles put them. Each
window and item gets a 64-bit fingerprint; of two fingerprints within the radius at
least one block of bits is equal, and the exact similarity decides.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daycast.workspace import materialize, run_folder

_SHINGLE = 5
#: Bits of a filter that passes over what cannot match; its size is the same for any input.
_FILTER_BITS = 1 << 22
_WINDOW = ["row", "start", "size"]


def _once(value: Column) -> Column:
    """The value from a generator of one row, which keeps later filters from computing it anew per element."""
    return F.explode(F.array(value))


def _shingles(texts: DataFrame) -> DataFrame:
    """Replace ``text`` by ``shingles``, the hashes of every five words in a row.

    Words are runs of letters and digits in lower case. Fewer than five words are one shingle.
    """
    rest = [name for name in texts.columns if name != "text"]
    words = F.filter(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), lambda word: word != "")
    texts = texts.select(*rest, _once(words).alias("words")).where(F.size("words") > 0)
    at = lambda first: F.xxhash64(*(F.get("words", first + k) for k in range(_SHINGLE)))
    last = F.greatest(F.size("words") - _SHINGLE, F.lit(0))
    return texts.select(*rest, _once(F.transform(F.sequence(F.lit(0), last), at)).alias("shingles"))


def _probes(value: Column) -> tuple[Column, Column]:
    """Two bits of a filter that stand for a hash."""
    low, high = value, F.shiftrightunsigned(value, 32)
    return low.bitwiseAND(F.lit(_FILTER_BITS - 1)), high.bitwiseAND(F.lit(_FILTER_BITS - 1))


def _filter(hashes: DataFrame, path: str) -> Column:
    """An array of longs with the bits of all ``hashes`` set, as a scalar written to ``path``."""
    bits = hashes.toDF("hash").select(F.explode(F.array(*_probes(F.col("hash")))).alias("bit")).select(
        F.shiftright("bit", 6).alias("id"), F.expr("shiftleft(1L, CAST(bit & 63 AS INT))").alias("own")
    )
    every = hashes.sparkSession.range(_FILTER_BITS // 64)
    longs = every.join(bits.groupBy("id").agg(F.bit_or("own").alias("own")), "id", "left")
    in_order = F.array_sort(F.collect_list(F.struct("id", F.coalesce("own", F.lit(0)).cast("long").alias("own"))))
    return materialize(longs.agg(in_order.alias("longs")).select("longs.own"), path).scalar()


def _passes(known: Column, value: str) -> Column:
    """False only for hashes that the filter was not made from, and for nearly all of those."""
    tests = (
        F.getbit(F.get(known, F.shiftright(bit, 6).cast("int")), bit.bitwiseAND(F.lit(63)).cast("int")) == 1
        for bit in _probes(F.col(value))
    )
    return reduce(Column.__and__, tests)


def _fingerprint(shingle: str) -> list[Column]:
    """Sums over a window's shingles that hold, 32 bits each, how often each bit is set."""
    pairs = F.lit((1 << 32) + 1)
    return [F.sum(F.shiftrightunsigned(shingle, k).bitwiseAND(pairs)).alias(f"s{k}") for k in range(32)]


def _majority() -> Column:
    """The fingerprint from those sums: a bit is set if it is in over half the ``n`` shingles."""
    bits = []
    for k in range(32):
        for bit, ones in ((k, F.col(f"s{k}").bitwiseAND(F.lit((1 << 32) - 1))), (k + 32, F.shiftrightunsigned(f"s{k}", 32))):
            value = 1 << bit if bit < 63 else -(1 << 63)
            bits.append(F.when(2 * ones > F.col("n"), F.lit(value).cast("long")).otherwise(F.lit(0).cast("long")))
    # Halves are combined first: a chain of 64 would nest too deeply for generated code.
    while len(bits) > 1:
        bits = [reduce(Column.bitwiseOR, bits[i : i + 2]) for i in range(0, len(bits), 2)]
    return bits[0]


def _blocks(radius: int) -> Column:
    """The fingerprint's blocks, one more than bits may differ, each with its number."""
    cuts = [64 * k // (radius + 1) for k in range(radius + 2)]
    return F.array(*(
        F.struct(
            F.lit(k).alias("block"),
            F.shiftrightunsigned("fingerprint", a).bitwiseAND(F.lit((1 << (b - a)) - 1)).alias("bits"),
        )
        for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))
    ))


def find_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, radius: int = 16) -> DataFrame:
    """Find the items of ``benchmark`` (``item_id``, ``text``) that ``docs`` hold.

    An item is in a document if a window of the item's length, or the whole of a shorter
    document, has a fingerprint within ``radius`` bits of the item's and a weighted Jaccard
    similarity of at least ``similarity``: each five-word shingle weighs as often as it
    occurs. An item with fewer than five words is found only in a document with just
    these words.

    Returns ``doc_id``, ``text_hash`` (``xxhash64`` of the text, to tell rows without or with
    the same ``doc_id`` apart), ``item_id``, ``first_word``, ``n_words`` and ``similarity`` of
    the best window. Texts that are null or have no words neither hold nor are items; other
    columns are ignored.
    """
    folder = run_folder(docs.sparkSession, "decontamination")
    items = _shingles(benchmark.select("item_id", "text")).withColumn("size", F.size("shingles"))
    items = materialize(items.withColumn("item", F.monotonically_increasing_id()), f"{folder}/items")
    parts = items.select("item", "size", F.posexplode("shingles").alias("offset", "shingle"))
    parts = materialize(parts, f"{folder}/item_shingles")

    # A row is told by its id and text; of equal rows one is enough.
    text_hash = F.xxhash64("text")
    named = docs.select(F.concat_ws(":", "doc_id", text_hash).alias("row"), "doc_id", text_hash.alias("text_hash"), "text")
    known = _filter(parts.select("shingle"), f"{folder}/shingle_filter")
    hits = _shingles(named.select("row", "text_hash", "text")).select(
        "row", "text_hash", F.size("shingles").alias("length"), F.posexplode("shingles").alias("at", "shingle")
    )
    hits = materialize(hits.where(_passes(known, "shingle")), f"{folder}/hits")

    # A window that is longer than its text is the whole text; with fewer shingles than
    # this, no text can be similar enough.
    last = F.greatest(F.col("length") - F.col("size"), F.lit(0))
    start = F.least(F.greatest(F.col("at") - F.col("offset"), F.lit(0)), last)
    windows = hits.join(parts, "shingle").where(F.col("length") >= similarity * F.col("size"))
    windows = windows.select("row", "text_hash", start.alias("start"), "size").distinct()
    windows = materialize(windows, f"{folder}/windows")
    # Only texts with windows should reach the join's shuffle, at any size of either side.
    held = _filter(windows.select("text_hash"), f"{folder}/text_filter")
    texts = named.where(_passes(held, "text_hash")).join(windows.select("row").distinct(), "row", "left_semi")
    texts = materialize(_shingles(texts).dropDuplicates(["row"]), f"{folder}/texts")

    window = F.slice("shingles", F.col("start") + 1, F.col("size"))
    laid = windows.drop("text_hash").join(texts.select("row", "shingles"), "row").select(*_WINDOW, F.explode(window).alias("shingle"))
    laid = laid.groupBy(*_WINDOW).agg(F.count("*").alias("n"), *_fingerprint("shingle"))
    laid = laid.select(*_WINDOW, _majority().alias("fingerprint"))
    marked = parts.groupBy("item", "size").agg(F.count("*").alias("n"), *_fingerprint("shingle"))
    marked = materialize(marked.select("item", "size", _majority().alias("fingerprint")), f"{folder}/item_fingerprints")

    near = (
        laid.select(*_WINDOW, "fingerprint", F.explode(_blocks(radius)).alias("key"))
        .join(marked.select("item", "size", F.col("fingerprint").alias("other"), F.explode(_blocks(radius)).alias("key")), ["size", "key"])
        .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= radius)
        .select(*_WINDOW, "item")
        .distinct()
    )
    near = materialize(near, f"{folder}/candidates")

    own = lambda x: F.struct(x.alias("shingle"), F.lit(1).alias("here"), F.lit(0).alias("there"))
    its = lambda x: F.struct(x.alias("shingle"), F.lit(0).alias("here"), F.lit(1).alias("there"))
    both = (
        near.join(texts.select("row", "shingles"), "row")
        .withColumn("window", window)
        .drop("shingles")
        .join(items.select("item", "shingles"), "item")
        .select(*_WINDOW, "item", F.inline(F.concat(F.transform("window", own), F.transform("shingles", its))))
    )
    weights = both.groupBy(*_WINDOW, "item", "shingle").agg(F.sum("here").alias("here"), F.sum("there").alias("there"))
    alike = F.sum(F.least("here", "there")) / F.sum(F.greatest("here", "there"))
    found = weights.groupBy(*_WINDOW, "item").agg(alike.alias("similarity")).where(F.col("similarity") >= similarity)
    best = found.groupBy("row", "item").agg(F.max(F.struct("similarity", -F.col("start"), "size")).alias("best"))
    return (
        best.join(texts.select("row", "doc_id", "text_hash", F.size("shingles").alias("length")), "row")
        .join(items.select("item", "item_id"), "item")
        .select(
            "doc_id",
            "text_hash",
            "item_id",
            (-F.col("best.col2")).alias("first_word"),
            (F.least("best.size", "length") + _SHINGLE - 1).alias("n_words"),
            "best.similarity",
        )
    )


def without_leaks(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """The ``docs`` that hold no benchmark item, with their columns as they are."""
    held = leaks.select("doc_id", "text_hash").distinct().alias("held")
    same = F.col("docs.doc_id").eqNullSafe(F.col("held.doc_id"))
    same &= F.xxhash64("docs.text") == F.col("held.text_hash")
    return docs.alias("docs").join(held, same, "left_anti")
