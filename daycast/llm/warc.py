"""WARC archives of web pages: a deterministic, sharded writer and its reader.

The same pages give the same files, byte for byte, whatever the cluster: ranges
of keys are cut at keys chosen by their hash, records carry no time of writing,
and each record is a gzip member of its own.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daycast.llm.files import new_file, open_file
from daycast.workspace import materialize

_KEY = "urn:page:"
_CUTS_PER_RANGE = 32


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: str,
    min_revisit_bytes: int = 0,
    range_bytes: int = 64 << 20,
    file_bytes: int = 1 << 30,
) -> DataFrame:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) under ``folder``.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, the one
    with the smallest ``page_id`` is stored as a response and the others as
    revisits that refer to it. A null ``html`` is an empty payload and a null
    ``url`` gives no target URI. Rows that repeat a ``page_id`` are all stored, and
    of equal payloads with that id none revisits another. Rows without a
    ``page_id`` are stored first; they may revisit others but are never referred to.
    Other columns are ignored.

    Records are sorted by ``page_id`` in ranges of about ``range_bytes`` of payload;
    a range rolls to its next file before ``file_bytes`` compressed bytes are passed.
    Files get their names when complete, and count once the manifest names them.
    Returns the manifest: ``path``, ``records``, ``bytes`` and ``sha256`` per file.
    """
    pages = pages.select(
        "page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload")
    ).withColumn("digest", F.sha1("payload"))
    cuts = _range_cuts(pages, range_bytes)
    first = (
        pages.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"))
        .where("copies > 1 AND first_id IS NOT NULL")
        .drop("copies")
    )
    records = (
        pages.join(first, "digest", "left")
        .select(
            F.col("page_id").cast("string").alias("page_id"),
            "url",
            "payload",
            F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id"))
            .cast("string")
            .alias("refers_to"),
        )
        .mapInPandas(_to_records(cuts, captured_at), "span int, page_id long, record binary")
    )

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for span, rows in _runs(batches):
            for k, members in enumerate(_files(rows, file_bytes)):
                path = f"{folder}/archives/{span:06d}-{k:06d}.warc.gz"
                count, size, digest = 0, 0, hashlib.sha256()
                with new_file(path) as stream:
                    for member in members:
                        stream.write(member)
                        digest.update(member)
                        count, size = count + 1, size + len(member)
                yield pd.DataFrame(
                    [(path, count, size, digest.hexdigest())],
                    columns=["path", "records", "bytes", "sha256"],
                )

    return materialize(
        records.repartition(len(cuts) + 1, "span")
        .sortWithinPartitions("span", "page_id", "record")
        .select("span", "record")
        .mapInPandas(write, "path string, records long, bytes long, sha256 string"),
        f"{folder}/manifest",
    )


def _range_cuts(pages: DataFrame, range_bytes: int) -> np.ndarray:
    """Keys that part the pages into ranges of about equal size.

    A key is a candidate if its hash says so, which depends on the data alone.
    There are about 32 candidates for each range, so their number follows the
    number of ranges, not of pages.
    """
    size = pages.agg(F.count("*").alias("n"), F.sum(F.octet_length("payload")).alias("b")).first()
    ranges = int(size.b or 0) // range_bytes + 1
    every = max(1, size.n // (ranges * _CUTS_PER_RANGE))
    if ranges == 1:
        return np.array([], np.int64)
    chosen = pages.select("page_id").where(F.pmod(F.xxhash64("page_id"), F.lit(every)) == 0)
    keys = sorted(r.page_id for r in chosen.where("page_id IS NOT NULL").distinct().collect())
    return np.array([keys[len(keys) * k // ranges] for k in range(1, ranges)] if keys else [], np.int64)


def _to_records(cuts: np.ndarray, captured_at: str):
    def convert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = [None if k is None else int(k) for k in batch["page_id"]]
            spans = [0 if k is None else int(np.searchsorted(cuts, k, side="right")) for k in keys]
            records = [
                gzip.compress(_record(*row, captured_at), 6, mtime=0)
                for row in zip(batch["page_id"], batch["url"], batch["payload"], batch["refers_to"], strict=True)
            ]
            yield pd.DataFrame({"span": spans, "page_id": pd.array(keys, "Int64"), "record": records})

    return convert


def _sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record(key: str | None, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One record with headers made anew from the payload."""
    block = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    if refers_to is None:
        block += payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{_KEY}{'' if key is None else key}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else "".join(url.split()),
        "WARC-Refers-To": None if refers_to is None else f"<{_KEY}{refers_to}>",
        "WARC-Profile": None
        if refers_to is None
        else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Payload-Digest": f"sha1:{_sha1(payload)}",
        "WARC-Block-Digest": f"sha1:{_sha1(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def _runs(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, Iterator[bytes]]]:
    """The records of each range in turn, as they stream in."""
    rows = ((int(s), r) for b in batches for s, r in zip(b["span"], b["record"], strict=True))
    ahead = next(rows, None)

    def own(span: int) -> Iterator[bytes]:
        nonlocal ahead
        while ahead is not None and ahead[0] == span:
            yield ahead[1]
            ahead = next(rows, None)

    while ahead is not None:
        yield ahead[0], own(ahead[0])


def _files(records: Iterator[bytes], file_bytes: int) -> Iterator[Iterator[bytes]]:
    """Records grouped into files of at most ``file_bytes``; a larger record has its own."""
    ahead = next(records, None)

    def own() -> Iterator[bytes]:
        nonlocal ahead
        size = 0
        while ahead is not None and (not size or size + len(ahead) <= file_bytes):
            size += len(ahead)
            yield ahead
            ahead = next(records, None)

    while ahead is not None:
        yield own()


def read_warc(manifest: DataFrame) -> DataFrame:
    """One row per record of the archives that the manifest names.

    ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_bytes``,
    ``payload_digest`` and ``payload`` (null for revisits). A response whose payload
    does not match its digest raises an error.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                with open_file(path) as raw, gzip.open(raw) as stream:
                    rows: list = []
                    held = 0
                    for row in _parse(stream):
                        rows.append(row)
                        held += len(row[-1] or b"")
                        if held > 8 << 20 or len(rows) == 10_000:
                            yield _frame(rows)
                            rows, held = [], 0
                    yield _frame(rows)

    tasks = int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return manifest.select("path").repartition(tasks).mapInPandas(
        read,
        "page_id long, url string, record_type string, refers_to long, payload_bytes long, "
        "payload_digest string, payload binary",
    )


def _frame(rows: list) -> pd.DataFrame:
    names = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
    out = pd.DataFrame(rows, columns=names, dtype=object)
    return out.astype({"page_id": "Int64", "refers_to": "Int64", "payload_bytes": "int64"})


def _fields(stream) -> dict[str, str]:
    lines = iter(lambda: stream.readline().rstrip(b"\r\n"), b"")
    pairs = (line.decode().partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in pairs}


def _parse(stream) -> Iterator[tuple]:
    while stream.readline():  # the version line
        fields = _fields(stream)
        left = int(fields["content-length"])
        start = stream.tell()
        stream.readline()  # the HTTP status line
        http = _fields(stream)
        payload = stream.read(left - (stream.tell() - start))
        stream.read(4)
        digest = fields["warc-payload-digest"].removeprefix("sha1:")
        key, refers_to = (
            int(x) if (x := fields.get(name, "").strip("<>").removeprefix(_KEY)) else None
            for name in ("warc-record-id", "warc-refers-to")
        )
        revisit = fields["warc-type"] == "revisit"
        if not revisit and _sha1(payload) != digest:
            raise ValueError(f"payload of record {key} does not match its digest")
        yield (
            key, fields.get("warc-target-uri"), fields["warc-type"], refers_to,
            int(http["content-length"]), digest, None if revisit else payload,
        )
