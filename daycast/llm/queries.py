"""Corpus jobs over a table folder: each reads whole tables and returns its full result."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daycast.llm import decontamination, embedding_dedup, packing, paragraph_dedup, quality, secret_scan, simhash
from daycast.llm import repeated_strings as repeats
from daycast.llm import token_store, toxicity, vector_codes, warc, whitening
from daycast.llm.sampling import held_out, labelled_sample
from daycast.workspace import materialize, run_folder

#: Labelled documents that a classifier is fitted to, at most.
TRAINING_DOCUMENTS = 4000
SEQUENCE_TOKENS = 4096
#: Texts that score this or more are kept.
QUALITY_THRESHOLD = 0.3
#: Payload in a range of archived pages, and compressed bytes at which its files roll: a
#: range makes several files, also if its pages compress to a quarter.
ARCHIVE_RANGE_BYTES = 64 << 20
ARCHIVE_FILE_BYTES = 8 << 20
BASE_SECRETS = ("assign", "access", "hex")


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_store_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as wavelet-matrix shards of byte-level token ids and read them back.

    Per document: its id, how many ids come before it, its number of ids with the end
    id, and their checksum.
    """
    docs = _read(spark, folder, "documents")
    manifest = token_store.write_token_store(
        docs, run_folder(spark, "token_store"), _tokenizer("byte_bpe_50k.json"), end_id=2
    )
    return token_store.read_token_store(manifest)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, equal payloads once, and list the records read back."""
    pages = _read(spark, folder, "pages")
    manifest = warc.write_warc(
        pages,
        run_folder(spark, "warc"),
        captured_at="2024-01-01T00:00:00Z",
        range_bytes=ARCHIVE_RANGE_BYTES,
        file_bytes=ARCHIVE_FILE_BYTES,
    )
    return warc.read_warc(manifest).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity and list its offending sentences.

    The model learns from labelled documents outside the held-out fifth.
    """
    docs = _read(spark, folder, "documents")
    model = toxicity.fit_toxicity(
        labelled_sample(docs, _read(spark, folder, "labels"), "toxic", TRAINING_DOCUMENTS)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "sentences"
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and group those within four bits of each other."""
    groups = simhash.near_duplicates(_read(spark, folder, "documents"), shingle=4, radius=4)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into as few training sequences of 4096 ids as best fit finds."""
    return _packed(_read(spark, folder, "documents")).drop("ids")


def _packed(docs: DataFrame) -> DataFrame:
    pieces = packing.token_pieces(
        docs, _tokenizer("word_bpe_49k.json"), end_id=1, capacity=SEQUENCE_TOKENS, keep_ids=True
    )
    sequences = packing.write_sequences(packing.pack(pieces, SEQUENCE_TOKENS))
    return packing.read_pieces(sequences).select(
        "doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "sequence_id", "offset", "ids"
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Scan every document for secrets: counts and a digest of the base kinds, and all spans."""
    found = secret_scan.find_secrets(_read(spark, folder, "documents").select("doc_id", "text"))
    base = F.filter("secrets", lambda x: x["kind"].isin(*BASE_SECRETS))
    kinds = F.transform("secrets", lambda x: x["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in BASE_SECRETS
    ]
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed("secrets").alias("spans"))


def _listed(spans: Column | str) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """Link all embeddings of one label with a cosine of 0.98 or more."""
    return embedding_dedup.near_duplicate_vectors(_read(spark, folder, "embeddings"), threshold=0.98)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Find the passages that documents share, and mark all but the first of each for removal."""
    return paragraph_dedup.repeated_passages(_read(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality; learns from labelled documents outside the held-out fifth."""
    scored = _quality_scored(_read(spark, folder, "documents"), _read(spark, folder, "labels"))
    kept = (F.col("quality_score") >= QUALITY_THRESHOLD).cast("int")
    return scored.select("doc_id", held_out().alias("held_out"), F.col("quality_score").alias("score"), kept.alias("predicted"))


def _quality_scored(docs: DataFrame, labels: DataFrame, name: str = "quality_score") -> DataFrame:
    model = quality.fit_quality(labelled_sample(docs, labels, "quality", TRAINING_DOCUMENTS))
    return quality.score_quality(docs, model, name)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """List the benchmark items that documents hold, with place and similarity."""
    leaks = decontamination.find_leaks(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))
    return leaks.drop("text_hash")


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Code every embedding by 16 codebooks of 64 entries, with its error and that of its label."""
    coded, books = vector_codes.compress_vectors(_read(spark, folder, "embeddings"), parts=16, entries=64, rounds=2, scale=256)
    coded = materialize(coded, f"{run_folder(spark, 'compressed_embeddings')}/codes")
    by_label = coded.groupBy(F.col("label").alias("own")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("own"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def deduplicated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Cut every string of 400 bytes that occurs more than once from all documents."""
    cut = repeats.remove_repeated_strings(_read(spark, folder, "documents"), length=400)
    return cut.select(
        "doc_id",
        F.col("n_bytes").cast("long").alias("n_bytes"),
        (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Whiten all embeddings to at most 32 components, a row for each vector and component."""
    rows = whitening.whiten(_read(spark, folder, "embeddings"), components=32, scale=64)
    return rows.select("*", F.posexplode("whitened").alias("at", "value")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        "n",
        "deviation",
        F.col("value").alias("whitened"),
        F.get("explained", "at").alias("explained"),
        "identity_error",
    )


def _free_name(docs: DataFrame, name: str) -> str:
    """``name``, or a longer one if the table has such a column."""
    while name.lower() in map(str.lower, docs.columns):
        name += "_"
    return name


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Null and empty texts are scored as texts without words. Rows without a ``doc_id`` and
    repeated ones are judged like all others; every kept row stays as it is.
    """
    score = _free_name(docs, "quality_score")
    scored = _quality_scored(docs, _read(spark, folder, "labels"), score)
    return scored.where(F.col(score) >= QUALITY_THRESHOLD).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of each near-duplicate group.

    Rows without a ``doc_id`` stay. Of rows that share one, each text is judged by itself;
    rows equal in both are one document, and all of them stay or go. Texts without words
    form a group like others. Kept rows stay as they are.
    """
    digest = F.xxhash64("text").alias("text_hash")
    groups = simhash.near_duplicates(docs.select("doc_id", "text"), 4, 4, digest)
    others = groups.where(F.col("doc_id") != F.col("component_id")).alias("others")
    same = (F.col("docs.doc_id") == F.col("others.doc_id")) & (F.xxhash64("docs.text") == F.col("others.text_hash"))
    return docs.alias("docs").join(others, same, "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a benchmark item.

    Null and empty texts hold none. Rows are told apart by ``doc_id`` and text, so rows that
    share an id or have none are judged by their own text. Kept rows stay as they are.
    """
    leaks = decontamination.find_leaks(docs, _read(spark, folder, "benchmark"))
    return decontamination.without_leaks(docs, leaks)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts by a mark, and count the characters anew.

    Every row stays, with or without a ``doc_id``, also repeated ones; null texts stay null
    and have a null count. Columns other than ``text`` and ``n_chars`` stay as they are.
    """
    own = _free_name(docs, "own_secrets")
    clean = secret_scan.redact(secret_scan.find_secrets(docs.withColumnRenamed("secrets", own)))
    clean = clean.withColumnRenamed(own, "secrets").withColumn("n_chars", F.length("text").cast("long"))
    return clean.select(*docs.columns)


def pack_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into training sequences; each piece has its ids and its place there.

    A null or empty text is a piece with the end id alone. Rows without a ``doc_id`` and
    repeated ones have pieces like all others; columns besides ``doc_id`` and ``text`` are dropped.
    """
    return _packed(docs)
