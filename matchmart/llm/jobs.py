"""Jobs over a folder of corpus tables: documents, pages, embeddings and benchmark items.

Each function takes (spark, folder), reads ``{table}.parquet`` and returns a DataFrame, mostly one row per
document or page.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.llm import (
    byte_bpe, language_id, lexical_search, license_scan, maxent_lm, near_duplicates, piece_bpe, quality_cascade, source_mixing, spot_signatures, token_counts,
    web_archive, whitening,
)
from matchmart.llm.words import list_slices
from matchmart.sources.checkpoint import checkpoint_root, reliable_checkpoint

PIECE_MODEL = "piece_bpe_32k.model"
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def fold_of(folds: int) -> Column:
    """A stable fold of each document, from its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and unigram tokens of every document, for token budgets."""
    return token_counts.count_tokens(documents(spark, folder), token_counts.PieceVocabulary.from_sentencepiece(tokenizer_file(PIECE_MODEL)))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that every document names or quotes."""
    return license_scan.scan_licenses(documents(spark, folder)).drop("detections")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, and how it holds up when the later half is overwritten.

    The edited text ends with the start of the next document by id.
    """
    docs = documents(spark, folder).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("signatures", spot_signatures.spot_signatures(F.col("text")))
    rows = spot_signatures.with_next(docs, "doc_id", ["text", "signatures"])
    n_chars = F.length("text")
    half = F.floor(n_chars / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n_chars - half), F.substring("next_text", F.lit(1), half))
    rows = rows.select("doc_id", n_chars.cast("long").alias("n_chars"), edited.alias("edited"), "signatures", "next_signatures")
    rows = rows.withColumn("edited_signatures", spot_signatures.spot_signatures(F.col("edited")))
    shown = lambda c: F.array_join(F.col(c).cast("array<string>"), " ")
    return rows.select(
        "doc_id", "n_chars", F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"), shown("signatures").alias("fingerprint"),
        shown("edited_signatures").alias("edited_fingerprint"), spot_signatures.likeness(F.col("signatures"), F.col("edited_signatures")).alias("near_edited"),
        spot_signatures.likeness(F.col("signatures"), F.col("next_signatures")).alias("near_next"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by a model that has not seen fold 2 of 4."""
    docs = documents(spark, folder)
    model = language_id.train(docs.where(fold_of(4) != 2))
    found = language_id.identify(docs, model)
    return found.select("doc_id", (fold_of(4) == 2).alias("held_out"), "lang_pred", "score")


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to a new archive, read the archive back and list its records."""
    archive = f"{checkpoint_root(spark)}/archive-{uuid.uuid4().hex}"
    web_archive.write_archive(spark.read.parquet(f"{folder}/pages.parquet"), archive)
    field = web_archive.header_field
    page = F.regexp_extract(field("WARC-Refers-To"), "<urn:page:(.*):", 1)
    return web_archive.read_archive(spark, archive).select(
        "page_id", F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("payload_digest"),
        field("WARC-Type").alias("record_type"), page.cast("long").alias("refers_to"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document by a model that has not seen fold 2 of 7."""
    docs = documents(spark, folder)
    scored = maxent_lm.score(docs, maxent_lm.train(docs.where(fold_of(7) != 2)))
    return scored.select("doc_id", (fold_of(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode the ids again, and give a digest of both."""
    ranks = byte_bpe.read_ranks(tokenizer_file(RANK_FILE))
    coded = byte_bpe.decode(byte_bpe.encode(documents(spark, folder), ranks), ranks)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids.cast("binary"), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts behind the quality rules and the verdict on every document."""
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return quality_cascade.judge(documents(spark, folder).select("doc_id", "text")).select("doc.doc_id", *counts, "base_failed", "kept")


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, by pairs of words."""
    return near_duplicates.near_duplicate_groups(documents(spark, folder), shingle_words=2)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix by source weights takes from every document."""
    docs = documents(spark, folder).select("doc_id", "source", source_mixing.word_count(F.col("text")).alias("size"))
    docs = reliable_checkpoint(docs, "document-sizes")
    copies = source_mixing.SourceMix(docs, F.col("size")).copies()
    return copies.select("doc.doc_id", "doc.size", "source_size", "target", (F.col("doc.size") * F.col("copies")).alias("taken"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that resemble each benchmark item most, by its terms."""
    return lexical_search.search(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding on the 32 leading components, with unit variance on each.

    Entries are taken in steps of 1/64, so that sums over all rows are exact.
    """
    rows = whitening.usable(spark.read.parquet(f"{folder}/embeddings.parquet"), "embedding")
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000)
    rows = rows.select("vec_id", steps.alias("steps"))
    return whitening.transform(rows, whitening.fit(rows, "steps"), "vec_id", "steps")


def document_piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document in sentence pieces, decode the ids again, and give a digest of both."""
    model = piece_bpe.PieceModel.read(tokenizer_file(PIECE_MODEL))
    coded = piece_bpe.decode(piece_bpe.encode(documents(spark, folder), model), model)
    at = coded.columns.index("ids")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in list_slices(batches, at, piece_bpe.DECODED_IDS):
            ids = [x.values.to_numpy().astype("<u4") for x in batch.column("ids")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(x) for x in ids]), pa.array([hashlib.sha256(x.tobytes()).hexdigest() for x in ids]),
                 pa.array([hashlib.sha256(t.encode()).hexdigest() for t in batch.column("decoded").to_pylist()])],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = coded.schema["doc_id"].dataType.simpleString()
    return coded.mapInArrow(digest, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
