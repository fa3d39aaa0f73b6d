"""The operators applied to the landed tables; each job takes the session and the folder of tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbend.llm import (
    bpe,
    fingerprints,
    html_text,
    language,
    lexical_search,
    merkle,
    near_duplicates,
    packing,
    personal_data,
    quality,
    token_counts,
    token_files,
    web_archives,
)
from riverbend.session import checkpoint_root
from riverbend.sources.tables import load

# Tokens that fit into one training sequence.
CONTEXT_TOKENS = 4096
# The id that ends each document in token files.
END_ID = 1


def vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    return bpe.round_trip_digests(load(spark, root, "documents"), vocabulary("word_bpe_49k.json"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds one training sequence."""
    return token_counts.token_counts(load(spark, root, "documents"), vocabulary("piece_bpe_32k.model"), CONTEXT_TOKENS)


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document, and its likeness to an edited copy and to the next document."""
    return fingerprints.compare_with_edits(load(spark, root, "documents"))


def document_packing(spark: SparkSession, root: str) -> DataFrame:
    """The training batch and slot of every document, or of its pieces if it exceeds one sequence."""
    return packing.pack_texts(load(spark, root, "documents"), vocabulary("word_bpe_49k.json"), longest=CONTEXT_TOKENS)


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files, and report each one's place and checksum as read back."""
    path = f"{checkpoint_root(spark)}/token-files/{uuid.uuid4().hex}"
    token_files.write_token_files(load(spark, root, "documents"), path, vocabulary("word_bpe_49k.json"), END_ID)
    return token_files.read_checksums(spark, path)


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates of every document, by two-word shingles."""
    return near_duplicates.near_duplicates(load(spark, root, "documents"), words=2)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document, and whether the quality rules keep it."""
    return quality.quality_verdicts(load(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; a quarter of the documents is held out from training."""
    documents = load(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    network = language.train_on(documents, ~held_out)
    found = language.identify(documents, network)
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article of every web page as plain text."""
    return html_text.extract_text(load(spark, root, "pages"))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data and secrets in every document, by place and kind."""
    return personal_data.find_personal_data(load(spark, root, "documents"))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Store all web pages as archives, and report every page's record as read back."""
    path = f"{checkpoint_root(spark)}/web-archives/{uuid.uuid4().hex}"
    web_archives.write_archives(load(spark, root, "pages"), path)
    return web_archives.page_records(web_archives.read_archives(spark, path, payloads=False))


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The Merkle proof of every document, and whether it still holds once half of the documents have lost their line breaks."""
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    found = merkle.merkle_proofs(
        load(spark, root, "documents"), merkle.row_digest(*fields), others={"altered": merkle.row_digest(*fields[:-1], altered)}
    )
    checked = found.select("*", merkle.siblings_digest(F.col("proof")).alias("proof_sha256"), merkle.fold(F.col("altered"), F.col("proof")).alias("folded_root"))
    return checked.select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to find leaked test material."""
    return lexical_search.ranked_search(load(spark, root, "documents"), load(spark, root, "benchmark"))
