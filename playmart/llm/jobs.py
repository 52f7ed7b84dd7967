"""Entry points ``(spark, source_dir)`` of the text operators.

Each job applies one operator to its whole input table. Tokenizer files are
looked up in the folder that ``TOKENIZER_DIR`` names, unless another folder is
passed.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.config import fresh_run_dir, read_input
from playmart.llm.decontamination import benchmark_leaks
from playmart.llm.embedding_duplicates import near_duplicate_vectors
from playmart.llm.licenses import find_licenses
from playmart.llm.mixing import mix_sources
from playmart.llm.near_duplicates import near_duplicates
from playmart.llm.page_text import main_text
from playmart.llm.passages import repeated_passages
from playmart.llm.pieces import encode_pieces
from playmart.llm.quality import score_quality, train_quality
from playmart.llm.search import search, write_index
from playmart.llm.token_count import count_tokens
from playmart.llm.token_files import read_documents, write_token_files

GOOD = 0.3  # documents that score lower are rejected


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


def license_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents with a licence notice, and which."""
    return find_licenses(read_input(spark, source_dir, "documents"))


def token_files(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token ids to a new store, and read back where each starts and what it holds."""
    folder = fresh_run_dir(spark, "tokens")
    model = tokenizer_file("word_bpe_49k.json", tokenizer_dir).read_text()
    write_token_files(read_input(spark, source_dir, "documents"), model, folder, end_id=2)
    return read_documents(spark, folder)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of all documents, learned from four fifths of the labels; the rest is marked ``held_out``."""
    docs, labels = (read_input(spark, source_dir, t) for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scored = score_quality(docs, train_quality(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def page_main_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """The article text of every web page."""
    return main_text(read_input(spark, source_dir, "pages"))


def leaked_benchmark_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that repeat benchmark items, and where."""
    return benchmark_leaks(read_input(spark, source_dir, "documents"), read_input(spark, source_dir, "benchmark"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents with nearly the same five-word shingles."""
    return near_duplicates(read_input(spark, source_dir, "documents"))


def piece_round_trip(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them."""
    model = tokenizer_file("piece_bpe_32k.model", tokenizer_dir).read_bytes()
    encoded = encode_pieces(read_input(spark, source_dir, "documents"), model)
    return encoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of vectors with a cosine of 0.95 or more."""
    return near_duplicate_vectors(read_input(spark, source_dir, "embeddings"))


def repeated_document_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document has too."""
    return repeated_passages(read_input(spark, source_dir, "documents"))


def document_token_counts(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 2,048."""
    return count_tokens(read_input(spark, source_dir, "documents"), tokenizer_file("word_bpe_49k.json", tokenizer_dir).read_text())


def benchmark_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best, from a new index of all documents."""
    folder = fresh_run_dir(spark, "index")
    write_index(read_input(spark, source_dir, "documents"), folder)
    return search(spark, folder, read_input(spark, source_dir, "benchmark"))


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often a mix with sources weighed 1, 2 and 3 in turn takes each document."""
    return mix_sources(read_input(spark, source_dir, "documents"))
