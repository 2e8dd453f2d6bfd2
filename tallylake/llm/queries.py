"""Queries that run each operator on a corpus directory with production settings.

The directory contains ``documents.parquet``, ``pages.parquet`` and ``labels.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.llm.block_naming import find_exact_duplicates
from tallylake.llm.bpe import ByteBpe, encode_documents
from tallylake.llm.corpus import read_corpus_table
from tallylake.llm.html_extraction import extract_main_text
from tallylake.llm.licenses import (
    WRAPPED_TEXT_SEPARATOR,
    scan_paragraphs,
    split_paragraphs,
    summarize_licenses,
    train_license_model,
)
from tallylake.llm.minhash import Similarity, find_near_duplicates
from tallylake.llm.packing import tokenize_and_split_documents, pack_pieces
from tallylake.llm.quality import score_quality, train_quality_model
from tallylake.llm.token_counts import count_by_paragraph
from tallylake.llm.tokenizing import TokenizerFile, tokenizer_path
from tallylake.llm.warc import read_archives, resolve_revisits, write_archives
from tallylake.workspace import new_folder_path

TOKENIZER_FILE = "byte_bpe_50k.json"
RANK_FILE = "byte_bpe_50k.tiktoken"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2


def build_training_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces that each fit a training sequence, and add a checksum of the token ids."""
    tokenizer = TokenizerFile(tokenizer_path(TOKENIZER_FILE, tokenizer_dir))
    pieces = tokenize_and_split_documents(
        documents, tokenizer, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def is_held_out() -> Column:
    """Return a predicate for documents in the 25% holdout set reserved for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def train_and_score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Train a quality model on the labels outside the holdout set, then score all documents."""
    return score_quality(
        documents, train_quality_model(documents, labels.filter(~is_held_out()))
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document pieces into 1,024-token sequences and return the position of each piece."""
    pieces = build_training_pieces(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files, read them back, and return the record metadata for each page."""
    location = new_folder_path(spark, "archives")
    write_archives(read_corpus_table(spark, data_dir, "pages"), location)
    records = resolve_revisits(read_archives(spark, location, with_payloads=False))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return SHA-256 digests of its token ids and decoded bytes."""
    tokenizer = ByteBpe(tokenizer_path(RANK_FILE, tokenizer_dir))
    encoded = encode_documents(
        read_corpus_table(spark, data_dir, "documents"), tokenizer, with_decoded=True
    )
    digests = (F.sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded"))
    return encoded.select("doc_id", "n_tokens", *digests)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    scores = train_and_score_quality(
        *(read_corpus_table(spark, data_dir, name) for name in ("documents", "labels"))
    )
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document and their most restrictive terms."""
    documents = read_corpus_table(spark, data_dir, "documents")
    findings = scan_paragraphs(
        split_paragraphs(documents, WRAPPED_TEXT_SEPARATOR),
        train_license_model(documents),
    )
    return summarize_licenses(documents, findings)


def paragraph_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens allocated to each paragraph of each document."""
    tokenizer = TokenizerFile(tokenizer_path(TOKENIZER_FILE, tokenizer_dir))
    return count_by_paragraph(
        read_corpus_table(spark, data_dir, "documents"), tokenizer
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents that share 80% of their two-word shingles."""
    return find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), Similarity(words=2)
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many have the very same text, and which of them stays."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))
