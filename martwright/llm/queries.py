"""Entry points that run each corpus operator on a full table and return per-row results."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    format_string,
    length,
    sha2,
    size,
)

from martwright.llm import (
    decontamination,
    exact_dedup,
    packing,
    simhash,
    substring_dedup,
    suffix_dedup,
    token_files,
    toxicity,
    url_filter,
    warc,
)
from martwright.llm.tables import read_table
from martwright.llm.tokenizing import TokenEncoder
from martwright.llm.url_filter import ALLOW, BLOCK, ListedRule

LISTED_RULES = (
    ListedRule(ALLOW, "org"),
    ListedRule(BLOCK, "example.org", "/es/"),
    ListedRule(BLOCK, "example.org", "/en/1"),
    ListedRule(ALLOW, "com", "/fr/"),
    ListedRule(BLOCK, "com", "/de/"),
)
TOXICITY_THRESHOLD = 0.3
TOKENIZER_NAME = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked based on its URL.

    Pages that match a listed rule serve as labelled data to mine rules for the remaining pages.
    """
    pages = read_table(spark, data_dir, "pages")
    listed_verdicts = url_filter.apply_listed_rules(pages, LISTED_RULES)
    labels = listed_verdicts.select("url", (col("verdict") == BLOCK).alias("blocked"))
    return url_filter.classify_urls(pages, LISTED_RULES, url_filter.mine_rules(labels))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag the documents in the holdout set."""
    score = train_toxicity_model(spark, data_dir).score("text")
    return (
        read_table(spark, data_dir, "documents")
        .select("doc_id", _is_holdout().alias("held_out"), score.alias("score"))
        .withColumn("predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int"))
    )


def archive_pages(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Write all pages to compressed WARC files, read them back and return the record metadata."""
    folder = warc.write_archives(read_table(spark, data_dir, "pages"), location)
    records = warc.read_archives(spark, folder)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate component id."""
    components = simhash.find_near_duplicates(read_table(spark, data_dir, "documents"))
    fingerprint_hex = format_string("%016x", "fingerprint").alias("fingerprint")
    return components.select("doc_id", fingerprint_hex, "component_id")


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    *,
    location: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write all documents to token files, read them back and return their offsets and checksums."""
    documents = read_table(spark, data_dir, "documents")
    encoder = load_token_encoder(spark, tokenizer_file)
    folder = token_files.write_token_files(documents, encoder, location)
    tokenized_docs = token_files.read_token_files(spark, folder)
    return tokenized_docs.select("doc_id", "start", "n_tokens", _ids_checksum())


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings found in an earlier document and hash each document's remainder."""
    deduped = suffix_dedup.remove_repeated_bytes(
        read_table(spark, data_dir, "documents")
    )
    return deduped.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, *, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return the position of each piece."""
    documents = read_table(spark, data_dir, "documents")
    return summarize_pieces(
        packing.pack_documents(documents, load_token_encoder(spark, tokenizer_file))
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id to keep and the size of each document's exact-duplicate group."""
    return exact_dedup.find_exact_duplicates(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 35-word windows and hash each document's remaining text."""
    deduped = substring_dedup.remove_repeated_windows(
        read_table(spark, data_dir, "documents")
    )
    return deduped.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark items and hash the matching item ids."""
    documents = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train on the labelled documents, holding out a quarter of the ids for evaluation."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_holdout())
    return toxicity.train_model(read_table(spark, data_dir, "documents"), labels)


def load_token_encoder(
    spark: SparkSession, tokenizer_file: str | None = None
) -> TokenEncoder:
    """Load a tokenizer, defaulting to `TOKENIZER_NAME` in the `$TOKENIZER_DIR` folder."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)
    return TokenEncoder(spark, path, END_OF_DOCUMENT_ID)


def summarize_pieces(pieces: DataFrame, *extra_cols: str) -> DataFrame:
    """Select each packed piece's position and token id checksum, followed by `extra_cols`."""
    return pieces.select(
        "doc_id",
        "start",
        "length",
        _ids_checksum(),
        "doc_tokens",
        "sequence_id",
        "offset",
        *extra_cols,
    )


def _ids_checksum() -> Column:
    return crc32("token_ids").alias("ids_crc32")


def _is_holdout() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
