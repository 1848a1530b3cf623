"""Corpus table schemas and document identity keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, struct, xxhash64

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
}

IDENTITY_FIELDS = ["seniority", "variant"]

_MAX_ID = 2**63 - 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, a file or a folder, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the text column with nulls replaced by an empty string."""
    return coalesce("text", lit(""))


def seniority() -> Column:
    """Return doc_id, or the maximum id if it is null. Deduplication keeps the smallest value."""
    return coalesce("doc_id", lit(_MAX_ID))


def identity_key() -> Column:
    """Return a non-null key that sorts by `seniority` and distinguishes texts that share an id."""
    return struct(seniority().alias("seniority"), xxhash64("text").alias("variant"))
