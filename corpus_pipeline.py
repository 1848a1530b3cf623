"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. The four filter stages preserve their input
schema, and the final stage returns one row per packed piece. Null text is treated as empty and
null ids sort last. Duplicate rows are deduplicated. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.cli import main
from martwright.folders import iterate_until_converged
from martwright.llm import (
    decontamination,
    exact_dedup,
    packing,
    queries,
    simhash,
    toxicity,
)
from martwright.llm.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored as toxic by a model trained on the labelled data in `sf_dir`."""
    model = queries.train_toxicity_model(spark, sf_dir)
    return toxicity.drop_toxic(docs, model, queries.TOXICITY_THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the smallest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster texts transitively by SimHash distance <= 2 and keep the smallest id per cluster."""
    return simhash.drop_near_duplicates(docs, shingle=3, radius=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the benchmark table in `sf_dir`."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the pieces with their token ids."""
    pieces_df = packing.pack_documents(docs, queries.load_token_encoder(spark))
    return queries.summarize_pieces(pieces_df, "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents table.

    Each stage's output is written to shared storage as Parquet and read back for the next stage.
    The previous stage's output is then deleted.
    """
    pending_stages = [stage for _, stage in STAGES]

    def run_next_stage(docs: DataFrame) -> DataFrame | None:
        return pending_stages.pop(0)(spark, docs, sf_dir) if pending_stages else None

    return iterate_until_converged(
        read_table(spark, sf_dir, "documents"), run_next_stage
    )


if __name__ == "__main__":
    main(queries={"run": run})
