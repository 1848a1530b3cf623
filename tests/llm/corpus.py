"""Small test corpora that cover edge cases. All text is synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from martwright.llm.tables import SCHEMAS
from tests.support import create_arrow_table, table

Document = tuple[int | None, str | None]

# Nonsense words used as placeholders for toxic language.
TOXIC_WORDS = ["grumbok", "snarvel", "blotzig", "fnordle"]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    row key place kept keep_id group_size text_sha256 fingerprint findings score label features
    block suspects cut ids start length sequence_id variant spans host path rule verdict tokens
    payload content original count""".split()

_SYLLABLES = [
    "ka",
    "lo",
    "Mi",
    "né",
    "ß",
    "tu",
    "ra",
    "ón",
    "Ze",
    "ф",
    "語",
    "7",
    "pe",
    "qi",
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate reproducible random text with one to four syllables per word."""
    rng = random.Random(seed)
    syllable_counts = (rng.randint(1, 4) for _ in range(num_words))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=count)) for count in syllable_counts
    )


def make_edge_case_documents() -> list[Document]:
    """Return documents with nulls, empty and long texts, id ties, duplicates and a shared passage."""
    shared_passage = generate_text(1, 60)
    original = generate_text(2, 400)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "one"),
        (5, "One\x0btwo"),
        (6, "é\u00a0x \x00 \x1c 😀 e\u0301 \u0301 ΟΔΟΣ it's <|endoftext|>"),
        (7, original),
        (8, original.replace(" ", " \r\n")),
        (9, original + " more"),
        (10, "a" * 3000),
        (11, "ab " * 500),
        (12, "a" * 60),
        (13, generate_text(3, 40_000) + " " + shared_passage),
        (14, generate_text(4, 50)),
        (14, generate_text(4, 50)),
        (15, generate_text(5, 50) + " " + generate_text(6, 50)),
        (15, generate_text(6, 50)),
        (None, generate_text(7, 80)),
        (None, generate_text(7, 80)),
        (None, original),
        (None, None),
        (-(2**63), generate_text(8, 45)),
        (2**63 - 2, generate_text(8, 45)),
        *(
            (
                100 + n,
                f"{generate_text(100 + n, n)} {shared_passage} {generate_text(200 + n, 9)}",
            )
            for n in range(30)
        ),
        *((200 + n, generate_text(9, 70)) for n in range(40)),
        *((300 + n, generate_text(300 + n, 3 * n)) for n in range(30)),
    ]


def create_documents_df(spark: SparkSession, documents: list[Document]) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns to expose name collisions."""
    return add_conflicting_columns(
        table(spark, "doc_id bigint, text string", documents)
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a constant column for each conflicting name and repartition."""
    return df.withColumns(
        {name: lit("mine") for name in CONFLICTING_COLUMN_NAMES}
    ).repartition(3)


def check_and_drop_extra_columns(filtered_df: DataFrame) -> DataFrame:
    """Assert that a filter preserved the extra columns, then select `doc_id` and `text`."""
    assert filtered_df.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    assert {
        value
        for row in filtered_df.select(CONFLICTING_COLUMN_NAMES).collect()
        for value in row
    } <= {"mine"}
    return filtered_df.select("doc_id", "text")


def write_corpus_tables(folder: Path, **rows_by_table: list) -> str:
    """Write all corpus tables as Parquet. Tables with no supplied rows are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, rows_by_table.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def read_stored_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as tuples, without Spark."""
    arrow_table = pq.read_table(f"{data_dir}/{name}.parquet")
    return list(
        zip(*(arrow_table[column].to_pylist() for column in columns), strict=True)
    )
