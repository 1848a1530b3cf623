"""The CRM feed: lines from three file types, landed in one table and sequenced by `line_id`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct

from martwright.operators.constraints import find_duplicate_keys, assert_no_violations
from martwright.operators.ranking import first_per_key
from martwright.sources.tables import create_literal_df
from martwright.sources.warehouse import Warehouse

SOURCE_SCHEMA = "source_id int, source_code string, source_name string"
SOURCES = [(1, "001", "clients"), (2, "002", "ages"), (3, "003", "attributes")]

CONTACT_COLUMNS = [
    "client_firstname",
    "client_lastname",
    "client_email",
    "client_phone",
    "client_city",
]


def get_client_lines(feed: DataFrame) -> DataFrame:
    """Return the lines of the client file, with the columns of the client table."""
    return _select_lines(feed, "clients", *CONTACT_COLUMNS)


def get_age_lines(feed: DataFrame) -> DataFrame:
    """Return the lines of the age file, which arrives after the client file."""
    return _select_lines(feed, "ages", "age")


def get_campaign_lines(feed: DataFrame) -> DataFrame:
    """Return the lines that attribute a client to an acquisition campaign."""
    return _select_lines(feed, "attributes", "utm_campaign")


def get_customers(feed: DataFrame) -> DataFrame:
    """Return the rental shop's customers: name and country from each client's first line."""
    lines = _select_lines(
        feed, "clients", "client_firstname", "client_lastname", "client_country"
    )
    first_lines = first_per_key(
        lines.filter(col("client_id").isNotNull()), ["client_id"], ["line_id"]
    )
    return first_lines.drop("line_id").toDF(
        "customer_id", "first_name", "last_name", "country"
    )


def register_sources(warehouse: Warehouse) -> DataFrame:
    """Check that source ids are unique, then write the source system lookup table."""
    sources = create_literal_df(warehouse.spark, SOURCES, SOURCE_SCHEMA)
    assert_no_violations(find_duplicate_keys(sources, ["source_id"]), "source ids")
    return warehouse.replace("source_systems", sources)


def count_deliveries_by_source(sources: DataFrame, feed: DataFrame) -> DataFrame:
    """Count the lines and the distinct clients that each registered source delivered."""
    source_counts = feed.groupBy(col("file_kind").alias("source_name")).agg(
        count("*").alias("line_count"),
        count_distinct("client_id").alias("client_count"),
    )
    default_counts = {"line_count": 0, "client_count": 0}
    report = sources.join(source_counts, "source_name", "left").fillna(default_counts)
    return report.select(*sources.columns, *default_counts)


def _select_lines(feed: DataFrame, file_kind: str, *columns: str) -> DataFrame:
    return feed.filter(col("file_kind") == file_kind).select(
        "line_id", "client_id", *columns
    )
