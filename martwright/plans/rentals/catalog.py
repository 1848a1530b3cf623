"""The film catalog table, with validation rules enforced on every write."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from martwright.functions.numbers import rounded_ratio
from martwright.operators.changes import conform, delete_where, update_where
from martwright.operators.constraints import (
    REASON_COLUMN,
    Rule,
    filter_valid_rows,
    fits_type,
    enforce_rules,
    max_length,
    refused,
    required,
    with_rejection_reason,
)
from martwright.session import run_concurrently
from martwright.sources.warehouse import Warehouse

CATALOG = "film_catalog"
QUARANTINE = "film_catalog_refused"

RATE_TYPE = "decimal(4,2)"
MAX_NAME_LENGTH = 255
DEFAULTS = {"film_rental_rate": Decimal("0.99")}

_COLUMNS = "film_id bigint, film_name string, film_year int, film_rental_rate {}, film_duration int"
CATALOG_SCHEMA = _COLUMNS.format(RATE_TYPE)
# Incoming rental rates may exceed the catalog's decimal precision.
DELIVERY_SCHEMA = _COLUMNS.format("decimal(12,2)")


def map_to_catalog_columns(film: DataFrame) -> DataFrame:
    """Map the source film columns to the catalog's columns."""
    return film.withColumnRenamed("title", "film_name").drop("special_features")


def film_rules() -> list[Rule]:
    """Return the validation rules that every catalog row must satisfy."""
    return [
        required("film_name", "name_required"),
        max_length("film_name", MAX_NAME_LENGTH, "name_length"),
        Rule("year_positive", col("film_year") > 0),
        fits_type("film_rental_rate", RATE_TYPE, "rate_precision"),
        required("film_duration", "duration_required"),
        Rule("duration_positive", col("film_duration") > 0),
    ]


class FilmCatalog:
    """Manages the film catalog table and a quarantine table for rejected rows."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse

    def create(self) -> None:
        """Create empty catalog and quarantine tables."""
        self.warehouse.create(CATALOG, CATALOG_SCHEMA)
        self.warehouse.create(QUARANTINE, f"{DELIVERY_SCHEMA}, {REASON_COLUMN} string")

    def read(self) -> DataFrame:
        """Return the films in the catalog."""
        return self.warehouse.read(CATALOG)

    def load(self, films: DataFrame) -> None:
        """Append valid films to the catalog and quarantine invalid ones."""
        conformed = conform(films, StructType.fromDDL(DELIVERY_SCHEMA), DEFAULTS)
        validated = with_rejection_reason(conformed, film_rules())
        run_concurrently(
            self.warehouse.spark,
            lambda: self.warehouse.append(CATALOG, filter_valid_rows(validated)),
            lambda: self.warehouse.append(QUARANTINE, refused(validated)),
        )

    def insert(self, films: DataFrame) -> None:
        """Insert all of `films`, or raise and insert nothing if any row fails validation."""
        conformed = conform(films, StructType.fromDDL(DELIVERY_SCHEMA), DEFAULTS)
        self.warehouse.append(CATALOG, enforce_rules(conformed, film_rules()))

    def raise_rates(self, increase: Decimal) -> None:
        """Increase all rental rates. On overflow, keep the old rate and quarantine the update."""
        result = update_where(
            self.read(), {"film_rental_rate": col("film_rental_rate") + increase}
        )
        rejected = result.refused.withColumn(
            REASON_COLUMN, lit("raised_rate_precision")
        )
        run_concurrently(
            self.warehouse.spark,
            lambda: self._replace(result.table),
            lambda: self.warehouse.append(QUARANTINE, rejected),
        )

    def withdraw(self, name: str) -> None:
        """Delete all films with exactly this name."""
        self._replace(delete_where(self.read(), col("film_name") == name))

    def with_hours(self) -> DataFrame:
        """Return the catalog with `duration_hours` added, rounded to one decimal place."""
        hours = rounded_ratio(col("film_duration"), lit(60), 10, 1)
        return self.read().withColumn("duration_hours", hours)

    def drop(self) -> None:
        """Drop the catalog table, retaining the quarantine table for inspection."""
        self.warehouse.drop(CATALOG)

    def _replace(self, films: DataFrame) -> None:
        self.warehouse.replace(CATALOG, enforce_rules(films, film_rules()))
