"""Entry points for the rental reports and jobs. Each reads its source tables from `data_dir`."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martwright.operators.changes import delete_where
from martwright.plans.marketing.feed import get_customers
from martwright.plans.rentals import catalog, features, payments, sales
from martwright.sources.tables import (
    SCHEMAS,
    create_literal_df,
    read_table,
    read_tables,
)
from martwright.sources.warehouse import MaterializedView, Warehouse

FEATURE = "Behind the Scenes"
WITHDRAWN_FILM = "Return To Quilmur"
ADDED_FILM = (None, "Vorzan At Dusk", 1994, Decimal("4.50"), 133)


def films_with_feature(
    spark: SparkSession, data_dir: str, *, feature: str = FEATURE
) -> DataFrame:
    """Return the films that have the given special feature."""
    return features.filter_films_by_feature(
        read_table(spark, data_dir, "film"), feature
    )


def film_feature_tests(
    spark: SparkSession, data_dir: str, *, wanted: Sequence[str] = (FEATURE, "Outtakes")
) -> DataFrame:
    """Flag whether each film has all or any `wanted` features, and give the first one's index."""
    return features.search_features(read_table(spark, data_dir, "film"), wanted)


def feature_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare all special features by how often their films are rented."""
    return features.compute_popularity(*read_tables(spark, data_dir, "film", "rental"))


def feature_rentals_per_customer(
    spark: SparkSession, data_dir: str, *, feature: str = FEATURE
) -> DataFrame:
    """Count each customer's rentals of films with the given special feature."""
    return features.count_rentals_per_customer(
        *read_tables(spark, data_dir, "film", "rental"), feature
    )


def feature_rentals_by_name(
    spark: SparkSession, data_dir: str, *, text: str = FEATURE
) -> DataFrame:
    """Count rentals per customer name for films with a special feature that contains `text`."""
    film, rental, crm = read_tables(spark, data_dir, "film", "rental", "crm_feed")
    return features.count_rentals_by_name(film, rental, get_customers(crm), text)


def feature_rentals_view_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    feature: str = FEATURE,
    append_from: date = date(2005, 8, 1),
    location: str | None = None,
) -> DataFrame:
    """Compare a materialized view of feature rentals per customer before and after a refresh.

    The view is built from the rentals before `append_from`, then the remaining rentals are
    appended. `stale_count` is the count before the refresh and `film_count` the count after it.
    """
    film, rental = read_tables(spark, data_dir, "film", "rental")
    warehouse = Warehouse(spark, location)
    view = MaterializedView(
        warehouse,
        "feature_rentals",
        lambda: features.count_rentals_per_customer(
            film, warehouse.read("rental"), feature
        ),
    )
    is_initial_load = col("rental_date").cast("date") < append_from
    warehouse.replace("rental", rental.filter(is_initial_load))
    view.refresh()
    warehouse.append("rental", rental.filter(~is_initial_load))
    stale = view.read().toDF("stale_id", "stale_count")
    joined = view.refresh().join(
        stale, col("customer_id").eqNullSafe(stale.stale_id), "left"
    )
    return joined.select("customer_id", "stale_count", "film_count")


def film_catalog_lifecycle(
    spark: SparkSession,
    data_dir: str,
    *,
    increase: Decimal = Decimal("1.41"),
    withdrawn: str = WITHDRAWN_FILM,
    location: str | None = None,
) -> DataFrame:
    """Run the full catalog job: load, raise rates, delete a title, insert one, report and drop."""
    warehouse = Warehouse(spark, location)
    films = catalog.FilmCatalog(warehouse)
    films.create()
    films.load(catalog.map_to_catalog_columns(read_table(spark, data_dir, "film")))
    films.raise_rates(increase)
    films.withdraw(withdrawn)
    films.insert(create_literal_df(spark, [ADDED_FILM], catalog.DELIVERY_SCHEMA))
    report = warehouse.replace("film_hours", films.with_hours())
    films.drop()
    return report


def payment_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all payments, overall and per customer, with running totals and ranks by amount."""
    return payments.sequence_payments(read_table(spark, data_dir, "payment"))


def previous_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the customer's previous payment amount to each payment."""
    return payments.with_previous_amount(read_table(spark, data_dir, "payment"))


def next_payment_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the difference between each payment and the customer's next payment."""
    return payments.with_next_difference(read_table(spark, data_dir, "payment"))


def last_payment_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest payments, unless they failed."""
    return payments.get_latest_if_successful(read_table(spark, data_dir, "payment"))


def payment_total_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all payments by amount in descending order."""
    return payments.rank_by_amount(read_table(spark, data_dir, "payment"))


def promotion_winners(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date = date(2005, 8, 20),
    step: int = 100,
) -> DataFrame:
    """Select every `step`-th payment made on `day` as a promotion winner."""
    return payments.promotion_winners(read_table(spark, data_dir, "payment"), day, step)


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payments to refund because they duplicate a charge with the same timestamp."""
    return payments.find_duplicate_charges(read_table(spark, data_dir, "payment"))


def rental_payment_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile rentals with payments, including unmatched rows from both sides."""
    return payments.match_rentals(*read_tables(spark, data_dir, "payment", "rental"))


def payment_table_write(
    spark: SparkSession,
    data_dir: str,
    *,
    append_from: date = date(2005, 8, 1),
    location: str | None = None,
) -> DataFrame:
    """Load payments into a typed table in two batches, save daily control totals, and drop it."""
    payment = read_table(spark, data_dir, "payment")
    is_initial_load = payments.payment_day() < append_from
    warehouse = Warehouse(spark, location)
    warehouse.create("payment_copy", SCHEMAS["payment"])
    warehouse.append("payment_copy", payment.filter(is_initial_load))
    payment_copy = warehouse.append("payment_copy", payment.filter(~is_initial_load))
    summary = warehouse.replace("payment_days", payments.summarize_by_day(payment_copy))
    warehouse.drop("payment_copy")
    return summary


def payment_delete_where(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Delete failed (zero-amount) payments and write the remaining rows to the warehouse."""
    remaining = delete_where(read_table(spark, data_dir, "payment"), col("amount") == 0)
    return Warehouse(spark, location).replace("payment", remaining)


def staff_cumulative_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = date(2005, 8, 1),
    end: date = date(2005, 8, 31),
) -> DataFrame:
    """Compute each staff member's daily and cumulative sales over a date range."""
    return sales.compute_cumulative_sales(
        read_table(spark, data_dir, "payment"), start, end
    )


def first_sale_per_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staff member's first sale, with its film and customer."""
    *tables, crm = read_tables(spark, data_dir, "payment", "rental", "film", "crm_feed")
    return sales.find_first_sales(*tables, get_customers(crm))


def store_extreme_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each store's day with the most rentals and its day with the lowest revenue."""
    return sales.find_extreme_days(*read_tables(spark, data_dir, "payment", "rental"))


def country_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each country's top customers by rental count, total spend and recency."""
    payment, rental, crm = read_tables(spark, data_dir, "payment", "rental", "crm_feed")
    return sales.find_top_customers(payment, rental, get_customers(crm))
