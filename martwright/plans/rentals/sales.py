"""Sales by staff member, store and country."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    count,
    explode,
    lit,
    nvl2,
    when,
)

from martwright.functions.dates import format_day_first
from martwright.operators.joins import lookup_join, with_group_totals
from martwright.operators.ordering import desc
from martwright.operators.ranking import first_per_key
from martwright.plans.rentals.payments import TIME_ORDER, payment_day


def aggregate_daily_sales(payment: DataFrame) -> DataFrame:
    """Count and sum each staff member's payments per day. Supports streaming DataFrames."""
    return payment.groupBy("staff_id", payment_day().alias("payment_day")).agg(
        count("*").alias("payment_count"), F.sum("amount").alias("day_amount")
    )


def compute_cumulative_sales(payment: DataFrame, start: date, end: date) -> DataFrame:
    """Return each staff member's daily sales from `start` through `end`, with a running total."""
    # There is one row per staff member and day, so the date range bounds the partition size.
    window = Window.partitionBy("staff_id").orderBy("payment_day")
    return (
        aggregate_daily_sales(payment.filter(payment_day().between(start, end)))
        .withColumn("running_amount", F.sum("day_amount").over(window))
        .withColumn("payment_day", format_day_first(col("payment_day")))
        .drop("payment_count")
    )


def find_first_sales(
    payment: DataFrame, rental: DataFrame, film: DataFrame, customers: DataFrame
) -> DataFrame:
    """Find each staff member's earliest payment that has a matching film and customer.

    Matching uses only IDs. Titles and names are joined after the earliest payments are selected.
    """
    film_rentals = rental.select("rental_id", "film_id").join(
        film, "film_id", "left_semi"
    )
    sales = lookup_join(payment, customers, ["customer_id"], "left_semi").join(
        film_rentals, "rental_id"
    )
    candidates = sales.select(
        "staff_id", "customer_id", "film_id", "amount", *TIME_ORDER
    )
    return (
        first_per_key(candidates, ["staff_id"], TIME_ORDER)
        .join(film, "film_id")
        .join(customers, "customer_id")
        .select(
            "staff_id",
            "payment_id",
            "film_id",
            "title",
            "amount",
            "payment_date",
            col("last_name").alias("customer_last_name"),
            col("first_name").alias("customer_first_name"),
        )
    )


def find_extreme_days(payment: DataFrame, rental: DataFrame) -> DataFrame:
    """Find each store's day with the most paid rentals and its day with the lowest revenue.

    Rentals are attributed to the store that owns the copy, and revenue to the store of the staff
    member who took the payment. Both are grouped by payment date. Ties go to the earliest date.
    """
    daily_rentals = (
        payment.groupBy("rental_id", payment_day().alias("busiest_day"))
        .count()
        .join(rental, "rental_id")
        .groupBy("store_id", "busiest_day")
        .agg(F.sum(nvl2("film_id", "count", lit(0))).alias("film_count"))
    )
    daily_revenue = payment.groupBy(
        col("staff_store_id").alias("store_id"), payment_day().alias("weakest_day")
    ).agg(F.sum("amount").alias("weakest_amount"))
    most_rentals = first_per_key(
        daily_rentals, ["store_id"], [desc("film_count"), "busiest_day"]
    )
    lowest_revenue = first_per_key(
        daily_revenue, ["store_id"], ["weakest_amount", "weakest_day"]
    )
    return most_rentals.join(lowest_revenue, "store_id")


def find_top_customers(
    payment: DataFrame, rental: DataFrame, customers: DataFrame
) -> DataFrame:
    """Find each country's top customers by rental count, total spend and latest payment.

    Ties are included. Unmatched customers are grouped under a null country.
    """
    criteria = {
        "most_rentals": count("film_id"),
        "most_spent": F.sum("amount"),
        "latest_payment": F.max("payment_date"),
    }
    customer_metrics = (
        payment.join(rental.select("rental_id", "film_id"), "rental_id", "left")
        .groupBy("customer_id")
        .agg(*(expr.alias(name) for name, expr in criteria.items()))
        .join(customers, "customer_id", "left")
    )
    max_exprs = [F.max(name).alias(f"best_{name}") for name in criteria]
    criteria_met = array_compact(
        array(*(when(col(n) == col(f"best_{n}"), n) for n in criteria))
    )
    return with_group_totals(customer_metrics, ["country"], *max_exprs).select(
        "country",
        explode(criteria_met).alias("criterion"),
        "customer_id",
        concat_ws(" ", "first_name", "last_name").alias("customer_name"),
    )
