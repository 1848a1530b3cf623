"""Payment sequencing, ranking and lag/lead comparisons.

Payments can be heavily skewed by customer, so every window here splits its partitions into slices.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from martwright.operators.joins import with_group_totals
from martwright.operators.measures import DenseRank, Lead, Lag, RowNumber, RunningSum
from martwright.operators.ordering import desc
from martwright.operators.ranking import filter_max_per_key
from martwright.operators.windows import (
    WindowDefinition,
    sample_every_nth,
    with_row_number,
    with_windows,
)

TIME_ORDER = ["payment_date", "payment_id"]
_CUSTOMER_KEY = ["customer_id"]
_OUTPUT_COLUMNS = ["payment_id", "customer_id", "payment_date", "amount"]


def payment_day() -> Column:
    """Return the payment timestamp cast to a date."""
    return col("payment_date").cast("date")


def sequence_payments(payment: DataFrame) -> DataFrame:
    """Add global and per-customer row numbers by time, plus a per-customer running total and rank.

    The running total is ordered by day, then amount, and tied rows get the same total. The rank is
    a dense rank by amount descending, nulls first.
    """
    windowed = with_windows(
        payment.select(*_OUTPUT_COLUMNS, payment_day().alias("day")),
        WindowDefinition(_CUSTOMER_KEY, TIME_ORDER, customer_number=RowNumber()),
        WindowDefinition(
            _CUSTOMER_KEY, ["day", "amount"], running_amount=RunningSum("amount")
        ),
        WindowDefinition(_CUSTOMER_KEY, [desc("amount")], amount_rank=DenseRank()),
        WindowDefinition([], TIME_ORDER, overall_number=RowNumber()),
    )
    window_columns = [
        "overall_number",
        "customer_number",
        "running_amount",
        "amount_rank",
    ]
    return windowed.select("payment_id", "customer_id", "payment_date", *window_columns)


def with_previous_amount(payment: DataFrame) -> DataFrame:
    """Add the customer's previous amount (0 if no prior row), plus a copy with nulls set to 0."""
    lag_window = WindowDefinition(
        _CUSTOMER_KEY, TIME_ORDER, last_amount=Lag("amount", default=0)
    )
    windowed = with_windows(payment.select(*_OUTPUT_COLUMNS), lag_window)
    return windowed.withColumn("last_amount_filled", coalesce("last_amount", lit(0)))


def with_next_difference(payment: DataFrame) -> DataFrame:
    """Add `difference`: the customer's next amount (0 if no next row) minus the current amount."""
    lead_window = WindowDefinition(
        _CUSTOMER_KEY, TIME_ORDER, next_amount=Lead("amount", default=0)
    )
    windowed = with_windows(payment.select(*_OUTPUT_COLUMNS), lead_window)
    return windowed.select(
        *_OUTPUT_COLUMNS, (col("next_amount") - col("amount")).alias("difference")
    )


def get_latest_if_successful(payment: DataFrame) -> DataFrame:
    """Return the successful payments at each customer's latest payment timestamp.

    A zero or null amount marks a failed payment. There is no fallback to earlier payments, so
    customers whose latest attempt failed are omitted.
    """
    latest = filter_max_per_key(
        payment.select(*_OUTPUT_COLUMNS), _CUSTOMER_KEY, "payment_date"
    )
    return latest.filter(col("amount") != 0)


def rank_by_amount(payment: DataFrame) -> DataFrame:
    """Add a row number, `place`, ordered by amount descending (nulls first), then by time."""
    projected = payment.select("payment_id", "amount", "payment_date")
    return with_row_number(projected, [desc("amount"), *TIME_ORDER], "place")


def promotion_winners(payment: DataFrame, day: date, step: int) -> DataFrame:
    """Select every `step`-th payment on `day`, across all stores."""
    eligible_payments = payment.filter(payment_day() == day)
    projected = eligible_payments.select("payment_id", "customer_id", "payment_date")
    return sample_every_nth(projected, TIME_ORDER, step, "payment_number")


def find_duplicate_charges(payment: DataFrame) -> DataFrame:
    """Return payments that duplicate an earlier one on customer, timestamp, rental and amount.

    `original_payment_id` is the lowest ID in the group, and `charge_count` includes the original.
    Only positive amounts count as charges, so failed payments and refunds are excluded.
    """
    charges = with_group_totals(
        payment.filter(col("amount") > 0).select(*_OUTPUT_COLUMNS, "rental_id"),
        ["customer_id", "payment_date", "rental_id", "amount"],
        F.min("payment_id").alias("original_payment_id"),
        count("*").alias("charge_count"),
    )
    duplicates = charges.filter(col("charge_count") > 1)
    return duplicates.filter(col("payment_id") != col("original_payment_id"))


def summarize_by_day(payment: DataFrame) -> DataFrame:
    """Aggregate payments into daily control totals for reconciling a copy of the table."""
    return payment.groupBy(payment_day().alias("payment_day")).agg(
        count("*").alias("payment_count"),
        count("amount").alias("amount_count"),
        F.sum("amount").alias("total_amount"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
    )


def match_rentals(payment: DataFrame, rental: DataFrame) -> DataFrame:
    """Join payments to rentals, marking unmatched rentals `unpaid` and payments `no_rental`.

    The full outer join is implemented as a left join plus an anti join, because Spark cannot split
    a skewed join key, such as a null `rental_id`, in a full outer join.
    """
    rentals = rental.select("rental_id", "rental_date", lit("matched").alias("status"))
    paid = payment.join(rentals, "rental_id", "left").fillna({"status": "no_rental"})
    unpaid = rentals.join(
        payment.select("rental_id").distinct(), "rental_id", "left_anti"
    )
    combined = paid.unionByName(
        unpaid.withColumn("status", lit("unpaid")), allowMissingColumns=True
    )
    return combined.select("rental_id", "payment_id", "rental_date", "amount", "status")
