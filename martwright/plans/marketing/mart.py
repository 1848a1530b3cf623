"""Build the client activity mart and the campaign and age band reports.

Hits and payments are aggregated to one row per client before any join, to avoid skew from hot
clients.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from martwright.functions.numbers import Band, band_label
from martwright.operators.joins import lookup_join
from martwright.operators.ordering import desc
from martwright.operators.ranking import top_n
from martwright.plans.marketing import activity, clients
from martwright.session import run_concurrently
from martwright.sources.warehouse import MaterializedView, Warehouse

MART = "client_activity_mart"

# Marketing age bands, youngest first. The labels contain en dashes and sort in the same order.
AGE_BANDS = [
    Band("18–25", 18, 25),
    Band("26–30", 26, 30),
    Band("31–40", 31, 40),
    Band("41–55", 41, 55),
    Band("55+", 56),
]


def build_mart_rows(
    campaign_lines: DataFrame,
    clients_with_age: DataFrame,
    hits: DataFrame,
    payment: DataFrame,
) -> DataFrame:
    """Enrich each campaign line with its client's milestones, total spend and age band.

    Milestones are null for clients without hits, and spend is null for clients without payments.
    """
    profiles = _build_client_profiles(clients_with_age, payment).join(
        activity.compute_client_milestones(hits), "client_id", "left"
    )
    return lookup_join(campaign_lines, profiles, ["client_id"], "inner").select(
        "line_id",
        "client_id",
        "utm_campaign",
        "fst_visit_dt",
        "registration_dt",
        "is_registration",
        "total_payment_amount",
        "category",
    )


def rebuild_mart(
    warehouse: Warehouse,
    client_files: str,
    age_lines: DataFrame,
    campaign_lines: DataFrame,
    hits: DataFrame,
    payment: DataFrame,
) -> DataFrame:
    """Load the clients, backfill and reconcile their ages, and fully refresh the mart.

    Every step overwrites its tables in full, so the job is safe to rerun after a failure.
    """
    run_concurrently(
        warehouse.spark,
        partial(clients.load_client_files, warehouse, client_files),
        partial(warehouse.replace, clients.AGE_STAGING, age_lines),
    )
    clients.backfill_ages(warehouse)
    mart = MaterializedView(
        warehouse,
        MART,
        lambda: build_mart_rows(
            campaign_lines, warehouse.read(clients.CLIENTS), hits, payment
        ),
    )
    run_concurrently(
        warehouse.spark, partial(clients.reconcile_ages, warehouse), mart.refresh
    )
    return mart.read()


def rank_age_bands_by_spend(
    campaign_lines: DataFrame, clients_with_age: DataFrame, payment: DataFrame
) -> DataFrame:
    """Rank age bands by total spend. As in the mart, a client counts once per campaign line."""
    total_paid = F.sum(col("total_payment_amount") * col("count")).cast("decimal(32,2)")
    totals = (
        campaign_lines.groupBy("client_id")
        .count()
        .join(_build_client_profiles(clients_with_age, payment), "client_id")
        .groupBy("category")
        .agg(total_paid.alias("total_paid"))
    )
    num_bands_with_unknown = len(AGE_BANDS) + 1
    return top_n(totals, [desc("total_paid"), "category"], num_bands_with_unknown)


def compute_campaign_funnel(
    campaign_lines: DataFrame, hits: DataFrame, payment: DataFrame
) -> DataFrame:
    """Count total, visiting, registered and paying clients and sum revenue for each campaign."""
    campaign_clients = campaign_lines.select("utm_campaign", "client_id").dropna(
        subset=["client_id"]
    )
    client_metrics = activity.compute_funnel_flags(hits).join(
        _aggregate_client_spend(payment), "client_id", "full"
    )
    return (
        lookup_join(campaign_clients.distinct(), client_metrics, ["client_id"])
        .groupBy("utm_campaign")
        .agg(
            count("*").alias("client_count"),
            count_if("visited").alias("visited_count"),
            count_if("registered").alias("registered_count"),
            count_if("has_paid").alias("paying_count"),
            F.sum("total_payment_amount").alias("revenue"),
        )
    )


def _aggregate_client_spend(payment: DataFrame) -> DataFrame:
    return payment.groupBy(col("customer_id").alias("client_id")).agg(
        F.sum("amount").alias("total_payment_amount"),
        (F.max("amount") > 0).alias("has_paid"),
    )


def _build_client_profiles(
    clients_with_age: DataFrame, payment: DataFrame
) -> DataFrame:
    client_bands = clients_with_age.select(
        "client_id", band_label(col("age"), AGE_BANDS).alias("category")
    )
    return client_bands.join(_aggregate_client_spend(payment), "client_id", "left")
