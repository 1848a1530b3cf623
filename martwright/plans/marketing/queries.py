"""Entry points for the marketing jobs, which read their source tables from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.plans.marketing import activity, clients, feed, mart
from martwright.sources.tables import read_table, read_tables
from martwright.sources.warehouse import Warehouse

_MART_TABLES = ("crm_feed", "user_activity_log", "payment")


def source_system_register(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Write the source system lookup table and return line and client counts per source."""
    sources = feed.register_sources(Warehouse(spark, location))
    return feed.count_deliveries_by_source(
        sources, read_table(spark, data_dir, "crm_feed")
    )


def client_csv_load(
    spark: SparkSession,
    data_dir: str,
    *,
    files: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Load client CSV files into a table keyed by client id and return each line's load status.

    If `files` is omitted, the feed's client lines are exported to CSV and loaded.
    """
    warehouse = Warehouse(spark, location)
    clients.load_client_files(warehouse, files or _export_client_files(spark, data_dir))
    return clients.build_load_report(warehouse)


def client_age_backfill(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Add an age column to the client table and backfill it from the staging table."""
    return clients.backfill_ages(_prepare_staged_warehouse(spark, data_dir, location))


def client_age_reconcile(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Backfill ages and return mismatched staging lines, dropping staging if there are none."""
    warehouse = _prepare_staged_warehouse(spark, data_dir, location)
    clients.backfill_ages(warehouse)
    return clients.reconcile_ages(warehouse)


def client_contact_update(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Update phone and city in the client table from each client's latest feed line."""
    lines = feed.get_client_lines(read_table(spark, data_dir, "crm_feed"))
    warehouse = Warehouse(spark, location)
    warehouse.replace(clients.CLIENTS, clients.get_loadable_clients(lines))
    return clients.correct_contacts(warehouse, clients.extract_corrections(lines))


def client_activity_mart(
    spark: SparkSession,
    data_dir: str,
    *,
    files: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Run the marketing pipeline end to end, from the client files to the materialized mart.

    If `files` is omitted, the feed's client lines are exported to CSV and loaded.
    """
    crm, hits, payment = read_tables(spark, data_dir, *_MART_TABLES)
    return mart.rebuild_mart(
        Warehouse(spark, location),
        files or _export_client_files(spark, data_dir),
        feed.get_age_lines(crm),
        feed.get_campaign_lines(crm),
        hits,
        payment,
    )


def spend_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank age bands by total client spend."""
    crm, payment = read_tables(spark, data_dir, "crm_feed", "payment")
    clients_with_age = clients.with_ages(
        clients.get_loadable_clients(feed.get_client_lines(crm)),
        feed.get_age_lines(crm),
    )
    return mart.rank_age_bands_by_spend(
        feed.get_campaign_lines(crm), clients_with_age, payment
    )


def campaign_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the visit, registration and payment funnel for each campaign."""
    crm, hits, payment = read_tables(spark, data_dir, *_MART_TABLES)
    return mart.compute_campaign_funnel(feed.get_campaign_lines(crm), hits, payment)


def approx_daily_active_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct active clients per day."""
    return activity.estimate_daily_active_clients(
        read_table(spark, data_dir, "user_activity_log")
    )


def client_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each client's hits, starting a new session after a gap of over 30 minutes."""
    return activity.sessionize(read_table(spark, data_dir, "user_activity_log"))


def client_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention, paying clients and revenue for each weekly registration cohort."""
    return activity.compute_cohort_retention(
        *read_tables(spark, data_dir, "user_activity_log", "payment")
    )


def _export_client_files(spark: SparkSession, data_dir: str) -> str:
    return clients.write_client_files(
        feed.get_client_lines(read_table(spark, data_dir, "crm_feed"))
    )


def _prepare_staged_warehouse(
    spark: SparkSession, data_dir: str, location: str | None
) -> Warehouse:
    """Return a warehouse with the client table (without ages) and the age staging table."""
    crm = read_table(spark, data_dir, "crm_feed")
    warehouse = Warehouse(spark, location)
    warehouse.replace_all(
        {
            clients.CLIENTS: clients.get_loadable_clients(feed.get_client_lines(crm)),
            clients.AGE_STAGING: feed.get_age_lines(crm),
        }
    )
    return warehouse
