"""Fare class inversions, fare-by-distance regression and surcharges."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from martwright.operators.changes import update_where
from martwright.operators.regression import fit_linear_regressions
from martwright.plans.airline.network import ROUTE_KEY, with_whole_km

BUSINESS = "Business"
ECONOMY = "Economy"


def find_fare_inversions(
    ticket_flights: DataFrame, flights: DataFrame, airports: DataFrame
) -> DataFrame:
    """Find flights whose minimum Business fare is below their maximum Economy fare."""
    fare_class = col("fare_conditions")
    amount = col("amount")
    inversions = (
        ticket_flights.filter(fare_class.isin(BUSINESS, ECONOMY))
        .groupBy("flight_id")
        .agg(
            F.min(when(fare_class == BUSINESS, amount)).alias("min_business"),
            F.max(when(fare_class == ECONOMY, amount)).alias("max_economy"),
        )
        .filter(col("max_economy") > col("min_business"))
    )
    return (
        inversions.join(flights, "flight_id")
        .join(airports, col("arrival_airport") == col("airport_code"))
        .select("flight_id", "city", "min_business", "max_economy")
    )


def fit_fares_by_distance(
    ticket_flights: DataFrame, flights: DataFrame, airports: DataFrame
) -> DataFrame:
    """Fit a base fare and a price per kilometre for each fare class by least squares."""
    route_sales = (
        ticket_flights.filter(col("amount").isNotNull())
        .groupBy("flight_id", "fare_conditions")
        .agg(count("*").alias("n"), F.sum("amount").alias("total"))
        .join(flights, "flight_id")
        .groupBy("fare_conditions", *ROUTE_KEY)
        .agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    )
    regressions = fit_linear_regressions(
        with_whole_km(route_sales, airports), ["fare_conditions"], "km"
    )
    return regressions.toDF("fare_conditions", "leg_count", "base_fare", "fare_per_km")


def with_economy_surcharge(ticket_flights: DataFrame, surcharge: Decimal) -> DataFrame:
    """Add `surcharge` to paid Economy fares. Fares that would overflow the column are unchanged."""
    is_paid_economy = (col("fare_conditions") == ECONOMY) & (col("amount") > 0)
    assignments = {"amount": col("amount") + surcharge}
    return update_where(ticket_flights, assignments, is_paid_economy).table
