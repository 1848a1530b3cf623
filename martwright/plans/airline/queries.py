"""Entry points for the airline reports, which read their source tables from `data_dir`."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from martwright.plans.airline import delays, fares, fleet, network, occupancy
from martwright.sources.tables import read_table, read_tables
from martwright.sources.warehouse import Warehouse

_SEAT_TABLES = ("flights", "ticket_flights", "boarding_passes", "aircrafts")
_FARE_TABLES = ("ticket_flights", "flights", "airports")


def multi_airport_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cities that have more than one airport."""
    return network.multi_airport_cities(read_table(spark, data_dir, "airports"))


def longest_range_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the departure airports of the aircraft type with the longest range."""
    return fleet.find_longest_range_airports(
        *read_tables(spark, data_dir, "flights", "aircrafts")
    )


def aircraft_flight_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each aircraft type's share of all flights."""
    return fleet.compute_flight_shares(
        *read_tables(spark, data_dir, "flights", "aircrafts")
    )


def top_departure_delays(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """Rank the flights with the longest departure delays."""
    return delays.rank_longest_delays(read_table(spark, data_dir, "flights"), count)


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each airport's median, 90th and 99th percentile of departure delay."""
    return delays.estimate_delay_quantiles(read_table(spark, data_dir, "flights"))


def departure_delay_model(
    spark: SparkSession, data_dir: str, *, forecast_from: date = date(2019, 4, 10)
) -> DataFrame:
    """Predict the probability of departing over 15 minutes late, from `forecast_from` onward."""
    return delays.forecast_lateness(
        read_table(spark, data_dir, "flights"), forecast_from
    )


def bookings_without_boarding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the no-shows: tickets that never checked in, and their bookings."""
    tables = read_tables(spark, data_dir, "ticket_flights", "boarding_passes")
    return occupancy.count_no_shows(*tables)


def flight_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report free seats per departed flight, with a daily running passenger total per airport."""
    return occupancy.compute_ticketed_occupancy(
        *read_tables(spark, data_dir, *_SEAT_TABLES)
    )


def flight_occupancy_boarded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report occupancy from boarding passes only, which is cheaper but excludes empty flights."""
    tables = read_tables(spark, data_dir, "flights", "boarding_passes", "aircrafts")
    return occupancy.compute_boarded_occupancy(*tables)


def route_load_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report load factor, revenue and maximum delay per route."""
    return occupancy.compute_route_load_factors(
        *read_tables(spark, data_dir, *_SEAT_TABLES)
    )


def fare_inversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the flights, with their destinations, where Business sold for less than Economy."""
    return fares.find_fare_inversions(*read_tables(spark, data_dir, *_FARE_TABLES))


def fare_distance_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each fare class's base fare and price per kilometre from ticket sales."""
    return fares.fit_fares_by_distance(*read_tables(spark, data_dir, *_FARE_TABLES))


def fare_update_where(
    spark: SparkSession,
    data_dir: str,
    *,
    surcharge: Decimal = Decimal("1.41"),
    location: str | None = None,
) -> DataFrame:
    """Add a surcharge to paid Economy fares and overwrite `ticket_flights` in the warehouse."""
    updated = fares.with_economy_surcharge(
        read_table(spark, data_dir, "ticket_flights"), surcharge
    )
    return Warehouse(spark, location).replace("ticket_flights", updated)


def route_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the routes flown by an aircraft type whose range appears insufficient."""
    return network.check_aircraft_range(
        *read_tables(spark, data_dir, "flights", "airports", "aircrafts")
    )


def unconnected_city_pairs(
    spark: SparkSession, data_dir: str, *, view: str = "unconnected_city_pairs"
) -> DataFrame:
    """Register and return a temporary view of the city pairs without a direct flight."""
    pairs = network.find_unconnected_cities(
        *read_tables(spark, data_dir, "flights", "airports")
    )
    pairs.createOrReplaceTempView(view)
    return spark.table(view)


def city_fewest_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of flights from each city to every other city."""
    return network.compute_min_flight_counts(
        *read_tables(spark, data_dir, "flights", "airports")
    )


def airport_shortest_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest-path distance between airports, with any number of stops."""
    return network.compute_shortest_distances(
        *read_tables(spark, data_dir, "flights", "airports")
    )
