"""Route network analysis: direct routes, distances and shortest paths.

Flights are deduplicated to distinct routes first, so after that aggregation the cost depends only
on the size of the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    when,
)

from martwright.functions.geo import great_circle_km
from martwright.operators.graphs import node_pairs, shortest_paths

ROUTE_KEY = ["departure_airport", "arrival_airport"]
# Distances under one metre are treated as zero.
_DISTANCE_TOLERANCE_KM = 0.001


def multi_airport_cities(airports: DataFrame) -> DataFrame:
    """List the cities with more than one airport."""
    counts = airports.groupBy("city").agg(count("*").alias("airport_count"))
    return counts.filter(col("airport_count") > 1)


def with_airports(routes: DataFrame, airports: DataFrame) -> DataFrame:
    """Inner join routes to their airports, adding `origin`, `destination` and `distance_km`.

    `origin` and `destination` hold the airport rows as structs. The distance is null if coordinates
    are missing.
    """
    airport_lookup = airports.select("airport_code", struct(*airports.columns))
    joined = routes.join(
        airport_lookup.toDF("departure_airport", "origin"), "departure_airport"
    )
    joined = joined.join(
        airport_lookup.toDF("arrival_airport", "destination"), "arrival_airport"
    )
    origin = col("origin")
    destination = col("destination")
    distance = great_circle_km(
        origin["latitude"],
        origin["longitude"],
        destination["latitude"],
        destination["longitude"],
    )
    return joined.withColumn("distance_km", distance)


def with_whole_km(routes: DataFrame, airports: DataFrame) -> DataFrame:
    """Add the distance in whole kilometres as `km`, dropping routes with an unknown distance."""
    rounded_km = F.round("distance_km").cast("bigint").alias("km")
    return (
        with_airports(routes, airports)
        .select(*routes.columns, rounded_km)
        .dropna(subset=["km"])
    )


def check_aircraft_range(
    flights: DataFrame, airports: DataFrame, aircrafts: DataFrame
) -> DataFrame:
    """Validate each aircraft type and route: `ok` only if the range exceeds a known distance."""
    aircraft_routes = with_airports(
        flights.select("aircraft_code", *ROUTE_KEY).distinct(), airports
    )
    distance = when(col("distance_km") < _DISTANCE_TOLERANCE_KM, 0.0).otherwise(
        col("distance_km")
    )
    return aircraft_routes.join(aircrafts, "aircraft_code").select(
        "aircraft_code",
        *ROUTE_KEY,
        col("origin.airport_name").alias("airport_dep"),
        col("destination.airport_name").alias("airport_arr"),
        distance.alias("distance_km"),
        "range_km",
        when(col("range_km") > distance, "ok").otherwise("suspicious").alias("verdict"),
    )


def find_unconnected_cities(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """List city pairs with no direct flight from `city_1` to `city_2`, where `city_1 > city_2`.

    `served_in_reverse` indicates whether a direct flight exists in the opposite direction.
    """
    source, target = col("source"), col("target")
    served_pairs = (
        _build_city_edges(flights, airports)
        .groupBy(
            greatest(source, target).alias("city_1"),
            least(source, target).alias("city_2"),
        )
        .agg(bool_or(source > target).alias("forward"))
    )
    # A served pair without a forward flight can only have been served in reverse.
    return (
        node_pairs(airports.select("city"))
        .toDF("city_1", "city_2")
        .join(served_pairs, ["city_1", "city_2"], "left")
        .filter(~col("forward").eqNullSafe(True))
        .select(
            "city_1", "city_2", col("forward").isNotNull().alias("served_in_reverse")
        )
    )


def compute_min_flight_counts(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Compute the minimum number of flights for each ordered city pair, or null if unreachable."""
    paths = shortest_paths(
        _build_city_edges(flights, airports).withColumn("length", lit(1))
    )
    pairs = node_pairs(airports.select("city"))
    ordered_pairs = pairs.union(pairs.select("lesser", "greater")).toDF(
        "source", "target"
    )
    flight_counts = ordered_pairs.join(paths, ["source", "target"], "left")
    return flight_counts.toDF("from_city", "to_city", "flights_needed")


def compute_shortest_distances(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Compute the shortest-path distance from each airport to every reachable airport."""
    edges = with_whole_km(flights.select(*ROUTE_KEY).distinct(), airports)
    paths = shortest_paths(edges.toDF("source", "target", "length"))
    return paths.toDF("from_airport", "to_airport", "shortest_km")


def _build_city_edges(flights: DataFrame, airports: DataFrame) -> DataFrame:
    routes = with_airports(flights.select(*ROUTE_KEY).distinct(), airports)
    return routes.select("origin.city", "destination.city").toDF("source", "target")
