"""Seat capacity, departure airports and flight share by aircraft type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, array_size, col, count, when

from martwright.functions.numbers import rounded_ratio
from martwright.operators.ordering import desc, sort_rows


def count_seats(aircrafts: DataFrame) -> DataFrame:
    """Return each aircraft type's seat count as `total_places`, or null if it lists no seats."""
    seat_count = array_size(array_compact("seats")).cast("bigint")
    return aircrafts.select(
        "aircraft_code", when(seat_count > 0, seat_count).alias("total_places")
    )


def find_longest_range_airports(flights: DataFrame, aircrafts: DataFrame) -> DataFrame:
    """List the departure airports of the longest-range aircraft, breaking ties by lowest code."""
    longest_range = sort_rows(aircrafts, [desc("range_km"), "aircraft_code"]).limit(1)
    matching_flights = flights.filter(
        col("aircraft_code") == longest_range.select("aircraft_code").scalar()
    )
    return matching_flights.select("departure_airport").distinct()


def compute_flight_shares(flights: DataFrame, aircrafts: DataFrame) -> DataFrame:
    """Compute each flown aircraft type's percentage of flights; the total includes unknown types."""
    counts = flights.groupBy("aircraft_code").agg(count("*").alias("flight_count"))
    total_flights = flights.agg(count("*")).scalar()
    share = rounded_ratio(col("flight_count") * 100, total_flights, 5, 2)
    return counts.join(aircrafts, "aircraft_code").select(
        "aircraft_code", "model", "flight_count", share.alias("share_percent")
    )
