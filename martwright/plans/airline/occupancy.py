"""Flight occupancy, route load factors and no-shows.

Tickets and boarding passes outnumber flights twenty to one, so they are always aggregated to one
row per flight before being joined to flights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit

from martwright.functions.dates import interval_to_seconds
from martwright.functions.numbers import rounded_ratio, whole_quotient
from martwright.operators.measures import RunningSum
from martwright.operators.windows import WindowDefinition, with_windows
from martwright.plans.airline.delays import filter_departed, departure_delay
from martwright.plans.airline.fleet import count_seats

LEG_KEY = ["ticket_no", "flight_id"]


def filter_passes_with_seat(passes: DataFrame) -> DataFrame:
    """Return the boarding passes that have an assigned seat."""
    return passes.filter(col("seat_no").isNotNull())


def compute_ticketed_occupancy(
    flights: DataFrame,
    ticket_flights: DataFrame,
    passes: DataFrame,
    aircrafts: DataFrame,
) -> DataFrame:
    """Compute occupancy for every departed flight, counting passes with a seat and a ticket."""
    ticketed_legs = (
        filter_passes_with_seat(passes)
        .groupBy(*LEG_KEY)
        .count()
        .join(ticket_flights, LEG_KEY, "left_semi")
    )
    occupied_seats = ticketed_legs.groupBy("flight_id").agg(
        F.sum("count").alias("bought_places")
    )
    flight_loads = (
        filter_departed(flights)
        .join(occupied_seats, "flight_id", "left")
        .fillna({"bought_places": 0})
    )
    return _with_occupancy_metrics(flight_loads, aircrafts)


def compute_boarded_occupancy(
    flights: DataFrame, passes: DataFrame, aircrafts: DataFrame
) -> DataFrame:
    """Compute occupancy for departed flights with a boarding pass, without validating tickets."""
    occupied_seats = passes.groupBy("flight_id").agg(
        count("seat_no").alias("bought_places")
    )
    # Flights without passes do not affect the running total. Filtering them out last lets the window
    # estimate group sizes from the flights alone, which avoids aggregating the passes twice.
    flight_loads = filter_departed(flights).join(occupied_seats, "flight_id", "left")
    return _with_occupancy_metrics(flight_loads, aircrafts).filter(
        col("bought_places").isNotNull()
    )


def compute_route_load_factors(
    flights: DataFrame,
    ticket_flights: DataFrame,
    passes: DataFrame,
    aircrafts: DataFrame,
) -> DataFrame:
    """Compute load factor, revenue and maximum delay per route for departed flights with seats."""
    passenger_counts = (
        filter_passes_with_seat(passes)
        .groupBy("flight_id")
        .agg(count_distinct("ticket_no").alias("aboard"))
    )
    revenue = ticket_flights.groupBy("flight_id").agg(F.sum("amount").alias("revenue"))
    seats = F.sum("total_places")
    passengers = coalesce(F.sum("aboard"), lit(0))
    return (
        filter_departed(flights)
        .join(passenger_counts, "flight_id", "left")
        .join(revenue, "flight_id", "left")
        .join(count_seats(aircrafts).dropna(), "aircraft_code")
        .groupBy("departure_airport", "arrival_airport")
        .agg(
            count("*").alias("flight_count"),
            seats.alias("seats_offered"),
            passengers.alias("passengers"),
            rounded_ratio(passengers * 100, seats, 12, 2).alias("load_percent"),
            F.sum("revenue").alias("revenue"),
            interval_to_seconds(F.max(departure_delay())).alias("max_delay_seconds"),
        )
    )


def count_no_shows(ticket_flights: DataFrame, passes: DataFrame) -> DataFrame:
    """Count the tickets that never checked in for any flight, and the bookings containing them."""
    checked_in = (
        passes.filter(col("boarding_no").isNotNull()).select("ticket_no").distinct()
    )
    no_shows = ticket_flights.join(checked_in, "ticket_no", "left_anti")
    bookings = no_shows.groupBy("book_ref").agg(
        count_distinct("ticket_no").alias("tickets")
    )
    return bookings.agg(
        coalesce(F.sum("tickets"), lit(0)).alias("unboarded_tickets"),
        count("*").alias("unboarded_bookings"),
    )


def _with_occupancy_metrics(flight_loads: DataFrame, aircrafts: DataFrame) -> DataFrame:
    """Derive free seats and each airport's daily running passenger total from `bought_places`."""
    running_totals = with_windows(
        flight_loads.withColumn("day", col("actual_departure").cast("date")),
        WindowDefinition(
            ["departure_airport", "day"],
            ["actual_departure"],
            passengers_so_far=RunningSum("bought_places"),
        ),
    )
    free_seats = col("total_places") - col("bought_places")
    return running_totals.join(count_seats(aircrafts), "aircraft_code", "left").select(
        "flight_id",
        "aircraft_code",
        "total_places",
        "bought_places",
        free_seats.alias("free_places"),
        whole_quotient(free_seats * 100, col("total_places")).alias("free_percent"),
        "departure_airport",
        "actual_departure",
        "passengers_so_far",
    )
