"""Seat occupancy per flight, from a stream of boarding passes that may contain duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, col, count, lit

from martwright.folders import materialized
from martwright.plans.airline.fleet import count_seats
from martwright.plans.airline.occupancy import filter_passes_with_seat
from martwright.session import run_concurrently
from martwright.sources.incremental import IncrementalJob, KeyedTable

SEATS_SCHEMA = (
    "flight_id bigint, passengers bigint, total_places bigint, free_places bigint"
)

_PASSENGER_KEY = ["flight_id", "ticket_no"]


class FlightSeats(IncrementalJob):
    """Maintains one `seats` row per known flight and a deduplicated `passengers` table.

    A duplicate pass can arrive at any time, so passenger state never expires. It is kept in a table
    sorted by flight instead of a state store, and each batch looks up only the flights it contains.
    """

    def __init__(self, location: str, flights: DataFrame, aircrafts: DataFrame) -> None:
        self.spark = flights.sparkSession
        self.journal = f"{location}/journal"
        self.seats = KeyedTable(
            self.spark, f"{location}/flight_seats", SEATS_SCHEMA, ["flight_id"]
        )
        self.passengers = KeyedTable(
            self.spark,
            f"{location}/passengers",
            "flight_id bigint, ticket_no string",
            _PASSENGER_KEY,
        )
        self.tables = [self.seats, self.passengers]
        self._flights = flights.join(count_seats(aircrafts), "aircraft_code", "left")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = filter_passes_with_seat(batch_df).select(
            *_PASSENGER_KEY, lit(True).alias("is_new")
        )
        existing_df = self.passengers.touched_by(incoming_df, ["flight_id"], batch_id)
        combined_df = incoming_df.union(existing_df.withColumn("is_new", lit(False)))
        deduplicated_df = combined_df.groupBy(*_PASSENGER_KEY).agg(
            bool_and("is_new").alias("is_new")
        )
        with materialized(deduplicated_df) as passengers_df:
            seats_df = (
                passengers_df.groupBy("flight_id")
                .agg(count("*").alias("passengers"))
                .join(self._flights, "flight_id")
                .withColumn("free_places", col("total_places") - col("passengers"))
            )
            run_concurrently(
                self.spark,
                lambda: self.seats.merge(seats_df, batch_id),
                lambda: self.passengers.merge(passengers_df.filter("is_new"), batch_id),
            )
