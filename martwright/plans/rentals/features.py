"""Film searches and rental counts by special feature."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_size,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
)

from martwright.functions.arrays import contains_all, contains_any, position_of
from martwright.functions.numbers import rounded_ratio
from martwright.functions.text import title_case


def filter_films_by_feature(film: DataFrame, feature: str) -> DataFrame:
    """Return films with an exact match for `feature`, converting their titles to title case."""
    return film.filter(array_contains("special_features", feature)).select(
        "film_id", title_case(col("title")).alias("title"), "special_features"
    )


def search_features(film: DataFrame, search_terms: Sequence[str]) -> DataFrame:
    """Flag whether each film has all or any of `search_terms`, with the first term's index."""
    features = col("special_features")
    return film.select(
        "film_id",
        contains_all(features, search_terms).alias("has_all"),
        contains_any(features, search_terms).alias("has_any"),
        position_of(features, search_terms[0]).alias("first_index"),
    )


def compute_popularity(film: DataFrame, rental: DataFrame) -> DataFrame:
    """Count films and rentals per feature, deduplicating features within each film."""
    rental_count = coalesce(F.sum("count"), lit(0))
    return (
        film.join(rental.groupBy("film_id").count(), "film_id", "left")
        .select(explode(array_distinct("special_features")).alias("feature"), "count")
        .filter(col("feature").isNotNull())
        .groupBy("feature")
        .agg(
            count("*").alias("film_count"),
            rental_count.alias("rental_count"),
            rounded_ratio(rental_count, count("*"), 18, 2).alias("rentals_per_film"),
        )
    )


def count_rentals_per_customer(
    film: DataFrame, rental: DataFrame, feature: str
) -> DataFrame:
    """Count each customer's rentals of films with this feature."""
    matching_rentals = rental.join(
        filter_films_by_feature(film, feature), "film_id", "left_semi"
    )
    return matching_rentals.groupBy("customer_id").agg(count("*").alias("film_count"))


def count_rentals_by_name(
    film: DataFrame, rental: DataFrame, customers: DataFrame, text: str
) -> DataFrame:
    """Count rentals per customer name, once for every feature of the film that contains `text`.

    Rentals with no matching customer are grouped under a null name. Matching films with no rentals
    also produce that row, contributing 0. Rows with the same name and count are deduplicated.
    """
    match_count = array_size(
        F.filter("special_features", lambda feature: feature.contains(text))
    )
    films = film.select("film_id", match_count.alias("matches")).filter(
        col("matches") > 0
    )
    customer_names = customers.select(
        col("customer_id").alias("known_id"),
        concat("first_name", lit(" "), "last_name").alias("customer_name"),
    )
    counts = (
        rental.join(films, "film_id")
        .groupBy("customer_id")
        .agg(F.sum("matches").alias("matches"))
        .join(customer_names, col("customer_id") == col("known_id"), "left")
    )
    never_rented = films.join(
        rental.select("film_id").distinct(), "film_id", "left_anti"
    )
    return (
        counts.unionByName(
            never_rented.select(lit(0).alias("matches")), allowMissingColumns=True
        )
        .groupBy("known_id", "customer_name")
        .agg(F.sum("matches").alias("rental_count"))
        .drop("known_id")
        .distinct()
    )
