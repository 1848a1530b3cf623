"""Vacancy counts by job title. Stored position titles are matched as LIKE patterns."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, year

from martwright.folders import materialize
from martwright.functions.text import fits_pattern
from martwright.operators.joins import lookup_join
from martwright.operators.patterns import match_patterns


def count_for_title(
    vacancies: DataFrame,
    positions: DataFrame,
    title: str,
    start: date | None,
    end: date | None,
) -> DataFrame:
    """Count the vacancies published for `title` between `start` and `end`, inclusive."""
    if start is None or end is None:
        raise ValueError("The period needs both a start and an end date.")
    if start > end:
        raise ValueError(f"The period starts on {start}, after its end on {end}.")
    matching_positions = positions.filter(fits_pattern(lit(title), col("pos_title")))
    vacancies_in_period = vacancies.filter(col("create_date").between(start, end))
    matches = lookup_join(
        vacancies_in_period, matching_positions, ["pos_id"], "left_semi"
    )
    return matches.agg(count("*").alias("vacancy_count"))


def count_by_title(vacancies: DataFrame, positions: DataFrame) -> DataFrame:
    """Count vacancies by position title and year. A vacancy can match multiple titles."""
    position_counts = (
        vacancies.dropna()
        .groupBy("pos_id", year("create_date").alias("vacancy_year"))
        .count()
    )
    # Keep titles with no vacancies (null year), since they may match other titles' patterns.
    pattern_counts = materialize(
        positions.filter(col("pos_title").isNotNull())
        .join(position_counts, "pos_id", "left")
        .groupBy(col("pos_title").alias("pattern"), "vacancy_year")
        .agg(F.sum("count").alias("count"))
    )
    non_null_counts = pattern_counts.dropna()
    titles, patterns = (
        df.select("pattern").distinct() for df in (pattern_counts, non_null_counts)
    )
    return (
        match_patterns(titles, patterns)
        .join(non_null_counts, "pattern")
        .groupBy(col("text").alias("title"), "vacancy_year")
        .agg(F.sum("count").alias("vacancy_count"))
    )
