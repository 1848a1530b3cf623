"""Simple models fitted to pre-aggregated rows with an observation count `n` and a sum `total`.

Counts and sums are sufficient statistics for these models, so the raw observations are aggregated
in a single distributed pass and never rescanned.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide, when

from martwright.folders import materialize
from martwright.functions.numbers import clamp
from martwright.operators.joins import lookup_join


def fit_linear_regressions(
    aggregates: DataFrame, keys: Sequence[str], x_col: str
) -> DataFrame:
    """Fit a least-squares line per key, and return `n`, `intercept` and `slope`.

    Both coefficients are null if `x_col` has fewer than two distinct values. Sums are mean-centered
    to avoid losing precision on large inputs.
    """
    n = col("n")
    total = col("total").cast("double")
    points = materialize(
        aggregates.groupBy(*keys, x_col).agg(
            F.sum("n").alias("n"), F.sum("total").alias("total")
        )
    )
    means = points.groupBy(*keys).agg(
        (F.sum(n * col(x_col).cast("double")) / F.sum(n)).alias("_mean_x"),
        (F.sum("total").cast("double") / F.sum(n)).alias("_mean_y"),
    )
    mean_x = col("_mean_x")
    mean_y = col("_mean_y")
    centered_x = col(x_col) - mean_x
    slope = try_divide(
        F.sum(centered_x * (total - n * mean_y)), F.sum(n * centered_x * centered_x)
    )
    regressions = (
        lookup_join(points, means, keys, match_nulls=True)
        .groupBy(*keys, mean_x, mean_y)
        .agg(F.sum(n).alias("n"), when(count("*") > 1, slope).alias("slope"))
    )
    intercept = (mean_y - col("slope") * mean_x).alias("intercept")
    return regressions.select(*keys, "n", intercept, "slope")


@dataclass(frozen=True)
class RateModel:
    """Additive model of event probability: a base rate plus an effect for each factor's level."""

    base_rate: float
    effects: Mapping[str, DataFrame]

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted probability as `output_col`. Unseen factor levels have no effect."""
        scored = df.withColumn(output_col, lit(self.base_rate))
        for factor, effects in self.effects.items():
            adjusted = col(output_col) + coalesce("effect", lit(0.0))
            scored = (
                lookup_join(scored, effects, [factor])
                .withColumn(output_col, adjusted)
                .drop("effect")
            )
        return scored.withColumn(output_col, clamp(col(output_col), 0.0, 1.0))


def fit_rates(aggregates: DataFrame, factors: Sequence[str]) -> RateModel:
    """Fit a `RateModel` to aggregates whose `total` is an event count.

    Each factor is fitted to the residuals of the previous ones. With no training data, the model
    predicts 0.5.
    """
    aggregates = materialize(aggregates)
    base_rate = aggregates.agg(F.sum("total") / F.sum("n")).first()[0]
    if base_rate is None:
        return RateModel(0.5, {})
    model = RateModel(base_rate, {})
    for factor in factors:
        effects = _estimate_random_effects(model.predict(aggregates, "_fitted"), factor)
        model = RateModel(base_rate, {**model.effects, factor: effects})
    return model


def _estimate_random_effects(aggregates: DataFrame, factor: str) -> DataFrame:
    """Return each factor level's mean residual, shrunk toward zero to account for sampling noise.

    This is the empirical Bayes estimate of a random effect. Both the within-level and between-level
    variances are estimated from the data, so an uninformative factor gets effects near zero.
    """
    n = col("n").cast("double")
    events = col("total")
    fitted = col("_fitted")
    level_stats = aggregates.groupBy(factor).agg(
        F.sum(n).alias("n"),
        F.sum(events - n * fitted).alias("residual"),
        F.sum(events * (1 - 2 * fitted) + n * fitted * fitted).alias("squares"),
    )
    residual = col("residual")
    level_count, sample_size, ss_total, ss_between = level_stats.agg(
        count("*"), F.sum(n), F.sum("squares"), F.sum(residual * residual / n)
    ).first()
    within_var = max(ss_total - ss_between, 0.0) / max(sample_size - level_count, 1)
    between_var = (ss_between - level_count * within_var) / sample_size
    effect = residual / (n + within_var / between_var) if between_var > 0 else lit(0.0)
    return level_stats.select(factor, effect.alias("effect"))
