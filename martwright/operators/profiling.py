"""Data profiling: functional dependencies and approximate distinct counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    inline_outer,
    lit,
    struct,
)

# 2**15 registers give a standard error of 0.6% in at most 32 KB per group.
_SKETCH_BITS = 15


def profile_functional_dependencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Check every `(determinant, dependent)` pair of `columns` for a functional dependency.

    `value_count` is the number of distinct non-null determinant values, `conflict_count` is how
    many of them map to multiple non-null dependent values, and `holds` is true if none do.
    Conflicts are detected by comparing the dependent's minimum and maximum per determinant value,
    so one scan and one aggregation cover all pairs.
    """
    determinant_structs = [
        struct(lit(name), col(name).cast("string").alias("_value")) for name in columns
    ]
    conflict_flags_df = (
        df.select(array(*determinant_structs).alias("_roles"), *columns)
        .select(inline_outer("_roles").alias("determinant", "_value"), *columns)
        .filter(col("_value").isNotNull())
        .groupBy("determinant", "_value")
        .agg(*((F.min(name) != F.max(name)).alias(name) for name in columns))
    )
    # Ensure that columns with no non-null values still appear in the output.
    determinants_df = df.sparkSession.tvf.explode(lit(list(columns))).toDF(
        "determinant"
    )
    counts_df = (
        conflict_flags_df.unionByName(determinants_df, allowMissingColumns=True)
        .groupBy("determinant")
        .agg(
            count("_value").alias("value_count"),
            *(count_if(name).alias(name) for name in columns),
        )
    )
    return (
        counts_df.unpivot(
            ["determinant", "value_count"], list(columns), "dependent", "conflict_count"
        )
        .filter(col("determinant") != col("dependent"))
        .select("determinant", "dependent", "value_count", "conflict_count")
        .withColumn("holds", col("conflict_count") == 0)
    )


def estimate_distinct_count(column: str) -> Column:
    """Return an aggregate expression that estimates the distinct count with a HyperLogLog sketch.

    The estimate from an unmerged sketch depends on input order. Merging the sketch with itself
    makes the result depend only on the set of values.
    """
    sketch = hll_sketch_agg(column, _SKETCH_BITS)
    return hll_sketch_estimate(hll_union(sketch, sketch))
