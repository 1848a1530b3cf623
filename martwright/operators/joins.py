"""Join helpers that handle skewed keys.

None of them uses a broadcast hint, so Spark only broadcasts a side it has measured to be small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, pmod, sequence, struct, when


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join a possibly skewed `df` to `lookup_df`, which has one row per join key.

    Adaptive query execution (AQE) only splits a skewed partition if both join sides come directly
    from a shuffle and nothing downstream relies on the join's partitioning. Grouping by the join
    key just before or after the join silently disables this. A null-safe comparison gives the join
    its own partitioning, so the skew optimization still applies. Consecutive lookups on the same
    key would share that partitioning again, so join their lookup tables together first.

    Null keys never match unless `match_nulls` is set.
    """
    if not match_nulls:
        lookup_df = lookup_df.dropna(subset=list(join_keys))
    key_aliases = {key: f"_lookup_{key}" for key in join_keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def with_group_totals(
    df: DataFrame, group_cols: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Add group-level aggregates to each row, equivalent to an unordered window aggregation.

    A window would process each group in a single task, so this aggregates first and joins back.
    """
    return lookup_join(
        df, df.groupBy(*group_cols).agg(*agg_exprs), group_cols, match_nulls=True
    )


def with_exists_flag(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add `flag_col`: true if the row's key exists in `lookup_df`, false if it is absent or null."""
    keys_df = lookup_df.select(*join_keys).distinct().withColumn(flag_col, lit(True))
    return lookup_join(df, keys_df, join_keys).withColumn(
        flag_col, col(flag_col).isNotNull()
    )


def not_in(lookup_df: DataFrame, column: str, flag_col: str) -> Column:
    """Evaluate `column NOT IN (lookup_df)` with SQL's three-valued logic.

    `flag_col` is a flag added by `with_exists_flag`. The result is true if `lookup_df` is empty,
    and false if it contains the value. Otherwise it is null if the value is null or `lookup_df`
    contains a null, and true if not. An equi-join and two counts replace the nested loop that a
    null-aware join requires.
    """
    counts_df = lookup_df.agg(
        struct(count("*").alias("rows"), count(column).alias("values"))
    )
    counts = counts_df.scalar()
    return (
        when(counts["rows"] == 0, True)
        .when(col(flag_col), False)
        .when(col(column).isNotNull() & (counts["rows"] == counts["values"]), True)
    )


def salted_join(
    large_df: DataFrame,
    small_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: str,
    num_salts: int | None = None,
) -> DataFrame:
    """Run a salted inner join for keys that may have many rows on both sides.

    Many-to-many keys produce far more output than input, which AQE does not detect as skew. Each
    key's rows in `large_df` are hashed by `spread_by` into `num_salts` buckets, and `small_df` is
    replicated once per salt. `num_salts` defaults to the number of shuffle partitions.
    """
    num_salts = num_salts or int(
        large_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salted_df = large_df.withColumn("_salt", pmod(F.hash(spread_by), lit(num_salts)))
    replicated_df = small_df.withColumn(
        "_salt", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"]).drop("_salt")
