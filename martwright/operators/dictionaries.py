"""Dictionary (lookup) tables with sequential surrogate keys, and bridge tables between them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from martwright.folders import materialize
from martwright.operators.joins import lookup_join
from martwright.operators.ordering import SortOrder
from martwright.operators.windows import with_row_number


def with_sequential_id(df: DataFrame, order_by: SortOrder, id_col: str) -> DataFrame:
    """Assign IDs 1 to N according to `order_by`, which must order the rows without ties.

    Unlike partition-based IDs, these are gapless and deterministic across runs.
    """
    return with_row_number(materialize(df), order_by, id_col).select(
        id_col, *df.columns
    )


def build_new_entries(
    source_df: DataFrame,
    name_col: str,
    id_col: str,
    seen_at_col: str,
    dictionary_df: DataFrame | None = None,
) -> DataFrame:
    """Return `(id_col, name_col)` for non-null names in `source_df` missing from `dictionary_df`.

    IDs continue from the dictionary's maximum ID, ordered by each name's minimum `seen_at_col`.
    """
    names_df = (
        source_df.dropna(subset=[name_col])
        .groupBy(name_col)
        .agg(F.min(seen_at_col).alias(seen_at_col))
    )
    max_id = lit(0)
    if dictionary_df is not None:
        names_df = names_df.join(dictionary_df, name_col, "left_anti")
        max_id = dictionary_df.agg(coalesce(F.max(id_col), max_id)).scalar()
    numbered_df = with_sequential_id(names_df, [seen_at_col, name_col], "_turn")
    return numbered_df.select((max_id + col("_turn")).alias(id_col), name_col)


def build_bridge_table(
    source_df: DataFrame, left_df: DataFrame, right_df: DataFrame
) -> DataFrame:
    """Return the distinct ID pairs for names that appear in the same row of `source_df`.

    Each dictionary must have the columns (id, name), with the name column named as in `source_df`.
    A pair is dropped if either name is missing from its dictionary.
    """
    (left_id, left_name), (right_id, right_name) = left_df.columns, right_df.columns
    pairs_df = source_df.select(left_name, right_name).distinct()
    joined_df = lookup_join(
        lookup_join(pairs_df, left_df, [left_name], "inner"),
        right_df,
        [right_name],
        "inner",
    )
    return joined_df.select(left_id, right_id)
