"""Explode array columns into rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrays_zip, coalesce, col, posexplode


def unnest_parallel(
    df: DataFrame,
    array_cols: Sequence[str],
    position_col: str,
    offset_col: str | None = None,
) -> DataFrame:
    """Zip and explode several arrays, producing one row per element of the longest array.

    Each array column is replaced by its elements, with shorter arrays padded with nulls. A null
    array is treated as empty. `position_col` holds the 1-based position. An array too large for one
    row can be split across input rows, with the number of preceding elements in `offset_col`.
    """
    passthrough_cols = [
        name for name in df.columns if name not in (*array_cols, offset_col)
    ]
    filled = df.withColumns({name: coalesce(name, array()) for name in array_cols})
    exploded = filled.select(
        "*", posexplode(arrays_zip(*array_cols)).alias("_index", "_elements")
    )
    position = col("_index").cast("bigint") + 1 + (col(offset_col) if offset_col else 0)
    return exploded.select(
        *passthrough_cols, position.alias(position_col), "_elements.*"
    )
