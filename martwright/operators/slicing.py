"""Range-partition the large groups of an ordered table into contiguous slices of similar size.

Slice boundaries come from a bounded sample and are embedded in the query plan as literals. They
affect only load balancing, never the result, and a task retried after executor loss assigns every
row to the same slice as before.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    from_json,
    get,
    lit,
    shiftleft,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

MIN_SLICE_ROWS_SETTING = "spark.martwright.minSliceRows"
SLICE = "_slice"

# An unpartitioned window leaves all other cores idle, so its slicing threshold is lower.
_MIN_GROUP_SLICE_ROWS = 20_000
_MIN_TABLE_SLICE_ROWS = 1_000
_SLICES_PER_PARTITION = 8
_MAX_SLICES = 65_536
_SAMPLES_PER_SLICE = 16

_GROUP = "_group"
_BOUNDARY_KEY = "_point"
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Maps each large group's key hash to its sorted, JSON-encoded slice boundaries.
SliceBoundaries = Mapping[int, Sequence[str]]


def compute_slice_boundaries(
    df: DataFrame, orders: Sequence[tuple[Sequence[str], Column]], row_count: int
) -> list[SliceBoundaries]:
    """Compute slice boundaries of oversized groups for each (keys, sort value) pair in `orders`.

    All sort orders share a single sample.
    """
    min_sizes = [
        _MIN_GROUP_SLICE_ROWS if keys else _MIN_TABLE_SLICE_ROWS for keys, _ in orders
    ]
    slice_sizes = [
        _target_slice_rows(df.sparkSession, row_count, min_rows)
        for min_rows in min_sizes
    ]
    boundaries: list[dict[int, list[str]]] = [{} for _ in orders]
    orders_to_slice = {
        i: order for i, order in enumerate(orders) if row_count > slice_sizes[i]
    }
    if not orders_to_slice:
        return boundaries
    fraction = min(1.0, _SAMPLES_PER_SLICE / min(slice_sizes))
    order_id = col("_order")
    boundary_keys = {
        f"{_BOUNDARY_KEY}_{i}": when(
            order_id == i, _boundary_key(_group_hash(keys), sort_value)
        )
        for i, (keys, sort_value) in orders_to_slice.items()
    }
    sample = df.sample(fraction, seed=0).withColumn(
        "_order", explode(lit(list(orders_to_slice)))
    )
    group = coalesce(*(col(name)[_GROUP] for name in boundary_keys))
    row_number = F.row_number().over(
        Window.partitionBy(order_id, group).orderBy(*boundary_keys)
    )
    key_json = coalesce(
        *(to_json(name, _LOSSLESS_JSON_OPTIONS) for name in boundary_keys)
    )
    ranked = sample.withColumns(boundary_keys).select(
        order_id, group, row_number.alias("_turn"), key_json
    )
    stride = lit([round(size * fraction) for size in slice_sizes])[order_id]
    # Collects one row per slice, so at most about `_MAX_SLICES` rows per sort order.
    for i, group_hash, _, boundary in sorted(
        ranked.filter(col("_turn") % stride == 0).collect()
    ):
        group_boundaries = boundaries[i].setdefault(group_hash, [])
        if boundary not in group_boundaries[-1:]:
            group_boundaries.append(boundary)
    return boundaries


def with_slice(
    df: DataFrame, keys: Sequence[str], sort_value: Column, boundaries: SliceBoundaries
) -> DataFrame:
    """Add a `SLICE` ID that is non-decreasing in `sort_value` and null for unsliced groups.

    All boundaries form one sorted list, where an entry with a null sort value starts each group.
    Rows equal to entry n get slice 2n, and rows between it and the next entry get 2n + 1. A value
    too frequent for one task is sampled repeatedly, so it always gets its own tie slice.

    The lookup is an unrolled binary search with one projection per step. A loop in a higher-order
    function would be shorter, but Spark interprets those, which is several times slower.
    """
    entries = [
        entry
        for group in sorted(boundaries)
        for entry in (json.dumps({_GROUP: group}), *boundaries[group])
    ]
    keyed = df.withColumn(_GROUP, _group_hash(keys))
    keyed = keyed.withColumn(
        _BOUNDARY_KEY,
        when(_is_sliced_group(boundaries), _boundary_key(col(_GROUP), sort_value)),
    )
    key_type = keyed.schema[_BOUNDARY_KEY].dataType
    search_key = col(_BOUNDARY_KEY)
    index = col("_index")
    lower_bound = col("_last_cut")

    keyed = keyed.withColumns({"_index": lit(0), "_last_cut": lit(None).cast(key_type)})
    for bit in reversed(range((len(entries) - 1).bit_length())):
        midpoints = lit(f"[{','.join(entries[1 << bit :: 2 << bit])}]")
        midpoint = get(
            from_json(midpoints, ArrayType(key_type), _LOSSLESS_JSON_OPTIONS), index
        )
        in_upper_half = midpoint <= search_key
        keyed = keyed.withColumns(
            {
                "_index": shiftleft(index, 1).bitwiseOR(
                    in_upper_half.eqNullSafe(True).cast("int")
                ),
                "_last_cut": when(in_upper_half, midpoint).otherwise(lower_bound),
            }
        )
    slice_id = when(
        search_key.isNotNull(),
        2 * index + (~lower_bound.eqNullSafe(search_key)).cast("int"),
    )
    # Spark traces a join key through projections by inlining aliases, so the expression would grow
    # exponentially with the search steps. The `explode` generator acts as an optimizer barrier.
    return keyed.select(*df.columns, explode(array(slice_id)).alias(SLICE))


def split_by_group_size(
    df: DataFrame, keys: Sequence[str], sliced_groups: Iterable[int]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into the rows of the sliced groups and the rows of all other groups."""
    hashed = df.withColumn(_GROUP, _group_hash(keys))
    is_sliced = _is_sliced_group(sliced_groups)
    return hashed.filter(is_sliced).drop(_GROUP), hashed.filter(~is_sliced).drop(_GROUP)


def is_tie_slice() -> Column:
    """Return a predicate for tie slices, in which all rows have the same sort values."""
    return col(SLICE) % 2 == 0


def _target_slice_rows(spark: SparkSession, row_count: int, min_rows: int) -> int:
    min_rows = int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(min_rows)))
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        int(
            spark.conf.get(
                "spark.sql.adaptive.coalescePartitions.initialPartitionNum", "1"
            )
        ),
    )
    return max(
        min_rows,
        row_count // min(num_partitions * _SLICES_PER_PARTITION, _MAX_SLICES),
        1,
    )


def _group_hash(keys: Sequence[str]) -> Column:
    """Hash the group keys. Colliding keys share slice boundaries but remain separate groups."""
    return xxhash64(*keys) if keys else lit(0).cast("bigint")


def _is_sliced_group(sliced_groups: Iterable[int]) -> Column:
    return expr(f"{_GROUP} IN ({', '.join(f'{group}L' for group in sliced_groups)})")


def _boundary_key(group_hash: Column, sort_value: Column) -> Column:
    return struct(group_hash.alias(_GROUP), sort_value.alias("position"))
