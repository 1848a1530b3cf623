"""Two-pass distributed lookup over a corpus, for lookup tables too large for one machine.

Documents are hash-partitioned into evenly sized blocks. In the first pass, each block emits its
distinct keys, each with a small value. The key space is range-partitioned into slices, and each
slice merges the values for its keys across all blocks. In the second pass, each block receives the
merged values for its keys. Nothing is broadcast or collected, and keys are shuffled as sorted,
compressed lists.

If every block wrote to millions of slices, those lists would shrink to single keys. Above a fixed
fan-out, the lookup therefore uses tree aggregation: each relay merges one key range for a subset of
blocks and forwards it in narrower ranges. This keeps message and task sizes independent of corpus
size, even with a hot key that occurs in every document.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from martwright.llm.arrays import (
    sizes_to_offsets,
    pack,
    pack_sorted,
    run_start_mask,
    unpack,
    unpack_sorted,
)
from martwright.llm.tables import IDENTITY_FIELDS, identity_key
from martwright.llm.tasks import ship_package, stage, stage_bucketed, staged

BLOCK_BYTES = 4 << 20
MAX_FAN_OUT = 512

_ROW_OVERHEAD_BYTES = 16
_MAX_ROWS_PER_IDENTITY = 4
_BUCKET_LIMITS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.sources.bucketing.maxBuckets",
)
_QUESTIONS = "asker bigint, low bigint, keys binary, values binary"
_ANSWERS = "asker bigint, low bigint, answers binary"


class BlockedCorpus:
    """A corpus of `size` bytes, shuffled once into `count` blocks and stored bucketed by block.

    Each block has the columns `doc_id`, `text`, the `identity_key` fields, and `block` (the block
    id). Row order within a block is deterministic, so positions are stable across passes.
    Duplicate texts are distributed across blocks like any other rows, even if they share an id.
    """

    def __init__(self, documents: DataFrame, block_bytes: int) -> None:
        spark = documents.sparkSession
        ship_package(spark)
        keyed_df = documents.select(
            col("doc_id").cast("bigint"), "text", identity_key().alias("key")
        )
        keyed_df = keyed_df.select("doc_id", "text", "key.*")
        agg_exprs = count("*").alias("copies"), F.sum(_row_bytes()).alias("bytes")
        with staged(keyed_df.groupBy(IDENTITY_FIELDS).agg(*agg_exprs)) as key_stats_df:
            total_bytes, max_rows_per_key = key_stats_df.select(
                F.sum("bytes"), F.max("copies")
            ).first()
            if total_bytes and max_rows_per_key > _MAX_ROWS_PER_IDENTITY:
                skewed_keys_df = stage(
                    key_stats_df.filter(col("copies") > _MAX_ROWS_PER_IDENTITY)
                )
                keyed_df = _assign_variants(keyed_df, skewed_keys_df, block_bytes)
        self.size = total_bytes or 0
        self.count = count_partitions(self.size, block_bytes)
        keyed_df = keyed_df.withColumn("block", self.number())
        num_buckets = min(
            self.count, *(int(spark.conf.get(conf_key)) for conf_key in _BUCKET_LIMITS)
        )
        self._blocks = stage_bucketed(keyed_df, "block", num_buckets).groupBy("block")

    def number(self) -> Column:
        """Return a row's block id, computed by hashing its `IDENTITY_FIELDS`."""
        return pmod(xxhash64(*IDENTITY_FIELDS), self.count)

    def each(
        self, func: Callable[[pa.RecordBatch], pa.Table], schema: str
    ) -> DataFrame:
        """Apply `func` to every non-empty block."""
        return self._blocks.applyInArrow(lambda block: func(_sort_block(block)), schema)

    def each_with(
        self,
        side_input_df: DataFrame,
        func: Callable[[pa.RecordBatch, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Like `each`, but also pass `func` the rows of `side_input_df` cogrouped on `block`."""
        cogrouped = self._blocks.cogroup(side_input_df.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda block, side_input: func(_sort_block(block), side_input), schema
        )


@dataclass(frozen=True)
class TwoPassLookup(ABC):
    """Base class for a two-pass lookup over keys in [0, `slices` * `slice_keys`)."""

    slices: int
    slice_keys: int

    @abstractmethod
    def ask(self, block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the block's distinct keys in ascending order, and a small value for each."""

    @abstractmethod
    def merge(self, first_values: np.ndarray, request_counts: np.ndarray) -> np.ndarray:
        """Return each key's merged value, given its first requester's value and request count."""

    def answer(self, merged_values: np.ndarray) -> np.ndarray:
        """Convert the globally merged values into the responses sent back to the blocks."""
        return merged_values

    @abstractmethod
    def use(self, block: pa.RecordBatch, responses: np.ndarray) -> pa.Table:
        """Return the block's result, given a response for each key it requested."""

    def run(self, corpus: BlockedCorpus, schema: str) -> DataFrame:
        """Run the first pass eagerly and return the second pass as a lazy DataFrame."""
        num_levels = max(1, math.ceil(math.log(self.slices, MAX_FAN_OUT)))
        fan_out = math.ceil(self.slices ** (1 / num_levels))
        range_size = self.slice_keys * fan_out ** (num_levels - 1)
        requests_df = corpus.each(
            lambda block: _partition_requests(
                block["block"][0], *self.ask(block), range_size
            ),
            _QUESTIONS,
        )
        responses_df = self._answers(
            requests_df, range_size, fan_out
        ).withColumnRenamed("asker", "block")
        return corpus.each_with(
            responses_df,
            lambda block, responses: self.use(block, _concat_responses(responses)),
            schema,
        )

    def _answers(
        self, requests_df: DataFrame, range_size: int, fan_out: int
    ) -> DataFrame:
        """Recursively resolve requests that each cover a range of `range_size` keys."""

        def resolve_requests(requests: pa.Table) -> pa.Table:
            merged = _MergedRequests(requests, self.merge)
            return merged.replies(self.answer(merged.values))

        def forward_requests(requests: pa.Table) -> pa.Table:
            merged = _MergedRequests(requests, self.merge)
            return _partition_requests(
                requests["relay"][0], merged.keys, merged.values, range_size // fan_out
            )

        def route_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
            return _MergedRequests(requests, self.merge).replies(
                _concat_responses(responses)
            )

        if range_size == self.slice_keys:
            return stage(
                requests_df.groupBy("low").applyInArrow(resolve_requests, _ANSWERS)
            )
        num_ranges = self.slices * self.slice_keys // range_size + 1
        relay_id = expr(
            f"(asker div {fan_out}) * {num_ranges} + (low div {range_size})"
        )
        with staged(requests_df.withColumn("relay", relay_id)) as staged_df:
            relay_groups = staged_df.groupBy("relay")
            forwarded_df = relay_groups.applyInArrow(forward_requests, _QUESTIONS)
            responses_df = self._answers(forwarded_df, range_size // fan_out, fan_out)
            return stage(
                relay_groups.cogroup(responses_df.groupBy("asker")).applyInArrow(
                    route_responses, _ANSWERS
                )
            )


class _MergedRequests:
    """Requests for one key range, combined into distinct `keys` and their merged `values`."""

    def __init__(self, requests: pa.Table, merge: Callable[..., np.ndarray]) -> None:
        self._asked = requests.sort_by("asker")
        key_arrays = [
            unpack_sorted(packed) for packed in self._asked["keys"].to_pylist()
        ]
        values = np.concatenate(
            [unpack(packed) for packed in self._asked["values"].to_pylist()]
        )
        keys = np.concatenate(key_arrays)
        self._bounds = sizes_to_offsets([len(key_array) for key_array in key_arrays])
        self._order = np.argsort(keys, kind="stable")
        run_starts = np.flatnonzero(run_start_mask(keys[self._order]))
        self._askers = np.diff(run_starts, append=len(keys))
        self.keys = requests["low"][0].as_py() + keys[self._order[run_starts]]
        self.values = merge(values[self._order[run_starts]], self._askers)

    def replies(self, responses: np.ndarray) -> pa.Table:
        """Scatter each distinct key's response back to every requester of that key."""
        scattered = np.empty(len(self._order), np.int64)
        scattered[self._order] = responses.repeat(self._askers)
        packed = pa.array(
            [pack(scattered[start:end]) for start, end in pairwise(self._bounds)]
        )
        return self._asked.select(["asker", "low"]).append_column("answers", packed)


def count_partitions(amount: float, partition_size: int) -> int:
    """Return the number of partitions of `partition_size` needed for `amount`, at least 1."""
    return max(1, math.ceil(amount / partition_size))


def _row_bytes() -> Column:
    return coalesce(octet_length("text"), lit(0)) + _ROW_OVERHEAD_BYTES


def _assign_variants(
    rows: DataFrame, skewed_keys_df: DataFrame, block_bytes: int
) -> DataFrame:
    """Salt skewed identity keys by giving each of their rows a distinct `variant`.

    Identical rows are counted map-side and then regenerated in block-sized chunks. Unlike numbering
    rows in read order, this is deterministic across task retries.
    """
    row_count = col("count")
    num_chunks = col("shares")
    # An explicit partition count stops AQE from coalescing partitions before the explode.
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts_df = (
        rows.join(skewed_keys_df, IDENTITY_FIELDS, "left_semi")
        .groupBy(rows.columns)
        .count()
    )
    salted_df = (
        counts_df.withColumn(
            "shares", least(row_count, ceil(row_count * _row_bytes() / block_bytes))
        )
        .withColumn("share", explode(sequence(lit(1), num_chunks)))
        .repartition(num_partitions, *IDENTITY_FIELDS, "share")
        .withColumn("copy", explode(sequence("share", row_count, num_chunks)))
        .withColumn("variant", xxhash64("variant", "copy"))
    )
    non_skewed_df = rows.join(skewed_keys_df, IDENTITY_FIELDS, "left_anti")
    return salted_df.select(rows.columns).unionByName(non_skewed_df)


def _sort_block(block: pa.Table) -> pa.RecordBatch:
    sort_keys = [(column, "ascending") for column in (*IDENTITY_FIELDS, "text")]
    return block.sort_by(sort_keys).combine_chunks().to_batches()[0]


def _partition_requests(
    asker: pa.Scalar, keys: np.ndarray, values: np.ndarray, range_size: int
) -> pa.Table:
    """Split sorted keys into ranges of `range_size`, stored relative to each range's `low`."""
    run_starts = np.flatnonzero(run_start_mask(keys // range_size))
    partitions = [slice(*bounds) for bounds in pairwise([*run_starts, len(keys)])]
    return pa.table(
        {
            "asker": pa.repeat(asker, len(run_starts)),
            "low": keys[run_starts] // range_size * range_size,
            "keys": pa.array(
                [pack_sorted(keys[part] % range_size) for part in partitions],
                pa.binary(),
            ),
            "values": pa.array(
                [pack(values[part]) for part in partitions], pa.binary()
            ),
        }
    )


def _concat_responses(responses: pa.Table) -> np.ndarray:
    """Decompress and concatenate one requester's responses in key order."""
    chunks = map(unpack, responses.sort_by("low")["answers"].to_pylist())
    return np.concatenate([np.empty(0, np.int64), *chunks])
