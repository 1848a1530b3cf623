"""SimHash near-duplicate detection using a meet-in-the-middle search for similar fingerprints.

Two fingerprints are within Hamming distance r if and only if some value is within r/2 of both. Each
distinct fingerprint therefore emits every bit-flip variant within half the radius, and a single
shuffle by variant co-locates all matching pairs. Bucket size is bounded by the number of variants
per fingerprint (65 for a radius of 2), regardless of how many duplicates the corpus contains.

Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than the shingle size is
treated as one shingle. Null text or text with no words gets fingerprint 0 and is matched as usual.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    bit_count,
    coalesce,
    col,
    explode,
    lit,
    struct,
    when,
)

from martwright.folders import materialize, materialized
from martwright.llm.arrays import run_start_mask
from martwright.llm.components import find_component_roots
from martwright.llm.tables import IDENTITY_FIELDS, identity_key
from martwright.llm.tasks import stage, make_text_udf
from martwright.llm.words import WHITESPACE_LOWER_TABLE, WordBatch
from martwright.operators.joins import lookup_join, with_group_totals

# Beyond this radius a fingerprint would emit tens of thousands of variants.
MAX_RADIUS = 4

_SEED = 42
_SHINGLES_PER_BATCH = 1 << 14


def find_near_duplicates(
    documents: DataFrame, *, shingle: int = 3, radius: int = 2
) -> DataFrame:
    """Return doc_id, fingerprint and component_id for every document.

    Documents are connected if their fingerprints differ in at most `radius` bits. The component id
    is the smallest doc_id in the connected component, and is null only if all of its ids are null.
    """
    fingerprints = materialize(documents.select("doc_id", fingerprint("text", shingle)))
    leaders = _find_component_leaders(fingerprints, "doc_id", radius).withColumnRenamed(
        "leader", "component_id"
    )
    return lookup_join(fingerprints, leaders, ["fingerprint"])


def drop_near_duplicates(
    documents: DataFrame, *, shingle: int = 3, radius: int = 2
) -> DataFrame:
    """Keep exactly one row per connected component, the one with the smallest id.

    Documents are joined against the keys to drop, which avoids shuffling the text when there are
    few duplicates.
    """
    key = identity_key().alias("key")
    with materialized(
        documents.select(key, fingerprint("text", shingle))
    ) as fingerprints:
        key_counts = fingerprints.groupBy("key", "fingerprint").count()
        with_leaders = lookup_join(
            key_counts,
            _find_component_leaders(fingerprints, "key", radius),
            ["fingerprint"],
        )
        is_leader = col("key") == col("leader")
        duplicate_keys = stage(
            with_leaders.filter(~is_leader | (col("count") > 1)).select(
                "key.*", is_leader.alias("wins")
            )
        )
    keyed_docs = documents.select(key, struct("*").alias("row")).select("key.*", "row")
    duplicate_leaders = keyed_docs.join(
        duplicate_keys.filter("wins"), IDENTITY_FIELDS, "left_semi"
    )
    deduped_leaders = duplicate_leaders.groupBy(IDENTITY_FIELDS).agg(any_value("row"))
    return (
        keyed_docs.join(duplicate_keys, IDENTITY_FIELDS, "left_anti")
        .union(deduped_leaders)
        .select("row.*")
    )


def fingerprint(text: Column | str, shingle: int = 3) -> Column:
    """Return the 64-bit SimHash: the bits set in over half of the word shingles' XXH64 hashes."""
    return make_text_udf(partial(_compute_fingerprints, shingle), "bigint")(text).alias(
        "fingerprint"
    )


def find_fingerprint_edges(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return verified (fingerprint, hub) edges that connect all fingerprints within `radius` bits.

    `fingerprints` must be distinct. A bucket's hub is its smallest fingerprint within `radius // 2`
    bits of the variant. Every other member is within `radius` of the hub, so linking members to the
    hub preserves connectivity with one edge per member instead of one per pair.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"The radius must lie between 0 and {MAX_RADIUS} bits.")
    fingerprint_col = col("fingerprint")
    # An explicit partition count stops Spark from coalescing partitions before the explode.
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    flip_mask = explode(lit(_flip_masks((radius + 1) // 2))).alias("flips")
    variants = fingerprints.repartition(num_partitions, fingerprint_col).select(
        fingerprint_col, flip_mask
    )
    variants = variants.select(
        fingerprint_col, fingerprint_col.bitwiseXOR(col("flips")).alias("variant")
    )
    hub_candidate = when(
        _hamming_distance(fingerprint_col, "variant") <= radius // 2, fingerprint_col
    )
    return (
        variants.select(
            fingerprint_col,
            F.min(hub_candidate).over(Window.partitionBy("variant")).alias("hub"),
        )
        .filter(fingerprint_col != col("hub"))
        .distinct()
        .filter(_hamming_distance(fingerprint_col, "hub") <= radius)
    )


def _find_component_leaders(
    fingerprints: DataFrame, order_col: str, radius: int
) -> DataFrame:
    """Return each distinct fingerprint with `leader`, the minimum `order_col` in its component."""
    distinct_fingerprints = fingerprints.groupBy("fingerprint").agg(
        F.min(order_col).alias("best")
    )
    edges = find_fingerprint_edges(distinct_fingerprints.select("fingerprint"), radius)
    roots = find_component_roots(edges).withColumnRenamed("node", "fingerprint")
    with_roots = distinct_fingerprints.join(roots, "fingerprint", "left")
    with_roots = with_roots.withColumn("root", coalesce("root", "fingerprint"))
    with_leaders = with_group_totals(
        with_roots, ["root"], F.min("best").alias("leader")
    )
    return with_leaders.select("fingerprint", "leader")


def _hamming_distance(bits: Column, other_col: str) -> Column:
    return bit_count(bits.bitwiseXOR(col(other_col)))


def _flip_masks(max_flips: int) -> np.ndarray:
    bit_sets = (
        bits
        for count in range(max_flips + 1)
        for bits in combinations(range(64), count)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_sets], np.uint64
    ).view(np.int64)


def _compute_fingerprints(shingle: int, texts: pa.Array) -> pa.Array:
    words = WordBatch(texts, WHITESPACE_LOWER_TABLE)
    shingle_starts, shingle_sizes = words.windows_or_whole(shingle)
    text_indices = words.owners[shingle_starts]
    bit_counts = np.zeros((len(texts), 64), np.int64)
    for start in range(0, len(shingle_starts), _SHINGLES_PER_BATCH):
        chunk = slice(start, start + _SHINGLES_PER_BATCH)
        shingles = words.phrases(shingle_starts[chunk], shingle_sizes[chunk])
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), ">u8"
        )
        # Pack four 16-bit counters into each machine word to make the sums four times as fast.
        bits = np.unpackbits(hashes.view(np.uint8)).astype(np.uint16).view(np.uint64)
        run_starts = np.flatnonzero(run_start_mask(text_indices[chunk]))
        bit_counts[text_indices[chunk][run_starts]] += np.add.reduceat(
            bits.reshape(-1, 16), run_starts
        ).view(np.uint16)
    majority = 2 * bit_counts > np.bincount(text_indices, minlength=len(texts))[:, None]
    return pa.array(np.packbits(majority).view(">i8").astype(np.int64))
