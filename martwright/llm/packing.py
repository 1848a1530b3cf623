"""Pack tokenized documents into fixed-length sequences, splitting as few of them as possible.

A document longer than the window is split into pieces: full windows plus a remainder. Only the
histogram of piece lengths is collected to the driver, where `packing_plan` turns it into patterns.
Each piece is then assigned to a sequence by its rank in size order. The few that fit no pattern are
concatenated and split at window boundaries. Token ids are not needed for planning and are never
shuffled: the encoding task stores them in blocks of consecutive documents, and the placements are
joined to those blocks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    greatest,
    least,
    length,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    rpad,
    sequence,
    sort_array,
    struct,
    when,
)

from martwright.functions.numbers import whole_quotient
from martwright.llm.arrays import sizes_to_offsets
from martwright.llm.packing_plan import PackingPattern, plan_patterns
from martwright.llm.tasks import (
    bounded_slices,
    stage,
    stage_bucketed_without_shuffle,
    staged,
    make_text_udf,
)
from martwright.llm.tokenizing import ID_TYPE, TokenEncoder
from martwright.operators.measures import RunningSum
from martwright.operators.windows import WindowDefinition, with_row_number, with_windows

# The number of size classes bounds the histogram, the solver's work and the broadcast plan.
MAX_SIZES = 1024

_BLOCK_DOCUMENTS = 4096
_BLOCKS_PER_BUCKET = 2
_PIECE_ORDER = ["doc_id", "row", "start"]
_PLACE = ["start", "length", "sequence_id", "offset"]
_PIECE_SCHEMA = """
    doc_id bigint, doc_tokens bigint, start bigint, length bigint, sequence_id bigint,
    offset bigint, token_ids binary"""
_SLOT_COLUMNS = ["slot_size", "first_rank", "end_rank", "first_sequence", "copies"]


def pack_documents(
    documents: DataFrame, encoder: TokenEncoder, *, window: int = 4096, granule: int = 8
) -> DataFrame:
    """Return doc_id, doc_tokens, start, length, sequence_id, offset and token_ids per piece.

    Every token belongs to exactly one piece. `start` is the piece's position in its document and
    `offset` its position in its sequence; sequences are numbered from 0 and filled without gaps.
    `token_ids` holds the bytes of an `ID_TYPE` array. Lengths are rounded up to a multiple of
    `granule` for planning, so each piece wastes fewer than `granule` tokens. Rows with a null or
    duplicate id are packed like any other.

    This triggers a count of `documents`, so materialize them first if they are costly to compute.
    """
    if window % granule or not 0 < window // granule <= MAX_SIZES:
        raise ValueError(f"The window must be 1 to {MAX_SIZES} whole granules.")
    encoded = documents.select(
        col("doc_id").cast("bigint"),
        make_text_udf(encoder.encode, "binary")("text").alias("ids"),
    )
    num_tokens = (length("ids") / encoder.dtype.itemsize).cast("bigint")
    # Row ids are materialized before use so that they stay stable across retries.
    with_row_ids = encoded.withColumns(
        {"doc_tokens": num_tokens, "row": monotonically_increasing_id()}
    )
    num_buckets = _bucket_count(documents)
    tokens = stage_bucketed_without_shuffle(
        _with_block_id(with_row_ids), "block", num_buckets
    )
    placements = _place_pieces(
        _split_into_pieces(tokens, window, granule), window, granule
    )
    joined = _with_placements(tokens, placements, num_buckets)
    return joined.mapInArrow(partial(_slice_token_ids, encoder.dtype), _PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, *, window: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Return sequence_id, n_tokens, offsets (where pieces start) and token_ids per sequence.

    Token ids are padded to `window` unless the token count is a power of two.
    """
    parts = sort_array(collect_list(struct("offset", "token_ids"))).alias("parts")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), parts
    )
    token_ids = aggregate(
        "parts.token_ids", lit(b""), lambda acc, part: concat(acc, part)
    )
    padded_length = (
        when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(window).cast("int")
    )
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("parts.offset").alias("offsets"),
        rpad(token_ids, padded_length * ID_TYPE.itemsize, padding).alias("token_ids"),
    )


def _bucket_count(documents: DataFrame) -> int:
    """Return a bucket count that uses all cores and keeps bucket size fixed as the corpus grows."""
    spark = documents.sparkSession
    required_buckets = ceil(documents.count() / (_BLOCK_DOCUMENTS * _BLOCKS_PER_BUCKET))
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    return min(
        max(required_buckets, spark.sparkContext.defaultParallelism), max_buckets
    )


def _with_block_id(rows: DataFrame) -> DataFrame:
    return rows.withColumn("block", whole_quotient(col("row"), lit(_BLOCK_DOCUMENTS)))


def _with_placements(
    tokens: DataFrame, placements: DataFrame, num_buckets: int
) -> DataFrame:
    """Join each document to its piece placements without shuffling or sorting its token ids.

    Spark only uses the bucketing if `block` is the entire join key, so placements are aggregated
    into one map per block, which each document then looks up by `row`.
    """
    placements_by_block = (
        _with_block_id(placements)
        .repartition(num_buckets, "block")
        .groupBy("block", "row")
        .agg(collect_list(struct(*_PLACE)).alias("places"))
        .groupBy("block")
        .agg(map_from_entries(collect_list(struct("row", "places"))).alias("by_row"))
    )
    doc_placements = element_at("by_row", col("row")).alias("places")
    joined = tokens.join(placements_by_block.hint("shuffle_hash"), "block")
    return joined.select("doc_id", "doc_tokens", "ids", doc_placements)


def _split_into_pieces(tokens: DataFrame, window: int, granule: int) -> DataFrame:
    starts = sequence(lit(0), col("doc_tokens") - 1, lit(window))
    return (
        tokens.select("row", "doc_id", "doc_tokens", explode(starts).alias("start"))
        .withColumn("length", least(col("doc_tokens") - col("start"), lit(window)))
        .withColumn("size", F.ceil(col("length") / granule))
    )


def _place_pieces(pieces: DataFrame, window: int, granule: int) -> DataFrame:
    """Assign each piece a sequence and an offset, keeping the `row` id of its document."""
    histogram = np.zeros(window // granule + 1, np.int64)
    for size, count in pieces.groupBy("size").count().collect():
        histogram[size] = count
    patterns = plan_patterns(histogram)
    slots = pieces.sparkSession.createDataFrame(_allocate_slots(patterns, histogram))
    ranked = with_row_number(pieces, ["size", *_PIECE_ORDER], "rank")
    rank = col("rank") - 1
    first_rank = col("first_rank")
    join_condition = [
        col("size") == col("slot_size"),
        rank >= first_rank,
        rank < col("end_rank"),
    ]
    sequence_id = col("first_sequence") + whole_quotient(
        rank - first_rank, col("copies")
    )
    joined = ranked.join(broadcast(slots), join_condition, "left").withColumn(
        "sequence_id", sequence_id
    )
    with staged(
        joined.select("row", "doc_id", "start", "length", "sequence_id")
    ) as assignments:
        is_assigned = col("sequence_id").isNotNull()
        next_sequence_id = sum(pattern.repeats for pattern in patterns)
        fallback_assignments = _pack_contiguously(
            assignments.filter(~is_assigned), next_sequence_id, window
        )
        sequence_window = Window.partitionBy("sequence_id").orderBy(_PIECE_ORDER)
        return stage(
            assignments.filter(is_assigned)
            .unionByName(fallback_assignments)
            .withColumn("offset", F.sum("length").over(sequence_window) - col("length"))
            .select("row", *_PLACE)
        )


def _allocate_slots(
    patterns: Sequence[PackingPattern], histogram: np.ndarray
) -> pa.Table:
    """Assign each pattern a range of sequence ids, and a range of ranks for each of its sizes."""
    rows = []
    next_rank = sizes_to_offsets(histogram)
    first_sequence = 0
    for pattern in patterns:
        for size, copies in pattern.pieces.items():
            end_rank = next_rank[size] + copies * pattern.repeats
            rows.append((size, next_rank[size], end_rank, first_sequence, copies))
            next_rank[size] = end_rank
        first_sequence += pattern.repeats
    columns = np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return pa.table(list(columns), _SLOT_COLUMNS)


def _pack_contiguously(
    pieces: DataFrame, first_sequence: int, window: int
) -> DataFrame:
    """Concatenate pieces into new sequences, splitting any piece that crosses a window boundary."""
    with_end_offsets = with_windows(
        pieces, WindowDefinition([], _PIECE_ORDER, end=RunningSum("length"))
    )
    end = col("end")
    begin = col("end") - col("length")
    sequence_index = col("number")
    spanned_sequences = sequence(
        *(whole_quotient(position, lit(window)) for position in (begin, end - 1))
    )
    low = greatest(begin, sequence_index * window)
    high = least(end, (sequence_index + 1) * window)
    return with_end_offsets.withColumn("number", explode(spanned_sequences)).select(
        "row",
        "doc_id",
        (col("start") + low - begin).alias("start"),
        (high - low).alias("length"),
        (sequence_index + first_sequence).alias("sequence_id"),
    )


def _slice_token_ids(
    dtype: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for documents in (
        batch[row_slice]
        for batch in batches
        for row_slice in bounded_slices(batch["ids"])
    ):
        token_ids = [
            np.frombuffer(encoded, dtype) for encoded in documents["ids"].to_pylist()
        ]
        doc_indices = documents["places"].value_parent_indices()
        placements = dict(
            zip(_PLACE, documents["places"].flatten().flatten(), strict=True)
        )
        starts = placements["start"].tolist()
        lengths = placements["length"].tolist()
        spans = zip(doc_indices.tolist(), starts, lengths, strict=True)
        piece_tokens = [
            token_ids[i][start : start + n].astype(ID_TYPE).tobytes()
            for i, start, n in spans
        ]
        doc_columns = {
            name: documents[name].take(doc_indices) for name in ("doc_id", "doc_tokens")
        }
        yield pa.record_batch(
            {
                **doc_columns,
                **placements,
                "token_ids": pa.array(piece_tokens, pa.binary()),
            }
        )
