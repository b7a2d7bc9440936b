"""Pack tokenised documents into fixed-length training sequences with little padding.

A document is split into pieces only if it exceeds the sequence length or to avoid heavy padding.
The histogram of piece lengths defines a cutting-stock problem, whose solution gives the patterns
of sizes that share a sequence and how often each is used. Spark ranks the pieces of each size and
assigns them to the slots of those patterns in rank order:

    sequences = assemble_sequences(pack_documents(docs, tokenizer, end_id), pad_id)

Token ids are stored as little-endian uint32 bytes, matching the training file format.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    crc32,
    desc,
    explode,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from tallyard.llm.batches import apply_text_kernel
from tallyard.llm.cutting_stock import (
    CuttingPlan,
    Layout,
    plan_layout,
    plan_layout_with_splits,
)
from tallyard.llm.documents import literal_table
from tallyard.llm.tokenizer import TokenizerFile
from tallyard.operators.numbering import number_rows
from tallyard.sources.scratch import materialize

SEQUENCE_LENGTH = 2048
ID_BYTES = 4
MAX_SIZES = 256

_SLOT_SCHEMA = "size bigint, first_rank bigint, n_slots bigint, share bigint, first_sequence bigint"


def pack_documents(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    end_id: int,
    capacity: int = SEQUENCE_LENGTH,
    max_padding: float = 0.02,
    keep_ids: bool = True,
) -> DataFrame:
    """Split documents with `chunk_documents`, pack as in `pack_pieces`, and add ids_crc32.

    Null and empty texts are packed as a single end id, duplicate rows are packed once per
    occurrence, and an empty input produces no pieces. Other columns are dropped.

    Args:
        max_padding: Maximum fraction of padding, beyond an allowance of two sequences. Lengths
            that pack poorly, such as many just over half a sequence, can exceed it. Documents are
            then re-encoded and split at a half, a quarter or a smaller fraction of the sequence
            length, as needed.
        keep_ids: If false, return only a manifest, without storing or shuffling token ids.
    """
    if not 0 <= max_padding < 1:
        raise ValueError("max_padding must lie in [0, 1)")

    def add_checksum(pieces: DataFrame) -> DataFrame:
        pieces = pieces.withColumn("ids_crc32", crc32("ids"))
        return pieces if keep_ids else pieces.drop("ids")

    pieces = chunk_documents(docs, tokenizer, end_id, capacity)
    stored = _materialise_pieces(add_checksum(pieces))
    stride, layout = plan_layout_with_splits(
        _length_histogram(stored, capacity), MAX_SIZES, max_padding
    )
    if stride < capacity:
        step = when(col("length") < capacity, stride).otherwise(capacity)
        stored = _materialise_pieces(add_checksum(_split_pieces(pieces, step)))
    return _join_placements(stored, layout)


def chunk_documents(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    end_id: int,
    capacity: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenise and split documents into pieces with doc_id, start, length, doc_tokens and ids.

    Every input row is encoded and terminated with `end_id`, including duplicates and rows with a
    null id, so a null or empty text becomes a single one-token piece. Other columns are dropped.
    """

    def encode_batch(texts: pa.Array) -> pa.Array:
        ids = tokenizer.encode(texts)
        buffers = [
            ids.offsets.to_numpy() * ID_BYTES,
            ids.values.to_numpy().astype("<u4"),
        ]
        return pa.Array.from_buffers(
            pa.binary(), len(ids), [None, *map(pa.py_buffer, buffers)]
        )

    n_tokens = (F.length("ids") / ID_BYTES).cast("bigint")
    encoded = docs.select(
        "doc_id",
        concat(
            apply_text_kernel(encode_batch, "binary"), _token_id_literal(end_id)
        ).alias("ids"),
    )
    unsplit = encoded.withColumns(
        {"start": lit(0), "length": n_tokens, "doc_tokens": n_tokens}
    )
    return _split_pieces(unsplit, lit(capacity))


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, max_sizes: int = MAX_SIZES
) -> DataFrame:
    """Assign each piece a zero-based sequence_id and offset, with no gaps between pieces.

    Only the `length` column is required. Pieces of the same size are ranked by a hash of all their
    columns, which mixes the corpus while keeping the packing deterministic.

    Args:
        max_sizes: Maximum number of size buckets, which are the rows of the linear program.
            Lengths are rounded up to a bucket for planning; more buckets save a little padding
            but take longer to solve.
    """
    stored = _materialise_pieces(pieces)
    return _join_placements(
        stored, plan_layout(_length_histogram(stored, capacity), max_sizes)
    )


def assemble_sequences(
    packed: DataFrame, pad_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per sequence with sequence_id, padded ids, n_tokens and piece locations."""
    piece = struct("offset", "length", "doc_id", "start", "ids")
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(piece)).alias("pieces"),
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        rpad(concatenated_ids, capacity * ID_BYTES, _token_id_literal(pad_id)).alias(
            "ids"
        ),
        "n_tokens",
        transform("pieces", lambda entry: entry.dropFields("ids")).alias("pieces"),
    )


def _split_pieces(pieces: DataFrame, step: Column) -> DataFrame:
    """Split each piece every `step` tokens."""
    offset, length = col("skip"), col("length")
    return pieces.withColumn(
        "skip", explode(sequence(lit(0), length - 1, step))
    ).select(
        "doc_id",
        (col("start") + offset).alias("start"),
        least(length - offset, step).alias("length"),
        "doc_tokens",
        substring("ids", offset * ID_BYTES + 1, step * ID_BYTES).alias("ids"),
    )


def _materialise_pieces(pieces: DataFrame) -> DataFrame:
    """Materialize pieces with a piece_id and a hash (`draw`) for ranking within a size bucket."""
    piece = struct("*")
    numbered = pieces.drop("sequence_id", "offset").select(
        monotonically_increasing_id().alias("piece_id"),
        xxhash64(piece).alias("draw"),
        "length",
        piece.alias("piece"),
    )
    return materialize(numbered, "pieces")


def _length_histogram(pieces: DataFrame, capacity: int) -> np.ndarray:
    """Count the pieces of each length from 0 to `capacity`."""
    # Map out-of-range lengths to bin 0 so the histogram size is bounded by the capacity.
    length_bin = when(col("length").between(1, capacity), col("length")).otherwise(0)
    histogram = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in pieces.groupBy(length_bin).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    return histogram


def _join_placements(stored: DataFrame, layout: Layout) -> DataFrame:
    placements = _compute_placements(stored.drop("piece"), layout)
    return stored.join(placements, "piece_id").select(
        "piece.*", "sequence_id", "offset"
    )


def _compute_placements(pieces: DataFrame, layout: Layout) -> DataFrame:
    """Compute the sequence_id and offset of each piece_id without shuffling token ids."""
    lengths, sizes, demand, plan = layout
    spark = pieces.sparkSession
    buckets = (
        {
            "length": int(length),
            "size": int(sizes[size_idx]),
            "demand": int(demand[size_idx]),
        }
        for length, size_idx in zip(lengths, np.searchsorted(sizes, lengths))
    )
    bucketed = pieces.join(
        broadcast(
            literal_table(spark, buckets, "length bigint, size bigint, demand bigint")
        ),
        "length",
    )
    slot = col("rank") - col("first_rank")
    assigned = (
        number_rows(
            bucketed, ["size"], ["draw"], "demand", "rank", n_rows=int(demand.sum())
        )
        .join(
            broadcast(literal_table(spark, _generate_slots(sizes, plan), _SLOT_SCHEMA)),
            "size",
        )
        .filter((slot >= 0) & (slot < col("n_slots")))
        .withColumn("sequence_id", col("first_sequence") + floor(slot / col("share")))
    )
    end = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy(desc("size"), "rank")
    )
    return assigned.select(
        "piece_id", "sequence_id", (end - col("length")).alias("offset")
    )


def _token_id_literal(token_id: int) -> Column:
    return lit(token_id.to_bytes(ID_BYTES, "little"))


def _generate_slots(sizes: np.ndarray, plan: CuttingPlan) -> Iterator[dict[str, int]]:
    """Yield the rank range for each size in each pattern, with `share` pieces per sequence."""
    n_slots = plan.patterns * plan.copies[:, None]
    first_rank = np.cumsum(n_slots, axis=0) - n_slots + 1
    first_sequence = np.cumsum(plan.copies) - plan.copies
    for pattern_idx, size_idx in zip(*np.nonzero(plan.patterns)):
        yield {
            "size": int(sizes[size_idx]),
            "first_rank": int(first_rank[pattern_idx, size_idx]),
            "n_slots": int(n_slots[pattern_idx, size_idx]),
            "share": int(plan.patterns[pattern_idx, size_idx]),
            "first_sequence": int(first_sequence[pattern_idx]),
        }
