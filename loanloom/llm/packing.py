"""Pack documents into training sequences, splitting only those that exceed the capacity.

Only the length histogram is collected to the driver. The resulting plan is equivalent to a single
global packing, and each piece is assigned a position by its rank among pieces of the same length.
"""

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.columns import create_literal_df
from loanloom.llm.batches import enumerate_parts, map_text_batches, lengths_to_offsets
from loanloom.llm.chunks import ChunkCache, load_tokenizer
from loanloom.llm.documents import document_id
from loanloom.llm.packing_plan import Placement, plan_packing
from loanloom.operators.frames import collect_bounded
from loanloom.operators.windows import SLICES_PER_TASK, SlicedWindow
from loanloom.session import shuffle_partitions
from loanloom.sources.scratch import materialize

TOKEN_ID = np.dtype("<u4")

# If chunked and whole-text encodings of this differ, the tokenizer crosses word boundaries.
TOKENIZER_PROBE_TEXT = "One, two.  Three\n\nfour's é 12.5 (five).\n\tEnd "


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it only if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (little-endian
    uint32 values). The ``.json`` file at ``tokenizer_path`` must be readable on every executor.

    All rows are encoded without truncation, including duplicates and rows with a null id. A null
    or empty text produces a single piece containing ``end_id``. Other columns are ignored.
    """

    def tokenize_batch(batch: pa.RecordBatch) -> list:
        ids, bounds = _build_cached_encoder(tokenizer_path).apply(batch["text"])
        ids = np.insert(ids, bounds[1:], end_id).astype(TOKEN_ID, copy=False)
        token_counts = np.diff(bounds) + 1
        row, piece = enumerate_parts(-(-token_counts // capacity))
        lengths = np.minimum(capacity, token_counts[row] - piece * capacity)
        byte_offsets = pa.py_buffer(lengths_to_offsets(lengths) * TOKEN_ID.itemsize)
        packed_ids = pa.Array.from_buffers(
            pa.large_binary(), len(row), [None, byte_offsets, pa.py_buffer(ids)]
        )
        return [batch["doc_id"].take(row), piece, piece * capacity, lengths, packed_ids]

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_text_batches(docs.select(document_id(), "text"), tokenize_batch, schema)


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have ``doc_id``, ``piece`` and ``length``.

    Sequences are numbered from 0 and filled contiguously from offset 0. Equal-length pieces are
    ordered by id (nulls first) and piece, and duplicate rows each get their own position.
    Raises if a length is null or outside 1 to ``capacity``; empty input returns no rows.
    Other columns pass through one shuffle; existing ``sequence_id`` and ``offset`` are replaced.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    histogram = dict(
        collect_bounded(pieces.groupBy("length").count(), capacity, "piece lengths")
    )
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"Piece lengths must lie between 1 and {capacity}")
    # Each length splits at most two bin ranges, so the capacity alone bounds the plan size.
    plan = create_literal_df(
        pieces.sparkSession,
        [placement._asdict() for placement in plan_packing(histogram, capacity)],
        ", ".join(f"{name} long" for name in Placement._fields),
    )

    rows = pieces.select("length", "doc_id", "piece", F.struct("*").alias("row"))
    slices = SLICES_PER_TASK * shuffle_partitions(pieces.sparkSession)
    length_window = SlicedWindow.over(
        rows, ["doc_id", "piece"], group_by=["length"], slices=slices
    )
    rank = F.col("number") - 1
    relative_rank = rank - F.col("first_rank")
    per_bin = F.col("per_bin")
    return (
        length_window.with_row_number("number")
        .result()
        .join(F.broadcast(plan), "length")
        .filter((relative_rank >= 0) & (rank < F.col("end_rank")))
        .select(
            "row.*",
            (F.col("first_bin") + F.call_function("div", relative_rank, per_bin)).alias(
                "sequence_id"
            ),
            (F.col("first_offset") + relative_rank % per_bin * F.col("length")).alias(
                "offset"
            ),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into rows of ``sequence_id``, ``ids`` and piece ``offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part))
    sequences = packed.groupBy("sequence_id").agg(parts)
    return sequences.select(
        "sequence_id", ids.alias("ids"), F.col("parts.offset").alias("offsets")
    )


@cache
def _build_cached_encoder(tokenizer_path: str) -> ChunkCache:
    tokenizer = load_tokenizer(tokenizer_path)

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            enc.ids
            for enc in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    encoder = ChunkCache(encode, pa.uint32())
    if [encoder.apply(pa.array([TOKENIZER_PROBE_TEXT]))[0].tolist()] != encode(
        [TOKENIZER_PROBE_TEXT]
    ):
        raise ValueError(f"The tokens of {tokenizer_path} reach across words")
    return encoder
