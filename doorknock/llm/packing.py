"""Pack documents into fixed-length training sequences, splitting only those that exceed the sequence length.

Follows Csirik et al., "On the sum-of-squares algorithm for bin packing" (2006). Open sequences are counted by their
remaining capacity (gap), and each chunk is placed to minimise the sum of the squared counts. This keeps many
different gap sizes available, so later chunks can fill them exactly.
"""

import math
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from doorknock.llm.documents import nest_row, unnest_row
from doorknock.llm.text_batches import (
    lengths_to_offsets,
    concat_ranges,
    text_bytes,
    text_slices,
)
from doorknock.llm.token_ids import TokenEncoder
from doorknock.workspace import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

SEQUENCE_TOKENS = 1024
GROUP_PIECES = 16_384
TOKEN_TYPE = np.dtype("<u4")

_BATCH_BYTES = 4 << 20
_NO_GAP_SENTINEL = 1 << 62


def tokenise_and_chunk(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenise each text, append ``end_id``, and split it into the fewest chunks of at most ``capacity`` tokens.

    Only a document's first chunk can be partial. The output has ``doc_id``, ``piece`` (zero-based chunk index),
    ``start`` (token offset in the document), ``length``, and ``tokens`` (little-endian uint32). ``tokenizer_path``
    points to a ``tokenizers`` file. No shuffle is required.

    A null or empty text yields one chunk containing only ``end_id``, and long texts are encoded whole. Rows with null
    or duplicate ids are chunked independently. Other columns are ignored, and empty input gives empty output.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    chunk_fn = partial(
        _chunk_batches,
        encoder=TokenEncoder(Path(tokenizer_path).read_text(encoding="utf-8")),
        end_id=end_id,
        capacity=capacity,
    )
    texts = docs.select(col("doc_id").cast("bigint"), text_bytes().alias("text"))
    return texts.mapInArrow(
        chunk_fn, "doc_id bigint, piece int, start bigint, length bigint, tokens binary"
    )


def assign_sequence_positions(
    chunks: DataFrame, capacity: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES
) -> DataFrame:
    """Add a ``sequence_id`` and ``offset`` to each row so that the chunks in each sequence are contiguous.

    Full chunks are already complete sequences and skip the shuffle. The rest are hash-partitioned into groups of about
    ``group_pieces``, each packed independently. Every group therefore reflects the corpus's length distribution, even
    when many chunks are identical. Larger groups need slightly less padding but more memory.

    Duplicate rows are placed separately. Raises ``ValueError`` if a ``length`` is null, below 1 or above ``capacity``.
    All input columns are preserved, except that the two output columns are overwritten. Empty input gives empty output.
    """
    length = col("length").cast("bigint")
    nested = materialize(
        nest_row(chunks, length=length, sequence_id=monotonically_increasing_id())
    )
    n_partial, n_invalid = nested.select(
        count_if(length < capacity), count("*") - count_if(length.between(1, capacity))
    ).first()
    if n_invalid:
        raise ValueError(f"{n_invalid} pieces have no length from 1 to {capacity}")
    unpacked = nested.withColumn("offset", lit(0).cast("bigint"))
    group_key = pmod(
        xxhash64("sequence_id"), lit(max(math.ceil(n_partial / group_pieces), 1))
    )
    partial_groups = unpacked.filter(length < capacity).groupBy(
        group_key.alias("group")
    )
    packed = partial_groups.applyInArrow(
        lambda table: _pack_group(table, capacity), unpacked.schema
    )
    return unnest_row(
        unpacked.filter(length == capacity).union(packed), "sequence_id", "offset"
    )


def assemble_sequences(
    packed_chunks: DataFrame, pad_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return one row per ``sequence_id`` with padded ``tokens`` and its chunks' ``doc_ids`` and ``lengths`` in order.

    Trainers need the lengths to mask attention across document boundaries.
    """
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "tokens"))
    ).alias("pieces")
    concatenated = aggregate(
        "pieces.tokens", lit(b""), lambda acc, tokens: concat(acc, tokens)
    )
    padded = rpad(
        concatenated,
        capacity * TOKEN_TYPE.itemsize,
        lit(np.array(pad_id, TOKEN_TYPE).tobytes()),
    )
    sequences = (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .withColumn("tokens", padded)
    )
    return sequences.selectExpr(
        "sequence_id", "tokens", "pieces.doc_id AS doc_ids", "pieces.length AS lengths"
    )


def pack_sum_of_squares(
    lengths: list[int], capacity: int, open_eagerly: bool
) -> list[tuple[int, int]]:
    """Pack chunks in order, returning for each the index of its sequence's first chunk and its offset in the sequence.

    Ties go to the smallest gap. With ``open_eagerly``, a new sequence is scored alongside the open ones; otherwise
    one is opened only when the chunk fits nowhere else.
    """
    gap_counts = np.zeros(capacity + 1, np.int64)
    sequences_by_gap = [[] for _ in range(capacity)]
    placements = []
    for index, length in enumerate(lengths):
        # Change in the sum of squares for each gap >= length. Full and empty sequences are not counted.
        costs = 2 * (gap_counts[:-length] - gap_counts[length:]) + 2
        costs[0] -= 1
        new_sequence_cost = costs[-1] - 1 if open_eagerly else _NO_GAP_SENTINEL - 1
        costs[gap_counts[length:] == 0] = _NO_GAP_SENTINEL
        costs[-1] = new_sequence_cost
        remaining = int(costs.argmin())
        gap, first_chunk = remaining + length, index
        if gap < capacity:
            first_chunk = sequences_by_gap[gap].pop()
            gap_counts[gap] -= 1
        if remaining:
            sequences_by_gap[remaining].append(first_chunk)
            gap_counts[remaining] += 1
        placements.append((first_chunk, capacity - gap))
    return placements


def _pack_group(chunks: pa.Table, capacity: int) -> pa.Table:
    """Run sum-of-squares packing with two orderings and return the result with fewer sequences.

    Longest-first works best when there are short chunks to fill the gaps. Without them it leaves many equal gaps
    unfilled, and random order does better. Chunks over half the capacity each need a sequence, so they always go first.
    """
    chunks = chunks.sort_by("sequence_id")
    lengths = chunks["length"].to_numpy()
    permutation = np.random.default_rng(0).permutation(len(lengths))
    packings = []
    for sort_key, open_eagerly in ((-lengths, False), (2 * lengths <= capacity, True)):
        order = permutation[np.argsort(sort_key[permutation], kind="stable")]
        packings.append(
            (
                order,
                *np.array(
                    pack_sum_of_squares(lengths[order].tolist(), capacity, open_eagerly)
                ).T,
            )
        )
    order, first_chunks, offsets = min(
        packings, key=lambda packing: np.count_nonzero(packing[2] == 0)
    )
    ordered = chunks.take(order)
    return pa.table(
        [
            ordered["row"],
            ordered["length"],
            ordered["sequence_id"].take(first_chunks),
            offsets,
        ],
        chunks.column_names,
    )


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], encoder: TokenEncoder, end_id: int, capacity: int
) -> Iterator[pa.RecordBatch]:
    for docs in (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"], _BATCH_BYTES)
    ):
        token_ids, doc_offsets = encoder.encode(docs["text"].to_pylist())
        token_ids = np.insert(token_ids, doc_offsets[1:], end_id).astype(TOKEN_TYPE)
        doc_lengths = np.diff(doc_offsets) + 1
        n_chunks = -(-doc_lengths // capacity)
        doc_idx = np.repeat(np.arange(len(docs)), n_chunks)
        chunk_idx = concat_ranges(np.zeros_like(doc_lengths), n_chunks)
        end = doc_lengths[doc_idx] - (n_chunks[doc_idx] - 1 - chunk_idx) * capacity
        length = np.minimum(end, capacity)
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(length * TOKEN_TYPE.itemsize)),
            pa.py_buffer(token_ids),
        ]
        tokens = pa.Array.from_buffers(pa.large_binary(), len(doc_idx), buffers).cast(
            pa.binary()
        )
        columns = [
            docs["doc_id"].take(doc_idx),
            chunk_idx.astype(np.int32),
            end - length,
            length,
            tokens,
        ]
        yield pa.record_batch(columns, ["doc_id", "piece", "start", "length", "tokens"])
