"""Helpers for processing batches of text as flat NumPy arrays in Python workers."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from doorknock.functions.text import null_to_empty
from doorknock.workspace import register_pickle_by_value

register_pickle_by_value(__name__)

BATCH_BYTES = 2 << 20

# Byte translation tables for splitting UTF-8 into words. Each maps every separator to a space.
# Split on ASCII whitespace, preserving case:
WHITESPACE_SPLIT_TABLE = bytes(
    0x20 if bytes([code]).isspace() else code for code in range(256)
)
# Keep runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z:
ALPHANUMERIC_SPLIT_TABLE = bytes(
    code if code > 0x7F or bytes([code]).isalnum() else 0x20 for code in range(256)
).lower()


class EncodedWords(NamedTuple):
    """The words of a batch of texts, as ``ids`` into ``vocabulary``. Text i has ``ids[bounds[i]:bounds[i + 1]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum the per-word values for each text."""
        return np.diff(lengths_to_offsets(word_values)[self.bounds])


def split_words(texts: Sequence[bytes], split_table: bytes) -> EncodedWords:
    """Split texts into words using one of the tables above, without creating a Python object per word."""
    data = np.frombuffer(b" ".join(texts).translate(split_table), np.uint8)
    in_word = data != 0x20
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    vocabulary, ids = dictionary_encode_bytes(
        data[in_word], lengths_to_offsets(ends - starts)
    )
    return EncodedWords(
        vocabulary,
        ids,
        np.searchsorted(starts, lengths_to_offsets([len(text) + 1 for text in texts])),
    )


def dictionary_encode_bytes(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode the byte strings delimited by ``offsets``, returning the dictionary and the indices."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    ).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def get_binary_buffers(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offsets of an unsliced ``large_binary`` array, as produced by ``dictionary_encode_bytes``."""
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(array) + 1)
    return np.frombuffer(data or b"", np.uint8, offsets[-1]), offsets


def utf8_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that start a code point."""
    return data & 0xC0 != 0x80


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the end offset of the last item."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose sizes sum to at most ``limit``. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def text_slices(texts: pa.Array, batch_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Slice a text array by byte size to bound working memory, regardless of Spark's batch size."""
    return bounded_slices(pc.binary_length(texts).to_numpy(), batch_bytes)


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, with null as empty. Binary lets tasks handle malformed text too."""
    return null_to_empty("text").cast("binary")


def compute_text_metrics(
    metrics_fn: Callable[[list[bytes]], Mapping[str, Sequence]],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> dict[str, Column]:
    """Return a column per field of ``schema``, computed together by ``metrics_fn`` on batches of ``text``."""
    struct = StructType.fromDDL(schema)
    fields = list(to_arrow_type(struct))

    @arrow_udf(struct)
    def metrics_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in text_slices(texts, batch_bytes):
                metrics = metrics_fn(texts[batch_slice].to_pylist())
                yield pa.StructArray.from_arrays(
                    [pa.array(metrics[f.name], f.type) for f in fields], fields=fields
                )

    result = metrics_udf(text_bytes())
    return {name: result[name] for name in struct.names}
