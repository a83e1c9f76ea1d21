"""Benchmark decontamination using a positional inverted index of the training text.

The index is partitioned by document into segments of a few megabytes of text. Posting lists therefore stay bounded
as the corpus grows, even for frequent words, and a search sends the benchmark items to the postings instead of
shuffling the postings. Executors split the items into blocks of query windows and write them to the shared folder,
where the search tasks read them.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import islice
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    expr,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from doorknock.llm.documents import IDENTITY_TYPE, identity, nest_row, unnest_row
from doorknock.llm.postings import (
    IndexSegment,
    QueryWindows,
    build_query_windows,
    invert,
)
from doorknock.llm.text_batches import text_bytes, text_slices
from doorknock.operators.joins import join_lookup
from doorknock.sources.folders import file_system
from doorknock.workspace import materialize, materialized, register_pickle_by_value

register_pickle_by_value(__name__)

SEGMENT_BYTES = 4 << 20
_SEGMENT_SCHEMA = (
    f"identities array<{IDENTITY_TYPE}>, n_words array<bigint>, terms array<binary>, "
    "frequencies array<int>, positions binary"
)
_WINDOWS_SCHEMA = ", ".join(
    [
        "vocabulary array<binary>",
        *(f"{name} array<int>" for name in QueryWindows._fields[1:]),
    ]
)
# Maximum number of segments a task keeps open while iterating over the window blocks.
_MAX_OPEN_SEGMENTS = 8
# Index rows are megabytes in size, so Parquet must check the row group size after every row.
_WIDE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


def build_index(
    docs: DataFrame, folder: str | None = None, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Build and persist a positional inverted index of the documents, and return it with one row per segment.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. If a new ``folder`` is
    given, the index is written there as a Parquet table for reuse with later benchmarks; otherwise it is kept for
    the lifetime of the application.

    Null or empty text has no words. Rows with null or duplicate ids are indexed normally, columns other than
    ``doc_id`` and ``text`` are ignored, and empty input produces an empty index.
    """
    index = _build_segments(docs, segment_bytes)
    if folder is None:
        return materialize(index, _WIDE_ROW_PARQUET_OPTIONS)
    index.write.options(**_WIDE_ROW_PARQUET_OPTIONS).parquet(folder)
    return docs.sparkSession.read.schema(index.schema).parquet(folder)


def find_matches(
    index: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    slop: int = 2,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Return the document spans that match windows of the benchmark items (``item_id``, ``text``).

    A window is ``window`` consecutive words of an item, or the whole item if it is shorter. A match is either
    ``exact`` or has up to ``slop`` intervening words. Each row contains the document's ``segment``, ``text_no`` and
    ``identity``, the ``item_id``, and the zero-based word offsets ``start`` and ``end`` (exclusive). Spans may overlap.

    The index is scanned once, regardless of the number of items. Each task holds one block of about ``block_bytes``
    of items at a time, and none are collected to the driver. Items without words produce no windows, and duplicate
    items count once.
    """
    items = materialize(
        benchmark.select("item_id", text_bytes().alias("text")).distinct()
    )
    n_blocks = max(
        math.ceil((items.agg(F.sum(length("text"))).first()[0] or 0) / block_bytes), 1
    )
    id_type = items.schema["item_id"].dataType.simpleString()
    build_blocks = partial(
        _build_window_blocks, window=window, max_bytes=2 * block_bytes
    )
    blocks = items.repartition(n_blocks).mapInArrow(
        build_blocks, f"item_ids array<{id_type}>, {_WINDOWS_SCHEMA}"
    )
    doc_schema = f"segment bigint, text_no int, identity {IDENTITY_TYPE}"
    with materialized(blocks, _WIDE_ROW_PARQUET_OPTIONS) as stored_blocks:
        search_partition = partial(
            _search_segments,
            block_files=sorted(map(unquote, stored_blocks.inputFiles())),
            slop=slop,
        )
        matches = index.mapInArrow(
            search_partition,
            f"{doc_schema}, item_id {id_type}, start bigint, end bigint, exact boolean",
        )
        return materialize(matches)


def measure_contamination(index: DataFrame, matches: DataFrame) -> DataFrame:
    """Return contamination metrics for each indexed row.

    The columns are ``doc_id``, ``n_words``, ``n_hit``, ``item_ids``, ``near_item_ids`` and ``contaminated``.
    ``n_hit`` counts the words covered by exact matches, and ``item_ids`` lists the items with an exact match.
    ``near_item_ids`` lists the items that match only with intervening words. An item with a null id contributes to
    ``n_hit`` but is not listed.
    """
    indexed_docs = index.select(
        "segment",
        posexplode(arrays_zip("identities", "n_words")).alias("text_no", "text"),
    )
    is_exact = col("exact")
    match_stats = matches.groupBy("segment", "text_no").agg(
        _count_covered_words(
            sort_array(collect_set(when(is_exact, struct("start", "end"))))
        ).alias("n_hit"),
        sort_array(collect_set(when(is_exact, col("item_id")))).alias("item_ids"),
        sort_array(collect_set("item_id")).alias("all_item_ids"),
    )
    n_hit = coalesce("n_hit", lit(0))
    return indexed_docs.join(match_stats, ["segment", "text_no"], "left").select(
        "text.identities.doc_id",
        "text.n_words",
        n_hit.alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce(array_except("all_item_ids", "item_ids"), array()).alias(
            "near_item_ids"
        ),
        (n_hit > 0).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Drop the rows for which ``find_matches`` finds a match, preserving all columns.

    Rows with null or empty text are kept, and duplicate rows are kept or dropped together. An empty benchmark
    removes nothing.
    """
    with materialized(
        _build_segments(docs, SEGMENT_BYTES), _WIDE_ROW_PARQUET_OPTIONS
    ) as index:
        contaminated_keys = materialize(
            find_matches(index, benchmark, window, slop).select("identity").distinct()
        )
    return unnest_row(
        join_lookup(
            nest_row(docs, identity=identity()),
            contaminated_keys,
            "identity",
            "left_anti",
        )
    )


def _build_segments(docs: DataFrame, segment_bytes: int) -> DataFrame:
    schema = StructType.fromDDL(_SEGMENT_SCHEMA)
    texts = docs.select(identity().alias("identity"), text_bytes().alias("text"))
    segments = texts.mapInArrow(
        partial(
            _invert_batches, schema=to_arrow_schema(schema), segment_bytes=segment_bytes
        ),
        schema,
    )
    return segments.withColumn("segment", monotonically_increasing_id())


def _count_covered_words(sorted_spans: Column) -> Column:
    def merge_span(acc: Column, span: Column) -> Column:
        end = greatest(acc["end"], span["end"])
        n_new_words = end - greatest(acc["end"], span["start"])
        return struct((acc["words"] + n_new_words).alias("words"), end.alias("end"))

    return aggregate(sorted_spans, expr("struct(0L AS words, 0L AS end)"), merge_span)[
        "words"
    ]


def _invert_batches(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema, segment_bytes: int
) -> Iterator[pa.RecordBatch]:
    for texts in (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"], segment_bytes)
    ):
        segment = {"identities": texts["identity"], **invert(texts["text"].to_pylist())}
        row = {"positions": pa.array([segment.pop("positions")])}
        row |= {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in segment.items()
        }
        yield pa.record_batch(row).select(schema.names).cast(schema)


def _build_window_blocks(
    batches: Iterator[pa.RecordBatch], window: int, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    for items in (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"], max_bytes)
    ):
        block = {
            "item_ids": items["item_id"],
            **build_query_windows(items["text"].to_pylist(), window)._asdict(),
        }
        yield pa.record_batch(
            {
                name: pa.ListArray.from_arrays([0, len(values)], values)
                for name, values in block.items()
            }
        )


def _read_window_blocks(files: list[str]) -> Iterator[tuple[pa.Array, QueryWindows]]:
    for fs, path in map(file_system, files):
        with pq.ParquetFile(path, filesystem=fs) as parquet_file:
            for row in parquet_file.iter_batches(batch_size=1, use_threads=False):
                item_ids, vocabulary, *int_columns = (
                    column.flatten() for column in row.columns
                )
                yield item_ids, QueryWindows(
                    vocabulary, *(column.to_numpy() for column in int_columns)
                )


def _open_segment(row: dict) -> IndexSegment:
    n_words, frequencies = (
        row[name].values.to_numpy() for name in ("n_words", "frequencies")
    )
    return IndexSegment(
        n_words, row["terms"].values, frequencies, row["positions"].as_buffer()
    )


def _search_segments(
    batches: Iterator[pa.RecordBatch], block_files: list[str], slop: int
) -> Iterator[pa.RecordBatch]:
    rows = (
        dict(zip(batch.column_names, values))
        for batch in batches
        for values in zip(*batch.columns)
    )
    while open_segments := [
        (row, _open_segment(row)) for row in islice(rows, _MAX_OPEN_SEGMENTS)
    ]:
        for item_ids, windows in _read_window_blocks(block_files):
            for row, spans in (
                (row, spans)
                for row, segment in open_segments
                for spans in segment.search(windows, slop)
            ):
                yield pa.record_batch(
                    {
                        "segment": pa.repeat(row["segment"], len(spans.text)),
                        "text_no": spans.text.astype(np.int32),
                        "identity": row["identities"].values.take(spans.text),
                        "item_id": item_ids.take(spans.item),
                        "start": spans.start,
                        "end": spans.end,
                        "exact": spans.exact,
                    }
                )
