"""Parse uploaded contact lists (XLSX and CSV) into rows.

Spark has no workbook reader, and its CSV reader applies one header to all files, so each file is decoded
by the task that scans it. Decoding is parallelized across files and requires no shuffle.
"""

from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_except,
    col,
    concat_ws,
    isnull,
    lit,
    size,
    unix_micros,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from doorknock.sources.folders import scan_uploads
from doorknock.sources.sheet_formats import UnreadableFileError, read_csv, read_workbook
from doorknock.workspace import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

# Maps each contact column name to its header in the source files.
HEADERS = {
    "org_name": "Organisation Name",
    "category": "Category",
    "location": "Location",
    "email": "Email",
    "phone": "Phone",
    "website": "Website",
    "address": "Address",
    "sent": "Sent",
}
REQUIRED_COLUMNS = ("category", "email", "location")

_DECODED_SCHEMA = pa.schema(
    [
        ("file_id", pa.int64()),
        ("uploaded_at", pa.timestamp("us", "UTC")),
        ("file_format", pa.string()),
        ("error", pa.string()),
        ("columns", pa.list_(pa.string())),
        ("n_rows", pa.int32()),
        ("line_no", pa.int32()),
        *((name, pa.string()) for name in HEADERS),
    ]
)
_ROWS_PER_BATCH = 10_000


def is_workbook() -> Column:
    """Check whether a file is a workbook, based only on its extension. All other files are read as CSV."""
    return col("file_name").endswith(".xlsx")


def decode_files(files: DataFrame) -> DataFrame:
    """Decode each file into a metadata row (``line_no`` 0) followed by data rows numbered from 1.

    Every row carries its file's ``columns`` and ``n_rows``, or the ``error`` if the file is unreadable.
    Use ``select_data_rows``, ``unreadable_files`` and ``build_file_report`` to split up the result.
    """
    file_format = when(is_workbook(), "xlsx").otherwise("csv")
    input_df = files.select(
        "file_id", unix_micros("uploaded_at"), file_format, "content"
    )
    return input_df.toDF("id", "time", "format", "content").mapInArrow(
        _decode_batches, from_arrow_schema(_DECODED_SCHEMA)
    )


def select_data_rows(decoded: DataFrame, *metadata_columns: str) -> DataFrame:
    """Select the contact rows of decoded files, plus any requested file metadata columns."""
    return decoded.where("line_no > 0").select(
        "file_id", "line_no", *HEADERS, *metadata_columns
    )


def has_required_columns() -> Column:
    """Check whether a decoded row's source file has all the columns required for contact selection."""
    return size(array_except(lit(list(REQUIRED_COLUMNS)), "columns")) == 0


def unreadable_files(decoded: DataFrame) -> DataFrame:
    """Return the files that failed to decode, with the failure reason."""
    return decoded.where("error IS NOT NULL").selectExpr("file_id", "error AS reason")


def build_file_report(decoded: DataFrame) -> DataFrame:
    """Return one row per file with its load status and, if it cannot be added to the master list, the ``reason``."""
    missing_header_exprs = [
        when(~array_contains("columns", name), HEADERS[name])
        for name in REQUIRED_COLUMNS
    ]
    missing_columns = when(isnull("error"), concat_ws(",", *missing_header_exprs))
    return (
        decoded.where("line_no = 0")
        .withColumn("missing_columns", missing_columns)
        .selectExpr(
            "file_id",
            "file_format",
            """CASE WHEN error IS NOT NULL THEN 'unreadable'
                    WHEN missing_columns != '' THEN 'missing_columns'
                    ELSE 'loaded' END AS status""",
            "missing_columns",
            "bigint(n_rows) AS n_rows",
            "coalesce(error, 'the header lacks ' || nullif(missing_columns, '')) AS reason",
        )
    )


def scan_contacts(spark: SparkSession, path: str) -> DataFrame:
    """Read a single contact list, inferring the format from its extension: Parquet, XLSX, otherwise CSV.

    Only columns present in the file are returned. For XLSX and CSV, ``row_id`` is the line number, and an
    unreadable file raises ``UnreadableFileError``.
    """
    if str(path).endswith(".parquet"):
        return spark.read.parquet(str(path))
    decoded = materialize(decode_files(scan_uploads(spark, path)))
    metadata_rows = decoded.where("line_no = 0").select("error", "columns").take(2)
    if len(metadata_rows) != 1:
        raise ValueError(f"{path} is not a single file")
    if metadata_rows[0]["error"]:
        raise UnreadableFileError(f"{path} is {metadata_rows[0]['error']}")
    return select_data_rows(decoded).select(
        col("line_no").cast("bigint").alias("row_id"), *metadata_rows[0]["columns"]
    )


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    files = (
        file
        for batch in batches
        for file in zip(*(column.to_pylist() for column in batch.columns))
    )
    lines = (
        (file_id, uploaded_at, file_format, *line)
        for file_id, uploaded_at, file_format, content in files
        for line in _parse_file_lines(file_format, content)
    )
    while chunk := list(islice(lines, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(zip(*chunk)), _DECODED_SCHEMA)


def _parse_file_lines(file_format: str, content: bytes) -> Iterator[tuple]:
    null_cells = [None] * len(HEADERS)
    try:
        header, *rows = (
            read_workbook(content) if file_format == "xlsx" else read_csv(content)
        ) or [{}]
    except UnreadableFileError as error:
        yield str(error), None, None, 0, *null_cells
        return
    # For duplicate headers, use the first occurrence in XLSX and the last in CSV, following each format's convention.
    index_by_header = {
        text: index
        for index, text in sorted(header.items(), reverse=file_format == "xlsx")
    }
    column_indices = [index_by_header.get(text) for text in HEADERS.values()]
    columns = [name for name, text in HEADERS.items() if text in index_by_header]
    yield None, columns, len(rows), 0, *null_cells
    for line_no, cells in enumerate(rows, 1):
        yield None, columns, len(rows), line_no, *map(cells.get, column_indices)
