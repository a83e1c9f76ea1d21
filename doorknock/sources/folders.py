"""Read folders of page captures, uploaded contact lists and attachments as DataFrames."""

import json
import math
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from itertools import islice
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    nullif,
    regexp_extract,
    shiftrightunsigned,
    substr,
    xxhash64,
)

from doorknock.workspace import materialize, qualify_path, register_pickle_by_value

register_pickle_by_value(__name__)

_BYTES_PER_TASK = 64 << 20
_BUFFER_BYTES = 64 << 10
_FILES_PER_BATCH = 4096
_LISTING_SCHEMA = "path string, name string, size bigint, modified_at timestamp"


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Spark path to an Arrow file system and the path within it."""
    uri = urlsplit(path)
    fs_path = path.removeprefix(f"{uri.scheme}:").removeprefix(f"//{uri.netloc}")
    scheme = "s3" if uri.scheme == "s3a" else uri.scheme
    system, root = fs.FileSystem.from_uri(f"{scheme}://{uri.netloc}/")
    return system, root.rstrip("/") + fs_path


@contextmanager
def new_file(system: fs.FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temp file and rename it on success, so a failed task leaves no partial file at ``path``."""
    folder = posixpath.dirname(path)
    system.create_dir(folder)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.part"
    with system.open_output_stream(temp_path, buffer_size=_BUFFER_BYTES) as stream:
        yield stream
    system.move(temp_path, path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically write text to a single small file."""
    with new_file(*file_system(qualify_path(spark, path))) as stream:
        stream.write(text.encode())


def write_json(spark: SparkSession, path: str, content: dict) -> None:
    """Atomically write a JSON object to a single small file."""
    write_text(spark, path, json.dumps(content, ensure_ascii=False) + "\n")


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a JSON object written by ``write_json``."""
    system, fs_path = file_system(qualify_path(spark, path))
    with system.open_input_stream(fs_path) as stream:
        return json.loads(stream.read())


def list_files_recursive(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list a folder in a single task, returning each relative path in the ``file`` column."""
    system, fs_path = file_system(qualify_path(spark, folder))
    list_files = partial(_list_files, system=system, path=fs_path, recursive=True)
    listing = spark.range(1, numPartitions=1).mapInArrow(list_files, _LISTING_SCHEMA)
    return listing.select(substr("path", lit(len(fs_path) + 2)).alias("file"))


def scan_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per ``<page_id>.html`` file, with its content unmodified."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.html")
        .load(str(folder))
    )
    return files.select(
        regexp_extract("path", r"([^/]*)\.html$", 1)
        .try_cast("bigint")
        .alias("page_id"),
        col("path").alias("source_path"),
        col("content").cast("string").alias("html"),
    )


def scan_attachments(spark: SparkSession, folder: str) -> DataFrame:
    """Read a documents folder into the attachments table schema."""
    return _scan_files(spark, folder).select("name", "content")


def scan_uploads(spark: SparkSession, path: str) -> DataFrame:
    """Read a contact file, or a folder of them, into the contact_files table schema.

    ``file_id`` is a hash of the name and content, so it is stable across runs until the file changes.
    """
    return _as_contact_files(_scan_files(spark, path))


def scan_saved_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Like ``scan_uploads``, but read XLSX and CSV files recursively and use the relative path as the file name."""
    return _as_contact_files(
        _scan_files(spark, folder, at_any_depth=col("name").rlike(r"(?i)\.(xlsx|csv)$"))
    )


def _as_contact_files(files: DataFrame) -> DataFrame:
    return files.select(
        shiftrightunsigned(xxhash64("name", "content"), 1).alias("file_id"),
        col("name").alias("file_name"),
        col("modified_at").alias("uploaded_at"),
        "content",
    )


def _scan_files(
    spark: SparkSession, path: str, at_any_depth: Column | None = None
) -> DataFrame:
    """List and read a single file, or a folder's top-level files, on the executors.

    Spark's ``binaryFile`` source skips empty files and names starting with '_', which must be included here. The
    listing is materialized so retried tasks see the same files; only the file count and total size are collected.

    If the ``at_any_depth`` predicate is given, the folder is listed recursively and only matching files are opened.
    """
    system, fs_path = file_system(qualify_path(spark, path))
    if system.get_file_info(fs_path).type == fs.FileType.NotFound:
        raise FileNotFoundError(f"there is no file or folder at {path}")
    list_files = partial(
        _list_files, system=system, path=fs_path, recursive=at_any_depth is not None
    )
    listing = spark.range(1, numPartitions=1).mapInArrow(list_files, _LISTING_SCHEMA)
    if at_any_depth is not None:
        relative_path = nullif(substr("path", lit(len(fs_path) + 2)), lit(""))
        listing = listing.filter(at_any_depth).withColumn(
            "name", coalesce(relative_path, "name")
        )
    listing = materialize(listing)
    n_files, n_bytes = listing.agg(count("*"), coalesce(F.sum("size"), lit(0))).first()
    n_partitions = min(
        n_files,
        max(
            math.ceil(n_bytes / _BYTES_PER_TASK), spark.sparkContext.defaultParallelism
        ),
    )
    repartitioned = listing.repartition(max(n_partitions, 1))
    return repartitioned.mapInArrow(
        partial(_read_files, system=system), f"{_LISTING_SCHEMA}, content binary"
    )


def _list_files(
    _: Iterator[pa.RecordBatch],
    system: fs.FileSystem,
    path: str,
    recursive: bool = False,
) -> Iterator[pa.RecordBatch]:
    entry = system.get_file_info(path)
    entries = (
        [entry]
        if entry.is_file
        else system.get_file_info(fs.FileSelector(path, recursive=recursive))
    )
    file_entries = (entry for entry in entries if entry.is_file)
    while files := list(islice(file_entries, _FILES_PER_BATCH)):
        yield pa.record_batch(
            {
                "path": [file.path for file in files],
                "name": [file.base_name for file in files],
                "size": [file.size for file in files],
                "modified_at": pa.array(
                    [file.mtime for file in files], pa.timestamp("us", "UTC")
                ),
            }
        )


def _read_files(
    batches: Iterator[pa.RecordBatch], system: fs.FileSystem
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for index, path in enumerate(batch["path"].to_pylist()):
            with system.open_input_file(path) as file:
                yield batch.slice(index, 1).append_column(
                    "content", pa.array([file.read()], pa.binary())
                )
