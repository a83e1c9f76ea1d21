"""Read and write web archives (``.warc.gz`` files) on the executors."""

import io
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    isnull,
    length,
    make_valid_utf8,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from doorknock.functions.text import null_to_empty
from doorknock.llm.text_batches import BATCH_BYTES, text_slices
from doorknock.llm.warc_format import serialise_page_record, read_records
from doorknock.operators.joins import join_lookup
from doorknock.operators.ordering import top_one_per_group
from doorknock.sources.folders import file_system, new_file
from doorknock.workspace import (
    list_paths,
    materialize,
    qualify_path,
    register_pickle_by_value,
)

register_pickle_by_value(__name__)

RECORD_SCHEMA = (
    "archive string, offset bigint, record_type string, record_id string, url string, date string, page_id bigint, "
    "refers_to bigint, refers_to_record string, payload binary, payload_bytes bigint, payload_digest string, "
    "problem string"
)
_BUFFER_BYTES = 1 << 20
_HEADER_BYTES = 512


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``, and return the archive manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id is written as a response
    record and its duplicates as revisit records. An archive is closed once it reaches ``archive_bytes``. ``folder``
    must be new or empty; the manifest is written to ``_manifest/archives`` under it once all archives are complete.

    Null html is written as an empty payload and a null url as ``about:blank``. Rows tied for the lowest id are all
    responses. A page with a null id is a revisit if it has a duplicate with an id, and a response otherwise. Other
    columns are ignored, and empty input produces no archives.
    """
    spark = pages.sparkSession
    if list_paths(spark, folder, "*"):
        raise FileExistsError(
            f"{folder} is not empty; its archives would be read back with the new ones"
        )
    hashed = pages.select(
        col("page_id").cast("bigint"),
        make_valid_utf8("url").alias("url"),
        null_to_empty("html").cast("binary").alias("payload"),
    ).withColumn("digest", unhex(sha2("payload", 256)))
    by_digest = hashed.where(length("payload") >= min_revisit_bytes).groupBy("digest")
    first_page = F.min(when(isnotnull("page_id"), struct("page_id", "url")))
    originals = by_digest.agg(
        first_page.alias("original"), count("*").alias("n_pages")
    ).where("n_pages > 1")
    original = expr("if(page_id <=> original.page_id, NULL, original)")
    with_originals = join_lookup(hashed, materialize(originals), "digest").withColumn(
        "original", original
    )

    # Sort deterministically so that a retried task writes the same files as the failed attempt.
    sorted_pages = with_originals.sortWithinPartitions(
        "page_id", "digest", "url"
    ).select("page_id", "url", "payload", "original")
    date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    write_partition = partial(
        _write_archives,
        folder=qualify_path(spark, folder),
        date=date,
        archive_bytes=archive_bytes,
    )
    manifest = sorted_pages.mapInArrow(
        write_partition, "archive string, n_records bigint, n_bytes bigint"
    )
    manifest.write.parquet(f"{folder}/_manifest/archives")
    return spark.read.schema(manifest.schema).parquet(f"{folder}/_manifest/archives")


def read_warc(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read the ``*.warc.gz`` files in ``folder`` as one row per record, with the columns of ``RECORD_SCHEMA``.

    Each archive is streamed by a single task, so it can be any size. Lengths and digests are verified even when
    ``payloads`` is false, and failures are reported in ``problem``. An unreadable byte range produces one row with only
    ``archive``, ``offset`` and ``problem`` set. A revisit record has the size and digest of the payload it refers to.
    """
    schema = StructType(
        [
            field
            for field in StructType.fromDDL(RECORD_SCHEMA)
            if payloads or field.name != "payload"
        ]
    )
    archives = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(str(folder))
        .select("path")
    )
    return archives.mapInArrow(
        partial(_read_archives, schema=to_arrow_schema(schema)), schema
    )


def restore_pages(records: DataFrame) -> DataFrame:
    """Rebuild ``page_id``, ``url`` and ``html`` from valid records. Revisits with no matching response get null html."""
    valid_records = records.where(isnull("problem"))
    responses = valid_records.where("record_type = 'response'")
    payloads = top_one_per_group(
        responses, ["payload_digest"], ["archive", "offset"]
    ).select("payload_digest", "payload")
    revisits = join_lookup(
        valid_records.where("record_type = 'revisit'").drop("payload"),
        payloads,
        "payload_digest",
    )
    return responses.unionByName(revisits).select(
        "page_id", "url", col("payload").cast("string").alias("html")
    )


def _write_archives(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    fs, root = file_system(folder)
    pages = (
        page
        for batch in batches
        for part in text_slices(batch["payload"])
        for page in batch[part].to_pylist()
    )
    gzip_members = (serialise_page_record(**page, date=date) for page in pages)
    for file_index, first_member in enumerate(gzip_members):
        filename = (
            f"pages-{TaskContext.get().partitionId():06d}-{file_index:04d}.warc.gz"
        )
        n_records = n_bytes = 0
        with new_file(fs, f"{root}/{filename}") as archive:
            for member in chain([first_member], gzip_members):
                archive.write(member)
                n_records, n_bytes = n_records + 1, n_bytes + len(member)
                if n_bytes >= archive_bytes:
                    break
        yield pa.record_batch(
            {
                "archive": [f"{folder}/{filename}"],
                "n_records": [n_records],
                "n_bytes": [n_bytes],
            }
        )


def _read_archives(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        fs, fs_path = file_system(path)
        with io.BufferedReader(fs.open_input_file(fs_path), _BUFFER_BYTES) as archive:
            for records in _batch_records(
                {"archive": path, **record} for record in read_records(archive)
            ):
                yield pa.RecordBatch.from_pylist(records, schema)


def _batch_records(records: Iterable[dict]) -> Iterator[list[dict]]:
    batch, n_bytes = [], 0
    for record in records:
        batch.append(record)
        n_bytes += _HEADER_BYTES + len(record.get("payload") or b"")
        if n_bytes >= BATCH_BYTES:
            yield batch
            batch, n_bytes = [], 0
    if batch:
        yield batch
