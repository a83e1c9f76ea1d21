"""Schemas and readers for the input tables in a data folder."""

import posixpath
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from doorknock.sources.contact_files import HEADERS, REQUIRED_COLUMNS, scan_contacts
from doorknock.sources.stored import StoredTable
from doorknock.workspace import list_paths

SCHEMAS = {
    "contacts": (
        "row_id bigint, org_name string, category string, location string, email string, phone string, "
        "website string, address string, sent string"
    ),
    "blocklist": "email string, added_at timestamp",
    "campaign_terms": "term_id bigint, axis string, term_pattern string",
    "contact_requests": "request_id bigint, location_pattern string, category_pattern string, keyword string",
    "contact_files": "file_id bigint, file_name string, uploaded_at timestamp, content binary",
    "searches": "search_id bigint, location string, term string",
    "search_pages": "page_id bigint, search_id bigint, url string, captured_at timestamp, html string",
    "panels": "page_id bigint, card_pos int, captured_at timestamp, html string",
    "site_emails": "website string, email string, found_at timestamp",
    "attachments": "name string, content binary",
    "recipients": (
        "recipient_id bigint, batch_id bigint, org_name string, category string, location string, "
        "email string, phone string, website string, sent string, queued_at timestamp"
    ),
    "responses": (
        "response_id bigint, batch_id bigint, recipient_id bigint, status_code int, response_text string, "
        "responded_at timestamp, logged_at timestamp"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, which may be a single file or a folder of files."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files: int | None = None
) -> DataFrame:
    """Read the table as a file stream, with at most ``max_files`` files per micro-batch."""
    # By default, Spark ignores files whose modification time is more than a week older than the newest file's.
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", "36500d")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # The file stream source rejects a path to a single file but accepts a glob that matches one.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def get_contacts_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the stored copy of the master contact list that jobs maintain in ``folder``."""
    return StoredTable(spark, f"{folder}/contacts", key=["row_id"])


def get_blocklist_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the stored copy of the blocklist that jobs maintain in ``folder``."""
    return StoredTable(spark, f"{folder}/blocklist", key=["email"])


def get_outbox_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the outbox table that a planning job wrote to ``folder``."""
    return StoredTable(spark, f"{folder}/outbox")


def read_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the master contact list from the first available source: stored table, Parquet, workbook or CSV.

    The location, category and email columns are required; other missing columns default to ''.
    """
    contacts = next(
        _read_available_sources(
            get_contacts_table(spark, data_dir), ["row_id", *REQUIRED_COLUMNS]
        )
    )
    return contacts.withColumns(
        {name: lit("") for name in HEADERS if name not in contacts.columns}
    )


def read_blocklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of all blocklist sources in the folder: stored table, Parquet, workbook and CSV.

    An unreadable source raises an error, because skipping it would send mail to blocked addresses.
    """
    source_dfs = _read_available_sources(
        get_blocklist_table(spark, data_dir), ["email"]
    )
    blocklist = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), source_dfs
    )
    if "added_at" in blocklist.columns:
        return blocklist
    return blocklist.withColumn("added_at", lit(None).cast("timestamp"))


def _read_available_sources(
    table: StoredTable, required_columns: list[str]
) -> Iterator[DataFrame]:
    """Yield each available source of a user-edited list, with only the columns that the source contains."""
    data_dir, name = posixpath.split(table.folder)
    existing_names = {
        posixpath.basename(path)
        for path in list_paths(table.spark, data_dir, f"{name}*")
    }
    suffixes = [""] if name in existing_names and table.exists() else []
    suffixes += [
        suffix
        for suffix in (".parquet", ".xlsx", ".csv")
        if name + suffix in existing_names
    ]
    if not suffixes:
        raise FileNotFoundError(f"{data_dir} holds no {name} table")
    for suffix in suffixes:
        df = (
            scan_contacts(table.spark, table.folder + suffix)
            if suffix
            else table.read()
        )
        if missing := [
            column for column in required_columns if column not in df.columns
        ]:
            raise ValueError(f"{name}{suffix} lacks the column(s) {', '.join(missing)}")
        yield df
