"""Jobs that ingest contact files and export workbooks.

Uploads are read from the ``uploads`` file or folder if given, otherwise from the contact_files table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, lit, xxhash64

from doorknock.operators.master_list import compute_location_totals, split_by_location
from doorknock.operators.selection import conform_contacts
from doorknock.plans.inputs import read_uploads
from doorknock.plans.outputs import quarantine, write_rejected_rows
from doorknock.sources.contact_files import (
    select_data_rows,
    build_file_report,
    has_required_columns,
    is_workbook,
    unreadable_files,
)
from doorknock.sources.stored import StoredTable
from doorknock.sources.tables import read_contacts
from doorknock.sources.workbooks import MAX_WORKBOOK_ROWS, export_workbooks
from doorknock.workspace import materialize, resolve_output_folder


def scan_workbooks(
    spark: SparkSession,
    data_dir: str,
    *,
    uploads: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Read contact rows from all workbooks as strings, in order; report corrupt files in ``unreadable_files``."""
    return select_data_rows(
        _report_unreadable(
            read_uploads(spark, data_dir, uploads, is_workbook()), output
        )
    )


def scan_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    uploads: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Read contact rows from all CSV files using each file's header; report other files in ``unreadable_files``."""
    return select_data_rows(
        _report_unreadable(
            read_uploads(spark, data_dir, uploads, ~is_workbook()), output
        )
    )


def scan_contacts(
    spark: SparkSession,
    data_dir: str,
    *,
    uploads: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Read contact rows from all uploads, inferring each file's format from its name."""
    return select_data_rows(
        _report_unreadable(read_uploads(spark, data_dir, uploads), output),
        "file_format",
    )


def ingest_contact_files(
    spark: SparkSession,
    data_dir: str,
    *,
    uploads: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Load uploads with the required headers into ``uploaded_contacts`` and return the status of every file.

    Rejected files go to ``quarantined_files`` with the rejection reason. Each file id is loaded at most once.
    """
    output = resolve_output_folder(spark, output)
    decoded = read_uploads(spark, data_dir, uploads)
    report = build_file_report(decoded)
    valid_rows = select_data_rows(decoded.filter(has_required_columns()))
    StoredTable(spark, f"{output}/uploaded_contacts").add_unseen(
        valid_rows, ["file_id"]
    )
    quarantine(
        report.filter("status != 'loaded'"),
        "file_id",
        f"{output}/quarantined_files",
        "refused files",
    )
    return report.drop("reason")


def write_workbooks(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    max_rows: int = MAX_WORKBOOK_ROWS,
) -> DataFrame:
    """Export the master list to ``workbooks`` by location, at most ``max_rows`` rows per file; return the manifest.

    The export name is derived from a checksum of the list, so a rerun overwrites its files instead of duplicating them.
    """
    contacts = conform_contacts(read_contacts(spark, data_dir), "row_id")
    totals = materialize(compute_location_totals(contacts))
    export_hash = totals.select(
        F.hex(xxhash64(lit(max_rows), bit_xor("checksum")))
    ).first()[0]
    return export_workbooks(
        split_by_location(contacts, totals, max_rows),
        f"{resolve_output_folder(spark, output)}/workbooks",
        group=["location_key", "file_no"],
        name="contacts_{location_key}_{file_no}_{digest}.xlsx",
        order="row_id",
        edition=export_hash,
    )


def _report_unreadable(decoded: DataFrame, output: str | None) -> DataFrame:
    folder = f"{resolve_output_folder(decoded.sparkSession, output)}/unreadable_files"
    write_rejected_rows(unreadable_files(decoded), folder, "unreadable files")
    return decoded
