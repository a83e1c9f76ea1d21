"""Jobs that update, clean and profile the master list.

Updates are written to the ``contacts`` table in the output folder, which is initialised from the input table and then
receives only the changed rows. Other jobs read that table when the output folder is their data folder.
"""

from pyspark.sql import DataFrame, SparkSession

from doorknock.functions.keys import has_address
from doorknock.operators import components, master_list, similarity
from doorknock.plans.inputs import read_mailings, read_uploads
from doorknock.plans.outputs import write_rejected_rows
from doorknock.sources.contact_files import select_data_rows, unreadable_files
from doorknock.sources.tables import read_blocklist, read_contacts, get_contacts_table
from doorknock.workspace import (
    materialize,
    resolve_output_folder,
    repartition_across_cores,
)


def merge_contact_files(
    spark: SparkSession,
    data_dir: str,
    *,
    uploads: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Upsert the rows of uploaded files into the ``contacts`` table by email address, and return the merged list.

    Rejected files and rows are written to ``unreadable_files`` and ``rows_without_address``.
    """
    output = resolve_output_folder(spark, output)
    decoded = read_uploads(spark, data_dir, uploads)
    uploaded_rows = select_data_rows(decoded, "uploaded_at")
    write_rejected_rows(
        unreadable_files(decoded), f"{output}/unreadable_files", "unreadable files"
    )
    write_rejected_rows(
        uploaded_rows.filter(~has_address()),
        f"{output}/rows_without_address",
        "uploaded rows without an address",
    )

    contacts_table = get_contacts_table(spark, output)
    incoming = materialize(master_list.get_latest_per_email(uploaded_rows))
    merged = master_list.merge_contacts(
        contacts_table.start_from(read_contacts(spark, data_dir)), incoming
    )
    contacts_table.add(merged.filter("action != 'unchanged'").drop("action"))
    return merged.select("row_id", *master_list.TEXT_COLUMNS, "action")


def mark_sent_contacts(
    spark: SparkSession,
    data_dir: str,
    *,
    planned: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Set the ``sent`` flag in the ``contacts`` table for every address that the mail log shows as mailed."""
    contacts_table = get_contacts_table(spark, resolve_output_folder(spark, output))
    mailings = read_mailings(spark, data_dir, planned)
    marked = master_list.mark_sent(
        contacts_table.start_from(read_contacts(spark, data_dir)), mailings
    )
    contacts_table.add(marked.filter("changed").drop("last_sent_at", "changed"))
    return marked.select("row_id", "email", "sent", "last_sent_at", "changed")


def dedupe_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the master list by email address, filling missing values from the duplicate rows."""
    return master_list.dedupe_contacts(
        repartition_across_cores(read_contacts(spark, data_dir), "row_id")
    )


def split_email_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split free-text email cells into individual addresses, and check each against the blocklist."""
    return master_list.split_email_cells(
        read_contacts(spark, data_dir), read_blocklist(spark, data_dir)
    )


def contact_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every text column of the master list for null, blank, whitespace-padded and overlong values."""
    return master_list.profile_column_quality(read_contacts(spark, data_dir))


def coverage_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count contacts and eligible addresses by location and category, to help choose a campaign's lists."""
    return master_list.coverage_cube(
        repartition_across_cores(read_contacts(spark, data_dir), "row_id"),
        read_blocklist(spark, data_dir),
    )


def organisation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster contacts linked by shared addresses or phone numbers, so that each organisation is contacted once."""
    return components.cluster_organisations(read_contacts(spark, data_dir))


def similar_names(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.8
) -> DataFrame:
    """Find all near-duplicate organisation names within each location, as candidates for merging."""
    return similarity.find_similar_names(
        repartition_across_cores(read_contacts(spark, data_dir), "row_id"), threshold
    )
