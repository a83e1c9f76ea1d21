"""Jobs that process the mailer's log: reports, audits and blocklist updates.

Log entries reference rows of the recipients table or, if ``planned`` is given, messages in that folder's outbox.
"""

from pyspark.sql import DataFrame, SparkSession

from doorknock.operators import audits, blocklist, outcomes
from doorknock.operators.outbox import PAUSE_S
from doorknock.plans.inputs import (
    count_attachments,
    read_mail_log,
    read_mailings,
    read_outcomes,
)
from doorknock.plans.outputs import write_rejected_rows, write_send_report
from doorknock.sources.stored import StoredTable, publish
from doorknock.sources.tables import read_blocklist, read_table, get_blocklist_table
from doorknock.workspace import materialize, resolve_output_folder


def ingest_responses(
    spark: SparkSession,
    data_dir: str,
    *,
    planned: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Ingest the mailer's log, deduplicating and classifying the responses.

    Valid responses go to ``responses``, and those that match no message go to ``quarantined_responses``. Each id is
    stored once across both tables, so reloading is idempotent. A quarantined response is released on reload if its
    message is known by then.
    """
    output = resolve_output_folder(spark, output)
    recipients, responses = read_mail_log(spark, data_dir, planned)
    validated = materialize(outcomes.validate_responses(responses, recipients))
    valid = validated.filter("problem IS NULL").drop("problem")
    invalid = validated.filter("problem IS NOT NULL")
    responses_table = StoredTable(spark, f"{output}/responses")
    quarantine_table = StoredTable(
        spark, f"{output}/quarantined_responses", invalid.schema
    )
    responses_table.add_unseen(valid, ["response_id"])
    all_invalid = invalid.unionByName(
        quarantine_table.read().join(invalid, "response_id", "left_anti")
    )
    write_rejected_rows(
        all_invalid.join(responses_table.read(), "response_id", "left_anti"),
        quarantine_table.folder,
        "responses that fit no message",
    )
    return validated.select(
        "response_id", "recipient_id", "outcome", "detail", "n_copies", "problem"
    )


def reconcile_outcomes(
    spark: SparkSession, data_dir: str, *, planned: str | None = None
) -> DataFrame:
    """Classify each recipient as sent, failed, skipped or pending."""
    reconciled = read_outcomes(spark, data_dir, planned)
    return reconciled.select(
        "recipient_id", "batch_id", "email", "status", "detail", "n_attempts"
    )


def send_report(
    spark: SparkSession,
    data_dir: str,
    *,
    planned: str | None = None,
    output: str | None = None,
    documents: str | None = None,
) -> DataFrame:
    """Write the full send report (``send_summary`` and ``send_rosters``) and return the roster lines."""
    n_attachments = count_attachments(spark, data_dir, documents, planned)
    _, lines = write_send_report(
        read_outcomes(spark, data_dir, planned),
        n_attachments,
        resolve_output_folder(spark, output),
    )
    return lines.select(
        "batch_id", "status", "line_no", "n_lines", "recipient_id", "entry"
    )


def send_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    planned: str | None = None,
    output: str | None = None,
    documents: str | None = None,
) -> DataFrame:
    """Count each batch's sent, failed, skipped and pending recipients, and write the ``send_summary``."""
    n_attachments = count_attachments(spark, data_dir, documents, planned)
    summary = outcomes.count_outcomes(
        read_outcomes(spark, data_dir, planned), "batch_id"
    )
    return publish(
        summary.withColumn("n_attachments", n_attachments),
        f"{resolve_output_folder(spark, output)}/send_summary",
    )


def outcome_rosters(
    spark: SparkSession, data_dir: str, *, planned: str | None = None
) -> DataFrame:
    """Return the send report lines, numbered in recipient order within each batch and status."""
    lines = outcomes.build_outcome_rosters(read_outcomes(spark, data_dir, planned))
    return lines.select("batch_id", "status", "line_no", "recipient_id", "entry")


def domain_outcomes(
    spark: SparkSession, data_dir: str, *, planned: str | None = None
) -> DataFrame:
    """Count outcomes per email domain to identify domains that are unreachable or reject the sender."""
    return outcomes.count_outcomes_by_domain(read_outcomes(spark, data_dir, planned))


def failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate failed attempts by status code and by the error code in the response body."""
    return outcomes.summarize_failures(read_table(spark, data_dir, "responses"))


def pacing_audit(
    spark: SparkSession, data_dir: str, *, pause_s: int = PAUSE_S
) -> DataFrame:
    """Check whether each batch waited at least ``pause_s`` seconds between send attempts."""
    return audits.audit_pacing(read_table(spark, data_dir, "responses"), pause_s)


def repeat_mailings(
    spark: SparkSession, data_dir: str, *, planned: str | None = None
) -> DataFrame:
    """Find the addresses that were emailed more than once, within or across batches."""
    return audits.find_repeat_mailings(read_mailings(spark, data_dir, planned))


def sent_while_blocked(
    spark: SparkSession, data_dir: str, *, planned: str | None = None
) -> DataFrame:
    """Find the accepted messages whose address was already on the blocklist when they were sent."""
    return audits.find_sent_while_blocked(
        read_mailings(spark, data_dir, planned), read_blocklist(spark, data_dir)
    )


def blocklist_feedback(
    spark: SparkSession,
    data_dir: str,
    *,
    planned: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Merge every emailed address into the stored ``blocklist`` to exclude it from later selections.

    Selections use the stored blocklist if ``output`` is their data folder. Stored addresses are never removed.
    """
    blocklist_table = get_blocklist_table(spark, resolve_output_folder(spark, output))
    entries = read_blocklist(spark, data_dir)
    if blocklist_table.exists():
        entries = entries.unionByName(blocklist_table.read(), allowMissingColumns=True)
    merged = blocklist_table.replace(
        blocklist.merge_mailings_into_blocklist(
            entries, read_mailings(spark, data_dir, planned)
        )
    )
    return merged.withColumnRenamed("email", "email_key")
