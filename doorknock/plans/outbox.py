"""Jobs that write and maintain the outbox, the table of messages for an external mailer to send."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2

from doorknock.functions.keys import has_address
from doorknock.operators import messages, outbox, saved_batches
from doorknock.operators.messages import MessageTemplate
from doorknock.operators.ordering import POSITION, add_global_position
from doorknock.operators.outbox import DEFAULT_START, MAX_ATTEMPTS, PAUSE_S
from doorknock.plans.inputs import (
    read_attachments,
    read_bundle,
    read_mail_log,
    read_mailings,
    read_uploads,
)
from doorknock.plans.outputs import log, write_rejected_rows, write_outbox
from doorknock.sources.contact_files import (
    select_data_rows,
    decode_files,
    unreadable_files,
)
from doorknock.sources.folders import scan_saved_batches
from doorknock.sources.hand_over import (
    OutputLayout,
    publish_outbox_pointer,
    read_outbox_envelope,
    read_hand_over,
    write_hand_over,
)
from doorknock.sources.stored import StoredTable, publish
from doorknock.sources.tables import read_blocklist, read_table, get_outbox_table
from doorknock.workspace import (
    materialize,
    new_scratch_path,
    resolve_output_folder,
    repartition_across_cores,
)


def encode_attachments(
    spark: SparkSession,
    data_dir: str,
    *,
    documents: str | None = None,
    letter: MessageTemplate = MessageTemplate(),
) -> DataFrame:
    """Base64-encode the PDF files among the sender's documents, and number them in attachment order."""
    encoded = messages.encode_attachments(
        read_attachments(spark, data_dir, documents), letter
    )
    return add_global_position(encoded, ["name"]).selectExpr(
        "name", f"int({POSITION} + 1) AS pos", "odata_type", "n_bytes", "content_bytes"
    )


def compose_messages(
    spark: SparkSession,
    data_dir: str,
    *,
    documents: str | None = None,
    letter: MessageTemplate = MessageTemplate(),
) -> DataFrame:
    """Build the JSON request payload that a mailer would post for each recipient with an email address."""
    recipients = outbox.normalize_recipients(
        read_table(spark, data_dir, "recipients").filter(has_address())
    )
    composed = messages.compose_messages(
        recipients, read_bundle(spark, data_dir, documents, letter)
    )
    return composed.select("recipient_id", "batch_id", "email", "payload")


def build_outbox(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    documents: str | None = None,
    letter: MessageTemplate = MessageTemplate(),
    start: datetime = DEFAULT_START,
    pause_s: int = PAUSE_S,
) -> DataFrame:
    """Validate, number and schedule every submitted recipient list, and write the ``outbox``.

    If there are no attachments, logs a warning and writes nothing.
    """
    bundle = read_bundle(spark, data_dir, documents, letter)
    scheduled = outbox.build_outbox(
        read_table(spark, data_dir, "recipients"), start, pause_s
    )
    if bundle.n_files:
        write_outbox(
            outbox.to_outbox_messages(scheduled, col("batch_id")),
            bundle,
            resolve_output_folder(spark, output),
        )
    else:
        log.warning("there is no PDF file to attach, so no outbox was written")
    return messages.attach_bundle(scheduled, bundle)


def outbox_from_files(
    spark: SparkSession,
    data_dir: str,
    *,
    uploads: str | None = None,
    output: str | None = None,
    documents: str | None = None,
    letter: MessageTemplate = MessageTemplate(),
    start: datetime = DEFAULT_START,
    pause_s: int = PAUSE_S,
) -> DataFrame:
    """Build the ``outbox`` directly from uploaded workbooks and CSV files, with one batch per file.

    Each file's schedule begins at ``start``. Files that cannot be read are listed in ``unreadable_files``.
    """
    output = resolve_output_folder(spark, output)
    bundle = read_bundle(spark, data_dir, documents, letter)
    decoded = read_uploads(spark, data_dir, uploads)
    write_rejected_rows(
        unreadable_files(decoded), f"{output}/unreadable_files", "unreadable files"
    )
    scheduled = outbox.build_outbox_per_file(
        select_data_rows(decoded, "columns", "n_rows"), pause_s
    )
    write_outbox(
        outbox.to_outbox_messages(
            outbox.add_send_times(scheduled, start), col("file_id"), "seq"
        ),
        bundle,
        output,
    )
    return messages.attach_bundle(scheduled, bundle).select(scheduled.columns)


def hand_over_outbox(
    spark: SparkSession,
    data_dir: str,
    *,
    planned: str | None = None,
    output: str | None = None,
    use_log: bool = True,
    use_blocklist: bool = True,
    file_format: str = "parquet",
    payloads: bool = False,
) -> DataFrame:
    """Export the pending messages for an external mailer, as plain files in the ``output`` folder.

    Reads the outbox that any planning job wrote to ``planned``, or by default builds a new one from all recipients.
    Attempted and blocked messages are excluded; the rest keep their sequence numbers and send times. Each export, even
    an empty one, atomically replaces the previous one. The result is read back from the files, as a mailer reads them.
    """
    outbox_table = get_outbox_table(spark, planned or _plan_recipients(spark, data_dir))
    output = resolve_output_folder(spark, output)
    envelope = read_outbox_envelope(outbox_table)
    responses = read_table(spark, data_dir, "responses") if use_log else None
    pending = outbox.filter_pending_messages(
        outbox_table.read(),
        responses,
        read_blocklist(spark, data_dir) if use_blocklist else None,
    )
    write_hand_over(pending, envelope, output, OutputLayout(file_format, payloads))
    return (
        read_hand_over(spark, output)
        .withColumn("payload_sha256", sha2("payload", 256))
        .drop("payload")
    )


def hand_over_remaining(
    spark: SparkSession,
    data_dir: str,
    *,
    planned: str | None = None,
    output: str | None = None,
    start: datetime = DEFAULT_START,
    pause_s: int = PAUSE_S,
    max_attempts: int = MAX_ATTEMPTS,
    file_format: str = "parquet",
    payloads: bool = False,
) -> DataFrame:
    """Reschedule and export the unfinished messages after a mailer has stopped: pending messages first, then retries.

    Writes the same files as ``hand_over_outbox``, whose original send times would all be in the past by now. Messages
    keep their ids, so log entries still refer to them. Messages that have reached ``max_attempts`` are written to
    ``given_up``, next to the outbox and not visible to the mailer. Returns the new schedule.
    """
    if max_attempts < 1:
        raise ValueError("allow at least one attempt")
    planned = planned or _plan_recipients(spark, data_dir)
    responses = read_table(spark, data_dir, "responses")
    outbox_table = get_outbox_table(spark, planned)
    envelope = read_outbox_envelope(outbox_table)
    unfinished = materialize(
        outbox.get_unfinished_messages(
            outbox_table.read(), responses, read_blocklist(spark, data_dir)
        )
    )
    has_attempts_left = col("attempt_no") <= max_attempts
    schedule = outbox.reschedule_messages(
        unfinished.filter(has_attempts_left), responses, start, pause_s
    )
    write_hand_over(
        schedule,
        envelope,
        resolve_output_folder(spark, output),
        OutputLayout(file_format, payloads),
    )
    write_rejected_rows(
        unfinished.filter(~has_attempts_left),
        f"{planned}/given_up",
        "messages that have used up their attempts",
    )
    return schedule


def audit_saved_batches(
    spark: SparkSession,
    data_dir: str,
    *,
    saved: str | None = None,
    planned: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Check whether each saved batch is still safe to send or contains blocked, already mailed or duplicate addresses.

    Audits the workbooks and CSV files found recursively under ``saved``, or by default the uploaded files. Uses the
    mail log of the outbox in ``planned``, or by default that of the recipients. Writes the result to ``batch_audit``
    and the failing rows to ``unsafe_lines``. The audited files are not modified.
    """
    output = resolve_output_folder(spark, output)
    files = (
        materialize(scan_saved_batches(spark, saved))
        if saved
        else read_table(spark, data_dir, "contact_files")
    )
    decoded = materialize(decode_files(repartition_across_cores(files, "file_id")))
    blocklist = read_blocklist(spark, data_dir)
    mailings = read_mailings(spark, data_dir, planned)
    audited_lines = materialize(
        saved_batches.audit_lines(
            select_data_rows(decoded, "uploaded_at"), blocklist, mailings
        )
    )
    unsafe_lines = audited_lines.filter(
        col("verdict").isin(*saved_batches.UNSAFE_RESULTS)
    )
    write_rejected_rows(
        unsafe_lines, f"{output}/unsafe_lines", "saved lines that must not be mailed"
    )
    errors = decoded.filter("line_no = 0").select("file_id", "error")
    file_metadata = files.select("file_id", "file_name").join(errors, "file_id")
    return publish(
        saved_batches.audit_files(file_metadata, audited_lines), f"{output}/batch_audit"
    )


def resume_outbox(
    spark: SparkSession,
    data_dir: str,
    *,
    planned: str | None = None,
    output: str | None = None,
    start: datetime = DEFAULT_START,
    pause_s: int = PAUSE_S,
) -> DataFrame:
    """Resume sending after an interruption by overwriting ``schedule`` with the messages that were never attempted."""
    recipients, responses = read_mail_log(spark, data_dir, planned)
    remaining = outbox.resume_outbox(recipients, responses, start, pause_s)
    return publish(remaining, f"{resolve_output_folder(spark, output)}/schedule")


def retry_queue(
    spark: SparkSession,
    data_dir: str,
    *,
    planned: str | None = None,
    output: str | None = None,
    pause_s: int = PAUSE_S,
) -> DataFrame:
    """Overwrite ``retry_queue`` with the unblocked messages that failed with a transient error."""
    recipients, responses = read_mail_log(spark, data_dir, planned)
    retries = outbox.retry_queue(
        recipients, responses, read_blocklist(spark, data_dir), pause_s
    )
    return publish(retries, f"{resolve_output_folder(spark, output)}/retry_queue")


def withdraw_blocked_messages(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Remove pending messages to blocked addresses from the ``outbox``.

    Returns all pending messages with a ``withdrawn`` flag. A missing outbox is initialised from all recipients.
    ``withdrawn_messages`` is written first, so a failure between the two writes loses no data and the next run
    completes the removal.
    """
    output = resolve_output_folder(spark, output)
    outbox_table = get_outbox_table(spark, output)
    existing_messages = outbox_table.start_from(
        read_table(spark, data_dir, "recipients")
    )
    responses = read_table(spark, data_dir, "responses")
    blocklist = read_blocklist(spark, data_dir)
    flagged = materialize(
        outbox.flag_withdrawn_messages(existing_messages, responses, blocklist)
    )
    withdrawn = flagged.filter("withdrawn").drop("withdrawn")
    StoredTable(spark, f"{output}/withdrawn_messages").add_unseen(
        withdrawn, ["recipient_id"]
    )
    if not withdrawn.isEmpty():
        outbox_table.replace(
            existing_messages.join(
                materialize(withdrawn.select("recipient_id")),
                "recipient_id",
                "left_anti",
            )
        )
    publish_outbox_pointer(outbox_table)
    return flagged


def _plan_recipients(spark: SparkSession, data_dir: str) -> str:
    """Write an outbox for all recipients to a new scratch folder, and return its path."""
    plan_dir = new_scratch_path(spark, "plan")
    bundle = read_bundle(spark, data_dir, None, MessageTemplate(stored_once=True))
    scheduled = outbox.build_outbox(read_table(spark, data_dir, "recipients"))
    write_outbox(
        outbox.to_outbox_messages(scheduled, col("batch_id")), bundle, plan_dir
    )
    return plan_dir
