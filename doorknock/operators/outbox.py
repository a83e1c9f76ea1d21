"""Build a numbered, rate-limited outbox from recipient lists.

The mailer pauses after every attempt and processes batches sequentially. This schedule is represented as a
column holding the earliest time at which each message may be sent.
"""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_list,
    count_if,
    greatest,
    isnull,
    lit,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from doorknock.functions.keys import address_key, has_address
from doorknock.functions.text import null_to_empty, strip
from doorknock.functions.times import timestamp_literal, add_seconds
from doorknock.operators.blocklist import exclude_blocked, flag_blocked
from doorknock.operators.joins import join_lookup
from doorknock.operators.ordering import (
    POSITION,
    add_group_row_number,
    add_global_position,
)
from doorknock.operators.outcomes import (
    HTTP_TOO_MANY_REQUESTS,
    aggregate_recipient_attempts,
)

PAUSE_S = 120
MAX_ATTEMPTS = 3
DEFAULT_START = datetime(2025, 7, 1, tzinfo=timezone.utc)
DEFAULT_ORG_NAME = "your organisation"

SEND_ORDER = ("batch_id", "recipient_id")

_IS_RETRYABLE = f"NOT accepted AND (last.status_code = {HTTP_TOO_MANY_REQUESTS} OR last.status_code BETWEEN 500 AND 599)"


def normalize_recipients(recipients: DataFrame) -> DataFrame:
    """Normalize ``email`` and ``org_name`` to strings, replacing nulls with '' and stripping ``email``.

    If the ``org_name`` column is missing entirely, it is filled with ``DEFAULT_ORG_NAME``.
    """
    email = col("email").cast("string") if "email" in recipients.columns else lit("")
    name = (
        null_to_empty("org_name")
        if "org_name" in recipients.columns
        else lit(DEFAULT_ORG_NAME)
    )
    return recipients.withColumns(
        {"org_name": name, "email": strip(null_to_empty(email))}
    )


def route_recipients(recipients: DataFrame) -> DataFrame:
    """Add a ``sendable`` flag. Unsendable rows are kept so that reports can list them as skipped."""
    return recipients.withColumn("sendable", has_address())


def number_recipients(
    recipients: DataFrame, due_col: str | None = None, pause_s: int = PAUSE_S
) -> DataFrame:
    """Add each row's ``seq`` within its batch and the ``batch_size``.

    If ``due_col`` names a boolean column, rows where it is true also get an ``offset_s`` in a single schedule
    across all batches, computed from the same sort.
    """
    positioned = add_global_position(
        recipients, SEND_ORDER, among={"offset_s": due_col} if due_col else None
    )
    numbered = add_group_row_number(positioned, ["batch_id"], "seq", "batch_size").drop(
        POSITION
    )
    return (
        numbered.withColumn("offset_s", col("offset_s") * pause_s)
        if due_col
        else numbered
    )


def add_send_offsets(
    messages: DataFrame, order_by: Sequence[str], pause_s: int = PAUSE_S
) -> DataFrame:
    """Add ``offset_s``, spacing messages ``pause_s`` seconds apart in the given order, starting at 0."""
    return (
        add_global_position(messages, order_by)
        .withColumn("offset_s", col(POSITION) * pause_s)
        .drop(POSITION)
    )


def add_send_times(scheduled: DataFrame, start: datetime | Column) -> DataFrame:
    """Add ``not_before``, the earliest send time, as ``start`` plus ``offset_s`` seconds."""
    start = timestamp_literal(start) if isinstance(start, datetime) else start
    return scheduled.withColumn("not_before", add_seconds(start, col("offset_s")))


def build_outbox(
    recipients: DataFrame, start: datetime = DEFAULT_START, pause_s: int = PAUSE_S
) -> DataFrame:
    """Validate and number all recipients, and schedule the sendable ones. Recipients are not deduplicated."""
    validated = route_recipients(
        normalize_recipients(recipients).select(*SEND_ORDER, "org_name", "email")
    )
    scheduled = number_recipients(validated, "sendable", pause_s)
    columns = [
        "recipient_id",
        "batch_id",
        "seq",
        "batch_size",
        "org_name",
        "email",
        "sendable",
        "offset_s",
    ]
    return add_send_times(scheduled.select(*columns), start)


def build_batch_outbox(batch: DataFrame, pause_s: int = PAUSE_S) -> DataFrame:
    """Number a single batch in ``row_id`` order and schedule it from offset 0.

    The batch limit keeps the input small enough to collect into one array.
    """
    sorted_rows = sort_array(collect_list(struct("row_id", "org_name", "email")))
    return (
        normalize_recipients(batch)
        .select(sorted_rows.alias("rows"))
        .selectExpr("posexplode(rows) AS (index, row)", "size(rows) AS batch_size")
        .selectExpr(
            "index + 1 AS seq", "row.*", "batch_size", f"index * {pause_s}L AS offset_s"
        )
    )


def build_outbox_per_file(
    uploaded_rows: DataFrame, pause_s: int = PAUSE_S
) -> DataFrame:
    """Build one batch per uploaded file, each scheduled from offset 0.

    Each input row must include its file's ``columns`` and ``n_rows``. Window partitions are bounded in size:
    each file is a single value that already had to fit in one task to be decoded.
    """
    with_org_name = uploaded_rows.withColumn(
        "org_name",
        when(array_contains("columns", "org_name"), col("org_name")).otherwise(
            DEFAULT_ORG_NAME
        ),
    )
    recipients = normalize_recipients(with_org_name).selectExpr(
        "file_id", "line_no AS seq", "n_rows AS batch_size", "org_name", "email"
    )
    preceding_window = (
        Window.partitionBy("file_id")
        .orderBy("seq")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = when(
        col("sendable"), count_if("sendable").over(preceding_window) * pause_s
    )
    return route_recipients(recipients).withColumn("offset_s", offset)


def to_outbox_messages(
    scheduled: DataFrame, batch_id: Column, *key_cols: str
) -> DataFrame:
    """Conform scheduled rows to the stored outbox schema. ``row_id`` is null unless they are master contacts.

    The mailer log identifies messages by ``recipient_id``. For rows without one, pass ``key_cols`` to derive it
    from a hash of the batch ID, the email address and those columns. Replanning then gives a message the same
    ID, and never reassigns an existing ID, along with its logged responses, to a different recipient.
    """
    batched = scheduled.withColumn("batch_id", batch_id.cast("bigint"))
    if key_cols:
        message_id = shiftrightunsigned(xxhash64("batch_id", "email", *key_cols), 1)
        batched = batched.withColumn("recipient_id", message_id)
    row_id = "row_id" if "row_id" in scheduled.columns else "bigint(NULL) AS row_id"
    keys = ["recipient_id", "batch_id", "bigint(seq) AS seq", row_id]
    return route_recipients(batched).selectExpr(
        *keys, "org_name", "email", "sendable", "offset_s", "not_before"
    )


def flag_pending(recipients: DataFrame, responses: DataFrame) -> DataFrame:
    """Add a ``waiting`` flag that is true for rows with an email address and no logged attempt."""
    attempted = (
        responses.select("recipient_id").distinct().withColumn("_attempted", lit(True))
    )
    flagged = join_lookup(recipients, attempted, "recipient_id")
    return flagged.withColumn("waiting", has_address() & isnull("_attempted")).drop(
        "_attempted"
    )


def resume_outbox(
    recipients: DataFrame,
    responses: DataFrame,
    start: datetime = DEFAULT_START,
    pause_s: int = PAUSE_S,
) -> DataFrame:
    """Reschedule pending messages from ``pause_s`` after the last attempt, or from ``start`` if there is none."""
    flagged = flag_pending(recipients.withColumn("email", strip("email")), responses)
    if "seq" in recipients.columns:
        pending = flagged.filter("waiting").select(*SEND_ORDER, "seq", "email")
        scheduled = add_send_offsets(pending, ["batch_id", "seq"], pause_s)
    else:
        unnumbered = flagged.select(*SEND_ORDER, "email", "waiting")
        scheduled = number_recipients(unnumbered, "waiting", pause_s).filter("waiting")
    last_attempt_at = responses.select(F.max("responded_at")).scalar()
    resume_at = coalesce(
        add_seconds(last_attempt_at, pause_s), timestamp_literal(start)
    )
    return add_send_times(
        scheduled.select("recipient_id", "batch_id", "seq", "email", "offset_s"),
        resume_at,
    )


def retry_queue(
    recipients: DataFrame,
    responses: DataFrame,
    blocklist: DataFrame,
    pause_s: int = PAUSE_S,
) -> DataFrame:
    """Schedule retries for unblocked, unaccepted messages whose last attempt returned 429 or 5xx, oldest first."""
    retryable = (
        aggregate_recipient_attempts(responses)
        .filter(_IS_RETRYABLE)
        .selectExpr(
            "recipient_id",
            "last.status_code AS last_status_code",
            "last.responded_at AS last_attempt_at",
            "n_attempts",
        )
    )
    sendable = recipients.filter(has_address()).select(
        "recipient_id", "batch_id", strip("email").alias("email")
    )
    retries = exclude_blocked(
        sendable.join(retryable, "recipient_id"), blocklist, strip_keys=True
    )
    return add_send_offsets(retries, ["last_attempt_at", "recipient_id"], pause_s)


def filter_pending_messages(
    outbox: DataFrame, responses: DataFrame | None, blocklist: DataFrame | None
) -> DataFrame:
    """Return the messages that have an unblocked email address and no logged response of any status."""
    pending = (
        outbox.filter(has_address())
        if responses is None
        else flag_pending(outbox, responses).filter("waiting")
    )
    return exclude_blocked(pending.select(outbox.columns), blocklist, strip_keys=True)


def get_unfinished_messages(
    outbox: DataFrame, responses: DataFrame, blocklist: DataFrame | None
) -> DataFrame:
    """Return unblocked messages that were never attempted, or never accepted and last hit a transient error.

    Each row includes the next ``attempt_no`` (1-based) and its ``last_attempt_at``, if any.
    """
    sendable = outbox.filter(has_address()).select(
        "recipient_id", "batch_id", "seq", "email"
    )
    with_attempts = sendable.join(
        aggregate_recipient_attempts(responses), "recipient_id", "left"
    )
    unfinished = with_attempts.filter(
        f"n_attempts IS NULL OR ({_IS_RETRYABLE})"
    ).selectExpr(
        *sendable.columns,
        "coalesce(n_attempts, 0) + 1 AS attempt_no",
        "last.responded_at AS last_attempt_at",
    )
    return exclude_blocked(unfinished, blocklist, strip_keys=True)


def reschedule_messages(
    unfinished: DataFrame,
    responses: DataFrame,
    start: datetime = DEFAULT_START,
    pause_s: int = PAUSE_S,
) -> DataFrame:
    """Reschedule the output of ``get_unfinished_messages``.

    First attempts go in their planned order, followed by retries, oldest failure first. The schedule begins at
    ``start``, or ``pause_s`` after the last logged attempt if that is later.
    """
    last_attempt_at = responses.select(F.max("responded_at")).scalar()
    scheduled = add_send_offsets(
        unfinished, ["last_attempt_at", "batch_id", "seq"], pause_s
    )
    return add_send_times(
        scheduled,
        greatest(add_seconds(last_attempt_at, pause_s), timestamp_literal(start)),
    )


def flag_withdrawn_messages(
    outbox: DataFrame, responses: DataFrame, blocklist: DataFrame
) -> DataFrame:
    """Return the pending messages, flagging those with a blocked email address as ``withdrawn``."""
    pending = (
        flag_pending(outbox, responses)
        .filter("waiting")
        .withColumn("email_key", address_key())
    )
    return flag_blocked(pending, blocklist).selectExpr(
        "recipient_id", "batch_id", "email_key", "blocked AS withdrawn", "blocked_since"
    )
