"""Derive message outcomes from the mailer's response log.

The log may contain duplicates. Rows with the same ``response_id`` are identical and are counted once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    expr,
    from_json,
    isnull,
    lit,
    struct,
    when,
)

from doorknock.functions.json_values import parse_json_strict, get_string_at_path
from doorknock.functions.keys import address_key, has_address, mail_domain
from doorknock.functions.text import null_to_empty, strip
from doorknock.operators.joins import join_lookup
from doorknock.operators.ordering import add_group_row_number, add_global_position

# The mail service signals success with 202 only; even 200 means the message was not accepted.
HTTP_ACCEPTED = 202
HTTP_TOO_MANY_REQUESTS = 429

STATUSES = ("sent", "failed", "skipped", "pending")


def classify_status_code(status_code: Column) -> Column:
    """Return 'sent' for HTTP 202 and 'failed' otherwise."""
    return when(status_code == HTTP_ACCEPTED, "sent").otherwise("failed")


def format_response_detail(status_code: Column, response_text: Column) -> Column:
    """Format a response for reports as 'Accepted' or 'Error <code>: <text>'."""
    error = concat(
        lit("Error "),
        status_code.cast("string"),
        lit(": "),
        null_to_empty(response_text),
    )
    return when(status_code == HTTP_ACCEPTED, "Accepted").otherwise(error)


def dedupe_responses(responses: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate responses, keeping ``response_id`` and the given columns."""
    return responses.select("response_id", *columns).distinct()


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add the ``outcome`` and ``detail`` of each response."""
    code = col("status_code")
    return responses.withColumns(
        {
            "outcome": classify_status_code(code),
            "detail": format_response_detail(code, col("response_text")),
        }
    )


def validate_responses(responses: DataFrame, recipients: DataFrame) -> DataFrame:
    """Deduplicate and classify responses, adding ``n_copies`` and a ``problem`` if no sendable message matches."""
    deduped = responses.groupBy(*responses.columns).agg(count("*").alias("n_copies"))
    messages = recipients.select(
        "recipient_id",
        col("batch_id").alias("_batch"),
        has_address().alias("_sendable"),
    )
    problem = expr("""CASE WHEN _batch IS NULL THEN 'unknown_recipient'
                WHEN _batch != batch_id THEN 'wrong_batch'
                WHEN NOT _sendable THEN 'not_sendable' END""")
    validated = join_lookup(deduped, messages, "recipient_id").withColumn(
        "problem", problem
    )
    return classify_responses(validated.drop("_batch", "_sendable"))


def aggregate_recipient_attempts(responses: DataFrame) -> DataFrame:
    """Aggregate responses per recipient into ``n_attempts``, an ``accepted`` flag and a ``last`` attempt struct."""
    return responses.groupBy("recipient_id").agg(
        count_distinct("response_id").alias("n_attempts"),
        expr(f"some(status_code = {HTTP_ACCEPTED})").alias("accepted"),
        F.max(
            struct("responded_at", "response_id", "status_code", "response_text")
        ).alias("last"),
    )


def reconcile_outcomes(recipients: DataFrame, responses: DataFrame) -> DataFrame:
    """Add each recipient's ``status``, ``detail`` and ``n_attempts``, and strip its ``email``.

    A message counts as sent if any attempt was accepted, regardless of earlier or later failures.
    """
    status = (
        when(~has_address(), "skipped")
        .when(isnull("accepted"), "pending")
        .when(col("accepted"), "sent")
        .otherwise("failed")
    )
    effective_code = expr(f"if(accepted, {HTTP_ACCEPTED}, last.status_code)")
    outcome_columns = {
        "status": status,
        "detail": when(
            has_address(),
            format_response_detail(effective_code, col("last.response_text")),
        ),
        "n_attempts": coalesce(when(has_address(), col("n_attempts")), lit(0)),
        "email": strip(null_to_empty("email")),
    }
    with_attempts = recipients.join(
        aggregate_recipient_attempts(responses), "recipient_id", "left"
    )
    return with_attempts.withColumns(outcome_columns).drop("accepted", "last")


def count_outcomes(outcomes: DataFrame, *group_by: str | Column) -> DataFrame:
    """Count the recipients in each group, in total and by status."""
    status_counts = [
        expr(f"count_if(status = '{status}') AS n_{status}") for status in STATUSES
    ]
    return outcomes.groupBy(*group_by).agg(
        count("*").alias("n_contacts"), *status_counts
    )


def count_outcomes_by_domain(outcomes: DataFrame) -> DataFrame:
    """Count outcomes per mail domain and compute the failure rate among messages with a response."""
    counts = count_outcomes(
        outcomes.filter(has_address()), mail_domain().alias("mail_domain")
    )
    return counts.selectExpr(
        "mail_domain",
        "n_sent",
        "n_failed",
        "n_pending",
        "try_divide(n_failed, n_sent + n_failed) AS failure_rate",
    )


def build_outcome_rosters(outcomes: DataFrame) -> DataFrame:
    """Build the send report lines, with ``line_no`` and ``n_lines`` computed per batch and status.

    Lines are ordered by the stored outbox's ``seq`` if present, otherwise by ``recipient_id``. Each line stays a
    separate row; a roster is never collected into a single array.
    """
    address_suffix = expr("if(status = 'skipped', '', ' (' || email || ')')")
    error_suffix = expr("if(status = 'failed', ' – ' || detail, '')")
    order_by = [
        name
        for name in ("batch_id", "status", "seq", "recipient_id")
        if name in outcomes.columns
    ]
    lines = outcomes.select(
        *order_by,
        concat(null_to_empty("org_name"), address_suffix, error_suffix).alias("entry"),
    )
    return add_group_row_number(
        add_global_position(lines, order_by),
        ["batch_id", "status"],
        "line_no",
        "n_lines",
    )


def mailings(recipients: DataFrame, responses: DataFrame) -> DataFrame:
    """Return one row per accepted response, with the recipient's ``email_key`` and ``batch_id``.

    Recipients without an email address are excluded.
    """
    accepted = dedupe_responses(
        responses.filter(f"status_code = {HTTP_ACCEPTED}"),
        "recipient_id",
        "responded_at",
    )
    sendable = recipients.filter(has_address()).select(
        "recipient_id", "batch_id", address_key().alias("email_key")
    )
    return join_lookup(accepted, sendable, "recipient_id", "inner")


def summarize_failures(responses: DataFrame) -> DataFrame:
    """Aggregate failed attempts by HTTP status code and the error code in the response body."""
    columns = ["status_code", "error_code", "recipient_id", "batch_id", "responded_at"]
    failures = responses.filter(f"status_code != {HTTP_ACCEPTED}").withColumn(
        "error_code", _extract_error_code()
    )
    return (
        dedupe_responses(failures, *columns)
        .groupBy("status_code", "error_code")
        .agg(
            count("*").alias("n_responses"),
            count_distinct("recipient_id").alias("n_recipients"),
            count_distinct("batch_id").alias("n_batches"),
            F.min("responded_at").alias("first_at"),
            F.max("responded_at").alias("last_at"),
        )
    )


def _extract_error_code() -> Column:
    """Return the string at ``error.code``, or '' if there is none or the body is not strictly valid JSON."""
    body = col("response_text")
    code = from_json(body, "error struct<code: variant>")["error"]["code"]
    return null_to_empty(
        when(parse_json_strict(body).isNotNull(), get_string_at_path(code, "$"))
    )
