"""Mailer audits: send rate, duplicate mailings and mailings to blocked addresses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
)

from doorknock.functions.times import HOUR_S, add_seconds, seconds_between
from doorknock.operators.blocklist import flag_blocked
from doorknock.operators.ordering import POSITION, add_global_position, add_previous_row
from doorknock.operators.outbox import PAUSE_S
from doorknock.operators.outcomes import dedupe_responses


def audit_pacing(responses: DataFrame, pause_s: int = PAUSE_S) -> DataFrame:
    """Summarise the gaps between send attempts and the peak attempts in any one hour, per batch.

    Each attempt emits an opening event and a closing event one hour later, and all events are sorted together.
    Closing events have the same order as their attempts, so closing event n is preceded by n closing events,
    the n attempts before its interval, and the attempts within it. Its position minus 2n is therefore the
    rolling one-hour count, which avoids a window function partitioned by batch.
    """
    is_closing = col("closing")
    events = (
        dedupe_responses(responses, "batch_id", "responded_at")
        .withColumn("closing", explode(array(lit(False), lit(True))))
        .withColumns(
            {
                "opening": ~is_closing,
                "at": add_seconds("responded_at", is_closing.cast("int") * HOUR_S),
            }
        )
        .drop("responded_at")
    )
    ordered_events = add_global_position(
        events,
        ["batch_id", "at", "opening", "response_id"],
        among={"twin_no": "closing", "attempt_no": "opening"},
    )
    rolling_counts = ordered_events.filter("closing").selectExpr(
        "batch_id", f"{POSITION} - 2 * twin_no AS in_span"
    )
    attempts = ordered_events.filter("opening").selectExpr(
        "batch_id", "at", f"attempt_no AS {POSITION}"
    )
    with_previous = add_previous_row(attempts, ["batch_id"], ["at"])
    return (
        with_previous.select(
            "batch_id", seconds_between("previous.at", "at").alias("gap_s")
        )
        .unionByName(rolling_counts, allowMissingColumns=True)
        .groupBy("batch_id")
        .agg(
            count("in_span").alias("n_attempts"),
            count_if(col("gap_s") < pause_s).alias("n_too_soon"),
            F.min("gap_s").alias("min_gap_s"),
            F.max("in_span").alias("peak_per_hour"),
        )
    )


def find_repeat_mailings(mailings: DataFrame) -> DataFrame:
    """Return the addresses that were mailed more than once, with counts and the minimum gap between mailings."""
    ordered_mailings = add_global_position(
        mailings, ["email_key", "responded_at", "response_id"]
    )
    return (
        add_previous_row(ordered_mailings, ["email_key"], ["responded_at"])
        .groupBy("email_key")
        .agg(
            count("*").alias("n_mailings"),
            count_distinct("recipient_id").alias("n_recipients"),
            count_distinct("batch_id").alias("n_batches"),
            F.min("responded_at").alias("first_at"),
            F.max("responded_at").alias("last_at"),
            F.min(seconds_between("previous.responded_at", "responded_at")).alias(
                "min_gap_s"
            ),
        )
        .filter("n_mailings > 1")
    )


def find_sent_while_blocked(mailings: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Return the mailings whose address is known to have been on the blocklist at send time."""
    violations = flag_blocked(mailings, blocklist).filter(
        "blocked_since <= responded_at"
    )
    return violations.select(
        "response_id",
        "recipient_id",
        "batch_id",
        "email_key",
        "blocked_since",
        "responded_at",
    )
