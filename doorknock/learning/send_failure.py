"""Estimate the probability that a message fails on its first attempt, using only its email address.

The model is a hierarchy of failure rates: overall, per address pattern (``form``), per top-level domain (``ending``)
within the pattern, and per domain within that. Each rate is smoothed towards its parent, so a domain seen twice
barely moves the estimate and one seen thousands of times dominates it. The model is a table of counts, so it
scales to any number of domains and is easy to inspect.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    regexp_replace,
    substring_index,
)

from doorknock.functions.keys import address_key, has_address, mail_domain
from doorknock.functions.times import timestamp_literal
from doorknock.operators.joins import join_lookup
from doorknock.operators.outcomes import HTTP_ACCEPTED

LEVELS = ("form", "ending", "domain")
# Smoothing strength: the parent level's rate counts as this many observations.
PRIOR_WEIGHT = 5.0
RISK_DIGITS = 5


def label_first_outcomes(recipients: DataFrame, responses: DataFrame) -> DataFrame:
    """Return recipients that have an address, with their first response's ``answered_at`` and ``label`` (1: failed)."""
    first_responses = responses.groupBy("recipient_id").agg(
        F.min("responded_at").alias("answered_at"),
        expr(
            f"int(min_by(status_code, (responded_at, response_id)) != {HTTP_ACCEPTED}) AS label"
        ),
    )
    with_address = recipients.filter(has_address()).select(
        "recipient_id", "email", "queued_at"
    )
    return with_address.join(first_responses, "recipient_id", "left")


def fit(outcomes: DataFrame, cutoff: datetime) -> DataFrame:
    """Fit the model by counting attempts and failures before the cutoff at each ``depth`` of the hierarchy."""
    training_outcomes = outcomes.filter(
        (col("queued_at") < timestamp_literal(cutoff))
        & (col("answered_at") < timestamp_literal(cutoff))
    )
    depth_expr = " + ".join(f"(1 - grouping({level}))" for level in LEVELS)
    return (
        _extract_address_features(training_outcomes)
        .rollup(*LEVELS)
        .agg(
            expr(depth_expr).alias("depth"),
            count("*").alias("n_attempts"),
            F.sum("label").alias("n_failed"),
        )
    )


def score(recipients: DataFrame, model: DataFrame) -> DataFrame:
    """Add the failure ``risk`` of each recipient's ``email``."""
    overall_rate = (
        model.filter("depth = 0")
        .selectExpr("max((n_failed + 1) / (n_attempts + 2))")
        .scalar()
    )
    scored = _extract_address_features(recipients).withColumn(
        "risk", coalesce(overall_rate, lit(0.5))
    )
    smoothed_risk = expr(
        f"coalesce((n_failed + {PRIOR_WEIGHT}D * risk) / (n_attempts + {PRIOR_WEIGHT}D), risk)"
    )
    for depth in range(1, len(LEVELS) + 1):
        counts = model.filter(col("depth") == depth).select(
            *LEVELS[:depth], "n_attempts", "n_failed"
        )
        scored = (
            join_lookup(scored, counts, LEVELS[:depth])
            .withColumn("risk", smoothed_risk)
            .drop("n_attempts", "n_failed")
        )
    return scored.select(
        *recipients.columns, F.round("risk", RISK_DIGITS).alias("risk")
    )


def area_under_curve(scored: DataFrame) -> float | None:
    """Return the ROC AUC of the labelled rows, counting ties as half, or None unless both classes are present.

    Risks are rounded to five decimals, so at most 100,001 rows are collected to the driver.
    """
    counts_by_risk = (
        scored.filter("label IS NOT NULL")
        .groupBy("risk")
        .agg(F.sum("label"), count("*"))
    )
    concordant_pairs = n_failed = n_accepted = 0
    for _, failure_count, row_count in sorted(counts_by_risk.collect()):
        concordant_pairs += failure_count * (
            n_accepted + (row_count - failure_count) / 2
        )
        n_failed += failure_count
        n_accepted += row_count - failure_count
    return (
        concordant_pairs / (n_failed * n_accepted) if n_failed and n_accepted else None
    )


def _extract_address_features(recipients: DataFrame) -> DataFrame:
    """Add the ``LEVELS`` columns. ``form`` masks each token as 'a': 'a@a' if well formed, else e.g. 'a@a; a@a'."""
    address_pattern = regexp_replace(address_key(), r"[\p{L}\p{M}\p{N}._+'-]+", "a")
    with_features = recipients.withColumns(
        {"form": address_pattern, "domain": mail_domain()}
    )
    return with_features.withColumn("ending", substring_index("domain", ".", -1))
