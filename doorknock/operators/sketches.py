"""Single-pass approximate aggregations using mergeable sketches, which shuffle kilobytes per group, not raw values."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    percentile_approx,
    unix_date,
)

from doorknock.functions.keys import has_address, mail_domain
from doorknock.functions.times import seconds_between, utc_day, utc_week

CAMPAIGN_TOTAL_ID = -1

# 2 ** 14 registers give distinct counts a standard error of 0.8%.
HLL_PRECISION = 14
# Quantiles have a relative rank error of at most 1 / 10,000.
QUANTILE_ACCURACY = 10_000
# A frequent-items sketch with n counters has a count error of at most 3.5 / n of the total row count.
_FREQUENT_ITEMS_ERROR = 3.5


def estimate_segment_reach(eligible_contacts: DataFrame, n_segments: int) -> DataFrame:
    """Count eligible contacts and estimate distinct emails, per segment and for the whole campaign."""
    segment_ids = expr(
        f"explode(if(first_match, array(segment_id, {CAMPAIGN_TOTAL_ID}), array(segment_id)))"
    )
    reach = (
        eligible_contacts.select(segment_ids.alias("segment_id"), "email_key")
        .groupBy("segment_id")
        .agg(
            count("*").alias("n_contacts"),
            hll_sketch_estimate(hll_sketch_agg("email_key", HLL_PRECISION)).alias(
                "approx_addresses"
            ),
        )
    )
    segments = eligible_contacts.sparkSession.range(
        CAMPAIGN_TOTAL_ID, n_segments, numPartitions=1
    )
    return (
        segments.selectExpr("int(id) AS segment_id")
        .join(reach, "segment_id", "left")
        .fillna(0)
    )


def estimate_rolling_reach(mailings: DataFrame) -> DataFrame:
    """Estimate the distinct addresses mailed per UTC day, over the trailing 30 days, and cumulatively.

    The windows run over one sketch per calendar day, not over individual mailings.
    """
    daily_sketches = mailings.groupBy(utc_day("responded_at").alias("send_day")).agg(
        count("*").alias("n_mailings"),
        hll_sketch_agg("email_key", HLL_PRECISION).alias("sketch"),
    )
    day_window = Window.orderBy(unix_date("send_day"))
    merged_sketch = hll_union_agg("sketch")
    return daily_sketches.select(
        "send_day",
        "n_mailings",
        hll_sketch_estimate("sketch").alias("approx_day"),
        hll_sketch_estimate(merged_sketch.over(day_window.rangeBetween(-29, 0))).alias(
            "approx_30_days"
        ),
        hll_sketch_estimate(merged_sketch.over(day_window)).alias("approx_to_date"),
    )


def estimate_frequent_domains(
    contacts: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Return every email domain used by at least ``min_share`` of the contacts that have an email.

    Domains below 80% of that share are never returned. The count error is at most a tenth of that share.
    """
    tolerance = min_share / 10
    cutoff = min_share - tolerance
    n_reported = int(1 / (cutoff - tolerance)) + 1
    n_tracked = int(_FREQUENT_ITEMS_ERROR / tolerance) + 1
    domains = contacts.filter(has_address()).select(mail_domain().alias("domain"))
    summary = domains.selectExpr(
        f"approx_top_k(domain, {n_reported}, {n_tracked}) AS top", "count(*) AS n_total"
    )
    return summary.select(
        inline("top").alias("mail_domain", "approx_contacts"), "n_total"
    ).filter(col("approx_contacts") >= col("n_total") * cutoff)


def estimate_response_delay(recipients: DataFrame, responses: DataFrame) -> DataFrame:
    """Estimate quantiles of the seconds from queueing to a message's first attempt, grouped by the week queued."""
    first_attempts = responses.groupBy("recipient_id").agg(
        F.min("responded_at").alias("first_at")
    )
    quantiles = percentile_approx(
        seconds_between("queued_at", "first_at"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY
    )
    return (
        recipients.filter(has_address())
        .join(first_attempts, "recipient_id")
        .groupBy(utc_week("queued_at").alias("week_start"))
        .agg(count("*").alias("n_messages"), quantiles.alias("q"))
        .selectExpr(
            "week_start",
            "n_messages",
            "q[0] AS p50_s",
            "q[1] AS p90_s",
            "q[2] AS p99_s",
        )
    )
