"""Jobs that use sketches to estimate reach, frequent domains and response delays."""

from pyspark.sql import DataFrame, SparkSession

from doorknock.operators import sketches
from doorknock.operators.segments import MAX_TERMS
from doorknock.plans.inputs import (
    read_campaign,
    read_mail_log,
    read_mailings,
    read_matches,
)
from doorknock.sources.tables import read_contacts


def approx_segment_reach(
    spark: SparkSession, data_dir: str, *, max_terms: int = MAX_TERMS
) -> DataFrame:
    """Estimate the number of distinct eligible addresses per segment and for the whole campaign (segment id -1)."""
    campaign = read_campaign(spark, data_dir, max_terms=max_terms)
    return sketches.estimate_segment_reach(
        read_matches(spark, data_dir, campaign), campaign.n_segments
    )


def approx_rolling_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, rolling 30-day and cumulative counts of distinct addresses emailed."""
    return sketches.estimate_rolling_reach(read_mailings(spark, data_dir))


def approx_frequent_domains(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.005
) -> DataFrame:
    """Find the heavy hitters among the master list's long-tailed email domains."""
    return sketches.estimate_frequent_domains(read_contacts(spark, data_dir), min_share)


def approx_response_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the delay between queueing a message and its first send attempt, by week."""
    return sketches.estimate_response_delay(*read_mail_log(spark, data_dir))
