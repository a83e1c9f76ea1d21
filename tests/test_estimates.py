"""Tests that sketch estimates stay within their documented error bounds."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

from doorknock.plans import estimates
from doorknock.plans.shared_sql import MAILINGS
from tests.brute_force import address_key, eligible_by_segment
from tests.support import read_table_records, rows, run_sql


def assert_close(estimate: int, values) -> None:
    exact = len(set(values))
    assert abs(estimate - exact) <= max(2, 0.05 * exact)


def assert_frequent_domains(spark, data_dir: str) -> None:
    keys = [
        address_key(contact["email"])
        for contact in read_table_records(data_dir, "contacts")
    ]
    exact = Counter(key.rsplit("@", 1)[1] for key in keys if key)
    total = exact.total()
    actual = rows(estimates.approx_frequent_domains(spark, data_dir))
    assert {domain for domain, _, _ in actual} >= {
        domain for domain, n in exact.items() if n >= 0.005 * total
    }
    for domain, estimate, n_total in actual:
        assert (
            n_total == total
            and exact[domain] >= 0.004 * total
            and abs(estimate - exact[domain]) <= 0.001 * total
        )


def test_segment_reach(spark, data_dir):
    segments = eligible_by_segment(data_dir)
    segments[-1] = list({match for matches in segments.values() for match in matches})
    term_counts = Counter(
        term["axis"] for term in read_table_records(data_dir, "campaign_terms")
    )
    reach = rows(estimates.approx_segment_reach(spark, data_dir))
    assert [row[0] for row in reach] == list(
        range(-1, term_counts["location"] * term_counts["category"])
    )
    for segment_id, n_contacts, estimate in reach:
        assert n_contacts == len(segments[segment_id])
        assert_close(estimate, (key for _, key in segments[segment_id]))


def test_rolling_reach(spark, data_dir):
    mailings = rows(
        run_sql(
            data_dir,
            f"WITH {MAILINGS} SELECT timezone('UTC', responded_at)::DATE, email_key FROM mailings",
        )
    )
    reach = rows(estimates.approx_rolling_reach(spark, data_dir))
    assert {day: n for day, n, *_ in reach} == Counter(day for day, _ in mailings)
    for window_end, _, *window_estimates in reach:
        for estimate, n_days in zip(window_estimates, (1, 30, math.inf), strict=True):
            assert_close(
                estimate,
                (key for day, key in mailings if 0 <= (window_end - day).days < n_days),
            )


def test_frequent_domains(spark, data_dir):
    assert_frequent_domains(spark, data_dir)


def test_frequent_domains_when_cardinality_exceeds_sketch_capacity(spark, tables):
    def make_domain(i: int) -> str:
        return (
            "just.in"
            if i % 200 == 0
            else "just.out" if i % 251 == 1 else f"rare{i}.test"
        )

    for start in range(0, 200_000, 50_000):
        tables.add_rows(
            "contacts",
            "row_id email",
            [(i, f"a@{make_domain(i)}") for i in range(start, start + 50_000)],
        )
    assert_frequent_domains(spark, tables.path)


def test_response_delay(spark, data_dir):
    responses = sorted(
        read_table_records(data_dir, "responses"),
        key=lambda response: response["responded_at"],
        reverse=True,
    )
    first_response_at = {
        response["recipient_id"]: response["responded_at"] for response in responses
    }
    delays_by_week = defaultdict(list)
    for recipient in read_table_records(data_dir, "recipients"):
        if (
            address_key(recipient["email"])
            and recipient["recipient_id"] in first_response_at
        ):
            queued_at = recipient["queued_at"]
            delay = first_response_at[recipient["recipient_id"]] - queued_at
            delays_by_week[queued_at.date() - timedelta(queued_at.weekday())].append(
                delay.total_seconds()
            )
    actual = rows(estimates.approx_response_delay(spark, data_dir))
    assert {week: n for week, n, *_ in actual} == {
        week: len(delays) for week, delays in delays_by_week.items()
    }
    for week, n, *quantiles in actual:
        delays = sorted(delays_by_week[week])
        for q, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            low = max(1, math.floor((q - 0.005) * n))
            high = min(n, math.ceil((q + 0.005) * n))
            assert delays[low - 1] <= estimate <= delays[high - 1]
