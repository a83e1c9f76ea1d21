"""Test mixture targets against a reference implementation, and the resulting document copy counts."""

import math
from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from doorknock.llm.jobs import mix_documents
from doorknock.llm.mixing import (
    MixtureConfig,
    count_copies,
    mix_sources,
    plan_mixture,
    word_count,
)
from doorknock.workspace import create_settings_table
from tests.llm.corpus import (
    assert_conflicting_columns_unchanged,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, read_table_records, rows


def compute_expected_targets(sizes: dict) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, targets, remaining = (
        {name: i % 3 + 1 for i, name in enumerate(names)},
        {},
        sum(sizes.values()),
    )
    while capped := [
        name
        for name in weights
        if remaining * weights[name] / sum(weights.values()) > 3 * sizes[name]
    ]:
        for name in capped:
            targets[name] = 3 * sizes[name]
            remaining -= targets[name]
            del weights[name]
    return targets | {
        name: remaining * weight / sum(weights.values())
        for name, weight in weights.items()
    }


def test_redistributes_targets_and_samples_documents_at_source_rate(spark, corpus_dir):
    records = read_table_records(corpus_dir, "documents")
    docs = [
        (doc["doc_id"], doc["source"], len((doc["text"] or "").encode().split()))
        for doc in records
    ]
    sizes = {
        name: sum(size for _, source, size in docs if source == name)
        for name in {doc[1] for doc in docs}
    }
    mixed = mix_documents(spark, corpus_dir).toArrow()
    targets = compute_expected_targets(sizes)
    assert_same_rows(
        rows(mixed, "doc_id source size source_size"),
        [(*doc, sizes[doc[1]]) for doc in docs],
    )
    for source, size, target, sampled_size in rows(mixed, "source size target taken"):
        rate = targets[source] / max(sizes[source], 1)
        assert target == pytest.approx(targets[source])
        assert (
            sampled_size in (size * math.floor(rate), size * math.ceil(rate))
            and sampled_size <= 3 * size
        )


@pytest.mark.parametrize(
    ("sources", "share", "targets"),
    [
        ([(1, 5.0), (30, 1.0), (100, 1.0), (869, 1.0)], 1, [3, 90, 300, 607]),
        ([(10, 1.0), (20, 1.0)], 5, [30, 60]),
        ([(0, 9.0), (10, None), (10, -1.0), (20, 1.0)], 1, [0, 0, 0, 40]),
    ],
)
def test_caps_cascade_and_ineligible_sources_get_zero_target(
    spark, sources, share, targets
):
    records = [(str(i), *source) for i, source in enumerate(sources)]
    plan = plan_mixture(
        create_settings_table(
            spark, records, "source string, source_size bigint, weight double"
        ),
        share,
    )
    assert [target for _, target in rows(plan, "source target")] == pytest.approx(
        targets
    )


def test_mixture_approximates_targets_and_is_deterministic(spark):
    docs = spark.range(12_000).selectExpr(
        "id AS doc_id", "'a b' AS text", "string(least(id % 4, 2)) AS source"
    )
    plan = MixtureConfig(weights=(1, 6, 3)).plan(docs, word_count())
    mixed = rows(mix_sources(docs, plan))
    counts = Counter(source for _, _, source in mixed)
    assert {source: 2 * n for source, n in counts.items()} == pytest.approx(
        dict(rows(plan, "source target")), rel=0.06
    )
    assert Counter(doc_id for doc_id, _, _ in mixed) == Counter(
        dict(rows(count_copies(docs, plan), "doc_id copies"))
    )
    assert (
        rows(mix_sources(docs.repartition(5), plan))
        == mixed
        != rows(mix_sources(docs, plan, seed=1))
    )


def test_copy_count_uses_seeded_stochastic_rounding(spark):
    def expected_copies(doc_id: int, rate: float) -> int:
        state = xxh64_intdigest(b"mix 5", 42)
        text_hash = xxh64_intdigest(b"text %d" % doc_id, 42)
        for value in (doc_id, text_hash):
            state = xxh64_intdigest(value.to_bytes(8, "little"), state)
        return math.floor(rate) + ((state >> 11) / 2**53 < rate % 1)

    docs = spark.range(600).selectExpr(
        "id AS doc_id", "'text ' || id AS text", "string(id % 3) AS source"
    )
    copies_df = count_copies(
        docs, MixtureConfig(weights=(1, 2, 9)).plan(docs, word_count()), seed=5
    )
    assert rows(copies_df, "doc_id copies") == [
        (i, expected_copies(i, (0.25, 0.5, 2.25)[i % 3])) for i in range(600)
    ]


def test_mixture_preserves_columns_and_excludes_unplanned_sources(spark):
    docs = spark.range(4).selectExpr(
        "id AS doc_id", "'a' AS text", "string(id) AS source", "'mine' AS copies"
    )
    plan = MixtureConfig(weights=(1,), share=2).plan(
        with_conflicting_columns(docs.filter("id < 2")), word_count()
    )
    mixed = mix_sources(with_conflicting_columns(docs), plan)
    assert rows(mixed, "doc_id copies") == [
        (0, "mine"),
        (0, "mine"),
        (1, "mine"),
        (1, "mine"),
    ]
    assert_conflicting_columns_unchanged(mixed)
