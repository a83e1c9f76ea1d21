"""Test that shards are balanced, contiguous, stratified by source and deterministic."""

import re
import zlib
from collections import Counter
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, spark_partition_id, struct, xxhash64

from doorknock.llm.documents import identity, seeded_fraction
from doorknock.llm.jobs import shard_documents
from doorknock.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    assert_conflicting_columns_unchanged,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, read_table_records, rows, settings

AQE_DISABLED_CONF = {"spark.sql.adaptive.enabled": "false"}


def make_skewed_docs(spark, n_rows: int = 3000):
    source = "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 7 > 0 THEN string(id % 5) END"
    return spark.range(n_rows).selectExpr(
        "id AS doc_id", "string(id) AS text", f"{source} AS source"
    )


def assert_balanced_and_contiguous(
    assignments: list[tuple[int, int]], n_shards: int
) -> None:
    counts = [sum(shard == i for shard, _ in assignments) for i in range(n_shards)]
    assert max(counts) - min(counts) <= 1
    assert sorted(assignments) == [
        (shard, slot) for shard, count in enumerate(counts) for slot in range(count)
    ]


def test_every_document_gets_one_slot(spark, corpus_dir):
    texts = [
        (doc["doc_id"], (doc["text"] or "").encode())
        for doc in read_table_records(corpus_dir, "documents")
    ]
    sharded = shard_documents(spark, corpus_dir).toArrow()
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "rows", None)
        for doc_id, text in texts
    ]
    assert_same_rows(rows(sharded, "doc_id size text_crc32 law grown_shard"), expected)
    assert_balanced_and_contiguous(rows(sharded, "shard slot"), 24)


def test_assignment_matches_reference_stratified_shuffle(spark):
    docs, fractions = make_skewed_docs(spark, 500), {}
    phase = seeded_fraction("phase", 3, struct("source")).alias("phase")
    hashed = rows(
        docs.select(
            xxhash64(lit("shuffle 3"), identity()).alias("draw"),
            "doc_id",
            "source",
            phase,
        )
    )
    for source, phase in {row[2:] for row in hashed}:
        shuffled = [
            doc_id for _, doc_id, doc_source, _ in hashed if doc_source == source
        ]
        round_robin = [doc_id for bucket in range(7) for doc_id in shuffled[bucket::7]]
        fractions |= {
            doc_id: (rank + phase) / len(round_robin)
            for rank, doc_id in enumerate(round_robin)
        }
    order = sorted(fractions, key=fractions.get)
    shards = [pos * 7 // 500 for pos in range(500)]
    expected = [
        (doc_id, shards[pos], pos - shards.index(shards[pos]))
        for pos, doc_id in enumerate(order)
    ]
    assert_same_rows(
        rows(assign_shards(docs, 7, seed=3), "doc_id shard slot"), expected
    )


def test_shards_preserve_source_proportions(spark):
    with settings(spark, AQE_DISABLED_CONF):
        sharded = assign_shards(make_skewed_docs(spark), 7).toArrow()
    assert_balanced_and_contiguous(rows(sharded, "shard slot"), 7)
    counts = Counter(rows(sharded, "source shard"))
    for (source,), total in Counter(rows(sharded, "source")).items():
        assert all(abs(counts[source, shard] - total / 7) < 2.5 for shard in range(7))


def test_order_depends_on_seed_but_not_partitioning(spark):
    docs = make_skewed_docs(spark, 300).union(make_skewed_docs(spark, 40))
    baseline = rows(assign_shards(docs, 4))
    with settings(spark, AQE_DISABLED_CONF):
        assert rows(assign_shards(docs.repartition(5), 4)) == baseline
    assert rows(assign_shards(docs, 4, seed=1)) != baseline


def test_spreads_duplicate_rows_across_shards(spark):
    duplicated_docs = make_skewed_docs(spark, 600).select("*", explode(lit([1, 2, 3])))
    assert (
        len(set(rows(assign_shards(duplicated_docs, 6), "doc_id shard"))) > 0.98 * 1800
    )


@pytest.mark.parametrize("n_partitions", [1, 16])
def test_hot_source_and_duplicate_rows_do_not_skew_tasks(spark, n_partitions):
    ids = spark.range(8_000, numPartitions=n_partitions)
    docs = ids.selectExpr("id * (id % 2) AS doc_id", "'a' AS text", "'b' AS source")
    with settings(spark, AQE_DISABLED_CONF):
        sharded = assign_shards(docs, 3)
        ranked_files = [
            path
            for path in sharded.inputFiles()
            if "position" in spark.read.parquet(path).columns
        ]
        per_task = rows(
            sharded.groupBy(spark_partition_id()).agg(F.count("slot"), F.max("shard"))
        )
    assert max(spark.read.parquet(path).count() for path in ranked_files) < 2_000
    assert max(n_rows for _, n_rows, _ in per_task) < 2_000


def test_texts_are_shuffled_once(spark, written_plans, capsys):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assign_shards(make_skewed_docs(spark), 4).explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    assert sum("row#" in columns for columns in exchange_inputs) == 1
    assert not any("Exchange" in plan and "row#" in plan for plan in written_plans)


def test_task_retries_do_not_change_assignments(spark):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("loss made up for the test")

    docs = make_skewed_docs(spark, 200)
    assert rows(assign_shards(docs.mapInArrow(fail_once, docs.schema), 5)) == rows(
        assign_shards(docs, 5)
    )


def test_handles_fewer_rows_than_shards_and_conflicting_columns(spark):
    sharded = assign_shards(
        with_conflicting_columns(make_skewed_docs(spark, 3)).withColumn(
            "SHARD", lit("old")
        ),
        24,
    )
    assert_balanced_and_contiguous(rows(sharded, "shard slot"), 24)
    assert_conflicting_columns_unchanged(sharded)


def test_written_shards_hold_consecutive_slots_in_order(spark, output):
    write_shards(
        assign_shards(make_skewed_docs(spark, 100), 2), output, rows_per_file=20
    )
    assert [
        row.slot for row in spark.read.parquet(f"{output}/shard=1/run=1").collect()
    ] == list(range(20, 40))
    assert spark.read.parquet(output).count() == 100


def test_write_preserves_nulls_duplicates_and_existing_run_column(spark, output):
    docs = spark.range(4).selectExpr(
        "bigint(NULL) AS doc_id",
        "string(NULL) AS text",
        "'' AS source",
        "'crawl' AS Run",
    )
    write_shards(assign_shards(docs, 2), output)
    assert (
        rows(spark.read.parquet(output), "doc_id text Run")
        == [(None, None, "crawl")] * 4
    )
    write_shards(assign_shards(docs.limit(0), 2), f"{output}-empty")
    assert not list(Path(f"{output}-empty").glob("shard=*"))
