"""Test invariants shared by all corpus jobs, and the pipeline that chains five of the operators."""

import re
from collections import Counter

import pytest

import corpus_pipeline
from doorknock.cli import main
from doorknock.jobs import discover_jobs
from doorknock.llm import jobs
from doorknock.llm.documents import read_corpus_table
from doorknock.workspace import materialize, path_exists
from tests.llm.corpus import (
    INSULTS,
    assert_conflicting_columns_unchanged,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, get_query_plan, rows

JOBS = discover_jobs(jobs)
JOBS_WITHOUT_PYTHON_UDFS = {
    "report_licenses",
    "shard_documents",
    "mix_documents",
    "report_personal_data",
}
NON_DOCUMENT_LEVEL_JOBS = {"group_spellings", "report_shared_prefixes"}


@pytest.mark.parametrize("name", JOBS)
def test_empty_input_returns_no_rows_and_plans_avoid_cross_joins(
    spark, folder, written_plans, name
):
    result_df = JOBS[name](spark, write_corpus(folder))
    plans = "".join(written_plans) + get_query_plan(result_df)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plans
    )
    assert bool(re.search("Python|Arrow|Pandas|RDD", plans)) == (
        name not in JOBS_WITHOUT_PYTHON_UDFS
    )
    assert rows(result_df) == []


@pytest.mark.parametrize(
    "name", [name for name in JOBS if name not in NON_DOCUMENT_LEVEL_JOBS]
)
def test_all_null_row_produces_output_row(spark, folder, name):
    null_rows = [(None,)]
    data_dir = write_corpus(
        folder,
        documents=[*null_rows, (0,)],
        pages=null_rows * 2,
        labels=[(0, 0)],
        benchmark=[(1, "a")],
    )
    assert len(rows(JOBS[name](spark, data_dir))) == 2


@pytest.mark.parametrize("name", ["judge_repetition", "count_document_tokens"])
def test_python_udf_is_evaluated_once(spark, sample_data, name):
    plan = get_query_plan(JOBS[name](spark, sample_data))
    assert (
        plan.count("measured(") == 1
        and "ReadSchema: struct<doc_id:bigint,text:string>" in plan
    )


def test_cli_runs_corpus_jobs(spark, odd_corpus, output):
    main(
        [
            "judge_repetition",
            odd_corpus,
            "--rules",
            '{"min_words": 1}',
            "--save",
            output,
        ],
        JOBS,
    )
    assert rows(spark.read.parquet(output).where("doc_id = 3"), "kept") == [(True,)]


def test_pipeline_applies_every_stage_and_preserves_columns(spark, odd_corpus):
    stage_dfs = [
        with_conflicting_columns(read_corpus_table(spark, odd_corpus, "documents"))
    ]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], odd_corpus)))
    assert [df.columns for df in stage_dfs[1:]] == [stage_dfs[0].columns] * 4 + [
        [*stage_dfs[0].columns, "shard", "slot"]
    ]
    assert_conflicting_columns_unchanged(stage_dfs[-1])
    raw, non_toxic, deduplicated, decontaminated, mixed, sharded = (
        rows(df, "doc_id text") for df in stage_dfs
    )

    assert_same_rows(
        non_toxic,
        [doc for doc in raw if not set(INSULTS) & set((doc[1] or "").split())],
    )
    assert set(deduplicated) <= set(non_toxic) and len(
        {text for _, text in deduplicated}
    ) == len(deduplicated)
    assert (
        sum((text or "").startswith(generate_text(3, 900)) for _, text in deduplicated)
        == 1
    )
    assert {text for _, text in decontaminated} >= {
        generate_text(seed, 80) for seed in range(10, 70)
    }
    assert set(decontaminated) < set(deduplicated) and not any(
        generate_text(1, 10) in (text or "") for _, text in decontaminated
    )
    assert set(mixed) < set(decontaminated) and 1 < max(Counter(mixed).values()) <= 3
    assert sharded == mixed
    assert rows(corpus_pipeline.run(spark, odd_corpus), "doc_id shard slot") == rows(
        stage_dfs[-1], "doc_id shard slot"
    )


def test_pipeline_deletes_intermediate_results_but_keeps_input(
    spark, odd_corpus, monkeypatch
):
    input_files = []

    def passthrough_stage(spark, docs_df, data_dir):
        input_files.append(docs_df.inputFiles()[0])
        return docs_df

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, passthrough_stage) for name, _ in corpus_pipeline.STAGES],
    )
    result_df = corpus_pipeline.run(spark, odd_corpus)
    assert [path_exists(spark, path) for path in input_files] == [
        True,
        False,
        False,
        False,
        True,
    ]
    assert (
        result_df.count() == read_corpus_table(spark, odd_corpus, "documents").count()
    )


def test_pipeline_returns_no_rows_for_empty_corpus(spark, folder):
    assert rows(corpus_pipeline.run(spark, write_corpus(folder))) == []
