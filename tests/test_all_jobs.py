"""Test empty input handling, query plans and CLI options across jobs."""

import inspect
import re

import pytest

from doorknock.cli import build_parser, main
from doorknock.jobs import JOBS
from doorknock.functions.markup import HtmlField
from doorknock.operators.page_layout import PageLayout
from tests.support import at, get_query_plan, rows

EMPTY_INPUT_ROW_COUNTS = {
    "contact_quality_profile": 8,
    "approx_segment_reach": 1,
    "coverage_cube": 1,
}


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_input_and_avoids_cross_joins_and_row_udfs(
    spark, tables, written_plans, name
):
    result_df = JOBS[name](spark, tables.path)
    for plan in [*written_plans, get_query_plan(result_df)]:
        assert not re.search(
            "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
        )
    assert len(rows(result_df)) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


@pytest.mark.parametrize(
    "name", ["extract_listings", "route_agreement", "listing_history", "search_cover"]
)
def test_pages_and_panels_are_parsed_once(spark, tables, written_plans, name):
    plans = get_query_plan(JOBS[name](spark, tables.path)) + "".join(written_plans)
    assert plans.count("APP_INITIALIZATION_STATE") == 1
    assert len(re.findall(r"^\(\d+\) ArrowEvalPython", plans, re.MULTILINE)) == 2


def test_matching_prunes_columns_and_avoids_shuffles_and_python_udfs(
    spark, sample_data
):
    plan = get_query_plan(JOBS["match_segments"](spark, sample_data))
    assert "ReadSchema: struct<row_id:bigint,category:string,location:string>" in plan
    assert not re.search("Exchange|Join|Python|Arrow", plan)


def test_email_filter_is_pushed_down(spark, sample_data):
    assert "StringContains(email,@)" in get_query_plan(
        JOBS["first_per_segment"](spark, sample_data)
    )


def test_embedded_state_is_parsed_without_python_udfs(spark, sample_data):
    assert not re.search(
        "Python|Arrow", get_query_plan(JOBS["listings_from_state"](spark, sample_data))
    )


def test_every_job_has_cli_command_with_matching_defaults():
    parser = build_parser()
    for name, job in JOBS.items():
        options = vars(parser.parse_args([name, "tables"]))
        assert options == {
            "job": name,
            "data_dir": "tables",
            "save": None,
            **(job.__kwdefaults__ or {}),
        }
        assert list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]


def test_cli_forwards_options_to_job(spark, awkward_data, output):
    options = [
        "--locations",
        "weirs",
        "varnholt",
        "--categories",
        "arts",
        "--limit",
        "1",
        "--start",
        "2025-03-03",
    ]
    main(
        [
            "plan_campaign",
            awkward_data,
            *options,
            "--letter",
            '{"subject": "Hello"}',
            "--save",
            output,
        ]
    )
    assert rows(spark.read.parquet(output), "segment_id not_before") == [
        (0, at(0)),
        (1, at(120)),
    ]


def test_cli_parses_page_layout_from_json():
    overrides = '{"result_paths": ["$[1]"], "phone_button": ["span", "class", "tel"]}'
    layout = (
        build_parser()
        .parse_args(["extract_listings", "tables", "--layout", overrides])
        .layout
    )
    assert layout == PageLayout(
        result_paths=("$[1]",), phone_button=HtmlField("span", "class", "tel")
    )
