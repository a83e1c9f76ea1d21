"""Test that each job with reference SQL returns the same rows, column names and types as that query."""

import pyarrow as pa
import pytest

from doorknock.jobs import JOBS
from tests.support import assert_same_rows, rows, run_sql, get_job_sql


def shape(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


@pytest.mark.parametrize("name", [name for name in JOBS if get_job_sql(name)])
def test_job_matches_reference_sql(spark, data_dir, name):
    actual = JOBS[name](spark, data_dir).toArrow()
    expected = run_sql(data_dir, get_job_sql(name))
    assert expected.num_rows > 0
    assert shape(actual) == shape(expected)
    assert_same_rows(rows(actual), rows(expected))
