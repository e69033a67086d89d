"""Tests that every job function with a reference SQL query returns exactly that query's result."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from rollbook.catalog import JobFunction, discover_jobs
from rollbook.errors import NoInput
from tests.comparison import assert_matches_sql


def get_reference_sql(function: JobFunction) -> str | None:
    """Return the query named after the function in its sibling `sql` module, or None if there is none."""
    module_name = f"{function.__module__.rpartition('.')[0]}.sql"
    return (
        getattr(import_module(module_name), function.__name__.upper(), None)
        if find_spec(module_name)
        else None
    )


QUERY_FUNCTIONS = discover_jobs()
FUNCTIONS_WITH_EXPECTED_RESULTS = [
    name for name, function in QUERY_FUNCTIONS.items() if get_reference_sql(function)
]
FILE_DEPENDENT_FUNCTIONS = [
    "assessment_conformance",
    "assessment_inbox_run",
    "unprocessed_assessment_files_read",
]
END_TO_END_JOBS = [
    name
    for name, function in QUERY_FUNCTIONS.items()
    if ".steps." not in function.__module__
]


@pytest.mark.parametrize("name", FUNCTIONS_WITH_EXPECTED_RESULTS)
def test_result_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(
        QUERY_FUNCTIONS[name](spark, data_dir),
        get_reference_sql(QUERY_FUNCTIONS[name]),
        data_dir,
    )


@pytest.mark.parametrize(
    "name", [name for name in END_TO_END_JOBS if name not in FILE_DEPENDENT_FUNCTIONS]
)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert QUERY_FUNCTIONS[name](spark, empty_dir).collect() == []


@pytest.mark.parametrize("name", FILE_DEPENDENT_FUNCTIONS)
def test_assessment_jobs_raise_without_input_files(spark, empty_dir, name):
    with pytest.raises(NoInput):
        QUERY_FUNCTIONS[name](spark, empty_dir)
