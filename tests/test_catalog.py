"""Tests that every query is documented with its actual output schema and handles empty tables."""

import inspect
from pathlib import Path

import pytest

from tallylake.catalog import find_queries

QUERIES = find_queries()


@pytest.fixture(scope="module")
def entries() -> dict[str, str]:
    markdown = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    return {
        entry.split()[0]: " ".join(entry.split())
        for entry in markdown.split("\n### ")[1:]
    }


def test_every_query_is_documented_with_its_docstring_summary(entries):
    assert entries.keys() == QUERIES.keys()
    for name, query in QUERIES.items():
        assert inspect.getdoc(query).splitlines()[0].replace("``", "`") in entries[name]


@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_empty_result_with_documented_schema(
    spark, empty_data, entries, name
):
    result_df = QUERIES[name](spark, empty_data)
    assert result_df.collect() == []
    columns = ", ".join(f"`{column}` {dtype}" for column, dtype in result_df.dtypes)
    assert f"Returns {columns}." in entries[name]
