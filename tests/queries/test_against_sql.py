"""Check that each query with a reference SQL statement returns the same rows as that statement in DuckDB."""

from __future__ import annotations

import inspect
import math
from pathlib import Path

import duckdb
import pytest

from foldcraft.queries import (
    evaluation,
    ingestion,
    preparation,
    profiling,
    selection,
    splitting,
    streams,
)
from tests.queries.distorted import write_distorted_tables
from tests.support import QueryResults

REFERENCE_SQL = {
    query: getattr(module, f"{name.upper()}_SQL")
    for module in (
        ingestion,
        profiling,
        splitting,
        preparation,
        selection,
        evaluation,
        streams,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and hasattr(module, f"{name.upper()}_SQL")
}


@pytest.fixture(scope="module", params=["given", "distorted"])
def tables(request, data_dir, tmp_path_factory) -> str:
    return (
        data_dir
        if request.param == "given"
        else write_distorted_tables(data_dir, tmp_path_factory.mktemp("tables"))
    )


@pytest.fixture(scope="module")
def results(spark, tables):
    return QueryResults(spark, tables, list(REFERENCE_SQL))


@pytest.fixture(scope="module")
def database(tables):
    with duckdb.connect() as connection:
        for path in Path(tables).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        yield connection


def exact_part(row: tuple) -> list[str]:
    return [
        str(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]


def agree(found, expected) -> bool:
    if isinstance(found, float) and expected is not None:
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-12)
    return found == expected


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(query, results, database):
    table = results.arrow(query)
    cursor = database.execute(REFERENCE_SQL[query])
    assert table.column_names == [column[0] for column in cursor.description]
    expected = sorted(cursor.fetchall(), key=exact_part)
    actual = sorted(
        zip(*(column.to_pylist() for column in table.columns)), key=exact_part
    )
    assert len(actual) == len(expected) > 0
    assert [pair for pair in zip(actual, expected) if not all(map(agree, *pair))][
        :3
    ] == []
