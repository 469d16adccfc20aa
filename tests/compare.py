"""Helpers for comparing results regardless of row order and running DuckDB SQL over a folder of tables."""

import importlib.util
import math
from collections import defaultdict
from pathlib import Path

import duckdb

from escheat.plans.leads_sql import query

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "BLOB": "binary"}


def _order(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _close(one, other):
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def assert_same_rows(actual, expected):
    """Assert that both inputs have the same rows, including duplicates, ignoring order and float rounding."""
    actual, expected = (
        sorted(map(tuple, rows), key=_order) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_sql(folder, sql):
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection.execute(sql)


def get_reference_sql(job):
    """Return the reference SQL for a job, or None if it has none."""
    module_name = f"{job.__module__}_sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), job.__name__.upper(), None
    )


def assert_matches_sql(df, folder, sql):
    """Assert that ``df`` has the same schema and rows as ``sql`` run on the tables in ``folder``. Return the rows."""
    expected = run_sql(folder, sql)
    expected_dtypes = [
        (name, SPARK_TYPES.get(str(dtype), str(dtype).lower()))
        for name, dtype, *_ in expected.description
    ]
    assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
    rows = df.collect()
    assert_same_rows(rows, expected.fetchall())
    return rows


def fetch_sql_rows(folder, select_sql):
    """Run a SELECT against the shared SQL tables and return the rows as dicts."""
    cursor = run_sql(folder, query(select_sql))
    columns = [name for name, *_ in cursor.description]
    return [dict(zip(columns, row)) for row in cursor.fetchall()]


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def least_reachable(nodes, edges):
    """Map each node to the smallest node in its connected component, using depth-first search."""
    adjacency = group_rows([*edges, *((b, a) for a, b in edges)], lambda edge: edge[0])
    component_ids = {}
    for start in sorted(nodes):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in component_ids:
                component_ids[node] = start
                stack += [neighbor for _, neighbor in adjacency[node]]
    return component_ids
