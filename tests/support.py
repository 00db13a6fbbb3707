"""Test data builders and assertion helpers."""

from __future__ import annotations

import math
from collections import defaultdict
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest import mock
from urllib.parse import unquote, urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from blotter import schemas
from blotter.sources.files import Folder
from blotter.sources.inputs import INPUT_SCHEMAS, input_path


def parametrize_datasets(*names):
    """Run a test once per named dataset, passed in through the `data` fixture."""
    return pytest.mark.parametrize("data", names, indirect=True)


def to_datetime(value):
    return datetime.fromisoformat(value) if isinstance(value, str) else value


def make_incident(
    crime_id="C1", time="2022-01-15T12:00", crime_type="Shoplifting", **fields
):
    defaults = {
        "category": "Theft",
        "masked_address": "100 Block MAIN ST",
        "coord1": 38.1,
        "coord2": -44.2,
    }
    return {
        "crime_id": crime_id,
        schemas.OFFENSE_TIME: to_datetime(time),
        schemas.CRIME_TYPE: crime_type,
        **defaults,
        **fields,
    }


def update(update_id, change_kind, crime_id, published="2023-04-01", **fields):
    record = (
        {"crime_id": crime_id}
        if change_kind == "withdraw"
        else make_incident(crime_id, **fields)
    )
    return {
        "update_id": update_id,
        "published_at": to_datetime(published),
        "change_kind": change_kind,
        **record,
    }


def make_response(response_id, page_no, body, http_status=200):
    request = {
        "response_id": response_id,
        "page_no": page_no,
        "attempt": 1,
        "fetched_at": to_datetime("2023-04-01"),
    }
    return {**request, "http_status": http_status, "body": body}


def to_arrow_table(records, schema):
    return pa.Table.from_pylist(list(records), to_arrow_schema(schema))


def make_df(spark, records, schema=schemas.INCIDENT):
    """Create a DataFrame from dicts, filling missing fields with null."""
    return spark.createDataFrame(to_arrow_table(records, schema), schema)


def write_data_folder(data_dir, **inputs):
    """Write every input table to `data_dir` as Parquet. Omitted inputs are written as empty tables."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            to_arrow_table(inputs.get(name, []), schema), input_path(data_dir, name)
        )
    return str(data_dir)


def select(data_dir, sql):
    """Run a DuckDB query against the input tables in `data_dir`."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{input_path(data_dir, name)}'")
    return connection.sql(sql)


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that a DataFrame contains exactly the expected tuples, in any order."""

    def sort_key(row):
        return [
            (
                value is None,
                f"{value + 0.0:.9g}" if isinstance(value, float) else repr(value),
            )
            for value in row
        ]

    actual = sorted(map(tuple, actual.collect()), key=sort_key)
    expected = sorted(map(tuple, expected), key=sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_row = [
                (
                    pytest.approx(v, tolerance, tolerance, True)
                    if isinstance(v, float)
                    else v
                )
                for v in expected_row
            ]
            assert list(actual_row) == approx_row


def assert_matches_sql(actual, data_dir, sql):
    expected = select(data_dir, sql)
    assert actual.columns == list(expected.columns)
    assert_same_rows(actual, expected.fetchall())


def physical_plan(df):
    """Return the DataFrame's physical plan as a formatted string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def local_path(uri):
    return Path(unquote(urlparse(uri).path))


def data_files(table):
    return {local_path(uri) for uri in table.read().inputFiles()}


@contextmanager
def stopped_before_commit(table, after=0):
    """Inject and expect a failure between writing and committing `table`, once `after` commits have succeeded."""
    create_text, commits = Folder.create_text, []

    def create_text_or_fail(folder, name, text):
        if folder.uri.startswith(f"{table.location}/"):
            commits.append(name)
            if len(commits) > after:
                raise InterruptedError("stopped by the test")
        create_text(folder, name, text)

    with mock.patch.object(Folder, "create_text", create_text_or_fail):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def distance_metres(first, second):
    """Return the great-circle distance between two incidents, computed from the chord length."""

    def to_unit_vector(record):
        lat = math.radians(record["coord1"])
        lon = math.radians(record["coord2"])
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 6_371_000
        * math.asin(math.dist(to_unit_vector(first), to_unit_vector(second)) / 2)
    )


def find_components_dfs(edges):
    """Find the connected components of a small graph using depth-first search."""
    neighbors = defaultdict(set)
    for a, b in edges:
        neighbors[a].add(b)
        neighbors[b].add(a)
    components = set()
    while neighbors:
        members, stack = set(), [next(iter(neighbors))]
        while stack:
            node = stack.pop()
            members.add(node)
            stack.extend(neighbors.pop(node, ()))
        components.add(frozenset(members))
    return components
