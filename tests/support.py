"""Test data builders and result comparison helpers. All posts, keywords and accounts here are synthetic."""

from __future__ import annotations

import bz2
import io
import json
import os
import tarfile
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from datetime import datetime
from itertools import count
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
from pyarrow import parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tagtide import schemas
from tagtide.storage.folder import Folder

at = datetime.fromisoformat


def sample_dir(name: str) -> str:
    """Return the directory of the named sample dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def post(
    post_id: int | None, timestamp: str, *keywords: str | None, **overrides: object
) -> dict:
    """Build a post created at the ISO ``timestamp``, by default in English and with no ingestion delay."""
    hashtags = [
        {"indices": [10 * index, 10 * index + 5], "text": text}
        for index, text in enumerate(keywords)
    ]
    return {
        "id": post_id,
        "created_at": f"{at(timestamp):%a %b %d %H:%M:%S} +0000 {at(timestamp).year:04}",
        "lang": "en",
        "entities": {"hashtags": hashtags},
        "user_id": 1,
        "batch_id": 1,
        "received_at": at(timestamp),
        **overrides,
    }


def as_line(row: Mapping) -> str:
    """Serialize a post as a JSON line for a shard."""
    return json.dumps(
        {name: row[name] for name in ("id", "created_at", "lang", "entities")}
    )


def shard(*lines: str) -> bytes:
    """Compress lines into a bzip2 shard."""
    return bz2.compress("".join(f"{line}\n" for line in lines).encode())


def tar(*members: tuple[str, bytes | None]) -> bytes:
    """Build a tar archive from ``(path, content)`` members; ``None`` content creates a directory."""
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode="w") as archive:
        for path, content in members:
            header = tarfile.TarInfo(path)
            header.type, header.size = (
                (tarfile.DIRTYPE, 0)
                if content is None
                else (tarfile.REGTYPE, len(content))
            )
            archive.addfile(header, io.BytesIO(content or b""))
    return buffer.getvalue()


def arrow_table(records: Iterable[Mapping | Sequence], schema: str) -> pa.Table:
    """Build an Arrow table from mappings or sequences. ``schema`` is a DDL string or a dataset table name."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schemas.TABLES.get(schema, schema))
    )
    row_dicts = [
        record if isinstance(record, Mapping) else dict(zip(arrow_schema.names, record))
        for record in records
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def make_df(
    spark: SparkSession, records: Iterable[Mapping | Sequence], schema: str
) -> DataFrame:
    """Build a DataFrame from records. ``schema`` is a DDL string or a dataset table name."""
    return spark.createDataFrame(
        arrow_table(records, schema), schemas.TABLES.get(schema, schema)
    )


def make_counts_df(
    spark: SparkSession, records: Iterable[tuple[str, str, int]]
) -> DataFrame:
    """Build an hourly counts DataFrame from ``(keyword, ISO timestamp, mentions)`` tuples."""
    return make_df(
        spark,
        [(keyword, at(timestamp), n) for keyword, timestamp, n in records],
        schemas.HOURLY_COUNTS,
    )


def write_dataset(folder: Path, **tables: Iterable[Mapping | Sequence]) -> str:
    """Write a Parquet dataset and return its path. Unspecified tables are written empty."""
    for name in schemas.TABLES:
        parquet.write_table(
            arrow_table(tables.get(name, ()), name), folder / f"{name}.parquet"
        )
    return str(folder)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in the dataset."""
    connection = duckdb.connect()
    for name in schemas.TABLES:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as sorted tuples, converting nested lists and structs to tuples."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(
        (
            _normalize_value(list(row))
            for row in zip(*(column.to_pylist() for column in table.columns))
        ),
        key=_sort_key,
    )


def assert_same_rows(
    result: DataFrame | pa.Table, connection: duckdb.DuckDBPyConnection, query: str
) -> None:
    """Assert that a result matches a DuckDB query's schema and rows, comparing floats to nine significant digits."""
    actual = connection.from_arrow(
        result.toArrow() if isinstance(result, DataFrame) else result
    )
    expected = connection.sql(query)
    assert (
        actual.columns == expected.columns
    ), f"{actual.columns} instead of {expected.columns}"
    assert actual.types == expected.types, f"{actual.types} instead of {expected.types}"
    actual, expected = (
        relation.order("ALL").to_arrow_table() for relation in (actual, expected)
    )
    if actual.num_rows != expected.num_rows or not all(
        map(_columns_equal, actual.columns, expected.columns)
    ):
        actual_counts = Counter(rows(actual))
        expected_counts = Counter(rows(expected))
        raise AssertionError(
            f"has {list(actual_counts - expected_counts)[:3]} and lacks {list(expected_counts - actual_counts)[:3]}"
        )


class Stop(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stopping_at(step: int) -> Iterator[SimpleNamespace]:
    """Inject a crash just before the ``step``-th catalogue or report write; ``happened`` records whether it fired."""
    original_write_text = Folder.write_text
    write_counter = count(1)
    outcome = SimpleNamespace(happened=False)

    def write_or_fail(folder: Folder, *args: str) -> None:
        if next(write_counter) == step:
            outcome.happened = True
            raise Stop
        original_write_text(folder, *args)

    with patch.object(Folder, "write_text", write_or_fail), suppress(Stop):
        yield outcome


def solve_page_rank(edges: Sequence[tuple[str, str, int]]) -> dict[str, float]:
    """Compute weighted PageRank by solving its linear system directly."""
    node_index = {
        node: index
        for index, node in enumerate({node for a, b, _ in edges for node in (a, b)})
    }
    weights = np.zeros((len(node_index), len(node_index)))
    for a, b, weight in edges:
        weights[node_index[a], node_index[b]] = weights[
            node_index[b], node_index[a]
        ] = weight
    scores = np.linalg.solve(
        np.eye(len(node_index)) - 0.85 * weights / weights.sum(axis=0),
        np.full(len(node_index), 0.15),
    )
    return dict(zip(node_index, scores))


def data_files(folder: Path) -> dict[str, int]:
    """Map the relative path of each Parquet file under ``folder`` to its modification time."""
    return {
        str(path.relative_to(folder)): path.stat().st_mtime_ns
        for path in folder.rglob("*.parquet")
    }


def physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _normalize_value(value: object) -> object:
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(_normalize_value, value)) if isinstance(value, list) else value


def _sort_key(value: object) -> tuple:
    if value is None:
        return (0,)
    return (1, tuple(map(_sort_key, value)) if isinstance(value, tuple) else value)


def _columns_equal(actual: pa.ChunkedArray, expected: pa.ChunkedArray) -> bool:
    if pa.types.is_floating(actual.type):
        return np.allclose(
            actual.to_numpy(),
            expected.to_numpy(),
            rtol=1e-9,
            atol=1e-12,
            equal_nan=True,
        )
    return actual.equals(expected)
