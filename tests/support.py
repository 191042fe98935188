"""Helpers shared by the tests."""

import os
from collections import Counter
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def sample_dir(name: str) -> str:
    """Return the path of the named sample dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def write_parquet(path: Path, rows: Iterable[tuple], schema: str) -> None:
    """Write rows to a single Parquet file."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), path)


def run_sql(data_dir: str, query: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query on the Parquet tables in ``data_dir`` and return its schema and rows."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = conn.sql(query)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def sql_rows(data_dir: str, query: str) -> list[tuple]:
    """Return only the rows from :func:`run_sql`."""
    return run_sql(data_dir, query)[1]


def _sorted(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: repr([v for v in row if type(v) is not float])
    )


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that ``df`` has exactly the expected rows, in any order, with a float tolerance."""
    actual = _sorted(df.collect())
    expected = _sorted(expected)
    for row, exp_row in zip(actual, expected):
        if row != exp_row:
            assert row == tuple(
                pytest.approx(v, 1e-9) if type(v) is float else v for v in exp_row
            )
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that ``df`` matches the column names, types and rows of a DuckDB query."""
    dtypes, rows = run_sql(data_dir, query)
    assert df.dtypes == dtypes
    assert_rows(df, rows)


def evaluate(
    spark: SparkSession,
    column_fn: Callable,
    values: Iterable,
    data_type: str = "string",
) -> list:
    """Apply ``column_fn`` to a column of ``values`` and collect the results."""
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(df.value)).collect()]


def physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan of ``df`` as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def label_set(labels: str) -> set[str]:
    """Parse semicolon-delimited labels, such as ``food;water``, into a set."""
    return set(labels.split(";")) if labels else set()


def micro_f1(pairs: Iterable[tuple[set, set]]) -> float:
    """Compute micro F1 over (true, predicted) label sets."""
    pairs = list(pairs)
    tp = sum(len(truth & predicted) for truth, predicted in pairs)
    return (
        2 * tp / max(sum(len(truth) + len(predicted) for truth, predicted in pairs), 1)
    )


def majority_f1(train: list[set], test: list[set]) -> float:
    """Compute baseline micro F1 on ``test``, predicting the labels in over half of ``train``."""
    counts = Counter(label for labels in train for label in labels)
    majority = {label for label, count in counts.items() if 2 * count > len(train)}
    return micro_f1((labels, majority) for labels in test)
