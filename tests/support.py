"""Helpers for building input tables and comparing results."""

import json
import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from statistics import fmean

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from msgscan.sources.tables import SCHEMAS


def at(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write one Parquet file with the named table's schema. Columns missing from a row are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
        ),
        path,
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to a data directory and return its path. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        write_rows(
            data_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(data_dir)


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, key: str) -> dict:
    rows = collect_rows(df)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} repeats"
    return rows_by_key


def run_sql(data_dir: str, sql: str) -> list[dict]:
    with duckdb.connect() as conn:
        for table_name in SCHEMAS:
            conn.read_parquet(
                str(Path(data_dir) / f"{table_name}.parquet")
            ).create_view(table_name)
        result = conn.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that columns and rows match, ignoring row order and allowing a tolerance for floating-point sums."""

    def sort_key(row: dict) -> str:
        non_floats = (value for value in row.values() if not isinstance(value, float))
        return repr(
            [
                value.timestamp() if isinstance(value, datetime) else value
                for value in non_floats
            ]
        )

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
                math.isnan(left) and math.isnan(right)
            )
        return type(left) is type(right) and left == right

    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert list(row) == list(
            expected_row
        ), f"columns {list(row)} instead of {list(expected_row)}"
        assert all(
            map(values_match, row.values(), expected_row.values())
        ), f"{row} instead of {expected_row}"


def compute_roc_auc(rows: list[dict], label_col: str) -> float:
    """Return ROC AUC: the fraction of spam/ham pairs that `spam_probability` ranks correctly. Ties count as half."""
    ham, spam = (
        [row["spam_probability"] for row in rows if row[label_col] == label]
        for label in (0, 1)
    )
    return fmean(
        (spam_score > ham_score) + (spam_score == ham_score) / 2
        for spam_score in spam
        for ham_score in ham
    )


def only(directory: Path, pattern: str) -> Path:
    (path,) = directory.glob(pattern)
    return path


def document(directory: Path, name: str) -> dict:
    """Load the timestamped JSON document with the given name. Exactly one file must match."""
    return json.loads(only(directory, f"{name}_2*.json").read_text())


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
