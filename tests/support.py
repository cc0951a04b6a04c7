"""Helpers shared by the tests."""

import io
import json
import os
from contextlib import redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from counterflow.functions.counts import READING_SCHEMA

HEADER = "FK_STANDORT,DATUM,VELO_IN,VELO_OUT,FUSS_IN,FUSS_OUT\n"


def data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted ascending with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def run_sql(sql: str, input_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(input_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding."""
    actual, expected = _explode_last_column(actual), _explode_last_column(expected)
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        assert (
            actual[name].is_null().equals(expected[name].is_null())
        ), f"{name} is null in different rows"
    pd.testing.assert_frame_equal(
        actual.to_pandas(), expected.to_pandas(), rtol=1e-9, atol=1e-9
    )
    for field in fields_floats_last:
        assert pa.types.is_floating(field.type) or actual[field.name].equals(
            expected[field.name]
        ), field.name


def _explode_last_column(table: pa.Table) -> pa.Table:
    """Explode a trailing list-of-structs column into one row per struct, with its position in the list."""
    if not pa.types.is_list(table.schema[-1].type):
        return table
    lists = table.column(-1).combine_chunks()
    parent_idx = lists.value_parent_indices().to_numpy()
    exploded = (
        table.remove_column(table.num_columns - 1)
        .take(parent_idx)
        .append_column(table.schema[-1].name, lists.flatten())
    )
    return exploded.flatten().append_column(
        "place", [np.arange(len(parent_idx)) - lists.offsets.to_numpy()[parent_idx]]
    )


def create_readings_df(
    spark: SparkSession, points: list[tuple], file_name: str = "counts"
) -> DataFrame:
    """Create readings in load order from (station_id, ts, bike_in) tuples. Timestamps may be ISO strings."""
    records = [
        (
            row_no,
            file_name,
            station_id,
            at(ts) if isinstance(ts, str) else ts,
            None if bikes is None else float(bikes),
        )
        for row_no, (station_id, ts, bikes) in enumerate(points)
    ]
    padded_records = [(*record, None, None, None) for record in records]
    return create_df(
        spark, padded_records, f"row_no bigint, file_name string, {READING_SCHEMA}"
    )


def create_df(spark: SparkSession, records: list[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame via Arrow so that reading it does not require a Python worker."""
    struct = StructType.fromDDL(schema)
    row_dicts = [dict(zip(struct.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct)), struct
    )


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def list_data_files(directory: Path) -> dict[str, int]:
    """Map the relative path of each non-hidden file under a directory to its modification time."""
    paths = (
        path
        for path in directory.rglob("*")
        if path.is_file() and not path.name.startswith((".", "_"))
    )
    return {str(path.relative_to(directory)): path.stat().st_mtime_ns for path in paths}


def collect_notices(
    directory: Path, *fields: str, topic: str | None = None
) -> list[tuple]:
    """Return the given fields of the notices that jobs wrote to a directory, optionally filtered by topic."""
    notices = (
        json.loads(line)
        for part in directory.glob("notices/*.json")
        for line in part.read_text().splitlines()
    )
    return sorted(
        tuple(map(notice.get, fields))
        for notice in notices
        if topic in (None, notice["topic"])
    )
