"""Helpers for building small test tables and comparing results regardless of row order."""

from collections.abc import Iterable, Sequence
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from broadsheet.sources.filesystem import Folder
from broadsheet.sources.tables import SCHEMAS, table_path


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()), key=lambda row: [(v is None, v) for v in row]
    )


def write_table(data_dir: Path, name: str, rows: Iterable[Sequence]) -> str:
    path = table_path(str(data_dir), name)
    pq.write_table(make_arrow_table(rows, SCHEMAS[name]), path)
    return path


@contextmanager
def stop_before_completing(
    output: str, after: int = 0, raises: type = InterruptedError
):
    """Fail the job just before it commits a version of ``output``, following ``after`` commits."""
    original_write_note = Folder.write_note
    commit_counter = count()

    def write_or_fail(folder: Folder, *args) -> None:
        if folder.path.endswith(f"/{output}") and next(commit_counter) >= after:
            raise InterruptedError("stopped for the test")
        original_write_note(folder, *args)

    with patch.object(Folder, "write_note", write_or_fail):
        with pytest.raises(raises, match="stopped for the test"):
            yield


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: pa.Table, tolerance=1e-9
) -> None:
    """Assert that both tables have the same columns and rows, ignoring row order.

    Floats may differ by ``tolerance``, and vectors by ``tolerance * max(norm, 1)``.
    """
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    if actual.num_rows == 0:
        return
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    scalar_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(field.name, "ascending") for field in scalar_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col,
                expected_col.cast(actual_col.type),
                0,
                tolerance,
                err_msg=name,
            )
        elif pa.types.is_list(actual_col.type) and pa.types.is_floating(
            actual_col.type.value_type
        ):
            actual_col, expected_col = (
                pc.list_flatten(v).to_numpy().reshape(len(v), -1)
                for v in (actual_col, expected_col)
            )
            max_error = tolerance * np.maximum(np.linalg.norm(expected_col, axis=1), 1)
            assert (
                np.linalg.norm(actual_col - expected_col, axis=1) / max_error
            ).max() <= 1, name
        else:
            pairs = zip(actual_col.to_pylist(), expected_col.to_pylist())
            differences = (
                []
                if actual_col.equals(expected_col)
                else [(a, b) for a, b in pairs if a != b]
            )
            assert (
                not differences
            ), f"{name}: {len(differences)} differ, first {differences[0]}"
