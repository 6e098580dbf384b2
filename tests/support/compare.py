"""Helpers for comparing results, ignoring row order and allowing a floating-point tolerance."""

import json
import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import UTC, datetime
from io import StringIO
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema


def _plain(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, converting timezone-aware timestamps to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        tuple(map(_plain, row))
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]


def _mask_floats(value):
    if isinstance(value, list | tuple):
        return [_mask_floats(item) for item in value]
    return None if isinstance(value, float) else value


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[tuple],
    expected: Iterable[tuple],
    tolerance: float = 1e-9,
) -> None:
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    actual, expected = (
        sorted(rows, key=lambda row: repr(_mask_floats(row)))
        for rows in (actual, expected)
    )
    differences = [
        pair for pair in zip(actual, expected) if not _is_close(*pair, tolerance)
    ]
    assert not differences, "{} rows differ; the first is\n{}, not\n{}".format(
        len(differences), *differences[0]
    )
    assert len(actual) == len(expected)


def assert_schema(df: DataFrame, expected_schema: str) -> None:
    assert ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes) == expected_schema


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    assert actual.dtypes == [
        (field.name, field.dataType.simpleString())
        for field in from_arrow_schema(expected.schema)
    ]
    assert_same_rows(actual, collect_rows(expected))


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def read_output_lines(output_dir: Path) -> list[str]:
    return [
        line
        for part_file in sorted(output_dir.rglob("part-*"))
        for line in part_file.read_text("utf-8").split("\n")[:-1]
    ]


def read_output_json(output_dir: Path) -> list[tuple]:
    return [tuple(json.loads(line).values()) for line in read_output_lines(output_dir)]
