"""Shared test helpers for comparing results and writing small tables."""

import io
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame

from peakcast.schemas import TABLE_SCHEMAS
from peakcast.session import ddl_to_arrow_schema

START = datetime(2024, 1, 1)


def minute(offset: float) -> datetime:
    """Return the timestamp ``offset`` minutes after ``START``."""
    return START + timedelta(minutes=offset)


def time_tag(offset: float) -> str:
    """Format ``minute(offset)`` as a feed time tag."""
    return f"{minute(offset):%Y-%m-%dT%H:%M:%SZ}"


def feature_row(
    sensor_id: int, time: datetime, flux: float = 1.0, label: float | None = 2.0
) -> tuple:
    """Build a feature table row with all remaining features set to 1."""
    return (sensor_id, time, flux, label, *[1.0] * 9, 1)


def archive_rows(
    flux_by_minute: dict[int, float | None], sensor_id: int = 1
) -> list[tuple]:
    """Build unflagged archive records from the scaled flux for each minute."""
    return [
        (offset, sensor_id, minute(offset), flux and flux / 1e6, 0.0, 0.0)
        for offset, flux in flux_by_minute.items()
    ]


def feed_rows(pulls: list[tuple[int, int, dict[float, float | None]]]) -> list[tuple]:
    """Build forecast-channel feed records from ``(sensor ID, fetch minute, scaled flux by minute)`` pulls."""
    records = (
        (
            pull_id,
            sensor_id,
            minute(fetch_minute),
            time_tag(offset),
            flux and flux / 1e6,
            "0.1-0.8nm",
        )
        for pull_id, (sensor_id, fetch_minute, flux_by_minute) in enumerate(pulls)
        for offset, flux in flux_by_minute.items()
    )
    return [(record_id, *record) for record_id, record in enumerate(records)]


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def with_row_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a pass-through DataFrame and an accumulator that counts its rows as Spark computes them."""
    row_counter = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_counter.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), row_counter


def to_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    arrow_schema = ddl_to_arrow_schema(schema)
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def write_tables(output_dir: Path, **tables: list[tuple]) -> str:
    """Write the tables as Parquet and return the directory path. Omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@contextmanager
def run_queries_concurrently(
    spark, queries: Iterable[Callable], data_dir: str
) -> Iterator[dict[Callable, Future]]:
    """Yield Arrow table futures keyed by query. Queries run concurrently because one alone leaves most cores idle."""
    with ThreadPoolExecutor(5) as pool:
        submit_query = partial(
            pool.submit, lambda query: query(spark, data_dir).toArrow()
        )
        yield {query: submit_query(query) for query in dict.fromkeys(queries)}
        pool.shutdown(cancel_futures=True)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns and rows match, ignoring row order. Floats may differ by ``tolerance``."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        assert (
            actual_col.type == expected_col.type
        ), f"{name} is {actual_col.type}, expected {expected_col.type}"
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"{name} has nulls in other rows"
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                tolerance,
                tolerance,
                err_msg=name,
            )
        else:
            np.testing.assert_array_equal(
                actual_col.drop_null().to_numpy(),
                expected_col.drop_null().to_numpy(),
                err_msg=name,
            )


def _sort_table(table: pa.Table) -> pa.Table:
    sortable_table = pa.table(
        {
            name: (
                pa.array(map(repr, column.to_pylist()), pa.string())
                if pa.types.is_nested(column.type)
                else column
            )
            for name, column in zip(table.column_names, table.columns, strict=True)
        }
    )
    sort_keys = sorted(
        sortable_table.column_names,
        key=lambda name: pa.types.is_floating(sortable_table[name].type),
    )
    return sortable_table.sort_by([(name, "ascending") for name in sort_keys])
