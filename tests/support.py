"""Test helpers for building small input tables and comparing results."""

import math
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from inventmap import catalog
from inventmap.sources.tables import SCHEMAS
from inventmap.sources.warehouse import Warehouse


class DataFolder:
    """A directory of test input tables. Each ``add`` call appends one Parquet file to simulate an incremental load."""

    def __init__(self, root: Path):
        self.root = root
        self.path = str(root)

    def add(self, table: str, rows: list[dict]) -> "DataFolder":
        table_dir = self.root / f"{table}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
        pq.write_table(
            pa.Table.from_pylist(rows, schema),
            table_dir / f"{len(list(table_dir.iterdir())):04d}.parquet",
        )
        return self


def input_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(data_dir: str, name: str, template: str = "{}") -> pa.Table:
    """Run the named catalog query in DuckDB, substituting it for the ``{}`` placeholder in ``template``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return pa.table(connection.sql(template.format(catalog.sql(name))).arrow())


def records(result: DataFrame | pa.Table) -> list[dict]:
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def sorted_tuples(result, *columns: str) -> list[tuple]:
    """Return the rows as tuples in a deterministic order, optionally selecting only ``columns``."""
    if isinstance(result, (DataFrame, pa.Table)):
        result = [
            tuple(row[name] for name in columns or row) for row in records(result)
        ]
    return sorted(result, key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    non_float_key = repr([None if isinstance(value, float) else value for value in row])
    return non_float_key, [value for value in row if isinstance(value, float)]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows match in any order, including duplicates. Floats may differ by ``tolerance``."""
    actual = sorted_tuples(actual)
    expected = sorted_tuples(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}: {actual[:10]}"
    for actual_row, expected_row in zip(actual, expected):
        matches = (
            (
                math.isclose(a, b, rel_tol=1e-11, abs_tol=tolerance)
                if type(a) is type(b) is float
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert all(matches), f"{actual_row} instead of {expected_row}"


@contextmanager
def stopped_before_publishing(table: str, after: int = 0):
    """Inject a failure between writing and publishing a version of ``table``, and expect the block to raise."""
    original_publish = Warehouse._publish
    allowed_calls = iter(range(after))

    def publish_or_fail(self, name, *args):
        if name == table and next(allowed_calls, None) is None:
            raise RuntimeError("stopped by the test")
        original_publish(self, name, *args)

    with mock.patch.object(Warehouse, "_publish", publish_or_fail), pytest.raises(
        Exception, match="stopped by the"
    ):
        yield


@contextmanager
def stopped_before_acknowledging(after: int = 0):
    """Inject a failure after a micro-batch is processed but before Spark commits it, and expect the block to raise."""
    original_foreach_batch = DataStreamWriter.foreachBatch
    allowed_batches = iter(range(after))

    def patched_foreach_batch(writer, process_batch):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if next(allowed_batches, None) is None:
                raise RuntimeError("stopped by the test")

        return original_foreach_batch(writer, process_then_fail)

    with mock.patch.object(DataStreamWriter, "foreachBatch", patched_foreach_batch):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


@contextmanager
def state_reports():
    """Collect state store metrics for each micro-batch of the streaming queries stopped within the block."""
    state_metrics = []
    original_stop = StreamingQuery.stop

    def record_metrics_and_stop(query):
        state_metrics.extend(
            state
            for progress in query.recentProgress
            for state in progress.stateOperators
        )
        original_stop(query)

    with mock.patch.object(StreamingQuery, "stop", record_metrics_and_stop):
        yield state_metrics


@contextmanager
def session_settings(spark, settings: dict):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def day(offset: float) -> datetime:
    """Return the UTC timestamp ``offset`` days after Monday, 1 January 2024."""
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(days=offset)


def ring(*vertices: tuple[float, float]) -> list[dict]:
    return [{"x": float(x), "y": float(y)} for x, y in (*vertices, vertices[0])]


def box(west: float, south: float, east: float, north: float) -> list[dict]:
    return ring((west, south), (east, south), (east, north), (west, north))


def boundary_row(
    geoid: str, name: str, *polygons: list, lsad: str = "M1", aland: int = 10**9
) -> dict:
    geometry = list(polygons) or [[box(0, 0, 1, 1)]]
    return {
        "geoid": geoid,
        "area_name": name,
        "lsad": lsad,
        "aland": aland,
        "awater": 0,
        "polygons": geometry,
    }


def panel_row(
    geoid: str, name: str | None, year: int, count: float, class_code: str = "244"
) -> dict:
    return {
        "cbsa_geoid": geoid,
        "cbsa_name": name,
        "grant_year": year,
        "patent_count": float(count),
        "class_code": class_code,
        "class_label": class_code,
        "category": "Aeronautics & Astronautics",
        "area_level": "Metropolitan Statistical Area",
    }


def population_estimate_row(cbsa: str, population: int | None, **overrides) -> dict:
    estimates = {f"popestimate{year}": population for year in range(2010, 2020)}
    return (
        {"cbsa": cbsa, "lsad": "Metropolitan Statistical Area"} | estimates | overrides
    )


def publication_row(
    number: str,
    cpc_codes: list | None,
    assignees: list | None = (),
    loaded: float = 0,
    **overrides,
) -> dict:
    return {
        "publication_number": number,
        "country_code": "US",
        "grant_date": 20200107,
        "cpc": None if cpc_codes is None else [{"code": code} for code in cpc_codes],
        "assignee_harmonized": (
            None if assignees is None else [{"name": name} for name in assignees]
        ),
        "loaded_at": day(loaded),
    } | overrides
