"""Helpers for building small test inputs and comparing results."""

import json
import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airshed import schemas
from airshed.sources.files import Folder
from airshed.sources.tables import TABLE_SCHEMAS


def at(text: str, **later: float) -> datetime:
    """Parse an ISO string as a UTC timestamp, offset by the given ``timedelta`` keyword arguments."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc) + timedelta(
        **later
    )


def create_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from dictionaries, filling missing columns with null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every input table as Parquet and return the directory. Unspecified tables are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def make_history_row(city: str, observed_at: datetime, **overrides) -> dict:
    """Build a history row with default city attributes and temperature."""
    city_defaults = {
        "country": "XA",
        "country_name": "Aldrovia",
        "latitude": 50.0,
        "longitude": 10.0,
        "population": 1000,
    }
    return (
        city_defaults
        | {
            "city": city,
            "timezone": "UTC",
            "observed_at": observed_at,
            "temperature_2m": 10.0,
        }
        | overrides
    )


def make_landing_record(
    city: str | None, time: str | None, ingested_at: str | None, **values
) -> dict:
    """Build a landing record, nesting each value according to the schema. Temperature defaults to 10."""
    values = {"country": "XA", "temperature_2m": 10.0, "time": time} | values
    return {name: values.get(name) for name in schemas.CITY.names} | {
        "city": city,
        "weather": {name: values.get(name) for name in schemas.WEATHER_BLOCK.names},
        "air_quality": {name: values.get(name) for name in schemas.AIR_BLOCK.names},
        "ingested_at": ingested_at,
    }


def make_poll_calls(
    city: str, minute: int, aqi: int, air_status: int | None = 200
) -> list[tuple]:
    """Build the weather and air quality calls for a mock poll, with observation time floored to 15 minutes."""
    ingested_at = f"2026-06-01T10:{minute:02}:00Z"
    time = f"2026-06-01T10:{minute // 15 * 15:02}"
    return [
        (
            city,
            ingested_at,
            "weather",
            200,
            {"current": {"time": time, "temperature_2m": 15.9}},
        ),
        (
            city,
            ingested_at,
            "air_quality",
            air_status,
            {"current": {"european_aqi": aqi}},
        ),
    ]


def make_archive_call(
    city: str, fetched_at: str, endpoint: str, status: int = 200, **hourly: list
) -> tuple:
    return city, fetched_at, endpoint, status, {"hourly": hourly}


def responses(spark: SparkSession, *calls: tuple) -> DataFrame:
    """Create a DataFrame of API responses in call order from (city, poll time, endpoint, status, body) tuples."""
    rows = (
        (call_index, city, endpoint, status, json.dumps(body), ingested_at)
        for call_index, (city, ingested_at, endpoint, status, body) in enumerate(calls)
    )
    return create_df(
        spark,
        (dict(zip(schemas.RESPONSE.names, row)) for row in rows),
        schemas.RESPONSE,
    )


def write_city_files(folder: Path) -> tuple[str, str]:
    """Write a manually maintained city list (JSON) and a lookup table (CSV) for two test cities: A in XA and B in XB."""
    entries = [
        {"city": city, "country": f"X{city}", "latitude": 50.5, "longitude": 10}
        for city in "AB"
    ]
    (folder / "cities.json").write_text(json.dumps(entries, indent=2))
    lines = [
        ",".join(schemas.CITY_FACTS.names),
        "A,XA,Aldrovia,50,10,1000,Europe/Berlin",
        "B,XB,Brenmarch,51,11,,",
    ]
    (folder / "cities.csv").write_text("\r\n".join(lines))
    return str(folder / "cities.json"), str(folder / "cities.csv")


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in statement:
                connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def _flatten(value) -> tuple:
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return tuple(leaf for item in value for leaf in _flatten(item))
    if isinstance(value, datetime):
        return (
            (
                value.astimezone(timezone.utc)
                if value.tzinfo
                else value.replace(tzinfo=timezone.utc)
            ),
        )
    return (value,)


def _sort_key(row: tuple) -> tuple:
    # Sort by non-float values first so that floating-point error cannot reorder rows.
    exact_key = [
        (
            (True, value)
            if value is not None and not isinstance(value, float)
            else (False,)
        )
        for value in row
    ]
    return exact_key, [
        (True, round(value, 6)) if isinstance(value, float) else (False,)
        for value in row
    ]


def collect_sorted_rows(
    result: DataFrame | pa.Table | list, *columns: str
) -> list[tuple]:
    """Collect rows as sorted, flattened tuples with timestamps converted to UTC."""
    if isinstance(result, DataFrame):
        result = (result.select(*columns) if columns else result).toArrow()
    rows = result.to_pylist() if isinstance(result, pa.Table) else result
    return sorted(map(_flatten, rows), key=_sort_key)


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | pa.Table | list, expected: DataFrame | pa.Table | list
) -> None:
    """Assert that the rows match, including duplicates, in any order and within floating-point tolerance."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"\n   got {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def assert_matches_sql(
    result: DataFrame | pa.Table, statement: str, data_dir: str
) -> None:
    """Assert that the result has the same column names, types and rows as the DuckDB query."""

    def get_column_types(table: pa.Table) -> list[tuple]:
        return [
            (field.name, "instant" if pa.types.is_timestamp(field.type) else field.type)
            for field in table.schema
        ]

    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(statement, data_dir)
    assert get_column_types(actual) == get_column_types(
        expected
    ), f"\n   got {get_column_types(actual)}\nwanted {get_column_types(expected)}"
    assert_same_rows(actual, expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, including AQE changes if the DataFrame has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def read_part_files(folder: Path) -> dict[Path, bytes]:
    """Return the contents of every part file under a directory, keyed by path."""
    return {path: path.read_bytes() for path in folder.rglob("part-*")}


def rows_written(folder: Path) -> int:
    """Count the rows in all Parquet part files under a directory, including superseded files."""
    return sum(
        pq.read_metadata(path).num_rows for path in folder.rglob("part-*.parquet")
    )


class Stopped(Exception):
    """Raised to simulate the process being killed."""


@contextmanager
def stopped_before_switching(table_name: str) -> Iterator[None]:
    """Simulate a crash after the named versioned table writes its data files but before it commits the new version."""
    original_publish_text = Folder.publish_text

    def fail_on_commit(folder: Folder, name: str, text: str) -> None:
        if folder.path.endswith(f"/{table_name}/versions"):
            raise Stopped
        original_publish_text(folder, name, text)

    with patch.object(Folder, "publish_text", fail_on_commit), pytest.raises(
        Exception
    ) as exc_info:
        yield
    assert "Stopped" in repr(exc_info.value) + str(exc_info.value)
