"""Shared test data builders and assertion helpers."""

import bz2
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkreel.sources import schemas
from tests.services import API_KEYS


def timestamp_at(seconds: float) -> datetime:
    return datetime(2024, 1, 10) + timedelta(seconds=seconds)


def watch_url(video_id: str) -> str:
    return f"https://www.videos.example/watch?v={video_id}"


def make_link(link_id: int, video_id: str, **columns) -> dict:
    return {"link_id": link_id, "validated_url": watch_url(video_id), **columns}


def make_list_item(origin: str | None, video_id: str | None, **columns) -> dict:
    return {"origin_video_id": origin, "id": {"videoId": video_id}, **columns}


def make_video_record(
    video_id: str | None, retrieved_at=None, etag=None, **snippet
) -> dict:
    return {
        "id": video_id,
        "retrieved_at": retrieved_at,
        "etag": etag,
        "snippet": snippet,
    }


def make_tombstone(video_id: str | None, retrieved_at=None, etag=None) -> dict:
    return {"id": video_id, "retrieved_at": retrieved_at, "etag": etag}


def make_df(spark: SparkSession, rows, schema: str) -> DataFrame:
    """Create a DataFrame from tuples via Arrow, so evaluating it needs no Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the table's schema. Omitted fields are null, except creation_date."""
    return spark.createDataFrame(_arrow_table(name, rows), schemas.TABLES[name])


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_arrow_table(name, rows), path)


def write_snapshot(folder: Path, **tables: list[dict]) -> str:
    """Write every table to the folder as Parquet. Omitted tables are empty, except api_keys."""
    key_rows = [
        {"key_id": k.key_id, "developer_key": k.secret, "rejected": False}
        for k in API_KEYS
    ]
    for name in schemas.TABLES:
        write_table(
            folder / f"{name}.parquet",
            name,
            ({"api_keys": key_rows} | tables).get(name, []),
        )
    return str(folder)


def write_lines(folder: str, date: str, name: str, lines: list[str]) -> None:
    path = Path(folder, f"creation_date={date}", name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(bz2.compress("".join(f"{line}\n" for line in lines).encode()))


def read_stored_files(folder: str) -> dict[str, list[str]]:
    """Read a store's data files without Spark and return their lines, keyed by relative path."""
    paths = Path(folder).glob("creation_date=*/[!_.]*")
    texts = {
        str(path.relative_to(folder)): bz2.decompress(path.read_bytes())
        for path in paths
    }
    return {
        name: [line.decode() for line in text.splitlines()]
        for name, text in texts.items()
    }


def rows(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def multiset(*expected: tuple) -> Counter:
    return Counter(expected)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(folder: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in schemas.TABLES:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(df: DataFrame, folder: str, statement: str) -> None:
    """Assert that column names, types and rows match DuckDB's, rounding floats to nine places."""
    actual = df.toArrow()
    expected = run_sql(folder, statement)
    assert list(zip(actual.column_names, actual.schema.types)) == list(
        zip(expected.column_names, expected.schema.types)
    )
    assert _rounded_rows(actual) == _rounded_rows(expected)


def _arrow_table(name: str, rows: list[dict]) -> pa.Table:
    dated_rows = [{"creation_date": "2024-01-10"} | row for row in rows]
    return pa.Table.from_pylist(dated_rows, to_arrow_schema(schemas.TABLES[name]))


def _rounded_rows(result: pa.Table) -> Counter:
    columns = [
        [
            round(value, 9) if isinstance(value, float) else value
            for value in column.to_pylist()
        ]
        for column in result.columns
    ]
    return Counter(zip(*columns))
