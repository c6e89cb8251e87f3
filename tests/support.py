"""Helpers for building small test inputs and comparing results."""

import csv
import datetime
import itertools
import math
from collections.abc import Iterable
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tenorline.queries.plain_sql import load_plain_sql
from tenorline.sources.schemas import SCHEMAS
from tenorline.spec import DEFAULT_SPEC

TEMPLATE = list(DEFAULT_SPEC.display_names.values())
# Disable automatic broadcast joins and use a session time zone with daylight saving time.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/Chicago",
}


def day(day_no: int) -> datetime.date:
    """Return the date for a day number, where day 1 is Monday, 1 January 2024."""
    return datetime.date(2023, 12, 31) + datetime.timedelta(days=day_no)


def datetime_at(day_no: int, hour: int = 22, minute: int = 0) -> datetime.datetime:
    return datetime.datetime.combine(day(day_no), datetime.time(hour, minute))


def make_arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table. ``schema`` is a DDL string or an input table name. Missing dict fields are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def write_tables(folder: Path, **tables: list) -> str:
    """Write all input tables. Omitted tables are empty, except ``template_columns``, which defaults to ``TEMPLATE``."""
    folder.mkdir(parents=True, exist_ok=True)
    tables.setdefault("template_columns", list(enumerate(TEMPLATE)))
    for name in SCHEMAS:
        add_file(folder, name, tables.get(name, []))
    return str(folder)


def add_file(folder: Path | str, name: str, rows: list) -> None:
    """Append ``rows`` to an input table as a new Parquet file."""
    table_dir = Path(folder) / f"{name}.parquet"
    table_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(name, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def read_table(folder: Path | str, name: str) -> list[dict]:
    return pq.read_table(Path(folder) / f"{name}.parquet").to_pylist()


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (all columns by default) as a sorted list of tuples."""
    selected_df = df.select(*columns) if columns else df
    return sort_rows(tuple(row.values()) for row in collect_dicts(selected_df))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows that may contain nulls and lists."""
    return sorted(rows, key=_sort_key)


def run_sql(sql: str, folder: Path | str) -> list[dict]:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(folder) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.sql(sql)
        column_names = result.columns
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def run_plain_sql(name: str, folder: Path | str) -> list[dict]:
    return run_sql(load_plain_sql(name), folder)


def _sort_key(values: Iterable) -> tuple:
    values = list(values)
    exact_key = [
        (1, str(v) if isinstance(v, list) else v) if _is_exact(v) else (0, 0)
        for v in values
    ]
    return exact_key, [
        value if isinstance(value, float) else -math.inf for value in values
    ]


def _is_exact(value: object) -> bool:
    return value is not None and not isinstance(value, float)


def assert_same_rows(
    actual: DataFrame | list[dict],
    expected: DataFrame | list[dict],
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows match, ignoring row order. Column names and order must also match."""
    actual_rows, expected_rows = (
        sorted(
            rows if isinstance(rows, list) else collect_dicts(rows),
            key=lambda r: _sort_key(r.values()),
        )
        for rows in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        assert list(row) == list(expected_row)
        for value, expected_value in zip(row.values(), expected_row.values()):
            if isinstance(value, float) and isinstance(expected_value, float):
                is_equal = math.isclose(
                    value, expected_value, rel_tol=1e-9, abs_tol=tolerance
                )
            else:
                is_equal = value == expected_value
            assert is_equal, f"got {row}\nexpected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]):
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def quote(
    metric_id: str | None, month_label: str | None, prior_settle: object, **fields
) -> dict:
    return {
        "metric_id": metric_id,
        "month_label": month_label,
        "prior_settle": None if prior_settle is None else str(prior_settle),
        **fields,
    }


def snapshot(
    feed: int, day_no: int, version: int, quotes: Iterable[dict]
) -> list[dict]:
    """Build the ``quote_rows`` records for one snapshot, collected and landed on the snapshot date by default."""
    common_fields = {
        "feed_id": feed,
        "snapshot_date": day(day_no),
        "version_no": version,
    }
    common_fields |= {
        "landed_at": datetime_at(day_no),
        "collected_date": str(day(day_no)),
    }
    return [
        {**common_fields, "row_pos": position, **row}
        for position, row in enumerate(quotes)
    ]


def listing_entry(feed: int, day_no: int, version: int) -> tuple:
    """Build the ``folder_listing`` entry for a snapshot."""
    name = f"{day(day_no)} ~ Combined Output ~ v{version}.csv"
    return (
        hash((feed, day_no, version)),
        feed,
        "outputs_csv",
        name,
        False,
        datetime_at(day_no),
    )


def make_quote_rows(
    spark: SparkSession, quotes_by_day: dict[int, list[dict]]
) -> DataFrame:
    """Build a ``quote_rows`` DataFrame for a single feed with one snapshot per day."""
    rows = [
        row
        for day_no, quotes in quotes_by_day.items()
        for row in snapshot(1, day_no, 1, quotes)
    ]
    return make_df(spark, "quote_rows", rows)


def complete_month_quotes(month_label: str, price: object) -> list[dict]:
    """Build one quote for each product that the curve history requires."""
    return [
        quote(product, month_label, price)
        for product in ("WTI", "USGC-ULSD", "USGC-HSFO")
    ]


def page(header: str, *rows: str) -> str:
    """Build a synthetic HTML quote page with a footer from pipe-delimited rows."""
    body = "".join(f"<tr><td>{row.replace('|', '<td>')}" for row in (*rows, "footer"))
    return f"<table><tr><th>{header.replace('|', '<th>')}{body}</table>"


def put(path: Path, text: str = "") -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


def read_csv(*paths: Path) -> list[list[str]]:
    return [
        row
        for path in paths
        for row in csv.reader(path.read_text("utf-8").split("\n")[:-1])
    ]


def read_file_contents(folder: Path | str) -> dict[str, bytes]:
    """Return the contents of every file under ``folder``, keyed by relative path."""
    files = (path for path in Path(folder).rglob("*") if path.is_file())
    return {str(path.relative_to(folder)): path.read_bytes() for path in files}


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stopping_at(owner: object, method: str, call: int = 1):
    """Inject a failure into the given call of a method or function, and assert that the block raises it."""
    original = getattr(owner, method)
    call_counter = itertools.count(1)

    def fail_once(*args, **kwargs):
        if next(call_counter) == call:
            raise SimulatedCrash("stopped by the test")
        return original(*args, **kwargs)

    with mock.patch.object(owner, method, fail_once):
        with pytest.raises(Exception, match="stopped by the test"):
            yield
