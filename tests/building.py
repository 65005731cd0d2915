"""Builders for small test tables. Columns that a test does not specify get default values."""

import datetime
from collections.abc import Iterable
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from courseline.schemas import TABLE_SCHEMAS
from courseline.sources.tables import FrameSource

START = datetime.date(2024, 11, 18)
FINISH = datetime.date(2025, 1, 13)
RUN_DATE = "20250113"
CLIENT_ID = 11


def day(offset: int) -> datetime.date:
    """Return the date `offset` days after the start of the default class."""
    return START + datetime.timedelta(days=offset)


def at(date: datetime.date, iso_time: str) -> datetime.datetime:
    return datetime.datetime.combine(date, datetime.time.fromisoformat(iso_time))


def a_class(class_id=1, **columns) -> dict:
    defaults = dict(program_id=7, user_id=900, kind=0, aasm_state="finished")
    return dict(id=class_id, started_at=START, finished_at=FINISH) | defaults | columns


def order(class_id=1, client_id=CLIENT_ID, state="registered") -> dict:
    return dict(group_class_id=class_id, client_id=client_id, aasm_state=state)


def make_leave(start_date, finish_date, class_id=1, client_id=CLIENT_ID) -> dict:
    return dict(
        group_class_id=class_id,
        client_id=client_id,
        start_date=start_date,
        finish_date=finish_date,
    )


def entry(date, key="weight", number=None, **columns) -> dict:
    timestamp = at(date or START, "08:00")
    value = None if number is None else Decimal(str(number))
    defaults = dict(
        client_id=CLIENT_ID, source=2, created_at=timestamp, updated_at=timestamp
    )
    return dict(date=date, key=key, number_value=value) | defaults | columns


def document(document_id, date, data, provider="tanita", member_id=CLIENT_ID) -> dict:
    return dict(
        id=document_id, member_id=member_id, date=date, provider=provider, data=data
    )


def log_row(which_day, key="weight", value="80", **columns) -> dict:
    date = day(which_day - 1)
    class_fields = dict(
        program_id=7, class_id=1, started_at=START, finished_at=FINISH, user_id=900
    )
    timeline_fields = dict(
        week=date.isocalendar().week,
        which_day=which_day,
        date=date,
        client_id=CLIENT_ID,
    )
    return (
        dict(key=key, value=str(value), source=2, by_measurements=0)
        | class_fields
        | timeline_fields
        | columns
    )


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    columns = [
        (column.name, to_arrow_type(column.dataType))
        for column in TABLE_SCHEMAS[table_name]
    ]
    return pa.Table.from_pylist(rows, pa.schema(columns))


def make_table_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    columns = ", ".join(
        f"{c.name} {c.dataType.simpleString()}" for c in TABLE_SCHEMAS[table_name]
    )
    return spark.createDataFrame(make_arrow_table(table_name, rows), columns)


def make_df(spark: SparkSession, columns: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(columns)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def source(spark: SparkSession, **tables: list[dict]) -> FrameSource:
    """Build a source from the given tables. By default one client is registered in one due class."""
    tables = dict(classes=[a_class()], class_orders=[order()]) | tables
    return FrameSource(
        {
            name: make_table_df(spark, name, tables.get(name, []))
            for name in TABLE_SCHEMAS
        }
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every table to `folder` as Parquet. Tables that are not given are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)
