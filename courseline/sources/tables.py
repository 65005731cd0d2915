"""Read input tables and conform them to their declared schemas."""

import datetime
from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

from courseline.schemas import TABLE_SCHEMAS
from courseline.sources.scratch import Scratch

# A range bound: an ID, a date, a date string, or None if there were no values to derive it from.
Bound = int | datetime.date | str | None

_CATALOG_PREFIX = "catalog:"

# Maps each declared type to the compatible source types that may be cast to it.
_CONVERTIBLE_TYPES = {
    LongType: (IntegralType,),
    IntegerType: (IntegralType,),
    DecimalType: (NumericType,),
    StringType: (StringType, VarcharType),
    DateType: (DateType,),
    TimestampNTZType: (TimestampNTZType, TimestampType),
}


class SchemaError(ValueError):
    """Raised when a declared column is missing or has an incompatible type."""


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of table `name` and cast them to their declared types.

    Passing the schema to Spark's reader would fill missing columns with nulls, and the job would
    silently produce no log rows. This raises a SchemaError listing every invalid column instead.
    """
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    errors = []
    for field in TABLE_SCHEMAS[name]:
        actual = actual_types.get(field.name)
        if actual is None:
            errors.append(f"column {field.name} is missing")
        elif not isinstance(actual, _CONVERTIBLE_TYPES[type(field.dataType)]):
            expected = field.dataType.simpleString()
            errors.append(
                f"column {field.name} is {actual.simpleString()}, not {expected}"
            )
    if errors:
        raise SchemaError(f"table {name}: {'; '.join(errors)}")
    return df.selectExpr(
        *(
            f"CAST(`{field.name}` AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in TABLE_SCHEMAS[name]
        )
    )


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory, NAME.parquet, under `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def scan_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a data directory and conform it to its declared schema.

    Pass `catalog:DATABASE` as `data_dir` to read from a catalog database instead, regardless of
    the table's storage format.
    """
    if str(data_dir).startswith(_CATALOG_PREFIX):
        return conform_to_schema(
            spark.table(f"{data_dir.removeprefix(_CATALOG_PREFIX)}.{name}"), name
        )
    return conform_to_schema(spark.read.parquet(table_path(data_dir, name)), name)


def scan_sources(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables from a data directory in the requested order."""
    return [scan_source(spark, data_dir, name) for name in names]


class Source(ABC):
    """A storage-independent interface through which jobs read their input tables."""

    @abstractmethod
    def table(self, name: str) -> DataFrame:
        """Return a full table conformed to its declared schema."""

    def between(self, name: str, column: str, lower: Bound, upper: Bound) -> DataFrame:
        """Return rows whose ID or date is in [lower, upper], or no rows if either bound is None.

        The bounds are literals, so Spark can prune partitions and row groups before reading.
        """
        return self.table(name).filter(F.col(column).between(lower, upper))

    def for_run_dates(self, first: datetime.date, last: datetime.date) -> "Source":
        """Return a source that may skip clients of classes ending outside this date range."""
        return self

    def staged_in(self, scratch: Scratch) -> "Source":
        """Return a source that stages any copies it needs in the job's scratch directory."""
        return self

    def tables(self, *names: str) -> list[DataFrame]:
        """Return multiple full tables in the requested order."""
        return [self.table(name) for name in names]


class TableSource(Source):
    """A source backed by a data directory or catalog database, read with `scan_source`."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir
        self._opened: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """Return a table, listing its files only once so all steps of a job see the same rows."""
        if name not in self._opened:
            self._opened[name] = scan_source(self._spark, self._data_dir, name)
        return self._opened[name]


class FrameSource(Source):
    """A source backed by caller-provided DataFrames."""

    def __init__(self, frames: Mapping[str, DataFrame]):
        self._frames = frames

    def table(self, name: str) -> DataFrame:
        return conform_to_schema(self._frames[name], name)
