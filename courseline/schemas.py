"""Declared schemas of the tables that the jobs read and write."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ENTRY_NUMBER = DecimalType(38, 18)
LOG_NUMBER = DecimalType(18, 6)

# Maximum lengths of a metric name and value in the log, in code points.
MAX_KEY_LENGTH = 64
MAX_VALUE_LENGTH = 32


def nullable_schema(**columns: DataType) -> StructType:
    """Build a schema in which every column is nullable."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _log_column(name: str, data_type: DataType, comment: str) -> StructField:
    return StructField(name, data_type, nullable=False, metadata={"comment": comment})


CLASSES = nullable_schema(
    id=LongType(),
    program_id=LongType(),
    user_id=LongType(),
    kind=IntegerType(),
    aasm_state=StringType(),
    started_at=DateType(),
    finished_at=DateType(),
)

CLASS_ORDERS = nullable_schema(
    group_class_id=LongType(),
    client_id=LongType(),
    aasm_state=StringType(),
)

SERVICE_LEAVES = nullable_schema(
    group_class_id=LongType(),
    client_id=LongType(),
    start_date=DateType(),
    finish_date=DateType(),
)

CLIENT_ENTRIES = nullable_schema(
    client_id=LongType(),
    date=DateType(),
    key=StringType(),
    number_value=ENTRY_NUMBER,
    string_value=StringType(),
    source=IntegerType(),
    measurement_id=LongType(),
    created_at=TimestampNTZType(),
    updated_at=TimestampNTZType(),
)

MEASUREMENTS = nullable_schema(
    id=LongType(),
    member_id=LongType(),
    date=DateType(),
    provider=StringType(),
    data=StringType(),
)

BACKFILL_REQUESTS = nullable_schema(class_id=LongType(), measurement_id=LongType())

CLASS_LOGS = StructType(
    [
        _log_column("program_id", LongType(), "Program that the class belongs to"),
        _log_column("class_id", LongType(), "Class or treatment"),
        _log_column("started_at", DateType(), "First day of the class"),
        _log_column(
            "finished_at", DateType(), "Exclusive end of the class, without leave"
        ),
        _log_column("key", StringType(), "Name of the metric"),
        _log_column("client_id", LongType(), "Client who attends the class"),
        _log_column(
            "week", IntegerType(), "ISO week of the date; baselines: start week minus 1"
        ),
        _log_column(
            "which_day", IntegerType(), "Day of the course from 1; baselines: 0"
        ),
        _log_column("date", DateType(), "Day on which the reading was taken"),
        _log_column(
            "value", StringType(), "The reading, a number or a remark, as text"
        ),
        _log_column(
            "source", IntegerType(), "Code of the device or app; -1 if unknown"
        ),
        _log_column(
            "by_measurements", LongType(), "Device document behind the row; 0 if none"
        ),
        _log_column("user_id", LongType(), "Dietitian who leads the class"),
    ]
)
LOG_COLUMNS = tuple(CLASS_LOGS.names)
LOG_COMMENT = "Body measurements of each client, placed on the timeline of their class"

LOG_REJECTS = StructType(
    [
        StructField(field.name, field.dataType, metadata=field.metadata)
        for field in CLASS_LOGS
    ]
    + [_log_column("reason", StringType(), "Rules of the log that the row breaks")]
)
REJECTS_COMMENT = "Rows that the class log refused, unshortened, with the reason"

WEEKLY_RESULTS = StructType(
    [
        _log_column(field.name, StringType(), field.metadata["comment"])
        for field in CLASS_LOGS
    ]
)
RESULTS_COMMENT = (
    "Last record of each client per class, metric and week, stored as text"
)

WITHDRAWN_LOGS = StructType(
    [
        *CLASS_LOGS,
        _log_column(
            "status", StringType(), "Why the row left: outdated or unsupported"
        ),
    ]
)
WITHDRAWN_COMMENT = "Rows that a restatement took out of the class log"

# The five source tables in the operational database that are used to build the log.
SOURCE_SCHEMAS = {
    "classes": CLASSES,
    "class_orders": CLASS_ORDERS,
    "service_leaves": SERVICE_LEAVES,
    "client_entries": CLIENT_ENTRIES,
    "measurements": MEASUREMENTS,
}

TABLE_SCHEMAS = {
    **SOURCE_SCHEMAS,
    "backfill_requests": BACKFILL_REQUESTS,
    "class_logs": CLASS_LOGS,
    "recent_logs": CLASS_LOGS,
}
