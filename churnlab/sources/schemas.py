"""Explicit schemas for the input tables, which avoid a schema inference pass on read."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extended(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of ``schema`` with ``columns`` appended."""
    return StructType([*schema, *build_schema(**columns)])


EVENTS = build_schema(
    event_id=LongType(),
    ts=LongType(),
    user_id=StringType(),
    session_id=LongType(),
    page=StringType(),
    level=StringType(),
    auth=StringType(),
    method=StringType(),
    first_name=StringType(),
    last_name=StringType(),
    gender=StringType(),
    registration=LongType(),
    location=StringType(),
    user_agent=StringType(),
    artist=StringType(),
    song=StringType(),
    length=DoubleType(),
)

# Columns that must be non-null in a valid event.
REQUIRED_EVENT_COLUMNS = ("event_id", "ts", "user_id", "page")

LOG_LINES = build_schema(line_id=LongType(), file_name=StringType(), line=StringType())

MODEL_RUNS = build_schema(
    run_id=LongType(),
    study=StringType(),
    target=StringType(),
    algorithm=StringType(),
    stage=StringType(),
    max_depth=IntegerType(),
    max_bins=IntegerType(),
    fold=IntegerType(),
    finished_at=TimestampType(),
)

RUN_SCORES = build_schema(
    run_id=LongType(),
    user_id=StringType(),
    label=IntegerType(),
    score=DoubleType(),
    prediction=DoubleType(),
)

RUN_IMPORTANCES = build_schema(
    run_id=LongType(), idx=IntegerType(), feature=StringType(), score=DoubleType()
)

TABLES = {
    "activity_log": EVENTS,
    "activity_updates": EVENTS,
    "log_lines": LOG_LINES,
    "model_runs": MODEL_RUNS,
    "run_scores": RUN_SCORES,
    "run_importances": RUN_IMPORTANCES,
}
