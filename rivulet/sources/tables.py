"""Fixed schemas of the domain tables and a reader that never infers one.

Each table is a Parquet file ``<folder>/<name>.parquet``.  Reading with an explicit schema
keeps column types stable across files and lets the scan prune columns and push filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ORDER_EVENTS = T.StructType(
    [
        T.StructField("feed", T.IntegerType()),
        T.StructField("feed_offset", T.LongType()),
        T.StructField("arrival_time", T.TimestampType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("money", T.LongType()),
        T.StructField("create_time", T.LongType()),
    ]
)

ORDER_BOOK = T.StructType(
    [
        T.StructField("order_no", T.LongType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("create_time", T.StringType()),
        T.StructField("money", T.DoubleType()),
    ]
)

STUDENTS = T.StructType(
    [
        T.StructField("student_id", T.LongType()),
        T.StructField("student_name", T.StringType()),
        T.StructField("revision", T.IntegerType()),
    ]
)

SUBJECTS = T.StructType(
    [
        T.StructField("subject_id", T.IntegerType()),
        T.StructField("subject_name", T.StringType()),
    ]
)

SCORES = T.StructType(
    [
        T.StructField("score_id", T.LongType()),
        T.StructField("student_id", T.LongType()),
        T.StructField("student_name", T.StringType()),
        T.StructField("subject_id", T.IntegerType()),
        T.StructField("score", T.DoubleType()),
    ]
)

NUMBERED_LINES = T.StructType(
    [T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType())]
)

LOG_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "order_events": ORDER_EVENTS,
    "order_book": ORDER_BOOK,
    "students": STUDENTS,
    "subjects": SUBJECTS,
    "scores": SCORES,
    "roster_lines": NUMBERED_LINES,
    "log_lines": LOG_LINES,
    "place_lines": NUMBERED_LINES,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one domain table with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
