"""Small made-up inputs for unit tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

# Schema documents shaped like the stored versions: all text, and an integer member number.
TEXT_SCHEMA = """{"type": "object", "properties": {
  "event_id": {"type": "string"},
  "user": {"type": "object", "properties": {
     "session_id": {"type": "string"}, "id": {"type": "string"}, "ip": {"type": "string"}}},
  "action": {"type": "string"}, "url": {"type": "string"}, "timestamp": {"type": "string"}}}"""

TYPED_SCHEMA = TEXT_SCHEMA.replace('"id": {"type": "string"}', '"id": {"type": "integer"}')

BOUNDED_SCHEMA = """{"type": "object", "properties": {
  "event_id": {"type": "string", "minLength": 1, "maxLength": 20},
  "user": {"type": "object", "properties": {
     "session_id": {"type": "string"}, "id": {"type": "integer", "minimum": 1}, "ip": {"type": "string", "maxLength": 45}}},
  "action": {"type": "string", "minLength": 1}, "url": {"type": "string", "maxLength": 2048},
  "timestamp": {"type": "string"}}}"""


def event(eid="1", sid="s1", uid="7", ip="10.0.0.1", action="page_view",
          url="https://www.example.com.au/tiling", ts="17/03/2026 06:41:09") -> str:
    """A made-up event line; ``uid`` is inserted as raw JSON text."""
    return (
        f'{{"event_id":"{eid}","user":{{"session_id":"{sid}","id":{uid},"ip":"{ip}"}},'
        f'"action":"{action}","url":"{url}","timestamp":"{ts}"}}'
    )


def lines_df(spark: SparkSession, values: list[str], files: list[str] | None = None,
             received: list[dt.datetime] | None = None) -> DataFrame:
    base = dt.datetime(2026, 3, 2)
    rows = []
    for i, v in enumerate(values):
        f = files[i] if files else "2026/03/02/edge-000/events-000000.jsonl"
        r = received[i] if received else base
        rows.append((i + 1, f, i + 1, r, v))
    return spark.createDataFrame(rows, LINE_SCHEMA)
