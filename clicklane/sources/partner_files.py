"""Events that partners deliver as CSV or XML files, turned into the JSON lines that all jobs read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklane.functions.columns import json_integer_text
from clicklane.sources.ingest import as_schema
from clicklane.sources.jsonschema import EventSchema

#: Columns of the CSV files in this order, and children of each XML element.
PARTNER_COLUMNS = ["event_id", "session_id", "id", "ip", "action", "url", "timestamp"]
ROW_TAG = "event"
UNREADABLE = "_unreadable"

READERS = {
    # Values may hold separators, quotes and line breaks; outer spaces belong to them.
    "csv": {
        "header": True,
        "multiLine": True,
        "lineSep": "\n",
        "quote": '"',
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    "xml": {"rowTag": ROW_TAG, "ignoreSurroundingSpaces": False},
}


def partner_lines(spark: SparkSession, path: str, file_format: str, schema: EventSchema | str) -> DataFrame:
    """``value``: one JSON line for each record of the files at ``path`` (``file_format``: csv or xml).

    Partner files know only text. An id becomes a number if the schema declares one
    and the text is a whole number within 64 bits; otherwise it stays text, which
    then fails validation like any line with a mistyped id. Empty text is left out. A
    record that can't be read (wrong number of fields, broken markup) is passed on as
    it is, so that it is set aside as corrupt.
    """
    columns = ", ".join(f"`{c}` string" for c in [*PARTNER_COLUMNS, UNREADABLE])
    reader = spark.read.format(file_format).options(**READERS[file_format], mode="PERMISSIVE", columnNameOfCorruptRecord=UNREADABLE)
    records = reader.schema(columns).load(path)
    text = {c: F.nullif(F.col(c), F.lit("")) for c in PARTNER_COLUMNS}
    declared = as_schema(schema).find("user", "id")
    number = json_integer_text(text["id"]) if declared and declared.json_type == "integer" else F.lit(None).cast("bigint")

    def line(member):
        user = F.struct(text["session_id"].alias("session_id"), member.alias("id"), text["ip"].alias("ip"))
        rest = (text[c].alias(c) for c in ("action", "url", "timestamp"))
        return F.to_json(F.struct(text["event_id"].alias("event_id"), user.alias("user"), *rest))

    return records.select(F.when(F.col(UNREADABLE).isNotNull(), F.col(UNREADABLE)).when(number.isNotNull(), line(number)).otherwise(line(text["id"])).alias("value"))
