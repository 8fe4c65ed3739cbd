import json

import pytest
from pyspark.sql import types as T

from clicklane.sources.jsonschema import SchemaError, compile_schema, schema_field_rows
from tests.rows import BOUNDED_SCHEMA, TEXT_SCHEMA, TYPED_SCHEMA


def test_typed_schema_struct():
    s = compile_schema(TYPED_SCHEMA).struct()
    assert s.fieldNames() == ["event_id", "user", "action", "url", "timestamp"]
    assert s["user"].dataType == T.StructType(
        [T.StructField("session_id", T.StringType()), T.StructField("id", T.LongType()), T.StructField("ip", T.StringType())]
    )


def test_text_schema_keeps_id_as_text():
    s = compile_schema(TEXT_SCHEMA).struct()
    assert s["user"].dataType["id"].dataType == T.StringType()


def test_nullable_type_list_and_bounds():
    doc = json.loads(BOUNDED_SCHEMA)
    doc["properties"]["campaign"] = {"type": ["string", "null"]}
    rows = {r["path"]: r for r in schema_field_rows(3, json.dumps(doc))}
    assert rows["campaign"]["nullable"] is True and rows["campaign"]["spark_type"] == "string"
    assert rows["user.id"]["minimum"] == 1.0 and rows["user.id"]["spark_type"] == "bigint"
    assert rows["event_id"]["min_length"] == 1 and rows["event_id"]["max_length"] == 20
    assert rows["user"]["json_type"] == "object" and rows["user"]["nullable"] is False


def test_local_ref_is_resolved():
    doc = {
        "definitions": {"who": {"type": "object", "properties": {"id": {"type": "integer"}}}},
        "type": "object",
        "properties": {"user": {"$ref": "#/definitions/who"}},
    }
    s = compile_schema(doc).struct()
    assert s["user"].dataType["id"].dataType == T.LongType()


@pytest.mark.parametrize(
    "prop",
    [{"type": ["string", "integer"]}, {"type": "date"}, {"$ref": "http://elsewhere/x"}, {"type": "string", "maxLength": -1}],
)
def test_unsupported_constructs_raise_with_path(prop):
    with pytest.raises(SchemaError, match="odd"):
        compile_schema({"type": "object", "properties": {"odd": prop}})
