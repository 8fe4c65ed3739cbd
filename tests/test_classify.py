"""Line classification, typed scans and the rejected-line outputs on made-up lines."""

from pyspark.sql import functions as F

from clicklane.operators import quality
from clicklane.sources import ingest
from tests.rows import TEXT_SCHEMA, TYPED_SCHEMA, event, lines_df

# Made-up collector lines: clean, dirty and odd ones.
CASES = [
    (event(), "valid"),
    ('{"event_id:"1","user":{"session_id":"s","id":7}}', "corrupt"),  # key missing its quote
    (event(uid='"7"'), "mistyped"),
    (event(uid="1.0"), "mistyped"),
    (event(uid="true"), "mistyped"),
    (event(uid="99999999999999999999"), "mistyped"),
    (event(uid="-9223372036854775808"), "valid"),
    ('{"event_id":"1","user":"x"}', "mistyped"),
    ('{"event_id":"1","user":null}', "valid"),
    ('{"event_id":123,"action":"a"}', "valid"),
    ("{}", "valid"),
    ('{"event_id":"1","campaign":"spring","user":{"id":3,"country":"AU"}}', "valid"),
    ("null", "corrupt"),
    ("42", "corrupt"),
    ("[" + event() + "]", "corrupt"),
    (event()[:40], "corrupt"),
    (event() + " trailing", "corrupt"),
    ("{'event_id':'x'}", "corrupt"),
    ('{"user":{"id":NaN}}', "corrupt"),
    ('{"user":{"id":01}}', "corrupt"),
    ("<html><body>502 Bad Gateway</body></html>", "corrupt"),
    (event() + "  ", "valid"),
]
BLANKS = ["", "   ", "\t", " \r\n"]


def test_every_non_blank_line_gets_its_status(spark):
    df = lines_df(spark, [v for v, _ in CASES] + BLANKS)
    got = {r.line_id: r.status for r in ingest.classify(df, TYPED_SCHEMA).select("line_id", "status").collect()}
    assert got == {i + 1: s for i, (_, s) in enumerate(CASES)}


def test_text_schema_accepts_any_member_number(spark):
    df = lines_df(spark, [event(uid='"7"'), event(uid="1.0"), event(uid="true"), '{"user":"x"}'])
    got = [r.status for r in ingest.classify(df, TEXT_SCHEMA).orderBy("line_id").collect()]
    assert got == ["valid", "valid", "valid", "mistyped"]
    ids = [r.user_id for r in ingest.scan_with_json_schema(df, TEXT_SCHEMA).orderBy("line_id").collect()]
    assert ids == [7, None, None, None]


def test_numbers_in_text_properties_keep_their_wording(spark):
    numbers = ["1.50", "1e3", "12345678901234567890.5", "-0", "17", " 2.0 "]
    quoted = r'{"event_id":"x\"event_id\":1.50,","action":{"a":1}}'
    df = lines_df(spark, [f'{{"event_id":{n},"user":{{"id":7}}}}' for n in numbers] + [quoted])
    got = [tuple(r) for r in ingest.scan_with_json_schema(df, TYPED_SCHEMA).orderBy("line_id").select("status", "event_id").collect()]
    assert got == [("valid", n.strip()) for n in numbers] + [("valid", 'x"event_id":1.50,')]


def test_numbers_within_objects_and_arrays_keep_their_wording(spark):
    # Made up: text properties that hold anything but text.
    values = ['{"action":2.50}', '{"x":1.50}', "[1.50,1e3]", r'{"a\"1.50":"-2.50","b":[{"c":-0.0}],"d":true}', "{}", '["7.10"]', "false", "1e999"]
    df = lines_df(spark, [f'{{"timestamp":"12","url":{v},"user":{{"id":7,"ip":1.0}},"action":0}}' for v in values])
    got = ingest.scan_with_json_schema(df, TYPED_SCHEMA).orderBy("line_id").select("status", "url", "user_id", "ip", "timestamp", "action")
    assert [tuple(r) for r in got.collect()] == [("valid", v, 7, "1.0", "12", "0") for v in values]
    long = '{"url":[' + '"a\\"b",' * 100_000 + "1.50]}"
    assert ingest.scan_drop_malformed(lines_df(spark, [long]), TYPED_SCHEMA).first()["url"] == long[7:-1]


def test_mistyped_line_never_leaks_under_narrow_projection(spark):
    # Mistyped in user.id only; selecting other columns must not let it pass.
    df = lines_df(spark, [event(), event(uid='"7"')])
    valid = ingest.scan_drop_malformed(df, TYPED_SCHEMA)
    assert valid.count() == 1
    assert valid.select("action").count() == 1
    assert valid.select("line_id").collect()[0].line_id == 1


def test_mistyped_values_null_the_whole_user(spark):
    df = lines_df(spark, [event(eid="9", uid='"7"', action="claim")])
    r = ingest.scan_permissive(df, TYPED_SCHEMA).first()
    assert (r.event_id, r.session_id, r.user_id, r.ip, r.action) == ("9", None, None, None, "claim")


def test_invalid_and_corrupt_records(spark):
    corrupt = '{"event_id:"1"}'
    df = lines_df(spark, [event(), corrupt, corrupt, event(eid="3", uid='"7"'), "{}"])
    c = ingest.classify(df, TYPED_SCHEMA)
    invalid = sorted(quality.invalid_records(c).collect(), key=lambda r: str(r.event_id))
    assert [tuple(r) for r in invalid] == [
        ("3", None, "page_view", "https://www.example.com.au/tiling", "17/03/2026 06:41:09"),
        (None, None, None, None, None),
    ]
    assert [r.corrupt_record for r in quality.corrupt_records(c).collect()] == [corrupt, corrupt]


def test_invalid_records_render_user_when_it_is_readable(spark):
    schema = TYPED_SCHEMA.replace('"action": {"type": "string"}', '"action": {"type": "integer"}')
    df = lines_df(spark, [event(uid="7", action="claim")])
    r = quality.invalid_records(ingest.classify(df, schema)).first()
    assert (r.user, r.action) == ("[s1,7,10.0.0.1]", None)


def test_validation_summary_has_four_rows(spark):
    df = lines_df(spark, [event(), "{}", "42", event(uid='"1"')] + BLANKS)
    got = dict(quality.validation_summary(df, TYPED_SCHEMA).collect())
    assert got == {"valid": 2, "mistyped": 1, "corrupt": 1, "blank": 4}
    empty = dict(quality.validation_summary(lines_df(spark, BLANKS), TYPED_SCHEMA).collect())
    assert empty == {"valid": 0, "mistyped": 0, "corrupt": 0, "blank": 4}


def test_validation_report_kinds_and_paths(spark):
    from tests.rows import BOUNDED_SCHEMA

    df = lines_df(
        spark,
        [
            event(uid="0", eid=""),  # two bounds broken
            event(uid='"7"', eid="x" * 25),  # wrong type, and a bound on another field
            '{"user":"x"}',  # user not an object
            "42",
            event(),
        ],
    )
    c = ingest.classify(df, BOUNDED_SCHEMA)
    got = sorted((r.line_id, r.kind, r.path) for r in quality.validation_report(c, BOUNDED_SCHEMA).collect())
    assert got == [
        (1, "range", "event_id"),
        (1, "range", "user.id"),
        (2, "range", "event_id"),
        (2, "type", "user.id"),
        (3, "type", "user"),
        (4, "syntax", None),
    ]
    rv = sorted(tuple(r) for r in quality.range_violations(c, BOUNDED_SCHEMA).collect())
    assert rv == [(1, "event_id", "minLength", ""), (1, "user.id", "minimum", "0")]


def test_schema_drift_and_inference(spark):
    df = lines_df(
        spark,
        [
            '{"event_id":"1","ua":"x","user":{"id":1,"country":"AU"}}',
            '{"event_id":2,"user":{"id":2.5},"Ua":null,"extra":{"deep":1}}',
            "broken{",
        ],
    )
    c = ingest.classify(df, TEXT_SCHEMA)
    drift = dict(quality.schema_drift_keys(c, TYPED_SCHEMA).collect())
    assert drift == {"ua": 1, "Ua": 1, "user.country": 1, "extra": 1}
    inferred = {r.path: (r.spark_type, r.lines) for r in quality.infer_event_schema(c).collect()}
    assert inferred == {
        "event_id": ("string", 2),
        "ua": ("string", 1),
        "Ua": ("string", 1),
        "user": ("struct", 2),
        "user.id": ("double", 2),
        "user.country": ("string", 1),
        "extra": ("struct", 1),
        "extra.deep": ("bigint", 1),
    }


def test_status_under_declared_schema_parses_once_per_branch(spark):
    df = lines_df(spark, [event(uid='"7"'), event(uid='"7"'), event(uid='"7"')]).withColumn(
        "schema_id", F.col("line_id")
    )
    docs = {1: TEXT_SCHEMA, 2: TYPED_SCHEMA}
    got = [r.s for r in df.select(ingest.status_by_schema("value", "schema_id", docs).alias("s")).orderBy(F.col("line_id")).collect()]
    assert got == ["valid", "mistyped", None]


def test_columns_are_built_once_for_many_batches(spark, monkeypatch):
    # A made-up schema that no other test uses.
    schema = '{"type": "object", "properties": {"only_here": {"type": "string"}}}'
    built, worded = [], ingest._worded_as_in
    monkeypatch.setattr(ingest, "_worded_as_in", lambda *a: built.append(a) or worded(*a))
    for text in ["1.50", "2.50"]:
        lines = lines_df(spark, ['{"only_here": %s}' % text])
        assert [r.record.only_here for r in ingest.classify(lines, schema).collect()] == [text]
    assert len(built) == 1
