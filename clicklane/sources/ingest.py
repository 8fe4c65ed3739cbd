"""Raw JSON lines to a classified, typed table.

Every line is parsed once with ``from_json`` into the declared struct and
given one status:

* ``corrupt``  - the text is not exactly one JSON object (broken syntax, a
  scalar, ``null``, a top-level array, text after the closing brace); a
  separate tokenizing pass checks this, since the typed parse stops after
  the first complete value;
* ``mistyped`` - it is an object but a declared property holds the wrong JSON
  type (a quoted or fractional number where an integer is declared, a
  non-object where an object is declared, an integer beyond 64 bits);
* ``valid``    - everything else. Missing properties, nulls, extra keys and
  bounds never change the status.

Lines that are empty or hold only white space are *blank*: they are dropped
before classification and ignored by every job (the summary counts them).

Spark's JSON reader prunes parsing of columns a query does not read, which
would let a mistyped line pass as valid under a narrow projection. Passing a
non-empty options map to ``from_json`` keeps the parse whole, so the status
never depends on which columns a later step selects.
"""

from __future__ import annotations

from functools import lru_cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicklane.functions.columns import json_integer_text
from clicklane.sources.jsonschema import DeclaredField, EventSchema, compile_schema, spark_type

CORRUPT_FIELD = "_corrupt_record"

# Parser options: strict RFC 8259 text (no single quotes, NaN or leading zeros),
# and a corrupt-record field that marks lines failing syntax or typing. The map
# must stay non-empty so the optimizer never prunes the parse (see module doc).
PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_FIELD,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowUnquotedControlChars": "false",
    "allowBackslashEscapingAnyCharacter": "false",
}

# White space that makes a line blank.
BLANK_CHARS = " \t\n\r\f\u000b"

# Flat event columns produced by the scans, in order.
EVENT_COLUMNS = ["event_id", "session_id", "user_id", "ip", "action", "url", "timestamp"]

STATUSES = ["valid", "mistyped", "corrupt"]


def as_schema(schema: EventSchema | str | dict) -> EventSchema:
    return schema if isinstance(schema, EventSchema) else compile_schema(schema)


def is_blank(value: Column | str = "value") -> Column:
    """True for NULL, empty or white-space-only text."""
    v = F.col(value) if isinstance(value, str) else value
    return v.isNull() | (F.btrim(v, F.lit(BLANK_CHARS)) == "")


def non_blank(lines: DataFrame, value: str = "value") -> DataFrame:
    """Lines that carry some text; blank lines take part in no job."""
    return lines.where(~is_blank(value))


def _with_corrupt(struct: T.StructType) -> T.StructType:
    return T.StructType(list(struct.fields) + [T.StructField(CORRUPT_FIELD, T.StringType())])


# The parser rewrites numbers that a text property holds, alone or within an object or array: 1.50 becomes 1.5.
# Texts that may have been rewritten are read again with every number of the line between two marks.
_FRACTION = r"^-?[0-9]+\.[0-9]+(?:E-?[0-9]+)?$"
_MARK = "\ue000"
_UP_TO_NUMBER = r'\G((?:[^"0-9-]|"(?:[^"\\]|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def _all_text(t: T.DataType) -> T.DataType:
    """``t`` with text in place of every number and boolean."""
    if isinstance(t, T.StructType):
        return T.StructType([T.StructField(f.name, _all_text(f.dataType)) for f in t.fields])
    return T.ArrayType(_all_text(t.elementType)) if isinstance(t, T.ArrayType) else T.StringType()


def _rewritten(got: Column, t: T.DataType) -> Column:
    """Whether any text in ``got`` may be a number, object or array that the parser has rewritten."""
    if isinstance(t, T.StringType):
        # Cheap tests come first: this runs for every text of every line.
        number = (F.ascii(got) <= ord("9")) & got.contains(".") & got.rlike(_FRACTION)
        starts = reduce(Column.__or__, (got.startswith(x) for x in ("[", "{", "Inf", "-Inf", '"Inf', '"-Inf')))
        return F.coalesce((got == "0") | starts | number, F.lit(False))
    if isinstance(t, T.ArrayType):
        return F.coalesce(F.exists(got, lambda x: _rewritten(x, t.elementType)), F.lit(False))
    members = t.fields if isinstance(t, T.StructType) else []
    return reduce(lambda a, f: a | _rewritten(got.getField(f.name), f.dataType), members, F.lit(False))


def _as_written(got: Column, marked: Column, t: T.DataType) -> Column:
    """``got`` with its texts taken from ``marked``, without the marks."""
    if isinstance(t, T.StringType):
        return F.regexp_replace(marked, f'"?{_MARK}([^{_MARK}]*){_MARK}"?', "$1")
    if isinstance(t, T.ArrayType):
        return F.zip_with(got, marked, lambda g, m: _as_written(g, m, t.elementType))
    if isinstance(t, T.StructType):
        members = [_as_written(got.getField(f.name), marked.getField(f.name), f.dataType).alias(f.name) for f in t.fields]
        return F.when(got.isNotNull(), F.struct(*members)) if members else got
    return got


def _worded_as_in(value: Column, got: Column, f: T.StructField) -> Column:
    """The parsed property ``got`` with numbers in text worded as in the line ``value``. Only lines with such numbers are parsed again."""
    marked = F.from_json(F.regexp_replace(value, _UP_TO_NUMBER, f'$1"{_MARK}$2{_MARK}"'), _all_text(T.StructType([f])), _SYNTAX_OPTIONS)
    return F.when(_rewritten(got, f.dataType), _as_written(got, marked.getField(f.name), f.dataType)).otherwise(got)


def _parse(value: Column, struct: T.StructType) -> Column:
    return F.from_json(value, _with_corrupt(struct), PARSE_OPTIONS)


def _parses(value: Column, struct: T.StructType) -> Column:
    """True when the text parses under ``struct`` with no syntax or type error."""
    return _parse(value, struct).getField(CORRUPT_FIELD).isNull()


def _chain_struct(f: DeclaredField, leaf: T.DataType) -> T.StructType:
    """A struct holding only the chain of objects down to ``f``, with ``leaf`` at ``f``."""
    t: T.DataType = leaf
    for name in reversed(f.path[1:]):
        t = T.StructType([T.StructField(name, t)])
    return T.StructType([T.StructField(f.path[0], t)])


def field_type_ok(value: Column, f: DeclaredField, whole: bool) -> Column:
    """Whether the JSON value at ``f`` has the declared type.

    With ``whole`` an object must also have correct members at every depth;
    without it only "is an object" is checked, so each problem is reported at
    its own path. Containers above ``f`` are not checked.
    """
    if f.json_type == "object" and not whole:
        leaf: T.DataType = T.StructType([])
    else:
        leaf = spark_type(f)
    parents = _chain_struct(f, leaf)
    # Parents are declared objects; a parent that is not an object makes the
    # chain fail too, so callers check parents first.
    return _parses(value, parents)


# Options of the syntax check: the same strict parser, without a corrupt field.
_SYNTAX_OPTIONS = {k: v for k, v in PARSE_OPTIONS.items() if k != "columnNameOfCorruptRecord"}


def is_one_object(value: Column) -> Column:
    """True when the text is exactly one JSON object (surrounding white space allowed).

    The text is parsed inside brackets as an array of objects with no
    declared fields, so the parser only tokenizes: anything after the first
    value that is not a comma breaks the array, a second value makes it
    longer than one, and a scalar, ``null`` or nested array is not an object.
    A text with a closing bracket could end the array early and hide what
    follows, so such a text must also parse as the member of an object.
    """
    arr = F.from_json(F.concat(F.lit("["), value, F.lit("]")), T.ArrayType(T.StructType([])), _SYNTAX_OPTIONS)
    member = T.StructType([T.StructField("v", T.StructType([]))])
    obj = F.from_json(F.concat(F.lit('{"v":'), value, F.lit("}")), member, _SYNTAX_OPTIONS)
    whole = ~F.contains(value, F.lit("]")) | obj.getField("v").isNotNull()
    return F.coalesce((F.size(arr) == 1) & F.get(arr, 0).isNotNull() & whole, F.lit(False))


def _status(v: Column, parsed: Column) -> Column:
    ok = parsed.getField(CORRUPT_FIELD).isNull()
    return F.when(~is_one_object(v), F.lit("corrupt")).when(ok, F.lit("valid")).otherwise(F.lit("mistyped"))


def line_status(value: Column | str, schema: EventSchema | str | dict) -> Column:
    """The status of one non-blank line's text under ``schema``, as a Column."""
    v = F.col(value) if isinstance(value, str) else value
    return _status(v, _parse(v, as_schema(schema).struct()))


def status_by_schema(value: Column | str, schema_id: Column | str, schemas: dict) -> Column:
    """Status under the schema each row names; NULL for an id not in ``schemas``.

    A CASE over the known versions: each row evaluates only its own branch,
    so every line is still parsed once.
    """
    v = F.col(value) if isinstance(value, str) else value
    sid = F.col(schema_id) if isinstance(schema_id, str) else schema_id
    out = None
    for k, doc in sorted(schemas.items()):
        branch = line_status(v, doc)
        out = F.when(sid == F.lit(k), branch) if out is None else out.when(sid == F.lit(k), branch)
    return out if out is not None else F.lit(None).cast("string")


def classify(
    lines: DataFrame,
    schema: EventSchema | str | dict,
    value: str = "value",
    keep_blank: bool = False,
    only: list[str] | None = None,
) -> DataFrame:
    """Lines with ``status`` and the typed ``record`` struct added.

    Blank lines are dropped, or kept with status ``blank`` and a NULL record
    when ``keep_blank`` is set.

    ``record`` follows the declared struct. For valid lines it holds every
    value (NULL when missing or null; string properties keep a non-string
    value as its JSON text). For mistyped lines a top-level property of the
    wrong type is NULL, and an object with a type error anywhere inside is
    NULL as a whole. For corrupt lines every property is NULL.

    ``readable`` holds the parser's leaf-level result: for mistyped lines only
    the wrongly typed leaves are NULL. Range checks use it.

    ``only`` names the top-level properties that both structs hold, for jobs that
    read few of them; the status still depends on all.
    """
    base = lines if keep_blank else non_blank(lines, value)
    parse, status, record, readable = _classified_columns(as_schema(schema), value, keep_blank, only and tuple(only))
    # One evaluation of the parse per line: a generator is never inlined into
    # the filters and projections that read its output.
    parsed = base.select("*", F.explode(F.array(parse)).alias("_parsed")).withColumn("status", status)
    return parsed.select(*base.columns, "status", record.alias("record"), readable.alias("readable"))


@lru_cache(maxsize=32)
def _classified_columns(es: EventSchema, value: str, keep_blank: bool, only: tuple[str, ...] | None) -> tuple[Column, ...]:
    """The parse of a line, and from it the status and both structs, as ``classify`` has them.

    Their thousands of calls to Spark take seconds, so they are made once for a
    job that classifies one batch after another.
    """
    struct = es.struct()
    v = F.col(value)
    status = _status(v, F.col("_parsed"))
    if keep_blank:
        status = F.when(is_blank(v), F.lit("blank")).otherwise(status)
    mistyped = F.col("status") == "mistyped"
    readable_rows = F.col("status").isin("valid", "mistyped")
    members = []
    readable = []
    for f in es.fields:
        if only is not None and f.name not in only:
            continue
        got = _worded_as_in(v, F.col("_parsed").getField(f.name), struct[f.name])
        if f.json_type in ("object", "array"):
            got_record = F.when(mistyped & ~field_type_ok(v, f, whole=True), F.lit(None)).otherwise(got)
        else:
            got_record = got
        members.append(F.when(readable_rows, got_record).alias(f.name))
        readable.append(F.when(readable_rows, got).alias(f.name))
    return _parse(v, struct), status, F.struct(*members), F.struct(*readable)


def flat_event(schema: EventSchema | str | dict, record: str = "record") -> list[Column]:
    """The event record flattened to ``EVENT_COLUMNS``.

    ``user_id`` is BIGINT: the integer member number, or, when the schema
    types it as text, the number that text spells if it is a JSON integer
    literal within 64 bits.
    """
    es = as_schema(schema)
    r = F.col(record)
    uid_field = es.find("user", "id")
    uid = r.getField("user").getField("id")
    if uid_field is not None and uid_field.json_type == "string":
        uid = json_integer_text(uid)
    else:
        uid = uid.cast("bigint")
    return [
        r.getField("event_id").cast("string").alias("event_id"),
        r.getField("user").getField("session_id").cast("string").alias("session_id"),
        uid.alias("user_id"),
        r.getField("user").getField("ip").cast("string").alias("ip"),
        r.getField("action").cast("string").alias("action"),
        r.getField("url").cast("string").alias("url"),
        r.getField("timestamp").cast("string").alias("timestamp"),
    ]


def scan_with_json_schema(lines: DataFrame, schema: EventSchema | str | dict) -> DataFrame:
    """One typed row per non-blank line: ``line_id``, ``status`` and the flat event columns."""
    c = classify(lines.select("line_id", "value"), schema)
    return c.select("line_id", "status", *flat_event(schema))


def scan_drop_malformed(lines: DataFrame, schema: EventSchema | str | dict) -> DataFrame:
    """Only valid lines, as typed flat rows; mistyped lines never leak in."""
    c = classify(lines.select("line_id", "value"), schema)
    return c.where(F.col("status") == "valid").select("line_id", *flat_event(schema))


def scan_permissive(lines: DataFrame, schema: EventSchema | str | dict) -> DataFrame:
    """Every non-blank line as a typed flat row, NULL wherever a value cannot be read."""
    c = classify(lines.select("line_id", "value"), schema)
    return c.select("line_id", *flat_event(schema))


def valid_records(lines: DataFrame, schema: EventSchema | str | dict, only: list[str] | None = None) -> DataFrame:
    """Valid lines with their input columns and the typed ``record``, whole or with ``only`` some properties."""
    return classify(lines, schema, only=only).where(F.col("status") == "valid").drop("readable")


# Reference SQL (DuckDB) for classifying lines under the typed-member schema
# (version 2: every leaf text except user.id, an integer). It parses with
# DuckDB's own JSON functions, independently of the Spark code above, and is
# the common head of the reference queries: ``classified`` has every
# non-blank line with its status and JSON text ``j`` (NULL when corrupt);
# ``valid_events`` holds the flat typed columns of valid lines; ``activity``
# the report columns.
CLASSIFIED_LINES_SQL = r"""
WITH nonblank AS (
  SELECT *, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS j
  FROM event_lines WHERE NOT regexp_matches(value, '^[ \t\n\r\f\v]*$')
),
classified AS (
  SELECT *,
    CASE WHEN j IS NULL THEN 'corrupt'
         WHEN coalesce(json_type(j, '$.user') NOT IN ('OBJECT', 'NULL'), false) THEN 'mistyped'
         WHEN coalesce(json_type(j, '$.user.id') NOT IN ('BIGINT', 'UBIGINT', 'NULL'), false) THEN 'mistyped'
         WHEN json_type(j, '$.user.id') = 'UBIGINT'
              AND try_cast(json_extract_string(j, '$.user.id') AS BIGINT) IS NULL THEN 'mistyped'
         ELSE 'valid' END AS status
  FROM nonblank
),
valid_events AS (
  SELECT line_id, file_name, line_no, received_at, value,
    json_extract_string(j, '$.event_id') AS event_id,
    json_extract_string(j, '$.user.session_id') AS session_id,
    try_cast(json_extract_string(j, '$.user.id') AS BIGINT) AS user_id,
    json_extract_string(j, '$.user.ip') AS ip,
    json_extract_string(j, '$.action') AS action,
    json_extract_string(j, '$.url') AS url,
    json_extract_string(j, '$.timestamp') AS timestamp
  FROM classified WHERE status = 'valid'
),
activity AS (
  SELECT line_id, received_at, session_id, user_id, timestamp AS time_stamp,
    substring(string_split(url, '/')[3], 5, greatest(length(string_split(url, '/')[3]) - 7, 0)) AS url_level1,
    string_split(url, '/')[4] AS url_level2,
    string_split(url, '/')[5] AS url_level3,
    action AS activity,
    CASE WHEN regexp_matches(timestamp, '^\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}$')
          AND try_strptime(timestamp, '%d/%m/%Y %H:%M:%S') IS NOT NULL
         THEN substr(timestamp, 7, 4) || substr(timestamp, 4, 2) || substr(timestamp, 1, 2) END AS day_text,
    CASE WHEN day_text IS NOT NULL THEN substr(timestamp, 12, 2) END AS hour_text,
    CASE WHEN day_text IS NOT NULL THEN strptime(timestamp || ' +0000', '%d/%m/%Y %H:%M:%S %z') END AS event_time
  FROM valid_events
)
"""

CLASSIFY_LINES_SQL = CLASSIFIED_LINES_SQL + "SELECT line_id, status FROM classified"

SCAN_DROP_MALFORMED_SQL = CLASSIFIED_LINES_SQL + """
SELECT line_id, event_id, session_id, user_id, ip, action, url, timestamp FROM valid_events
"""

SCAN_PERMISSIVE_SQL = CLASSIFIED_LINES_SQL + """
SELECT line_id,
  json_extract_string(j, '$.event_id') AS event_id,
  CASE WHEN status = 'valid' THEN json_extract_string(j, '$.user.session_id') END AS session_id,
  CASE WHEN status = 'valid' THEN try_cast(json_extract_string(j, '$.user.id') AS BIGINT) END AS user_id,
  CASE WHEN status = 'valid' THEN json_extract_string(j, '$.user.ip') END AS ip,
  json_extract_string(j, '$.action') AS action,
  json_extract_string(j, '$.url') AS url,
  json_extract_string(j, '$.timestamp') AS timestamp
FROM classified
"""

SCAN_WITH_JSON_SCHEMA_SQL = CLASSIFIED_LINES_SQL + """
SELECT line_id, status,
  json_extract_string(j, '$.event_id') AS event_id,
  CASE WHEN status = 'valid' THEN json_extract_string(j, '$.user.session_id') END AS session_id,
  CASE WHEN status = 'valid' THEN try_cast(json_extract_string(j, '$.user.id') AS BIGINT) END AS user_id,
  CASE WHEN status = 'valid' THEN json_extract_string(j, '$.user.ip') END AS ip,
  json_extract_string(j, '$.action') AS action,
  json_extract_string(j, '$.url') AS url,
  json_extract_string(j, '$.timestamp') AS timestamp
FROM classified
"""
