"""Data-quality operators over classified lines.

Everything here reads the classified table of ``clicklane.sources.ingest``,
so a line is parsed once however many quality outputs are produced. Per-field
checks (which property is wrongly typed, which bound is broken) are compiled
from the schema document into Column predicates; the extra parses they need
run only for mistyped lines.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicklane.functions.columns import stringify_struct
from clicklane.sources.ingest import (
    CLASSIFIED_LINES_SQL,
    STATUSES,
    as_schema,
    classify,
    field_type_ok,
)
from clicklane.sources.jsonschema import DeclaredField, EventSchema

INVALID_COLUMNS = ["event_id", "user", "action", "url", "timestamp"]
USER_MEMBERS = ["session_id", "id", "ip"]


def corrupt_records(classified: DataFrame) -> DataFrame:
    """The stored text of every corrupt line, byte for byte; duplicates kept."""
    return classified.where(F.col("status") == "corrupt").select(F.col("value").alias("corrupt_record"))


def invalid_records(classified: DataFrame) -> DataFrame:
    """Distinct partly parsed rows of mistyped and corrupt lines, ``user`` rendered as text.

    A corrupt line gives five NULLs, so all corrupt lines collapse into one
    all-NULL row. Rows are kept even when a valid line has the same values:
    they come from the rejected lines alone, not from comparing two reads.
    """
    r = F.col("record")
    return (
        classified.where(F.col("status") != "valid")
        .select(
            r.getField("event_id").cast("string").alias("event_id"),
            stringify_struct(r.getField("user"), USER_MEMBERS).alias("user"),
            r.getField("action").cast("string").alias("action"),
            r.getField("url").cast("string").alias("url"),
            r.getField("timestamp").cast("string").alias("timestamp"),
        )
        .distinct()
    )


def validation_summary(lines: DataFrame, schema) -> DataFrame:
    """Lines per status, always four rows: valid, mistyped, corrupt and blank.

    One pass over the lines (blank ones keep a ``blank`` status), one small
    aggregate; a fixed status list supplies the rows with no line.
    """
    spark = lines.sparkSession
    counts = classify(lines.select("line_id", "value"), schema, keep_blank=True).groupBy("status").count()
    statuses = spark.createDataFrame([(s,) for s in STATUSES + ["blank"]], "status string")
    return statuses.join(F.broadcast(counts), "status", "left").select(
        "status", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("lines")
    )


def _leaf(readable: str, f: DeclaredField) -> Column:
    c = F.col(readable)
    for name in f.path:
        c = c.getField(name)
    return c


def _found_text(c: Column, f: DeclaredField) -> Column:
    if f.json_type == "integer":
        return c.cast("bigint").cast("string")
    return c.cast("string")


def _bound_problems(f: DeclaredField, readable: str) -> list[Column]:
    """(path, rule, found) structs, NULL where the bound holds or the value is NULL."""
    v = _leaf(readable, f)
    out = []

    def problem(broken: Column, rule: str) -> Column:
        return F.when(
            v.isNotNull() & broken,
            F.struct(F.lit(f.dotted).alias("path"), F.lit(rule).alias("rule"), _found_text(v, f).alias("found")),
        )

    if f.json_type in ("integer", "number"):
        if f.minimum is not None:
            out.append(problem(v < F.lit(f.minimum), "minimum"))
        if f.maximum is not None:
            out.append(problem(v > F.lit(f.maximum), "maximum"))
    if f.json_type == "string":
        if f.min_length is not None:
            out.append(problem(F.length(v) < F.lit(f.min_length), "minLength"))
        if f.max_length is not None:
            out.append(problem(F.length(v) > F.lit(f.max_length), "maxLength"))
    return out


def _problem_array(problems: list[Column], element: str) -> Column:
    if not problems:
        return F.array().cast(f"array<{element}>")
    return F.filter(F.array(*problems), lambda p: p.isNotNull())


_RANGE_ELEMENT = "struct<path:string,rule:string,found:string>"


def range_violations(classified: DataFrame, schema) -> DataFrame:
    """One row per (line, path, rule) where a valid line's value breaks a declared bound.

    Bounds are inclusive; string lengths count code points after JSON
    unescaping; NULL and missing values pass. Lines are reported, never dropped.
    """
    es = as_schema(schema)
    problems = [p for f in es.walk() for p in _bound_problems(f, "readable")]
    return (
        classified.where(F.col("status") == "valid")
        .select("line_id", F.explode(_problem_array(problems, _RANGE_ELEMENT)).alias("p"))
        .select("line_id", "p.path", "p.rule", "p.found")
    )


def _type_problems(es: EventSchema, value: Column) -> list[Column]:
    """Per declared non-text path, its path when the value there has the wrong JSON type.

    A path is reported only when its parent object is fine, so a ``user``
    that is not an object reports ``user`` and not ``user.id``.
    """
    ok: dict[tuple[str, ...], Column] = {}
    out = []
    for f in es.walk():
        if f.json_type == "string":
            continue
        this_ok = field_type_ok(value, f, whole=False)
        parent_ok = ok.get(f.path[:-1])
        ok[f.path] = this_ok
        bad = ~this_ok if parent_ok is None else (parent_ok & ~this_ok)
        out.append(F.when(bad, F.lit(f.dotted)))
    return out


_REPORT_ELEMENT = "struct<kind:string,path:string>"


def validation_report(classified: DataFrame, schema) -> DataFrame:
    """Why each non-blank line is rejected or suspicious: kind syntax, type or range, and where.

    Corrupt lines get one ``syntax`` row with a NULL path. Mistyped lines get a
    ``type`` row per wrongly typed property at its own path. Bounds are checked
    on readable values of valid and mistyped lines alike. Clean lines give no row.
    """
    es = as_schema(schema)
    v = F.col("value")
    status = F.col("status")
    type_rows = [
        F.when(p.isNotNull(), F.struct(F.lit("type").alias("kind"), p.alias("path")))
        for p in _type_problems(es, v)
    ]
    range_rows = [
        F.when(p.isNotNull(), F.struct(F.lit("range").alias("kind"), p.getField("path").alias("path")))
        for f in es.walk()
        for p in _bound_problems(f, "readable")
    ]
    syntax = F.array(F.struct(F.lit("syntax").alias("kind"), F.lit(None).cast("string").alias("path")))
    problems = (
        F.when(status == "corrupt", syntax)
        .when(
            status == "mistyped",
            F.concat(_problem_array(type_rows, _REPORT_ELEMENT), _problem_array(range_rows, _REPORT_ELEMENT)),
        )
        .otherwise(_problem_array(range_rows, _REPORT_ELEMENT))
    )
    return classified.select("line_id", F.explode(problems).alias("p")).select("line_id", "p.kind", "p.path")


def validation_reason_totals(report: DataFrame) -> DataFrame:
    """Problems and distinct lines per (kind, path), for a quality dashboard."""
    return report.groupBy("kind", "path").agg(
        F.count(F.lit(1)).alias("problems"), F.count_distinct("line_id").alias("lines")
    )


def schema_version_diff(lines: DataFrame, schema_from, schema_to) -> DataFrame:
    """Lines whose status differs between two schema versions, computed in one pass.

    Both classifications run side by side on the same scan (no join). Corrupt
    lines never differ, since syntax does not depend on the schema.
    """
    a = classify(lines.select("line_id", "value"), schema_from).select("line_id", "value", F.col("status").alias("s1"))
    b = classify(a, schema_to).select("line_id", F.col("s1").alias("status_from"), F.col("status").alias("status_to"))
    return b.where(F.col("status_from") != F.col("status_to"))


def events_without_user(classified: DataFrame) -> DataFrame:
    """Valid lines whose user property is missing or null (members all NULL do not count)."""
    r = F.col("record")
    return classified.where((F.col("status") == "valid") & r.getField("user").isNull()).select(
        "line_id",
        r.getField("event_id").alias("event_id"),
        r.getField("action").alias("action"),
        r.getField("url").alias("url"),
        r.getField("timestamp").alias("timestamp"),
    )


def stringify_user(events: DataFrame, user: str = "user") -> DataFrame:
    """Typed events with ``user`` rendered as '[session_id,id,ip]' text; NULL stays NULL."""
    return events.select("event_id", "loaded_at", stringify_struct(user, USER_MEMBERS).alias("user_text"))


_PATHS_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("kind", T.StringType()),
    ]
)


def _path_walker():
    """A per-batch function listing (line_id, path, kind) of JSON-object lines.

    Kinds: integer (within 64 bits), bignum, fraction, boolean, object, array,
    string, null. Everything the function needs is defined inside it, so
    executors need only the standard library and pandas.
    """

    def walk(batches):
        low, high = -(2**63), 2**63 - 1

        def kind(v):
            if isinstance(v, bool):
                return "boolean"
            if isinstance(v, int):
                return "integer" if low <= v <= high else "bignum"
            if isinstance(v, float):
                return "fraction"
            if isinstance(v, dict):
                return "object"
            if isinstance(v, list):
                return "array"
            if v is None:
                return "null"
            return "string"

        def reject(name):
            raise ValueError(name)

        def paths(text):
            try:
                obj = json.loads(text, parse_constant=reject)
            except ValueError:
                return
            if not isinstance(obj, dict):
                return
            stack = [((), obj)]
            while stack:
                prefix, node = stack.pop()
                for key, val in node.items():
                    path = prefix + (key,)
                    yield ".".join(path), kind(val)
                    if isinstance(val, dict):
                        stack.append((path, val))

        for pdf in batches:
            rows = [
                (lid, path, k)
                for lid, text in zip(pdf["line_id"], pdf["value"])
                for path, k in paths(text)
            ]
            yield pd.DataFrame(rows, columns=["line_id", "path", "kind"])

    return walk


def infer_event_schema(classified: DataFrame) -> DataFrame:
    """Every key path found in the JSON-object lines, with the table type of its values.

    A per-line helper lists (path, value kind) pairs, which Spark groups by
    path. Types: only 64-bit integers give bigint, integers with fractions
    double, booleans boolean, objects struct, arrays array; anything else,
    any string or only nulls give string.
    """
    objects = classified.where(F.col("status") != "corrupt").select("line_id", "value")
    paths = objects.mapInPandas(_path_walker(), _PATHS_SCHEMA)
    kinds = F.collect_set(F.when(F.col("kind") != "null", F.col("kind")))
    agg = paths.groupBy("path").agg(F.count(F.lit(1)).alias("lines"), kinds.alias("kinds"))
    k = F.col("kinds")

    def only(*names: str) -> Column:
        return (F.size(k) > 0) & F.forall(k, lambda x: x.isin(*names))

    spark_type = (
        F.when(only("integer"), "bigint")
        .when(only("integer", "fraction") & F.array_contains(k, "fraction"), "double")
        .when(only("boolean"), "boolean")
        .when(only("object"), "struct")
        .when(only("array"), "array")
        .otherwise("string")
    )
    return agg.select("path", spark_type.alias("spark_type"), "lines")


def schema_drift_keys(classified: DataFrame, schema) -> DataFrame:
    """Key paths that senders use but the schema does not declare, with their line counts.

    Reported at top level and inside declared objects; keys inside undeclared
    keys are not reported separately. Key names compare exactly.
    """

    def undeclared(fields, text: Column, found: Column, prefix: str) -> list[Column]:
        """Per declared object, the paths of its keys that are not among ``fields``; ``found`` holds the parsed object."""
        names = F.array(*[F.lit(f.name) for f in fields]) if fields else F.array().cast("array<string>")
        extra = F.array_except(F.json_object_keys(text), names)
        out = [F.when(found.isNotNull(), F.transform(extra, lambda k: F.concat(F.lit(prefix), k)))]
        for f in fields:
            if f.json_type == "object":
                inner = F.get_json_object(text, f"$['{f.name}']")
                out += undeclared(f.children, inner, found.getField(f.name), f"{prefix}{f.name}.")
        return [F.coalesce(c, F.array().cast("array<string>")) for c in out]

    objects = classified.where(F.col("status") != "corrupt")
    paths = undeclared(as_schema(schema).fields, F.col("value"), F.col("readable"), "")
    return objects.select(F.explode(F.concat(*paths)).alias("path")).groupBy("path").agg(F.count(F.lit(1)).alias("lines"))


# Reference SQL (DuckDB). Statuses and values use the typed-member schema
# (version 2); the bounds are those of the bounded schema (version 3:
# event_id 1..20 characters, user.id at least 1, user.ip at most 45
# characters, action at least 1 character, url at most 2048 characters).
CORRUPT_RECORDS_SQL = CLASSIFIED_LINES_SQL + """
SELECT value AS corrupt_record FROM classified WHERE status = 'corrupt'
"""

INVALID_RECORDS_SQL = CLASSIFIED_LINES_SQL + """
SELECT DISTINCT json_extract_string(j, '$.event_id') AS event_id, CAST(NULL AS VARCHAR) AS "user",
       json_extract_string(j, '$.action') AS action, json_extract_string(j, '$.url') AS url,
       json_extract_string(j, '$.timestamp') AS timestamp
FROM classified WHERE status <> 'valid'
"""

VALIDATION_SUMMARY_SQL = CLASSIFIED_LINES_SQL + r"""
, counts AS (
  SELECT status, count(*) AS lines FROM classified GROUP BY status
  UNION ALL
  SELECT 'blank', count(*) FROM event_lines WHERE regexp_matches(value, '^[ \t\n\r\f\v]*$')
)
SELECT s.status, CAST(coalesce(c.lines, 0) AS BIGINT) AS lines
FROM (VALUES ('valid'), ('mistyped'), ('corrupt'), ('blank')) s(status) LEFT JOIN counts c USING (status)
"""

_READABLE_SQL = """
, readable AS (
  SELECT line_id, status,
    json_extract_string(j, '$.event_id') AS event_id,
    CASE WHEN json_type(j, '$.user') = 'OBJECT' THEN json_extract_string(j, '$.user.ip') END AS ip,
    CASE WHEN json_type(j, '$.user.id') IN ('BIGINT', 'UBIGINT')
         THEN try_cast(json_extract_string(j, '$.user.id') AS BIGINT) END AS user_id,
    json_extract_string(j, '$.action') AS action,
    json_extract_string(j, '$.url') AS url
  FROM classified WHERE status IN ('valid', 'mistyped')
),
bounds AS (
  SELECT line_id, status, 'event_id' AS path, 'minLength' AS rule, event_id AS found FROM readable WHERE length(event_id) < 1
  UNION ALL SELECT line_id, status, 'event_id', 'maxLength', event_id FROM readable WHERE length(event_id) > 20
  UNION ALL SELECT line_id, status, 'user.id', 'minimum', CAST(user_id AS VARCHAR) FROM readable WHERE user_id < 1
  UNION ALL SELECT line_id, status, 'user.ip', 'maxLength', ip FROM readable WHERE length(ip) > 45
  UNION ALL SELECT line_id, status, 'action', 'minLength', action FROM readable WHERE length(action) < 1
  UNION ALL SELECT line_id, status, 'url', 'maxLength', url FROM readable WHERE length(url) > 2048
)
"""

RANGE_VIOLATIONS_SQL = CLASSIFIED_LINES_SQL + _READABLE_SQL + """
SELECT line_id, path, rule, found FROM bounds WHERE status = 'valid'
"""

VALIDATION_REPORT_SQL = CLASSIFIED_LINES_SQL + _READABLE_SQL + """
, report AS (
  SELECT line_id, 'syntax' AS kind, CAST(NULL AS VARCHAR) AS path FROM classified WHERE status = 'corrupt'
  UNION ALL
  SELECT line_id, 'type',
         CASE WHEN coalesce(json_type(j, '$.user') NOT IN ('OBJECT', 'NULL'), false) THEN 'user' ELSE 'user.id' END
  FROM classified WHERE status = 'mistyped'
  UNION ALL
  SELECT line_id, 'range', path FROM bounds
)
SELECT * FROM report
"""

VALIDATION_REASON_TOTALS_SQL = VALIDATION_REPORT_SQL.replace(
    "SELECT * FROM report",
    "SELECT kind, path, count(*) AS problems, count(DISTINCT line_id) AS lines FROM report GROUP BY ALL",
)

SCHEMA_VERSION_DIFF_SQL = CLASSIFIED_LINES_SQL + """
SELECT line_id, status_from, status AS status_to FROM (
  SELECT line_id, status,
    CASE WHEN status = 'corrupt' THEN 'corrupt'
         WHEN coalesce(json_type(j, '$.user') NOT IN ('OBJECT', 'NULL'), false) THEN 'mistyped'
         ELSE 'valid' END AS status_from
  FROM classified)
WHERE status_from <> status
"""

EVENTS_WITHOUT_USER_SQL = CLASSIFIED_LINES_SQL + """
SELECT line_id, json_extract_string(j, '$.event_id') AS event_id, json_extract_string(j, '$.action') AS action,
       json_extract_string(j, '$.url') AS url, json_extract_string(j, '$.timestamp') AS timestamp
FROM classified WHERE status = 'valid' AND coalesce(json_type(j, '$.user'), 'NULL') = 'NULL'
"""

STRINGIFY_USER_SQL = """
SELECT event_id, loaded_at,
  CASE WHEN "user" IS NOT NULL THEN '[' || coalesce("user".session_id, 'null') || ','
       || coalesce(CAST("user".id AS VARCHAR), 'null') || ',' || coalesce("user".ip, 'null') || ']' END AS user_text
FROM landed_events
"""
