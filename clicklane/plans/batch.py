"""Batch jobs over a warehouse folder of Parquet tables.

Each job takes a ``SparkSession`` and the folder holding the tables
(``event_lines``, ``event_schemas``, ``landed_events``, ``delivery_files``,
``bot_labels``) and returns a lazy DataFrame. The schema document is looked up
by id on the driver (a few kilobytes); all event work is Spark's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicklane.functions.columns import (
    day_bucket,
    event_time,
    hour_bucket,
    site_of_host,
    url_host,
    url_levels,
    utc_date,
)
from clicklane.operators import bots, delivery, feeds, graph, models, quality, reports, searches
from clicklane.sources import ingest
from clicklane.sources.ingest import CLASSIFIED_LINES_SQL
from clicklane.sources.jsonschema import schema_field_rows
from clicklane.sources.tables import (
    BOT_LABELS,
    DELIVERY_FILES,
    LANDED_EVENTS,
    event_lines,
    read_table,
    schema_document,
    schema_documents,
)

DEFAULT_SCHEMA = 2
BOUNDED_SCHEMA = 3


def _classified(spark: SparkSession, tables_dir: str, schema_id: int, keep_blank: bool = False) -> DataFrame:
    doc = schema_document(spark, tables_dir, schema_id)
    return ingest.classify(event_lines(spark, tables_dir), doc, keep_blank=keep_blank)


def _activity(spark: SparkSession, tables_dir: str, schema_id: int = DEFAULT_SCHEMA, **kw) -> DataFrame:
    doc = schema_document(spark, tables_dir, schema_id)
    return reports.user_activity(event_lines(spark, tables_dir), doc, **kw)


def _valid_events(spark: SparkSession, tables_dir: str, schema_id: int = DEFAULT_SCHEMA) -> DataFrame:
    doc = schema_document(spark, tables_dir, schema_id)
    return ingest.scan_drop_malformed(event_lines(spark, tables_dir), doc)


# -- scans ------------------------------------------------------------------


def scan_with_json_schema(spark: SparkSession, tables_dir: str, schema_id: int = DEFAULT_SCHEMA) -> DataFrame:
    """Every non-blank line typed by the schema document, with its status."""
    doc = schema_document(spark, tables_dir, schema_id)
    return ingest.scan_with_json_schema(event_lines(spark, tables_dir), doc)


def scan_drop_malformed(spark: SparkSession, tables_dir: str, schema_id: int = DEFAULT_SCHEMA) -> DataFrame:
    """Only lines that parse and fit the declared types."""
    return _valid_events(spark, tables_dir, schema_id)


def scan_permissive(spark: SparkSession, tables_dir: str, schema_id: int = DEFAULT_SCHEMA) -> DataFrame:
    """Every non-blank line, NULL wherever a value cannot be read."""
    doc = schema_document(spark, tables_dir, schema_id)
    return ingest.scan_permissive(event_lines(spark, tables_dir), doc)


def classify_lines(spark: SparkSession, tables_dir: str, schema_id: int = DEFAULT_SCHEMA) -> DataFrame:
    """line_id and status (valid, mistyped, corrupt) of every non-blank line."""
    return _classified(spark, tables_dir, schema_id).select("line_id", "status")


def validation_summary(spark: SparkSession, tables_dir: str, schema_id: int = DEFAULT_SCHEMA) -> DataFrame:
    """Lines per status, blank included; the gate for writing rejects."""
    doc = schema_document(spark, tables_dir, schema_id)
    return quality.validation_summary(event_lines(spark, tables_dir), doc)


def infer_event_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key paths and value types found in the raw lines, no schema used."""
    # Syntax does not depend on the schema; version 1 keeps the parse cheapest.
    return quality.infer_event_schema(_classified(spark, tables_dir, 1))


def schema_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every declared property of every schema document, with table type and bounds.

    The schema table is a fixed handful of small documents, compiled on the
    driver exactly as every job compiles the document it validates with.
    """
    out = T.StructType(
        [
            T.StructField("schema_id", T.LongType()),
            T.StructField("path", T.StringType()),
            T.StructField("json_type", T.StringType()),
            T.StructField("nullable", T.BooleanType()),
            T.StructField("spark_type", T.StringType()),
            T.StructField("minimum", T.DoubleType()),
            T.StructField("maximum", T.DoubleType()),
            T.StructField("min_length", T.LongType()),
            T.StructField("max_length", T.LongType()),
        ]
    )
    rows = [r for sid, doc in sorted(schema_documents(spark, tables_dir).items()) for r in schema_field_rows(sid, doc)]
    return spark.createDataFrame([tuple(r[c] for c in out.fieldNames()) for r in rows], out)


# -- activity and reports ---------------------------------------------------


def user_activity(spark: SparkSession, tables_dir: str, schema_id: int = DEFAULT_SCHEMA) -> DataFrame:
    """One activity row per valid line, the URL cut into three levels."""
    return _activity(spark, tables_dir, schema_id)


def user_activity_loose_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity rows under the all-text schema: member numbers stay text."""
    return _activity(spark, tables_dir, 1)


def activity_counts(spark: SparkSession, tables_dir: str, schema_id: int = DEFAULT_SCHEMA) -> DataFrame:
    """Actions and distinct users per day bucket, site, section and action."""
    return reports.activity_counts(_activity(spark, tables_dir, schema_id))


def activity_counts_by_site(spark: SparkSession, tables_dir: str, schema_id: int = DEFAULT_SCHEMA) -> DataFrame:
    """Daily counts keyed by the real site name (host without a leading www.) instead of the width cut."""
    return reports.activity_counts(_activity(spark, tables_dir, schema_id, host="strip_www"))


def activity_counts_hourly(spark: SparkSession, tables_dir: str, schema_id: int = DEFAULT_SCHEMA) -> DataFrame:
    """Activity counts with true hourly buckets."""
    return reports.activity_counts(_activity(spark, tables_dir, schema_id), granularity="hour")


def approx_activity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily counts with distinct users estimated by a HyperLogLog++ sketch."""
    return reports.approx_activity_counts(_activity(spark, tables_dir))


def top_sections_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten busiest sections of each day."""
    return reports.top_sections_per_day(reports.activity_counts(_activity(spark, tables_dir)))


def approx_top_sections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About the ten busiest sections of each day, from a frequent-items sketch."""
    return reports.approx_top_sections(_activity(spark, tables_dir))


def daily_site_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and site: events, distinct users and distinct visits."""
    return reports.daily_site_summary(_activity(spark, tables_dir, with_session=True))


def user_daily_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user and day: events and distinct sections."""
    return reports.user_daily_actions(_activity(spark, tables_dir))


def action_mix_by_section(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per section: a column per action with its row count."""
    return reports.action_mix_by_section(_activity(spark, tables_dir))


def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per visit: users, events, first and last event time, sections seen."""
    return reports.session_summary(_activity(spark, tables_dir, with_session=True))


def ip_user_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client address: distinct users, distinct visits and events."""
    ev = _valid_events(spark, tables_dir)
    return (
        ev.where(F.col("ip").isNotNull() & (F.col("ip") != ""))
        .groupBy("ip")
        .agg(
            F.count_distinct("user_id").alias("users"),
            F.count_distinct("session_id").alias("sessions"),
            F.count(F.lit(1)).alias("events"),
        )
    )


def search_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and search term: searches and distinct users."""
    doc = schema_document(spark, tables_dir, DEFAULT_SCHEMA)
    r = F.col("record")
    valid = ingest.valid_records(event_lines(spark, tables_dir).select("value"), doc)
    return searches.search_demand(
        valid.select("value", r["user"]["id"].alias("user_id"), day_bucket(r["timestamp"]).alias("time_bucket"), r["url"].alias("url"))
    )


def late_arrivals(spark: SparkSession, tables_dir: str, max_lag_seconds: int = 3600) -> DataFrame:
    """Valid events received more than ``max_lag_seconds`` after they happened."""
    doc = schema_document(spark, tables_dir, DEFAULT_SCHEMA)
    valid = ingest.valid_records(event_lines(spark, tables_dir).select("line_id", "received_at", "value"), doc)
    t = valid.select("line_id", event_time(F.col("record.timestamp")).alias("event_time"), "received_at")
    lag_micros = F.unix_micros("received_at") - F.unix_micros("event_time")
    return (
        t.where(F.col("event_time").isNotNull())
        .where(lag_micros > F.lit(int(max_lag_seconds) * 1_000_000))
        .select("line_id", "event_time", "received_at", F.floor(lag_micros / 1_000_000).cast("bigint").alias("lag_seconds"))
    )


def approx_arrival_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of arrival delay per arrival day."""
    doc = schema_document(spark, tables_dir, DEFAULT_SCHEMA)
    valid = ingest.valid_records(event_lines(spark, tables_dir).select("line_id", "received_at", "value"), doc)
    t = valid.select(event_time(F.col("record.timestamp")).alias("et"), "received_at").where(F.col("et").isNotNull())
    lag = (F.unix_micros("received_at") - F.unix_micros("et")) / 1_000_000
    return (
        t.select(utc_date("received_at").alias("received_date"), lag.alias("lag"))
        .groupBy("received_date")
        .agg(F.count(F.lit(1)).alias("lines"), F.percentile_approx("lag", [0.5, 0.9, 0.99], 10000).alias("q"))
        .select(
            "received_date",
            "lines",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def url_levels_of_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct page address of valid events cut into the three report levels."""
    ev = _valid_events(spark, tables_dir)
    return ev.where(F.col("url").isNotNull()).select("url").distinct().select("url", *url_levels("url"))


def site_from_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct page address with its host and its site (host without a leading www.)."""
    ev = _valid_events(spark, tables_dir)
    u = ev.where(F.col("url").isNotNull()).select("url").distinct()
    return u.select("url", url_host("url").alias("host")).select("url", "host", site_of_host("host").alias("site"))


def parse_event_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct event time text with its timestamp, day bucket and hour bucket."""
    ev = _valid_events(spark, tables_dir)
    t = ev.where(F.col("timestamp").isNotNull()).select(F.col("timestamp").alias("time_text")).distinct()
    return t.select(
        "time_text",
        event_time("time_text").alias("event_time"),
        day_bucket("time_text").alias("day_bucket"),
        hour_bucket("time_text").alias("hour_bucket"),
    )


# -- quality ------------------------------------------------------------------


def invalid_records(spark: SparkSession, tables_dir: str, schema_id: int = DEFAULT_SCHEMA) -> DataFrame:
    """Distinct partly parsed rows of rejected lines."""
    return quality.invalid_records(_classified(spark, tables_dir, schema_id))


def corrupt_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw text of every line that is not one JSON object."""
    return quality.corrupt_records(_classified(spark, tables_dir, DEFAULT_SCHEMA))


def range_violations(spark: SparkSession, tables_dir: str, schema_id: int = BOUNDED_SCHEMA) -> DataFrame:
    """Each value of a valid line that breaks a declared bound."""
    doc = schema_document(spark, tables_dir, schema_id)
    c = ingest.classify(event_lines(spark, tables_dir).select("line_id", "value"), doc)
    return quality.range_violations(c, doc)


def validation_report(spark: SparkSession, tables_dir: str, schema_id: int = BOUNDED_SCHEMA) -> DataFrame:
    """Why each line failed or looks suspicious: syntax, type or range, and where."""
    doc = schema_document(spark, tables_dir, schema_id)
    c = ingest.classify(event_lines(spark, tables_dir).select("line_id", "value"), doc)
    return quality.validation_report(c, doc)


def validation_reason_totals(spark: SparkSession, tables_dir: str, schema_id: int = BOUNDED_SCHEMA) -> DataFrame:
    """Problem totals per kind and field."""
    return quality.validation_reason_totals(validation_report(spark, tables_dir, schema_id))


def schema_version_diff(spark: SparkSession, tables_dir: str, from_schema: int = 1, to_schema: int = 2) -> DataFrame:
    """Lines whose status changes between two schema versions."""
    a = schema_document(spark, tables_dir, from_schema)
    b = schema_document(spark, tables_dir, to_schema)
    return quality.schema_version_diff(event_lines(spark, tables_dir), a, b)


def schema_drift_keys(spark: SparkSession, tables_dir: str, schema_id: int = DEFAULT_SCHEMA) -> DataFrame:
    """Keys that senders put in events but the schema does not declare."""
    doc = schema_document(spark, tables_dir, schema_id)
    return quality.schema_drift_keys(ingest.classify(event_lines(spark, tables_dir), doc), doc)


def events_without_user(spark: SparkSession, tables_dir: str, schema_id: int = DEFAULT_SCHEMA) -> DataFrame:
    """Valid events that carry no user at all."""
    return quality.events_without_user(_classified(spark, tables_dir, schema_id))


def validate_by_declared_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line validated under the schema version its delivery file declares."""
    docs = schema_documents(spark, tables_dir)
    declared = read_table(spark, tables_dir, DELIVERY_FILES).select("file_name", "schema_id").distinct()
    lines = ingest.non_blank(event_lines(spark, tables_dir).select("line_id", "file_name", "value"))
    j = lines.join(declared, "file_name", "left")
    status = F.when(F.col("schema_id").isNull(), F.lit("unannounced")).otherwise(
        ingest.status_by_schema("value", "schema_id", docs)
    )
    return j.select("line_id", "schema_id", status.alias("status"))


def stringify_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed events with the nested user rendered as flat text."""
    return quality.stringify_user(read_table(spark, tables_dir, LANDED_EVENTS))


# -- deliveries ---------------------------------------------------------------


def delivery_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: lines per status."""
    c = _classified(spark, tables_dir, DEFAULT_SCHEMA, keep_blank=True)
    return delivery.delivery_quality(c)


def missing_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files announced but not received, and received but not announced."""
    return delivery.missing_deliveries(
        event_lines(spark, tables_dir), read_table(spark, tables_dir, DELIVERY_FILES)
    )


def dedup_redelivered_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct non-blank line text: its first copy and the number of copies."""
    return delivery.first_copies(ingest.non_blank(event_lines(spark, tables_dir)))


def dedup_activity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily activity counts with each distinct line text counted once."""
    doc = schema_document(spark, tables_dir, DEFAULT_SCHEMA)
    firsts = delivery.first_copies(ingest.non_blank(event_lines(spark, tables_dir))).select("line_id", "value")
    return reports.activity_counts(reports.user_activity(firsts, doc))


# -- feeds --------------------------------------------------------------------


def _landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LANDED_EVENTS)


def combine_event_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed events of both feeds stacked, every row kept."""
    return feeds.combine_event_sources(_valid_events(spark, tables_dir), _landed(spark, tables_dir))


def events_in_both_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct events both feeds recorded identically."""
    return feeds.events_in_both_sources(_valid_events(spark, tables_dir), _landed(spark, tables_dir))


def events_only_in_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct events of the raw feed that the landed feed lacks in identical form."""
    return feeds.events_only_in_lines(_valid_events(spark, tables_dir), _landed(spark, tables_dir))


def source_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct events found in exactly one feed, with the feed named."""
    return feeds.source_mismatches(_valid_events(spark, tables_dir), _landed(spark, tables_dir))


def dedup_landed_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest landed version of each event."""
    return feeds.dedup_landed_events(_landed(spark, tables_dir))


def event_id_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event ids that label different line texts."""
    doc = schema_document(spark, tables_dir, DEFAULT_SCHEMA)
    valid = ingest.valid_records(event_lines(spark, tables_dir).select("line_id", "value"), doc)
    return feeds.event_id_conflicts(valid.select(F.col("record.event_id").alias("event_id"), "value"))


def unified_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event of either feed once, gaps in its latest line filled from the landed version."""
    doc = schema_document(spark, tables_dir, DEFAULT_SCHEMA)
    valid = ingest.valid_records(event_lines(spark, tables_dir).select("line_id", "line_no", "received_at", "value"), doc)
    valid = valid.select("line_id", "line_no", "received_at", *ingest.flat_event(doc))
    return feeds.unified_events(valid, _landed(spark, tables_dir))


# -- bots ---------------------------------------------------------------------


def _verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bots.latest_verdicts(read_table(spark, tables_dir, BOT_LABELS))


def bot_traffic_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: events from reviewed bots, reviewed humans and unlabelled users."""
    return bots.bot_traffic_share(_activity(spark, tables_dir), _verdicts(spark, tables_dir))


def activity_counts_excluding_bots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily activity counts without traffic of users reviewed as bots."""
    return bots.activity_counts_excluding_bots(_activity(spark, tables_dir), _verdicts(spark, tables_dir))



# -- graphs and models ----------------------------------------------------------


def identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User ids linked by shared visits and addresses, with each cluster's smallest id and size."""
    return graph.identity_clusters(_valid_events(spark, tables_dir))


def section_transition_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sections ranked by a random surfer following visitors' moves between them."""
    doc = schema_document(spark, tables_dir, DEFAULT_SCHEMA)
    a = reports.user_activity(event_lines(spark, tables_dir), doc, keep=["line_id"], with_session=True)
    a = a.withColumn("event_time", event_time("time_stamp")).where(
        F.col("session_id").isNotNull()
        & F.col("event_time").isNotNull()
        & F.col("url_level1").isNotNull()
        & F.col("url_level2").isNotNull()
    )
    return graph.section_transition_rank(a)


def bot_user_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A learned likelihood of automated traffic for every active user."""
    feats = models.user_features(_valid_events(spark, tables_dir))
    return models.bot_scores(feats, _verdicts(spark, tables_dir))


def hourly_volume_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site hours whose event volume departs from the learned daily and weekly pattern."""
    a = _activity(spark, tables_dir, keep=["received_at"])
    return models.hourly_volume_anomalies(a.withColumnRenamed("time_stamp", "timestamp"))

# Reference SQL (DuckDB) for the jobs above that have no operator module of
# their own; statuses and values use the typed-member schema.
USER_ACTIVITY_LOOSE_SCHEMA_SQL = CLASSIFIED_LINES_SQL + """
SELECT json_extract_string(j, '$.user.id') AS user_id, json_extract_string(j, '$.timestamp') AS time_stamp,
  substring(string_split(u, '/')[3], 5, greatest(length(string_split(u, '/')[3]) - 7, 0)) AS url_level1,
  string_split(u, '/')[4] AS url_level2, string_split(u, '/')[5] AS url_level3,
  json_extract_string(j, '$.action') AS activity
FROM (SELECT *, json_extract_string(j, '$.url') AS u FROM classified
      WHERE status <> 'corrupt' AND coalesce(json_type(j, '$.user') IN ('OBJECT', 'NULL'), true))
"""

IP_USER_FANOUT_SQL = CLASSIFIED_LINES_SQL + """
SELECT ip, count(DISTINCT user_id) AS users, count(DISTINCT session_id) AS sessions, count(*) AS events
FROM valid_events WHERE ip IS NOT NULL AND ip <> '' GROUP BY ip
"""

LATE_ARRIVALS_SQL = CLASSIFIED_LINES_SQL + """
SELECT line_id, event_time, received_at,
       CAST(floor((epoch_us(received_at) - epoch_us(event_time)) / 1000000) AS BIGINT) AS lag_seconds
FROM activity WHERE event_time IS NOT NULL AND epoch_us(received_at) - epoch_us(event_time) > CAST(3600 AS BIGINT) * 1000000
"""

URL_LEVELS_SQL = CLASSIFIED_LINES_SQL + """
SELECT DISTINCT url,
  substring(string_split(url, '/')[3], 5, greatest(length(string_split(url, '/')[3]) - 7, 0)) AS url_level1,
  string_split(url, '/')[4] AS url_level2, string_split(url, '/')[5] AS url_level3
FROM valid_events WHERE url IS NOT NULL
"""

SITE_FROM_URL_SQL = CLASSIFIED_LINES_SQL + """
SELECT url, host, CASE WHEN lower(substring(host, 1, 4)) = 'www.' THEN substring(host, 5) ELSE host END AS site
FROM (SELECT DISTINCT url, string_split(url, '/')[3] AS host FROM valid_events WHERE url IS NOT NULL)
"""

PARSE_EVENT_TIMES_SQL = CLASSIFIED_LINES_SQL + """
SELECT DISTINCT time_stamp AS time_text, event_time, day_text || '00' AS day_bucket, day_text || hour_text AS hour_bucket
FROM activity WHERE time_stamp IS NOT NULL
"""

VALIDATE_BY_DECLARED_SCHEMA_SQL = CLASSIFIED_LINES_SQL + """
, declared AS (SELECT DISTINCT file_name, schema_id FROM delivery_files)
SELECT c.line_id, d.schema_id,
  CASE WHEN d.schema_id IS NULL THEN 'unannounced'
       WHEN d.schema_id = 1 THEN
         CASE WHEN c.status = 'corrupt' THEN 'corrupt'
              WHEN coalesce(json_type(c.j, '$.user') NOT IN ('OBJECT', 'NULL'), false) THEN 'mistyped'
              ELSE 'valid' END
       ELSE c.status END AS status
FROM classified c LEFT JOIN declared d ON c.file_name = d.file_name
"""
