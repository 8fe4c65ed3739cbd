"""Delivered files and lines: per-file quality, manifest reconciliation, redeliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklane.sources.ingest import CLASSIFIED_LINES_SQL


def delivery_quality(statuses: DataFrame) -> DataFrame:
    """Per delivered file: its lines and how many were valid, mistyped, corrupt or blank.

    ``statuses`` holds every line (blank ones included) with ``file_name``,
    ``received_at`` and ``status``.
    """
    s = F.col("status")
    return statuses.groupBy("file_name").agg(
        F.max("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(s == "valid").alias("valid"),
        F.count_if(s == "mistyped").alias("mistyped"),
        F.count_if(s == "corrupt").alias("corrupt"),
        F.count_if(s == "blank").alias("blank"),
    )


def missing_deliveries(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Files announced but never received ('not_received') and received but never announced.

    One shuffle: both sides are tagged, unioned and grouped by file name.
    """
    got = lines.select("file_name", F.lit(True).alias("received"), F.lit(False).alias("announced"))
    ann = manifest.select("file_name", F.lit(False).alias("received"), F.lit(True).alias("announced"))
    g = got.unionByName(ann).groupBy("file_name").agg(
        F.bool_or("received").alias("received"), F.bool_or("announced").alias("announced")
    )
    return g.where(F.col("received") != F.col("announced")).select(
        "file_name", F.when(F.col("announced"), "not_received").otherwise("not_announced").alias("problem")
    )


def first_copies(lines: DataFrame) -> DataFrame:
    """One row per distinct line text: the first copy's line_id, the text and its copies.

    First means earliest received_at, then file_name, line_no, line_id.
    ``min_by`` keeps this a map-side-combined aggregate, so a text repeated
    millions of times costs one partial row per task.
    """
    order = F.struct("received_at", "file_name", "line_no", "line_id")
    return lines.groupBy("value").agg(
        F.min_by("line_id", order).alias("line_id"), F.count(F.lit(1)).alias("copies")
    ).select("line_id", "value", "copies")


# Reference SQL (DuckDB), statuses under the typed-member schema.
DELIVERY_QUALITY_SQL = CLASSIFIED_LINES_SQL + r"""
, statuses AS (
  SELECT file_name, received_at, status FROM classified
  UNION ALL
  SELECT file_name, received_at, 'blank' FROM event_lines WHERE regexp_matches(value, '^[ \t\n\r\f\v]*$')
)
SELECT file_name, max(received_at) AS received_at, count(*) AS lines,
  count(*) FILTER (WHERE status = 'valid') AS valid, count(*) FILTER (WHERE status = 'mistyped') AS mistyped,
  count(*) FILTER (WHERE status = 'corrupt') AS corrupt, count(*) FILTER (WHERE status = 'blank') AS blank
FROM statuses GROUP BY file_name
"""

MISSING_DELIVERIES_SQL = """
SELECT file_name, 'not_received' AS problem FROM
  (SELECT file_name FROM delivery_files EXCEPT SELECT file_name FROM event_lines)
UNION ALL
SELECT file_name, 'not_announced' FROM
  (SELECT file_name FROM event_lines EXCEPT SELECT file_name FROM delivery_files)
"""

DEDUP_REDELIVERED_LINES_SQL = r"""
SELECT line_id, value, copies FROM (
  SELECT line_id, value, count(*) OVER (PARTITION BY value) AS copies,
    row_number() OVER (PARTITION BY value ORDER BY received_at, file_name, line_no, line_id) AS rn
  FROM event_lines WHERE NOT regexp_matches(value, '^[ \t\n\r\f\v]*$'))
WHERE rn = 1
"""

DEDUP_ACTIVITY_COUNTS_SQL = CLASSIFIED_LINES_SQL + """
, firsts AS (
  SELECT line_id FROM (SELECT line_id, row_number() OVER (PARTITION BY value
    ORDER BY received_at, file_name, line_no, line_id) AS rn FROM nonblank) WHERE rn = 1
)
SELECT day_text || '00' AS time_bucket, url_level1, url_level2, activity,
       count(activity) AS activity_count, count(DISTINCT user_id) AS user_count
FROM activity WHERE line_id IN (SELECT line_id FROM firsts) GROUP BY ALL
"""
