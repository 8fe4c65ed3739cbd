"""Activity rows and the reports counted from them.

``user_activity`` flattens each valid event into one row with the URL cut into
three levels; it is a single projection with no shuffle. ``activity_counts``
groups those rows by time bucket, site, section and action and counts actions
and distinct users: Spark plans it as a partial aggregate on (keys, user) and
a final one on the keys, so a hot user or page is pre-combined map-side before
any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklane.functions.columns import event_time, time_bucket, url_levels
from clicklane.sources.ingest import CLASSIFIED_LINES_SQL, valid_records

ACTIVITY_COLUMNS = ["user_id", "time_stamp", "url_level1", "url_level2", "url_level3", "activity"]
# The properties of an event that activity rows are made from.
ACTIVITY_PROPERTIES = ["user", "action", "url", "timestamp"]
COUNT_KEYS = ["time_bucket", "url_level1", "url_level2", "activity"]
SECTION = ["url_level1", "url_level2"]


def activity_rows(
    valid: DataFrame, keep: list[str] | None = None, with_session: bool = False, host: str = "trim"
) -> DataFrame:
    """Activity columns from classified valid rows.

    ``keep`` names input columns to carry along (``line_id``, ``received_at``
    ...); ``with_session`` adds the visit id ``session_id``; ``host`` picks
    the level-1 rule of ``url_levels``.
    """
    r = F.col("record")
    extra = [r.getField("user").getField("session_id").alias("session_id")] if with_session else []
    return valid.select(
        *(keep or []),
        *extra,
        r.getField("user").getField("id").alias("user_id"),
        r.getField("timestamp").alias("time_stamp"),
        *url_levels(r.getField("url"), host),
        r.getField("action").alias("activity"),
    )


def user_activity(
    lines: DataFrame, schema, keep: list[str] | None = None, with_session: bool = False, host: str = "trim"
) -> DataFrame:
    """One activity row per valid line; repeated lines repeat, nothing is deduplicated.

    ``user_id`` keeps the schema's type of ``user.id``; ``time_stamp`` is the
    event time text unchanged; ``url_level1..3`` follow ``url_levels``;
    ``activity`` is the action unchanged.
    """
    return activity_rows(valid_records(lines, schema, ACTIVITY_PROPERTIES), keep, with_session, host)


def activity_counts(activity: DataFrame, granularity: str = "day") -> DataFrame:
    """Actions and distinct users per (time_bucket, url_level1, url_level2, activity).

    NULL is an ordinary group value. ``activity_count`` counts non-NULL
    actions (a NULL-action group has 0); ``user_count`` counts distinct
    non-NULL users exactly. ``url_level3`` is not a key.
    """
    return (
        activity.select(
            time_bucket("time_stamp", granularity).alias("time_bucket"),
            "url_level1",
            "url_level2",
            "activity",
            "user_id",
        )
        .groupBy(*COUNT_KEYS)
        .agg(
            F.count("activity").alias("activity_count"),
            F.count_distinct("user_id").alias("user_count"),
        )
    )


def approx_activity_counts(activity: DataFrame, log2_size: int = 14) -> DataFrame:
    """Daily counts with distinct users estimated by HyperLogLog sketches.

    A sketch starts as a short list of hashes and grows to ``2 ** log2_size``
    registers at most, so small groups cost little and are counted almost
    exactly; large ones have a standard error of about 0.8 % by default.
    """
    return (
        activity.select(
            time_bucket("time_stamp").alias("time_bucket"), "url_level1", "url_level2", "activity", "user_id"
        )
        .groupBy(*COUNT_KEYS)
        .agg(
            F.count("activity").alias("activity_count"),
            F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", log2_size)), F.lit(0)).cast("double").alias("approx_user_count"),
        )
    )


def section_day_totals(counts: DataFrame) -> DataFrame:
    """Summed activity_count per (time_bucket, section) over all actions, non-NULL days only."""
    return (
        counts.where(F.col("time_bucket").isNotNull())
        .groupBy("time_bucket", *SECTION)
        .agg(F.sum("activity_count").cast("bigint").alias("activity_count"))
    )


def top_sections_per_day(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest sections of each day, ranked 1..k.

    Ties go to the smaller url_level1 then url_level2 (code-point order, NULLs
    last). The window sorts one day's section totals, already reduced to one
    row per section, so its size is bounded by the number of sections.
    """
    totals = section_day_totals(counts)
    w = Window.partitionBy("time_bucket").orderBy(
        F.col("activity_count").desc(), F.col("url_level1").asc_nulls_last(), F.col("url_level2").asc_nulls_last()
    )
    return (
        totals.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("time_bucket", F.col("rank").cast("int"), *SECTION, "activity_count")
    )


def approx_top_sections(activity: DataFrame, k: int = 10, max_items_tracked: int = 10000) -> DataFrame:
    """Approximate ``k`` busiest sections per day from a frequent-items sketch.

    Each day's sections feed ``approx_top_k``, whose sketch tracks at most
    ``max_items_tracked`` items however many rows or sections a day has, so
    memory per group stays bounded. Its count error is a small fraction of
    the day's total (well under 1% at the default size). The section is
    encoded as JSON text so NULL levels stay distinct items.
    """
    item = F.to_json(F.struct(*SECTION))
    top = (
        activity.where(F.col("activity").isNotNull())
        .select(time_bucket("time_stamp").alias("time_bucket"), item.alias("item"))
        .where(F.col("time_bucket").isNotNull())
        .groupBy("time_bucket")
        .agg(F.expr(f"approx_top_k(item, {int(k)}, {int(max_items_tracked)})").alias("top"))
    )
    section_type = "url_level1 string, url_level2 string"
    return top.select("time_bucket", F.inline("top")).select(
        "time_bucket",
        F.from_json("item", section_type).alias("s"),
        F.col("count").cast("double").alias("est_count"),
    ).select("time_bucket", "s.url_level1", "s.url_level2", "est_count")


def daily_site_summary(activity: DataFrame) -> DataFrame:
    """Per day and site: events, distinct users and distinct sessions."""
    return (
        activity.select(time_bucket("time_stamp").alias("time_bucket"), "url_level1", "user_id", "session_id")
        .groupBy("time_bucket", "url_level1")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("user_id").alias("users"),
            F.count_distinct("session_id").alias("sessions"),
        )
    )


def user_daily_actions(activity: DataFrame) -> DataFrame:
    """Per user and day: events and distinct (url_level1, url_level2) sections with both set."""
    section = F.when(
        F.col("url_level1").isNotNull() & F.col("url_level2").isNotNull(), F.struct(*SECTION)
    )
    return (
        activity.where(F.col("user_id").isNotNull())
        .select("user_id", time_bucket("time_stamp").alias("time_bucket"), section.alias("section"))
        .groupBy("user_id", "time_bucket")
        .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("section").alias("sections"))
    )


# Actions that get their own column in the action mix, in column order.
MIX_ACTIONS = ["page_view", "button_click", "list_directory", "claim", "search"]


def action_mix_by_section(activity: DataFrame) -> DataFrame:
    """Pivot: per section, rows of each known action, of any other action and of none.

    Written as conditional counts rather than ``pivot`` so the output columns
    are fixed and the scan needs no extra pass to find pivot values.
    """
    a = F.col("activity")
    known = [F.count_if(a == F.lit(name)).alias(name) for name in MIX_ACTIONS]
    other = F.count_if(a.isNotNull() & ~a.isin(*MIX_ACTIONS)).alias("other")
    none = F.count_if(a.isNull()).alias("none")
    return activity.groupBy(*SECTION).agg(*known, other, none)


def session_summary(activity: DataFrame) -> DataFrame:
    """Per session: distinct users, events, first and last parseable event time, distinct sections."""
    section = F.when(
        F.col("url_level1").isNotNull() & F.col("url_level2").isNotNull(), F.struct(*SECTION)
    )
    return (
        activity.where(F.col("session_id").isNotNull())
        .select("session_id", "user_id", event_time("time_stamp").alias("t"), section.alias("section"))
        .groupBy("session_id")
        .agg(
            F.count_distinct("user_id").alias("users"),
            F.count(F.lit(1)).alias("events"),
            F.min("t").alias("first_time"),
            F.max("t").alias("last_time"),
            F.count_distinct("section").alias("sections"),
        )
    )


# Reference SQL (DuckDB) for the reports, over the typed-member schema.

USER_ACTIVITY_SQL = CLASSIFIED_LINES_SQL + """
SELECT user_id, time_stamp, url_level1, url_level2, url_level3, activity FROM activity
"""

ACTIVITY_COUNTS_SQL = CLASSIFIED_LINES_SQL + """
SELECT day_text || '00' AS time_bucket, url_level1, url_level2, activity,
       count(activity) AS activity_count, count(DISTINCT user_id) AS user_count
FROM activity GROUP BY ALL
"""

ACTIVITY_COUNTS_HOURLY_SQL = CLASSIFIED_LINES_SQL + """
SELECT day_text || hour_text AS time_bucket, url_level1, url_level2, activity,
       count(activity) AS activity_count, count(DISTINCT user_id) AS user_count
FROM activity GROUP BY ALL
"""

TOP_SECTIONS_PER_DAY_SQL = CLASSIFIED_LINES_SQL + """
, totals AS (
  SELECT day_text || '00' AS time_bucket, url_level1, url_level2, count(activity) AS activity_count
  FROM activity WHERE day_text IS NOT NULL GROUP BY ALL
)
SELECT time_bucket, CAST(rank AS INTEGER) AS rank, url_level1, url_level2, activity_count FROM (
  SELECT *, row_number() OVER (PARTITION BY time_bucket ORDER BY activity_count DESC,
         url_level1 ASC NULLS LAST, url_level2 ASC NULLS LAST) AS rank FROM totals)
WHERE rank <= 10
"""

DAILY_SITE_SUMMARY_SQL = CLASSIFIED_LINES_SQL + """
SELECT day_text || '00' AS time_bucket, url_level1, count(*) AS events,
       count(DISTINCT user_id) AS users, count(DISTINCT session_id) AS sessions
FROM activity GROUP BY ALL
"""

USER_DAILY_ACTIONS_SQL = CLASSIFIED_LINES_SQL + """
SELECT user_id, day_text || '00' AS time_bucket, count(*) AS events,
       count(DISTINCT CASE WHEN url_level1 IS NOT NULL AND url_level2 IS NOT NULL
                           THEN url_level1 || chr(0) || url_level2 END) AS sections
FROM activity WHERE user_id IS NOT NULL GROUP BY ALL
"""

ACTION_MIX_BY_SECTION_SQL = CLASSIFIED_LINES_SQL + """
SELECT url_level1, url_level2,
  count(*) FILTER (WHERE activity = 'page_view') AS page_view,
  count(*) FILTER (WHERE activity = 'button_click') AS button_click,
  count(*) FILTER (WHERE activity = 'list_directory') AS list_directory,
  count(*) FILTER (WHERE activity = 'claim') AS claim,
  count(*) FILTER (WHERE activity = 'search') AS search,
  count(*) FILTER (WHERE activity IS NOT NULL AND activity NOT IN
                   ('page_view', 'button_click', 'list_directory', 'claim', 'search')) AS other,
  count(*) FILTER (WHERE activity IS NULL) AS none
FROM activity GROUP BY ALL
"""

SESSION_SUMMARY_SQL = CLASSIFIED_LINES_SQL + """
SELECT session_id, count(DISTINCT user_id) AS users, count(*) AS events,
       min(event_time) AS first_time, max(event_time) AS last_time,
       count(DISTINCT CASE WHEN url_level1 IS NOT NULL AND url_level2 IS NOT NULL
                           THEN url_level1 || chr(0) || url_level2 END) AS sections
FROM activity WHERE session_id IS NOT NULL GROUP BY ALL
"""

ACTIVITY_COUNTS_BY_SITE_SQL = CLASSIFIED_LINES_SQL + """
, by_site AS (
  SELECT a.*, CASE WHEN lower(substring(h, 1, 4)) = 'www.' THEN substring(h, 5) ELSE h END AS site
  FROM (SELECT activity.*, string_split(v.url, '/')[3] AS h
        FROM activity JOIN valid_events v USING (line_id)) a
)
SELECT day_text || '00' AS time_bucket, site AS url_level1, url_level2, activity,
       count(activity) AS activity_count, count(DISTINCT user_id) AS user_count
FROM by_site GROUP BY ALL
"""
