"""Reviewed bot verdicts joined to activity, and a learned bot score.

Verdicts are one row per labelled user (the latest label wins). The table is
a small fraction of the users; the joins leave the strategy to adaptive
execution, which broadcasts the verdicts only when their measured size is
under the broadcast threshold and otherwise sort-merges with skew splitting
for hot users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklane.functions.columns import time_bucket
from clicklane.operators.reports import activity_counts
from clicklane.sources.ingest import CLASSIFIED_LINES_SQL


def latest_verdicts(labels: DataFrame) -> DataFrame:
    """``user_id, is_bot`` from each user's label with the greatest ``labeled_at``."""
    return labels.groupBy("user_id").agg(F.max_by("is_bot", "labeled_at").alias("is_bot"))


def with_verdicts(activity: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Activity rows with the user's verdict (NULL for NULL or unlabelled users)."""
    return activity.join(verdicts, "user_id", "left")


def bot_traffic_share(activity: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Per day bucket: all events and those of bots, humans and unlabelled users."""
    v = F.col("is_bot")
    return (
        with_verdicts(activity, verdicts)
        .select(time_bucket("time_stamp").alias("time_bucket"), "is_bot")
        .groupBy("time_bucket")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(v).alias("bot_events"),
            F.count_if(~v).alias("human_events"),
            F.count_if(v.isNull()).alias("unlabeled_events"),
        )
    )


def activity_counts_excluding_bots(activity: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Daily activity counts over rows whose user is not reviewed as a bot.

    Users reviewed as bots are removed with an anti join, so NULL and
    unlabelled users stay.
    """
    bots = verdicts.where(F.col("is_bot")).select("user_id")
    kept = activity.join(bots, "user_id", "left_anti")
    return activity_counts(kept)


# Reference SQL (DuckDB): the latest verdict per user, joined to activity rows
# of the typed-member schema.
_VERDICTS_SQL = CLASSIFIED_LINES_SQL + """
, verdicts AS (SELECT user_id, arg_max(is_bot, labeled_at) AS is_bot FROM bot_labels GROUP BY user_id)
"""

BOT_TRAFFIC_SHARE_SQL = _VERDICTS_SQL + """
SELECT day_text || '00' AS time_bucket, count(*) AS events,
  count(*) FILTER (WHERE v.is_bot) AS bot_events, count(*) FILTER (WHERE NOT v.is_bot) AS human_events,
  count(*) FILTER (WHERE v.is_bot IS NULL) AS unlabeled_events
FROM activity a LEFT JOIN verdicts v ON a.user_id = v.user_id GROUP BY ALL
"""

ACTIVITY_COUNTS_EXCLUDING_BOTS_SQL = _VERDICTS_SQL + """
SELECT day_text || '00' AS time_bucket, url_level1, url_level2, activity,
       count(activity) AS activity_count, count(DISTINCT user_id) AS user_count
FROM activity a
WHERE NOT EXISTS (SELECT 1 FROM verdicts v WHERE v.user_id = a.user_id AND v.is_bot)
GROUP BY ALL
"""
