"""Audience summaries of site sections, from which any range of days can be answered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SECTION = ["url_level1", "url_level2"]
#: Summaries hold up to 2^14 hashes of users; smaller audiences are counted exactly, larger ones with a standard error of 0.8 %.
LOG2_SIZE = 14
AUDIENCE = "url_level1 string, url_level2 string, day date, users binary"


def daily_audiences(visits: DataFrame) -> DataFrame:
    """(url_level1, url_level2, day, users): a theta sketch of the users of each section on each day.

    ``visits`` has ``user_id``, ``day`` and the section; ``url_level2`` may be NULL. A
    sketch has a bounded size, whatever the audience, and merging those of several days
    counts every user once.
    """
    return visits.groupBy(*SECTION, "day").agg(F.theta_sketch_agg("user_id", LOG2_SIZE).alias("users"))


def audience_overlap(audiences: DataFrame, section: tuple[str, str | None], first_day: str, last_day: str) -> DataFrame:
    """(url_level1, url_level2, users, common_users) for each section used from ``first_day`` to ``last_day``, both included.

    ``common_users`` also used ``section`` in that time, on whatever days. Only the
    stored summaries of ``daily_audiences`` are read.
    """
    merged = audiences.where(F.col("day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    merged = merged.groupBy(*SECTION).agg(F.theta_union_agg("users", LOG2_SIZE).alias("users"))
    own = [F.col(c).eqNullSafe(F.lit(v)) for c, v in zip(SECTION, section)]
    chosen = merged.where(own[0] & own[1]).select("users").scalar()  # one sketch of bounded size, or none
    estimate = lambda sketch: F.theta_sketch_estimate(sketch).cast("double")
    common = F.coalesce(estimate(F.theta_intersection(F.col("users"), chosen)), F.lit(0.0))
    return merged.select(*SECTION, estimate(F.col("users")).alias("users"), common.alias("common_users"))
