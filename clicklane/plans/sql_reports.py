"""Reports that analysts keep as SQL text files."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from clicklane.operators.reports import ACTIVITY_COUNTS_SQL
from clicklane.plans import batch

#: The tables that a report can read, and the jobs that yield their rows.
TABLES = {"user_activity": batch.user_activity, "activity_counts": batch.activity_counts}
SECTION_TOTALS = Path(__file__).with_name("section_totals.sql")


def query_text(spark: SparkSession, path: str | Path) -> str:
    """The text of a file next to the job, or of one in a store that only Spark reaches (``scheme://...``)."""
    if "://" in str(path):
        return spark.read.text(str(path), wholetext=True).first()["value"]
    return Path(path).read_text(encoding="utf-8")


def own_session(spark: SparkSession) -> SparkSession:
    """A session with the settings of ``spark`` and no temporary views, so that reports run side by side."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def report_from_sql_file(spark: SparkSession, tables_dir: str, path: str | Path = SECTION_TOTALS, values: dict[str, object] | None = None) -> DataFrame:
    """The result of the query in the file at ``path``, which may read the tables of ``TABLES``.

    ``values`` fill the query's named parameters (``:site``). They are bound as
    values after the query is parsed, so text in them never becomes SQL. By
    default this is the report of section totals for one site in March 2026.
    """
    if values is None:
        values = {"site": "example.com", "first_bucket": "2026030100", "last_bucket": "2026033000"}
    session = own_session(spark)
    for name, job in TABLES.items():
        job(session, tables_dir).createOrReplaceTempView(name)
    return session.sql(query_text(spark, path), args=values)


# Reference SQL (DuckDB) for the report of section totals.
SECTION_TOTALS_SQL = f"""
SELECT url_level2, activity, sum(activity_count)::BIGINT AS activity_count, count(DISTINCT time_bucket) AS days
FROM ({ACTIVITY_COUNTS_SQL})
WHERE url_level1 = 'example.com' AND time_bucket BETWEEN '2026030100' AND '2026033000'
GROUP BY url_level2, activity
"""
