"""What visitors search for, read from the query strings of page addresses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEARCH_PARAMETERS = ("search_str", "q")
UNREADABLE = "\ufffd"  # what the decoder puts in place of bytes that are no UTF-8


def decoded(text: Column) -> Column:
    """``text`` with '+' as a space and %XX as bytes of UTF-8; unchanged if it can't be read so."""
    plain = F.try_url_decode(text)
    spelled = F.contains(text, F.lit(UNREADABLE)) | F.contains(F.upper(text), F.lit("%EF%BF%BD"))
    readable = ~text.rlike("%(?![0-9A-Fa-f]{2})") & (spelled | ~F.contains(plain, F.lit(UNREADABLE)))
    return F.when(readable, plain).otherwise(text)


def search_term(url: Column, parameters: tuple[str, ...] = SEARCH_PARAMETERS) -> Column:
    """The search in a page address: lower case, single spaces, none outside. NULL without one of ``parameters``."""
    query = F.regexp_extract(url, r"^[^#?]*\?([^#]*)", 1)
    found = F.filter(F.split(query, "&"), lambda p: F.substring_index(p, "=", 1).isin(*parameters))
    text = decoded(F.regexp_extract(F.get(found, 0), "(?s)^[^=]*=(.*)$", 1))
    return F.trim(F.regexp_replace(F.lower(text), r"(?U)\s+", " "))


def search_demand(events: DataFrame) -> DataFrame:
    """(time_bucket, term, searches, users) from ``events`` (``value``, ``user_id``, ``time_bucket``, ``url``).

    Events with equal ``value`` count once; only those with a term are compared.
    """
    searches = events.withColumn("term", search_term(F.col("url"))).where(F.col("term") != "")
    once = searches.groupBy("value").agg(F.first(F.struct("time_bucket", "term", "user_id")).alias("s")).select("s.*")
    return once.groupBy("time_bucket", "term").agg(F.count(F.lit(1)).alias("searches"), F.count_distinct("user_id").alias("users"))
