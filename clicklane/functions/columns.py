"""Column expressions used by the reports: URL levels, event times, text rendering.

Every function takes and returns ``Column`` objects built from built-in Spark
expressions, so they stay inside whole-stage code generation and are safe under
ANSI mode (no out-of-range indexing, no throwing casts).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Format of event time text: day/month/year hour:minute:second, all padded.
# A leap second would be moved into the next minute, so seconds end at 59.
EVENT_TIME_PATTERN = r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}:[0-5]\d\z"

# Characters of the host that the level-1 rule cuts: the first four
# ("www.") and the last three (".au").
HOST_HEAD_CUT = 4
HOST_TAIL_CUT = 3


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def url_pieces(url: Column | str) -> Column:
    """The URL split on '/', keeping empty pieces (so 'https:' and '' come first)."""
    return F.split(_col(url), "/", -1)


def url_host(url: Column | str) -> Column:
    """Piece 3 of the split URL (the host for 'scheme://host/...'); NULL if absent."""
    return F.get(url_pieces(url), 2)


def url_level1(url: Column | str) -> Column:
    """The host with its first 4 and last 3 characters removed; '' for 7 characters or fewer."""
    host = url_host(url)
    keep = F.greatest(F.length(host) - (HOST_HEAD_CUT + HOST_TAIL_CUT), F.lit(0))
    return F.substring(host, HOST_HEAD_CUT + 1, keep)


def url_level(url: Column | str, level: int) -> Column:
    """Level 2 or 3: URL piece 4 or 5 verbatim (query and fragment attached); NULL past the end."""
    if level == 1:
        return url_level1(url)
    return F.get(url_pieces(url), level + 1)


def url_levels(url: Column | str, host: str = "trim") -> list[Column]:
    """The three report levels of a URL, named url_level1..3.

    ``host='trim'`` cuts level 1 from the host by fixed widths (the report
    rule); ``host='strip_www'`` makes level 1 the site: the host with only a
    leading 'www.' removed, which suits any domain.
    """
    u = _col(url)
    if host not in ("trim", "strip_www"):
        raise ValueError(f"host must be 'trim' or 'strip_www', got {host!r}")
    level1 = url_level1(u) if host == "trim" else site_of_host(url_host(u))
    return [
        level1.alias("url_level1"),
        url_level(u, 2).alias("url_level2"),
        url_level(u, 3).alias("url_level3"),
    ]


def site_of_host(host: Column | str) -> Column:
    """The host with one leading 'www.' removed, matched in any case; the rest kept as written."""
    h = _col(host)
    return F.when(F.lower(F.substring(h, 1, 4)) == "www.", F.substring(h, 5, F.length(h))).otherwise(h)


def event_time(text: Column | str) -> Column:
    """Event time text 'dd/MM/yyyy HH:mm:ss' as a TIMESTAMP, the wall clock taken as UTC.

    The text must match the padded pattern exactly (no surrounding spaces) and
    name a real calendar date and time; anything else gives NULL. The result
    does not depend on the session time zone.
    """
    t = _col(text)

    def part(pos: int, n: int) -> Column:
        return F.substring(t, pos, n).cast("int")

    return F.when(
        t.rlike(EVENT_TIME_PATTERN),
        F.try_make_timestamp(
            part(7, 4), part(4, 2), part(1, 2), part(12, 2), part(15, 2), part(18, 2), F.lit("UTC")
        ),
    )


def day_bucket(text: Column | str) -> Column:
    """'yyyyMMdd00' for a parseable event time text, else NULL (the hour is always 00)."""
    t = _col(text)
    return F.when(
        event_time(t).isNotNull(),
        F.concat(F.substring(t, 7, 4), F.substring(t, 4, 2), F.substring(t, 1, 2), F.lit("00")),
    )


def hour_bucket(text: Column | str) -> Column:
    """'yyyyMMddHH' with the real hour of a parseable event time text, else NULL."""
    t = _col(text)
    return F.when(
        event_time(t).isNotNull(),
        F.concat(F.substring(t, 7, 4), F.substring(t, 4, 2), F.substring(t, 1, 2), F.substring(t, 12, 2)),
    )


def time_bucket(text: Column | str, granularity: str = "day") -> Column:
    """Report bucket of an event time text at 'day' (hour fixed to 00) or 'hour' granularity."""
    if granularity == "day":
        return day_bucket(text)
    if granularity == "hour":
        return hour_bucket(text)
    raise ValueError(f"granularity must be 'day' or 'hour', got {granularity!r}")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a TIMESTAMP, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """A TIMESTAMP truncated to its UTC hour, independent of the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(ts)) / 3600) * 3600)


def stringify_struct(c: Column | str, members: list[str]) -> Column:
    """'[m1,m2,...]' from a struct's members in the given order; a NULL member is 'null'.

    NULL stays NULL. Members are cast to text first, so mixed member types never
    coerce each other.
    """
    s = _col(c)
    parts = F.array(*[s.getField(m).cast("string") for m in members])
    return F.when(s.isNotNull(), F.concat(F.lit("["), F.array_join(parts, ",", "null"), F.lit("]")))


def json_integer_text(text: Column | str) -> Column:
    """The BIGINT value of text that is a JSON integer literal within 64 bits, else NULL."""
    t = _col(text)
    return F.when(t.rlike(r"^-?(0|[1-9][0-9]*)\z"), t.try_cast("bigint"))
