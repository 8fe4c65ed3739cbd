import datetime as dt

import pytest
from clicklane.functions.columns import (
    day_bucket,
    event_time,
    hour_bucket,
    site_of_host,
    stringify_struct,
    url_host,
    url_levels,
)


@pytest.mark.parametrize(
    "url, levels",
    [
        ("https://www.example.com.au/a/b/c", ("example.com", "a", "b")),
        ("https://www.example.org/", ("example.", "", None)),
        ("https://e.io", ("", None, None)),
        ("https://ex.test", ("", None, None)),
        ("https://www.example.com.au/offers?area=north&sort=price", ("example.com", "offers?area=north&sort=price", None)),
        ("https://blog.example.net/x/#top/", (".example.", "x", "#top")),
        # No scheme: piece 3 is 'plumbers', so the levels shift.
        ("www.example.com.au/find/plumbers", ("b", None, None)),
        (None, (None, None, None)),
    ],
)
def test_url_levels(spark, url, levels):
    row = spark.createDataFrame([(url,)], "url string").select(*url_levels("url")).first()
    assert tuple(row) == levels


def test_site_from_host(spark):
    df = spark.createDataFrame(
        [("https://www.example.com.au/x",), ("https://WWW.EXAMPLE.COM.AU/",), ("https://m.example.com.au/",), ("x",)], "url string"
    )
    got = [tuple(r) for r in df.select(url_host("url").alias("h")).select("h", site_of_host("h")).collect()]
    assert got == [
        ("www.example.com.au", "example.com.au"),
        ("WWW.EXAMPLE.COM.AU", "EXAMPLE.COM.AU"),
        ("m.example.com.au", "m.example.com.au"),
        (None, None),
    ]


@pytest.mark.parametrize(
    "text, when, day, hour",
    [
        ("17/03/2026 06:41:09", dt.datetime(2026, 3, 17, 6, 41, 9), "2026031700", "2026031706"),
        ("05/11/2025 09:59:59", dt.datetime(2025, 11, 5, 9, 59, 59), "2025110500", "2025110509"),
        ("31/02/2024 01:00:00", None, None, None),
        ("3/2/2024 01:00:00", None, None, None),
        (" 17/03/2026 06:41:09", None, None, None),
        ("2026-03-01T15:42:51Z", None, None, None),
        ("1772398205", None, None, None),
        ("02/02/2017 24:00:00", None, None, None),
        ("31/12/2026 23:59:60", None, None, None),
        ("31/12/2026 23:59:59\n", None, None, None),
        ("", None, None, None),
        (None, None, None, None),
    ],
)
def test_event_time_and_buckets(spark, text, when, day, hour):
    r = spark.createDataFrame([(text,)], "t string").select(
        event_time("t").alias("e"), day_bucket("t").alias("d"), hour_bucket("t").alias("h")
    ).first()
    assert (r["e"], r["d"], r["h"]) == (when, day, hour)


def test_stringify_struct(spark):
    df = spark.createDataFrame(
        [(("1000000044", None, "10.1.2.3"),), (("s", 5, None),), (None,)],
        "u struct<session_id:string,id:bigint,ip:string>",
    )
    got = [r[0] for r in df.select(stringify_struct("u", ["session_id", "id", "ip"])).collect()]
    assert got == ["[1000000044,null,10.1.2.3]", "[s,5,null]", None]
