"""Search terms against brute force over the given lines, and by example."""

from __future__ import annotations

import re
from collections import defaultdict
from urllib.parse import unquote_to_bytes

import pytest
from pyspark.sql import functions as F

from clicklane.functions.columns import day_bucket
from clicklane.operators.searches import search_term
from clicklane.plans import batch
from clicklane.sources import ingest
from clicklane.sources.tables import event_lines, schema_document


def plain_term(url: str | None) -> str | None:
    _, mark, query = (url or "").partition("#")[0].partition("?")
    for parameter in query.split("&") if mark else ():
        name, _, text = parameter.partition("=")
        if name in ("search_str", "q"):
            if not re.search("%(?![0-9A-Fa-f]{2})", text):
                try:
                    text = unquote_to_bytes(text.replace("+", " ")).decode()
                except UnicodeDecodeError:
                    pass
            return " ".join(text.lower().split())
    return None


def test_terms_by_example(spark):
    urls = {
        "https://a/b?q=Deck+Oil": "deck oil",
        "https://a/b?x=1&search_str=deck%20%20oil%E2%80%83&q=no#q=z": "deck oil",
        "https://a/b?q=%C3%89t%C3%A9": "été",
        "https://a/b?q=100%+Off": "100%+off",
        "https://a/b?q=%FF+x": "%ff+x",
        "https://a/b?Q=x": None,
        "https://a/b#?q=x": None,
        "https://a/b?q": None,
        "https://a/b?q=a=b?c": "a=b?c",
        None: None,
    }
    got = spark.createDataFrame([(u,) for u in urls], "url string").select("url", F.nullif(search_term(F.col("url")), F.lit(""))).collect()
    assert {u: t for u, t in got} == urls
    assert {u: plain_term(u) or None for u in urls} == urls


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_search_demand(spark, request, folder):
    tables = request.getfixturevalue(folder)
    r = F.col("record")
    valid = ingest.valid_records(event_lines(spark, tables), schema_document(spark, tables, 2))
    found = defaultdict(dict)
    for e in valid.select("value", r["user"]["id"].alias("user"), day_bucket(r["timestamp"]).alias("day"), r["url"].alias("url")).collect():
        if term := plain_term(e.url):
            found[e.day, term][e.value] = e.user
    want = {k: (len(v), len({u for u in v.values() if u is not None})) for k, v in found.items()}
    got = {(r.time_bucket, r.term): (r.searches, r.users) for r in batch.search_demand(spark, tables).collect()}
    assert got == want and want
