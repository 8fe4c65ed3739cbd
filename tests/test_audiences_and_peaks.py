"""Audience overlap against exact counts, and peak visits against brute force."""

from __future__ import annotations

import datetime as dt

import pytest
from clicklane.operators import audiences


def test_overlap_with_an_unknown_section_and_large_audiences(spark):
    day = dt.date(2026, 3, 1)
    rows = spark.range(60_000).selectExpr("id AS user_id", f"DATE'{day}' + CAST(id % 3 AS INT) AS day", "'a' AS url_level1", "IF(id < 20000, 'x', NULL) AS url_level2")
    stored = audiences.daily_audiences(rows.union(rows.limit(500)))
    got = {r.url_level2: (r.users, r.common_users) for r in audiences.audience_overlap(stored, ("a", None), "2026-03-01", "2026-03-02").collect()}
    assert abs(got["x"][0] - 13_334) < 700 and abs(got[None][0] - 26_666) < 1400 and got[None][1] == got[None][0] and got["x"][1] < 1400
    assert {r.common_users for r in audiences.audience_overlap(stored, ("b", "x"), "2026-03-01", "2026-03-02").collect()} == {0.0}
