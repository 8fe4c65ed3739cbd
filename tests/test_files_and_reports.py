"""Partner files, reports from SQL text, campaign credit and the merge of both feeds, on made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from clicklane.plans import sql_reports
from clicklane.sources.partner_files import PARTNER_COLUMNS, partner_lines
from tests.rows import TEXT_SCHEMA, TYPED_SCHEMA, event

HEADER = ",".join(PARTNER_COLUMNS) + "\n"
URL = "https://www.example.com.au/tiling"
TIME = "17/03/2026 06:41:09"


def test_partner_records_become_lines(spark, tmp_path):
    (tmp_path / "a.csv").write_text(HEADER + f'1, s ,7,,"a,""b""\nc",{URL},{TIME}\n2,,x7,,,,\n3,only two\n', newline="")
    xml = f"<events><event><event_id>1</event_id><session_id> s </session_id><id>7</id><action>a,\"b\"\nc</action><url>{URL}</url><timestamp>{TIME}</timestamp></event>"
    (tmp_path / "a.xml").write_text(xml + "<event><event_id>2</event_id><id>x7</id><url></url></event></events>")
    first = f'{{"event_id":"1","user":{{"session_id":" s ","id":7}},"action":"a,\\"b\\"\\nc","url":"{URL}","timestamp":"{TIME}"}}'
    second = '{"event_id":"2","user":{"id":"x7"}}'
    read = lambda kind, schema: [r["value"] for r in partner_lines(spark, str(tmp_path / f"a.{kind}"), kind, schema).collect()]
    assert read("csv", TYPED_SCHEMA) == [first, second, "3,only two"]
    assert read("xml", TYPED_SCHEMA) == [first, second]
    assert read("xml", TEXT_SCHEMA)[0] == first.replace(":7", ':"7"')


def test_parameters_of_a_report_are_only_values(spark, sf0001, tmp_path):
    (tmp_path / "sites.sql").write_text("SELECT url_level1, count(*) AS n FROM user_activity WHERE url_level1 = :site OR :site = 'all' GROUP BY url_level1")
    rows = lambda site: sql_reports.report_from_sql_file(spark, sf0001, tmp_path / "sites.sql", {"site": site}).collect()
    assert len(rows("example.com")) == 1 and len(rows("all")) > 1
    assert rows("x' OR '1'='1") == [] and rows("'; DROP VIEW user_activity") == []
    assert not spark.catalog.tableExists("user_activity")
    assert [tuple(r) for r in sql_reports.report_from_sql_file(spark, sf0001, f"file://{tmp_path}/sites.sql", {"site": "example.com"}).collect()] == [tuple(r) for r in rows("example.com")]
    with pytest.raises(Exception, match="site"):
        sql_reports.report_from_sql_file(spark, sf0001, tmp_path / "sites.sql", {})
