"""Physical plan shape of the core jobs: built-in expressions only, few shuffles, one parse."""

import re

from clicklane.plans import batch


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_jobs_run_no_python(spark, sf0001):
    for job in [batch.user_activity, batch.activity_counts, batch.invalid_records, batch.validation_report,
                batch.source_mismatches, batch.dedup_landed_events]:
        p = _plan(job(spark, sf0001))
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p, job.__name__


def test_user_activity_has_no_shuffle_and_parses_once(spark, sf0001):
    p = _plan(batch.user_activity(spark, sf0001))
    assert "Exchange" not in p
    # The full-schema parse runs once per line, inside a generator; the other
    # parses are fallbacks evaluated only for lines that parse fails on.
    assert p.count("from_json(StructField(event_id") == 1
    assert "Generate explode(array(from_json(StructField(event_id" in p


def test_activity_counts_shuffles_at_most_twice(spark, sf0001):
    p = _plan(batch.activity_counts(spark, sf0001))
    assert p.count("Exchange hashpartitioning") <= 2


def _read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<[^\n]*?>)(?:\n|$)", plan)


def test_scan_reads_only_needed_columns(spark, sf0001):
    assert _read_schemas(_plan(batch.user_activity(spark, sf0001))) == ["struct<value:string>"]


def test_late_arrivals_scan_prunes_columns(spark, sf0001):
    schemas = _read_schemas(_plan(batch.late_arrivals(spark, sf0001)))
    assert any("received_at" in x for x in schemas)
    assert not any("file_name" in x or "line_no" in x for x in schemas)
