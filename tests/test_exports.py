"""Written outputs read back equal the rows they were written from."""

from collections import Counter

from clicklane.plans import batch, incremental
from clicklane.sources.tables import fresh_dir


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_backfill_final_table_equals_counts(spark, sf0001):
    out = fresh_dir(spark, "backfill")
    late = incremental.backfill_late_days(spark, sf0001, out=out)
    assert _rows(incremental.backfilled_counts(spark, out)) == _rows(batch.activity_counts(spark, sf0001))
    for r in late.collect():
        assert r.time_bucket[:8] < r.received_date.strftime("%Y%m%d") and r.lines > 0
