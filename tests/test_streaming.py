"""Streaming jobs on made-up arrivals, against brute-force answers."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clicklane.operators import reports
from clicklane.plans.incremental import CountsStore, StopRequested
from clicklane.sources.tables import fresh_dir
from clicklane.streaming import streams
from tests.rows import TYPED_SCHEMA, event, lines_df

T0 = dt.datetime(2026, 3, 2)


def _arrivals(spark):
    # Made-up lines arriving at four times: a redelivery within a day, one after
    # more than a day, a late event and an event from a clock far in the past.
    values = [
        event(eid="1", uid="7", ts="01/03/2026 10:00:00"),
        event(eid="2", uid="8", ts="01/03/2026 22:00:00"),
        event(eid="1", uid="7", ts="01/03/2026 10:00:00"),
        event(eid="3", uid="9", ts="02/03/2026 12:00:00", action="claim"),
        event(eid="4", uid="7", ts="01/03/2026 09:00:00"),
        "{broken",
        event(eid="1", uid="7", ts="01/03/2026 10:00:00"),
        event(eid="5", uid="7", ts="03/03/2026 08:00:00"),
        event(eid="6", uid="10", ts="01/01/2020 00:00:00"),
        "   ",
    ]
    received = (
        [T0] * 2
        + [T0 + dt.timedelta(hours=20)] * 3
        + [T0 + dt.timedelta(days=1, hours=1)]
        + [T0 + dt.timedelta(days=2)] * 3
        + [T0 + dt.timedelta(days=2)]
    )
    return lines_df(spark, values, received=received)


def _landing(spark, lines):
    root = fresh_dir(spark, "stream_test")
    streams.stage_arrivals(lines, f"{root}/landing")
    return root, f"{root}/landing"


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_stream_counts_survive_crashes(spark):
    lines = _arrivals(spark)
    want = _rows(reports.activity_counts(reports.user_activity(lines, TYPED_SCHEMA)))
    root, landing = _landing(spark, lines)
    store = CountsStore(spark, f"{root}/counts")
    for fail_in, fail_after in [(1, None), (None, 2), (None, None)]:
        fn = streams.counts_writer(store, TYPED_SCHEMA, fail_in_batch=fail_in, fail_after_commit=fail_after)
        try:
            streams._run(streams.line_stream(spark, landing, 1).writeStream.foreachBatch(fn), f"{root}/cp")
        except Exception as e:
            assert "StopRequested" in str(e)
    assert _rows(store.counts()) == want


def test_stream_dedup_remembers_one_day(spark):
    lines = _arrivals(spark)
    root, landing = _landing(spark, lines)
    kept = streams.first_copies(streams.line_stream(spark, landing, 1))
    streams._run(kept.writeStream.format("parquet").option("path", f"{root}/kept"), f"{root}/cp")
    got = sorted(r.line_id for r in spark.read.parquet(f"{root}/kept").collect())
    # Line 3 repeats line 1 within 20 hours; line 7 comes 28 hours after line 3.
    assert got == [1, 2, 4, 5, 6, 7, 8, 9]


def test_stream_dedup_keeps_lines_that_land_late(spark):
    # Made-up texts that land one by one, the last with the earliest arrival time.
    hours = [5, 6, 7, 0]
    lines = lines_df(spark, [event(eid=str(h)) for h in hours], received=[T0 + dt.timedelta(hours=h) for h in hours])
    root = fresh_dir(spark, "stream_test")
    for line_id in [1, 2, 3, 4]:
        lines.where(F.col("line_id") == line_id).coalesce(1).write.mode("append").parquet(f"{root}/landing")
    kept = streams.first_copies(streams.line_stream(spark, f"{root}/landing", 1))
    streams._run(kept.writeStream.format("parquet").option("path", f"{root}/kept"), f"{root}/cp")
    assert sorted(r.line_id for r in spark.read.parquet(f"{root}/kept").collect()) == [1, 2, 3, 4]


# Before the second arrival the watermark is 01/03 22:00 - 6h = 16:00, so its
# 10:00 redelivery and 09:00 line are dropped; before the last arrival it is
# 02/03 12:00 - 6h, so its 01/03 10:00 copy and the 2020 line are dropped.
KEPT_HOURS = {
    (dt.datetime(2026, 3, 1, 10), "page_view"): (1, 1),
    (dt.datetime(2026, 3, 1, 22), "page_view"): (1, 1),
    (dt.datetime(2026, 3, 2, 12), "claim"): (1, 1),
    (dt.datetime(2026, 3, 3, 8), "page_view"): (1, 1),
}


def _hours(store):
    return {(r.window_start, r.activity): (r.activity_count, r.user_count) for r in store.counts().collect()}


def test_watermark_drops_only_lines_behind_it(spark):
    lines = _arrivals(spark).repartition(3)
    # One file per micro-batch splits an arrival's files across batches.
    for files_per_batch in [1, 2, 50]:
        root, landing = _landing(spark, lines)
        store = CountsStore(spark, f"{root}/counts", keys=streams.HOUR_KEYS)
        fn = streams.watermarked_writer(store, TYPED_SCHEMA, f"{root}/marks")
        streams._run(streams.line_stream(spark, landing, files_per_batch).writeStream.foreachBatch(fn), f"{root}/cp")
        assert _hours(store) == KEPT_HOURS, files_per_batch


def test_event_times_of_a_stopped_batch_are_ignored(spark, monkeypatch):
    root = fresh_dir(spark, "stream_test")
    store = CountsStore(spark, f"{root}/counts", keys=streams.HOUR_KEYS)
    write = streams.watermarked_writer(store, TYPED_SCHEMA, f"{root}/marks")

    def stop(*_, **__):
        raise StopRequested

    with monkeypatch.context() as patch:
        patch.setattr(CountsStore, "merge", stop)
        with pytest.raises(StopRequested):
            write(_arrivals(spark), 0)
    # The greatest event time of each arrival with countable lines is stored before the counts.
    assert spark.read.parquet(f"{root}/marks").count() == 3
    write(_arrivals(spark), 0)
    assert _hours(store) == KEPT_HOURS


def test_long_backlog_lands_in_few_batches(spark):
    # Made-up lines of forty arrival times, not in order.
    received = [T0 + dt.timedelta(hours=7 * i % 40) for i in range(40)]
    lines = lines_df(spark, [event(eid=str(i)) for i in range(40)], received=received)
    landing = f"{fresh_dir(spark, 'stream_test')}/landing"
    seen = []
    for _ in streams.land(lines, landing):
        seen.append({r.received_at for r in spark.read.parquet(landing).collect()})
    assert 4 < len(seen) <= 8
    assert len(seen[-1]) == spark.read.parquet(landing).count() == 40
    for before, after in zip(seen, seen[1:]):
        assert max(before) < min(after - before)


def test_dedup_forgets_texts_older_than_the_window():
    import hashlib

    import pandas as pd

    class State:
        """Stands in for the state of one group of texts."""

        exists, get = False, None

        def update(self, value):
            self.exists, self.get = True, value

    def lines(*rows):
        texts = [hashlib.sha256(v.encode()).digest() for _, v in rows]
        columns = {"text": texts, "value": [v for _, v in rows], "received_us": [t for t, _ in rows]}
        return iter([pd.DataFrame(columns | {"file_name": "f", "line_no": 1, "line_id": [t for t, _ in rows]})])

    state, dedup = State(), streams.dedup_within(10)
    arrivals = [lines((1, "a"), (5, "b"), (9, "a")), lines((19, "a"), (30, "b"))]
    kept = [[*pd.concat(dedup((0,), frames, state))["line_id"]] for frames in arrivals]
    assert kept == [[1, 5], [30]]
    assert len(state.get[0]) == 2 * 32
    list(dedup((0,), lines((45, "c")), state))
    assert len(state.get[0]) == 2 * 32


def test_hourly_users_are_stored_by_day(spark):
    # Made-up visits of 20 users in each of 48 hours; half of them come again with the second batch.
    hour = F.timestamp_seconds(F.lit(1_772_323_200) + F.col("id") % 48 * 3600).alias("window_start")
    same = [F.lit("a").alias(c) for c in ["url_level1", "url_level2", "activity"]]
    store = CountsStore(spark, f"{fresh_dir(spark, 'stream_test')}/counts", keys=streams.HOUR_KEYS)
    visits = spark.range(0, 960, 1, 4).select(hour, *same, F.col("id").alias("user_id"))
    store.merge("batch-0", visits)
    assert len(spark.read.parquet(store.pairs_path).inputFiles()) == 2
    store.merge("batch-1", visits.where("user_id < 480"))
    assert {(r.activity_count, r.user_count) for r in store.counts().collect()} == {(30, 20)}
    assert store.counts().count() == 48


def _tables(spark, folder):
    # Made-up tables: the arrivals above and one schema.
    _arrivals(spark).write.parquet(f"{folder}/event_lines.parquet")
    schemas = spark.createDataFrame([(2, TYPED_SCHEMA)], "schema_id long, document string")
    schemas.write.parquet(f"{folder}/event_schemas.parquet")


def test_quarantine_builds_its_query_once(spark, tmp_path, monkeypatch):
    _tables(spark, tmp_path)
    built, classify = [], streams.ingest.classify
    monkeypatch.setattr(streams.ingest, "classify", lambda *a, **k: built.append(a) or classify(*a, **k))
    rows = streams.stream_quarantine(spark, str(tmp_path)).collect()
    assert [tuple(r) for r in rows] == [(6, "corrupt", "{broken")]
    assert len(built) == 1


def test_bad_line_rate_keeps_little_state(spark, tmp_path, monkeypatch):
    _tables(spark, tmp_path)
    monkeypatch.setattr(streams, "fresh_dir", lambda *_: f"{tmp_path}/job")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    rate = streams.stream_bad_line_rate(spark, str(tmp_path)).orderBy("received_hour")
    assert [tuple(r)[1:] for r in rate.collect()] == [(2, 0, 0, 0), (3, 0, 0, 0), (1, 0, 1, 0), (4, 0, 0, 1)]
    parts = [p for p in (tmp_path / "job/checkpoint/state/0").iterdir() if p.name.isdigit()]
    assert len(parts) == 4
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
