"""Incremental counts, stop and resume, upsert by event id, on made-up multi-file input."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F
from clicklane.plans import incremental
from clicklane.sources.tables import fresh_dir
from tests.rows import event, lines_df

T0 = dt.datetime(2026, 3, 2)


def _files(spark):
    # Made-up deliveries: three files arriving on three days; one user repeats across them,
    # one line is redelivered and one event arrives late.
    values = [
        event(eid="1", uid="7", ts="01/03/2026 10:00:00"),
        event(eid="2", uid="8", ts="01/03/2026 11:00:00", action="claim"),
        event(eid="3", uid="7", ts="01/03/2026 12:00:00"),
        event(eid="1", uid="7", ts="01/03/2026 10:00:00"),
        event(eid="4", uid="9", ts="02/03/2026 09:00:00", url="https://e.io"),
        '{"event_id":"5","user":null,"action":null}',
        event(eid="6", uid='"7"'),
        event(eid="4", uid="10", ts="02/03/2026 09:30:00"),
    ]
    files = ["f1", "f1", "f2", "f2", "f2", "f3", "f3", "f3"]
    received = [T0, T0, T0 + dt.timedelta(days=1)] + [T0 + dt.timedelta(days=1)] * 2 + [T0 + dt.timedelta(days=3)] * 3
    return lines_df(spark, values, files, received)


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_upsert_keeps_latest_line_per_event(spark):
    old = spark.createDataFrame(
        [("e1", 1, T0, 1, 7, "t", "a", "b", None, "x"), ("e2", 2, T0, 2, 8, "t", "a", "b", None, "y")],
        "event_id string, line_id long, received_at timestamp, line_no long, user_id long, time_stamp string,"
        " url_level1 string, url_level2 string, url_level3 string, activity string",
    )
    new = spark.createDataFrame(
        [("e1", 9, T0 + dt.timedelta(hours=1), 1, 7, "t", "a", "b", None, "z"), ("e2", 3, T0, 1, 8, "t", "a", "b", None, "w")],
        old.schema,
    )
    got = {r.event_id: (r.line_id, r.activity) for r in incremental.upsert_latest(old, new).collect()}
    assert got == {"e1": (9, "z"), "e2": (2, "y")}


def test_activity_store_merges_versions(spark):
    # Made-up versions of two events; the store merges its folders after every second batch.
    store = incremental.ActivityStore(spark, fresh_dir(spark, "upsert_test"), merge_after=2)
    for i, (event_id, day) in enumerate([("e1", 1), ("e2", 2), ("e1", 4), ("e1", 3), ("e2", 5)]):
        row = (event_id, i, T0 + dt.timedelta(days=day), 1, 7, "t", "a", "b", None, "x")
        store.upsert(spark.createDataFrame([row], incremental.STORED_ACTIVITY))
    assert sorted((r.event_id, r.line_id) for r in store.rows().collect()) == [("e1", 2), ("e2", 4)]


def test_batch_stores_one_file_for_each_day(spark):
    # Made-up visits of 400 users on two days, spread over eight tasks.
    day = F.when(F.col("id") % 2 == 0, "2026030100").otherwise("2026030200").alias("time_bucket")
    same = [F.lit("a").alias(c) for c in ["url_level1", "url_level2", "activity"]]
    store = incremental.CountsStore(spark, fresh_dir(spark, "pairs_test"))
    store.merge("f1", spark.range(0, 400, 1, 8).select(day, *same, F.col("id").alias("user_id")))
    assert len(spark.read.parquet(store.pairs_path).inputFiles()) == 2
    assert {(r.activity_count, r.user_count) for r in store.counts().collect()} == {(200, 200)}


def test_join_with_a_table_not_written_yet_needs_no_shuffle(spark):
    missing = incremental.read_or_empty(spark, f"{fresh_dir(spark, 'missing')}/none", "id long, tag string")
    assert missing.dtypes == [("id", "bigint"), ("tag", "string")]
    joined = spark.range(10).join(missing, "id", "left_anti")
    assert joined.count() == 10
    assert "hashpartitioning" not in joined._jdf.queryExecution().toString()


def test_upsert_makes_no_rows_in_python(spark, monkeypatch):
    # Made-up versions of ten events.
    texts = [F.lit("x").alias(c) for c in ["time_stamp", "url_level1", "url_level2", "url_level3", "activity"]]
    numbers = [F.col("id").alias(c) for c in ["line_id", "line_no", "user_id"]]
    rows = spark.range(10).select(F.col("id").cast("string").alias("event_id"), F.current_timestamp().alias("received_at"), *numbers, *texts)
    store = incremental.ActivityStore(spark, fresh_dir(spark, "upsert_test"))
    monkeypatch.setattr(type(spark), "createDataFrame", None)
    store.upsert(rows)
    store.upsert(rows.where("id < 5"))
    assert store.rows().count() == 10
