"""Graph and model jobs against brute-force answers on made-up data."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from clicklane.operators import graph, models, reports


def test_identity_clusters_match_union_find(spark):
    # Made-up visits: users 1-2 share a session's address, 3 is alone, 4 has no session.
    rows = [
        (1, "s1", "10.0.0.1"),
        (2, "s2", "10.0.0.1"),
        (2, "s3", ""),
        (3, "s4", "10.0.0.9"),
        (4, None, "10.0.0.9"),
        (None, "s5", "10.0.0.1"),
        (5, "", "10.0.0.1"),
    ]
    df = spark.createDataFrame(rows, "user_id long, session_id string, ip string")
    got = {r.user_id: (r.cluster_id, r.cluster_users) for r in graph.identity_clusters(df).collect()}
    assert got == {1: (1, 2), 2: (1, 2), 3: (3, 1), 4: (4, 1), 5: (5, 1)}


def test_page_rank_matches_linear_solve(spark):
    edges = [("a", "b", 2.0), ("b", "c", 1.0), ("c", "a", 1.0), ("a", "a", 1.0), ("b", "d", 3.0)]
    df = spark.createDataFrame(edges, "src string, dst string, w double")
    got = {r.id: r.rank for r in graph.page_rank(df).collect()}
    nodes = sorted({x for e in edges for x in e[:2]})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for s, d, x in edges:
        w[idx[s], idx[d]] += x
    out = w.sum(1)
    m = np.where(out[:, None] > 0, w / np.where(out > 0, out, 1)[:, None], 0.0)
    a = 0.85 * (m.T + np.outer(np.ones(n), out == 0) / n)
    want = np.linalg.solve(np.eye(n) - a, np.full(n, 0.15 / n))
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for k, i in idx.items():
        assert abs(got[k] - want[i]) < 1e-8


def test_section_transitions_follow_time_then_line(spark):
    t = dt.datetime(2026, 3, 1, 10)
    rows = [
        ("s1", t, 2, "x", "b"),
        ("s1", t, 1, "x", "a"),
        ("s1", t + dt.timedelta(minutes=1), 3, "x", "a"),
        ("s2", t, 4, "x", "a"),
    ]
    df = spark.createDataFrame(rows, "session_id string, event_time timestamp, line_id long, url_level1 string, url_level2 string")
    got = {(r.src2, r.dst2): r.w for r in graph.section_transitions(df).collect()}
    assert got == {("a", "b"): 1.0, ("b", "a"): 1.0}


def test_bot_scores_cover_every_user_in_unit_range(spark):
    # Made-up traffic: ten automated users with many visits from one address, ten people.
    rows = []
    for u in range(10):
        for k in range(40):
            rows.append((u, f"b{u}-{k}", "192.0.2.1", "page_view", f"https://x.io/p/{k % 3}", "01/03/2026 03:00:00"))
    for u in range(10, 20):
        for k in range(5):
            rows.append((u, f"h{u}-{k}", f"10.0.{u}.{k}", "search", f"https://x.io/q/{k}", "01/03/2026 14:00:00"))
    ev = spark.createDataFrame(rows, "user_id long, session_id string, ip string, action string, url string, timestamp string")
    verdicts = spark.createDataFrame([(u, u < 10) for u in range(0, 20, 2)], "user_id long, is_bot boolean")
    scores = {r.user_id: r.bot_score for r in models.bot_scores(models.user_features(ev), verdicts, folds=2).collect()}
    assert set(scores) == set(range(20))
    assert all(0.0 <= s <= 1.0 for s in scores.values())
    assert min(scores[u] for u in range(10)) > max(scores[u] for u in range(10, 20))


def test_approx_counts_within_bounds(spark, sf001):
    from clicklane.plans import batch

    exact = {tuple(r[:4]): (r.activity_count, r.user_count) for r in batch.activity_counts(spark, sf001).collect()}
    approx = {tuple(r[:4]): (r.activity_count, r.approx_user_count) for r in batch.approx_activity_counts(spark, sf001).collect()}
    assert set(exact) == set(approx)
    for k, (ac, uc) in exact.items():
        assert approx[k][0] == ac
        assert (approx[k][1] == 0) == (uc == 0)
        assert abs(approx[k][1] - uc) <= 0.05 * uc


def test_approx_top_sections_within_error(spark, sf001):
    from clicklane.plans import batch

    totals = {}
    for r in reports.section_day_totals(batch.activity_counts(spark, sf001)).collect():
        totals.setdefault(r.time_bucket, {})[(r.url_level1, r.url_level2)] = r.activity_count
    got = {}
    for r in batch.approx_top_sections(spark, sf001).collect():
        got.setdefault(r.time_bucket, {})[(r.url_level1, r.url_level2)] = r.est_count
    assert set(got) == set(totals)
    for day, c in totals.items():
        e = 0.01 * sum(c.values())
        ranked = sorted(c.values(), reverse=True)
        c10 = ranked[9] if len(ranked) >= 10 else 0
        assert len(got[day]) <= 10
        for s, est in got[day].items():
            assert c[s] >= c10 - e and abs(est - c[s]) <= e
        for s, v in c.items():
            if v > c10 + e:
                assert s in got[day]


def test_arrival_lag_quantiles_are_rank_bounded(spark, sf001):
    from clicklane.plans import batch
    from clicklane.functions.columns import event_time, utc_date
    from clicklane.sources import ingest, tables

    doc = tables.schema_document(spark, sf001, 2)
    valid = ingest.valid_records(tables.event_lines(spark, sf001), doc)
    lags = (
        valid.select(utc_date("received_at").alias("d"), event_time(F.col("record.timestamp")).alias("t"), "received_at")
        .where(F.col("t").isNotNull())
        .select("d", ((F.unix_micros("received_at") - F.unix_micros("t")) / 1e6).alias("lag"))
        .toPandas()
    )
    for r in batch.approx_arrival_lag_quantiles(spark, sf001).collect():
        v = np.sort(lags[lags.d == r.received_date].lag.values)
        assert r.lines == len(v)
        for q, x in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            # Counts are whole numbers: on a day with few lines no value can land
            # within 1% of q*n, so one rank of slack is the tightest possible bound.
            assert abs(np.sum(v <= x) - q * len(v)) <= max(0.01 * len(v), 1.0)


def _hours(spark, days: int, spikes: dict[int, int]):
    """Made-up events of one site: ten an hour, more in the hours of ``spikes``."""
    hours = spark.range(days * 24).select(F.timestamp_seconds(F.lit(1_772_323_200) + 3600 * F.col("id")).alias("t"), "id")
    n = F.lit(10)
    for hour, events in spikes.items():
        n = F.when(F.col("id") == hour, events).otherwise(n)
    return hours.select(
        F.lit("a.com").alias("url_level1"), F.date_format("t", "dd/MM/yyyy HH:mm:ss").alias("timestamp"), F.explode(F.sequence(F.lit(1), n)).alias("i")
    )


def test_volume_anomalies_do_not_hide_themselves(spark):
    flagged = lambda events: models.hourly_volume_anomalies(events).where("is_anomaly").count()
    assert flagged(_hours(spark, 14, {})) == 0
    assert flagged(_hours(spark, 14, {100: 2000})) == 1
    assert flagged(_hours(spark, 30, {100: 2000, 340: 2000})) == 2


def test_chain_of_links_is_one_component(spark):
    chain = spark.range(1000).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    assert {r["component"] for r in graph.linked_components(chain).collect()} == {0}


def test_rows_of_a_hub_stay_where_they_are(spark):
    # Made-up links: node 0 has 5,000 of them, the others one each.
    rows = spark.range(0, 10_000, 1, 4).select(F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).alias("src"), F.col("id").alias("dst"))
    per_key = rows.groupBy("src").agg(F.min("dst").alias("least"), F.count(F.lit(1)).alias("n"))
    joined = graph.join_by_hub(rows, per_key, "src", hub_rows=1000)
    assert joined.columns == ["src", "dst", "least"]
    assert joined.where(F.col("least") == F.col("src")).count() == joined.select("dst").distinct().count() == 10_000
    tasks = joined.where("src = 0").groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in tasks) <= 1250
