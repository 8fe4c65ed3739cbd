"""Graph jobs over valid events: identity clusters and section ranking.

Both are iterative and fully distributed: each round is a join of the edge
table with the current node values plus an aggregate, the round's result is
checkpointed to the shared folder so lineage stays short, and the loop ends
when a scalar computed by Spark says it has converged. Only those scalars
come back to the driver. Hub nodes (a monitoring user with thousands of
visits) have far more rows than other nodes; see ``join_by_hub``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _checkpointed(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def _linked_down(pairs: DataFrame) -> DataFrame:
    """Distinct (src, dst) with the larger id first, without loops."""
    return pairs.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    ).distinct()


# A key with more rows than this is joined without a shuffle.
HUB_ROWS = 200_000


def join_by_hub(rows: DataFrame, per_key: DataFrame, key: str, hub_rows: int = HUB_ROWS) -> DataFrame:
    """``rows`` joined with ``per_key``, which has one row per key and in ``n`` how many of ``rows`` it has.

    A shuffle would bring all rows of a key to one task. The few keys with more than
    ``hub_rows`` rows are sent to the tasks that hold these rows instead.
    """
    hubs = F.broadcast(per_key.where(F.col("n") > hub_rows))
    others = rows.join(hubs.select(key), key, "left_anti").join(per_key.where(F.col("n") <= hub_rows), key)
    return rows.join(hubs, key).unionByName(others).drop("n")


def linked_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every node on an edge to another: the smallest id reachable from it.

    ``edges`` has ``src`` and ``dst`` (undirected). Each round first links the
    larger neighbours of every node to its smallest neighbour, then its smaller
    neighbours to the smallest of them, until only stars around the smallest
    ids are left. Distances shrink by a factor in every round, so a chain of a
    thousand nodes takes about ten.
    """
    links, before = _checkpointed(_linked_down(edges)), None
    while True:
        both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        least = both.groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("least"), F.count(F.lit(1)).alias("n"))
        outer = join_by_hub(both.where(F.col("dst") > F.col("src")), least, "src")
        links = outer.select(F.col("dst").alias("src"), F.col("least").alias("dst")).distinct()
        least = links.groupBy("src").agg(F.min("dst").alias("least"), F.count(F.lit(1)).alias("n"))
        inner = join_by_hub(links, least, "src")
        inner = inner.select(F.explode(F.array(F.struct("src", F.col("least").alias("dst")), F.struct(F.col("dst").alias("src"), F.col("least").alias("dst")))).alias("l"))
        links = _checkpointed(_linked_down(inner.select("l.*")))
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("src", "dst")), F.sum(F.col("dst") % 1000003)).first()
        if state == before:
            return links.select(F.col("src").alias("id"), F.col("dst").alias("component")).unionByName(
                links.select(F.col("dst").alias("id"), F.col("dst").alias("component")).distinct()
            )
        before = state


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, component) for every node of ``nodes`` (``id``), also those without edges; see ``linked_components``."""
    return nodes.join(linked_components(edges), "id", "left").select("id", F.coalesce("component", "id").alias("component"))


def identity_clusters(events: DataFrame) -> DataFrame:
    """User ids linked through shared visits and addresses into clusters.

    Nodes are user ids, session ids and IPs; each line links its user to
    its session and its session to its IP (NULL or '' values make no link).
    Every distinct non-NULL user gets ``cluster_id``, the smallest user id in
    its component, and ``cluster_users``, the component's distinct users.
    """
    uid = F.col("user_id")
    sid = F.when(F.col("session_id") != "", F.col("session_id"))
    ip = F.when(F.col("ip") != "", F.col("ip"))
    e = events.select(uid.alias("u"), sid.alias("s"), ip.alias("i"))
    user_node = F.struct(F.lit("u").alias("kind"), uid.cast("string").alias("key"))
    node_keys = (
        events.where(uid.isNotNull())
        .select(user_node.alias("k"), uid.alias("user_id"))
        .unionByName(e.where(F.col("s").isNotNull()).select(F.struct(F.lit("s").alias("kind"), F.col("s").alias("key")).alias("k"), F.lit(None).cast("bigint").alias("user_id")))
        .unionByName(e.where(F.col("i").isNotNull()).select(F.struct(F.lit("i").alias("kind"), F.col("i").alias("key")).alias("k"), F.lit(None).cast("bigint").alias("user_id")))
        .groupBy("k")
        .agg(F.max("user_id").alias("user_id"))
    )
    # Ids must stay fixed across rounds, so the numbered node table is
    # checkpointed once.
    nodes = _checkpointed(node_keys.withColumn("id", F.monotonically_increasing_id()))
    link_us = e.where(F.col("u").isNotNull() & F.col("s").isNotNull()).select(
        F.struct(F.lit("u").alias("kind"), F.col("u").cast("string").alias("key")).alias("a"),
        F.struct(F.lit("s").alias("kind"), F.col("s").alias("key")).alias("b"),
    )
    link_si = e.where(F.col("s").isNotNull() & F.col("i").isNotNull()).select(
        F.struct(F.lit("s").alias("kind"), F.col("s").alias("key")).alias("a"),
        F.struct(F.lit("i").alias("kind"), F.col("i").alias("key")).alias("b"),
    )
    links = link_us.unionByName(link_si).distinct()
    ids = nodes.select("k", "id")
    edges = (
        links.join(ids.withColumnRenamed("k", "a").withColumnRenamed("id", "src"), "a")
        .join(ids.withColumnRenamed("k", "b").withColumnRenamed("id", "dst"), "b")
        .select("src", "dst")
    )
    comp = connected_components(nodes.select("id"), edges)
    users = nodes.where(F.col("user_id").isNotNull()).select("id", "user_id").join(comp, "id")
    per_comp = users.groupBy("component").agg(
        F.min("user_id").alias("cluster_id"), F.count_distinct("user_id").alias("cluster_users"), F.count(F.lit(1)).alias("n")
    )
    return join_by_hub(users, per_comp, "component").select("user_id", "cluster_id", "cluster_users")


def section_transitions(activity: DataFrame) -> DataFrame:
    """Weighted edges between sections: consecutive lines of a session, ordered by event time then line_id."""
    w = Window.partitionBy("session_id").orderBy("event_time", "line_id")
    steps = activity.select(
        "session_id",
        F.lag("url_level1").over(w).alias("src1"),
        F.lag("url_level2").over(w).alias("src2"),
        F.col("url_level1").alias("dst1"),
        F.col("url_level2").alias("dst2"),
    ).where(F.col("src1").isNotNull())
    return steps.groupBy("src1", "src2", "dst1", "dst2").agg(F.count(F.lit(1)).cast("double").alias("w"))


def page_rank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9, checkpoint_every: int = 10) -> DataFrame:
    """PageRank of a weighted directed graph given as (src, dst, w); nodes are the ids on any edge.

    r(v) = (1-d)/N + d * (sum_u r(u) w(u,v)/W(u) + sum over dangling nodes r/N),
    ranks summing to 1. Power iteration until the L1 change of a round is
    below ``tolerance``. Each round reads the previous ranks once (one join
    with the edges, whose rows then carry both a node's own rank and its
    contributions), so plans grow linearly between checkpoints, and one
    Spark job per round returns the change and the dangling mass.
    """
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_weight"))
    norm = _checkpointed(edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_weight")).alias("p")))
    ids = norm.select(F.col("src").alias("id")).unionByName(norm.select(F.col("dst").alias("id"))).distinct()
    nodes = ids.join(out_w.select(F.col("src").alias("id"), F.lit(True).alias("has_out")), "id", "left").select(
        "id", F.coalesce("has_out", F.lit(False)).alias("has_out")
    )
    nodes = _checkpointed(nodes)
    n = nodes.count()
    ranks = _checkpointed(nodes.select("id", "has_out", F.lit(1.0 / max(n, 1)).alias("rank")))
    if n == 0:
        return ranks.select("id", "rank")
    dangling = ranks.where(~F.col("has_out")).agg(F.sum("rank")).first()[0] or 0.0
    rounds = 0
    held: list[DataFrame] = []
    while True:
        base = (1.0 - damping) / n + damping * dangling / n
        joined = ranks.join(norm, ranks["id"] == norm["src"], "left")
        own = F.struct(
            F.col("id").alias("node"), F.col("has_out"), F.col("rank").alias("old"), F.lit(None).cast("double").alias("flow")
        )
        sent = F.struct(
            F.col("dst").alias("node"),
            F.lit(None).cast("boolean").alias("has_out"),
            F.lit(None).cast("double").alias("old"),
            (F.col("rank") * F.col("p")).alias("flow"),
        )
        rows = joined.select(F.explode(F.array(own, sent)).alias("x")).select("x.*").where(F.col("node").isNotNull())
        new = rows.groupBy(F.col("node").alias("id")).agg(
            F.max("has_out").alias("has_out"),
            F.max("old").alias("old"),
            (F.lit(base) + damping * F.coalesce(F.sum("flow"), F.lit(0.0))).alias("rank"),
        )
        new = new.persist(StorageLevel.MEMORY_AND_DISK)
        stats = new.agg(
            F.sum(F.abs(F.col("rank") - F.col("old"))).alias("delta"),
            F.sum(F.when(~F.col("has_out"), F.col("rank")).otherwise(0.0)).alias("dangling"),
        ).first()
        rounds += 1
        held.append(new)
        ranks = new.select("id", "has_out", "rank")
        done = stats["delta"] < tolerance
        if done or rounds % checkpoint_every == 0:
            ranks = _checkpointed(ranks)
            for h in held:
                h.unpersist()
            held = []
        dangling = stats["dangling"] or 0.0
        if done:
            return ranks.select("id", "rank")


def section_transition_rank(activity: DataFrame) -> DataFrame:
    """Random-surfer importance of sections from visitors' moves between them.

    ``activity`` holds ``session_id``, ``event_time``, ``line_id`` and the
    section columns of lines with all of them set.
    """
    t = section_transitions(activity)
    edges = t.select(
        F.struct(F.col("src1").alias("l1"), F.col("src2").alias("l2")).alias("src"),
        F.struct(F.col("dst1").alias("l1"), F.col("dst2").alias("l2")).alias("dst"),
        "w",
    )
    r = page_rank(edges)
    return r.select(F.col("id.l1").alias("url_level1"), F.col("id.l2").alias("url_level2"), "rank")
