"""Learned scores over user and site traffic: bot likelihood and hourly volume anomalies."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklane.functions.columns import event_time, utc_date, utc_hour

BOT_FEATURES = [
    "log_events",
    "log_sessions",
    "log_ips",
    "sessions_per_ip",
    "events_per_session",
    "log_urls",
    "url_share",
    "night_share",
    "page_view_share",
    "log_active_hours",
    "events_per_active_hour",
]


def user_features(events: DataFrame) -> DataFrame:
    """Per user, traffic features from their lines (one aggregate per user, map-side combined).

    ``events`` has user_id, session_id, ip, action, url and timestamp.
    """
    t = event_time("timestamp")
    wall_hour = F.when(t.isNotNull(), F.substring("timestamp", 12, 2).cast("int"))
    g = events.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("ip").alias("ips"),
        F.count_distinct("url").alias("urls"),
        F.avg((wall_hour < 6).cast("double")).alias("night_share"),
        F.avg((F.col("action") == "page_view").cast("double")).alias("page_view_share"),
        F.count_distinct(utc_hour(t)).alias("active_hours"),
    )
    e = F.col("events").cast("double")
    return g.select(
        "user_id",
        F.log1p(e).alias("log_events"),
        F.log1p("sessions").alias("log_sessions"),
        F.log1p("ips").alias("log_ips"),
        (F.col("sessions") / F.greatest(F.col("ips"), F.lit(1))).alias("sessions_per_ip"),
        (e / F.greatest(F.col("sessions"), F.lit(1))).alias("events_per_session"),
        F.log1p("urls").alias("log_urls"),
        (F.col("urls") / e).alias("url_share"),
        F.coalesce("night_share", F.lit(0.0)).alias("night_share"),
        F.coalesce("page_view_share", F.lit(0.0)).alias("page_view_share"),
        F.log1p("active_hours").alias("log_active_hours"),
        (e / F.greatest(F.col("active_hours"), F.lit(1))).alias("events_per_active_hour"),
    )


def _model() -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=BOT_FEATURES, outputCol="raw", handleInvalid="keep"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=200),
        ]
    )


def _score(model, rows: DataFrame) -> DataFrame:
    """Logistic scores as a Spark expression over the feature columns.

    The fitted scaler and coefficients are a dozen numbers; scoring with them
    directly keeps the work in generated code and ships no model object (nor
    the session its training summary refers to) to the tasks.
    """
    scaler, lr = model.stages[1], model.stages[2]
    z = F.lit(float(lr.intercept))
    for name, mean, std, coef in zip(BOT_FEATURES, scaler.mean.toArray(), scaler.std.toArray(), lr.coefficients.toArray()):
        if std > 0:
            z = z + F.lit(float(coef)) * ((F.col(name) - F.lit(float(mean))) / F.lit(float(std)))
    return rows.select("user_id", (1.0 / (1.0 + F.exp(-z))).alias("bot_score"))


def bot_scores(features: DataFrame, verdicts: DataFrame, folds: int = 5) -> DataFrame:
    """A bot score in [0, 1] for every user, from logistic regression on reviewed verdicts.

    Labelled users are scored out of fold: the user ids are hashed into
    ``folds`` groups and each group is scored by a model trained on the
    others, so no user's own verdict shapes its score. Unlabelled users are
    scored by a model trained on all verdicts. Training is MLlib's
    distributed optimiser over one row per labelled user.
    """
    labelled = features.join(verdicts.select("user_id", F.col("is_bot").cast("double").alias("label")), "user_id")
    labelled = labelled.withColumn("fold", F.pmod(F.xxhash64("user_id"), F.lit(folds)))
    labelled = labelled.checkpoint(eager=True)
    parts = []
    for k in range(folds):
        train = labelled.where(F.col("fold") != k)
        if train.select("label").distinct().count() < 2:
            continue
        parts.append(_score(_model().fit(train), labelled.where(F.col("fold") == k)))
    unlabelled = features.join(verdicts.select("user_id"), "user_id", "left_anti")
    parts.append(_score(_model().fit(labelled), unlabelled))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def hourly_volume_anomalies(events: DataFrame, threshold: float = 6.0, max_gap_hours: int = 168) -> DataFrame:
    """Hours whose event volume on a site departs from its usual daily and weekly pattern.

    Per site, events are counted per UTC hour of event time. Empty hours
    between two hours with events are filled in if they are at most
    ``max_gap_hours`` apart, so an event with a wrong clock stands alone. The
    expected volume is the site's median for that hour of the day, scaled by the
    weekday's median ratio to it. The spread is the median absolute deviation
    from the expected volume in that hour of the day, at least the square root
    of that volume. Medians keep an anomaly from hiding itself. An hour is flagged when it
    lies more than ``threshold`` spreads away.
    """
    t = event_time("timestamp")
    counts = (
        events.where(t.isNotNull())
        .select(F.col("url_level1").alias("site"), utc_hour(t).alias("hour"))
        .groupBy("site", "hour")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    gap = (F.unix_seconds(F.lead("hour").over(Window.partitionBy("site").orderBy("hour"))) - F.unix_seconds("hour")) / 3600
    empty = F.when(gap <= max_gap_hours, gap.cast("int") - 1).otherwise(0)
    filled = (
        counts.withColumn("empty", F.coalesce(empty, F.lit(0)))
        .select("site", "hour", "events", F.explode(F.sequence(F.lit(0), F.col("empty"))).alias("after"))
        .select(
            "site",
            F.timestamp_seconds(F.unix_seconds("hour") + 3600 * F.col("after")).alias("hour"),
            F.when(F.col("after") == 0, F.col("events")).otherwise(0).alias("events"),
        )
        .withColumn("hod", (F.pmod(F.unix_seconds("hour"), F.lit(86400)) / 3600).cast("int"))
        .withColumn("dow", F.dayofweek(utc_date("hour")))
    )
    hod, dow = Window.partitionBy("site", "hod"), Window.partitionBy("site", "dow")
    usual = filled.withColumn("usual", F.median("events").over(hod))
    factor = F.coalesce(F.median(F.when(F.col("usual") > 0, F.col("events") / F.col("usual"))).over(dow), F.lit(1.0))
    expected = usual.withColumn("expected", F.col("usual") * factor)
    expected = expected.withColumn("residual", F.col("events") - F.col("expected"))
    deviation = 1.4826 * F.median(F.abs("residual")).over(hod)
    scored = expected.withColumn(
        "score", F.col("residual") / F.greatest(deviation, F.sqrt(F.greatest(F.col("expected"), F.lit(1.0))))
    )
    return scored.select(
        "site",
        F.col("hour").alias("hour_start"),
        "events",
        F.round("expected", 3).alias("expected"),
        F.round("score", 3).alias("score"),
        (F.abs(F.col("score")) > threshold).alias("is_anomaly"),
    )
