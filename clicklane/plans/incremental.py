"""Incremental maintenance of the daily counts and of an activity table keyed by event.

Lines are ingested in arrival order (``received_at``), in batches of files that
arrived one after another.

Counts store (``CountsStore``), all written once and never replaced:

* ``pairs``   - the distinct (group key, user_id) pairs of each batch with their
  actions, by attempt and day; a batch counts only users whose pair no earlier
  batch has stored, so distinct users stay exact across batches;
* ``counts``  - the whole counts table as of each batch, in a folder of its own;
* ``commits`` - one row per (batch, attempt, file), written last.

``pairs`` has a folder for each attempt to write a batch, and readers
keep only rows of committed attempts. A batch stopped half-way (or an executor
lost during a write) leaves rows of an uncommitted attempt behind, which no
reader sees; on restart the batch runs again in full under a new attempt id, and
committed files are skipped.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from clicklane.functions.columns import time_bucket, utc_date
from clicklane.operators import reports
from clicklane.sources import ingest
from clicklane.sources.arrivals import Arrivals, store_by_arrival
from clicklane.sources.tables import event_lines, fresh_dir, schema_document

KEYS = reports.COUNT_KEYS


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Parquet at ``path`` with the given schema, or no rows when nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return no_rows(spark, schema)


def no_rows(spark: SparkSession, schema: T.StructType | str) -> DataFrame:
    """An empty table that Spark knows to be small, so that joins with it need no shuffle."""
    fields = (T.StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in fields])


class StopRequested(RuntimeError):
    """Raised by the ingest to simulate a stop in the middle of a batch."""


DAY_KEYS = T.StructType(
    [
        T.StructField("time_bucket", T.StringType()),
        T.StructField("url_level1", T.StringType()),
        T.StructField("url_level2", T.StringType()),
        T.StructField("activity", T.StringType()),
    ]
)


@dataclass
class CountsStore:
    """Exact action and distinct-user counts per group, maintained by appended batches.

    ``keys`` are the group columns. The first one is a day bucket or a time; stored
    pairs are partitioned by its day, so a batch reads back only the days it
    touches. The last key is the action, whose non-NULL rows are counted.
    """

    spark: SparkSession
    root: str
    keys: T.StructType = DAY_KEYS

    @property
    def key_names(self) -> list[str]:
        return self.keys.fieldNames()

    @property
    def day(self) -> Column:
        """The day that a row's pairs are stored under."""
        first = self.keys.fields[0]
        return utc_date(first.name).cast("string") if first.dataType == T.TimestampType() else F.col(first.name)

    @property
    def action(self) -> str:
        return self.key_names[-1]

    @property
    def pairs_path(self) -> str:
        return f"{self.root}/pairs"

    @property
    def commits_path(self) -> str:
        return f"{self.root}/commits"

    @property
    def pairs_schema(self) -> T.StructType:
        added = {"user_id": T.LongType(), "actions": T.LongType(), "attempt": T.StringType(), "day": T.StringType()}
        return T.StructType([*self.keys.fields, *[T.StructField(name, of) for name, of in added.items()]])

    @property
    def counts_schema(self) -> T.StructType:
        return T.StructType(
            list(self.keys.fields) + [T.StructField("activity_count", T.LongType()), T.StructField("user_count", T.LongType())]
        )

    COMMITS = T.StructType(
        [
            T.StructField("batch", T.LongType()),
            T.StructField("attempt", T.StringType()),
            T.StructField("tag", T.StringType()),
        ]
    )

    def _read(self, path: str, schema: T.StructType) -> DataFrame:
        return read_or_empty(self.spark, path, schema)

    def commits(self) -> DataFrame:
        return self._read(self.commits_path, self.COMMITS)

    def is_committed(self, tag: str) -> bool:
        """Whether the work named ``tag`` (a file, or a stream's batch) is part of the counts."""
        return not self.commits().where(F.col("tag") == tag).isEmpty()

    def last_commit(self) -> tuple[int, str | None]:
        """Number and attempt of the newest committed batch; (-1, None) before the first."""
        last = self.commits().agg(F.max(F.struct("batch", "attempt")).alias("last")).first()["last"]
        return (last["batch"], last["attempt"]) if last else (-1, None)

    def committed(self, df: DataFrame) -> DataFrame:
        """Rows of ``df`` written by committed attempts."""
        return df.join(self.commits().select("attempt"), "attempt", "left_semi")

    def pairs(self, days: list | None = None) -> DataFrame:
        """The pairs of committed batches, of all days or of those given."""
        p = self._read(self.pairs_path, self.pairs_schema)
        if days is not None:
            known = [d for d in days if d is not None]
            cond = F.col("day").isin(known) if known else F.lit(False)
            if any(d is None for d in days):
                cond = cond | F.col("day").isNull()
            p = p.where(cond)
        return self.committed(p)

    def _counts_of(self, attempt: str | None) -> DataFrame:
        if attempt is None:
            return no_rows(self.spark, self.counts_schema)
        return self.spark.read.schema(self.counts_schema).parquet(f"{self.root}/counts/{attempt}")

    def counts(self) -> DataFrame:
        """The counts table as stored with the newest committed batch."""
        return self._counts_of(self.last_commit()[1])

    def merge(self, tags: DataFrame | str, rows: DataFrame, stop_before_commit: bool = False, attempt: str | None = None) -> None:
        """Merge one batch of rows (the key columns plus ``user_id``) and commit it.

        ``tags`` names the work done: one text, or a column ``tag`` of texts,
        such as file names. ``attempt`` is a new id under which the caller has
        stored further rows, which become visible with this batch.
        """
        attempt = attempt or uuid.uuid4().hex
        last, before = self.last_commit()
        keys = self.key_names
        written = f"{self.pairs_path}/attempt={attempt}"
        pairs = rows.groupBy(*keys, "user_id").agg(F.count(self.action).alias("actions")).withColumn("day", self.day)
        # Brought together by day, as every task writes a file for each day it has rows of.
        pairs.hint("rebalance", F.col("day")).write.partitionBy("day").parquet(written)
        schema = T.StructType([f for f in self.pairs_schema.fields if f.name != "attempt"])
        added = self.spark.read.schema(schema).parquet(written)
        days = [r["day"] for r in added.select("day").distinct().collect()]
        known = self.pairs(days).withColumn("actions", F.lit(0).cast("bigint")).withColumn("known", F.lit(True))
        users = (
            added.withColumn("known", F.lit(False))
            .select(*keys, "user_id", "actions", "known")
            .unionByName(known.select(*keys, "user_id", "actions", "known"))
            .groupBy(*keys, "user_id")
            .agg(F.sum("actions").alias("actions"), F.bool_or("known").alias("known"))
        )
        is_new = ~F.col("known") & F.col("user_id").isNotNull()
        news = users.select(*keys, F.col("actions").alias("activity_count"), is_new.cast("bigint").alias("user_count"))
        merged = self._counts_of(before).unionByName(news).groupBy(*keys).agg(
            F.sum("activity_count").alias("activity_count"), F.sum("user_count").alias("user_count")
        )
        merged.write.parquet(f"{self.root}/counts/{attempt}")
        if stop_before_commit:
            raise StopRequested(f"stopped before committing batch {last + 1}")
        done = self.spark.range(1).select(F.lit(tags).alias("tag")) if isinstance(tags, str) else tags
        commit = done.select(F.lit(last + 1).cast("long").alias("batch"), F.lit(attempt).alias("attempt"), "tag")
        commit.coalesce(1).write.mode("append").parquet(self.commits_path)


def day_rows(activity: DataFrame) -> DataFrame:
    """Activity rows as day-bucket counting rows: the group keys and the user."""
    return activity.select(
        time_bucket("time_stamp").alias("time_bucket"), "url_level1", "url_level2", "activity", "user_id"
    )


def ingest_files(
    arrivals: Arrivals, schema, store: CountsStore, file_by_file: bool = False, stop_in_batch: int | None = None
) -> CountsStore:
    """Merge every file not yet committed into ``store``, one batch of arrivals after another.

    ``file_by_file`` makes each file a batch of its own.
    ``stop_in_batch`` stops the run inside that batch, after its rows are
    written but before its commit, as an interrupted run would.
    """
    batch_no = 0
    for arrived in arrivals.batches:
        done = store.commits().select(F.col("tag").alias("file_name"))
        lines = arrivals.at(arrived).join(done, "file_name", "left_anti")
        files = lines.select(F.col("file_name").alias("tag")).distinct()
        names = [r["tag"] for r in files.orderBy("tag").collect()] if file_by_file else [None]
        for name in names:
            batch = lines if name is None else lines.where(F.col("file_name") == name)
            tags = files if name is None else name
            if name is None and files.isEmpty():
                continue
            rows = day_rows(reports.user_activity(batch, schema))
            store.merge(tags, rows, stop_before_commit=(stop_in_batch == batch_no))
            batch_no += 1
    return store


def incremental_activity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily counts kept current by merging each arriving batch of files into a stored table."""
    doc = schema_document(spark, tables_dir, 2)
    store = CountsStore(spark, fresh_dir(spark, "incremental_counts"))
    ingest_files(store_by_arrival(event_lines(spark, tables_dir)), doc, store)
    return store.counts()


def resume_ingest_after_stop(spark: SparkSession, tables_dir: str, stop_in_batch: int = 3) -> DataFrame:
    """The incremental ingest stopped inside a batch, then restarted; returns the stored counts.

    The first run ends mid-batch with rows written but not committed; the
    restart skips committed files and runs the interrupted batch again.
    """
    doc = schema_document(spark, tables_dir, 2)
    arrivals = store_by_arrival(event_lines(spark, tables_dir))
    store = CountsStore(spark, fresh_dir(spark, "resumed_counts"))
    try:
        ingest_files(arrivals, doc, store, stop_in_batch=stop_in_batch)
    except StopRequested:
        pass
    ingest_files(arrivals, doc, store)
    return store.counts()


# -- upsert by event id -------------------------------------------------------

UPSERT_COLUMNS = ["event_id", "line_id", "received_at", "line_no"] + reports.ACTIVITY_COLUMNS


def upsert_latest(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """One row per event_id from stored and new rows: the latest by received_at, line_no, line_id."""
    order = F.struct("received_at", "line_no", "line_id")
    row = F.struct(*[c for c in UPSERT_COLUMNS if c != "event_id"])
    return (
        stored.select(*UPSERT_COLUMNS)
        .unionByName(batch.select(*UPSERT_COLUMNS))
        .groupBy("event_id")
        .agg(F.max_by(row, order).alias("r"))
        .select("event_id", "r.*")
    )


STORED_ACTIVITY = (
    "event_id string, line_id long, received_at timestamp, line_no long, user_id long, time_stamp string,"
    " url_level1 string, url_level2 string, url_level3 string, activity string"
)


@dataclass
class ActivityStore:
    """Activity rows by event id: each batch adds a folder of versions, and readers take the latest of each event.

    ``commits`` names the folders that make up the table after each batch, so
    a batch stopped half-way changes nothing. After ``merge_after`` batches the
    versions are merged into one folder.
    """

    spark: SparkSession
    root: str
    merge_after: int = 16

    def _folders(self) -> tuple[int, list[str]]:
        commits = read_or_empty(self.spark, f"{self.root}/commits", "batch int, folders array<string>")
        last = commits.orderBy(F.desc("batch")).first()
        return (last["batch"], last["folders"]) if last else (-1, [])

    def _latest(self, folders: list[str]) -> DataFrame:
        empty = no_rows(self.spark, STORED_ACTIVITY)
        return upsert_latest(self.spark.read.schema(STORED_ACTIVITY).parquet(*folders) if folders else empty, empty)

    def rows(self) -> DataFrame:
        """The latest version of every event."""
        return self._latest(self._folders()[1])

    def upsert(self, rows: DataFrame) -> None:
        """Add a batch of versions."""
        last, folders = self._folders()
        folders = [*folders, f"{self.root}/versions-{uuid.uuid4().hex}"]
        rows.select(*UPSERT_COLUMNS).write.parquet(folders[-1])
        if len(folders) > self.merge_after:
            merged = f"{self.root}/merged-{uuid.uuid4().hex}"
            self._latest(folders).write.parquet(merged)
            folders = [merged]
        # Made by Spark itself, as rows from Python would start a Python worker for every batch.
        commit = self.spark.range(1).select(F.lit(last + 1).alias("batch"), F.lit(folders).alias("folders"))
        commit.coalesce(1).write.mode("append").parquet(f"{self.root}/commits")


def upsert_activity_by_event_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity rows upserted by event id, batch by batch as they arrived; a later line replaces an earlier one."""
    doc = schema_document(spark, tables_dir, 2)
    arrivals = store_by_arrival(event_lines(spark, tables_dir))
    store = ActivityStore(spark, fresh_dir(spark, "activity_by_event"))
    for batch in arrivals.batches:
        valid = ingest.valid_records(arrivals.at(batch), doc).withColumn("event_id", F.col("record.event_id"))
        rows = reports.activity_rows(valid, keep=["event_id", "line_id", "received_at", "line_no"])
        store.upsert(rows.where(F.col("event_id").isNotNull()))
    return store.rows().select("event_id", "line_id", *reports.ACTIVITY_COLUMNS)


# -- late-day backfill ----------------------------------------------------------


def backfill_late_days(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Daily counts kept per arrival day, rewriting only the day partitions that gained lines.

    Valid activity is staged once, partitioned by day bucket, with its UTC
    arrival date. Then for each arrival date in order, the buckets that
    gained lines that date are recomputed from staged rows received up to
    then (reading only those partitions) and written with dynamic partition
    overwrite, so every other day's partition is left untouched. Returns
    the late restatements: (arrival date, earlier bucket, lines it gained).
    """
    doc = schema_document(spark, tables_dir, 2)
    root = out or fresh_dir(spark, "counts_backfill")
    stage_path = f"{root}/staged"
    counts_path = f"{root}/counts"
    activity = reports.user_activity(event_lines(spark, tables_dir), doc, keep=["received_at"])
    staged = activity.select(
        utc_date("received_at").alias("received_date"),
        time_bucket("time_stamp").alias("time_bucket"),
        "url_level1",
        "url_level2",
        "activity",
        "user_id",
    )
    staged.write.mode("overwrite").partitionBy("time_bucket").parquet(stage_path)
    stage_schema = T.StructType(
        [
            T.StructField("received_date", T.DateType()),
            T.StructField("url_level1", T.StringType()),
            T.StructField("url_level2", T.StringType()),
            T.StructField("activity", T.StringType()),
            T.StructField("user_id", T.LongType()),
            T.StructField("time_bucket", T.StringType()),
        ]
    )
    stage = spark.read.schema(stage_schema).parquet(stage_path)
    touched_by_date = stage.groupBy("received_date", "time_bucket").agg(F.count(F.lit(1)).alias("lines"))
    plan = touched_by_date.orderBy("received_date").collect()
    dates: dict = {}
    for r in plan:
        dates.setdefault(r["received_date"], []).append(r["time_bucket"])
    for day, buckets in sorted(dates.items()):
        known = [b for b in buckets if b is not None]
        cond = F.col("time_bucket").isin(known) if known else F.lit(False)
        if any(b is None for b in buckets):
            cond = cond | F.col("time_bucket").isNull()
        rows = stage.where(cond & (F.col("received_date") <= F.lit(day)))
        counts = rows.groupBy(*KEYS).agg(
            F.count("activity").alias("activity_count"), F.count_distinct("user_id").alias("user_count")
        )
        counts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("time_bucket").parquet(
            counts_path
        )
    bucket_day = F.to_date(F.substring("time_bucket", 1, 8), "yyyyMMdd")
    return touched_by_date.where(F.col("time_bucket").isNotNull() & (bucket_day < F.col("received_date"))).select(
        "received_date", "time_bucket", "lines"
    )


def backfilled_counts(spark: SparkSession, root: str) -> DataFrame:
    """The counts table a backfill run keeps under ``root``, read back whole."""
    schema = T.StructType(
        [
            T.StructField("url_level1", T.StringType()),
            T.StructField("url_level2", T.StringType()),
            T.StructField("activity", T.StringType()),
            T.StructField("activity_count", T.LongType()),
            T.StructField("user_count", T.LongType()),
            T.StructField("time_bucket", T.StringType()),
        ]
    )
    return spark.read.schema(schema).parquet(f"{root}/counts").select(*KEYS, "activity_count", "user_count")
