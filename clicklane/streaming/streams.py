"""Structured Streaming jobs over raw lines arriving as files.

Raw lines land as Parquet files in a landing folder, in ``received_at`` order
(``landings`` does this from the ``event_lines`` table, one write per batch of
arrivals). The jobs read the folder with ``readStream`` in file order and run
under ``Trigger.AvailableNow``: each run consumes everything that has landed,
in one or more micro-batches, and stops, keeping offsets and state in its
checkpoint folder. Running again after the next landing picks up from the checkpoint.

Sinks are exactly-once: the Parquet file sink keeps its own commit log, and
the counts sinks are ``CountsStore`` tables whose batches are committed under
the micro-batch id, so a batch replayed after a failure is skipped if it was
already committed, or rewritten under a new attempt if it was not.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from clicklane.functions.columns import event_time, utc_hour
from clicklane.operators import reports
from clicklane.plans.incremental import CountsStore, StopRequested, day_rows, read_or_empty
from clicklane.sources import ingest
from clicklane.sources.arrivals import store_by_arrival
from clicklane.sources.tables import event_lines, fresh_dir, schema_document

LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

# Files of one batch of arrivals, and so the tasks that share it.
FILES_PER_BATCH = 32


def land(lines: DataFrame, landing: str, most_files: int = FILES_PER_BATCH) -> Iterator[int]:
    """Append the lines to ``landing`` one batch of arrivals at a time, oldest first; yields after each.

    Each batch is its own write of at most ``most_files`` files, so the file
    source meets the batches in arrival order.
    """
    arrivals = store_by_arrival(lines.select(*LINE_SCHEMA.fieldNames()))
    for batch in arrivals.batches:
        arrivals.at(batch).coalesce(most_files).write.mode("append").parquet(landing)
        yield batch


def stage_arrivals(lines: DataFrame, landing: str) -> int:
    """Append all batches of arrivals to ``landing``; returns their number."""
    return sum(1 for _ in land(lines, landing))


def line_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """The landing folder as a stream of raw lines, oldest files first."""
    r = spark.readStream.schema(LINE_SCHEMA)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(landing)


def _run(writer, checkpoint: str) -> None:
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


@contextmanager
def small_state(spark: SparkSession, partitions: int = 4) -> Iterator[None]:
    """Streams started within keep their state in few partitions: each costs every micro-batch a task and a file."""
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, min(partitions, int(before)))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def landings(spark: SparkSession, tables_dir: str, root: str, files_per_batch: int) -> Iterator[DataFrame]:
    """The event lines as a stream, given again after each batch of arrivals that lands under ``root``.

    Each run over the stream, with one checkpoint, takes the lines that are
    new since the run before, in one micro-batch.
    """
    landing = f"{root}/landing"
    lines = None
    for _ in land(event_lines(spark, tables_dir), landing, files_per_batch):
        # A stream needs its folder, so it begins with the first batch.
        lines = line_stream(spark, landing, files_per_batch) if lines is None else lines
        yield lines


def append_rows(landed: Iterator[DataFrame], rows: Callable[[DataFrame], DataFrame], sink: str, checkpoint: str) -> None:
    """Append ``rows`` of the landed lines to the Parquet folder ``sink``, in a run for each batch.

    The query is the same in every run, so it is built and analysed once.
    """
    writer = None
    for lines in landed:
        writer = writer or rows(lines).writeStream.format("parquet").outputMode("append").option("path", sink)
        _run(writer, checkpoint)


# -- counts -------------------------------------------------------------------


def counts_writer(store: CountsStore, schema, fail_in_batch: int | None = None, fail_after_commit: int | None = None):
    """A ``foreachBatch`` function merging each micro-batch's activity into ``store``.

    ``fail_in_batch`` and ``fail_after_commit`` make the query fail inside
    that micro-batch (before or after its commit), as a crash would.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        tag = f"batch-{batch_id}"
        if store.is_committed(tag):
            return
        activity = reports.user_activity(batch.select("line_id", "value"), schema)
        store.merge(tag, day_rows(activity), stop_before_commit=(fail_in_batch == batch_id))
        if fail_after_commit == batch_id:
            raise StopRequested(f"stopped after committing micro-batch {batch_id}")

    return write


def stream_activity_counts(spark: SparkSession, tables_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Daily activity counts kept current as lines stream in; no watermark, so late lines still count."""
    doc = schema_document(spark, tables_dir, 2)
    root = fresh_dir(spark, "stream_counts")
    store = CountsStore(spark, f"{root}/counts")
    for lines in landings(spark, tables_dir, root, files_per_batch):
        _run(lines.writeStream.foreachBatch(counts_writer(store, doc)), f"{root}/checkpoint")
    return store.counts()


def stream_restart_from_checkpoint(spark: SparkSession, tables_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The streaming counts job crashed twice and restarted from its checkpoint each time.

    One run dies inside micro-batch 1 before its commit (the batch is
    replayed and rewritten); another dies in micro-batch 3 right after
    its commit (the replay is recognised and skipped). The final counts
    equal those of an uninterrupted run.
    """
    doc = schema_document(spark, tables_dir, 2)
    root = fresh_dir(spark, "stream_restart")
    store = CountsStore(spark, f"{root}/counts")
    for lines in landings(spark, tables_dir, root, files_per_batch):
        try:
            crashing = counts_writer(store, doc, fail_in_batch=1, fail_after_commit=3)
            _run(lines.writeStream.foreachBatch(crashing), f"{root}/checkpoint")
        except Exception as e:
            if StopRequested.__name__ not in str(e):
                raise
            _run(lines.writeStream.foreachBatch(counts_writer(store, doc)), f"{root}/checkpoint")
    return store.counts()


# -- appended rows --------------------------------------------------------------

ACTIVITY_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("time_stamp", T.StringType()),
        T.StructField("url_level1", T.StringType()),
        T.StructField("url_level2", T.StringType()),
        T.StructField("url_level3", T.StringType()),
        T.StructField("activity", T.StringType()),
    ]
)


def stream_user_activity(spark: SparkSession, tables_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Activity rows appended to a Parquet sink as lines stream in; returns the sink's content."""
    doc = schema_document(spark, tables_dir, 2)
    root = fresh_dir(spark, "stream_activity")
    sink = f"{root}/activity"
    landed = landings(spark, tables_dir, root, files_per_batch)
    append_rows(landed, lambda lines: reports.user_activity(lines.select("line_id", "value"), doc), sink, f"{root}/checkpoint")
    return read_or_empty(spark, sink, ACTIVITY_SCHEMA)


QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)


def stream_quarantine(spark: SparkSession, tables_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Mistyped and corrupt lines appended verbatim to a quarantine sink as they stream in."""
    doc = schema_document(spark, tables_dir, 2)
    root = fresh_dir(spark, "stream_quarantine")
    sink = f"{root}/quarantine"

    def bad(lines: DataFrame) -> DataFrame:
        return ingest.classify(lines, doc).where(F.col("status") != "valid").select("line_id", "status", "value")

    append_rows(landings(spark, tables_dir, root, files_per_batch), bad, sink, f"{root}/checkpoint")
    return read_or_empty(spark, sink, QUARANTINE_SCHEMA)


RATE_SCHEMA = T.StructType(
    [
        T.StructField("received_hour", T.TimestampType()),
        T.StructField("lines", T.LongType()),
        T.StructField("mistyped", T.LongType()),
        T.StructField("corrupt", T.LongType()),
        T.StructField("blank", T.LongType()),
    ]
)


def stream_bad_line_rate(spark: SparkSession, tables_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Per arrival hour: all streamed lines and the mistyped, corrupt and blank ones.

    A streaming aggregation in complete mode; its state is one row per
    arrival hour. Each micro-batch replaces the monitor table with the
    current totals.
    """
    doc = schema_document(spark, tables_dir, 2)
    root = fresh_dir(spark, "stream_bad_rate")
    sink = f"{root}/rate"

    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(sink)

    s = F.col("status")
    for lines in landings(spark, tables_dir, root, files_per_batch):
        c = ingest.classify(lines.select("received_at", "line_id", "value"), doc, keep_blank=True)
        rate = c.groupBy(utc_hour("received_at").alias("received_hour")).agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(s == "mistyped").alias("mistyped"),
            F.count_if(s == "corrupt").alias("corrupt"),
            F.count_if(s == "blank").alias("blank"),
        )
        with small_state(spark):
            _run(rate.writeStream.outputMode("complete").foreachBatch(replace), f"{root}/checkpoint")
    return read_or_empty(spark, sink, RATE_SCHEMA)


# -- deduplication with state ----------------------------------------------------

DEDUP_OUT = T.StructType([T.StructField("line_id", T.LongType()), T.StructField("value", T.StringType())])
# Texts by their SHA-256 digests, 32 bytes each, and when the latest copy of each was received, 8 bytes each.
DEDUP_STATE = T.StructType([T.StructField("texts", T.BinaryType()), T.StructField("last_received_us", T.BinaryType())])
DAY_US = 24 * 3600 * 1_000_000
# Texts are remembered in so many groups: a call of the state function costs far more than a line.
TEXT_GROUPS = 256


def dedup_within(window_us: int = DAY_US):
    """The state function for deduplication within ``window_us`` microseconds, for one group of texts.

    A line is kept unless a copy of its text was received at most that long
    before it. A line that lands after a later copy counts as one if the two
    are at most that long apart. State per text: when its latest copy (kept or
    not) was received. A text is forgotten when its latest copy is more than
    twice the window older than the newest line of its group, which leaves
    lines that land late a full window to catch up. Defined as a closure so
    executors need only pandas to run it.
    """

    def dedup_group(key, frames, state):
        last = {}
        if state.exists:
            texts, times = state.get
            last = {bytes(texts[32 * i : 32 * i + 32]): int(t) for i, t in enumerate(np.frombuffer(times, "<i8"))}
        values, rows = {}, []
        for f in frames:
            # Of the copies of a text only one is held.
            values.update(zip(f["text"], f["value"]))
            rows.append(f.drop(columns="value"))
        pdf = pd.concat(rows, ignore_index=True)
        pdf = pdf.sort_values(["received_us", "file_name", "line_no", "line_id"], kind="stable")
        keep = []
        for text, received in zip(pdf["text"], pdf["received_us"].tolist()):
            before = last.get(text)
            keep.append(before is None or abs(received - before) > window_us)
            last[text] = received if before is None else max(before, received)
        oldest = max(last.values()) - 2 * window_us
        last = {text: t for text, t in last.items() if t >= oldest}
        state.update((b"".join(last), np.array(list(last.values()), "<i8").tobytes()))
        kept = pdf.loc[keep, ["line_id", "text"]]
        if len(kept):
            yield pd.DataFrame({"line_id": kept["line_id"], "value": kept["text"].map(values)})

    return dedup_group


def first_copies(lines: DataFrame, window_us: int = DAY_US) -> DataFrame:
    """The lines of a stream without repeats of a text within the window; none is dropped for being late."""
    keyed = (
        ingest.non_blank(lines)
        .withColumn("received_us", F.coalesce(F.unix_micros("received_at"), F.lit(0)))
        .withColumn("text", F.unhex(F.sha2("value", 256)))
        .withColumn("text_group", F.pmod(F.xxhash64("text"), F.lit(TEXT_GROUPS)))
        .select("text_group", "text", "value", "received_us", "file_name", "line_no", "line_id")
    )
    return keyed.groupBy("text_group").applyInPandasWithState(
        dedup_within(window_us), DEDUP_OUT, DEDUP_STATE, "append", GroupStateTimeout.NoTimeout
    )


def stream_dedup_lines(spark: SparkSession, tables_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Redelivered lines dropped from the stream, each text remembered for one day."""
    root = fresh_dir(spark, "stream_dedup")
    sink = f"{root}/kept"
    append_rows(landings(spark, tables_dir, root, files_per_batch), first_copies, sink, f"{root}/checkpoint")
    return read_or_empty(spark, sink, DEDUP_OUT)


# -- hourly counts with a watermark ------------------------------------------------

HOUR_KEYS = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("url_level1", T.StringType()),
        T.StructField("url_level2", T.StringType()),
        T.StructField("activity", T.StringType()),
    ]
)
MARKS = T.StructType(
    [
        T.StructField("attempt", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("max_event_time", T.TimestampType()),
    ]
)


def watermarked_writer(store: CountsStore, schema, marks_path: str, lateness_hours: int = 6):
    """``foreachBatch`` function: drop lines behind the watermark, then merge hourly counts.

    The watermark before an arrival time is the greatest event time of the
    eligible lines of all earlier arrival times, minus the lateness. Each
    batch first stores the greatest event time per arrival time it saw, visible
    to others once the batch is committed, so the watermark is exact however the
    files of one arrival are split across micro-batches: it is a running maximum
    over the batch's own arrival times, those already stored at or after its
    first one, and one row for all stored before that.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        tag = f"batch-{batch_id}"
        if store.is_committed(tag):
            return
        attempt = uuid.uuid4().hex
        valid = ingest.valid_records(batch.select("line_id", "received_at", "value"), schema, reports.ACTIVITY_PROPERTIES)
        rows = reports.activity_rows(valid, keep=["received_at"]).withColumn("event_time", event_time("time_stamp"))
        rows = rows.where(F.col("event_time").isNotNull() & (F.col("event_time") <= F.col("received_at")))
        rows = rows.select("received_at", "event_time", "url_level1", "url_level2", "activity", "user_id").persist()
        seen = rows.groupBy("received_at").agg(F.max("event_time").alias("max_event_time"))
        # This one job also parses the lines into memory, for the counts below.
        seen.select(F.lit(attempt).alias("attempt"), "*").coalesce(1).write.mode("append").parquet(marks_path)
        marks = read_or_empty(batch.sparkSession, marks_path, MARKS)
        own = marks.where(F.col("attempt") == attempt)
        first = own.agg(F.min("received_at").alias("first"))
        just_before = F.col("first") - F.expr("INTERVAL 1 MICROSECOND")
        per_arrival = (
            store.committed(marks)
            .unionByName(own)
            .crossJoin(F.broadcast(first))
            .groupBy(F.greatest("received_at", just_before).alias("received_at"))
            .agg(F.max("max_event_time").alias("m"))
        )
        # One row per arrival time of this micro-batch: a handful of rows.
        earlier = Window.orderBy("received_at").rowsBetween(Window.unboundedPreceding, -1)
        lateness = F.expr(f"INTERVAL {int(lateness_hours)} HOURS")
        marks_by_arrival = per_arrival.select("received_at", (F.max("m").over(earlier) - lateness).alias("wm"))
        kept = rows.join(F.broadcast(marks_by_arrival), "received_at").where(
            F.col("wm").isNull() | (F.col("event_time") >= F.col("wm"))
        )
        counted = kept.select(utc_hour("event_time").alias("window_start"), "url_level1", "url_level2", "activity", "user_id")
        store.merge(tag, counted, attempt=attempt)
        rows.unpersist()

    return write


def stream_hourly_counts_watermark(spark: SparkSession, tables_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Hourly counts on event time; lines more than six hours behind the watermark are dropped."""
    doc = schema_document(spark, tables_dir, 2)
    root = fresh_dir(spark, "stream_hourly")
    store = CountsStore(spark, f"{root}/counts", keys=HOUR_KEYS)
    fn = watermarked_writer(store, doc, f"{root}/marks")
    for lines in landings(spark, tables_dir, root, files_per_batch):
        _run(lines.writeStream.foreachBatch(fn), f"{root}/checkpoint")
    return store.counts()
