"""Named Parquet tables of a warehouse folder, and the schema documents they hold."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Tables of the clickstream warehouse.
EVENT_LINES = "event_lines"
LANDED_EVENTS = "landed_events"
DELIVERY_FILES = "delivery_files"
EVENT_SCHEMAS = "event_schemas"
BOT_LABELS = "bot_labels"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``<tables_dir>/<name>.parquet`` as a DataFrame."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def event_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw collector lines, in the splits that the scan yields."""
    return read_table(spark, tables_dir, EVENT_LINES)


# Schema documents already read, by (folder, schema_id). A schema version is
# immutable once published, so a document is read from the table once per process.
_DOCUMENTS: dict[tuple[str, int], str] = {}


def schema_document(spark: SparkSession, tables_dir: str, schema_id: int) -> str:
    """The JSON Schema text stored under ``schema_id`` (one small metadata row)."""
    key = (tables_dir.rstrip("/"), int(schema_id))
    if key not in _DOCUMENTS:
        rows = (
            read_table(spark, tables_dir, EVENT_SCHEMAS)
            .where(F.col("schema_id") == F.lit(schema_id))
            .select("document")
            .limit(2)
            .collect()
        )
        if len(rows) != 1:
            raise KeyError(f"schema_id {schema_id} is {'missing' if not rows else 'not unique'}")
        _DOCUMENTS[key] = rows[0]["document"]
    return _DOCUMENTS[key]


def schema_documents(spark: SparkSession, tables_dir: str) -> dict[int, str]:
    """Every stored schema document by id; the table holds a handful of versions."""
    rows = read_table(spark, tables_dir, EVENT_SCHEMAS).select("schema_id", "document").collect()
    return {int(r["schema_id"]): r["document"] for r in rows}


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    On a cluster it must be set to a location every executor can read and
    write; jobs never fall back to a machine-local folder there. Only a
    single-machine ``local`` session with nothing set gets a fresh temporary
    folder of its own, registered as its checkpoint folder.
    """
    sc = spark.sparkContext
    d = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not d:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
                "to a location every executor can read and write"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="clicklane-"))
        d = sc.getCheckpointDir()
    return d.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared folder, named for its purpose."""
    return f"{shared_dir(spark)}/clicklane/{purpose}-{uuid.uuid4().hex[:12]}"
