"""From raw documents to training sequences, stage by stage."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklane.llm.near_duplicates import near_duplicate_groups
from clicklane.llm.packing import pack_documents
from clicklane.llm.quality_rules import judge_quality
from clicklane.llm.repeated_passages import remove_repeated_passages
from clicklane.llm.secret_scan import masked
from clicklane.llm.shared import stored
from clicklane.llm.url_filter import bloom_filter
from clicklane.sources.tables import read_table


def own_columns(docs: DataFrame) -> list[Column]:
    """The columns of ``docs``, whatever their names hold."""
    return [F.col(f"`{c}`") for c in docs.columns]


def told_apart(docs: DataFrame, own_id: str) -> DataFrame:
    """``docs`` with a ``doc_id`` for every text; the given one moves to the column ``own_id``, a name longer than all others.

    Of different texts under one id, one keeps it. The others, and texts without
    id, are named by their hash, above 2^62 and so after any usual id. Equal
    texts under one id, or without any, share their name.
    """
    text = F.xxhash64("text")
    shared, first, last = (F.col(f"`{own_id} {c}`") for c in ("shared", "first", "last"))  # as free as own_id
    several = docs.where(F.col("doc_id").isNotNull()).groupBy(F.col("doc_id").alias(f"{own_id} shared"))
    several = several.agg(F.min(text).alias(f"{own_id} first"), F.max(text).alias(f"{own_id} last"))
    several = stored(several.where(first != last), "ids-of-several-texts")
    owner = F.col("doc_id").isNotNull() & (first.isNull() | (first == text))
    name = F.when(owner, F.col("doc_id")).otherwise(text.bitwiseAND((1 << 62) - 1).bitwiseOR(1 << 62))
    named = docs.join(several, F.col("doc_id") == shared, "left")
    return named.select(*(name.alias(c) if c == "doc_id" else F.col(f"`{c}`") for c in docs.columns), F.col("doc_id").alias(own_id))


def by_text(stage: Callable[[SparkSession, DataFrame, str], DataFrame]) -> Callable[[SparkSession, DataFrame, str], DataFrame]:
    """``stage`` for rows whose ``doc_id`` may be missing or shared: it sees the names of ``told_apart``."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        own_id = "_".join(["own_id", *docs.columns])  # longer than any other name, so free
        done = stage(spark, told_apart(docs, own_id), tables_dir)
        return done.select(*(F.col(f"`{own_id}`").alias(c) if c == "doc_id" else F.col(f"`{c}`") for c in docs.columns))

    return run_stage


def listed(docs: DataFrame, ids: DataFrame) -> Column:
    """Whether the id of a row of ``docs`` may be among ``ids``: true for all that are and for few others.

    The filter has a bounded size. Rows it clears stay where they are, so that only
    the rest of the texts travel to meet the ids.
    """
    return F.coalesce(bloom_filter(ids.select(F.col("doc_id").cast("long").alias("key")))(F.col("doc_id").cast("long")), F.lit(False))


@by_text
def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that pass the quality rules of their language and source."""
    verdicts = judge_quality(docs).groupBy("doc_id").agg(F.max("kept").alias("kept"))
    rejected = stored(verdicts.where(~F.col("kept")).select("doc_id"), "rejected-documents")
    perhaps = listed(docs, rejected)
    return docs.where(~perhaps).unionByName(docs.where(perhaps).join(rejected, "doc_id", "left_anti").select(*own_columns(docs)))


@by_text
def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of every group of near duplicates the document with the smallest id, once if its row is repeated."""
    groups = near_duplicate_groups(docs, shingle_words=4, radius=4)
    copies = groups.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"), F.min("component_id").alias("component_id"))
    first = F.col("doc_id") == F.col("component_id")
    copies = stored(copies.where(~first | (F.col("n") > 1)), "documents-with-copies")
    perhaps = listed(docs, copies)
    others = docs.where(perhaps).join(copies, "doc_id", "left_anti").select(*own_columns(docs))
    # Of the texts that stay, only repeated rows, mostly few, are compared with each other.
    repeated = docs.where(perhaps).join(copies.where(first), "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*own_columns(docs))
    return docs.where(~perhaps).unionByName(others).unionByName(repeated)


@by_text
def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents without passages that occur elsewhere; those of which nothing is left go."""
    cleaned = remove_repeated_passages(docs, window=35)
    left = cleaned.where((F.col("n_removed") == 0) | (F.trim(F.translate("text", "\t\n\v\f\r", "     ")) != ""))
    columns = {c: F.col(f"rest.`{c}`") for c in docs.columns if c != "text"} | {"text": F.col("text")}
    if "n_chars" in columns:
        columns["n_chars"] = F.length("text").cast("long")
    return left.select(*(columns[c].alias(c) for c in docs.columns))


@by_text
def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents with secrets masked."""
    clean = masked(docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def training_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of each piece of each document in sequences of 1024 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), capacity=1024)


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeated_passages),
    ("secrets", without_secrets),
    ("packing", training_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a folder, each written as Parquet and read by the next."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"stage-{name.replace(' ', '-')}")
    return docs
