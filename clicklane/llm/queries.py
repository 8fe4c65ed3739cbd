"""One job per corpus operator: read the tables of a folder, apply the operator, return its digest."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklane.llm.license_scan import find_licenses
from clicklane.llm.near_duplicates import near_duplicate_groups
from clicklane.llm.packing import pack_documents
from clicklane.llm.personal_data import find_personal_data
from clicklane.llm.quality_classifier import classify_quality
from clicklane.llm.quality_rules import judge_quality
from clicklane.llm.repeated_passages import remove_repeated_passages
from clicklane.llm.sampled_pieces import encode_sampled
from clicklane.llm.secret_scan import find_secrets, joined_spans
from clicklane.llm.url_filter import judge_urls
from clicklane.llm.vector_clusters import cluster_vectors
from clicklane.llm.whitening import whiten
from clicklane.sources.tables import read_table


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of every document under limits learned per language and source."""
    return judge_quality(read_table(spark, tables_dir, "documents"))


#: Sites that a crawl leaves out or keeps: host and start of the path, and what happens to pages there.
URL_RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]


def url_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deciding rule and the verdict for every crawled page."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return judge_urls(read_table(spark, tables_dir, "pages"), rules)


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many known credentials each document holds, and where it holds any secret."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = joined_spans(F.filter("spans", lambda s: s["kind"] != "random"))
    return found.select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(base, 256).alias("base_sha256"),
        joined_spans(F.col("spans")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"), shingle_words=4, radius=4)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document, how many of them lie in repeated passages, and a digest of the others."""
    cleaned = remove_repeated_passages(read_table(spark, tables_dir, "documents"), window=35)
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    n_kept = F.when(words == "", F.lit(0)).otherwise(F.length(words) - F.length(F.replace(words, F.lit(" "), F.lit(""))) + 1)
    return cleaned.select(
        "doc_id", (n_kept + F.col("n_removed")).alias("n_words"), "n_removed", F.sha2(words, 256).alias("kept_sha256")
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_documents(read_table(spark, tables_dir, "documents"), path, capacity=1024)


def quality_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and verdict of every document, learned from overlapping heuristics."""
    return classify_quality(read_table(spark, tables_dir, "documents"))


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in the documents."""
    return find_licenses(read_table(spark, tables_dir, "documents"))


def sampled_segmentations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two distinct segmentations of every document into pieces."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_sampled(read_table(spark, tables_dir, "documents"), path, count=2)


def finite(vector: Column) -> Column:
    """Whether a vector is there and all its entries are numbers."""
    number = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    return vector.isNotNull() & F.forall(vector, number)


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest of 40 centroids for every embedding of 64 numbers, in steps of 1/256, after five rounds."""
    vectors = read_table(spark, tables_dir, "embeddings").where((F.size("embedding") == 64) & finite(F.col("embedding")))
    vectors = vectors.select("vec_id", F.transform("embedding", lambda c: F.floor(256 * c.cast("double"))).alias("x"))
    # The hash of its id makes the choice of first centroids random, but the same in every run.
    drawn = vectors.orderBy(F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256).asc_nulls_last(), "x").limit(40)
    assigned, clusters = cluster_vectors(vectors, [r["x"] for r in drawn.collect()], rounds=5)
    clusters = clusters.select(
        "cluster",
        F.col("inertia").alias("cluster_inertia"),
        F.sum("inertia").over(Window.partitionBy()).alias("inertia"),
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"),
    )
    return assigned.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 16 strongest uncorrelated components of every embedding, a row each."""
    vectors = read_table(spark, tables_dir, "embeddings").where(finite(F.col("embedding")))
    vectors = vectors.select("vec_id", F.transform("embedding", lambda c: F.try_add(F.floor(64 * c.cast("double")), F.lit(1_000_000))).alias("x"))
    found = whiten(vectors, components=16)
    return found.select("*", F.posexplode("whitened").alias("place", "value")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        "n",
        "deviation",
        F.col("value").alias("whitened"),
        F.get("explained", F.col("place")).alias("explained"),
        "identity_error",
    )


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many e-mail addresses, network addresses, cards and phones each document holds, and where it holds any personal data."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"))
    counted = ["email", "ip", "card", "phone"]
    base = joined_spans(F.filter("spans", lambda s: s["kind"].isin(counted)))
    return found.select(
        "doc_id",
        *(F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in counted),
        F.sha2(base, 256).alias("base_sha256"),
        joined_spans(F.col("spans")).alias("spans"),
    )
