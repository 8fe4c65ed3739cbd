"""Near-duplicate documents: SimHash fingerprints compared in bit slices.

Two fingerprints within ``radius`` bits of each other agree in at least one of
``radius + 1`` blocks of bits, so only fingerprints that share a block are
compared. Within such a bucket the fingerprints are stored vertically, one
machine word per bit and 64 fingerprints. One exclusive-or then compares a bit
of 64 pairs at once, carry-save counters add up their distances, and a row of
comparisons is given up as soon as every counter exceeds the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicklane.llm.shared import stored
from clicklane.operators.graph import linked_components

BITS = 64
SEED = 42
#: Distinct fingerprints of one bucket that a task compares with as many others at once.
PART = 1 << 15
#: Expected distinct fingerprints in a bucket, above which longer keys are used.
BUCKET = 4096


def simhash64(text: str | None, shingle_words: int) -> int:
    """SimHash of a text's word shingles, as a signed 64-bit number; 0 without words.

    ASCII letters count as lower case. A bit is set if it is set in more than
    half of the shingles' XXH64 values, repeated shingles included.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    width = min(shingle_words, len(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))[: len(words) - width + 1].tolist()
    ends = (ends[width - 1 :] - 1).tolist()
    votes = np.zeros(BITS, np.int64)
    for at in range(0, len(starts), 1 << 14):
        part = [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts[at : at + (1 << 14)], ends[at : at + (1 << 14)])]
        bits = np.unpackbits(np.array(part, "<u8").view(np.uint8), bitorder="little")
        votes += bits.reshape(-1, BITS).sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(starts), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """SimHash column of a text column."""

    @F.pandas_udf(T.LongType())
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash64(t, shingle_words) for t in texts], dtype="int64")

    return hashed(text)


def _above(counters: list[np.ndarray], radius: int) -> np.ndarray:
    """Lanes whose count, held in binary across ``counters``, is greater than ``radius``."""
    above = np.zeros_like(counters[0])
    for i, c in enumerate(counters):
        above = c & above if radius >> i & 1 else c | above
    return above


def near_pairs(values: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs i < j of ``values`` (unsigned 64-bit) that differ in at most ``radius`` bits, in portions."""
    n = len(values)
    lanes = -(-n // 64)
    bits = np.unpackbits(values.astype("<u8").view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    planes = np.zeros((BITS, lanes * 64), np.uint8)
    planes[:, :n] = bits.T
    planes = np.packbits(planes, axis=1, bitorder="little").view("<u8")
    rows_at_once = max(1, min(1024, (1 << 16) // lanes))
    index = np.arange(lanes * 64)
    for first in range(0, n, rows_at_once):
        rows = np.arange(first, min(n, first + rows_at_once))
        own = first // 64  # earlier lanes were compared before
        done = (index[own * 64 :] <= rows[:, None]) | (index[own * 64 :] >= n)
        over = np.packbits(done, axis=1, bitorder="little").view("<u8")
        flips = np.where(bits[rows].T, ~np.uint64(0), np.uint64(0))
        counters = [np.zeros_like(over) for _ in range(max(1, radius.bit_length()))]
        for b in range(BITS):
            carry = planes[b, own:] ^ flips[b][:, None]
            for c in counters:
                carry, c[:] = c & carry, c ^ carry
            over |= carry
            if b % 8 == 7:
                over |= _above(counters, radius)
                open_rows = (~over).any(axis=1)
                if not open_rows.all():
                    rows, over, flips = rows[open_rows], over[open_rows], flips[:, open_rows]
                    counters = [c[open_rows] for c in counters]
                    if not len(rows):
                        break
        if len(rows):
            i, j = np.nonzero(np.unpackbits(~over.view(np.uint8), axis=1, bitorder="little"))
            yield rows[i], j + own * 64


def merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of each pair in ``label``, where every member points towards the smallest index of its group."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label != label[label]).any():
            label[:] = label[label]


def _links(radius: int):
    """For batches of buckets: one (src, dst) row for each member that is linked to an earlier one of its bucket.

    Chains of links stay intact, but their number is below that of the members,
    however many pairs are near each other.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            offsets = lists.offsets.to_numpy()
            members = lists.values
            prints = members.field("fp").to_numpy(zero_copy_only=False).view(np.uint64)
            ids = members.field("rep").to_numpy(zero_copy_only=False)
            src, dst = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for start, stop in zip(offsets[:-1], offsets[1:]):
                label = np.arange(stop - start)
                for i, j in near_pairs(prints[start:stop], radius):
                    merge(label, i, j)
                linked = np.flatnonzero(label != np.arange(len(label)))
                src.append(ids[start + linked])
                dst.append(ids[start + label[linked]])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (src, dst)], ["src", "dst"])

    return run


def bucket_keys(fp: Column, radius: int, blocks: int) -> Column:
    """Array of (table, key): one table for each choice of ``blocks - radius`` blocks, the chosen blocks' bits as key."""
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:])]
    signed = lambda m: m - (1 << BITS) if m >> (BITS - 1) else m
    tables = [signed(sum(masks[i] for i in chosen)) for chosen in combinations(range(blocks), blocks - radius)]
    return F.array(*(F.struct(F.lit(t).alias("table"), fp.bitwiseAND(F.lit(m)).alias("key")) for t, m in enumerate(tables)))


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """(src, dst) links that connect all of ``prints`` (``fp`` distinct, ``rep``) within ``radius`` bits of each other.

    Pairs within the radius are joined by one link or a chain of links, never
    all listed. Buckets with more than ``PART`` fingerprints are dealt into
    parts, and every two parts are compared in a task of their own.
    """
    count, blocks = prints.count(), radius + 1
    while count > BUCKET * 2 ** (BITS * (blocks - radius) // blocks):
        blocks += 1
    rows = prints.select("fp", "rep", F.explode(bucket_keys(F.col("fp"), radius, blocks)).alias("b")).select("fp", "rep", "b.*")
    large = rows.groupBy("table", "key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > PART)
    large = large.select("table", "key", F.ceil(F.col("n") / PART).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: other != part)
    pairs = F.transform(others, lambda other: F.struct(F.least(part, other).alias("i"), F.greatest(part, other).alias("j")))
    whole = F.array(F.struct(F.lit(0).alias("i"), F.lit(0).alias("j")))
    dealt = rows.join(large, ["table", "key"], "left").withColumn(
        "pair", F.explode(F.when(F.col("parts").isNull(), whole).otherwise(pairs))
    )
    buckets = dealt.groupBy("table", "key", "pair").agg(F.collect_list(F.struct("fp", "rep")).alias("members"))
    links = buckets.where(F.size("members") > 1).select("members").mapInArrow(_links(radius), "src long, dst long")
    return links.distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """(doc_id, fp, component_id) for every row of ``docs`` (``doc_id``, ``text``).

    Documents whose fingerprints differ in at most ``radius`` bits are linked,
    and ``component_id`` is the smallest ``doc_id`` that can be reached over
    links. Texts without words share fingerprint 0 and are linked like any
    others. A row without ``doc_id`` gets the component of the documents with
    its fingerprint, NULL if there are none, and links nothing.
    """
    prints = stored(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fp")), "fingerprints")
    distinct = stored(
        prints.where(F.col("doc_id").isNotNull()).groupBy("fp").agg(F.min("doc_id").alias("rep")), "distinct-fingerprints"
    )
    component = linked_components(stored(near_links(distinct, radius), "near-links"))
    named = distinct.join(component, F.col("rep") == F.col("id"), "left").select(
        "fp", F.coalesce("component", "rep").alias("component_id")
    )
    return prints.join(named, "fp", "left").select("doc_id", "fp", "component_id")
