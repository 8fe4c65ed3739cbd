"""SimHash fingerprints of documents from weighted terms, and search within a Hamming radius.

Every distinct word votes on each bit of the fingerprint, with more weight the
rarer it is in the corpus. Texts that share many telling words thus agree in
most bits. A search compares only fingerprints that agree in one of several
blocks of bits: with more blocks than differing bits, at least one is equal.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from functools import reduce
from hashlib import blake2b
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BITS = 256
PARTS = [f"p{i}" for i in range(BITS // 64)]
BUCKETS = 1 << 16  # of words, for counting in how many documents they occur
CACHED = 200_000  # words whose votes a task keeps


def _bucket_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        total = np.zeros(BUCKETS, np.int64)
        for text in batch.column(0):
            words = set((text.as_py() or "").encode().lower().split())
            total[np.unique(np.fromiter((crc32(w) % BUCKETS for w in words), np.int64, len(words)))] += 1
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["bucket", "n"])


def word_weights(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency of each bucket of words, over all of ``docs``; ``BUCKETS`` numbers for any corpus."""
    counts = docs.select("text").mapInArrow(_bucket_counts, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    n = np.zeros(BUCKETS)
    for row in counts.collect():
        n[row["bucket"]] = row["n"]
    return (np.log((n.max() + 1) / (n + 1)) + 0.1).astype(np.float32)


def fingerprints(weights: np.ndarray) -> Callable[[Column], Column]:
    """Function that gives a text column's fingerprints, structs of four 64-bit parts; all zero without words."""
    vote = np.dtype([("bits", np.uint8, BITS // 8), ("weight", np.float32)])

    @F.pandas_udf(T.StructType([T.StructField(p, T.LongType()) for p in PARTS]))
    def hashed(texts: pd.Series) -> pd.DataFrame:
        known: dict[bytes, bytes] = {}
        out = np.zeros((len(texts), BITS // 8), np.uint8)
        for row, text in enumerate(texts):
            terms = Counter((text or "").encode().lower().split())
            if len(known) > CACHED:
                known.clear()
            for w in [w for w in terms if w not in known]:
                known[w] = blake2b(w, digest_size=BITS // 8).digest() + weights[crc32(w) % BUCKETS].tobytes()
            words, times = list(terms), np.fromiter(terms.values(), np.float32, len(terms))
            total = np.zeros(BITS, np.float32)
            for at in range(0, len(words), 1 << 14):
                votes = np.frombuffer(b"".join([known[w] for w in words[at : at + (1 << 14)]]), vote)
                weight = votes["weight"] * (1 + np.log(times[at : at + (1 << 14)]))
                total += 2 * weight @ np.unpackbits(votes["bits"], axis=1).astype(np.float32) - weight.sum()
            out[row] = np.packbits(total > 0)
        return pd.DataFrame(out.view("<i8"), columns=PARTS)

    return hashed


def distance(a: Column, b: Column) -> Column:
    """Number of bits in which two fingerprints differ."""
    return reduce(Column.__add__, (F.bit_count(a[p].bitwiseXOR(b[p])) for p in PARTS))


def as_hex(print_: Column) -> Column:
    return F.lower(F.concat(*(F.lpad(F.hex(print_[p]), 16, "0") for p in PARTS)))


def within_radius(queries: DataFrame, prints: DataFrame, radius: int = 7) -> DataFrame:
    """(query, found) for all pairs of distinct fingerprints that differ in at most ``radius`` bits.

    Both inputs have a column ``print`` of distinct fingerprints. One table for
    each of ``radius + 1`` blocks of bits has that block as its key; a pair that
    agrees in several blocks is reported by the first. ``radius`` is 7 or less,
    so that the blocks hold at least 32 bits.
    """
    blocks = [(p, shift) for p in PARTS for shift in (0, 32)]
    if not 0 <= radius < len(blocks):
        raise ValueError(f"radius must be from 0 to {len(blocks) - 1}")
    block = lambda fp, i: F.shiftrightunsigned(fp[blocks[i][0]], blocks[i][1]).bitwiseAND(0xFFFFFFFF)
    # With fewer differing bits than blocks, the first ``radius + 1`` blocks suffice.
    used = range(radius + 1)
    keyed = lambda df, name: df.select(
        F.col("print").alias(name), F.explode(F.array(*(F.struct(F.lit(i).alias("t"), block(F.col("print"), i).alias("key")) for i in used))).alias("b")
    ).select(name, F.col("b.t").alias(f"{name}_table"), F.col("b.key").alias(f"{name}_key"))
    q, f = keyed(queries, "query"), keyed(prints, "found")
    first = F.coalesce(*(F.when(block(F.col("query"), i) == block(F.col("found"), i), F.lit(i)) for i in used))
    return q.join(
        f,
        (F.col("query_table") == F.col("found_table"))
        & (F.col("query_key") == F.col("found_key"))
        & (first == F.col("query_table"))
        & (distance(F.col("query"), F.col("found")) <= radius),
    ).select("query", "found")
