"""Packs tokenized documents into training sequences of fixed length.

Documents are cut into full sequences and one shorter piece each. How the
shorter pieces share sequences is decided on the histogram of their lengths
alone: longest first, always into the emptiest sequence that has room, for all
pieces of a length at once. The resulting patterns are few whatever the size of
the corpus, and each piece finds its place by its rank among those of its length.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklane.llm.shared import stored

END = 0  # the id that ends each document
SALTS = 256  # groups in which pieces of one length are ranked side by side
PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
#: How the byte-level vocabulary splits text before merging.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


#: White space, as the vocabulary's pattern means it, in runs so long that going back over one could exhaust the matcher's stack.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


@lru_cache(maxsize=4)
def rank_file_tokenizer(path: str) -> tiktoken.Encoding:
    """Tokenizer of a rank file, whose first free id stands for ``<|endoftext|>``."""
    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding(
        os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={"<|endoftext|>": len(ranks)}
    )


def token_ids(tokenizer: tiktoken.Encoding, text: str) -> np.ndarray:
    """The ids of ``text``. Texts are cut around very long runs of white space, where the tokenizer would cut them too."""
    cuts = [0]
    for run in LONG_SPACE.finditer(text) if len(text) >= 10000 else ():
        # The last space belongs to what follows, but not to the end of the text or to a special token.
        alone = run.end() == len(text) or text.startswith(tuple(tokenizer.special_tokens_set), run.end())
        cuts += [run.start(), run.end() - (not alone)]
    if len(cuts) == 1:
        return tokenizer.encode_to_numpy(text, allowed_special="all")
    return np.concatenate([tokenizer.encode_to_numpy(text[a:b], allowed_special="all") for a, b in pairwise([*cuts, len(text)])])


def _pieces(path: str, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = rank_file_tokenizer(path)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(token_ids(tokenizer, text.as_py() or ""), END).astype("<u4")
                for start in range(0, len(ids), capacity):
                    piece = ids[start : start + capacity]
                    rows.append((doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids)))
            columns = list(zip(*rows)) or [[]] * 5
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    return run


def pack_histogram(counts: dict[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """(how often, lengths) for each pattern of lengths that share a sequence; together they use up ``counts``."""
    by_room: dict[int, list[tuple[int, tuple[int, ...]]]] = {}

    def keep(times: int, pattern: tuple[int, ...]) -> None:
        if times:
            by_room.setdefault(capacity - sum(pattern), []).append((times, pattern))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = max((r for r, packs in by_room.items() if packs), default=0)
            if room >= length:
                times, pattern = by_room[room].pop()
                used = min(times, left)
                keep(times - used, pattern)
                keep(used, (*pattern, length))
                left -= used
            else:
                each = capacity // length
                keep(left // each, (length,) * each)
                keep(1 if left % each else 0, (length,) * (left % each))
                left = 0
    return [pack for packs in by_room.values() for pack in packs]


def _slots(patterns: list[tuple[int, tuple[int, ...]]]) -> list[tuple[int, int, int, int, int]]:
    """(length, first rank, end of ranks, first sequence, offset) for each place in each pattern."""
    slots, sequence, rank = [], 0, {}
    for times, pattern in patterns:
        offset = 0
        for length in pattern:
            first = rank.get(length, 0)
            slots.append((length, first, first + times, sequence, offset))
            rank[length] = first + times
            offset += length
        sequence += times
    return slots


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 1024) -> DataFrame:
    """One row per piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset.

    ``docs`` has ``doc_id`` and ``text``; a missing text counts as empty. Each
    document's ids, followed by ``END``, are cut every ``capacity`` ids. Pieces
    in a sequence follow each other from offset 0 without gaps. Repeated rows
    are packed each by itself. The tokenizer file must be at the same path on
    all machines.
    """
    pieces = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_pieces(tokenizer_path, capacity), PIECE)
    pieces = stored(pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "start"), F.lit(SALTS))), "pieces")
    groups = pieces.groupBy("length", "salt").agg(F.count(F.lit(1)).alias("n"))
    # At most one count for each length up to the capacity comes to the driver.
    counts = {r["length"]: r["n"] for r in groups.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = docs.sparkSession.createDataFrame(
        _slots(pack_histogram(counts, capacity)), "slot_length long, first long, last long, sequence long, offset long"
    )
    before = F.sum("n").over(Window.partitionBy("length").orderBy("salt")) - F.col("n")
    order = Window.partitionBy("length", "salt").orderBy("doc_id", "start")
    ranked = pieces.join(groups.select("length", "salt", before.alias("before")), ["length", "salt"]).withColumn(
        "rank", F.col("before") + F.row_number().over(order) - 1
    )
    # The slots number a few for each length, so every task can hold them all.
    placed = ranked.join(
        F.broadcast(slots),
        (F.col("length") == F.col("slot_length")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("last")),
    )
    return placed.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        (F.col("sequence") + F.col("rank") - F.col("first")).alias("sequence_id"),
        "offset",
    )
