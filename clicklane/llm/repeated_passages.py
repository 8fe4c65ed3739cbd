"""Removes passages that occur more than once in a corpus, word by word.

A window of words is repeated if the same words start anywhere else. Hashing
every window of every text would move far more data than the texts themselves.
Instead, shorter anchors are hashed at the positions of a difference cover:
modulo ``PERIOD``, any two positions reach a pair of ``COVER`` positions by the
same shift. Two equal windows therefore share an anchor at the same place
within both. Only windows around anchors found twice are hashed in full.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicklane.llm.shared import stored
from clicklane.llm.url_filter import bloom_filter

PERIOD = 13
COVER = np.array([0, 1, 3, 9])
SEGMENT = PERIOD * 3000  # words hashed at once
HELD = 1 << 19  # keys compared within a task at once, which bounds its memory however many texts it is handed
#: A key, and the window starts in a document that it speaks for: ``span`` of them from ``at`` on.
OCCURRENCE = "high long, low long, doc_id long, at long, span long, known boolean"
WORD = re.compile(rb"[^\x20\x09-\x0d]+")

_rng = np.random.default_rng(1)
_BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
_STEP = 0x9E3779B97F4A7C15
_STEP_BACK = pow(_STEP, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _joined(words: list[bytes]) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The words joined by one space, and where each starts and stops."""
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    return b" ".join(words), np.concatenate(([0], ends[:-1])), ends - 1


class _Anchors:
    """Polynomial hashes of the anchors of a text. Equal anchors have equal hashes; the reverse is checked later."""

    def __init__(self) -> None:
        self.up = self.down = np.empty(0, np.uint64)

    def __call__(self, words: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
        hashes, places = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        for first in range(0, len(words) - length + 1, SEGMENT):
            part = words[first : first + SEGMENT + length - 1]
            text, starts, ends = _joined(part)
            if len(text) > len(self.up):
                self.up, self.down = _powers(_STEP, 2 * len(text)), _powers(_STEP_BACK, 2 * len(text))
            at = (np.arange(0, len(part) - length + 1, PERIOD)[:, None] + COVER).ravel()
            at = at[at <= len(part) - length]
            sums = np.zeros(len(text) + 1, np.uint64)
            np.cumsum(_BYTE[np.frombuffer(text, np.uint8)] * self.up[: len(text)], out=sums[1:])
            hashes.append((sums[ends[at + length - 1]] - sums[starts[at]]) * self.down[starts[at]])
            places.append(at + first)
        return np.concatenate(hashes), np.concatenate(places)


def _stretches(ids: np.ndarray, at: np.ndarray, span: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same window starts in as few rows as possible: those that meet or overlap in a document become one."""
    order = np.lexsort((at, ids))
    ids, at, stop = ids[order], at[order], (at + span)[order]
    apart = np.append(True, (ids[1:] != ids[:-1]) | (at[1:] > stop[:-1]))[: len(ids)]
    first = np.flatnonzero(apart)
    last = np.append(first[1:], len(ids))[: len(first)] - 1
    return ids[first], at[first], stop[last] - at[first]


def _occurrences(high: Sequence, low: Sequence, ids: Sequence, at: Sequence, span: Sequence) -> pa.RecordBatch:
    """Rows that let others find what they share with this batch.

    Keys that this batch holds once go out as they are. What keys that it holds
    several times speak for is known to be repeated: it goes out in whole
    stretches, spread by position, and only one more row carries each such key.
    However common a passage is, it thus meets in one task with at most one row
    from each batch.
    """
    high, low, ids, at, span = (np.concatenate([np.empty(0, np.int64), *x]) for x in (high, low, ids, at, span))
    order = np.lexsort((low, high))
    high, low, ids, at, span = high[order], low[order], ids[order], at[order], span[order]
    same = (high[1:] == high[:-1]) & (low[1:] == low[:-1])
    again = np.insert(same, 0, False)[: len(high)]
    known = np.append(same, False)[: len(high)] | again
    docs, starts, spans = _stretches(ids[known], at[known], span[known])
    columns = (
        np.concatenate([docs * np.int64(1000003) + starts, high[~again]]),
        np.concatenate([docs, low[~again]]),
        np.concatenate([docs, ids[~again]]),
        np.concatenate([starts, at[~again]]),
        np.concatenate([spans, span[~again]]),
        np.arange(len(docs) + (~again).sum()) < len(docs),
    )
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["high", "low", "doc_id", "at", "span", "known"])


def _covered(length: int, at: np.ndarray, span: np.ndarray) -> np.ndarray:
    """Which of ``length`` places lie within any of the given stretches."""
    edge = np.zeros(length + 1, np.int64)
    np.add.at(edge, at, 1)
    np.add.at(edge, np.minimum(at + span, length), -1)
    return np.cumsum(edge)[:length] > 0


def _anchor_rows(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = _Anchors()

        def found(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = text.as_buffer().to_pybytes().split()
                if len(words) >= window:
                    hashes, places = anchors(words, window - PERIOD + 1)
                    # Windows that hold the anchor among their first words start here.
                    first = np.maximum(0, places - PERIOD + 1)
                    yield hashes.view(np.int64), np.zeros(len(places), np.int64), np.full(len(places), doc_id), first, places + 1 - first

        for batch in batches:
            yield from _in_portions(found(batch))

    return run


def _window_rows(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def found(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
        for doc_id, text, first, span in zip(*(batch.column(i) for i in range(4))):
            joined, starts, ends = _joined(text.as_buffer().to_pybytes().split())
            near = np.flatnonzero(_covered(len(starts) - window + 1, first.values.to_numpy(), span.values.to_numpy()))
            digests = b"".join(
                [xxhash.xxh3_128_digest(joined[a:b]) for a, b in zip(starts[near].tolist(), ends[near + window - 1].tolist())]
            )
            halves = np.frombuffer(digests, np.int64).reshape(-1, 2)
            yield halves[:, 0], halves[:, 1], np.full(len(near), doc_id.as_py()), near, np.ones(len(near), np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _in_portions(found(batch))

    return run


def _in_portions(found: Iterator[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
    """``_occurrences`` of the texts' (high, low, ids, at, span), for about ``HELD`` keys at a time."""
    portion, held = [], 0
    for text in found:
        portion.append(text)
        held += len(text[0])
        if held >= HELD:
            yield _occurrences(*zip(*portion))
            portion, held = [], 0
    if portion:
        yield _occurrences(*zip(*portion))


def _repeated(rows: DataFrame) -> DataFrame:
    """(found_id, at, span): per document, the window starts whose key occurs more than once, in stretches."""
    times = F.count(F.lit(1)).over(Window.partitionBy("high", "low"))
    places = F.collect_list(F.struct("at", "span")).alias("places")
    found = rows.withColumn("times", times).where(F.col("known") | (F.col("times") > 1))
    return found.groupBy(F.col("doc_id").alias("found_id")).agg(places).select("found_id", "places.at", "places.span")


def _without(window: int):
    @F.pandas_udf(T.StructType([T.StructField("text", T.StringType()), T.StructField("n_removed", T.LongType())]))
    def cut(texts: pd.Series, starts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        """The texts without the words of the given windows; the white space after removed words goes with them."""
        rows = []
        for text, first, span in zip(texts, starts, spans):
            if first is None:
                rows.append((text, 0))
                continue
            raw = text.encode()
            at = [m.start() for m in WORD.finditer(raw)] + [len(raw)]
            gone = _covered(len(at) - 1, first, span + window - 1)
            turns = np.flatnonzero(np.diff(np.concatenate(([True], gone, [True])).astype(np.int8)))
            kept = [raw[at[a] : at[b]] for a, b in turns.reshape(-1, 2)]
            lead = raw[: at[0]] if len(gone) and not gone[0] else b""
            rows.append(((lead + b"".join(kept)).decode(), int(gone.sum())))
        return pd.DataFrame(rows, columns=["text", "n_removed"])

    return cut


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """(doc_id, text, n_removed, rest) for every row of ``docs`` (``doc_id``, ``text``, any others).

    Every word covered by a window of ``window`` words that also starts
    elsewhere, in the same document or another, is removed from ``text``, at
    all places where it occurs. ``rest`` holds all columns but ``text``.
    Windows are judged on the texts as given. ``window`` is at least
    ``PERIOD``. ``doc_id`` identifies a text: rows that share it must be equal.
    Their windows then count as repeated. Texts of rows without ``doc_id``, and
    missing texts, are returned unchanged and repeat nothing.
    """
    rest = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text"))
    rows = docs.select("doc_id", "text", rest.alias("rest"))
    usable = rows.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).select(F.col("doc_id").cast("long"), F.col("text"))
    anchors = stored(_repeated(usable.mapInArrow(_anchor_rows(window), OCCURRENCE)), "repeated-anchors")
    # Most documents share nothing. A filter of bounded size over the others' ids
    # settles them where they are; only the rest is moved to meet its anchors.
    suspect = F.coalesce(bloom_filter(anchors.select(F.col("found_id").alias("key")))(F.col("doc_id").cast("long")), F.lit(False))
    affected = stored(rows.where(suspect).join(anchors, F.col("doc_id") == F.col("found_id"), "left").drop("found_id"), "texts-to-check")
    windows = affected.where(F.col("at").isNotNull() & F.col("text").isNotNull()).select(F.col("doc_id").cast("long"), "text", "at", "span")
    starts = _repeated(windows.mapInArrow(_window_rows(window), OCCURRENCE))
    checked = affected.drop("at", "span").join(starts, F.col("doc_id") == F.col("found_id"), "left")
    cut = checked.select("doc_id", _without(window)("text", "at", "span").alias("cut"), "rest")
    clean = rows.where(~suspect).select("doc_id", "text", F.lit(0).cast("long").alias("n_removed"), "rest")
    return cut.select("doc_id", "cut.text", "cut.n_removed", "rest").unionByName(clean)
