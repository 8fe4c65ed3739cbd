"""Rule-based quality filter whose cutoffs are learned per language and source.

Fixed cutoffs for symbol density or repetition suit one corpus and misjudge
the next. Here every document is measured once, the measures of each language
and source are summed up in mergeable quantile sketches, and a document is
rejected only if it lies far outside what is usual for its own group.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicklane.llm.shared import SPACES, stored

SYMBOLS = "#*$%&|<>"
WINDOW = 8  # words

#: Measure -> (expression, smallest distance above the upper quartile at which a
#: document counts as unusual). The distance keeps groups whose documents are
#: nearly all alike from rejecting harmless deviations.
MEASURES = {
    "symbols_per_word": ("n_symbols / n_words", 0.2),
    "repeated_line_share": ("n_dup_lines / n_lines", 0.5),
    "repeated_word_share": ("n_repeat_words / n_words", 0.25),
    "stuttered_word_share": ("n_stutters / n_words", 0.2),
    "chars_per_word": ("word_chars / n_words", 4.0),
}


def repeated_window_words(ids: np.ndarray, window: int = WINDOW) -> int:
    """How many words lie in a window of ``window`` words that occurs twice or more in the document.

    ``window`` is a power of two. ``ids`` has a number below its length for each
    word. Most documents repeat no window, which hashes show. For the others, the
    numbers of ever longer windows follow by numbering pairs of half as long ones.
    """
    n = len(ids) - window + 1
    if n < 2:
        return 0
    hashes = np.zeros(n, np.uint64)
    for i in range(window):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + ids[i : i + n].astype(np.uint64)
    hashes.sort()
    if (hashes[1:] != hashes[:-1]).all():
        return 0
    names, width = ids, 1
    while width < window:
        pairs = names[:-width] * np.int64(len(ids) + 1) + names[width:]
        found, names = np.unique(pairs, return_inverse=True)
        if len(found) == len(pairs):
            return 0
        width *= 2
    twice = np.bincount(names)[names] > 1
    edge = np.zeros(len(ids) + 1, np.int64)
    edge[:n] += twice
    edge[window : window + n] -= twice
    return int((np.cumsum(edge) > 0).sum())


COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_stutters")


@F.pandas_udf(T.StructType([T.StructField(c, T.LongType()) for c in COUNTS]))
def text_counts(texts: pd.Series) -> pd.DataFrame:
    """Counts of words, their characters, symbols, lines and repetitions (stutters: words equal to the one before).

    A missing text counts as empty.
    """
    rows = []
    for text in texts:
        text = text or ""
        raw = text.encode()
        words = raw.split()
        lines = [line for line in raw.split(b"\n") if line.strip()]
        number: dict[bytes, int] = {}
        ids = np.fromiter(map(number.setdefault, words, range(len(words))), np.int64, len(words))
        rows.append(
            (
                len(words),
                len(text) - sum(map(text.count, SPACES)),
                sum(map(text.count, SYMBOLS)),
                len(lines),
                len(lines) - len(set(lines)),
                repeated_window_words(ids),
                int((ids[1:] == ids[:-1]).sum()),
            )
        )
    return pd.DataFrame(rows, columns=list(COUNTS))


def _sketches(measured: DataFrame) -> DataFrame:
    usable = F.col("base_failed") == F.lit(False)
    return measured.groupBy("lang", "source").agg(
        F.count_if(usable).alias("n"),
        *(F.kll_sketch_agg_double(F.when(usable, F.col(m))).alias(m) for m in MEASURES),
    )


def _limits(sketches: DataFrame, reach: float) -> list[Column]:
    """Upper quartile plus ``reach`` times the distance between the quartiles, at least the measure's own distance."""
    out = []
    for m, (_, least) in MEASURES.items():
        low, high = (F.kll_sketch_get_quantile_double(m, F.lit(q)) for q in (0.25, 0.75))
        out.append((high + F.greatest(F.lit(reach) * (high - low), F.lit(least))).alias(f"most_{m}"))
    return out


def thresholds(measured: DataFrame, reach: float, min_documents: int) -> DataFrame:
    """(lang, source, most_<measure>...) for every language and source of ``measured``.

    The limits of a group with fewer than ``min_documents`` usable documents are
    blended with those of its language, and a small language's with those of the
    whole corpus. The own share grows evenly with the number of documents, so one
    more never turns many verdicts. The wider limits come from merging the groups'
    sketches, without reading documents again.
    """
    groups = stored(_sketches(measured), "quality-sketches")
    merged = [F.sum("n").alias("n"), *(F.kll_merge_agg_double(m).alias(m) for m in MEASURES)]
    enough = groups.where(F.col("n") > 0)

    def limits(df: DataFrame, name: str, *keys: str) -> DataFrame:
        return df.select(*keys, F.struct("n", *_limits(df, reach)).alias(name))

    own = groups.select("lang", "source").join(
        limits(enough, "own", F.col("lang").alias("l"), F.col("source").alias("s")),
        F.col("lang").eqNullSafe(F.col("l")) & F.col("source").eqNullSafe(F.col("s")),
        "left",
    )
    by_lang = limits(enough.groupBy("lang").agg(*merged), "of_lang", F.col("lang").alias("k"))
    overall = limits(enough.agg(*merged).where(F.col("n") > 0), "overall")
    best = own.join(by_lang, F.col("lang").eqNullSafe(F.col("k")), "left").join(overall, F.lit(True), "left")

    def pick(m: str) -> Column:
        limit = F.col(f"overall.most_{m}")
        for level in ("of_lang", "own"):
            weight = F.least(F.lit(1.0), F.col(f"{level}.n") / max(1, min_documents))
            limit = F.coalesce(weight * F.col(f"{level}.most_{m}") + (1 - weight) * limit, limit)
        return limit

    return best.select("lang", "source", *(pick(m).alias(f"most_{m}") for m in MEASURES))


def judge_quality(
    docs: DataFrame,
    min_words: int = 20,
    max_repeated_percent: int = 30,
    reach: float = 3.0,
    min_documents: int = 200,
) -> DataFrame:
    """One row per document: its counts, ``base_failed`` and ``kept``.

    ``docs`` has ``doc_id``, ``text``, ``lang`` and ``source``; other columns are
    ignored. ``base_failed`` holds for documents with fewer than ``min_words``
    words or with more than ``max_repeated_percent`` percent of their words in
    repeated windows. Of the others, those that exceed a learned limit of their
    language and source (see ``thresholds``) are not kept. A missing text counts
    as empty and fails; missing languages or sources form groups of their own;
    repeated rows are judged row by row; no rows give no rows.
    """
    counted = docs.select("doc_id", "lang", "source", text_counts("text").alias("c")).select(
        "doc_id", "lang", "source", "c.*"
    )
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words")
    )
    measured = stored(
        counted.withColumn("base_failed", failed).withColumns(
            {m: F.when(F.col("n_words") > 0, F.expr(e)).otherwise(F.lit(0.0)) for m, (e, _) in MEASURES.items()}
        ),
        "quality-counts",
    )
    limits = thresholds(measured, reach, min_documents).withColumnsRenamed({"lang": "l", "source": "s"})
    within = F.lit(True)
    for m in MEASURES:
        within = within & (F.col(m) <= F.coalesce(F.col(f"most_{m}"), F.lit(float("inf"))))
    return measured.join(
        limits, F.col("lang").eqNullSafe(F.col("l")) & F.col("source").eqNullSafe(F.col("s")), "left"
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & within).alias("kept"),
        *MEASURES,
    )
