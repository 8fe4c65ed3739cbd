"""Quality classifier learned without labels.

Several overlapping heuristics each call a document bad or abstain. How often they
agree tells how accurate each is (expectation-maximisation), and with these
accuracies their votes give every document a probability of being good. A linear
model over hashed word shapes, trained on these probabilities, then also judges
what the heuristics miss.
"""

from __future__ import annotations

from collections import Counter
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicklane.llm.quality_rules import text_counts
from clicklane.llm.shared import stored

FEATURES = 512
#: Heuristic -> (measure, value from which it calls a document bad); below, it abstains.
LABELLERS = {
    "symbols": ("n_symbols / n_words", 0.3),
    "repeated_windows": ("n_repeat_words / n_words", 0.3),
    "stutters": ("n_stutters / n_words", 0.15),
    "repeated_lines": ("n_dup_lines / n_lines", 0.5),
    "shouting": ("upper / word_chars", 0.4),
    "word_length": ("word_chars / n_words", 14.0),
}

#: Bytes -> kind of character: letters of either case, digits, the rest as it is.
_SHAPE = bytes(
    ord("a") if chr(b).islower() or b > 127 else ord("A") if chr(b).isupper() else ord("9") if chr(b).isdigit() else b for b in range(256)
)


def shape_features(text: str | None) -> np.ndarray:
    """Shares of the hashed word shapes of a text, of words that repeat the one before, and of words seen before."""
    out = np.zeros(FEATURES, np.float32)
    raw = (text or "").encode()
    words = raw.split()
    if not words:
        return out
    for shape, n in Counter(raw.translate(_SHAPE).split()).items():
        kinds = bytes(c for i, c in enumerate(shape[:64]) if not i or c != shape[i - 1])
        out[2 + crc32(kinds) % (FEATURES - 2)] += n
    out[0] = sum(a == b for a, b in zip(words, words[1:]))
    out[1] = len(words) - len(set(words))
    return np.sqrt(out / len(words))


def learn_accuracies(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability of being good for each pattern of votes, from how often the patterns occur.

    ``votes`` has a row per pattern, with 1 for each labeller that calls the
    documents bad, else 0. Documents are bad in different ways that trip
    different labellers, so there is a kind of bad documents for each labeller
    besides the good ones. Within a kind, labellers vote independently; how often
    each does in every kind is estimated in turn with the kinds of the patterns.
    The start is that votes are mostly right, the more so if labellers agree.
    """
    good = 0.95 * 0.2 ** votes.sum(1, keepdims=True)
    kinds = np.hstack([good, (1 - good) * (votes + 0.01) / (votes + 0.01).sum(1, keepdims=True)])
    for _ in range(rounds):
        weights = kinds * counts[:, None]
        share = weights.sum(0) + 0.5
        chance = (weights.T @ votes + 0.05) / (share[:, None] + 0.1)
        logs = np.log(share) + votes @ np.log(chance).T + (1 - votes) @ np.log(1 - chance).T
        kinds = np.exp(logs - logs.max(1, keepdims=True))
        kinds /= kinds.sum(1, keepdims=True)
    return kinds[:, 0]


def train_scorer(x: np.ndarray, good: np.ndarray, rounds: int = 400, rate: float = 4.0, decay: float = 1e-5) -> np.ndarray:
    """Weights of a logistic model, the last of them its intercept, for soft labels; both classes count alike."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    balance = good / max(good.sum(), 1e-9) + (1 - good) / max((1 - good).sum(), 1e-9)
    w, speed = np.zeros(x.shape[1], np.float32), np.zeros(x.shape[1], np.float32)
    for _ in range(rounds):
        step = x.T @ (balance * (1 / (1 + np.exp(-x @ w)) - good)) + decay * w
        speed = 0.9 * speed - rate * step.astype(np.float32)
        w += speed
    return w


def classify_quality(docs: DataFrame, sample_rows: int = 10_000, threshold: float = 0.35) -> DataFrame:
    """(doc_id, weak_good, score, kept) for every row of ``docs`` (``doc_id``, ``text``).

    ``weak_good`` is the probability of being good from the heuristics' votes,
    ``score`` that of the linear model; ``kept`` holds if the score reaches
    ``threshold``. The accuracies come from all documents, the linear model from
    a random sample of about ``sample_rows`` of them. Texts without words get
    score 0.
    """
    upper = F.length("text") - F.length(F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    counted = docs.select("doc_id", text_counts("text").alias("c"), F.coalesce(upper, F.lit(0)).alias("upper")).select("doc_id", "c.*", "upper")

    def vote(measure: str, bad: float) -> Column:
        return F.when(F.when(F.col("n_words") > 0, F.expr(measure)) >= bad, 1).otherwise(0)

    names = list(LABELLERS)
    voted = stored(counted.select("doc_id", "n_words", *(vote(*rule).alias(name) for name, rule in LABELLERS.items())), "quality-votes")
    # One row for each pattern of votes, two to the number of labellers at most.
    patterns = voted.groupBy(*names).agg(F.count(F.lit(1)).alias("n")).collect()
    if not patterns:
        return voted.select("doc_id", F.lit(0.0).alias("weak_good"), F.lit(0.0).alias("score"), F.lit(False).alias("kept"))
    votes, counts = np.array([r[:-1] for r in patterns]), np.array([r["n"] for r in patterns], float)
    good = learn_accuracies(votes, counts)
    key = F.concat(*(F.col(name).cast("string") for name in names))
    of_pattern = F.create_map(*(F.lit(x) for v, p in zip(votes, good.tolist()) for x in ("".join(map(str, v)), p)))
    weak = voted.select("doc_id", "n_words", of_pattern[key].alias("weak_good"))

    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(shape_features)

    part = min(1.0, sample_rows / counts.sum())
    chosen = (F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 20)) < int(part * (1 << 20))) & F.col("doc_id").isNotNull()
    sample = docs.where(chosen).select("doc_id", features("text").alias("x")).join(weak.where(chosen), "doc_id").collect()
    weights = (
        train_scorer(np.array([r["x"] for r in sample], np.float32), np.array([r["weak_good"] for r in sample]))
        if sample
        else np.zeros(FEATURES + 1, np.float32)
    )

    @F.pandas_udf(T.DoubleType())
    def scored(texts: pd.Series) -> pd.Series:
        logits = [float(shape_features(t) @ weights[:-1] + weights[-1]) if t and t.split() else -np.inf for t in texts]
        return pd.Series(1 / (1 + np.exp(-np.array(logits, float))))

    scores = docs.select("doc_id", scored("text").alias("score"))
    return scores.join(weak.dropDuplicates(["doc_id"]), "doc_id", "left").select(
        "doc_id", "weak_good", "score", (F.col("score") >= threshold).alias("kept")
    )
