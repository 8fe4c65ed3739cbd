"""URL allow and block lists, applied through a cascade of Bloom filters instead of joins.

A Bloom filter over the listed rules also accepts some keys that are not
listed. The corpus's own keys are all known, so those false positives can be
found and put into a second filter, the listed keys that the second filter
accepts by mistake into a third, and so on until none are left. For every key
of the corpus the cascade then answers exactly, from a few bits per rule.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklane.llm.shared import stored

BITS_PER_KEY = 12
PROBES = 4  # bits that each key sets in its 64-bit word
MAX_WORDS = 1 << 24  # 128 MB, the most that one filter may take on each executor


def url_parts(url: Column) -> tuple[Column, Column]:
    """(host, path): between the first ``://`` and ``/``, ``?`` or ``#``, ASCII lower case; then up to ``?`` or ``#``.

    Both are empty without ``://`` and for a missing url.
    """
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def _word_and_bits(key: Column, words: int, level: int) -> tuple[Column, Column]:
    """Position of a key's word in the filter of a level, and the bits that the key sets there."""
    bits = F.xxhash64(key, F.lit(2 * level + 1))
    one = F.lit(1).cast("long")
    masks = [F.call_function("shiftleft", one, F.shiftrightunsigned(bits, 6 * i).bitwiseAND(63).cast("int")) for i in range(PROBES)]
    return F.pmod(F.xxhash64(key, F.lit(2 * level)), F.lit(words)).cast("int"), reduce(Column.bitwiseOR, masks)


def bloom_filter(keys: DataFrame, level: int = 0) -> Callable[[Column], Column]:
    """Test for membership in ``keys`` (column ``key``) that is never wrong about members.

    The filter takes ``BITS_PER_KEY`` bits a key, ``MAX_WORDS`` words at most.
    Beyond that it accepts more and more other keys.
    """
    words = max(1, min(MAX_WORDS, keys.count() * BITS_PER_KEY // 64 + 1))
    word, bits = _word_and_bits(F.col("key"), words, level)
    empty = keys.sparkSession.range(words).select(F.col("id").cast("int").alias("word"), F.lit(0).cast("long").alias("bits"))
    filled = keys.select(word.alias("word"), bits.alias("bits")).unionByName(empty).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    bitmap = stored(filled.agg(F.array_sort(F.collect_list(F.struct("word", "bits"))).getField("bits").alias("bitmap")), "bloom-filter")

    def accepts(key: Column) -> Column:
        word, bits = _word_and_bits(key, words, level)
        return bitmap.scalar()[word].bitwiseAND(bits) == bits

    return accepts


class BloomCascade:
    """Exact membership of ``universe`` keys in ``listed`` keys (both DataFrames with one string column ``key``)."""

    def __init__(self, listed: DataFrame, universe: DataFrame):
        self.levels: list[Callable[[Column], Column]] = []
        inside = stored(listed.where(F.col("key").isNotNull()).distinct(), "listed-keys")
        if inside.isEmpty():
            return
        self.levels.append(bloom_filter(inside))
        outside = universe.where(self.levels[0](F.col("key"))).distinct().join(inside, "key", "left_anti")
        # ``outside`` are the keys to keep out of the newest filter, ``inside`` those that it holds.
        outside = stored(outside, "false-positives")
        while not outside.isEmpty():
            self.levels.append(bloom_filter(outside, len(self.levels)))
            inside, outside = outside, stored(
                inside.where(self.levels[-1](F.col("key"))), "false-positives"
            )

    def contains(self, key: Column) -> Column:
        """Whether a key of the universe is listed: the first filter that rejects it decides."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(range(len(self.levels))):
            answer = F.when(self.levels[level](key), answer).otherwise(F.lit(level % 2 == 1))
        return answer


def _probes(host: Column, path: Column, shapes: list[tuple[int, int]]) -> list[Column]:
    """The keys of all rules that could fit: the last labels of the host with the first characters of the path."""
    return [F.concat(F.substring_index(host, ".", -labels), F.substring(path, 1, chars)) for labels, chars in shapes]


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages`` (``page_id``, ``url``).

    ``rules`` has ``rule``, a host followed by the start of a path (``example.com/en/``),
    and ``verdict``, ``allow`` or ``block``. A rule fits its host and all
    subdomains if the path starts with the rule's. The longest fitting rule
    decides; a rule listed with both verdicts blocks. Pages that no rule fits,
    also those without a usable url, get a missing rule and the verdict
    ``otherwise``. Rules are probed by their number of host labels and path
    length, so the work per page follows the distinct pairs of these.
    """
    rule = F.col("rule")
    rule_host, rule_path = F.substring_index(rule, "/", 1), F.regexp_extract(rule, "(?s)/.*", 0)
    rule_host = F.translate(rule_host, string.ascii_uppercase, string.ascii_lowercase)
    known = stored(
        rules.where(rule.isNotNull() & (rule != "")).select(
            F.concat(rule_host, rule_path).alias("key"),
            F.size(F.split(rule_host, r"\.")).alias("labels"),
            F.length(rule_path).alias("chars"),
            (F.col("verdict") == "block").alias("blocks"),
        ),
        "url-rules",
    )
    shapes = [(r["labels"], r["chars"]) for r in known.select("labels", "chars").distinct().collect()]
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    if not shapes:
        return parts.select("*", F.lit(None).cast("string").alias("rule"), F.lit(otherwise).alias("verdict"))
    probes = _probes(F.col("host"), F.col("path"), shapes)
    listed = BloomCascade(known.select("key"), parts.select(F.explode(F.array(*probes)).alias("key")))
    blocking = BloomCascade(known.where("blocks").select("key"), known.select("key"))
    fits = [F.when(listed.contains(p), F.struct(F.length(p).alias("chars"), p.alias("key"))) for p in probes]
    judged = parts.withColumn("rule", F.array_max(F.array(*fits)).getField("key"))
    verdict = F.when(F.col("rule").isNull(), F.lit(otherwise)).otherwise(
        F.when(blocking.contains(F.col("rule")), F.lit("block")).otherwise(F.lit("allow"))
    )
    return judged.withColumn("verdict", verdict)
