"""Secrets in texts: known credential formats, and strings that look random.

Known formats are found by pattern. Keys of unknown format give themselves
away because their characters are random: a battery of tests (even use of the
encoding's alphabet, number of runs, correlation of neighbours) gives each long
string a p-value under the hypothesis that it is random, and strings that
survive count as secrets. The p-value that a string must reach is set per
encoding and length, where the share of ordinary strings among the accepted ones
is estimated from all strings of the corpus. It stays low enough that few random
strings are missed, whatever else the corpus holds.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklane.llm.shared import stored
from clicklane.llm.url_filter import bloom_filter

#: Kind -> pattern. A named credential counts if its value has LEAST_VALUE characters.
FORMATS = {
    "assign": r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
LEAST_VALUE = 6
RANDOM = "random"
KINDS = [*FORMATS, RANDOM]
#: Runs in which strings are tested for randomness.
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}={0,2}"
#: What is tested in a run: no encoding has all four signs, and a sign may also stand between a key and its neighbours.
PARTS = [r"[A-Za-z0-9+/]{20,}={0,2}", r"[A-Za-z0-9_-]{20,}={0,2}", r"[A-Za-z0-9]{20,}={0,2}"]

#: Encodings that a string with letters and digits may have, narrowest first.
ALPHABETS = {
    "hex": "0123456789abcdef",
    "upper hex": "0123456789ABCDEF",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base36": "0123456789abcdefghijklmnopqrstuvwxyz",
    "base62": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "base64url": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
}

#: P-values that a string may have to exceed. Random strings have evenly spread
#: ones, so the highest is also the largest share of them that is missed.
CUTOFFS = [0.001, 0.01, 0.05]
#: So many strings of similar length are half enough to judge how many of them are ordinary.
FEW_STRINGS = 20

SPANS = "array<struct<start:int,rank:int,stop:int,match:string>>"
#: Long lists are worked on in blocks of so many entries. What takes each entry through all others then takes each block through them.
BLOCK = 128


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _blocks(items: Column) -> Column:
    """``items`` as an array of blocks, at least one."""
    last = F.floor(F.greatest(F.size(items) - 1, F.lit(0)) / BLOCK).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda j: F.slice(items, j * BLOCK + 1, F.lit(BLOCK)))


def _before(blocks: Column, step: Callable[[Column, Column], Column]) -> Column:
    """For each block, what ``step`` has made of 0 and the blocks before it."""
    after = lambda seen, block: F.array_append(seen, step(F.element_at(seen, -1), block))
    return F.slice(F.aggregate(blocks, F.array(F.lit(0)), after), F.lit(1), F.size(blocks))


def _with_overlapping(items: Column, others: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """``combine(item, those of others that overlap it)`` for each of ``items``; all have ``start`` and ``stop``."""
    overlapping = lambda start, stop: lambda o: (o["start"] < stop) & (start < o["stop"])

    def block(part: Column) -> Column:
        ends = F.array_min(F.transform(part, lambda x: x["start"])), F.array_max(F.transform(part, lambda x: x["stop"]))
        near = _bound(F.struct(ends[0].alias("start"), ends[1].alias("stop")), lambda e: F.filter(others, overlapping(e["start"], e["stop"])))
        return _bound(near, lambda near: F.transform(part, lambda x: combine(x, F.filter(near, overlapping(x["start"], x["stop"])))))

    return F.flatten(F.transform(_blocks(items), block))


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` as an array of (start, rank, stop, match), in code points.

    Every match is extracted together with the text since the one before it
    (``\\G``), so the lengths of these pieces add up to the positions.
    """
    pieces = F.regexp_extract_all(text, F.lit(rf"(?s)\G.*?(?:{pattern})"), F.lit(0))

    def add(found: Column, piece: Column) -> Column:
        stop = found["at"] + F.length(piece)
        match = F.regexp_extract(piece, rf"(?s)^.*?({pattern})$", 1)
        span = F.struct(
            (stop - F.length(match)).alias("start"),
            F.lit(KINDS.index(kind)).alias("rank"),
            stop.alias("stop"),
            match.alias("match"),
        )
        return F.struct(stop.alias("at"), F.array_append(found["spans"], span).alias("spans"))

    def placed(blocks: Column) -> Column:
        begins = _before(blocks, lambda at, block: F.aggregate(block, at, lambda at, piece: at + F.length(piece)))
        first = lambda at: F.struct(at.alias("at"), F.array().cast(SPANS).alias("spans"))
        return F.flatten(F.zip_with(blocks, begins, lambda block, at: F.aggregate(block, first(at), add, lambda found: found["spans"])))

    return _bound(pieces, lambda pieces: _bound(_blocks(pieces), placed))


def _known(text: Column) -> Column:
    """Matches of all known formats. Too short values are dropped after matching, so nothing within them is matched anew."""
    value = lambda s: F.regexp_extract(s["match"], f"^{FORMATS['assign']}$", 2)
    assigned = F.filter(_matches(text, "assign", FORMATS["assign"]), lambda s: F.length(value(s)) >= LEAST_VALUE)
    return F.concat(assigned, *(_matches(text, kind, FORMATS[kind]) for kind in ("access", "hex")))


def _parts(candidates: Column, known: Column) -> Column:
    """The strings to test in each candidate, after ``known`` spans are cut out of it. Parts may overlap each other."""

    def apart(c: Column, within: Column) -> Column:
        def blank(run: Column, s: Column) -> Column:
            start = F.greatest(s["start"] - c["start"], F.lit(0))
            stop = F.least(s["stop"], c["stop"]) - c["start"]
            return F.concat(F.substring(run, F.lit(1), start), F.repeat(F.lit(" "), stop - start), F.substring(run, stop + 1, F.length(run)))

        return F.struct(c["start"].alias("start"), F.aggregate(within, c["match"], blank).alias("run"))

    def parts(c: Column) -> Column:
        found = F.array_distinct(F.concat(*(_matches(c["run"], RANDOM, p) for p in PARTS)))
        return F.transform(found, lambda s: s.withField("start", s["start"] + c["start"]).withField("stop", s["stop"] + c["start"]))

    return F.flatten(F.transform(_with_overlapping(candidates, known, apart), parts))


def _upper_tail(z: Column) -> Column:
    """Probability that a standard normal value exceeds ``z`` (logistic approximation, error below 0.0002)."""
    z = F.greatest(F.lit(-8.0), F.least(F.lit(8.0), z))
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def _tested(spans: Column) -> Column:
    """(start, stop, grp, p) of each candidate span.

    ``p`` is the p-value under the hypothesis that the characters are drawn
    evenly from the narrowest alphabet that holds them, ``grp`` names that
    alphabet and the length band. Strings that do not mix letters and digits are
    left out: they are words or numbers rather than encoded bytes.
    """
    alphabets = F.create_map(*(F.lit(x) for pair in ALPHABETS.items() for x in pair))

    def encoded(s: Column) -> Column:
        token = F.rtrim(s["match"], F.lit("="))
        encoding = F.coalesce(*(F.when(F.translate(token, a, "") == "", F.lit(e)) for e, a in ALPHABETS.items()))
        mixed = token.rlike("[0-9]") & token.rlike("[A-Za-z]")
        return F.struct(s["start"].alias("start"), s["stop"].alias("stop"), token.alias("token"), F.when(mixed, encoding).alias("encoding"))

    def sized(s: Column) -> Column:
        alphabet = alphabets[s["encoding"]]
        return s.withField("alphabet", alphabet).withField("k", F.length(alphabet).cast("double")).withField("n", F.length(s["token"]).cast("double"))

    def values(s: Column) -> Column:
        """Each character's place in the alphabet, 0 for the first."""
        return s.withField(
            "v", F.transform(F.sequence(F.lit(1), F.length(s["token"])), lambda i: F.instr(s["alphabet"], F.substring(s["token"], i, F.lit(1))) - 1)
        )

    def counted(s: Column) -> Column:
        total = lambda array, f: F.aggregate(array, F.lit(0.0), lambda t, x: t + f(x))
        steps = F.sequence(F.lit(1), F.size(s["v"]) - 1)
        high = lambda x: x >= s["k"] / 2
        letters = F.split(s["alphabet"], "")
        times = lambda c: F.length(s["token"]) - F.length(F.replace(s["token"], c, F.lit("")))
        middle = (s["k"] - 1) / 2
        return F.struct(
            *(s[c].alias(c) for c in ("start", "stop", "encoding", "k", "n")),
            total(letters, lambda c: F.pow(times(c), F.lit(2.0))).alias("squares"),
            total(s["v"], lambda x: high(x).cast("double")).alias("high"),
            total(steps, lambda i: (high(s["v"][i]) != high(s["v"][i - 1])).cast("double")).alias("changes"),
            total(steps, lambda i: (s["v"][i] - middle) * (s["v"][i - 1] - middle)).alias("products"),
        )

    def scored(s: Column) -> Column:
        k, n, pairs = s["k"], s["n"], 2 * s["high"] * (s["n"] - s["high"]) / s["n"]
        return F.struct(
            *(s[c].alias(c) for c in ("start", "stop", "encoding", "n")),
            # Even use of the alphabet: chi-squared statistic of the character counts, normalised.
            _upper_tail((s["squares"] * k / n - n - (k - 1)) / F.sqrt(2 * (k - 1))).alias("even"),
            # Number of runs in the lower and upper half of the alphabet.
            (2 * _upper_tail(F.abs(s["changes"] - pairs) / F.sqrt(F.greatest(F.lit(0.25), pairs * (pairs - 1) / (n - 1))))).alias("runs"),
            # Correlation of each character with the next.
            (2 * _upper_tail(F.abs(s["products"]) / ((k * k - 1) / 12 * F.sqrt(n - 1)))).alias("serial"),
        )

    def combined(s: Column) -> Column:
        """Fisher's combination; with three tests the chi-squared tail has a closed form."""
        half = reduce(lambda a, b: a - b, (F.log(F.greatest(s[t], F.lit(1e-12))) for t in ("even", "runs", "serial")), F.lit(0.0))
        return F.struct(s["start"].alias("start"), s["stop"].alias("stop"), s["encoding"].alias("encoding"), s["n"].alias("n"), half.alias("half"))

    def judged(s: Column) -> Column:
        band = F.floor(2 * F.log2(s["n"])).cast("string")
        half = s["half"]
        return F.struct(
            s["start"].alias("start"),
            s["stop"].alias("stop"),
            F.concat_ws(" ", s["encoding"], band).alias("grp"),
            (F.exp(-half) * (1 + half + half * half / 2)).alias("p"),
        )

    spans = F.filter(F.transform(spans, encoded), lambda s: s["encoding"].isNotNull())
    for step in (sized, values, counted, scored, combined, judged):
        spans = F.transform(spans, step)
    return spans


def _least_p(found: DataFrame, false_share: float) -> dict[str, float]:
    """For each encoding and length band, the p-value from which strings count as secrets.

    Random strings have evenly spread p-values, ordinary ones crowd near zero.
    Twice the strings above one half thus estimates the random ones, and
    whatever exceeds them above a cutoff is ordinary. Each band is judged together
    with the next shorter and longer one; the fewer strings even these hold, the
    closer the result stays to the lowest cutoff. The result has a row per encoding and band, a few
    hundred at most for strings of any length.
    """
    tested = found.select(F.explode("tested").alias("t")).select("t.*")
    above = tested.groupBy("grp").agg(*(F.count_if(F.col("p") > c).alias(str(c)) for c in (*CUTOFFS, 0.5)))
    counts = {}
    for row in above.collect():
        encoding, band = row["grp"].rsplit(" ", 1)
        counts[encoding, int(band)] = row[1:]
    limits = {}
    for encoding, band in counts:
        near = [counts[encoding, b] for b in (band - 1, band, band + 1) if (encoding, b) in counts]
        *over, half = map(sum, zip(*near))
        fits = (c for c, n in zip(CUTOFFS, over) if n - (1 - c) * 2 * half <= false_share * n)
        evidence = over[0] / (over[0] + FEW_STRINGS)
        limits[f"{encoding} {band}"] = CUTOFFS[0] + (next(fits, CUTOFFS[-1]) - CUTOFFS[0]) * evidence
    return limits


def find_secrets(docs: DataFrame, false_share: float = 0.1) -> DataFrame:
    """(doc_id, spans) for every row of ``docs`` (``doc_id``, ``text``).

    ``spans`` lists (kind, start, stop), in code points with ``stop`` exclusive,
    by start and then kind: ``assign`` (a named credential with its value),
    ``access``, ``hex``, and ``random`` for strings outside of these that pass
    the randomness tests, as a whole or in parts (see ``PARTS``). About ``false_share`` of these may be ordinary
    strings, and more where fewer would cost over a twentieth of the random ones.
    A missing text counts as empty and has no spans;
    repeated rows are scanned one by one.
    """
    text = F.coalesce("text", F.lit(""))
    found = docs.select("doc_id", _known(text).alias("known"), _matches(text, RANDOM, CANDIDATE).alias("candidates"))
    found = stored(found, "secret-candidates")
    found = found.select(
        "doc_id",
        F.transform("known", lambda s: s.dropFields("match")).alias("known"),
        _tested(_parts(F.col("candidates"), F.col("known"))).alias("tested"),
    )
    limits = _least_p(found, false_share)
    least = F.create_map(*(F.lit(x) for pair in (limits or {"": 1.0}).items() for x in pair))
    found = found.select("doc_id", "known", F.filter("tested", lambda t: t["p"] > least[t["grp"]]).alias("accepted"))
    around = lambda t: lambda o: (o["start"] <= t["start"]) & (t["stop"] <= o["stop"]) & (o["stop"] - o["start"] > t["stop"] - t["start"])
    alone = lambda t, near: F.when(~F.exists(near, around(t)), t)
    longest = F.array_compact(_with_overlapping(F.col("accepted"), F.col("accepted"), alone))
    spans = F.concat(
        "known",
        F.transform(
            longest,
            lambda t: F.struct(t["start"].alias("start"), F.lit(KINDS.index(RANDOM)).alias("rank"), t["stop"].alias("stop")),
        ),
    )
    names = F.array(*map(F.lit, KINDS))
    named = F.transform(
        F.array_sort(spans),
        lambda s: F.struct(names[s["rank"]].alias("kind"), s["start"].alias("start"), s["stop"].alias("stop")),
    )
    # A generator's result is never worked out again by filters that read it.
    return found.select("doc_id", F.explode(F.array(named)).alias("spans"))


def joined_spans(spans: Column) -> Column:
    """``kind:start:stop`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def masked(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every found span of ``text`` replaced by ``mask``; all columns and rows stay.

    Overlapping spans are masked as one. ``doc_id`` must be unique.
    """
    spans = stored(find_secrets(docs).where(F.size("spans") > 0).select(F.col("doc_id").alias("found_id"), "spans"), "secrets")
    # Most texts hold no secret. A filter of bounded size clears them where they are; only the rest meet their spans.
    suspect = F.coalesce(bloom_filter(spans.select(F.col("found_id").cast("long").alias("key")))(F.col("doc_id").cast("long")), F.lit(False))
    text = F.col("docs.text")
    reach = lambda at, part: F.greatest(at, F.array_max(F.transform(part, lambda s: s["stop"])))

    def cut(part: Column, begin: Column) -> Column:
        """The text from ``begin`` up to the last end of a span in ``part``, masked."""

        def add(done: Column, s: Column, piece: Column) -> Column:
            gap = F.substring(piece, done["at"] - begin + 1, s["start"] - done["at"])
            out = F.when(s["start"] >= done["at"], F.concat(done["out"], gap, F.lit(mask))).otherwise(done["out"])
            return F.struct(out.alias("out"), F.greatest(done["at"], s["stop"]).alias("at"))

        start = F.struct(F.lit("").alias("out"), begin.alias("at"))
        # Taken out of a long text once, the piece has all places near its start.
        piece = F.substring(text, begin + 1, reach(begin, part) - begin)
        return _bound(piece, lambda piece: F.aggregate(part, start, lambda done, s: add(done, s, piece), lambda done: done["out"]))

    parts = lambda blocks: F.array_join(F.zip_with(blocks, _before(blocks, reach), cut), "")
    end = reach(F.lit(0), F.col("found.spans"))
    clean = F.concat(_bound(_blocks(F.col("found.spans")), parts), F.substring(text, end + 1, F.length(text)))
    joined = docs.where(suspect).alias("docs").join(spans.alias("found"), F.col("docs.doc_id") == F.col("found.found_id"), "left")
    columns = [
        F.when(F.col("found.spans").isNull(), text).otherwise(clean).alias("text") if c == "text" else F.col(f"docs.`{c}`")
        for c in docs.columns
    ]
    return docs.where(~suspect).unionByName(joined.select(*columns))
