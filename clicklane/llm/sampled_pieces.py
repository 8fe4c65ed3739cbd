"""Distinct random segmentations of texts into SentencePiece pieces, and decoding.

Training on several segmentations of a text makes a model robust. Drawing them
one by one repeats likely ones. Here the whole lattice of segmentations gets
Gumbel noise: the best of all perturbed paths is found first, the rest of the
lattice falls apart into regions (the path up to some piece, then any other
piece), each region gets the value of its own best path given that it is below
the best so far, and the search goes on in the best region. The paths found are
a sample without replacement.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: Parts of a text that no piece crosses: words with the spaces before them, and line breaks.
CELL = re.compile(f"\n|[ {SPACE}]*[^ {SPACE}\n]+|[ {SPACE}]+")
GROUP = 1 << 22  # characters of texts segmented together
DISTINCT = 1 << 18  # characters of new cells added to a lattice at once
KEPT = 1 << 21  # characters of distinct cells in a lattice, which later texts share, before a new one is begun
TOGETHER = 1 << 15  # cells of texts whose paths are drawn side by side
SEGMENTATION = "doc_id long, sample int, pieces array<int>, log_prob double, inclusion double"


_STEP = np.uint64(0x9E3779B97F4A7C15)


def _name(piece: str) -> int:
    value = 0
    for c in piece:
        value = (value * int(_STEP) + ord(c)) & (1 << 64) - 1
    return value


class Pieces:
    """The pieces of a model file, found by the characters they hold.

    The file ranks its pieces by how early they were merged, so their
    probabilities are taken to follow Zipf's law.
    """

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = self.model.get_piece_size()
        plain = [i for i in range(size) if not (self.model.is_byte(i) or self.model.is_control(i) or self.model.is_unknown(i))]
        self.id = {self.model.id_to_piece(i): i for i in plain}
        self.longest = max(map(len, self.id))
        self.byte = np.array([self.model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        # Sorted 64-bit names of the pieces and all their beginnings (id -1), by which whole texts are looked up at once.
        begins = {p[:n]: -1 for p in self.id for n in range(1, len(p))} | self.id
        names = np.array([_name(p) for p in begins], np.uint64)
        order = np.argsort(names)
        self.names = np.append(names[order], ~np.uint64(0))
        self.named = np.append(np.array(list(begins.values()), np.int32)[order], np.int32(-1))
        self.log_prob = np.full(size, -np.log(size))
        self.log_prob[plain] = -np.log(10 - np.array([self.model.get_score(i) for i in plain]))

    def find(self, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each name is that of a piece or its beginning, and the id of the piece or -1."""
        found = np.searchsorted(self.names, names)
        begun = self.names[found] == names
        return begun, np.where(begun, self.named[found], -1)


@lru_cache(maxsize=2)
def load_pieces(path: str) -> Pieces:
    return Pieces(path)


def _onward(values: np.ndarray, at: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Every ``at`` moved on to the first of ``values`` that is greater than its key."""
    behind = np.flatnonzero(values[at] <= keys)
    at, on, keys = at.copy(), at[behind] + 1, keys[behind]
    while len(behind):
        at[behind] = on
        more = np.flatnonzero(values[on] <= keys)
        behind, on, keys = behind[more], on[more] + 1, keys[more]
    return at


class Lattice:
    """All segmentations of distinct cells, to which more can be added.

    Only pieces that fit are kept, as links from one character to a later one,
    in the order of the characters and then of their length. So the links of a
    word lie side by side. A link has its probability among those of its
    character (``prob``), their cumulative sum (``share``), its piece and the
    first link of the character it leads to, or -1 at the end of the cell
    (``onto``). The piece -1 - character stands for a character outside the
    vocabulary that takes several bytes.
    """

    def __init__(self, cells: list[str], pieces: Pieces):
        self.pieces = pieces
        self.start, self.places = np.empty(0, np.int32), np.zeros(1, np.int32)
        self.piece, self.onto = np.empty(0, np.int32), np.empty(0, np.int32)
        self.prob, self.share = np.empty(0, np.float32), np.empty(0, np.float32)
        self.extend(cells)

    def extend(self, cells: list[str]) -> None:
        """Add cells, which get the next numbers."""
        if not cells:
            return
        pieces, links = self.pieces, len(self.piece)
        sizes = np.fromiter(map(len, cells), np.int32, len(cells))
        stop = np.cumsum(sizes + 1, dtype=np.int32) - 1
        total = int(stop[-1]) + 1
        text = np.frombuffer("\0".join([*cells, ""]).encode("utf-32-le"), np.uint32)
        text = np.where(text == ord(" "), np.uint32(ord(SPACE)), text)
        left = np.repeat(stop, sizes + 1) - np.arange(total, dtype=np.int32)
        count, found = np.zeros(total, np.int32), []
        at = np.flatnonzero(left).astype(np.int32)
        names = np.zeros(len(at), np.uint64)
        for n in range(pieces.longest):
            names = names * _STEP + text[at + n]
            begun, ids = pieces.find(names)
            if n == 0:
                alone = text[at]
                spelled = np.where(alone < 128, pieces.byte[alone & 127], -1 - alone.astype(np.int32))
                weight = np.where(ids < 0, pieces.log_prob[0] * (1 + (alone > 0x7F) + (alone > 0x7FF) + (alone > 0xFFFF)), pieces.log_prob[ids])
                fits, ids = slice(None), np.where(ids < 0, spelled, ids)
            else:
                fits = np.flatnonzero(ids >= 0)
                ids = ids[fits]
                weight = pieces.log_prob[ids]
            found.append((at[fits], count[at[fits]], ids, weight.astype(np.float32)))
            count[at[fits]] += 1
            longer = np.flatnonzero(begun & (left[at] > n + 1))
            at, names = at[longer], names[longer]
        first = np.cumsum(count, dtype=np.int32) - count
        places = np.append(first[left > 0], np.int32(count.sum()))
        piece, onto = np.empty(places[-1], np.int32), np.empty(places[-1], np.int32)
        weights, length, rank = np.empty(len(piece), np.float32), np.empty(len(piece), np.int8), np.empty(len(piece), np.int8)
        for n, (at, before, ids, weight) in enumerate(found):
            link = first[at] + before
            piece[link], weights[link], length[link], rank[link] = ids, weight, n, before
            onto[link] = np.where(left[at] > n + 1, first[at + n + 1] + links, -1)
        prob = self._probabilities(left, count, first, weights, length, pieces.longest)
        share = prob.copy()
        for n in range(1, int(rank.max()) + 1):
            link = np.flatnonzero(rank == n)
            share[link] += share[link - 1]
        # The last piece possible also takes what rounding leaves.
        share[share >= np.repeat(share[places[1:] - 1], np.diff(places))] = np.inf
        self.start = np.append(self.start, first[stop - sizes] + links)
        self.places = np.append(self.places[:-1], places + links)
        self.piece, self.onto = np.append(self.piece, piece), np.append(self.onto, onto)
        self.prob, self.share = np.append(self.prob, prob), np.append(self.share, share)

    def after(self, here: int) -> int:
        """The end of the links of the character whose first link is ``here``."""
        return int(self.places[self.places.searchsorted(np.int32(here), "right")])

    @staticmethod
    def _probabilities(left, count, first, weights, length, longest) -> np.ndarray:
        """The probability of each link among those of its character, from the ends of the cells to their starts."""
        places = np.argsort(left.astype(np.uint16) if left.max() < 1 << 16 else left, kind="stable")
        places = places[np.count_nonzero(left == 0) :]
        rest = left[places]
        begin = np.append(0, np.cumsum(count[places]))
        row = np.repeat(np.arange(len(places)), count[places])
        link = np.arange(len(row)) + (first[places] - begin[:-1])[row]
        weights, n = weights[link], length[link]
        onto = places[row] + n + 1
        best, prob = np.zeros(len(left)), np.empty(len(link), np.float32)
        cuts = [0, *(np.flatnonzero(np.diff(rest)) + 1).tolist(), len(places)]
        for low, high in zip(cuts, cuts[1:]):  # characters equally far from the end of their cell
            here = slice(begin[low], begin[high])
            own = row[here] - low
            ways = weights[here] + best[onto[here]]
            top = np.maximum.reduceat(ways, begin[low:high] - begin[low])
            ways = np.exp((ways - top[own]).astype(np.float32))
            table = np.zeros((high - low, min(longest, int(rest[low]))), np.float32)
            table[own, n[here]] = ways
            sums = table.sum(1)
            best[places[low:high]] = top + np.log(sums)
            prob[here] = ways / sums[own]
        by_link = np.empty_like(prob)
        by_link[link] = prob
        return by_link

    def walk(self, starts: list[np.ndarray], rngs: list[np.random.Generator]) -> list[np.ndarray]:
        """For each text, a random path from each of its ``starts`` to the end of that cell, drawn with its own generator.

        A start is the first link of a character, or -1 where nothing is left. Paths have the
        rows number of the start, first link of a character, link taken.
        """
        bounds = np.cumsum([0, *map(len, starts)])
        here = np.concatenate(starts)
        sizes, steps = np.zeros(len(here), np.int64), []
        who = np.flatnonzero(here >= 0)
        here = here[who]
        while len(who):
            drawn = np.empty(len(who), np.float32)
            cuts = who.searchsorted(bounds).tolist()
            for rng, begin, end in zip(rngs, cuts, cuts[1:]):
                if begin < end:
                    rng.random(out=drawn[begin:end], dtype=np.float32)
            link = _onward(self.share, here, drawn)
            steps.append((who, here, link))
            sizes[who] = len(steps)
            here = self.onto[link]
            alive = np.flatnonzero(here >= 0)
            who, here = who[alive], here[alive]
        ends = np.append(0, np.cumsum(sizes))
        path = np.empty((3, int(ends[-1])), np.int64)
        path[0] = np.repeat(np.arange(len(sizes)) - np.repeat(bounds[:-1], np.diff(bounds)), sizes)
        for i, (who, here, link) in enumerate(steps):
            to = ends[who] + i
            path[1, to], path[2, to] = here, link
        cuts = ends[bounds].tolist()
        return [path[:, begin:end] for begin, end in zip(cuts, cuts[1:])]


class Search:
    """The search for the best perturbed paths of one text.

    ``starts`` are the characters from which the next path is still to be drawn.
    """

    def __init__(self, lattice: Lattice, cells: np.ndarray, count: int, rng: np.random.Generator):
        self.lattice, self.count, self.rng = lattice, count, rng
        self.cells = self.starts = lattice.start[cells]
        self.found, self.regions = [], []
        self.value, self.begun, self.barred = rng.gumbel(), np.empty((3, 0), np.int64), []

    def add(self, drawn: np.ndarray) -> bool:
        """Complete the path with what was drawn and choose the region of the next one, if there is any."""
        lattice, barred, first = self.lattice, self.barred, max(0, self.begun.shape[1] - 1)
        if len(self.begun[0]):
            drawn[0] += self.begun[0, -1]
        path = np.concatenate((self.begun, drawn), axis=1)
        chosen = lattice.prob[path[2]].astype(float)
        before = np.concatenate(([0.0], np.cumsum(np.log(chosen))))
        self.found.append((path, float(before[-1])))
        # What is left of the region: this path up to some piece, then any other piece.
        rest = 1 - chosen[first:]
        rest[:1] -= lattice.prob[barred].sum() if barred else 0
        at = np.flatnonzero(rest > 1e-6)
        location = before[first + at] + np.log(rest[at])
        values = location - np.log(np.exp(location - self.value) + self.rng.exponential(size=len(at)))
        for i in np.argsort(-values)[: self.count]:
            j = first + int(at[i])
            self.regions.append((float(values[i]), path, j, [*(barred if j == first else []), int(path[2, j])]))
        self.regions.sort(key=lambda r: -r[0])
        if len(self.found) == self.count or not self.regions:
            return False
        self.value, path, first, self.barred = self.regions.pop(0)
        cell, here, _ = path[:, first].tolist()
        weights = lattice.prob[here : lattice.after(here)].astype(float)
        weights[[link - here for link in self.barred]] = 0
        link = here + int((np.cumsum(weights) <= self.rng.random() * weights.sum()).sum())
        self.begun = np.concatenate((path[:, :first], [[cell], [here], [link]]), axis=1)
        self.starts = np.append(lattice.onto[link], self.cells[cell + 1 :])
        return True

    def sample(self) -> list[tuple[np.ndarray, float, float]]:
        bar = self.regions[0][0] if self.regions else -np.inf
        return [(path, log_prob, float(-np.expm1(-np.exp(min(700.0, log_prob - bar))))) for path, log_prob in self.found]


def sample_together(
    lattice: Lattice, texts: list[np.ndarray], count: int, rngs: list[np.random.Generator]
) -> list[list[tuple[np.ndarray, float, float]]]:
    """``sample_segmentations`` of several texts, whose paths are drawn side by side."""
    searches = [Search(lattice, cells, count, rng) for cells, rng in zip(texts, rngs)]
    going = searches
    while going:
        paths = lattice.walk([s.starts for s in going], [s.rng for s in going])
        going = [s for s, path in zip(going, paths) if s.add(path)]
    return [s.sample() for s in searches]


def sample_segmentations(
    lattice: Lattice, cells: np.ndarray, count: int, rng: np.random.Generator
) -> list[tuple[np.ndarray, float, float]]:
    """Up to ``count`` distinct (path, log probability, inclusion probability), best perturbed path first.

    The inclusion probability is that of exceeding the best path left out;
    dividing by it makes sums over the sample unbiased.
    """
    return sample_together(lattice, [cells], count, [rng])[0]


class Numbers(dict):
    """Numbers texts from 0 in the order in which they are first looked up."""

    characters = 0

    def __missing__(self, text: str) -> int:
        self.characters += len(text)
        self[text] = number = len(self)
        return number


def _segmentations(path: str, count: int, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_pieces(path)
        number, lattice = Numbers(), Lattice([], pieces)
        for batch in batches:
            group, held, known = [], 0, number.characters
            for i, (doc_id, text) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1))):
                text = text.as_py() or ""
                cells = CELL.findall(" " + text) if text else []
                group.append((doc_id, np.fromiter(map(number.__getitem__, cells), np.int64, len(cells))))
                held += len(text)
                if held >= GROUP or number.characters - known >= DISTINCT or i == batch.num_rows - 1:
                    lattice.extend(list(islice(number, len(lattice.start), None)))
                    yield _sampled(group, lattice, count, seed)
                    if number.characters >= KEPT:
                        number, lattice = Numbers(), Lattice([], pieces)
                    group, held, known = [], 0, number.characters

    return run


def _samples(group: list[tuple[int | None, np.ndarray]], lattice: Lattice, count: int, seed: int):
    """(doc_id, samples) of each text of the group, in its order."""
    begin = held = 0
    for end, (_, cells) in enumerate(group, 1):
        held += len(cells)
        if held >= TOGETHER or end == len(group):
            texts = group[begin:end]
            full = [(doc_id, cells) for doc_id, cells in texts if len(cells)]
            rngs = [np.random.default_rng([seed, (doc_id or 0) & (1 << 63) - 1]) for doc_id, _ in full]
            found = iter(sample_together(lattice, [cells for _, cells in full], count, rngs))
            for doc_id, cells in texts:
                yield doc_id, next(found) if len(cells) else [(np.empty((3, 0), np.int64), 0.0, 1.0)]
            begin, held = end, 0


def _sampled(group: list[tuple[int | None, np.ndarray]], lattice: Lattice, count: int, seed: int) -> pa.RecordBatch:
    rows, ids, sizes = [], [np.empty(0, np.int32)], [0]
    for doc_id, samples in _samples(group, lattice, count, seed):
        for i, (path, log_prob, inclusion) in enumerate(samples):
            found = lattice.piece[path[2]] if path.size else ids[0]
            if (found < 0).any():
                spelled = [[k] if k >= 0 else [lattice.pieces.byte[b] for b in chr(-1 - k).encode()] for k in found.tolist()]
                found = np.array([k for ks in spelled for k in ks], np.int32)
            rows.append((doc_id, i + 1, log_prob, inclusion))
            ids.append(found)
            sizes.append(len(found))
    doc_ids, samples, log_probs, inclusions = zip(*rows)
    lists = pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), pa.array(np.concatenate(ids), pa.int32()))
    columns = [pa.array(doc_ids, pa.int64()), pa.array(samples, pa.int32()), lists, pa.array(log_probs, pa.float64()), pa.array(inclusions, pa.float64())]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "sample", "pieces", "log_prob", "inclusion"])


def encode_sampled(docs: DataFrame, model_path: str, count: int = 2, seed: int = 0) -> DataFrame:
    """``count`` distinct segmentations of every text: doc_id, sample (from 1), pieces, log_prob, inclusion.

    ``docs`` has ``doc_id`` and ``text``. The draw depends on ``seed`` and
    ``doc_id`` only, so it repeats when a task does. Texts with fewer
    segmentations give them all, each with inclusion 1. An empty or missing text
    has one, without pieces. The model file must be at the same path on all
    machines.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_segmentations(model_path, count, seed), SEGMENTATION)


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """``encoded`` with ``text`` spelled from ``pieces`` in place of them."""

    @F.pandas_udf("string")
    def decoded(lists):
        model = load_pieces(model_path).model
        return lists.map(lambda ids: None if ids is None else model.decode([int(i) for i in ids]))

    return encoded.withColumn("text", decoded("pieces")).drop("pieces")
