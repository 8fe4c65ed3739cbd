"""Finds license notices in texts.

Short notices are looked up by their word shingles. For longer ones each text is
cut into overlapping windows of two to four times their length, and MinHash
values of a window's shingles retrieve the notices that may lie in it: one equal
value out of ``BANDS`` suffices. A notice of which four fifths lie in a window is
retrieved with a chance above 99.9 %. What counts in the end is the exact share
of its shingles that the window holds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHINGLE = 5  # words
BANDS = 48
SHORT = 16  # shingles up to which a notice is looked up directly
TOKEN = re.compile(rb"[a-z0-9]+")

#: Wording of common one-sentence notices, by SPDX identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "MIT": "Released under the MIT License.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}

_AS_IS = (
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF '
    "MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS "
)
_ISC = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted{}. "
    'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES '
    "OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR "
    "ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS "
    "ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."
)
_BSD = (
    NOTICES["BSD-3-Clause"] + ": 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
    "following disclaimer in the documentation and/or other materials provided with the distribution. {}"
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT '
    "LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE "
    "COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES "
    "(INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) "
    "HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) "
    "ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
_NO_NAMES = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from "
    "this software without specific prior written permission. "
)
_GNU = (
    "you can redistribute it and/or modify it under the terms of the GNU {0} as published by the Free Software Foundation, either version {1} "
    "of the License, or (at your option) any later version."
)
_GNU_TAIL = (
    " This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
    "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} for more details."
)
_GNU_NAMES = {
    "GPL-2.0": ("General Public License", "2"),
    "GPL-3.0": ("General Public License", "3"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"),
    "AGPL-3.0": ("Affero General Public License", "3"),
}

#: (SPDX identifier, wording) of usual file headers and of short licenses in full.
HEADERS = [
    ("MIT", "is licensed under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        '(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, '
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
        "subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or "
        f"substantial portions of the Software. {_AS_IS} OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN "
        "ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    ),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        '(the "Software"), to deal in the Software without restriction',
    ),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may '
        "obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express '
        "or implied. See the License for the specific language governing permissions and limitations under the License.",
    ),
    ("BSD-2-Clause", _BSD.format("")),
    ("BSD-3-Clause", _BSD.format(_NO_NAMES)),
    ("ISC", _ISC.format(", provided that the above copyright notice and this permission notice appear in all copies")),
    ("0BSD", _ISC.format("")),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, sell, or "
        "distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.",
    ),
    *((name, _GNU.format(*gnu)) for name, gnu in _GNU_NAMES.items()),
    *((name, (_GNU + _GNU_TAIL).format(*gnu)) for name, gnu in _GNU_NAMES.items()),
    (
        "AGPL-3.0",
        "The GNU Affero General Public License is a free, copyleft license for software and other kinds of works, specifically designed to ensure "
        "cooperation with the community in the case of network server software.",
    ),
    ("CC-BY-4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC-BY-NC-4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
]


def common_wordings() -> list[tuple[str, str]]:
    """(SPDX identifier, wording) of notices, headers and license texts.

    Of the GPL-3.0 the text holds the part before its terms, as the AGPL-3.0 has nearly the same terms.
    """
    texts = [f for f in (files("clicklane.llm") / "licenses").iterdir() if f.name.endswith(".txt")]
    return [*NOTICES.items(), *HEADERS, *sorted((f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in texts)]


_rng = np.random.default_rng(3)
_FACTOR = _rng.integers(0, 1 << 63, BANDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_hashes(text: str | None) -> np.ndarray:
    """64-bit hash of each five-word shingle, upper case and punctuation aside; of the whole text if it has fewer words."""
    words = TOKEN.findall((text or "").encode().lower())
    if not words:
        return np.empty(0, np.uint64)
    raw = b" ".join(words) + b" "
    stops = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    # Words of up to 8 bytes are their own names; of longer ones every further 8 bytes are mixed in.
    names, at, left = np.zeros(len(words), np.uint64), np.concatenate(([0], stops[:-1])), np.diff(stops, prepend=0)
    padded = np.frombuffer(raw + bytes(8), np.uint8)
    eight = np.lib.stride_tricks.sliding_window_view(padded, 8)
    live = np.arange(len(words))
    while len(live):
        part = eight[at[live]].copy()
        part[np.arange(8) >= left[live][:, None]] = 0
        names[live] = (names[live] ^ part.view(np.uint64)[:, 0]) * _STEP
        names[live] ^= names[live] >> np.uint64(29)
        at, left = at + 8, left - 8
        live = live[left[live] > 0]
    width = min(SHINGLE, len(names))
    mixed = np.zeros(len(names) - width + 1, np.uint64)
    for i in range(width):
        mixed = (mixed ^ names[i : len(names) - width + 1 + i]) * _STEP
        mixed ^= mixed >> np.uint64(31)
    return mixed


class Templates:
    """Notices with their shingles and, for long ones, MinHash values."""

    def __init__(self, notices: dict[str, str] | list[tuple[str, str]]):
        pairs = list(notices.items()) if isinstance(notices, dict) else notices
        self.names = [name for name, _ in pairs]
        self.shingles = [np.unique(shingle_hashes(t)) for _, t in pairs]
        self.short = [t for t, s in enumerate(self.shingles) if 0 < len(s) <= SHORT]
        self.short_shingles = np.unique(np.concatenate([np.empty(0, np.uint64), *(self.shingles[t] for t in self.short)]))
        #: Power of two -> long notices with at most as many shingles, but more than half, and their MinHash values.
        self.long: dict[int, list[tuple[int, np.ndarray]]] = {}
        for t, s in enumerate(self.shingles):
            if len(s) > SHORT:
                self.long.setdefault(1 << (len(s) - 1).bit_length(), []).append((t, (s[:, None] * _FACTOR).min(0)))

    def _short_places(self, hashes: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(notice, start, stop) of the window that holds most of each short notice."""
        if not len(self.short_shingles):
            return
        near = np.minimum(np.searchsorted(self.short_shingles, hashes), len(self.short_shingles) - 1)
        at = np.flatnonzero(self.short_shingles[near] == hashes)
        found = hashes[at]
        for t in self.short if len(at) else ():
            places = [at[found == s] for s in self.shingles[t]]
            starts, width = np.concatenate(places), 2 * len(places)
            if len(starts):
                held = sum((np.searchsorted(p, starts + width) > np.searchsorted(p, starts)).astype(np.int64) for p in places)
                start = int(starts[held.argmax()])
                yield t, start, start + width

    def _long_places(self, hashes: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(notice, start, stop) of each window that may hold a long notice."""
        stride, portion = 2 * SHORT, 4096 * 2 * SHORT  # bounds the memory that long texts take
        parts = [hashes[i : i + portion] for i in range(0, len(hashes), portion)] if self.long else []
        blocks = [np.minimum.reduceat(p[:, None] * _FACTOR, np.arange(0, len(p), stride), axis=0) for p in parts]
        block = np.concatenate(blocks) if blocks else np.empty((0, BANDS), np.uint64)
        while len(block) and stride <= max(self.long):
            windows = np.minimum(block, np.concatenate((block[1:], block[-1:])))
            for t, values in self.long.get(stride, ()):
                for w in np.flatnonzero((windows == values).any(1)).tolist():
                    yield t, w * stride, (w + 2) * stride
            block, stride = np.minimum.reduceat(block, np.arange(0, len(block), 2), axis=0), 2 * stride

    def find(self, text: str | None, least: float) -> list[tuple[str, float]]:
        """(name, share) of each license found.

        Licenses share much of their wording. One is left out if all that was
        found of it also belongs to another of which more was found.
        """
        hashes = shingle_hashes(text)
        best: dict[int, tuple[float, np.ndarray]] = {}
        for places in (self._short_places(hashes), self._long_places(hashes)):
            for t, start, stop in places:
                held = self.shingles[t][np.isin(self.shingles[t], hashes[start:stop])]
                share = len(held) / len(self.shingles[t])
                if share >= least and (t not in best or share > best[t][0]):
                    best[t] = share, held
        found: dict[str, float] = {}
        for t, (share, held) in sorted(best.items()):
            fuller = (h for u, (s, h) in best.items() if self.names[u] != self.names[t] and (len(h), s) > (len(held), share))
            if not any(np.isin(held, h).all() for h in fuller):
                found[self.names[t]] = max(found.get(self.names[t], 0.0), share)
        return list(found.items())


def find_licenses(docs: DataFrame, notices: dict[str, str] | list[tuple[str, str]] | None = None, least: float = 0.8) -> DataFrame:
    """(doc_id, license, containment) for each notice of which a text holds at least the share ``least``.

    ``docs`` has ``doc_id`` and ``text``; ``notices`` maps names to wording,
    or lists pairs of both where a license has several, ``common_wordings`` by default. ``containment`` is the share of the notice's
    five-word shingles in the window that holds most of them. Texts without a
    notice, also missing ones, give no row.
    """
    notices = common_wordings() if notices is None else notices

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = Templates(notices)
        for batch in batches:
            rows = [
                (doc_id, name, share)
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1))
                for name, share in templates.find(text.as_py(), least)
            ]
            ids, names, shares = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(names, pa.string()), pa.array(shares, pa.float64())], ["doc_id", "license", "containment"]
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, license string, containment double")
