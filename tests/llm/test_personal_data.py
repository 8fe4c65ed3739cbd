"""Personal data: base formats against plain regular expressions, other kinds by example."""

from __future__ import annotations

import hashlib
import random
import re
import time

import pytest

from clicklane.llm import queries
from clicklane.llm.personal_data import KINDS, find_personal_data, personal_spans

FORMATS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def holds(kind: str, match: str) -> bool:
    digits = re.sub("[^0-9]", "", match)
    if kind == "card":
        check = sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(reversed(digits)))
        return 12 <= len(digits) <= 19 and check % 10 == 0
    return {"email": True, "ip": kind != "ip" or all(int(p) < 256 for p in match.split(".")), "phone": 9 <= len(digits) <= 15}[kind]


def plain(text: str) -> list[tuple[int, int, int]]:
    return sorted((m.start(), KINDS.index(k), m.end()) for k, p in FORMATS.items() for m in re.finditer(p, text) if holds(k, m[0]))


def test_base_formats_equal_regular_expressions():
    rng = random.Random(5)
    parts = ["1", "25", "0", "4111111111111111", ".", ".", "@", "a", "b.c", "-", " ", "+", "+49", "(", ")", "é", "_", "A", "\n"]
    for _ in range(50_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 25)))
        assert [s for s in personal_spans(text) if s[1] < len(FORMATS)] == plain(text), text


@pytest.mark.parametrize(
    "text, kind, found",
    [  # All made up for the test.
        ("pay DE89 3704 0044 0532 0130 00 now", "account", "DE89 3704 0044 0532 0130 00"),
        ("pay DE88 3704 0044 0532 0130 00 now", "account", None),
        ("my SSN: 078-05-1120 ok", "account", "078-05-1120"),
        ("account no. 12345678", "account", "12345678"),
        ("an account of 12345678 events", "account", None),
        ("see https://jane:pw@host/x", "address", "jane:pw@host"),
        ("see https://host.org/x@y", "address", None),
        ("<a href='tel:555-123-4567'>", "address", "555-123-4567"),
        ("mail müller@bücher.de", "address", "müller@bücher.de"),
    ],
)
def test_addresses_and_accounts(text, kind, found):
    spans = [text[a:b] for a, k, b in personal_spans(text) if KINDS[k] == kind]
    assert spans == ([found] if found else [])


@pytest.mark.parametrize("text", ["1.1" * 100_000, "a@" * 100_000, "1 " * 300_000, "a" * 1_000_000 + "@x.y", "+1" + " " * 1_000_000, "A1" * 200_000])
def test_long_runs_take_time_in_proportion(text):
    began = time.time()
    personal_spans(text)
    assert time.time() - began < 20


def test_odd_rows(spark, tmp_path):
    mail = "é ann@example.com, 10.0.0.1"  # made up for the test
    rows = [(1, mail, 0), (1, mail, 0), (2, None, 0), (3, "", 0), (None, mail, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    got = [(r["doc_id"], [tuple(s) for s in r["spans"]]) for r in find_personal_data(docs).collect()]
    both = [("email", 2, 17), ("ip", 19, 27)]
    assert got == [(1, both), (1, both), (2, []), (3, []), (None, both)]
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    row = queries.personal_data(spark, str(tmp_path)).where("doc_id = 1").first()
    text = "email:2:17,ip:19:27"
    assert row.asDict() == {"doc_id": 1, "n_email": 1, "n_ip": 1, "n_card": 0, "n_phone": 0, "base_sha256": hashlib.sha256(text.encode()).hexdigest(), "spans": text}
    assert find_personal_data(docs.limit(0)).count() == 0
