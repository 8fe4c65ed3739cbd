"""Personal data in texts: e-mail and network addresses, phone, card and account numbers.

An Aho-Corasick automaton finds every sign that personal data cannot do without
(an at-sign, a plus before a digit, digits side by side or around a dot, a
scheme, a cue such as "account") in one pass over the text. Only there does a
parser for the kind of data read on, from where its last match of that kind
ended, settle the boundaries and check the value. Texts without such signs cost
no more than the pass.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DIGITS = "0123456789"
LOCAL = frozenset(DIGITS + "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Names and domains with letters beyond A to Z, up to the scripts of East Asia, which put no spaces around an address.
WIDE_DOMAIN = re.compile(r"(?:[^\W_]|-)++(?:\.(?:[^\W_]|-)++)++")
WIDE_END = 0x2E80
LOGIN = re.compile(r"[A-Za-z0-9._~%!$&'*+,;=-]+(?::[^\s/?#@]*)?@[A-Za-z0-9.-]*[A-Za-z0-9](?::[0-9]+)?")
CALL = re.compile(r"[0-9](?:[ ().-]*[0-9]){5,14}(?![0-9])")
IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
#: What may stand between a cue and its number: a word for "number", or signs.
AFTER_CUE = re.compile(r"(?i:\s*(?:number|nummer|numéro|número|num|no|nr|n°|is|ist|est|es)\b)?[\s:.#=]{1,4}([0-9](?:[ -]?[0-9])++)(?![A-Za-z0-9])")

#: Words before an account or identity number -> how many digits it may have.
CUES = {
    "account": (6, 17),
    "acct": (6, 17),
    "konto": (6, 17),
    "kontonummer": (6, 17),
    "cuenta": (6, 24),
    "compte": (6, 23),
    "ssn": (9, 9),
    "social security": (9, 9),
    "passport": (7, 9),
}

#: Kinds in the order in which spans that start together are listed.
KINDS = ["email", "ip", "card", "phone", "address", "account"]

Found = tuple[int, int, bool]  # start, stop, whether it is valid


def _digits(text: str) -> list[int]:
    return [int(c) for c in text if c in DIGITS]


def passes_luhn(digits: list[int]) -> bool:
    """Whether the last digit is the check digit of a payment card."""
    doubled = [sum(divmod(2 * d, 10)) for d in digits[-2::-2]]
    return (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def _email(text: str, at: int, after: int) -> Found | None:
    domain = DOMAIN.match(text, at + 1)
    start = at
    while domain and start > after and text[start - 1] in LOCAL:
        start -= 1
    return (start, domain.end(), True) if start < at else None


def _ip(text: str, at: int, after: int) -> Found | None:
    start = at
    while start > after and text[start - 1] in DIGITS:
        start -= 1
    found = IP.match(text, start)
    return found and (start, found.end(), all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in found.groups()))


def _card(text: str, at: int, after: int) -> Found | None:
    found = CARD.match(text, at)
    digits = _digits(found[0][: 2 * 20])
    return at, found.end(), 12 <= len(digits) <= 19 and passes_luhn(digits)


def _phone(text: str, at: int, after: int) -> Found | None:
    found = PHONE.match(text, at)
    return found and (at, found.end(), 9 <= len(_digits(found[0])) <= 15)


def _wide_email(text: str, at: int, after: int) -> Found | None:
    """An address with letters beyond A to Z, of which the plain rule sees a part at most."""
    domain = WIDE_DOMAIN.match(text, at + 1)
    start = at
    while domain and start > after and ((c := text[start - 1]) in LOCAL or c.isalnum() and ord(c) < WIDE_END):
        start -= 1
    return (start, domain.end(), not text[start : domain.end()].isascii()) if start < at else None


def _scheme(text: str, at: int, after: int) -> Found | None:
    """The login in a web address, or the number that a link calls. ``at`` is behind the scheme."""
    found = (LOGIN if text[at - 1] == "/" else CALL).match(text, at)
    return found and (at, found.end(), True)


def _iban(text: str, at: int, after: int) -> Found | None:
    """An account number with country code and check digits. ``at`` is at the second letter."""
    found = IBAN.match(text, at - 1) if at and not (at > 1 and text[at - 2].isalnum()) else None
    if not found:
        return None
    code = found[0].replace(" ", "")
    return at - 1, found.end(), 15 <= len(code) <= 34 and int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def _after_cue(least: int, most: int) -> Callable[[str, int, int], Found | None]:
    def parse(text: str, at: int, after: int) -> Found | None:
        """The number that a cue announces. ``at`` is behind the cue."""
        found = AFTER_CUE.match(text, at)
        return found and (*found.span(1), least <= len(_digits(found[1])) <= most)

    return parse


@cache
def _automaton() -> ahocorasick.Automaton:
    """Holds for each sign what to do there: kind, offset from the sign's last character, parser."""
    pairs = [(a, b) for a in DIGITS for b in DIGITS]
    signs: dict[str, list[tuple[str, int, Callable]]] = {"@": [("email", 0, _email), ("address", 0, _wide_email)]}
    signs |= {f"{a}.{b}": [("ip", -1, _ip)] for a, b in pairs}
    signs |= {a + sep + b: [("card", -1 - len(sep), _card)] for a, b in pairs for sep in ("", " ", "-")}
    signs |= {f"+{a}": [("phone", -1, _phone)] for a in DIGITS}
    signs |= {s: [("address", 1, _scheme)] for s in ("://", "tel:", "callto:")}
    signs |= {chr(c) + d: [("account", -1, _iban)] for c in range(ord("A"), ord("Z") + 1) for d in DIGITS}
    for cue, digits in CUES.items():
        signs |= {c: [("account", 1, _after_cue(*digits))] for c in (cue, cue.capitalize(), cue.title(), cue.upper())}
    automaton = ahocorasick.Automaton()
    for sign, steps in signs.items():
        automaton.add_word(sign, [(KINDS.index(kind), shift, parser) for kind, shift, parser in steps])
    automaton.make_automaton()
    return automaton


def personal_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, place in ``KINDS``, stop) of everything found, by start.

    Spans of one kind never overlap. An address or account that lies within a
    span of another kind is left out.
    """
    ends, found = [0] * len(KINDS), []
    for last, steps in _automaton().iter(text):
        for kind, shift, parser in steps:
            if last + shift >= ends[kind] and (span := parser(text, last + shift, ends[kind])):
                start, ends[kind], valid = span
                if valid:
                    found.append((start, kind, ends[kind]))
    found.sort()
    if all(kind < KINDS.index("address") for _, kind, _ in found):
        return found
    kept, reach = [], 0
    for start, kind, stop in sorted(found, key=lambda s: (s[0], -s[2], s[1])):
        if kind < KINDS.index("address") or stop > reach:
            kept.append((start, kind, stop))
        reach = max(reach, stop)
    return sorted(kept)


@F.arrow_udf(T.ArrayType(T.StructType().add("kind", T.StringType()).add("start", T.IntegerType()).add("stop", T.IntegerType())))
def _spans(texts: pa.Array) -> pa.Array:
    found = [personal_spans(t.as_py()) for t in texts]
    starts = np.concatenate(([0], np.cumsum([len(f) for f in found], dtype=np.int32))).astype(np.int32)
    start, kind, stop = np.array([s for f in found for s in f], np.int32).reshape(-1, 3).T
    names = pa.array(KINDS).take(pa.array(kind))
    return pa.ListArray.from_arrays(starts, pa.StructArray.from_arrays([names, pa.array(start), pa.array(stop)], ["kind", "start", "stop"]))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) for every row of ``docs`` (``doc_id``, ``text``).

    ``spans`` lists (kind, start, stop), in code points with ``stop`` exclusive,
    by start and then in the order of ``KINDS``: ``email``, ``ip`` (version 4), ``card`` (with a
    right check digit), ``phone`` (international form), ``address`` (e-mail
    addresses with letters beyond A to Z, logins in web addresses, numbers in
    call links) and ``account`` (IBANs with right check digits, and numbers
    that a word announces). A missing text counts as empty and has no spans;
    repeated rows are read one by one.
    """
    return docs.select("doc_id", _spans(F.coalesce("text", F.lit(""))).alias("spans"))
