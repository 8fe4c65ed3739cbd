"""Texts with very long runs: tokens against the tokenizers library, and secrets in time that does not explode."""

from __future__ import annotations

import os
import random
import time
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from clicklane.llm import packing, secret_scan


@pytest.fixture(scope="module")
def paths() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.tiktoken", f"{folder}/byte_bpe_50k.json"


def odd_texts() -> list[str]:
    rng = random.Random(3)
    parts = [" " * 10_000, "\n" * 10_001, "\t", "\x1c", "a", "b c", "'ll", "9", "é", "<|endoftext|>", "\u3000" * 10_000]
    mixed = ["".join(rng.choice(parts) for _ in range(9)) for _ in range(25)]
    return ["", " ", "a" + " " * 2_000_000 + "x", " " * 20_000, "One, two:\n three's 12345!", *mixed]


def test_packed_ids_equal_those_of_the_tokenizers_library(spark, paths):
    reference = Tokenizer.from_file(paths[1])
    texts = odd_texts()
    pieces = packing.pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4), paths[0], capacity=1024).collect()
    for i, text in enumerate(texts):
        ids = np.array([*reference.encode(text, add_special_tokens=False).ids, packing.END], "<u4")
        own = sorted((p["start"], p["length"], p["ids_crc32"], p["doc_tokens"]) for p in pieces if p["doc_id"] == i)
        assert sum(n for _, n, _, _ in own) == len(ids)
        assert all((crc, total) == (zlib.crc32(ids[a : a + n].tobytes()), len(ids)) for a, n, crc, total in own)
    by_sequence: dict[int, list[tuple[int, int]]] = {}
    for p in pieces:
        by_sequence.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for places in by_sequence.values():
        ends = np.cumsum([0, *(n for _, n in sorted(places))])
        assert [at for at, _ in sorted(places)] == ends[:-1].tolist() and ends[-1] <= 1024


def test_many_keys_in_one_text(spark):
    rng = random.Random(4)
    keys = ["%032x" % rng.getrandbits(128) for _ in range(30_000)]  # made up for the test
    text = "é " + " ".join(keys)
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    began = time.time()
    spans = secret_scan.find_secrets(docs).first()["spans"]
    assert [text[s["start"] : s["stop"]] for s in spans] == keys
    assert secret_scan.masked(docs).first()["text"] == "é " + " ".join(["[secret]"] * len(keys))
    assert time.time() - began < 120
