"""Small tables for the corpus operators, odd rows included."""

from __future__ import annotations

import random

import pytest


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, mix_slot string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Texts made up for the tests: NULLs, empties, ties, repeated rows, near copies and a long text."""
    rng = random.Random(5)
    words = [a + b for a in "ba ke li mo nu ra se ti".split() for b in "ba ke li mo nu ra se ti d".split()]
    base = [" ".join(rng.choice(words) for _ in range(120)) for _ in range(6)]
    edited = base[0].split()
    edited[60] = "EDITED"
    texts = [
        *base, base[1], " ".join(edited), base[2][:300] + "\n" + base[3][:300], None, "", "  \n\t ", "One", "two words",
        "one", "é" * 80 + base[4][:200], "ab" * 400, " ".join(rng.choice(words) for _ in range(30_000)), base[5].upper(),
    ]
    rows = [(i * 3, text, None if i % 7 == 3 else "en", None if i % 5 == 4 else f"s{i % 3}", len(text or ""), "x") for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, base[0], "en", "s0", 1, None)], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
