"""Removal of lines that many documents share, against a plain count of made-up texts."""

from __future__ import annotations

import random

import pytest

from blendwatch.llm.repeated_lines import drop_repeated_lines

COLUMNS = "doc_id long, text string, key string, lines long, version string, gone string"
SPACE = " \t\n\x0b\f\r"


def key(line: str) -> str:
    return "".join(x.lower() if x.isascii() else x for x in line.strip(SPACE))


def expected(texts: dict[int, str | None], least: int, keep_first: bool) -> dict[int, tuple]:
    seen = {}
    for doc_id in sorted(texts):
        for at, line in enumerate((texts[doc_id] or "").split("\n")):
            seen.setdefault(key(line), {}).setdefault(doc_id, at)
    out = {}
    for doc_id, text in texts.items():
        lines = (text or "").split("\n")
        kept = []
        for at, line in enumerate(lines):
            places = seen[key(line)]
            first = keep_first and next(iter(places.items())) == (doc_id, at)
            if not key(line) or len(places) < least or first:
                kept.append(line)
        out[doc_id] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


@pytest.mark.parametrize("least, keep_first", [(2, False), (4, True)])
def test_repeated_lines(spark, least, keep_first):
    pick = random.Random(8)
    shared = ["Home | About", " home | about\t", "É", "é", "x" * 3000, "\x0b", "", "a b", "A B", "end.\r"]
    texts = {0: None, 1: "", 2: "\n\n", 3: "Home | About", 4: "only", 5: "same\nsame\nsame"}
    for i in range(6, 80):
        own = [f"line {i} of {j}" for j in range(pick.randint(0, 6))]
        texts[i] = "\n".join(pick.sample([*own, *pick.choices(shared, k=pick.randint(0, 4))], k=len(own)) if own else pick.choices(shared, k=2))
    docs = spark.createDataFrame([(i, x, "k", 1, "v", "g") for i, x in texts.items()], COLUMNS).repartition(5)
    for filter_mb in (1, 256):
        found = drop_repeated_lines(docs, least, keep_first, filter_mb).collect()
        assert {r.doc_id: (r.n_lines, r.n_dropped, r.kept_text) for r in found} == expected(texts, least, keep_first)


def test_every_row_is_a_document(spark):
    docs = spark.createDataFrame([(1, "a\nb", "", 0, "", ""), (1, "a\nb", "", 0, "", ""), (None, "a\nc", "", 0, "", "")], COLUMNS)
    found = drop_repeated_lines(docs, 3).collect()
    assert sorted((r.doc_id or 0, r.n_dropped, r.kept_text) for r in found) == [(0, 1, "c"), (1, 1, "b"), (1, 1, "b")]
    assert drop_repeated_lines(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        drop_repeated_lines(docs, 1)
