"""Fill-in-the-middle texts against plain string slicing, and back to the original."""

from __future__ import annotations

import hashlib
import random

from blendwatch.llm.fill_in_middle import fill_in_middle, original_text

COLUMNS = "doc_id long, text string, n string, form string, output string"


def expected(doc_id: int | None, text: str) -> tuple:
    digest = hashlib.sha256((f"1:{doc_id}" if doc_id is not None else "1").encode()).hexdigest()
    one, two, leave, order = (int(digest[8 * i:8 * i + 8], 16) for i in range(4))
    a, b = sorted((one % (len(text) + 1), two % (len(text) + 1)))
    if not text or any(x in text for x in ("<P>", "<S>", "<M>")) or leave % 100 >= 90:
        return len(text), "plain", None, None, text
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if order % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(text), "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_cuts_and_round_trip(spark):
    pick = random.Random(6)
    texts = [None, "", "a", "é", "漢字", "😀", "<P", "S>", "<<P>", "x<M>", "a\x00b", "é", "word " * 20000]
    texts += ["".join(pick.choices(["a", "é", "漢", "😀", "\n", "<", "P", ">", " "], k=pick.randint(1, 60))) for _ in range(600)]
    rows = [*enumerate(texts), (None, "no key"), (20, texts[20]), (20, texts[20])]
    docs = spark.createDataFrame([(i, x, "n", "f", "o") for i, x in rows], COLUMNS)
    found = fill_in_middle(docs)
    got = sorted((tuple(r) for r in found.collect()), key=repr)
    assert got == sorted(((i, *expected(i, x or "")) for i, x in rows), key=repr)
    assert {r[2] for r in got} == {"plain", "psm", "spm"}

    restored = found.select("doc_id", original_text(found.output, found.form).alias("text")).collect()
    assert sorted((tuple(r) for r in restored), key=repr) == sorted(((i, x or "") for i, x in rows), key=repr)
    assert fill_in_middle(docs.limit(0)).count() == 0
