"""Secrets, groups of protected entities, and texts in no known language."""

from __future__ import annotations

import random

from blendwatch.llm.disclosure import find_entities, find_personal_data, sanitise
from blendwatch.llm.language_mixture import drop_unidentified


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghij", k=pick.randint(2, 7))) for _ in range(n))


def key(seed: int, letters: str, n: int) -> str:
    """A made-up access key."""
    return "".join(random.Random(seed).choices(letters, k=n))


def test_secrets_look_random():
    hexadecimal = key(1, "0123456789abcdef", 40)
    mixed = key(2, "ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz0123456789", 40)
    text = f'é api_key = "{hexadecimal}", {mixed}'
    assert [text[a:b] for a, b, k in find_entities(text) if k == "secret"] == [hexadecimal, mixed]
    plain = ["a" * 40, "11111111112222222222", "the-quick-brown-fox-jumps-over", "how-to-bake-bread-in-2024-for-you", "abcdefghijklmnopqrstuvwxyz", mixed * 9]
    assert find_entities(" ".join(plain)) == []


def test_terms_disclose_groups_of_entities(spark):
    """Each key and each address stands once. "passkey" stands only beside keys, "acme"
    only beside addresses of one company, and "the" everywhere. All are made up."""
    texts = [f'{prose(i, 6)} the passkey "{key(i, "0123456789abcdef", 32)}" {prose(i + 100, 6)}' for i in range(8)]
    texts += [f"{prose(i, 6)} the acme p{i}@staff.example.com {prose(i + 100, 6)}" for i in range(20, 28)]
    texts += [f"the {prose(i, 12)}" for i in range(200, 260)] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: {texts[r.doc_id][s.start:s.end] for s in r.spans if s.kind == "term"} for r in find_personal_data(docs).collect()}
    assert found == {i: {"passkey"} if i < 8 else {"acme"} if i < 16 else set() for i in range(len(texts))}
    clean = {r.doc_id: r.text for r in sanitise(docs).collect()}
    assert '[TERM] "[SECRET]"' in clean[0] and "[TERM] [EMAIL]" in clean[8] and clean[16] == texts[16]


def test_texts_in_no_known_language_go(spark):
    words = {"aa": "the cat and that thing with other thoughts went there".split(), "bb": "zug und schnee für größe über straße gegen abend".split()}
    pick = random.Random(9)
    known = [(i, " ".join(pick.choices(words[k], k=60)), k) for i, k in enumerate(["aa", "bb"] * 20)]
    mixed = known[0][1] + " " + known[1][1]
    others = ["Это предложение написано на русском языке", "这是一个中文句子讲的是书和房子", "qxzj kvwp zzxq jkqv wxyz bbqx qqpz vvkx " * 5, "?!", None, ""]
    rows = [*known, (100, mixed, None), (101, "the cat", None), *((200 + i, x, None) for i, x in enumerate(others))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    left = drop_unidentified(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [*range(40), 100, 101]
    assert drop_unidentified(docs.limit(0)).count() == 0
