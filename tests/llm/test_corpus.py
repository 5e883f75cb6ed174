"""Corpus operators against brute-force versions on small made-up texts, with nulls,
empty texts, ties, repeated rows, empty tables and extra columns."""

from __future__ import annotations

import datetime as dt
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import remove_near_duplicates
from blendwatch.llm import benchmark_leaks
from blendwatch.llm.benchmark_leaks import drop_leaks, find_leaks
from blendwatch.llm.components import components
from blendwatch.llm.disclosure import find_entities, find_personal_data, sanitise
from blendwatch.llm.language_mixture import drop_unidentified, identify_languages
from blendwatch.llm.line_rules import clean_lines
from blendwatch.llm.near_duplicates import collections_for, drop_near_duplicates, near_duplicates
from blendwatch.llm.packing import pack_documents, plan_packing
from blendwatch.llm.quality_model import score_quality, train_network
from blendwatch.llm.repeated_passages import remove_repeated_passages
from blendwatch.llm.tokens import count_tokens, encoder
from blendwatch.llm.url_lists import filter_captures

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
COLUMNS = "doc_id long, text string, family string, rank int, n string"
ODD = [None, "", " \n\t ", "one", "é", "word " * 300, "x" * 5000]


def table(spark, texts):
    """Documents numbered from 0, with columns named like those operators make."""
    return spark.createDataFrame([(i, x, "f", 1, "n") for i, x in enumerate(texts)], COLUMNS)


def prose(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdefghij", k=pick.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_components(spark):
    pick = random.Random(3)
    links = [(pick.randint(0, 200), pick.randint(0, 200)) for _ in range(110)] + [(900, i) for i in range(300, 400)]
    root = {x: x for pair in links for x in pair if pair[0] != pair[1]}
    for _ in root:
        for a, b in links:
            if a != b:
                root[a] = root[b] = min(root[a], root[b])
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == root


def test_near_duplicates(spark):
    pick, base, texts = random.Random(1), prose(1, 150), [*ODD, "One", "one"]
    for i in range(60):  # near copies with 0 to 4 changed words
        words = list(base)
        for _ in range(i % 5):
            words[pick.randrange(150)] = f"new{i}"
        texts.append(" ".join(words))
    texts += [" ".join(base), " ".join(base).upper(), *(" ".join(prose(s, 60)) for s in range(5, 15))]
    sets = []
    for text in texts:
        w = WORDS.findall((text or "").lower())
        sets.append({tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} if w else set())
    root = list(range(len(texts)))
    for _ in range(5):
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= 85 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    docs = table(spark, texts)
    found = {r.doc_id: r for r in near_duplicates(docs).collect()}
    assert [found[i].component_id for i in range(len(texts))] == root
    assert [found[i].n_shingles for i in range(len(texts))] == [len(x) for x in sets]
    left = drop_near_duplicates(docs.union(docs.limit(1)))
    assert left.columns == docs.columns and left.count() == len(set(root)) + 1
    assert near_duplicates(docs.limit(0)).count() == 0


def test_near_duplicates_of_the_pipeline(spark):
    base = prose(1, 104)
    near, far = [*base[:93], *prose(2, 11)], [*base[:91], *prose(3, 13)]  # 89 and 87 of 100 shingles: 0.80 and 0.77
    docs = table(spark, [" ".join(x) for x in (base, near, far)])
    assert {r.doc_id for r in remove_near_duplicates(spark, docs, "").collect()} == {0, 2}
    assert drop_near_duplicates(docs).count() == 3
    for percent in (80, 85):
        n, equal = collections_for(percent), (percent / 100) ** 3
        assert 1 - (1 - equal) ** n - n * equal * (1 - equal) ** (n - 1) > 0.9997


def test_repeated_passages(spark):
    shared, other = prose(1, 70), prose(2, 49)
    texts = [*ODD, " ".join(prose(3, 30) + shared), " ".join(shared[5:] + prose(4, 20)), " ".join(other), " ".join(other + ["z"]),
             " ".join(shared[:49] + other), " ".join(prose(3, 30) + shared), "word " * 60]
    words = [WORDS.findall(x or "") for x in texts]
    first = {}
    for i, w in enumerate(words):
        for j in range(len(w) - 49):
            first.setdefault(tuple(w[j:j + 50]), i)
    for r in remove_repeated_passages(table(spark, texts)).collect():
        w, gone = words[r.doc_id], set()
        for j in range(len(w) - 49):
            if first[tuple(w[j:j + 50])] < r.doc_id:
                gone |= set(range(j, j + 50))
        assert (r.n_words, r.n_removed) == (len(w), len(gone))
        assert r.kept_text == " ".join(x for j, x in enumerate(w) if j not in gone)
        assert sum(x.length for x in r.factors) == len(gone)
    assert remove_repeated_passages(table(spark, texts).limit(0)).count() == 0


def test_token_counts_match_the_library(spark, tokenizer):
    pick = random.Random(2)
    parts = [" ", "  ", "a", "The", "\n", "'s", "12", "é", " ", "\t", "<|endoftext|>", "#", ".", "\x1c", "　"]
    texts = ODD + ["".join(pick.choices(parts, k=pick.randint(1, 15))) for _ in range(3000)]
    expected = [len(x.ids) for x in encoder(tokenizer).tokenizer.encode_batch([x or "" for x in texts], add_special_tokens=False)]
    found = {r.doc_id: r for r in count_tokens(table(spark, texts), tokenizer, limit=100).collect()}
    assert [found[i].n_tokens for i in range(len(texts))] == expected
    assert all(r.over_limit == (r.n_tokens > 100) for r in found.values())


def test_packing_round_trip(spark, tokenizer):
    texts = ODD + [" ".join(prose(i, 40 + 17 * i)) for i in range(60)]
    rows = pack_documents(table(spark, texts), tokenizer).collect()
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids, at = [*encoder(tokenizer).tokenizer.encode(text or "", add_special_tokens=False).ids, 0], 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            own = np.array(ids[at:at + r.length], "<u4").tobytes()
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(own))
            at += r.length
        assert at == len(ids)
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 1024
    assert len(sequences) <= 1.05 * sum(r.length for r in rows) / 1024 + 1
    assert pack_documents(table(spark, texts).limit(0), tokenizer).count() == 0


def test_packing_plan_wastes_little():
    pick = random.Random(4)
    counts = Counter(int(128 * pick.random() ** 0.4) + 1 for _ in range(5000))
    plan = plan_packing(dict(counts), 128)
    assert sum(n for _, n in plan.patterns) <= 1.003 * sum(k * n for k, n in counts.items()) / 128


def test_line_rules(spark):
    clean = "This is a line of plain prose that ends as it should, with a full stop.\n" + " ".join(prose(1, 40)) + "."
    texts = [clean, clean + "\nReleased under the MIT License.", "Home | About | Contact | Help | News | Jobs\n" * 9, "BUY NOW!! " * 30,
             " ".join(f"{x}###" for x in prose(2, 60)), "the same eight words again and again here " * 6, *ODD]
    found = {r.doc_id: r for r in clean_lines(table(spark, texts)).collect()}
    assert [found[i].kept for i in range(len(texts))] == [True, True] + [False] * (len(texts) - 2)
    assert found[1].clean_text == clean and found[0].lost_chars == 0
    for i, text in enumerate(texts):
        w = WORDS.findall(text or "")
        seen, again = Counter(tuple(w[j:j + 8]) for j in range(len(w) - 7)), set()
        for j in range(len(w) - 7):
            if seen[tuple(w[j:j + 8])] > 1:
                again |= set(range(j, j + 8))
        assert (found[i].n_words, found[i].word_chars, found[i].n_repeat_words) == (len(w), sum(map(len, w)), len(again))


def test_personal_data(spark):
    # All addresses and numbers are made up for the test.
    text = "Mail a.b@mail.example.com, 10.0.0.255 or 10.0.0.256; é 4111 1111 1111 1111 and +1 (017) 555-7713."
    assert [(text[a:b], k) for a, b, k in find_entities(text)] == [
        ("a.b@mail.example.com", "email"), ("10.0.0.255", "ip"), ("4111 1111 1111 1111", "card"), ("+1 (017) 555-7713", "phone")]
    assert [k for _, _, k in find_entities(f"{'0' * 5000}.0.0.{'0' * 5000}7 and {'0' * 5000}.0.0.256")] == ["ip"]
    telling = [f"{' '.join(prose(i, 4))} quixote the x@y.example.com the {' '.join(prose(i + 50, 4))}" for i in range(5)]
    texts = [*telling, *["the plain text"] * 20, text, *ODD]
    docs = table(spark, texts)
    terms = {(r.doc_id, texts[r.doc_id][s.start:s.end]) for r in find_personal_data(docs).collect() for s in r.spans if s.kind == "term"}
    assert terms == {(i, "quixote") for i in range(5)}
    out = sanitise(docs)
    after = {r.doc_id: r.text for r in out.collect()}
    assert out.columns == docs.columns and after[25] == "Mail [EMAIL], [IP] or 10.0.0.256; é [CARD] and [PHONE]."
    assert "[TERM] the [EMAIL] the" in after[0] and [after[i] for i in range(26, len(texts))] == ODD
    assert find_personal_data(docs.limit(0)).count() == 0


def test_disclosing_terms_go_wherever_they_stand(spark):
    # The address and the name are made up for the test.
    telling = [f"{' '.join(prose(i, 4))} quixote x@y.example.com {' '.join(prose(i + 50, 4))}" for i in range(12)]
    far = f"é {telling[0]} {'the ' * 60}Quixote."
    texts = [far, *telling[1:], "é the quixote, the", *["the plain text"] * 60]
    found = {r.doc_id: [texts[r.doc_id][s.start:s.end] for s in r.spans if s.kind == "term"] for r in find_personal_data(table(spark, texts)).collect()}
    assert found == {i: ["quixote", "Quixote"] if i == 0 else ["quixote"] if i < 13 else [] for i in range(len(texts))}


def test_languages(spark):
    kinds = {"aa": "the cat and that thing with other thoughts", "bb": "zug und schnee für größe über straße"}
    pick = random.Random(6)
    rows = [(i, " ".join(pick.choices(kinds[k].split(), k=40)), k) for i, k in enumerate(["aa", "bb"] * 20)]
    rows += [(100, rows[0][1] + " " + rows[1][1], None), (101, None, "aa"), (102, "123 !?", None), (103, rows[2][1], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in identify_languages(docs).collect()}
    assert all(found[i].lang_pred == k for i, _, k in rows[:40]) and found[103].lang_pred == "aa"
    assert set(found[100].languages) == {"aa", "bb"} and 0.3 < found[100].languages["aa"] < 0.7
    assert {found[i].lang_pred for i in (101, 102)} == {"und"}
    assert drop_unidentified(docs).count() == len(rows) - 2
    assert {r.lang_pred for r in identify_languages(docs, F.lit(False)).collect()} == {"und"}


def test_quality_network_on_held_out_texts(spark):
    def make(i):
        return " ".join(prose(i, 80)) if i % 3 else " ".join(f"{x}$$$" for x in prose(i, 80))

    network = train_network([make(i) for i in range(90)], [int(i % 3 > 0) for i in range(90)])
    texts = [make(i) for i in range(90, 150)] + ODD
    found = {r.doc_id: r for r in score_quality(table(spark, texts), network).collect()}
    assert sum(found[i].predicted == int(i % 3 > 0) for i in range(60)) >= 58
    assert len(found) == len(texts) and all(0 <= r.score <= 1 for r in found.values())


def test_benchmark_leaks(spark):
    items = [(i, " ".join(prose(i + 200, 14)) + ". " + " ".join(prose(i + 300, 10)) + ".") for i in range(40)]
    filler = [" ".join(prose(i + 400, 300)) for i in range(6)]
    texts = [f"{filler[0]} {items[7][1]} {filler[1]}", filler[2], items[9][1].upper(), items[3][1].split(". ")[0] + " " + filler[3], *ODD]
    table_of = spark.createDataFrame([*items, items[7], (None, "x"), (50, None), (51, "")], "item_id long, text string")
    docs = table(spark, texts)
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, table_of).collect()} == {(0, 7), (2, 9)}
    assert drop_leaks(docs, table_of).count() == len(texts) - 2
    assert find_leaks(docs, table_of.limit(0)).count() == 0
    long_item = " ".join(prose(600, 900)) + ". " + " ".join(prose(601, 300)) + "."
    inside = table(spark, [f"{filler[4]} {long_item} {filler[5]}", filler[4]])
    assert [(r.doc_id, r.item_id) for r in find_leaks(inside, table_of.union(spark.createDataFrame([(60, long_item)], table_of.schema))).collect()] == [(0, 60)]


def test_benchmark_scores_do_not_depend_on_shards(spark, monkeypatch):
    items = [(i, " ".join([*prose(i + 700, 8 + i), *(["common", "words"] if i % 3 else []), *prose(i + 800, 6)])) for i in range(30)]
    texts = [" ".join(x.split()[3:]) + " " + " ".join(prose(i + 900, 20)) for i, x in items]
    docs, table_of = table(spark, texts), spark.createDataFrame(items, "item_id long, text string")
    whole = {(r.doc_id, r.item_id): r.score for r in find_leaks(docs, table_of).collect()}
    monkeypatch.setattr(benchmark_leaks, "SHARD", 15)
    assert len(whole) >= 30 and {(r.doc_id, r.item_id): r.score for r in find_leaks(docs, table_of).collect()} == pytest.approx(whole, abs=1e-6)


def test_url_lists(spark):
    def day(n):
        return dt.datetime(2024, 1, n)

    entries = [("Bad.example", "spam", day(5), True), ("bad.example", "spam", day(10), False), ("ok.example/ads/", "ads", day(1), True),
               ("bad.example", "spam", day(5), True), (None, "spam", day(1), True), ("OK.example/Promo/", "ads", day(1), True)]
    captures = [(1, "http://www.bad.example/x", day(4)), (2, "http://www.bad.example:80/x", day(5)), (3, "https://bad.example", day(10)),
                (4, "http://ok.example/ads/1?q", day(2)), (5, "http://ok.example/adsense", day(2)), (6, None, day(2)), (7, "http://notbad.example/", day(6)),
                (8, "http://bad.example/", None), (9, "http://Ok.example/Promo/1", day(2)), (10, "http://ok.example/promo/1", day(2)), (2, "http://www.bad.example:80/x", day(5))]
    found = filter_captures(spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"),
                            spark.createDataFrame(entries, "pattern string, list_name string, changed_at timestamp, listed boolean")).collect()
    assert len(found) == len(captures)
    assert {(r.page_id, *r.lists) for r in found if r.blocked} == {(2, "spam"), (4, "ads"), (9, "ads")}


def test_remembered_pieces_take_bounded_memory(tokenizer):
    one = encoder.__wrapped__(tokenizer)
    pick = random.Random(3)
    for i in range(60):  # texts without spaces, and words that never come again
        long = ["".join(pick.choices("漢字仮名交文学校", k=3000)) + str(i) for _ in range(20)]
        new = " ".join("".join(pick.choices("abcdefghijklmnop", k=9)) for _ in range(20_000))
        one.encode(pa.array([*long, f"a {' '.join(long)}", new]))
        assert one.pieces.nbytes + one.encoded.ids.nbytes + one.encoded.ends.nbytes < 30_000_000
    assert max(map(len, one.pieces.to_pylist())) <= 40
