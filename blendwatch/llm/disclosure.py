"""Privacy by information theory: what identifies a person goes, and so do the words
that give it away.

E-mail addresses, IP addresses, card and phone numbers and secrets, such as access
tokens, are the protected entities. So are groups of them, since most stand in a corpus
once: all addresses of a mail domain or network, and all secrets. A term near one
discloses it if, over the whole corpus, meeting the term tells most of what there is to
know about which entity it is: pointwise mutual information close to the entity's own
information content. Such terms are generalised like the entities, wherever in the corpus
they stand.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blendwatch.llm.storage import stored
from blendwatch.llm.text import PUNCTUATION, find_words, slabs, texts_of, word_hashes
from blendwatch.session import ship_package

KINDS = ["email", "ip", "card", "phone", "term", "secret"]
#: Bits of the filter that says which terms are counted over the whole corpus.
SLOTS = 1 << 20

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
_CARD = re.compile(r"[0-9]([ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SECRET = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
_HEX = re.compile(r"[0-9A-Fa-f-]+").fullmatch
#: A longer run is data, not a key.
LONGEST_SECRET = 200
_LOCAL_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


def luhn(digits: str) -> bool:
    """Whether a number's check digit is right."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(x), 10)) for x in even)) % 10 == 0


def is_secret(run: str) -> bool:
    """Whether a run of characters looks drawn at random: letters and digits that hold
    more bits each than words or numbers do."""
    if len(run) > LONGEST_SECRET or run.isalpha() or not any("0" <= x <= "9" for x in run) or not any(x.isalpha() for x in run):
        return False
    bits = -sum(n / len(run) * log2(n / len(run)) for n in Counter(run).values())
    return bits >= (3 if _HEX(run) else 4.2)


def find_entities(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all personal data, by start and then kind. Matches of a
    kind do not overlap; a match that fails its check is dropped."""
    found = []
    at, closed = text.find("@"), 0
    while at >= 0:
        start = at
        while start > closed and text[start - 1] in _LOCAL_CHARACTERS:
            start -= 1
        domain = _DOMAIN.match(text, at + 1)
        if start < at and domain:
            closed = domain.end()
            found.append((start, closed, 0))
        at = text.find("@", max(at + 1, closed))
    for m in _IP.finditer(text):
        if all(len(x.lstrip("0")) < 4 and int(x.lstrip("0") or "0") < 256 for x in m[0].split(".")):
            found.append((*m.span(), 1))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and luhn(digits):
                found.append((*m.span(), 2))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= sum("0" <= x <= "9" for x in m[0]) <= 15:
                found.append((*m.span(), 3))
    found += [(*m.span(), 5) for m in _SECRET.finditer(text) if is_secret(m[0])]
    return [(a, b, KINDS[k]) for a, b, k in sorted(found, key=lambda x: (x[0], x[2]))]


_SPAN = "struct<start: long, end: long, kind: string>"
_CONTEXT = "struct<entity: long, passage: long, term: long, start: long, end: long>"


def _context(text: str, spans: list[tuple[int, int, str]], reach: int) -> list[tuple[int, int, int, int, int]]:
    """The terms within ``reach`` characters of each entity that lie outside all of them."""
    covered = np.zeros(len(text) + 1, bool)
    for a, b, _ in spans:
        covered[a:b] = True
    parts, begins = [], []
    for a, b, _ in spans:
        low = max(0, a - reach)
        parts += [text[a:b], text[low:a], text[b:b + reach]]
        begins += [a, low, b]
    texts = texts_of(pa.array(parts, pa.string()))
    words = find_words(texts, PUNCTUATION)
    hashes = word_hashes(texts, words, fold=True).view(np.int64)
    out = []
    for i, (_, _, kind) in enumerate(spans):
        whole = parts[3 * i].lower()
        group = whole.partition("@")[2] or (whole.rpartition(".")[0] if kind == "ip" else kind if kind == "secret" else "")
        terms = []
        for part in (3 * i + 1, 3 * i + 2):
            raw = texts.encoded(part)
            for j in range(words.splits[part], words.splits[part + 1]):
                a = len(raw[:words.starts[j] - texts.offsets[part]].decode())
                b = a + len(raw[words.starts[j] - texts.offsets[part]:words.ends[j] - texts.offsets[part]].decode())
                cut = (part % 3 == 1 and a == 0 and begins[part] > 0) or (part % 3 == 2 and b == len(parts[part]) == reach)
                if not cut and not covered[begins[part] + a:begins[part] + b].any():
                    terms.append((int(hashes[j]), begins[part] + a, begins[part] + b))
        passage = hash_of(b"".join(x.to_bytes(8, "little", signed=True) for x, _, _ in terms))
        for entity in filter(None, (whole, group)):
            out += [(hash_of(entity.encode()), passage, *x) for x in terms]
    return out


def hash_of(data: bytes) -> int:
    """A signed 64-bit hash of bytes."""
    return int.from_bytes(blake2b(data, digest_size=8).digest(), "little", signed=True)


def _scan(docs: DataFrame, reach: int) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slabs(batches, "text"):
            spans, context = [], []
            for text in batch.column("text").to_pylist():
                found = find_entities(text) if text else []
                spans.append([{"start": a, "end": b, "kind": k} for a, b, k in found])
                near = _context(text, found, reach) if found else []
                context.append([dict(zip(("entity", "passage", "term", "start", "end"), x)) for x in near])
            long = pa.int64()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"),
                 pa.array(spans, pa.list_(pa.struct([("start", long), ("end", long), ("kind", pa.string())]))),
                 pa.array(context, pa.list_(pa.struct([(x, long) for x in ("entity", "passage", "term", "start", "end")])))],
                names=["doc_id", "spans", "context"],
            )

    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id long, spans array<{_SPAN}>, context array<{_CONTEXT}>")


def _term_documents(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """In how many documents each term stands, over the whole corpus, for terms whose
    hash falls into a wanted slot."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slabs(batches, "text"):
            texts = texts_of(batch.column("text"))
            words = find_words(texts, PUNCTUATION)
            hashes = word_hashes(texts, words, fold=True)
            at = np.flatnonzero(wanted[(hashes % np.uint64(SLOTS)).astype(np.int64)])
            owner = np.searchsorted(words.splits, at, side="right")
            order = np.lexsort((owner, hashes[at]))
            hashes, owner = hashes[at][order], owner[order]
            new = np.r_[True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])][:len(hashes)]
            terms, n = np.unique(hashes[new], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(n, pa.int64())], names=["term", "n"])

    return docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("documents"))


def _occurrences(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """Where terms whose hash falls into a wanted slot stand outside all entities, in
    characters, over the whole corpus."""

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slabs(batches, "text"):
            outside = []
            for text in batch.column("text").to_pylist():
                parts, at = [], 0
                for a, b, _ in find_entities(text) if text else []:
                    parts += [text[at:a], " " * (b - max(a, at))]
                    at = max(at, b)
                outside.append("".join([*parts, text[at:]]) if parts else text)
            texts = texts_of(pa.array(outside, pa.string()))
            words = find_words(texts, PUNCTUATION)
            hashes = word_hashes(texts, words, fold=True)
            at = np.flatnonzero(wanted[(hashes % np.uint64(SLOTS)).astype(np.int64)])
            owner = np.searchsorted(words.splits, at, side="right") - 1
            # A character is a byte that does not continue another.
            characters = np.zeros(len(texts.data) + 1, np.int32)
            np.cumsum((texts.data & 0xC0) != 0x80, dtype=np.int32, out=characters[1:])
            begin = characters[texts.offsets[owner]]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(owner)), pa.array(hashes[at].view(np.int64)),
                 pa.array(characters[words.starts[at]] - begin, pa.int64()), pa.array(characters[words.ends[at]] - begin, pa.int64())],
                names=["doc_id", "term", "start", "end"],
            )

    # Without a wanted slot no text needs to be read.
    return docs.where(F.lit(bool(wanted.any()))).select("doc_id", "text").mapInArrow(locate, "doc_id long, term long, start long, end long")


def _slots(terms: DataFrame) -> np.ndarray:
    """Which slots the hashes of ``terms`` fall into. At most one number for each slot
    reaches the driver and the tasks, whatever the corpus."""
    slots = terms.select(F.pmod("term", F.lit(SLOTS)).cast("int").alias("slot")).distinct().toPandas()["slot"].to_numpy(int)
    wanted = np.zeros(SLOTS, bool)
    wanted[slots] = True
    return wanted


def find_personal_data(docs: DataFrame, disclosure: float = 0.9, min_passages: int = 3, reach: int = 60) -> DataFrame:
    """Personal data and the terms that disclose it, in every text.

    Returns ``doc_id`` and ``spans`` (``start``, ``end`` exclusive, ``kind``; in characters,
    sorted by start and kind) for every row of ``docs``, which has an integer ``doc_id`` and
    ``text``. A term discloses an entity or a group of them if it was met within ``reach`` characters of it in
    at least ``min_passages`` different passages, so copies of one passage prove nothing,
    and if its mutual information with the entity is at least ``disclosure`` of the entity's
    information content. Every occurrence of such a term in any text is a span of kind
    ``term``, however far from the entity. Secrets are runs of 20 to 200 letters and digits
    that look drawn at random. Null and empty texts have no spans.
    Rows with equal keys share the terms found in any of them that fit the text.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    scanned = stored(_scan(docs, reach))
    near = scanned.where("size(context) > 0").select("doc_id", F.inline("context"))
    pairs = near.groupBy("entity", "term", "passage").agg(F.count_distinct("doc_id").alias("n")).groupBy("entity", "term").agg(
        F.count("*").alias("passages"), F.sum("n").alias("together")
    ).where(F.col("passages") >= min_passages)
    pairs = stored(pairs)
    total = docs.count()
    entities = near.groupBy("entity").agg(F.count_distinct("doc_id").alias("holders"))
    told = pairs.join(_term_documents(docs, _slots(pairs)), "term").join(entities, "entity")
    content = F.log2(F.lit(float(max(total, 1))) / F.col("holders"))
    known = F.log2(F.least(F.col("together") / F.col("documents"), F.lit(1.0)))
    disclosing = stored(told.where(content + known >= disclosure * content).select("term").distinct())
    terms = _occurrences(docs, _slots(disclosing)).join(disclosing, "term").select("doc_id", "start", "end").distinct()
    terms = terms.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end", F.lit("term").alias("kind"))).alias("terms"))
    order = F.create_map(*[x for i, k in enumerate(KINDS) for x in (F.lit(k), F.lit(i))])
    keyed = F.transform(
        F.concat("spans", F.coalesce("terms", F.array().cast(f"array<{_SPAN}>"))),
        lambda s: F.struct(s["start"].alias("start"), order[s["kind"]].alias("i"), s["end"].alias("end"), s["kind"].alias("kind")),
    )
    spans = F.transform(F.array_sort(keyed), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    return scanned.select("doc_id", "spans").join(terms, "doc_id", "left").select("doc_id", spans.alias("spans"))


def sanitise(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` with every span of personal data replaced by a label of its kind in
    ``text``. All rows and columns stay; ``settings`` are those of ``find_personal_data``."""
    found = find_personal_data(docs, **settings).where("size(spans) > 0").groupBy("doc_id").agg(
        F.array_distinct(F.flatten(F.collect_list("spans"))).alias("found_spans"))
    rows = docs.select(F.col("doc_id").cast("long").alias("found_id"), F.struct(*[F.col(f"`{x}`") for x in docs.columns]).alias("row"))
    text = F.col("row")["text"]

    def step(done, span):
        clear = span["start"] >= done["at"]
        label = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
        return F.when(clear, F.struct(
            F.concat(done["text"], F.substr(text, (done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int")), label).alias("text"),
            span["end"].alias("at"),
        )).otherwise(F.struct(done["text"].alias("text"), F.greatest(done["at"], span["end"]).alias("at")))

    start = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("at"))
    clean = F.aggregate(F.array_sort("found_spans"), start, step,
                        lambda done: F.concat(done["text"], F.substr(text, (done["at"] + 1).cast("int"))))
    joined = rows.join(found.withColumnRenamed("doc_id", "found_id"), "found_id", "left")
    return joined.select(*[
        (F.when(F.col("found_spans").isNull(), text).otherwise(clean) if x == "text" else F.col("row")[x]).alias(x) for x in docs.columns
    ])
