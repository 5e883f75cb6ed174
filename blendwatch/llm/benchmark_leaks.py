"""Finding benchmark items in training text: BM25 over an inverted index of the items,
searched with block-max pruning by every passage of the corpus.

Items are cut into a question and an answer (their last sentence). Passages whose best
possible score, summed from the highest score of each term, stays below the threshold are
dropped first; then blocks of items, by the highest scores within the block; only the
postings in what is left are read. All passages of a batch take each step together.
Retrieved pairs are verified on the words themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blendwatch.llm.storage import stored
from blendwatch.llm.text import PUNCTUATION, find_words, sequence_hashes, slabs, texts_of, word_hashes
from blendwatch.session import ship_package

K1, B = 1.2, 0.75
#: Items are sent to the tasks in shards of about so many, and indexed in parts.
SHARD, PART = 50_000, 5_000
BLOCK = 16
#: Scores that are added up at once: so many pairs of a passage and an item.
CELLS = 2_000_000
#: Words shared in a row count as overlap; shorter runs may be chance.
RUN = 3


class Postings(NamedTuple):
    """For term t, the items (or blocks of items) ``of[starts[t]:starts[t + 1]]`` and the
    score that the term gives in each."""

    starts: np.ndarray
    of: np.ndarray
    scores: np.ndarray

    def sums(self, rows: np.ndarray, terms: np.ndarray, shape: tuple[int, int], alive: np.ndarray | None = None) -> np.ndarray:
        """Scores of each row in each item, where ``terms[i]`` stands in row ``rows[i]``;
        postings in blocks that are not ``alive`` for the row are left out."""
        sizes = self.starts[terms + 1] - self.starts[terms]
        at = np.repeat(self.starts[terms] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        rows, of = np.repeat(rows, sizes), self.of[at]
        if alive is not None:
            left = alive[rows, of // BLOCK]
            rows, of, at = rows[left], of[left], at[left]
        return np.bincount(rows * shape[1] + of, self.scores[at], shape[0] * shape[1]).reshape(shape)


class ItemIndex(NamedTuple):
    """An inverted index of items. Scores are BM25 as a share of what the item scores
    against itself; ``question`` and ``answer`` are the word sequences of each item."""

    ids: list[int]
    terms: np.ndarray
    highest: np.ndarray
    blocks: Postings
    items: Postings
    question: list[np.ndarray]
    answer: list[np.ndarray]


class Benchmark(NamedTuple):
    """What scores need to know of all items together: how many there are, and the mean
    number of words."""

    items: int
    mean_words: float


def answer_start(text: str) -> int:
    """Where the last sentence of an item begins, in characters."""
    body = text.rstrip(" \t\r\n.!?")
    return max(body.rfind(x) for x in (". ", "? ", "! ", "\n", ".\n")) + 1


def item_terms(items: DataFrame) -> DataFrame:
    """``shard``, ``n_words`` and the distinct ``terms`` of every item."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slabs(batches, "text"):
            texts = texts_of(batch.column("text"))
            words = find_words(texts, PUNCTUATION)
            hashes = word_hashes(texts, words, fold=True).view(np.int64)
            terms = [np.unique(hashes[a:b]) for a, b in zip(words.splits[:-1], words.splits[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("shard"), pa.array(np.diff(words.splits), pa.int64()), pa.array(terms, pa.list_(pa.int64()))],
                names=["shard", "n_words", "terms"],
            )

    return items.select("shard", "text").mapInArrow(split, "shard long, n_words long, terms array<long>")


def index_items(items: list[tuple[int, str]], benchmark: Benchmark, documents: dict[int, int]) -> ItemIndex:
    """Index (id, text) pairs; items without a word are never found. ``documents`` has
    for each term how many items of the whole benchmark hold it."""
    texts = texts_of(pa.array([x for _, x in items], pa.string()))
    words = find_words(texts, PUNCTUATION)
    hashes = word_hashes(texts, words, fold=True)
    owner = np.repeat(np.arange(len(items)), np.diff(words.splits))
    pairs, counts = np.unique(np.stack([hashes, owner.astype(np.uint64)], axis=1), axis=0, return_counts=True)
    term, item = pairs[:, 0], pairs[:, 1].astype(np.int64)
    terms, starts, among = np.unique(term, return_index=True, return_counts=True)
    holders = np.array([documents[x] for x in terms.view(np.int64).tolist()], float)
    rare = np.repeat(np.log(1 + (benchmark.items - holders + 0.5) / (holders + 0.5)), among)
    length = np.diff(words.splits)
    weight = rare * counts * (K1 + 1) / (counts + K1 * (1 - B + B * length[item] / max(benchmark.mean_words, 1)))
    weight /= np.maximum(np.bincount(item, weight, len(items)), 1e-9)[item]
    # Postings stand by term and item, so those of a term and block are neighbours.
    keys, first = np.unique(np.repeat(np.arange(len(terms)), among) * len(items) + item // BLOCK, return_index=True)
    by_block = Postings(np.searchsorted(keys, np.arange(len(terms) + 1) * len(items)), keys % len(items), np.maximum.reduceat(weight, first))
    question, answer = [], []
    for i, (_, text) in enumerate(items):
        a, b = words.splits[i], words.splits[i + 1]
        cut = a + int(np.searchsorted(words.starts[a:b] - texts.offsets[i], len(text[:answer_start(text)].encode())))
        runs = sequence_hashes(hashes[a:b], min(RUN, b - a)) if b > a else hashes[:0]
        question.append(np.unique(runs[:max(cut - a, 0)]))
        answer.append(np.unique(runs[cut - a:]))
    return ItemIndex([i for i, _ in items], terms, np.maximum.reduceat(weight, starts), by_block,
                     Postings(np.r_[starts, len(term)], item, weight), question, answer)


def retrieve(terms: np.ndarray, passages: np.ndarray, index: ItemIndex, threshold: float) -> list[tuple[int, int, float]]:
    """All (passage, item, score) with a score of at least ``threshold``. ``terms`` are
    numbers of indexed terms, ``passages`` the passage that each stands in."""
    # A term counts once for each passage.
    passages, terms = np.divmod(np.unique(passages * len(index.terms) + terms), len(index.terms))
    able = np.bincount(passages, index.highest[terms])[passages] >= threshold
    passages, terms = passages[able], terms[able]
    numbers, rows = np.unique(passages, return_inverse=True)
    n, n_blocks = len(index.ids), -(-len(index.ids) // BLOCK)
    found = []
    for start in range(0, len(numbers), max(1, CELLS // n)):
        upto = min(len(numbers), start + max(1, CELLS // n))
        a, b = np.searchsorted(rows, [start, upto])
        alive = index.blocks.sums(rows[a:b] - start, terms[a:b], (upto - start, n_blocks)) >= threshold - 1e-9
        left = alive.any(axis=1)
        own = left[rows[a:b] - start]
        chosen = np.flatnonzero(left)
        scores = index.items.sums((np.cumsum(left) - 1)[rows[a:b][own] - start], terms[a:b][own], (len(chosen), n), alive[chosen])
        found += [(int(numbers[start + chosen[p]]), int(i), float(scores[p, i])) for p, i in zip(*np.nonzero(scores >= threshold))]
    return found


def find_leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.5, overlap: float = 0.5, passage: int = 128) -> DataFrame:
    """Documents that hold benchmark items.

    Every ``passage`` words of every text, with half of them shared with the next
    passage, are a query. Items of over half a passage are searched by passages of twice,
    four times, ... the length, so that one always holds the whole of an item and no item
    changes how others are found. A retrieved item counts as leaked if the text has at
    least ``overlap`` of the three-word runs of its question and of its answer; an item
    of one sentence is all answer. Returns a row for each document and item: ``doc_id``,
    ``item_id``, ``score`` (the best passage's share of the item's own score), ``question``
    and ``answer`` (the shares found). Null and empty texts and items are never found;
    equal rows are found alike. Items are searched in shards of a fixed size, so what
    is sent to the tasks stays bounded however many there are; each shard reads the texts
    once. Scores rest on all items and do not depend on the shards.
    """
    spark = docs.sparkSession
    ship_package(spark)
    numbered = items.where("text is not null and item_id is not null").select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    shards = max(1, -(-numbered.count() // SHARD))
    numbered = numbered.withColumn("shard", F.pmod(F.xxhash64("item_id", "text"), F.lit(shards)))
    listed = stored(item_terms(numbered))
    benchmark = Benchmark(*listed.agg(F.count("*"), F.coalesce(F.avg("n_words"), F.lit(0.0))).first())
    each = listed.select("shard", F.explode("terms").alias("term"))
    holders = stored(each.distinct().join(each.groupBy("term").agg(F.count("*").alias("holders")), "term"))
    schema = "doc_id long, item_id long, score double, question double, answer double"

    def search(shard: int) -> DataFrame:
        chosen = [(r["item_id"], r["text"]) for r in numbered.where(F.col("shard") == shard).orderBy("item_id", "text").collect()]
        documents = {r["term"]: r["holders"] for r in holders.where(F.col("shard") == shard).collect()}
        sizes = np.diff(find_words(texts_of(pa.array([x for _, x in chosen], pa.string())), PUNCTUATION).splits)
        by_step: dict[int, list[tuple[int, str]]] = {}
        for item, n in zip(chosen, sizes.tolist()):
            step = passage // 2
            while step < n:
                step *= 2
            if n:
                by_step.setdefault(step, []).append(item)
        indexes = spark.sparkContext.broadcast([
            (step, index_items(x[at:at + PART], benchmark, documents)) for step, x in by_step.items() for at in range(0, len(x), PART)])

        def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slabs(batches, "text"):
                texts = texts_of(batch.column("text"))
                words = find_words(texts, PUNCTUATION)
                hashes = word_hashes(texts, words, fold=True)
                size = np.diff(words.splits)
                owner = np.repeat(np.arange(len(size)), size)
                rows = []
                for step, items in indexes.value:
                    term = np.minimum(np.searchsorted(items.terms, hashes), len(items.terms) - 1)
                    known = np.flatnonzero(items.terms[term] == hashes)
                    if not len(known):
                        continue
                    halves = size // step + 2
                    first = np.cumsum(halves) - halves
                    half = first[owner[known]] + (known - words.splits[owner[known]]) // step + 1
                    # A passage is two halves: each word belongs to the one that begins with its half and to the one before.
                    hits = retrieve(np.tile(term[known], 2), np.concatenate([half - 1, half]), items, threshold)
                    best: dict[tuple[int, int], float] = {}
                    for place, item, score in hits:
                        key = (int(np.searchsorted(first, place, side="right")) - 1, item)
                        best[key] = max(best.get(key, 0), score)
                    for (row, item), score in best.items():
                        own = hashes[words.splits[row]:words.splits[row + 1]]
                        runs = sequence_hashes(own, min(RUN, len(own)))
                        shares = [float(np.isin(x, runs).mean()) if len(x) else 1.0 for x in (items.question[item], items.answer[item])]
                        if min(shares) >= overlap:
                            rows.append((batch.column("doc_id")[row].as_py(), items.ids[item], min(score, 1.0), *shares))
                columns = list(zip(*rows)) or [[]] * 5
                kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64()]
                yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(columns, kinds)], names=["doc_id", "item_id", "score", "question", "answer"])

        return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(match, schema)

    found = search(0)
    for shard in range(1, shards):
        found = found.union(search(shard))
    return found


def drop_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item."""
    return docs.join(find_leaks(docs, items).select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)
