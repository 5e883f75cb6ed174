"""Removing passages that repeat across documents, by an index of passage hashes.

Every passage of a fixed number of words in the corpus is a reference block, indexed
by its hash with the first document that holds it. The passage at every word of a
document is looked up, and passages that an earlier document has are merged where they
overlap or touch. What is removed is therefore all that lies in any repeat of at least
a block, also where repeats of different documents overlap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blendwatch.llm.text import Texts, Words, find_words, mixed, sequence_hashes, slabs, texts_of, word_hashes
from blendwatch.session import ship_package

_SLAB = 8_000_000
_BLOCKS = "part int, ids binary, counts binary, hashes binary, known boolean"


def passages(column: pa.Array, size: int) -> tuple[Texts, Words, np.ndarray]:
    """The words of each text, and the hash of the passage that begins at each word."""
    texts = texts_of(column)
    words = find_words(texts)
    return texts, words, sequence_hashes(word_hashes(texts, words), size)


def _own(words: Words, size: int) -> np.ndarray:
    """The text that each passage lies in, or -1 where it runs into the next text."""
    n = max(int(words.splits[-1]) - size + 1, 0)
    row = np.repeat(np.arange(len(words.splits) - 1), np.diff(words.splits))[:n]
    return np.where(np.arange(n) + size <= words.splits[row + 1], row, -1)


def _first(ids: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that sorts by hash, where each hash begins there, and its smallest id."""
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    starts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
    return order, starts, np.minimum.reduceat(ids[order], starts)


def _packed(part: int, ids: np.ndarray, hashes: np.ndarray, known: bool) -> tuple:
    """One row of blocks: each document once, with the number of its hashes."""
    order = np.argsort(ids, kind="stable")
    names, counts = np.unique(ids, return_counts=True)
    return part, names.tobytes(), counts.astype(np.uint32).tobytes(), hashes[order].tobytes(), known


def _blocks(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.bool_()]
    return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names=["part", "ids", "counts", "hashes", "known"])


def _unpacked(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    for _, names, counts, hashes, known in zip(*(x.to_pylist() for x in batch.columns)):
        yield np.repeat(np.frombuffer(names, np.int64), np.frombuffer(counts, np.uint32)), np.frombuffer(hashes, np.uint64), known


def index_blocks(docs: DataFrame, size: int, parts: int) -> DataFrame:
    """Reference blocks by range of hash, one row for each batch of texts and range.

    A hash leaves a batch once, with the smallest document that has it there. The
    other documents of the batch already know that an earlier one has it; those
    rows are marked ``known``.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slabs(batches, "text", _SLAB):
            _, words, hashes = passages(batch.column("text"), size)
            row = _own(words, size)
            hashes, ids = hashes[row >= 0], batch.column("doc_id").to_numpy()[row[row >= 0]]
            if not len(hashes):
                continue
            order, starts, first = _first(ids, hashes)
            ids, hashes = ids[order], hashes[order]
            later = ids > np.repeat(first, np.diff(np.r_[starts, len(ids)]))
            rows = [_packed(int(ids[0]) % parts, ids[later], hashes[later], True)] if later.any() else []
            hashes = hashes[starts]
            edges = np.searchsorted(hashes, np.array([(i << 64) // parts for i in range(1, parts)], np.uint64))
            for part, (a, b) in enumerate(zip([0, *edges.tolist()], [*edges.tolist(), len(hashes)])):
                if b > a:
                    rows.append(_packed(part, first[a:b], hashes[a:b], False))
            yield _blocks(rows)

    return docs.mapInArrow(index, _BLOCKS)


def repeated_blocks(blocks: DataFrame, parts: int) -> DataFrame:
    """For each document the hashes of its passages that an earlier document has.

    Answers travel packed by groups of documents, not as a row for each document and
    range of hashes."""

    def told(ids: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
        home = (mixed(ids.view(np.uint64)) % np.uint64(parts)).astype(np.int64)
        order = np.argsort(home, kind="stable")
        homes, starts = np.unique(home[order], return_index=True)
        cuts = np.split(order, starts[1:])
        return _blocks([_packed(int(x), ids[rows], hashes[rows], True) for x, rows in zip(homes, cuts)])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64))]
        for batch in batches:
            for ids, hashes, known in _unpacked(batch):
                if known:
                    yield told(ids, hashes)
                else:
                    found.append((ids, hashes))
        ids, hashes = map(np.concatenate, zip(*found))
        found.clear()
        if len(ids):
            order, starts, first = _first(ids, hashes)
            later = order[ids[order] > np.repeat(first, np.diff(np.r_[starts, len(ids)]))]
            if len(later):
                yield told(ids[later], hashes[later])

    def by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [x[:2] for batch in batches for x in _unpacked(batch)]
        if found:
            ids, hashes = map(np.concatenate, zip(*found))
            order = np.argsort(ids, kind="stable")
            names, starts = np.unique(ids[order], return_index=True)
            lists = pa.ListArray.from_arrays(pa.array(np.r_[starts, len(ids)], pa.int32()), pa.array(hashes[order].view(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), lists], names=["doc_id", "repeated"])

    answers = blocks.repartition(parts, "part").mapInArrow(look_up, _BLOCKS)
    return answers.repartition(parts, "part").mapInArrow(by_document, "doc_id long, repeated array<long>")


def remove_repeated_passages(docs: DataFrame, size: int = 50) -> DataFrame:
    """Remove every word that lies in a passage of ``size`` words which also begins in
    a document with a smaller ``doc_id``.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``kept_text`` (the words left,
    joined by one space) and ``factors`` (first word and number of words of each removed
    stretch) for every row of ``docs``; its other columns are not used. Passages are
    judged on the input, not on what is left. A null text has no words. Rows with equal
    keys do not affect each other; rows without a key lose nothing and are no reference.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = repeated_blocks(index_blocks(docs.where("doc_id is not null"), size, parts), parts)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slabs(batches, "text"):
            texts, words, hashes = passages(batch.column("text"), size)
            lists = batch.column("repeated")
            n = np.diff(words.splits)
            removed, kept, factors = np.zeros(len(n), np.int64), [], []
            for i, (a, b) in enumerate(zip(words.splits[:-1].tolist(), words.splits[1:].tolist())):
                terms = texts.encoded(i).split()
                spans = []
                if lists[i].is_valid:
                    again = np.isin(hashes[a:max(b - size + 1, a)], lists[i].values.to_numpy().view(np.uint64))
                    edges = np.zeros(b - a + 1, np.int64)
                    edges[:len(again)] += again
                    edges[size:size + len(again)] -= again
                    gone = np.cumsum(edges)[:-1] > 0
                    removed[i] = gone.sum()
                    turns = np.flatnonzero(np.diff(np.r_[False, gone, False]))
                    spans = [{"start": int(x), "length": int(y - x)} for x, y in zip(turns[::2], turns[1::2])]
                    terms = [terms[j] for j in np.flatnonzero(~gone).tolist()]
                kept.append(b" ".join(terms))
                factors.append(spans)
            span = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(removed), pc.cast(pa.array(kept, pa.binary()), pa.string()),
                 pa.array(factors, span)],
                names=["doc_id", "n_words", "n_removed", "kept_text", "factors"],
            )

    return docs.join(found, "doc_id", "left").mapInArrow(
        remove, "doc_id long, n_words long, n_removed long, kept_text string, factors array<struct<start: long, length: long>>"
    )
