"""Near-duplicate documents by MinHash with tensored banding.

Each document has a few small collections of minimum hashes of its word shingles.
Every pair of collections forms the key of one hash table, so 12 collections of 3
hashes serve 66 tables of 6 hashes: 36 hashes are computed instead of 396. The lower
the similarity asked for, the more collections there are, so that two documents of
just that similarity share a table with a probability over 0.9997.
Documents that meet in a table form a family, and the links within each family are
confirmed on the full shingle sets.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blendwatch.llm.components import components
from blendwatch.llm.storage import stored
from blendwatch.llm.text import find_words, mixed, sequence_hashes, slabs, texts_of, word_hashes
from blendwatch.session import ship_package

HASHES = 3
#: How likely a pair of just the similarity asked for may be to share no table.
MISSED = 0.0003
#: Families are compared in blocks of at most so many documents and shingles.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 1500, 1_000_000
#: Table entries are made in tasks of about so many, which keeps their sort buffers small.
TASK_ENTRIES = 1_000_000


def collections_for(percent: int) -> int:
    """How many collections find a pair of a similarity of ``percent``: it shares a
    table if at least two of its collections are equal."""
    if not 0 < percent <= 100:
        raise ValueError(f"percent must be over 0 and at most 100, not {percent}")
    equal, n = (percent / 100) ** HASHES, 2
    while (1 - equal) ** n + n * equal * (1 - equal) ** (n - 1) > MISSED:
        n += 1
    return n


def shingle_sets(column: pa.Array, words: int) -> list[np.ndarray]:
    """The sorted hashes of each text's distinct shingles of ``words`` words, A-Z
    taken as a-z. A shorter text has its whole word sequence as its only shingle."""
    texts = texts_of(column)
    found = find_words(texts)
    hashes = word_hashes(texts, found, fold=True)
    sequences = sequence_hashes(hashes, words)
    out = []
    for a, b in zip(found.splits[:-1].tolist(), found.splits[1:].tolist()):
        if b - a >= words:
            out.append(np.unique(sequences[a:b - words + 1]))
        else:
            out.append(sequence_hashes(hashes[a:b], b - a) + np.uint64(b - a) if b > a else hashes[:0])
    return out


def collection_hashes(sets: list[np.ndarray], collections: int) -> np.ndarray:
    """A row for each non-empty set: one hash for each of its collections."""
    salts = np.random.default_rng(5).integers(1, 1 << 63, (collections * HASHES, 2), dtype=np.uint64) | np.uint64(1)
    values = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    out = np.zeros((len(sets), collections), np.uint64)
    for i, (turn, factor) in enumerate(salts):
        low = np.minimum.reduceat((values ^ turn) * factor, starts)
        out[:, i // HASHES] = mixed(out[:, i // HASHES] + low)
    return out


def signatures(docs: DataFrame, words: int, collections: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``content`` (a digest of the shingle set, null if
    it is empty) and ``collections`` of every document."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slabs(batches, "text"):
            sets = shingle_sets(batch.column("text"), words)
            full = [x for x in sets if len(x)]
            rows = iter(collection_hashes(full, collections).view(np.int64).tolist() if full else [])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(map(len, sets), pa.int64()),
                    pa.array([hashlib.blake2b(x, digest_size=16).digest() if len(x) else None for x in sets], pa.binary()),
                    pa.array([next(rows) if len(x) else None for x in sets], pa.list_(pa.int64())),
                ],
                names=["doc_id", "n_shingles", "content", "collections"],
            )

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, n_shingles long, content binary, collections array<long>")


def links_within(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first set of its group, where groups are connected by
    100 * intersection >= percent * union."""
    n = len(sets)
    sizes = np.array([len(x) for x in sets], float)
    values = np.concatenate(sets)
    owner = np.repeat(np.arange(n), sizes.astype(int))
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    starts = np.flatnonzero(np.r_[True, values[1:] != values[:-1]])
    counts = np.diff(np.r_[starts, len(values)])
    # Shingles that stand in the same documents count as one with their number as its weight.
    marks = np.add.reduceat(mixed(owner.astype(np.uint64) + np.uint64(1)), starts)
    shared = np.flatnonzero(counts > 1)
    _, first, weight = np.unique(marks[shared], return_index=True, return_counts=True)
    common = np.zeros((n, n), np.float32)
    for at in range(0, len(first), 4096):
        part = shared[first[at:at + 4096]]
        many = counts[part]
        column = np.repeat(np.arange(len(part)), many)
        row = owner[np.repeat(starts[part] - (np.cumsum(many) - many), many) + np.arange(many.sum())]
        table = np.zeros((n, len(part)), np.float32)
        table[row, column] = 1
        common += (table * weight[at:at + 4096].astype(np.float32)) @ table.T
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None] - common)
    group = np.full(n, -1)
    for i in range(n):
        if group[i] < 0:
            reached = linked[i] & (group < 0)
            group[i] = i
            while reached.any():
                group[reached] = i
                reached = linked[reached].any(axis=0) & (group < 0)
    return group


def confirmed_links(docs: DataFrame, families: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (``a``, ``b``) that connect what is similar within each family.

    ``families`` has ``doc_id``, ``family`` and ``n_shingles``. A family is dealt out
    in blocks and each two blocks are compared in one task, so no task holds a whole
    large family. Each comparison returns at most one link per document.
    """
    blocks = families.groupBy("family").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_DOCUMENTS, F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks")
    )

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slabs(batches, "text"):
            sets = [x.tobytes() for x in shingle_sets(batch.column("text"), words)]
            rest = [batch.column(x) for x in ("doc_id", "family", "blocks")]
            yield pa.RecordBatch.from_arrays([*rest, pa.array(sets, pa.binary())], names=["doc_id", "family", "blocks", "shingles"])

    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    members = (
        docs.select("doc_id", "text").join(families.join(blocks, "family").select("doc_id", "family", "blocks"), "doc_id")
        .mapInArrow(gather, "doc_id long, family long, blocks long, shingles binary")
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select("doc_id", "family", "shingles", F.least(block, "other").alias("low"), F.greatest(block, "other").alias("high"))
    )

    def compare(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_numpy()
        sets = [np.frombuffer(x, np.uint64) for x in table.column("shingles").to_pylist()]
        group = links_within(sets, percent)
        apart = group != np.arange(len(ids))
        return pa.table({"a": ids[apart], "b": ids[group[apart]]})

    return members.groupBy("family", "low", "high").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 85) -> DataFrame:
    """Group documents whose shingle sets overlap by ``percent`` of their union.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` that
    links reach) and ``kept`` (whether that is the document itself) for every row of
    ``docs``, which has an integer ``doc_id`` and ``text``; other columns are not used.
    Null texts and texts without words have no shingles and stay alone. Documents with
    equal sets are one for all steps but the last, so copies cost nothing. Rows with
    equal keys get equal components; rows without a key stay alone.
    """
    ship_package(docs.sparkSession)
    collections = collections_for(percent)
    signed = stored(signatures(docs.withColumn("doc_id", F.col("doc_id").cast("long")), words, collections))
    classes = stored(
        signed.where("content is not null and doc_id is not null").groupBy("content")
        .agg(F.min(F.struct("doc_id", "n_shingles", "collections")).alias("first")).select("content", "first.*")
    )
    tables = F.array(*[F.xxhash64(F.lit(i), F.lit(j), F.col("collections")[i], F.col("collections")[j])
                       for i, j in combinations(range(collections), 2)])
    tasks = 1 + classes.count() * math.comb(collections, 2) // TASK_ENTRIES
    entries = classes.select("doc_id", "collections").repartition(tasks).select("doc_id", F.explode(tables).alias("place"))
    shared = entries.groupBy("place").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    met = entries.join(shared, "place").where("doc_id != first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    families = (
        components(met).withColumnRenamed("node", "doc_id").withColumnRenamed("component", "family")
        .join(classes.select("doc_id", "n_shingles"), "doc_id")
    )
    found = components(confirmed_links(docs.join(classes.select("doc_id", "content"), "doc_id", "left_semi"), stored(families), words, percent))
    reached = classes.select("content", "doc_id").join(
        found.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    ).select("content", F.coalesce("component", "doc_id").alias("component"))
    return (
        signed.join(reached, "content", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 85) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the
    smallest ``doc_id``. Rows with the same key as another stay together."""
    dropped = near_duplicates(docs, words, percent).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
