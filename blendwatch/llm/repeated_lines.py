"""Lines that many documents share, such as menus, legal notices and footers.

Most lines are unique, and only the others should cost a shuffle. So the corpus is first
summed up in two Bloom filters: a line's hash names one bit, which the first document with
it sets in the filter of lines seen once, and any further one in the filter of lines seen
twice. Only lines whose bit is set in the second filter can be repeated. Those are sent by
a digest of the line itself to be counted exactly, and the first occurrence is found.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blendwatch.llm.storage import stored
from blendwatch.llm.text import Texts, Words, find_words, slabs, texts_of, word_hashes
from blendwatch.session import ship_package

#: Filter bits for each line: about an eighth of the unique lines are suspected too.
BITS_PER_LINE = 8
#: Filters are put together in blocks of so many bits, one block in one task.
BLOCK_BITS = 1 << 18
#: Lines that a task collects before it sends the bits they set.
SENT_AT_ONCE = 1 << 20
#: A line is frequent if it makes up over one in so many of the suspected lines.
FREQUENT = 1000


class Lines(NamedTuple):
    """The lines of many texts that have a key: its bytes are ``data[starts:ends]``,
    ``text`` is the number of the text and ``line`` that of the line in it."""

    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    line: np.ndarray


def find_lines(texts: Texts) -> Lines:
    """All lines but blank ones, without the white space around them."""
    data, offsets = texts
    breaks = np.flatnonzero(data == 10)
    begins = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    words = find_words(Texts(data, np.append(begins, len(data))))
    full = np.flatnonzero(np.diff(words.splits))
    first = np.arange(len(offsets) - 1) + np.searchsorted(breaks, offsets[:-1])
    text = np.searchsorted(first, full, side="right") - 1
    return Lines(words.starts[words.splits[full]], words.ends[words.splits[full + 1] - 1], text, full - first[text])


def line_bits(texts: Texts, lines: Lines, bits: int) -> np.ndarray:
    """The filter bit of each line, out of ``bits``; A-Z are taken as a-z."""
    hashes = word_hashes(texts, Words(lines.starts, lines.ends, lines.text), fold=True)
    return (hashes >> np.uint64(32)) * np.uint64(bits) >> np.uint64(32)


def repeated_line_filter(docs: DataFrame, bits: int) -> dict[int, bytes]:
    """The filter of lines seen twice, as compressed blocks by number.

    A task sends each bit that its lines set at most once, with a mark if it was set by
    two documents already, so a line that is everywhere costs no more than others."""

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def sent() -> pa.RecordBatch:
            found, counts = np.unique(np.concatenate(held), return_counts=True)
            block = found // BLOCK_BITS
            edges = np.flatnonzero(np.r_[True, block[1:] != block[:-1], True])
            inside = (found % BLOCK_BITS * 2 + (counts > 1)).astype("<u4")
            parts = [inside[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:])]
            return pa.RecordBatch.from_arrays([pa.array(block[edges[:-1]], pa.int64()), pa.array(parts, pa.binary())], names=["block", "bits"])

        for batch in slabs(batches, "text"):
            texts = texts_of(batch.column("text"))
            lines = find_lines(texts)
            once = np.unique(lines.text.astype(np.uint64) << np.uint64(32) | line_bits(texts, lines, bits))
            held.append((once & np.uint64(0xFFFFFFFF)).astype(np.int64))
            size += len(once)
            if size >= SENT_AT_ONCE:
                yield sent()
                held, size = [], 0
        if size:
            yield sent()

    def put_together(table: pa.Table) -> pa.Table:
        once, twice = (np.zeros(BLOCK_BITS, bool) for _ in range(2))
        for part in table.column("bits"):
            marked = np.frombuffer(part.as_buffer(), "<u4")
            at, several = marked >> 1, marked & 1 == 1
            twice[at[several | once[at]]] = True
            once[at] = True
        return pa.table({"block": table.column("block")[:1], "twice": pa.array([zlib.compress(np.packbits(twice), 1)], pa.binary())})

    parts = docs.select("text").mapInArrow(set_bits, "block long, bits binary")
    blocks = parts.groupBy("block").applyInArrow(put_together, "block long, twice binary")
    return {block: bytes(twice) for block, twice in blocks.collect()}


def suspected_lines(docs: DataFrame, bits: int, blocks: dict[int, bytes] | None) -> DataFrame:
    """A row for each document and line that may be in another document too: ``doc_id``,
    ``version``, ``key`` (the line's SHA-256) and ``lines``, the numbers of the lines in
    the document that have this key. Without ``blocks`` that is every line."""
    sent = docs.sparkSession.sparkContext.broadcast(blocks)

    def suspect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        twice = None
        if sent.value is not None:
            twice = np.zeros(-(-bits // BLOCK_BITS) * BLOCK_BITS // 8, np.uint8)
            for block, packed in sent.value.items():
                at = block * BLOCK_BITS // 8
                twice[at:at + BLOCK_BITS // 8] = np.frombuffer(zlib.decompress(packed), np.uint8)
        for batch in slabs(batches, "text"):
            texts = texts_of(batch.column("text"))
            lines = find_lines(texts)
            if twice is not None:
                bit = line_bits(texts, lines, bits).astype(np.int64)
                lines = Lines(*(x[twice[bit >> 3] << (bit & 7) & 128 > 0] for x in lines))
            raw, found = texts.data.tobytes(), {}
            for start, end, text, line in zip(*(x.tolist() for x in lines)):
                found.setdefault((text, hashlib.sha256(raw[start:end].lower()).digest()), []).append(line)
            rows = pa.array([text for text, _ in found], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(rows), batch.column("version").take(rows),
                    pa.array([key for _, key in found], pa.binary()), pa.array(list(found.values()), pa.list_(pa.int32())),
                ],
                names=["doc_id", "version", "key", "lines"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "version", "text").mapInArrow(suspect, f"doc_id {kind}, version long, key binary, lines array<int>")


def drop_repeated_lines(docs: DataFrame, min_documents: int = 10, keep_first: bool = False, filter_mb: int = 256) -> DataFrame:
    """Remove lines that at least ``min_documents`` (2 or more) documents have.

    Lines are compared without the white space around them and with A-Z as a-z; blank
    lines always stay. With ``keep_first`` a repeated line stays where it stands first:
    in the document with the smallest ``doc_id``, at the top. Returns for every row of
    ``docs`` its ``doc_id``, ``n_lines``, ``n_dropped`` and ``kept_text``, the other lines.
    A null or empty text is one blank line. Every row counts as a document; rows equal in
    ``doc_id`` and ``text`` are treated alike, so both keep a first occurrence. Other
    columns are not used.

    ``filter_mb`` bounds the filter that every task holds. A corpus with over a million
    lines for each of these megabytes would fill it; then no filter is made and all lines
    are counted by their digests, with the same result for a larger shuffle.
    """
    if min_documents < 2:
        raise ValueError(f"min_documents must be at least 2, not {min_documents}")
    if not 0 < filter_mb < 512:
        raise ValueError(f"filter_mb must be from 1 to 511, not {filter_mb}")
    ship_package(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("version"))
    bits = BITS_PER_LINE * (docs.agg(F.sum(F.size(F.split("text", "\n")))).first()[0] or 1)
    blocks = repeated_line_filter(docs, bits) if bits <= filter_mb << 23 else None
    suspects = stored(suspected_lines(docs, bits, blocks))

    place = F.struct("doc_id", "version", F.col("lines")[0].alias("line"))
    repeated = stored(
        suspects.groupBy("key").agg(F.count("*").alias("documents"), F.min(place).alias("first")).where(F.col("documents") >= min_documents)
    )
    # Under FREQUENT lines can make up so large a share each; they are sent to all tasks,
    # so no task gets all the documents of one line.
    frequent = F.col("documents") * FREQUENT > suspects.count()
    matched = suspects.join(F.broadcast(repeated.where(frequent)), "key", "left")
    rest = matched.where("documents is null").select(*suspects.columns).join(repeated.where(~frequent), "key")
    dropped = F.col("lines")
    if keep_first:
        here = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("version") == F.col("first.version"))
        dropped = F.when(here, F.slice("lines", F.lit(2), F.size("lines"))).otherwise(dropped)
    gone = (
        matched.where("documents is not null").unionByName(rest).select(F.col("doc_id").alias("of"), F.col("version").alias("of_version"), dropped.alias("lines"))
        .groupBy("of", "of_version").agg(F.array_distinct(F.flatten(F.collect_list("lines"))).alias("gone"))
    )

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slabs(batches, "text"):
            column, gone = batch.column("text"), batch.column("gone")
            n_dropped = pc.fill_null(pc.list_value_length(gone), 0)
            kept = column.to_pylist()
            for i in np.flatnonzero(n_dropped.to_numpy(zero_copy_only=False)).tolist():
                out = set(gone[i].as_py())
                kept[i] = "\n".join(x for at, x in enumerate(kept[i].split("\n")) if at not in out)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), pc.add(pc.count_substring(column, "\n").cast(pa.int64()), 1),
                    n_dropped.cast(pa.int64()), pa.array(kept, pa.string()),
                ],
                names=["doc_id", "n_lines", "n_dropped", "kept_text"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    with_gone = docs.join(gone, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("version") == F.col("of_version")), "left")
    return with_gone.select("doc_id", "text", "gone").mapInArrow(
        rebuild, f"doc_id {kind}, n_lines long, n_dropped long, kept_text string"
    )
