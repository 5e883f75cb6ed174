"""Fill-in-the-middle training texts: a document cut in three and put in another order,
so that a model learns to write what belongs between two given parts.

Cuts fall between code points. Where those end is found for eight bytes at once: a slab
of texts is read as 64-bit words, arithmetic marks the last byte of each code point, and
the k-th mark is looked up first among running totals per word, then inside its word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blendwatch.llm.text import slabs, texts_of
from blendwatch.session import ship_package

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_ONES = np.uint64(0x0101010101010101)
_TOPS = np.uint64(0x8080808080808080)


class Units(NamedTuple):
    """Where code points end: ``ends`` has the top bit of each byte that ends one, and
    ``upto[w]`` is how many end before word w."""

    ends: np.ndarray
    upto: np.ndarray

    def before(self, offsets: np.ndarray) -> np.ndarray:
        """How many code points end before each byte offset."""
        word, byte = offsets >> 3, (offsets & 7).astype(np.uint64)
        below = (np.uint64(1) << (np.uint64(8) * byte)) - np.uint64(1)
        return self.upto[word] + np.bitwise_count(self.ends[word] & below)

    def after(self, k: np.ndarray) -> np.ndarray:
        """The byte offset right after the k-th code point, 0 for k = 0."""
        k = np.asarray(k, np.int64)
        word = np.maximum(np.searchsorted(self.upto, k) - 1, 0)
        # Byte j of ``sums`` is how many code points end in the word's bytes 0 to j.
        sums = (self.ends[word] >> np.uint64(7)) * _ONES
        rest = np.maximum(k - self.upto[word] - 1, 0).astype(np.uint64)
        fewer = ((rest * _ONES | _TOPS) - sums) & _TOPS
        return np.where(k > 0, 8 * word + np.bitwise_count(fewer) + 1, 0)


def find_units(data: np.ndarray) -> Units:
    """The code points in UTF-8 bytes."""
    padded = np.zeros(len(data) // 8 * 8 + 24, np.uint8)
    padded[:len(data)] = data
    words = padded.view("<u8")
    begins = _TOPS & ~(words & ~(words << np.uint64(1)))  # all bytes but those like 10xxxxxx
    ends = (begins[:-1] >> np.uint64(8)) | (begins[1:] << np.uint64(56))
    return Units(ends, np.concatenate([[0], np.cumsum(np.bitwise_count(ends), dtype=np.int64)]))


def rearranged(column: pa.Array, draws: list[np.ndarray], plain_percent: int, suffix_first_percent: int) -> dict[str, pa.Array]:
    """The result columns for texts and four random numbers each: two cuts, whether to
    leave the text as it is, and which order to use."""
    texts = texts_of(column)
    units = find_units(texts.data)
    first = units.before(texts.offsets[:-1])
    n = units.before(texts.offsets[1:]) - first
    one, two = draws[0] % (n + 1), draws[1] % (n + 1)
    low, high = np.minimum(one, two), np.maximum(one, two)
    cuts = np.stack([texts.offsets[:-1], units.after(first + low), units.after(first + high), texts.offsets[1:]], axis=1)
    marked = pc.fill_null(pc.match_substring_regex(column, "|".join((PREFIX, SUFFIX, MIDDLE))), False)
    plain = (n == 0) | marked.to_numpy(zero_copy_only=False) | (draws[2] % 100 >= 100 - plain_percent)
    form = np.where(plain, "plain", np.where(draws[3] % 100 < suffix_first_percent, "spm", "psm"))

    p, s, m = (x.encode() for x in (PREFIX, SUFFIX, MIDDLE))
    raw, out = texts.data.tobytes(), []
    for (start, a, b, end), kind in zip(cuts.tolist(), form.tolist()):
        if kind == "plain":
            out.append(raw[start:end])
        elif kind == "psm":
            out.append(b"".join((p, raw[start:a], s, raw[b:end], m, raw[a:b])))
        else:
            out.append(b"".join((s, raw[b:end], p, raw[start:a], m, raw[a:b])))
    return {
        "n": pa.array(n, pa.int64()),
        "form": pa.array(form.tolist(), pa.string()),
        "prefix_chars": pa.array(low, pa.int64(), mask=plain),
        "middle_chars": pa.array(high - low, pa.int64(), mask=plain),
        "output": pa.array(out, pa.binary()).cast(pa.string()),
    }


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """Cut every text at two random places and put the middle last.

    Returns for every row of ``docs`` its ``doc_id``, ``n`` (code points), ``form``,
    ``prefix_chars`` and ``middle_chars`` (null for plain texts) and ``output``: the text
    itself (``plain``), or its parts with a marker before each, in the order prefix,
    suffix, middle (``psm``) or suffix, prefix, middle (``spm``). ``plain_percent`` of the
    texts stay as they are, and so do empty texts and those that hold a marker; of the
    others, ``suffix_first_percent`` are ``spm``. Null texts count as empty. All choices
    follow from ``seed`` and ``doc_id`` alone, so rows with equal keys are cut alike and
    a task that runs again gives the same result. Other columns are not used.
    """
    ship_package(docs.sparkSession)
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("doc_id").cast("string")), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"draw{i}") for i in range(4)]
    names = ["n", "form", "prefix_chars", "middle_chars", "output"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slabs(batches, "text"):
            random = [batch.column(f"draw{i}").to_numpy() for i in range(4)]
            found = rearranged(batch.column("text"), random, plain_percent, suffix_first_percent)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(found[x] for x in names)], names=["doc_id", *names])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", *draws).mapInArrow(
        cut, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string"
    )


def original_text(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from. Each marker stands in it
    once, so what follows a marker ends at the next one or at the end."""

    def between(marker: str, following: str) -> Column:
        return F.split_part(F.split_part(output, F.lit(marker), F.lit(2)), F.lit(following), F.lit(1))

    prefix = F.when(form == "psm", between(PREFIX, SUFFIX)).otherwise(between(PREFIX, MIDDLE))
    suffix = F.when(form == "psm", between(SUFFIX, MIDDLE)).otherwise(between(SUFFIX, PREFIX))
    middle = F.split_part(output, F.lit(MIDDLE), F.lit(2))
    return F.when(form == "plain", output).otherwise(F.concat(prefix, middle, suffix))
