"""Token ids and token counts of whole texts, encoded by the ``tokenizers`` library.

Byte-level BPE tokenizers cut a text before each single space, whatever follows,
unless white space stands on both sides of it. Those are the safe boundaries used
here: texts are cut there, each different piece is encoded once, and the ids are
put together again. Tokenizers that work otherwise get whole texts.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from blendwatch.llm.text import slabs, texts_of
from blendwatch.session import ship_package

#: Bytes of pieces that a worker remembers with their ids. Longer pieces than LONG are
#: never remembered: they hardly come again.
REMEMBERED, LONG = 8_000_000, 40
#: New pieces are encoded in rows of so many, which saves most of the cost of a call.
ROW = 256
#: Texts or rows in one call of the library, which keeps over 100 bytes per token.
FEW = 64
_WHITE = r"[\s\pZ\x{85}\x0B\x1C-\x1F]"
#: UTF-8 bytes that can be the last or first of such a character; few others are.
_SPACES = [chr(i).encode() for i in range(0x3001) if chr(i).isspace()]
_MAY_END, _MAY_BEGIN = (np.isin(np.arange(256), [x[i] for x in _SPACES]) for i in (-1, 0))


class Encoded(NamedTuple):
    """Token ids of many pieces in a row; those of piece i are ``ids[ends[i]:ends[i + 1]]``."""

    ids: np.ndarray
    ends: np.ndarray

    def take(self, which: np.ndarray) -> Encoded:
        """The pieces ``which``, in that order."""
        sizes = np.diff(self.ends)[which]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return Encoded(self.ids[np.repeat(self.ends[which] - ends[:-1], sizes) + np.arange(ends[-1])], ends)


def in_a_row(parts: list[Encoded]) -> Encoded:
    """All pieces of all parts."""
    sizes = np.concatenate([np.diff(x.ends) for x in parts])
    return Encoded(np.concatenate([x.ids for x in parts]), np.concatenate([[0], np.cumsum(sizes)]))


NOTHING = Encoded(np.zeros(0, "<u4"), np.zeros(1, np.int64))


def within_white_space(column: pa.Array) -> np.ndarray:
    """Which texts have a space with white space on both sides."""
    data, offsets = texts_of(column)
    at = np.flatnonzero(data[1:-1] == 32) + 1
    at = at[_MAY_END[data[at - 1]] & _MAY_BEGIN[data[at + 1]]]
    some = np.unique(np.searchsorted(offsets, at, side="right") - 1)
    out = np.zeros(len(column), bool)
    out[some] = pc.match_substring_regex(column.take(pa.array(some)), f"{_WHITE} {_WHITE}").to_numpy(zero_copy_only=False)
    return out


class Encoder:
    """Encodes texts with one tokenizer file, without added special tokens.
    The string of a special token inside a text becomes that token, as is the
    library's default."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            text = file.read()
        self.tokenizer = Tokenizer.from_str(text)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        known = json.loads(text)
        step = known.get("pre_tokenizer") or {}
        special = [x["content"] for x in known.get("added_tokens", [])]
        self.cuts = (
            step.get("type") == "ByteLevel" and step.get("use_regex", True) and not step.get("add_prefix_space")
            and not known.get("normalizer") and not any(" " in x for x in special)
            and not any(x["lstrip"] or x["rstrip"] or x["single_word"] for x in known.get("added_tokens", []))
        )
        #: Pieces that cannot share a row: empty, with white space first or with a special token.
        self.apart = "|".join(["^$", f"^{_WHITE}", *map(re.escape, special)])
        self.pieces, self.encoded = pa.array([], pa.string()), NOTHING
        self.size = np.ones(self.tokenizer.get_vocab_size(), np.int64)
        if self.cuts:  # each character of a byte-level token stands for a byte
            for token, i in self.tokenizer.get_vocab(with_added_tokens=False).items():
                self.size[i] = len(token)

    def whole(self, texts: list[str]) -> Encoded:
        """Each text as the library encodes it alone."""
        out = []
        for at in range(0, len(texts), FEW):
            out += [np.array(x.ids, "<u4") for x in self.tokenizer.encode_batch_fast(texts[at:at + FEW], add_special_tokens=False)]
        return Encoded(np.concatenate([NOTHING.ids, *out]), np.cumsum([0, *map(len, out)]))

    def rows(self, pieces: pa.Array) -> Encoded:
        """Each piece as it is encoded after a space. Pieces are encoded in rows and told
        apart by the bytes that each token stands for."""
        edges = [*range(0, len(pieces), ROW), len(pieces)]
        rows = pc.binary_join(pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pieces), " ")
        ids = self.whole([f" {x}" for x in rows.to_pylist()]).ids
        ends = np.cumsum(pc.binary_length(pieces).to_numpy(), dtype=np.int64) + np.arange(1, len(pieces) + 1)
        return Encoded(ids, np.concatenate([[0], np.searchsorted(np.cumsum(self.size[ids]), ends) + 1]))

    def after_spaces(self, pieces: pa.Array) -> Encoded:
        """Different pieces as they are encoded after a space; short ones are remembered."""
        place = pc.index_in(pieces, value_set=self.pieces)
        is_new = place.is_null().to_numpy(zero_copy_only=False)
        new = pieces.filter(pa.array(is_new))
        apart = pc.match_substring_regex(new, self.apart).to_numpy(zero_copy_only=False)
        fresh = in_a_row([self.rows(new.filter(pa.array(~apart))), self.whole([f" {x}" for x in new.filter(pa.array(apart)).to_pylist()])])
        fresh = fresh.take(np.argsort(np.argsort(apart, kind="stable"), kind="stable"))
        which = pc.fill_null(place, 0).to_numpy().astype(np.int64)
        which[is_new] = len(self.pieces) + np.arange(len(new))
        found = in_a_row([self.encoded, fresh]).take(which)
        short = pc.binary_length(pieces).to_numpy() <= LONG
        if self.pieces.nbytes > REMEMBERED:  # begin anew with what this batch has
            self.pieces, self.encoded = pieces.filter(pa.array(short)), found.take(np.flatnonzero(short))
        else:
            self.pieces = pa.concat_arrays([self.pieces, pieces.filter(pa.array(short & is_new))])
            self.encoded = in_a_row([self.encoded, found.take(np.flatnonzero(short & is_new))])
        return found

    def parts(self, column: pa.Array) -> tuple[Encoded, np.ndarray, np.ndarray]:
        """The encoded pieces of all texts, which of them follow each other, and where
        each text begins among those."""
        column = pc.fill_null(column, "")
        alone = within_white_space(column) if self.cuts else np.ones(len(column), bool)
        lists = pc.split_pattern(pc.if_else(pa.array(alone), "", column), " ")
        begins = lists.offsets.to_numpy().astype(np.int64)
        begins = begins - begins[0]
        pieces, heads = lists.flatten(), begins[:-1]
        # All but a text's first piece follow the space that they were cut at.
        later = np.ones(len(pieces), bool)
        later[heads] = False
        different = pieces.filter(pa.array(later)).dictionary_encode()
        first = pc.if_else(pa.array(alone), column, pieces.take(pa.array(heads)))
        which = np.empty(len(pieces), np.int64)
        which[later] = different.indices.to_numpy()
        which[heads] = len(different.dictionary) + np.arange(len(heads))
        return in_a_row([self.after_spaces(different.dictionary), self.whole(first.to_pylist())]), which, begins

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids begin and end."""
        encoded, which, begins = self.parts(column)
        ids, ends = encoded.take(which)
        return ids, ends[begins]

    def counts(self, column: pa.Array) -> np.ndarray:
        """How many tokens each text has."""
        encoded, which, begins = self.parts(column)
        ends = np.concatenate([[0], np.cumsum(np.diff(encoded.ends)[which])])
        return np.diff(ends[begins])


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of a tokenizer file, loaded once in each Python worker."""
    return Encoder(path)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 512, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokens and UTF-8 bytes of every text, and whether it has over ``limit`` tokens.

    Null texts count as empty: no bytes, no tokens. Repeated keys keep a row each.
    Only lengths leave the Python workers; batches are cut by bytes, so a few very
    long texts do not make one batch larger than others. ``tokenizer`` is a file
    that every worker can open.
    """
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slabs(batches, "text"):
            n = encoder(tokenizer).counts(batch.column("text"))
            size = pc.fill_null(pc.binary_length(batch.column("text")), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), size, pa.array(n, pa.int64()), pa.array(n > limit)],
                names=[key, "n_bytes", "n_tokens", "over_limit"],
            )

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    return rows.mapInArrow(count, f"`{key}` {kind}, n_bytes long, n_tokens long, over_limit boolean")
