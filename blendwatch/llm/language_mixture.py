"""Language identification as a mixture: each document is a blend of languages.

Byte trigrams counted over all labelled documents give every language a likelihood
for each short chunk of text. Expectation-maximisation then finds the proportions in
which the languages make up a document, and a penalty on each further language
decides how many it has.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blendwatch.llm.text import PUNCTUATION, Texts, slabs, texts_of
from blendwatch.session import ship_package

SLOTS = 1 << 14
CHUNK = 64
ROUNDS = 12
UNKNOWN = "und"

_FOLD = np.where(PUNCTUATION | ((np.arange(256) >= 48) & (np.arange(256) < 58)), 32, np.arange(256)).astype(np.uint32)
_FOLD[65:91] += 32


class LanguageModel(NamedTuple):
    """Log-probabilities of trigram slots by language; the last slot is neutral. ``usual``
    is the mean log-probability of a trigram in a language's own texts, ``spread`` its
    standard deviation."""

    languages: list[str]
    scores: np.ndarray
    usual: np.ndarray
    spread: np.ndarray


def trigrams(texts: Texts) -> np.ndarray:
    """The slot of the trigram that ends at each byte, letters folded and everything
    between words taken as a space. A text's first two bytes have the neutral slot."""
    codes = _FOLD[texts.data]
    slot = codes * np.uint32(0x9E3779B1)
    slot[1:] += codes[:-1] * np.uint32(0x85EBCA77)
    slot[2:] += codes[:-2] * np.uint32(0xC2B2AE3D)
    slot = ((slot ^ (slot >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(18)).astype(np.int32)
    for step in (0, 1):
        edge = texts.offsets[:-1] + step
        slot[edge[edge < texts.offsets[1:]]] = SLOTS
    return slot


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """Count trigrams over every row of ``labelled`` (``text``, ``lang``). What reaches
    the driver is one table of fixed size for each language."""
    ship_package(labelled.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in slabs(batches, "text"):
            texts = texts_of(batch.column("text"))
            slots = trigrams(texts)
            langs = batch.column("lang").dictionary_encode()
            names = langs.dictionary.to_pylist()
            owner = np.repeat(langs.indices.to_numpy().astype(np.int64) * (SLOTS + 1), np.diff(texts.offsets))
            counts = np.bincount(owner + slots, minlength=len(names) * (SLOTS + 1)).reshape(len(names), -1)
            for name, row in zip(names, counts):
                totals[name] = totals.get(name, 0) + row[:SLOTS]
        for name, row in totals.items():
            there = np.flatnonzero(row)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(there), pa.string()), pa.array(there, pa.int32()), pa.array(row[there], pa.int64())],
                names=["lang", "slot", "n"],
            )

    counted = labelled.where("lang is not null and text is not null").select("text", "lang").mapInArrow(count, "lang string, slot int, n long")
    table = counted.groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(table["lang"].unique())
    counts = np.full((len(languages), SLOTS), 0.5)
    counts[np.searchsorted(languages, table["lang"].to_numpy(str)) if languages else [], table["slot"].to_numpy(int)] += table["n"]
    scores = np.log(counts / counts.sum(axis=1, keepdims=True))
    seen = (counts - 0.5) / np.maximum((counts - 0.5).sum(axis=1, keepdims=True), 1)
    usual = (seen * scores).sum(axis=1)
    spread = np.sqrt(np.maximum((seen * scores ** 2).sum(axis=1) - usual ** 2, 0))
    return LanguageModel(languages, np.c_[scores, np.zeros(len(languages))].astype(np.float32), usual, spread)


def fit_mixture(chance: np.ndarray, starts: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation for many documents at once. ``chance`` has the likelihood
    of each chunk under each language, ``starts`` the first chunk of each document and
    ``allowed`` its possible languages. Returns proportions and log-likelihoods."""
    size = np.diff(np.r_[starts, len(chance)])
    share = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(ROUNDS):
        blame = chance * np.repeat(share, size, axis=0)
        blame /= np.maximum(blame.sum(axis=1, keepdims=True), 1e-300)
        share = np.add.reduceat(blame, starts) / size[:, None]
        share /= np.maximum(share.sum(axis=1, keepdims=True), 1e-300)
    fit = np.log(np.maximum((chance * np.repeat(share, size, axis=0)).sum(axis=1), 1e-300))
    return share, np.add.reduceat(fit, starts)


class Chunks(NamedTuple):
    """Texts in chunks of a few words: the numbers of the ``full`` (not empty) texts, the
    ``first`` chunk of each, and for each chunk its trigrams and log-likelihood in each
    language."""

    full: np.ndarray
    first: np.ndarray
    trigrams: np.ndarray
    fit: np.ndarray


def cut_in_chunks(texts: Texts, model: LanguageModel) -> Chunks:
    size = np.diff(texts.offsets)
    full = np.flatnonzero(size)
    if not len(full) or not model.languages:
        return Chunks(full[:0], full[:0], full[:0], np.zeros((0, len(model.languages))))
    chunks = -(-size[full] // CHUNK)
    first = np.cumsum(chunks) - chunks
    begins = np.repeat(texts.offsets[full] - first * CHUNK, chunks) + np.arange(chunks.sum()) * CHUNK
    slots = trigrams(texts)
    fit = np.stack([np.add.reduceat(row[slots], begins) for row in model.scores], axis=1).astype(float)
    return Chunks(full, first, np.add.reduceat(slots < SLOTS, begins, dtype=np.int64), fit)


def infer_mixture(chunks: Chunks, penalty: float) -> np.ndarray:
    """The proportion of each language in each full text."""
    fit, first = chunks.fit, chunks.first
    out = np.zeros((len(first), fit.shape[1]))
    if not len(first):
        return out
    many = np.diff(np.r_[first, len(fit)])
    chance = np.exp(fit - fit.max(axis=1, keepdims=True))
    share, _ = fit_mixture(chance, first, np.ones_like(out))
    rank = np.argsort(np.argsort(-share, axis=1, kind="stable"), axis=1)
    best = np.full(len(first), -np.inf)
    for n in range(1, fit.shape[1] + 1):  # the n likeliest languages, while that pays for any text
        share, worth = fit_mixture(chance, first, (rank < n).astype(float))
        worth = worth - penalty * (n - 1) * np.log(many + 1)
        better = worth > best
        if not better.any():
            break
        out[better], best[better] = share[better], worth[better]
    return out


def fits_a_language(chunks: Chunks, model: LanguageModel, slack: float) -> np.ndarray:
    """Which full texts read like one of the languages or like several in turn. Their
    trigrams may be less likely than usual by ``slack``, and in short texts by chance too.
    Texts without a trigram pass."""
    if not len(chunks.first):
        return np.zeros(0, bool)
    n = np.maximum(np.add.reduceat(chunks.trigrams, chunks.first), 1)
    mean = np.add.reduceat((chunks.fit - model.usual * chunks.trigrams[:, None]).max(axis=1), chunks.first) / n
    return mean >= -slack - 4 * model.spread.max() / np.sqrt(n)


def shares(column: pa.Array, model: LanguageModel, penalty: float, slack: float = np.inf) -> np.ndarray:
    """The proportion of each language in each text; all zero for texts without a letter,
    and for those that fit no language with ``slack``."""
    chunks = cut_in_chunks(texts_of(column), model)
    out = np.zeros((len(column), len(model.languages)))
    out[chunks.full] = infer_mixture(chunks, penalty) * fits_a_language(chunks, model, slack)[:, None]
    letters = pc.fill_null(pc.match_substring_regex(column, r"\pL"), False).to_numpy(zero_copy_only=False)
    out[~letters] = 0
    return out


def identify_languages(docs: DataFrame, learn_from: Column | None = None, penalty: float = 2.0) -> DataFrame:
    """Predict the languages of every text from the rows of ``docs`` that have a
    ``lang`` and meet ``learn_from`` (all of them by default).

    Returns ``doc_id``, ``lang_pred`` (the language with the largest share), ``score``
    (that share, 0 to 1) and ``languages`` (each language of the text with its share).
    ``lang_pred`` is ``und`` and ``score`` 0 for a text that is null or has no letter,
    and for all texts if no row has a language. Equal shares go to the first language
    by name. Predictions use the text alone; repeated keys keep a row each.
    """
    spark = docs.sparkSession
    ship_package(spark)
    model = learn_languages(docs if learn_from is None else docs.where(learn_from))
    shared = spark.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in slabs(batches, "text"):
            share = shares(batch.column("text"), model, penalty)
            score = share.max(axis=1, initial=0)
            top = np.where(score > 0, share.argmax(axis=1) if len(model.languages) else 0, len(model.languages))
            parts = [[(names[i], float(row[i])) for i in np.flatnonzero(row > 0.005)] for row in share]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names[top], pa.string()), pa.array(np.minimum(score, 1.0)),
                 pa.array(parts, pa.map_(pa.string(), pa.float64()))],
                names=["doc_id", "lang_pred", "score", "languages"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double, languages map<string, double>")


def drop_unidentified(docs: DataFrame, penalty: float = 2.0, slack: float = 2.5) -> DataFrame:
    """The rows of ``docs`` in a known language or several, with all their columns.

    Rejected are texts that ``identify_languages`` calls ``und``, and those that fit none
    of the languages: their trigrams are less likely than is usual in any by over ``slack``
    (in natural logarithms), plus what chance allows in a short text."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(learn_languages(docs))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slabs(batches, "text"):
            yield batch.filter(pa.array(shares(batch.column("text"), shared.value, penalty, slack).max(axis=1, initial=0) > 0))

    return docs.mapInArrow(keep, docs.schema)
