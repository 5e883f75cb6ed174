"""A small convolutional network over bytes that tells good documents from junk.

Bytes are read as kinds of characters. Learned filters over four neighbouring bytes
are max-pooled within overlapping chunks that cover the whole document; the mean over
all chunks goes through a logistic unit. The network is written in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blendwatch.llm.text import Texts, slabs, texts_of
from blendwatch.session import ship_package

WIDTH, FILTERS, STEP = 4, 16, 32  # chunks are two steps long and begin at every step
_KINDS = ["\0", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\r\v\f", "\n", ".,;:?", "!", "|<>{}[]\\/_=", "#*$%&@^~+", "'\"()-`"]
KINDS = len(_KINDS) + 1
_KIND = np.zeros(256, np.int32)
for _i, _characters in enumerate(_KINDS):
    _KIND[[ord(x) for x in _characters]] = _i
_KIND[128:] = KINDS - 1


class Network(NamedTuple):
    """``filters``: position, kind, filter; then their biases, weights and the last bias."""

    filters: np.ndarray
    bias: np.ndarray
    weight: np.ndarray
    last: np.ndarray


def patterns(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The code of the kinds at each byte and the three after it, each text padded to
    whole steps and at least one chunk, and the number of steps of each text."""
    size = np.diff(texts.offsets)
    steps = np.maximum(-(-size // STEP), 2)
    starts = (np.cumsum(steps) - steps) * STEP
    kinds = np.zeros(int(steps.sum()) * STEP + WIDTH, np.int32)
    kinds[np.repeat(starts - texts.offsets[:-1], size) + np.arange(len(texts.data))] = _KIND[texts.data]
    code = np.zeros(len(kinds) - WIDTH, np.int32)
    for i in range(WIDTH):
        code = code * KINDS + kinds[i:i + len(code)]
    return code.reshape(-1, STEP), steps


def responses(net: Network) -> np.ndarray:
    """What each filter gives for every possible pattern of kinds."""
    table = net.bias[None]
    for part in net.filters:
        table = (table[:, None] + part[None]).reshape(-1, table.shape[1])
    return table.astype(np.float32)


def _chunks(steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first step of every chunk, and where each text's chunks begin."""
    count = steps - 1
    begins = np.cumsum(count) - count
    return np.arange(count.sum()) + np.repeat(np.arange(len(steps)), count), begins


def score_texts(texts: Texts, net: Network, table: np.ndarray) -> np.ndarray:
    """The probability that each text is good."""
    code, steps = patterns(texts)
    pooled = np.empty((len(code), table.shape[1]), np.float32)
    for at in range(0, len(code), 2048):
        pooled[at:at + 2048] = table[code[at:at + 2048]].max(axis=1)
    first, begins = _chunks(steps)
    chunks = np.maximum(np.maximum(pooled[first], pooled[first + 1]), 0)
    mean = np.add.reduceat(chunks, begins, dtype=float) / (steps - 1)[:, None]
    return 1 / (1 + np.exp(-np.clip(mean @ net.weight + net.last, -30, 30)))


def train_network(texts: list[str], labels: list[int], rounds: int = 25, seed: int = 7) -> Network:
    """Fit the network by Adam on whole texts. With one label only, or none, the
    network answers with that label's side, or 0.5."""
    random = np.random.default_rng(seed)
    label = np.array(labels, float)
    net = Network(random.normal(0, 0.3, (WIDTH, KINDS, FILTERS)), np.zeros(FILTERS), np.zeros(FILTERS), np.zeros(1))
    if len(set(labels)) < 2:
        return net._replace(last=np.full(1, 6.0 * (2 * label[0] - 1) if labels else 0.0))
    random_weight = random.normal(0, 0.3, FILTERS)
    net = net._replace(weight=random_weight)
    moments = [[np.zeros_like(x), np.zeros_like(x)] for x in net]
    rounds = max(rounds, 40_000 // len(texts))
    rounds, turn, size = min(rounds, 100), 0, 32
    batches = []
    order = random.permutation(len(texts))
    for at in range(0, len(texts), size):
        rows = order[at:at + size]
        code, steps = patterns(texts_of(pa.array([texts[i] for i in rows], pa.string())))
        batches.append((code, steps, label[rows]))
    for _ in range(rounds):
        for b in random.permutation(len(batches)):
            code, steps, want = batches[b]
            turn += 1
            found = responses(net)[code]
            place = found.argmax(axis=1)
            best = np.take_along_axis(found, place[:, None], axis=1)[:, 0]
            source = np.take_along_axis(code, place, axis=1)
            first, begins = _chunks(steps)
            second = best[first + 1] > best[first]
            chunk = np.where(second, best[first + 1], best[first])
            source = np.where(second, source[first + 1], source[first])
            count = steps - 1
            mean = np.add.reduceat(np.maximum(chunk, 0), begins, dtype=float) / count[:, None]
            answer = 1 / (1 + np.exp(-np.clip(mean @ net.weight + net.last, -30, 30)))
            error = (answer - want) / len(want)
            back = np.repeat(error[:, None] * net.weight / count[:, None], count, axis=0) * (chunk > 0)
            to_filters = np.empty_like(net.filters)
            for i in reversed(range(WIDTH)):
                source, kind = np.divmod(source, KINDS)
                slot = kind * FILTERS + np.arange(FILTERS)
                to_filters[i] = np.bincount(slot.ravel(), back.ravel(), KINDS * FILTERS).reshape(KINDS, FILTERS)
            changes = [to_filters + 1e-4 * net.filters, back.sum(axis=0), mean.T @ error + 1e-4 * net.weight, error.sum(keepdims=True)]
            new = []
            for x, change, (m, v) in zip(net, changes, moments):
                m += 0.1 * (change - m)
                v += 0.01 * (change**2 - v)
                new.append(x - 0.02 * (m / (1 - 0.9**turn)) / (np.sqrt(v / (1 - 0.99**turn)) + 1e-8))
            net = Network(*new)
    return net


def fit_quality(docs: DataFrame, labels: DataFrame, learn_from: Column, max_documents: int = 1500, max_chars: int = 20_000) -> Network:
    """Train on labelled documents that meet ``learn_from``.

    The sample is bounded: at most ``max_documents`` of each label, chosen by a hash of
    the key, without texts of over ``max_chars`` characters. Null labels and keys are left out.
    """
    known = labels.where("quality in (0, 1)").where(learn_from).groupBy("doc_id").agg(F.min("quality").alias("label"))
    known = [known.where(F.col("label") == x).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents) for x in (0, 1)]
    # At most twice max_documents keys, whatever the size of the corpus.
    chosen = docs.select("doc_id", "text").join(F.broadcast(known[0].union(known[1])), "doc_id").where(F.length("text") <= max_chars)
    rows = sorted(chosen.collect(), key=lambda r: (r["doc_id"], r["text"]))
    return train_network([r["text"] for r in rows], [r["label"] for r in rows])


def score_quality(docs: DataFrame, net: Network) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher for better texts) and ``predicted`` (1 from
    a score of 0.5) for every row of ``docs``. Null texts count as empty; every text,
    the empty one too, gets a score from its bytes alone."""
    ship_package(docs.sparkSession)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = responses(net)
        for batch in slabs(batches, "text"):
            found = score_texts(texts_of(batch.column("text")), net, table)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found), pa.array(found >= 0.5).cast(pa.int32())], names=["doc_id", "score", "predicted"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double, predicted int")
