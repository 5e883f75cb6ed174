"""Packing documents into fixed-length training sequences as a cutting-stock problem.

Every document is cut into pieces that fill a sequence and one shorter rest. The
rests are packed by patterns: multisets of lengths that fit one sequence. A linear
program over the histogram of lengths says how often to use each pattern; a knapsack
over its prices finds patterns worth adding, and a rest of over half a sequence may
be cut in two where the prices of its parts are worth it. Only the histogram, one
count for each length step, reaches the driver. Documents are ranked within their
length on the executors, and each takes the place that belongs to its rank.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blendwatch.llm.storage import stored
from blendwatch.llm.text import slabs
from blendwatch.llm.tokens import encoder
from blendwatch.session import ship_package

#: What cutting a rest in two costs, in sequences.
CUT_COST = 0.01
#: The linear program ends when its solution is proven this close to the best one.
GAP = 0.0005


class Plan(NamedTuple):
    """How to pack a histogram: rests to cut in two by length, and how many
    sequences to fill by each pattern. Lengths are in steps."""

    cuts: dict[int, int]
    patterns: list[tuple[tuple[int, ...], int]]


def best_pattern(prices: np.ndarray) -> tuple[float, tuple[int, ...]]:
    """The multiset of lengths that fits one sequence with the highest total price;
    ``prices[i]`` is that of length i + 1, and the last length fills a sequence."""
    capacity = len(prices)
    worth = np.zeros(capacity + 1)
    last = np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        options = worth[:room][::-1] + prices[:room]
        i = int(options.argmax())
        if options[i] > worth[room - 1]:
            worth[room], last[room] = options[i], i + 1
        else:
            worth[room] = worth[room - 1]
    room, lengths = capacity, []
    while room:
        if last[room]:
            lengths.append(int(last[room]))
        room -= int(last[room]) or 1
    return float(worth[capacity]), tuple(sorted(lengths, reverse=True))


def solve_patterns(counts: Counter, capacity: int) -> dict[tuple[int, ...] | int, float]:
    """How often to use each pattern, and to cut each length in two, so that the
    fewest sequences hold all pieces: the linear program over fractions, by column
    generation with a revised simplex method. Lengths to cut stand as plain numbers."""
    half = capacity // 2
    rows = np.arange(1, capacity + 1)
    need = np.array([counts[x] for x in rows.tolist()], float)
    basis: list[tuple[int, ...] | int] = [(x,) * (capacity // x) for x in rows.tolist()]
    cost = np.ones(capacity)
    inverse = np.diag(1.0 / (capacity // rows))
    use = inverse @ need
    for _ in range(100 * capacity):
        prices = cost @ inverse
        worth, enters = best_pattern(prices)
        gain, fee = worth - 1, 1.0
        parts = prices[half:] - prices[half - 1] - np.concatenate([prices[:half]])[:capacity - half] - CUT_COST
        if parts.max(initial=-1) > max(gain, GAP):
            enters, gain, fee = half + 1 + int(parts.argmax()), float(parts.max()), CUT_COST
        if gain <= GAP:
            break
        column = np.zeros(capacity)
        if isinstance(enters, int):
            column[[enters - 1]] += 1
            column[[half - 1]] -= 1
            column[[enters - half - 1]] -= 1
        else:
            for x, n in Counter(enters).items():
                column[x - 1] = n
        step = inverse @ column
        able = step > 1e-9
        if not able.any():
            break
        ratio = np.where(able, use / np.where(able, step, 1), np.inf)
        leaves = int(ratio.argmin())
        row = inverse[leaves] / step[leaves]
        amount = ratio[leaves]
        inverse -= np.outer(step, row)
        inverse[leaves] = row
        use = np.maximum(use - step * amount, 0)
        use[leaves], basis[leaves], cost[leaves] = amount, enters, fee
    found: Counter = Counter()
    for x, n in zip(basis, use.tolist()):
        found[x] += n
    return dict(found)


def fill(left: Counter, capacity: int) -> Counter:
    """Pack single pieces, longest first, each sequence closed by the longest that fit."""
    out: Counter = Counter()
    left = +left
    while left:
        room, pattern = capacity, []
        while fitting := [x for x in left if x <= room]:
            x = max(fitting)
            pattern.append(x)
            room -= x
            left[x] -= 1
            if not left[x]:
                del left[x]
        out[tuple(pattern)] += 1
    return out


def plan_packing(histogram: dict[int, int], capacity: int) -> Plan:
    """Whole numbers of cuts and sequences that hold exactly the histogram's pieces:
    the program's numbers rounded down, then the few pieces left over, of which long
    ones are cut in two. Lengths run from 1 to ``capacity``, which is even."""
    left, half = Counter(histogram), capacity // 2
    if not left:
        return Plan({}, [])
    solution = solve_patterns(left, capacity)
    cuts: Counter = Counter()

    def cut(length: int, times: int) -> None:
        cuts[length] += times
        left[length] -= times
        left[half] += times
        left[length - half] += times

    for length, n in solution.items():
        if isinstance(length, int) and n > 0:
            cut(length, min(int(n), left[length]))
    used: Counter = Counter()
    for pattern, n in solution.items():
        if isinstance(pattern, tuple):
            pieces = Counter(pattern)
            times = min(int(n + 1e-6), min(left[x] // k for x, k in pieces.items()))
            if times > 0:
                used[pattern] += times
                for x, k in pieces.items():
                    left[x] -= k * times
    for length in [x for x, n in left.items() if n > 0 and half < x < capacity]:
        cut(length, left[length])
    used.update(fill(left, capacity))
    return Plan(+cuts, sorted(used.items()))


def _sources(histogram: dict[int, int], plan: Plan, capacity: int) -> Iterator[tuple[int, int, int, int]]:
    """For each length: how many rests are cut, and the ranks from which their first
    and second parts stand among the pieces of their own lengths."""
    half, ranks = capacity // 2, Counter(histogram)
    ranks.subtract(plan.cuts)
    for length in sorted(histogram):
        n = plan.cuts.get(length, 0)
        first = ranks[half]
        ranks[half] += n
        second = ranks[length - half]
        ranks[length - half] += n
        yield length, n, first, second


def _places(plan: Plan) -> Iterator[tuple[int, int, int, int, int]]:
    """For each length and pattern: the ranks that it takes (first, end), its first
    sequence, and how many pieces of the length each sequence takes."""
    ranks: Counter = Counter()
    sequence = 0
    for pattern, times in plan.patterns:
        for length, each in sorted(Counter(pattern).items()):
            first = ranks[length]
            ranks[length] += each * times
            yield length, first, ranks[length], sequence, each
        sequence += times


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """One row per document: ``doc_id``, ``doc_tokens``, the CRC-32 of the ids of each
    full piece (``full``) and of the rest (``rest``): whole, its first half sequence,
    and what follows that."""
    ship_package(docs.sparkSession)
    half = capacity // 2

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slabs(batches, "text"):
            ids, ends = encoder(tokenizer).encode(batch.column("text"))
            raw, close = ids.astype("<u4", copy=False).tobytes(), int(end_id).to_bytes(4, "little")
            full, rest, n = [], [], []
            for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()):
                text = raw[4 * a:4 * b] + close
                n.append(b - a + 1)
                at = 4 * (n[-1] // capacity * capacity)
                full.append([zlib.crc32(text[i:i + 4 * capacity]) for i in range(0, at, 4 * capacity)])
                rest.append([zlib.crc32(x) for x in (text[at:], text[at:at + 4 * half], text[at + 4 * half:])])
            sums = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(full, sums), pa.array(rest, sums)],
                names=["doc_id", "doc_tokens", "full", "rest"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, doc_tokens long, full array<long>, rest array<long>")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 0, step: int = 8) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    Returns a row per piece: ``doc_id``, ``start`` (the document's ids before it),
    ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset`` within
    the sequence. A document's ids end with ``end_id``; a null or empty text has that
    id alone. Documents with equal keys are packed as documents of their own. Empty
    input gives no rows. Other columns of ``docs`` are not used. Patterns count
    lengths in steps of ``step`` tokens, rounded up; ``capacity`` is an even number
    of steps.
    """
    spark = docs.sparkSession
    steps, half = capacity // step, capacity // 2
    # Ranks are counted within many small groups of documents and then put together,
    # so no length and no key, however frequent, is ranked in one task.
    groups = 16 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cut = stored(
        cut_documents(docs, tokenizer, capacity, end_id)
        .withColumn("tail", F.col("doc_tokens") % capacity)
        .withColumn("steps", F.ceil(F.col("tail") / step))
        .withColumn("group", F.pmod(F.xxhash64("doc_id", "doc_tokens", "rest"), F.lit(groups)))
    )
    rests, full = cut.where("tail > 0"), cut.where("size(full) > 0").withColumn("steps", F.lit(0).cast("long"))
    histogram = {r["steps"]: r["n"] for r in rests.groupBy("steps").agg(F.count("*").alias("n")).collect()}
    plan = plan_packing(histogram, steps)
    order = ["doc_id", "doc_tokens", "rest"]

    def ranked(rows: DataFrame, count: F.Column) -> DataFrame:
        """``rank``: the sum of ``count`` over the rows of the same length before each row."""
        before = Window.partitionBy("steps").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
        sums = rows.groupBy("steps", "group").agg(F.sum(count).alias("n"))
        sums = sums.select("steps", "group", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
        own = Window.partitionBy("group", "steps").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
        return (
            rows.withColumn("own", F.sum(count).over(own) - count).join(sums, ["steps", "group"])
            .withColumn("rank", F.col("own") + F.col("before"))
        )

    # Both tables have at most a few rows for each length below the capacity.
    sources = spark.createDataFrame(list(_sources(histogram, plan, steps)), "steps long, cuts long, first long, second long")
    places = spark.createDataFrame(list(_places(plan)), "steps long, from long, to long, sequence long, each long")

    def piece(start: F.Column, length: F.Column, rank: F.Column, i: int) -> F.Column:
        return F.struct(start.alias("start"), length.alias("length"), rank.alias("rank"), F.col("rest")[i].alias("ids_crc32"))

    tail, rank = F.col("tail"), F.col("rank")
    begin = F.col("doc_tokens") - tail
    pieces = (
        ranked(rests, F.lit(1)).join(F.broadcast(sources), "steps")
        .select("doc_id", "doc_tokens", F.explode(
            F.when(rank >= F.col("cuts"), F.array(piece(begin, tail, rank - F.col("cuts"), 0)))
            .otherwise(F.array(
                piece(begin, F.lit(half).cast("long"), rank + F.col("first"), 1),
                piece(begin + half, tail - half, rank + F.col("second"), 2),
            ))
        ).alias("piece"))
        .select("doc_id", "doc_tokens", "piece.*")
        .withColumn("steps", F.ceil(F.col("length") / step))
    )
    within = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "rank").rowsBetween(Window.unboundedPreceding, 0)
    shared = (
        pieces.join(F.broadcast(places), "steps").where("rank >= from and rank < to")
        .withColumn("sequence_id", F.expr("sequence + (rank - from) div each"))
        .withColumn("offset", F.sum("length").over(within) - F.col("length"))
    )
    alone = (
        ranked(full, F.size("full"))
        .select("doc_id", "doc_tokens", "rank", F.posexplode("full").alias("i", "ids_crc32"))
        .select("doc_id", (F.col("i") * F.lit(capacity).cast("long")).alias("start"), F.lit(capacity).cast("long").alias("length"),
                "ids_crc32", "doc_tokens", (F.lit(sum(n for _, n in plan.patterns)) + rank + F.col("i")).alias("sequence_id"),
                F.lit(0).cast("long").alias("offset"))
    )
    return shared.select(*alone.columns).unionByName(alone)
