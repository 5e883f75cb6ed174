"""Logistic regression for many groups at once, each on all of its rows.

Newton's method: every pass adds up each group's loss, gradient and curvature where its
rows lie, so a large group spreads over all tasks and only sums of the size of a model are
shuffled. Groups that have converged drop out of later passes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blendwatch.session import cut_lineage, ship_package

PASSES = 100  # far more than the 5 to 10 that a fit takes
SETTLED = 1e-10


def probability(weights: Column, x: Column) -> Column:
    """1 / (1 + exp(-(a + b.x))) for ``weights`` with a first, then b."""
    terms = F.zip_with(weights, F.concat(F.array(F.lit(1.0)), x), lambda b, v: b * v)
    return 1 / (1 + F.exp(-F.aggregate(terms, F.lit(0.0), lambda total, v: total + v)))


def row_sums(x: np.ndarray, outcome: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Loss, gradient and curvature of some rows at ``weights``, end to end."""
    x = np.c_[np.ones(len(x)), x]
    z = x @ weights
    p = 1 / (1 + np.exp(-z))
    loss = np.logaddexp(0, z).sum() - z @ outcome
    return np.r_[loss, x.T @ (p - outcome), ((x.T * (p * (1 - p))) @ x).ravel()]


def next_weights(sums: np.ndarray, at: np.ndarray, best: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray, float, bool]:
    """Where to go from ``at``, the best weights so far with their loss, and whether the
    fit has settled. A step that made things worse is halved."""
    n = len(at)
    slopes = np.r_[0.0, at[1:]]  # the intercept is not held back
    loss = sums[0] + slopes @ slopes / 2
    if loss > least + 1e-12 * abs(least):
        return (at + best) / 2, best, least, bool(np.abs(at - best).max() < SETTLED)
    curvature = sums[n + 1:].reshape(n, n) + np.diag(np.r_[0.0, np.ones(n - 1)])
    move = np.linalg.solve(curvature, sums[1:n + 1] + slopes)
    return at - move, at, loss, bool(np.abs(move).max() < SETTLED)


def fit_logistic(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``weights`` (a, then b) for every value of ``keys``, which minimise the sum of
    -ln(probability of the outcome) over its rows plus half the sum of squares of b.

    ``rows`` has ``x`` (numbers, as many in all rows of a key) and ``outcome`` (0 or 1).
    Every key must have both outcomes."""
    ship_package(rows.sparkSession)
    rows = cut_lineage(rows.select(*keys, "x", F.col("outcome").cast("double")).sortWithinPartitions(*keys))
    names = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in keys)
    share = F.avg("outcome")
    start = rows.groupBy(*keys).agg(F.concat(F.array(F.ln(share / (1 - share))), F.array_repeat(F.lit(0.0), F.first(F.size("x")))).alias("at"))
    state = cut_lineage(start.select(*keys, "at", F.col("at").alias("best"), F.lit(float("inf")).alias("least"), F.lit(False).alias("settled")))

    def add_up(batches):
        for batch in batches:
            found = [
                (*(key if isinstance(key, tuple) else (key,)), row_sums(np.vstack(g["x"]), g["outcome"].to_numpy(), g["at"].iloc[0]))
                for key, g in batch.groupby(keys, sort=False)
            ]
            if found:
                yield pd.DataFrame(found, columns=[*keys, "sums"])

    def step(batches):
        for batch in batches:
            moves = [next_weights(*x) for x in zip(batch["sums"], batch["at"], batch["best"], batch["least"])]
            if moves:
                yield pd.concat([batch[keys], pd.DataFrame(moves, columns=["at", "best", "least", "settled"])], axis=1)

    for _ in range(PASSES):
        open_fits = state.where("not settled")
        if open_fits.isEmpty():
            break
        parts = rows.join(open_fits.select(*keys, "at"), keys).mapInPandas(add_up, f"{names}, sums array<double>")
        cells = parts.select(*keys, F.posexplode("sums").alias("i", "v")).groupBy(*keys, "i").agg(F.sum("v").alias("v"))
        sums = cells.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("i", "v"))).alias("s")).select(*keys, F.col("s.v").alias("sums"))
        moved = sums.join(open_fits, keys).mapInPandas(
            step, f"{names}, at array<double>, best array<double>, least double, settled boolean")
        state = cut_lineage(state.where("settled").unionByName(moved))
    return state.select(*keys, F.col("at").alias("weights"))
