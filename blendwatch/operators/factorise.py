"""Fitting pattern models: NMF over every tenant at once, model selection and
run stability.

A *fit* is one (group, k, start) triple, where a group is a tenant or a part
of one (a half, a time window). All requested fits run in one plan:

* Groups whose matrix is proven small (rows x features under ``local_cells``,
  checked by counting first) are fitted to completion inside
  ``groupBy(...).applyInArrow``: a task has the matrix of one group in memory.
* Larger groups are never gathered into one task. Their rows stay
  partitioned, as packed blocks kept in memory; each iteration is one pass in
  which every task solves the
  weights of its own rows for the current patterns and emits only the sums
  W'W, W'X and the squared residual per fit. Spark adds those model-sized
  sums, and the new patterns are solved from them. All large fits share each
  pass over the rows.

Both paths run the same alternating-NNLS update (``AnlsState``), so they
agree to rounding. The deterministic NNDSVDa start ignores the seed, so fits
that differ only in seed are computed once and shared.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blendwatch.functions.linalg import (
    AnlsState,
    cosine_matrix,
    eigen_components,
    fit_nmf,
    left_vector_parts,
    match_patterns,
    nndsvda_from_parts,
    random_start,
    w_step,
)
from blendwatch.session import cut_lineage, fit_partitions, ship_package

# Groups with at most this many matrix cells (rows x features) are fitted in
# one task; 24M doubles are 192 MB, of which a task holds two copies while it reads
# them and one during the fits.
LOCAL_CELLS = 24_000_000
# Rows of a group that travel and are solved together.
BLOCK_ROWS = 16_384
# Rows of all groups that a task holds while it packs them.
WAITING_ROWS = 8 * BLOCK_ROWS
# Tasks for each core among which the fits of small groups are dealt out.
TASKS_PER_CORE = 2
MAX_ITER = 500
TOL = 1e-4
K_MIN, K_MAX = 2, 8
SWEEP_RUNS = 5
BEST_RUNS = 10
ELBOW_FRACTION = 0.20
MIN_STABILITY = 0.7


def _fit_schema(matrix: DataFrame, keys) -> T.StructType:
    return T.StructType(
        [matrix.schema[c] for c in keys]
        + [
            T.StructField("k", T.IntegerType()),
            T.StructField("init", T.StringType()),
            T.StructField("fit_seed", T.LongType()),
            T.StructField("pattern_idx", T.IntegerType()),
            T.StructField("loadings", T.ArrayType(T.DoubleType())),
            T.StructField("error", T.DoubleType()),
            T.StructField("n_iter", T.IntegerType()),
            T.StructField("n_rows", T.LongType()),
            T.StructField("x_sq", T.DoubleType()),
        ]
    )


_FIT_FIELDS = [
    pa.field("k", pa.int32()), pa.field("init", pa.string()), pa.field("fit_seed", pa.int64()), pa.field("pattern_idx", pa.int32()),
    pa.field("loadings", pa.list_(pa.float64())), pa.field("error", pa.float64()), pa.field("n_iter", pa.int32()),
    pa.field("n_rows", pa.int64()), pa.field("x_sq", pa.float64()),
]


def _fit_rows(key_values: dict, k, init, seed, H, err, n_iter, n_rows, x_sq):
    return [
        {**key_values, "k": int(k), "init": init, "fit_seed": int(seed), "pattern_idx": i,
         "loadings": [float(v) for v in H[i]], "error": float(err), "n_iter": int(n_iter),
         "n_rows": int(n_rows), "x_sq": float(x_sq)}
        for i in range(H.shape[0])
    ]


def _packer(keys):
    """For ``mapInArrow``: rows (keys, features) as blocks of doubles (keys, d, x) with up
    to about ``BLOCK_ROWS`` rows of one group. If the rows have a ``customer_id``, blocks
    list them as ``ids``. However many groups there are, at most about ``WAITING_ROWS``
    rows wait for their block to fill."""
    def pack(batches):
        waiting: dict = {}
        counts: dict = {}

        def block(group):
            del counts[group]
            parts, ids = zip(*waiting.pop(group))
            X = np.concatenate(parts)
            row = [pa.array([v], t) for v, t in zip((*group, X.shape[1], X.tobytes()), kinds)]
            if ids[0] is not None:
                row.append(pa.ListArray.from_arrays(pa.array([0, len(X)], pa.int32()), pa.concat_arrays(ids)))
            return pa.RecordBatch.from_arrays(row, names=[*keys, "d", "x", "ids"][:len(row)])

        for batch in batches:
            kinds = [batch.schema.field(c).type for c in keys] + [pa.int32(), pa.binary()]
            code = np.zeros(len(batch), dtype=np.int64)
            for c in keys:
                values = batch.column(c).dictionary_encode()
                code = code * len(values.dictionary) + values.indices.to_numpy()
            for one in np.unique(code):
                mine = code == one
                group = tuple(batch.column(c)[int(mine.argmax())].as_py() for c in keys)
                rows = batch.column("features").filter(pa.array(mine))
                X = rows.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(rows), -1)
                ids = batch.column("customer_id").filter(pa.array(mine)) if "customer_id" in batch.schema.names else None
                waiting.setdefault(group, []).append((X, ids))
                counts[group] = counts.get(group, 0) + len(X)
                if counts[group] >= BLOCK_ROWS:
                    yield block(group)
            while sum(counts.values()) > WAITING_ROWS:
                yield block(max(counts, key=counts.get))
        for group in list(waiting):
            yield block(group)

    return pack


def _unpacked(blocks: pa.Table) -> np.ndarray:
    """The rows of one group's blocks as a matrix, in the order of their customers. Beside
    the blocks, only the matrix itself takes memory."""
    order = pc.sort_indices(pc.list_flatten(blocks.column("ids"))).to_numpy()
    place = np.empty(len(order), dtype=np.int64)
    place[order] = np.arange(len(order))
    X, at = np.empty((len(order), blocks.column("d")[0].as_py())), 0
    for x in blocks.column("x"):
        rows = np.frombuffer(x.as_buffer()).reshape(-1, X.shape[1])
        X[place[at:at + len(rows)]] = rows
        at += len(rows)
    return X


def _local_fits(matrix: DataFrame, sizes: DataFrame, specs: DataFrame, keys, max_iter, tol) -> DataFrame:
    """Run the fits of ``specs`` (keys, k, init, fit_seed) on groups that fit one task.

    Rows travel as packed blocks, once for all fits of their group. Only a group with a
    large share of all cells (``sizes``: keys, _n, _d) has its fits dealt out to several
    tasks, each with the rows. A fit that breaks gives no row, so that other fits and
    groups go on."""
    schema = _fit_schema(matrix, keys)
    spark = matrix.sparkSession
    partitions = fit_partitions(spark)
    cells = F.col("_n") * F.col("_d")
    total = sizes.agg(F.sum(cells)).first()[0] or 1
    slots = TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    shares = sizes.join(specs.groupBy(*keys).agg(F.count(F.lit(1)).alias("fits")), keys).select(
        *keys, F.greatest(F.lit(1), F.least("fits", F.ceil(cells * slots / F.lit(total)))).cast("int").alias("tasks")
    )
    order = Window.partitionBy(*keys).orderBy("k", "init", "fit_seed")
    dealt = specs.join(shares, keys).withColumn("task", F.row_number().over(order) % F.col("tasks")).groupBy(*keys, "task").agg(
        F.sort_array(F.collect_list(F.struct("k", "init", "fit_seed"))).alias("fits"))
    packed = ", ".join([f"{c} {matrix.schema[c].dataType.simpleString()}" for c in keys]
                       + ["d int", "x binary", f"ids array<{matrix.schema['customer_id'].dataType.simpleString()}>"])
    blocks = matrix.join(F.broadcast(sizes.select(*keys)), keys, "left_semi").select(
        *keys, "customer_id", "features").mapInArrow(_packer(keys), packed)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = pa.Table.from_batches(batches)
        group = {c: blocks.column(c)[0].as_py() for c in keys}
        fits = blocks.column("fits")[0].as_py()
        kinds = pa.schema([blocks.schema.field(c) for c in keys] + _FIT_FIELDS)
        X = _unpacked(blocks)
        del blocks  # the fits need only the matrix
        x_sq = float(np.vdot(X, X))
        out = []
        for k, init, seed in (f.values() for f in fits):
            try:
                H, err, n_iter = fit_nmf(X, k, init, seed, max_iter, tol)
            except (ArithmeticError, ValueError):  # numpy's LinAlgError is a ValueError
                logging.getLogger(__name__).exception("fit failed for %s, k=%d", list(group.values()), k)
                continue
            out += _fit_rows(group, k, init, seed, H, err, n_iter, X.shape[0], x_sq)
        yield pa.RecordBatch.from_pylist(out, kinds)

    by = [*keys, "task"]
    return blocks.join(F.broadcast(dealt), keys).repartition(partitions, *by).groupBy(*by).applyInArrow(fit, schema)


def _summed(blocks: DataFrame, gids, stats) -> dict[int, np.ndarray | None]:
    """One pass over the packed rows of the groups ``gids``. ``stats(gid, X)`` gives an array
    for each id it has something to say about; their sums over all rows come back by id.
    An id whose numbers break in any task has None.

    A task adds up its own blocks and sends one array per id; only sums reach the driver."""
    schema = "id int, stats array<double>"

    def measure(batches):
        sums: dict = {}
        for batch in batches:
            for gid, d, x in zip(*(batch.column(c) for c in ("gid", "d", "x"))):
                for key, found in stats(gid.as_py(), np.frombuffer(x.as_buffer()).reshape(-1, d.as_py())):
                    before = sums.get(key, 0.0)
                    sums[key] = None if found is None or before is None else before + found
        yield pa.RecordBatch.from_pydict(
            {"id": pa.array(list(sums), pa.int32()), "stats": pa.array(list(sums.values()), pa.list_(pa.float64()))})

    def add(table: pa.Table) -> pa.Table:
        parts = table.column("stats").to_pylist()
        total = None if None in parts else np.sum(np.array(parts), axis=0)
        return pa.table({"id": table.column("id")[:1], "stats": pa.array([total], pa.list_(pa.float64()))})

    sums = blocks.where(F.col("gid").isin(*gids)).mapInArrow(measure, schema).groupBy("id").applyInArrow(add, schema)
    return {r["id"]: None if r["stats"] is None else np.array(r["stats"]) for r in sums.collect()}


def _w_statistics(X, H):
    """What one pass says about patterns ``H``: squared residual, W'W and W'X, end to end."""
    try:
        _W, r2, WtW, WtX = w_step(X, H)
    except (ArithmeticError, ValueError):  # numpy's LinAlgError is a ValueError
        return None
    return np.concatenate([[r2], WtW.ravel(), WtX.ravel()])


def _distributed_fits(matrix: DataFrame, groups: list[dict], fits: list[dict], keys, max_iter, tol) -> list[dict]:
    """Row-partitioned ANLS for large groups. ``groups`` lists their key values, ``fits``
    dicts with key values, k, init and fit_seed. Returns fit rows.

    The rows are packed into blocks once and kept for the loop, in memory as far as it
    goes; each pass reads only the blocks of groups that still have a fit running. A fit
    whose numbers break gives no row, so that other fits and groups go on."""
    spark = matrix.sparkSession
    sc = spark.sparkContext
    ship_package(spark)
    gid_of = {tuple(g[c] for c in keys): i for i, g in enumerate(groups)}
    numbers = spark.createDataFrame([(*key, i) for key, i in gid_of.items()],
                                    T.StructType([matrix.schema[c] for c in keys] + [T.StructField("gid", T.IntegerType())]))
    blocks = matrix.join(F.broadcast(numbers), list(keys)).select("gid", "features").mapInArrow(_packer(["gid"]), "gid int, d int, x binary")
    blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _fit_blocks(sc, blocks, gid_of, fits, keys, max_iter, tol)
    finally:
        blocks.unpersist()


def _fit_blocks(sc, blocks: DataFrame, gid_of: dict, fits: list[dict], keys, max_iter, tol) -> list[dict]:
    log = logging.getLogger(__name__)

    def moments(gid, X):
        yield gid, np.concatenate([(X.T @ X).ravel(), [X.sum(), X.shape[0], (X * X).sum()]])

    info = {}
    for gid, v in _summed(blocks, gid_of.values(), moments).items():
        if v is None or not np.isfinite(v).all():
            log.error("group %s has values that are not finite numbers", gid)
            continue
        d = int(round(np.sqrt(len(v) - 3)))
        S, V = eigen_components(v[:d * d].reshape(d, d), d)
        info[gid] = {"d": d, "x_sum": v[-3], "n": int(round(v[-2])), "x_sq": v[-1], "S": S, "V": V}

    # NNDSVDa needs the norms of the positive and negative parts of the left vectors.
    if info and any(f["init"] != "random" for f in fits):
        axes = sc.broadcast({gid: (g["S"], g["V"]) for gid, g in info.items()})

        def parts(gid, X):
            S, V = axes.value[gid]
            yield gid, np.concatenate(left_vector_parts(X, V, S)) ** 2

        for gid, v in _summed(blocks, info, parts).items():
            info[gid]["up"], info[gid]["un"] = np.sqrt(v).reshape(2, -1)

    def start(f, g):
        k, d = int(f["k"]), g["d"]
        if f["init"] == "random":
            return random_start(g["x_sum"], g["n"], d, k, f["fit_seed"])
        wider = max(0, k - d)
        S, up, un = (np.pad(g[x], (0, wider))[:k] for x in ("S", "up", "un"))
        return nndsvda_from_parts(S, np.pad(g["V"], ((0, 0), (0, wider)))[:, :k], up, un, g["x_sum"] / max(1, g["n"] * d))

    states = {}
    for fid, f in enumerate(fits):
        gid = gid_of[tuple(f[c] for c in keys)]
        if gid in info:
            g = info[gid]
            states[fid] = gid, AnlsState(start(f, g), g["x_sum"] / max(1, g["n"] * g["d"]), max_iter, tol)

    while live := {fid: (gid, st) for fid, (gid, st) in states.items() if not st.done}:
        patterns: dict = {}
        for fid, (gid, st) in live.items():
            patterns.setdefault(gid, []).append((fid, st.H))
        sent = sc.broadcast(patterns)

        def iteration(gid, X):
            for fid, H in sent.value[gid]:
                yield fid, _w_statistics(X, H)

        sums = _summed(blocks, patterns, iteration)
        sent.unpersist()
        for fid, (_gid, st) in live.items():
            v, (k, d) = sums[fid], st.H.shape
            try:
                if v is None or not np.isfinite(v).all():
                    raise ArithmeticError("the pass over the rows gave no finite numbers")
                st.advance(v[0], v[1:1 + k * k].reshape(k, k), v[1 + k * k:].reshape(k, d))
            except (ArithmeticError, ValueError):
                log.exception("fit failed for %s", fits[fid])
                del states[fid]

    out = []
    for fid, (gid, st) in states.items():
        f, g = fits[fid], info[gid]
        H, err, n_iter = st.result()
        out.extend(_fit_rows({c: f[c] for c in keys}, f["k"], f["init"], f["fit_seed"], H, err, n_iter, g["n"], g["x_sq"]))
    return out


def fit_many(matrix: DataFrame, specs: DataFrame, keys=("tenant_id",), max_iter: int = MAX_ITER, tol: float = TOL,
             local_cells: int = LOCAL_CELLS) -> DataFrame:
    """Run every fit requested in ``specs`` (keys + k, run, seed, init) on
    ``matrix`` (keys + customer_id + features). Returns one row per spec and
    pattern: keys, k, run, seed, init, pattern_idx, loadings (unit length),
    error, n_iter, converged, n_rows, x_sq (sum of squares of X)."""
    keys = list(keys)
    ship_package(matrix.sparkSession)
    specs = specs.withColumn(
        "fit_seed", F.when(F.col("init") == "random", F.col("seed")).otherwise(F.lit(0)).cast("long")
    )
    unique = specs.select(*keys, F.col("k").cast("int").alias("k"), "init", "fit_seed").distinct()
    sizes = matrix.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.max(F.size("features")).alias("_d")
    ).withColumn("_local", F.col("_n") * F.col("_d") <= F.lit(local_cells))
    sizes = cut_lineage(sizes)
    fitted = _local_fits(matrix.select(*keys, "customer_id", "features"), sizes.where("_local"), unique, keys, max_iter, tol)

    big_keys = sizes.where("NOT _local").select(*keys)
    big_groups = [r.asDict() for r in big_keys.collect()]
    if big_groups:
        big_specs = [r.asDict() for r in unique.join(big_keys, keys, "left_semi").collect()]
        dist = _distributed_fits(matrix, big_groups, big_specs, keys, max_iter, tol)
        schema = _fit_schema(matrix, keys)
        fitted = fitted.unionByName(matrix.sparkSession.createDataFrame(dist, schema))
    fitted = cut_lineage(fitted)
    out = specs.join(fitted, keys + ["k", "init", "fit_seed"])
    return out.withColumn("converged", F.col("n_iter") < F.lit(max_iter)).drop("fit_seed")


def run_specs(groups: DataFrame, keys, k_col, runs: int, seed_mult: int, seed_add: int = 0, init: str = "nndsvda") -> DataFrame:
    """Fit requests: each group row x runs 0..runs-1, seed = seed_mult*run + seed_add."""
    return groups.select(*keys, F.col(k_col).cast("int").alias("k")).withColumn(
        "run", F.explode(F.sequence(F.lit(0), F.lit(runs - 1)))
    ).withColumn("seed", (F.col("run") * seed_mult + seed_add).cast("long")).withColumn("init", F.lit(init))


def nmf_fit(matrix: DataFrame, k: int = 3, seed: int = 0, init: str = "nndsvda", keys=("tenant_id",), **kw) -> DataFrame:
    """One factorisation per group at rank ``k``."""
    keys = list(keys)
    groups = matrix.select(*keys).distinct().withColumn("k", F.lit(k))
    specs = groups.withColumn("run", F.lit(0)).withColumn("seed", F.lit(seed).cast("long")).withColumn("init", F.lit(init))
    fits = fit_many(matrix, specs, keys, **kw)
    return fits.select(*keys, "pattern_idx", "loadings", "error", "n_iter", "converged")


def best_of_runs(fits: DataFrame, keys) -> DataFrame:
    """Keep the lowest-error run per group and k (earliest run on ties)."""
    keys = list(keys)
    per_run = fits.groupBy(*keys, "k", "run").agg(F.first("error").alias("error"))
    best = per_run.groupBy(*keys, "k").agg(F.min_by("run", F.struct(F.round("error", 12), "run")).alias("run"))
    return fits.join(best, keys + ["k", "run"], "left_semi")


def nmf_best_run(matrix: DataFrame, k, n_runs: int = BEST_RUNS, keys=("tenant_id",), **kw) -> DataFrame:
    """Several seeded fits (seed 42*i) per group; the lowest error is kept.
    ``k`` is an int or a DataFrame of keys + k."""
    keys = list(keys)
    groups = matrix.select(*keys).distinct()
    groups = groups.withColumn("k", F.lit(k)) if isinstance(k, int) else groups.join(k.select(*keys, "k"), keys)
    fits = fit_many(matrix, run_specs(groups, keys, "k", n_runs, 42), keys, **kw)
    return best_of_runs(fits, keys)


def stability_of(fits: DataFrame, keys) -> DataFrame:
    """Per group and k: for every pair of runs, the mean cosine of patterns
    under the one-to-one matching with the largest total cosine; stability is
    the mean over pairs (1 with fewer than two runs). Each task holds only the
    runs' patterns (n_runs x k rows)."""
    keys = list(keys)
    schema = T.StructType(
        [fits.schema[c] for c in keys]
        + [
            T.StructField("k", T.IntegerType()),
            T.StructField("n_runs", T.IntegerType()),
            T.StructField("n_pairs", T.IntegerType()),
            T.StructField("stability", T.DoubleType()),
            T.StructField("pair_scores", T.ArrayType(T.DoubleType())),
        ]
    )

    def pairs(pdf: pd.DataFrame) -> pd.DataFrame:
        first = pdf.iloc[0]
        runs = {}
        for run, g in pdf.sort_values(["run", "pattern_idx"]).groupby("run"):
            runs[int(run)] = np.vstack([np.asarray(v, dtype=float) for v in g["loadings"].values])
        order = sorted(runs)
        scores = []
        for i, a in enumerate(order):
            for b in order[i + 1:]:
                sim = np.round(cosine_matrix(runs[a], runs[b]), 12)
                match = match_patterns(sim)
                vals = [sim[r, c] for r, c in enumerate(match) if c >= 0]
                scores.append(float(np.mean(vals)) if vals else 0.0)
        stab = float(np.mean(scores)) if scores else 1.0
        row = {c: first[c] for c in keys}
        row.update({"k": int(first["k"]), "n_runs": len(order), "n_pairs": len(scores), "stability": stab,
                    "pair_scores": scores})
        return pd.DataFrame([row], columns=[f.name for f in schema.fields])

    sel = fits.select(*keys, "k", "run", "pattern_idx", "loadings")
    return sel.repartition(fit_partitions(fits.sparkSession), *keys, "k").groupBy(*keys, "k").applyInPandas(pairs, schema)


def k_ranges(matrix: DataFrame, keys, k_min: int = K_MIN, k_max: int = K_MAX) -> DataFrame:
    """Candidate ranks per group: k_min .. min(k_max, n - 1, d - 1)."""
    sizes = matrix.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.max(F.size("features")).alias("d"))
    hi = F.least(F.lit(k_max), F.col("n") - 1, F.col("d") - 1)
    return sizes.where(hi >= k_min).select(*keys, F.explode(F.sequence(F.lit(k_min), hi.cast("int"))).alias("k"))


def sweep_fits(matrix: DataFrame, keys=("tenant_id",), k_min: int = K_MIN, k_max: int = K_MAX,
               n_runs: int = SWEEP_RUNS, **kw) -> DataFrame:
    """Every (group, candidate k, run) fit of the sweep (seeds 42 * run)."""
    keys = list(keys)
    return fit_many(matrix, run_specs(k_ranges(matrix, keys, k_min, k_max), keys, "k", n_runs, 42), keys, **kw)


def k_sweep(matrix: DataFrame, keys=("tenant_id",), k_min: int = K_MIN, k_max: int = K_MAX, n_runs: int = SWEEP_RUNS,
            **kw) -> DataFrame:
    """Per group and candidate k: mean and population spread of the error over
    ``n_runs`` fits, their stability, and the relative error drop from the
    previous k."""
    keys = list(keys)
    fits = sweep_fits(matrix, keys, k_min, k_max, n_runs, **kw)
    per_run = fits.groupBy(*keys, "k", "run").agg(F.first("error").alias("error"))
    errs = per_run.groupBy(*keys, "k").agg(F.avg("error").alias("mean_error"), F.stddev_pop("error").alias("std_error"))
    stab = stability_of(fits, keys).select(*keys, "k", "stability")
    return with_drop_rate(errs.join(stab, keys + ["k"]), keys)


def with_drop_rate(curve: DataFrame, keys) -> DataFrame:
    """drop_rate = (previous error - error) / previous error over consecutive
    k; 0 for the first k or when the previous error is 0."""
    w = Window.partitionBy(*keys).orderBy("k")
    prev = F.lag("mean_error").over(w)
    return curve.withColumn(
        "drop_rate", F.when(prev.isNull() | (prev == 0), F.lit(0.0)).otherwise((prev - F.col("mean_error")) / prev)
    )


def select_k(sweep: DataFrame, groups: DataFrame, keys=("tenant_id",), k_min: int = K_MIN,
             fraction: float = ELBOW_FRACTION, min_stability: float = MIN_STABILITY) -> DataFrame:
    """Elbow rule per group: threshold = ``fraction`` x the largest drop (the
    first k's placeholder excluded); choose the k just before the first k
    whose drop is strictly below it, else the largest k. An empty sweep gives
    ``k_min`` with stability 0."""
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy("k")
    wall = Window.partitionBy(*keys)
    s = sweep.withColumn("_pos", F.row_number().over(w)).withColumn("_prev_k", F.lag("k").over(w))
    s = s.withColumn("_max_drop", F.max(F.when(F.col("_pos") > 1, F.col("drop_rate"))).over(wall))
    s = s.withColumn("threshold", F.lit(fraction) * F.col("_max_drop"))
    below = (F.col("_pos") > 1) & (F.round("drop_rate", 12) < F.round("threshold", 12))
    s = s.withColumn("_cand", F.when(below, F.col("_prev_k")))
    chosen = s.groupBy(*keys).agg(
        F.coalesce(F.min_by("_cand", F.when(F.col("_cand").isNotNull(), F.col("k"))), F.max("k")).alias("optimal_k"),
        F.first("threshold", ignorenulls=True).alias("threshold"),
    )
    stab = sweep.select(*keys, F.col("k").alias("optimal_k"), "stability")
    out = groups.select(*keys).distinct().join(chosen.join(stab, keys + ["optimal_k"], "left"), keys, "left")
    return out.select(
        *keys,
        F.coalesce("optimal_k", F.lit(k_min)).cast("int").alias("optimal_k"),
        "threshold",
        F.coalesce("stability", F.lit(0.0)).alias("stability"),
        (F.coalesce("stability", F.lit(0.0)) < min_stability).alias("low_stability"),
    )
