"""Scoring customers against saved pattern models, and drift between cycles.

Scoring solves, for every customer row, the non-negative weights w that best
rebuild its scaled feature vector x from the model's patterns H
(min ||x - wH||, w >= 0) and normalises w into a *blend*. The solve runs in
``mapInArrow`` over batches: rows bring their own values, the patterns of
all models are sent to each executor once, and rows of one model in a batch share
one Gram matrix.

Drift compares a customer's blend with its blend in the tenant's previous
cycle (same model, so patterns line up by index). The previous blend is found
with a window over the customer's own rows, so the shuffle is keyed by
customer and a large tenant spreads over many tasks.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blendwatch.functions.linalg import nnls_rows
from blendwatch.operators.features import clean_values, deduplicate_snapshots, resolve_cycle, scale_by, with_raw_values
from blendwatch.operators.models import active_models, model_matrices
from blendwatch.session import cut_lineage, ship_package

# Risk thresholds: mean drift plus these multiples of its sample deviation.
HIGH_STD_MULTIPLIER = 1.5
MEDIUM_STD_MULTIPLIER = 0.5
# Used when the deviation is 0 or undefined (fewer than two returning customers).
FALLBACK_HIGH = 1.0
FALLBACK_MEDIUM = 0.5

# Patterns of up to so many models are sent to the executors at once (about 10 MB at 8
# patterns of 17 features). With more models, each row brings the patterns it needs.
MODELS_SENT = 10_000

NMF_DRIFT = "NMF_DRIFT"
COLD_START = "COLD_START_BASELINE"


def model_inputs(rows: DataFrame, matrices: DataFrame, keys=("tenant_id",)) -> DataFrame:
    """Rows with a model (``matrices``: from ``model_matrices``, one for each value of
    ``keys``), with ``patterns``: the model's pattern rows end to end, and ``x``: its
    features read, cleaned and divided by the model's saved maxima (0 where the max is 0,
    never clipped, so new values may exceed 1)."""
    m = matrices.select(*keys, "model_id", "feature_names", "feature_max", F.flatten("H").alias("patterns"))
    j = with_raw_values(rows, m, names_col="feature_names", keys=keys)
    return j.withColumn("x", scale_by(clean_values(F.col("raw")), F.col("feature_max"))).drop(
        "raw", "feature_names", "feature_max"
    )


def _blend_of(W: np.ndarray, zero_mode: str) -> np.ndarray:
    s = W.sum(axis=1, keepdims=True)
    k = W.shape[1]
    with np.errstate(invalid="ignore", divide="ignore"):
        blend = np.where(s > 0, W / np.where(s > 0, s, 1.0), 0.0)
    if zero_mode == "uniform" and k > 0:
        blend[s[:, 0] <= 0] = 1.0 / k
    return blend


def sent_patterns(matrices: DataFrame, limit: int = MODELS_SENT) -> Broadcast | None:
    """Each model's pattern rows end to end by ``model_id``, or None if there are over
    ``limit`` models."""
    rows = matrices.select("model_id", F.flatten("H")).take(limit + 1)
    if len(rows) > limit:
        return None
    return matrices.sparkSession.sparkContext.broadcast({model: np.array(h) for model, h in rows})


def score_rows(rows: DataFrame, matrices: DataFrame, keep: list[str], keys=("tenant_id",), zero_mode: str = "zero",
               with_projection: bool = False) -> DataFrame:
    """Score feature rows with the model that ``matrices`` has for their ``keys``."""
    return score_vectors(model_inputs(rows, matrices, keys), keep, zero_mode, with_projection, sent_patterns(matrices))


def score_vectors(df: DataFrame, keep: list[str], zero_mode: str = "zero", with_projection: bool = False,
                  sent: Broadcast | None = None) -> DataFrame:
    """Run the NNLS solve over ``df`` (columns ``keep`` + model_id + x, and patterns unless
    they were ``sent``).

    Adds weights, blend (arrays over patterns), residual and x_sq (the
    row's sum of squares); with
    ``with_projection`` also ``proj_sq``, the squared residual of the clipped
    pseudo-inverse projection max(0, x pinv(H)) H."""
    ship_package(df.sparkSession)
    fields = [df.schema[c] for c in keep] + [
        T.StructField("model_id", T.LongType()),
        T.StructField("weights", T.ArrayType(T.DoubleType())),
        T.StructField("blend", T.ArrayType(T.DoubleType())),
        T.StructField("residual", T.DoubleType()),
        T.StructField("x_sq", T.DoubleType()),
    ]
    if with_projection:
        fields.append(T.StructField("proj_sq", T.DoubleType()))
    schema = T.StructType(fields)
    cols = keep + ["model_id", "x"] + ([] if sent else ["patterns"])

    def lists(values):
        ends = np.arange(0, values.size + 1, values.shape[1]) if values.shape[1] else np.zeros(len(values) + 1)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values.ravel())

    def solve(batches):
        for batch in batches:
            if not len(batch):
                continue
            batch = batch.take(pc.sort_indices(batch.column("model_id")))
            models, starts = np.unique(batch.column("model_id").to_numpy(), return_index=True)
            parts = []
            for mid, start, end in zip(models.tolist(), starts, [*starts[1:], len(batch)]):
                g = batch.slice(start, end - start)
                X = g.column("x").flatten().to_numpy(zero_copy_only=False).reshape(len(g), -1)
                H = sent.value[mid] if sent else g.column("patterns")[0].values.to_numpy(zero_copy_only=False)
                H = H.reshape(-1, X.shape[1])
                W = nnls_rows(X, H)
                R = X - W @ H
                out = [*(g.column(c) for c in keep), g.column("model_id"), lists(W), lists(_blend_of(W, zero_mode)),
                       pa.array(np.sqrt((R * R).sum(axis=1))), pa.array((X * X).sum(axis=1))]
                if with_projection:
                    Rp = X - np.maximum(X @ np.linalg.pinv(H), 0.0) @ H
                    out.append(pa.array((Rp * Rp).sum(axis=1)))
                parts.append(pa.RecordBatch.from_arrays(out, names=schema.names))
            yield from pa.Table.from_batches(parts).combine_chunks().to_batches()

    return df.select(*cols).mapInArrow(solve, schema)


def tenant_cycles(snapshots: DataFrame) -> DataFrame:
    """Each tenant's distinct cycles with the previous one and an ordinal."""
    cycles = snapshots.select("tenant_id", "cycle").distinct()
    w = Window.partitionBy("tenant_id").orderBy("cycle")
    return cycles.select(
        "tenant_id", "cycle",
        F.lag("cycle").over(w).alias("previous_cycle"),
        (F.row_number().over(w) - 1).alias("t"),
    )


def scored_cycles(snapshots: DataFrame, saved_models: DataFrame, model_loadings: DataFrame,
                  cycles=None, zero_mode: str = "zero", with_projection: bool = False, models: DataFrame | None = None) -> DataFrame:
    """Packed scores (tenant_id, customer_id, cycle, model_id, weights, blend,
    residual) of deduplicated snapshot rows in ``cycles`` (all when None),
    each tenant scored with its active model."""
    rows = snapshots if cycles is None else snapshots.where(F.col("cycle").isin(*cycles))
    rows = deduplicate_snapshots(rows)
    models = active_models(saved_models) if models is None else models
    return score_rows(rows, model_matrices(models, model_loadings), ["tenant_id", "customer_id", "cycle"],
                      zero_mode=zero_mode, with_projection=with_projection)


def explode_scores(packed: DataFrame, keys=("tenant_id", "customer_id")) -> DataFrame:
    """One row per customer and pattern from packed scores."""
    return packed.select(
        *keys, "model_id", "residual",
        F.posexplode(F.arrays_zip(F.col("weights").alias("weight"), F.col("blend").alias("blend"))).alias("pattern_idx", "z"),
    ).select(*keys, F.col("pattern_idx").cast("int"), "model_id", "z.weight", "z.blend", "residual")


def score_customers(snapshots: DataFrame, saved_models: DataFrame, model_loadings: DataFrame, cycle=None,
                    zero_mode: str = "zero") -> DataFrame:
    """Every customer of a cycle scored into a blend with its tenant's active model."""
    cycle = resolve_cycle(snapshots, cycle)
    packed = scored_cycles(snapshots, saved_models, model_loadings, [cycle], zero_mode)
    return explode_scores(packed)


# ---------------------------------------------------------------- drift ----

def _dot(a, b):
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def drift_between(cur, prev):
    """1 - cosine of two blends; 0 when either is a zero vector. In [0, 1]."""
    nc = F.sqrt(_dot(cur, cur))
    np_ = F.sqrt(_dot(prev, prev))
    cos = _dot(cur, prev) / (nc * np_)
    raw = F.when((nc > 0) & (np_ > 0), F.lit(1.0) - cos).otherwise(F.lit(0.0))
    return F.greatest(F.lit(0.0), F.least(F.lit(1.0), raw))


def _arg(values, pick):
    """0-based index of the first element equal to ``pick`` of the rounded array."""
    r = F.transform(values, lambda v: F.round(v, 12))
    return (F.array_position(r, pick(r)) - 1).cast("int")


def moved_indexes(cur, prev):
    delta = F.zip_with(cur, prev, lambda a, b: a - b)
    return _arg(delta, F.array_min), _arg(delta, F.array_max)


def with_previous_blend(scored: DataFrame, cycles: DataFrame, histories=("tenant_id", "customer_id")) -> DataFrame:
    """Attach the tenant's previous cycle and the customer's blend in it (NULL
    when the customer was absent then). ``histories``: what tells apart the rows that
    follow each other."""
    w = Window.partitionBy(*histories).orderBy("cycle")
    s = scored.join(cycles.select("tenant_id", "cycle", "previous_cycle"), ["tenant_id", "cycle"])
    s = s.withColumn("_pc", F.lag("cycle").over(w)).withColumn("_pb", F.lag("blend").over(w))
    has_prev = F.col("previous_cycle").isNotNull() & (F.col("_pc") == F.col("previous_cycle"))
    return s.withColumn("has_previous_state", F.coalesce(has_prev, F.lit(False))).withColumn(
        "previous_blend", F.when(F.col("has_previous_state"), F.col("_pb"))
    ).drop("_pc", "_pb")


def with_drift(scored: DataFrame, cycles: DataFrame, histories=("tenant_id", "customer_id")) -> DataFrame:
    """``with_previous_blend`` and the ``drift_score`` against it, 0 without one."""
    drift = F.when(F.col("has_previous_state"), drift_between(F.col("blend"), F.col("previous_blend"))).otherwise(F.lit(0.0))
    return with_previous_blend(scored, cycles, histories).withColumn("drift_score", drift)


def thresholds_from(drifts: DataFrame, keys) -> DataFrame:
    """High and medium thresholds per key over returning customers' drift."""
    keys = list(keys)
    agg = drifts.where("has_previous_state").groupBy(*keys).agg(
        F.avg("drift_score").alias("mu"), F.stddev_samp("drift_score").alias("sd"),
        F.count(F.lit(1)).alias("n_returning"),
    )
    ok = F.coalesce(F.round("sd", 12) > 0, F.lit(False))
    return agg.select(
        *keys,
        F.when(ok, F.col("mu") + HIGH_STD_MULTIPLIER * F.col("sd")).otherwise(F.lit(FALLBACK_HIGH)).alias("threshold_high"),
        F.when(ok, F.col("mu") + MEDIUM_STD_MULTIPLIER * F.col("sd")).otherwise(F.lit(FALLBACK_MEDIUM)).alias("threshold_medium"),
        F.col("n_returning").cast("long"),
    )


def risk_level(drift, high, medium):
    """HIGH above the high threshold, MEDIUM above the medium one, else LOW
    (equality falls to the lower level; no thresholds means LOW)."""
    return F.when(drift > high, "HIGH").when(drift > medium, "MEDIUM").otherwise("LOW")


def previous_cycles_needed(snapshots: DataFrame, cycle) -> tuple[DataFrame, list]:
    """Tenant cycles at ``cycle`` and the list of cycles to score (the cycle and
    every tenant's previous one), as literals so the scan prunes by cycle."""
    cycles = tenant_cycles(snapshots)
    at = cycles.where(F.col("cycle") == F.lit(cycle))
    needed = sorted({cycle} | {r[0] for r in at.select("previous_cycle").distinct().collect() if r[0] is not None})
    return cycles, needed


def cycle_drift_table(snapshots: DataFrame, saved_models: DataFrame, model_loadings: DataFrame, labels: DataFrame,
                      cycle=None, keep: tuple[str, ...] = ()) -> DataFrame:
    """The drift table of one cycle: every current customer of a tenant with an
    active model, with drift, risk, movement, thresholds and cold-start flags.
    A tenant without a previous cycle has no thresholds. ``keep`` names columns of the
    scores to add, as ``residual``."""
    cycle = resolve_cycle(snapshots, cycle)
    cycles, needed = previous_cycles_needed(snapshots, cycle)
    # Drift feeds both the thresholds and the rows they grade: keep it once rather
    # than solving and comparing every customer twice.
    scored = scored_cycles(snapshots, saved_models, model_loadings, needed).select(
        "tenant_id", "customer_id", "cycle", "model_id", "blend", *keep)
    d = cut_lineage(with_drift(scored, cycles).where(F.col("cycle") == F.lit(cycle)))
    th = thresholds_from(d, ["tenant_id"])
    d = d.join(th, "tenant_id", "left")
    frm, tow = moved_indexes(F.col("blend"), F.col("previous_blend"))
    d = d.withColumn("_from", frm).withColumn("_to", tow)
    lab = labels.select("model_id", "pattern_idx", "label")
    d = d.join(lab.withColumnRenamed("pattern_idx", "_from").withColumnRenamed("label", "from_label"), ["model_id", "_from"], "left")
    d = d.join(lab.withColumnRenamed("pattern_idx", "_to").withColumnRenamed("label", "to_label"), ["model_id", "_to"], "left")
    no_prev_cycle = F.col("previous_cycle").isNull()

    def threshold(column, fallback):
        return F.when(~no_prev_cycle, F.coalesce(column, F.lit(fallback))).alias(column)

    def movement(lab_col):
        return (
            F.when(F.col("has_previous_state"), F.col(lab_col))
            .when(no_prev_cycle, F.lit("N/A"))
            .otherwise(F.lit("N/A (new customer)"))
        )

    return d.select(
        "tenant_id", "customer_id", "cycle", "model_id", "blend",
        "drift_score",
        risk_level(F.col("drift_score"), F.col("threshold_high"), F.col("threshold_medium")).alias("risk_level"),
        movement("from_label").alias("pattern_moved_from"),
        movement("to_label").alias("pattern_moved_toward"),
        F.col("_to").alias("toward_idx"),
        threshold("threshold_high", FALLBACK_HIGH), threshold("threshold_medium", FALLBACK_MEDIUM),
        "has_previous_state",
        (~F.col("has_previous_state")).alias("is_cold_start"),
        F.when(F.col("has_previous_state"), F.lit(NMF_DRIFT)).otherwise(F.lit(COLD_START)).alias("scoring_mode"),
        "n_returning", *keep,
    )


def drift_history(snapshots: DataFrame, saved_models: DataFrame, model_loadings: DataFrame) -> DataFrame:
    """Blend and drift of every customer at every cycle but each tenant's first, against
    the tenant's previous cycle, with risk thresholds per tenant and cycle."""
    cycles = tenant_cycles(snapshots)
    scored = cut_lineage(scored_cycles(snapshots, saved_models, model_loadings, None))
    d = with_drift(scored, cycles).where(F.col("previous_cycle").isNotNull())
    th = thresholds_from(d, ["tenant_id", "cycle"])
    d = d.join(th, ["tenant_id", "cycle"], "left")
    return d.select(
        "tenant_id", "customer_id", "cycle", "previous_cycle", "drift_score", "has_previous_state",
        risk_level(F.col("drift_score"), F.col("threshold_high"), F.col("threshold_medium")).alias("risk_level"),
        "model_id", "blend",
    )


def backfill_drift(snapshots: DataFrame, saved_models: DataFrame, model_loadings: DataFrame) -> DataFrame:
    """``drift_history`` without the blends."""
    return drift_history(snapshots, saved_models, model_loadings).drop("model_id", "blend")


def pattern_trajectory(snapshots: DataFrame, saved_models: DataFrame, model_loadings: DataFrame,
                       slope_threshold: float = 0.01) -> DataFrame:
    """Least-squares slope of each customer's blend per pattern against the
    cycle's ordinal among the tenant's cycles; trend by the slope."""
    cycles = tenant_cycles(snapshots)
    many = cycles.groupBy("tenant_id").agg(F.count(F.lit(1)).alias("nc")).where(F.col("nc") >= 2)
    scored = scored_cycles(snapshots, saved_models, model_loadings, None)
    pts = scored.join(many.select("tenant_id"), "tenant_id", "left_semi").join(
        cycles.select("tenant_id", "cycle", "t"), ["tenant_id", "cycle"]
    )
    ex = pts.select("tenant_id", "customer_id", "t", F.posexplode("blend").alias("pattern_idx", "b"))
    agg = ex.groupBy("tenant_id", "customer_id", F.col("pattern_idx").cast("int").alias("pattern_idx")).agg(
        F.regr_slope("b", F.col("t").cast("double")).alias("slope"), F.count(F.lit(1)).cast("int").alias("n_points")
    )
    s = F.round("slope", 12)
    trend = (
        F.when(F.col("n_points") < 2, "stable")
        .when(s > slope_threshold, "increasing")
        .when(s < -slope_threshold, "decreasing")
        .otherwise("stable")
    )
    return agg.select("tenant_id", "customer_id", "pattern_idx", "slope", "n_points", trend.alias("trend"))


def projection_error(snapshots: DataFrame, saved_models: DataFrame, model_loadings: DataFrame, cycle=None) -> DataFrame:
    """Frobenius norm of X - max(0, X pinv(H)) H per tenant's active model."""
    cycle = resolve_cycle(snapshots, cycle)
    scored = scored_cycles(snapshots, saved_models, model_loadings, [cycle], with_projection=True)
    per = scored.groupBy("tenant_id").agg(F.count(F.lit(1)).alias("n_rows"), F.sum("proj_sq").alias("sq"))
    models = active_models(saved_models).select("tenant_id", "model_id")
    out = models.join(per, "tenant_id", "left")
    return out.select(
        "tenant_id", "model_id", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        F.sqrt(F.coalesce("sq", F.lit(0.0))).alias("error"),
    )


def _pct_text(x):
    return F.call_function("format_number", x, F.lit("0.0"))


def retraining_trigger(snapshots: DataFrame, saved_models: DataFrame, model_loadings: DataFrame, cycle=None,
                       max_error_increase_pct: float = 20.0, max_new_customers_pct: float = 30.0) -> DataFrame:
    """Whether each tenant's active model needs retraining: the projection
    error rose by more than ``max_error_increase_pct`` over the model's
    baseline, or new customers since its training cycle exceed
    ``max_new_customers_pct`` of the customers it was trained on."""
    cycle = resolve_cycle(snapshots, cycle)
    models = active_models(saved_models).where(F.col("baseline_error").isNotNull())
    err = projection_error(snapshots, saved_models, model_loadings, cycle).select("tenant_id", F.col("error").alias("current_error"))
    cur = snapshots.where(F.col("cycle") == F.lit(cycle)).select("tenant_id", "customer_id").distinct()
    trained = snapshots.join(
        models.select("tenant_id", F.col("trained_cycle").alias("cycle")), ["tenant_id", "cycle"], "left_semi"
    ).select("tenant_id", "customer_id").distinct()
    new = cur.join(trained, ["tenant_id", "customer_id"], "left_anti").groupBy("tenant_id").agg(
        F.count(F.lit(1)).alias("new_customers")
    )
    d = models.join(err, "tenant_id", "left").join(new, "tenant_id", "left")
    base = F.col("baseline_error")
    cur_err = F.coalesce("current_error", F.lit(0.0))
    inc = F.when(base == 0, F.lit(0.0)).otherwise(F.lit(100.0) * (cur_err - base) / base)
    hist = F.col("customers_at_training")
    growth = F.when(hist == 0, F.lit(0.0)).otherwise(F.lit(100.0) * F.coalesce("new_customers", F.lit(0)) / hist)
    d = d.withColumn("error_increase_pct", inc).withColumn("growth_pct", growth)
    e_flag = F.col("error_increase_pct") > max_error_increase_pct
    g_flag = F.col("growth_pct") > max_new_customers_pct
    reasons = F.concat_ws(
        " | ",
        F.when(e_flag, F.concat(F.lit("Reconstruction error increased by "), _pct_text(F.col("error_increase_pct")),
                                F.lit(f"% (> {max_error_increase_pct:.1f}%)"))),
        F.when(g_flag, F.concat(F.lit("Customer base grew by "), _pct_text(F.col("growth_pct")),
                                F.lit(f"% (> {max_new_customers_pct:.1f}%)"))),
    )
    return d.select(
        "tenant_id", (e_flag | g_flag).alias("retrain_required"),
        F.when(e_flag | g_flag, reasons).otherwise(F.lit("Model stable; no retraining needed")).alias("reason"),
        cur_err.alias("current_error"), F.col("baseline_error"), "error_increase_pct", "growth_pct",
    )


def as_date(value):
    if isinstance(value, str):
        return dt.date.fromisoformat(value)
    return value
