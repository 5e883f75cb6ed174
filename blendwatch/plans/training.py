"""Training pattern models for every tenant and running the whole validation.

``train_tenant_models`` builds each tenant's scaled matrix for one cycle,
chooses k on the error curve, fits the final model (best of several runs),
labels its patterns and saves model, scaler and loadings. Tenants with one to
four customers (or one feature) get the one-pattern population baseline.
Tenants without customers or a usable feature list get a status row instead of
failing the job for everyone.

``run_all_tenants`` adds scoring with the new models, drift against the
previous cycle and the four checks, one row per active tenant.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blendwatch.operators import alignment as AL
from blendwatch.operators import factorise as NF
from blendwatch.operators import features as FT
from blendwatch.operators import labels as LB
from blendwatch.operators import scoring as SC
from blendwatch.operators import validation as VA
from blendwatch.session import cut_lineage
from blendwatch.sinks.files import table_dir, write_partitions
from blendwatch.sources.config import active_tenants, tenant_feature_lists
from blendwatch.sources.feedback import feedback_summary, latest_feedback

STATUS_OK = "ok"
STATUS_SMALL = "small_tenant"
STATUS_NO_CUSTOMERS = "no_customers"
STATUS_CONFIG = "config_error"
STATUS_DATA = "data_error"
STATUS_FIT = "fit_error"


@dataclass
class TrainingRun:
    """Intermediate tables of one training run (all keyed by tenant)."""

    cycle: dt.date
    matrix: DataFrame          # tenant_id, customer_id, features (scaled)
    names: DataFrame           # tenant_id, features (names), maxima
    status: DataFrame          # tenant_id, status, error, n_customers, n_features
    sweep: DataFrame           # tenant_id, k, mean_error, std_error, stability, drop_rate
    chosen: DataFrame          # tenant_id, optimal_k, threshold, stability, low_stability
    fits: DataFrame            # tenant_id, model_id, k, pattern_idx, loadings, error, x_sq
    labels: DataFrame          # model_id, pattern_idx, label
    models: DataFrame          # saved-model shaped rows, status active
    loadings: DataFrame        # model-loadings shaped rows
    results: DataFrame         # the train_tenant_models result


def _model_id(tenant, cycle):
    return F.abs(F.xxhash64(tenant, F.lit(str(cycle))))


def tenant_status(matrix_full: DataFrame, tenant_config: DataFrame) -> DataFrame:
    """Per active tenant: status, error text, customers and features."""
    lists = tenant_feature_lists(tenant_config)
    per = matrix_full.groupBy("tenant_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.exists("scaled", lambda v: F.isnan(v) | (F.abs(v) == F.lit(float("inf"))))).alias("bad"),
    )
    out = active_tenants(tenant_config).join(lists, "tenant_id", "left").join(per, "tenant_id", "left")
    n = F.coalesce("n", F.lit(0)).cast("long")
    d = F.coalesce(F.size("features"), F.lit(0))
    d = F.when(F.col("features").isNull(), F.lit(0)).otherwise(d).cast("int")
    status = (
        F.when(d == 0, STATUS_CONFIG)
        .when(n == 0, STATUS_NO_CUSTOMERS)
        .when(F.coalesce("bad", F.lit(0)) > 0, STATUS_DATA)
        .when((n < FT.MIN_CUSTOMERS) | (d == 1), STATUS_SMALL)
        .otherwise(STATUS_OK)
    )
    error = (
        F.when(d == 0, F.lit("no usable feature list in the active configuration"))
        .when(n == 0, F.lit("no customers in the cycle"))
        .when(F.coalesce("bad", F.lit(0)) > 0, F.lit("non-finite feature values"))
        .when((n < FT.MIN_CUSTOMERS) | (d == 1), F.lit("too few customers or features to factorise; scored against the population baseline"))
    )
    return out.select("tenant_id", status.alias("status"), error.alias("error"), n.alias("n_customers"), d.alias("n_features"))


def _baseline_fits(matrix: DataFrame, tenants: DataFrame, cycle) -> DataFrame:
    """Population-baseline model per small tenant in fit-row form."""
    m = matrix.join(tenants, "tenant_id", "left_semi")
    ex = m.select("tenant_id", F.posexplode("features").alias("i", "v"))
    means = ex.groupBy("tenant_id", "i").agg(F.avg("v").alias("m"))
    h = means.groupBy("tenant_id").agg(F.array_sort(F.collect_list(F.struct("i", "m"))).alias("s")).select(
        "tenant_id", F.col("s.m").alias("mean")
    )
    norm = F.sqrt(F.aggregate("mean", F.lit(0.0), lambda a, v: a + v * v))
    h = h.withColumn("loadings", F.transform("mean", lambda v: v / (norm + F.lit(1e-9))))
    resid = m.join(h.select("tenant_id", "loadings"), "tenant_id").select(
        "tenant_id",
        F.aggregate(F.zip_with("features", "loadings", lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda a, v: a + v).alias("r2"),
        F.aggregate("features", F.lit(0.0), lambda a, v: a + v * v).alias("xx"),
    )
    sums = resid.groupBy("tenant_id").agg(F.sqrt(F.sum("r2")).alias("error"), F.sum("xx").alias("x_sq"))
    return h.join(sums, "tenant_id").select(
        "tenant_id", _model_id(F.col("tenant_id"), cycle).alias("model_id"), F.lit(1).alias("k"),
        F.lit(0).alias("pattern_idx"), "loadings", "error", "x_sq",
    )


def train(snapshots: DataFrame, tenant_config: DataFrame, feature_registry: DataFrame, cycle=None,
          trained_at: dt.datetime | None = None, **fit_kw) -> TrainingRun:
    """Build, choose, fit and label every active tenant's model for ``cycle``."""
    cycle = FT.resolve_cycle(snapshots, cycle)
    trained_at = trained_at or dt.datetime.combine(cycle, dt.time()) + dt.timedelta(days=1)
    full = cut_lineage(FT.feature_matrix_full(snapshots, tenant_config, cycle).select(
        "tenant_id", "customer_id", "features", "maxima", "scaled"
    ))
    status = cut_lineage(tenant_status(full, tenant_config))
    names = full.groupBy("tenant_id").agg(F.first("features").alias("features"), F.first("maxima").alias("maxima"))
    matrix = full.select("tenant_id", "customer_id", F.col("scaled").alias("features"))
    ok = status.where(F.col("status") == STATUS_OK).select("tenant_id")
    small = status.where(F.col("status") == STATUS_SMALL).select("tenant_id")
    x_ok = matrix.join(ok, "tenant_id", "left_semi")

    sweep = cut_lineage(NF.k_sweep(x_ok, **fit_kw))
    chosen = cut_lineage(NF.select_k(sweep, ok))
    best = NF.nmf_best_run(x_ok, chosen.select("tenant_id", F.col("optimal_k").alias("k")), **fit_kw)
    nmf_fits = best.select(
        "tenant_id", _model_id(F.col("tenant_id"), cycle).alias("model_id"), "k", "pattern_idx", "loadings", "error", "x_sq"
    )
    fits = cut_lineage(nmf_fits.unionByName(_baseline_fits(matrix, small, cycle)))
    fitted = fits.select("tenant_id", F.lit(True).alias("fitted")).distinct()
    broken = (F.col("status") == STATUS_OK) & F.col("fitted").isNull()
    status = cut_lineage(status.join(fitted, "tenant_id", "left").select(
        "tenant_id", F.when(broken, STATUS_FIT).otherwise(F.col("status")).alias("status"),
        F.when(broken, "the factorisation failed; see the executor log").otherwise(F.col("error")).alias("error"),
        "n_customers", "n_features",
    ))
    fits_named = fits.join(names, "tenant_id")
    long = AL.array_loadings_long(fits_named, "model_id", "features")
    small_models = fits.join(small, "tenant_id", "left_semi").select("model_id").distinct().withColumn("small", F.lit(True))
    labels = LB.label_fitted(long, feature_registry).join(small_models, "model_id", "left").select(
        "model_id", "pattern_idx",
        F.when(F.col("small"), F.lit("Population Baseline Pattern")).otherwise(F.col("label")).alias("label"),
    )
    labels = cut_lineage(labels)
    per_model = fits_named.groupBy("tenant_id", "model_id").agg(
        F.first("k").alias("k"), F.first("error").alias("error"), F.first("features").alias("feature_names"),
        F.first("maxima").alias("feature_max"),
    )
    models = per_model.join(status.select("tenant_id", "n_customers"), "tenant_id").select(
        "model_id", "tenant_id", F.lit(trained_at).cast("timestamp_ntz").alias("trained_at"),
        F.lit(cycle).alias("trained_cycle"), F.col("k").cast("int"), F.col("error").alias("baseline_error"),
        F.col("n_customers").alias("customers_at_training"), "feature_names", "feature_max",
        F.lit("active").alias("status"),
    )
    loadings = long.select("model_id", F.col("pattern_idx").cast("int"), "feature", "loading")
    res_fit = fits_named.join(labels, ["model_id", "pattern_idx"]).join(status.select("tenant_id", "status", "n_customers"), "tenant_id")
    results = res_fit.select(
        "tenant_id", F.col("pattern_idx").cast("int"), "label",
        F.map_from_arrays("features", "loadings").alias("loadings"), F.col("k").cast("int"),
        "n_customers", F.col("error").alias("reconstruction_error"), "status",
    )
    failed = status.where(~F.col("status").isin(STATUS_OK, STATUS_SMALL)).select(
        "tenant_id", F.lit(None).cast("int").alias("pattern_idx"), F.lit(None).cast("string").alias("label"),
        F.lit(None).cast("map<string,double>").alias("loadings"), F.lit(None).cast("int").alias("k"),
        "n_customers", F.lit(None).cast("double").alias("reconstruction_error"), "status",
    )
    return TrainingRun(cycle, matrix, names, status, sweep, chosen, fits, labels, models, loadings,
                       results.unionByName(failed))


def save_training(run: TrainingRun, out_dir: str | None) -> None:
    """Write models (with scaler maxima), loadings, the k sweep and the tenant
    status table; each keyed so a rerun replaces what it rewrites."""
    spark = run.matrix.sparkSession
    write_partitions(run.models, table_dir(spark, out_dir, "trained_models"), ["tenant_id", "trained_cycle"])
    loads = run.loadings.join(run.models.select("model_id", "tenant_id", "trained_cycle"), "model_id")
    write_partitions(loads, table_dir(spark, out_dir, "trained_model_loadings"), ["tenant_id", "trained_cycle"])
    write_partitions(run.sweep.withColumn("trained_cycle", F.lit(run.cycle)), table_dir(spark, out_dir, "trained_k_sweep"),
                     ["trained_cycle"])
    write_partitions(run.status.withColumn("trained_cycle", F.lit(run.cycle)), table_dir(spark, out_dir, "train_status"),
                     ["trained_cycle"])


def train_tenant_models(snapshots: DataFrame, tenant_config: DataFrame, feature_registry: DataFrame, cycle=None,
                        out_dir: str | None = None, write: bool = True, **fit_kw) -> DataFrame:
    """Train and save every active tenant's pattern model; one result row per
    tenant and pattern (or one status row for a tenant that could not train)."""
    run = train(snapshots, tenant_config, feature_registry, cycle, **fit_kw)
    if write:
        save_training(run, out_dir)
    return run.results


@dataclass
class Assessment:
    """All per-tenant outputs of one full run."""

    run: TrainingRun
    drift: DataFrame
    quality: DataFrame
    stability: DataFrame
    outcome: DataFrame
    alignment: DataFrame
    summary: DataFrame


def assess(snapshots: DataFrame, tenant_config: DataFrame, feature_registry: DataFrame, churn_feedback: DataFrame,
           cycle=None, split_date=None, **fit_kw) -> Assessment:
    """Train, score, drift and validate every active tenant."""
    run = train(snapshots, tenant_config, feature_registry, cycle, **fit_kw)
    ok = run.status.where(F.col("status") == STATUS_OK).select("tenant_id")
    drift = cut_lineage(SC.cycle_drift_table(snapshots, run.models, run.loadings, run.labels, run.cycle))

    x_ok = run.matrix.join(ok, "tenant_id", "left_semi")
    nmf_models = run.fits.join(ok, "tenant_id", "left_semi")
    errors = nmf_models.groupBy("tenant_id", "model_id").agg(F.first("error").alias("error"), F.first("x_sq").alias("x_sq"))
    long = AL.array_loadings_long(nmf_models.join(run.names, "tenant_id"), "model_id", "features")
    quality = VA.validate_quality(errors, long)
    stability = VA.validate_stability(x_ok, run.chosen, **fit_kw)
    summary = feedback_summary(churn_feedback, tenant_config)
    metrics = VA.outcome_metrics(drift, latest_feedback(churn_feedback))
    outcome = VA.validate_outcomes(summary, metrics, ok)
    if split_date is None:
        alignment = VA.validate_alignment(x_ok, run.chosen, run.names, **fit_kw).withColumn("method", F.lit("random"))
    else:
        windows = FT.snapshot_split(snapshots, tenant_config, run.cycle, split_date).join(ok, "tenant_id", "left_semi")
        alignment = VA.validate_alignment_temporal(windows, x_ok, run.chosen, run.names, **fit_kw)
    quality, stability, outcome, alignment = (cut_lineage(d) for d in (quality, stability, outcome, alignment))

    k_of = run.models.select("tenant_id", F.col("k").alias("optimal_k"))
    s = run.status.join(k_of, "tenant_id", "left")
    is_ok = F.col("status") == STATUS_OK

    def verdict(df, name):
        return df.select("tenant_id", F.col("verdict").alias(name))

    s = (
        s.join(verdict(quality, "q1"), "tenant_id", "left").join(verdict(stability, "q2"), "tenant_id", "left")
        .join(verdict(outcome, "q3"), "tenant_id", "left").join(verdict(alignment, "q4"), "tenant_id", "left")
    )
    summary_rows = s.select(
        "tenant_id", "status", "error", "n_customers", F.col("optimal_k").cast("int"),
        *[F.when(is_ok, F.col(q)).alias(name) for q, name in
          (("q1", "q1_quality"), ("q2", "q2_stability"), ("q3", "q3_outcome"), ("q4", "q4_alignment"))],
    )
    return Assessment(run, drift, quality, stability, outcome, alignment, summary_rows)


def save_assessment(a: Assessment, out_dir: str | None) -> None:
    """Write model, blends, drift, the four reports and the summary."""
    spark = a.run.matrix.sparkSession
    save_training(a.run, out_dir)
    cyc = F.lit(a.run.cycle)
    blends = a.drift.select("tenant_id", "cycle", "customer_id", "model_id", "blend")
    write_partitions(blends, table_dir(spark, out_dir, "run_blends"), ["tenant_id", "cycle"])
    write_partitions(a.drift.drop("blend"), table_dir(spark, out_dir, "run_drift_scores"), ["tenant_id", "cycle"])
    for name, df in (("quality", a.quality), ("stability", a.stability), ("outcome", a.outcome),
                     ("alignment", a.alignment), ("run_summary", a.summary)):
        write_partitions(df.withColumn("cycle", cyc), table_dir(spark, out_dir, f"run_report_{name}"), ["cycle"])


def run_all_tenants(snapshots: DataFrame, tenant_config: DataFrame, feature_registry: DataFrame,
                    churn_feedback: DataFrame, cycle=None, split_date=None, out_dir: str | None = None,
                    write: bool = True, **fit_kw) -> DataFrame:
    """The whole flow for every active tenant; one row per tenant with its
    status, error text, size, chosen k and four verdicts."""
    a = assess(snapshots, tenant_config, feature_registry, churn_feedback, cycle, split_date, **fit_kw)
    if write:
        save_assessment(a, out_dir)
    return a.summary

