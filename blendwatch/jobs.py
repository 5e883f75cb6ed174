"""Job entry points: each takes a session and the folder holding the input
tables, and returns the job's result as a DataFrame.

These are what a scheduler (or a notebook) calls. Every job reads the tables
it needs with declared schemas and hands them to the operators; jobs that
write tables, files or streams put them under ``results_dir(spark, base)``, a
folder below the session's warehouse that is specific to the input folder, so
runs over different inputs never mix.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blendwatch.operators import alignment as AL
from blendwatch.operators import factorise as NF
from blendwatch.operators import features as FT
from blendwatch.operators import labels as LB
from blendwatch.operators import models as MD
from blendwatch.operators import scoring as SC
from blendwatch.operators import validation as VA
from blendwatch.plans import cycles as CY
from blendwatch.plans import ingest as IN
from blendwatch.plans import insights as IS
from blendwatch.plans import outcomes as OC
from blendwatch.plans import reports as RP
from blendwatch.plans import replay as RE
from blendwatch.plans import restate as RS
from blendwatch.plans import schedule as SD
from blendwatch.plans import training as TR
from blendwatch.plans.retrain import retrain_flagged_tenants as _retrain
from blendwatch.session import cut_lineage
from blendwatch.sinks import exports as EX
from blendwatch.sinks.files import output_root
from blendwatch.sources import config as CF
from blendwatch.sources import feedback as FB
from blendwatch.sources.registry import registry_scan as _registry_scan
from blendwatch.sources.tables import Tables
from blendwatch.streaming import health as HE
from blendwatch.streaming import profiles as PF
from blendwatch.streaming import updates as ST


def results_dir(spark: SparkSession, base: str) -> str:
    """Results folder for jobs over the inputs in ``base``."""
    digest = hashlib.sha1(base.rstrip("/").encode()).hexdigest()[:12]
    return f"{output_root(spark)}/{digest}"


def _t(spark, base) -> Tables:
    return Tables(spark, base)


# ------------------------------------------------------------ configuration

def active_tenants(spark, base) -> DataFrame:
    return CF.active_tenants(_t(spark, base).tenant_config)


def tenant_features(spark, base) -> DataFrame:
    return CF.tenant_features(_t(spark, base).tenant_config)


def normalise_feature_names(spark, base) -> DataFrame:
    return CF.normalised_names(_t(spark, base).tenant_config)


def route_features(spark, base) -> DataFrame:
    return CF.route_features(_t(spark, base).tenant_config)


def registry_scan(spark, base) -> DataFrame:
    return _registry_scan(_t(spark, base).feature_registry)


# ----------------------------------------------------------------- feedback

def feedback_scan(spark, base) -> DataFrame:
    t = _t(spark, base)
    return FB.feedback_scan(t.churn_feedback, t.tenant_config)


def feedback_summary(spark, base) -> DataFrame:
    t = _t(spark, base)
    return FB.feedback_summary(t.churn_feedback, t.tenant_config)


def latest_feedback(spark, base) -> DataFrame:
    return FB.latest_feedback(_t(spark, base).churn_feedback)


def ingest_feedback(spark, base) -> DataFrame:
    return IN.ingest_feedback(_t(spark, base).churn_feedback, results_dir(spark, base))


# ----------------------------------------------------------------- features

def ingest_feature_snapshots(spark, base) -> DataFrame:
    return IN.ingest_feature_snapshots(_t(spark, base).feature_snapshots, results_dir(spark, base))


def refresh_feature_store(spark, base) -> DataFrame:
    t = _t(spark, base)
    return IN.refresh_feature_store(t.feature_snapshots, t.feature_updates, results_dir(spark, base))


def extract_json_features(spark, base, key="nps_score") -> DataFrame:
    return FT.extract_json_features(_t(spark, base).feature_snapshots, key)


def feature_values(spark, base, cycle=None) -> DataFrame:
    t = _t(spark, base)
    return FT.feature_values(t.feature_snapshots, t.tenant_config, cycle)


def clean_feature_values(spark, base, cycle=None) -> DataFrame:
    t = _t(spark, base)
    return FT.clean_feature_values(t.feature_snapshots, t.tenant_config, cycle)


def max_scale(spark, base, cycle=None) -> DataFrame:
    t = _t(spark, base)
    return FT.max_scale(t.feature_snapshots, t.tenant_config, cycle)


def feature_matrix(spark, base, cycle=None) -> DataFrame:
    t = _t(spark, base)
    return FT.feature_matrix(t.feature_snapshots, t.tenant_config, cycle)


def feature_profile(spark, base, cycle=None) -> DataFrame:
    t = _t(spark, base)
    return FT.feature_profile(t.feature_snapshots, t.tenant_config, cycle)


def data_quality_report(spark, base, cycle=None) -> DataFrame:
    t = _t(spark, base)
    return FT.data_quality_report(t.feature_snapshots, t.tenant_config, cycle)


def tenant_sufficiency(spark, base, cycle=None) -> DataFrame:
    t = _t(spark, base)
    return FT.tenant_sufficiency(t.feature_snapshots, t.tenant_config, cycle)


def population_baseline(spark, base) -> DataFrame:
    t = _t(spark, base)
    return FT.population_baseline(FT.feature_matrix(t.feature_snapshots, t.tenant_config), t.tenant_config)


def snapshot_split(spark, base, cycle=None, before_date=None, after_date=None) -> DataFrame:
    t = _t(spark, base)
    return FT.snapshot_split(t.feature_snapshots, t.tenant_config, cycle, before_date, after_date)


def split_half(spark, base, seed=42) -> DataFrame:
    t = _t(spark, base)
    return FT.split_half(FT.feature_matrix(t.feature_snapshots, t.tenant_config), seed)


def customer_cycle_presence(spark, base) -> DataFrame:
    return FT.customer_cycle_presence(_t(spark, base).feature_snapshots)


# ------------------------------------------------------------------ fitting

def _matrix(spark, base) -> DataFrame:
    t = _t(spark, base)
    return cut_lineage(FT.feature_matrix(t.feature_snapshots, t.tenant_config))


def nmf_fit(spark, base, k=3, seed=0) -> DataFrame:
    return NF.nmf_fit(_matrix(spark, base), k=k, seed=seed)


def nmf_best_run(spark, base, k=3) -> DataFrame:
    out = NF.nmf_best_run(_matrix(spark, base), k)
    return out.select("tenant_id", "pattern_idx", "run", "loadings", "error", "converged")


def k_sweep(spark, base) -> DataFrame:
    return NF.k_sweep(_matrix(spark, base)).select("tenant_id", "k", "mean_error", "std_error", "stability", "drop_rate")


def error_drop_rate(spark, base) -> DataFrame:
    return NF.k_sweep(_matrix(spark, base)).select("tenant_id", "k", "mean_error", "drop_rate")


def select_k(spark, base) -> DataFrame:
    m = _matrix(spark, base)
    sweep = cut_lineage(NF.k_sweep(m))
    return NF.select_k(sweep, m)


def run_stability(spark, base) -> DataFrame:
    fits = NF.sweep_fits(_matrix(spark, base))
    return NF.stability_of(fits, ["tenant_id"]).select("tenant_id", "k", "n_runs", "n_pairs", "stability")


def train_tenant_models(spark, base, cycle=None) -> DataFrame:
    t = _t(spark, base)
    return TR.train_tenant_models(t.feature_snapshots, t.tenant_config, t.feature_registry, cycle, out_dir=results_dir(spark, base))


def _training(spark, base) -> TR.TrainingRun:
    t = _t(spark, base)
    return TR.train(t.feature_snapshots, t.tenant_config, t.feature_registry)


def reconstruction_explained(spark, base) -> DataFrame:
    run = _training(spark, base)
    per = run.fits.groupBy("tenant_id").agg(F.first("error").alias("error"), F.first("x_sq").alias("x_sq"))
    e = VA.reconstruction_explained(F.col("error"), F.col("x_sq"))
    return per.select("tenant_id", e.alias("explained"), (F.round(e, 12) > VA.MIN_EXPLAINED).alias("passed"))


def _ok_parts(run: TR.TrainingRun):
    ok = run.status.where(F.col("status") == TR.STATUS_OK).select("tenant_id")
    return ok, run.matrix.join(ok, "tenant_id", "left_semi")


def validate_quality(spark, base) -> DataFrame:
    run = _training(spark, base)
    ok, _x = _ok_parts(run)
    fits = run.fits.join(ok, "tenant_id", "left_semi")
    errors = fits.groupBy("tenant_id", "model_id").agg(F.first("error").alias("error"), F.first("x_sq").alias("x_sq"))
    long = AL.array_loadings_long(fits.join(run.names, "tenant_id"), "model_id", "features")
    return VA.validate_quality(errors, long)


def validate_stability(spark, base) -> DataFrame:
    run = _training(spark, base)
    return VA.validate_stability(run.matrix, run.chosen)


def validate_alignment(spark, base) -> DataFrame:
    run = _training(spark, base)
    return VA.validate_alignment(run.matrix, run.chosen, run.names)


def validate_alignment_temporal(spark, base) -> DataFrame:
    t = _t(spark, base)
    run = _training(spark, base)
    windows = FT.snapshot_split(t.feature_snapshots, t.tenant_config, run.cycle)
    chosen = run.matrix.select("tenant_id").distinct().join(run.chosen, "tenant_id", "left")
    return VA.validate_alignment_temporal(windows, run.matrix, chosen, run.names)


def run_all_tenants(spark, base, cycle=None, split_date=None) -> DataFrame:
    t = _t(spark, base)
    return TR.run_all_tenants(t.feature_snapshots, t.tenant_config, t.feature_registry, t.churn_feedback, cycle, split_date,
                              out_dir=results_dir(spark, base))


def _assessment(spark, base) -> TR.Assessment:
    t = _t(spark, base)
    return TR.assess(t.feature_snapshots, t.tenant_config, t.feature_registry, t.churn_feedback)


def validation_summary(spark, base) -> DataFrame:
    return RP.validation_summary(cut_lineage(_assessment(spark, base).summary))


def cross_tenant_summary(spark, base) -> DataFrame:
    return RP.cross_tenant_summary(cut_lineage(_assessment(spark, base).summary))


def write_validation_report(spark, base) -> DataFrame:
    return EX.write_validation_report(_assessment(spark, base), results_dir(spark, base))


# ------------------------------------------------------------- saved models

def tenant_model_inventory(spark, base) -> DataFrame:
    t = _t(spark, base)
    return MD.tenant_model_inventory(t.saved_models, t.model_loadings)


def top_features(spark, base, top_n=3) -> DataFrame:
    t = _t(spark, base)
    return LB.top_features(t.saved_models, t.model_loadings, top_n)


def classify_features(spark, base) -> DataFrame:
    t = _t(spark, base)
    return LB.classify_features(t.saved_models, t.feature_registry)


def pattern_labels(spark, base) -> DataFrame:
    t = _t(spark, base)
    return LB.pattern_labels(t.saved_models, t.model_loadings, t.feature_registry)


def unique_labels(spark, base) -> DataFrame:
    t = _t(spark, base)
    return LB.unique_labels(t.saved_models, t.model_loadings, t.feature_registry)


def pattern_similarity(spark, base) -> DataFrame:
    t = _t(spark, base)
    return AL.saved_pattern_similarity(t.saved_models, t.model_loadings)


def align_patterns(spark, base) -> DataFrame:
    t = _t(spark, base)
    return AL.saved_alignment(t.saved_models, t.model_loadings).select(
        "model_id", "pattern_idx", "previous_pattern_idx", "similarity", "status"
    )


def alignment_quality(spark, base) -> DataFrame:
    t = _t(spark, base)
    return AL.quality(AL.saved_alignment(t.saved_models, t.model_loadings))


def pattern_lineage(spark, base) -> DataFrame:
    t = _t(spark, base)
    aligned = AL.saved_alignment(t.saved_models, t.model_loadings)
    return AL.lineage(aligned, LB.unique_labels(t.saved_models, t.model_loadings, t.feature_registry))


def model_lineage(spark, base) -> DataFrame:
    t = _t(spark, base)
    return AL.model_lineage(t.saved_models, t.model_loadings)


def _saved_long(t: Tables) -> DataFrame:
    return LB.saved_model_loadings(t.saved_models, t.model_loadings)


def inter_pattern_distance(spark, base) -> DataFrame:
    return VA.inter_pattern_distance(_saved_long(_t(spark, base)))


def feature_concentration(spark, base) -> DataFrame:
    return VA.feature_concentration(_saved_long(_t(spark, base)))


def write_patterns(spark, base) -> DataFrame:
    t = _t(spark, base)
    return EX.write_patterns(t.saved_models, t.model_loadings, t.feature_registry, results_dir(spark, base))


# ----------------------------------------------------------------- scoring

def score_customers(spark, base, cycle=None) -> DataFrame:
    t = _t(spark, base)
    return SC.score_customers(t.feature_snapshots, t.saved_models, t.model_loadings, cycle).select(
        "tenant_id", "customer_id", "pattern_idx", "model_id", "weight", "blend", "residual"
    )


def dominant_pattern(spark, base) -> DataFrame:
    t = _t(spark, base)
    return RP.dominant_pattern(t.feature_snapshots, t.saved_models, t.model_loadings, t.feature_registry)


def _drift(spark, base, cycle=None, keep=()) -> DataFrame:
    t = _t(spark, base)
    return cut_lineage(CY.drift_table(t.feature_snapshots, t.saved_models, t.model_loadings, t.feature_registry, cycle, keep))


def drift_scores(spark, base) -> DataFrame:
    return _drift(spark, base).where("has_previous_state").select("tenant_id", "customer_id", "drift_score", "scoring_mode")


def pattern_movement(spark, base) -> DataFrame:
    return _drift(spark, base).where("has_previous_state").select(
        "tenant_id", "customer_id", "pattern_moved_from", "pattern_moved_toward"
    )


def cold_start(spark, base) -> DataFrame:
    return _drift(spark, base).where("is_cold_start").select(
        "tenant_id", "customer_id", "drift_score", "risk_level", "pattern_moved_from", "pattern_moved_toward",
        "threshold_high", "threshold_medium", "is_cold_start", "scoring_mode",
    )


def risk_thresholds(spark, base) -> DataFrame:
    return SC.thresholds_from(_drift(spark, base), ["tenant_id"])


def risk_levels(spark, base) -> DataFrame:
    return _drift(spark, base).where("has_previous_state").select("tenant_id", "customer_id", "drift_score", "risk_level")


def risk_breakdown(spark, base) -> DataFrame:
    return RP.risk_breakdown(_drift(spark, base))


def score_cycle_drift(spark, base, cycle=None) -> DataFrame:
    t = _t(spark, base)
    return CY.score_cycle_drift(t.feature_snapshots, t.saved_models, t.model_loadings, t.feature_registry, cycle,
                                out_dir=results_dir(spark, base))


def backfill_drift_history(spark, base) -> DataFrame:
    t = _t(spark, base)
    return CY.backfill_drift_history(t.feature_snapshots, t.saved_models, t.model_loadings, out_dir=results_dir(spark, base))


def replay_drift_across_retrains(spark, base) -> DataFrame:
    t = _t(spark, base)
    return RE.replay_drift_across_retrains(t.feature_snapshots, t.saved_models, t.model_loadings, results_dir(spark, base))


def run_scheduled_cycle(spark, base, cycle=None) -> DataFrame:
    t = _t(spark, base)
    return SD.run_scheduled_cycle(t.feature_snapshots, t.tenant_config, t.feature_registry, t.saved_models, t.model_loadings,
                                  cycle, f"{results_dir(spark, base)}/scheduled")


def tenant_drift_summary(spark, base) -> DataFrame:
    t = _t(spark, base)
    history = SC.backfill_drift(t.feature_snapshots, t.saved_models, t.model_loadings)
    return RP.tenant_drift_summary(history)


def pattern_trajectory(spark, base) -> DataFrame:
    t = _t(spark, base)
    return SC.pattern_trajectory(t.feature_snapshots, t.saved_models, t.model_loadings)


def projection_error(spark, base) -> DataFrame:
    t = _t(spark, base)
    return SC.projection_error(t.feature_snapshots, t.saved_models, t.model_loadings)


def retraining_trigger(spark, base) -> DataFrame:
    t = _t(spark, base)
    return SC.retraining_trigger(t.feature_snapshots, t.saved_models, t.model_loadings)


def retrain_flagged_tenants(spark, base) -> DataFrame:
    t = _t(spark, base)
    return _retrain(t.feature_snapshots, t.tenant_config, t.feature_registry, t.saved_models, t.model_loadings,
                    out_dir=results_dir(spark, base))


def outcome_metrics(spark, base) -> DataFrame:
    t = _t(spark, base)
    return VA.outcome_metrics(_drift(spark, base), FB.latest_feedback(t.churn_feedback))


def validate_outcomes(spark, base) -> DataFrame:
    t = _t(spark, base)
    drift = _drift(spark, base)
    metrics = VA.outcome_metrics(drift, FB.latest_feedback(t.churn_feedback))
    summary = FB.feedback_summary(t.churn_feedback, t.tenant_config)
    return VA.validate_outcomes(summary, metrics, drift.select("tenant_id"))


def pattern_summary(spark, base) -> DataFrame:
    t = _t(spark, base)
    return RP.pattern_summary(t.feature_snapshots, t.saved_models, t.model_loadings, t.feature_registry)


def top_risk_customers(spark, base, top_n=RP.TOP_RISK, cycle=None) -> DataFrame:
    t = _t(spark, base)
    drift = _drift(spark, base, cycle)
    labels = LB.unique_labels(t.saved_models, t.model_loadings, t.feature_registry)
    dominant = RP.dominant_from_packed(drift.select("tenant_id", "customer_id", "model_id", "blend"), labels)
    return RP.top_risk_customers(drift, dominant, FB.latest_feedback(t.churn_feedback), top_n)


def write_blends(spark, base, cycles=None) -> DataFrame:
    t = _t(spark, base)
    return EX.write_blends(t.feature_snapshots, t.saved_models, t.model_loadings, t.feature_registry, cycles,
                           out_dir=results_dir(spark, base))


def write_drift_scores(spark, base) -> DataFrame:
    t = _t(spark, base)
    return EX.write_drift_scores(t.feature_snapshots, t.saved_models, t.model_loadings, t.feature_registry,
                                 out_dir=results_dir(spark, base))


def saved_model_reports(spark, base) -> DataFrame:
    """The four reports for each tenant's active saved model on the latest
    cycle: quality of the model on the current data, outcomes of its drift,
    and refits at its k for stability and half-split alignment."""
    return _reports(spark, base, _fit_and_drift(spark, base))


def _fit_and_drift(spark, base) -> DataFrame:
    """The latest cycle's drift table, with what each customer's model leaves unexplained."""
    return _drift(spark, base, keep=("residual", "x_sq"))


def _reports(spark, base, drift: DataFrame) -> DataFrame:
    """``saved_model_reports`` for the customers scored in ``drift``."""
    t = _t(spark, base)
    cycle = FT.resolve_cycle(t.feature_snapshots)
    models = MD.active_models(t.saved_models)
    errs = drift.groupBy("tenant_id", "model_id").agg(
        F.sqrt(F.sum(F.col("residual") * F.col("residual"))).alias("error"), F.sum("x_sq").alias("x_sq")
    )
    long = LB.saved_model_loadings(models, t.model_loadings)
    quality = VA.validate_quality(errs, long)
    full = cut_lineage(FT.feature_matrix_full(t.feature_snapshots, t.tenant_config, cycle).select(
        "tenant_id", "customer_id", "features", "scaled"
    ))
    x = full.select("tenant_id", "customer_id", F.col("scaled").alias("features")).join(
        models.select("tenant_id"), "tenant_id", "left_semi"
    )
    names = full.groupBy("tenant_id").agg(F.first("features").alias("features"))
    chosen = models.select("tenant_id", F.col("k").alias("optimal_k")).join(x.select("tenant_id").distinct(), "tenant_id")
    stability = VA.validate_stability(x, chosen)
    alignment = VA.validate_alignment(x, chosen, names)
    metrics = VA.outcome_metrics(drift, FB.latest_feedback(t.churn_feedback))
    outcome = VA.validate_outcomes(FB.feedback_summary(t.churn_feedback, t.tenant_config), metrics, drift.select("tenant_id"))
    return cut_lineage(EX.report_rows(quality, stability, outcome, alignment, models))


def export_tenant_results(spark, base) -> DataFrame:
    t = _t(spark, base)
    drift = _fit_and_drift(spark, base)
    return EX.export_tenant_results(t.feature_snapshots, t.saved_models, t.model_loadings, t.feature_registry,
                                    t.tenant_config, _reports(spark, base, drift), out_dir=results_dir(spark, base), drift=drift)


# ---------------------------------------------------------------- insights

def backtest_drift_alerts(spark, base) -> DataFrame:
    t = _t(spark, base)
    return IS.backtest_drift_alerts(t.feature_snapshots, t.saved_models, t.model_loadings, t.churn_feedback,
                                    results_dir(spark, base))


def pattern_churn_rates(spark, base) -> DataFrame:
    t = _t(spark, base)
    return IS.pattern_churn_rates(t.feature_snapshots, t.saved_models, t.model_loadings, t.feature_registry, t.churn_feedback)


def feature_drift_attribution(spark, base, cycle=None) -> DataFrame:
    t = _t(spark, base)
    return IS.feature_drift_attribution(t.feature_snapshots, t.saved_models, t.model_loadings, t.feature_registry, cycle)


def discover_custom_features(spark, base) -> DataFrame:
    t = _t(spark, base)
    return IS.discover_custom_features(t.feature_snapshots, t.tenant_config)


def feature_churn_relevance(spark, base) -> DataFrame:
    t = _t(spark, base)
    return IS.feature_churn_relevance(t.feature_snapshots, t.tenant_config, t.churn_feedback)


def feature_shift_history(spark, base) -> DataFrame:
    t = _t(spark, base)
    return IS.feature_shift_history(t.feature_snapshots, t.tenant_config)


def predict_churn(spark, base, cycle=None) -> DataFrame:
    t = _t(spark, base)
    return OC.predict_churn(t.feature_snapshots, t.saved_models, t.model_loadings, t.churn_feedback, cycle, results_dir(spark, base))


def choose_champion_model(spark, base) -> DataFrame:
    t = _t(spark, base)
    return OC.choose_champion_model(t.feature_snapshots, t.saved_models, t.model_loadings, t.churn_feedback, results_dir(spark, base))


def restate_drift_history(spark, base) -> DataFrame:
    t = _t(spark, base)
    return RS.restate_drift_history(t.feature_snapshots, t.saved_models, t.model_loadings, results_dir(spark, base))


# --------------------------------------------------------------- streaming

def _stream_dir(spark, base, name):
    return f"{results_dir(spark, base)}/streams/{name}"


def _models_reader(spark, base):
    """Reads the models as they are when a micro-batch asks for them."""
    def read_models():
        t = _t(spark, base)
        return t.saved_models, t.model_loadings
    return read_models


def stream_dedup_updates(spark, base) -> DataFrame:
    return ST.dedup_updates(ST.read_updates(spark, base), _stream_dir(spark, base, "dedup_updates"))


def score_stream(spark, base) -> DataFrame:
    return ST.score_updates(ST.read_updates(spark, base), _models_reader(spark, base), _stream_dir(spark, base, "score_updates"))


def stream_latest_features(spark, base) -> DataFrame:
    return ST.latest_features(ST.read_updates(spark, base), _stream_dir(spark, base, "latest_features"))


def stream_drift_alerts(spark, base) -> DataFrame:
    t = _t(spark, base)
    labels = LB.unique_labels(t.saved_models, t.model_loadings, t.feature_registry)
    return ST.drift_alerts(ST.read_updates(spark, base), t.feature_snapshots, t.saved_models, t.model_loadings, labels,
                           _stream_dir(spark, base, "drift_alerts"))


def stream_model_health(spark, base) -> DataFrame:
    return HE.model_health(ST.read_updates(spark, base), _models_reader(spark, base), _stream_dir(spark, base, "model_health"))


def stream_customer_profiles(spark, base) -> DataFrame:
    t = _t(spark, base)
    return PF.customer_profiles(ST.read_updates(spark, base), t.feature_snapshots, t.feature_registry, _models_reader(spark, base),
                                _stream_dir(spark, base, "customer_profiles"))
