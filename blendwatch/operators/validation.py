"""Grading pattern models.

Q1 quality: the share of the data a model explains, how distinct its patterns
are and how concentrated each pattern is. Q2 stability: refits from random
starts and how alike they are. Q3 outcomes: whether drift separates customers
who churned from those who stayed. Q4 alignment: fit two halves (or two time
windows) separately and check that their patterns line up.

Every check is per tenant in one plan; the verdict rules are column
expressions over small per-tenant tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blendwatch.operators import alignment as AL
from blendwatch.operators.factorise import BEST_RUNS, best_of_runs, fit_many, run_specs, stability_of
from blendwatch.operators.features import split_half
from blendwatch.session import cut_lineage

MIN_EXPLAINED = 0.5
MIN_DISTANCE = 0.3
MIN_CONCENTRATION = 0.4
STABILITY_PASS, STABILITY_MARGINAL = 0.8, 0.6
STABILITY_RUNS = 10
ALIGN_PASS, ALIGN_MARGINAL = 0.75, 0.50
PASS, MARGINAL, FAIL, INSUFFICIENT = "PASS", "MARGINAL", "FAIL", "INSUFFICIENT_DATA"


# ------------------------------------------------------------ Q1 quality ----

def reconstruction_explained(error, x_sq):
    """Uncentred explained share: max(0, 1 - error^2 / sum x^2); 0 for all-zero X."""
    return F.when(x_sq > 0, F.greatest(F.lit(0.0), F.lit(1.0) - error * error / x_sq)).otherwise(F.lit(0.0))


def inter_pattern_distance(loadings: DataFrame) -> DataFrame:
    """Per model: mean 1 - cosine over unordered pattern pairs (1 with one
    pattern). ``loadings`` is long: model_id, pattern_idx, feature, loading."""
    maps = AL.pattern_maps(loadings)
    a = maps.select("model_id", F.col("pattern_idx").alias("i"), F.col("vec").alias("v1"), F.col("norm").alias("n1"))
    b = maps.select("model_id", F.col("pattern_idx").alias("j"), F.col("vec").alias("v2"), F.col("norm").alias("n2"))
    pairs = a.join(b, "model_id").where(F.col("i") < F.col("j"))
    dot = F.aggregate(
        F.map_keys("v1"), F.lit(0.0),
        lambda acc, f: acc + F.element_at("v1", f) * F.coalesce(F.try_element_at("v2", f), F.lit(0.0)),
    )
    cos = F.when((F.col("n1") > 0) & (F.col("n2") > 0), dot / (F.col("n1") * F.col("n2"))).otherwise(F.lit(0.0))
    dist = pairs.groupBy("model_id").agg(F.avg(F.lit(1.0) - cos).alias("d"))
    models = maps.select("model_id").distinct()
    out = models.join(dist, "model_id", "left").select("model_id", F.coalesce("d", F.lit(1.0)).alias("distance"))
    return out.withColumn("passed", F.round("distance", 12) >= MIN_DISTANCE)


def feature_concentration(loadings: DataFrame) -> DataFrame:
    """Per model and pattern: max / sum of loadings (0 for a zero pattern), the
    top feature (earliest position on ties) and whether it is meaningful;
    ``passed`` when more than half of a model's patterns are meaningful.
    ``loadings`` is long: model_id, pattern_idx, feature, position, loading."""
    per = loadings.groupBy("model_id", "pattern_idx").agg(
        F.max("loading").alias("mx"), F.sum("loading").alias("sm"),
        F.max_by("feature", F.struct(F.round("loading", 12), -F.col("position"))).alias("top_feature"),
    )
    conc = F.when(F.col("sm") > 0, F.col("mx") / F.col("sm")).otherwise(F.lit(0.0))
    per = per.withColumn("concentration", conc).withColumn("meaningful", F.round("concentration", 12) >= MIN_CONCENTRATION)
    w = Window.partitionBy("model_id")
    n_mean = F.sum(F.col("meaningful").cast("int")).over(w)
    n_all = F.count(F.lit(1)).over(w)
    return per.select(
        "model_id", "pattern_idx", "concentration", "top_feature", "meaningful", (n_mean * 2 > n_all).alias("passed")
    )


def quality_verdict(n_passed):
    return F.when(n_passed == 3, PASS).when(n_passed == 2, MARGINAL).otherwise(FAIL)


def validate_quality(model_errors: DataFrame, loadings: DataFrame) -> DataFrame:
    """Q1 for fitted models. ``model_errors``: tenant_id, model_id, error, x_sq;
    ``loadings``: long loadings of the same model ids."""
    dist = inter_pattern_distance(loadings).withColumnRenamed("passed", "dist_ok")
    conc = feature_concentration(loadings).groupBy("model_id").agg(F.first("passed").alias("conc_ok"))
    m = model_errors.join(dist, "model_id", "left").join(conc, "model_id", "left")
    expl = reconstruction_explained(F.col("error"), F.col("x_sq"))
    m = m.withColumn("reconstruction_explained", expl)
    n_passed = (
        (F.round("reconstruction_explained", 12) > MIN_EXPLAINED).cast("int")
        + F.coalesce(F.col("dist_ok"), F.lit(False)).cast("int")
        + F.coalesce(F.col("conc_ok"), F.lit(False)).cast("int")
    )
    return m.select(
        "tenant_id", n_passed.cast("int").alias("checks_passed"), F.lit(3).alias("total_checks"),
        "reconstruction_explained", F.col("distance").alias("inter_pattern_distance"),
        quality_verdict(n_passed).alias("verdict"),
    )


# ---------------------------------------------------------- Q2 stability ----

def validate_stability(matrix: DataFrame, chosen: DataFrame, n_runs: int = STABILITY_RUNS, **fit_kw) -> DataFrame:
    """Q2: refit each tenant at its chosen k from ``n_runs`` random starts
    (seeds 37 i + 7) and grade the mean pairwise matched cosine.
    ``chosen``: tenant_id, optimal_k."""
    groups = chosen.select("tenant_id", F.col("optimal_k").alias("k"))
    specs = run_specs(groups, ["tenant_id"], "k", n_runs, 37, 7, init="random")
    fits = fit_many(matrix.join(groups.select("tenant_id"), "tenant_id", "left_semi"), specs, ["tenant_id"], **fit_kw)
    st = stability_of(fits, ["tenant_id"])
    scores = F.col("pair_scores")
    mean = F.when(F.size(scores) > 0, F.aggregate(scores, F.lit(0.0), lambda a, v: a + v) / F.size(scores)).otherwise(F.lit(0.0))
    out = st.select(
        "tenant_id", F.col("n_runs").cast("int"), F.col("k").alias("optimal_k"),
        mean.alias("mean_similarity"),
        F.array_min(scores).alias("min_similarity"), F.array_max(scores).alias("max_similarity"),
        scores.alias("all_similarities"),
    )
    # Tenants too small to be fitted have no pairs of runs.
    out = matrix.select("tenant_id").distinct().join(out, "tenant_id", "left").withColumns({
        "n_runs": F.coalesce("n_runs", F.lit(0)),
        "mean_similarity": F.coalesce("mean_similarity", F.lit(0.0)),
        "all_similarities": F.coalesce("all_similarities", F.array().cast("array<double>")),
    })
    m = F.round("mean_similarity", 12)
    return out.withColumn(
        "verdict", F.when(m > STABILITY_PASS, PASS).when(m > STABILITY_MARGINAL, MARGINAL).otherwise(FAIL)
    )


# ----------------------------------------------------------- Q3 outcomes ----

def outcome_metrics(drift: DataFrame, latest: DataFrame) -> DataFrame:
    """Per tenant: drift of churned against retained customers, precision of
    HIGH and recall of HIGH or MEDIUM, over customers with a known outcome."""
    j = drift.select("tenant_id", "customer_id", "drift_score", "risk_level").join(
        latest.select("tenant_id", "customer_id", "actual_churned"), ["tenant_id", "customer_id"]
    )
    churned = F.col("actual_churned") == 1
    high = F.col("risk_level") == "HIGH"
    flagged = F.col("risk_level").isin("HIGH", "MEDIUM")
    agg = j.groupBy("tenant_id").agg(
        F.count(F.lit(1)).alias("sample_size"),
        F.count_if(churned).alias("churned_count"),
        F.count_if(~churned).alias("retained_count"),
        F.avg(F.when(churned, F.col("drift_score"))).alias("mean_drift_churned"),
        F.avg(F.when(~churned, F.col("drift_score"))).alias("mean_drift_retained"),
        F.count_if(high).alias("_high"), F.count_if(high & churned).alias("_high_churned"),
        F.count_if(flagged & churned).alias("_flagged_churned"),
    )
    return agg.select(
        "tenant_id", F.col("sample_size").cast("long"), F.col("churned_count").cast("long"),
        F.col("retained_count").cast("long"), "mean_drift_churned", "mean_drift_retained",
        F.when(F.col("_high") > 0, F.col("_high_churned") / F.col("_high")).otherwise(F.lit(0.0)).alias("precision"),
        F.when(F.col("churned_count") > 0, F.col("_flagged_churned") / F.col("churned_count")).otherwise(F.lit(0.0)).alias("recall"),
    )


def validate_outcomes(summary: DataFrame, metrics: DataFrame, scored_tenants: DataFrame, min_rows: int = 5) -> DataFrame:
    """Q3 per scored tenant: INSUFFICIENT_DATA under ``min_rows`` raw outcome
    rows or joined customers, else PASS / MARGINAL / FAIL from the drift
    signal, precision and recall."""
    j = scored_tenants.select("tenant_id").distinct().join(summary.select("tenant_id", "total_rows"), "tenant_id", "left").join(
        metrics, "tenant_id", "left"
    )
    total = F.coalesce("total_rows", F.lit(0))
    sample = F.coalesce("sample_size", F.lit(0))
    insufficient = (total < min_rows) | (sample < min_rows)
    signal = F.coalesce(F.col("mean_drift_churned") > F.col("mean_drift_retained"), F.lit(False))
    p, r = F.round("precision", 12), F.round("recall", 12)
    verdict = (
        F.when(insufficient, INSUFFICIENT)
        .when(signal & (p > 0.5) & (r > 0.3), PASS)
        .when(signal | (p > 0.3) | (r > 0.2), MARGINAL)
        .otherwise(FAIL)
    )
    return j.select(
        "tenant_id", verdict.alias("verdict"),
        F.when(~insufficient, F.col("precision")).alias("precision"),
        F.when(~insufficient, F.col("recall")).alias("recall"),
        F.when(total < min_rows, total).otherwise(sample).cast("long").alias("sample_size"),
        (~insufficient).alias("sufficient_data"),
    )


# ---------------------------------------------------------- Q4 alignment ----

def _align_groups(matrix: DataFrame, groups_col: str, new_value: str, old_value: str, chosen: DataFrame,
                  names: DataFrame, n_runs: int, **fit_kw) -> DataFrame:
    """Fit both groups of each tenant (best of ``n_runs``) and align the new
    group's patterns to the old one's. Returns tenant_id, quality,
    new_pattern_count."""
    keys = ["tenant_id", groups_col]
    k = chosen.select("tenant_id", F.col("optimal_k").alias("k"))
    groups = matrix.select(*keys).distinct().join(k, "tenant_id")
    fits = best_of_runs(fit_many(matrix, run_specs(groups, keys, "k", n_runs, 42), keys, **fit_kw), keys)
    fits = fits.join(names, "tenant_id").withColumn("mkey", F.concat_ws("|", "tenant_id", groups_col))
    long = AL.array_loadings_long(fits, "mkey", "features")
    pairs = matrix.select("tenant_id").distinct().select(
        "tenant_id",
        F.concat_ws("|", "tenant_id", F.lit(new_value)).alias("model_id"),
        F.concat_ws("|", "tenant_id", F.lit(old_value)).alias("previous_model_id"),
    )
    aligned = AL.align(AL.similarity(pairs.drop("tenant_id"), AL.pattern_maps(long)))
    q = AL.quality(aligned)
    return q.join(pairs.select("tenant_id", "model_id"), "model_id").select("tenant_id", "quality", "new_pattern_count")


def alignment_verdict(q):
    q = F.round(q, 12)
    return F.when(q > ALIGN_PASS, PASS).when(q > ALIGN_MARGINAL, MARGINAL).otherwise(FAIL)


def validate_alignment(matrix: DataFrame, chosen: DataFrame, names: DataFrame, seed: int = 42,
                       n_runs: int = BEST_RUNS, **fit_kw) -> DataFrame:
    """Q4 on two seeded halves: n < 2k, or no k at all, is INSUFFICIENT_DATA; otherwise half B's
    patterns are aligned to half A's. ``names``: tenant_id, features (names)."""
    halves = cut_lineage(split_half(matrix, seed))
    sizes = halves.groupBy("tenant_id").agg(
        F.count_if(F.col("half") == "A").alias("size_a"), F.count_if(F.col("half") == "B").alias("size_b")
    )
    base = sizes.join(chosen.select("tenant_id", "optimal_k"), "tenant_id", "left")
    enough = base.where(F.col("size_a") + F.col("size_b") >= 2 * F.col("optimal_k"))
    m = matrix.join(halves, ["tenant_id", "customer_id"]).join(enough.select("tenant_id"), "tenant_id", "left_semi")
    q = _align_groups(m, "half", "B", "A", chosen, names, n_runs, **fit_kw)
    out = base.join(q, "tenant_id", "left")
    ok = F.coalesce(F.col("size_a") + F.col("size_b") >= 2 * F.col("optimal_k"), F.lit(False))
    return out.select(
        "tenant_id", F.col("size_a").cast("long"), F.col("size_b").cast("long"),
        F.when(ok, F.col("quality")).alias("quality"),
        F.when(ok, F.col("new_pattern_count")).cast("int").alias("new_pattern_count"),
        F.when(ok, alignment_verdict(F.col("quality"))).otherwise(F.lit(INSUFFICIENT)).alias("verdict"),
    )


def validate_alignment_temporal(windows: DataFrame, matrix: DataFrame, chosen: DataFrame, names: DataFrame,
                                seed: int = 42, n_runs: int = BEST_RUNS, **fit_kw) -> DataFrame:
    """Q4 over before/after windows (``windows``: tenant_id, window,
    customer_id, features). A tenant with an empty window falls back to the
    random halves of ``matrix``; a window with fewer than k rows is
    INSUFFICIENT_DATA; otherwise after is aligned to before."""
    sizes = windows.groupBy("tenant_id").agg(
        F.count_if(F.col("window") == "before").alias("size_before"),
        F.count_if(F.col("window") == "after").alias("size_after"),
    )
    base = chosen.select("tenant_id", "optimal_k").join(sizes, "tenant_id", "left").select(
        "tenant_id", "optimal_k",
        F.coalesce("size_before", F.lit(0)).alias("size_before"), F.coalesce("size_after", F.lit(0)).alias("size_after"),
    )
    empty = (F.col("size_before") == 0) | (F.col("size_after") == 0)
    small = F.coalesce(F.least("size_before", "size_after") < F.col("optimal_k"), F.lit(True))
    fit_tenants = base.where(~empty & ~small).select("tenant_id")
    w = windows.join(fit_tenants, "tenant_id", "left_semi")
    q = _align_groups(w, "window", "after", "before", chosen, names, n_runs, **fit_kw)
    fallback_tenants = base.where(empty).select("tenant_id")
    if fallback_tenants.isEmpty():
        # No tenant needs the random halves: skip planning their fits.
        fb = fallback_tenants.select(
            "tenant_id", F.lit(None).cast("double").alias("fb_quality"), F.lit(None).cast("string").alias("fb_verdict")
        )
    else:
        fb = validate_alignment(
            matrix.join(fallback_tenants, "tenant_id", "left_semi"), chosen.join(fallback_tenants, "tenant_id", "left_semi"),
            names, seed, n_runs, **fit_kw,
        ).select("tenant_id", F.col("quality").alias("fb_quality"), F.col("verdict").alias("fb_verdict"))
    out = base.join(q, "tenant_id", "left").join(fb, "tenant_id", "left")
    return out.select(
        "tenant_id",
        F.when(empty, F.lit("random")).otherwise(F.lit("temporal")).alias("method"),
        F.col("size_before").cast("long"), F.col("size_after").cast("long"),
        F.when(empty, F.col("fb_quality")).when(small, F.lit(None).cast("double")).otherwise(F.col("quality")).alias("quality"),
        F.when(empty, F.col("fb_verdict")).when(small, F.lit(INSUFFICIENT)).otherwise(alignment_verdict(F.col("quality"))).alias("verdict"),
    )
