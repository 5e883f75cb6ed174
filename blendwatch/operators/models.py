"""Saved pattern models: which one is active, their pattern matrices, and an
inventory of every tenant's retrains.

Models are one to a few per tenant, with k x d loadings each. A model's pattern
matrix is joined to the rows it scores, so any number of tenants can be scored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def active_models(saved_models: DataFrame) -> DataFrame:
    """The model scoring uses per tenant: status active, latest trained_at,
    then largest model_id."""
    return (
        saved_models.where(F.col("status") == "active")
        .groupBy("tenant_id")
        .agg(F.max_by(F.struct(*saved_models.columns), F.struct("trained_at", "model_id")).alias("m"))
        .select("m.*")
    )


def distinct_loadings(model_loadings: DataFrame) -> DataFrame:
    """Loadings with redelivered copies removed (copies share all values)."""
    return model_loadings.dropDuplicates(["model_id", "pattern_idx", "feature"])


def pattern_vectors(saved_models: DataFrame, model_loadings: DataFrame) -> DataFrame:
    """One row per model and pattern with ``h``: loadings in the model's
    feature order (a feature without a loading row counts 0)."""
    names = saved_models.select("model_id", F.posexplode("feature_names").alias("j", "feature"))
    pats = saved_models.where(F.col("k") > 0).select(
        "model_id", F.explode(F.sequence(F.lit(0), F.col("k") - 1)).alias("pattern_idx")
    )
    grid = pats.join(names, "model_id")
    cells = grid.join(distinct_loadings(model_loadings), ["model_id", "pattern_idx", "feature"], "left")
    return cells.groupBy("model_id", "pattern_idx").agg(
        F.array_sort(F.collect_list(F.struct("j", F.coalesce("loading", F.lit(0.0)).alias("l")))).alias("s")
    ).select("model_id", "pattern_idx", F.col("s.l").alias("h"))


def model_matrices(models: DataFrame, model_loadings: DataFrame) -> DataFrame:
    """Per model (from ``models``): tenant, k, feature names, scaler maxima and
    H as an array of pattern rows ordered by pattern index."""
    vec = pattern_vectors(models, model_loadings)
    H = vec.groupBy("model_id").agg(F.array_sort(F.collect_list(F.struct("pattern_idx", "h"))).alias("s")).select(
        "model_id", F.col("s.h").alias("H")
    )
    return models.select("model_id", "tenant_id", "k", "feature_names", "feature_max").join(H, "model_id")


def tenant_model_inventory(saved_models: DataFrame, model_loadings: DataFrame) -> DataFrame:
    """Every saved model in training order per tenant, with its state and
    whether its loadings are complete."""
    counts = distinct_loadings(model_loadings).groupBy("model_id").agg(F.count(F.lit(1)).alias("n_loadings"))
    active = active_models(saved_models).select("model_id", F.lit(True).alias("chosen"))
    w = Window.partitionBy("tenant_id").orderBy("trained_at", "model_id")
    out = saved_models.join(counts, "model_id", "left").join(active, "model_id", "left")
    n_load = F.coalesce(F.col("n_loadings"), F.lit(0)).cast("long")
    n_feat = F.size("feature_names").cast("int")
    return out.select(
        "model_id", "tenant_id", F.row_number().over(w).cast("int").alias("version"), "status", "k",
        n_feat.alias("n_features"), n_load.alias("n_loadings"),
        (n_load == F.col("k") * n_feat).alias("complete"),
        F.coalesce(F.col("chosen"), F.lit(False)).alias("is_active_choice"),
    )


# Reference SQL (DuckDB) for ``tenant_model_inventory``.
TENANT_MODEL_INVENTORY_SQL = """
WITH l AS (SELECT model_id, count(*) AS n FROM (SELECT DISTINCT model_id, pattern_idx, feature FROM model_loadings) GROUP BY model_id),
act AS (SELECT model_id FROM (SELECT model_id, row_number() OVER (PARTITION BY tenant_id ORDER BY trained_at DESC, model_id DESC) AS rn
                              FROM saved_models WHERE status = 'active') WHERE rn = 1)
SELECT m.model_id, m.tenant_id,
       CAST(row_number() OVER (PARTITION BY m.tenant_id ORDER BY m.trained_at, m.model_id) AS INTEGER) AS version,
       m.status, m.k, CAST(len(m.feature_names) AS INTEGER) AS n_features, CAST(COALESCE(l.n, 0) AS BIGINT) AS n_loadings,
       COALESCE(l.n, 0) = m.k * len(m.feature_names) AS complete, act.model_id IS NOT NULL AS is_active_choice
FROM saved_models m LEFT JOIN l USING (model_id) LEFT JOIN act USING (model_id)
"""
