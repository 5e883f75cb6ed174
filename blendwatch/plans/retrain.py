"""Retraining only the tenants whose active model went stale.

The retraining trigger flags tenants whose reconstruction error or customer
base grew past its limits. Only those tenants are refitted on the latest
cycle; each new model is aligned with the model it replaces, written to the
model registry as active, and the old one is marked retired.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blendwatch.operators import alignment as AL
from blendwatch.operators import scoring as SC
from blendwatch.operators.models import active_models, distinct_loadings
from blendwatch.plans.training import train
from blendwatch.session import cut_lineage
from blendwatch.sinks.files import table_dir, write_table


def retrain_flagged_tenants(snapshots: DataFrame, tenant_config: DataFrame, feature_registry: DataFrame,
                            saved_models: DataFrame, model_loadings: DataFrame, out_dir: str | None = None,
                            write: bool = True, **fit_kw) -> DataFrame:
    """Refit flagged tenants, register the new models and their lineage.

    Every flagged tenant has a row. One that could not be refitted keeps its active
    model: ``new_k`` is NULL, with quality 0 and no new patterns."""
    spark = snapshots.sparkSession
    trigger = SC.retraining_trigger(snapshots, saved_models, model_loadings)
    flagged = cut_lineage(trigger.where("retrain_required").select("tenant_id"))
    old = active_models(saved_models).join(flagged, "tenant_id", "left_semi").select(
        "tenant_id", F.col("model_id").alias("old_model_id")
    )
    run = train(snapshots, tenant_config.join(flagged, "tenant_id", "left_semi"), feature_registry, **fit_kw)
    new_models = run.models.join(flagged, "tenant_id", "left_semi")
    new_loads = run.loadings.join(new_models.select("model_id"), "model_id", "left_semi")
    pairs = new_models.select("tenant_id", "model_id").join(old, "tenant_id").select(
        "model_id", F.col("old_model_id").alias("previous_model_id")
    )
    maps = AL.pattern_maps(distinct_loadings(model_loadings).unionByName(new_loads))
    aligned = cut_lineage(AL.align(AL.similarity(pairs, maps)))
    q = AL.quality(aligned)
    result = old.join(new_models.select("tenant_id", "model_id", F.col("k").alias("new_k")), "tenant_id", "left").join(
        q.select("model_id", "quality", "new_pattern_count"), "model_id", "left"
    ).select(
        "tenant_id", "old_model_id", F.col("new_k").cast("int"),
        F.coalesce("quality", F.lit(0.0)).alias("quality"),
        F.coalesce("new_pattern_count", F.lit(0)).cast("int").alias("new_pattern_count"),
    )
    if write:
        retired = old.join(new_models, "tenant_id", "left_semi").select(F.col("old_model_id").alias("model_id"), F.lit(True).alias("_retire"))
        registry = saved_models.join(retired, "model_id", "left").withColumn(
            "status", F.when(F.col("_retire"), F.lit("retired")).otherwise(F.col("status"))
        ).drop("_retire")
        registry = registry.unionByName(new_models.select(*saved_models.columns))
        write_table(registry, table_dir(spark, out_dir, "saved_models"))
        write_table(distinct_loadings(model_loadings).unionByName(new_loads), table_dir(spark, out_dir, "model_loadings"))
        write_table(aligned, table_dir(spark, out_dir, "model_lineage"))
    return result
