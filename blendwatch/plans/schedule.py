"""The monthly production run: the models each tenant needs, then everyone's drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blendwatch.operators import scoring as SC
from blendwatch.operators.features import resolve_cycle
from blendwatch.operators.models import active_models, distinct_loadings
from blendwatch.plans.cycles import score_cycle_drift
from blendwatch.plans.training import train
from blendwatch.session import cut_lineage
from blendwatch.sinks.files import table_dir, write_partitions
from blendwatch.sources.config import active_tenants


def tenant_plan(snapshots: DataFrame, tenant_config: DataFrame, saved_models: DataFrame, model_loadings: DataFrame, cycle) -> DataFrame:
    """Each active tenant with its customers in the cycle, its active model, the reason
    to retrain it (NULL if there is none) and whether the tenant needs a fit."""
    present = snapshots.where(F.col("cycle") == F.lit(cycle)).groupBy("tenant_id").agg(F.count_distinct("customer_id").alias("present"))
    flagged = SC.retraining_trigger(snapshots, saved_models, model_loadings, cycle).where("retrain_required").select("tenant_id", "reason")
    current = active_models(saved_models).select("tenant_id", F.col("model_id").alias("old_model_id"))
    plan = active_tenants(tenant_config).join(present, "tenant_id", "left").join(current, "tenant_id", "left").join(flagged, "tenant_id", "left")
    unfit = F.col("old_model_id").isNull() | F.col("reason").isNotNull()
    return plan.select(
        "tenant_id", F.coalesce("present", F.lit(0)).cast("long").alias("customers"), "old_model_id", "reason",
        (F.col("present").isNotNull() & unfit).alias("needs_fit"),
    )


def register(saved_models: DataFrame, model_loadings: DataFrame, new_models: DataFrame, new_loadings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Models and loadings with the new ones added. A tenant's earlier active models
    retire; a model that a run of the same cycle had added is replaced."""
    fresh = new_models.select("tenant_id", F.col("model_id").alias("new_id"))
    status = F.when(F.col("new_id").isNotNull() & (F.col("status") == "active"), "retired").otherwise(F.col("status"))
    kept = saved_models.join(fresh, "tenant_id", "left").where("new_id is null or model_id != new_id").withColumn("status", status)
    old_loadings = distinct_loadings(model_loadings).join(new_models.select("model_id"), "model_id", "left_anti")
    return (
        kept.select(*saved_models.columns).unionByName(new_models.select(*saved_models.columns)),
        old_loadings.unionByName(new_loadings.select(*old_loadings.columns)),
    )


def run_scheduled_cycle(snapshots: DataFrame, tenant_config: DataFrame, feature_registry: DataFrame, saved_models: DataFrame,
                        model_loadings: DataFrame, cycle=None, out_dir: str | None = None, **fit_kw) -> DataFrame:
    """Run one cycle for all active tenants; one row per tenant with what was done.

    Tenants without a model get one, models that no longer fit are replaced and the
    others are used again. A tenant whose fit fails keeps its model, if it has one.
    The tables ``model_loadings`` and ``saved_models`` hold all models after the run, by
    ``run_cycle``: loadings are stored before the models that need them, and the next
    run reads them as its input."""
    spark = snapshots.sparkSession
    cycle = resolve_cycle(snapshots, cycle)
    plan = cut_lineage(tenant_plan(snapshots, tenant_config, saved_models, model_loadings, cycle))
    run = train(snapshots, tenant_config.join(plan.where("needs_fit"), "tenant_id", "left_semi"), feature_registry, cycle, **fit_kw)
    new_models = cut_lineage(run.models)
    models, loadings = register(saved_models, model_loadings, new_models, run.loadings)

    def stored(table: DataFrame, name: str) -> DataFrame:
        return write_partitions(table.withColumn("run_cycle", F.lit(cycle)), table_dir(spark, out_dir, name), ["run_cycle"]).drop("run_cycle")

    loadings = stored(loadings, "model_loadings")
    models = stored(models, "saved_models")
    in_use = models.join(plan, "tenant_id", "left_semi")
    drift = score_cycle_drift(snapshots, in_use, loadings, feature_registry, cycle, out_dir)
    scored = drift.groupBy("tenant_id").agg(F.count(F.lit(1)).alias("scored"), F.count_if(F.col("risk_level") == "HIGH").alias("high"))

    done = plan.join(new_models.select("tenant_id", "model_id"), "tenant_id", "left").join(
        run.status.select("tenant_id", "error"), "tenant_id", "left").join(scored, "tenant_id", "left")
    action = (
        F.when(F.col("customers") == 0, "no_customers").when(~F.col("needs_fit"), "reused").when(F.col("model_id").isNull(), "failed")
        .when(F.col("old_model_id").isNull(), "trained").otherwise("retrained")
    )
    return done.withColumn("action", action).select(
        "tenant_id", "action", "customers",
        F.coalesce("scored", F.lit(0)).cast("long").alias("customers_scored"),
        F.coalesce("high", F.lit(0)).cast("long").alias("high_risk"),
        F.when(F.col("action") == "retrained", F.col("reason")).when(F.col("action") == "failed", F.col("error")).alias("message"),
    )
