"""Watching from the update feed whether each tenant's active model still fits."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blendwatch.operators import scoring as SC
from blendwatch.operators.models import active_models, model_matrices
from blendwatch.streaming.updates import process_updates

MAX_INCREASE_PCT = 20.0


def model_health(stream: DataFrame, read_models: Callable[[], tuple[DataFrame, DataFrame]], folder: str) -> DataFrame:
    """Per tenant and day of ``event_time``, the error of the active model on the day's
    updates against its error at training, both per customer.

    ``read_models`` returns the saved models and their loadings; it is called for every
    micro-batch, so a model retrained while the stream runs is used from then on. Each
    update is stored with the model that measured it, and those that an earlier model
    measured are measured again for the result, so it never mixes models."""
    def measured(updates: DataFrame, models: DataFrame, loadings: DataFrame, keep: list[str]) -> DataFrame:
        return SC.score_rows(updates, model_matrices(models, loadings), keep, with_projection=True).select(*keep, "model_id", "proj_sq")

    def errors(new: DataFrame, _batch_id: int) -> DataFrame:
        models, loadings = read_models()
        return new.join(measured(new, active_models(models), loadings, ["update_id"]), "update_id", "left")

    updates = process_updates(stream, folder, errors).drop("batch")
    saved_models, loadings = read_models()
    active = active_models(saved_models)
    current = updates.join(active.select("tenant_id", F.col("model_id").alias("active_id")), "tenant_id")
    fits = F.col("model_id").eqNullSafe(F.col("active_id"))
    columns = ["tenant_id", "event_time"]
    earlier = current.where(~fits).drop("model_id", "active_id", "proj_sq")
    errors_now = current.where(fits).select(*columns, "proj_sq").unionByName(
        measured(earlier, active, loadings, columns).select(*columns, "proj_sq")
    )
    days = errors_now.groupBy("tenant_id", F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("updates"), F.sqrt(F.sum("proj_sq") / F.count(F.lit(1))).alias("rms_error")
    )
    trained_on = F.col("customers_at_training")
    base, now = F.col("baseline_rms"), F.col("rms_error")
    return (
        days.join(active, "tenant_id")
        .withColumn("baseline_rms", F.when(trained_on > 0, F.col("baseline_error") / F.sqrt(trained_on)))
        .withColumn("error_increase_pct", F.when(base == 0, 0.0).when(base.isNotNull(), 100 * (now - base) / base))
        .select(
            "tenant_id", "day", "model_id", "updates", "rms_error", "baseline_rms", "error_increase_pct",
            F.coalesce(F.col("error_increase_pct") > MAX_INCREASE_PCT, F.lit(False)).alias("retrain_suggested"),
        )
    )
