"""Scoring cycles with saved models: one cycle's drift table, or the whole
history, written as partitioned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blendwatch.operators import labels as LB
from blendwatch.operators import scoring as SC
from blendwatch.operators.features import resolve_cycle
from blendwatch.session import cut_lineage
from blendwatch.sinks.files import table_dir, write_partitions

DRIFT_COLUMNS = [
    "tenant_id", "customer_id", "drift_score", "risk_level", "pattern_moved_from", "pattern_moved_toward",
    "has_previous_state", "is_cold_start",
]
DRIFT_TABLE_COLUMNS = [
    "tenant_id", "cycle", "customer_id", "drift_score", "risk_level", "pattern_moved_from", "pattern_moved_toward",
    "threshold_high", "threshold_medium", "has_previous_state", "is_cold_start", "scoring_mode",
]


def drift_table(snapshots: DataFrame, saved_models: DataFrame, model_loadings: DataFrame,
                feature_registry: DataFrame, cycle=None, keep: tuple[str, ...] = ()) -> DataFrame:
    """The cycle's drift table (with blends) under each tenant's active model, with the
    columns ``keep`` of the scores."""
    labels = LB.unique_labels(saved_models, model_loadings, feature_registry)
    return SC.cycle_drift_table(snapshots, saved_models, model_loadings, labels, resolve_cycle(snapshots, cycle), keep)


def blend_rows(drift: DataFrame, labels: DataFrame) -> DataFrame:
    """Long labelled blends from a drift table's packed blends."""
    ex = drift.select("tenant_id", "cycle", "customer_id", "model_id", F.posexplode("blend").alias("pattern_idx", "blend"))
    return ex.withColumn("pattern_idx", F.col("pattern_idx").cast("int")).join(
        labels.select("model_id", "pattern_idx", "label"), ["model_id", "pattern_idx"], "left"
    ).select("tenant_id", "cycle", "customer_id", "pattern_idx", "label", "blend")


def score_cycle_drift(snapshots: DataFrame, saved_models: DataFrame, model_loadings: DataFrame,
                      feature_registry: DataFrame, cycle=None, out_dir: str | None = None, write: bool = True) -> DataFrame:
    """Score one cycle, compare with each tenant's previous cycle and write the
    blends and the drift table, replacing only the scored cycle's partitions."""
    spark = snapshots.sparkSession
    labels = LB.unique_labels(saved_models, model_loadings, feature_registry)
    cycle = resolve_cycle(snapshots, cycle)
    d = cut_lineage(SC.cycle_drift_table(snapshots, saved_models, model_loadings, labels, cycle))
    if write:
        write_partitions(blend_rows(d, labels), table_dir(spark, out_dir, "blends"), ["tenant_id", "cycle"])
        d = write_partitions(d.select(*DRIFT_TABLE_COLUMNS), table_dir(spark, out_dir, "drift_scores"), ["tenant_id", "cycle"])
    return d.select(*DRIFT_COLUMNS)


def backfill_drift_history(snapshots: DataFrame, saved_models: DataFrame, model_loadings: DataFrame,
                           out_dir: str | None = None, write: bool = True) -> DataFrame:
    """Drift for every cycle after each tenant's first, written partitioned by
    cycle so a rerun replaces only the cycles it recomputes."""
    spark = snapshots.sparkSession
    d = SC.backfill_drift(snapshots, saved_models, model_loadings)
    if write:
        d = write_partitions(d, table_dir(spark, out_dir, "drift_history"), ["cycle"])
    return d.select("tenant_id", "customer_id", "cycle", "previous_cycle", "drift_score", "has_previous_state", "risk_level")
