"""Every customer's current pattern, drift and risk, kept up to date by feature updates.

The first micro-batch profiles all customers from the monthly snapshots; later ones store
only customers whose features changed, and all those of tenants whose active model has been
retrained. A profile carries the features it rests on and the customer's blend in the
previous cycle, so a new update or model needs no earlier update to be read again. The
newest profile of a customer is the one of the latest batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blendwatch.functions.expressions import nan_to_null
from blendwatch.operators import scoring as SC
from blendwatch.operators.features import calculation_order, deduplicate_snapshots, latest_cycle
from blendwatch.operators.labels import unique_labels
from blendwatch.operators.models import active_models, model_matrices
from blendwatch.plans.reports import dominant_from_packed
from blendwatch.session import cut_lineage
from blendwatch.sources.tables import FIXED_FEATURE_NAMES
from blendwatch.streaming.updates import MERGE_EVERY, ReadModels, process_updates, start_updates

CUSTOMER = ["tenant_id", "customer_id"]
FEATURES = [*FIXED_FEATURE_NAMES, "custom_features"]
PROFILE_COLUMNS = [
    *CUSTOMER, "source", "calculated_at", "dominant", "dominant_blend", "has_previous_state", "drift_score", "risk_level",
]


def _monthly_features(snapshots: DataFrame, latest) -> DataFrame:
    """Each customer's newest snapshot row; ``listed`` if it is of the latest cycle."""
    row = F.struct("cycle", F.col("last_calculated_at").alias("calculated_at"), *FEATURES)
    newest = snapshots.groupBy(*CUSTOMER).agg(F.max_by(row, F.struct("cycle", calculation_order(snapshots))).alias("r"))
    return newest.select(*CUSTOMER, "r.*").select(
        *CUSTOMER, F.lit("snapshot").alias("source"), "calculated_at", F.lit(None).cast("long").alias("update_id"),
        (F.col("cycle") == F.lit(latest)).alias("listed"), *FEATURES,
    )


def _with_updates(held: DataFrame, new: DataFrame) -> DataFrame:
    """Profiles or snapshot rows with each customer's newest update in place of older
    features. ``changed`` marks customers with an update that counts."""
    update = F.struct(F.lit("update").alias("source"), F.col("event_time").alias("calculated_at"), "update_id", *FEATURES)
    newest = new.groupBy(*CUSTOMER).agg(F.max_by(update, F.struct("event_time", "update_id")).alias("u"))
    at, u = F.struct("calculated_at", "update_id"), F.struct("u.calculated_at", "u.update_id")
    later = F.when(F.col("source") == "update", u > at).otherwise(
        F.col("calculated_at").isNull() | (F.col("u.calculated_at") >= F.col("calculated_at")))
    joined = held.join(newest, CUSTOMER, "full").withColumn("later", F.col("u").isNotNull() & F.coalesce(later, F.lit(False)))
    out = joined.withColumns({c: F.when(F.col("later"), F.col(f"u.{c}")).otherwise(F.col(c)) for c in
                              ["source", "calculated_at", "update_id", *FEATURES]})
    out = out.withColumn("changed", F.col("later") | (F.col("u").isNotNull() & ~F.col("listed")))
    return out.withColumn("listed", F.col("u").isNotNull() | F.col("listed")).withColumn(
        "avg_reopen_count", nan_to_null(F.col("avg_reopen_count"))).drop("u", "later")


def _references(snapshots: DataFrame, cycles: DataFrame, latest, matrices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Under the given models, the blends of each tenant's last cycle before the latest,
    and the risk thresholds of the latest cycle (with fallbacks, for every model).
    ``cycles`` has the cycles of each tenant."""
    previous = cycles.where(F.col("cycle") < F.lit(latest)).join(matrices.select("tenant_id"), "tenant_id", "left_semi").groupBy(
        "tenant_id").agg(F.max("cycle").alias("previous_cycle"))
    # Literals, so that rows of other cycles are left out by the scan.
    needed = [latest, *(r[0] for r in previous.select("previous_cycle").distinct().collect())]
    known = snapshots.where(F.col("cycle").isin(*needed)).join(matrices.select("tenant_id"), "tenant_id", "left_semi")
    rows = deduplicate_snapshots(known).join(previous, "tenant_id", "left").where(
        (F.col("cycle") == F.lit(latest)) | (F.col("cycle") == F.col("previous_cycle")))
    scored = cut_lineage(SC.score_rows(rows, matrices, [*CUSTOMER, "cycle"]))
    before = scored.where(F.col("cycle") < F.lit(latest)).select(*CUSTOMER, F.col("blend").alias("previous_blend"))
    drift = scored.where(F.col("cycle") == F.lit(latest)).join(before, CUSTOMER).select(
        "tenant_id", SC.drift_between(F.col("blend"), F.col("previous_blend")).alias("drift_score"), F.lit(True).alias("has_previous_state"))
    thresholds = matrices.select("tenant_id", "model_id").join(SC.thresholds_from(drift, ["tenant_id"]), "tenant_id", "left").select(
        "tenant_id", "model_id", F.coalesce("threshold_high", F.lit(SC.FALLBACK_HIGH)).alias("high"),
        F.coalesce("threshold_medium", F.lit(SC.FALLBACK_MEDIUM)).alias("medium"))
    return before, thresholds


def _newest(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the latest batch for each value of ``keys``."""
    rest = [c for c in rows.columns if c not in (*keys, "batch")]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*rest), "batch").alias("r")).select(*keys, "r.*")


def _profiler(snapshots: DataFrame, feature_registry: DataFrame, read_models: ReadModels, folder: str,
              merge_every: int) -> Callable[[DataFrame, int], DataFrame]:
    cycles = cut_lineage(snapshots.select("tenant_id", "cycle").distinct())
    latest = latest_cycle(cycles)

    def stored(spark: SparkSession, name: str, since: int, batch_id: int) -> DataFrame:
        return spark.read.parquet(f"{folder}/{name}").where(F.col("batch").between(since, batch_id - 1))

    def profiles(new: DataFrame, batch_id: int) -> DataFrame:
        spark = new.sparkSession
        saved_models, model_loadings = read_models()
        matrices = cut_lineage(model_matrices(active_models(saved_models), model_loadings))
        if batch_id:
            known = cut_lineage(_newest(stored(spark, "thresholds", 0, batch_id), ["tenant_id"]))
            retrained = matrices.join(known, ["tenant_id", "model_id"], "left_anti")
            held = _newest(stored(spark, "results", (batch_id - 1) // merge_every * merge_every, batch_id), CUSTOMER)
            wanted = held.join(new.select(*CUSTOMER, F.lit(True).alias("updated")).distinct(), CUSTOMER, "left").join(
                retrained.select("tenant_id", F.lit(True).alias("rescored")), "tenant_id", "left"
            ).where("updated or rescored").drop("updated", "rescored")
        else:
            known, retrained, held = None, matrices, None
            wanted = _monthly_features(snapshots, latest).withColumn("previous_blend", F.lit(None).cast("array<double>"))
        # Also written if it is empty, so a repeated batch replaces what it wrote before.
        before, thresholds = _references(snapshots, cycles, latest, retrained)
        thresholds = cut_lineage(thresholds)
        thresholds.write.mode("overwrite").parquet(f"{folder}/thresholds/batch={batch_id}")
        if known:
            thresholds = thresholds.unionByName(known.join(thresholds, "tenant_id", "left_anti"))

        rescored = thresholds.select("tenant_id").join(retrained, "tenant_id", "left_semi").withColumn("rescored", F.lit(True))
        rows = _with_updates(wanted.select(*CUSTOMER, "source", "calculated_at", "update_id", "listed", *FEATURES, "previous_blend"), new)
        rows = rows.join(rescored, "tenant_id", "left")
        if batch_id:
            rows = rows.where("changed or rescored")
        rows = cut_lineage(rows.join(before.withColumnRenamed("previous_blend", "newer"), CUSTOMER, "left").withColumn(
            "previous_blend", F.when(F.col("rescored"), F.col("newer")).otherwise(F.col("previous_blend"))
        ).drop("newer", "rescored", "changed"))
        scored = cut_lineage(SC.score_rows(rows, matrices, CUSTOMER).select(*CUSTOMER, "model_id", "blend"))
        named = dominant_from_packed(scored, unique_labels(saved_models, model_loadings, feature_registry))
        returning = F.col("previous_blend").isNotNull()
        drift = F.when(returning, SC.drift_between(F.col("blend"), F.col("previous_blend"))).otherwise(0.0)
        level = F.when(returning, SC.risk_level(F.col("drift_score"), F.col("high"), F.col("medium"))).otherwise("LOW")
        changes = (
            rows.join(scored, CUSTOMER, "left").join(named, CUSTOMER, "left").join(thresholds.drop("model_id"), "tenant_id", "left")
            .withColumn("has_previous_state", returning).withColumn("drift_score", drift).withColumn("risk_level", level).drop("high", "medium")
        )
        if held is None or batch_id % merge_every:
            return changes
        return changes.unionByName(held.join(changes.select(*CUSTOMER), CUSTOMER, "left_anti"))

    return profiles


def current_profiles(results: DataFrame, merge_every: int = MERGE_EVERY) -> DataFrame:
    """One row per customer from the stored ``results``: those of the latest cycle and those
    with an update since, in tenants with a model."""
    last = results.agg(F.max("batch")).first()[0] or 0
    shown = results.select(*PROFILE_COLUMNS, "listed", "model_id", "batch")
    newest = _newest(shown.where(F.col("batch") >= last - last % merge_every), CUSTOMER)
    return newest.where("listed and model_id is not null").select(*PROFILE_COLUMNS)


def customer_profiles(stream: DataFrame, snapshots: DataFrame, feature_registry: DataFrame, read_models: ReadModels, folder: str,
                      merge_every: int = MERGE_EVERY) -> DataFrame:
    """Take up all waiting updates and return every customer's current profile: dominant
    pattern, drift since the cycle before the latest, and risk by the latest cycle's
    thresholds, which updates don't move.

    Models are read for every micro-batch. ``snapshots`` are those the stream started from;
    a new monthly cycle starts in a new ``folder``."""
    profile = _profiler(snapshots, feature_registry, read_models, folder, merge_every)
    return current_profiles(process_updates(stream, folder, profile), merge_every)


def keep_profiles(stream: DataFrame, snapshots: DataFrame, feature_registry: DataFrame, read_models: ReadModels, folder: str,
                  every: str = "1 minute", merge_every: int = MERGE_EVERY) -> StreamingQuery:
    """``customer_profiles`` as a stream that runs until it is stopped; read its state with
    ``current_profiles`` from the Parquet files in ``folder/results``."""
    return start_updates(stream, folder, _profiler(snapshots, feature_registry, read_models, folder, merge_every), every)
