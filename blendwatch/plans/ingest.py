"""Ingesting raw inputs into clean, keyed tables.

Each job validates rows, writes the rejects to a quarantine table with a
reason, keeps one row per key and *upserts* into the clean table: within the
partitions the input touches, keys present in the input are replaced and
other keys are kept. A rerun on the same input, or after a stop, therefore
produces the same table; nothing is ever appended twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blendwatch.functions.expressions import json_object_map, nan_to_null
from blendwatch.operators.features import ingest_snapshot_rows
from blendwatch.sinks.files import has_table, read_table, table_dir, upsert_partitions, write_partitions
from blendwatch.sources.feedback import latest_feedback_rows
from blendwatch.sources.tables import FIXED_FEATURE_NAMES


def snapshot_rejects(snapshots: DataFrame) -> DataFrame:
    """Raw rows whose extras are not a JSON object, with the reason."""
    parsed = json_object_map(F.col("custom_features"))
    reason = F.when(F.col("custom_features").isNull(), F.lit("custom_features is NULL")).when(
        parsed.isNull(), F.lit("custom_features is not a JSON object")
    )
    return snapshots.withColumn("reason", reason).where(F.col("reason").isNotNull())


def ingest_feature_snapshots(snapshots: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Quarantine bad rows, keep the latest row per tenant, customer and cycle
    and upsert them into the clean snapshot table partitioned by tenant and
    cycle. Returns the key with its bookkeeping columns."""
    spark = snapshots.sparkSession
    key = ["tenant_id", "customer_id", "cycle"]
    rejects = snapshot_rejects(snapshots)
    write_partitions(rejects, table_dir(spark, out_dir, "quarantine_feature_snapshots"), ["tenant_id", "cycle"])
    clean = ingest_snapshot_rows(snapshots)
    stored = upsert_partitions(clean, table_dir(spark, out_dir, "clean_feature_snapshots"), key, ["tenant_id", "cycle"])
    return stored.select(*key, "n_source_rows", "last_calculated_at", "json_valid", "is_late")


def ingest_feedback(churn_feedback: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Quarantine outcome rows that are NULL or not 0/1 and merge the newest
    usable outcome per tenant and customer into the feedback table."""
    spark = churn_feedback.sparkSession
    key = ["tenant_id", "customer_id"]
    bad = ~F.coalesce(F.col("actual_churned").isin(0, 1), F.lit(False))
    rejects = churn_feedback.where(bad).withColumn(
        "reason", F.when(F.col("actual_churned").isNull(), "actual_churned is NULL").otherwise("actual_churned is not 0 or 1")
    )
    write_partitions(rejects, table_dir(spark, out_dir, "quarantine_churn_feedback"), ["tenant_id"])
    counts = churn_feedback.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_reports"), F.count_if(bad).alias("n_rejected")
    )
    winners = latest_feedback_rows(churn_feedback, valid_only=True).join(counts, key)
    rows = winners.select(
        *key, "actual_churned", "feedback_date", "feedback_id",
        F.col("n_reports").cast("long"), F.col("n_rejected").cast("long"),
    )
    return upsert_partitions(rows, table_dir(spark, out_dir, "feedback"), key, ["tenant_id"]).select(*rows.columns)


def current_features(snapshots: DataFrame, updates: DataFrame) -> DataFrame:
    """Each customer's newest feature row, whole, from the monthly snapshots or the
    updates between them.

    A customer's row of the latest cycle meets the update with the latest
    ``event_time`` (ties: the largest ``update_id``); the update wins unless the
    snapshot was calculated later. Both are found in one pass over the rows."""
    features = [*FIXED_FEATURE_NAMES, "custom_features"]
    monthly = snapshots.select(
        "tenant_id", "customer_id", F.lit("snapshot").alias("source"), F.col("last_calculated_at").alias("calculated_at"),
        *features, F.struct("cycle", "last_calculated_at", F.xxhash64(*features)).alias("snapshot_order"),
    )
    between = updates.select(
        "tenant_id", "customer_id", F.lit("update").alias("source"), F.col("event_time").alias("calculated_at"),
        *features, F.struct("event_time", "update_id").alias("update_order"),
    )
    row = F.struct("source", "calculated_at", *features)
    newest = monthly.unionByName(between, allowMissingColumns=True).groupBy("tenant_id", "customer_id").agg(
        F.max_by(row, "snapshot_order").alias("s"), F.max_by(row, "update_order").alias("u")
    )
    later = F.col("s.calculated_at").isNull() | (F.col("u.calculated_at") >= F.col("s.calculated_at"))
    winner = F.when(F.col("u").isNotNull() & later, F.col("u")).otherwise(F.coalesce("s", "u"))
    out = newest.select("tenant_id", "customer_id", winner.alias("w")).select("tenant_id", "customer_id", "w.*")
    return out.withColumn("avg_reopen_count", nan_to_null(F.col("avg_reopen_count")))


def refresh_feature_store(snapshots: DataFrame, updates: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Upsert ``current_features`` into the feature store by tenant and customer. A row
    older than the stored one changes nothing, so partial inputs may come in any order."""
    spark = snapshots.sparkSession
    key = ["tenant_id", "customer_id"]
    path = table_dir(spark, out_dir, "feature_store")
    rows = current_features(snapshots, updates)
    columns = rows.columns
    if has_table(spark, path):
        held = read_table(spark, path).select(*key, F.col("calculated_at").alias("held"))
        rows = rows.join(held, key, "left").where(F.col("held").isNull() | (F.col("calculated_at") >= F.col("held")))
    return upsert_partitions(rows.select(*columns), path, key, ["tenant_id"]).select(*columns)
