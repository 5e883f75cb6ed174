"""Customer profiles from a stream of updates equal those worked out at once from all
snapshots and updates, whatever the order of arrival and whichever model came when."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from blendwatch import jobs
from blendwatch.operators import scoring as SC
from blendwatch.operators.features import deduplicate_snapshots, latest_cycle
from blendwatch.operators.labels import unique_labels
from blendwatch.operators.models import active_models, model_matrices
from blendwatch.plans.ingest import current_features
from blendwatch.plans.reports import dominant_from_packed
from blendwatch.sources.tables import Tables
from blendwatch.streaming.profiles import customer_profiles
from blendwatch.streaming.updates import read_updates


def worked_out(t, saved_models):
    """Profiles by customer, computed without the stream."""
    latest = latest_cycle(t.feature_snapshots)
    matrices = model_matrices(active_models(saved_models), t.model_loadings)
    labels = unique_labels(saved_models, t.model_loadings, t.feature_registry)
    features = current_features(t.feature_snapshots, t.feature_updates)
    blends = SC.score_rows(features, matrices, ["tenant_id", "customer_id", "source"]).persist()
    names = {(r[0], r[1]): (r.dominant, r.dominant_blend) for r in dominant_from_packed(blends, labels).collect()}
    cycles = t.feature_snapshots.where(F.col("cycle") < F.lit(latest)).groupBy("tenant_id").agg(F.max("cycle").alias("cycle"))
    earlier = SC.score_rows(deduplicate_snapshots(t.feature_snapshots).join(cycles, ["tenant_id", "cycle"]), matrices, ["tenant_id", "customer_id"])
    drift = SC.cycle_drift_table(t.feature_snapshots, saved_models, t.model_loadings, labels)
    limits = {r.tenant_id: (r.threshold_high, r.threshold_medium) for r in SC.thresholds_from(drift, ["tenant_id"]).collect()}
    listed = t.feature_snapshots.where(F.col("cycle") == F.lit(latest)).select("tenant_id", "customer_id").union(
        t.feature_updates.select("tenant_id", "customer_id")).distinct()
    rows = blends.join(listed, ["tenant_id", "customer_id"]).join(
        earlier.select("tenant_id", "customer_id", F.col("blend").alias("before")), ["tenant_id", "customer_id"], "left"
    ).withColumn("drift", SC.drift_between(F.col("blend"), F.col("before"))).collect()
    out = {}
    for r in rows:
        high, medium = limits.get(r.tenant_id, (1.0, 0.5))
        moved = r.drift if r.before else 0.0
        level = "HIGH" if moved > high else "MEDIUM" if moved > medium else "LOW"
        out[r.tenant_id, r.customer_id] = (r.source, *names[r.tenant_id, r.customer_id], r.before is not None, moved, level)
    return out


def compare(profiles, want):
    got = {(r.tenant_id, r.customer_id): (r.source, r.dominant, r.dominant_blend, r.has_previous_state, r.drift_score, r.risk_level)
           for r in profiles.collect()}
    assert got.keys() == want.keys() and len(want) > 20
    for key, row in want.items():
        assert got[key][:2] + got[key][3:4] + got[key][5:] == row[:2] + row[3:4] + row[5:], key
        assert got[key][2] == pytest.approx(row[2], abs=1e-7) and got[key][4] == pytest.approx(row[4], abs=1e-7)


def test_profiles_in_any_order_and_across_a_retrain(spark, data_root, scratch_dir):
    t = Tables(spark, f"{data_root}/sf0.001")
    # The newest updates come first, and some of them once more at the end.
    updates = t.feature_updates.persist()
    middle = updates.agg(F.percentile_approx("event_time", 0.5)).first()[0]
    path = f"{scratch_dir}/feature_updates.parquet"
    older = F.col("event_time") < F.lit(middle).cast("timestamp_ntz")
    models = t.saved_models
    in_force = [models]

    def read_models():
        return in_force[0], t.model_loadings

    def take_up():
        return customer_profiles(read_updates(spark, scratch_dir, 1), t.feature_snapshots, t.feature_registry, read_models,
                                 f"{scratch_dir}/state", merge_every=2)

    updates.where(~older).coalesce(1).write.parquet(path)
    take_up()
    # A made-up rollback: retired models take over from the active ones.
    swapped = F.when(F.col("status") == "active", "retired").when(F.col("status") == "retired", "active").otherwise(F.col("status"))
    in_force[0] = models.withColumn("status", F.when(F.col("tenant_id") > "tn_h", swapped).otherwise(F.col("status")))
    lost = active_models(models).join(active_models(in_force[0]), "tenant_id", "left_anti").select("tenant_id")
    in_force[0] = in_force[0].join(lost.withColumn("lost", F.lit(True)), "tenant_id", "left").withColumn(
        "status", F.when(F.col("lost") & (F.col("status") == "retired"), "active").otherwise(F.col("status"))).drop("lost").persist()
    updates.where(older).coalesce(1).write.mode("append").parquet(path)
    take_up()
    updates.where(~older).limit(20).coalesce(1).write.mode("append").parquet(path)
    want = worked_out(t, in_force[0])
    compare(take_up(), want)
    assert {row[0] for row in want.values()} == {"snapshot", "update"}
    compare(take_up(), want)  # nothing is waiting, nothing changes


def test_only_the_compared_cycles_are_read_for_drift(spark, data_root, scratch_dir, monkeypatch):
    base = f"{data_root}/sf0.001"
    t = Tables(spark, base)
    latest = latest_cycle(t.feature_snapshots)
    before = t.feature_snapshots.where(F.col("cycle") < F.lit(latest)).agg(F.max("cycle")).first()[0]
    # A made-up gap: half of the tenants have no rows in the cycle before the latest.
    snapshots = t.feature_snapshots.where((F.col("tenant_id") > "tn_h") | (F.col("cycle") != F.lit(before)))
    tables = SimpleNamespace(feature_snapshots=snapshots, feature_updates=t.feature_updates, feature_registry=t.feature_registry,
                             model_loadings=t.model_loadings)
    want = worked_out(tables, t.saved_models)
    plans, score_rows = [], SC.score_rows

    def watched(rows, *rest):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return score_rows(rows, *rest)

    monkeypatch.setattr(SC, "score_rows", watched)
    compare(customer_profiles(read_updates(spark, base), snapshots, t.feature_registry, lambda: (t.saved_models, t.model_loadings),
                              f"{scratch_dir}/state"), want)
    assert re.search(r"cycle#\d+ IN \(", plans[0])


def test_customers_without_updates_have_the_drift_of_their_cycle(spark, data_root):
    base = f"{data_root}/sf0.001"
    drift = {(r.tenant_id, r.customer_id): r for r in jobs.score_cycle_drift(spark, base).collect()}
    profiles = [r for r in jobs.stream_customer_profiles(spark, base).collect() if r.source == "snapshot" and (r.tenant_id, r.customer_id) in drift]
    assert profiles
    for r in profiles:
        scored = drift[r.tenant_id, r.customer_id]
        assert r.risk_level == scored.risk_level and r.drift_score == pytest.approx(scored.drift_score, abs=1e-9)
