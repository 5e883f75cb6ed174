"""Models that change over time: drift across retrains, the monthly run and the daily
watch on model fit, on made-up rows and on the smallest table set."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from blendwatch.plans.schedule import register, run_scheduled_cycle
from blendwatch.sinks.files import read_table
from blendwatch.sources.tables import SCHEMAS, Tables
from blendwatch.streaming.health import model_health
from blendwatch.streaming.updates import keep_scoring

MARCH, APRIL, MAY = (dt.date(2024, m, 1) for m in (3, 4, 5))


def table(spark, name, rows, columns):
    """Rows of an input table with NULL in all other columns."""
    known = spark.createDataFrame(rows, columns)
    return known.select(*[
        (F.col(f.name) if f.name in known.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in SCHEMAS[name]
    ])


def models(spark, rows, features):
    """Saved models from (id, tenant, cycle trained on, status, pattern rows) and their loadings."""
    saved = [(i, t, dt.datetime.combine(c, dt.time(9)), c, len(h), 5.0, 100, features, [1.0] * len(features), status)
             for i, t, c, status, h in rows]
    loads = [(i, p, name, float(v)) for i, _, _, _, h in rows for p, row in enumerate(h) for name, v in zip(features, row)]
    return (
        table(spark, "saved_models", saved, "model_id long, tenant_id string, trained_at timestamp_ntz, trained_cycle date, k int, "
              "baseline_error double, customers_at_training long, feature_names array<string>, feature_max array<double>, status string"),
        table(spark, "model_loadings", loads, "model_id long, pattern_idx int, feature string, loading double"),
    )


def test_new_models_retire_old_ones_once(spark):
    saved, loadings = models(spark, [(1, "t", APRIL, "active", [[1]]), (2, "u", APRIL, "active", [[1]]), (3, "t", MARCH, "retired", [[1]])], ["a"])
    new, new_loadings = models(spark, [(9, "t", MAY, "active", [[2]])], ["a"])
    want = {1: "retired", 2: "active", 3: "retired", 9: "active"}
    for _ in range(2):  # the second run finds the first one's model and replaces it
        saved, loadings = register(saved, loadings, new, new_loadings)
        assert sorted((r.model_id, r.status) for r in saved.collect()) == sorted(want.items())
        assert sorted((r.model_id, r.loading) for r in loadings.collect()) == [(1, 1), (2, 1), (3, 1), (9, 2)]


def test_scheduled_cycle_accounts_for_every_tenant(spark, data_root, scratch_dir):
    t = Tables(spark, f"{data_root}/sf0.001")
    plain = {r.tenant_id: r for r in run_scheduled_cycle(
        t.feature_snapshots, t.tenant_config, t.feature_registry, t.saved_models, t.model_loadings, out_dir=scratch_dir).collect()}
    victim = min(x for x, r in plain.items() if r.action == "retrained")
    config = t.tenant_config.withColumn("selected_features", F.when(F.col("tenant_id") == victim, "[\"cut o").otherwise(F.col("selected_features")))
    got = {r.tenant_id: r for r in run_scheduled_cycle(
        t.feature_snapshots, config, t.feature_registry, t.saved_models, t.model_loadings, out_dir=scratch_dir).collect()}
    assert got.keys() == {r[0] for r in t.tenant_config.where("is_active = 1").select("tenant_id").distinct().collect()}
    assert got[victim].action == "failed" and got[victim].message and got[victim].customers_scored == got[victim].customers
    assert {x: r for x, r in got.items() if x != victim} == {x: r for x, r in plain.items() if x != victim}
    for r in got.values():
        assert r.customers_scored == (r.customers if r.action != "no_customers" else 0) and r.high_risk <= r.customers_scored
        assert (r.message is not None) == (r.action in ("retrained", "failed"))
    active = read_table(spark, f"{scratch_dir}/saved_models").where("status = 'active'").groupBy("tenant_id").count()
    before = t.saved_models.where("status = 'active'").select("tenant_id").distinct()
    assert before.join(active, "tenant_id", "left_anti").count() == 0 and active.where("count > 1").count() == 0


def test_daily_fit_uses_the_model_now_active(spark, scratch_dir):
    features = ["a", "b", "c"]
    patterns = [[1, 1, 0], [0, 1, 1]]
    first = models(spark, [(1, "t", APRIL, "active", [[1, 0, 0]])], features)
    second = models(spark, [(1, "t", APRIL, "retired", [[1, 0, 0]]), (2, "t", MAY, "active", patterns)], features)

    def arrive(rows):
        updates = [(i, "t", "x", dt.datetime(2024, 5, day), dt.datetime(2024, 5, 9), json.dumps({"a": 1})) for i, day in rows]
        table(spark, "feature_updates", updates, "update_id long, tenant_id string, customer_id string, event_time timestamp_ntz, "
              "arrived_at timestamp_ntz, custom_features string").coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in")

    def health(now):
        stream = spark.readStream.schema(SCHEMAS["feature_updates"]).parquet(f"{scratch_dir}/in")
        return {r.day.day: r for r in model_health(stream, lambda: now, f"{scratch_dir}/out").collect()}

    arrive([(1, 3), (2, 3)])
    day = health(first)[3]
    assert (day.model_id, day.updates, day.rms_error, day.retrain_suggested) == (1, 2, pytest.approx(0), False)
    arrive([(2, 3), (3, 3), (4, 4)])  # one copy, one late update
    got = health(second)
    assert {d: (r.model_id, r.updates) for d, r in got.items()} == {3: (2, 3), 4: (2, 1)}
    for r in got.values():
        assert r.rms_error == pytest.approx(0.745356, abs=1e-6) and r.baseline_rms == pytest.approx(0.5)
        assert r.error_increase_pct == pytest.approx(49.0712, abs=1e-3) and r.retrain_suggested


def test_a_running_stream_takes_up_a_retrained_model(spark, scratch_dir):
    features = ["a", "b"]
    first = models(spark, [(1, "t", APRIL, "active", [[1, 0], [0, 1]])], features)
    second = models(spark, [(1, "t", APRIL, "retired", [[1, 0], [0, 1]]), (2, "t", MAY, "active", [[1, 1]])], features)
    now = [first]

    def arrive(*ids):
        updates = [(i, "t", "x", dt.datetime(2024, 5, 3), dt.datetime(2024, 5, 9), json.dumps({"a": 3, "b": 1})) for i in ids]
        table(spark, "feature_updates", updates, "update_id long, tenant_id string, customer_id string, event_time timestamp_ntz, "
              "arrived_at timestamp_ntz, custom_features string").coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in")

    def run(*steps):
        stream = spark.readStream.schema(SCHEMAS["feature_updates"]).parquet(f"{scratch_dir}/in")
        query = keep_scoring(stream, lambda: now[0], f"{scratch_dir}/out", every="1 second")
        try:
            for step in steps:
                step()
                query.processAllAvailable()
            assert query.isActive
        finally:
            query.stop()
        rows = spark.read.parquet(f"{scratch_dir}/out/results").collect()
        return sorted((r.update_id, r.model_id, r.pattern_idx, round(r.blend, 9)) for r in rows)

    arrive(1)
    want = [(1, 1, 0, 0.75), (1, 1, 1, 0.25), (2, 2, 0, 1.0), (3, 2, 0, 1.0)]
    assert run(lambda: None, lambda: now.__setitem__(0, second), lambda: arrive(1, 2, 3)) == want
    assert run(lambda: arrive(3, 4)) == [*want, (4, 2, 0, 1.0)]
