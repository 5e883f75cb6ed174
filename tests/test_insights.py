"""Churn reports linked to drift, and extras in the feature rows, on made-up rows;
drift attribution on the smallest table set."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from blendwatch import jobs
from blendwatch.sources.tables import SCHEMAS

APRIL, MAY = dt.date(2024, 4, 1), dt.date(2024, 5, 1)


def test_backtest_and_pattern_rates_add_up(spark, data_root):
    base = f"{data_root}/sf0.01"
    cycles = jobs.backtest_drift_alerts(spark, base).collect()
    assert cycles
    totals = {}
    for r in cycles:
        assert r.judged == r.churned + r.retained and 0 <= r.precision <= 1 and 0 <= r.recall <= 1
        totals[r.tenant_id] = totals.get(r.tenant_id, 0) + r.judged
    rates = jobs.pattern_churn_rates(spark, base).collect()
    weights = {}
    for r in rates:
        assert r.label and (r.churn_rate is None or -1e-9 <= r.churn_rate <= 1 + 1e-9)
        weights[r.tenant_id] = weights.get(r.tenant_id, 0.0) + r.weight
    assert weights.keys() == totals.keys()
    # Blends of a customer add up to 1, or to 0 where no pattern fits.
    assert all(weights[t] <= totals[t] + 1e-6 for t in totals)


def test_attribution_ranks_all_features_of_returning_customers(spark, data_root):
    base = f"{data_root}/sf0.001"
    rows = jobs.feature_drift_attribution(spark, base).collect()
    per = {}
    for r in rows:
        per.setdefault((r.tenant_id, r.customer_id), []).append(r)
    returning = {(r.tenant_id, r.customer_id) for r in jobs.drift_scores(spark, base).collect()}
    assert returning and per.keys() == returning
    for features in per.values():
        features.sort(key=lambda r: r.rank)
        assert [r.rank for r in features] == list(range(1, len(features) + 1))
        values = [round(r.contribution, 9) for r in features]
        assert values == sorted(values, reverse=True)
    assert any(r.change for r in rows)


def test_a_broken_fit_leaves_other_tenants_complete(spark):
    from blendwatch.operators.factorise import nmf_fit

    rows = [("good", f"c{i}", [1.0 * i, 1.0, 0.5]) for i in range(6)]
    rows += [("broken", f"c{i}", [float("nan"), 1.0, 0.5]) for i in range(6)]
    matrix = spark.createDataFrame(rows, "tenant_id string, customer_id string, features array<double>")
    assert {r.tenant_id for r in nmf_fit(matrix, k=2).collect()} == {"good"}
    assert pytest.approx(1.0) == sum(v * v for v in nmf_fit(matrix, k=2).first().loadings)


def test_feature_store_keeps_the_newest_row_in_any_order(spark, scratch_dir):
    from blendwatch.plans.ingest import refresh_feature_store

    def table(name, rows, columns):
        known = spark.createDataFrame(rows, columns)
        rest = [F.lit(None).cast(f.dataType).alias(f.name) for f in SCHEMAS[name] if f.name not in known.columns]
        return known.select("*", *rest)

    def at(day):
        return dt.datetime(2024, 5, day)

    snapshots = table("feature_snapshots", [
        ("t", "a", APRIL, at(9), 1), ("t", "a", MAY, at(2), 2), ("t", "b", MAY, at(2), 3), ("t", "c", MAY, None, 4),
        ("t", "d", APRIL, at(1), 5),
    ], "tenant_id string, customer_id string, cycle date, last_calculated_at timestamp_ntz, sla_breaches int")
    updates = table("feature_updates", [
        (1, "t", "a", at(2), 6), (2, "t", "a", at(2), None), (3, "t", "b", at(1), 7), (4, "t", "c", at(1), 8), (5, "t", "e", at(1), 9),
    ], "update_id long, tenant_id string, customer_id string, event_time timestamp_ntz, sla_breaches int")
    want = {"a": ("update", None), "b": ("snapshot", 3), "c": ("update", 8), "d": ("snapshot", 5), "e": ("update", 9)}
    for given in (updates, updates, updates.where("update_id = 1").withColumn("event_time", F.lit(at(1)).cast("timestamp_ntz"))):
        monthly = snapshots if given is updates else snapshots.limit(0)
        stored = refresh_feature_store(monthly, given, scratch_dir)
        assert {r.customer_id: (r.source, r.sla_breaches) for r in stored.collect()} == want
