"""Churn probabilities, champions, restated drift and feature reports, each against a
plain recomputation: pairs counted one by one, histories scored cycle by cycle."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from blendwatch import jobs
from blendwatch.operators import scoring as SC
from blendwatch.operators.features import KEY, calculation_order, deduplicate_snapshots
from blendwatch.operators.logistic import fit_logistic, probability
from blendwatch.plans import outcomes as OC
from blendwatch.plans.restate import restate_drift_history
from blendwatch.sinks.files import read_table
from blendwatch.sources.tables import Tables

MAY, JUNE = dt.date(2024, 5, 1), dt.date(2024, 6, 1)


def share_of_pairs(churned, retained):
    """``separation`` by comparing every pair."""
    if not churned or not retained:
        return None
    return sum((c > r) + (c == r) / 2 for c in churned for r in retained) / len(churned) / len(retained)


def gap(before, now):
    """``largest_gap`` by trying every value."""
    if not before or not now:
        return None
    return max(abs(np.mean(np.array(before) <= v) - np.mean(np.array(now) <= v)) for v in before + now)


def same(a, b):
    return a is b if a is None or b is None else a == pytest.approx(b, abs=1e-9)


def test_logistic_fits_settle_at_their_minimum(spark):
    random = np.random.default_rng(2)
    rows = [("worked", [float(v)], v) for v in (0, 0, 1, 1)]
    for name, odds in (("even", 0.5), ("rare", 0.02)):
        x = random.random((400, 3))
        rows += [(name, v.tolist(), int(random.random() < odds * 2 * v[0] or i == 0)) for i, v in enumerate(x)]
    table = spark.createDataFrame(rows, "name string, x array<double>, outcome int")
    fits = fit_logistic(table, ["name"])
    found = table.join(fits, "name").withColumn("p", probability(F.col("weights"), F.col("x"))).collect()
    assert {round(r.p, 3) for r in found if r["name"] == "worked"} == {0.401, 0.599}
    for name in ("worked", "even", "rare"):
        mine = [r for r in found if r["name"] == name]
        error = np.array([r.p - r.outcome for r in mine])
        assert abs(error.sum()) < 1e-7
        assert np.abs(error @ np.array([r.x for r in mine]) + np.array(mine[0].weights[1:])).max() < 1e-7


def test_champions_shuffle_whole_rows_once(spark, data_root, monkeypatch):
    t = Tables(spark, f"{data_root}/sf0.001")
    scored, score_rows = [], SC.score_rows
    monkeypatch.setattr(SC, "score_rows", lambda rows, *rest: scored.append(rows) or score_rows(rows, *rest))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if there were many customers
    try:
        OC.compare_models(t.feature_snapshots, t.saved_models, t.model_loadings, t.churn_feedback)
        plan = scored[0]._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Exchange hashpartitioning") == 3  # the snapshots once, the keys of reported customers twice


def test_restated_drift_equals_histories_scored_as_of_each_cycle(spark, data_root, scratch_dir):
    t = Tables(spark, f"{data_root}/sf0.001")
    models = t.saved_models, t.model_loadings
    # A made-up delay: in one cycle all rows of one tenant came late, so its next cycle had an older one before it.
    tenant = t.feature_snapshots.groupBy("tenant_id").count().orderBy(F.desc("count")).first()[0]
    late = (F.col("tenant_id") == tenant) & (F.col("cycle") == F.lit(dt.date(2026, 3, 1)))
    snapshots = t.feature_snapshots.withColumn(
        "last_calculated_at", F.when(late, F.lit(dt.datetime(2026, 4, 9)).cast("timestamp_ntz")).otherwise(F.col("last_calculated_at"))
    ).persist()
    key = ["tenant_id", "customer_id", "cycle"]
    restated = {tuple(r[k] for k in key): (r.drift_score, r.risk_level) for r in SC.backfill_drift(snapshots, *models).collect()}
    reported = {}
    for cycle in sorted({k[2] for k in restated}):
        day = F.to_date("last_calculated_at")
        known = snapshots.where((F.col("cycle") <= F.lit(cycle)) & (day.isNull() | (day <= F.lit(cycle))))
        rows = SC.backfill_drift(known, *models).where(F.col("cycle") == F.lit(cycle)).collect()
        reported |= {tuple(r[k] for k in key): (r.drift_score, r.risk_level) for r in rows}
    want = {k: (*reported.get(k, (None, None)), *v) for k, v in restated.items() if reported.get(k, (None, None))[1] != v[1]}
    got = {tuple(r[k] for k in key): tuple(r[3:]) for r in restate_drift_history(snapshots, *models, scratch_dir).collect()}
    assert got.keys() == want.keys() and len(want) > 5
    for k, (a, b, c, d) in want.items():
        assert same(got[k][0], a) and same(got[k][2], c) and (got[k][1], got[k][3]) == (b, d)
    touched = {(r.tenant_id, r.cycle) for r in read_table(spark, f"{scratch_dir}/restated_drift").select("tenant_id", "cycle").distinct().collect()}
    assert {(k[0], k[2]) for k in want} <= touched


def test_feature_shifts_equal_those_of_each_pair_of_cycles(spark, data_root):
    base = f"{data_root}/sf0.001"
    got = {(r.tenant_id, r.cycle, r.feature): r for r in jobs.feature_shift_history(spark, base).collect()}
    values = defaultdict(list)
    cycles = defaultdict(set)
    for (cycle,) in Tables(spark, base).feature_snapshots.select("cycle").distinct().collect():
        for r in jobs.feature_values(spark, base, cycle).collect():
            values[r.tenant_id, cycle, r.feature].append(r.raw_value)
            cycles[r.tenant_id].add(cycle)
    want = 0
    for (tenant, cycle, feature), now in values.items():
        earlier = [c for c in cycles[tenant] if c < cycle]
        if earlier:
            r, before = got[tenant, cycle, feature], values[tenant, max(earlier), feature]
            assert r.previous_cycle == max(earlier)
            assert same(r.missing_share, now.count(None) / len(now)) and same(r.previous_missing_share, before.count(None) / len(before))
            assert same(r.shift, gap([v for v in before if v is not None], [v for v in now if v is not None]))
            want += 1
    assert want == len(got) > 100


def test_features_read_first_leave_the_same_row_of_each_customer(spark, data_root):
    snapshots = Tables(spark, f"{data_root}/sf0.001").feature_snapshots
    # Made-up corrections with the time of the rows they correct: only the hash of the whole row decides.
    both = snapshots.unionByName(snapshots.withColumn("sla_breaches", F.lit(77)))
    whole = deduplicate_snapshots(both).select(*KEY, "sla_breaches")
    read = both.withColumn("order", calculation_order(both)).select(*KEY, "sla_breaches", "order")
    assert sorted(deduplicate_snapshots(read, "order").drop("n_source_rows").collect()) == sorted(whole.collect())
