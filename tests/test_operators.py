"""Operators on small frames built here, with the hand-worked expected values
and odd rows (NULLs, bad JSON, ties, repeats)."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from blendwatch.functions.expressions import json_member_number, json_object_map, normalise_name, title_runs
from blendwatch.operators import alignment as AL
from blendwatch.operators import factorise as NF
from blendwatch.operators import features as FT
from blendwatch.operators import labels as LB
from blendwatch.operators import scoring as SC
from blendwatch.operators import validation as VA
from blendwatch.plans import reports as RP
from blendwatch.sources import config as CF
from blendwatch.sources.feedback import feedback_scan
from blendwatch.sources.tables import SCHEMAS


def test_normalise_name(spark):
    df = spark.createDataFrame([(" KeyAccount ",), ("TotalRevenue",), ("\tdays since login ",), ("keyaccount",)], "n string")
    once = [r[0] for r in df.select(normalise_name(F.col("n"))).collect()]
    assert once == ["key_account", "totalrevenue", "days since login", "key_account"]
    twice = df.select(normalise_name(normalise_name(F.col("n")))).collect()
    assert [r[0] for r in twice] == once


def test_json_member_rules(spark):
    docs = [
        '{"a":1}', '{"a":"2.5"}', '{"a":true}', '{"a":false}', '{"a":" 3 "}',
        '{"A":1}', '{"a":null}', '{"a":[1]}', '{bad', None, '[1,2]', '{"a":"n/a"}', '{"a":"true"}',
    ]
    df = spark.createDataFrame([(d,) for d in docs], "j string")
    got = [r[0] for r in df.select(json_member_number(json_object_map(F.col("j")), F.lit("a"))).collect()]
    assert got == [1.0, 2.5, 1.0, 0.0, 3.0, None, None, None, None, None, None, None, None]


def test_title_runs(spark):
    df = spark.createDataFrame([("account_health",), ("customer-sentiment",), ("adoption",)], "c string")
    assert [r[0] for r in df.select(title_runs(F.col("c"))).collect()] == ["Account_Health", "Customer-Sentiment", "Adoption"]


def _config(spark, rows):
    return spark.createDataFrame(
        rows, "config_id bigint, tenant_id string, selected_features string, is_active int, updated_at timestamp_ntz"
    )


def test_tenant_features_choice_and_repeats(spark):
    t0 = dt.datetime(2026, 1, 1)
    cfg = _config(spark, [
        (1, "t1", '["b", "a"]', 1, t0),
        (2, "t1", '[" KeyAccount ", "total_revenue", "key_account", "nps_score"]', 1, t0 + dt.timedelta(days=1)),
        (3, "t2", '["x"', 1, t0),                      # truncated list: no features
        (4, "t3", '["a"]', 0, t0),                     # inactive only
        (5, "t4", "[]", 1, t0),
    ])
    rows = sorted(tuple(r) for r in CF.tenant_features(cfg).collect())
    assert rows == [("t1", 0, "key_account", False), ("t1", 1, "total_revenue", False), ("t1", 2, "nps_score", True)]
    assert sorted(r[0] for r in CF.active_tenants(cfg).collect()) == ["t1", "t2", "t4"]


def test_cleaning_and_scaling_example(spark):
    from blendwatch.operators.features import clean_values, column_maxima, scale_by

    df = spark.createDataFrame([("t", i, [v]) for i, v in enumerate([10.0, None, -20.0, 5.0])], "tenant_id string, i int, raw array<double>")
    clean = df.withColumn("values", clean_values(F.col("raw")))
    maxima = column_maxima(clean, ["tenant_id"])
    scaled = clean.join(maxima, "tenant_id").select("i", scale_by(F.col("values"), F.col("maxima")).alias("s")).orderBy("i")
    assert [r.s[0] for r in scaled.collect()] == [0.5, 0.0, 1.0, 0.25]


def test_population_baseline_example(spark):
    cfg = _config(spark, [(1, "t", '["a", "b", "c"]', 1, dt.datetime(2026, 1, 1))])
    m = spark.createDataFrame(
        [("t", f"c{i}", v) for i, v in enumerate([[0.5, 0.0, 0.0], [1.0, 1.0, 0.0], [0.0, 0.5, 0.0], [0.25, 0.0, 0.0]])],
        "tenant_id string, customer_id string, features array<double>",
    )
    got = [r.loading for r in FT.population_baseline(m, cfg).orderBy("feature_idx").collect()]
    assert got == pytest.approx([0.759257, 0.650791, 0.0], abs=1e-6)


def test_split_half_exact_and_stable(spark):
    m = spark.range(101).select(F.lit("t").alias("tenant_id"), F.concat(F.lit("c"), F.col("id")).alias("customer_id"))
    a = {tuple(r) for r in FT.split_half(m, seed=42).collect()}
    b = {tuple(r) for r in FT.split_half(m.repartition(7), seed=42).collect()}
    assert a == b
    assert sum(1 for r in a if r[2] == "A") == 50
    c = {tuple(r) for r in FT.split_half(m, seed=7).collect()}
    assert c != a


def test_drift_movement_examples(spark):
    df = spark.createDataFrame(
        [([0.2, 0.8], [0.8, 0.2]), ([0.5, 0.5], [1.0, 0.0]), ([1.0, 0.0], [0.0, 0.0]), ([0.3, 0.7], [0.3, 0.7])],
        "cur array<double>, prev array<double>",
    )
    frm, tow = SC.moved_indexes(F.col("cur"), F.col("prev"))
    rows = df.select(SC.drift_between(F.col("cur"), F.col("prev")).alias("d"), frm.alias("f"), tow.alias("t")).collect()
    assert [r.d for r in rows] == pytest.approx([0.529412, 0.292893, 0.0, 0.0], abs=1e-6)
    assert (rows[0].f, rows[0].t) == (0, 1)
    assert (rows[3].f, rows[3].t) == (0, 0)


def test_thresholds_and_levels(spark):
    drifts = [0.0, 0.0, 0.0, 0.0, 9 / 17, 1.0]
    df = spark.createDataFrame([("t", f"c{i}", d, True) for i, d in enumerate(drifts)] + [("u", "x", 1.0, True), ("u", "n", 0.0, False)],
                               "tenant_id string, customer_id string, drift_score double, has_previous_state boolean")
    th = {r.tenant_id: r for r in SC.thresholds_from(df, ["tenant_id"]).collect()}
    assert th["t"].threshold_medium == pytest.approx(0.465903, abs=1e-6)
    assert th["t"].threshold_high == pytest.approx(0.887904, abs=1e-6)
    assert (th["u"].threshold_high, th["u"].threshold_medium, th["u"].n_returning) == (1.0, 0.5, 1)
    levels = df.join(SC.thresholds_from(df, ["tenant_id"]), "tenant_id").select(
        "tenant_id", "customer_id", SC.risk_level(F.col("drift_score"), F.col("threshold_high"), F.col("threshold_medium")).alias("r")
    )
    got = {(r.tenant_id, r.customer_id): r.r for r in levels.collect()}
    assert [got[("t", f"c{i}")] for i in range(6)] == ["LOW"] * 4 + ["MEDIUM", "HIGH"]
    assert got[("u", "x")] == "MEDIUM"


def test_outcome_metrics_and_verdicts(spark):
    drifts = [0.0, 0.0, 0.0, 0.0, 9 / 17, 1.0]
    levels = ["LOW"] * 4 + ["MEDIUM", "HIGH"]
    churned = [1, 0, 0, 0, 1, 1]
    drift = spark.createDataFrame([("t", f"c{i}", d, lv) for i, (d, lv) in enumerate(zip(drifts, levels))],
                                  "tenant_id string, customer_id string, drift_score double, risk_level string")
    latest = spark.createDataFrame([("t", f"c{i}", c) for i, c in enumerate(churned)], "tenant_id string, customer_id string, actual_churned int")
    m = VA.outcome_metrics(drift, latest).collect()[0]
    assert m.precision == 1.0 and m.recall == pytest.approx(2 / 3)
    assert m.mean_drift_churned == pytest.approx(0.509804, abs=1e-6) and m.mean_drift_retained == 0.0
    summary = spark.createDataFrame([("t", 6)], "tenant_id string, total_rows bigint")
    v = VA.validate_outcomes(summary, VA.outcome_metrics(drift, latest), drift).collect()[0]
    assert v.verdict == "PASS"
    few = drift.where(F.col("customer_id").isin("c0", "c1", "c2", "c3"))
    v2 = VA.validate_outcomes(summary, VA.outcome_metrics(few, latest), few).collect()[0]
    assert (v2.verdict, v2.sample_size, v2.precision) == ("INSUFFICIENT_DATA", 4, None)


def test_elbow_rule_example(spark):
    curve = spark.createDataFrame([("t", k, e, 1.0) for k, e in zip(range(2, 7), [10.0, 6.0, 5.0, 4.9, 4.85])],
                                  "tenant_id string, k int, mean_error double, stability double")
    sweep = NF.with_drop_rate(curve, ["tenant_id"])
    drops = [r.drop_rate for r in sweep.orderBy("k").collect()]
    assert drops == pytest.approx([0, 0.4, 0.166667, 0.02, 0.010204], abs=1e-6)
    groups = spark.createDataFrame([("t",), ("empty",)], "tenant_id string")
    out = {r.tenant_id: r for r in NF.select_k(sweep, groups).collect()}
    assert out["t"].optimal_k == 4 and out["t"].threshold == pytest.approx(0.08)
    assert (out["empty"].optimal_k, out["empty"].stability) == (2, 0.0)


def _long(spark, rows):
    return spark.createDataFrame(rows, "model_id bigint, pattern_idx int, feature string, position int, loading double")


def test_labels_examples(spark):
    reg = spark.createDataFrame([("r1", "risk", 1), ("v1", "revenue", 1), ("v2", "revenue", 1), ("s1", "support", 1)],
                                "feature_name string, feature_category string, is_active int")
    loads = _long(spark, [
        (1, 0, "r1", 0, 0.9), (1, 0, "v1", 1, 0.5), (1, 0, "v2", 2, 0.4),
        (1, 1, "s1", 0, 0.9), (1, 1, "v1", 1, 0.5), (1, 1, "r1", 2, 0.4),
        (1, 2, "r1", 0, 0.1), (1, 2, "v1", 1, 0.8), (1, 2, "v2", 2, 0.7),
    ])
    got = {r.pattern_idx: r.label for r in LB.label_fitted(loads, reg).collect()}
    assert got[1] == "Support & Revenue Pattern"
    assert got[0] == "Revenue-Dominant Pattern 1" and got[2] == "Revenue-Dominant Pattern 2"


def test_number_repeats_example(spark):
    df = spark.createDataFrame([(1, 0, "A"), (1, 1, "B"), (1, 2, "A")], "model_id bigint, pattern_idx int, base_label string")
    assert [r.label for r in LB.number_repeats(df).orderBy("pattern_idx").collect()] == ["A 1", "B", "A 2"]


def test_alignment_example(spark):
    loads = _long(spark, [
        (2, 0, "a", 0, 1.0), (2, 0, "b", 1, 1.0), (2, 0, "c", 2, 0.0),
        (2, 1, "a", 0, 1.0), (2, 1, "b", 1, 0.0), (2, 1, "c", 2, 0.0),
        (1, 0, "a", 0, 2.0), (1, 0, "b", 1, 1.0), (1, 0, "c", 2, 0.0),
        (1, 1, "a", 0, 0.0), (1, 1, "b", 1, 1.0), (1, 1, "c", 2, 0.0),
    ]).drop("position")
    pairs = spark.createDataFrame([(2, 1)], "model_id bigint, previous_model_id bigint")
    aligned = AL.align(AL.similarity(pairs, AL.pattern_maps(loads)))
    got = {r.pattern_idx: (r.previous_pattern_idx, round(r.similarity, 6), r.status) for r in aligned.collect()}
    assert got == {0: (1, 0.707107, "MATCHED"), 1: (0, 0.894427, "MATCHED")}
    q = AL.quality(aligned).collect()[0]
    assert q.quality == pytest.approx(0.800767, abs=1e-6)


def test_quality_checks_example(spark):
    loads = _long(spark, [(1, 0, "a", 0, 1.0), (1, 0, "b", 1, 1.0), (1, 0, "c", 2, 0.0),
                          (1, 1, "a", 0, 0.0), (1, 1, "b", 1, 1.0), (1, 1, "c", 2, 1.0)])
    d = VA.inter_pattern_distance(loads.drop("position")).collect()[0]
    assert d.distance == pytest.approx(0.5) and d.passed
    conc = VA.feature_concentration(loads).orderBy("pattern_idx").collect()
    assert [c.concentration for c in conc] == [0.5, 0.5]
    assert [c.top_feature for c in conc] == ["a", "b"]
    assert all(c.passed for c in conc)


def test_validation_summary_rules(spark):
    rows = [
        ("a", "ok", "PASS", "PASS", "PASS", "PASS"),
        ("b", "ok", "PASS", "PASS", "PASS", "MARGINAL"),
        ("c", "ok", "PASS", "PASS", "MARGINAL", "MARGINAL"),
        ("d", "ok", "PASS", "FAIL", "PASS", "PASS"),
        ("e", "ok", "INSUFFICIENT_DATA", None, "INSUFFICIENT_DATA", "INSUFFICIENT_DATA"),
        ("f", "config_error", None, None, None, None),
    ]
    df = spark.createDataFrame(rows, "tenant_id string, status string, q1_quality string, q2_stability string, q3_outcome string, q4_alignment string")
    got = {r.tenant_id: r.overall for r in RP.validation_summary(df).collect()}
    assert got == {"a": "PASS", "b": "WARN", "c": "INFO", "d": "FAIL", "e": "INFO"}
    cross = {r.tenant_id: (r.q1, r.q4) for r in RP.cross_tenant_summary(df).collect()}
    assert cross["f"] == ("-", "-") and cross["a"] == ("PASS", "PASS")


def test_local_and_distributed_fits_agree(spark):
    rng = np.random.default_rng(0)
    rows = [("t", f"c{i}", [float(v) for v in rng.random(6)]) for i in range(120)]
    rows += [("u", f"d{i}", [float(v) for v in rng.random(6)]) for i in range(80)]
    m = spark.createDataFrame(rows, "tenant_id string, customer_id string, features array<double>").repartition(5)
    a = {(r.tenant_id, r.pattern_idx): r for r in NF.nmf_fit(m, k=3).collect()}
    b = {(r.tenant_id, r.pattern_idx): r for r in NF.nmf_fit(m, k=3, local_cells=0, max_iter=200).collect()}
    assert a.keys() == b.keys()
    for key in a:
        assert a[key].error == pytest.approx(b[key].error, rel=1e-6)
        assert a[key].loadings == pytest.approx(b[key].loadings, abs=1e-6)


def _blocks(n, seed):
    """Rows drawn from two clear patterns over four features."""
    rng = np.random.default_rng(seed)
    H = np.array([[1.0, 1.0, 0.0, 0.0], [0.0, 0.0, 1.0, 1.0]])
    X = rng.random((n, 2)) @ H + 0.01 * rng.random((n, 4))
    return [list(map(float, x / X.max(axis=0))) for x in X]


def test_temporal_alignment_routes_tenants(spark):
    """Both windows filled: temporal; an empty window: random halves; a
    window smaller than k: insufficient."""
    rows, windows = [], []
    for tenant, before, after in (("both", 12, 12), ("no_after", 24, 0), ("tiny", 12, 1)):
        feats = _blocks(before + after, 3)
        for i, f in enumerate(feats):
            rows.append((tenant, f"{tenant}-{i:02d}", f))
            windows.append((tenant, "before" if i < before else "after", f"{tenant}-{i:02d}", f))
    matrix = spark.createDataFrame(rows, "tenant_id string, customer_id string, features array<double>")
    win = spark.createDataFrame(windows, "tenant_id string, window string, customer_id string, features array<double>")
    chosen = spark.createDataFrame([(t, 2) for t in ("both", "no_after", "tiny")], "tenant_id string, optimal_k int")
    names = spark.createDataFrame([(t, ["a", "b", "c", "d"]) for t in ("both", "no_after", "tiny")],
                                  "tenant_id string, features array<string>")
    got = {r.tenant_id: r for r in VA.validate_alignment_temporal(win, matrix, chosen, names, n_runs=2).collect()}
    assert got["both"].method == "temporal" and (got["both"].size_before, got["both"].size_after) == (12, 12)
    assert got["both"].verdict == "PASS" and got["both"].quality > 0.9
    assert got["no_after"].method == "random" and got["no_after"].verdict == "PASS"
    assert got["tiny"].method == "temporal" and got["tiny"].verdict == "INSUFFICIENT_DATA" and got["tiny"].quality is None
    only = VA.validate_alignment_temporal(win.where("tenant_id = 'both'"), matrix, chosen.where("tenant_id = 'both'"),
                                          names, n_runs=2).collect()
    assert [(r.tenant_id, r.method, r.verdict) for r in only] == [("both", "temporal", "PASS")]


def test_a_broken_large_tenant_leaves_the_others_complete(spark):
    """With ``local_cells=0`` every tenant counts as large. One has values that are no
    finite numbers, and one has values whose squares are not."""
    pick = np.random.default_rng(5)
    rows = [(t, f"c{i}", [float(x) for x in pick.random(4)]) for t in ("good", "nan", "huge", "other") for i in range(30)]
    rows[35] = ("nan", "c5", [float("nan")] * 4)
    rows[65] = ("huge", "c5", [1e200] * 4)
    matrix = spark.createDataFrame(rows, "tenant_id string, customer_id string, features array<double>")
    alone = matrix.where("tenant_id in ('good', 'other')")
    got, want = (
        {(r.tenant_id, r.pattern_idx): (r.n_iter, [round(x, 9) for x in r.loadings]) for r in NF.nmf_fit(m, k=2, local_cells=0).collect()}
        for m in (matrix, alone))
    assert got == want and len(want) == 4


def test_a_fit_that_breaks_midway_leaves_the_others_complete(spark, monkeypatch):
    pick = np.random.default_rng(6)
    rows = [(t, f"c{i}", [float(x) for x in pick.random(5)]) for t in ("a", "b") for i in range(40)]
    matrix = spark.createDataFrame(rows, "tenant_id string, customer_id string, features array<double>")
    want = {(r.tenant_id, r.pattern_idx): r.error for r in NF.nmf_fit(matrix, k=2, local_cells=0).collect()}
    advance, seen = NF.AnlsState.advance, []

    def fail_once(state, *sums):
        seen.append(state)
        if len(seen) > 2 and state is seen[0]:
            raise np.linalg.LinAlgError("made up for the test")
        advance(state, *sums)

    monkeypatch.setattr(NF.AnlsState, "advance", fail_once)
    got = {(r.tenant_id, r.pattern_idx): r.error for r in NF.nmf_fit(matrix, k=2, local_cells=0).collect()}
    assert len(got) == 2 and len({t for t, _ in got}) == 1 and got.items() <= want.items()


def test_undated_reports_are_ranked_in_ranges(spark):
    """Most of a tenant's reports have no date, and their ids are unevenly spread."""
    day = dt.date(2024, 1, 1)
    rows = [(i * i * (-1 if i % 3 else 1), "t", f"c{i}", i % 2, day + dt.timedelta(i % 5) if i % 4 == 0 else None) for i in range(1, 400)]
    rows += [(7, "u", "x", None, None), (10**12, "gone", "x", 1, None)]
    feedback = spark.createDataFrame(rows, "feedback_id long, tenant_id string, customer_id string, actual_churned int, feedback_date date")
    config = spark.createDataFrame([("t", 1), ("u", 1), ("gone", 0)], "tenant_id string, is_active int")
    order = sorted((r for r in rows if r[1] == "t"), key=lambda r: (r[4] is None, -(r[4] or day).toordinal(), -r[0]))
    got = {(r.tenant_id, r.feedback_id): r.rank for r in feedback_scan(feedback, config).collect()}
    assert got == {("t", r[0]): i for i, r in enumerate(order, start=1)} | {("u", 7): 1}


def test_customers_of_a_wholly_new_base_have_the_fallback_thresholds(spark):
    """Nobody of tenant "new" returned; tenant "first" has no earlier cycle; "both" has one
    customer who returned, so its drift has no spread."""
    may, june = dt.date(2024, 5, 1), dt.date(2024, 6, 1)
    rows = [("new", "a", may), ("new", "b", june), ("first", "c", june), ("both", "d", may), ("both", "d", june), ("both", "e", june)]
    known = spark.createDataFrame([(*r, 3) for r in rows], "tenant_id string, customer_id string, cycle date, sla_breaches int")
    snapshots = known.select(*[(F.col(f.name) if f.name in known.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                               for f in SCHEMAS["feature_snapshots"]])
    models = spark.createDataFrame(
        [(i, t, dt.datetime(2024, 5, 2), may, 1, 1.0, 5, ["sla_breaches"], [3.0], "active") for i, t in enumerate(("new", "first", "both"))],
        SCHEMAS["saved_models"])
    loadings = spark.createDataFrame([(i, 0, "sla_breaches", 1.0) for i in range(3)], SCHEMAS["model_loadings"])
    labels = spark.createDataFrame([(i, 0, "Service") for i in range(3)], "model_id long, pattern_idx int, label string")
    got = {(r.tenant_id, r.customer_id): r for r in SC.cycle_drift_table(snapshots, models, loadings, labels, june).collect()}
    assert {k: (r.threshold_high, r.threshold_medium, r.is_cold_start, r.pattern_moved_toward) for k, r in got.items()} == {
        ("new", "b"): (1.0, 0.5, True, "N/A (new customer)"), ("first", "c"): (None, None, True, "N/A"),
        ("both", "d"): (1.0, 0.5, False, "Service"), ("both", "e"): (1.0, 0.5, True, "N/A (new customer)"),
    }
    assert {r.risk_level for r in got.values()} == {"LOW"}


def test_scores_do_not_depend_on_how_patterns_are_sent(spark):
    pick = np.random.default_rng(2)
    rows = spark.createDataFrame([(i, i % 3, [float(x) for x in pick.random(4)]) for i in range(50)], "id long, model_id long, x array<double>")
    shapes = {0: 1, 1: 2, 2: 4}
    matrices = spark.createDataFrame([(m, [[float(x) for x in pick.random(4)] for _ in range(k)]) for m, k in shapes.items()],
                                     "model_id long, H array<array<double>>")
    carried = rows.join(matrices.select("model_id", F.flatten("H").alias("patterns")), "model_id")
    assert SC.sent_patterns(matrices, limit=2) is None
    got, want = (sorted((r.id, r.weights, r.residual) for r in SC.score_vectors(df, ["id"], sent=sent).collect())
                 for df, sent in ((rows, SC.sent_patterns(matrices)), (carried, None)))
    assert got == want and len(got) == 50
