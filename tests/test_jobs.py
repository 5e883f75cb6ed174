"""Whole jobs on the smallest table set: streams equal batch, restarts and
reruns change nothing, and trained models keep their invariants."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from blendwatch import jobs
from blendwatch.operators import models as MD
from blendwatch.operators import scoring as SC
from blendwatch.plans import ingest as IN
from blendwatch.plans import training as TR
from blendwatch.sources.tables import Tables
from blendwatch.streaming import updates as ST


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def test_stream_scores_equal_batch_and_restart_is_exact(spark, small, scratch_dir):
    t = Tables(spark, small)
    folder = f"{scratch_dir}/score"
    first = ST.score_updates(ST.read_updates(spark, small), lambda: (t.saved_models, t.model_loadings), folder)
    got = {(r.update_id, r.pattern_idx): r.blend for r in first.collect()}
    again = ST.score_updates(ST.read_updates(spark, small), lambda: (t.saved_models, t.model_loadings), folder).collect()
    assert len(again) == len(got)

    models = MD.active_models(t.saved_models)
    mats = MD.model_matrices(models, t.model_loadings)
    batch_in = SC.model_inputs(t.feature_updates.dropDuplicates(["update_id"]), mats)
    batch = SC.score_vectors(batch_in, ["update_id"], "uniform").select(
        "update_id", F.posexplode("blend").alias("pattern_idx", "blend")
    )
    want = {(r.update_id, r.pattern_idx): r.blend for r in batch.collect()}
    assert got.keys() == want.keys()
    for key, value in want.items():
        assert got[key] == pytest.approx(value, abs=1e-9)
    sums = first.groupBy("update_id").agg(F.sum("blend").alias("s")).collect()
    assert all(abs(r.s - 1.0) < 1e-9 for r in sums)


def test_dedup_stream_one_row_per_update(spark, small, scratch_dir):
    out = ST.dedup_updates(ST.read_updates(spark, small), f"{scratch_dir}/dedup")
    ids = [r.update_id for r in out.collect()]
    assert len(ids) == len(set(ids))
    t = Tables(spark, small)
    assert len(ids) == t.feature_updates.select("update_id").distinct().count()


def test_latest_features_ignores_arrival_order(spark, small, scratch_dir):
    out = {(r.tenant_id, r.customer_id): r for r in ST.latest_features(ST.read_updates(spark, small), f"{scratch_dir}/latest").collect()}
    t = Tables(spark, small)
    rows = t.feature_updates.dropDuplicates(["update_id"]).collect()
    best = {}
    for r in rows:
        key = (r.tenant_id, r.customer_id)
        cur = best.get(key)
        if cur is None or (r.event_time, r.update_id) > (cur.event_time, cur.update_id):
            best[key] = r
    assert out.keys() == best.keys()
    assert all(out[k].update_id == best[k].update_id for k in best)


def test_ingest_feedback_rerun_is_idempotent(spark, small, scratch_dir):
    t = Tables(spark, small)
    a = sorted(tuple(r) for r in IN.ingest_feedback(t.churn_feedback, scratch_dir).collect())
    b = sorted(tuple(r) for r in IN.ingest_feedback(t.churn_feedback, scratch_dir).collect())
    assert a == b and len({(r[0], r[1]) for r in a}) == len(a)


def test_ingest_snapshots_rerun_is_idempotent(spark, small, scratch_dir):
    t = Tables(spark, small)
    a = sorted(tuple(r) for r in IN.ingest_feature_snapshots(t.feature_snapshots, scratch_dir).collect())
    b = sorted(tuple(r) for r in IN.ingest_feature_snapshots(t.feature_snapshots, scratch_dir).collect())
    assert a == b
    assert sum(r[3] for r in a) == t.feature_snapshots.count()


def test_trained_models_keep_invariants(spark, small):
    t = Tables(spark, small)
    run = TR.train(t.feature_snapshots, t.tenant_config, t.feature_registry)
    fits = run.fits.join(run.status.where("status = 'ok'"), "tenant_id", "left_semi").collect()
    assert fits
    for r in fits:
        h = np.array(r.loadings)
        assert (h >= 0).all() and np.linalg.norm(h) == pytest.approx(1.0)
        assert 0 <= r.error <= np.sqrt(r.x_sq) + 1e-9
    res = run.results.collect()
    statuses = {r.tenant_id: r.status for r in res}
    assert set(statuses) == {r.tenant_id for r in jobs.active_tenants(spark, small).collect()}
    labels = run.labels.groupBy("model_id").agg(F.count("*").alias("n"), F.countDistinct("label").alias("u")).collect()
    assert all(r.n == r.u for r in labels)


def test_drift_table_laws(spark, small):
    drift = jobs.score_cycle_drift(spark, small).collect()
    assert drift
    assert all(0.0 <= r.drift_score <= 1.0 for r in drift)
    assert all(r.is_cold_start != r.has_previous_state for r in drift)
    assert all(r.drift_score == 0.0 for r in drift if r.is_cold_start)


def test_score_customers_blends_sum_to_one_or_zero(spark, small):
    scored = jobs.score_customers(spark, small)
    sums = scored.groupBy("tenant_id", "customer_id").agg(F.sum("blend").alias("s")).collect()
    assert all(abs(r.s - 1.0) < 1e-9 or r.s == 0.0 for r in sums)


def test_projection_error_matches_dense_recompute(spark, small):
    t = Tables(spark, small)
    err = {r.tenant_id: r for r in jobs.projection_error(spark, small).collect()}
    cycle = t.feature_snapshots.agg(F.max("cycle")).first()[0]
    packed = SC.scored_cycles(t.feature_snapshots, t.saved_models, t.model_loadings, [cycle], with_projection=True)
    per = {r.tenant_id: r.s for r in packed.groupBy("tenant_id").agg(F.sum("proj_sq").alias("s")).collect()}
    for tenant, s in per.items():
        assert err[tenant].error == pytest.approx(np.sqrt(s))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_cycle_drift_equals_plain_recompute(spark, data_root, folder):
    """Drift, thresholds, risk and movement of the latest cycle, recomputed in
    pandas from the blends of the cycle and each tenant's previous one."""
    from blendwatch.operators import labels as LB

    base = f"{data_root}/{folder}"
    t = Tables(spark, base)
    snaps = t.feature_snapshots
    cycle = snaps.agg(F.max("cycle")).first()[0]
    cycles = snaps.select("tenant_id", "cycle").distinct().toPandas()
    prev_of = {
        tenant: (max(earlier) if (earlier := [c for c in g["cycle"] if c < cycle]) else None)
        for tenant, g in cycles.groupby("tenant_id") if (g["cycle"] == cycle).any()
    }

    def blends(c):
        scored = SC.score_customers(snaps, t.saved_models, t.model_loadings, c).toPandas()
        out = {}
        for (tenant, customer), g in scored.groupby(["tenant_id", "customer_id"]):
            out[(tenant, customer)] = (int(g["model_id"].iloc[0]), g.sort_values("pattern_idx")["blend"].to_numpy())
        return out

    cur = blends(cycle)
    prev = {}
    for c in {p for p in prev_of.values() if p is not None}:
        prev.update({k: v for k, v in blends(c).items() if prev_of.get(k[0]) == c})
    labels = {(r.model_id, r.pattern_idx): r.label
              for r in LB.unique_labels(t.saved_models, t.model_loadings, t.feature_registry).collect()}

    want = {}
    by_tenant: dict = {}
    for (tenant, customer), (model, b) in cur.items():
        p = prev.get((tenant, customer))
        if p is None:
            want[(tenant, customer)] = {"drift": 0.0, "returning": False, "model": model, "b": b, "p": None}
            continue
        nb, np_ = np.linalg.norm(b), np.linalg.norm(p[1])
        drift = 0.0 if nb == 0 or np_ == 0 else min(1.0, max(0.0, 1.0 - float(b @ p[1]) / (nb * np_)))
        want[(tenant, customer)] = {"drift": drift, "returning": True, "model": model, "b": b, "p": p[1]}
        by_tenant.setdefault(tenant, []).append(drift)
    thresholds = {}
    for tenant, ds in by_tenant.items():
        sd = float(np.std(ds, ddof=1)) if len(ds) > 1 else float("nan")
        mu = float(np.mean(ds))
        thresholds[tenant] = (mu + 1.5 * sd, mu + 0.5 * sd) if sd > 1e-12 else (1.0, 0.5)

    got = {(r.tenant_id, r.customer_id): r for r in jobs.score_cycle_drift(spark, base).collect()}
    assert set(got) == set(want)
    for key, w in want.items():
        r = got[key]
        assert r.drift_score == pytest.approx(w["drift"], abs=1e-9)
        assert r.has_previous_state == w["returning"] and r.is_cold_start == (not w["returning"])
        th = thresholds.get(key[0])
        if th is None:
            level = "LOW"
        else:
            level = "HIGH" if w["drift"] > th[0] else "MEDIUM" if w["drift"] > th[1] else "LOW"
        if th is None or abs(w["drift"] - th[0]) > 1e-9 and abs(w["drift"] - th[1]) > 1e-9:
            assert r.risk_level == level
        if w["returning"]:
            delta = np.round(w["b"] - w["p"], 12)
            assert r.pattern_moved_from == labels[(w["model"], int(np.argmin(delta)))]
            assert r.pattern_moved_toward == labels[(w["model"], int(np.argmax(delta)))]
        elif prev_of[key[0]] is None:
            assert (r.pattern_moved_from, r.pattern_moved_toward) == ("N/A", "N/A")
        else:
            assert (r.pattern_moved_from, r.pattern_moved_toward) == ("N/A (new customer)", "N/A (new customer)")


def test_top_risk_customers_equals_plain_ranking(spark, data_root):
    """Top twenty per tenant by drift (ties by customer id) with the dominant
    pattern and the newest outcome, ranked in plain Python."""
    base = f"{data_root}/odd"
    drift = jobs.score_cycle_drift(spark, base).collect()
    dominant = {(r.tenant_id, r.customer_id): r.dominant for r in jobs.dominant_pattern(spark, base).collect()}
    outcome = {(r.tenant_id, r.customer_id): r.actual_churned for r in jobs.latest_feedback(spark, base).collect()}
    per: dict = {}
    for r in drift:
        per.setdefault(r.tenant_id, []).append(r)
    want = set()
    for tenant, rows in per.items():
        rows.sort(key=lambda r: (-r.drift_score, r.customer_id))
        for i, r in enumerate(rows[:20], start=1):
            want.add((tenant, i, r.customer_id, round(r.drift_score, 9), dominant.get((tenant, r.customer_id), "N/A"),
                      r.risk_level, outcome.get((tenant, r.customer_id))))
    got = {(r.tenant_id, r.rank, r.customer_id, round(r.drift_score, 9), r.dominant, r.risk_level, r.outcome)
           for r in jobs.top_risk_customers(spark, base).collect()}
    assert got == want


def test_backfill_latest_cycle_equals_cycle_drift(spark, small):
    """The history's latest cycle agrees with scoring that cycle alone."""
    t = Tables(spark, small)
    cycle = t.feature_snapshots.agg(F.max("cycle")).first()[0]
    history = {(r.tenant_id, r.customer_id): r for r in SC.backfill_drift(t.feature_snapshots, t.saved_models, t.model_loadings)
               .where(F.col("cycle") == F.lit(cycle)).collect()}
    single = {(r.tenant_id, r.customer_id): r for r in jobs.score_cycle_drift(spark, small).collect()}
    with_previous = {k: r for k, r in single.items() if r.pattern_moved_from != "N/A"}
    assert set(history) == set(with_previous)
    for key, r in with_previous.items():
        h = history[key]
        assert h.drift_score == pytest.approx(r.drift_score, abs=1e-12)
        assert h.has_previous_state == r.has_previous_state
        assert h.risk_level == r.risk_level


# Made-up updates: id, customer, day of the event, day of arrival.
FIRST_FILE = [(1, "a", 1, 2), (2, "a", 3, 3), (2, "a", 3, 3), (3, "b", 2, 4)]
SECOND_FILE = [(2, "a", 3, 3), (4, "a", 2, 40), (5, "c", 1, 1)]
NEWEST = {"a": (2, 3), "b": (3, 1), "c": (5, 1)}


def _deliver(spark, folder, rows):
    day = dt.datetime(2024, 1, 1)
    spark.createDataFrame(
        [(i, "t", c, day + dt.timedelta(e), day + dt.timedelta(a)) for i, c, e, a in rows],
        "update_id long, tenant_id string, customer_id string, event_time timestamp_ntz, arrived_at timestamp_ntz",
    ).coalesce(1).write.mode("append").parquet(f"{folder}/feature_updates.parquet")


def _newest(frame):
    return {r.customer_id: (r.update_id, r.n_updates) for r in frame.collect()}


@pytest.mark.parametrize("merge_every", [1, 50])
def test_late_and_repeated_updates_count_once_over_batches(spark, scratch_dir, merge_every):
    def run():
        return (ST.dedup_updates(ST.read_updates(spark, scratch_dir), f"{scratch_dir}/dedup"),
                ST.latest_features(ST.read_updates(spark, scratch_dir), f"{scratch_dir}/latest", merge_every))

    _deliver(spark, scratch_dir, FIRST_FILE)
    distinct, newest = run()
    assert sorted(r.update_id for r in distinct.collect()) == [1, 2, 3]
    assert _newest(newest) == {"a": (2, 2), "b": (3, 1)}
    _deliver(spark, scratch_dir, SECOND_FILE)
    for _ in range(2):
        distinct, newest = run()
        assert sorted(r.update_id for r in distinct.collect()) == [1, 2, 3, 4, 5]
        assert _newest(newest) == NEWEST


def test_stream_stopped_before_its_commit_repeats_nothing(spark, scratch_dir, monkeypatch):
    _deliver(spark, scratch_dir, FIRST_FILE)
    ST.latest_features(ST.read_updates(spark, scratch_dir), f"{scratch_dir}/latest")
    _deliver(spark, scratch_dir, SECOND_FILE)
    unseen = ST._unseen

    class Stopped(Exception):
        pass

    def stop_after_result(*args):
        new = unseen(*args)
        monkeypatch.setattr(type(new), "unpersist", stop)
        return new

    def stop(*_):
        raise Stopped

    with monkeypatch.context() as patch:
        patch.setattr(ST, "_unseen", stop_after_result)
        with pytest.raises(Exception, match="Stopped"):
            ST.latest_features(ST.read_updates(spark, scratch_dir), f"{scratch_dir}/latest")
    monkeypatch.undo()
    assert _newest(ST.latest_features(ST.read_updates(spark, scratch_dir), f"{scratch_dir}/latest")) == NEWEST


def test_tenant_drift_summary_equals_plain_counts(spark, small):
    t = Tables(spark, small)
    history = SC.backfill_drift(t.feature_snapshots, t.saved_models, t.model_loadings).collect()
    per: dict = {}
    for r in history:
        per.setdefault((r.tenant_id, r.cycle), []).append(r)
    got = {(r.tenant_id, r.cycle): r for r in jobs.tenant_drift_summary(spark, small).collect()}
    assert set(got) == set(per)
    for key, rows in per.items():
        g = got[key]
        returning = [r.drift_score for r in rows if r.has_previous_state]
        assert g.customers == len(rows)
        assert g.cold_starts == len(rows) - len(returning)
        if returning:
            assert g.mean_drift == pytest.approx(float(np.mean(returning)), abs=1e-12)
        else:
            assert g.mean_drift is None
        assert g.high_share == pytest.approx(sum(r.risk_level == "HIGH" for r in rows) / len(rows))
        assert g.medium_share == pytest.approx(sum(r.risk_level == "MEDIUM" for r in rows) / len(rows))


@pytest.mark.parametrize("job", [jobs.saved_model_reports, jobs.export_tenant_results])
def test_reports_and_exports_score_each_customer_once(spark, small, monkeypatch, job):
    scored, score = [], SC.score_rows
    monkeypatch.setattr(SC, "score_rows", lambda *args, **kw: scored.append(args) or score(*args, **kw))
    assert job(spark, small).count()
    assert len(scored) == 1


def test_saved_model_reports_cover_each_active_model(spark, small):
    t = Tables(spark, small)
    reports = jobs.saved_model_reports(spark, small).collect()
    active = {r.tenant_id for r in MD.active_models(t.saved_models).collect()}
    assert {r.tenant_id for r in reports} == active
    assert len(reports) == len(active)
    verdicts = {"PASS", "MARGINAL", "FAIL", "INSUFFICIENT_DATA"}
    for r in reports:
        for section in ("quality", "stability", "outcome", "alignment"):
            part = getattr(r, section)
            assert part is None or part.verdict in verdicts
        if r.stability is not None and r.stability.mean_similarity is not None:
            assert -1e-9 <= r.stability.mean_similarity <= 1.0 + 1e-9


def test_cycle_drift_returns_only_partitions_it_wrote(spark, small, scratch_dir):
    """A partition left in the drift table by an earlier run (a tenant that
    is no longer scored) stays on disk but is not part of this run's result."""
    from blendwatch.plans import cycles as CY
    from blendwatch.sinks.files import read_table, write_partitions

    t = Tables(spark, small)
    cycle = t.feature_snapshots.agg(F.max("cycle")).first()[0]
    first = CY.score_cycle_drift(t.feature_snapshots, t.saved_models, t.model_loadings, t.feature_registry,
                                 out_dir=scratch_dir)
    n = first.count()
    stored = read_table(spark, f"{scratch_dir}/drift_scores")
    stale = stored.where(F.col("cycle") == F.lit(cycle)).limit(1).withColumn("tenant_id", F.lit("tenant_gone"))
    write_partitions(stale.select(*stored.columns), f"{scratch_dir}/drift_scores", ["tenant_id", "cycle"])
    again = CY.score_cycle_drift(t.feature_snapshots, t.saved_models, t.model_loadings, t.feature_registry,
                                 out_dir=scratch_dir)
    assert again.where(F.col("tenant_id") == "tenant_gone").count() == 0
    assert again.count() == n


def test_partitioned_write_splits_a_hot_partition(spark, scratch_dir):
    """A partition holding most rows is written by several tasks, small ones
    by few, and the table reads back whole."""
    import glob

    from blendwatch.sinks.files import write_partitions

    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "200k")
    try:
        df = spark.range(0, 200000, numPartitions=8).select(
            F.when(F.col("id") % 10 < 7, F.lit("hot")).otherwise(F.concat(F.lit("t"), (F.col("id") % 5).cast("string")))
            .alias("tenant_id"),
            F.col("id").alias("v"),
        )
        out = write_partitions(df, f"{scratch_dir}/t", ["tenant_id"])
    finally:
        spark.conf.set(key, before)
    assert out.count() == 200000
    assert out.agg(F.sum("v")).first()[0] == sum(range(200000))
    hot = glob.glob(f"{scratch_dir}/t/data/*/tenant_id=hot/*.parquet")
    small = glob.glob(f"{scratch_dir}/t/data/*/tenant_id=t2/*.parquet")
    assert len(hot) > 1 and 1 <= len(small) <= len(hot)
