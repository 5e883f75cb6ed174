"""Cases in which one bad row or one small tenant could spoil the result of others."""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from blendwatch import jobs
from blendwatch.functions.expressions import json_object_map
from blendwatch.functions.linalg import nnls_rows
from blendwatch.operators.scoring import _pct_text
from blendwatch.sinks.files import read_table


def test_weights_do_not_depend_on_other_rows():
    random = np.random.default_rng(0)
    patterns, rows = random.random((4, 8)), random.random((500, 8))
    extreme = np.r_[rows, [[1e10] * 8, [np.inf] * 8, [np.nan] * 8]]
    assert np.array_equal(nnls_rows(rows, patterns), nnls_rows(extreme, patterns)[:500])


def test_weights_are_optimal_for_almost_equal_patterns():
    random = np.random.default_rng(1)
    patterns, rows = random.random((4, 8)), random.random((200, 8))
    patterns[1] = patterns[0] + 1e-8 * random.random(8)
    weights = nnls_rows(rows, patterns)
    assert (weights >= 0).all()
    for x, w in zip(rows, weights):
        best = x @ x
        for n in range(1, 5):
            for some in map(list, combinations(range(4), n)):
                v = np.linalg.lstsq(patterns[some].T, x, rcond=None)[0]
                if (v >= 0).all():
                    best = min(best, ((x - v @ patterns[some]) ** 2).sum())
        assert ((x - w @ patterns) ** 2).sum() <= best + 1e-6


def test_only_json_objects_are_read(spark):
    good = ['{"a":1}', "{}", ' {"a":1} ', '{"a":1,"a":2}']
    bad = ['{"a":1} junk', '{"a":1}}', "{'a':1}", '{"a":NaN}', "[1]", '{"a":1', '{"a":1},{"b":2}', "", None]
    table = spark.createDataFrame([(x,) for x in good + bad], "text string")
    read = [r[0] for r in table.select(json_object_map(F.col("text")).isNotNull()).collect()]
    assert read == [True] * len(good) + [False] * len(bad)


def test_percentages_round_as_their_binary_value(spark):
    values = [30.15, 33.45, 0.35, 1234567.25]
    row = spark.range(1).select(*[_pct_text(F.lit(x)) for x in values]).first()
    assert list(row) == ["30.1", "33.5", "0.3", "1234567.2"]


def test_validation_has_a_row_for_every_tenant(spark, data_root):
    folder = f"{data_root}/sf0.001"
    tenants = {r[0] for r in jobs.feature_matrix(spark, folder).select("tenant_id").distinct().collect()}
    for job in (jobs.validate_alignment, jobs.validate_alignment_temporal, jobs.validate_stability):
        rows = job(spark, folder).collect()
        assert len(rows) == len(tenants) and {r.tenant_id for r in rows} == tenants


def test_every_flagged_tenant_has_a_row_and_keeps_a_model(spark, data_root):
    folder = f"{data_root}/sf0.001"
    flagged = {r.tenant_id for r in jobs.retraining_trigger(spark, folder).collect() if r.retrain_required}
    assert {r.tenant_id for r in jobs.retrain_flagged_tenants(spark, folder).collect()} == flagged
    registry = read_table(spark, f"{jobs.results_dir(spark, folder)}/saved_models")
    active = {r.tenant_id for r in registry.where("status = 'active'").collect()}
    assert flagged <= active
