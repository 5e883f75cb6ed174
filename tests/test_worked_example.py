"""One made-up tenant small enough to work out by hand. Its model has one pattern for each
of the first two features and none for the third, so a customer's weights are the first two
scaled values and the third is what the model cannot rebuild."""

from __future__ import annotations

import csv
import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from blendwatch.operators import features as FT
from blendwatch.operators import scoring as SC
from blendwatch.sources.tables import SCHEMAS

APRIL, MAY, JUNE = (dt.date(2024, m, 1) for m in (4, 5, 6))
NAMES = ["sla_breaches", "red_flags_count", "avg_reopen_count"]
#: Customer, cycle, the three features, extras and when the row was calculated.
ROWS = [
    ("a", APRIL, 4, 0, None, None, None), ("a", MAY, 2, 1, None, None, None), ("a", JUNE, 0, 2, 3.0, '{"nps_score": 7}', dt.datetime(2024, 6, 5)),
    ("b", APRIL, 4, 2, None, None, None), ("b", JUNE, 4, -2, 4.0, None, dt.datetime(2024, 6, 12)),
    ("c", JUNE, 2, None, None, "{}", None),
]


@pytest.fixture(scope="module")
def world(spark):
    def table(name, rows, columns):
        known = spark.createDataFrame(rows, columns)
        return known.select(*[(F.col(f.name) if f.name in known.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in SCHEMAS[name]])

    return {
        "snapshots": table("feature_snapshots", [("t", *r) for r in ROWS], "tenant_id string, customer_id string, cycle date, sla_breaches int, "
                           "red_flags_count int, avg_reopen_count double, custom_features string, last_calculated_at timestamp_ntz"),
        "config": table("tenant_config", [(1, "t", json.dumps([*NAMES, "nps_score"]), 1)],
                        "config_id long, tenant_id string, selected_features string, is_active int"),
        "models": spark.createDataFrame([(5, "t", dt.datetime(2024, 4, 2), APRIL, 2, 0.8, 10, NAMES, [4.0, 2.0, 5.0], "active")], SCHEMAS["saved_models"]),
        "loadings": spark.createDataFrame([(5, 0, NAMES[0], 1.0), (5, 1, NAMES[1], 1.0)], SCHEMAS["model_loadings"]),
        "registry": table("feature_registry", [(NAMES[0], "Service", 1), (NAMES[1], "Risk", 1)], "feature_name string, feature_category string, is_active int"),
    }


def test_trajectory(world):
    found = SC.pattern_trajectory(world["snapshots"], world["models"], world["loadings"]).collect()
    got = {(r.customer_id, r.pattern_idx): (None if r.slope is None else round(r.slope, 9), r.n_points, r.trend) for r in found}
    assert got == {
        ("a", 0): (-0.5, 3, "decreasing"), ("a", 1): (0.5, 3, "increasing"), ("b", 0): (0, 2, "stable"), ("b", 1): (0, 2, "stable"),
        ("c", 0): (None, 1, "stable"), ("c", 1): (None, 1, "stable"),
    }


def test_projection_error_and_retraining(world):
    tables = world["snapshots"], world["models"], world["loadings"]
    (error,) = SC.projection_error(*tables).collect()
    assert (error.n_rows, error.error) == (3, pytest.approx(1.0))  # 3/5 and 4/5 are left over
    (r,) = SC.retraining_trigger(*tables).collect()
    assert (r.retrain_required, r.reason) == (True, "Reconstruction error increased by 25.0% (> 20.0%)")
    assert (r.error_increase_pct, r.growth_pct) == (pytest.approx(25), pytest.approx(10))
    (r,) = SC.retraining_trigger(*tables, max_error_increase_pct=30, max_new_customers_pct=9).collect()
    assert (r.retrain_required, r.reason) == (True, "Customer base grew by 10.0% (> 9.0%)")
    (r,) = SC.retraining_trigger(*tables, max_error_increase_pct=30).collect()
    assert (r.retrain_required, r.reason) == (False, "Model stable; no retraining needed")


def test_windows_are_scaled_on_their_own(world):
    found = FT.snapshot_split(world["snapshots"], world["config"], JUNE, "2024-06-10").collect()
    assert {(r.window, r.customer_id): r.features for r in found} == {("before", "a"): [0, 1, 1, 1], ("after", "b"): [1, 1, 1, 0]}
    both = FT.snapshot_split(world["snapshots"], world["config"], JUNE, "2024-06-30", "2024-06-01").collect()
    assert {(r.window, r.customer_id): r.features for r in both} == {
        (w, c): x for w in ("before", "after") for c, x in (("a", [0, 1, 0.75, 1]), ("b", [1, 1, 1, 0]))}


def test_data_quality(world):
    (r,) = FT.data_quality_report(world["snapshots"], world["config"]).collect()
    assert (r.total_customers, r.features_available, r.features_missing, r.features_from_json) == (3, [*NAMES, "nps_score"], [], ["nps_score"])
    assert r.null_rates == {NAMES[0]: 0, NAMES[1]: pytest.approx(1 / 3), NAMES[2]: pytest.approx(1 / 3), "nps_score": pytest.approx(2 / 3)}
    assert r.negative_features_corrected == {NAMES[1]: 1}
