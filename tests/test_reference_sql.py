"""Each job that plain SQL can state equals its reference SQL run by DuckDB
over the same tables."""

from __future__ import annotations

import pytest

from blendwatch import jobs
from blendwatch.operators import features, labels, models
from blendwatch.sources import config, feedback, registry
from blendwatch.sources.tables import FIXED_FEATURE_NAMES
from tests.helpers import duckdb_rows, norm_rows

# Rows of one key that tie on the latest last_calculated_at but differ: any of
# them may be kept, so results that depend on them are compared without them.
TIED_KEYS_SQL = f"""
WITH s AS (SELECT * FROM feature_snapshots WHERE cycle = (SELECT max(cycle) FROM feature_snapshots)),
m AS (SELECT tenant_id, customer_id, max(last_calculated_at) AS lc FROM s GROUP BY ALL)
SELECT s.tenant_id, s.customer_id FROM s JOIN m USING (tenant_id, customer_id)
WHERE s.last_calculated_at IS NOT DISTINCT FROM m.lc
GROUP BY ALL HAVING count(DISTINCT hash({", ".join(FIXED_FEATURE_NAMES)}, custom_features)) > 1
"""
PER_CUSTOMER = {"feature_values", "clean_feature_values"}
PER_TENANT = {"max_scale", "feature_profile"}

CASES = {
    "active_tenants": (jobs.active_tenants, config.ACTIVE_TENANTS_SQL),
    "normalise_feature_names": (jobs.normalise_feature_names, config.NORMALISED_NAMES_SQL),
    "tenant_features": (jobs.tenant_features, config.TENANT_FEATURES_SQL),
    "route_features": (jobs.route_features, config.ROUTE_FEATURES_SQL),
    "registry_scan": (jobs.registry_scan, registry.REGISTRY_SCAN_SQL),
    "feedback_scan": (jobs.feedback_scan, feedback.FEEDBACK_SCAN_SQL),
    "feedback_summary": (jobs.feedback_summary, feedback.FEEDBACK_SUMMARY_SQL),
    "latest_feedback": (jobs.latest_feedback, feedback.LATEST_FEEDBACK_SQL),
    "ingest_feedback": (jobs.ingest_feedback, feedback.INGEST_FEEDBACK_SQL),
    "extract_json_features": (jobs.extract_json_features, features.EXTRACT_JSON_FEATURES_SQL),
    "feature_values": (jobs.feature_values, features.FEATURE_VALUES_SQL),
    "clean_feature_values": (jobs.clean_feature_values, features.CLEAN_FEATURE_VALUES_SQL),
    "max_scale": (jobs.max_scale, features.MAX_SCALE_SQL),
    "feature_profile": (jobs.feature_profile, features.FEATURE_PROFILE_SQL),
    "tenant_sufficiency": (jobs.tenant_sufficiency, features.TENANT_SUFFICIENCY_SQL),
    "customer_cycle_presence": (jobs.customer_cycle_presence, features.CUSTOMER_CYCLE_PRESENCE_SQL),
    "tenant_model_inventory": (jobs.tenant_model_inventory, models.TENANT_MODEL_INVENTORY_SQL),
    "top_features": (jobs.top_features, labels.TOP_FEATURES_SQL),
    "classify_features": (jobs.classify_features, labels.CLASSIFY_FEATURES_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_reference_sql(spark, data_root, name, folder):
    base = f"{data_root}/{folder}"
    job, sql = CASES[name]
    df = job(spark, base)
    got_rows = df.collect()
    want_rows = duckdb_rows(base, sql, df.columns)
    if name in PER_CUSTOMER | PER_TENANT:
        tied = duckdb_rows(base, TIED_KEYS_SQL, ["tenant_id", "customer_id"])
        if name in PER_CUSTOMER:
            drop = {tuple(t) for t in tied}
            got_rows = [r for r in got_rows if (r[0], r[1]) not in drop]
            want_rows = [r for r in want_rows if (r[0], r[1]) not in drop]
        else:
            drop = {t[0] for t in tied}
            got_rows = [r for r in got_rows if r[0] not in drop]
            want_rows = [r for r in want_rows if r[0] not in drop]
    got = norm_rows(got_rows)
    want = norm_rows(want_rows)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"{name}: missing {list(missing)[:3]} extra {list(extra)[:3]}"
