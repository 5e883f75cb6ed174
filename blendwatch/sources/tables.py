"""Declared schemas of the input tables and a reader that enforces them.

Reading with a declared schema (never inference) keeps every plan stable when a
file is empty or a column is all NULL, and lets Catalyst prune columns and push
filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The 17 fixed feature columns of the feature tables, in table order.
FIXED_FEATURES = [
    ("customer_age_days", T.IntegerType()),
    ("tickets_last_30_days", T.IntegerType()),
    ("days_since_last_ticket", T.IntegerType()),
    ("avg_reopen_count", T.DoubleType()),
    ("sla_breaches", T.IntegerType()),
    ("days_since_last_purchase", T.IntegerType()),
    ("total_revenue", T.DecimalType(18, 2)),
    ("active_subscriptions", T.IntegerType()),
    ("avg_product_amount", T.DecimalType(18, 2)),
    ("days_since_last_meeting", T.IntegerType()),
    ("meetings_last_90_days", T.IntegerType()),
    ("lost_opportunities", T.IntegerType()),
    ("red_flags_count", T.IntegerType()),
    ("primary_contacts", T.IntegerType()),
    ("engagement_activities_last_60_days", T.IntegerType()),
    ("account_notes_last_30_days", T.IntegerType()),
    ("key_account", T.ByteType()),
]
FIXED_FEATURE_NAMES = [name for name, _ in FIXED_FEATURES]


def _fields(*pairs):
    return [T.StructField(name, dtype, True) for name, dtype in pairs]


_FEATURE_FIELDS = _fields(*FIXED_FEATURES, ("custom_features", T.StringType()))

SCHEMAS = {
    "feature_snapshots": T.StructType(
        _fields(("tenant_id", T.StringType()), ("customer_id", T.StringType()), ("cycle", T.DateType()))
        + _FEATURE_FIELDS
        + _fields(("last_calculated_at", T.TimestampNTZType()))
    ),
    "feature_updates": T.StructType(
        _fields(
            ("update_id", T.LongType()),
            ("tenant_id", T.StringType()),
            ("customer_id", T.StringType()),
            ("event_time", T.TimestampNTZType()),
            ("arrived_at", T.TimestampNTZType()),
        )
        + _FEATURE_FIELDS
    ),
    "churn_feedback": T.StructType(
        _fields(
            ("feedback_id", T.LongType()),
            ("tenant_id", T.StringType()),
            ("customer_id", T.StringType()),
            ("actual_churned", T.IntegerType()),
            ("feedback_date", T.DateType()),
            ("reported_at", T.TimestampNTZType()),
        )
    ),
    "tenant_config": T.StructType(
        _fields(
            ("config_id", T.LongType()),
            ("tenant_id", T.StringType()),
            ("selected_features", T.StringType()),
            ("is_active", T.IntegerType()),
            ("updated_at", T.TimestampNTZType()),
        )
    ),
    "feature_registry": T.StructType(
        _fields(("feature_name", T.StringType()), ("feature_category", T.StringType()), ("is_active", T.IntegerType()))
    ),
    "saved_models": T.StructType(
        _fields(
            ("model_id", T.LongType()),
            ("tenant_id", T.StringType()),
            ("trained_at", T.TimestampNTZType()),
            ("trained_cycle", T.DateType()),
            ("k", T.IntegerType()),
            ("baseline_error", T.DoubleType()),
            ("customers_at_training", T.LongType()),
            ("feature_names", T.ArrayType(T.StringType())),
            ("feature_max", T.ArrayType(T.DoubleType())),
            ("status", T.StringType()),
        )
    ),
    "model_loadings": T.StructType(
        _fields(
            ("model_id", T.LongType()),
            ("pattern_idx", T.IntegerType()),
            ("feature", T.StringType()),
            ("loading", T.DoubleType()),
        )
    ),
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one input table from ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


class Tables:
    """The input tables under one folder, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)
