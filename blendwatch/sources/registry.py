"""The shared feature registry: feature name to category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def registry_scan(feature_registry: DataFrame) -> DataFrame:
    """Active, categorised entries, one per exact (case-sensitive) name; a name
    listed with several categories keeps the greatest in string order."""
    return (
        feature_registry.where((F.col("is_active") == 1) & F.col("feature_category").isNotNull())
        .groupBy("feature_name")
        .agg(F.max("feature_category").alias("feature_category"))
    )


# Reference SQL (DuckDB) for ``registry_scan``.
REGISTRY_SCAN_SQL = """
SELECT feature_name, max(feature_category) AS feature_category
FROM feature_registry WHERE is_active = 1 AND feature_category IS NOT NULL GROUP BY feature_name
"""
