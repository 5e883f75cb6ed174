"""Reported churn outcomes: scans, counts and the newest usable outcome."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blendwatch.sources.config import active_tenants

# Minimum number of outcome rows a tenant needs before its outcomes are judged.
MIN_FEEDBACK_ROWS = 5
# Ranges of ids that a tenant's undated reports are dealt out in to be ranked.
UNDATED_GROUPS = 100


def feedback_scan(churn_feedback: DataFrame, tenant_config: DataFrame) -> DataFrame:
    """All outcome rows of active tenants, ranked newest first within the
    tenant (NULL dates last, ties by feedback id descending).

    The rank is exact without a window over a whole tenant: rows are ranked
    within their group, and each group's offset is the running count of newer
    groups, taken from a small count table. Groups are the tenant's dates and, as
    any number of reports may lack one, ranges of the ids of undated reports."""
    rows = churn_feedback.join(active_tenants(tenant_config), "tenant_id", "left_semi")
    undated = F.col("feedback_date").isNull()
    cuts = rows.where(undated).groupBy("tenant_id").agg(
        F.percentile_approx("feedback_id", [i / UNDATED_GROUPS for i in range(1, UNDATED_GROUPS)]).alias("_cuts")
    )
    newer_ranges = F.when(undated, F.size(F.filter("_cuts", lambda c: c > F.col("feedback_id")))).otherwise(0)
    group = ["tenant_id", "_day", "_range"]
    keyed = rows.join(cuts, "tenant_id", "left").select(
        *rows.columns, F.coalesce("feedback_date", F.lit("0001-01-01").cast("date")).alias("_day"),
        (F.when(undated, 1).otherwise(0) + newer_ranges).alias("_range"),
    )
    groups = keyed.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
    newer = Window.partitionBy("tenant_id").orderBy(F.least("_range", F.lit(1)), F.col("_day").desc(), "_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    groups = groups.withColumn("_before", F.coalesce(F.sum("_n").over(newer), F.lit(0)))
    within = Window.partitionBy(*group).orderBy(F.col("feedback_id").desc())
    ranked = keyed.join(groups, group).withColumn(
        "rank", (F.col("_before") + F.row_number().over(within)).cast("long")
    )
    return ranked.select("feedback_id", "tenant_id", "customer_id", "actual_churned", "feedback_date", "rank")


def feedback_summary(churn_feedback: DataFrame, tenant_config: DataFrame, min_rows: int = MIN_FEEDBACK_ROWS) -> DataFrame:
    """Per active tenant: all rows, churned rows and retained rows, before any
    deduplication, and whether there are too few to judge."""
    counts = churn_feedback.groupBy("tenant_id").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("actual_churned") == 1).alias("churned_rows"),
        F.count_if(F.col("actual_churned") == 0).alias("retained_rows"),
    )
    out = active_tenants(tenant_config).join(counts, "tenant_id", "left")
    return out.select(
        "tenant_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("total_rows", "churned_rows", "retained_rows")],
    ).withColumn("low_feedback", F.col("total_rows") < min_rows)


def latest_feedback_rows(churn_feedback: DataFrame, valid_only: bool = False) -> DataFrame:
    """The winning outcome row per tenant and customer: newest date (NULL dates
    last), then churned before retained, then the largest feedback id. Rows
    without an outcome are ignored; with ``valid_only`` so are outcomes other
    than 0 and 1.

    Written as one ``max_by`` aggregate so each partition pre-aggregates before
    the shuffle on the customer key."""
    order = F.struct(
        F.col("feedback_date").isNotNull(),
        F.col("feedback_date"),
        F.col("actual_churned"),
        F.col("feedback_id"),
    )
    return (
        churn_feedback.where(F.col("actual_churned").isin(0, 1) if valid_only else F.col("actual_churned").isNotNull())
        .groupBy("tenant_id", "customer_id")
        .agg(F.max_by(F.struct("actual_churned", "feedback_date", "feedback_id"), order).alias("w"))
        .select("tenant_id", "customer_id", "w.actual_churned", "w.feedback_date", "w.feedback_id")
    )


def latest_feedback(churn_feedback: DataFrame) -> DataFrame:
    return latest_feedback_rows(churn_feedback).drop("feedback_id")


# Reference SQL (DuckDB) for the feedback results above.
FEEDBACK_SCAN_SQL = """
SELECT feedback_id, tenant_id, customer_id, actual_churned, feedback_date,
       CAST(row_number() OVER (PARTITION BY tenant_id ORDER BY feedback_date DESC NULLS LAST, feedback_id DESC) AS BIGINT) AS rank
FROM churn_feedback WHERE tenant_id IN (SELECT tenant_id FROM tenant_config WHERE is_active = 1)
"""

FEEDBACK_SUMMARY_SQL = """
SELECT a.tenant_id, CAST(COALESCE(c.t, 0) AS BIGINT) AS total_rows, CAST(COALESCE(c.ch, 0) AS BIGINT) AS churned_rows,
       CAST(COALESCE(c.r, 0) AS BIGINT) AS retained_rows, COALESCE(c.t, 0) < 5 AS low_feedback
FROM (SELECT DISTINCT tenant_id FROM tenant_config WHERE is_active = 1) a
LEFT JOIN (SELECT tenant_id, count(*) AS t, count(*) FILTER (WHERE actual_churned = 1) AS ch,
                  count(*) FILTER (WHERE actual_churned = 0) AS r
           FROM churn_feedback GROUP BY tenant_id) c USING (tenant_id)
"""

LATEST_FEEDBACK_SQL = """
SELECT tenant_id, customer_id, actual_churned, feedback_date FROM (
  SELECT *, row_number() OVER (PARTITION BY tenant_id, customer_id
                               ORDER BY feedback_date DESC NULLS LAST, actual_churned DESC, feedback_id DESC) AS rn
  FROM churn_feedback WHERE actual_churned IS NOT NULL) WHERE rn = 1
"""

INGEST_FEEDBACK_SQL = """
WITH w AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tenant_id, customer_id
                               ORDER BY feedback_date DESC NULLS LAST, actual_churned DESC, feedback_id DESC) AS rn
                 FROM churn_feedback WHERE actual_churned IN (0, 1)) WHERE rn = 1),
c AS (SELECT tenant_id, customer_id, count(*) AS n,
             count(*) FILTER (WHERE actual_churned IS NULL OR actual_churned NOT IN (0, 1)) AS rej
      FROM churn_feedback GROUP BY ALL)
SELECT w.tenant_id, w.customer_id, w.actual_churned, w.feedback_date, w.feedback_id,
       CAST(c.n AS BIGINT) AS n_reports, CAST(c.rej AS BIGINT) AS n_rejected
FROM w JOIN c USING (tenant_id, customer_id)
"""
