"""Result tables that summarise scoring and validation for people: risk
counts, pattern summaries, the top-risk list and verdict roll-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blendwatch.operators import labels as LB
from blendwatch.operators import scoring as SC
from blendwatch.operators.features import resolve_cycle
from blendwatch.operators.models import active_models
from blendwatch.operators.validation import FAIL, INSUFFICIENT, MARGINAL, PASS

DOMINANT_BLEND = 0.5
TOP_RISK = 20
NOT_AVAILABLE = "N/A"


def risk_breakdown(drift: DataFrame) -> DataFrame:
    """Customers per tenant and risk level, cold starts included."""
    return drift.groupBy("tenant_id", "risk_level").agg(F.count(F.lit(1)).cast("long").alias("customers"))


def dominant_from_packed(packed: DataFrame, labels: DataFrame) -> DataFrame:
    """Label of each customer's largest blend (lowest index on ties; N/A
    without a blend)."""
    r = F.transform("blend", lambda v: F.round(v, 12))
    idx = (F.array_position(r, F.array_max(r)) - 1).cast("int")
    d = packed.select("tenant_id", "customer_id", "model_id", idx.alias("pattern_idx"), F.array_max("blend").alias("dominant_blend"))
    d = d.join(labels.select("model_id", "pattern_idx", "label"), ["model_id", "pattern_idx"], "left")
    return d.select(
        "tenant_id", "customer_id",
        F.coalesce("label", F.lit(NOT_AVAILABLE)).alias("dominant"),
        F.coalesce("dominant_blend", F.lit(0.0)).alias("dominant_blend"),
    )


def dominant_pattern(snapshots: DataFrame, saved_models: DataFrame, model_loadings: DataFrame,
                     feature_registry: DataFrame, cycle=None) -> DataFrame:
    cycle = resolve_cycle(snapshots, cycle)
    packed = SC.scored_cycles(snapshots, saved_models, model_loadings, [cycle])
    return dominant_from_packed(packed, LB.unique_labels(saved_models, model_loadings, feature_registry))


def pattern_summary(snapshots: DataFrame, saved_models: DataFrame, model_loadings: DataFrame,
                    feature_registry: DataFrame, cycle=None, threshold: float = DOMINANT_BLEND) -> DataFrame:
    """Per pattern of each active model: label, top three features and how
    many current customers it dominates (blend above ``threshold``)."""
    cycle = resolve_cycle(snapshots, cycle)
    models = active_models(saved_models)
    labels = LB.unique_labels(models, model_loadings, feature_registry)
    top = LB.top_features(models, model_loadings).groupBy("model_id", "pattern_idx").agg(
        F.array_sort(F.collect_list(F.struct("rank", "feature"))).alias("t")
    ).select("model_id", "pattern_idx", F.col("t.feature").alias("top_features"))
    packed = SC.scored_cycles(snapshots, saved_models, model_loadings, [cycle])
    ex = packed.select("tenant_id", F.posexplode("blend").alias("pattern_idx", "b"))
    counts = ex.groupBy("tenant_id", F.col("pattern_idx").cast("int").alias("pattern_idx")).agg(
        F.count_if(F.col("b") > threshold).alias("customers")
    )
    scored = packed.groupBy("tenant_id").agg(F.count(F.lit(1)).alias("scored"))
    pats = labels.join(models.select("model_id", "tenant_id"), "model_id")
    out = pats.join(top, ["model_id", "pattern_idx"], "left").join(counts, ["tenant_id", "pattern_idx"], "left").join(
        scored, "tenant_id", "left"
    )
    n = F.coalesce("customers", F.lit(0)).cast("long")
    return out.select(
        "tenant_id", "pattern_idx", "label", F.coalesce("top_features", F.array().cast("array<string>")).alias("top_features"),
        n.alias("customers"),
        F.when(F.coalesce("scored", F.lit(0)) > 0, F.lit(100.0) * n / F.col("scored")).otherwise(F.lit(0.0)).alias("pct"),
    )


def top_risk_customers(drift: DataFrame, dominant: DataFrame, latest: DataFrame, top_n: int = TOP_RISK) -> DataFrame:
    """The ``top_n`` highest drifts per tenant (ties by customer id), with the
    dominant pattern and newest known outcome. The rank filter lets Spark keep
    only each partition's top rows per tenant before the shuffle."""
    w = Window.partitionBy("tenant_id").orderBy(F.col("drift_score").desc(), F.col("customer_id").asc())
    top = drift.select("tenant_id", "customer_id", "drift_score", "risk_level").withColumn(
        "rank", F.row_number().over(w).cast("int")
    ).where(F.col("rank") <= top_n)
    out = top.join(dominant.select("tenant_id", "customer_id", "dominant"), ["tenant_id", "customer_id"], "left").join(
        latest.select("tenant_id", "customer_id", F.col("actual_churned").alias("outcome")), ["tenant_id", "customer_id"], "left"
    )
    return out.select(
        "tenant_id", "rank", "customer_id", "drift_score", F.coalesce("dominant", F.lit(NOT_AVAILABLE)).alias("dominant"),
        "risk_level", F.col("outcome").cast("int"),
    )


VERDICT_COLUMNS = ["q1_quality", "q2_stability", "q3_outcome", "q4_alignment"]


def validation_summary(run_summary: DataFrame) -> DataFrame:
    """Per tenant that ran: counts of passes, marginals, fails and unassessed
    checks and the overall status (FAIL on any failure; else PASS with no
    marginals or WARN with one, provided a check was assessed; else INFO)."""
    ok = run_summary.where(F.col("status") == "ok")
    arr = F.array(*[F.col(c) for c in VERDICT_COLUMNS])

    def count(pred):
        return F.size(F.filter(arr, pred)).cast("int")

    s = ok.select(
        "tenant_id",
        count(lambda v: v == PASS).alias("passes"),
        count(lambda v: v == MARGINAL).alias("marginals"),
        count(lambda v: v == FAIL).alias("fails"),
        count(lambda v: v.isNull() | (v == INSUFFICIENT)).alias("unassessed"),
    )
    assessed = F.col("passes") + F.col("marginals") + F.col("fails")
    overall = (
        F.when(F.col("fails") > 0, "FAIL")
        .when((assessed > 0) & (F.col("marginals") == 0), "PASS")
        .when((assessed > 0) & (F.col("marginals") == 1), "WARN")
        .otherwise("INFO")
    )
    return s.withColumn("overall", overall)


def cross_tenant_summary(run_summary: DataFrame) -> DataFrame:
    """Every active tenant with its four verdicts; '-' for a tenant that did not run."""
    ok = F.col("status") == "ok"
    return run_summary.select(
        "tenant_id",
        *[F.when(ok, F.coalesce(F.col(c), F.lit("-"))).otherwise(F.lit("-")).alias(f"q{i + 1}")
          for i, c in enumerate(VERDICT_COLUMNS)],
    )


def tenant_drift_summary(history: DataFrame) -> DataFrame:
    """Per tenant and cycle, how the whole customer base moved: customers
    scored, mean drift of returning customers, shares at HIGH and MEDIUM risk
    and the number of cold starts. ``history`` is the drift history."""
    returning = F.col("has_previous_state")
    agg = history.groupBy("tenant_id", "cycle").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg(F.when(returning, F.col("drift_score"))).alias("mean_drift"),
        F.count_if(F.col("risk_level") == "HIGH").alias("_high"),
        F.count_if(F.col("risk_level") == "MEDIUM").alias("_medium"),
        F.count_if(~returning).alias("cold_starts"),
    )
    return agg.select(
        "tenant_id", "cycle", F.col("customers").cast("long"), "mean_drift",
        (F.col("_high") / F.col("customers")).alias("high_share"),
        (F.col("_medium") / F.col("customers")).alias("medium_share"),
        F.col("cold_starts").cast("long"),
    )
