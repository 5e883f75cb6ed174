"""What late and corrected feature rows change in drift that has been reported."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blendwatch.operators import scoring as SC
from blendwatch.operators.features import KEY, calculation_order
from blendwatch.operators.models import active_models, model_matrices
from blendwatch.session import cut_lineage
from blendwatch.sinks.files import table_dir, write_partitions

_ALWAYS = dt.date(1000, 1, 1)  # rows without a calculation time count as in time


def comparisons(snapshots: DataFrame) -> DataFrame:
    """For each tenant's cycle that late rows touch, the previous cycle it is compared with
    now (``restated``) and the one it could be compared with on its date (no row if the
    cycle had no rows then, or none came before it)."""
    day = F.to_date("last_calculated_at")
    days = cut_lineage(snapshots.groupBy("tenant_id", "cycle").agg(
        F.min(F.coalesce(day, F.lit(_ALWAYS))).alias("first_day"), F.max(day).alias("last_day")))
    before = Window.partitionBy("tenant_id").orderBy("cycle")
    touched = days.withColumn("previous_cycle", F.lag("cycle").over(before)).withColumn("previous_last_day", F.lag("last_day").over(before)).where(
        F.col("previous_cycle").isNotNull() & ((F.col("last_day") > F.col("cycle")) | (F.col("previous_last_day") > F.col("cycle"))))
    earlier = days.select("tenant_id", F.col("cycle").alias("previous_cycle"), F.col("first_day").alias("known_from"))
    reported = touched.where("first_day <= cycle").drop("previous_cycle").join(earlier, "tenant_id").where(
        "previous_cycle < cycle and known_from <= cycle").groupBy("tenant_id", "cycle").agg(F.max("previous_cycle").alias("previous_cycle"))
    return touched.select("tenant_id", "cycle", "previous_cycle", F.lit(True).alias("restated")).unionByName(
        reported.withColumn("restated", F.lit(False)))


def restate_drift_history(snapshots: DataFrame, saved_models: DataFrame, model_loadings: DataFrame,
                          out_dir: str | None = None, write: bool = True) -> DataFrame:
    """Customers whose risk level was reported wrongly, or not at all, because rows were
    calculated after the date of their cycle.

    A cycle's reported drift is what its rows and those of earlier cycles gave on its date;
    its restated drift comes from all rows. Every version of a row is scored once for both.
    Also writes the restated drift of the cycles that late rows touch and no others."""
    pairs = cut_lineage(comparisons(snapshots))
    uses = pairs.select("tenant_id", F.col("cycle").alias("report"), "restated", F.explode(F.array("cycle", "previous_cycle")).alias("cycle"))
    order = calculation_order(snapshots)
    versions = snapshots.join(uses.select("tenant_id", "cycle").distinct(), ["tenant_id", "cycle"], "left_semi").withColumns({
        # Numbers, so that any date passes through the scoring tasks unchanged.
        "calculated": F.unix_micros(order.getField("col1").cast("timestamp")), "version": order.getField("col2"),
        "day": F.unix_date(F.coalesce(F.to_date("last_calculated_at"), F.lit(_ALWAYS))),
    })
    scored = SC.score_rows(versions, model_matrices(active_models(saved_models), model_loadings), [*KEY, "calculated", "version", "day"])
    known = scored.join(uses, ["tenant_id", "cycle"]).where(F.col("restated") | (F.col("day") <= F.unix_date("report")))
    newest = F.struct("calculated", "version")
    key = ["tenant_id", "customer_id", "report", "restated"]
    blends = known.groupBy(*key).agg(
        F.max_by("blend", F.when(F.col("cycle") == F.col("report"), newest)).alias("blend"),
        F.max_by("blend", F.when(F.col("cycle") < F.col("report"), newest)).alias("previous_blend"),
    ).where("blend is not null")
    # Without any earlier cycle there was nothing to report.
    compared = blends.join(pairs.withColumnRenamed("cycle", "report"), ["tenant_id", "report", "restated"])
    returning = F.col("previous_blend").isNotNull()
    drift = cut_lineage(compared.select(
        *key, "previous_cycle", returning.alias("has_previous_state"),
        F.when(returning, SC.drift_between(F.col("blend"), F.col("previous_blend"))).otherwise(0.0).alias("drift_score"),
    ))
    level = SC.risk_level(F.col("drift_score"), F.col("threshold_high"), F.col("threshold_medium"))
    graded = drift.join(SC.thresholds_from(drift, ["tenant_id", "report", "restated"]), ["tenant_id", "report", "restated"], "left").select(
        "tenant_id", "customer_id", F.col("report").alias("cycle"), "previous_cycle", "drift_score", "has_previous_state",
        level.alias("risk_level"), "restated")
    restated = graded.where("restated").drop("restated")
    if write:
        restated = write_partitions(restated, table_dir(snapshots.sparkSession, out_dir, "restated_drift"), ["tenant_id", "cycle"])
    reported = graded.where("not restated").select(*KEY, F.col("drift_score").alias("reported_drift"), F.col("risk_level").alias("reported_risk"))
    return restated.join(reported, KEY, "left").where(~F.col("risk_level").eqNullSafe(F.col("reported_risk"))).select(
        *KEY, "reported_drift", "reported_risk", F.col("drift_score").alias("restated_drift"), F.col("risk_level").alias("restated_risk"))
