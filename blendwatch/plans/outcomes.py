"""Learning from reported churn: a churn probability for every customer, and the saved
model whose drift foretold churn best."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blendwatch.operators import scoring as SC
from blendwatch.operators.features import KEY, deduplicate_snapshots, resolve_cycle
from blendwatch.operators.logistic import fit_logistic, probability
from blendwatch.operators.models import active_models, model_matrices
from blendwatch.operators.ranks import separation
from blendwatch.plans.insights import judged_rows
from blendwatch.session import cut_lineage
from blendwatch.sinks.files import table_dir, write_partitions, write_table

# A tenant needs so many judged rows, with both outcomes among them, for a fit.
MIN_TRAINING_ROWS = 5
# One customer in so many is kept out of the fit that is tested.
TEST_SHARE = 4


def _outcomes(value: str):
    """Numbers of churned and retained rows for each ``value``, for ``separation``."""
    churned = F.col(value) == 1
    return F.count_if(churned).alias("churned"), F.count_if(~churned).alias("retained")


def churn_fits(training: DataFrame) -> DataFrame:
    """Per tenant, ``weights`` learnt from all rows of ``training`` (``tenant_id``,
    ``customer_id``, ``x``, ``outcome``) and a test of the method: a fit without a quarter
    of the customers is judged on them.

    ``test_loss`` is the mean of -ln(probability of the outcome), to be compared with
    ``guess_loss``, which the learnt share of churned rows would give. The columns are
    NULL where there are too few rows."""
    held_out = F.pmod(F.xxhash64("customer_id"), F.lit(TEST_SHARE)) == 0
    training = training.withColumn("held_out", held_out)
    uses = training.withColumn("fit", F.explode(F.when(held_out, F.array(F.lit("all"))).otherwise(F.array(F.lit("all"), F.lit("test")))))
    enough = uses.groupBy("tenant_id", "fit").agg(F.count(F.lit(1)).alias("n"), F.avg("outcome").alias("share")).where(
        (F.col("n") >= MIN_TRAINING_ROWS) & F.col("share").between(1e-300, 1 - 1e-16)
    )
    fits = fit_logistic(uses.join(enough, ["tenant_id", "fit"], "left_semi"), ["tenant_id", "fit"])
    tested = cut_lineage(
        training.where("held_out").join(fits.where("fit = 'test'"), "tenant_id")
        .join(enough.where("fit = 'test'").select("tenant_id", "share"), "tenant_id")
        .select("tenant_id", "outcome", "share", probability(F.col("weights"), F.col("x")).alias("p"))
    )

    def loss(p):
        return F.avg(-F.ln(F.when(F.col("outcome") == 1, p).otherwise(1 - p)))

    tests = tested.groupBy("tenant_id").agg(
        F.count(F.lit(1)).alias("test_rows"), loss(F.col("p")).alias("test_loss"), loss(F.col("share")).alias("guess_loss")
    ).join(separation(tested.groupBy("tenant_id", "p").agg(*_outcomes("outcome")), ["tenant_id"], "p"), "tenant_id")
    counts = training.groupBy("tenant_id").agg(F.count(F.lit(1)).alias("training_rows"), F.sum("outcome").cast("long").alias("training_churned"))
    return counts.join(fits.where("fit = 'all'").drop("fit"), "tenant_id", "left").join(
        tests.withColumnRenamed("separation", "test_separation"), "tenant_id", "left")


def predict_churn(snapshots: DataFrame, saved_models: DataFrame, model_loadings: DataFrame, churn_feedback: DataFrame,
                  cycle=None, out_dir: str | None = None, write: bool = True) -> DataFrame:
    """The churn probability of every customer of ``cycle``, from how blends and drift
    foretold the churn that was reported up to then.

    Each tenant has a fit of its own, on the blends and drift of all its judged customers
    and cycles. The probability is NULL for tenants with under 5 judged rows or only one
    outcome. Also writes the probabilities and the fits with their tests, by cycle."""
    spark = snapshots.sparkSession
    cycle = resolve_cycle(snapshots, cycle)
    known = snapshots.where(F.col("cycle") <= F.lit(cycle))
    drift = SC.with_drift(SC.scored_cycles(known, saved_models, model_loadings), SC.tenant_cycles(known))
    inputs = cut_lineage(drift.select(*KEY, "previous_cycle", "model_id", F.concat("blend", F.array("drift_score")).alias("x")))
    judged = judged_rows(
        inputs.where("previous_cycle is not null").select(*KEY, "x"), churn_feedback.where(F.col("feedback_date") <= F.lit(cycle))
    )
    fits = cut_lineage(churn_fits(cut_lineage(judged.select("tenant_id", "customer_id", "x", F.col("churned").alias("outcome")))))
    current = inputs.where(F.col("cycle") == F.lit(cycle))
    none = F.lit(0).cast("long")
    found = current.join(fits, "tenant_id", "left").select(
        *KEY, probability(F.col("weights"), F.col("x")).alias("churn_probability"),
        F.coalesce("training_rows", none).alias("training_rows"), F.coalesce("training_churned", none).alias("training_churned"),
    )
    if write:
        models = active_models(saved_models).select("tenant_id", "model_id")
        kept = fits.join(models, "tenant_id").withColumn("cycle", F.lit(cycle)).withColumn("intercept", F.get("weights", F.lit(0)))
        kept = kept.withColumn("weights", F.expr("slice(weights, 2, size(weights) - 1)"))
        write_partitions(kept, table_dir(spark, out_dir, "churn_fits"), ["cycle"])
        found = write_partitions(found, table_dir(spark, out_dir, "churn_probabilities"), ["cycle"])
    return found.drop("cycle")


def compare_models(snapshots: DataFrame, saved_models: DataFrame, model_loadings: DataFrame, churn_feedback: DataFrame) -> DataFrame:
    """For every saved model that did not fail and has loadings, ``separation`` (how well
    its drift tells customers who churned from those who stayed) and ``explained`` (the
    share of the latest cycle's scaled data that it rebuilds).

    Only customers that a report judges, and those of the latest cycle, are scored."""
    cycles = cut_lineage(SC.tenant_cycles(snapshots))
    latest = resolve_cycle(cycles)
    usable = saved_models.where("status != 'failed'").join(model_loadings, "model_id", "left_semi")
    # A tenant's first cycle has no drift that a report could judge.
    judged = cut_lineage(judged_rows(snapshots.select(*KEY), churn_feedback).select(*KEY, "churned").join(
        cycles.where("previous_cycle is not null"), ["tenant_id", "cycle"], "left_semi"))
    customers = judged.select("tenant_id", "customer_id", F.lit(True).alias("reported")).distinct()
    # Dealt out by customer at once, so that the join needs no shuffle of its own.
    rows = deduplicate_snapshots(snapshots.repartition("tenant_id", "customer_id")).join(customers, ["tenant_id", "customer_id"], "left").where(
        F.col("reported") | (F.col("cycle") == F.lit(latest)))
    scored = cut_lineage(SC.score_rows(rows, model_matrices(usable, model_loadings), [*KEY, "reported"]))
    fit = scored.where(F.col("cycle") == F.lit(latest)).groupBy("model_id").agg(
        (1 - F.try_divide(F.sum(F.col("residual") * F.col("residual")), F.sum("x_sq"))).alias("explained"))
    drift = SC.with_drift(scored.where("reported"), cycles, ("tenant_id", "customer_id", "model_id")).join(judged, KEY)
    counts = drift.groupBy("model_id", F.round("drift_score", 9).alias("drift")).agg(*_outcomes("churned"))
    return usable.join(fit, "model_id", "left").join(separation(counts, ["model_id"], "drift"), "model_id", "left").select(
        "model_id", "tenant_id", "trained_at", "separation", F.greatest(F.lit(0.0), F.coalesce("explained", F.lit(0.0))).alias("explained")
    )


def choose_champion_model(snapshots: DataFrame, saved_models: DataFrame, model_loadings: DataFrame, churn_feedback: DataFrame,
                          out_dir: str | None = None, write: bool = True) -> DataFrame:
    """``compare_models`` with each tenant's champion: the active model, unless others are
    better in both measures; then the one of these with the highest separation.

    Also writes the model registry with the champions active and the models they replace
    retired, in one step. Tenants without a usable model keep what they have."""
    measured = compare_models(snapshots, saved_models, model_loadings, churn_feedback)
    active = active_models(saved_models).select("model_id", F.lit(True).alias("active"))
    tenant = Window.partitionBy("tenant_id")  # a tenant has a few models
    rows = measured.join(active, "model_id", "left")
    for measure in ("separation", "explained"):
        rows = rows.withColumn(f"held_{measure}", F.max(F.when(F.col("active"), F.col(measure))).over(tenant))
    better = (F.col("separation") > F.col("held_separation")) & (F.col("explained") > F.col("held_explained"))
    place = F.when(better, 2).when(F.col("active"), 1).otherwise(0)
    order = [place.desc(), F.col("separation").desc_nulls_last(), F.col("explained").desc(), F.col("trained_at").desc_nulls_last(),
             F.col("model_id").desc()]
    result = cut_lineage(rows.withColumn("is_champion", F.row_number().over(tenant.orderBy(*order)) == 1).select(
        "model_id", "tenant_id", "separation", "explained", "is_champion"))
    if write:
        champions = result.where("is_champion").select("tenant_id", F.col("model_id").alias("champion"))
        status = F.when(F.col("model_id") == F.col("champion"), "active").when(
            F.col("champion").isNotNull() & (F.col("status") == "active"), "retired").otherwise(F.col("status"))
        registry = saved_models.join(champions, "tenant_id", "left").withColumn("status", status)
        write_table(registry.select(*saved_models.columns), table_dir(snapshots.sparkSession, out_dir, "champions/saved_models"))
    return result
