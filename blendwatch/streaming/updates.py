"""Structured Streaming over the feature-update feed.

Updates arrive as files; redelivered messages repeat an ``update_id`` with
identical values. Every job here compares each micro-batch with the ids that
earlier ones stored for the same days of arrival (copies keep their
``arrived_at``), so an update counts once, however late it or a copy comes, and
no state grows in memory. A batch that is repeated after a stop replaces what it
had stored, so a restart neither loses nor repeats rows.

* ``dedup_updates``: one row per update with its delivery delay.
* ``score_updates``, ``keep_scoring``: score each update with the tenant's active
  model into blends, until the waiting ones are done or for good.
* ``latest_features``: the newest update per customer.
* ``drift_alerts``: updates whose blend drifted past the tenant's high
  threshold from the customer's blend in the latest cycle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blendwatch.operators import scoring as SC
from blendwatch.operators.features import resolve_cycle
from blendwatch.operators.models import active_models, model_matrices
from blendwatch.session import cut_lineage
from blendwatch.sinks.files import exists, is_file
from blendwatch.sources.tables import SCHEMAS, table_path

UPDATES = "feature_updates"

# After this many micro-batches the latest-features changes are merged into one.
MERGE_EVERY = 50


def read_updates(spark: SparkSession, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The update feed under ``base`` as a stream with the declared schema.
    ``base/feature_updates.parquet`` may be a folder of files or one file."""
    path = table_path(base, UPDATES)
    reader = spark.readStream.schema(SCHEMAS[UPDATES])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _unseen(batch: DataFrame, batch_id: int, ids: str) -> DataFrame:
    """Updates of ``batch`` that no earlier micro-batch held, once each."""
    new = batch.dropDuplicates(["update_id"]).withColumn("arrived_on", F.to_date("arrived_at"))
    if not exists(batch.sparkSession, ids):
        return new
    days = [r[0] for r in new.select("arrived_on").distinct().collect()]
    stored = batch.sparkSession.read.schema("update_id long, batch int, arrived_on date").parquet(ids)
    seen = stored.where(F.col("batch") < batch_id)
    seen = seen.where(F.col("arrived_on").isin([d for d in days if d]) | F.col("arrived_on").isNull())
    seen = seen.select(F.col("update_id").alias("seen_id"))
    return new.join(seen, F.col("update_id").eqNullSafe(F.col("seen_id")), "left_anti")


def start_updates(stream: DataFrame, folder: str, result: Callable[[DataFrame, int], DataFrame],
                  every: str | None = None) -> StreamingQuery:
    """Store ``result(new updates, batch id)`` of every micro-batch in ``folder``.

    With ``every`` (such as "1 minute") the stream looks for updates that often until it
    is stopped; without, it ends once the updates that are waiting are done."""
    ids, results = f"{folder}/update_ids", f"{folder}/results"

    def store(batch: DataFrame, batch_id: int) -> None:
        new = _unseen(batch, batch_id, ids).persist()
        result(new.drop("arrived_on"), batch_id).write.mode("overwrite").parquet(f"{results}/batch={batch_id}")
        new.select("update_id", "arrived_on").write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
            "arrived_on").parquet(f"{ids}/batch={batch_id}")
        new.unpersist()

    query = stream.writeStream.foreachBatch(store).option("checkpointLocation", f"{folder}/progress")
    return query.trigger(**({"processingTime": every} if every else {"availableNow": True})).start()


def process_updates(stream: DataFrame, folder: str, result: Callable[[DataFrame, int], DataFrame]) -> DataFrame:
    """Run ``start_updates`` on the updates that are waiting and return all stored results,
    with the ``batch`` each came from."""
    spark, results = stream.sparkSession, f"{folder}/results"
    start_updates(stream, folder, result).awaitTermination()
    if exists(spark, results):
        return spark.read.parquet(results)
    return result(spark.createDataFrame([], stream.schema), 0).withColumn("batch", F.lit(0))


def with_delay(updates: DataFrame) -> DataFrame:
    micros = F.unix_micros(F.col("arrived_at").cast("timestamp")) - F.unix_micros(F.col("event_time").cast("timestamp"))
    return updates.select(
        "update_id", "tenant_id", "customer_id", "event_time", "arrived_at", (micros / F.lit(1e6)).alias("delay_seconds")
    )


def dedup_updates(stream: DataFrame, folder: str) -> DataFrame:
    """One row per distinct update with its delivery delay in seconds."""
    return process_updates(stream, folder, lambda new, _: with_delay(new)).drop("batch")


def _scored_updates(updates: DataFrame, matrices: DataFrame, zero_mode: str) -> DataFrame:
    return SC.score_rows(updates, matrices, ["update_id", "tenant_id", "customer_id", "event_time"], zero_mode=zero_mode)


BLEND_COLUMNS = ["update_id", "pattern_idx", "tenant_id", "customer_id", "event_time", "model_id", "blend"]
ReadModels = Callable[[], tuple[DataFrame, DataFrame]]


def _blends(read_models: ReadModels) -> Callable[[DataFrame, int], DataFrame]:
    def blends(new: DataFrame, _batch_id: int) -> DataFrame:
        saved_models, model_loadings = read_models()
        scored = _scored_updates(new, model_matrices(active_models(saved_models), model_loadings), "uniform")
        return scored.select("*", F.posexplode("blend").alias("idx", "share")).drop("blend").select(
            "*", F.col("idx").cast("int").alias("pattern_idx"), F.col("share").alias("blend")).select(*BLEND_COLUMNS)
    return blends


def score_updates(stream: DataFrame, read_models: ReadModels, folder: str) -> DataFrame:
    """Blends of every distinct update under its tenant's active model; a zero
    solution gives 1/k for every pattern, so each update's blends sum to 1.

    ``read_models`` returns the saved models and their loadings. It is called for every
    micro-batch, so a model retrained in the meantime scores the updates from then on."""
    return process_updates(stream, folder, _blends(read_models)).select(*BLEND_COLUMNS)


def keep_scoring(stream: DataFrame, read_models: ReadModels, folder: str, every: str = "1 minute") -> StreamingQuery:
    """``score_updates`` as a stream that runs until it is stopped. Its blends are the
    Parquet files in ``folder/results``; a later start goes on where it stopped."""
    return start_updates(stream, folder, _blends(read_models), every)


def _newest(changes: DataFrame) -> DataFrame:
    return changes.groupBy("tenant_id", "customer_id").agg(
        F.max_by(F.struct("update_id", "event_time"), F.struct("event_time", "update_id")).alias("w"),
        F.sum("n_updates").alias("n_updates"),
    ).select("tenant_id", "customer_id", "w.update_id", "w.event_time", "n_updates")


def latest_features(stream: DataFrame, folder: str, merge_every: int = MERGE_EVERY) -> DataFrame:
    """Newest update per tenant and customer (latest event_time, ties to the
    largest update_id, whatever the arrival order) with the count of distinct
    updates seen.

    Each micro-batch appends only the customers it changed, and readers merge them
    by key. Every ``merge_every`` batches one stores the merged rows of all before
    it, and nothing older is read from then on."""
    def changes(new: DataFrame, batch_id: int) -> DataFrame:
        rows = _newest(new.withColumn("n_updates", F.lit(1).cast("long")))
        if batch_id % merge_every or not batch_id:
            return rows
        stored = new.sparkSession.read.parquet(f"{folder}/results")
        earlier = stored.where(F.col("batch").between(batch_id - merge_every, batch_id - 1)).drop("batch")
        return _newest(earlier.unionByName(rows))

    stored = process_updates(stream, folder, changes)
    last = stored.agg(F.max("batch")).first()[0] or 0
    return _newest(stored.where(F.col("batch") >= last - last % merge_every))


def drift_alerts(stream: DataFrame, snapshots: DataFrame, saved_models: DataFrame, model_loadings: DataFrame,
                 labels: DataFrame, folder: str) -> DataFrame:
    """Updates whose blend (zero solution stays zero) drifted above the
    tenant's high threshold from the customer's blend in the latest cycle.
    Customers without a blend in that cycle never alert."""
    cycle = resolve_cycle(snapshots)
    ref = cut_lineage(
        SC.cycle_drift_table(snapshots, saved_models, model_loadings, labels, cycle).where(F.col("threshold_high").isNotNull())
        .select("tenant_id", "customer_id", F.col("blend").alias("ref_blend"), "threshold_high")
    )
    matrices = cut_lineage(model_matrices(active_models(saved_models), model_loadings))

    def alerts(new: DataFrame, _batch_id: int) -> DataFrame:
        scored = _scored_updates(new, matrices, "zero").join(ref, ["tenant_id", "customer_id"])
        drift = scored.withColumn("drift_score", SC.drift_between(F.col("blend"), F.col("ref_blend")))
        return drift.where(F.col("drift_score") > F.col("threshold_high")).select(
            "update_id", "tenant_id", "customer_id", "event_time", "drift_score", "threshold_high"
        )

    return process_updates(stream, folder, alerts).drop("batch")
