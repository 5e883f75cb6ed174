"""Aligning the patterns of two models: cosine similarity, an exact one-to-one
matching, a threshold, and the lineage of labels across retrains.

Patterns are compared by feature *name* (a feature missing on one side counts
0), so a model that gained a feature still lines up with its predecessor.
Similarities are computed with joins on model-sized tables (k x k' rows per
model pair); the matching itself runs per model pair in ``applyInPandas``
with the Hungarian method, since greedy matching is not optimal.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blendwatch.functions.linalg import match_patterns
from blendwatch.operators.models import distinct_loadings
from blendwatch.session import ship_package

# Matched patterns at or above this cosine continue a previous pattern.
SIMILARITY_THRESHOLD = 0.6
MATCHED, NEW_PATTERN, UNASSIGNED = "MATCHED", "NEW_PATTERN", "UNASSIGNED"
NEW_PATTERN_LABEL = "[NEW PATTERN]"


def model_sequence(saved_models: DataFrame, model_loadings: DataFrame) -> DataFrame:
    """Models with loadings, each paired with the tenant's previous one
    (by trained_at, then model_id). Failed models without loadings are skipped."""
    with_loads = saved_models.join(distinct_loadings(model_loadings).select("model_id").distinct(), "model_id", "left_semi")
    w = Window.partitionBy("tenant_id").orderBy("trained_at", "model_id")
    return with_loads.select("tenant_id", "model_id", F.lag("model_id").over(w).alias("previous_model_id")).where(
        F.col("previous_model_id").isNotNull()
    )


def pattern_maps(loadings: DataFrame) -> DataFrame:
    """(model_id, pattern_idx) -> map feature -> loading, and its norm."""
    return loadings.groupBy("model_id", "pattern_idx").agg(
        F.map_from_entries(F.collect_list(F.struct("feature", "loading"))).alias("vec"),
        F.sqrt(F.sum(F.col("loading") * F.col("loading"))).alias("norm"),
    )


def similarity(pairs: DataFrame, maps: DataFrame) -> DataFrame:
    """Cosine of every pattern of each model with every pattern of its pair's
    previous model; a zero vector scores 0."""
    new = maps.select("model_id", "pattern_idx", F.col("vec").alias("v1"), F.col("norm").alias("n1"))
    old = maps.select(
        F.col("model_id").alias("previous_model_id"), F.col("pattern_idx").alias("previous_pattern_idx"),
        F.col("vec").alias("v2"), F.col("norm").alias("n2"),
    )
    j = pairs.select("model_id", "previous_model_id").join(new, "model_id").join(old, "previous_model_id")
    dot = F.aggregate(
        F.map_keys("v1"), F.lit(0.0),
        lambda acc, f: acc + F.element_at("v1", f) * F.coalesce(F.try_element_at("v2", f), F.lit(0.0)),
    )
    sim = F.when((F.col("n1") > 0) & (F.col("n2") > 0), dot / (F.col("n1") * F.col("n2"))).otherwise(F.lit(0.0))
    return j.select(
        "model_id", "previous_model_id", "pattern_idx", "previous_pattern_idx",
        F.greatest(F.lit(0.0), F.least(F.lit(1.0), sim)).alias("similarity"),
    )


def align(sim: DataFrame, threshold: float = SIMILARITY_THRESHOLD) -> DataFrame:
    """Minimum-cost one-to-one matching of each pair's patterns (cost
    1 - similarity, padding cost 1), then the threshold. One row per pattern
    of the newer model: previous_pattern_idx (NULL when padding got it),
    similarity and status."""
    ship_package(sim.sparkSession)
    schema = T.StructType(
        [
            sim.schema["model_id"],
            sim.schema["previous_model_id"],
            T.StructField("pattern_idx", T.IntegerType()),
            T.StructField("previous_pattern_idx", T.IntegerType()),
            T.StructField("similarity", T.DoubleType()),
            T.StructField("status", T.StringType()),
        ]
    )

    def match(pdf: pd.DataFrame) -> pd.DataFrame:
        new_idx = sorted(int(i) for i in pdf["pattern_idx"].unique())
        old_idx = sorted(int(i) for i in pdf["previous_pattern_idx"].unique())
        pos_n = {v: i for i, v in enumerate(new_idx)}
        pos_o = {v: i for i, v in enumerate(old_idx)}
        S = np.zeros((len(new_idx), len(old_idx)))
        for a, b, s in zip(pdf["pattern_idx"], pdf["previous_pattern_idx"], pdf["similarity"]):
            S[pos_n[int(a)], pos_o[int(b)]] = float(s)
        S = np.round(S, 12)
        cols = match_patterns(S)
        rows = []
        for i, c in enumerate(cols):
            if c < 0:
                rows.append((new_idx[i], None, None, UNASSIGNED))
            else:
                s = float(S[i, c])
                rows.append((new_idx[i], old_idx[c], s, MATCHED if s >= threshold else NEW_PATTERN))
        out = pd.DataFrame(rows, columns=["pattern_idx", "previous_pattern_idx", "similarity", "status"])
        out.insert(0, "previous_model_id", pdf["previous_model_id"].iloc[0])
        out.insert(0, "model_id", pdf["model_id"].iloc[0])
        out["previous_pattern_idx"] = out["previous_pattern_idx"].astype("Int32")
        return out

    return sim.groupBy("model_id", "previous_model_id").applyInPandas(match, schema)


def quality(aligned: DataFrame) -> DataFrame:
    """Per model pair: mean similarity of accepted matches (0 if none) and the
    counts of matched, new and unassigned patterns."""
    return aligned.groupBy("model_id", "previous_model_id").agg(
        F.coalesce(F.avg(F.when(F.col("status") == MATCHED, F.col("similarity"))), F.lit(0.0)).alias("quality"),
        F.count_if(F.col("status") == MATCHED).cast("int").alias("matched_count"),
        F.count_if(F.col("status") == NEW_PATTERN).cast("int").alias("new_pattern_count"),
        F.count_if(F.col("status") == UNASSIGNED).cast("int").alias("unassigned_count"),
    )


def lineage(aligned: DataFrame, labels: DataFrame) -> DataFrame:
    """Label lineage: each new pattern's label and the previous label it
    continues ([NEW PATTERN] unless matched)."""
    new_l = labels.select("model_id", F.col("pattern_idx"), F.col("label").alias("new_label"))
    old_l = labels.select(
        F.col("model_id").alias("previous_model_id"), F.col("pattern_idx").alias("previous_pattern_idx"),
        F.col("label").alias("old_label"),
    )
    j = aligned.join(new_l, ["model_id", "pattern_idx"], "left").join(old_l, ["previous_model_id", "previous_pattern_idx"], "left")
    return j.select(
        "model_id", F.col("pattern_idx").alias("new_index"), F.col("previous_pattern_idx").alias("old_index"),
        "new_label",
        F.when(F.col("status") == MATCHED, F.col("old_label")).otherwise(F.lit(NEW_PATTERN_LABEL)).alias("old_label"),
        "similarity", "status",
    )


def saved_pattern_similarity(saved_models: DataFrame, model_loadings: DataFrame) -> DataFrame:
    pairs = model_sequence(saved_models, model_loadings)
    return similarity(pairs, pattern_maps(distinct_loadings(model_loadings)))


def saved_alignment(saved_models: DataFrame, model_loadings: DataFrame, threshold: float = SIMILARITY_THRESHOLD) -> DataFrame:
    return align(saved_pattern_similarity(saved_models, model_loadings), threshold)


def model_lineage(saved_models: DataFrame, model_loadings: DataFrame, threshold: float = SIMILARITY_THRESHOLD) -> DataFrame:
    aligned = saved_alignment(saved_models, model_loadings, threshold)
    tenants = saved_models.select("model_id", "tenant_id")
    return aligned.join(tenants, "model_id").select(
        "model_id", "pattern_idx", "previous_model_id", "previous_pattern_idx", "similarity", "status", "tenant_id"
    )


def array_loadings_long(fits: DataFrame, model_col: str, names_col: str) -> DataFrame:
    """Long loadings (model_id, pattern_idx, feature, position, loading) from
    fitted patterns carried as arrays beside the list of feature names."""
    return fits.select(
        F.col(model_col).alias("model_id"), "pattern_idx",
        F.posexplode(F.arrays_zip(F.col(names_col).alias("feature"), F.col("loadings").alias("loading"))).alias("position", "z"),
    ).select("model_id", "pattern_idx", "z.feature", "position", "z.loading")
