"""Naming patterns from the categories of their strongest features.

All of this runs on model-sized tables (patterns x features), with windows
and small aggregates only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blendwatch.functions.expressions import title_runs
from blendwatch.sources.registry import registry_scan

# Keyword rules for features the registry does not list, in priority order:
# the first category with a keyword contained in the lower-cased name wins.
CATEGORY_KEYWORDS = [
    ("engagement", ["meeting", "engagement", "activities", "notes", "days_since_last_meeting"]),
    ("revenue", ["revenue", "purchase", "product_amount", "subscription", "active_subscriptions"]),
    ("support", ["ticket", "sla", "reopen", "days_since_last_ticket"]),
    ("risk", ["red_flag", "lost_opportunit", "flag"]),
    ("staleness", ["days_since", "stale", "age_days"]),
    ("account", ["key_account", "primary_contact", "customer_age"]),
]
UNKNOWN_CATEGORY = "unknown"
DEFAULT_TOP_N = 3


def keyword_category(name):
    low = F.lower(name)
    expr = F.lit(UNKNOWN_CATEGORY)
    for category, words in reversed(CATEGORY_KEYWORDS):
        cond = None
        for w in words:
            c = low.contains(w)
            cond = c if cond is None else (cond | c)
        expr = F.when(cond, F.lit(category)).otherwise(expr)
    return expr


def classify_names(names: DataFrame, feature_registry: DataFrame) -> DataFrame:
    """Category of each distinct ``feature``: the registry's for the exact name,
    else the keyword rules, else unknown."""
    reg = registry_scan(feature_registry).withColumnRenamed("feature_name", "feature")
    out = names.select("feature").distinct().join(reg, "feature", "left")
    return out.select(
        "feature",
        F.coalesce(F.col("feature_category"), keyword_category(F.col("feature"))).alias("category"),
        F.col("feature_category").isNotNull().alias("from_registry"),
    )


def classify_features(saved_models: DataFrame, feature_registry: DataFrame) -> DataFrame:
    names = saved_models.select(F.explode("feature_names").alias("feature"))
    return classify_names(names, feature_registry)


def saved_model_loadings(saved_models: DataFrame, model_loadings: DataFrame) -> DataFrame:
    """Long loadings of saved models with each feature's position in the model."""
    pos = saved_models.select("model_id", F.posexplode("feature_names").alias("position", "feature"))
    loads = model_loadings.dropDuplicates(["model_id", "pattern_idx", "feature"])
    return loads.join(pos, ["model_id", "feature"], "left").select(
        "model_id", "pattern_idx", "feature", F.coalesce("position", F.lit(-1)).alias("position"), "loading"
    )


def rank_top_features(loadings: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """The ``top_n`` features of every (model_id, pattern_idx) by loading,
    ties by feature position descending. ``loadings`` is long:
    model_id, pattern_idx, feature, position, loading."""
    w = Window.partitionBy("model_id", "pattern_idx").orderBy(
        F.round("loading", 12).desc(), F.col("position").desc()
    )
    return (
        loadings.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= top_n)
        .select("model_id", "pattern_idx", "rank", "feature", "loading")
    )


def top_features(saved_models: DataFrame, model_loadings: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    return rank_top_features(saved_model_loadings(saved_models, model_loadings), top_n)


def base_labels(patterns: DataFrame, top: DataFrame, categories: DataFrame) -> DataFrame:
    """Label each (model_id, pattern_idx) of ``patterns`` from the categories of
    its top features: one leading category gives ``{A}-Dominant Pattern``,
    tied leaders ``{A} & {B} Pattern`` (first two by first appearance), no
    features ``Pattern-{idx}``."""
    cats = top.join(categories.select("feature", "category"), "feature", "left").withColumn(
        "category", F.coalesce("category", keyword_category(F.col("feature")))
    )
    per = cats.groupBy("model_id", "pattern_idx", "category").agg(
        F.count(F.lit(1)).alias("cnt"), F.min("rank").alias("first")
    )
    w = Window.partitionBy("model_id", "pattern_idx")
    ordered = per.withColumn("r", F.row_number().over(w.orderBy(F.col("cnt").desc(), "first"))).withColumn(
        "top_cnt", F.max("cnt").over(w)
    )
    summary = ordered.groupBy("model_id", "pattern_idx").agg(
        F.count_if(F.col("cnt") == F.col("top_cnt")).alias("leaders"),
        F.max(F.when(F.col("r") == 1, F.col("category"))).alias("c1"),
        F.max(F.when(F.col("r") == 2, F.col("category"))).alias("c2"),
    )
    out = patterns.select("model_id", "pattern_idx").distinct().join(summary, ["model_id", "pattern_idx"], "left")
    label = (
        F.when(F.col("c1").isNull(), F.concat(F.lit("Pattern-"), F.col("pattern_idx").cast("string")))
        .when(F.col("leaders") == 1, F.concat(title_runs(F.col("c1")), F.lit("-Dominant Pattern")))
        .otherwise(F.concat(title_runs(F.col("c1")), F.lit(" & "), title_runs(F.col("c2")), F.lit(" Pattern")))
    )
    return out.select("model_id", "pattern_idx", label.alias("base_label"))


def number_repeats(labels: DataFrame) -> DataFrame:
    """Make labels unique within a model: a base label held by several patterns
    gets " 1", " 2", ... in pattern order."""
    w = Window.partitionBy("model_id", "base_label")
    out = labels.withColumn("n", F.count(F.lit(1)).over(w)).withColumn(
        "i", F.row_number().over(w.orderBy("pattern_idx"))
    )
    return out.select(
        "model_id", "pattern_idx",
        F.when(F.col("n") > 1, F.concat(F.col("base_label"), F.lit(" "), F.col("i").cast("string")))
        .otherwise(F.col("base_label")).alias("label"),
    )


def pattern_labels(saved_models: DataFrame, model_loadings: DataFrame, feature_registry: DataFrame) -> DataFrame:
    loads = saved_model_loadings(saved_models, model_loadings)
    top = rank_top_features(loads)
    cats = classify_features(saved_models, feature_registry)
    return base_labels(loads, top, cats)


def unique_labels(saved_models: DataFrame, model_loadings: DataFrame, feature_registry: DataFrame) -> DataFrame:
    return number_repeats(pattern_labels(saved_models, model_loadings, feature_registry))


def label_fitted(loadings: DataFrame, feature_registry: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Unique labels for freshly fitted patterns given as long loadings
    (model_id, pattern_idx, feature, position, loading)."""
    top = rank_top_features(loadings, top_n)
    cats = classify_names(loadings.select("feature"), feature_registry)
    return number_repeats(base_labels(loadings, top, cats))


# Reference SQL (DuckDB) for ``top_features`` and ``classify_features``.
TOP_FEATURES_SQL = """
WITH pos AS (SELECT model_id, unnest(feature_names) AS feature, unnest(range(len(feature_names))) AS position FROM saved_models),
l AS (SELECT DISTINCT model_id, pattern_idx, feature, loading FROM model_loadings),
r AS (SELECT l.*, row_number() OVER (PARTITION BY l.model_id, l.pattern_idx
                                     ORDER BY l.loading DESC, COALESCE(pos.position, -1) DESC) AS rk
      FROM l LEFT JOIN pos USING (model_id, feature))
SELECT model_id, pattern_idx, CAST(rk AS INTEGER) AS rank, feature, loading FROM r WHERE rk <= 3
"""

_KEYWORD_CASE_SQL = "CASE " + " ".join(
    "WHEN " + " OR ".join(f"contains(lower(feature), '{w}')" for w in words) + f" THEN '{category}'"
    for category, words in CATEGORY_KEYWORDS
) + f" ELSE '{UNKNOWN_CATEGORY}' END"

CLASSIFY_FEATURES_SQL = f"""
WITH names AS (SELECT DISTINCT unnest(feature_names) AS feature FROM saved_models),
reg AS (SELECT feature_name, max(feature_category) AS c FROM feature_registry
        WHERE is_active = 1 AND feature_category IS NOT NULL GROUP BY feature_name)
SELECT feature, COALESCE(reg.c, {_KEYWORD_CASE_SQL}) AS category, reg.c IS NOT NULL AS from_registry
FROM names LEFT JOIN reg ON reg.feature_name = names.feature
"""
