"""Tenant configuration: which tenants are active and which features each one
models, in what order.

The configuration table is a small dimension (one or a few rows per tenant), so
every operator here is a cheap aggregate; the results join to the large fact
tables on ``tenant_id``, where adaptive execution broadcasts them after
measuring their size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blendwatch.functions.expressions import normalise_name
from blendwatch.sources.tables import FIXED_FEATURE_NAMES


def active_tenants(tenant_config: DataFrame) -> DataFrame:
    """Distinct tenants with at least one active configuration row."""
    return tenant_config.where(F.col("is_active") == 1).select("tenant_id").distinct()


def _string_array(text):
    """The JSON text as array<string> when it is an array of non-NULL strings."""
    v = F.call_function("try_parse_json", text)
    arr = F.call_function("try_variant_get", v, F.lit("$"), F.lit("array<string>"))
    ok = (F.call_function("schema_of_variant", v) == "ARRAY<STRING>") & F.forall(arr, lambda x: x.isNotNull())
    return F.when(ok, arr)


def normalised_names(tenant_config: DataFrame) -> DataFrame:
    """Every element of every parseable feature list, with its normalised form."""
    return (
        tenant_config.select("config_id", F.posexplode(_string_array(F.col("selected_features"))).alias("position", "raw_name"))
        .withColumn("position", F.col("position").cast("int"))
        .withColumn("feature", normalise_name(F.col("raw_name")))
    )


def chosen_configs(tenant_config: DataFrame) -> DataFrame:
    """Per tenant, the active row with the latest ``updated_at`` (ties to the
    largest ``config_id``)."""
    return (
        tenant_config.where(F.col("is_active") == 1)
        .groupBy("tenant_id")
        .agg(
            F.max_by(
                F.struct("config_id", "selected_features"), F.struct("updated_at", "config_id")
            ).alias("c")
        )
        .select("tenant_id", "c.config_id", "c.selected_features")
    )


def tenant_features(tenant_config: DataFrame) -> DataFrame:
    """Each active tenant's ordered, normalised feature list, one row per
    feature: repeats keep their first position, indexes renumbered from 0."""
    exploded = chosen_configs(tenant_config).select(
        "tenant_id", F.posexplode(_string_array(F.col("selected_features"))).alias("pos", "raw")
    )
    first = exploded.groupBy("tenant_id", normalise_name(F.col("raw")).alias("feature")).agg(F.min("pos").alias("pos"))
    w = Window.partitionBy("tenant_id").orderBy("pos")
    return first.select(
        "tenant_id",
        (F.row_number().over(w) - 1).cast("int").alias("feature_idx"),
        "feature",
        (~F.col("feature").isin(*FIXED_FEATURE_NAMES)).alias("from_json"),
    )


def route_features(tenant_config: DataFrame) -> DataFrame:
    """Whether each tenant feature is read from a fixed column or from JSON."""
    return tenant_features(tenant_config).select(
        "tenant_id",
        "feature_idx",
        "feature",
        F.when(F.col("from_json"), F.lit("json")).otherwise(F.lit("column")).alias("source"),
    )


def tenant_feature_lists(tenant_config: DataFrame) -> DataFrame:
    """One row per tenant with its feature names as an ordered array."""
    return (
        tenant_features(tenant_config)
        .groupBy("tenant_id")
        .agg(F.array_sort(F.collect_list(F.struct("feature_idx", "feature"))).alias("fl"))
        .select("tenant_id", F.col("fl.feature").alias("features"))
    )


# Reference SQL (DuckDB, input tables as views) for the results above.
_NORMALISED_SQL = (
    "CASE WHEN lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g')) = 'keyaccount' THEN 'key_account' "
    "ELSE lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g')) END"
)
_FIXED_SQL_LIST = ", ".join(f"'{n}'" for n in FIXED_FEATURE_NAMES)

_PARSED_LISTS_SQL = """
  SELECT *, CASE WHEN t = 'ARRAY' AND len(elems) > 0
                  AND list_bool_and(list_transform(elems, lambda e: json_type(e) = 'VARCHAR'))
             THEN list_transform(elems, lambda e: json_extract_string(e, '$')) END AS names
  FROM (SELECT *, json_type(jv) AS t, CASE WHEN json_type(jv) = 'ARRAY' THEN json_extract(jv, '$[*]') END AS elems
        FROM (SELECT *, CASE WHEN json_valid(selected_features) THEN selected_features END AS jv FROM {src}))
"""

ACTIVE_TENANTS_SQL = "SELECT DISTINCT tenant_id FROM tenant_config WHERE is_active = 1"

NORMALISED_NAMES_SQL = f"""
WITH parsed AS ({_PARSED_LISTS_SQL.format(src="tenant_config")}),
exploded AS (SELECT config_id, unnest(names) AS raw_name, unnest(range(len(names))) AS position
             FROM parsed WHERE names IS NOT NULL)
SELECT config_id, CAST(position AS INTEGER) AS position, raw_name, {_NORMALISED_SQL.format(c="raw_name")} AS feature
FROM exploded
"""

TENANT_FEATURES_SQL = f"""
WITH chosen AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tenant_id ORDER BY updated_at DESC, config_id DESC) AS rn
                 FROM tenant_config WHERE is_active = 1) WHERE rn = 1),
parsed AS ({_PARSED_LISTS_SQL.format(src="chosen")}),
exploded AS (SELECT tenant_id, unnest(names) AS raw, unnest(range(len(names))) AS pos FROM parsed WHERE names IS NOT NULL),
firsts AS (SELECT tenant_id, {_NORMALISED_SQL.format(c="raw")} AS feature, min(pos) AS pos FROM exploded GROUP BY ALL)
SELECT tenant_id, CAST(row_number() OVER (PARTITION BY tenant_id ORDER BY pos) - 1 AS INTEGER) AS feature_idx,
       feature, feature NOT IN ({_FIXED_SQL_LIST}) AS from_json
FROM firsts
"""

ROUTE_FEATURES_SQL = f"""
SELECT tenant_id, feature_idx, feature, CASE WHEN from_json THEN 'json' ELSE 'column' END AS source
FROM ({TENANT_FEATURES_SQL})
"""
