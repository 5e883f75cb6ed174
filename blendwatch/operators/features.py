"""From raw feature snapshots to each tenant's scaled customer-by-feature matrix.

Order of work: deduplicate snapshot rows -> read each configured feature (fixed
column or JSON member) -> measure nulls and negatives -> fill with 0 -> reflect
negatives -> divide by the tenant's per-feature maximum.

Layout: one row per customer with an ``array<double>`` in the tenant's feature
order (the packed form). Only the per-tenant maxima and statistics are
aggregated, with map-side partial aggregation, so the shuffles carry
tenants x features rows, never customer rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blendwatch.functions.expressions import feature_value, json_member_number, json_object_map, nan_to_null
from blendwatch.session import cut_lineage
from blendwatch.sources.config import active_tenants, tenant_feature_lists, tenant_features
from blendwatch.sources.tables import FIXED_FEATURE_NAMES

KEY = ["tenant_id", "customer_id", "cycle"]
_OLDEST = dt.datetime(1, 1, 1)

# Customers below this count make a "small" tenant that gets the one-pattern
# baseline model instead of a factorisation.
MIN_CUSTOMERS = 5


def latest_cycle(snapshots: DataFrame):
    """The latest cycle present in the snapshot table (one scalar)."""
    return snapshots.agg(F.max("cycle")).first()[0]


def resolve_cycle(snapshots: DataFrame, cycle=None):
    if cycle is None:
        return latest_cycle(snapshots)
    if isinstance(cycle, str):
        return dt.date.fromisoformat(cycle)
    return cycle


def calculation_order(snapshots: DataFrame):
    """What orders the rows of one tenant, customer and cycle: the last is the valid one.
    A NULL ``last_calculated_at`` comes first; rows that tie differ by a hash."""
    return F.struct(
        F.coalesce(F.col("last_calculated_at"), F.lit(_OLDEST).cast("timestamp_ntz")),
        F.xxhash64(*[F.col(c) for c in snapshots.columns if c not in KEY]),
    )


def deduplicate_snapshots(snapshots: DataFrame, order: str | None = None) -> DataFrame:
    """One row per tenant, customer and cycle: the row with the latest
    ``last_calculated_at`` (NULL oldest); copies count once. Adds
    ``n_source_rows``. NaN becomes NULL.

    ``order`` names a column that holds the ``calculation_order`` of the whole rows, for
    ``snapshots`` that no longer have all their columns, or have more.

    A ``max_by`` aggregate rather than a window: each partition keeps only its
    best row per key before the shuffle."""
    value_cols = [c for c in snapshots.columns if c not in (*KEY, order)]
    latest = F.col(order) if order else calculation_order(snapshots)
    out = (
        snapshots.groupBy(*KEY)
        .agg(F.max_by(F.struct(*value_cols), latest).alias("r"), F.count(F.lit(1)).alias("n_source_rows"))
        .select(*KEY, "r.*", "n_source_rows")
    )
    if "avg_reopen_count" in value_cols:
        out = out.withColumn("avg_reopen_count", nan_to_null(F.col("avg_reopen_count")))
    return out


def cycle_rows(snapshots: DataFrame, cycle) -> DataFrame:
    """Deduplicated rows of one cycle (the filter reaches the Parquet scan)."""
    return deduplicate_snapshots(snapshots.where(F.col("cycle") == F.lit(cycle)))


def with_raw_values(rows: DataFrame, lists: DataFrame, names_col: str = "features", keys=("tenant_id",)) -> DataFrame:
    """Attach ``raw``: the value of every listed feature for each row, in list
    order. ``lists`` holds one row per key with an ordered array of names.
    JSON is parsed once per row, and only when the list needs it."""
    j = rows.join(lists, list(keys))
    needs_json = F.exists(F.col(names_col), lambda n: ~n.isin(*FIXED_FEATURE_NAMES))
    j = j.withColumn("_json", F.when(needs_json, json_object_map(F.col("custom_features"))))
    j = j.withColumn("raw", F.transform(F.col(names_col), lambda n: feature_value(n, F.col("_json"))))
    return j.drop("_json")


def clean_values(raw):
    """Fill missing with 0 and reflect negatives: value = |raw| or 0."""
    return F.transform(raw, lambda v: F.coalesce(F.abs(v), F.lit(0.0)))


def column_maxima(df: DataFrame, keys, values_col: str = "values") -> DataFrame:
    """Per key, the element-wise maximum of an array column, as an array."""
    exploded = df.select(*keys, F.posexplode(values_col).alias("i", "v"))
    per = exploded.groupBy(*keys, "i").agg(F.max("v").alias("m"))
    return per.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("i", "m"))).alias("s")).select(
        *keys, F.col("s.m").alias("maxima")
    )


def scale_by(values, maxima):
    """value / max element-wise, 0 where the max is 0; never clipped."""
    return F.zip_with(values, maxima, lambda v, m: F.when(m == 0, F.lit(0.0)).otherwise(v / m))


def raw_matrix(snapshots: DataFrame, tenant_config: DataFrame, cycle) -> DataFrame:
    """tenant_id, customer_id, features (names), raw (doubles) for one cycle."""
    rows = cycle_rows(snapshots, cycle)
    return with_raw_values(rows, tenant_feature_lists(tenant_config)).select(
        "tenant_id", "customer_id", "cycle", "last_calculated_at", "features", "raw"
    )


def feature_values(snapshots: DataFrame, tenant_config: DataFrame, cycle=None) -> DataFrame:
    """Long form of the raw values: one row per tenant, customer and feature."""
    cycle = resolve_cycle(snapshots, cycle)
    raw = raw_matrix(snapshots, tenant_config, cycle)
    return raw.select(
        "tenant_id", "customer_id",
        F.posexplode(F.arrays_zip(F.col("features").alias("feature"), F.col("raw").alias("raw_value"))).alias("feature_idx", "z"),
    ).select("tenant_id", "customer_id", F.col("feature_idx").cast("int"), "z.feature", "z.raw_value")


def clean_feature_values(snapshots: DataFrame, tenant_config: DataFrame, cycle=None) -> DataFrame:
    fv = feature_values(snapshots, tenant_config, cycle)
    return fv.select(
        "tenant_id", "customer_id", "feature_idx", "feature",
        F.coalesce(F.abs("raw_value"), F.lit(0.0)).alias("value"),
    )


def scaled_matrix_from_raw(raw: DataFrame, keys=("tenant_id",)) -> DataFrame:
    """Clean and max-scale a raw packed matrix within each key group. Returns
    the input columns plus ``values`` (clean), ``maxima`` and ``scaled``."""
    keys = list(keys)
    # The cleaned rows feed both the maxima and the rows they scale. Keeping
    # them once means the snapshot scan and the deduplicating shuffle (whole
    # raw rows, JSON included) run once instead of twice.
    cleaned = cut_lineage(raw.withColumn("values", clean_values(F.col("raw"))))
    maxima = column_maxima(cleaned, keys)
    return cleaned.join(maxima, keys).withColumn("scaled", scale_by(F.col("values"), F.col("maxima")))


def max_scale(snapshots: DataFrame, tenant_config: DataFrame, cycle=None) -> DataFrame:
    """Per tenant and feature, the scaling maximum of one cycle."""
    cycle = resolve_cycle(snapshots, cycle)
    raw = raw_matrix(snapshots, tenant_config, cycle)
    cleaned = raw.withColumn("values", clean_values(F.col("raw")))
    exploded = cleaned.select("tenant_id", F.posexplode("values").alias("feature_idx", "v"))
    maxima = exploded.groupBy("tenant_id", F.col("feature_idx").cast("int").alias("feature_idx")).agg(
        F.max("v").alias("max_value")
    )
    return maxima.join(tenant_features(tenant_config).select("tenant_id", "feature_idx", "feature"), ["tenant_id", "feature_idx"]).select(
        "tenant_id", "feature_idx", "feature", "max_value"
    )


def feature_matrix_full(snapshots: DataFrame, tenant_config: DataFrame, cycle=None) -> DataFrame:
    """Scaled matrix with its build columns (features, raw, maxima, scaled)."""
    cycle = resolve_cycle(snapshots, cycle)
    return scaled_matrix_from_raw(raw_matrix(snapshots, tenant_config, cycle))


def feature_matrix(snapshots: DataFrame, tenant_config: DataFrame, cycle=None) -> DataFrame:
    """Each tenant's scaled customer-by-feature matrix for one cycle."""
    return feature_matrix_full(snapshots, tenant_config, cycle).select(
        "tenant_id", "customer_id", F.col("scaled").alias("features")
    )


def feature_profile(snapshots: DataFrame, tenant_config: DataFrame, cycle=None,
                    warn_rate: float = 0.3, list_rate: float = 0.1) -> DataFrame:
    """Missing share and negative count per tenant and feature, before cleaning."""
    cycle = resolve_cycle(snapshots, cycle)
    raw = raw_matrix(snapshots, tenant_config, cycle)
    exploded = raw.select(
        "tenant_id",
        F.posexplode(F.arrays_zip(F.col("features").alias("feature"), F.col("raw").alias("v"))).alias("feature_idx", "z"),
    )
    prof = exploded.groupBy("tenant_id", F.col("feature_idx").cast("int").alias("feature_idx")).agg(
        F.first("z.feature").alias("feature"),
        F.avg(F.col("z.v").isNull().cast("double")).alias("null_rate"),
        F.count_if(F.col("z.v") < 0).alias("negative_count"),
    )
    return prof.select(
        "tenant_id", "feature_idx", "feature", "null_rate", F.col("negative_count").cast("long"),
        (F.col("null_rate") > warn_rate).alias("warn"), (F.col("null_rate") > list_rate).alias("listed"),
    )


def data_quality_report(snapshots: DataFrame, tenant_config: DataFrame, cycle=None) -> DataFrame:
    """One report row per tenant with a feature list: size of the matrix, the
    list, null rates, features read from JSON and negatives corrected."""
    cycle = resolve_cycle(snapshots, cycle)
    feats = tenant_features(tenant_config)
    lists = feats.groupBy("tenant_id").agg(
        F.array_sort(F.collect_list(F.struct("feature_idx", "feature", "from_json"))).alias("fl")
    )
    prof = feature_profile(snapshots, tenant_config, cycle)
    stats = prof.groupBy("tenant_id").agg(
        F.map_from_entries(F.collect_list(F.struct("feature", "null_rate"))).alias("null_rates"),
        F.map_from_entries(
            F.collect_list(F.when(F.col("negative_count") > 0, F.struct("feature", "negative_count")))
        ).alias("negative_features_corrected"),
    )
    counts = cycle_rows(snapshots, cycle).groupBy("tenant_id").agg(F.count(F.lit(1)).alias("total_customers"))
    out = lists.join(counts, "tenant_id", "left").join(stats, "tenant_id", "left")
    return out.select(
        "tenant_id",
        F.coalesce(F.col("total_customers"), F.lit(0)).cast("long").alias("total_customers"),
        F.col("fl.feature").alias("features_available"),
        F.array().cast("array<string>").alias("features_missing"),
        F.coalesce(F.col("null_rates"), F.create_map().cast("map<string,double>")).alias("null_rates"),
        F.transform(F.filter(F.col("fl"), lambda f: f["from_json"]), lambda f: f["feature"]).alias("features_from_json"),
        F.coalesce(F.col("negative_features_corrected"), F.create_map().cast("map<string,bigint>")).alias(
            "negative_features_corrected"
        ),
    )


def tenant_sufficiency(snapshots: DataFrame, tenant_config: DataFrame, cycle=None) -> DataFrame:
    """Classify every active tenant by the size of its matrix:
    error (no customers or no features), small (1-4 customers or one feature)
    or normal."""
    cycle = resolve_cycle(snapshots, cycle)
    lists = tenant_feature_lists(tenant_config)
    counts = (
        cycle_rows(snapshots, cycle).select("tenant_id").join(lists.select("tenant_id"), "tenant_id", "left_semi")
        .groupBy("tenant_id").agg(F.count(F.lit(1)).alias("n"))
    )
    out = active_tenants(tenant_config).join(lists, "tenant_id", "left").join(counts, "tenant_id", "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    d = F.coalesce(F.size("features"), F.lit(0)).cast("int")
    d = F.when(F.col("features").isNull(), F.lit(0)).otherwise(d)
    return out.select(
        "tenant_id", n.alias("n_customers"), d.alias("n_features"),
        F.when((n == 0) | (d == 0), "error").when((n < MIN_CUSTOMERS) | (d == 1), "small").otherwise("normal").alias("sufficiency"),
    )


def extract_json_features(snapshots: DataFrame, key: str = "nps_score") -> DataFrame:
    """One named member of every row's JSON extras as a double."""
    return snapshots.select(
        "tenant_id", "customer_id", "cycle",
        json_member_number(json_object_map(F.col("custom_features")), F.lit(key)).alias("value"),
    )


def snapshot_split(snapshots: DataFrame, tenant_config: DataFrame, cycle=None, before_date=None, after_date=None) -> DataFrame:
    """Before and after windows of one cycle by when each row was calculated,
    each window cleaned and scaled on its own. A row may fall in both windows
    (overlapping dates) or neither (a gap, or a NULL timestamp)."""
    cycle = resolve_cycle(snapshots, cycle)
    before_date = cycle if before_date is None else before_date
    after_date = before_date if after_date is None else after_date
    if isinstance(before_date, str):
        before_date = dt.date.fromisoformat(before_date)
    if isinstance(after_date, str):
        after_date = dt.date.fromisoformat(after_date)
    raw = raw_matrix(snapshots, tenant_config, cycle)
    lc = F.col("last_calculated_at")
    b = F.lit(before_date).cast("timestamp_ntz")
    a = F.lit(after_date).cast("timestamp_ntz")
    windows = F.filter(F.array(F.when(lc < b, F.lit("before")), F.when(lc >= a, F.lit("after"))), lambda x: x.isNotNull())
    split = raw.withColumn("window", F.explode(windows))
    scaled = scaled_matrix_from_raw(split, keys=("tenant_id", "window"))
    return scaled.select("tenant_id", "window", "customer_id", F.col("scaled").alias("features"))


def split_half(matrix: DataFrame, seed: int = 42, buckets: int = 4096) -> DataFrame:
    """Seeded halves of exact size per tenant: customers ordered by a hash of
    (seed, customer_id); the first floor(n/2) form A, the rest B.

    Exact ranks without one task per tenant: customers are spread over hash
    buckets (the hash's top bits, so bucket order is key order), bucket sizes
    are counted and accumulated on a small table, and rows are ranked only
    within their bucket."""
    bits = max(1, int(buckets - 1).bit_length())
    key = F.xxhash64(F.lit(str(seed)), F.col("customer_id"))
    keyed = matrix.select("tenant_id", "customer_id").withColumn("k", key).withColumn(
        "b", F.shiftright(F.col("k"), 64 - bits)
    )
    sizes = keyed.groupBy("tenant_id", "b").agg(F.count(F.lit(1)).alias("c"))
    tw = Window.partitionBy("tenant_id").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(
        "tenant_id", "b",
        F.coalesce(F.sum("c").over(tw), F.lit(0)).alias("before"),
        F.sum("c").over(Window.partitionBy("tenant_id")).alias("n"),
    )
    bw = Window.partitionBy("tenant_id", "b").orderBy("k", "customer_id")
    ranked = keyed.join(sizes, ["tenant_id", "b"]).withColumn("rank", F.col("before") + F.row_number().over(bw))
    return ranked.select(
        "tenant_id", "customer_id",
        F.when(F.col("rank") <= F.floor(F.col("n") / 2), F.lit("A")).otherwise(F.lit("B")).alias("half"),
    )


def population_baseline(matrix: DataFrame, tenant_config: DataFrame) -> DataFrame:
    """The one-pattern fallback model: column means m of the scaled matrix,
    loading = m / (||m|| + 1e-9); every customer's weight is 1."""
    exploded = matrix.select("tenant_id", F.posexplode("features").alias("feature_idx", "v"))
    means = exploded.groupBy("tenant_id", F.col("feature_idx").cast("int").alias("feature_idx")).agg(F.avg("v").alias("m"))
    norm = F.sqrt(F.sum(F.col("m") * F.col("m")).over(Window.partitionBy("tenant_id")))
    out = means.withColumn("loading", F.col("m") / (norm + F.lit(1e-9)))
    return out.join(tenant_features(tenant_config).select("tenant_id", "feature_idx", "feature"), ["tenant_id", "feature_idx"]).select(
        "tenant_id", "feature_idx", "feature", "loading", F.lit("Population Baseline Pattern").alias("label")
    )


def customer_cycle_presence(snapshots: DataFrame) -> DataFrame:
    """Per tenant and cycle: customers present, returning (present in the
    tenant's previous cycle), new and departed."""
    present = snapshots.select("tenant_id", "customer_id", "cycle").distinct()
    cycles = present.select("tenant_id", "cycle").distinct()
    prev = cycles.withColumn("prev", F.lag("cycle").over(Window.partitionBy("tenant_id").orderBy("cycle")))
    cur = present.join(prev, ["tenant_id", "cycle"])
    earlier = present.select("tenant_id", "customer_id", F.col("cycle").alias("prev"), F.lit(True).alias("seen"))
    flagged = cur.join(earlier, ["tenant_id", "customer_id", "prev"], "left")
    counts = flagged.groupBy("tenant_id", "cycle", "prev").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("seen")).alias("returning"),
    )
    prev_sizes = counts.select("tenant_id", F.col("cycle").alias("prev"), F.col("customers").alias("prev_customers"))
    out = counts.join(prev_sizes, ["tenant_id", "prev"], "left")
    return out.select(
        "tenant_id", "cycle",
        F.col("customers").cast("long"),
        F.col("returning").cast("long"),
        (F.col("customers") - F.col("returning")).cast("long").alias("new"),
        F.coalesce(F.col("prev_customers") - F.col("returning"), F.lit(0)).cast("long").alias("departed"),
    )


def ingest_snapshot_rows(snapshots: DataFrame) -> DataFrame:
    """Deduplicated snapshot rows with the ingest bookkeeping columns."""
    dedup = deduplicate_snapshots(snapshots)
    return dedup.withColumn("json_valid", F.coalesce(json_object_map(F.col("custom_features")).isNotNull(), F.lit(False))).withColumn(
        "is_late", F.to_date("last_calculated_at") > F.col("cycle")
    )


# Reference SQL (DuckDB, input tables as views) for the results above.
def _json_number_sql(doc: str, key: str) -> str:
    """SQL for member ``key`` of JSON text ``doc`` (already NULL unless the
    text is valid JSON) as a double, by the same rules as ``variant_number``."""
    path = f"'$.\"' || {key} || '\"'"
    text = f"json_extract_string({doc}, {path})"
    return (
        f"CASE WHEN json_type({doc}) = 'OBJECT' THEN CASE json_type({doc}, {path}) "
        f"WHEN 'BOOLEAN' THEN CASE WHEN {text} = 'true' THEN 1.0 ELSE 0.0 END "
        f"WHEN 'BIGINT' THEN TRY_CAST({text} AS DOUBLE) WHEN 'UBIGINT' THEN TRY_CAST({text} AS DOUBLE) "
        f"WHEN 'HUGEINT' THEN TRY_CAST({text} AS DOUBLE) WHEN 'DOUBLE' THEN TRY_CAST({text} AS DOUBLE) "
        f"WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match({text}, '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*') "
        f"THEN TRY_CAST(trim({text}) AS DOUBLE) END END END"
    )


_FIXED_VALUE_SQL = " ".join(
    f"WHEN '{name}' THEN "
    + ("CASE WHEN isnan(avg_reopen_count) THEN NULL ELSE avg_reopen_count END" if name == "avg_reopen_count"
       else f"CAST({name} AS DOUBLE)")
    for name in FIXED_FEATURE_NAMES
)

_LATEST_CYCLE_ROWS_SQL = """
  SELECT * EXCLUDE (rn), CASE WHEN json_valid(custom_features) THEN custom_features END AS jdoc FROM (
    SELECT *, row_number() OVER (PARTITION BY tenant_id, customer_id, cycle ORDER BY last_calculated_at DESC NULLS LAST) AS rn
    FROM feature_snapshots WHERE cycle = (SELECT max(cycle) FROM feature_snapshots)) WHERE rn = 1
"""


def _feature_values_sql() -> str:
    from blendwatch.sources.config import TENANT_FEATURES_SQL

    return f"""
WITH rows AS ({_LATEST_CYCLE_ROWS_SQL}),
tf AS ({TENANT_FEATURES_SQL})
SELECT r.tenant_id, r.customer_id, tf.feature_idx, tf.feature,
       CASE tf.feature {_FIXED_VALUE_SQL} ELSE {_json_number_sql("r.jdoc", "tf.feature")} END AS raw_value
FROM rows r JOIN tf ON tf.tenant_id = r.tenant_id
"""


FEATURE_VALUES_SQL = _feature_values_sql()

CLEAN_FEATURE_VALUES_SQL = f"""
SELECT tenant_id, customer_id, feature_idx, feature, COALESCE(abs(raw_value), 0.0) AS value FROM ({FEATURE_VALUES_SQL})
"""

MAX_SCALE_SQL = f"""
SELECT tenant_id, feature_idx, feature, max(value) AS max_value FROM ({CLEAN_FEATURE_VALUES_SQL}) GROUP BY ALL
"""

FEATURE_PROFILE_SQL = f"""
SELECT tenant_id, feature_idx, feature, null_rate, negative_count, null_rate > 0.3 AS warn, null_rate > 0.1 AS listed
FROM (SELECT tenant_id, feature_idx, feature, avg(CASE WHEN raw_value IS NULL THEN 1.0 ELSE 0.0 END) AS null_rate,
             CAST(count(*) FILTER (WHERE raw_value < 0) AS BIGINT) AS negative_count
      FROM ({FEATURE_VALUES_SQL}) GROUP BY ALL)
"""


def _tenant_sufficiency_sql() -> str:
    from blendwatch.sources.config import TENANT_FEATURES_SQL

    return f"""
WITH rows AS ({_LATEST_CYCLE_ROWS_SQL}),
tf AS ({TENANT_FEATURES_SQL}),
d AS (SELECT tenant_id, count(*) AS n_features FROM tf GROUP BY tenant_id),
n AS (SELECT tenant_id, count(*) AS n_customers FROM rows WHERE tenant_id IN (SELECT tenant_id FROM d) GROUP BY tenant_id)
SELECT a.tenant_id, CAST(COALESCE(n.n_customers, 0) AS BIGINT) AS n_customers,
       CAST(COALESCE(d.n_features, 0) AS INTEGER) AS n_features,
       CASE WHEN COALESCE(n.n_customers, 0) = 0 OR COALESCE(d.n_features, 0) = 0 THEN 'error'
            WHEN n.n_customers < 5 OR d.n_features = 1 THEN 'small' ELSE 'normal' END AS sufficiency
FROM (SELECT DISTINCT tenant_id FROM tenant_config WHERE is_active = 1) a
LEFT JOIN d USING (tenant_id) LEFT JOIN n USING (tenant_id)
"""


TENANT_SUFFICIENCY_SQL = _tenant_sufficiency_sql()

EXTRACT_JSON_FEATURES_SQL = f"""
SELECT tenant_id, customer_id, cycle, {_json_number_sql("jdoc", "'nps_score'")} AS value
FROM (SELECT *, CASE WHEN json_valid(custom_features) THEN custom_features END AS jdoc FROM feature_snapshots)
"""

CUSTOMER_CYCLE_PRESENCE_SQL = """
WITH p AS (SELECT DISTINCT tenant_id, customer_id, cycle FROM feature_snapshots),
c AS (SELECT tenant_id, cycle, lag(cycle) OVER (PARTITION BY tenant_id ORDER BY cycle) AS prev
      FROM (SELECT DISTINCT tenant_id, cycle FROM p)),
cnt AS (SELECT c.tenant_id, c.cycle, c.prev, count(*) AS customers, count(q.customer_id) AS returning
        FROM c JOIN p ON p.tenant_id = c.tenant_id AND p.cycle = c.cycle
        LEFT JOIN p q ON q.tenant_id = p.tenant_id AND q.customer_id = p.customer_id AND q.cycle = c.prev
        GROUP BY ALL)
SELECT a.tenant_id, a.cycle, CAST(a.customers AS BIGINT) AS customers, CAST(a.returning AS BIGINT) AS returning,
       CAST(a.customers - a.returning AS BIGINT) AS new,
       CAST(COALESCE(b.customers - a.returning, 0) AS BIGINT) AS departed
FROM cnt a LEFT JOIN cnt b ON b.tenant_id = a.tenant_id AND b.cycle = a.prev
"""
