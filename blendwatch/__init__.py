"""blendwatch: multi-tenant customer behaviour patterns and churn drift on Spark.

The library finds recurring behaviours in per-customer feature tables by
non-negative matrix factorisation, names them, scores customers against saved
pattern models in batch or on a stream, turns changes between monthly cycles
into drift, risk levels and trends, and grades every model on quality,
stability, agreement with reported churn and consistency across retrains.

Every operator takes and returns Spark DataFrames and handles all tenants in
one plan: ``tenant_id`` is a column, never a loop.
"""

__version__ = "0.1.0"
