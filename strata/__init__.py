"""strata: a PySpark engine for daily warehouse loads and the analytics built on them.

The library lands relational and JSON sources as dated Parquet, validates and types
rows while routing bad ones to a quarantine with a reason, maintains a dimensional
model (Type 2 history, lookup dimensions, an upserted daily price series and a daily
snapshot) and answers trend, ranking, reconciliation and point-in-time questions.

Sub-packages:

* ``strata.functions`` - column expressions (trimming, blank handling, strict parsing).
* ``strata.sources``   - reading, landing, flattening and registering tables.
* ``strata.operators`` - general DataFrame operators (SCD2, lookups, upsert, keys, ...).
* ``strata.plans``     - the well-registry and oil-price model built from those operators.
* ``strata.streaming`` - Structured Streaming versions of the daily jobs.
"""

__version__ = "0.1.0"
