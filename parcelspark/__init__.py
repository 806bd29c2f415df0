"""parcelspark: a Spark-native toolkit for cleaning, profiling, encoding and valuing
property listings, and for keeping estimates current from a listing change stream.

Layout:

- ``sources``   — table readers with explicit schemas, and the listing ingest job.
- ``functions`` — column expressions for the listing cleaning rules (numbers, dates,
  categories, rooms and baths, rounding). They build JVM expressions only.
- ``operators`` — DataFrame → DataFrame operators: filters, area lookup, profiles,
  market baselines, encoders, imputers, outlier rules, ordered fills, estimate store.
- ``plans``     — multi-step jobs: the featurising recipe, model training, scoring,
  feature selection and market analytics.
- ``streaming`` — Structured Streaming jobs over the change stream and estimate writes.
- ``jobs``      — one function per named query, taking ``(spark, base_dir)``.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Serialise this package's Python functions (pandas UDFs, grouped-map functions)
    by value, so executors run them without the package being installed there."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
