"""Order-fulfilment and late-delivery analytics on Spark.

The package turns two raw extracts (order items and a web access log) into
a star schema, delivery / revenue / risk / traffic reports, data-quality
checks, dashboard queries and a late-delivery classifier. Every job is a
DataFrame plan: Spark's optimizer pushes filters and column pruning into the
scans and plans the shuffles.

Layout:

* ``sources``   - readers for the extracts, loaders and table sinks
* ``functions`` - column expressions (date parsing, labels, exact rounding)
* ``operators`` - DataFrame -> DataFrame models, checks and dashboard queries
* ``plans``     - jobs of ``(spark, root)`` that read extracts and run operators
* ``streaming`` - Structured Streaming versions of the reports and checks
* ``ml``        - features, encoders, boosted trees, metrics and tree SHAP
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
