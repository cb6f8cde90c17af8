"""pitwall: teammate head-to-head analytics for motorsport timing feeds, on Spark.

Raw JSON responses from a results API are landed idempotently, flattened into typed
staging tables, paired teammate against teammate per race weekend, and summarised into
marts and serving tables. Every step is a DataFrame transformation, so Catalyst plans
and Spark runs each job over all series, seasons and pairings at once.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
