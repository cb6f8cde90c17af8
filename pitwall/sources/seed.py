"""The finishing-status lookup: status text to category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CATEGORIES = ("finished", "crash", "mechanical", "other")
STATUS_SCHEMA = T.StructType([T.StructField("status", T.StringType()), T.StructField("category", T.StringType())])


class InvalidLookup(ValueError):
    pass


def read_status_csv(spark, path: str) -> DataFrame:
    """Read a lookup kept as CSV with a ``status,category`` header."""
    return spark.read.csv(path, header=True, schema=STATUS_SCHEMA)


def validate_status_lookup(lookup: DataFrame) -> int:
    """Check the lookup and return its row count.

    Raises ``InvalidLookup`` when a status is null or repeated, or a category is
    not one of finished, crash, mechanical, other. One aggregate, one result row.
    """
    row = lookup.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("status").alias("distinct_status"),
        F.count_if(F.col("status").isNull()).alias("null_status"),
        F.count_if(~F.coalesce(F.col("category").isin(*CATEGORIES), F.lit(False))).alias("bad_category"),
    ).first()
    problems = []
    if row["null_status"]:
        problems.append(f"{row['null_status']} null status")
    if row["distinct_status"] + (1 if row["null_status"] else 0) < row["n"]:
        problems.append("repeated status")
    if row["bad_category"]:
        problems.append(f"{row['bad_category']} unknown category")
    if problems:
        raise InvalidLookup("invalid status lookup: " + ", ".join(problems))
    return int(row["n"])


def load_status_seed(lookup: DataFrame) -> DataFrame:
    """Validated lookup, columns exactly as stored (case and spaces kept)."""
    validate_status_lookup(lookup)
    return lookup.select(F.col("status").cast("string"), F.col("category").cast("string"))
