"""Filters for declared and actual resources. The table may contain duplicates, so callers deduplicate as needed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def filter_declared_resources(resources: DataFrame) -> DataFrame:
    """Return the resources as declared in their templates."""
    return resources.where("side = 'expected'")


def actual(resources: DataFrame, kind: str | None = None) -> DataFrame:
    """Return the deployed resources, optionally filtered by `kind`."""
    actual_resources = resources.where("side = 'actual'")
    return actual_resources.where(col("kind") == kind) if kind else actual_resources
