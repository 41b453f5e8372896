"""Drift detection between a stack's actual resources and its template."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, map_concat

from opsloom.functions.tags import prefix_tag_keys
from opsloom.operators.compare import diff_snapshots
from opsloom.operators.graph import find_nearest_target
from opsloom.plans.cloud.resources import actual, filter_declared_resources

RESOURCE_KEY = ["stack_name", "resource_id"]


def detect_drift(resources: DataFrame) -> DataFrame:
    """Return the drift `status` and `changes` of each stack resource, comparing name, CIDR, tags and settings."""
    properties = map_concat(
        expr("map('name', name, 'cidr', cidr)"),
        prefix_tag_keys("tags", "tags."),
        prefix_tag_keys("settings", "settings."),
    )
    managed = resources.where("stack_name IS NOT NULL").withColumn(
        "properties", properties
    )
    return diff_snapshots(
        filter_declared_resources(managed), actual(managed), RESOURCE_KEY, "properties"
    )


def summarize_resource_drift(drift: DataFrame) -> DataFrame:
    """Return each resource's status and, if it is in both snapshots, its number of `changed_properties`."""
    return drift.selectExpr(
        *RESOURCE_KEY, "status", "array_size(changes) AS changed_properties"
    )


def summarize_stack_drift(drift: DataFrame) -> DataFrame:
    """Return each stack's status: IN_SYNC if all of its resources are in sync, otherwise DRIFTED."""
    return drift.groupBy("stack_name").agg(
        expr("if(every(status = 'IN_SYNC'), 'IN_SYNC', 'DRIFTED') stack_status")
    )


def explode_property_changes(drift: DataFrame) -> DataFrame:
    """Return one row per changed property, with its expected and current values."""
    changes = drift.selectExpr(*RESOURCE_KEY, "inline(changes)")
    return changes.select(
        "resource_id", "property", "stack_name", "expected_value", "current_value"
    )


def find_impacted_resources(resources: DataFrame) -> DataFrame:
    """Return modified or deleted resources and their transitive dependents, each with its nearest drifted resource."""
    drifted = (
        detect_drift(resources)
        .where("status IN ('MODIFIED', 'DELETED')")
        .selectExpr("resource_id AS node")
    )
    dependencies = resources.selectExpr(
        "resource_id AS src", "explode(depends_on) AS dst"
    )
    return find_nearest_target(dependencies, drifted).selectExpr(
        "node AS resource_id", "hops", "target AS cause_id"
    )
