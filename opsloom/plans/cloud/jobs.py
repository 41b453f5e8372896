"""Jobs for the cloud_resources table. Duplicate rows are counted once."""

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from opsloom.functions.tags import has_tags
from opsloom.operators.joins import with_group_aggregates
from opsloom.plans.cloud import creation, drift, inventory, subnets
from opsloom.plans.cloud.resources import actual, filter_declared_resources
from opsloom.session import checkpoint, new_scratch_dir
from opsloom.sources.inputs import read_table
from opsloom.sources.tables import Table, replace_tables

# Tag that marks an instance as being under configuration management.
MANAGED_TAGS = MappingProxyType({"Ansible": "true"})


def inventory_role_groups(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    region: str = "eu-central-1",
    state: str = "running",
    required_tags: Mapping[str, str] = MANAGED_TAGS,
    group_tag: str = "Role",
    prefix: str = "role",
) -> DataFrame:
    """Build the host inventory from a region's running, managed instances, grouped by role.

    Writes each host's group, address and tags to `inventory`. Returns the hosts with their group size.
    """
    instances = actual(_read_resources(spark, data_dir), "instance")
    filtered_instances = instances.where(
        (col("region") == region) & (col("state") == state)
    )
    members = inventory.group_by_tag(
        filtered_instances, required_tags, group_tag, prefix
    )
    stored = Table(spark, f"{output_dir or new_scratch_dir(spark)}/inventory").replace(
        members
    )
    return with_group_aggregates(
        stored.drop("tags"), ["group_name"], count("*").alias("group_size")
    )


def inventory_host_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    role: str = "webserver",
    title: str = "It works",
) -> DataFrame:
    """Render a landing page that identifies the host for each running, managed instance with the given role."""
    instances = actual(_read_resources(spark, data_dir), "instance").where(
        "state = 'running'"
    )
    return inventory.render_host_pages(
        instances.where(has_tags(col("tags"), {**MANAGED_TAGS, "Role": role})), title
    )


def resource_effective_tags(
    spark: SparkSession, data_dir: str, *, managed_by: str = "Terraform"
) -> DataFrame:
    """Resolve the effective tags of each declared resource and flag those that come from defaults."""
    return inventory.resolve_effective_tags(
        filter_declared_resources(_read_resources(spark, data_dir)), managed_by
    )


def newest_machine_image(
    spark: SparkSession,
    data_dir: str,
    *,
    name_pattern: str = "al2023-ami-*-kernel-*-x86_64",
    owner: str = "amazon",
    virtualization: str = "hvm",
) -> DataFrame:
    """Return the latest machine image per region matching the owner, virtualization type and name wildcard."""
    images = actual(_read_resources(spark, data_dir), "image")
    return inventory.find_latest_matching_image(
        images, name_pattern, {"owner": owner, "virtualization": virtualization}
    )


def service_pod_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each service's selector to its pods, including services that match no pods."""
    resources = _read_resources(spark, data_dir)
    return inventory.match_services_to_pods(
        actual(resources, "service"), actual(resources, "pod")
    )


def stack_drift_report(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Compare declared and actual resources, and report drift per resource and per stack.

    Writes `stacks`, `resources` and the changed `properties`.
    """
    drift_results = checkpoint(drift.detect_drift(_read_resources(spark, data_dir)))
    reports = {
        "stacks": drift.summarize_stack_drift(drift_results),
        "resources": drift.summarize_resource_drift(drift_results),
        "properties": drift.explode_property_changes(drift_results),
    }
    stored = replace_tables(spark, output_dir or new_scratch_dir(spark), reports)
    return stored["resources"].join(stored["stacks"], "stack_name")


def drift_property_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each drifted property with its expected and current values."""
    return drift.explode_property_changes(
        drift.detect_drift(_read_resources(spark, data_dir))
    )


def drift_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all resources that depend, directly or transitively, on a modified or deleted resource."""
    return drift.find_impacted_resources(_read_resources(spark, data_dir))


def stack_creation_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topologically sort declared resources into creation waves and report dependency cycles."""
    return creation.compute_creation_order(
        filter_declared_resources(_read_resources(spark, data_dir))
    )


def subnet_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of subnets with overlapping address ranges.

    The output can grow quadratically with the size of a conflict group; `subnet_conflict_groups` stays linear.
    """
    return subnets.find_overlapping_subnets(
        actual(_read_resources(spark, data_dir), "subnet")
    )


def subnet_conflict_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group subnets that overlap directly or transitively, so each group can be renumbered together."""
    return subnets.find_conflict_groups(
        actual(_read_resources(spark, data_dir), "subnet")
    )


def subnet_free_blocks(
    spark: SparkSession, data_dir: str, *, prefix_length: int = 28
) -> DataFrame:
    """Check each network's CIDR blocks against existing subnets to find free address space."""
    resources = _read_resources(spark, data_dir)
    return subnets.compute_slot_occupancy(
        actual(resources, "vpc"), actual(resources, "subnet"), prefix_length
    )


def _read_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cloud_resources")
