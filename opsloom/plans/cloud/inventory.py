"""Tag-based filtering and grouping of resources."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    concat,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    map_from_arrays,
    nullif,
)

from opsloom.functions.tags import has_tags, merge_tags
from opsloom.functions.text import escape_html, matches_wildcard, render_template
from opsloom.operators.joins import join_null_safe
from opsloom.operators.ranking import first_per_key

UNGROUPED = "ungrouped"

HOST_PAGE_TEMPLATE = "<!DOCTYPE html>\n<title>{title}</title>\n<p>Served by {name} ({id}) at {address} in {region}.</p>\n"


def group_by_tag(
    instances: DataFrame, required_tags: Mapping[str, str], tag_key: str, prefix: str
) -> DataFrame:
    """Assign each instance with the required tags to the group `<prefix>_<tag value>`, or to `UNGROUPED`.

    Returns one row per distinct instance, since a group may be too large to collect into an array.
    """
    tag_value = nullif(col("tags")[tag_key], lit(""))
    group_name = coalesce(concat(lit(f"{prefix}_"), tag_value), lit(UNGROUPED))
    return (
        instances.where(has_tags(col("tags"), required_tags))
        .select(
            "resource_id",
            group_name.alias("group_name"),
            col("public_ip").alias("host_address"),
            "tags",
        )
        .dropDuplicates(["resource_id"])
    )


def render_host_pages(instances: DataFrame, title: str) -> DataFrame:
    """Render an HTML page identifying each distinct instance."""
    columns = {
        "name": "name",
        "id": "resource_id",
        "address": "public_ip",
        "region": "region",
    }
    values = {
        placeholder: escape_html(column)
        for placeholder, column in {**columns, "title": lit(title)}.items()
    }
    hosts = instances.select(*columns.values()).distinct()
    return hosts.select(
        "resource_id", render_template(HOST_PAGE_TEMPLATE, **values).alias("page")
    )


def resolve_effective_tags(resources: DataFrame, managed_by: str) -> DataFrame:
    """Merge each resource's tags over the ManagedBy, Project and Name defaults, returning one row per tag."""
    defaults = {
        "ManagedBy": lit(managed_by),
        "Project": col("stack_name"),
        "Name": col("name"),
    }
    default_tags = map_from_arrays(lit(list(defaults)), array(*defaults.values()))
    return (
        resources.dropDuplicates(["resource_id"])
        .select(
            "resource_id",
            "tags",
            explode(merge_tags(default_tags, "tags")).alias("tag_key", "tag_value"),
        )
        .selectExpr(
            "resource_id",
            "tag_key",
            "tag_value",
            "if(tags[tag_key] IS NULL, 'default', 'own') AS origin",
        )
    )


def find_latest_matching_image(
    images: DataFrame, name_pattern: str, required_settings: Mapping[str, str]
) -> DataFrame:
    """Return the most recently created image in each region that matches the name pattern and required settings."""
    candidates = images.where(
        isnotnull("created_at")
        & matches_wildcard(col("name"), name_pattern)
        & has_tags(col("settings"), required_settings)
    ).select("region", "resource_id", "name", "created_at")
    return first_per_key(candidates, ["region"], [desc("created_at"), "resource_id"])


def match_services_to_pods(services: DataFrame, pods: DataFrame) -> DataFrame:
    """Left join each service to the pods in its namespace that match all of its selector labels.

    Joining on every label would fan out on common labels such as a tier. Instead, each service is
    joined on its rarest label only, and the remaining labels are checked on those candidate pairs.
    """
    join_keys = ["namespace", "key", "value"]
    namespace_expr = "settings['namespace'] AS namespace"
    pod_labels = (
        pods.dropDuplicates(["resource_id"])
        .selectExpr(
            "resource_id AS pod_id",
            "state AS pod_state",
            "tags",
            namespace_expr,
            "explode(tags)",
        )
        .where("namespace IS NOT NULL AND value IS NOT NULL")
    )
    selectors = services.selectExpr(
        "resource_id AS service_id",
        "selector",
        namespace_expr,
        "explode_outer(selector)",
    )
    label_counts = (
        pods.selectExpr(namespace_expr, "explode(tags)").groupBy(join_keys).count()
    )
    rarest = first_per_key(
        join_null_safe(selectors, label_counts, join_keys),
        ["service_id"],
        [asc_nulls_first("count"), "key"],
    )
    matches_selector = expr(
        "forall(map_entries(selector), entry -> tags[entry.key] = entry.value)"
    )
    return join_null_safe(rarest, pod_labels, join_keys, where=matches_selector).select(
        "service_id", "pod_id", "pod_state"
    )
