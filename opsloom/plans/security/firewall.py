"""Evaluate logged connections against each host's inbound firewall rules."""

from collections.abc import Sequence
from ipaddress import IPv4Network

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lead,
    lit,
    row_number,
    substr,
    when,
)

from opsloom.functions.network import ipv4_to_long
from opsloom.functions.text import piece
from opsloom.operators.joins import join_null_safe
from opsloom.operators.ranges import (
    split_into_aligned_blocks,
    with_cidr_range,
    join_blocks,
)
from opsloom.operators.ranking import first_per_key
from opsloom.operators.rows import compute_once
from opsloom.session import checkpoint

# Ports used by SSH, the web server, and the monitoring services and their exporters.
MONITORED_PORTS = (22, 80, 443, 3000, 3100, 9090, 9100, 9113)

# The only connection attributes that rules match on.
FLOW_KEY = ["host", "source_ip", "protocol", "port"]

# A connection log line ends with its ports, or with a type and code if the protocol has no ports.
_NUMBER_PATTERN = "[0-9]{1,9}"
_CONNECTION_PATTERN = rf" SRC=[^ ]+ DST=[^ ]+ PROTO=[^ ]+ (?:SPT={_NUMBER_PATTERN} DPT|TYPE={_NUMBER_PATTERN} CODE)={_NUMBER_PATTERN}\z"

# A null port bound means unbounded. A connection without a port matches only if both bounds are null.
_RULE_MATCH_CONDITION = """
    rule_protocol IN ('any', lower(protocol))
    AND (from_port IS NULL OR from_port <= port) AND (to_port IS NULL OR port <= to_port)"""


def connections(lines: DataFrame) -> DataFrame:
    """Parse connections from firewall log lines. Redelivered rows are not deduplicated."""

    def extract_field(position: int, prefix: str) -> Column:
        return substr(piece("line", " ", position), lit(len(prefix) + 1))

    return lines.where(
        (col("job") == "firewall") & col("line").rlike(_CONNECTION_PATTERN)
    ).select(
        "line_id",
        "host",
        extract_field(-5, "SRC=").alias("source_ip"),
        extract_field(-3, "PROTO=").alias("protocol"),
        when(
            piece("line", " ", -1).startswith("DPT="),
            extract_field(-1, "DPT=").try_cast("int"),
        ).alias("port"),
    )


def explode_host_rules(resources: DataFrame) -> DataFrame:
    """Explode each resource's rule list into one row per rule, with its 1-based `position` and a `usable` flag."""
    exploded_rules = (
        resources.where("size(rules) > 0")
        .dropDuplicates(["resource_id"])
        .selectExpr("resource_id AS host", "posexplode(rules) AS (place, rule)")
        .selectExpr("host", "place + 1 AS position", "rule.*")
    )
    return with_cidr_range(exploded_rules).selectExpr(
        "* EXCEPT (protocol, aligned)",
        "lower(protocol) AS rule_protocol",
        "aligned AND rule_order IS NOT NULL AND action IS NOT NULL AND protocol IS NOT NULL AS usable",
    )


def audit_connections(
    connection_log: DataFrame, rules: DataFrame, default_action: str
) -> DataFrame:
    """Deduplicate connections and add the first matching rule's order and action, or `default_action` if none match."""
    connection_log = checkpoint(connection_log.distinct())
    first_matches = first_per_key(
        _match_flows_to_rules(connection_log.select(FLOW_KEY).distinct(), rules),
        FLOW_KEY,
        ["rule_order", "position"],
    )
    labelled_connections = join_null_safe(
        connection_log,
        first_matches.select(*FLOW_KEY, "rule_order", "action"),
        FLOW_KEY,
    )
    return labelled_connections.fillna(default_action, ["action"])


def count_rule_usage(connection_log: DataFrame, rules: DataFrame) -> DataFrame:
    """Count the connections each rule `matched`, and those it `decided` as the first matching rule."""
    flows = (
        connection_log.distinct().groupBy(FLOW_KEY).agg(count("*").alias("connections"))
    )
    # Each window partition is bounded by the length of a single host's rule list.
    is_first_match = (
        row_number().over(
            Window.partitionBy(FLOW_KEY).orderBy("rule_order", "position")
        )
        == 1
    )
    usage = (
        _match_flows_to_rules(flows, rules)
        .withColumn("is_first", is_first_match)
        .groupBy("host", "position")
        .agg(
            expr("sum(connections) AS matched"),
            expr("sum(if(is_first, connections, 0)) AS decided"),
        )
    )
    rules_with_usage = rules.join(usage, ["host", "position"], "left").fillna(
        0, ["matched", "decided"]
    )
    return rules_with_usage.selectExpr(
        "host AS resource_id", "position", "usable", "matched", "decided"
    )


def compute_port_exposure(
    instances: DataFrame, ports: Sequence[int], internal_network: str
) -> DataFrame:
    """Count the total and external source addresses allowed to reach each instance and TCP port.

    The CIDR boundaries of an instance's rules split the address space into ranges whose addresses all
    match the same rules, so evaluating one probe connection per range covers the whole range.
    """
    network = IPv4Network(internal_network)
    rules = checkpoint(explode_host_rules(instances).where("usable"))
    internal_start = int(network[0])
    internal_end = int(network[-1])
    exploded_port = explode(lit(sorted(set(ports))).cast("array<int>")).alias("port")
    # Each window partition is bounded: at most two boundaries per rule, plus two for the internal network.
    next_boundary = lead("address").over(Window.partitionBy("host").orderBy("address"))
    probes = (
        rules.selectExpr(
            "host",
            f"explode(array(lo, hi + 1, {internal_start}, {internal_end + 1})) AS address",
        )
        .distinct()
        .withColumn("size", next_boundary - col("address"))
        .select("*", lit("tcp").alias("protocol"), exploded_port)
    )
    allowed_counts = (
        first_per_key(
            _join_matching_rules(probes, rules),
            ["host", "port", "address"],
            ["rule_order", "position"],
        )
        .where("action = 'allow'")
        .groupBy(col("host").alias("resource_id"), "port")
        .agg(
            expr("sum(size) AS allowed_sources"),
            expr(
                f"sum(if(address BETWEEN {internal_start} AND {internal_end}, 0, size)) AS outside_sources"
            ),
        )
    )
    exposure_expr = "if(allowed_sources = 0, 'closed', if(outside_sources = 0, 'internal', 'external'))"
    instance_ports = (
        instances.select("resource_id").distinct().select("resource_id", exploded_port)
    )
    return (
        instance_ports.join(allowed_counts, ["resource_id", "port"], "left")
        .fillna(0)
        .withColumn("exposure", expr(exposure_expr))
    )


def _match_flows_to_rules(flows: DataFrame, rules: DataFrame) -> DataFrame:
    return _join_matching_rules(
        compute_once(flows, address=ipv4_to_long("source_ip")), rules
    )


def _join_matching_rules(traffic: DataFrame, rules: DataFrame) -> DataFrame:
    """Join traffic to the usable rules that match it. Only rules whose CIDR contains its `address` are evaluated."""
    rule_blocks = split_into_aligned_blocks(rules.where("usable"))
    return join_blocks(
        traffic,
        "address",
        rule_blocks,
        keys=["host"],
        where=expr(_RULE_MATCH_CONDITION),
    )
