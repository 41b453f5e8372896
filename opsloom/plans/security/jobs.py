"""Jobs for the SSH and firewall logs in the log_lines table. Redelivered rows are deduplicated."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from opsloom.plans import defaults
from opsloom.plans.cloud.resources import actual
from opsloom.plans.security import firewall, logins
from opsloom.plans.security.bans import (
    DEFAULT_BAN_DURATION,
    DEFAULT_FAILURE_THRESHOLD,
    DEFAULT_FAILURE_WINDOW,
    BanPolicy,
)
from opsloom.session import checkpoint, new_scratch_dir
from opsloom.sources.inputs import read_table_stream, read_table
from opsloom.sources.tables import Table
from opsloom.streaming.in_order import stream_alerts


def ssh_failure_bursts(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: int = DEFAULT_FAILURE_THRESHOLD,
    within: timedelta = DEFAULT_FAILURE_WINDOW,
) -> DataFrame:
    """Flag each failed login whose source has at least `threshold` failures in the trailing `within` window."""
    return logins.flag_failure_bursts(
        _deduplicate_attempts(logins.failures(_read_log_lines(spark, data_dir))),
        threshold,
        within,
    )


def ssh_logins_after_failures(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: int = DEFAULT_FAILURE_THRESHOLD,
    within: timedelta = DEFAULT_FAILURE_WINDOW,
) -> DataFrame:
    """Find successful logins right after a burst of failures from the same source, a sign of a brute-force attack."""
    return logins.find_logins_after_failures(
        _deduplicate_attempts(
            logins.parse_login_attempts(_read_log_lines(spark, data_dir))
        ),
        threshold,
        within,
    )


def ssh_ban_history(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: int = DEFAULT_FAILURE_THRESHOLD,
    within: timedelta = DEFAULT_FAILURE_WINDOW,
    ban_for: timedelta = DEFAULT_BAN_DURATION,
) -> DataFrame:
    """Backtest a ban policy before deployment by listing the bans it would have issued on historical logs."""
    return BanPolicy(threshold, within, ban_for).bans(
        _deduplicate_attempts(logins.failures(_read_log_lines(spark, data_dir)))
    )


def ssh_ban_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: int = DEFAULT_FAILURE_THRESHOLD,
    within: timedelta = DEFAULT_FAILURE_WINDOW,
    ban_for: timedelta = DEFAULT_BAN_DURATION,
) -> DataFrame:
    """Replay the ban policy on historical logs and summarise each source IP across all hosts."""
    return BanPolicy(threshold, within, ban_for).summary(
        _deduplicate_attempts(logins.failures(_read_log_lines(spark, data_dir)))
    )


def ssh_ban_status(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = defaults.STATUS_CHECK_TIME,
    threshold: int = DEFAULT_FAILURE_THRESHOLD,
    within: timedelta = DEFAULT_FAILURE_WINDOW,
    ban_for: timedelta = DEFAULT_BAN_DURATION,
) -> DataFrame:
    """Report each host's active failure count, total bans and currently banned IPs as of `now`."""
    lines = _read_log_lines(spark, data_dir).where(
        (col("job") == "sshd") & (col("ts") <= now)
    )
    policy = BanPolicy(threshold, within, ban_for)
    return policy.status(
        _deduplicate_attempts(logins.failures(lines)),
        lines.select("host").distinct(),
        now,
    )


def ssh_bans_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    threshold: int = DEFAULT_FAILURE_THRESHOLD,
    within: timedelta = DEFAULT_FAILURE_WINDOW,
    ban_for: timedelta = DEFAULT_BAN_DURATION,
    lateness: timedelta | None = None,
    follow: bool = False,
) -> DataFrame:
    """Stream the login logs and emit a ban when a source reaches `threshold` failures in the `within` window.

    Writes and returns `alerts`. Without `lateness`, late failures are always accepted and may revise earlier
    bans. With it, failures are buffered until the watermark (latest event time minus `lateness`) reaches
    them, and bans are final.
    """
    failures = logins.failures(read_table_stream(spark, data_dir, "log_lines"))
    rule = BanPolicy(threshold, within, ban_for).as_rule()
    return stream_alerts(
        failures,
        rule,
        output_dir or new_scratch_dir(spark),
        lateness=lateness,
        follow=follow,
    )


def firewall_connection_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    default_action: str = "deny",
) -> DataFrame:
    """Label each logged connection with the first matching firewall rule on its host.

    Rules that are incomplete or have an invalid or unaligned CIDR are skipped and written to `unusable_rules`.
    """
    rules = _read_firewall_rules(spark, data_dir)
    unusable_rules = rules.where("NOT usable").drop("lo", "hi", "usable")
    Table(spark, f"{output_dir or new_scratch_dir(spark)}/unusable_rules").replace(
        unusable_rules
    )
    return firewall.audit_connections(
        firewall.connections(_read_log_lines(spark, data_dir)), rules, default_action
    )


def firewall_rule_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches and first matches per rule to identify unused, shadowed and unusable rules."""
    return firewall.count_rule_usage(
        firewall.connections(_read_log_lines(spark, data_dir)),
        _read_firewall_rules(spark, data_dir),
    )


def firewall_port_exposure(
    spark: SparkSession,
    data_dir: str,
    *,
    ports: Sequence[int] = firewall.MONITORED_PORTS,
    internal_network: str = "10.0.0.0/8",
) -> DataFrame:
    """Count the total and external addresses that can reach each instance's TCP ports, based only on its rules."""
    instances = actual(read_table(spark, data_dir, "cloud_resources"), "instance")
    return firewall.compute_port_exposure(instances, ports, internal_network)


def _read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_lines")


def _deduplicate_attempts(attempts: DataFrame) -> DataFrame:
    # The burst operators scan their input more than once, so checkpoint to avoid reparsing the log lines.
    return checkpoint(attempts.distinct())


def _read_firewall_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpoint(
        firewall.explode_host_rules(
            actual(read_table(spark, data_dir, "cloud_resources"))
        )
    )
