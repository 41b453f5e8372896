"""Failure streaks, outages and site health. Any status but UP is a failure; only a success ends a streak, never a time gap."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, isnull, lead

from opsloom.operators.ordered import Ordering, with_failure_streaks
from opsloom.operators.ranking import latest_per_key
from opsloom.session import checkpoint
from opsloom.streaming.in_order import OrderedAlertRule

SITE_KEY = ["url"]
ORDER_COLUMNS = ["ts", "probe_id"]


def compute_failure_streaks(checks: DataFrame, retries: int) -> DataFrame:
    """Count consecutive failures up to each distinct check, flagging `unhealthy` once the streak reaches `retries`."""
    streaks = with_failure_streaks(
        _flag_failures(checks).distinct(),
        Ordering.fit(checks, SITE_KEY, ORDER_COLUMNS),
        col("failures"),
    )
    return streaks.selectExpr(
        "probe_id", "url", "ts", "streak", f"streak >= {retries:d} AS unhealthy"
    )


def find_outages(checks: DataFrame) -> DataFrame:
    """Return one row per outage, grouping each site's failed checks by the next successful check."""
    ordering = Ordering.fit(checks, SITE_KEY, ORDER_COLUMNS)
    success = expr("if(failures = 0, struct(ts, probe_id), NULL)")
    return (
        ordering.running(
            _flag_failures(checks).distinct(), "recovery", "min", success, backward=True
        )
        .where("failures > 0")
        .groupBy("url", "recovery")
        .agg(
            expr("min(struct(ts, probe_id)) AS first"),
            count("*").alias("failed_probes"),
        )
        .selectExpr(
            "first.probe_id AS first_probe_id",
            "url",
            "first.ts AS started_at",
            "recovery.ts AS recovered_at",
            "failed_probes",
            "(unix_micros(recovery.ts) - unix_micros(first.ts)) div 1000000 AS duration_s",
        )
    )


def find_health_transitions(checks: DataFrame, retries: int) -> DataFrame:
    """Return the checks that change a site's health, with the `new_state`. The input must already be deduplicated."""
    return (
        with_failure_streaks(
            _flag_failures(checks),
            Ordering.fit(checks, SITE_KEY, ORDER_COLUMNS),
            col("failures"),
        )
        .where(f"(streak < {retries:d}) != (streak_before < {retries:d})")
        .selectExpr(
            "probe_id",
            "url",
            "ts",
            "if(streak = 0, 'healthy', 'unhealthy') AS new_state",
        )
    )


def build_health_rule(retries: int) -> OrderedAlertRule:
    """Build the alert rule: a site starts healthy, turns unhealthy after `retries` consecutive failures, and recovers on a success."""
    return OrderedAlertRule(
        keys=SITE_KEY,
        event_id="probe_id",
        memory=retries,
        alert_time="ts",
        alert_columns="probe_id bigint, url string, ts timestamp, new_state string",
        state_columns="probe_id bigint, url string, ts timestamp, streak bigint, healthy boolean",
        advance=partial(_update_health_state, retries),
        replay=lambda checks, _: find_health_transitions(checks, retries),
    )


def _update_health_state(
    retries: int, checks: DataFrame, sites: DataFrame
) -> tuple[DataFrame, DataFrame]:
    # Prepend each site's last stored check, weighted by its streak, so the count carries over between batches.
    previous_state = sites.selectExpr(
        "probe_id", "url", "ts", "streak AS failures", "false AS is_new"
    )
    history = previous_state.unionByName(
        _flag_failures(checks).selectExpr("*", "true AS is_new")
    )
    ordering = Ordering.fit(checks, SITE_KEY, ORDER_COLUMNS)
    state_updates = checkpoint(
        with_failure_streaks(history, ordering, col("failures"))
        .withColumn("healthy", col("streak") < retries)
        .withColumn(
            "changed", expr(f"is_new AND healthy != (streak_before < {retries:d})")
        )
        .withColumn(
            "ends_slice", isnull(lead("probe_id").over(ordering.within_slice()))
        )
        .where("changed OR ends_slice")
    )
    new_state_expr = "if(healthy, 'healthy', 'unhealthy') AS new_state"
    transitions = state_updates.where("changed").selectExpr(
        "probe_id", "url", "ts", new_state_expr
    )
    return transitions, latest_per_key(
        state_updates.select(sites.columns), SITE_KEY, ORDER_COLUMNS
    )


def _flag_failures(checks: DataFrame) -> DataFrame:
    return checks.selectExpr(
        "probe_id", "url", "ts", "bigint(status != 'UP') AS failures"
    )
